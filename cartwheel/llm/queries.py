"""Queries over whole tables: each reads its table, applies one operator and returns a row per document, page or hit."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    byte_pairs, hard_negatives, language, lexical_search, mixing, pieces, prefix_forest, secrets, simhash, suffix_dedup,
    threshold_search, token_files, warc)
from cartwheel.llm.common import new_folder
from cartwheel.sources.tables import read_any


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest are held out."""
    docs = read_any(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    dictionaries = language.fit_dictionaries(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.predict_language("text", dictionaries).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page into web archives, read them back and list the records."""
    path = new_folder(spark)
    warc.write_archives(read_any(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    groups = simhash.simhash_groups(read_any(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mixing.mix_report(read_any(spark, tables_dir, "documents"))


def exact_vector_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by integer inner product for every fiftieth vector."""
    return threshold_search.exact_inner_product(read_any(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def approximate_vector_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine that a hash-prefix forest finds for every fiftieth vector."""
    return prefix_forest.nearest_by_cosine(read_any(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document to compressed files, read them back and list where each document lies."""
    path = new_folder(spark)
    token_files.write_token_files(read_any(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per known pattern, and all spans with those that the model adds."""
    docs = read_any(spark, tables_dir, "documents")
    return docs.select("doc_id", secrets.secret_spans("text", secrets.fit_field(docs)).alias("s")).select("doc_id", "s.*")


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_any(spark, tables_dir, "documents")
    coded = docs.select("doc_id", pieces.piece_ids("text", model).alias("p"))
    return coded.select("doc_id", F.size("p.ids").alias("n_pieces"), "p.ids", "p.decoded_same")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once, as text and in figures."""
    left = suffix_dedup.without_repeats(read_any(spark, tables_dir, "documents"))
    return left.withColumn("kept", F.col("kept").cast("string")).withColumnRenamed("kept", "text")


def mined_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector. A seventh of the rows first get the next label, as label noise."""
    rows = read_any(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)


def byte_pair_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-pair ids of every document, as digests, and the digest of what they decode to."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = read_any(spark, tables_dir, "documents").select("doc_id", byte_pairs.byte_pair_ids("text", ranks).alias("ids"))
    coded = coded.select("doc_id", "ids", byte_pairs.decoded_bytes("ids", ranks).alias("decoded"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by its words."""
    return lexical_search.best_documents(read_any(spark, tables_dir, "documents"), read_any(spark, tables_dir, "benchmark"))
