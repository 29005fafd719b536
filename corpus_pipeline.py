"""Prepare a training corpus: choose languages, drop near copies, hide secrets, mix sources, encode as pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import language, mixing, pieces, secrets, simhash
from cartwheel.llm.common import broadcast_if_small, stored
from cartwheel.llm.queries import tokenizer_file
from cartwheel.sources.tables import read_any


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear. The languages are those that ``lang`` names in these documents."""
    found = language.predict_language("text", language.fit_dictionaries(docs))
    return docs.filter(found["accepted"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep one row: the smallest doc_id, and of its texts the one with the smallest hash."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = simhash.simhash_groups(docs.select(row.alias("row"), "text"), "row").withColumnRenamed("doc_id", "row")
    first = F.col("row").eqNullSafe(F.col("component_id"))
    copies = stored(groups.groupBy("row").agg(F.max(first).alias("stays"), F.count("*").alias("n")))
    gone = copies.filter(~F.col("stays")).select(F.col("row.doc_id").alias("gone"), F.col("row.text_hash").alias("gone_hash"))
    same = docs["doc_id"].eqNullSafe(gone["gone"]) & (F.xxhash64(docs["text"]) == gone["gone_hash"])
    left = docs.join(broadcast_if_small(gone, gone.count()), same, "left_anti")
    repeated = copies.filter("n > 1 and stays")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def hidden_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay. Null and empty texts stay as they are."""
    clean = docs.withColumn("text", secrets.without_secrets("text", secrets.fit_field(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the documents' words from their sources by weight; a document may come twice, or in part.

    Null and empty texts hold no words, so no mix takes them.
    """
    return mixing.mixed_documents(docs)


def piece_encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text as piece_ids, in place of a column of that name; null texts have none.

    Few words are remembered, as executors still hold earlier stages' memory.
    """
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        coded = pieces.piece_ids("text", file.read(), most_words=50_000)
    return docs.withColumn("piece_ids", coded["ids"])


STAGES = [
    ("language ID", known_languages),
    ("near duplicates", one_of_each_group),
    ("secrets", hidden_secrets),
    ("source mix", mixed_sources),
    ("piece encoding", piece_encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send the documents through all stages. Each stage's result is written before the next one reads it."""
    docs = read_any(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
