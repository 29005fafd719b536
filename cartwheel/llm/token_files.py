"""Token-id files: tokenize documents, write their ids compressed in document order, and read them back."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cartwheel.llm import rans
from cartwheel.llm.common import stored
from cartwheel.llm.word_ids import WordMemo

#: Ids that share one frequency table, about; a longer document has a table of its own.
SEGMENT_IDS = 1 << 22
#: Every segment ends with this byte, which Spark's text writer puts between its lines.
END = "\n"
HEAD = struct.Struct("<4sII")
MAGIC = b"IDS1"
#: Of each document: its id, whether that is known, and its number of ids.
DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("ids", "<u4")])

#: Bytes of Latin-1 texts in which the tokenizer's split is the pattern below.
PLAIN = bytes([9, 10, 13, *range(32, 127), *(c for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))])
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


class WordTokenizer:
    """Ids of single lower-case words by a tokenizer whose pre-tokens never cross white space."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts = WordMemo(self.encode_parts, 1_000_000)
        self.memo = WordMemo(lambda words: self.parts.ids(list(map(PARTS.findall, words))), 500_000)

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ask the tokenizer's model for the ids of parts that need no further split."""
        ids: list[int] = []
        counts, tokenize = [], self.tokenizer.model.tokenize
        for part in parts:
            tokens = tokenize(part if part.isascii() else self.bytes.pre_tokenize_str(part)[0][0])
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return np.array(ids, np.int32), np.array(counts, np.int64)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer and its memory of words, kept for as long as a Python worker lives."""
    return WordTokenizer(path)


def words_of(text: str) -> list[str] | None:
    """The words of a text, or None if it holds characters or special tokens that only the tokenizer itself can judge."""
    try:
        data = text.encode("latin-1")
    except UnicodeEncodeError:
        return None
    return None if "<|" in text or data.translate(None, PLAIN) else text.lower().split()


def token_ids(texts: list[str], path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, ``end_id`` after each text, and the number of ids of each."""
    words_only = word_tokenizer(path)
    words = [words_of(text) for text in texts]
    ids, counts = words_only.memo.ids([w or [] for w in words])
    rest = [i for i, w in enumerate(words) if w is None]
    bounds = np.append(0, np.cumsum(counts))
    parts = [x for i in range(len(texts)) for x in (ids[bounds[i]:bounds[i + 1]], [end_id])]
    for i in rest:
        parts[2 * i] = np.asarray(words_only.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.int32)
        counts[i] = len(parts[2 * i])
    return np.concatenate(parts).astype(np.uint32) if parts else np.zeros(0, np.uint32), counts + 1


def segment(doc_ids: list[pa.Array], counts: list[np.ndarray], ids: list[np.ndarray]) -> bytes:
    """One segment: the list of its documents and their packed ids."""
    column = pa.chunked_array(doc_ids, pa.int64()).combine_chunks()
    listed = np.zeros(len(column), DOCUMENT)
    listed["doc_id"], listed["known"] = column.fill_null(0).to_numpy(), column.is_valid().to_numpy(zero_copy_only=False)
    listed["ids"] = np.concatenate(counts)
    documents, packed = zlib.compress(listed.tobytes(), 1), rans.pack(np.concatenate(ids))
    return HEAD.pack(MAGIC, len(documents), len(packed)) + documents + packed


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, files: int | None = None) -> None:
    """Write the ids of every whole text of ``docs`` (doc_id, text) to the new folder ``path``.

    Files follow each other in ascending order of doc_id, and so do the documents in them; null ids come first.
    Null texts are empty: they have the end id alone. ``files`` is a wish; the default is the session's number of
    shuffle partitions.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                ids, counts = token_ids([t or "" for t in part["text"].to_pylist()], tokenizer, end_id)
                for kept, new in zip(held, (part["doc_id"], counts, ids)):
                    kept.append(new)
                size += len(ids)
                if size >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([segment(*held)], pa.binary())], ["value"])
                    held, size = ([], [], []), 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([segment(*held)], pa.binary())], ["value"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Borders from the ids alone: Spark's own range partitioning would read all texts once more to sample them.
    borders = rows.select(F.percentile_approx("doc_id", [i / files for i in range(1, files)] or [0.5], 10 * files)).first()[0]
    place = F.lit(0)
    if files > 1 and borders:
        below = F.filter(F.lit(sorted(set(borders))), lambda border: border < F.col("doc_id"))
        place = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.size(below)), F.lit(0))
    dealt = rows.repartitionById(files, place.cast("int"))
    (dealt.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text").mapInArrow(write, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", END).text(path))


def documents_in(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per segment of a file, its list of documents and its ids."""
    view, at = memoryview(data), 0
    while at < len(view):
        magic, listed, packed = HEAD.unpack_from(view, at)
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        at += HEAD.size
        yield (np.frombuffer(zlib.decompress(view[at:at + listed]), DOCUMENT),
               rans.unpack(view[at + listed:at + listed + packed]))
        at += listed + packed + len(END)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document in the files: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before it. A damaged block raises an error.
    """
    columns = {"place": pa.int64(), "doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()}
    schema = pa.schema(list(columns.items()) + ([("ids", pa.list_(pa.int32()))] if with_ids else []))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, content in zip(batch["place"].to_pylist(), batch["content"]):
                offset = 0
                for listed, ids in documents_in(content.as_buffer()):
                    ends = np.cumsum(listed["ids"], dtype=np.int64)
                    data = memoryview(ids.astype("<u4").tobytes())
                    begins = ends - listed["ids"]
                    crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                    out = [pa.array(np.full(len(ends), place)), pa.array(listed["doc_id"], mask=listed["known"] == 0),
                           pa.array(begins + offset), pa.array(listed["ids"].astype(np.int64)), pa.array(crc, pa.int64())]
                    if with_ids:
                        out.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                                            pa.array(ids.astype(np.int32))))
                    yield pa.RecordBatch.from_arrays(out, schema=schema)
                    offset += len(ids)

    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("long")
    kinds = "place long, doc_id long, offset long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    files = spark.read.format("binaryFile").load(path).select(number.alias("place"), "content")
    return with_starts(files.mapInArrow(read, kinds))


def with_starts(found: DataFrame) -> DataFrame:
    """Turn offsets inside files into offsets over all files, from one total per file."""
    found = stored(found)
    totals = found.groupBy("place").agg(F.sum("n_tokens").alias("n"))
    ahead = totals.select("place", (F.sum("n").over(Window.orderBy("place")) - F.col("n")).alias("ahead"))
    return (found.join(F.broadcast(ahead), "place").withColumn("start", F.col("ahead") + F.col("offset"))
            .select("doc_id", "start", "n_tokens", "ids_crc32", *(["ids"] if "ids" in found.columns else [])))
