"""Web archives (WARC 1.1): write pages as records, and read records back by following their lengths.

Archives are written and read by Spark's own text source, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import broadcast_if_small, stored

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(digest: Column) -> Column:
    """Upper-case base32 of a hexadecimal SHA-1: five hexadecimal digits make four characters."""
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def with_roles(pages: DataFrame) -> DataFrame:
    """Add payload, digest and ``refers_to``: the largest page_id with the same payload, or null for that page itself.

    Only payloads that occur more than once are joined back, and those tables are narrow.
    """
    paged = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    paged = paged.withColumn("digest", F.sha1("payload")).withColumn("digest", base32(F.col("digest")))
    repeated = stored(paged.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
                      .filter("n > 1").select("digest", "kept"))
    return (paged.join(broadcast_if_small(repeated, repeated.count()), "digest", "left")
            .withColumn("refers_to", F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept"))))


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page (page_id, url, html) into gzipped archives in the new folder ``path``.

    A payload that occurs again is stored once, with the largest page_id; its other pages become revisit records
    that refer to it. Rows that repeat both page_id and payload are all responses. Null html is an empty payload.
    """
    rows = with_roles(pages)
    uri = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("null")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(BREAK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.lit("WARC-Record-ID: <"), uri(F.col("page_id")), F.lit(f">\r\nWARC-Date: {captured_at}\r\n"),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<"), uri(F.col("refers_to")), F.lit(">")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    (rows.select(record.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(path))


def header(head: Column, name: str) -> Column:
    """A header's value, or null."""
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def parsed(pieces: DataFrame) -> DataFrame:
    """Add what a record's text after the magic line, ``value``, says; lengths count bytes."""
    head, http, kind = F.col("head"), F.col("http"), F.lower(header(F.col("head"), "WARC-Type"))
    page = lambda name: F.regexp_extract(F.coalesce(header(head, name), F.lit("")), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return (pieces.withColumn("head", F.substring_index("value", BREAK, 1))
            .withColumn("begin", F.octet_length("head") + len(BREAK))
            .withColumn("length", header(head, "Content-Length").try_cast("int"))
            .withColumn("length", F.when(F.col("length") >= 0, F.col("length")))  # so every record leads forward
            .withColumn("declared", F.col("begin").cast("long") + F.col("length") + len(BREAK))
            .withColumn("record_type", kind)
            .withColumn("body", F.substring(F.col("value").cast("binary"), F.col("begin") + 1, F.col("length")))
            .withColumn("http", F.substring_index(F.col("body").cast("string"), BREAK, 1))
            .withColumn("payload", F.substring(F.col("body"), F.octet_length("http") + len(BREAK) + 1, F.col("length")))
            .withColumn("sha1", F.sha1("payload"))
            .withColumn("payload_digest", F.when(F.col("record_type") == "revisit", F.regexp_replace(
                header(head, "WARC-Payload-Digest"), "(?i)^sha1:", "")).otherwise(base32(F.col("sha1"))))
            .withColumn("payload_bytes", F.when(F.col("record_type") == "revisit", header(
                http, "Content-Length").try_cast("long")).otherwise(F.octet_length("payload").cast("long")))
            .withColumn("page_id", page("WARC-Record-ID")).withColumn("refers_to", page("WARC-Refers-To"))
            .withColumn("url", header(head, "WARC-Target-URI")))


RECORD = ("page_id", "refers_to", "record_type", "url", "payload_bytes", "payload_digest")


def reachable(pieces: DataFrame) -> DataFrame:
    """The pieces that a walk from the start of their archive reaches, each record leading to its successor.

    ``pieces`` has file, run, at and leads_to. Inside a run every piece leads to the next, so only the jumps between
    runs are followed: each round joins the jumps with themselves and doubles their reach.
    """
    jumps = pieces.filter("leads_to is not null").select("file", "run", F.col("leads_to").alias("at"))
    jumps = stored(jumps.join(pieces.select("file", "at", F.col("run").alias("to_run")), ["file", "at"])
                   .select("file", "run", "to_run", F.col("at").alias("entry")))
    entered = pieces.filter(F.col("at") == len(MAGIC)).select("file", "run", F.col("at").alias("entry"))
    while not jumps.isEmpty():
        further = (entered.select("file", "run").join(jumps, ["file", "run"])
                   .select("file", F.col("to_run").alias("run"), "entry"))
        entered = stored(entered.unionByName(further))
        onward = jumps.select("file", F.col("run").alias("to_run"), F.col("to_run").alias("next"), F.col("entry").alias("later"))
        jumps = stored(jumps.join(onward, ["file", "to_run"]).select(
            "file", "run", F.col("next").alias("to_run"), F.col("later").alias("entry")))
    return pieces.join(entered, ["file", "run"]).filter("at >= entry").drop("entry")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, refers_to, record_type, url, payload_bytes, payload_digest.

    Every magic line starts a candidate. A record's length names its successor, and only candidates on the
    chain from the start of the archive are records: magic lines inside payloads are not. A record that the
    end of its archive cuts off is left out, and so is what follows a broken header.
    """
    scan = (spark.read.option("lineSep", MAGIC).text(path)
            .select("value", F.col("_metadata.file_path").alias("file"),
                    F.struct(F.col("_metadata.file_block_start").alias("block"),
                             F.monotonically_increasing_id().alias("row")).alias("place")))
    # The text is kept too: places are numbered anew by every scan, so they only hold within this table.
    texts = stored(parsed(scan).select("file", "place", "declared", F.octet_length("value").cast("long").alias("bytes"),
                                       *RECORD, "value"))
    seen = texts.drop("value")
    order = Window.partitionBy("file").orderBy("place")
    size = F.col("bytes") + len(MAGIC)
    whole = F.coalesce(F.col("bytes") == F.col("declared"), F.lit(False))
    pieces = (seen.withColumn("at", F.sum(size).over(order) - size)
              .withColumn("whole", whole)
              .withColumn("follows", F.coalesce(F.lag("whole").over(order), F.lit(False)))
              .withColumn("run", F.sum(F.when(F.col("follows"), 0).otherwise(1)).over(order))
              .withColumn("leads_to", F.when(~F.col("whole"), F.col("at") + F.col("declared") + len(MAGIC))))
    pieces = stored(pieces)
    records = stored(reachable(pieces))
    broken = records.filter("not whole").select("file", "at", "declared")
    if broken.isEmpty():
        return records.filter("whole").select(*RECORD)
    # Payloads that hold the magic line lie in several pieces: put those together.
    owner = F.last(F.when(F.col("begins"), F.col("at")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    owned = (pieces.select("file", "place", "at")
             .join(records.select("file", "at", F.lit(True).alias("begins"), "declared"), ["file", "at"], "left")
             .withColumn("owner", owner).drop("declared", "begins")
             .join(broken.withColumnRenamed("at", "owner"), ["file", "owner"])
             .filter(F.col("at") < F.col("owner") + F.col("declared")))
    owned = stored(owned)
    joined = (texts.select("file", "place", "value").join(broadcast_if_small(owned, owned.count()), ["file", "place"])
              .groupBy("file", "owner", "declared")
              .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
              .select(F.array_join("parts.value", MAGIC).alias("value"), F.col("declared").alias("expected"))
              .filter(F.octet_length("value") == F.col("expected")))
    return records.filter("whole").select(*RECORD).unionByName(parsed(joined).select(*RECORD))
