"""Mixing of sources to target weights, in DataFrame functions only.

The words of every source form one stream that is cut into blocks of equal length. The mix is a list of
slots, dealt out over output shards; each slot takes one block of one source, looked up by its index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import broadcast_if_small, stored

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Documents that share one running sum, about; more documents make more sums, not longer ones.
DOCS_PER_SUM = 10_000
#: Slots that one task generates from one row.
SLOTS_PER_RANGE = 20_000
ROUNDS = 16


@dataclass(frozen=True)
class Plan:
    """How large the mix is and how it is cut."""

    weights: tuple[int, ...] = (3, 1, 2)  # by source in order of its name, null last, repeating
    share: float = 1.5                    # size of the mix, of all words there are
    most_repeats: int = 2                 # a source gives each of its words so many times at most
    block_words: int = 128
    shard_blocks: int = 4096
    seed: int = 17


def word_count(text: Column) -> Column:
    """Words in a text: runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """The place of ``index`` (0 to ``size`` - 1) in a pseudorandom permutation of those numbers.

    Swap-or-not shuffle: every round pairs the numbers x and k - x and swaps a pair if a hash of the
    pair says so. That is a permutation for any size, and each index is computed alone.
    """
    def swapped(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(i, *seed), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, other), i).bitwiseAND(1) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swapped)


def source_targets(sizes: DataFrame, plan: Plan) -> DataFrame:
    """One row per source: its words, target words, blocks and slots, and where its slots begin.

    The mix is shared out by weight; a source's target stops at ``most_repeats`` times its words and the excess
    is shared anew. That ends where all targets lie at the same level per weight, or at their limit below it.
    The table has one row per source, so its windows are short.
    """
    weights = F.array(*map(F.lit, plan.weights))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    s = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
         .withColumn("sid", F.row_number().over(order) - 1)
         .withColumn("weight", F.element_at(weights, (F.col("sid") % len(plan.weights) + 1).cast("int")))
         .withColumn("cap", F.col("source_size") * F.lit(float(plan.most_repeats))))
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), "sid")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    s = (s.withColumn("level", (F.sum("source_size").over(everything) * F.lit(plan.share)
                                - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
         .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(
             F.col("cap") / F.col("weight"), "sid", "level"))).over(everything)["level"])
         .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
         .withColumn("blocks", F.ceil(F.col("source_size") / plan.block_words))
         .withColumn("slots", F.when(F.col("source_size") > 0, F.least(
             F.round(F.col("target") / F.col("source_size") * F.col("blocks")),
             F.col("blocks") * plan.most_repeats)).otherwise(0).cast("long")))
    return (s.withColumn("first_slot", F.sum("slots").over(order) - F.col("slots"))
            .withColumn("all_slots", F.sum("slots").over(everything))
            .select("source", "sid", "source_size", "target", "blocks", "slots", "first_slot", "all_slots"))


def dealt_slots(sources: DataFrame, plan: Plan) -> DataFrame:
    """The mix: one row (shard, slot, sid, block) per slot.

    A permutation of all slots deals them out over the shards. The counts of a shard's sources are then what
    independent multinomial draws give, on the condition that over all shards every source meets its target.
    A source's n-th slot takes the n-th block of a permutation of its blocks, with a new one for each repeat.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_PER_RANGE).cast("long"))
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (sources.filter("slots > 0").select("*", F.explode(starts).alias("start"))
              .repartition(tasks, "sid", "start"))
    last = F.least(F.col("start") + SLOTS_PER_RANGE, F.col("slots")) - 1
    slots = (ranges.select("sid", "blocks", "all_slots", "first_slot", F.explode(F.sequence("start", last)).alias("n"))
             .select("sid", "blocks", "all_slots", (F.col("first_slot") + F.col("n")).alias("place"),
                     F.floor(F.col("n") / F.col("blocks")).alias("turn"), F.pmod("n", "blocks").alias("block")))
    slots = slots.select("sid", permuted(F.col("place"), F.col("all_slots"), F.lit(plan.seed)).alias("place"),
                         permuted(F.col("block"), F.col("blocks"), F.lit(plan.seed), F.col("sid"), F.col("turn"))
                         .alias("block"))
    # Written down, because their number can't be guessed from the few rows that they are made of.
    return stored(slots.select(F.floor(F.col("place") / plan.shard_blocks).alias("shard"),
                               F.pmod("place", F.lit(plan.shard_blocks)).alias("slot"), "sid", "block"))


def placed(docs: DataFrame, sources: DataFrame, sums: int) -> DataFrame:
    """Add ``sid`` and ``start``, the document's first word in its source's stream.

    A source's documents fall into many short running sums by a hash, so a source with most of the rows
    is no long task; the sums' own totals are then added up, one row each.
    """
    named = docs.join(broadcast_if_small(sources.select(F.col("source").alias("name"), "sid", "source_size", "target"),
                                         sources.count()), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    named = named.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(sums)))
    parts = named.groupBy("sid", "part").agg(F.sum("size").alias("words"))
    ahead = parts.select("sid", "part", (F.sum("words").over(Window.partitionBy("sid").orderBy("part"))
                                         - F.col("words")).alias("ahead"))
    inside = Window.partitionBy("sid", "part").orderBy("doc_id", "size", "key").rowsBetween(Window.unboundedPreceding, 0)
    running = named.withColumn("within", F.sum("size").over(inside) - F.col("size"))
    return (running.join(broadcast_if_small(ahead, sums * 64, 1_000_000), ["sid", "part"])
            .withColumn("start", F.col("ahead") + F.col("within")).drop("part", "ahead", "within"))


def taken_pieces(streams: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Join blocks by index: one row (sid, start, first, words, times) per document and block that the mix takes.

    ``first`` counts the document's words before the piece, ``times`` the slots that take the block.
    """
    times = slots.groupBy("sid", "block").agg(F.count("*").alias("times"))
    begin, end = F.col("start"), F.col("start") + F.col("size")
    spread = (streams.filter("size > 0")
              .select("sid", "start", "size", F.explode(F.sequence(F.floor(begin / block_words),
                                                                   F.floor((end - 1) / block_words))).alias("block")))
    low = F.greatest(begin, F.col("block") * block_words)
    high = F.least(end, (F.col("block") + 1) * block_words)
    return (spread.join(times, ["sid", "block"])
            .select("sid", "start", (low - begin).alias("first"), (high - low).alias("words"), "times"))


def _sized(docs: DataFrame, plan: Plan) -> tuple[DataFrame, DataFrame, int]:
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64("text").alias("key")))
    return sizes, stored(source_targets(sizes, plan)), 1 + sizes.count() // DOCS_PER_SUM


def mix_report(docs: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """One row (doc_id, size, source_size, target, taken) per document; ``taken`` counts repeats.

    ``docs`` has doc_id, text and source. Null texts have size 0. A rerun takes the same words. Rows that are
    equal in all three columns may swap their words, which cannot be told. An empty table gives no rows.
    """
    sizes, sources, sums = _sized(docs, plan)
    streams = stored(placed(sizes, sources, sums))
    taken = (taken_pieces(streams, dealt_slots(sources, plan), plan.block_words)
             .groupBy("sid", "start").agg(F.sum(F.col("words") * F.col("times")).alias("taken")))
    some = streams.filter("size > 0").join(taken, ["sid", "start"], "left")
    none = streams.filter("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return some.unionByName(none).select("doc_id", "size", "source_size", "target",
                                         F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, plan: Plan = Plan(block_words=2048)) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row per document and repeat that it takes part in.

    A document of which all words are taken keeps its text; of others the taken words stay, joined by a blank.
    ``n_chars``, where there is such a column, is counted anew. Documents without words are not part of a mix.
    """
    _, sources, sums = _sized(docs, plan)
    row = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("key"),
                      F.struct(*docs.columns).alias("row"))
    whole = placed(row, sources, sums).filter("size > 0")
    pieces = taken_pieces(whole.select("sid", "start", "size"), dealt_slots(sources, plan), plan.block_words)
    turns = F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))).alias("turn")
    runs = (pieces.select("sid", "start", "first", "words", turns).groupBy("sid", "start", "turn")
            .agg(F.sum("words").alias("n"), F.sort_array(F.collect_list(F.struct("first", "words"))).alias("runs")))
    words = F.split(F.trim(F.regexp_replace(F.col("row.text"), SPACE, " ")), " ")
    cut = F.array_join(F.flatten(F.transform("runs", lambda r: F.slice(
        F.col("split"), (r["first"] + 1).cast("int"), r["words"].cast("int")))), " ")
    out = (whole.join(runs, ["sid", "start"])
           .withColumn("split", F.when(F.col("n") < F.col("size"), words))
           .withColumn("text", F.when(F.col("n") < F.col("size"), cut).otherwise(F.col("row.text"))))
    renewed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*(renewed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
