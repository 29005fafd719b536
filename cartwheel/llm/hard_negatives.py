"""Mine hard negatives: rows of another label that score almost as high against an anchor as its best positives.

Both searches, for positives and for negatives, run Fagin's threshold algorithm over lists that sort a block of
candidates by each of their components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored
from cartwheel.llm.vectors import first_copies, matrix, top

#: Components of candidates, and of anchors, that one task compares.
CANDIDATE_VALUES = 1 << 20
ANCHOR_VALUES = 1 << 18
#: List entries that are read first; each further step reads twice as many.
FIRST_STEP = 16
#: Lengths beyond this, squared, could give scores that 64 bits don't hold.
LONGEST_SQUARED = float(1 << 62)


class SortedLists:
    """A block of candidates with one list of its rows per component, in ascending order of that component."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray) -> None:
        self.rows, self.ids = rows, ids
        self.order = np.argsort(rows, axis=0, kind="stable").T.astype(np.int32)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window of scores (lowest, highest), the ``k`` best allowed rows in it: row numbers and scores.

        Each list is read from the end that the anchor's sign favours, and every row met is scored at once. No
        unread row can score more than the threshold, the sum of what the lists' last read entries contribute. A
        window is done when the threshold is strictly below its k-th score, or below the window.
        """
        n = len(self.rows)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen = ~allowed
        found = [(np.zeros(0, np.int64), np.zeros(0, self.rows.dtype)) for _ in windows]
        depth, step = 0, FIRST_STEP if len(up) or len(down) else n  # every row scores 0 with an anchor of zeros
        while depth < n:
            to = min(n, depth + step)
            met = np.full(n, to == n)
            met[self.order[up, n - to:n - depth]] = True
            met[self.order[down, depth:to]] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            scores = self.rows[new] @ anchor
            threshold = (self.rows[self.order[up, n - to], up] @ anchor[up]
                         + self.rows[self.order[down, to - 1], down] @ anchor[down])
            done = True
            for i, (lowest, highest) in enumerate(windows):
                inside = (scores >= lowest) & (scores <= highest)
                places, held = (np.concatenate(pair) for pair in zip(found[i], (new[inside], scores[inside])))
                keep = top(held, self.ids[places], k)
                found[i] = places[keep], held[keep]
                done &= bool(threshold < lowest or (len(keep) == k and threshold < held[keep[-1]]))
            if done:
                break
            depth, step = to, step * 2
        return found


def exact_kind(rows: np.ndarray, anchors: np.ndarray) -> type:
    """Doubles where they hold every sum of products exactly, which is faster, and 64-bit integers elsewhere."""
    largest = np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * rows.shape[1]
    return np.float64 if largest < 2 ** 53 else np.int64


#: Gives, for an anchor's row in its table, whether candidates of the same label are wanted, and the windows.
Asked = Callable[[dict], tuple[bool, Iterable[tuple[int, int]]]]


def searched(rows: DataFrame, anchors: DataFrame, k: int, levels: int, asked: Asked) -> DataFrame:
    """The ``k`` best candidates of every anchor in each of its windows: anchor_id, window, vec_id, score.

    ``rows`` and ``anchors`` have vec_id, embedding, width and label. They meet in a grid of cells of
    bounded size, so that one task holds one cell however many rows share a label; of the cells' results only the
    best count.
    """
    values = lambda df: df.agg(F.sum("width")).first()[0] or 0
    n_blocks, n_parts = 1 + values(rows) // CANDIDATE_VALUES, 1 + values(anchors) // ANCHOR_VALUES
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    cell = ["width", "block", "part"]
    schema = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def within(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        ids, data, queries = left["vec_id"].to_numpy(), *(np.floor(matrix(t) * levels) for t in (left, right))
        _, labels = np.unique(np.concatenate([left["label"].to_numpy(), right["label"].to_numpy()]), return_inverse=True)
        labels, own_labels = labels[:len(ids)], labels[len(ids):]
        keep = first_copies(np.column_stack([data, labels]), ids, k + 1)
        kind = exact_kind(data, queries)
        lists, labels = SortedLists(data[keep].astype(kind), ids[keep]), labels[keep]
        out = []
        for anchor, query, label in zip(right.drop_columns(["embedding"]).to_pylist(), queries.astype(kind), own_labels):
            same, windows = asked(anchor)
            allowed = ((labels == label) == same) & (lists.ids != anchor["vec_id"])
            for i, (places, scores) in enumerate(lists.best(query, allowed, list(windows), k)):
                out.append((np.full(len(places), anchor["vec_id"]), np.full(len(places), i), lists.ids[places], scores))
        return pa.table([pa.array(np.concatenate(c).astype(np.int64)).cast(f.type) for c, f in zip(zip(*out), schema)],
                        schema=schema) if out else schema.empty_table()

    dealt = rows.select("*", own(n_blocks).alias("block"), every(n_parts).alias("part"))
    asking = anchors.select("*", every(n_blocks).alias("block"), own(n_parts).alias("part"))
    found = (dealt.groupBy(*cell).cogroup(asking.groupBy(*cell))
             .applyInArrow(within, "anchor_id long, window int, vec_id long, score long"))
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   lowest: int = 80, highest: int = 100, levels: int = 256) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels in a window below the positive.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` says which rows are anchors. A component x counts as
    floor(``levels`` * x), and a row's score is its integer inner product with the anchor; higher scores come first,
    ties go to the smaller vec_id. Positives are the first ``positives`` other rows of the anchor's label. Negatives
    of a positive are the first ``negatives`` rows of other labels that score from ``lowest`` to ``highest`` percent of it.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score; fewer rows where fewer exist.
    Rows with a null vec_id or label take no part, nor do vectors that are null, empty, hold null or non-finite
    components, or are so long that scores leave 64 bits. Of rows that repeat a vec_id, the smallest counts.
    Vectors meet others of their own width only.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    longest = lambda total, x: total + (F.abs(x) * levels + 1) * (F.abs(x) * levels + 1)
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
            .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
            .filter(F.aggregate("embedding", F.lit(0.0), longest) < LONGEST_SQUARED)
            .groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("row"))
            .select("vec_id", "row.*").withColumn("width", F.size("embedding")))
    rows = stored(rows)
    anchors = rows.filter(is_anchor)
    anything = (-(1 << 62), 1 << 62)
    near = stored(searched(rows, anchors, positives, levels, lambda anchor: (True, [anything])))
    scores = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near"))
    scores = scores.select(F.col("anchor_id").alias("vec_id"), F.col("near.score").alias("scores"))
    asking = stored(anchors.join(scores, "vec_id"))
    below = lambda anchor: (False, [(-(-lowest * s // 100), highest * s // 100) for s in anchor["scores"]])
    found = searched(rows, asking, negatives, levels, below)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return (found.join(pairs, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
