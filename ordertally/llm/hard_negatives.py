"""Mine hard negatives: for an anchor and each of its positives, the best rows of other labels within a window of scores.

Rows are packed into an R-tree by sorting and tiling: by label, then in slabs of
equal counts along the widest coordinates, so that consecutive rows share a
tight box.  The least and greatest value of each coordinate in a box bound its
inner products with an anchor.  Boxes are opened best first.  Those outside the
window of scores, or strictly below the worst row still wanted, stay closed.  In
the end every row is scored or ruled out, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.llm.components import saved

#: Rows in a box.
BOX_ROWS = 256
#: Anchors that each pass over the packed rows serves; they are sent to all tasks.
ANCHORS = 50_000
#: Steps from which on a component is too large for exact scores in 64 bits, for vectors of up to 65,536 components.
LARGEST = 2 ** 20
#: Columns of scored rows and of the result.
SCORED = "anchor long, place long, id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
#: More than any score.
UNBOUNDED = 2 ** 58
#: Levels of slabs before the last sort, and the most slabs a slab is cut into.
SLAB_LEVELS, SLABS = 2, 200


class Anchors(NamedTuple):
    """Vectors, keys and labels of some anchors, and the windows of scores that each asks for."""

    vectors: np.ndarray
    keys: np.ndarray
    labels: np.ndarray
    least: np.ndarray
    most: np.ndarray


class Boxes:
    """Packed rows in boxes of ``BOX_ROWS``, of which the last is filled up with rows that never count."""

    def __init__(self, vectors: np.ndarray, keys: np.ndarray, labels: np.ndarray):
        n, size = vectors.shape
        filled = -(-n // BOX_ROWS) * BOX_ROWS
        self.real = np.arange(filled).reshape(-1, BOX_ROWS) < n
        at = np.minimum(np.arange(filled), n - 1).reshape(-1, BOX_ROWS)
        self.vectors, self.keys, self.labels = vectors[at], keys[at], labels[at]
        self.low, self.high = self.vectors.min(axis=1), self.vectors.max(axis=1)
        self.pure = (self.labels == self.labels[:, :1]).all(axis=1)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each anchor can have in each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def may_hold(self, label: int, same: bool) -> np.ndarray:
        """Boxes that may hold rows of the label, or of others if not ``same``."""
        return ~self.pure | ((self.labels[:, 0] == label) == same)


class Best:
    """The best ``count`` rows seen for one window of scores, best first; ties go to the smaller key."""

    def __init__(self, least: int, most: int, count: int):
        self.floor, self.most, self.count = least, most, count
        self.scores, self.keys = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        fits = (scores >= self.floor) & (scores <= self.most)
        if fits.any():
            scores, keys = np.append(self.scores, scores[fits]).astype(np.int64), np.append(self.keys, keys[fits])
            order = np.lexsort((keys, -scores))[:self.count]
            self.scores, self.keys = scores[order], keys[order]
            if len(order) == self.count:
                self.floor = max(self.floor, int(self.scores[-1]))


def search(boxes: Boxes, anchors: Anchors, found: list[list[Best]], same_label: bool) -> None:
    """Offers the rows of all boxes to the windows of each anchor, boxes with the highest bound first."""
    low, high = boxes.bounds(anchors.vectors)
    for a, windows in enumerate(found):
        label = anchors.labels[a]
        queue = np.flatnonzero(boxes.may_hold(label, same_label))
        queue = queue[np.argsort(-high[a, queue], kind="stable")]
        taken, step = 0, 1
        while taken < len(queue):
            opened = queue[taken:taken + step]
            taken, step = taken + step, 2 * step
            if high[a, opened[0]] < min(w.floor for w in windows):
                break
            wanted = np.zeros(len(opened), dtype=bool)
            for w in windows:
                wanted |= (high[a, opened] >= w.floor) & (low[a, opened] <= w.most)
            opened = opened[wanted]
            if not len(opened):
                continue
            usable = boxes.real[opened] & ((boxes.labels[opened] == label) == same_label) & (boxes.keys[opened] != anchors.keys[a])
            scores, keys = (boxes.vectors[opened] @ anchors.vectors[a])[usable], boxes.keys[opened][usable]
            for w in windows:
                w.add(scores, keys)


def exact_type(greatest: float) -> type:
    """The number type that computes whole scores of up to ``greatest`` exactly and fastest."""
    return np.float32 if greatest < 2 ** 24 else np.float64 if greatest < 2 ** 53 else np.int64


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _search(shared, count: int, same_label: bool, kind: type):
    """Searches the packed rows of a task for all anchors, and returns the best rows of each window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(*shared.value)
        found = [[Best(least, most, count) for least, most in zip(*ends)] for ends in zip(anchors.least, anchors.most)]
        for batch in batches:
            if batch.num_rows:
                search(Boxes(_matrix(batch.column("v"), kind), batch.column("id").to_numpy(), batch.column("label").to_numpy()), anchors, found, same_label)
        rows = [(anchors.keys[a], i, key, score) for a, windows in enumerate(found) for i, w in enumerate(windows)
                for key, score in zip(w.keys.tolist(), w.scores.tolist())]
        for start in range(0, len(rows), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[start:start + 100_000])], ["anchor", "place", "id", "score"])
    return run


def packed(rows: DataFrame, widest: list[int]) -> DataFrame:
    """``rows`` (id, label, v) in the order of their boxes, written to a table.

    ``widest`` names the coordinates to cut along.  Split points come from Spark's
    approximate percentiles, a few per slab.  How rows fall into boxes changes
    what is opened, never what is found.
    """
    count, labels = rows.agg(F.count("*"), F.approx_count_distinct("label")).first()
    slabs = min(SLABS, max(1, round((count / max(1, labels) / BOX_ROWS) ** (1 / (SLAB_LEVELS + 1)))))
    by = ["label"]
    for at in widest[:SLAB_LEVELS] if slabs > 1 else []:
        x = F.col("v")[at]
        cuts = rows.groupBy(*by).agg(F.percentile_approx(x, [i / slabs for i in range(1, slabs)], 1000).alias("cuts"))
        rows = rows.join(cuts, by).withColumn(f"slab{at}", F.size(F.filter("cuts", lambda cut, x=x: cut < x))).drop("cuts")
        by.append(f"slab{at}")
    order = [*by, F.col("v")[widest[-1]], F.col("id")]
    return saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "label", "v"), "packed")


def best_rows(index: DataFrame, anchors: DataFrame, count: int, same_label: bool, kind: type) -> DataFrame:
    """anchor, place, id, score and rank of the best ``count`` rows for each window of each anchor.

    ``anchors`` has id, label, v and the ends of its windows, ``least`` and ``most``.
    """
    context, found = index.sparkSession.sparkContext, []
    parts = max(1, -(-anchors.count() // ANCHORS))
    for part in range(parts):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().combine_chunks()
        if block.num_rows:
            ends = [[[int(x) for x in row] for row in block[c].to_pylist()] for c in ("least", "most")]
            shared = context.broadcast((_matrix(block["v"].combine_chunks(), kind), block["id"].to_numpy(), block["label"].to_numpy(), *ends))
            found.append(saved(index.mapInArrow(_search(shared, count, same_label, kind), SCORED), "scored"))
            shared.destroy()
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    scored = reduce(DataFrame.union, found) if found else index.sparkSession.createDataFrame([], SCORED)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, steps: int = 256,
                        key_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of hard negatives.

    Components are rounded down to whole ``1 / steps``, and scores are inner
    products of these whole numbers.  An anchor's positives are the ``positives``
    best other rows of its label.  For each positive, its negatives are the best
    rows of other labels that score from ``least_percent`` percent of the
    positive's score up to that score.  Among equal scores smaller keys come first.

    Rows take no part if their key or label is NULL, or their vector is NULL or
    empty or has a component that is NULL, not finite or ``LARGEST`` steps or more.
    Vectors are compared with those of the same number of components.  Keys are
    integers; rows with an anchor's own key are not its partners.  Of rows that
    share label and vector, only those that can be among the best are searched.
    """
    doubles = F.col(vector_col).cast("array<double>")
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * steps < LARGEST))
    rows = saved(vectors.where(F.col(key_col).isNotNull() & F.col(label_col).isNotNull() & usable & (F.size(vector_col) > 0)).select(
        F.col(key_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
        F.transform(doubles, lambda x: F.floor(x * steps).cast("int")).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    alike = Window.partitionBy("label", F.xxhash64("v"), F.hash("v")).orderBy("id")
    first = rows.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= max(positives, negatives) + 1).select("id", "label", "v")
    mined = [_mine(first.where(F.size("v") == size), rows.where((F.size("v") == size) & F.col("is_anchor")), positives, negatives, least_percent)
             for size, in rows.where("is_anchor").select(F.size("v")).distinct().collect()]
    return reduce(DataFrame.union, mined) if mined else vectors.sparkSession.createDataFrame([], MINED)


def _mine(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """``mine_hard_negatives`` for rows (id, label, v) whose vectors have the same number of components."""
    spread = rows.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(F.var_pop("x").alias("width"), F.max(F.abs("x")).alias("top"))         .orderBy(F.desc("width"), "at").collect()
    kind = exact_type(sum(r.top ** 2 for r in spread))
    index = packed(rows, [r.at for r in spread[:SLAB_LEVELS + 1]])
    anchors = anchors.select("id", "label", "v")
    everything = anchors.withColumn("least", F.array(F.lit(-UNBOUNDED))).withColumn("most", F.array(F.lit(UNBOUNDED)))
    near = saved(best_rows(index, everything, positives, True, kind).select(
        F.col("anchor").alias("anchor_id"), (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    lowest = F.expr(f"({least_percent} * positive_score + 99) div 100")
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", "positive_score", lowest.alias("lowest")))).alias("w"))
    asking = anchors.join(windows.select("id", F.col("w.lowest").alias("least"), F.col("w.positive_score").alias("most")), "id")
    far = best_rows(index, asking, negatives, False, kind).select(F.col("anchor").alias("anchor_id"), "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return far.join(near, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
