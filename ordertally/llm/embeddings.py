"""Find near-equal embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction at about the
median.  Vectors close to a split go to both sides, so near neighbours rarely
part, and several trees make it rarer still.  Within a leaf all pairs are
compared by exact cosine, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.components import components, in_block_pairs, saved

TREES = 8
#: Vectors of one label in a leaf, aimed at.  Fuller leaves are compared in blocks of ``BLOCK_ROWS``.
LEAF_ROWS, BLOCK_ROWS = 400, 1500
#: Vectors whose projection is within this share of its spread from a split go to both sides.
OVERLAP = 0.25
#: Vectors that split points are fitted to, at most; every vector is then placed and compared.
SAMPLE_ROWS = 10_000
#: Levels whose nodes have split points of their own; deeper levels share one each.
OWN_SPLITS = 7


class Tree(NamedTuple):
    """Directions (a column for each level), split points by level and node, and half-widths of the overlap."""

    directions: np.ndarray
    splits: list[np.ndarray]
    margins: np.ndarray


def grow_tree(sample: np.ndarray, depth: int, seed: int) -> Tree:
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(sample.shape[1], depth))
    directions /= np.linalg.norm(directions, axis=0)
    at = sample @ directions
    node, splits = np.zeros(len(sample), dtype=np.int64), []
    for level in range(depth):
        middle = np.median(at[:, level])
        if level < OWN_SPLITS:
            splits.append(np.array([np.median(at[node == i, level]) if (node == i).sum() > 8 else middle for i in range(1 << level)]))
            node = node * 2 + (at[:, level] > splits[-1][node])
        else:
            splits.append(np.array([middle]))
    return Tree(directions, splits, OVERLAP * at.std(axis=0))


def leaves_of(vectors: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) of each vector's leaves, one or more."""
    at = vectors @ tree.directions
    row, leaf = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
    for level, split in enumerate(tree.splits):
        off = at[row, level] - (split[leaf] if len(split) > 1 or level == 0 else split[0])
        left, right = off <= tree.margins[level], off > -tree.margins[level]
        row, leaf = np.append(row[left], row[right]), np.append(leaf[left] * 2, leaf[right] * 2 + 1)
    return row, leaf


def _place(forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(*t) for t in forest.value]
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.array(batch.column("unit").to_pylist(), dtype=np.float64)
            rows, leaves = zip(*(leaves_of(vectors, t) for t in trees))
            row = np.concatenate(rows)
            leaf = np.concatenate([x + (np.int64(i) << 48) for i, x in enumerate(leaves)])
            order = np.lexsort((leaf, row))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[order], np.arange(batch.num_rows + 1)), pa.int32()), pa.array(leaf[order]))
            yield batch.append_column("leaves", lists)
    return run


def _compare(least: float):
    def run(group: pa.Table) -> pa.Table:
        ids, copies, own = (group[c].to_numpy() for c in ("node", "copies", "own"))
        unit = np.array(group["unit"].to_pylist(), dtype=np.float64)
        linked = unit @ unit.T >= least
        if group["i"][0] != group["j"][0]:
            linked &= own[:, None] != own[None, :]
        np.fill_diagonal(linked, False)
        here, leaves = group["leaf"][0].as_py(), group["leaves"].to_pylist()
        earlier = [(r, x) for r, row in enumerate(leaves) for x in row if x < here]
        if earlier and linked.any():
            row, leaf = np.array(earlier).T
            _, place = np.unique(leaf, return_inverse=True)
            has = np.zeros((len(ids), place.max() + 1), dtype=np.float32)
            has[row, place] = 1
            linked &= has @ has.T == 0
        count = linked @ copies
        label = np.arange(len(ids))
        both = linked | np.eye(len(ids), dtype=bool)
        while True:
            new = np.where(both, label[None, :], len(ids)).min(axis=1)
            new = new[new]
            if (new == label).all():
                break
            label = new
        some = count > 0
        return pa.table({"node": ids[some], "links": count[some].astype(np.int64), "other": ids[label][some]})
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, key_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", trees: int = TREES) -> DataFrame:
    """Per vector: n_links (vectors of the same label found with cosine >= ``least``), component_id and kept.

    Vectors that are NULL, zero or hold NULL or non-finite components, or have
    no label, link with nothing; so do vectors of different lengths.  Equal
    vectors are one node, counted as often as they occur.  Keys are integers.
    """
    spark = vectors.sparkSession
    doubles = F.col(vector_col).cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    top = F.array_max(F.transform(doubles, F.abs))
    rows = vectors.select(F.col(key_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.when(finite & (top > 0), doubles).alias("v")) \
        .withColumn("group", F.when(F.col("v").isNotNull() & F.col("label").isNotNull(), F.xxhash64("label", F.size("v")))) \
        .withColumn("same", F.when(F.col("group").isNotNull(), F.struct("group", F.xxhash64("v").alias("a"), F.hash("v").alias("b"))))
    distinct = rows.where("same is not null").groupBy("same").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("v").alias("v"))
    scaled = F.transform("v", lambda x: x / F.array_max(F.transform("v", F.abs)))
    length = F.sqrt(F.aggregate("s", F.lit(0.0), lambda total, x: total + x * x))
    nodes = saved(distinct.withColumn("s", scaled).withColumn("n", length).select(
        "same", "node", "copies", F.transform("s", lambda x: x / F.col("n")).alias("unit")), "vectors")

    links = None
    for size, in nodes.select(F.size("unit")).distinct().collect():
        own = nodes.where(F.size("unit") == size)
        largest = own.groupBy("same.group").count().agg(F.max("count")).first()[0]
        depth = max(1, int(np.ceil(np.log(max(1, largest / LEAF_ROWS)) / np.log(1.65))))
        sample = np.array(own.orderBy(F.xxhash64("node")).select("unit").limit(SAMPLE_ROWS).toArrow()["unit"].to_pylist())
        forest = spark.sparkContext.broadcast([tuple(grow_tree(sample, depth, seed)) for seed in range(trees)])
        placed = own.select("same.group", "node", "copies", "unit").mapInArrow(
            _place(forest), "group long, node long, copies long, unit array<double>, leaves array<long>")
        dealt = placed.withColumn("leaf", F.explode("leaves"))
        full = placed.select("group", F.explode("leaves").alias("leaf")).groupBy("group", "leaf").count() \
            .where("count > 1").select("group", "leaf", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
        found = in_block_pairs(dealt.join(full, ["group", "leaf"]), "node").groupBy("group", "leaf", "i", "j") \
            .applyInArrow(_compare(least), "node long, links long, other long")
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select(F.col("id").alias(key_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = saved(links, "vector-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(links, "node", "other")
    summary = nodes.select("same", "node", "copies").join(counts, "node", "left").join(groups, "node", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return rows.join(summary, "same", "left").select(
        F.col("id").alias(key_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"))
