"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.keys import unused_name
from ordertally.session import run_folder
from ordertally.sources.tables import write_table

#: Links that a task reduces to a forest at a time.
FOREST_LINKS = 1_000_000
#: Each node with a smaller one that it is tied to.
FOREST = "u long, v long"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back: lineage ends there."""
    return write_table(df, run_folder(df.sparkSession, name))


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` written and read back with a number that no other row has, and the name of that new column."""
    name = unused_name(df, "_row")
    return saved(df.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node that the pairs tie to a smaller one, with the smallest it is tied to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while (root[i] != root[j]).any():
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    tied = root != np.arange(len(nodes))
    return nodes[tied], nodes[root[tied]]


def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forests of up to ``FOREST_LINKS`` links at a time."""
    held, count = [], 0

    def tied() -> pa.RecordBatch:
        u, v = forest(*(np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= FOREST_LINKS:
            yield tied()
            held, count = [], 0
    if count:
        yield tied()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node that has a link to another.

    Nodes are integers.  Tasks first reduce the links they hold to forests, so
    each link ties a node ``u`` to a smaller one ``v``.  Each round then moves
    links to the smallest node that ``v`` is tied to, and ties all that one node
    is tied to to the smallest of them, until every node is tied to one node only
    and that one to none.  No round makes more links than it was given, so hub
    nodes cost no more than their links.  NULL ends and self-links are ignored.
    """
    return joined(links.where(F.col(a) != F.col(b)).select(F.col(a).cast("long"), F.col(b).cast("long")).mapInArrow(forests, FOREST))


def joined(trees: DataFrame) -> DataFrame:
    """``components`` of links that tasks have already reduced to ``forests``."""
    edges = saved(trees.distinct(), "links")
    while True:
        tied = edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        above = tied.select(F.col("u").alias("v"), "m")
        if tied.where("n > 1").isEmpty() and edges.join(above, "v", "left_semi").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .union(edges.select("v", "v").distinct())
        moved = edges.join(above, "v", "left").select("u", F.coalesce("m", "v").alias("v")).distinct()
        least = moved.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(moved.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                                    F.col("m").alias("v")).distinct(), "links")


def in_block_pairs(df: DataFrame, key: str, blocks: str = "blocks") -> DataFrame:
    """Deals each row to pairs of blocks, so that any two rows of a group meet in one bounded block pair.

    A group is split into ``blocks`` blocks by a hash of ``key``.  Adds ``own``
    (the row's block) and the pair ``i`` <= ``j``; a group of one block is not copied.
    """
    own = F.pmod(F.xxhash64(key), F.col(blocks)).cast("int")
    return df.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))) \
        .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other")
