"""Assign records to weighted shards by rendezvous hashing.

Every shard draws a score for every record key, and the highest score wins.
The draw depends on the key and the shard alone, so a new shard takes records
only into itself, and a changed weight moves only what that weight accounts for.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which each shard is numbered; their counts are all that is gathered.
SLOT_PARTS = 256


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0 on) with the highest score for ``key``; a shard of twice the weight gets twice the keys.

    A shard's number is its place in ``weights``; weight 0 takes a shard out of
    use without moving what others hold.  A NULL key is a key like any other.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    text = F.coalesce(key.cast("string"), F.lit("\0"))
    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), text), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))
    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(assigned: DataFrame, shard_col: str = "shard", key_col: str = "doc_id") -> DataFrame:
    """Adds ``slot``, a gapless number from 0 within each shard, in the order of parts and keys.

    A shard is numbered in parts, each offset by the counts of the parts before
    it, so no task sorts a whole shard.  Rows that repeat a key get slots of their own.
    """
    columns = assigned.columns
    parts = assigned.withColumn("_part", F.pmod(F.xxhash64(F.col(key_col).cast("string"), F.lit("slot")), F.lit(SLOT_PARTS)))
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy(shard_col, "_part").count() \
        .select(shard_col, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy(shard_col, "_part").orderBy(key_col)
    return parts.withColumn("_row", F.row_number().over(order)).join(counts, [shard_col, "_part"]) \
        .select(*columns, (F.col("_before") + F.col("_row") - 1).alias("slot"))


def write_shards(df: DataFrame, path: str, weights: list[float], key_col: str = "doc_id", rows_per_file: int = 1_000_000) -> None:
    """Write all rows to ``path``, a folder for each shard with files of at most ``rows_per_file`` rows.

    The path must be new.  Rows are dealt out by shard and key, so a shard is written by many tasks.
    """
    spread = ceil(len(weights) ** 0.5)
    keyed = df.withColumn("shard", rendezvous_shard(F.col(key_col), weights))
    keyed.repartition("shard", F.pmod(F.xxhash64(key_col), F.lit(spread))).write.option("maxRecordsPerFile", rows_per_file) \
        .partitionBy("shard").parquet(path)


def shard_plan(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Per document: size, text checksum, shard and slot among ``shards`` equal ones, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    assigned = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return with_slots(assigned).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
