"""Reading and writing the order-to-cash tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reads use the
declared schema, so a scan of a few columns reads only those column chunks and
filters reach the Parquet row-group statistics.  Writes go to a path the caller
names and are read back, so a written table cuts the lineage of what follows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.sources.schemas import SCHEMAS, schema_of


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` with its declared schema (or the file's, if undeclared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    By default the write fails if ``path`` already holds data, so nothing of
    the caller's is replaced; ``mode="append"`` adds to an existing table.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _dealt(keyed: DataFrame, folders: list[str], distinct: bool) -> DataFrame:
    """Rows gathered by the folder they go to, in one shuffle, which also serves to drop repeated rows.

    A folder's rows are split by a hash of the whole row, so repeats meet and a
    large month has many tasks.  A twelfth of the shuffle partitions for each
    month keeps all of them busy from a year of data on, with few files each.
    """
    if not distinct:
        return keyed.hint("rebalance", *folders)
    parts = max(1, int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 12)
    part = F.pmod(F.xxhash64(*[F.col(c) for c in keyed.columns]), F.lit(parts))
    return keyed.withColumn("_part", part).repartition(*folders, "_part").distinct().drop("_part")


def write_monthly_table(df: DataFrame, path: str, date_col: str, mode: str = "errorifexists",
                        distinct: bool = False) -> DataFrame:
    """Write ``df`` partitioned by the month of ``date_col`` and return it read back.

    Readers filtering on the date prune whole month folders.  The month is a
    derived folder key only; the table read back has exactly ``df``'s
    columns, in order.  Rows with no date go to the NULL month folder.  A
    rebalance by month lets AQE write few, evenly sized files per month: it
    splits a month too large for one task and merges small ones.  With
    ``distinct``, repeated rows are written once.
    """
    columns = df.columns
    keyed = df.withColumn("order_month", F.date_format(F.col(date_col), "yyyy-MM"))
    _dealt(keyed, ["order_month"], distinct).write.mode(mode).partitionBy("order_month").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*columns)


def write_load(tagged: DataFrame, path: str, rule_col: str, date_col: str,
               distinct: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected rows of a load in one job; return both read back.

    Rows with ``rule_col`` NULL go to ``<path>/load_status=accepted`` split by
    the month of ``date_col``; the others, with their failed rule, to
    ``<path>/load_status=rejected``.  One scan and one write serve both, and
    either may be empty.  With ``distinct``, repeated rows are written once.
    """
    columns = [c for c in tagged.columns if c != rule_col]
    status = F.when(F.col(rule_col).isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    month = F.when(F.col(rule_col).isNull(), F.date_format(F.col(date_col), "yyyy-MM"))
    keyed = tagged.withColumn("load_status", status).withColumn("order_month", month)
    _dealt(keyed, ["load_status", "order_month"], distinct).write.mode("errorifexists").partitionBy("load_status", "order_month").parquet(path)
    written = tagged.sparkSession.read.schema(keyed.schema).parquet(path)
    accepted = written.filter(F.col("load_status") == "accepted").select(*columns)
    return accepted, written.filter(F.col("load_status") == "rejected").select(*columns, rule_col)


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files of one table.

    ``path`` is a folder that receives the table's files, or one Parquet
    file, in which case its folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(jpath):
        reader = reader.option("pathGlobFilter", jpath.getName())
        return reader.parquet(jpath.getParent().toString())
    return reader.parquet(path)
