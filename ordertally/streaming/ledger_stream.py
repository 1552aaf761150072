"""Bookings ledger kept current from a stream of warehouse sales lines.

Sales line files arriving in a folder are read as a stream.  Each micro-batch
is turned into ledger entries (kept lines and dated reversals), and a
streaming de-duplication on a digest of the 44 ledger columns drops every
entry already in the ledger; its state lives in the checkpoint, sharded by
digest, so the dominant dealer account spreads evenly.  New rows go to Spark's
Parquet file sink, one folder per month.  The sink logs the files of each
finished micro-batch, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordertally.functions.rows import row_digest
from ordertally.operators.ledger import LEDGER_COLUMNS, ledger_entries
from ordertally.sources.schemas import schema_of
from ordertally.sources.tables import read_stream


def start_ledger_stream(spark: SparkSession, source_path: str, ledger_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the incremental ledger job over the sales line files under ``source_path``."""
    lines = read_stream(spark, source_path, "sales_details", max_files_per_trigger)
    entries = ledger_entries(lines).select(*LEDGER_COLUMNS)
    fresh = (entries.withColumn("_digest", row_digest(entries, LEDGER_COLUMNS))
             .dropDuplicates(["_digest"]))
    # a month's rows are gathered in a twelfth of the partitions, or else each task would write a file into every month
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 12)
    dealt = fresh.withColumns({"order_month": F.date_format("order_date", "yyyy-MM"), "_part": F.pmod(F.col("_digest.h1"), F.lit(parts))}) \
        .repartition("order_month", "_part").drop("_digest", "_part")
    writer = (dealt.writeStream.format("parquet").partitionBy("order_month").option("path", ledger_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger table kept by :func:`start_ledger_stream`, which must have been started once."""
    return spark.read.schema(ledger_schema()).parquet(ledger_path).select(*LEDGER_COLUMNS)


def ledger_schema() -> StructType:
    """The ledger's columns with their sales-line types."""
    lines = {f.name: f for f in schema_of("sales_details").fields}
    return StructType([lines[c] for c in LEDGER_COLUMNS])
