"""Running checkout total per calendar day over checkouts read as a stream.

The stream appends the date and the eight money terms of each checkout.  Totals
are summed up when read, so a checkout that arrives weeks late still lands in
its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordertally.functions.money import TOTAL8_TERMS, summed_total
from ordertally.sources.schemas import schema_of
from ordertally.sources.tables import read_stream
from ordertally.streaming.appends import read_appended, start_append

KEPT_COLUMNS = ["create_date", *(name for name, _ in TOTAL8_TERMS)]


def start_daily_total_stream(spark: SparkSession, source_path: str, target_path: str, checkpoint_path: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the per-day total job over the checkout files under ``source_path``."""
    rows = read_stream(spark, source_path, "sold_order", max_files_per_trigger).select(*KEPT_COLUMNS)
    return start_append(rows, target_path, checkpoint_path, available_now)


def read_daily_totals(spark: SparkSession, target_path: str) -> DataFrame:
    """Per day, the total of all checkouts that have arrived and their number."""
    types = {field.name: field for field in schema_of("sold_order").fields}
    rows = read_appended(spark, target_path, StructType([types[c] for c in KEPT_COLUMNS]))
    return rows.groupBy(F.to_date("create_date").alias("date")).agg(summed_total().alias("web_order_daily_total"), F.count("*").alias("checkouts"))
