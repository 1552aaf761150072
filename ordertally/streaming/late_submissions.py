"""Alerts on active web orders that are not submitted to the back office in time.

Orders and submissions are read as two streams, in any order.  Either may be
weeks late, so no watermark drops any.  Both are appended as they come, and the
alerts follow from all rows that have arrived.  A timely submission that comes in
late therefore withdraws its order's alert, and a batch that arrives again
changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordertally.functions.literals import as_datetime, ts_lit
from ordertally.sources.schemas import schema_of
from ordertally.sources.tables import read_stream
from ordertally.streaming.appends import read_appended, start_append
from ordertally.streaming.upsert import read_current_orders, start_web_order_upsert

#: Orders in these statuses need no submission.
NOT_WATCHED = ["D", "O", "Q", "AN", "AH", "A1", "A2"]
SUBMISSION_COLUMNS = ["document_number", "submitted_at"]


def late_submissions(orders: DataFrame, submissions: DataFrame, as_of: dt.datetime | str, hours: int = 72) -> DataFrame:
    """Watched orders whose first submission is ``missing``, or ``late`` by more than ``hours`` after they were entered."""
    limit = dt.timedelta(hours=hours)
    watched = orders.where((F.col("create_date") < ts_lit(as_datetime(as_of) - limit)) & ~F.col("order_status").isin(NOT_WATCHED)) \
        .select("order_id", "order_number", "create_date")
    first = submissions.join(watched, F.col("document_number") == F.col("order_number"), "left_semi") \
        .groupBy(F.col("document_number").alias("order_number")).agg(F.min("submitted_at").alias("first_submitted_at"))
    at = F.col("first_submitted_at")
    return watched.join(first, "order_number", "left").where(at.isNull() | (at > F.col("create_date") + F.lit(limit))) \
        .select("order_id", "order_number", "create_date", "first_submitted_at", F.when(at.isNull(), "missing").otherwise("late").alias("alert"))


def start_late_submission_streams(spark: SparkSession, orders_path: str, submissions_path: str, folder: str,
                                  max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start reading both streams; rows and checkpoints are kept under ``folder``."""
    lines = read_stream(spark, submissions_path, "order_details", max_files_per_trigger).select(*SUBMISSION_COLUMNS)
    return [start_web_order_upsert(spark, orders_path, f"{folder}/orders", f"{folder}/orders-checkpoint", max_files_per_trigger, available_now),
            start_append(lines, f"{folder}/submissions", f"{folder}/submissions-checkpoint", available_now)]


def read_late_submissions(spark: SparkSession, folder: str, as_of: dt.datetime | str, hours: int = 72) -> DataFrame:
    """The alerts that hold for all rows that have arrived."""
    types = {field.name: field for field in schema_of("order_details").fields}
    submissions = read_appended(spark, f"{folder}/submissions", StructType([types[c] for c in SUBMISSION_COLUMNS]))
    return late_submissions(read_current_orders(spark, f"{folder}/orders"), submissions, as_of, hours)


LATE_SUBMISSION_ALERTS_SQL = """
WITH s AS (SELECT document_number, min(submitted_at) AS first_submitted_at FROM order_details GROUP BY 1)
SELECT order_id, order_number, create_date, first_submitted_at, CASE WHEN first_submitted_at IS NULL THEN 'missing' ELSE 'late' END AS alert
FROM web_order LEFT JOIN s ON document_number = order_number
WHERE create_date + INTERVAL 72 HOUR < TIMESTAMP '2018-06-15' AND order_status NOT IN ('D', 'O', 'Q', 'AN', 'AH', 'A1', 'A2')
  AND (first_submitted_at IS NULL OR first_submitted_at > create_date + INTERVAL 72 HOUR)
"""
