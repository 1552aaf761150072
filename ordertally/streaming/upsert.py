"""Current web orders from batches of changed order rows.

Batches are only ever appended.  The current row of an order is chosen when the
table is read: that with the greatest ``update_date`` (NULL counts as earliest),
and among rows tied on it the one from the latest batch.  A batch that arrives
again adds rows that change no choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertally.functions.rows import row_digest
from ordertally.sources.schemas import columns_of, schema_of
from ordertally.sources.tables import read_stream
from ordertally.streaming.appends import BATCH, append_batch, read_appended, start_append

WEB_ORDER_COLUMNS = columns_of("web_order")


def current_orders(changes: DataFrame) -> DataFrame:
    """The row that counts for each order among all its changes; the digest settles ties within a batch."""
    rank = F.struct(F.col("update_date").isNotNull(), "update_date", BATCH, row_digest(changes, WEB_ORDER_COLUMNS))
    latest = changes.groupBy("order_id").agg(F.max_by(F.struct(*WEB_ORDER_COLUMNS), rank).alias("row"))
    return latest.select(*[F.col(f"row.{c}").alias(c) for c in WEB_ORDER_COLUMNS])


def merge_web_orders(target_path: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Add one batch of web order rows and return the current orders."""
    append_batch(batch.select(*WEB_ORDER_COLUMNS), target_path, batch_id)
    return read_current_orders(batch.sparkSession, target_path)


def read_current_orders(spark: SparkSession, target_path: str) -> DataFrame:
    """The current row of every order; no rows before the first batch."""
    return current_orders(read_appended(spark, target_path, schema_of("web_order")))


def start_web_order_upsert(spark: SparkSession, source_path: str, target_path: str, checkpoint_path: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start appending web order files that arrive under ``source_path`` to the target."""
    rows = read_stream(spark, source_path, "web_order", max_files_per_trigger).select(*WEB_ORDER_COLUMNS)
    return start_append(rows, target_path, checkpoint_path, available_now)
