"""Door sample orders: lines with contact, billing and shipping columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.literals import as_datetime, ts_lit

SAMPLE_SOURCE = "Web"

# Header columns carried on every sample line, in output order.
HEADER_COLUMNS = [
    "email", "phone", "alt_phone",
    "bill_first_name", "bill_last_name", "bill_address", "bill_apt_suite", "bill_city", "bill_state", "bill_zip",
    "ship_first_name", "ship_last_name", "ship_address", "ship_apt_suite", "ship_city", "ship_state", "ship_zip",
    "total_price", "tax", "freight_cost", "discount_total",
]


def sample_order_lines(sample_detail: DataFrame, sample_header: DataFrame, since: dt.datetime | str,
                       as_of: dt.datetime | str) -> DataFrame:
    """Sample lines whose header was created in ``[since, as_of - 24h)``, oldest header first.

    ``sample_detail`` has id, order_id, line_number, sku, part_category,
    quantity, price and create_date; ``sample_header`` has order_id,
    create_date, update_date and the contact, billing and shipping columns.
    Style and finish are not recorded for samples and come out NULL.
    """
    until = as_datetime(as_of) - dt.timedelta(days=1)
    h = sample_header.filter((F.col("create_date") >= ts_lit(since)) & (F.col("create_date") < ts_lit(until))) \
        .alias("h")
    d = sample_detail.alias("d")
    joined = d.join(h, F.col("d.order_id") == F.col("h.order_id"))
    return joined.select(
        F.lit(SAMPLE_SOURCE).alias("source"), "d.id", "d.order_id", "d.line_number", "d.sku",
        F.lit(None).cast("string").alias("style"), F.lit(None).cast("string").alias("finish"),
        "d.part_category", "d.quantity", "d.price", F.col("d.create_date").alias("line_create_date"),
        F.col("h.create_date").alias("header_create_date"), F.col("h.update_date").alias("header_update_date"),
        F.col("h.order_id").alias("header_order_id"), *[F.col(f"h.{c}") for c in HEADER_COLUMNS],
    ).orderBy("header_create_date")
