"""Written tables read back exactly as written."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ordertally.operators import feed, ledger
from ordertally.sources.tables import read_table, write_load, write_monthly_table


def _same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_monthly_table_round_trip(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "sales_details")
    back = write_monthly_table(lines, os.path.join(scratch, "lines"), "order_date")
    assert back.schema == lines.schema and _same(back, lines)
    assert back.filter(F.col("order_date").isNull()).count() == lines.filter(F.col("order_date").isNull()).count()


def test_load_splits_round_trip(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "sales_details")
    tagged = ledger.tagged_sales_lines(lines)
    accepted, rejected = write_load(tagged, os.path.join(scratch, "load"), "failed_rule", "order_date")
    want_accepted, want_rejected = ledger.split_sales_lines(lines)
    assert _same(accepted, want_accepted) and _same(rejected, want_rejected)


def test_feed_export_round_trip(spark, sf001, scratch):
    t = {n: read_table(spark, sf001, n) for n in ["web_order", "cart_item", "product", "web_user", "account",
                                                   "category"]}
    rows = feed.approved_order_feed(t["web_order"], t["cart_item"], t["product"], t["web_user"], t["account"],
                                    t["category"])
    as_parquet = feed.export_approved_orders(rows, os.path.join(scratch, "p"), single_file=True)
    as_csv = feed.export_approved_orders(rows, os.path.join(scratch, "c"), fmt="csv", single_file=True)
    assert _same(as_parquet, rows)
    assert _same(as_csv, rows)
    assert [r["cart_item_id"] for r in as_parquet.collect()] == [r["cart_item_id"] for r in rows.collect()]


def test_writers_never_replace_existing_data(spark, scratch):
    import pytest
    from ordertally.sources.tables import write_table
    path = os.path.join(scratch, "kept")
    write_table(spark.createDataFrame([(1,)], "x int"), path)
    with pytest.raises(Exception):
        write_table(spark.createDataFrame([(2,)], "x int"), path)
    assert [r[0] for r in spark.read.parquet(path).collect()] == [1]
