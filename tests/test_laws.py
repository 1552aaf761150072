"""Laws the reports promise, checked over the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordertally.operators import cart, checkouts, crm, ledger
from ordertally.plans import defaults
from ordertally.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_root
    return os.path.join(data_root(), request.param)


def test_every_later_cancel_has_a_reversal_that_nets_out(spark, folder):
    lines = read_table(spark, folder, "sales_details")
    book = ledger.booked_orders_ledger(lines)
    cancelled = lines.filter(ledger.cancelled_later())
    kept = cancelled.select(*ledger.LEDGER_COLUMNS)
    reversal = cancelled.select(*[
        F.col("cancel_date").alias(c) if c == "order_date" else
        (-F.col(c)).alias(c) if c in ledger.REVERSED_MEASURES else F.col(c) for c in ledger.LEDGER_COLUMNS])
    assert kept.subtract(book).isEmpty() and reversal.subtract(book).isEmpty()


def test_branch_month_sales_add_up_to_the_ledger(spark, folder):
    lines = read_table(spark, folder, "sales_details")
    total = ledger.booked_orders_ledger(lines).agg(F.sum("sales")).first()[0]
    by_month = ledger.booked_sales_by_branch_month(lines).agg(F.sum("net_sales")).first()[0]
    assert total == by_month


def test_validated_load_partitions_the_distinct_input(spark, folder):
    lines = read_table(spark, folder, "sales_details")
    accepted, rejected = ledger.split_sales_lines(lines)
    assert accepted.count() + rejected.count() == lines.distinct().count()
    assert rejected.filter(F.col("failed_rule").isNull()).isEmpty()


def test_daily_total_equals_sum_of_row_totals_when_no_term_is_null(spark, folder):
    so = read_table(spark, folder, "sold_order")
    complete = so.filter(checkouts.total8().isNotNull())
    daily = checkouts.daily_web_order_total(complete, defaults.AS_OF).agg(F.sum("web_order_daily_total")).first()[0]
    rows = checkouts.checkout_totals(complete.filter(
        F.col("create_date") >= F.lit("2018-03-14 12:00:00").cast("timestamp_ntz"))).agg(F.sum("total8")).first()[0]
    assert daily == rows


def test_line_type_counts_add_up(spark, folder):
    ci = read_table(spark, folder, "cart_item")
    counts = cart.cart_line_type_counts(ci)
    per_order = ci.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(per_order, "order_id")
    total = F.col("parentline") + F.col("components") + F.col("accessory") + F.col("other") + F.col("removed")
    assert joined.filter(total != F.col("n")).isEmpty() and joined.count() == per_order.count()


def test_classified_lines_never_hold_components(spark, folder):
    t = {n: read_table(spark, folder, n) for n in ["cart_item", "product", "web_order"]}
    out = cart.classified_cart_lines(t["cart_item"], t["product"], t["web_order"])
    assert out.filter(F.col("item_type") == "components").isEmpty()


def test_status_runs_do_not_overlap_and_alternate(spark, folder):
    hist = crm.opportunity_status_history(read_table(spark, folder, "opportunities"))
    rows = sorted(((r["opportunity_id"], r["valid_from"], r["valid_to"], r["status"]) for r in hist.collect()),
                  key=lambda x: (x[0], x[1]))
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert a[2] == b[1] and a[3] != b[3]
        else:
            assert a[2] is None
    assert rows[-1][2] is None
