"""Physical plan checks: JVM-side operators only, pushed-down filters, pruned scans."""

from __future__ import annotations

import pytest

from ordertally.plans import jobs

PLAIN_JOBS = sorted(n[:-4] for n in dir(jobs) if n.endswith("_job") and not n.startswith("_"))
WRITING = {"booked_orders_ledger", "booked_ledger_incremental", "daily_web_order_total_stream", "web_order_upsert",
           "sales_lines_validated_load", "opportunity_current_state", "opportunity_status_history",
           "approved_order_feed_export", "append_visibility", "category_ancestry"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in PLAIN_JOBS if n not in WRITING])
def test_no_python_and_no_large_cartesian(spark, sf0001, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_time_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.daily_web_order_total_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(create_date), GreaterThanOrEqual(create_date," in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.checkout_totals_job(spark, sf001))
    assert "payment_option" not in plan and "delivery_comment" not in plan


def test_accessory_report_scans_lines_once(spark, sf001):
    df = jobs.accessory_period_report_job(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sales_details.parquet") <= 2  # the lines and the distinct accessory codes


def test_ledger_reads_lines_once(spark, sf001):
    from ordertally.operators import ledger
    from ordertally.sources.tables import read_table
    plan = ledger.booked_orders_ledger(read_table(spark, sf001, "sales_details"))._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Generate explode" in plan


def test_distinct_monthly_rows_are_shuffled_once(spark, sf001):
    from ordertally.operators import ledger
    from ordertally.sources.tables import _dealt, read_table
    lines = ledger.ledger_entries(read_table(spark, sf001, "sales_details")).select(*ledger.LEDGER_COLUMNS)
    keyed = lines.selectExpr("*", "date_format(order_date, 'yyyy-MM') as order_month")
    dealt = _dealt(keyed, ["order_month"], distinct=True)
    assert plan_of(dealt).count("Exchange") == 1
    assert dealt.count() == lines.distinct().count()


def test_designer_counts_read_each_table_twice_at_most(spark, sf001):
    plan = jobs.designer_accessory_counts_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 4
