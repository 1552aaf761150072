"""Jobs over clean or empty deliveries, and reports with hand-counted values."""

from __future__ import annotations

import datetime as dt

from ordertally.operators import crm, designers, ledger
from ordertally.plans import jobs
from ordertally.sources.schemas import schema_of
from ordertally.sources.tables import read_table, write_load


def test_load_with_one_kind_of_line_or_none(spark, sf0001, scratch):
    tagged = ledger.tagged_sales_lines(read_table(spark, sf0001, "sales_details"))
    clean, bad = tagged.filter("failed_rule is null"), tagged.filter("failed_rule is not null")
    for name, part in (("clean", clean), ("bad", bad), ("none", tagged.filter("false"))):
        accepted, rejected = write_load(part, f"{scratch}/{name}", "failed_rule", "order_date")
        assert accepted.count() == part.filter("failed_rule is null").count()
        assert rejected.count() == part.filter("failed_rule is not null").count()
        assert accepted.columns == [c for c in tagged.columns if c != "failed_rule"]


def test_jobs_over_empty_order_tables(spark, scratch):
    for name in ("web_order", "web_user", "order_extension"):
        spark.createDataFrame([], schema_of(name)).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.orders_for_account_job(spark, scratch).count() == 0
    current = jobs.web_order_upsert_job(spark, scratch)
    assert current.count() == 0 and current.columns == schema_of("web_order").names


def test_sessions_of_both_years(spark):
    days = [("2018-03-01", 5), ("2018-03-14", 7), ("2018-03-14", 7), ("2018-03-15", 100), ("2018-02-28", 100), ("2018-03-02", None),
            ("2017-03-01", 3), ("2017-03-14", 4), ("2017-03-15", 100), (None, 9)]
    sessions = spark.createDataFrame([(d and dt.date.fromisoformat(d), n) for d, n in days], "activity_date date, sessions long")
    assert crm.mtd_sessions(sessions, "2018-03-15 12:00:00").first()["value"] == 19
    none = spark.createDataFrame([], schema_of("opportunities"))
    card = crm.mtd_scorecard(none, "2018-03-15 12:00:00", sessions=sessions).collect()
    assert [r["metric"] for r in card] == crm.SCORECARD_MEASURES
    assert (card[0]["this_year"], card[0]["last_year"]) == (19, 7)


def test_busiest_accessories(spark):
    lines = spark.createDataFrame([("AC2",), ("AC2  ",), ("AC1",), ("AC3",), ("B",), ("B",), ("B",)], "item string")
    assert designers.top_accessories(lines, 2) == ["AC2", "AC1"]
