"""The command-line runner lists the reports and writes one."""

from __future__ import annotations

import os

from ordertally.plans import cli


def test_lists_every_job(capsys):
    cli.main(["--list"])
    names = capsys.readouterr().out.split()
    assert "daily_web_order_total" in names and "booked_orders_ledger" in names and len(names) >= 70


def test_writes_a_report(spark, sf0001, scratch):
    out = os.path.join(scratch, "daily")
    cli.main(["daily_web_order_total", sf0001, "--out", out, "--master", spark.sparkContext.master])
    back = spark.read.parquet(out)
    assert back.columns == ["web_order_daily_total", "date"] and back.count() > 0
