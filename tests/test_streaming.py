"""Streaming jobs: batches of any size, stops and restarts, replays and late rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from frames import make
from ordertally.operators import checkouts, ledger
from ordertally.sources.tables import read_table
from ordertally.streaming.daily_total_stream import read_daily_totals, start_daily_total_stream
from ordertally.streaming.late_submissions import read_late_submissions, start_late_submission_streams
from ordertally.streaming.ledger_stream import read_ledger, start_ledger_stream
from ordertally.streaming.upsert import merge_web_orders, read_current_orders

PARTS = 5


def _chunks(df, parts):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.filter(bucket == i) for i in range(parts)]


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_ledger_stream_survives_restarts_and_replays(spark, sf001, scratch):
    lines = read_table(spark, sf001, "sales_details")
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "ledger", "ckpt"))
    chunks = _chunks(lines, PARTS)
    for i, chunk in enumerate(chunks):
        chunk.write.mode("append").parquet(src)
        if i % 2 == 1 or i == PARTS - 1:  # stop and restart after every second batch
            start_ledger_stream(spark, src, out, ckpt, max_files_per_trigger=2).awaitTermination()
    chunks[0].write.mode("append").parquet(src)  # the same rows arrive again in a new file
    start_ledger_stream(spark, src, out, ckpt).awaitTermination()
    got = read_ledger(spark, out)
    assert got.count() == got.distinct().count()
    assert _same_rows(got, ledger.booked_orders_ledger(lines))


def test_daily_total_stream_with_late_rows(spark, sf001, scratch):
    so = read_table(spark, sf001, "sold_order")
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "totals", "ckpt"))
    recent = so.filter(F.col("create_date") >= "2017-06-01")
    late = so.filter(F.col("create_date") < "2017-06-01")
    recent.write.mode("append").parquet(src)
    start_daily_total_stream(spark, src, out, ckpt).awaitTermination()
    late.write.mode("append").parquet(src)  # weeks-old rows arrive after newer ones
    start_daily_total_stream(spark, src, out, ckpt).awaitTermination()
    got = read_daily_totals(spark, out)
    want = (so.groupBy(F.to_date("create_date").alias("date"))
            .agg(checkouts.summed_total().alias("web_order_daily_total"), F.count(F.lit(1)).alias("checkouts")))
    assert _same_rows(got.select("date", "web_order_daily_total", "checkouts"), want)


def test_web_order_upsert_latest_wins_and_replay_is_noop(spark, sf001, scratch):
    wo = read_table(spark, sf001, "web_order")
    target = os.path.join(scratch, "orders")
    older = wo.withColumn("update_date", F.col("update_date") - F.expr("INTERVAL 1 DAY")) \
        .withColumn("order_status", F.lit("STALE"))
    batches = _chunks(wo, 3) + [older]
    for i, b in enumerate(batches):
        merge_web_orders(target, b, i)
    first = read_current_orders(spark, target)
    merge_web_orders(target, batches[1], 1)  # replay a batch
    again = read_current_orders(spark, target)
    assert _same_rows(first, again)
    # rows with NULL update_date tie with their stale copy; the later batch (the copy) wins those
    want = wo.withColumn("order_status", F.when(F.col("update_date").isNull(), F.lit("STALE"))
                         .otherwise(F.col("order_status")))
    assert _same_rows(again, want)


def test_status_history_merges_late_and_repeated_snapshots(spark, sf001, scratch):
    from ordertally.operators import crm
    opps = read_table(spark, sf001, "opportunities")
    target = os.path.join(scratch, "history")
    cut = "2017-09-01"
    late, early = opps.filter(F.col("snapshot_ts") >= cut), opps.filter(F.col("snapshot_ts") < cut)
    crm.merge_status_history(target, late)          # newer snapshots first
    crm.merge_status_history(target, early)         # then the older ones arrive
    merged = crm.merge_status_history(target, late)  # and a replay
    assert _same_rows(merged, crm.opportunity_status_history(opps))


def test_alerts_are_withdrawn_when_a_timely_submission_arrives_late(spark, scratch):
    entered = dt.datetime(2018, 5, 1)
    orders = make(spark, "web_order", [dict(order_id=i, order_number=100 + i, user_id=1, order_status=status, create_date=entered)
                                       for i, status in enumerate(["AO", "AO", "S", "D", None])]
                  + [dict(order_id=9, order_number=None, user_id=1, order_status="AO", create_date=entered)])
    sent = lambda *rows: make(spark, "order_details", [dict(document_number=n, line_number=1, item="W30", submitted_at=entered + dt.timedelta(hours=h)) for n, h in rows])
    sources = [os.path.join(scratch, n) for n in ("orders", "details")]
    folder = os.path.join(scratch, "alerts")

    def alerts():
        for query in start_late_submission_streams(spark, *sources, folder):
            query.awaitTermination()
        return {r.order_id: r.alert for r in read_late_submissions(spark, folder, "2018-06-15 00:00:00").collect()}

    orders.write.mode("append").parquet(sources[0])
    sent((100, 80), (101, 90)).write.mode("append").parquet(sources[1])
    assert alerts() == {0: "late", 1: "late", 2: "missing", 9: "missing"}
    sent((100, 72), (102, 5)).write.mode("append").parquet(sources[1])  # submitted in time, but delivered late
    assert alerts() == {1: "late", 9: "missing"}
    orders.write.mode("append").parquet(sources[0])  # the same orders arrive again
    assert alerts() == {1: "late", 9: "missing"}


def test_ledger_stream_without_lines_gives_an_empty_ledger(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "ledger", "ckpt"))
    os.makedirs(src)
    start_ledger_stream(spark, src, out, ckpt).awaitTermination()
    assert read_ledger(spark, out).count() == 0


def test_ledger_stream_writes_files_by_month_not_by_task(spark, sf001, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "ledger", "ckpt"))
    read_table(spark, sf001, "sales_details").write.parquet(src)
    start_ledger_stream(spark, src, out, ckpt).awaitTermination()
    months = [name for name in os.listdir(out) if name.startswith("order_month=")]
    files = [f for _, _, names in os.walk(out) for f in names if f.endswith(".parquet")]
    assert len(months) > 20 and len(files) == len(months)
