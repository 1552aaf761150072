"""Visits of web users and how far each got towards a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The steps towards a purchase, in order.
STEPS = ["view", "click", "signup", "purchase"]
#: Seconds in the periods that a user's events are first looked at in.
PERIOD = 7 * 86400


def _sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    """``events`` with the ``session_start`` of each.

    Starts are found period by period.  What a period needs of those before it,
    their last event and last start, comes from one row for each, so a user with
    very many events is not one group.
    """
    period = F.floor(F.timestamp_diff("SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("ts")) / PERIOD)
    dealt = events.withColumn("period", period)
    earlier = Window.partitionBy("user_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    bounds = dealt.groupBy("user_id", "period").agg(F.max("ts").alias("last")).withColumn("last_before", F.max("last").over(earlier)).drop("last")
    within = Window.partitionBy("user_id", "period").orderBy("ts")
    before = F.coalesce(F.lag("ts").over(within), F.col("last_before"))
    marked = dealt.join(bounds, ["user_id", "period"]).withColumn("before", before) \
        .withColumn("start", F.when(F.col("before").isNull() | (F.timestamp_diff("MICROSECOND", F.col("before"), F.col("ts")) > gap_seconds * 1_000_000), F.col("ts")))
    starts = marked.groupBy("user_id", "period").agg(F.max("start").alias("start")).withColumn("start_before", F.max("start").over(earlier)).drop("start")
    return marked.join(starts, ["user_id", "period"]).withColumn("session_start", F.coalesce(F.max("start").over(within), "start_before")) \
        .drop("period", "last_before", "before", "start", "start_before")


def visitor_session_funnel(events: DataFrame, gap_hours: int = 12) -> DataFrame:
    """One row per session: its ends, events, purchase value and the steps taken in order.

    A pause of more than ``gap_hours`` ends a session.  A step counts if it comes
    later than the one before it; the earliest such event leaves most room for the
    next, so one search per step finds how far the session got.  All searches read
    the same sorted rows, which keeps a task's memory to one sort.  Exact repeats
    count once; rows without user or time are left out.
    """
    once = events.where("user_id is not null and ts is not null").distinct().select("user_id", "ts", "event_type", "value")
    session = ["user_id", "session_start"]
    rows, step, before = _sessions(once, gap_hours * 3600), F.lit(0), F.lit(True)
    for name in STEPS:
        reached = F.when((F.col("event_type") == name) & before, F.col("ts"))
        rows = rows.withColumn(name, F.min(reached).over(Window.partitionBy(*session)))
        step, before = step + F.col(name).isNotNull().cast("int"), F.col("ts") > F.col(name)
    return rows.groupBy(*session).agg(
        F.max("ts").alias("session_end"), F.count("*").alias("events"), F.max(step).alias("step"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "purchase", F.col("value"))), F.lit(0.0)).alias("purchase_value"))


VISITOR_SESSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 12 HOUR, true) AS fresh FROM e),
n AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY user_id ORDER BY ts) AS s FROM g),
v AS (SELECT user_id, s, min(ts) AS t FROM n WHERE event_type = 'view' GROUP BY ALL),
c AS (SELECT v.user_id, v.s, min(ts) AS t FROM v JOIN n USING (user_id, s) WHERE event_type = 'click' AND ts > t GROUP BY ALL),
u AS (SELECT c.user_id, c.s, min(ts) AS t FROM c JOIN n USING (user_id, s) WHERE event_type = 'signup' AND ts > t GROUP BY ALL),
p AS (SELECT u.user_id, u.s, min(ts) AS t FROM u JOIN n USING (user_id, s) WHERE event_type = 'purchase' AND ts > t GROUP BY ALL)
SELECT n.user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       (any_value(v.t) IS NOT NULL)::INT + (any_value(c.t) IS NOT NULL)::INT + (any_value(u.t) IS NOT NULL)::INT + (any_value(p.t) IS NOT NULL)::INT AS step,
       coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS purchase_value
FROM n LEFT JOIN v USING (user_id, s) LEFT JOIN c USING (user_id, s) LEFT JOIN u USING (user_id, s) LEFT JOIN p USING (user_id, s) GROUP BY n.user_id, n.s
"""
