"""CRM opportunity reports: current state, status history and funnel KPIs.

The opportunity table is a series of extracts: each opportunity appears once
per snapshot, identical re-extracts repeat whole rows, and later snapshots
can change its status.  KPIs read each opportunity in its current state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions.calendar import business_day_of_month, business_day_of_month_py, month_start, \
    month_to_date, same_month
from ordertally.functions.literals import as_date
from ordertally.sources.schemas import columns_of

OPPORTUNITY_COLUMNS = columns_of("opportunities")

# Statuses that never count as real opportunities.
EXCLUDED_STATUSES = ["Duplicate", "Training or Test Data"]
UNASSIGNED_OWNER = "To Be Assigned"


def opportunity_current_state(opportunities: DataFrame) -> DataFrame:
    """Each opportunity's row with the greatest snapshot_ts.

    A ``max_by`` aggregate keeps one partial row per opportunity per task
    before the shuffle, so repeated extracts of one opportunity never gather
    in one task (the struct-valued buffer makes it a sort-based aggregate).
    """
    latest = (opportunities.groupBy("opportunity_id")
              .agg(F.max_by(F.struct(*[F.col(c) for c in OPPORTUNITY_COLUMNS]), F.col("snapshot_ts")).alias("r")))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in OPPORTUNITY_COLUMNS])


def opportunity_status_history(opportunities: DataFrame) -> DataFrame:
    """Validity intervals of each opportunity's status from its successive snapshots.

    Identical re-extracts collapse first.  One row per opportunity and extract is
    left, so a window over an opportunity holds as many rows as there were extracts.
    """
    in_time = Window.partitionBy("opportunity_id").orderBy("snapshot_ts")
    points = opportunities.select("opportunity_id", "snapshot_ts", "status").distinct() \
        .withColumns({"_previous": F.lag("status").over(in_time), "_first": F.row_number().over(in_time) == 1})
    return points.where(F.col("_first") | ~F.col("_previous").eqNullSafe(F.col("status"))) \
        .select("opportunity_id", "status", F.col("snapshot_ts").alias("valid_from"), F.lead("snapshot_ts").over(in_time).alias("valid_to"))


def merge_status_history(target: str, opportunities: DataFrame) -> DataFrame:
    """Add a batch of extracts to the snapshots at ``target`` and return the history of all of them.

    Only what the history needs is kept.  Intervals are built when read, so late
    snapshots land where they belong and a repeated batch changes nothing.
    """
    points = opportunities.select("opportunity_id", "snapshot_ts", "status").distinct()
    points.write.mode("append").parquet(target)
    return opportunity_status_history(opportunities.sparkSession.read.schema(points.schema).parquet(target))


def qualifies_assigned() -> Column:
    """Opportunity counts as assigned: real status, owned, flagged assigned."""
    status_ok = F.col("status").isNull() | ~F.col("status").isin(EXCLUDED_STATUSES)
    return status_ok & (F.col("designer_owner") != UNASSIGNED_OWNER) & (F.col("assigned_flag") == 1)


def designer_creators(opportunities: DataFrame) -> DataFrame:
    """Default designer creators: every distinct owner other than the unassigned marker."""
    return (opportunities.filter(F.col("designer_owner").isNotNull()
                                 & (F.col("designer_owner") != UNASSIGNED_OWNER))
            .select(F.col("designer_owner").alias("creator_name")).distinct())


def _one_value(df: DataFrame, value: Column) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value"))


def mtd_assigned_opportunities(current: DataFrame, as_of: dt.datetime | str,
                               creators: list[str] | DataFrame | None = None) -> DataFrame:
    """Distinct assigned opportunities by assigned date plus designer-created ones by created date.

    ``current`` holds opportunities in their current state.  An opportunity
    may count in both halves.  Both halves are distinct counts in one
    aggregate; designer creators are marked by a left join to their names.
    """
    d = as_date(as_of)
    if creators is None:
        creators = designer_creators(current)
    if isinstance(creators, DataFrame):
        marks = creators.select(F.col("creator_name").alias("_creator")).distinct() \
            .withColumn("_designer", F.lit(True))
        opps = current.join(marks, current["creator_name"] == marks["_creator"], "left")
        designer = F.coalesce(F.col("_designer"), F.lit(False))
    else:
        opps = current
        designer = F.coalesce(F.col("creator_name").isin(list(creators)), F.lit(False))
    qual = qualifies_assigned()
    by_assigned = F.when(qual & month_to_date(F.col("assigned_date"), d), F.col("opportunity_id"))
    by_created = F.when(qual & designer & month_to_date(F.col("created_date"), d), F.col("opportunity_id"))
    return opps.agg((F.count_distinct(by_assigned) + F.count_distinct(by_created)).cast("bigint").alias("value"))


def mtd_designed_opportunities(current: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Distinct opportunities whose design packet was sent month to date."""
    d = as_date(as_of)
    return _one_value(current.filter(month_to_date(F.col("packet_sent_date"), d)),
                      F.count_distinct("opportunity_id"))


def mtd_sold_opportunities(current: DataFrame, as_of: dt.datetime | str, min_amount: float = 1000,
                           date_role: str = "order_created_date") -> DataFrame:
    """Distinct opportunities converted at ``min_amount`` or more, business-day month to date.

    Unlike the other month-to-date measures the report date itself counts:
    a date qualifies when its business day of month is at most that of the
    report date.
    """
    d = as_date(as_of)
    day = F.col(date_role)
    cond = (same_month(day, d) & (business_day_of_month(day) <= business_day_of_month_py(d))
            & (F.col("checkout_amount") >= F.lit(min_amount)))
    return _one_value(current.filter(cond), F.count_distinct("opportunity_id"))


def mtd_leads(contacts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Distinct contacts created month to date (before the report date), active or not.

    ``contacts`` has ``contact_id`` and ``created_date``.
    """
    d = as_date(as_of)
    return _one_value(contacts.filter(month_to_date(F.col("created_date"), d)), F.count_distinct("contact_id"))


def mtd_sessions(sessions: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Sum of web sessions by activity date, month to date before the report date.

    ``sessions`` has ``activity_date`` and ``sessions``; an empty window gives 0.
    """
    d = as_date(as_of)
    return _one_value(sessions.filter(month_to_date(F.col("activity_date"), d)),
                      F.coalesce(F.sum("sessions"), F.lit(0)))


def monthly_opportunity_funnel(current: DataFrame) -> DataFrame:
    """Created, assigned, designed and sold opportunities per calendar month of all history.

    Each opportunity contributes up to four (stage, month) events from one
    scan; distinct ids are counted per (month, stage) in two aggregation
    levels, so no month's ids gather in one task.
    """
    assigned = F.when(qualifies_assigned(), month_start(F.col("assigned_date")))
    sold = F.when(F.col("checkout_amount") >= 1000, month_start(F.col("order_created_date")))
    events = current.select("opportunity_id", F.explode(F.array(
        F.struct(F.lit("created").alias("stage"), month_start(F.col("created_date")).alias("month")),
        F.struct(F.lit("assigned").alias("stage"), assigned.alias("month")),
        F.struct(F.lit("designed").alias("stage"), month_start(F.col("packet_sent_date")).alias("month")),
        F.struct(F.lit("sold").alias("stage"), sold.alias("month")),
    )).alias("e")).select("opportunity_id", "e.stage", "e.month").filter(F.col("month").isNotNull())
    distinct_ids = events.distinct()
    stages = ["created", "assigned", "designed", "sold"]
    return (distinct_ids.groupBy("month")
            .agg(*[F.count(F.when(F.col("stage") == s, 1)).alias(s) for s in stages]))


def _last_year(d: dt.date) -> dt.date:
    """The same day of the month one year earlier (the 28th for a 29 February)."""
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def _same_business_day_last_year(d: dt.date) -> dt.date:
    """The date of last year's same month with the same business day of month as ``d``."""
    target = business_day_of_month_py(d)
    first = dt.date(d.year - 1, d.month, 1)
    day = first
    best = first
    while day.month == first.month:
        if business_day_of_month_py(day) <= target:
            best = day
        day += dt.timedelta(days=1)
    return best


SCORECARD_MEASURES = ["sessions", "leads", "assigned_opportunities", "designed_opportunities",
                      "sold_opportunities"]


def mtd_scorecard(current: DataFrame, as_of: dt.datetime | str, contacts: DataFrame | None = None,
                  sessions: DataFrame | None = None, creators: DataFrame | None = None,
                  min_amount: float = 1000) -> DataFrame:
    """This-year and last-year month-to-date values of the funnel measures, in one pass.

    Last year is the same calendar month one year earlier, cut at the same
    day (at the same business day for sold opportunities).  Each current
    opportunity is exploded into the (measure, year, member) events it
    counts for; one distinct and one count give every value.  Assigned
    opportunities add two halves (by assigned date, and designer-created by
    created date), so an opportunity can count twice, as in the measure.
    Leads come from ``contacts`` (contact_id, created_date) when given, else
    from the contacts on the opportunities by opportunity created date;
    sessions appear only when ``sessions`` is given.
    """
    d = as_date(as_of)
    ly = _last_year(d)
    periods = [("this_year", d), ("last_year", ly)]
    sold_refs = {"this_year": d, "last_year": _same_business_day_last_year(d)}
    if creators is None:
        creators = designer_creators(current)
    marks = creators.select(F.col("creator_name").alias("_creator")).distinct().withColumn("_designer", F.lit(True))
    opps = current.join(marks, current["creator_name"] == marks["_creator"], "left")
    qual = qualifies_assigned()
    designer = F.coalesce(F.col("_designer"), F.lit(False))
    oid = F.col("opportunity_id")

    def event(measure: str, period: str, half: int, member: Column) -> Column:
        return F.struct(F.lit(measure).alias("measure"), F.lit(period).alias("period"),
                        F.lit(half).alias("half"), member.cast("string").alias("member"))

    events = []
    for period, ref in periods:
        sold_ref = sold_refs[period]
        sold_day = same_month(F.col("order_created_date"), sold_ref) & \
            (business_day_of_month(F.col("order_created_date")) <= business_day_of_month_py(sold_ref))
        events += [
            event("assigned_opportunities", period, 0,
                  F.when(qual & month_to_date(F.col("assigned_date"), ref), oid)),
            event("assigned_opportunities", period, 1,
                  F.when(qual & designer & month_to_date(F.col("created_date"), ref), oid)),
            event("designed_opportunities", period, 0, F.when(month_to_date(F.col("packet_sent_date"), ref), oid)),
            event("sold_opportunities", period, 0,
                  F.when(sold_day & (F.col("checkout_amount") >= F.lit(min_amount)), oid)),
        ]
        if contacts is None:
            events.append(event("leads", period, 0,
                                F.when(month_to_date(F.col("created_date"), ref), F.col("contact_id"))))
    exploded = opps.select(F.explode(F.array(*events)).alias("e")).select("e.*")
    if contacts is not None:
        lead_events = [event("leads", period, 0, F.when(month_to_date(F.col("created_date"), ref),
                                                         F.col("contact_id"))) for period, ref in periods]
        exploded = exploded.unionByName(
            contacts.select(F.explode(F.array(*lead_events)).alias("e")).select("e.*"))
    counts = (exploded.filter(F.col("member").isNotNull()).distinct()
              .groupBy("measure", "period").agg(F.count(F.lit(1)).alias("n")))
    if sessions is not None:
        session_sums = [sessions.filter(month_to_date(F.col("activity_date"), ref))
                        .agg(F.sum("sessions").cast("bigint").alias("n"))
                        .select(F.lit("sessions").alias("measure"), F.lit(period).alias("period"), "n")
                        for period, ref in periods]
        counts = counts.unionByName(session_sums[0]).unionByName(session_sums[1])
    names = [m for m in SCORECARD_MEASURES if sessions is not None or m != "sessions"]
    layout = current.sparkSession.createDataFrame(list(enumerate(names)), "position int, metric string")
    values = counts.groupBy("measure").agg(
        F.sum(F.when(F.col("period") == "this_year", F.col("n"))).alias("this_year"),
        F.sum(F.when(F.col("period") == "last_year", F.col("n"))).alias("last_year"))
    return (layout.join(values, layout["metric"] == values["measure"], "left")
            .select("position", "metric", F.coalesce("this_year", F.lit(0)).cast("bigint").alias("this_year"),
                    F.coalesce("last_year", F.lit(0)).cast("bigint").alias("last_year"))
            .orderBy("position").drop("position"))


# ---- reference SQL (DuckDB) stating what the reports return ------------------------------------

CURRENT_STATE_SQL = """
SELECT * FROM opportunities
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY snapshot_ts DESC) = 1
"""

_QUALIFIES_SQL = ("(status IS NULL OR status NOT IN ('Duplicate', 'Training or Test Data')) "
                  "AND designer_owner <> 'To Be Assigned' AND assigned_flag = 1")


def _mtd_sql(col: str) -> str:
    return f"(year({col}) = 2018 AND month({col}) = 3 AND {col} < DATE '2018-03-15')"


OPPORTUNITY_CURRENT_STATE_SQL = CURRENT_STATE_SQL

OPPORTUNITY_STATUS_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT opportunity_id, snapshot_ts, status FROM opportunities),
     m AS (SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS rn FROM s
           WINDOW w AS (PARTITION BY opportunity_id ORDER BY snapshot_ts)),
     r AS (SELECT * FROM m WHERE rn = 1 OR prev IS DISTINCT FROM status)
SELECT opportunity_id, status, snapshot_ts AS valid_from,
       lead(snapshot_ts) OVER (PARTITION BY opportunity_id ORDER BY snapshot_ts) AS valid_to
FROM r
"""

MTD_ASSIGNED_OPPORTUNITIES_SQL = f"""
WITH cur AS ({CURRENT_STATE_SQL}),
     q AS (SELECT * FROM cur WHERE {_QUALIFIES_SQL}),
     creators AS (SELECT DISTINCT designer_owner AS name FROM cur
                  WHERE designer_owner IS NOT NULL AND designer_owner <> 'To Be Assigned')
SELECT (SELECT count(DISTINCT opportunity_id) FROM q WHERE {_mtd_sql('assigned_date')})
     + (SELECT count(DISTINCT opportunity_id) FROM q WHERE {_mtd_sql('created_date')}
          AND creator_name IN (SELECT name FROM creators)) AS value
"""

MTD_DESIGNED_OPPORTUNITIES_SQL = f"""
WITH cur AS ({CURRENT_STATE_SQL})
SELECT count(DISTINCT opportunity_id) AS value FROM cur WHERE {_mtd_sql('packet_sent_date')}
"""

_BDOM_SQL = ("len(list_filter(generate_series(CAST(date_trunc('month', {d}) AS DATE), {d}, INTERVAL 1 DAY), "
             "lambda x: isodow(x) <= 5))")

MTD_SOLD_OPPORTUNITIES_SQL = f"""
WITH cur AS ({CURRENT_STATE_SQL})
SELECT count(DISTINCT opportunity_id) AS value FROM cur
WHERE year(order_created_date) = 2018 AND month(order_created_date) = 3 AND checkout_amount >= 1000
  AND {_BDOM_SQL.format(d='order_created_date')} <= {_BDOM_SQL.format(d="DATE '2018-03-15'")}
"""

MTD_LEADS_SQL = f"""
SELECT count(DISTINCT contact_id) AS value FROM funnel_activity WHERE source = 'contacts' AND {_mtd_sql('created_date')}
"""

MONTHLY_OPPORTUNITY_FUNNEL_SQL = f"""
WITH cur AS ({CURRENT_STATE_SQL}),
     e AS (SELECT opportunity_id, 'created' AS stage, created_date AS d FROM cur
           UNION ALL SELECT opportunity_id, 'assigned', assigned_date FROM cur WHERE {_QUALIFIES_SQL}
           UNION ALL SELECT opportunity_id, 'designed', packet_sent_date FROM cur
           UNION ALL SELECT opportunity_id, 'sold', order_created_date FROM cur WHERE checkout_amount >= 1000)
SELECT CAST(date_trunc('month', d) AS DATE) AS month,
       count(DISTINCT opportunity_id) FILTER (WHERE stage = 'created') AS created,
       count(DISTINCT opportunity_id) FILTER (WHERE stage = 'assigned') AS assigned,
       count(DISTINCT opportunity_id) FILTER (WHERE stage = 'designed') AS designed,
       count(DISTINCT opportunity_id) FILTER (WHERE stage = 'sold') AS sold
FROM e WHERE d IS NOT NULL GROUP BY 1
"""
