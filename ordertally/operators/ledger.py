"""Warehouse sales lines: bookings ledger, backlog and data-quality checks.

``sales_details`` is the largest table and holds one dominant dealer account,
so every aggregate here is keyed or pre-aggregated so that no single task
receives that account's rows in one group: distinct-count measures are
computed in two levels, and exact-repeat detection shuffles a row digest
instead of whole rows where the full row is not part of the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.calendar import business_day_of_month, month_start, week_start
from ordertally.functions.codes import item_key
from ordertally.functions.literals import as_date, date_lit
from ordertally.functions.rows import row_digest
from ordertally.sources.schemas import columns_of

# Columns of the bookings ledger, in output order.
LEDGER_COLUMNS: list[str] = [
    "order_date", "branch", "order_number", "line", "is_open", "order_status_code",
    "last_status_code", "sales", "comm_cost", "cost", "original_cost", "item", "item_desc",
    "item_desc2", "quantity", "credit_hold", "shipping_method", "ship_date", "promise_date",
    "request_date", "invoice_date", "customer", "customer_name", "ship_to", "sales_rep",
    "sales_rep_name", "warehouse", "counts_for_revenue", "order_method", "jde_order_type",
    "line_type", "term", "hold", "transaction_originator", "promised_dlvy_date",
    "schd_pick_date", "customer_po", "kit_item_number", "kit_component_number", "bid",
    "unit_volume", "original_sq_order_number", "unit_volume_of_measure", "delivery_date",
]

# Measures negated on a reversal; unit_volume keeps its sign.
REVERSED_MEASURES = ["sales", "comm_cost", "cost", "original_cost", "quantity"]

SALES_COLUMNS = columns_of("sales_details")


def cancelled_later(cancel_date: Column | None = None, order_date: Column | None = None) -> Column:
    """Cancelled on a date other than the order date (both known)."""
    c = F.col("cancel_date") if cancel_date is None else cancel_date
    o = F.col("order_date") if order_date is None else order_date
    return c.isNotNull() & o.isNotNull() & (c != o)


def ledger_entries(sales_details: DataFrame) -> DataFrame:
    """Ledger rows before deduplication, with an ``is_reversal`` flag.

    A line never cancelled, or cancelled on another date, is kept as it
    stands; a line cancelled on another date also yields a reversal re-dated
    to its cancel date with its measures negated.  Both come from one scan:
    each qualifying line is exploded into one or two entries.
    """
    later = cancelled_later()
    kept = F.col("cancel_date").isNull() | later
    entries = (
        sales_details.filter(kept)
        .withColumn("is_reversal", F.explode(
            F.when(later, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    )
    rev = F.col("is_reversal")
    projected = []
    for name in LEDGER_COLUMNS:
        if name == "order_date":
            projected.append(F.when(rev, F.col("cancel_date")).otherwise(F.col("order_date")).alias(name))
        elif name in REVERSED_MEASURES:
            projected.append(F.when(rev, -F.col(name)).otherwise(F.col(name)).alias(name))
        else:
            projected.append(F.col(name))
    return entries.select(*projected, rev)


def ledger_rows(sales_details: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct ledger rows carrying only the ``keep`` columns and ``is_reversal``.

    Rows are told apart by a digest of all 44 ledger columns, so the
    shuffle carries 16 bytes plus the kept columns instead of whole rows.
    ``is_reversal`` is true when the row is (also) a reversal.
    """
    entries = ledger_entries(sales_details)
    keyed = entries.select(row_digest(entries, LEDGER_COLUMNS).alias("_digest"), *keep, "is_reversal")
    # The kept columns are functions of the row, so grouping by them as well
    # as the digest changes no group and keeps the aggregate hash-based.
    return (keyed.groupBy("_digest", *keep)
            .agg(F.max("is_reversal").alias("is_reversal"))
            .drop("_digest"))


def booked_orders_ledger(sales_details: DataFrame) -> DataFrame:
    """The bookings ledger: kept lines plus dated reversals, as a set of rows."""
    return ledger_entries(sales_details).select(*LEDGER_COLUMNS).distinct()


def booked_sales_by_branch_month(sales_details: DataFrame) -> DataFrame:
    """Net sales, cost and quantity per branch and month of the bookings ledger."""
    rows = ledger_rows(sales_details, ["branch", "order_date", "sales", "cost", "quantity"])
    return (rows
            .groupBy("branch", month_start(F.col("order_date")).alias("month"))
            .agg(F.sum("sales").cast("decimal(38,4)").alias("net_sales"),
                 F.sum("cost").cast("decimal(38,4)").alias("net_cost"),
                 F.sum("quantity").cast("decimal(38,4)").alias("net_quantity"),
                 F.count(F.lit(1)).alias("ledger_rows"),
                 F.count(F.when(F.col("is_reversal"), 1)).alias("reversal_rows")))


def booked_sales_by_customer(sales_details: DataFrame) -> DataFrame:
    """Net sales, quantity, distinct orders and lines per customer of the bookings ledger.

    Aggregates first by (customer, order_number), which spreads the dominant
    account over many keys, then by customer over those partial rows.
    """
    rows = ledger_rows(sales_details, ["customer", "order_number", "sales", "quantity", "order_date"])
    per_order = (rows.groupBy("customer", "order_number")
                 .agg(F.sum("sales").alias("s"), F.sum("quantity").alias("q"),
                      F.count(F.lit(1)).alias("n"),
                      F.min("order_date").alias("lo"), F.max("order_date").alias("hi")))
    return (per_order.groupBy("customer")
            .agg(F.sum("s").cast("decimal(38,4)").alias("net_sales"),
                 F.sum("q").cast("decimal(38,4)").alias("net_quantity"),
                 F.count("order_number").alias("orders"),
                 F.sum("n").alias("lines"),
                 F.min("lo").alias("first_order_date"),
                 F.max("hi").alias("last_order_date")))


def sales_rep_bookings(sales_details: DataFrame) -> DataFrame:
    """Net booked sales, ledger rows and distinct orders per sales rep and ledger month.

    Reads the bookings ledger (reversals included, repeated rows once).  The
    distinct orders are counted in two levels, first per (rep, month, order),
    so a rep with a large share of the lines never forms one big group.
    """
    rows = ledger_rows(sales_details, ["sales_rep", "sales_rep_name", "order_date", "order_number", "sales"])
    per_order = (rows.groupBy("sales_rep", "sales_rep_name", month_start(F.col("order_date")).alias("month"),
                              "order_number")
                 .agg(F.sum("sales").alias("s"), F.count(F.lit(1)).alias("n")))
    return (per_order.groupBy("sales_rep", "sales_rep_name", "month")
            .agg(F.sum("s").cast("decimal(38,4)").alias("net_sales"), F.sum("n").cast("bigint").alias("ledger_rows"),
                 F.count("order_number").alias("orders")))


def _distinct_lines(sales_details: DataFrame, keep: list[str | Column]) -> DataFrame:
    """One row per distinct full line, carrying only the ``keep`` columns.

    The kept columns are functions of the row, so a distinct over the digest
    and them is a distinct over full lines, computed by a hash aggregate.
    """
    return (sales_details
            .select(row_digest(sales_details, SALES_COLUMNS).alias("_digest"), *keep)
            .distinct())


def item_cancellation_summary(sales_details: DataFrame) -> DataFrame:
    """Per item (trailing blanks removed), lines and how many were cancelled."""
    lines = _distinct_lines(sales_details, [
        item_key(F.col("item")).alias("item"),
        cancelled_later().alias("later"),
        (F.col("cancel_date") == F.col("order_date")).alias("same_day")])
    return (lines.groupBy("item")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("later"), 1)).alias("cancelled_later"),
                 F.count(F.when(F.col("same_day"), 1)).alias("cancelled_same_day"))
            .withColumn("cancel_share",
                        ((F.col("cancelled_later") + F.col("cancelled_same_day"))
                         / F.col("lines")).cast("double")))


def not_service_item(item: Column) -> Column:
    """Items outside the service codes ('SV' prefix, case-sensitive)."""
    return ~item.startswith("SV")


def open_sales_lines(sales_details: DataFrame, since: dt.date | str,
                     branches: list[int], orders: list[int] | None = None) -> DataFrame:
    """Open lines requested since a date for chosen branches (and orders)."""
    cond = ((F.col("request_date") >= date_lit(since))
            & F.col("branch").isin(list(branches))
            & (F.col("is_open") == 1)
            & not_service_item(F.col("item")))
    if orders is not None:
        cond = cond & F.col("order_number").isin(list(orders))
    return sales_details.filter(cond).select(*SALES_COLUMNS)


def open_order_backlog(sales_details: DataFrame) -> DataFrame:
    """Open line backlog per branch and requested month, exact reloads counted once."""
    open_lines = sales_details.filter((F.col("is_open") == 1) & not_service_item(F.col("item")))
    lines = _distinct_lines(open_lines, [
        "branch", month_start(F.col("request_date")).alias("request_month"),
        "order_number", "sales", "quantity"])
    per_order = (lines.groupBy("branch", "request_month", "order_number")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s"),
                      F.sum("quantity").alias("q")))
    return (per_order.groupBy("branch", "request_month")
            .agg(F.sum("n").alias("open_lines"),
                 F.count("order_number").alias("open_orders"),
                 F.sum("s").cast("decimal(38,4)").alias("open_sales"),
                 F.sum("q").cast("decimal(38,4)").alias("open_quantity")))


# Age buckets of open lines: (label, lowest age in days, highest age in days); future dates come first.
AGE_BUCKETS: list[tuple[str, int, int | None]] = [
    ("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("over 90", 91, None),
]


def open_backlog_aging(sales_details: DataFrame, as_of: dt.date | dt.datetime | str) -> DataFrame:
    """Open line backlog per branch and age of its request date at the report date.

    Age is the report date minus the request date in days; requests after
    the report date are 'future', lines without a request date 'no date'.
    Exact reloads count once; service items are left out.
    """
    ref = date_lit(as_of)
    age = F.datediff(ref, F.col("request_date"))
    bucket = F.when(F.col("request_date").isNull(), F.lit("no date")).when(age < 0, F.lit("future"))
    for label, lo, hi in AGE_BUCKETS:
        cond = age >= lo if hi is None else (age >= lo) & (age <= hi)
        bucket = bucket.when(cond, F.lit(label))
    open_lines = sales_details.filter((F.col("is_open") == 1) & not_service_item(F.col("item")))
    lines = _distinct_lines(open_lines, ["branch", bucket.alias("age_bucket"), "sales", "quantity"])
    return (lines.groupBy("branch", "age_bucket")
            .agg(F.count(F.lit(1)).alias("open_lines"),
                 F.sum("sales").cast("decimal(38,4)").alias("open_sales"),
                 F.sum("quantity").cast("decimal(38,4)").alias("open_quantity")))


def ship_lead_times(sales_details: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days from order to shipment per branch and order month, over shipped lines.

    Exact reloads count once.  ``shipped_lines`` and ``mean_days`` are exact;
    ``p50_days`` and ``p90_days`` come from ``percentile_approx``, whose
    bounded summaries merge across tasks (rank error at most 1/``accuracy``
    of the group).
    """
    shipped = sales_details.filter(F.col("ship_date").isNotNull() & F.col("order_date").isNotNull())
    lines = _distinct_lines(shipped, ["branch", month_start(F.col("order_date")).alias("month"),
                                      F.datediff(F.col("ship_date"), F.col("order_date")).alias("days")])
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (lines.groupBy("branch", "month")
            .agg(F.count(F.lit(1)).alias("shipped_lines"), F.avg("days").alias("mean_days"), q.alias("_q"))
            .select("branch", "month", "shipped_lines", "mean_days",
                    F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days")))


def conflicting_sales_lines(sales_details: DataFrame) -> DataFrame:
    """Order lines stored in more than one differing version.

    The row digest is computed where the lines are read, so the one shuffle
    carries the key, 16 bytes and a partial count per distinct line.
    """
    versions = (sales_details
                .groupBy("order_number", "line", row_digest(sales_details, SALES_COLUMNS).alias("_digest"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("order_number", "line")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("stored_rows"))
            .filter(F.col("versions") > 1))


def load_rules() -> list[tuple[str, Column]]:
    """Rules a loaded line must pass, in the order they are checked: (name, broken)."""
    return [
        ("missing_order_date", F.col("order_date").isNull()),
        ("missing_sales", F.col("sales").isNull()),
        ("missing_quantity", F.col("quantity").isNull()),
        ("cancel_before_order", F.col("cancel_date").isNotNull() & (F.col("cancel_date") < F.col("order_date"))),
    ]


def failed_rule() -> Column:
    """Name of the first load rule a line fails, NULL when it passes all."""
    expr = None
    for name, broken in load_rules():
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def tag_sales_lines(sales_details: DataFrame) -> DataFrame:
    """All stored lines, each with the first load rule it fails (``failed_rule``, NULL when accepted)."""
    return sales_details.select(*SALES_COLUMNS).withColumn("failed_rule", failed_rule())


def tagged_sales_lines(sales_details: DataFrame) -> DataFrame:
    """Distinct lines, tagged as by :func:`tag_sales_lines`."""
    return tag_sales_lines(sales_details).distinct()


def split_sales_lines(sales_details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted distinct lines, rejected distinct lines with ``failed_rule``)."""
    tagged = tagged_sales_lines(sales_details)
    accepted = tagged.filter(F.col("failed_rule").isNull()).select(*SALES_COLUMNS)
    rejected = tagged.filter(F.col("failed_rule").isNotNull())
    return accepted, rejected


def with_fiscal_period(df: DataFrame, date_col: str, as_of: dt.date | dt.datetime | str,
                       calendar: DataFrame | None = None) -> DataFrame:
    """Tag rows with fiscal attributes of ``date_col`` and flags around ``as_of``.

    Without ``calendar`` the fiscal calendar is the civil one, computed in
    closed form.  A ``calendar`` has one row per date with ``date``,
    ``fiscal_year``, ``fiscal_month``, ``fiscal_week_start`` and
    ``business_day_of_month``; the report date's own row supplies the
    current week, month and year.
    """
    d = as_date(as_of)
    day = F.col(date_col)
    ref = date_lit(d)
    since_yesterday = (day >= F.date_sub(ref, 1)).alias("since_yesterday")
    if calendar is None:
        return df.select(
            "*",
            F.year(day).alias("fiscal_year"),
            F.month(day).alias("fiscal_month"),
            week_start(day).alias("fiscal_week_start"),
            business_day_of_month(day).alias("business_day_of_month"),
            since_yesterday,
            (week_start(day) == week_start(ref)).alias("in_current_week"),
            ((F.year(day) == d.year) & (F.month(day) == d.month)).alias("in_current_month"),
            (F.year(day) == d.year).alias("in_current_year"),
        )
    attrs = ["fiscal_year", "fiscal_month", "fiscal_week_start", "business_day_of_month"]
    cal = calendar.select(F.col("date").alias("_cal_date"), *attrs)
    today = cal.filter(F.col("_cal_date") == ref).first()
    if today is None:
        raise ValueError(f"the calendar has no row for {d.isoformat()}")
    joined = df.join(cal, F.to_date(day) == F.col("_cal_date"), "left")

    def same(col: str) -> Column:
        return F.when(day.isNotNull(), F.col(col) == F.lit(today[col]))

    return joined.select(
        *[F.col(c) for c in df.columns], *attrs, since_yesterday,
        same("fiscal_week_start").alias("in_current_week"),
        (same("fiscal_year") & same("fiscal_month")).alias("in_current_month"),
        same("fiscal_year").alias("in_current_year"),
    )


def civil_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """The civil calendar as a table, one row per date from ``first`` to ``last``."""
    days = spark.range((last - first).days + 1).select(
        F.date_add(date_lit(first), F.col("id").cast("int")).alias("date"))
    return days.select("date", F.year("date").alias("fiscal_year"), F.month("date").alias("fiscal_month"),
                       week_start(F.col("date")).alias("fiscal_week_start"),
                       business_day_of_month(F.col("date")).alias("business_day_of_month"))


def approx_branch_month_reach(sales_details: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers and items per branch and order month.

    Mergeable HLL sketches (``hll_sketch_agg``) keep one fixed-size sketch per
    group and task, so the dominant account costs no more than any other;
    about 0.8% relative standard error at ``lg_config_k = 14``.
    """
    def estimate(col: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))

    return (sales_details.filter(F.col("order_date").isNotNull())
            .groupBy("branch", month_start(F.col("order_date")).alias("month"))
            .agg(estimate(F.col("customer")).alias("approx_customers"),
                 estimate(item_key(F.col("item"))).alias("approx_items")))


# ---- reference SQL (DuckDB) stating what the reports return ------------------------------------

def ledger_entries_sql(lines: str = "sales_details") -> str:
    kept = ", ".join(LEDGER_COLUMNS)
    reversed_cols = ", ".join(
        "cancel_date AS order_date" if c == "order_date" else (f"-{c} AS {c}" if c in REVERSED_MEASURES else c)
        for c in LEDGER_COLUMNS)
    return (f"SELECT {kept}, false AS is_reversal FROM {lines} "
            "WHERE cancel_date IS NULL OR cancel_date <> order_date "
            f"UNION ALL SELECT {reversed_cols}, true AS is_reversal FROM {lines} "
            "WHERE cancel_date <> order_date")


BOOKED_ORDERS_LEDGER_SQL = (
    f"SELECT DISTINCT {', '.join(LEDGER_COLUMNS)} FROM ({ledger_entries_sql()}) e"
)

BOOKED_SALES_BY_BRANCH_MONTH_SQL = f"""
WITH l AS (SELECT {', '.join(LEDGER_COLUMNS)}, bool_or(is_reversal) AS r
           FROM ({ledger_entries_sql()}) e GROUP BY ALL)
SELECT branch, CAST(date_trunc('month', order_date) AS DATE) AS month,
       sum(sales) AS net_sales, sum(cost) AS net_cost, sum(quantity) AS net_quantity,
       count(*) AS ledger_rows, count(*) FILTER (WHERE r) AS reversal_rows
FROM l GROUP BY 1, 2
"""

BOOKED_SALES_BY_CUSTOMER_SQL = f"""
WITH l AS ({BOOKED_ORDERS_LEDGER_SQL})
SELECT customer, sum(sales) AS net_sales, sum(quantity) AS net_quantity,
       count(DISTINCT order_number) AS orders, count(*) AS lines,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM l GROUP BY customer
"""

ITEM_CANCELLATION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM sales_details)
SELECT rtrim(item) AS item, count(*) AS lines,
       count(*) FILTER (WHERE cancel_date <> order_date) AS cancelled_later,
       count(*) FILTER (WHERE cancel_date = order_date) AS cancelled_same_day,
       CAST(count(*) FILTER (WHERE cancel_date <> order_date) + count(*) FILTER (WHERE cancel_date = order_date)
            AS DOUBLE) / count(*) AS cancel_share
FROM d GROUP BY 1
"""

OPEN_SALES_LINES_SQL = """
SELECT * FROM sales_details
WHERE request_date >= DATE '2018-03-01' AND branch IN (5000, 5200) AND is_open = 1 AND NOT item LIKE 'SV%'
"""

OPEN_ORDER_BACKLOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM sales_details WHERE is_open = 1 AND NOT item LIKE 'SV%')
SELECT branch, CAST(date_trunc('month', request_date) AS DATE) AS request_month,
       count(*) AS open_lines, count(DISTINCT order_number) AS open_orders,
       sum(sales) AS open_sales, sum(quantity) AS open_quantity
FROM d GROUP BY 1, 2
"""

CONFLICTING_SALES_LINES_SQL = """
SELECT order_number, line, count(*) AS versions, sum(n) AS stored_rows
FROM (SELECT *, count(*) AS n FROM sales_details GROUP BY ALL) g
GROUP BY order_number, line HAVING count(*) > 1
"""

SALES_LINES_VALIDATED_LOAD_SQL = """
SELECT DISTINCT * FROM sales_details
WHERE order_date IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL
  AND NOT (cancel_date IS NOT NULL AND cancel_date < order_date)
"""

SALES_LINES_WITH_FISCAL_PERIOD_SQL = """
SELECT *, year(order_date) AS fiscal_year, month(order_date) AS fiscal_month,
       CAST(order_date - CAST(isodow(order_date) - 1 AS INTEGER) AS DATE) AS fiscal_week_start,
       CAST(len(list_filter(generate_series(CAST(date_trunc('month', order_date) AS DATE), order_date,
                                            INTERVAL 1 DAY), lambda d: isodow(d) <= 5)) AS INTEGER)
         AS business_day_of_month,
       order_date >= DATE '2018-03-14' AS since_yesterday,
       CAST(order_date - CAST(isodow(order_date) - 1 AS INTEGER) AS DATE) = DATE '2018-03-12' AS in_current_week,
       year(order_date) = 2018 AND month(order_date) = 3 AS in_current_month,
       year(order_date) = 2018 AS in_current_year
FROM sales_details
"""

OPEN_BACKLOG_AGING_SQL = """
WITH d AS (SELECT DISTINCT * FROM sales_details WHERE is_open = 1 AND NOT item LIKE 'SV%'),
     a AS (SELECT *, DATE '2018-03-15' - request_date AS age FROM d)
SELECT branch,
       CASE WHEN request_date IS NULL THEN 'no date' WHEN age < 0 THEN 'future' WHEN age <= 7 THEN '0-7'
            WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE 'over 90' END AS age_bucket,
       count(*) AS open_lines, sum(sales) AS open_sales, sum(quantity) AS open_quantity
FROM a GROUP BY 1, 2
"""

SALES_REP_BOOKINGS_SQL = f"""
WITH l AS ({BOOKED_ORDERS_LEDGER_SQL})
SELECT sales_rep, sales_rep_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
       sum(sales) AS net_sales, count(*) AS ledger_rows, count(DISTINCT order_number) AS orders
FROM l GROUP BY 1, 2, 3
"""
