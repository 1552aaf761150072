"""Designer accessory reports over warehouse lines and accounts.

Lines are filtered to the accessory list and aggregated per customer before
they meet the designer accounts, so the dominant dealer account contributes
one partial row per task instead of all of its lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.functions.calendar import month_start, week_start
from ordertally.functions.codes import item_key
from ordertally.functions.literals import as_date, date_lit
from ordertally.operators.ledger import BOOKED_ORDERS_LEDGER_SQL, ledger_rows

ACCESSORY_PREFIX = "AC"


def designers(account: DataFrame) -> DataFrame:
    """Accounts that are designers (designer location set)."""
    return account.filter(F.col("designer_location").isNotNull()) \
        .select("customer_number", "designer_location", "designer_name")


def accessory_lines(sales_details: DataFrame, items: list[str] | None = None,
                    prefix: str = ACCESSORY_PREFIX) -> DataFrame:
    """Lines whose item, trailing blanks removed, equals a listed code.

    Without a list, the codes are every stored item code starting with
    ``prefix``; the line side is semi-joined to those distinct codes.
    """
    lines = sales_details.select("customer", "order_date", item_key(F.col("item")).alias("item_key"))
    if items is not None:
        return lines.filter(F.col("item_key").isin(list(items)))
    codes = sales_details.filter(F.col("item").startswith(prefix)) \
        .select(F.col("item").alias("item_key")).distinct()
    return lines.filter(F.col("item_key").startswith(prefix)).join(codes, "item_key", "left_semi")


def top_accessories(sales_details: DataFrame, count: int = 30, prefix: str = ACCESSORY_PREFIX) -> list[str]:
    """The ``count`` accessory codes on the most warehouse lines, ties in code order."""
    codes = sales_details.select(item_key(F.col("item")).alias("item_key")).filter(F.col("item_key").startswith(prefix))
    rows = codes.groupBy("item_key").count().orderBy(F.desc("count"), "item_key").limit(count).collect()
    return [row["item_key"] for row in rows]


def designer_accessory_counts(sales_details: DataFrame, account: DataFrame,
                              items: list[str] | None = None) -> DataFrame:
    """Per designer location and name, accessory lines per order month.

    Designer pairs with no matching line appear once with month NULL and 0.
    """
    per_customer = (accessory_lines(sales_details, items)
                    .filter(F.col("order_date").isNotNull())
                    .groupBy("customer", month_start(F.col("order_date")).alias("month"))
                    .agg(F.count(F.lit(1)).alias("n")))
    des = designers(account)
    counted = (per_customer.join(des, per_customer["customer"] == des["customer_number"])
               .groupBy("designer_location", "designer_name", "month")
               .agg(F.sum("n").cast("bigint").alias("lines")))
    pairs = des.select("designer_location", "designer_name").distinct()
    counts = counted.select(F.col("designer_location").alias("_l"), F.col("designer_name").alias("_n"), "month", "lines")
    return pairs.join(counts, pairs["designer_location"].eqNullSafe(counts["_l"])
                      & pairs["designer_name"].eqNullSafe(counts["_n"]), "left") \
        .select("designer_location", "designer_name", "month", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def designer_booked_sales(sales_details: DataFrame, account: DataFrame) -> DataFrame:
    """Net booked sales and ledger rows per designer location, name and ledger month.

    Reads the bookings ledger (reversals included, repeated rows once),
    aggregated per (customer, month) before it meets the designer accounts.
    """
    rows = ledger_rows(sales_details, ["customer", "order_date", "sales"])
    per_customer = (rows.groupBy("customer", month_start(F.col("order_date")).alias("month"))
                    .agg(F.sum("sales").alias("s"), F.count(F.lit(1)).alias("n")))
    des = designers(account)
    return (per_customer.join(des, per_customer["customer"] == des["customer_number"])
            .groupBy("designer_location", "designer_name", "month")
            .agg(F.sum("s").cast("decimal(38,4)").alias("net_sales"), F.sum("n").cast("bigint").alias("ledger_rows")))


def _in_week(day: Column, start: dt.date) -> Column:
    return week_start(day) == date_lit(start)


def _in_month(day: Column, year: int, month: int) -> Column:
    return (F.year(day) == year) & (F.month(day) == month)


def accessory_period_report(sales_details: DataFrame, account: DataFrame, as_of: dt.datetime | str,
                            items: list[str] | None = None,
                            fixed_week: dt.date | str = "2017-12-11",
                            fixed_month: tuple[int, int] = (2017, 12),
                            fixed_year: int = 2017,
                            fixed_since: dt.date | str = "2017-12-10",
                            limit: int | None = 500) -> DataFrame:
    """Per designer, accessory line counts in twelve fiscal period columns, top ``limit``.

    Four period kinds (week, month, year, since a date), each as a fixed
    period given by parameter, as the period of the report date (the week,
    month and year of ``as_of``, and since the day before it), and that
    current column once more, as the report layout repeats it.  No period is
    cut at the report date.  Designers without lines count 0; rows are
    ordered by location and name, NULLs last.
    """
    d = as_date(as_of)
    day = F.col("order_date")
    periods: list[tuple[str, Column]] = [
        ("week_fixed", _in_week(day, as_date(fixed_week))),
        ("month_fixed", _in_month(day, *fixed_month)),
        ("year_fixed", F.year(day) == fixed_year),
        ("since_fixed", day >= date_lit(fixed_since)),
        ("week_current", _in_week(day, d - dt.timedelta(days=d.weekday()))),
        ("month_current", _in_month(day, d.year, d.month)),
        ("year_current", F.year(day) == d.year),
        ("since_yesterday", day >= date_lit(d - dt.timedelta(days=1))),
    ]
    repeats = ["since_yesterday", "week_current", "year_current", "month_current"]
    per_customer = (accessory_lines(sales_details, items)
                    .groupBy("customer")
                    .agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in periods]))
    des = designers(account)
    names = [name for name, _ in periods]
    joined = des.join(per_customer, des["customer_number"] == per_customer["customer"], "left")
    report = (joined.groupBy("designer_location", "designer_name")
              .agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]))
    report = report.select("designer_location", "designer_name", *names,
                           *[F.col(n).alias(f"{n}_repeat") for n in repeats])
    report = report.orderBy(F.col("designer_location").asc_nulls_last(), F.col("designer_name").asc_nulls_last())
    return report.limit(limit) if limit is not None else report


# ---- reference SQL (DuckDB) stating what the reports return ------------------------------------

DESIGNER_ACCESSORY_COUNTS_SQL = """
WITH codes AS (SELECT DISTINCT item FROM sales_details WHERE item LIKE 'AC%'),
     l AS (SELECT customer, CAST(date_trunc('month', order_date) AS DATE) AS month FROM sales_details
           WHERE rtrim(item) IN (SELECT item FROM codes) AND order_date IS NOT NULL),
     d AS (SELECT customer_number, designer_location, designer_name FROM account WHERE designer_location IS NOT NULL),
     c AS (SELECT d.designer_location, d.designer_name, l.month, count(*) AS lines
           FROM l JOIN d ON d.customer_number = l.customer GROUP BY 1, 2, 3)
SELECT * FROM c
UNION ALL
SELECT DISTINCT designer_location, designer_name, CAST(NULL AS DATE), 0 FROM d
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.designer_location IS NOT DISTINCT FROM d.designer_location
                                    AND c.designer_name IS NOT DISTINCT FROM d.designer_name)
"""


def _designer_booked_sales_sql() -> str:
    return f"""
WITH l AS ({BOOKED_ORDERS_LEDGER_SQL})
SELECT a.designer_location, a.designer_name, CAST(date_trunc('month', l.order_date) AS DATE) AS month,
       sum(l.sales) AS net_sales, count(*) AS ledger_rows
FROM l JOIN account a ON a.customer_number = l.customer
WHERE a.designer_location IS NOT NULL
GROUP BY 1, 2, 3
"""


DESIGNER_BOOKED_SALES_SQL = _designer_booked_sales_sql()


def _accessory_period_report_sql() -> str:
    week = "CAST(l.order_date - CAST(isodow(l.order_date) - 1 AS INTEGER) AS DATE)"
    periods = [
        ("week_fixed", f"{week} = DATE '2017-12-11'"),
        ("month_fixed", "year(l.order_date) = 2017 AND month(l.order_date) = 12"),
        ("year_fixed", "year(l.order_date) = 2017"),
        ("since_fixed", "l.order_date >= DATE '2017-12-10'"),
        ("week_current", f"{week} = DATE '2018-03-12'"),
        ("month_current", "year(l.order_date) = 2018 AND month(l.order_date) = 3"),
        ("year_current", "year(l.order_date) = 2018"),
        ("since_yesterday", "l.order_date >= DATE '2018-03-14'"),
    ]
    repeats = ["since_yesterday", "week_current", "year_current", "month_current"]
    measures = [f"count(l.customer) FILTER (WHERE {cond}) AS {name}" for name, cond in periods]
    measures += [f"count(l.customer) FILTER (WHERE {dict(periods)[name]}) AS {name}_repeat" for name in repeats]
    return f"""
WITH codes AS (SELECT rtrim(item) AS item FROM sales_details WHERE item LIKE 'AC%'
               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 30),
     l AS (SELECT customer, order_date FROM sales_details WHERE rtrim(item) IN (SELECT item FROM codes)),
     d AS (SELECT customer_number, designer_location, designer_name FROM account WHERE designer_location IS NOT NULL)
SELECT d.designer_location, d.designer_name, {', '.join(measures)}
FROM d LEFT JOIN l ON l.customer = d.customer_number
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
LIMIT 500
"""


ACCESSORY_PERIOD_REPORT_SQL = _accessory_period_report_sql()
