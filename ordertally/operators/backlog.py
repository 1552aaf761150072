"""How the value of open order lines grew and shrank, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions.rows import row_digest

SUM_DECIMAL = "decimal(38,4)"


def daily_open_order_value(sales_details: DataFrame, last_day: dt.date = dt.date(2018, 6, 30)) -> DataFrame:
    """Lines open at the end of each day and their sales, per branch, without gaps from its first order date on.

    A line is open from its order date until it is shipped or cancelled.  With
    neither date it is open if it is marked so, else its end is unknown and it is
    left out.  Each line is one step up and one down; steps are summed up per
    branch and day first, so the running sums go over days, not lines.
    """
    columns = ["branch", "order_date", "ship_date", "cancel_date", "is_open", "sales"]
    once = sales_details.where("order_date is not null").select(row_digest(sales_details).alias("digest"), *columns).groupBy("digest", *columns).agg(F.lit(1))
    after = F.lit(last_day + dt.timedelta(days=1))
    end = F.coalesce(F.least("ship_date", "cancel_date"), F.when(F.col("is_open") == 1, after))
    spans = once.where(end > F.col("order_date")).select("branch", "order_date", end.alias("end"), F.coalesce("sales", F.lit(0)).alias("sales"))
    steps = spans.select("branch", F.explode(F.array(
        F.struct(F.col("order_date").alias("day"), F.lit(1).alias("lines"), F.col("sales")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("lines"), (-F.col("sales")).alias("sales")))).alias("step")).select("branch", "step.*")
    changes = steps.groupBy("branch", "day").agg(F.sum("lines").alias("lines"), F.sum("sales").cast(SUM_DECIMAL).alias("sales"))
    days = sales_details.groupBy("branch").agg(F.min("order_date").alias("first")).where(F.col("first") <= F.lit(last_day)) \
        .select("branch", F.explode(F.sequence("first", F.lit(last_day))).alias("day"))
    sofar = Window.partitionBy("branch").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda column: F.coalesce(F.sum(column).over(sofar), F.lit(0))
    return days.join(changes, ["branch", "day"], "left").select(
        "branch", "day", total("lines").cast("long").alias("open_lines"), total("sales").cast(SUM_DECIMAL).alias("open_sales"))


DAILY_OPEN_ORDER_VALUE_SQL = """
WITH l AS (SELECT branch, order_date, coalesce(sales, 0) AS sales,
                  coalesce(least(ship_date, cancel_date), CASE WHEN is_open = 1 THEN DATE '2018-07-01' END) AS stop
           FROM (SELECT DISTINCT * FROM sales_details) WHERE order_date IS NOT NULL),
d AS (SELECT branch, unnest(generate_series(min(order_date), DATE '2018-06-30', INTERVAL 1 DAY))::DATE AS day FROM l GROUP BY branch)
SELECT d.branch, d.day, count(l.branch) AS open_lines, coalesce(sum(l.sales), 0)::DECIMAL(38,4) AS open_sales
FROM d LEFT JOIN l ON l.branch = d.branch AND l.order_date <= d.day AND l.stop > d.day GROUP BY ALL
"""
