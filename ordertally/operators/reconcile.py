"""Order total reconciliation across the web site, the checkout and the back office.

Every side is aggregated to one row per order before it is joined, so a join
never multiplies lines by lines and each shuffle carries one row per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.functions.literals import ts_lit
from ordertally.functions.money import TOTAL_DECIMAL, total6
from ordertally.operators.ledger import BOOKED_ORDERS_LEDGER_SQL, ledger_rows

def submitted_dollars(price: Column, whole_dollars: bool = False) -> Column:
    """A price stored in hundredths of a dollar, as exact dollars.

    ``whole_dollars`` truncates each price to whole dollars, as an integer
    division of the stored value by 100 would.
    """
    if whole_dollars:
        return F.floor(price / 100).cast("decimal(20,0)")
    return price.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")


def _entered(web_order: DataFrame, since: dt.datetime | str) -> DataFrame:
    return web_order.filter(F.col("date_entered") >= ts_lit(since))


def _lines_of(lines: DataFrame, key: str, orders: DataFrame) -> DataFrame:
    """Only the lines of the given orders, before they are aggregated.

    The order numbers of a date window are few next to all lines; the semi
    join drops other lines before the aggregation shuffle (AQE broadcasts a
    small key set), and otherwise the aggregation reuses its partitioning.
    """
    keys = orders.select(F.col("order_number").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return lines.join(keys, lines[key] == keys["_k"], "left_semi")


def submitted_order_totals(web_order: DataFrame, order_details: DataFrame, since: dt.datetime | str,
                           whole_dollars: bool = False) -> DataFrame:
    """Sum of submitted line prices (hundredths → dollars) per entered order."""
    dollars = submitted_dollars(F.col("extended_price"), whole_dollars)
    wo = _entered(web_order, since).select("order_number", "order_id", "date_entered")
    lines = (_lines_of(order_details, "document_number", wo).groupBy("document_number")
             .agg(F.sum(dollars).cast(TOTAL_DECIMAL).alias("submitted_total")))
    return wo.join(lines, wo["order_number"] == lines["document_number"]) \
        .select("order_number", "order_id", "date_entered", "submitted_total")


def current_order_totals(web_order: DataFrame, order_item: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Sum of current back-office line prices per entered order."""
    wo = _entered(web_order, since).select("order_number", "order_id", "date_entered")
    lines = (_lines_of(order_item, "order_number", wo).groupBy(F.col("order_number").alias("_on"))
             .agg(F.sum("extended_price").cast(TOTAL_DECIMAL).alias("current_total")))
    return wo.join(lines, wo["order_number"] == lines["_on"]) \
        .select("order_number", "order_id", "date_entered", "current_total")


def dropped_line_audit(web_order: DataFrame, order_details: DataFrame, order_item: DataFrame,
                       since: dt.datetime | str, tolerance: float = 0.01) -> DataFrame:
    """Web, submitted and current totals per entered order, flagging gaps and differences."""
    wo = _entered(web_order, since).filter(F.col("order_number").isNotNull()) \
        .select("order_id", "order_number", "order_status", F.col("order_total").alias("web_total"))
    submitted = (_lines_of(order_details, "document_number", wo).groupBy(F.col("document_number").alias("_sn"))
                 .agg(F.sum(submitted_dollars(F.col("extended_price"))).cast(TOTAL_DECIMAL).alias("submitted_total"),
                      F.count(F.lit(1)).alias("submitted_lines")))
    current = (_lines_of(order_item, "order_number", wo).groupBy(F.col("order_number").alias("_cn"))
               .agg(F.sum("extended_price").cast(TOTAL_DECIMAL).alias("current_total"),
                    F.count(F.lit(1)).alias("current_lines")))
    joined = (wo.join(submitted, wo["order_number"] == submitted["_sn"], "left")
              .join(current, wo["order_number"] == current["_cn"], "left"))
    sub_n = F.coalesce("submitted_lines", F.lit(0))
    cur_n = F.coalesce("current_lines", F.lit(0))
    missing = (F.when((sub_n == 0) & (cur_n == 0), F.lit("both"))
               .when(sub_n == 0, F.lit("submitted"))
               .when(cur_n == 0, F.lit("current")))
    tol = F.lit(tolerance).cast("decimal(38,4)")

    def apart(a: str, b: str) -> Column:
        return F.coalesce(F.abs(F.col(a) - F.col(b)) > tol, F.lit(False))

    differs = apart("web_total", "submitted_total") | apart("web_total", "current_total") | \
        apart("submitted_total", "current_total")
    return joined.select(
        "order_id", "order_number", "order_status", "web_total", "submitted_total", "current_total",
        sub_n.cast("bigint").alias("submitted_lines"), cur_n.cast("bigint").alias("current_lines"),
        missing.alias("missing_side"), differs.alias("differs"))


def order_line_changes(order_details: DataFrame, order_item: DataFrame) -> DataFrame:
    """Per (order, line): submitted against current price and the kind of change."""
    submitted = (order_details.groupBy(F.col("document_number").alias("order_number"), "line_number")
                 .agg(F.sum(submitted_dollars(F.col("extended_price"))).cast(TOTAL_DECIMAL).alias("submitted_price"),
                      F.lit(True).alias("_s")))
    current = (order_item.groupBy("order_number", "line_number")
               .agg(F.sum("extended_price").cast(TOTAL_DECIMAL).alias("current_price"), F.lit(True).alias("_c")))
    joined = submitted.join(current, ["order_number", "line_number"], "full_outer")
    change = (F.when(F.col("_c").isNull(), F.lit("dropped"))
              .when(F.col("_s").isNull(), F.lit("added"))
              .when(F.col("submitted_price").isNotNull() & F.col("current_price").isNotNull()
                    & (F.col("submitted_price") != F.col("current_price")), F.lit("changed"))
              .otherwise(F.lit("same")))
    return joined.select("order_number", "line_number", "submitted_price", "current_price", change.alias("change"))


def _join_known(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``; rows with a NULL key match nothing and go round the join, not all into one task."""
    known = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    return known.unionByName(left.filter(F.col(key).isNull()), allowMissingColumns=True)


def three_way_order_reconciliation(web_order: DataFrame, order_extension: DataFrame,
                                   sold_order: DataFrame, sales_details: DataFrame,
                                   tolerance: float = 0.01) -> DataFrame:
    """Web total, checkout six-term total and net booked sales per web order.

    Booked sales come from the bookings ledger of ``sales_details``
    (reversals included, repeated ledger rows once).
    """
    ledger = ledger_rows(sales_details, ["order_number", "sales"])
    ext = order_extension.select("cabinet_order_id", "sold_order_id").distinct()
    checkout = sold_order.select("sold_order_id", total6().alias("checkout_total6"),
                                 F.lit(True).alias("_has_checkout"))
    booked = (ledger.groupBy("order_number")
              .agg(F.sum("sales").cast(TOTAL_DECIMAL).alias("booked_sales"),
                   F.count(F.lit(1)).alias("booked_lines")))
    wo = web_order.select("order_id", "order_number", F.col("order_total").alias("web_total"))
    paid = _join_known(ext, checkout, "sold_order_id")
    joined = _join_known(wo, booked, "order_number").join(paid, F.col("order_id") == F.col("cabinet_order_id"), "left")
    lines = F.coalesce("booked_lines", F.lit(0)).cast("bigint")
    tol = F.lit(tolerance).cast("decimal(38,4)")
    close = ((F.abs(F.col("web_total") - F.col("checkout_total6")) <= tol)
             & (F.abs(F.col("web_total") - F.col("booked_sales")) <= tol)
             & (F.abs(F.col("checkout_total6") - F.col("booked_sales")) <= tol))
    status = (F.when(F.col("order_number").isNull(), F.lit("unsubmitted"))
              .when(F.col("_has_checkout").isNull(), F.lit("no_checkout"))
              .when(lines == 0, F.lit("not_booked"))
              .when(F.coalesce(close, F.lit(False)), F.lit("matched"))
              .otherwise(F.lit("differs")))
    return joined.select("order_id", "order_number", "web_total", "sold_order_id", "checkout_total6",
                         "booked_sales", lines.alias("booked_lines"), status.alias("status"))


# ---- reference SQL (DuckDB) stating what the reports return ------------------------------------

SUBMITTED_ORDER_TOTALS_SQL = """
SELECT o.order_number, o.order_id, o.date_entered, sum(d.extended_price * 0.01)
         AS submitted_total
FROM web_order o JOIN order_details d ON d.document_number = o.order_number
WHERE o.date_entered >= TIMESTAMP '2017-11-15 00:00:00'
GROUP BY 1, 2, 3
"""

CURRENT_ORDER_TOTALS_SQL = """
SELECT o.order_number, o.order_id, o.date_entered, sum(i.extended_price) AS current_total
FROM web_order o JOIN order_item i ON i.order_number = o.order_number
WHERE o.date_entered >= TIMESTAMP '2017-11-15 00:00:00'
GROUP BY 1, 2, 3
"""

DROPPED_LINE_AUDIT_SQL = """
WITH s AS (SELECT document_number AS n, sum(extended_price * 0.01) AS t, count(*) AS c
           FROM order_details GROUP BY 1),
     c AS (SELECT order_number AS n, sum(extended_price) AS t, count(*) AS c FROM order_item GROUP BY 1),
     j AS (SELECT o.order_id, o.order_number, o.order_status, o.order_total AS web_total,
                  s.t AS submitted_total, c.t AS current_total,
                  coalesce(s.c, 0) AS submitted_lines, coalesce(c.c, 0) AS current_lines
           FROM web_order o LEFT JOIN s ON s.n = o.order_number LEFT JOIN c ON c.n = o.order_number
           WHERE o.order_number IS NOT NULL AND o.date_entered >= TIMESTAMP '2017-11-15 00:00:00')
SELECT *,
       CASE WHEN submitted_lines = 0 AND current_lines = 0 THEN 'both'
            WHEN submitted_lines = 0 THEN 'submitted' WHEN current_lines = 0 THEN 'current' END AS missing_side,
       coalesce(abs(web_total - submitted_total) > 0.01, false)
         OR coalesce(abs(web_total - current_total) > 0.01, false)
         OR coalesce(abs(submitted_total - current_total) > 0.01, false) AS differs
FROM j
"""

ORDER_LINE_CHANGES_SQL = """
WITH s AS (SELECT document_number AS order_number, line_number,
                  sum(extended_price * 0.01) AS p FROM order_details GROUP BY 1, 2),
     c AS (SELECT order_number, line_number, sum(extended_price) AS p FROM order_item GROUP BY 1, 2)
SELECT coalesce(s.order_number, c.order_number) AS order_number, coalesce(s.line_number, c.line_number) AS line_number,
       s.p AS submitted_price, c.p AS current_price,
       CASE WHEN c.order_number IS NULL THEN 'dropped' WHEN s.order_number IS NULL THEN 'added'
            WHEN s.p IS NOT NULL AND c.p IS NOT NULL AND s.p <> c.p THEN 'changed' ELSE 'same' END AS change
FROM s FULL OUTER JOIN c ON s.order_number = c.order_number AND s.line_number = c.line_number
"""


def _three_way_sql() -> str:
    return f"""
WITH l AS ({BOOKED_ORDERS_LEDGER_SQL}),
     b AS (SELECT order_number, sum(sales) AS booked_sales, count(*) AS booked_lines FROM l GROUP BY 1),
     e AS (SELECT DISTINCT cabinet_order_id, sold_order_id FROM order_extension),
     j AS (SELECT o.order_id, o.order_number, o.order_total AS web_total, e.sold_order_id,
                  s.total_price + s.adjust_amount - s.discount_amount + s.shipping_surcharge + s.delivery_charge
                    + s.tax AS checkout_total6,
                  s.sold_order_id IS NOT NULL AS has_checkout,
                  b.booked_sales, coalesce(b.booked_lines, 0) AS booked_lines
           FROM web_order o LEFT JOIN e ON e.cabinet_order_id = o.order_id
           LEFT JOIN sold_order s ON s.sold_order_id = e.sold_order_id
           LEFT JOIN b ON b.order_number = o.order_number)
SELECT order_id, order_number, web_total, sold_order_id, checkout_total6, booked_sales, booked_lines,
       CASE WHEN order_number IS NULL THEN 'unsubmitted' WHEN NOT has_checkout THEN 'no_checkout'
            WHEN booked_lines = 0 THEN 'not_booked'
            WHEN abs(web_total - checkout_total6) <= 0.01 AND abs(web_total - booked_sales) <= 0.01
                 AND abs(checkout_total6 - booked_sales) <= 0.01 THEN 'matched'
            ELSE 'differs' END AS status
FROM j
"""


THREE_WAY_ORDER_RECONCILIATION_SQL = _three_way_sql()
