"""What became of web orders and CRM opportunities, followed through submission, booking, shipment and invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.money import TOTAL_DECIMAL, total8
from ordertally.functions.rows import row_digest
from ordertally.operators.checkouts import CHECKOUT_TOTALS_SQL
from ordertally.operators.crm import OPPORTUNITY_CURRENT_STATE_SQL, opportunity_current_state
from ordertally.operators.ledger import BOOKED_ORDERS_LEDGER_SQL, ledger_rows


def order_lifecycle(web_order: DataFrame, order_details: DataFrame, sales_details: DataFrame) -> DataFrame:
    """One row per web order: when it reached each step, the step it is at, and the days until its last invoice.

    With warehouse lines, the stage is ``cancelled``, ``invoiced``, ``shipped``,
    ``part_shipped`` or ``booked``, judged by the lines not cancelled.  Without,
    it is ``submitted`` or ``entered``.  Lines and submissions are summed up together
    per order before they meet the orders, so a task sorts few rows at a time.
    """
    dates = ["cancel_date", "order_date", "ship_date", "invoice_date"]
    once = sales_details.select(row_digest(sales_details).alias("digest"), "order_number", *dates).groupBy("digest", "order_number", *dates).agg(F.lit(True).alias("is_line"))
    submissions = order_details.select(F.col("document_number").alias("order_number"), "submitted_at", F.lit(True).alias("is_submitted"))
    live = F.col("cancel_date").isNull()
    known = once.drop("digest").unionByName(submissions, allowMissingColumns=True).groupBy("order_number").agg(
        F.min("submitted_at").alias("submitted_at"), F.bool_or("is_submitted").alias("is_submitted"),
        F.min("order_date").alias("booked_date"), F.min(F.when(live, F.col("ship_date"))).alias("first_ship_date"),
        F.max(F.when(live, F.col("ship_date"))).alias("last_ship_date"), F.max(F.when(live, F.col("invoice_date"))).alias("last_invoice_date"),
        F.count("is_line").alias("lines"), F.count("cancel_date").alias("cancelled_lines"),
        F.count(F.when(live, F.col("ship_date"))).alias("shipped"), F.count(F.when(live, F.col("invoice_date"))).alias("invoiced"))
    live_lines = F.col("lines") - F.col("cancelled_lines")
    stage = F.when(F.coalesce("lines", F.lit(0)) == 0, F.when(F.col("is_submitted"), "submitted").otherwise("entered")).when(live_lines == 0, "cancelled") \
        .when(F.col("invoiced") == live_lines, "invoiced").when(F.col("shipped") == live_lines, "shipped").when(F.col("shipped") > 0, "part_shipped").otherwise("booked")
    return web_order.select("order_id", "order_number", "create_date").join(known, "order_number", "left") \
        .withColumn("stage", stage).select(
            "order_id", "order_number", "create_date", "submitted_at", "booked_date", "first_ship_date", "last_ship_date", "last_invoice_date",
            *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("lines", "cancelled_lines")], "stage",
            F.when(F.col("stage") == "invoiced", F.date_diff("last_invoice_date", F.to_date("create_date"))).alias("days_to_invoice"))


ORDER_LIFECYCLE_SQL = """
WITH s AS (SELECT document_number AS n, min(submitted_at) AS submitted_at FROM order_details GROUP BY 1),
l AS (SELECT order_number AS n, min(order_date) AS booked_date, count(*) AS lines, count(cancel_date) AS cancelled_lines,
             min(ship_date) FILTER (cancel_date IS NULL) AS first_ship_date, max(ship_date) FILTER (cancel_date IS NULL) AS last_ship_date,
             max(invoice_date) FILTER (cancel_date IS NULL) AS last_invoice_date, count(*) FILTER (cancel_date IS NULL AND invoice_date IS NULL) AS unbilled,
             count(*) FILTER (cancel_date IS NULL AND ship_date IS NULL) AS unshipped
      FROM (SELECT DISTINCT * FROM sales_details) GROUP BY 1),
j AS (SELECT w.*, s.submitted_at, s.n AS sent, l.* EXCLUDE (n),
             CASE WHEN l.n IS NULL THEN CASE WHEN s.n IS NULL THEN 'entered' ELSE 'submitted' END WHEN lines = cancelled_lines THEN 'cancelled'
                  WHEN unbilled = 0 THEN 'invoiced' WHEN unshipped = 0 THEN 'shipped' WHEN first_ship_date IS NOT NULL THEN 'part_shipped' ELSE 'booked' END AS stage
      FROM web_order w LEFT JOIN s ON s.n = w.order_number LEFT JOIN l ON l.n = w.order_number)
SELECT order_id, order_number, create_date, submitted_at, booked_date, first_ship_date, last_ship_date, last_invoice_date, coalesce(lines, 0) AS lines,
       coalesce(cancelled_lines, 0) AS cancelled_lines, stage, CASE WHEN stage = 'invoiced' THEN last_invoice_date - create_date::DATE END AS days_to_invoice FROM j
"""


def opportunity_conversions(opportunities: DataFrame, order_extension: DataFrame, web_order: DataFrame, sold_order: DataFrame,
                            sales_details: DataFrame) -> DataFrame:
    """One row per CRM opportunity: the web orders, checkouts and booked sales it led to, beside the CRM's own amount.

    Extension rows tie an opportunity to its orders and checkouts.  Each order,
    checkout and order number counts once per opportunity.  Sums skip NULLs and
    are NULL if nothing is left.
    """
    state = opportunity_current_state(opportunities).where("opportunity_id is not null") \
        .select("opportunity_id", "status", "created_date", F.col("checkout_amount").alias("crm_amount"))
    named = order_extension.where("opportunity_id is not null")
    orders = named.select("opportunity_id", F.col("cabinet_order_id").alias("order_id")).distinct() \
        .join(web_order.select("order_id", "order_number", "create_date"), "order_id")
    checkouts = named.select("opportunity_id", "sold_order_id").distinct().join(sold_order.select("sold_order_id", total8().alias("total8")), "sold_order_id")
    numbers = orders.where("order_number is not null").select("opportunity_id", "order_number").distinct()
    booked = ledger_rows(sales_details, ["order_number", "sales"]).join(numbers.select("order_number").distinct(), "order_number", "left_semi") \
        .groupBy("order_number").agg(F.sum("sales").alias("sales"))
    return state.join(named.select("opportunity_id").distinct(), "opportunity_id", "full") \
        .join(orders.groupBy("opportunity_id").agg(F.count("*").alias("web_orders"), F.min("create_date").alias("first_order_at")), "opportunity_id", "left") \
        .join(checkouts.groupBy("opportunity_id").agg(F.sum("total8").cast(TOTAL_DECIMAL).alias("checkout_total8")), "opportunity_id", "left") \
        .join(numbers.join(booked, "order_number").groupBy("opportunity_id").agg(F.sum("sales").cast(TOTAL_DECIMAL).alias("booked_sales")), "opportunity_id", "left") \
        .select("opportunity_id", "status", "created_date", "crm_amount", F.coalesce("web_orders", F.lit(0).cast("long")).alias("web_orders"), "first_order_at",
                "checkout_total8", "booked_sales")


OPPORTUNITY_CONVERSIONS_SQL = f"""
WITH state AS ({OPPORTUNITY_CURRENT_STATE_SQL.strip().rstrip(";")}), ledger AS ({BOOKED_ORDERS_LEDGER_SQL.strip().rstrip(";")}), totals AS ({CHECKOUT_TOTALS_SQL.strip().rstrip(";")}),
x AS (SELECT DISTINCT opportunity_id, cabinet_order_id, sold_order_id FROM order_extension WHERE opportunity_id IS NOT NULL),
o AS (SELECT DISTINCT x.opportunity_id, w.order_id, w.order_number, w.create_date FROM x JOIN web_order w ON w.order_id = x.cabinet_order_id),
i AS (SELECT opportunity_id FROM state WHERE opportunity_id IS NOT NULL UNION SELECT opportunity_id FROM x)
SELECT i.opportunity_id, s.status, s.created_date, s.checkout_amount AS crm_amount, (SELECT count(*) FROM o WHERE o.opportunity_id = i.opportunity_id) AS web_orders,
       (SELECT min(create_date) FROM o WHERE o.opportunity_id = i.opportunity_id) AS first_order_at,
       (SELECT sum(total8) FROM totals WHERE sold_order_id IN (SELECT sold_order_id FROM x WHERE x.opportunity_id = i.opportunity_id)) AS checkout_total8,
       (SELECT sum(sales) FROM ledger WHERE order_number IN (SELECT order_number FROM o WHERE o.opportunity_id = i.opportunity_id)) AS booked_sales
FROM i LEFT JOIN state s ON s.opportunity_id = i.opportunity_id
"""
