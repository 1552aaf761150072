"""Cart line (``cart_item``) reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions.codes import cart_line_type


def _live_lines(cart_item: DataFrame, product: DataFrame, web_order: DataFrame,
                orders: list[int] | None, code_prefix: str) -> DataFrame:
    """Cart lines joined to their order and product, neither line nor order deleted."""
    ci = cart_item.filter(F.col("cart_item_status") != "D").alias("ci")
    wo = web_order.filter(F.col("order_status") != "D") \
        .select("order_id", "order_number", "order_status")
    if orders is not None:
        wo = wo.filter(F.col("order_number").isin(list(orders)))
    wo = wo.alias("o")
    p = product.filter(~F.col("product_code").startswith(code_prefix)) \
        .select("product_number", "product_code", "model_number", "description").alias("p")
    return (ci.join(wo, F.col("ci.order_id") == F.col("o.order_id"))
            .join(p, F.col("ci.product_number") == F.col("p.product_number")))


def order_cart_lines(cart_item: DataFrame, product: DataFrame, web_order: DataFrame,
                     orders: list[int] | None = None) -> DataFrame:
    """Live cart lines of entered orders with their product, without '0-' codes."""
    return _live_lines(cart_item, product, web_order, orders, "0-").select(
        "o.order_id", "o.order_number", "ci.cart_item_id", "ci.product_number", "ci.quantity",
        "ci.cart_item_status", "p.product_code", "p.model_number", "p.description")


def classified_cart_lines(cart_item: DataFrame, product: DataFrame, web_order: DataFrame,
                          orders: list[int] | None = None) -> DataFrame:
    """Cart lines labelled by line type, without component rows or 'SV0' service codes."""
    lines = _live_lines(cart_item, product, web_order, orders, "SV0").withColumn(
        "item_type", cart_line_type(F.col("ci.system_number"), F.col("ci.work_order_type")))
    return lines.filter(F.col("item_type") != "components").select(
        F.col("o.order_id").alias("web_order_id"), F.col("o.order_number").alias("jde_order_id"),
        "ci.quantity", "ci.cart_item_status", "ci.system_number", "ci.work_order_type",
        "p.model_number", "p.description", "item_type", "ci.cart_item_id")


def cart_line_type_counts(cart_item: DataFrame) -> DataFrame:
    """Per order, cart lines by type, with removed ('D') lines counted apart."""
    removed = F.coalesce(F.col("cart_item_status") == "D", F.lit(False))
    kind = F.when(removed, F.lit("removed")).otherwise(
        cart_line_type(F.col("system_number"), F.col("work_order_type")))
    lines = cart_item.select("order_id", kind.alias("kind"))
    counts = [F.count(F.when(F.col("kind") == k, 1)).alias(k)
              for k in ["parentline", "components", "accessory", "other", "removed"]]
    return lines.groupBy("order_id").agg(*counts)


def cart_item_orphans(cart_item: DataFrame, web_order: DataFrame, product: DataFrame) -> DataFrame:
    """Cart lines whose order or product does not exist."""
    orders = web_order.select(F.col("order_id").alias("_oid")).distinct().withColumn("_has_order", F.lit(True))
    products = product.select(F.col("product_number").alias("_pid")).distinct() \
        .withColumn("_has_product", F.lit(True))
    ci = cart_item.select("cart_item_id", "order_id", "product_number")
    joined = (ci.join(orders, ci["order_id"] == orders["_oid"], "left")
              .join(products, ci["product_number"] == products["_pid"], "left"))
    missing_order = F.col("_has_order").isNull()
    missing_product = F.col("_has_product").isNull()
    return joined.filter(missing_order | missing_product).select(
        "cart_item_id", "order_id", "product_number",
        missing_order.alias("missing_order"), missing_product.alias("missing_product"))


def cart_total_drift(web_order: DataFrame, cart_item: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per web order with live cart lines: header total against the sum of its lines.

    A line's value is quantity times quoted price; removed ('D') lines are
    left out and NULL prices skipped.  ``drift`` is header minus lines and
    ``drifted`` is true when it exceeds ``tolerance`` (NULL when either side
    is unknown).  Lines are summed per order before the join.
    """
    live = cart_item.filter(F.coalesce(F.col("cart_item_status") != "D", F.lit(True)))
    lines = (live.groupBy(F.col("order_id").alias("_oid"))
             .agg(F.count(F.lit(1)).alias("live_lines"),
                  F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("quoted_price"))
                  .cast("decimal(38,4)").alias("lines_total")))
    wo = web_order.select("order_id", "order_number", "order_status", "order_total")
    joined = wo.join(lines, wo["order_id"] == lines["_oid"])
    drift = (F.col("order_total") - F.col("lines_total")).cast("decimal(38,4)")
    return joined.select("order_id", "order_number", "order_status", "order_total", "lines_total", "live_lines",
                         drift.alias("drift"),
                         (F.abs(drift) > F.lit(tolerance).cast("decimal(38,4)")).alias("drifted"))


def top_cart_products(cart_item: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the largest cart quantity, ranked 1 to ``k``.

    One aggregation pass with map-side partial sums (one row per product per
    task), then a bounded top-k (``TakeOrderedAndProject``); the sums are
    exact, so they satisfy any approximate-answer bound.
    """
    live = cart_item.filter(F.coalesce(F.col("cart_item_status") != "D", F.lit(True))
                            & F.col("product_number").isNotNull())
    totals = live.groupBy("product_number").agg(F.sum("quantity").cast("bigint").alias("quantity"))
    top = totals.orderBy(F.col("quantity").desc(), F.col("product_number")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("quantity").desc(), F.col("product_number")))
    return top.select("product_number", "quantity", rank.cast("int").alias("rank"))


# ---- reference SQL (DuckDB) stating what the reports return ------------------------------------

ORDER_CART_LINES_SQL = """
SELECT o.order_id, o.order_number, ci.cart_item_id, ci.product_number, ci.quantity, ci.cart_item_status,
       p.product_code, p.model_number, p.description
FROM cart_item ci JOIN web_order o ON o.order_id = ci.order_id JOIN product p ON p.product_number = ci.product_number
WHERE ci.cart_item_status <> 'D' AND o.order_status <> 'D' AND NOT p.product_code LIKE '0-%'
"""

CLASSIFIED_CART_LINES_SQL = """
SELECT * FROM (
  SELECT o.order_id AS web_order_id, o.order_number AS jde_order_id, ci.quantity, ci.cart_item_status,
         ci.system_number, ci.work_order_type, p.model_number, p.description,
         CASE WHEN ci.system_number IS NOT NULL AND ci.work_order_type IS NOT NULL THEN 'parentline'
              WHEN ci.system_number IS NOT NULL THEN 'components'
              WHEN ci.work_order_type IS NULL THEN 'accessory' ELSE 'other' END AS item_type,
         ci.cart_item_id
  FROM cart_item ci JOIN web_order o ON o.order_id = ci.order_id
  JOIN product p ON p.product_number = ci.product_number
  WHERE ci.cart_item_status <> 'D' AND o.order_status <> 'D' AND NOT p.product_code LIKE 'SV0%') t
WHERE item_type <> 'components'
"""

CART_LINE_TYPE_COUNTS_SQL = """
SELECT order_id,
       count(*) FILTER (WHERE NOT d AND system_number IS NOT NULL AND work_order_type IS NOT NULL) AS parentline,
       count(*) FILTER (WHERE NOT d AND system_number IS NOT NULL AND work_order_type IS NULL) AS components,
       count(*) FILTER (WHERE NOT d AND system_number IS NULL AND work_order_type IS NULL) AS accessory,
       count(*) FILTER (WHERE NOT d AND system_number IS NULL AND work_order_type IS NOT NULL) AS other,
       count(*) FILTER (WHERE d) AS removed
FROM (SELECT *, coalesce(cart_item_status = 'D', false) AS d FROM cart_item) c
GROUP BY order_id
"""

CART_ITEM_ORPHANS_SQL = """
SELECT * FROM (
  SELECT ci.cart_item_id, ci.order_id, ci.product_number,
         NOT EXISTS (SELECT 1 FROM web_order o WHERE o.order_id = ci.order_id) AS missing_order,
         ci.product_number IS NULL
           OR NOT EXISTS (SELECT 1 FROM product p WHERE p.product_number = ci.product_number) AS missing_product
  FROM cart_item ci) t
WHERE missing_order OR missing_product
"""

CART_TOTAL_DRIFT_SQL = """
WITH l AS (SELECT order_id, count(*) AS live_lines, sum(quantity * quoted_price) AS lines_total FROM cart_item
           WHERE cart_item_status <> 'D' OR cart_item_status IS NULL GROUP BY 1)
SELECT o.order_id, o.order_number, o.order_status, o.order_total, l.lines_total, l.live_lines,
       o.order_total - l.lines_total AS drift, abs(o.order_total - l.lines_total) > 0.01 AS drifted
FROM web_order o JOIN l USING (order_id)
"""
