"""Items that are ordered together, from the orders in the warehouse lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of one order that are paired in one group, at most; larger orders are paired block by block.
BLOCK_ITEMS = 500


def order_items(sales_details: DataFrame) -> DataFrame:
    """Distinct items of each order, from lines never cancelled; trailing blanks of item codes do not count."""
    return sales_details.where("cancel_date is null and order_number is not null and item is not null") \
        .select("order_number", F.rtrim("item").alias("item")).distinct()


def item_pairs(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Each pair of items of an order once, ``item_a`` being the lesser.

    An order of many items is dealt into blocks by a hash of the item, and each
    pair of blocks is a join key of its own, so no task builds all pairs of a
    huge order.
    """
    large = items.groupBy("order_number").count().where(F.col("count") > block_items) \
        .select("order_number", F.ceil(F.col("count") / block_items).cast("int").alias("blocks"))
    dealt = items.join(large, "order_number", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    lesser = dealt.select("order_number", F.col("own").alias("i"), F.col("other").alias("j"), F.col("item").alias("item_a"))
    greater = dealt.select("order_number", F.col("other").alias("i"), F.col("own").alias("j"), F.col("item").alias("item_b"))
    return lesser.join(greater, ["order_number", "i", "j"]).where("item_a < item_b").select("item_a", "item_b")


def items_ordered_together(sales_details: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of items found together in at least ``min_orders`` orders, with the confidence of either and their lift.

    A pair cannot be more frequent than its items, so items in fewer orders are
    dropped before any pairs are formed.  Pairs less frequent than chance stay.
    """
    items = order_items(sales_details)
    orders = items.select("order_number").distinct().count()
    counts = items.groupBy("item").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    pairs = item_pairs(items.join(counts, "item", "left_semi")).groupBy("item_a", "item_b").agg(F.count("*").alias("orders_both")) \
        .where(F.col("orders_both") >= min_orders)
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")), f"item_{side}")
    both = F.col("orders_both").cast("double")
    return pairs.select("item_a", "item_b", "orders_both", "orders_a", "orders_b", (both / F.col("orders_a")).alias("confidence_a_b"),
                        (both / F.col("orders_b")).alias("confidence_b_a"),
                        (both * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


ITEMS_ORDERED_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_number, rtrim(item, ' ') AS item FROM sales_details WHERE cancel_date IS NULL),
counts AS (SELECT item, count(*) AS n FROM items GROUP BY item),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
          FROM items a JOIN items b ON a.order_number = b.order_number AND a.item < b.item GROUP BY ALL HAVING count(*) >= 3)
SELECT item_a, item_b, p.n AS orders_both, a.n AS orders_a, b.n AS orders_b, p.n::DOUBLE / a.n AS confidence_a_b, p.n::DOUBLE / b.n AS confidence_b_a,
       p.n::DOUBLE * (SELECT count(DISTINCT order_number) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN counts a ON a.item = item_a JOIN counts b ON b.item = item_b
"""
