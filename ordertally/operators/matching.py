"""Links that the tables lack: likely checkouts of web orders, and accounts and users that are one customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _nearest_in_time(orders: DataFrame, free: DataFrame, hours: int) -> DataFrame:
    """order_id and the nearest free checkout of the same user, at most ``hours`` before or after.

    Only pairs of which one side has no order number fit.  Both sides are merged
    by time, so each order sees the last checkout before it and the first after
    it, without being paired with all others.  Checkouts are copied to the periods
    around their own, so a busy user is spread over as many groups as periods.
    """
    seconds = hours * 3600
    period = lambda c: F.floor(F.timestamp_diff("SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col(c)) / seconds)
    seen = free.where("user_id is not null").select(
        F.lit(None).cast("long").alias("order_id"), "user_id", F.explode(F.array(*[period("create_date") + d for d in (-1, 0, 1)])).alias("period"), "create_date", "sold_order_id",
        F.col("order_number").isNull().alias("unnumbered"))
    asking = orders.where("user_id is not null").select(
        "order_id", "user_id", period("create_date").alias("period"), "create_date", F.lit(None).cast("long").alias("sold_order_id"), F.col("order_number").isNull().alias("unnumbered"))
    both = seen.unionByName(asking)

    def met(latest: bool) -> Column:
        own = Window.partitionBy("user_id", "period").orderBy(F.col("create_date") if latest else F.desc("create_date")).rangeBetween(Window.unboundedPreceding, 0)
        pick = F.max if latest else F.min
        found = F.struct("create_date", (-F.col("sold_order_id") if latest else F.col("sold_order_id")).alias("id"))
        anyone = pick(F.when(F.col("sold_order_id").isNotNull(), found)).over(own)
        fitting = pick(F.when(F.col("sold_order_id").isNotNull() & F.col("unnumbered"), found)).over(own)
        return F.when(F.col("unnumbered"), anyone).otherwise(fitting)

    sides = both.withColumns({"before": met(True), "after": met(False)}).where("order_id is not null")
    distance = lambda side: F.abs(F.timestamp_diff("MICROSECOND", F.col(f"{side}.create_date"), F.col("create_date")))
    candidates = F.array(*[F.when(distance(side) <= seconds * 1_000_000, F.struct(distance(side).alias("apart"), (sign * F.col(f"{side}.id")).alias("sold_order_id")))
                            for side, sign in (("before", -1), ("after", 1))])
    return sides.select("order_id", F.array_min(candidates).alias("best")).where("best is not null").select("order_id", "best.sold_order_id")


def missing_checkout_links(web_order: DataFrame, order_extension: DataFrame, sold_order: DataFrame, hours: int = 24) -> DataFrame:
    """The likely checkout of each web order whose extension rows name none.

    A checkout that no extension row names fits by order number, or, where a
    number is missing, by user and time.  A fit by number comes first, then the
    nearest in time, then the smallest id.  ``shared`` marks checkouts that
    several orders take.
    """
    checkouts = sold_order.select("sold_order_id", "order_number", "user_id", "create_date")
    linked = order_extension.join(checkouts.select("sold_order_id"), "sold_order_id", "left_semi").select(F.col("cabinet_order_id").alias("order_id"))
    orders = web_order.select("order_id", "order_number", "user_id", "create_date").join(linked, "order_id", "left_anti")
    free = checkouts.join(order_extension.select("sold_order_id"), "sold_order_id", "left_anti")
    apart = F.abs(F.timestamp_diff("MICROSECOND", F.col("o.create_date"), F.col("c.create_date")))
    by_number = orders.alias("o").join(free.alias("c"), F.col("o.order_number") == F.col("c.order_number")) \
        .groupBy("order_id").agg(F.min(F.struct(apart.alias("apart"), "sold_order_id"))["sold_order_id"].alias("numbered"))
    by_time = _nearest_in_time(orders, free, hours).withColumnRenamed("sold_order_id", "timed")
    found = orders.select("order_id").join(by_number, "order_id", "left").join(by_time, "order_id", "left").select(
        "order_id", F.coalesce("numbered", "timed").alias("sold_order_id"),
        F.when(F.col("numbered").isNotNull(), "number").when(F.col("timed").isNotNull(), "time").otherwise("none").alias("matched_by"))
    taken = found.where("sold_order_id is not null").groupBy("sold_order_id").agg((F.count("*") > 1).alias("shared"))
    return found.join(taken, "sold_order_id", "left").select("order_id", "sold_order_id", "matched_by", F.coalesce("shared", F.lit(False)).alias("shared"))


MISSING_CHECKOUT_LINKS_SQL = """
WITH o AS (SELECT * FROM web_order WHERE order_id NOT IN (SELECT cabinet_order_id FROM order_extension WHERE sold_order_id IN (SELECT sold_order_id FROM sold_order))),
c AS (SELECT * FROM sold_order s WHERE NOT EXISTS (SELECT 1 FROM order_extension e WHERE e.sold_order_id = s.sold_order_id)),
fits AS (SELECT o.order_id, c.sold_order_id, 'number' AS matched_by, abs(epoch_us(o.create_date) - epoch_us(c.create_date)) AS apart FROM o JOIN c ON o.order_number = c.order_number
         UNION ALL SELECT o.order_id, c.sold_order_id, 'time', abs(epoch_us(o.create_date) - epoch_us(c.create_date)) FROM o JOIN c ON o.user_id = c.user_id
         WHERE (o.order_number IS NULL OR c.order_number IS NULL) AND abs(epoch_us(o.create_date) - epoch_us(c.create_date)) <= 86400000000),
best AS (SELECT * FROM fits QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY matched_by, apart, sold_order_id) = 1)
SELECT o.order_id, b.sold_order_id, coalesce(b.matched_by, 'none') AS matched_by,
       b.sold_order_id IS NOT NULL AND count(*) OVER (PARTITION BY b.sold_order_id) > 1 AS shared
FROM o LEFT JOIN best b ON b.order_id = o.order_id
"""
