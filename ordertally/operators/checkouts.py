"""Web checkout (``sold_order``) reports: totals, extracts and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.calendar import month_start
from ordertally.functions.codes import cart_type
from ordertally.functions.literals import as_datetime, ts_lit
from ordertally.functions.money import TOTAL_DECIMAL, summed_total, total6, total8
from ordertally.sources.schemas import columns_of

SOLD_ORDER_COLUMNS = columns_of("sold_order")
ACCOUNT_COLUMNS = columns_of("account")


def checkout_totals(sold_order: DataFrame) -> DataFrame:
    """Eight-term and six-term total of every checkout."""
    return sold_order.select("sold_order_id", "create_date", "customer_number",
                             total8().alias("total8"), total6().alias("total6"))


def daily_web_order_total(sold_order: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Checkout total per calendar day since ``as_of`` minus 24 hours, newest day first.

    The cut is a point in time, not a day boundary, and has no upper bound.
    Each of the eight terms is summed over the day, then the sums combined.
    """
    since = as_datetime(as_of) - dt.timedelta(days=1)
    return (sold_order.filter(F.col("create_date") >= ts_lit(since))
            .groupBy(F.to_date("create_date").alias("date"))
            .agg(summed_total().alias("web_order_daily_total"))
            .select("web_order_daily_total", "date")
            .orderBy(F.col("date").desc()))


def table_extract(df: DataFrame, columns: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """Column extract of any table: chosen columns as stored, optionally capped (any rows)."""
    out = df.select(*(columns or df.columns))
    return out.limit(limit) if limit is not None else out


def checkout_extract(sold_order: DataFrame, limit: int = 1000) -> DataFrame:
    """Up to ``limit`` checkout headers with all columns as stored (any rows)."""
    return sold_order.select(*SOLD_ORDER_COLUMNS).limit(limit)


def sold_orders_with_customer(sold_order: DataFrame, account: DataFrame, limit: int = 1000) -> DataFrame:
    """Up to ``limit`` checkouts left-joined to their account, checkout columns only.

    The cap is taken before the join (a left join keeps every checkout at
    least once), so only ``limit`` checkouts meet the account table.
    """
    head = sold_order.select(*SOLD_ORDER_COLUMNS).limit(limit)
    keys = account.select(F.col("customer_number").alias("_acct"))
    joined = head.join(keys, head["customer_number"] == keys["_acct"], "left")
    return joined.select(*SOLD_ORDER_COLUMNS).limit(limit)


def non_phone_orders(sold_order: DataFrame, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Checkouts not paid 'By Phone' (exact text) created in ``[start, end]``."""
    return sold_order.filter(
        (F.col("payment_option") != "By Phone")
        & (F.col("create_date") >= ts_lit(start)) & (F.col("create_date") <= ts_lit(end))
    ).select(*SOLD_ORDER_COLUMNS)


def sold_orders_since(sold_order: DataFrame, since: dt.datetime | str) -> DataFrame:
    """All checkout columns since a date, newest id first."""
    return (sold_order.filter(F.col("create_date") >= ts_lit(since))
            .select(*SOLD_ORDER_COLUMNS).orderBy(F.col("sold_order_id").desc()))


def sold_orders_with_user(sold_order: DataFrame, web_user: DataFrame, account: DataFrame,
                          since: dt.datetime | str) -> DataFrame:
    """Checkouts since a date with the user name and the account reached through the user."""
    so = sold_order.filter(F.col("create_date") >= ts_lit(since)).alias("so")
    u = web_user.select("user_id", F.col("customer_number").alias("user_customer"), "user_name").alias("u")
    acct = account.select(*[F.col(c).alias(f"account_{c}") for c in ACCOUNT_COLUMNS])
    joined = (so.join(u, F.col("so.user_id") == F.col("u.user_id"))
              .join(acct, F.col("u.user_customer") == F.col("account_customer_number")))
    return joined.select(
        "so.sold_order_id", "so.order_type", "so.order_name", "so.customer_number", "so.total_price",
        "so.adjust_amount", "so.shipping_surcharge", "so.delivery_charge", "so.discount_amount",
        "so.create_date", "u.user_name", *[f"account_{c}" for c in ACCOUNT_COLUMNS],
    ).orderBy(F.col("sold_order_id").desc())


def _pro_checkouts(sold_order: DataFrame, account: DataFrame, since: dt.datetime,
                   customer_type: str) -> DataFrame:
    pro = account.filter(F.col("customer_type") == customer_type) \
        .select(F.col("customer_number").alias("_acct"), "customer_type")
    so = sold_order.filter(F.col("create_date") >= ts_lit(since))
    return so.join(pro, so["customer_number"] == pro["_acct"])


def recent_pro_orders(sold_order: DataFrame, account: DataFrame, as_of: dt.datetime | str,
                      customer_type: str = "PRO") -> DataFrame:
    """Checkouts of professional accounts in the 24 hours before ``as_of``, with total8."""
    since = as_datetime(as_of) - dt.timedelta(days=1)
    return _pro_checkouts(sold_order, account, since, customer_type).select(
        "sold_order_id", "order_type", "order_number", "order_name", "customer_number", "user_id",
        "create_date", total8().alias("sold_order_total"), "customer_type")


def referral_orders(sold_order: DataFrame, account: DataFrame, since: dt.datetime | str,
                    customer_type: str = "PRO") -> DataFrame:
    """Checkouts of professional accounts since a date, with quote, style and total8; oldest first."""
    return _pro_checkouts(sold_order, account, as_datetime(since), customer_type).select(
        "sold_order_id", "quote_id", "order_type", "order_name", "customer_number", "user_id",
        "create_date", "style_id", total8().alias("sold_order_total")).orderBy("create_date")


def style_range(first: int = 179, last: int = 198) -> list[int]:
    """Door style numbers of the style reports (179 to 198 by default)."""
    return list(range(first, last + 1))


def sold_orders_by_style(sold_order: DataFrame, styles: list[str]) -> DataFrame:
    """Checkouts whose style_id is listed (exact text), with total8."""
    return sold_order.filter(F.col("style_id").isin(list(styles))).select(
        "sold_order_id", "order_type", "order_number", "order_name", "customer_number", "user_id",
        "create_date", total8().alias("sold_order_total"))


def approx_monthly_checkout_customers(sold_order: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct checkout customers per calendar month.

    Uses mergeable HLL sketches (``hll_sketch_agg``): each task keeps one
    fixed-size sketch per month, and small months are counted almost exactly
    because the sketch lists its hashes until it fills.  With
    ``lg_config_k = 14`` the relative standard error is about 0.8%.
    """
    return (sold_order.filter(F.col("customer_number").isNotNull())
            .groupBy(month_start(F.col("create_date")).alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_number", lg_config_k)).alias("approx_customers")))


def approx_checkout_total_quantiles(sold_order: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of total8 per order type.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so a group's rows never meet in one task.
    Its rank error is at most ``1 / accuracy`` of the group size.
    """
    t = sold_order.select("order_type", total8().alias("t8")).filter(F.col("t8").isNotNull())
    q = F.percentile_approx("t8", [0.5, 0.9], accuracy)
    return (t.groupBy("order_type")
            .agg(F.count("t8").alias("checkouts"), q.alias("_q"))
            .select("order_type", "checkouts",
                    F.col("_q")[0].cast(TOTAL_DECIMAL).alias("p50_total8"),
                    F.col("_q")[1].cast(TOTAL_DECIMAL).alias("p90_total8")))


def checkout_account_mismatch(sold_order: DataFrame, web_user: DataFrame) -> DataFrame:
    """Checkouts whose account disagrees with the placing user's account."""
    u = web_user.select(F.col("user_id").alias("_uid"), F.col("customer_number").alias("user_customer"))
    so = sold_order.select("sold_order_id", "user_id", F.col("customer_number").alias("checkout_customer"))
    joined = so.join(u, so["user_id"] == u["_uid"], "left")
    issue = (F.when(F.col("_uid").isNull(), F.lit("no_user"))
             .when(F.col("checkout_customer").isNull() | F.col("user_customer").isNull(), F.lit("no_account"))
             .when(F.col("checkout_customer") != F.col("user_customer"), F.lit("different")))
    return (joined.select("sold_order_id", "user_id", "checkout_customer",
                          F.when(F.col("_uid").isNotNull(), F.col("user_customer")).alias("user_customer"),
                          issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


def user_order_history(sold_order: DataFrame, user_id: int, transaction_id: str) -> DataFrame:
    """One user's checkouts as shopping-cart rows for the order history page."""
    zero = F.lit(0).cast("decimal(19,4)")
    return (sold_order.filter(F.col("user_id") == F.lit(user_id))
            .select(F.lit(transaction_id).alias("transaction_id"),
                    F.col("shipping_surcharge").alias("freight"), "csr", "acd", "customer_number",
                    "adjust_amount", F.col("sold_order_id").alias("quote_id"),
                    F.col("user_id").alias("login_user_id"), F.col("order_name").alias("quote_name"),
                    F.col("total_price").alias("item_total"), "style_id",
                    F.col("discount").alias("promotion_discount"),
                    cart_type(F.col("order_type"), {"website": "order", "2020": "2020order"}).alias("cart_type"),
                    "create_date", "update_date", "delivery_charge", "tax",
                    F.coalesce("total_price_discounted", zero).alias("item_total_discounted"),
                    F.coalesce("adjust_amount_discounted", zero).alias("adjust_amount_discounted"),
                    F.coalesce("special_promotion_value", zero).alias("special_promotion"),
                    F.coalesce("total_coupon_discounted", zero).alias("coupon_discounted"))
            .orderBy("quote_id"))


def user_quote_history(quote: DataFrame, user_id: int, transaction_id: str) -> DataFrame:
    """One user's quotes as shopping-cart rows; the multiplier is shown as promotion discount.

    ``quote`` has order_id, user_id, customer_number, type, quote_name,
    style_id, csr, acd, freight_cost, adjust_amount, total_price, multiplier,
    special_promotion_value, create_date and update_date.
    """
    zero = F.lit(0).cast("decimal(19,4)")
    return (quote.filter(F.col("user_id") == F.lit(user_id))
            .orderBy("order_id", "type")
            .select(F.lit(transaction_id).alias("transaction_id"),
                    F.col("freight_cost").alias("freight"), "csr", "acd", "customer_number",
                    "adjust_amount", F.col("order_id").alias("quote_id"),
                    F.col("user_id").alias("login_user_id"), "quote_name",
                    F.col("total_price").alias("item_total"), "style_id",
                    F.col("multiplier").alias("promotion_discount"),
                    cart_type(F.col("type"), {"SQ": "quote", "2020SQ": "2020quote"}).alias("cart_type"),
                    "create_date", "update_date",
                    F.coalesce("special_promotion_value", zero).alias("special_promotion")))


def sold_orders_with_cards(sold_order: DataFrame, card: DataFrame, since: dt.datetime | str,
                           user_id: int | None = None) -> DataFrame:
    """Checkouts since a date (optionally one user's) with their card header where one exists.

    ``card`` is keyed by ``order_id`` (the checkout id); card columns are
    prefixed ``card_``.
    """
    so = sold_order.filter(F.col("create_date") >= ts_lit(since))
    if user_id is not None:
        so = so.filter(F.col("user_id") == F.lit(user_id))
    c = card.select(*[F.col(x).alias(f"card_{x}") for x in card.columns])
    return so.join(c, so["sold_order_id"] == c["card_order_id"], "left")


# ---- reference SQL (DuckDB) stating what the reports return ------------------------------------

TOTAL8_SQL = ("(total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax"
              " - total_coupon_discounted + special_promotion_value)")
TOTAL6_SQL = "(total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax)"

CHECKOUT_TOTALS_SQL = f"""
SELECT sold_order_id, create_date, customer_number, {TOTAL8_SQL} AS total8, {TOTAL6_SQL} AS total6
FROM sold_order
"""

DAILY_WEB_ORDER_TOTAL_SQL = """
SELECT sum(total_price) + sum(adjust_amount) - sum(discount_amount) + sum(shipping_surcharge)
       + sum(delivery_charge) + sum(tax) - sum(total_coupon_discounted) + sum(special_promotion_value)
         AS web_order_daily_total,
       CAST(create_date AS DATE) AS date
FROM sold_order WHERE create_date >= TIMESTAMP '2018-03-14 12:00:00'
GROUP BY 2 ORDER BY 2 DESC
"""

NON_PHONE_ORDERS_SQL = """
SELECT * FROM sold_order
WHERE payment_option <> 'By Phone'
  AND create_date BETWEEN TIMESTAMP '2017-12-31 00:00:00' AND TIMESTAMP '2018-01-31 00:00:00'
"""

SOLD_ORDERS_SINCE_SQL = """
SELECT * FROM sold_order WHERE create_date >= TIMESTAMP '2018-01-01 00:00:00' ORDER BY sold_order_id DESC
"""

SOLD_ORDERS_WITH_USER_SQL = """
SELECT so.sold_order_id, so.order_type, so.order_name, so.customer_number, so.total_price, so.adjust_amount,
       so.shipping_surcharge, so.delivery_charge, so.discount_amount, so.create_date, u.user_name,
       a.customer_number AS account_customer_number, a.customer_name AS account_customer_name,
       a.customer_type AS account_customer_type, a.branch_number AS account_branch_number,
       a.account_manager AS account_account_manager, a.account_manager_name AS account_account_manager_name,
       a.is_credit_restricted AS account_is_credit_restricted, a.designer_location AS account_designer_location,
       a.designer_name AS account_designer_name, a.create_date AS account_create_date
FROM sold_order so JOIN web_user u ON so.user_id = u.user_id JOIN account a ON u.customer_number = a.customer_number
WHERE so.create_date >= TIMESTAMP '2017-12-31 00:00:00'
ORDER BY so.sold_order_id DESC
"""

RECENT_PRO_ORDERS_SQL = f"""
SELECT so.sold_order_id, so.order_type, so.order_number, so.order_name, so.customer_number, so.user_id,
       so.create_date, {TOTAL8_SQL} AS sold_order_total, a.customer_type
FROM sold_order so JOIN account a ON so.customer_number = a.customer_number
WHERE so.create_date >= TIMESTAMP '2018-03-14 12:00:00' AND a.customer_type = 'PRO'
"""

REFERRAL_ORDERS_SQL = f"""
SELECT so.sold_order_id, so.quote_id, so.order_type, so.order_name, so.customer_number, so.user_id,
       so.create_date, so.style_id, {TOTAL8_SQL} AS sold_order_total
FROM sold_order so JOIN account a ON so.customer_number = a.customer_number
WHERE so.create_date >= TIMESTAMP '2016-01-03 00:00:00' AND a.customer_type = 'PRO'
ORDER BY so.create_date
"""

SOLD_ORDERS_BY_STYLE_SQL = f"""
SELECT sold_order_id, order_type, order_number, order_name, customer_number, user_id, create_date,
       {TOTAL8_SQL} AS sold_order_total
FROM sold_order WHERE style_id IN ({', '.join(f"'{s}'" for s in range(179, 199))})
"""

CHECKOUT_ACCOUNT_MISMATCH_SQL = """
SELECT * FROM (
  SELECT so.sold_order_id, so.user_id, so.customer_number AS checkout_customer, u.customer_number AS user_customer,
         CASE WHEN u.user_id IS NULL THEN 'no_user'
              WHEN so.customer_number IS NULL OR u.customer_number IS NULL THEN 'no_account'
              WHEN so.customer_number <> u.customer_number THEN 'different' END AS issue
  FROM sold_order so LEFT JOIN web_user u ON so.user_id = u.user_id) t
WHERE issue IS NOT NULL
"""

USER_ORDER_HISTORY_SQL = """
WITH busiest AS (SELECT user_id FROM sold_order WHERE user_id IS NOT NULL
                 GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT 'history' AS transaction_id, shipping_surcharge AS freight, csr, acd, customer_number, adjust_amount,
       sold_order_id AS quote_id, user_id AS login_user_id, order_name AS quote_name, total_price AS item_total,
       style_id, discount AS promotion_discount,
       CASE order_type WHEN 'website' THEN 'order' WHEN '2020' THEN '2020order' END AS cart_type,
       create_date, update_date, delivery_charge, tax,
       coalesce(total_price_discounted, 0) AS item_total_discounted,
       coalesce(adjust_amount_discounted, 0) AS adjust_amount_discounted,
       coalesce(special_promotion_value, 0) AS special_promotion,
       coalesce(total_coupon_discounted, 0) AS coupon_discounted
FROM sold_order WHERE user_id = (SELECT user_id FROM busiest)
ORDER BY sold_order_id
"""

DAILY_TOTALS_ALL_DAYS_SQL = """
SELECT CAST(create_date AS DATE) AS date,
       sum(total_price) + sum(adjust_amount) - sum(discount_amount) + sum(shipping_surcharge)
       + sum(delivery_charge) + sum(tax) - sum(total_coupon_discounted) + sum(special_promotion_value)
         AS web_order_daily_total,
       count(*) AS checkouts
FROM sold_order GROUP BY 1
"""
