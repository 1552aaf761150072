"""Account and web user reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.codes import branch_code, full_name, phone_area, phone_rest
from ordertally.functions.money import TOTAL_DECIMAL, total8
from ordertally.sources.schemas import columns_of

ACCOUNT_COLUMNS = columns_of("account")


def account_branch_codes(account: DataFrame) -> DataFrame:
    """Back-office branch code of each account."""
    return account.select("customer_number", "branch_number",
                          branch_code(F.col("branch_number")).alias("branch_code"))


def user_contact_fields(web_user: DataFrame) -> DataFrame:
    """Full name and phone split (3 + up to 20 characters) of each web user."""
    phone = F.col("phone_number")
    return web_user.select("user_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                           phone_area(phone).alias("phone_area"), phone_rest(phone).alias("phone_rest"))


def typed_customers(account: DataFrame, limit: int = 100) -> DataFrame:
    """Up to ``limit`` accounts with a customer type (any ones)."""
    return account.filter(F.col("customer_type").isNotNull()).select(*ACCOUNT_COLUMNS).limit(limit)


def account_order_summary(account: DataFrame, web_user: DataFrame, web_order: DataFrame,
                          sold_order: DataFrame) -> DataFrame:
    """Per account: users, entered orders, checkouts, their total8 and first/last checkout.

    Each side is aggregated to one row per key before any join (web orders
    first per user, then per account through the user), so one account
    holding a large share of the activity never forms one big join group.
    """
    users = web_user.groupBy("customer_number").agg(F.count(F.lit(1)).alias("users"))
    orders_per_user = web_order.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    owners = web_user.select("user_id", F.col("customer_number").alias("owner"))
    web_orders = (orders_per_user.join(owners, "user_id")
                  .groupBy(F.col("owner").alias("customer_number"))
                  .agg(F.sum("n").alias("web_orders")))
    checkouts = (sold_order.groupBy("customer_number")
                 .agg(F.count(F.lit(1)).alias("checkouts"),
                      F.sum(total8()).cast(TOTAL_DECIMAL).alias("checkout_total8"),
                      F.min("create_date").alias("first_checkout"),
                      F.max("create_date").alias("last_checkout")))
    base = account.select("customer_number")
    out = (base.join(users, "customer_number", "left")
           .join(web_orders, "customer_number", "left")
           .join(checkouts, "customer_number", "left"))
    return out.select(
        "customer_number",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("web_orders", F.lit(0)).cast("bigint").alias("web_orders"),
        F.coalesce("checkouts", F.lit(0)).cast("bigint").alias("checkouts"),
        "checkout_total8", "first_checkout", "last_checkout")


def append_visibility(grants: DataFrame, target: str) -> DataFrame:
    """Append visibility grants (jde_user, account_manager, visibility_type) to the table at ``target``.

    Grants are appended as given, without de-duplication; the whole table is
    returned read back.
    """
    rows = grants.select(F.col("jde_user").cast("string"), F.col("account_manager").cast("bigint"),
                         F.col("visibility_type").cast("string"))
    rows.write.mode("append").parquet(target)
    return grants.sparkSession.read.parquet(target)


def visibility_grants(account: DataFrame, visibility_type: str = "ACCOUNT_MANAGER") -> DataFrame:
    """Visibility grants of each account manager (one row per manager and name)."""
    return (account.filter(F.col("account_manager").isNotNull())
            .select(F.col("account_manager_name").alias("jde_user"), "account_manager",
                    F.lit(visibility_type).alias("visibility_type"))
            .distinct())


# ---- reference SQL (DuckDB) stating what the reports return ------------------------------------

ACCOUNT_BRANCH_CODES_SQL = """
SELECT customer_number, branch_number,
       CASE WHEN length(CAST(branch_number AS VARCHAR)) = 1 THEN '0000' || CAST(branch_number AS VARCHAR)
            ELSE '000' || CAST(branch_number AS VARCHAR) END AS branch_code
FROM account
"""

USER_CONTACT_FIELDS_SQL = """
SELECT user_id, first_name || ' ' || last_name AS full_name, substr(phone_number, 1, 3) AS phone_area,
       CASE WHEN phone_number IS NULL THEN NULL WHEN length(phone_number) <= 3 THEN ''
            ELSE substr(phone_number, 4, 20) END AS phone_rest
FROM web_user
"""

ACCOUNT_ORDER_SUMMARY_SQL = """
WITH u AS (SELECT customer_number, count(*) AS users FROM web_user GROUP BY 1),
     w AS (SELECT u.customer_number, count(*) AS web_orders FROM web_order o JOIN web_user u USING (user_id)
           GROUP BY 1),
     s AS (SELECT customer_number, count(*) AS checkouts,
                  sum(total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax
                      - total_coupon_discounted + special_promotion_value) AS checkout_total8,
                  min(create_date) AS first_checkout, max(create_date) AS last_checkout
           FROM sold_order GROUP BY 1)
SELECT a.customer_number, coalesce(u.users, 0) AS users, coalesce(w.web_orders, 0) AS web_orders,
       coalesce(s.checkouts, 0) AS checkouts, s.checkout_total8, s.first_checkout, s.last_checkout
FROM account a LEFT JOIN u USING (customer_number) LEFT JOIN w USING (customer_number)
LEFT JOIN s USING (customer_number)
"""
