"""Entered web order (``web_order``) reports and their extension bridge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.literals import as_datetime, ts_lit
from ordertally.functions.money import TOTAL6_TERMS, TOTAL8_TERMS, summed_total
from ordertally.sources.schemas import columns_of

WEB_ORDER_COLUMNS = columns_of("web_order")
EXTENSION_COLUMNS = columns_of("order_extension")
WEB_USER_COLUMNS = columns_of("web_user")

# Header statuses left out of the active totals: draft, deleted and held.
INACTIVE_STATUSES = ["D", "O", "Q", "AN", "AH", "A1", "A2"]


def _prefixed(df: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in columns])


def active_order_totals(web_order: DataFrame, since: dt.datetime | str,
                        excluded: list[str] = INACTIVE_STATUSES) -> DataFrame:
    """Header totals updated since a date, without draft, deleted and held statuses."""
    return web_order.filter((F.col("update_date") >= ts_lit(since))
                            & ~F.col("order_status").isin(list(excluded))) \
        .select("order_number", "order_id", "update_date", "order_total", "order_status")


def open_order_totals(web_order: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Open ('OO') orders updated at or after ``as_of``."""
    return web_order.filter((F.col("order_status") == "OO") & (F.col("update_date") >= ts_lit(as_of))) \
        .select("order_number", "order_id", "update_date", "order_total", "order_status")


def label_candidates(web_order: DataFrame, order_extension: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Open orders updated in the 24 hours before ``as_of`` with branch, cabinet count and type."""
    since = as_datetime(as_of) - dt.timedelta(days=1)
    wo = web_order.filter((F.col("order_status") == "OO") & (F.col("update_date") >= ts_lit(since))).alias("o")
    ext = order_extension.alias("e")
    return wo.join(ext, F.col("o.order_id") == F.col("e.cabinet_order_id"), "left").select(
        "o.order_number", "o.order_id", "o.update_date", "o.order_total", "o.order_status",
        "e.cabinet_order_id", "e.branch_number", "e.cabinet_count", "e.create_date", "e.order_type")


def orders_without_extension(web_order: DataFrame, order_extension: DataFrame) -> DataFrame:
    """Web orders with no extension row."""
    keys = order_extension.select(F.col("cabinet_order_id"))
    return web_order.join(keys, web_order["order_id"] == keys["cabinet_order_id"], "left_anti") \
        .select("order_id", "order_number", "order_status", "create_date")


def entered_orders_by_style(web_order: DataFrame, order_extension: DataFrame, styles: list[str]) -> DataFrame:
    """Orders whose extension style is listed, with the extension columns prefixed ``ext_``."""
    ext = _prefixed(order_extension.filter(F.col("style_id").isin(list(styles))), "ext_", EXTENSION_COLUMNS)
    return (web_order.join(ext, web_order["order_id"] == ext["ext_cabinet_order_id"])
            .select(*WEB_ORDER_COLUMNS, *[f"ext_{c}" for c in EXTENSION_COLUMNS])
            .orderBy("order_id"))


def orders_for_account(web_order: DataFrame, web_user: DataFrame, order_extension: DataFrame,
                       since: dt.datetime | str, customer_number: int | None = None,
                       user_id: int | None = None) -> DataFrame:
    """Orders since a date for one back-office customer or one web user, with user and extension."""
    if (customer_number is None) == (user_id is None):
        raise ValueError("give exactly one of customer_number or user_id")
    wo = web_order.filter(F.col("create_date") >= ts_lit(since))
    if user_id is not None:
        wo = wo.filter(F.col("user_id") == F.lit(user_id))
    users = _prefixed(web_user, "user_", WEB_USER_COLUMNS)
    if customer_number is not None:
        users = users.filter(F.col("user_customer_number") == F.lit(customer_number))
        joined = wo.join(users, wo["user_id"] == users["user_user_id"])
    else:
        joined = wo.join(users, wo["user_id"] == users["user_user_id"], "left")
    ext = _prefixed(order_extension, "ext_", EXTENSION_COLUMNS)
    joined = joined.join(ext, joined["order_id"] == ext["ext_cabinet_order_id"], "left")
    return joined.select(*WEB_ORDER_COLUMNS, *[f"user_{c}" for c in WEB_USER_COLUMNS],
                         *[f"ext_{c}" for c in EXTENSION_COLUMNS])


def style_order_trace(web_order: DataFrame, order_extension: DataFrame, sold_order: DataFrame,
                      account: DataFrame, styles: list[int], exclude_deleted: bool = False) -> DataFrame:
    """Orders traced through extension, checkout and account for a list of door styles.

    A row is kept when the checkout's style is listed, or when the
    extension's style is listed and the order is not deleted; a deleted order
    therefore passes on a checkout-style match unless ``exclude_deleted``.
    """
    checkout_styles = [str(s) for s in styles]
    extension_styles = [f"STYLE{s}" for s in styles]
    # Both arms of the filter need an extension row: narrow the extensions to
    # those with a listed style or naming a listed-style checkout before the
    # other tables are joined; the exact filter still runs afterwards.
    listed = sold_order.filter(F.col("style_id").isin(checkout_styles)) \
        .select(F.col("sold_order_id").alias("_listed"), F.lit(True).alias("_via_checkout"))
    narrowed = (order_extension.join(listed, order_extension["sold_order_id"] == listed["_listed"], "left")
                .filter(F.col("style_id").isin(extension_styles) | F.col("_via_checkout").isNotNull())
                .drop("_listed", "_via_checkout"))
    o = web_order.alias("o")
    e = narrowed.alias("e")
    s = sold_order.select("sold_order_id", "customer_number", "create_date", "style_id").alias("s")
    a = account.select("customer_number", "account_manager", "account_manager_name").alias("a")
    joined = (o.join(e, F.col("o.order_id") == F.col("e.cabinet_order_id"))
              .join(s, F.col("e.sold_order_id") == F.col("s.sold_order_id"), "left")
              .join(a, F.col("s.customer_number") == F.col("a.customer_number"), "left"))
    keep = F.col("s.style_id").isin(checkout_styles) | (
        F.col("e.style_id").isin(extension_styles) & (F.col("o.order_status") != "D"))
    if exclude_deleted:
        keep = keep & (F.col("o.order_status") != "D")
    return joined.filter(keep).select(
        F.col("o.order_number").alias("jde_order_number"), F.col("o.order_id").alias("wid_number"),
        "o.user_id", "o.order_status", "o.order_total", "o.po_number", "o.comments",
        F.col("e.cabinet_order_id").alias("ext_cabinet_order_id"), "e.branch_number", "e.customer_name",
        "e.style_id", "e.cabinet_count", "e.cubic_total", "e.sold_order_id", "e.web_quote_id",
        "e.opportunity_id", "e.opportunity_name", F.col("e.create_date").alias("order_entry_create_date"),
        "e.order_type", "e.is_unassigned", "e.weight",
        F.col("s.create_date").alias("web_sold_order_create_date"),
        F.col("a.customer_number").alias("customer_number"), "a.account_manager", "a.account_manager_name",
    ).orderBy("wid_number")


def reconcile_order_totals(web_order: DataFrame, order_extension: DataFrame, sold_order: DataFrame,
                           since: dt.datetime | str, branch: int, full_total: bool = False) -> DataFrame:
    """Entered order totals beside checkout six-term totals for one branch.

    Orders need an extension row of the branch with type other than 'XX';
    the checkout side is aggregated per (create_date, sold_order_id) before
    the left join, so orders without a checkout are kept.  Only checkouts
    named by those extension rows are aggregated.  The six-term total
    leaves out coupon and promotion; ``full_total`` uses all eight terms.
    """
    wo = web_order.filter(F.col("create_date") >= ts_lit(since)).alias("o")
    ext = order_extension.filter((F.col("order_type") != "XX") & (F.col("branch_number") == F.lit(branch))) \
        .select("cabinet_order_id", "sold_order_id", "branch_number", "order_type", "sample_order_id").alias("e")
    wanted = wo.join(ext, F.col("o.order_id") == F.col("e.cabinet_order_id")) \
        .select(F.col("e.sold_order_id").alias("_want")).filter(F.col("_want").isNotNull()).distinct()
    relevant = sold_order.join(wanted, sold_order["sold_order_id"] == wanted["_want"], "left_semi")
    checkout = (relevant.groupBy("create_date", "sold_order_id")
                .agg(summed_total(TOTAL8_TERMS if full_total else TOTAL6_TERMS).alias("sold_order_total"))
                .select(F.col("create_date").alias("sold_order_cr_date"),
                        F.col("sold_order_id").alias("checkout_sold_order_id"), "sold_order_total"))
    joined = (wo.join(ext, F.col("o.order_id") == F.col("e.cabinet_order_id"))
              .join(checkout, F.col("e.sold_order_id") == F.col("checkout_sold_order_id"), "left"))
    return joined.select(
        F.col("o.create_date").alias("web_order_cr_date"), "e.sold_order_id",
        F.col("o.order_id").alias("web_order_id"), F.col("o.order_number").alias("jde_order_id"),
        "e.branch_number", "e.order_type", F.col("o.order_total").alias("web_order_total"),
        "e.sample_order_id", "o.order_status", "sold_order_cr_date", "checkout_sold_order_id",
        "sold_order_total")


# ---- reference SQL (DuckDB) stating what the reports return ------------------------------------

ACTIVE_ORDER_TOTALS_SQL = """
SELECT order_number, order_id, update_date, order_total, order_status FROM web_order
WHERE update_date >= TIMESTAMP '2017-11-20 00:00:00'
  AND order_status NOT IN ('D', 'O', 'Q', 'AN', 'AH', 'A1', 'A2')
"""

OPEN_ORDER_TOTALS_SQL = """
SELECT order_number, order_id, update_date, order_total, order_status FROM web_order
WHERE order_status = 'OO' AND update_date >= TIMESTAMP '2018-03-15 12:00:00'
"""

LABEL_CANDIDATES_SQL = """
SELECT o.order_number, o.order_id, o.update_date, o.order_total, o.order_status, e.cabinet_order_id,
       e.branch_number, e.cabinet_count, e.create_date, e.order_type
FROM web_order o LEFT JOIN order_extension e ON e.cabinet_order_id = o.order_id
WHERE o.order_status = 'OO' AND o.update_date >= TIMESTAMP '2018-03-14 12:00:00'
"""

ORDERS_WITHOUT_EXTENSION_SQL = """
SELECT order_id, order_number, order_status, create_date FROM web_order o
WHERE NOT EXISTS (SELECT 1 FROM order_extension e WHERE e.cabinet_order_id = o.order_id)
"""

_EXT_PREFIXED = ", ".join(f"e.{c} AS ext_{c}" for c in EXTENSION_COLUMNS)
_USER_PREFIXED = ", ".join(f"u.{c} AS user_{c}" for c in WEB_USER_COLUMNS)
_ORDER_COLS = ", ".join(f"o.{c}" for c in WEB_ORDER_COLUMNS)

ENTERED_ORDERS_BY_STYLE_SQL = f"""
SELECT {_ORDER_COLS}, {_EXT_PREFIXED}
FROM web_order o JOIN order_extension e ON e.cabinet_order_id = o.order_id
WHERE e.style_id IN ({', '.join(f"'STYLE{s}'" for s in range(179, 199))})
ORDER BY o.order_id
"""

ORDERS_FOR_ACCOUNT_SQL = f"""
WITH busiest AS (
  SELECT u.customer_number FROM web_order o JOIN web_user u ON o.user_id = u.user_id
  WHERE u.customer_number IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT {_ORDER_COLS}, {_USER_PREFIXED}, {_EXT_PREFIXED}
FROM web_order o LEFT JOIN web_user u ON o.user_id = u.user_id
LEFT JOIN order_extension e ON e.cabinet_order_id = o.order_id
WHERE o.create_date >= TIMESTAMP '2017-12-01 00:00:00' AND u.customer_number = (SELECT customer_number FROM busiest)
"""

STYLE_ORDER_TRACE_SQL = f"""
SELECT o.order_number AS jde_order_number, o.order_id AS wid_number, o.user_id, o.order_status, o.order_total,
       o.po_number, o.comments, e.cabinet_order_id AS ext_cabinet_order_id, e.branch_number, e.customer_name,
       e.style_id, e.cabinet_count, e.cubic_total, e.sold_order_id, e.web_quote_id, e.opportunity_id,
       e.opportunity_name, e.create_date AS order_entry_create_date, e.order_type, e.is_unassigned, e.weight,
       s.create_date AS web_sold_order_create_date, a.customer_number, a.account_manager, a.account_manager_name
FROM web_order o LEFT JOIN order_extension e ON e.cabinet_order_id = o.order_id
LEFT JOIN sold_order s ON s.sold_order_id = e.sold_order_id
LEFT JOIN account a ON a.customer_number = s.customer_number
WHERE s.style_id IN ({', '.join(f"'{s}'" for s in range(179, 199))})
   OR (e.style_id IN ({', '.join(f"'STYLE{s}'" for s in range(179, 199))}) AND o.order_status <> 'D')
ORDER BY o.order_id
"""

RECONCILE_ORDER_TOTALS_SQL = """
SELECT o.create_date AS web_order_cr_date, e.sold_order_id, o.order_id AS web_order_id,
       o.order_number AS jde_order_id, e.branch_number, e.order_type, o.order_total AS web_order_total,
       e.sample_order_id, o.order_status, c.create_date AS sold_order_cr_date,
       c.sold_order_id AS checkout_sold_order_id, c.sold_order_total
FROM web_order o JOIN order_extension e ON e.cabinet_order_id = o.order_id
LEFT JOIN (SELECT create_date, sold_order_id,
                  sum(total_price) + sum(adjust_amount) - sum(discount_amount) + sum(shipping_surcharge)
                  + sum(delivery_charge) + sum(tax) AS sold_order_total
           FROM sold_order GROUP BY 1, 2) c ON c.sold_order_id = e.sold_order_id
WHERE o.create_date >= TIMESTAMP '2018-01-21 00:00:00' AND e.order_type <> 'XX' AND e.branch_number = 5200
"""
