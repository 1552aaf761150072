"""The approved-order feed: lines of approved web orders for the back office.

Order ⋈ line on id and status, then product, the line's user and that user's
account, the product's top-level category and the build sequence of the line.
Lookups the site does not always hold (sites, build sequences, configuration
instructions) are optional inputs; a missing one leaves its columns NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.codes import branch_code, full_name, phone_area, phone_rest
from ordertally.operators.catalog import top_category_links

APPROVED = "AO"
# Build-sequence lookup values: BS item numbers, and the fallback row.
BS_SEQUENCE_VALUE = "BS item numbers"
OTHER_SEQUENCE_VALUE = "all other items"
WAREHOUSE_PAD = " " * 8


def approved_order_feed(web_order: DataFrame, cart_item: DataFrame, product: DataFrame,
                        web_user: DataFrame, account: DataFrame, category: DataFrame,
                        site: DataFrame | None = None, item_sequence: DataFrame | None = None,
                        instructions: DataFrame | None = None, customer_address: DataFrame | None = None,
                        order_address: DataFrame | None = None, branch: DataFrame | None = None,
                        shipping_option: DataFrame | None = None, configuration: DataFrame | None = None, limit: int | None = 10000) -> DataFrame:
    """Approved lines with ship-to, configuration and build sequence, sorted and capped.

    Optional lookups: ``site`` (``base_customer_number``; site base accounts
    are left out), ``item_sequence`` (``build_warehouse``, ``type``, ``value``,
    ``sequence``), ``instructions`` (``cart_item_id``,
    ``configuration_instructions`` and optionally ``product_category``), ``customer_address`` (``customer_number``,
    ``customer_ship_to_number``; the account must have one, and the ship-to
    falls back from the order's to the account's own to its lowest),
    ``order_address`` (``order_id``, ``address_is_ship_to`` and optionally
    ``shipping_option_id``; the order must have a ship-to address), ``branch`` (``branch_number``, ``warehouse``) and
    ``shipping_option`` (``option_id``, ``service_code``, ``carrier_id``,
    ``carrier_name``, matched to the option of the ship-to address; an unknown
    option leaves them NULL) and ``configuration`` (``system_number``,
    ``product_category``, ``segno``, ``forwo``).  A line has a row for each
    configured segment of its system and category, or one if there is none.
    ``segno`` is on selected lines only, and lines of unknown category (``UNK``)
    are always for a work order (``forwo``).  Rows sort by order id and system
    number, with the cart line id and segment breaking ties so the cap is repeatable.

    Lookups with rows for every order, line or account are merged: judged by the
    size of their packed files, they look small enough to send whole to every task.
    """
    o = web_order.filter(F.col("order_status") == APPROVED).alias("o")
    ci = cart_item.alias("ci")
    p = product.select("product_number", "product_code").alias("p")
    u = web_user.alias("u")
    acct = account.select("customer_number", "branch_number", "is_credit_restricted").hint("merge").alias("cust")
    top = top_category_links(product, category) \
        .select(F.col("product_number").alias("_tp"), "category_code").alias("top")
    users = u.join(acct, F.col("u.customer_number") == F.col("cust.customer_number"))
    if site is not None:
        bases = site.select(F.col("base_customer_number").alias("_base")).distinct()
        users = users.join(bases, F.col("cust.customer_number") == bases["_base"], "left_anti")
    ship_to = F.col("o.customer_ship_to_number")
    if customer_address is not None:
        number = F.col("customer_ship_to_number")
        addresses = customer_address.groupBy(F.col("customer_number").alias("_ac")).agg(
            F.min(number).alias("_lowest"), F.min(F.when(F.col("customer_number") == number, number)).alias("_own"))
        users = users.join(addresses.filter(F.col("_lowest").isNotNull()).hint("merge"), F.col("u.customer_number") == F.col("_ac"))
        ship_to = F.coalesce(ship_to, F.col("_own"), F.col("_lowest"))
    if order_address is not None:
        option = F.min("shipping_option_id") if "shipping_option_id" in order_address.columns else F.lit(None).cast("bigint")
        ship_addresses = order_address.filter(F.col("address_is_ship_to") == 1) \
            .groupBy(F.col("order_id").alias("_ao")).agg(option.alias("_option"))
        o = o.join(ship_addresses.hint("merge"), F.col("o.order_id") == F.col("_ao"))
    lines = (o.join(ci, (F.col("o.order_id") == F.col("ci.order_id"))
                    & (F.col("o.order_status") == F.col("ci.cart_item_status")))
             .join(p, F.col("ci.product_number") == F.col("p.product_number"))
             .join(users, F.col("ci.user_id") == F.col("u.user_id")))
    warehouse = F.lit(None).cast("string")
    if branch is not None:
        b = branch.select(F.col("branch_number").alias("_bn"), F.col("warehouse").alias("_wh"))
        lines = lines.join(b, F.col("cust.branch_number") == F.col("_bn"))
        warehouse = F.concat(F.lit(WAREHOUSE_PAD), F.col("_wh"))
    service = [F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("string")]
    if shipping_option is not None:
        if order_address is None or "shipping_option_id" not in order_address.columns:
            raise ValueError("shipping options need order addresses with a shipping_option_id")
        so = shipping_option.select(F.col("option_id").alias("_so"), F.col("service_code").alias("_sc"),
                                    F.col("carrier_id").alias("_ci"), F.col("carrier_name").alias("_cn"))
        lines = lines.join(so, F.col("_option") == F.col("_so"), "left")
        service = [F.col("_sc"), F.col("_ci"), F.col("_cn")]
    lines = lines.join(top, F.col("ci.product_number") == F.col("_tp"), "left")
    is_bs = F.col("p.product_code").like("BS____")
    lookup_value = F.when(is_bs, F.lit(BS_SEQUENCE_VALUE)).otherwise(F.col("top.category_code"))
    lines = lines.withColumn("_seq_value", lookup_value)
    if item_sequence is not None:
        wo_seq = item_sequence.filter(F.col("type") == "WO")
        specific = wo_seq.select(F.col("build_warehouse").alias("_sw"), F.col("value").alias("_sv"),
                                 F.col("sequence").alias("_seq"))
        fallback = wo_seq.filter(F.col("value") == OTHER_SEQUENCE_VALUE) \
            .select(F.col("build_warehouse").alias("_fw"), F.col("sequence").alias("_fseq"))
        lines = (lines.join(specific, (F.col("ci.build_warehouse") == F.col("_sw"))
                            & (F.col("_seq_value") == F.col("_sv")), "left")
                 .join(fallback, F.col("ci.build_warehouse") == F.col("_fw"), "left"))
        sequence = F.coalesce(F.col("_seq"), F.col("_fseq"))
    else:
        sequence = F.lit(None).cast("int")
    category_known = instructions is not None and "product_category" in instructions.columns
    if instructions is not None:
        own_category = F.col("product_category") if category_known else F.lit(None).cast("string")
        ins = instructions.select(F.col("cart_item_id").alias("_ic"), "configuration_instructions", own_category.alias("_category")).hint("merge")
        lines = lines.join(ins, F.col("ci.cart_item_id") == F.col("_ic"), "left")
        instr = F.col("configuration_instructions")
    else:
        instr = F.lit(None).cast("string")
        lines = lines.withColumn("_category", F.lit(None).cast("string"))
    segment, for_work_order = F.lit(None).cast("int"), F.lit(None).cast("int")
    if configuration is not None:
        if not category_known:
            raise ValueError("a configuration needs instructions with a product_category")
        segments = configuration.select(F.col("system_number").alias("_cs"), F.col("product_category").alias("_cc"), F.col("segno").alias("_segno"), F.col("forwo").alias("_forwo")).hint("merge")
        lines = lines.join(segments, (F.col("ci.system_number") == F.col("_cs")) & (F.col("_category") == F.col("_cc")), "left")
        segment, for_work_order = F.when(F.col("ci.selected") == 1, F.col("_segno")), F.col("_forwo")
    feed = lines.select(
        F.col("o.order_id").alias("oid"), F.col("ci.system_number").alias("sysno"),
        branch_code(F.col("cust.branch_number")).alias("branch_number"),
        F.col("ci.create_date").alias("cart_item_create_date"), "ci.cart_item_id", "ci.cart_item_status",
        "o.comments", "u.customer_number",
        F.when(F.col("_category") == "UNK", F.lit(1)).otherwise(for_work_order).alias("forwo"), segment.alias("segno"),
        "o.is_bid_sale", ship_to.alias("customer_ship_to_number"),
        F.col("o.create_date").alias("order_create_date"), "o.order_freight", "o.order_id", "o.order_number",
        "o.order_status", "o.order_tax", "o.order_total", "o.payment_method", "o.po_number",
        "ci.product_number", "ci.quantity", "ci.original_quantity", "ci.quoted_price",
        "ci.system_number", "ci.system_revision", "o.update_date", "ci.user_id",
        service[0].alias("shipping_service_code"), service[1].alias("shipping_carrier_id"),
        service[2].alias("shipping_carrier_name"),
        F.concat(F.lit(WAREHOUSE_PAD), F.col("ci.build_warehouse")).alias("build_warehouse"),
        warehouse.alias("warehouse"),
        F.col("top.category_code").alias("category_code"), sequence.alias("item_sequence"),
        instr.alias("configuration_instructions"), "cust.is_credit_restricted",
        F.when(F.col("ci.order_sort") > 0, F.col("ci.order_sort")).otherwise(F.lit(-1)).alias("order_sort"),
        "ci.work_order_type",
        full_name(F.col("u.first_name"), F.col("u.last_name")).alias("rdwho"),
        phone_area(F.col("u.phone_number")).alias("phone_prefix"),
        phone_rest(F.col("u.phone_number")).alias("phone"),
    )
    feed = feed.orderBy(F.col("order_id").asc_nulls_first(), F.col("system_number").asc_nulls_first(),
                        F.col("cart_item_id"), F.col("segno"), F.col("forwo"))
    return feed.limit(limit) if limit is not None else feed


def export_approved_orders(feed: DataFrame, path: str, fmt: str = "parquet",
                           single_file: bool = False) -> DataFrame:
    """Write the feed for the downstream consumer and return what was written.

    ``single_file`` writes one file in sort order; use it only for a capped
    feed, since it funnels the rows through one task.  The export fails if
    ``path`` already holds data.
    """
    out = (feed.coalesce(1) if single_file else feed).write.mode("errorifexists")
    if fmt == "csv":
        # Keep the padded warehouse codes, other blanks and microseconds exactly as they are.
        options = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                   "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        out.options(**options).csv(path)
        return feed.sparkSession.read.options(**options).schema(feed.schema).csv(path)
    out.parquet(path)
    return feed.sparkSession.read.parquet(path)
