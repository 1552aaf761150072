"""The approved-order feed with its optional lookups, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from frames import D, make
from ordertally.operators.feed import approved_order_feed

TS = dt.datetime(2018, 3, 1)


def _tables(spark):
    # Orders, users and accounts are made up for the test.
    web_order = make(spark, "web_order", [
        dict(order_id=1, order_status="AO", user_id=10, create_date=TS, customer_ship_to_number=None),
        dict(order_id=2, order_status="AO", user_id=11, create_date=TS),             # site account
        dict(order_id=3, order_status="AO", user_id=12, create_date=TS),             # account without address
        dict(order_id=4, order_status="OO", user_id=10, create_date=TS),             # not approved
    ])
    cart_item = make(spark, "cart_item", [
        dict(cart_item_id=101, order_id=1, user_id=10, product_number=1, cart_item_status="AO", quantity=1,
             build_warehouse="5000", create_date=TS, system_number=7),
        dict(cart_item_id=102, order_id=1, user_id=10, product_number=2, cart_item_status="AO", quantity=1,
             build_warehouse="5000", create_date=TS),
        dict(cart_item_id=103, order_id=1, user_id=10, product_number=3, cart_item_status="AO", quantity=1,
             build_warehouse="5000", create_date=TS),
        dict(cart_item_id=104, order_id=1, user_id=10, product_number=1, cart_item_status="OO", quantity=1,
             build_warehouse="5000", create_date=TS),                                # status unlike the order's
        dict(cart_item_id=201, order_id=2, user_id=11, product_number=1, cart_item_status="AO", quantity=1,
             build_warehouse="5000", create_date=TS),
        dict(cart_item_id=301, order_id=3, user_id=12, product_number=1, cart_item_status="AO", quantity=1,
             build_warehouse="5000", create_date=TS),
    ])
    product = make(spark, "product", [
        dict(product_number=1, product_code="BS1234", list_price=D(1), category_ids=[50]),
        dict(product_number=2, product_code="BS12", list_price=D(1), category_ids=[50]),
        dict(product_number=3, product_code="W30", list_price=D(1), category_ids=[51]),
    ])
    category = make(spark, "category", [
        dict(category_id=50, parent_category_id=0, category_code="Bases", category_type_code="S3"),
        dict(category_id=51, parent_category_id=0, category_code="Walls", category_type_code="S3"),
    ])
    web_user = make(spark, "web_user", [
        dict(user_id=u, customer_number=c, user_name=f"user{u}", first_name="Pat", last_name="Doe",
             phone_number="5551234567", create_date=TS) for u, c in [(10, 900), (11, 901), (12, 902)]])
    account = make(spark, "account", [
        dict(customer_number=c, customer_name=f"acct{c}", branch_number=5200, create_date=TS)
        for c in (900, 901, 902)])
    return web_order, cart_item, product, web_user, account, category


def test_feed_lookups_and_exclusions(spark):
    t = _tables(spark)
    site = spark.createDataFrame([(901,)], "base_customer_number bigint")
    sequence = spark.createDataFrame(
        [("5000", "WO", "BS item numbers", 1), ("5000", "WO", "Bases", 2), ("5000", "WO", "all other items", 9)],
        "build_warehouse string, type string, value string, sequence int")
    addresses = spark.createDataFrame([(900, 900), (900, 3), (901, 901)],
                                      "customer_number bigint, customer_ship_to_number bigint")
    order_address = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "order_id bigint, address_is_ship_to int")
    branch = spark.createDataFrame([(5200, "WH52")], "branch_number int, warehouse string")
    rows = approved_order_feed(*t, site=site, item_sequence=sequence, customer_address=addresses,
                               order_address=order_address, branch=branch).collect()
    assert [r["cart_item_id"] for r in rows] == [102, 103, 101]  # NULL system numbers sort first
    seq = {r["cart_item_id"]: r["item_sequence"] for r in rows}
    assert seq == {101: 1, 102: 2, 103: 9}  # BS code; category; fallback
    assert {r["customer_ship_to_number"] for r in rows} == {900}  # the account's own ship-to
    assert all(r["branch_number"] == "0005200" and r["warehouse"] == " " * 8 + "WH52" for r in rows)
    assert all(r["rdwho"] == "Pat Doe" and r["phone_prefix"] == "555" and r["phone"] == "1234567" for r in rows)


def test_feed_without_lookups_keeps_every_approved_line(spark):
    rows = approved_order_feed(*_tables(spark)).collect()
    assert sorted(r["cart_item_id"] for r in rows) == [101, 102, 103, 201, 301]
    assert all(r["item_sequence"] is None for r in rows)


def test_feed_configuration_and_carrier(spark):
    order, items, *rest = _tables(spark)
    items = items.withColumns({"selected": F.when(F.col("cart_item_id") == 101, 1).otherwise(0), "system_number": F.lit(7).cast("bigint")})
    details = spark.createDataFrame([(101, "CAB", "left hinge"), (102, "UNK", None), (103, "DOOR", None), (201, "TRIM", None)],
                                    "cart_item_id bigint, product_category string, configuration_instructions string")
    config = spark.createDataFrame([(7, "CAB", 10, 0), (7, "CAB", 20, 1), (7, "DOOR", 30, 1), (7, "UNK", 40, 0), (8, "TRIM", 50, 1)],
                                   "system_number bigint, product_category string, segno int, forwo int")
    addresses = spark.createDataFrame([(1, 1, 5), (2, 1, 6)], "order_id bigint, address_is_ship_to int, shipping_option_id bigint")
    options = spark.createDataFrame([(5, "GND", 77, "Made-up Freight")], "option_id bigint, service_code string, carrier_id bigint, carrier_name string")
    rows = approved_order_feed(order, items, *rest, instructions=details, configuration=config, order_address=addresses, shipping_option=options).collect()
    found = [(r.cart_item_id, r.segno, r.forwo, r.configuration_instructions, r.shipping_carrier_name) for r in rows]
    carrier = "Made-up Freight"
    assert found == [(101, 10, 0, "left hinge", carrier), (101, 20, 1, "left hinge", carrier), (102, None, 1, None, carrier), (103, None, 1, None, carrier),
                     (201, None, None, None, None)]


def test_feed_sends_no_lookup_of_orders_lines_or_accounts_to_every_task(spark, scratch):
    def stored(name, df):
        df.write.parquet(os.path.join(scratch, name))
        return spark.read.parquet(os.path.join(scratch, name))

    names = ("web_order", "cart_item", "product", "web_user", "account", "category")
    tables = [stored(name, df) for name, df in zip(names, _tables(spark))]
    details = stored("details", spark.createDataFrame([(101, "CAB", "left hinge")], "cart_item_id bigint, product_category string, configuration_instructions string"))
    config = stored("config", spark.createDataFrame([(7, "CAB", 10, 0)], "system_number bigint, product_category string, segno int, forwo int"))
    ship_to = stored("ship_to", spark.createDataFrame([(1, 1)], "order_id bigint, address_is_ship_to int"))
    addresses = stored("addresses", spark.createDataFrame([(900, 4), (900, 3), (902, None)], "customer_number bigint, customer_ship_to_number bigint"))
    feed = approved_order_feed(*tables, instructions=details, configuration=config, order_address=ship_to, customer_address=addresses)
    joins = [line for line in feed._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    for key in ("_ao#", "_ac#", "_ic#", "_cs#"):
        assert [("SortMergeJoin" in line) for line in joins if key in line] == [True], key
    assert sorted((r.cart_item_id, r.customer_ship_to_number, r.configuration_instructions) for r in feed.collect()) == [(101, 3, "left hinge"), (102, 3, None), (103, 3, None)]
