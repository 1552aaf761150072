"""Declared schemas of the order-to-cash tables.

Reading with a declared schema (instead of trusting each file's footer) makes a
load fail fast on a drifted column type and lets the scan skip schema merging.
Money is decimal(19,4); times are zoneless timestamps; back-office dates are
dates.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (ArrayType, DataType, DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_DEC = "decimal(19,4)"

SALES_DETAILS = (
    "order_number bigint, line int, branch int, order_date date, cancel_date date, is_open int, "
    "order_status_code string, last_status_code string, "
    f"sales {_DEC}, sales_shippable {_DEC}, comm_cost {_DEC}, cost {_DEC}, original_cost {_DEC}, "
    f"discount {_DEC}, item string, item_desc string, item_desc2 string, quantity {_DEC}, "
    "credit_hold string, shipping_method string, ship_date date, promise_date date, request_date date, "
    "invoice_date date, customer bigint, customer_name string, ship_to bigint, sales_rep bigint, "
    "sales_rep_name string, warehouse string, counts_for_revenue int, order_method string, "
    "jde_order_type string, line_type string, term string, hold string, transaction_originator string, "
    "promised_dlvy_date date, schd_pick_date date, customer_po string, kit_item_number string, "
    f"kit_component_number string, bid string, unit_volume {_DEC}, original_sq_order_number bigint, "
    "unit_volume_of_measure string, delivery_date date, ship_number bigint, work_order_type string, "
    "work_order_number bigint, web_order_number bigint"
)

SOLD_ORDER = (
    "sold_order_id bigint, order_type string, order_number bigint, order_name string, "
    f"customer_number bigint, user_id bigint, discount {_DEC}, total_price {_DEC}, adjust_amount {_DEC}, "
    f"discount_amount {_DEC}, shipping_surcharge {_DEC}, delivery_charge {_DEC}, tax {_DEC}, "
    f"total_coupon_discounted {_DEC}, special_promotion_value {_DEC}, total_price_discounted {_DEC}, "
    f"adjust_amount_discounted {_DEC}, csr string, acd string, payment_option string, "
    "tracking_number string, create_date timestamp_ntz, update_date timestamp_ntz, style_id string, "
    "chk_profile_overwrite int, delivery_condition string, delivery_comment string, quote_id bigint"
)

WEB_ORDER = (
    "order_id bigint, order_number bigint, user_id bigint, order_status string, "
    f"order_total {_DEC}, order_tax {_DEC}, order_freight {_DEC}, create_date timestamp_ntz, "
    "update_date timestamp_ntz, date_entered timestamp_ntz, po_number string, comments string, "
    "customer_ship_to_number bigint, payment_method string, is_bid_sale int"
)

ORDER_EXTENSION = (
    "cabinet_order_id bigint, sold_order_id bigint, branch_number int, order_type string, "
    "cabinet_count int, customer_name string, style_id string, web_quote_id bigint, "
    "opportunity_id string, opportunity_name string, guid string, create_date timestamp_ntz, "
    f"is_unassigned int, cubic_total {_DEC}, weight {_DEC}, sample_order_id bigint"
)

CART_ITEM = (
    "cart_item_id bigint, order_id bigint, user_id bigint, product_number bigint, system_number bigint, "
    "system_revision int, work_order_type string, quantity int, original_quantity int, "
    f"cart_item_status string, quoted_price {_DEC}, build_warehouse string, selected int, "
    "order_sort int, create_date timestamp_ntz"
)

ORDER_DETAILS = (
    "document_number bigint, line_number int, item string, quantity int, extended_price bigint, "
    "submitted_at timestamp_ntz"
)

ORDER_ITEM = (
    f"order_number bigint, line_number int, item string, quantity int, extended_price {_DEC}"
)

ACCOUNT = (
    "customer_number bigint, customer_name string, customer_type string, branch_number int, "
    "account_manager bigint, account_manager_name string, is_credit_restricted int, "
    "designer_location string, designer_name string, create_date timestamp_ntz"
)

WEB_USER = (
    "user_id bigint, customer_number bigint, user_name string, first_name string, last_name string, "
    "phone_number string, create_date timestamp_ntz"
)

PRODUCT = (
    "product_number bigint, product_code string, product_type string, model_number string, "
    f"description string, list_price {_DEC}, category_ids array<bigint>"
)

CATEGORY = (
    "category_id bigint, parent_category_id bigint, category_code string, "
    "category_type_code string, description string"
)

OPPORTUNITIES = (
    "opportunity_id string, contact_id bigint, created_date date, assigned_date date, "
    "packet_sent_date date, status string, designer_owner string, creator_name string, "
    "assigned_flag int, order_created_date date, sold_created_date date, "
    f"checkout_amount {_DEC}, snapshot_ts timestamp_ntz"
)

VISIBILITY = "jde_user string, account_manager bigint, visibility_type string"

SCHEMAS: dict[str, str] = {
    "sales_details": SALES_DETAILS,
    "sold_order": SOLD_ORDER,
    "web_order": WEB_ORDER,
    "order_extension": ORDER_EXTENSION,
    "cart_item": CART_ITEM,
    "order_details": ORDER_DETAILS,
    "order_item": ORDER_ITEM,
    "account": ACCOUNT,
    "web_user": WEB_USER,
    "product": PRODUCT,
    "category": CATEGORY,
    "opportunities": OPPORTUNITIES,
    "visibility": VISIBILITY,
}


_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _type(text: str) -> DataType:
    if text in _SIMPLE:
        return _SIMPLE[text]
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", text)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    m = re.fullmatch(r"array<(.+)>", text)
    if m:
        return ArrayType(_type(m.group(1)))
    raise ValueError(f"unsupported column type {text!r}")


def _fields(ddl: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(", ")]


def schema_of(name: str) -> StructType:
    """The declared StructType of a table (all columns nullable)."""
    return StructType([StructField(col, _type(typ), True) for col, typ in _fields(SCHEMAS[name])])


def columns_of(name: str) -> list[str]:
    """Column names of a table in declared order."""
    return [col for col, _ in _fields(SCHEMAS[name])]
