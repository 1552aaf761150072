"""Code formats used by the order feed, quoting and cart reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cabinet_code(code: Column) -> Column:
    """Cabinet code of a product code.

    The text after the first '-' (all of it when there is none), with leading
    and trailing blanks removed and each double quote written as ``&#34;``.
    """
    pos = F.instr(code, "-")
    rest = F.when(pos > 0, code.substr(pos + 1, F.length(code))).otherwise(code)
    return F.replace(F.trim(rest), F.lit('"'), F.lit("&#34;"))


def branch_code(branch_number: Column) -> Column:
    """Back-office branch code: '0000' before a one-digit number, else '000'.

    5 gives '00005', 52 gives '00052' and 5200 gives '0005200'; the prefix
    depends only on whether the number has one digit.
    """
    digits = branch_number.cast("string")
    return F.when(branch_number.isNull(), F.lit(None).cast("string")) \
        .when(F.length(digits) == 1, F.concat(F.lit("0000"), digits)) \
        .otherwise(F.concat(F.lit("000"), digits))


def cart_line_type(system_number: Column, work_order_type: Column) -> Column:
    """Line type of a cart line from its system number and work-order type."""
    return (F.when(system_number.isNotNull() & work_order_type.isNotNull(), F.lit("parentline"))
            .when(system_number.isNotNull() & work_order_type.isNull(), F.lit("components"))
            .when(system_number.isNull() & work_order_type.isNull(), F.lit("accessory"))
            .otherwise(F.lit("other")))


# Order types of the checkout and quote headers and the cart type each is shown as.
CART_TYPES: dict[str, str] = {
    "website": "order",
    "2020": "2020order",
    "SQ": "quote",
    "2020SQ": "2020quote",
}


def cart_type(order_type: Column, types: dict[str, str] = CART_TYPES) -> Column:
    """Cart type of a header's order type; NULL for any other value (exact match)."""
    expr = None
    for raw, shown in types.items():
        expr = (F.when(order_type == raw, F.lit(shown)) if expr is None
                else expr.when(order_type == raw, F.lit(shown)))
    return expr


def full_name(first: Column, last: Column) -> Column:
    """First name, one blank, last name; NULL when either is NULL."""
    return F.concat(first, F.lit(" "), last)


def phone_area(phone: Column) -> Column:
    """First three characters of a phone number as stored."""
    return phone.substr(1, 3)


def phone_rest(phone: Column) -> Column:
    """Characters 4 to 23 of a phone number; '' when it has three or fewer."""
    return F.when(phone.isNull(), F.lit(None).cast("string")) \
        .when(F.length(phone) <= 3, F.lit("")) \
        .otherwise(phone.substr(4, 20))


def item_key(item: Column) -> Column:
    """Item code with trailing blanks removed; case is kept."""
    return F.rtrim(item)
