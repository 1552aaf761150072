"""Checkout totals.

A checkout's full total has eight terms: price, adjustment, minus discount,
shipping surcharge, delivery charge, tax, minus coupon and plus promotion.  The
reconciliation with entered orders uses only the first six.  Row-level totals
are NULL when any term is NULL; day totals sum each term first (skipping NULLs)
and then combine the sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_DECIMAL = "decimal(38,4)"

# The eight checkout terms with their sign, in the order they are added.
TOTAL8_TERMS: list[tuple[str, int]] = [
    ("total_price", 1),
    ("adjust_amount", 1),
    ("discount_amount", -1),
    ("shipping_surcharge", 1),
    ("delivery_charge", 1),
    ("tax", 1),
    ("total_coupon_discounted", -1),
    ("special_promotion_value", 1),
]
TOTAL6_TERMS = TOTAL8_TERMS[:6]


def _combine(parts: list[tuple[Column, int]]) -> Column:
    expr = None
    for col, sign in parts:
        if expr is None:
            expr = col if sign > 0 else -col
        else:
            expr = expr + col if sign > 0 else expr - col
    return expr.cast(TOTAL_DECIMAL)


def total8(prefix: str = "") -> Column:
    """Row-level eight-term total; NULL when any term is NULL."""
    return _combine([(F.col(prefix + name), sign) for name, sign in TOTAL8_TERMS])


def total6(prefix: str = "") -> Column:
    """Row-level six-term total (no coupon, no promotion); NULL when any term is NULL."""
    return _combine([(F.col(prefix + name), sign) for name, sign in TOTAL6_TERMS])


def summed_total(terms: list[tuple[str, int]] = TOTAL8_TERMS) -> Column:
    """Aggregate: each term summed over the group, then combined.

    A NULL term in one row does not blank the group; the result is NULL only
    when some term has no value in the whole group.
    """
    return _combine([(F.sum(name), sign) for name, sign in terms])


def summed_term_columns(terms: list[tuple[str, int]] = TOTAL8_TERMS) -> list[Column]:
    """Per-term sums, for combining later (for example across stream batches)."""
    return [F.sum(name).alias(f"sum_{name}") for name, _ in terms]


def combine_summed_terms(terms: list[tuple[str, int]] = TOTAL8_TERMS) -> Column:
    """Combine columns produced by :func:`summed_term_columns`."""
    return _combine([(F.col(f"sum_{name}"), sign) for name, sign in terms])
