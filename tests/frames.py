"""Small hand-built tables with the declared schemas (unlisted columns are NULL)."""

from __future__ import annotations

from decimal import Decimal

from ordertally.sources.schemas import columns_of, schema_of


def make(spark, table: str, rows: list[dict]):
    cols = columns_of(table)
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, unknown
    data = [tuple(_coerce(r.get(c)) for c in cols) for r in rows]
    return spark.createDataFrame(data, schema_of(table))


def _coerce(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool) and isinstance(v, float):
        return Decimal(str(v))
    return v


def D(x) -> Decimal:
    return Decimal(str(x))
