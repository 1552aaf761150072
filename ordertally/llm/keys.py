"""Pick rows of a wide table by a table of integer keys, moving few of the rows that have no key there.

Each task gets a filter of fixed size: one bit for every hash value that a key
has.  Rows whose bit is unset are settled where they are read.  Only the others
take part in the exact join, so texts are not shuffled to find a few of them.
With far more keys than bits the filter settles less, and results stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter.  It is broadcast as at most ``FILTER_BITS / 64`` rows of two longs.
FILTER_BITS = 1 << 24


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as set it apart from the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def _by_filter(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    hashed = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(FILTER_BITS))
    bit, word, bits = (unused_name(df, name) for name in ("_bit", "_word", "_bits"))
    words = keys.select(hashed.alias(bit)).groupBy(F.expr(f"{bit} div 64").alias(word)) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({bit} % 64 as int))")).alias(bits))
    has = F.expr(f"{bit} div 64 = {word} and (shiftright({bits}, cast({bit} % 64 as int)) & 1L) = 1L")
    return df.withColumn(bit, hashed).join(F.broadcast(words), has, how).drop(bit)


def likely(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` whose key is in ``keys``, and few others."""
    return _by_filter(df, keys, key, "left_semi")


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose key is not in ``keys``; rows with a NULL key stay."""
    exact = likely(df, keys, key).join(keys.select(key), key, "left_anti").select([F.col(f"`{column}`") for column in df.columns])
    return _by_filter(df, keys, key, "left_anti").union(exact)
