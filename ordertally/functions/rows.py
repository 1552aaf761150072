"""Whole-row helpers: digests for exact-repeat detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A 128-bit digest of a row's full content, NULLs included.

    Two 64-bit xxHash chains over the columns, forward and in reverse order,
    each also over a hash of which columns are NULL: Spark's row hashes skip
    NULL values, so without it a row with a NULL in one column and a value in
    the next would hash like the row with the two swapped.  Rows equal in
    every column (NULL equal to NULL, strings compared exactly, trailing
    blanks included) get the same digest; different rows collide with odds
    near 2^-128.  Grouping on the 16-byte digest instead of all columns keeps
    long text out of the shuffle when only a few columns are needed later.
    """
    cols = [F.col(c) for c in (columns or df.columns)]
    nulls = F.xxhash64(*[c.isNull() for c in cols])
    return F.struct(F.xxhash64(*cols, nulls).alias("h1"), F.xxhash64(nulls, *reversed(cols)).alias("h2"))
