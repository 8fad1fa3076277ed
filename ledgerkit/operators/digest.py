"""Digests of groups of rows, to find the groups that have changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(columns: Sequence[str]) -> Column:
    """An aggregate that is equal for the same rows in any order, and practically never for others.

    It holds the number of rows and two sums of 64-bit hashes.  Each task adds
    up its own rows, so only one short text per group and task is shuffled.
    """
    # A hash skips NULLs, so where they stand is hashed as well.
    marked = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    total = lambda salt: F.sum(F.xxhash64(F.lit(salt), *marked).cast("decimal(20,0)")).cast("string")
    return F.concat_ws(":", F.count(F.lit(1)).cast("string"), total(0), total(1))
