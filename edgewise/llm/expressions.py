"""Small helpers for columns and samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often the body uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def hashed_sample(rows: DataFrame, size: int, key: str) -> DataFrame:
    """About `size` rows, chosen by a hash of their key, and twice as many at most.

    The whole table is counted and filtered in place, so no task gathers more than the sample.
    """
    every = max(1, rows.count() // size)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).limit(2 * size)
