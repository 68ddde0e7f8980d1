"""Sort orders shared by the rankings.

Every ranking sorts its measure descending with nulls last and breaks ties by its group key
ascending with nulls last, so equal measures always come out in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ranking_order(measure: str, *keys: str) -> list[Column]:
    return [F.desc_nulls_last(measure)] + [F.asc_nulls_last(k) for k in keys]


def ranked(df: DataFrame, measure: str, *keys: str, limit: int | None = None) -> DataFrame:
    """Sort ``df`` as a ranking; with ``limit`` the plan becomes a top-k
    (TakeOrderedAndProject), which never sorts the whole input."""
    out = df.orderBy(*ranking_order(measure, *keys))
    return out.limit(limit) if limit is not None else out
