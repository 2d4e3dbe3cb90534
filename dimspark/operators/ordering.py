"""Top-k and ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows by `order` (give tie-breakers for a stable answer).

    Planned as TakeOrderedAndProject: each task keeps its own k best rows and
    only those reach the final merge.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    return df.orderBy(*order).limit(k)


def top_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """All rows whose `measure` equals its maximum (none on empty input).

    The maximum is a one-row aggregate, so broadcasting it is safe at any scale.
    """
    best = df.agg(F.max(measure).alias("_best"))
    return df.join(F.broadcast(best), F.col(measure) == F.col("_best"), "inner").drop("_best")
