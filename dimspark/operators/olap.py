"""OLAP groupings: cube, grouping sets and the equivalent union of aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def olap_cube(df: DataFrame, levels: Sequence[str], measures: Sequence[Column], gid: str = "grouping_id") -> DataFrame:
    """Every subset of `levels` in one pass (Expand + one aggregate).

    `gid` is Spark's grouping id: bit i (from the left, most significant first)
    is 1 when level i is rolled up, so a real null level stays distinct from a
    subtotal.  Empty input gives no rows.
    """
    return df.cube(*levels).agg(F.grouping_id().alias(gid), *measures)


def olap_grouping_sets(
    df: DataFrame, levels: Sequence[str], sets: Sequence[Sequence[str]], measures: Sequence[Column], gid: str = "grouping_id"
) -> DataFrame:
    """Explicit grouping sets over `levels`, one pass."""
    return df.groupingSets([[F.col(c) for c in s] for s in sets], *levels).agg(F.grouping_id().alias(gid), *measures)


def union_of_aggregates(
    df: DataFrame, levels: Sequence[str], sets: Sequence[Sequence[str]], measures: Sequence[Column], gid: str = "grouping_id"
) -> DataFrame:
    """The same rows as `olap_grouping_sets`, as separate aggregates stacked together.

    Kept as the plain formulation to compare with: it scans the input once per set.
    """
    parts = []
    n = len(levels)
    for s in sets:
        bits = sum(1 << (n - 1 - i) for i, lv in enumerate(levels) if lv not in s)
        agg = (df.groupBy(*s) if s else df.groupBy()).agg(*measures)
        for lv in levels:
            if lv not in s:
                agg = agg.withColumn(lv, F.lit(None).cast(df.schema[lv].dataType))
        parts.append(agg.withColumn(gid, F.lit(bits)).select(*levels, gid, *[c for c in agg.columns if c not in levels]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # An ungrouped aggregate yields a row even on empty input; drop it to match the one-pass forms.
    return out.filter(F.col("_rows") > 0).drop("_rows") if "_rows" in out.columns else out
