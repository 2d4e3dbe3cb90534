"""Keep one row per key.

All of these are aggregations (`max`/`min` of a struct), not window functions:
the aggregate is computed partially on every map task before the shuffle, so a
key holding a third of the rows costs one small partial row per task instead
of one huge sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg, payload: Sequence[str] | None) -> DataFrame:
    keys = list(keys)
    order = [c for c in order if c not in keys]  # equal within a key
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in payload])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_pick"))
    return picked.select(
        *keys,
        *[F.col(f"_pick._o{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_pick.{c}").alias(c) for c in payload],
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple (later order columns break ties).

    Columns not in `order` are compared too, after it, so equal-order rows pick
    deterministically.  Output columns: keys, order, then the rest.
    """
    return _pick(df, keys, order, F.max, payload)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest `order` tuple."""
    return _pick(df, keys, order, F.min, payload)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove duplicates over the projection."""
    return (df.select(*cols) if cols else df).distinct()


def once_per(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that are copies of one another by `keys` kept once (any copy)."""
    return df.dropDuplicates(list(keys))
