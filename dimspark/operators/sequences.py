"""Per-key running counts over an ordered column, split so a hot key scales.

A plain `Window.partitionBy(user).orderBy(ts)` sends every row of a user to
one task; one account with a third of all rows would then run on a single
core.  Here each key's rows are cut into buckets of the order column (an hour
of epoch milliseconds by default):

1. inside a (key, bucket) partition a RANGE window gives the local running sum
   (tied order values share it);
2. bucket totals per key (a small aggregate: keys x active buckets) get an
   exclusive prefix (or suffix) sum over buckets;
3. the two are added after a join on (key, bucket).

The result equals the single-window answer exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    weights: dict[str, Column],
    direction: str = "up_to",
    bucket_width: int = HOUR_MS,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add one column per entry of `weights`: the sum of that weight over rows of
    the same `by` whose `order` value is <= this row's (direction 'up_to') or
    >= it (direction 'from').  All sums share one window pass, one aggregate
    and one join.

    Rows sharing an `order` value share the sum (a RANGE frame).  With
    `tiebreak` columns the rows are instead ordered by (order, *tiebreak) and
    summed row by row (a ROWS frame); give tie-breakers that make the order
    unique, or tied rows get an arbitrary sequence.

    `order` must be an integral column (epoch milliseconds, line numbers, ...).
    """
    if direction not in ("up_to", "from"):
        raise ValueError("direction must be 'up_to' or 'from'")
    by = list(by)
    b = "_bucket"
    tagged = df.withColumns({f"_w_{o}": w.cast("long") for o, w in weights.items()}).withColumn(
        b, F.floor(F.col(order) / bucket_width)
    )

    local_w = Window.partitionBy(*by, b).orderBy(order, *tiebreak)
    frame = local_w.rowsBetween if tiebreak else local_w.rangeBetween
    if direction == "up_to":
        local_w = frame(Window.unboundedPreceding, Window.currentRow)
    else:
        local_w = frame(Window.currentRow, Window.unboundedFollowing)
    local = tagged.withColumns({f"_local_{o}": F.sum(f"_w_{o}").over(local_w) for o in weights})

    totals = tagged.groupBy(*by, b).agg(*[F.sum(f"_w_{o}").alias(f"_tot_{o}") for o in weights])
    across = Window.partitionBy(*by).orderBy(b)
    if direction == "up_to":
        across = across.rowsBetween(Window.unboundedPreceding, -1)
    else:
        across = across.rowsBetween(1, Window.unboundedFollowing)
    offsets = totals.select(
        *[F.col(k).alias("_k_" + k) for k in by],
        F.col(b).alias("_kb"),
        *[F.coalesce(F.sum(f"_tot_{o}").over(across), F.lit(0)).alias(f"_off_{o}") for o in weights],
    )

    # Null-safe so that a null key forms its own group, as in a window.
    cond = [local[k].eqNullSafe(offsets["_k_" + k]) for k in by] + [local[b] == offsets["_kb"]]
    joined = local.join(offsets, on=cond, how="inner")
    out = joined.withColumns({o: F.col(f"_local_{o}") + F.col(f"_off_{o}") for o in weights})
    helpers = [b, "_kb", *["_k_" + k for k in by]]
    for o in weights:
        helpers += [f"_w_{o}", f"_local_{o}", f"_off_{o}"]
    return out.drop(*helpers)


def running_sum(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    weight: Column,
    out: str,
    direction: str = "up_to",
    bucket_width: int = HOUR_MS,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add column `out` = sum of `weight` over rows of the same `by` whose `order`
    value is <= this row's (direction 'up_to') or >= it (direction 'from');
    row by row when `tiebreak` columns are given."""
    return running_sums(df, by, order, {out: weight}, direction, bucket_width, tiebreak)


def running_extremes(df: DataFrame, by: Sequence[str], order: str, change: Column, bucket_width: int) -> DataFrame:
    """One row per `by`: how far the running sum of `change` falls below and rises above 0 (low <= 0 <= high).

    Rows sharing an `order` value change the sum together.  A key's rows are cut into buckets
    of `order`, each with its total and its own lowest and highest point; a key then needs one
    row per bucket, so a busy one is spread over many tasks.
    """
    by = list(by)
    moments = df.groupBy(*by, order).agg(F.sum(change.cast("long")).alias("_change"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = moments.withColumn("_bucket", F.floor(F.col(order) / bucket_width)).withColumn("_level", F.sum("_change").over(inside))
    pieces = levels.groupBy(*by, "_bucket").agg(
        F.sum("_change").alias("_total"), F.min("_level").alias("_low"), F.max("_level").alias("_high")
    )
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    return placed.groupBy(*by).agg(
        F.least(F.min(F.col("_start") + F.col("_low")), F.lit(0)).alias("low"),
        F.greatest(F.max(F.col("_start") + F.col("_high")), F.lit(0)).alias("high"),
    )
