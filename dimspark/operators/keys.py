"""Surrogate keys.

`sequential_ids` numbers rows consecutively without a global sort: the rows are
checkpointed (so partition contents are stable), rows per partition are
counted (one small row per partition), and each partition adds its offset to
the row's position inside it.  The work stays spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimspark.session import ensure_checkpoint_dir

ROW_IN_PARTITION_MASK = (1 << 33) - 1


def sequential_ids(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add `name` = start, start+1, ... (one per row, no gaps)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = df.withColumn("_mono", F.monotonically_increasing_id()).withColumn("_pid", F.spark_partition_id())
    stable = tagged.checkpoint(eager=True)
    sizes = stable.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(_all_before()) - F.col("_n")).alias("_off"),
    )
    numbered = stable.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(
        name, F.lit(start) + F.col("_off") + F.col("_mono").bitwiseAND(F.lit(ROW_IN_PARTITION_MASK))
    ).drop("_mono", "_pid", "_off")


def _all_before():
    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
