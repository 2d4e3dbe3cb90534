"""Physical layout: co-location by bucketing, and range-sorted files for data skipping."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dimspark.operators.loading import cluster_for_write


def layout_bucketed(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    key: str,
    buckets: int | None = None,
    sort_by: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Store `df` at `path` hashed into `buckets` by `key`, each file sorted by `sort_by`.

    Without a number there are as many buckets as shuffle partitions.  Rows are clustered by
    key first, so a task writes few buckets, and a very large bucket is written by several tasks.

    Two tables bucketed the same way on their join key join without a shuffle,
    and an equality filter on the key reads one bucket.  The table is registered
    in the session catalog (as `table`, or a generated name) and returned.
    """
    name = table or "bucketed_" + re.sub(r"\W", "_", key) + "_" + uuid.uuid4().hex[:12]
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = cluster_for_write(df, [key]).write.mode("overwrite").bucketBy(buckets, key)
    if sort_by:
        w = w.sortBy(*sort_by)
    w.option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def layout_sorted(df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None) -> None:
    """Store `df` range-partitioned and sorted by `keys`, so Parquet min/max
    statistics let range filters skip files and row groups."""
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)
