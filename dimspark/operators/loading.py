"""Load modes for Parquet tables: replace, replace partitions, append, keyed upserts,
and versioned replace-then-switch.

Plain Parquet has no MERGE, so an upsert computes the new state as a DataFrame
and writes it to a fresh location; a small pointer file then names the
current version.  Readers resolve the pointer.  Nothing here deletes files.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimspark.operators.dedup import first_per_key, latest_per_key


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write, so each
    task writes few files.  The rebalance hint lets adaptive execution split a
    partition value holding a large share of the rows over several tasks (and
    merge small ones), so a hot date or key never lands on a single task."""
    return df.hint("rebalance", *partition_by)


def sink_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (), many_small: bool = False
) -> None:
    """Replace a whole Parquet table, clustered by its partition columns when it has any.

    With `many_small` the partitions are dealt over all shuffle partitions.  Making a file then takes
    longer than filling it, and tasks sized by bytes would leave thousands of files to one task.
    Partitions that `df` no longer has go too, whatever the session's overwrite mode."""
    out = df
    if partition_by and many_small:
        out = out.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    elif partition_by:
        out = cluster_for_write(out, partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in `df`; others stay untouched."""
    (
        cluster_for_write(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def load_append(df: DataFrame, path: str, columns: Sequence[str] | None = None, partition_by: Sequence[str] = ()) -> None:
    """Append rows, mapped by position onto `columns` when given."""
    out = df.toDF(*columns) if columns else df
    if partition_by:
        out = cluster_for_write(out, partition_by)
    out.write.mode("append").partitionBy(*partition_by).parquet(path)


def load_dimension(df: DataFrame, path: str, truncate: bool = True) -> None:
    """Empty-then-insert (truncate=True) or append."""
    df.write.mode("overwrite" if truncate else "append").parquet(path)


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """New state after inserting `rows` whose key is not yet in `target`.

    On a key conflict nothing changes: the stored row wins, and among new rows
    for one key the first by `order` wins.
    """
    fresh = first_per_key(rows, keys, order).select(target.columns)
    return target.unionByName(fresh.join(target.select(*keys), list(keys), "left_anti"))


def upsert_columns(target: DataFrame, rows: DataFrame, keys: Sequence[str], update: Sequence[str], order: Sequence[str]) -> DataFrame:
    """New state where a key conflict updates only `update` columns, from the latest
    new row by `order`, null or not; the other columns keep their stored value."""
    latest = latest_per_key(rows, keys, order).select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in update], F.lit(True).alias("_matched")
    )
    first_new = first_per_key(rows, keys, order).select(target.columns)
    base = target.unionByName(first_new.join(target.select(*keys), list(keys), "left_anti"))
    merged = base.join(latest, list(keys), "left")
    return merged.select(
        *[F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in update else F.col(c) for c in target.columns]
    )


def upsert_latest(target: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """New state where a repeated key takes the whole row with the greatest `order`."""
    return latest_per_key(target.unionByName(rows.select(target.columns)), keys, order).select(target.columns)


def key_unique(df: DataFrame, name: str) -> DataFrame:
    """A unique (not consecutive) BIGINT key."""
    return df.withColumn(name, F.monotonically_increasing_id())


def apply_defaults(df: DataFrame, spec: dict[str, Column]) -> DataFrame:
    """Add omitted columns with their declared defaults; explicit nulls stay."""
    return df.withColumns({c: v for c, v in spec.items() if c not in df.columns})


# ---------------------------------------------------------------------------
# Versioned tables: write a new version, then switch a pointer.

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file in one step: readers see the old text or the new one, never a part.

    The text is written beside it and renamed into place, on any store that Hadoop reaches."""
    fs, target = _fs(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    fresh = hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    out = fs.create(fresh, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(fresh), fs.makeQualified(target), options
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any store that Hadoop reaches."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """A small text file's content through the Hadoop file system, or None when absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder the table's pointer names, or None for a new table.  A damaged pointer is an error."""
    text = read_text_file(spark, f"{root}/{POINTER}")
    return None if text is None else json.loads(text)["path"]


def read_versioned(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of a versioned table, or None for a new one."""
    path = current_version(spark, root)
    return spark.read.parquet(path) if path else None


def write_versioned(spark: SparkSession, df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write `df` as a new version under `root`, then switch the pointer to it.

    Readers of the old version are not disturbed; the switch is one small file
    write, done only after the new version is complete.
    """
    path = f"{root}/v-{uuid.uuid4().hex}"
    sink_parquet(df, path, partition_by)
    write_text_file(spark, f"{root}/{POINTER}", json.dumps({"path": path}))
    return path


def stamp_updates(target: DataFrame, changes: DataFrame, keys: Sequence[str], as_of, stamp: str = "last_update") -> DataFrame:
    """Apply changed rows to `target` and set `stamp` to `as_of` on every row the
    change touched (a row-level update trigger, set-wise).  Untouched rows keep their stamp."""
    changed = changes.select(*[c for c in target.columns if c != stamp]).withColumn("_changed", F.lit(True))
    base = target.join(changed.select(*keys, "_changed"), list(keys), "left_anti")
    from dimspark.functions.time import ts_lit

    value = ts_lit(as_of) if isinstance(as_of, dt.date) else F.lit(as_of)
    updated = changed.drop("_changed").withColumn(stamp, value.cast(target.schema[stamp].dataType))
    return base.unionByName(updated.select(target.columns))


def propagate_keys(child: DataFrame, key_map: DataFrame, fk: str, old: str = "old_key", new: str = "new_key", action: str = "cascade") -> DataFrame:
    """Follow parent key changes in a child table.

    key_map holds (old, new) pairs; a null `new` means the parent was deleted.
    action='cascade' rewrites the foreign key (deleted parents: the row is kept
    with its key); 'set_null' nulls keys of deleted parents as well.
    Use `key_violations` to reject deletions that still have children.
    """
    m = key_map.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    joined = child.join(m, child[fk] == F.col("_old"), "left")
    if action == "cascade":
        value = F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col(fk))
    elif action == "set_null":
        value = F.when(F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col(fk))
    else:
        raise ValueError("action must be 'cascade' or 'set_null'")
    return joined.withColumn(fk, value.cast(child.schema[fk].dataType)).select(child.columns)


def key_violations(child: DataFrame, deleted: DataFrame, fk: str, key: str) -> DataFrame:
    """Child rows that still reference a deleted parent key."""
    return child.join(deleted.select(F.col(key).alias("_k")), child[fk] == F.col("_k"), "left_semi")


# ---------------------------------------------------------------------------
# Bucketed versioned tables: rewrite only the buckets a change touches.  Tables that
# belong together share one manifest, so all of them switch at once.

BUCKET = "_bucket"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """Stable bucket number of a key (the same for every write)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_manifest(spark: SparkSession, root: str) -> dict | None:
    """The manifest of the bucketed tables under `root`, or None for new ones.  A damaged manifest is an error."""
    text = read_text_file(spark, f"{root}/{POINTER}")
    return None if text is None else json.loads(text)


def bucket_count(spark: SparkSession, root: str, given: int | None = None) -> int:
    """The number of buckets that the tables under `root` have; for new ones `given`, or one per shuffle partition."""
    manifest = read_manifest(spark, root)
    if manifest is not None:
        return manifest["bucket_count"]
    return given or int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_bucketed(spark: SparkSession, root: str, table: str, only: Sequence[int] | None = None) -> DataFrame | None:
    """The current version of one bucketed table under `root` (optionally only some buckets)."""
    manifest = read_manifest(spark, root)
    if manifest is None:
        return None
    paths = [p for b, p in manifest[table]["buckets"].items() if only is None or int(b) in only]
    schema = StructType.fromJson(manifest[table]["schema"])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_buckets(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, keys: Sequence[str], buckets: int, touched: Sequence[int]
) -> None:
    """Write the rows of the `touched` buckets of each table as new files, then switch the manifest:
    touched buckets point at the new files, all others keep theirs."""
    manifest = read_manifest(spark, root) or {"bucket_count": buckets}
    for name, df in tables.items():
        version = f"{root}/{name}/v-{uuid.uuid4().hex}"
        tagged = df.withColumn(BUCKET, bucket_of(keys, buckets))
        cluster_for_write(tagged, [BUCKET]).write.mode("overwrite").partitionBy(BUCKET).parquet(version)
        kept = manifest[name]["buckets"] if name in manifest else {}
        written = {str(b): f"{version}/{BUCKET}={b}" for b in touched}
        manifest[name] = {"schema": df.schema.jsonValue(), "buckets": {**kept, **written}}
    write_text_file(spark, f"{root}/{POINTER}", json.dumps(manifest))


def touched_buckets(df: DataFrame, keys: Sequence[str], buckets: int) -> list[int]:
    """Bucket numbers present in `df` (at most `buckets` values reach the driver)."""
    rows = df.select(bucket_of(keys, buckets).alias("b")).distinct().collect()
    return sorted(r["b"] for r in rows)
