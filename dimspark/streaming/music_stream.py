"""Incremental music loads over a folder of arriving event files.

Both jobs read the folder with the file stream source (declared schema, new
files only, offsets kept in a checkpoint) and apply each micro-batch with
`foreachBatch`.  Every batch write is idempotent, so a batch replayed after a
failure, a restart, or a different split into batches gives the same tables.

- `ingest_songplays` appends distinct new plays to a songplays table
  partitioned by play date.  A play already stored (identical in every raw
  column, however late it arrives) is skipped with an anti-join that reads only
  the partitions of the batch's dates.
- `refresh_dimensions` keeps the users table at each user's latest play and
  the time table at the distinct play times, then checks what it wrote.  Users
  are bucketed by id and times partitioned by date, so a batch reads and writes
  only the buckets and dates that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.functions.keys import int_id
from dimspark.functions.time import epoch_ms_to_ts
from dimspark.operators.dedup import latest_per_key
from dimspark.operators.keys import sequential_ids
from dimspark.operators.loading import (
    bucket_count,
    cluster_for_write,
    read_bucketed,
    read_text_file,
    touched_buckets,
    write_buckets,
    write_text_file,
)
from dimspark.operators.quality import check_has_rows, check_unique, quality_gate, union_reports
from dimspark.plans.music import EVENT_COLUMNS, FACT_COLUMNS, digested_plays, dim_time, lookup_songs, play_digest, plays_of, user_plays
from dimspark.session import utc
from dimspark.sources.tables import SCHEMAS


FACT_SCHEMA = (
    "songplay_id BIGINT, start_time TIMESTAMP_NTZ, user_id BIGINT, level STRING, song_id STRING, artist_id STRING, "
    "session_id BIGINT, location STRING, user_agent STRING"
)


def event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of event rows from files arriving under `source_dir`."""
    reader = spark.readStream.schema(SCHEMAS["listen_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------------------
# Songplays.

NEXT_ID_FILE = "_next_songplay_id"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def songplays_batch(spark: SparkSession, batch: DataFrame, songs: DataFrame, table: str, batch_id: int) -> None:
    """Append the batch's new distinct plays to `table` (partitioned by play_date)."""
    play_date = F.to_date(epoch_ms_to_ts("ts")).alias("play_date")
    plays = digested_plays(batch)
    if _exists(spark, table):
        # Only the partitions of the batch's dates are read, and of their plays only a digest travels.
        dates = [row.play_date for row in plays_of(batch).select(play_date).distinct().collect()]
        stored = spark.read.parquet(table).where(F.col("play_date").isin(dates) | F.col("play_date").isNull())
        stored = stored.select(*[F.col(f"raw_{c}").alias(c) for c in EVENT_COLUMNS]).select(play_digest().alias("_stored"))
        plays = plays.join(stored, F.col("_digest") == F.col("_stored"), "left_anti")
    text = read_text_file(spark, f"{table}{NEXT_ID_FILE}")
    start = 1 if text is None else int(text)
    matched = lookup_songs(plays.drop("_digest"), songs)
    numbered = sequential_ids(matched, "songplay_id", start)
    added = numbered.count()
    if not added:
        return
    fact = numbered.select(
        "songplay_id",
        epoch_ms_to_ts("ts").alias("start_time"),
        int_id("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *EVENT_COLUMNS,
        play_date,
    )
    # Raw columns are kept beside the fact columns: they are the identity used to skip repeats.
    renamed = fact.toDF(*FACT_COLUMNS, *[f"raw_{c}" for c in EVENT_COLUMNS], "play_date")
    # Reserve the ids first: a stop between the two writes then leaves a gap, never an id used twice.
    write_text_file(spark, f"{table}{NEXT_ID_FILE}", str(start + added))
    cluster_for_write(renamed, ["play_date"]).write.mode("append").partitionBy("play_date").parquet(table)


def read_songplays(spark: SparkSession, table: str) -> DataFrame:
    """The songplays table (fact columns only); empty as long as no play has arrived."""
    if not _exists(spark, table):
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.parquet(table).select(*FACT_COLUMNS)


def ingest_songplays(
    spark: SparkSession,
    source_dir: str,
    songs: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process the event files not yet seen under `source_dir`, then stop."""
    utc(spark)
    stream = event_stream(spark, source_dir, max_files_per_trigger)

    _run(stream, lambda batch, batch_id: songplays_batch(spark, batch, songs, table, batch_id), checkpoint)


# ---------------------------------------------------------------------------
# Users and time dimensions.

USER_ORDER = ["ts", "level", "firstName", "lastName", "gender"]


def refresh_users(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame | None:
    """Fold the batch's plays into the bucketed users table; returns the rewritten buckets, None without plays."""
    key = ["user_id"]
    latest = latest_per_key(user_plays(batch), key, USER_ORDER, payload=[])
    buckets = bucket_count(spark, table)
    touched = touched_buckets(latest, key, buckets)
    if not touched:
        return None
    stored = read_bucketed(spark, table, "users", only=touched)
    if stored is not None:
        latest = latest_per_key(stored.unionByName(latest), key, USER_ORDER, payload=[])
    write_buckets(spark, {"users": latest}, table, key, buckets, touched)
    return read_bucketed(spark, table, "users", only=touched)


def refresh_times(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame | None:
    """Append the batch's new play times to the time table; returns the times of its dates, None without plays."""
    times = dim_time(plays_of(batch).select(epoch_ms_to_ts("ts").alias("start_time")))
    times = times.withColumn("play_date", F.to_date("start_time"))
    dates = [row.play_date for row in times.select("play_date").distinct().collect()]
    if not dates:
        return None
    touched = F.col("play_date").isin(dates) | F.col("play_date").isNull()
    if _exists(spark, table):
        stored = spark.read.parquet(table).where(touched).select(F.col("start_time").alias("_stored"))
        times = times.join(stored, times["start_time"].eqNullSafe(stored["_stored"]), "left_anti")
    cluster_for_write(times, ["play_date"]).write.mode("append").partitionBy("play_date").parquet(table)
    return spark.read.parquet(table).where(touched)


def refresh_batch(spark: SparkSession, batch: DataFrame, root: str, on_fail: str = "raise") -> None:
    """Fold one batch of events into the users and time tables, then check the parts it touched.

    A table is first written when a batch has rows for it, so batches before that pass."""
    reports = []
    for name, key, refresh in (("users", "user_id", refresh_users), ("time", "start_time", refresh_times)):
        touched = refresh(spark, batch, f"{root}/{name}")
        if touched is not None:
            reports += [check_has_rows(touched, name), check_unique(touched, name, [key])]
    if reports:
        quality_gate(union_reports(reports), on_fail)


def refresh_dimensions(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Process the event files not yet seen, updating users and time after each batch."""
    utc(spark)
    stream = event_stream(spark, source_dir, max_files_per_trigger)
    _run(stream, lambda batch, batch_id: refresh_batch(spark, batch, root), checkpoint)


def read_users(spark: SparkSession, root: str) -> DataFrame:
    """The users table kept by `refresh_dimensions`."""
    users = read_bucketed(spark, f"{root}/users", "users")
    return users.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def read_times(spark: SparkSession, root: str) -> DataFrame:
    """The time table kept by `refresh_dimensions`."""
    return spark.read.parquet(f"{root}/time").drop("play_date")
