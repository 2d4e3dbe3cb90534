"""Grow a stored music star delivery by delivery, and merge re-issued songs in it.

Tables whose rows change are written as a new version and switched to; plays and times only
grow.  Every load may be repeated, also after it broke off, without changing a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.functions.time import epoch_ms_to_ts
from dimspark.operators.loading import (
    insert_if_absent,
    key_violations,
    load_append,
    path_exists,
    propagate_keys,
    read_versioned,
    upsert_columns,
    write_versioned,
)
from dimspark.operators.quality import QualityError
from dimspark.plans.music import (
    digested_plays,
    dim_artists,
    dim_songs,
    dim_time,
    fact_columns,
    fact_songplays,
    play_digest,
    plays_of,
    song_lookup,
    user_plays,
)
from dimspark.session import run_dir, utc
from dimspark.sources.tables import Tables

LOOKUP_KEY = ["_title", "_artist", "_len"]


def listeners_of(events: DataFrame) -> DataFrame:
    """One row per listener: names and gender of the earliest play, level and time of the latest.

    Of plays at one moment, the one with the greatest names, or the greatest level, counts.
    """
    first = F.max(F.struct(-F.col("ts"), "firstName", "lastName", "gender")).alias("_first")
    last = F.max(F.struct("ts", "level")).alias("_last")
    return user_plays(events).groupBy("user_id").agg(first, last).select(
        "user_id",
        F.col("_first.firstName").alias("first_name"),
        F.col("_first.lastName").alias("last_name"),
        "_first.gender",
        "_last.level",
        F.col("_last.ts").alias("level_at"),
    )


def _grow(spark: SparkSession, rows: DataFrame, root: str, keys: Sequence[str]) -> DataFrame:
    """Insert rows whose key is absent into a versioned table; return the table as stored."""
    stored = read_versioned(spark, root)
    write_versioned(spark, rows if stored is None else insert_if_absent(stored, rows, keys, keys), root)
    return read_versioned(spark, root)


def _not_stored(spark: SparkSession, rows: DataFrame, path: str, key: str, stored_key: Column, days: Sequence[dt.date]) -> DataFrame:
    """The rows whose `key` is no `stored_key` of the table at `path`.  Only `days` are read from it."""
    if not path_exists(spark, path):
        return rows
    stored = spark.read.parquet(path).where(F.col("play_date").isin(days)).select(stored_key.alias("_stored"))
    return rows.join(stored, F.col(key) == F.col("_stored"), "left_anti")


def load_delivery(spark: SparkSession, root: str, songs: DataFrame, events: DataFrame) -> None:
    """Load song records and events into the star under `root`, which may hold earlier deliveries.

    Songs and artists are inserted when their id is new.  A known listener keeps the stored
    names and gender and takes the level of the latest play, whichever delivery brought it.
    Plays are known by a hash of all their columns, and are looked up in all songs so far.
    """
    _grow(spark, dim_songs(songs), f"{root}/songs", ["song_id"])
    _grow(spark, dim_artists(songs), f"{root}/artists", ["artist_id"])
    lookup = _grow(spark, song_lookup(songs), f"{root}/song_lookup", LOOKUP_KEY)

    listeners, stored = listeners_of(events), read_versioned(spark, f"{root}/users")
    if stored is not None:
        listeners = upsert_columns(stored, stored.unionByName(listeners), ["user_id"], ["level", "level_at"], ["level_at", "level"])
    write_versioned(spark, listeners, f"{root}/users")

    played_at = plays_of(events).select(epoch_ms_to_ts("ts").alias("start_time"))
    days = [row[0] for row in played_at.select(F.to_date("start_time")).distinct().collect()]  # one per day of the delivery
    match = (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist")) & (F.col("length") == F.col("_len"))
    # Known plays go before the lookup, so a repeated delivery is not looked up again.
    fresh = _not_stored(spark, digested_plays(events), f"{root}/songplays", "_digest", F.unhex("songplay_id"), days)
    # The digest is made again after the lookup, which is cheaper than moving it along.
    fact = fact_columns(fresh.drop("_digest").join(lookup, match, "left"), F.lower(F.hex(play_digest())))
    load_append(fact.withColumn("play_date", F.to_date("start_time")), f"{root}/songplays", partition_by=["play_date"])
    times = _not_stored(spark, dim_time(played_at), f"{root}/time", "start_time", F.col("start_time"), days)
    load_append(times.withColumn("play_date", F.to_date("start_time")), f"{root}/time", partition_by=["play_date"])


def stored_listeners(spark: SparkSession, root: str) -> DataFrame:
    """The users table of the star under `root`."""
    return read_versioned(spark, f"{root}/users").select("user_id", "first_name", "last_name", "gender", "level")


# What the users table holds after all deliveries, however the log was cut into them.
STORED_LISTENERS_SQL = """
WITH p AS (SELECT *, TRY_CAST(trim(userId, ' \t\n\r' || chr(11) || chr(12)) AS BIGINT) AS user_id
           FROM listen_events WHERE page = 'NextSong'),
f AS (SELECT * FROM p WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id
      ORDER BY ts, firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) = 1),
l AS (SELECT * FROM p WHERE user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST) = 1)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level FROM f JOIN l USING (user_id)
"""


# ---------------------------------------------------------------------------
# Re-issued songs.


def issues_of(songs: DataFrame) -> DataFrame:
    """Every song id with the id that stands for it: the smallest of the same artist and title."""
    first = songs.groupBy("song_id").agg(F.min(F.struct("artist_id", "title")).alias("_song")).select("song_id", "_song.*")
    kept = first.groupBy("artist_id", "title").agg(F.min("song_id").alias("kept_id"))
    return first.join(kept, ["artist_id", "title"])


def remove_songs(songs: DataFrame, removed: DataFrame, plays: DataFrame) -> DataFrame:
    """The songs without the removed ones.  A song that a play still names is refused with an error."""
    held = key_violations(plays, removed, "song_id", "song_id").limit(1).collect()
    if held:
        raise QualityError(f"song {held[0]['song_id']} is still named by a stored play")
    return songs.join(removed.select("song_id"), "song_id", "left_anti")


def merge_reissues(spark: SparkSession, root: str) -> None:
    """Merge the stored songs' issues and carry the kept ids into the stored plays.

    Plays are rewritten before songs go, so that a run that broke off leaves no play without
    its song; the next run ends the work.  `issued_as` keeps the id that a play named first.
    """
    songs, plays = read_versioned(spark, f"{root}/songs"), read_versioned(spark, f"{root}/songplays")
    merged = issues_of(songs).where("song_id != kept_id")
    carried = propagate_keys(plays, merged, "song_id", "song_id", "kept_id")
    write_versioned(spark, carried, f"{root}/songplays")
    left = remove_songs(songs, merged, read_versioned(spark, f"{root}/songplays"))
    counted = issues_of(songs).join(songs.select("song_id", "issues"), "song_id").groupBy("kept_id").agg(F.sum("issues").alias("_issues"))
    left = left.join(counted.withColumnRenamed("kept_id", "song_id"), "song_id").withColumn("issues", F.col("_issues")).drop("_issues")
    write_versioned(spark, left, f"{root}/songs")


def song_reissue_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store songs and plays, merge re-issues, and report the plays of every kept song."""
    utc(spark)
    root, t = out or run_dir(spark, "song_reissue_merge"), Tables(spark, data_dir)
    songs = t.song_files.groupBy("song_id").agg(F.min(F.struct("artist_id", "title")).alias("_song"))
    write_versioned(spark, songs.select("song_id", "_song.*", F.lit(1).cast("long").alias("issues")), f"{root}/songs")
    plays = fact_songplays(t.listen_events, t.song_files)
    write_versioned(spark, plays.withColumn("issued_as", F.col("song_id")), f"{root}/songplays")
    merge_reissues(spark, root)
    named = read_versioned(spark, f"{root}/songplays").groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("song_id") != F.col("issued_as")).alias("plays_moved")
    )
    kept = read_versioned(spark, f"{root}/songs").join(named, "song_id", "left")
    return kept.select("song_id", "title", "artist_id", "issues", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("plays", "plays_moved")])


SONG_REISSUE_MERGE_SQL = """
WITH s AS (SELECT song_id, artist_id, title FROM song_files QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY artist_id, title) = 1),
i AS (SELECT *, min(song_id) OVER (PARTITION BY artist_id, title) AS kept FROM s),
l AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM song_files GROUP BY ALL),
p AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong'),
m AS (SELECT i.kept, i.song_id FROM p JOIN l ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
      JOIN i ON i.song_id = l.song_id),
n AS (SELECT kept, count(*) AS plays, count_if(song_id <> kept)::BIGINT AS plays_moved FROM m GROUP BY 1)
SELECT i.kept AS song_id, i.title, i.artist_id, count(*) AS issues, coalesce(any_value(plays), 0) AS plays,
       coalesce(any_value(plays_moved), 0) AS plays_moved
FROM i LEFT JOIN n ON n.kept = i.kept GROUP BY 1, 2, 3
"""
