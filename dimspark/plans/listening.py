"""What is played together and when: weekly charts, session lengths and songs heard side by side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimspark.functions.time import epoch_ms_to_ts, ts_lit, week_start
from dimspark.operators.layout import layout_sorted
from dimspark.plans.music import plays_of
from dimspark.session import run_dir, utc
from dimspark.sources.tables import Tables

TOP = 10


def store_plays(events: DataFrame, path: str) -> None:
    """Replace the stored plays, in order of start time, so that a week stands in few files."""
    named = plays_of(events).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    layout_sorted(named.select(epoch_ms_to_ts("ts").alias("start_time"), "artist", "song"), path, ["start_time"])


def stored_plays(spark: SparkSession, path: str, week: dt.date | None = None) -> DataFrame:
    """The stored plays, or those of the week that begins on `week`.  The filter reaches the files."""
    plays = spark.read.parquet(path)
    if week is None:
        return plays
    return plays.where((F.col("start_time") >= ts_lit(week)) & (F.col("start_time") < ts_lit(week + dt.timedelta(7))))


def weekly_chart(plays: DataFrame, k: int = TOP) -> DataFrame:
    """The k most played songs of each week; ties by artist, then song.

    Plays are counted first, and only the k best songs of each task go on to the ranking.
    """
    counts = plays.groupBy(week_start("start_time").alias("week_start"), "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    best = Window.partitionBy("week_start").orderBy(F.desc("plays"), "artist", "song")
    ranked = counts.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("week_start", "position", "artist", "song", "plays")


def weekly_song_chart(spark: SparkSession, data_dir: str, k: int = TOP, out: str | None = None) -> DataFrame:
    """Store the plays in time order and chart every week."""
    utc(spark)
    path = out or f"{run_dir(spark, 'weekly_song_chart')}/plays"
    store_plays(Tables(spark, data_dir).listen_events, path)
    return weekly_chart(stored_plays(spark, path), k)


WEEKLY_SONG_CHART_SQL = """
WITH c AS (SELECT date_trunc('week', make_timestamp(ts * 1000))::DATE AS week_start, artist, song, count(*) AS plays
           FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, song))::INT AS position, artist, song, plays
FROM c QUALIFY position <= 10
"""


def session_lengths(events: DataFrame) -> DataFrame:
    """One row per session with a play: level and month of its earliest play, plays and seconds.

    Seconds are summed as decimals, so that the order of rows leaves no trace.
    """
    first = F.max(F.struct(-F.col("ts"), "level"))
    seconds = F.sum(F.coalesce(F.col("length").cast("decimal(18,6)"), F.lit(0)))
    sessions = plays_of(events).groupBy("sessionId").agg(first.alias("_first"), F.count(F.lit(1)).alias("plays"), seconds.alias("seconds"))
    started = epoch_ms_to_ts(-F.col("_first.col1"))
    return sessions.select("sessionId", F.year(started).alias("year"), F.month(started).alias("month"), "_first.level", "plays", "seconds")


def session_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long listening sessions are, in plays and minutes, by month and subscription level."""
    utc(spark)
    sessions = session_lengths(Tables(spark, data_dir).listen_events)
    minutes = F.col("seconds").cast("double") / 60
    return sessions.groupBy("year", "month", "level").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum("plays") / F.count(F.lit(1))).alias("avg_plays"),
        F.max("plays").alias("max_plays"),
        (F.sum("seconds").cast("double") / 60 / F.count(F.lit(1))).alias("avg_minutes"),
        F.max(minutes).alias("max_minutes"),
    )


SESSION_LENGTH_PROFILE_SQL = """
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
f AS (SELECT sessionId, ts, level FROM p QUALIFY row_number() OVER (PARTITION BY sessionId ORDER BY ts, level DESC NULLS LAST) = 1),
s AS (SELECT sessionId, count(*) AS plays, coalesce(sum(length), 0) / 60 AS minutes FROM p GROUP BY 1)
SELECT year(make_timestamp(ts * 1000))::INT AS year, month(make_timestamp(ts * 1000))::INT AS month, level, count(*) AS sessions,
       avg(plays) AS avg_plays, max(plays) AS max_plays, avg(minutes) AS avg_minutes, max(minutes) AS max_minutes
FROM f JOIN s USING (sessionId) GROUP BY ALL
"""
