"""Incremental jobs on small built event files: new files only, repeats across
batches, late rows, replayed batches and restarts from the checkpoint."""

import tempfile

from pyspark.sql import functions as F

from dimspark.plans import music
from dimspark.sources.tables import SCHEMAS
from dimspark.streaming import music_stream

EVENT_SCHEMA = SCHEMAS["listen_events"]


def event(ts, user, song, level="free", page="NextSong", session=1, item=0, first="Ann", last="Lee"):
    # Events made up for the test.
    return ("Band", "Logged In", first, "F", item, last, 200.0, level, "Town, AA", "PUT", page, 1.0e12,
            session, song, 200, ts, "agent", user)


def write_file(spark, folder, rows):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def songs(spark):
    return spark.createDataFrame(
        [(1, "AR1", None, None, "", "Band", "SO2", "Song A", 200.0, 0), (1, "AR1", None, None, "", "Band", "SO1", "Song A", 200.0, 0)],
        SCHEMAS["song_files"],
    )


def test_ingest_resumes_and_skips_repeats(spark):
    root = tempfile.mkdtemp(prefix="dimspark-stream-")
    landing, table, ckpt = f"{root}/landing", f"{root}/songplays", f"{root}/ckpt"
    day = 1735603200000
    first = [event(day, "7", "Song A"), event(day + 1, "7", "Song B"), event(day + 2, "", "Song A", page="Home")]
    write_file(spark, landing, first)
    music_stream.ingest_songplays(spark, landing, songs(spark), table, ckpt)
    # A second file repeats a play exactly and brings one that is a day late.
    second = [event(day, "7", "Song A"), event(day - 86_400_000, " 8", "Song A", level="paid")]
    write_file(spark, landing, second)
    music_stream.ingest_songplays(spark, landing, songs(spark), table, ckpt)
    # Nothing new: a restart adds nothing.
    music_stream.ingest_songplays(spark, landing, songs(spark), table, ckpt)
    out = music_stream.read_songplays(spark, table)
    rows = sorted(((r.user_id, r.song_id, r.level) for r in out.collect()), key=repr)
    assert rows == sorted([(7, None, "free"), (7, "SO1", "free"), (8, "SO1", "paid")], key=repr)
    assert out.select("songplay_id").distinct().count() == 3

    # Replaying a batch (as after a failure between write and commit) changes nothing.
    batch = spark.createDataFrame(second, EVENT_SCHEMA)
    music_stream.songplays_batch(spark, batch, songs(spark), table, batch_id=1)
    assert music_stream.read_songplays(spark, table).count() == 3


def test_ingest_equals_batch_fact(spark):
    root = tempfile.mkdtemp(prefix="dimspark-stream-")
    landing = f"{root}/landing"
    day = 1735603200000
    rows = [event(day + i * 1000, str(i % 3), "Song A" if i % 2 else "Song B", item=i) for i in range(40)]
    rows += rows[:5]
    for i in range(0, len(rows), 9):
        write_file(spark, landing, rows[i:i + 9])
    music_stream.ingest_songplays(spark, landing, songs(spark), f"{root}/songplays", f"{root}/ckpt", max_files_per_trigger=2)
    streamed = music_stream.read_songplays(spark, f"{root}/songplays").drop("songplay_id")
    batch = music.fact_songplays(spark.createDataFrame(rows, EVENT_SCHEMA), songs(spark)).drop("songplay_id")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_refresh_dimensions_is_order_free(spark):
    root = tempfile.mkdtemp(prefix="dimspark-stream-")
    day = 1735603200000
    late = [event(day + 5000, "3", "Song A", level="paid", first="Bo")]
    early = [event(day, "3", "Song A"), event(day + 10, "4", "Song B"), event(day + 10, "", "Song B")]
    for part in (late, early):
        write_file(spark, f"{root}/landing", part)
        music_stream.refresh_dimensions(spark, f"{root}/landing", f"{root}/tables", f"{root}/ckpt")
    users = {r.user_id: (r.first_name, r.level) for r in music_stream.read_users(spark, f"{root}/tables").collect()}
    assert users == {3: ("Bo", "paid"), 4: ("Ann", "free")}
    expected = music.dim_users(spark.createDataFrame(late + early, EVENT_SCHEMA))
    got = music_stream.read_users(spark, f"{root}/tables")
    assert got.exceptAll(expected).count() == 0
    times = music_stream.read_times(spark, f"{root}/tables")
    assert times.count() == 3 and times.filter(F.col("weekday") == "Tuesday").count() == 3
