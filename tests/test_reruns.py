"""Rerunning a load on changed input leaves nothing of the old rows.  All rows are made up for the tests."""

import datetime as dt
import json

import pytest

from dimspark.operators.loading import POINTER, current_version, read_text_file, sink_parquet, upsert_columns, write_text_file
from dimspark.operators.quality import check_foreign_keys
from dimspark.plans import bikeshare, music, ssb
from dimspark.plans.weblog import parse_access_log
from dimspark.streaming.music_stream import read_songplays, read_times, read_users, refresh_batch, songplays_batch


def test_sink_replaces_partitions_that_are_gone(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        sink_parquet(spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string"), path, ["part"])
        sink_parquet(spark.createDataFrame([(1, "b")], "id int, part string"), path, ["part"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "b")]


def test_log_line_with_carriage_return_is_not_parsed(spark):
    line = 'a.example - - [01/Oct/2024:00:00:00 +0000] "GET / HTTP/1.0" 304 -'
    rows = parse_access_log(spark.createDataFrame([(line,), (line + "\r",)], "value string")).collect()
    assert sorted(row.parsed_ok for row in rows) == [False, True]


def test_refresh_accepts_batches_before_the_first_play(spark, sf0001, tmp_path):
    events = spark.read.parquet(f"{sf0001}/listen_events.parquet")
    refresh_batch(spark, events.where("page = 'Home'"), str(tmp_path))
    refresh_batch(spark, events, str(tmp_path))
    users, times = read_users(spark, str(tmp_path)), read_times(spark, str(tmp_path))
    assert users.exceptAll(music.dim_users(events)).isEmpty() and not users.isEmpty()
    # A replayed batch changes nothing, and times of a stored date are not stored again.
    counts = users.count(), times.count()
    refresh_batch(spark, events, str(tmp_path))
    assert (read_users(spark, str(tmp_path)).count(), read_times(spark, str(tmp_path)).count()) == counts


def test_text_file_is_replaced_whole(spark, tmp_path):
    path = tmp_path / "pointer"
    for text in ("a longer first text", "second"):
        write_text_file(spark, str(path), text)
        assert read_text_file(spark, str(path)) == text
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["pointer"]


def test_damaged_pointer_is_an_error(spark, tmp_path):
    assert current_version(spark, str(tmp_path)) is None
    (tmp_path / POINTER).write_text("")
    with pytest.raises(json.JSONDecodeError):
        current_version(spark, str(tmp_path))


def test_upsert_takes_nulls(spark):
    stored = spark.createDataFrame([(1, "free", 0), (2, "paid", 0)], "id int, level string, t int")
    new = spark.createDataFrame([(1, None, 1)], "id int, level string, t int")
    rows = upsert_columns(stored, new, ["id"], ["level"], ["t"]).collect()
    assert {row.id: row.level for row in rows} == {1: None, 2: "paid"}


def test_backfill_empties_months_without_trips(spark, sf0001, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "trips")
    trips = spark.read.parquet(f"{sf0001}/bike_trips.parquet")
    trips.write.parquet(f"{source}/bike_trips.parquet")
    before = {(r.year, r.month): r.trips for r in bikeshare.trips_backfill(spark, source, out=out).collect()}
    cut = str(tmp_path / "cut")
    trips.where("start_time < timestamp_ntz'2025-01-01' or start_time >= timestamp_ntz'2025-02-01'").write.parquet(f"{cut}/bike_trips.parquet")
    after = {(r.year, r.month): r.trips for r in bikeshare.trips_backfill(spark, cut, out=out).collect()}
    assert before[2025, 1] > 0
    assert after == {**before, (2025, 1): 0}


def test_key_in_two_spellings_loads(spark, tmp_path):
    (tmp_path / "events.json").write_text('{"userId": "7", "userid": "8", "ts": 1000}\n')
    assert [row.user_id for row in music.stage_json_events(spark, str(tmp_path)).collect()] == [7]


def test_padded_titles_are_the_same_in_both_storages(spark, tmp_path):
    time = dt.datetime(1995, 5, 1)
    spark.createDataFrame([(1, " lamp "), (2, "lamp")], "p_partkey bigint, p_name string").write.parquet(f"{tmp_path}/part.parquet")
    lines = spark.createDataFrame([(1, 3.0, time), (2, 4.0, time)], "l_partkey bigint, l_quantity double, l_shipdate timestamp_ntz")
    lines.write.parquet(f"{tmp_path}/lineitem.parquet")
    for stored in ssb.store_reviews(spark, str(tmp_path), str(tmp_path / "out")):
        assert {tuple(r) for r in stored.collect()} == {(" lamp ", time.date(), 4), ("lamp", time.date(), 5)}


def test_orphans_are_counted_per_row_and_nulls_are_none(spark):
    plays = spark.createDataFrame([(1,), (9,), (9,), (None,)], "user int")
    users = spark.createDataFrame([(1,), (1,)], "id int")
    report = check_foreign_keys(plays, "plays", [("orphan_user", "user", users, "id")]).collect()
    assert [(r.check_name, r.observed, r.passed) for r in report] == [("orphan_user", 2, False)]


def test_streamed_plays_before_and_after_the_first(spark, sf0001, tmp_path):
    table = str(tmp_path / "songplays")
    assert read_songplays(spark, table).count() == 0
    events = spark.read.parquet(f"{sf0001}/listen_events.parquet")
    songs = spark.read.parquet(f"{sf0001}/song_files.parquet")
    for batch in range(2):  # the second one repeats the first
        songplays_batch(spark, events, songs, table, batch)
    stored = read_songplays(spark, table)
    assert stored.count() == events.where("page = 'NextSong'").distinct().count()
    assert stored.schema.simpleString() == read_songplays(spark, str(tmp_path / "none")).schema.simpleString()
