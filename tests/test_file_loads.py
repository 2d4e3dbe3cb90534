"""Loads of files: odd values come back unchanged.  All values are made up for the tests."""

import datetime as dt
import gzip
import json
import os
import tempfile

import pytest

from dimspark.operators.quality import QualityError
from dimspark.plans.file_imports import import_films, import_trips
from dimspark.plans.music import stage_music_files
from dimspark.sources.files import brace_list, scan_delimited


def scratch():
    return tempfile.mkdtemp(prefix="dimspark-files-")


def test_delimited_values_come_back(spark):
    texts = [None, "", " padded ", 'a "quoted", part', "two\nlines", "two\r\nlines", "\\N", "\\", "a\\b", "naïve 中", ",", '"', "\t"]
    path = os.path.join(scratch(), "rows.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("wrong,names\n")
        for i, text in enumerate(texts):
            written = "" if text is None else '"' + ("\\" if text.startswith("\\") else "") + text.replace('"', '""') + '"'
            f.write(f"{i},{written}\n")
    found = scan_delimited(spark, path, "id int, name string").collect()
    assert [(r.id, r.name) for r in found] == list(enumerate(texts))


def test_brace_lists(spark):
    lists = {"{}": [], "{a,b}": ["a", "b"], '{"a, b","",NULL,"NULL"}': ["a, b", "", None, "NULL"], r'{"q\"x","b\\s","{}"," y "}': ['q"x', "b\\s", "{}", " y "]}
    frame = spark.createDataFrame([(k,) for k in [*lists, None]], "c string")
    assert {r.c: r.v for r in frame.select("c", brace_list("c").alias("v")).collect()} == {**lists, None: None}


def test_trips_replace_the_table_and_need_rows(spark):
    root = scratch()
    line = '7,2025-01-01 00:00:00.25,2025-01-01 01:00:00,3,3599.75,1,"A, ""North""",2,"B\nSouth",,Male,1980\n'
    for part in range(3):
        with gzip.open(os.path.join(root, f"part-{part}.csv.gz"), "wt") as f:
            f.write("trip,start\n" + line * part)
    for _ in range(2):
        rows = import_trips(spark, f"{root}/part-", f"{root}/table").collect()
    assert len(rows) == 3 and rows[0].start_time == dt.datetime(2025, 1, 1, 0, 0, 0, 250_000)
    assert (rows[0].from_station_name, rows[0].to_station_name, rows[0].usertype) == ('A, "North"', "B\nSouth", None)
    with pytest.raises(QualityError):
        import_trips(spark, f"{root}/part-0", f"{root}/table")


def test_films_with_lists(spark):
    root = scratch()
    with open(f"{root}/films.csv", "w") as f:
        f.write('id,title,d,y,r,l,g,f,c\n1,"T","",2006,0.99,86,PG,"{Trailers,""Deleted Scenes""}",{}\n')
    film = import_films(spark, f"{root}/films.csv").collect()[0]
    assert (film.special_features, film.categories, film.description, film.length) == (["Trailers", "Deleted Scenes"], [], "", 86)


def test_json_files_in_any_folder_and_letter_case(spark):
    root = scratch()
    lines = {"a/b": {"userId": " 12 ", "TS": 1735603200123, "page": "NextSong", "other": 1}, "c": {"USERID": "", "ts": 5, "song": "É\n"}}
    for folder, line in lines.items():
        os.makedirs(f"{root}/log/{folder}")
        with open(f"{root}/log/{folder}/x.json", "w") as f:
            f.write(json.dumps(line) + "\n\n")
    os.makedirs(f"{root}/songs/A")
    with open(f"{root}/songs/A/s.json", "w") as f:
        f.write('{"SONG_ID": "S1", "song_id": "S1", "year": "no year", "duration": 1.5}\n')
    events, songs = stage_music_files(spark, f"{root}/log", f"{root}/songs", f"{root}/out")
    assert {(r.user_id, r.ts, r.song) for r in events.collect()} == {(12, 1735603200123, None), (None, 5, "É\n")}
    assert [(r.song_id, r.year, r.duration) for r in songs.collect()] == [("S1", None, 1.5)]
