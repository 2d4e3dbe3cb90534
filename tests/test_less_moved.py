"""Jobs over the play log move each play as seldom as they can.  All rows are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from dimspark.operators.loading import sink_parquet
from dimspark.operators.quality import check_key_counts, key_counts
from dimspark.plans import music
from dimspark.sources.tables import SCHEMAS

DAY = 1735603200000


@pytest.fixture
def no_broadcast(spark):
    """Joins as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plays(spark, *songs, user="7"):
    rows = [("Band", "Logged In", "Ann", "F", 0, "Lee", 200.0, "free", "Town, AA", "PUT", "NextSong", 1.0e12, 1, song, 200, DAY, "agent", user) for song in songs]
    return spark.createDataFrame(rows, SCHEMAS["listen_events"])


def plan_of(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_pages_are_reduced_before_they_meet(spark, tmp_path, no_broadcast):
    plays(spark, "A", "B").unionByName(plays(spark, "A", user=" ").withColumn("page", F.lit("Home"))).write.parquet(f"{tmp_path}/listen_events.parquet")
    pages = music.pages_never_seen_logged_out(spark, str(tmp_path))
    below = [after for line, after in zip(plan_of(pages), plan_of(pages)[1:]) if "Exchange hashpartitioning" in line]
    assert below and all("HashAggregate" in line for line in below)
    assert [row.page for row in pages.collect()] == ["NextSong"]


def test_plays_compared_with_stored_ones_move_once(spark, no_broadcast):
    stored = music.digested_plays(plays(spark, "A")).select(F.col("_digest").alias("_stored"))
    fresh = music.digested_plays(plays(spark, "A", "B", "B")).join(stored, F.col("_digest") == F.col("_stored"), "left_anti")
    assert len(re.findall("Exchange hashpartitioning", "\n".join(plan_of(fresh)))) == 2  # one for each side
    assert [row.song for row in fresh.collect()] == ["B"]


def test_key_checks_come_from_one_scan(spark, tmp_path):
    spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id int").write.parquet(f"{tmp_path}/t")
    report = check_key_counts(key_counts(spark.read.parquet(f"{tmp_path}/t"), ["id"]), "t", ["id"])
    assert sum("FileScan" in line for line in plan_of(report)) == 1
    assert {row.check_name: (row.observed, row.passed) for row in report.collect()} == {
        "row_count": (5, True), "null_keys": (2, False), "duplicate_keys": (1, False)
    }


def test_many_small_partitions_are_written_by_several_tasks(spark, tmp_path):
    sink_parquet(spark.range(40).withColumn("part", F.col("id")), f"{tmp_path}/t", ["part"], many_small=True)
    files = spark.read.parquet(f"{tmp_path}/t").inputFiles()
    assert len(files) == 40 and len({re.search(r"part-(\d+)", name)[1] for name in files}) > 1
