"""Operators on small hand-built rows, odd cases included, against brute force."""

import datetime as dt
import hashlib
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimspark.functions.keys import int_id, md5_key
from dimspark.functions.time import date_key, days_since_1960, epoch_ms_to_ts, overdue_days, weekday_label
from dimspark.operators.dedup import first_per_key, latest_per_key
from dimspark.operators.keys import sequential_ids
from dimspark.operators.loading import insert_if_absent, upsert_columns
from dimspark.operators.olap import olap_cube, olap_grouping_sets, union_of_aggregates
from dimspark.operators.ordering import top_k, top_with_ties
from dimspark.operators.quality import QualityError, check_foreign_key, check_unique, quality_gate, union_reports
from dimspark.operators.sequences import running_sum


def test_running_sum_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        user = rng.choice(["a", "b", "c", None])
        ts = rng.choice([0, 1, 1, 2, 5, 3_600_000, 3_600_001, 7_200_000 * 3, 86_400_000])
        rows.append((user, ts, rng.random() < 0.3))
    df = spark.createDataFrame(rows, "u string, ts long, m boolean")
    for direction in ("up_to", "from"):
        out = running_sum(df, ["u"], "ts", F.col("m").cast("long"), "n", direction=direction, bucket_width=3_600_000)
        got = sorted((r.u or "", r.ts, r.m, r.n) for r in out.collect())
        want = []
        for u, ts, m in rows:
            same = [x for x in rows if x[0] == u]
            if direction == "up_to":
                n = sum(1 for x in same if x[1] <= ts and x[2])
            else:
                n = sum(1 for x in same if x[1] >= ts and x[2])
            want.append((u or "", ts, m, n))
        assert got == sorted(want)


def test_running_sum_without_key(spark):
    df = spark.createDataFrame([(i, i % 3 == 0) for i in range(1, 1000)], "line_no int, m boolean")
    out = running_sum(df, [], "line_no", F.col("m").cast("long"), "n", bucket_width=64)
    got = {r.line_no: r.n for r in out.collect()}
    assert got[1] == 0 and got[3] == 1 and got[999] == 333 and len(got) == 999


def test_latest_and_first_per_key(spark):
    df = spark.createDataFrame(
        [(1, 10, "x"), (1, 20, "y"), (1, 20, "z"), (2, None, "q"), (2, 5, "p"), (3, 1, None)],
        "k int, t int, v string",
    )
    latest = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert latest == {1: (20, "z"), 2: (5, "p"), 3: (1, None)}
    first = {r.k: (r.t, r.v) for r in first_per_key(df, ["k"], ["t"]).collect()}
    assert first == {1: (10, "x"), 2: (None, "q"), 3: (1, None)}


def test_top_k_and_ties(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 3)], "name string, n int")
    assert [r.name for r in top_k(df, [F.desc("n"), "name"], 2).collect()] == ["a", "b"]
    assert sorted(r.name for r in top_with_ties(df, "n").collect()) == ["a", "b", "d"]
    assert top_with_ties(df.limit(0), "n").count() == 0


def test_cube_equals_grouping_sets_equals_union(spark):
    df = spark.createDataFrame(
        [(1, "x", Decimal("1.00")), (1, None, Decimal("2.50")), (2, "y", Decimal("-1.25")), (None, "x", Decimal("4.00"))],
        "month int, country string, amount decimal(5,2)",
    )
    measures = [F.sum("amount").alias("revenue")]
    sets = [[], ["month"], ["country"], ["month", "country"]]
    cube = olap_cube(df, ["month", "country"], measures)
    gsets = olap_grouping_sets(df, ["month", "country"], sets, measures)
    union = union_of_aggregates(df, ["month", "country"], sets, measures + [F.count(F.lit(1)).alias("_rows")])

    def rows(x):
        return sorted((tuple(r) for r in x.select("month", "country", "grouping_id", "revenue").collect()), key=repr)

    assert rows(cube) == rows(gsets) == rows(union)
    # A real null level stays apart from the subtotal.
    assert (None, "x", 0, Decimal("4.00")) in rows(cube)
    assert (None, None, 3, Decimal("6.25")) in rows(cube)
    empty = df.limit(0)
    assert olap_cube(empty, ["month", "country"], measures).count() == 0
    assert union_of_aggregates(empty, ["month", "country"], sets, measures + [F.count(F.lit(1)).alias("_rows")]).count() == 0


def test_time_functions(spark):
    df = spark.createDataFrame([(1735603200999,), (None,)], "ts long")  # 2024-12-31 00:00:00.999 UTC
    r = df.select(
        epoch_ms_to_ts("ts").alias("t"),
        epoch_ms_to_ts("ts", "s").alias("s"),
        weekday_label(epoch_ms_to_ts("ts")).alias("w"),
        F.weekofyear(epoch_ms_to_ts("ts")).alias("week"),
        date_key(epoch_ms_to_ts("ts")).alias("k"),
    ).collect()
    assert r[0].t == dt.datetime(2024, 12, 31, 0, 0, 0, 999000)
    assert r[0].s == dt.datetime(2024, 12, 31)
    assert (r[0].w, r[0].week, r[0].k) == ("Tuesday", 1, 20241231)
    assert r[1].t is None
    d = spark.createDataFrame([(20545.0,), (None,)], "x double").select(days_since_1960("x").alias("d")).collect()
    assert d[0].d == dt.date(2016, 4, 1) and d[1].d is None


def test_overdue_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 5, 9), 3), (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 8), 3),
         (dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 1), 3)],
        "a timestamp_ntz, b timestamp_ntz, d int",
    )
    assert [r.o for r in df.select(overdue_days("a", "b", "d").alias("o")).collect()] == [0, 4, 0]


def test_ids_and_hash(spark):
    df = spark.createDataFrame([(" 12",), ("",), ("x1",), (None,), ("7\t",)], "u string")
    assert [r.i for r in df.select(int_id("u").alias("i")).collect()] == [12, None, None, None, 7]
    h = spark.createDataFrame([(1, "a"), (None, "a")], "s int, t string").select(md5_key(F.col("s").cast("string"), "t").alias("h"))
    assert [r.h for r in h.collect()] == [hashlib.md5(b"1a").hexdigest(), None]


def test_sequential_ids(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("x", F.col("id") * 2)
    out = sequential_ids(df.repartition(5), "sid", start=100)
    ids = sorted(r.sid for r in out.select("sid").collect())
    assert ids == list(range(100, 5100))


def test_insert_if_absent_and_upsert_columns(spark):
    target = spark.createDataFrame([(1, "ann", "free")], "id int, name string, level string")
    rows = spark.createDataFrame([(1, "ANN", "paid", 5), (2, "bob", "free", 1), (2, "bo", "paid", 2)], "id int, name string, level string, t int")
    ins = {r.id: (r.name, r.level) for r in insert_if_absent(target, rows.drop("t"), ["id"], ["name"]).collect()}
    assert ins == {1: ("ann", "free"), 2: ("bo", "paid")}
    up = {r.id: (r.name, r.level) for r in upsert_columns(target, rows, ["id"], ["level"], ["t"]).collect()}
    assert up == {1: ("ann", "paid"), 2: ("bob", "paid")}


def test_quality_checks_and_gate(spark):
    child = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (9,)], "k int")
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    report = union_reports([check_unique(child, "c", ["k"]), check_foreign_key(child, parent, "c", "orphan", "k")])
    rows = {r.check_name: (r.observed, r.passed) for r in report.collect()}
    assert rows == {"duplicate_keys": (1, False), "orphan": (1, False)}
    with pytest.raises(QualityError):
        quality_gate(report, "raise")
    assert len(quality_gate(report, "report")) == 2


def test_every_subset_law_small(spark):
    # The cube of n levels has one grouping id per subset.
    df = spark.createDataFrame([(a, b, c, 1) for a, b, c in itertools.product([1, 2], ["x"], [True])], "a int, b string, c boolean, v int")
    ids = {r.grouping_id for r in olap_cube(df, ["a", "b", "c"], [F.sum("v").alias("s")]).collect()}
    assert ids == set(range(8))


def test_one_scan_checks_match_single_checks(spark):
    child = spark.createDataFrame([(1, "a"), (1, None), (3, "z"), (None, "a")], "p int, q string")
    p1 = spark.createDataFrame([(1,), (2,), (2,)], "p int")
    p2 = spark.createDataFrame([("a",)], "q string")
    from dimspark.operators.quality import check_foreign_keys, check_not_null, check_rows_and_nulls

    many = {r.check_name: r.observed for r in check_foreign_keys(child, "c", [("op", "p", p1, "p"), ("oq", "q", p2, "q")]).collect()}
    single = {
        "op": check_foreign_key(child, p1, "c", "op", "p").collect()[0].observed,
        "oq": check_foreign_key(child, p2, "c", "oq", "q").collect()[0].observed,
    }
    assert many == single == {"op": 1, "oq": 1}
    both = {r.check_name: (r.observed, r.passed) for r in check_rows_and_nulls(child, "c", ["p", "q"]).collect()}
    assert both == {"row_count": (4, True), "null_keys": (2, False)}
    assert check_not_null(child, "c", ["p", "q"]).collect()[0].observed == 2


def test_running_sum_rows_frame(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("a", 2, 3), ("b", 1, 9)], "u string, ts long, seq int")
    out = running_sum(df, ["u"], "ts", F.lit(1), "n", tiebreak=["seq"])
    assert sorted((r.u, r.seq, r.n) for r in out.collect()) == [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 9, 1)]
    ranged = running_sum(df, ["u"], "ts", F.lit(1), "n")
    assert sorted((r.u, r.seq, r.n) for r in ranged.collect()) == [("a", 1, 2), ("a", 2, 2), ("a", 3, 3), ("b", 9, 1)]


def test_sql_check_per_table(spark):
    from dimspark.operators.quality import positive, sql_check

    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("full_table")
    spark.createDataFrame([], "x int").createOrReplaceTempView("empty_table")
    report = sql_check(spark, ["full_table", "empty_table"], "SELECT count(*) FROM IDENTIFIER(:table)", positive, "has_rows")
    assert {r.table_name: r.passed for r in report.collect()} == {"full_table": True, "empty_table": False}
    with pytest.raises(QualityError):
        quality_gate(report)
