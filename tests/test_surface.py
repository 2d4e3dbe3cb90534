"""File sources, UDF surface, catalog helpers and the remaining load operators."""

import datetime as dt
import gzip
import os
import tempfile

import pandas as pd

from dimspark.functions import udfs
from dimspark.operators import catalog
from dimspark.operators.loading import key_violations, propagate_keys, stamp_updates
from dimspark.sources import files


def scratch():
    return tempfile.mkdtemp(prefix="dimspark-src-")


def test_json_tree_and_glob(spark):
    root = scratch()
    for sub, n in [("A/B", 1), ("A/C/D", 2)]:
        os.makedirs(os.path.join(root, sub))
        with open(os.path.join(root, sub, f"s{n}.json"), "w") as f:
            f.write('{"song_id": "S%d", "year": %d}\n' % (n, 2000 + n))
    with open(os.path.join(root, "A", "notes.txt"), "w") as f:
        f.write("not json")
    tree = files.scan_json_tree(spark, root, schema="song_id string, year int")
    assert sorted(r.song_id for r in tree.collect()) == ["S1", "S2"]
    glob = files.scan_json(spark, os.path.join(root, "A", "*", "*.json"), "song_id string, year int")
    assert [r.song_id for r in glob.collect()] == ["S1"]
    listed = files.list_files(spark, root, "*.json")
    assert listed.columns == ["path", "length", "modificationTime"] and listed.count() == 2


def test_delimited_readers(spark):
    root = scratch()
    path = os.path.join(root, "t.csv")
    with open(path, "w") as f:
        f.write("# exported\n# twice\nid;name;tags\n1;a;{x,y}\n2;b;{}\n3;c;\n")
    staged = files.stage_delimited(spark, path, "id int, name string, tags string", sep=";", skip_lines=3)
    assert [tuple(r) for r in staged.orderBy("id").collect()] == [(1, "a", "{x,y}"), (2, "b", "{}"), (3, "c", None)]
    gz = os.path.join(root, "parts")
    os.makedirs(gz)
    for i in range(3):
        with gzip.open(os.path.join(gz, f"part-{i}.csv.gz"), "wt") as f:
            f.write(f"{i};x{i}\n")
    assert files.scan_gzip_parts(spark, gz + "/part-", "id int, v string", sep=";").count() == 3
    plain = os.path.join(root, "p.csv")
    with open(plain, "w") as f:
        f.write("id,tags\n1,\"{x,y}\"\n2,{}\n")
    arr = files.scan_csv_arrays(spark, plain, "id int, tags string", ["tags"])
    assert [r.tags for r in arr.orderBy("id").collect()] == [["x", "y"], []]
    inferred = files.scan_csv_inferred(spark, plain)
    assert dict(inferred.dtypes)["id"] == "int"


def test_nested_fields_and_maps(spark):
    df = spark.createDataFrame(
        [({"title": "T", "author": "A"}, [{"result": "x", "metadata": {"k": "1"}}], {"a": "1"})],
        "data struct<title:string,author:string>, pos array<struct<result:string,metadata:map<string,string>>>, m map<string,string>",
    )
    got = files.struct_fields(df, {"title": "data.title", "results": "pos.result"}).collect()[0]
    assert got.title == "T" and got.results == ["x"]
    cols = files.map_to_columns(df, "m", ["a", "b"]).collect()[0]
    assert cols.a == "1" and cols.b is None


def test_udf_surface(spark):
    df = spark.createDataFrame([(1735603200123,), (None,)], "ts long")
    hour = udfs.udf_scalar(lambda ts: None if ts is None else (ts // 3_600_000) % 24, "int")
    assert [r.h for r in df.select(hour("ts").alias("h")).collect()] == [0, None]
    double = udfs.pandas_scalar(lambda s: s * 2, "long")
    assert [r.d for r in df.select(double("ts").alias("d")).collect()][0] == 2 * 1735603200123
    udfs.udf_register(spark, "is_even", lambda x: x is not None and x % 2 == 0, "boolean")
    assert spark.sql("SELECT is_even(4) AS e").collect()[0].e is True
    parsed = udfs.udf_map(lambda s: dict(p.split("=") for p in s.split("&")))
    assert spark.createDataFrame([("a=1&b=2",)], "q string").select(parsed("q").alias("m")).collect()[0].m == {"a": "1", "b": "2"}
    mapped = udfs.map_rows(df.na.fill(0), lambda p: pd.DataFrame({"x": p["ts"] + 1}), "x long")
    assert sorted(r.x for r in mapped.collect()) == [1, 1735603200124]
    udfs.sql_function(spark, "month_end", "ts TIMESTAMP", "DATE", "last_day(ts)")
    assert spark.sql("SELECT month_end(TIMESTAMP'2025-02-10 10:00:00') AS d").collect()[0].d == dt.date(2025, 2, 28)
    spark.createDataFrame([(1, 10), (2, 20)], "film_id int, store_id int").createOrReplaceTempView("copies")
    udfs.sql_table_function(spark, "copies_of", "f INT", "film_id INT, store_id INT", "SELECT * FROM copies WHERE film_id = f")
    assert spark.sql("SELECT * FROM copies_of(2)").collect()[0].store_id == 20


def test_group_concat(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, None), (1, "a")], "k int, v string")
    got = {r.k: r.s for r in df.groupBy("k").agg(udfs.group_concat("v").alias("s")).collect()}
    assert got == {1: "a, a, b", 2: None}
    got = {r.k: r.s for r in df.groupBy("k").agg(udfs.group_concat("v", distinct=True).alias("s")).collect()}
    assert got == {1: "a, b", 2: None}


def test_catalog_helpers(spark):
    db = "dimspark_test_db"
    catalog.reset_tables(spark, db, {"t": "id INT, name STRING"}, location=os.path.join(scratch(), "db"))
    assert spark.table(f"{db}.t").count() == 0
    views = {"v": spark.createDataFrame([(1,), (5,)], "x int")}
    assert catalog.sql_over_views(spark, views, "SELECT x FROM v WHERE x > :lo", {"lo": 2}).collect()[0].x == 5
    stored = catalog.materialize(spark.createDataFrame([(3,)], "x int"), f"{db}.m")
    assert stored.collect()[0].x == 3
    spark.catalog.setCurrentDatabase("default")


def test_stamp_and_propagate(spark):
    target = spark.createDataFrame([(1, "a", dt.datetime(2025, 1, 1)), (2, "b", dt.datetime(2025, 1, 1))], "id int, v string, last_update timestamp_ntz")
    changes = spark.createDataFrame([(2, "B")], "id int, v string")
    out = {r.id: (r.v, r.last_update) for r in stamp_updates(target, changes, ["id"], dt.datetime(2025, 3, 1)).collect()}
    assert out == {1: ("a", dt.datetime(2025, 1, 1)), 2: ("B", dt.datetime(2025, 3, 1))}
    child = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "cid int, pid int")
    km = spark.createDataFrame([(1, 100), (2, None)], "old_key int, new_key int")
    assert {r.cid: r.pid for r in propagate_keys(child, km, "pid").collect()} == {10: 100, 11: 2, 12: None}
    assert {r.cid: r.pid for r in propagate_keys(child, km, "pid", action="set_null").collect()} == {10: 100, 11: None, 12: None}
    deleted = spark.createDataFrame([(2,)], "pid int")
    assert [r.cid for r in key_violations(child, deleted, "pid", "pid").collect()] == [11]
