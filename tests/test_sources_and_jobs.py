"""Parsers, sinks, loads and job laws, on hand-built rows and on the sf0.01 tables."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dimspark.plans import bikeshare, music, rental_loads, rental_sales, rental_views, ssb, text, visits
from dimspark.plans.weblog import parse_access_log

from .oracle import assert_same, duck_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="dimspark-job-")


def test_parse_access_log_odd_lines(spark):
    # Log lines made up for the test; hosts use documentation addresses.
    lines = [
        'h1.example.org - - [02/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.0" 200 512',
        '192.0.2.7 - bob [02/Jan/2024:10:00:00 -0500] "POST /b?x=1" 304 -',
        'h2.example.org - - [02/Jan/2024:10:00:00 +0000] "GET /q"uote HTTP/1.1" 404 7',
        "junk line",
        "",
        'h3.example.org - - [02/Jan/2024:10:00:00 +0000] "GET /cut',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    rows = parse_access_log(df).collect()
    assert [r.parsed_ok for r in rows] == [True, True, True, False, False, False]
    assert rows[0].ts == dt.datetime(2024, 1, 2, 10) and rows[0].protocol == "HTTP/1.0" and rows[0].content_size == 512
    assert rows[1].ts == dt.datetime(2024, 1, 2, 15) and rows[1].protocol is None and rows[1].content_size == 0
    assert rows[1].user_id == "bob" and rows[1].response_code == 304
    assert rows[2].endpoint == '/q"uote'
    assert all(r.host is None and r.value is not None for r in rows[3:])


LABEL_TEXT = [
    # Label text made up for the test, in the shape of the code-label description file.
    "/* I94CIT & I94RES - countries */",
    "value i94cntyl",
    "   101 =  'ALPHA'",
    "   102 =  'INVALID: BETA'",
    "\t103\t=\t'GAM''MA   '",
    "   104 = 'No Country Code (104)' ;",
    "   999 = 'AFTER THE END'",
    "value $i94prtl",
    "\t'AAA'\t=\t'PORT, ONE        '",
    "\t'BBB'='Collapsed (should not show)'",
    ";",
    "value i94addrl",
    "\t'AL'='ALA'",
    "\t'99'='All Other Codes' ;",
    "/* I94VISA - Visa codes collapsed into three categories:",
    "   1 = Business",
    "   2 = Pleasure",
    "*/",
    "   3 = Not in the comment",
]


def test_code_lists_parse_sections(spark):
    df = spark.createDataFrame([(i + 1, x) for i, x in enumerate(LABEL_TEXT)], "line_no int, line string")
    got = {(r.list_name, r.code): (r.label, r.valid) for r in visits.code_lists(df).collect()}
    assert got == {
        ("country", "101"): ("ALPHA", True),
        ("country", "102"): ("INVALID: BETA", False),
        ("country", "103"): ("GAM'MA", True),
        ("country", "104"): ("No Country Code (104)", False),
        ("port", "AAA"): ("PORT, ONE", True),
        ("port", "BBB"): ("Collapsed (should not show)", False),
        ("region", "AL"): ("ALA", True),
        ("region", "99"): ("All Other Codes", False),
        ("visa", "1"): ("Business", True),
        ("visa", "2"): ("Pleasure", True),
    }


def test_stage_json_events_ignores_key_case(spark):
    path = os.path.join(scratch(), "events.json")
    # Events made up for the test: mixed-case keys, a quoted integer, an unknown key, an empty id.
    records = [
        {"userId": "39", "TS": 1735603200123, "Page": "NextSong", "sessionid": "12", "extra": 1},
        {"USERID": "", "ts": "1735603200999", "page": "Home", "itemInSession": "x"},
    ]
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(r) for r in records))
    rows = music.stage_json_events(spark, path).orderBy("ts").collect()
    assert [r.user_id for r in rows] == [39, None]
    assert rows[0].session_id == 12 and rows[0].page == "NextSong" and rows[1].item_in_session is None
    assert rows[0].start_time == dt.datetime(2024, 12, 31, 0, 0, 0, 123000)
    assert "extra" not in music.stage_json_events(spark, path).columns


def test_stock_partitions_inventory(spark, sf001):
    ins = rental_views.film_in_stock(spark, sf001)
    out = rental_views.film_not_in_stock(spark, sf001)
    inv = spark.read.parquet(os.path.join(sf001, "inventory.parquet"))
    assert ins.join(out, "inventory_id").count() == 0
    assert ins.count() + out.count() == inv.count()


def test_rollup_equals_sum_of_cities(spark, sf001):
    by_country = rental_sales.revenue_rollup_country(spark, sf001)
    levels = rental_sales.sales_with_levels(rental_sales.Tables(spark, sf001))
    by_city = levels.groupBy("day", "rating", "city", "country").agg(F.sum("amount").alias("r"))
    summed = by_city.groupBy("day", "rating", "country").agg(F.sum("r").cast("decimal(18,2)").alias("revenue"))
    assert by_country.exceptAll(summed.select(by_country.columns)).count() == 0


def test_customer_merge_replay_is_a_no_op(spark, sf001):
    out = scratch()
    first = rental_loads.customer_change_merge(spark, sf001, out=out).collect()
    again = rental_loads.customer_change_merge(spark, sf001, out=out).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)


def test_monthly_load_replaces_only_its_month(spark, sf001):
    out = os.path.join(scratch(), "trips")
    jan = bikeshare.trips_monthly_load(spark, sf001, 2025, 1, out=out).count()
    feb = bikeshare.trips_monthly_load(spark, sf001, 2025, 2, out=out).count()
    again = bikeshare.trips_monthly_load(spark, sf001, 2025, 1, out=out).count()
    stored = spark.read.parquet(out).groupBy("year", "month").count().collect()
    assert jan == again and {(r.year, r.month): r["count"] for r in stored} == {(2025, 1): jan, (2025, 2): feb}
    with pytest.raises(bikeshare.EmptyLoadError):
        bikeshare.trips_monthly_load(spark, sf001, 2030, 1, out=out)


def test_backfill_range_leaves_other_months(spark, sf001):
    out = os.path.join(scratch(), "trips")
    bikeshare.trips_monthly_load(spark, sf001, 2024, 10, out=out)
    counts = {(r.year, r.month): r.trips for r in bikeshare.trips_backfill(spark, sf001, "2025-01", "2025-02", out=out).collect()}
    stored = {(r.year, r.month) for r in spark.read.parquet(out).select("year", "month").distinct().collect()}
    assert set(counts) == {(2025, 1), (2025, 2)} and stored == {(2024, 10), (2025, 1), (2025, 2)}


def test_daily_listeners_within_five_percent(spark, sf001):
    approx = {r.day: r.listeners for r in music.daily_listeners_approx(spark, sf001).collect()}
    _, exact = duck_rows(sf001, music.DAILY_LISTENERS_EXACT_SQL)
    exact = dict(exact)
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_colocated_and_plain_daily_revenue_agree(spark, sf001):
    plain = ssb.ssb_daily_revenue_plain(spark, sf001)
    assert_same(ssb.ssb_daily_revenue(spark, sf001, out=scratch()), sf001, ssb.SSB_DAILY_REVENUE_SQL)
    assert_same(plain, sf001, ssb.SSB_DAILY_REVENUE_SQL)


def test_bucketed_join_needs_no_shuffle_of_lines(spark, sf001):
    lines, parts = ssb.colocate_on_part(spark, sf001, scratch())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lines.join(parts, F.col("l_partkey") == F.col("p_partkey"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_text_and_columnar_reviews_agree(spark, sf001):
    text_copy, columnar = ssb.store_reviews(spark, sf001, scratch())
    a = ssb.avg_rating(text_copy, ssb.REVIEW_START, ssb.REVIEW_END)
    b = ssb.avg_rating(columnar, ssb.REVIEW_START, ssb.REVIEW_END)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = ssb.ssb_discount_revenue(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(l_discount), IsNotNull(l_quantity), GreaterThanOrEqual(l_discount,0.01)" in plan
    assert "ReadSchema: struct<l_orderkey:bigint,l_quantity:double,l_extendedprice:double,l_discount:double>" in plan


def test_word_count_and_proper_nouns(spark):
    # Text made up for the test.
    docs = spark.createDataFrame(
        [(1, "The cat\tsat.\nThe Cat  saw Paris and the Alps."), (2, None), (3, "Ann met Smith and the Smiths.")],
        "doc_id long, text string",
    )
    words = {r.word: r["count"] for r in text.word_count_of(docs).collect()}
    assert words["The"] == 2 and words["cat"] == 1 and words["Cat"] == 1 and "" not in words and words["Alps."] == 1
    nouns = {(r.word, r.tag): r["count"] for r in text.proper_noun_counts_of(docs).collect()}
    assert nouns == {("Cat", "NNP"): 1, ("Paris", "NNP"): 1, ("Alps", "NNP"): 1, ("Smith", "NNP"): 1, ("Smiths", "NNPS"): 1}


def test_search_terms(spark):
    assert rental_views.query_terms("The GHOST, of a Machine!") == ["ghost", "machine"]
    assert rental_views.query_terms("the of a") == []


def test_station_traffic_full_keeps_one_way_stations(spark, sf001):
    inner = bikeshare.station_traffic(spark, sf001)
    full = bikeshare.station_traffic(spark, sf001, how="full")
    assert full.filter((F.col("num_departures") == 0) | (F.col("num_arrivals") == 0)).count() >= 1
    assert inner.exceptAll(full).count() == 0


def test_customer_merge_rewrites_only_touched_buckets(spark):
    from dimspark.operators.loading import read_manifest

    # Customers made up for the test.
    rows = [
        (i, 1, f"F{i}", f"L{i}", None, True, dt.date(2024, 1, 1), 1, "A", None, "D", "C", "X", "", "P", dt.datetime(2024, 10, 1))
        for i in range(1, 41)
    ]
    ddl = (
        "customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING, email STRING, activebool BOOLEAN, "
        "create_date DATE, active INT, address STRING, address2 STRING, district STRING, city STRING, country STRING, "
        "postal_code STRING, phone STRING, last_update TIMESTAMP_NTZ"
    )
    root = scratch()
    base = spark.createDataFrame(rows, ddl)
    assert rental_loads.apply_customer_changes(spark, root, base, buckets=8)
    before = read_manifest(spark, root)["history"]["buckets"]
    change = spark.createDataFrame([rows[4][:3] + ("NEW",) + rows[4][4:15] + (dt.datetime(2025, 1, 1),)], ddl)
    assert rental_loads.apply_customer_changes(spark, root, change, buckets=8)
    after = read_manifest(spark, root)["history"]["buckets"]
    assert len([b for b in after if after[b] != before[b]]) == 1 and set(after) == set(before)
    assert not rental_loads.apply_customer_changes(spark, root, change, buckets=8)
    assert read_manifest(spark, root)["history"]["buckets"] == after
    current = {r.customer_id: (r.last_name, r.versions) for r in rental_loads.read_bucketed(spark, root, "current").collect()}
    assert len(current) == 40 and current[5] == ("NEW", 2) and current[6] == ("L6", 1)


def test_song_lookup_all_fans_out(spark):
    from dimspark.plans.music import lookup_songs

    # A play and song records made up for the test: one title and artist, two songs.
    plays = spark.createDataFrame([("Band", "Hit", 200.0)], "artist string, song string, length double")
    songs = spark.createDataFrame(
        [("Hit", "Band", 200.0, "S2", "A1"), ("Hit", "Band", 199.0, "S1", "A1")],
        "title string, artist_name string, duration double, song_id string, artist_id string",
    )
    assert sorted(r.song_id for r in lookup_songs(plays, songs, "all").collect()) == ["S1", "S2"]
    assert [r.song_id for r in lookup_songs(plays, songs, "exact").collect()] == ["S2"]
    assert [r.song_id for r in lookup_songs(plays, songs, "duration").collect()] == ["S2"]
