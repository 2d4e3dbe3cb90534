"""Stored tables that grow, and running sums: repeated loads, hand-written rows and plain recomputation.

All rows are made up for the tests.
"""

import datetime as dt
import random
import tempfile
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dimspark.operators.loading import read_versioned, write_versioned
from dimspark.operators.quality import QualityError, check_domain, check_schema
from dimspark.operators.sequences import running_extremes
from dimspark.plans import listening, music_deliveries, rental_ledger, rental_months, rental_retention
from dimspark.sources.tables import SCHEMAS


def scratch():
    return tempfile.mkdtemp(prefix="dimspark-grow-")


def event(ts, user="1", level="free", name="Ada", song="S", artist="A", page="NextSong", session=1):
    row = dict.fromkeys(["auth", "location", "method", "userAgent"], "x") | {"gender": "F", "lastName": "L", "registration": 1.0, "status": 200}
    row |= {"ts": ts, "userId": user, "level": level, "firstName": name, "song": song, "artist": artist, "page": page, "length": 90.0}
    return row | {"itemInSession": 0, "sessionId": session}


def events(spark, *rows):
    names = [f.split(" ")[0] for f in SCHEMAS["listen_events"].split(", ")]
    return spark.createDataFrame([tuple(row[n] for n in names) for row in rows], SCHEMAS["listen_events"])


def songs(spark, *ids, title="S"):
    rows = [(1, "AR1", None, None, "", "A", i, title, 90.0, 2000) for i in ids]
    return spark.createDataFrame(rows, SCHEMAS["song_files"])


def test_deliveries_change_levels_only_and_may_repeat(spark):
    root, day = scratch(), 86_400_000
    first = songs(spark, "SO2"), events(spark, event(5, level="paid"), event(5, level="free", name="Bea"), event(9, user="x"))
    second = songs(spark, "SO1", "SO2"), events(spark, event(day, level="free", name="Eve"), event(day, user="2", song="T"))

    def stored():
        tables = [spark.read.parquet(f"{root}/{name}") for name in ("songplays", "time")]
        tables += [read_versioned(spark, f"{root}/{name}") for name in ("songs", "artists", "users")]
        return [sorted(map(str, table.collect())) for table in tables]

    music_deliveries.load_delivery(spark, root, *first)
    assert [(r.user_id, r.first_name, r.level) for r in music_deliveries.stored_listeners(spark, root).collect()] == [(1, "Bea", "paid")]
    music_deliveries.load_delivery(spark, root, *second)
    state = stored()
    users = {r.user_id: (r.first_name, r.level) for r in music_deliveries.stored_listeners(spark, root).collect()}
    assert users == {1: ("Bea", "free"), 2: ("Ada", "free")}
    assert [len(table) for table in state] == [5, 3, 2, 1, 2]
    for delivery in (second, first):
        music_deliveries.load_delivery(spark, root, *delivery)
        assert stored() == state


def test_merged_songs_keep_their_plays(spark):
    root = scratch()
    rows = [("SO1", "AR1", "T", 1), ("SO2", "AR1", "T", 1), ("SO3", "AR1", "t", 1)]
    write_versioned(spark, spark.createDataFrame(rows, "song_id string, artist_id string, title string, issues long"), f"{root}/songs")
    plays = spark.createDataFrame([(1, "SO2"), (2, "SO1"), (3, None), (4, "SO3")], "play int, song_id string")
    write_versioned(spark, plays.withColumn("issued_as", F.col("song_id")), f"{root}/songplays")
    with pytest.raises(QualityError):
        music_deliveries.remove_songs(read_versioned(spark, f"{root}/songs"), spark.createDataFrame([("SO2",)], "song_id string"), plays)
    for _ in range(2):
        music_deliveries.merge_reissues(spark, root)
        assert {r.song_id: r.issues for r in read_versioned(spark, f"{root}/songs").collect()} == {"SO1": 2, "SO3": 1}
        assert {r.play: r.song_id for r in read_versioned(spark, f"{root}/songplays").collect()} == {1: "SO1", 2: "SO1", 3: None, 4: "SO3"}


def rental_rows(spark):
    at = lambda month, day=1, hour=0: dt.datetime(2025, month, day, hour)
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    rentals = [(1, at(1), 1, 1, at(1, 6), 1, at(1)), (2, at(1, 2), 1, 1, None, 1, at(1)), (3, at(1), 9, 2, at(1, 2), 1, at(1)), (4, at(1), 1, 3, at(1, 2), 1, at(1))]
    payments = [(1, 1, 1, 1, Decimal("2.00"), at(1)), (2, 1, 1, 2, Decimal("-1.00"), at(3)), (3, 3, 1, 4, Decimal("5.00"), at(3))]
    film = (1, "F", "d", 2006, "English", None, 3, Decimal("0.99"), 80, Decimal("9.99"), "G", [], [], [], at(1))
    person = lambda key, active: (key, 1, "A", "B", None, True, at(1).date(), active, "a", None, "d", "c", "k", "", "p", at(1))
    store = (1, 1, "a", None, "d", "c", "k", "p", "1", [(1, "M", "N", "e", True, "u")], at(1))
    return SimpleNamespace(
        spark=spark, rentals=frame("rentals", rentals + rentals[:1]), payments=frame("payments", payments + payments[:1]), films=frame("films", [film]),
        inventory=frame("inventory", [(1, 1, 1, at(1))]), customers=frame("customers", [person(1, 1), person(2, 0), person(3, 0)]), stores=frame("stores", [store]),
    )


def test_sales_grow_by_month_and_a_month_may_repeat(spark):
    root, t = scratch(), rental_rows(spark)
    months = rental_months.months_with_sales(t)
    assert months == [dt.date(2025, 1, 1), dt.date(2025, 3, 1)]
    for month, added, stored, amount in [(months[0], 1, 1, "2.00"), (months[1], 2, 3, "6.00"), (months[1], 2, 3, "6.00")]:
        rental_months.load_sales_month(t, root, month)
        assert tuple(rental_months.stored_sales(spark, root, month).collect()[0])[2:] == (added, stored, Decimal(amount))
    t.stores = t.stores.limit(0)
    with pytest.raises(QualityError):
        rental_months.load_sales_month(t, root, months[0])


def test_ledger_orders_charges_before_payments(spark):
    t = rental_rows(spark)
    found = rental_ledger.with_balance(rental_ledger.ledger_entries(t.rentals, t.payments, t.inventory, t.films)).where("customer_id = 1")
    rows = [(r.entry_type, r.entry_id, str(r.amount), str(r.balance)) for r in found.orderBy("entry_time", F.desc("entry_type"), "entry_id").collect()]
    # Five days out, three of them free: the fee and two late days.
    assert rows == [("rental", 1, "2.99", "2.99"), ("payment", 1, "-2.00", "0.99"), ("rental", 2, "0.99", "1.98"), ("payment", 2, "1.00", "2.98")]


def test_purge_leaves_no_orphans_and_may_repeat(spark):
    root, t = scratch(), rental_rows(spark)
    for name in ("rentals", "payments", "customers"):
        write_versioned(spark, getattr(t, name).distinct(), f"{root}/{name}")
    report = {r.table_name: tuple(r)[1:] for r in rental_retention.purge(spark, root).collect()}
    # Customer 2 has nothing left; customer 3 is closed too, but a payment that stays names it.
    assert report == {"rentals": (3, 0, 0, 1), "payments": (1, 0, 1, 2), "customers": (1, 1, 0, 2)}
    again = {r.table_name: tuple(r)[1:] for r in rental_retention.purge(spark, root).collect()}
    assert again == {"rentals": (0, 0, 0, 1), "payments": (0, 0, 0, 2), "customers": (0, 1, 0, 2)}


def test_running_extremes_equal_a_plain_walk(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), rnd.randrange(200), rnd.choice([-1, 1, -1])) for _ in range(600)]
    found = {r.k: (r.low, r.high) for r in running_extremes(spark.createDataFrame(rows, "k string, at long, c int"), ["k"], "at", F.col("c"), 16).collect()}
    for key in "ab":
        level, levels = 0, [0]
        for at in range(200):
            level += sum(c for k, a, c in rows if k == key and a == at)
            levels.append(level)
        assert found[key] == (min(levels), max(levels))


def test_one_week_is_charted_from_its_part_of_the_store(spark):
    path, week = f"{scratch()}/plays", 7 * 86_400_000
    monday = 4 * 86_400_000  # 1970-01-05
    rows = [event(monday + i % 3 * week, song=f"s{i % 5}") for i in range(60)] + [event(monday, song=None), event(monday - 1, song="sunday")]
    listening.store_plays(events(spark, *rows), path)
    everything = listening.weekly_chart(listening.stored_plays(spark, path), k=2).collect()
    assert [tuple(r)[1:] for r in everything if r.week_start == dt.date(1969, 12, 29)] == [(1, "A", "sunday", 1)]
    one = listening.stored_plays(spark, path, dt.date(1970, 1, 12))
    assert sorted(listening.weekly_chart(one, k=2).collect()) == sorted(r for r in everything if r.week_start == dt.date(1970, 1, 12))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual" in one._jdf.queryExecution().toString()


def test_rules_and_schemas(spark):
    frame = spark.createDataFrame([("a",), (None,), ("ccc",)], "x string")
    row = check_domain(frame, "t", {("x", "length"): F.char_length("x") <= 2}).collect()
    assert [tuple(r) for r in row] == [("t", "x", "length", 1, False)]
    check_schema(frame, "t", "x string")
    for other in ("x int", "x string, y int", "y string"):
        with pytest.raises(QualityError):
            check_schema(frame, "t", other)
