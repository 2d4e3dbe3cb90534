"""Bike share: monthly partitioned loads, backfills and trip summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.functions.time import micros_of, ts_lit
from dimspark.operators.loading import overwrite_partitions, sink_parquet
from dimspark.operators.dedup import first_per_key, once_per
from dimspark.operators.sequences import running_extremes
from dimspark.session import run_dir, utc
from dimspark.sources.tables import SCHEMAS, Tables, table_path

TRIP_COLUMNS = [f.split(" ")[0] for f in SCHEMAS["bike_trips"].split(", ")]
MONTH_PARTITIONS = ["year", "month"]


class EmptyLoadError(RuntimeError):
    """The requested month holds no rows."""


def _month_start(ym: str) -> dt.date:
    y, m = ym.split("-")
    return dt.date(int(y), int(m), 1)


def _add_month(d: dt.date) -> dt.date:
    return dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)


def trips_in(trips: DataFrame, first: dt.date, last_exclusive: dt.date) -> DataFrame:
    """Trips (once per trip_id) starting in [first, last_exclusive), with year and month partition columns.

    The time filter is on a plain column, so it reaches the Parquet scan.
    """
    lo, hi = ts_lit(first), ts_lit(last_exclusive)
    sliced = trips.filter((F.col("start_time") >= lo) & (F.col("start_time") < hi))
    return once_per(sliced, ["trip_id"]).withColumns({"year": F.year("start_time"), "month": F.month("start_time")})


def trips_monthly_load(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 1, out: str | None = None
) -> DataFrame:
    """Load one month of trips into a month-partitioned table, replacing only that
    month; fail when the month is empty.  Returns the stored slice."""
    utc(spark)
    path = out or f"{run_dir(spark, 'trips_monthly_load')}/trips"
    first = dt.date(year, month, 1)
    raw = spark.read.schema(SCHEMAS["bike_trips"]).parquet(table_path(data_dir, "bike_trips"))
    slice_ = trips_in(raw, first, _add_month(first))
    if slice_.isEmpty():
        raise EmptyLoadError(f"no trips for {year}-{month:02d}")
    overwrite_partitions(slice_, path, MONTH_PARTITIONS)
    stored = spark.read.parquet(path)
    return stored.filter((F.col("year") == year) & (F.col("month") == month)).select(*TRIP_COLUMNS)


TRIPS_MONTHLY_LOAD_SQL = """
SELECT * FROM bike_trips WHERE start_time >= TIMESTAMP '2025-01-01' AND start_time < TIMESTAMP '2025-02-01'
QUALIFY row_number() OVER (PARTITION BY trip_id) = 1
"""


def months_between(first: str, last: str) -> list[dt.date]:
    """First days of the months from `first` to `last` ('yyyy-MM'), inclusive."""
    out, d = [], _month_start(first)
    end = _month_start(last)
    while d <= end:
        out.append(d)
        d = _add_month(d)
    return out


def trips_backfill(
    spark: SparkSession, data_dir: str, first: str = "2024-10", last: str = "2025-03", out: str | None = None
) -> DataFrame:
    """Load a range of past months in one read and one partition overwrite; months
    outside the range stay untouched, and a month without trips is emptied.  Returns trips stored per month of the range."""
    utc(spark)
    path = out or f"{run_dir(spark, 'trips_backfill')}/trips"
    months = months_between(first, last)
    loaded = trips_in(Tables(spark, data_dir).bike_trips, months[0], _add_month(months[-1]))
    overwrite_partitions(loaded, path, MONTH_PARTITIONS)
    filled = {tuple(row) for row in loaded.select("year", "month").distinct().collect()}
    stored = spark.read.schema(loaded.schema).parquet(path)
    held = {tuple(row) for row in stored.select("year", "month").distinct().collect()}
    for year, month in held.intersection((d.year, d.month) for d in months) - filled:
        nothing = loaded.drop(*MONTH_PARTITIONS).limit(0)
        nothing.write.mode("overwrite").parquet(f"{path}/year={year}/month={month}")
    stored = spark.read.schema(loaded.schema).parquet(path)
    counts = stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips"))
    wanted = spark.createDataFrame([(d.year, d.month) for d in months], "year INT, month INT")
    return wanted.join(counts, ["year", "month"], "left").select(
        "year", "month", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )


TRIPS_BACKFILL_SQL = """
WITH t AS (SELECT * FROM bike_trips QUALIFY row_number() OVER (PARTITION BY trip_id) = 1),
m AS (SELECT year(d)::INT AS year, month(d)::INT AS month FROM range(DATE '2024-10-01', DATE '2025-04-01', INTERVAL 1 MONTH) r(d)),
c AS (SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, count(*) AS trips FROM t
      WHERE start_time >= TIMESTAMP '2024-10-01' AND start_time < TIMESTAMP '2025-04-01' GROUP BY 1, 2)
SELECT m.year, m.month, coalesce(c.trips, 0) AS trips FROM m LEFT JOIN c USING (year, month)
"""


def station_traffic(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """Departures and arrivals per station, one row per station name (a renamed station
    appears once per name, each row with the station's full counts).

    how='inner' keeps stations with traffic both ways, named as departure stations;
    how='full' keeps every station, names from either end, missing counts 0.
    """
    trips = Tables(spark, data_dir).bike_trips
    dep = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("num_departures"))
    arr = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("num_arrivals"))
    names = trips.select(F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("station_name"))
    if how == "inner":
        return names.distinct().join(dep, "station_id").join(arr, "station_id").select(
            "station_id", "station_name", "num_departures", "num_arrivals"
        )
    if how != "full":
        raise ValueError("how must be 'inner' or 'full'")
    names = names.unionByName(
        trips.select(F.col("to_station_id").alias("station_id"), F.col("to_station_name").alias("station_name"))
    ).distinct()
    counts = dep.join(arr, "station_id", "full")
    return names.join(counts, "station_id", "left").select(
        "station_id",
        "station_name",
        F.coalesce("num_departures", F.lit(0)).alias("num_departures"),
        F.coalesce("num_arrivals", F.lit(0)).alias("num_arrivals"),
    )


STATION_TRAFFIC_SQL = """
WITH d AS (SELECT from_station_id AS station_id, count(*) AS num_departures FROM bike_trips GROUP BY 1),
a AS (SELECT to_station_id AS station_id, count(*) AS num_arrivals FROM bike_trips GROUP BY 1),
n AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM bike_trips)
SELECT n.station_id, n.station_name, d.num_departures, a.num_arrivals FROM n JOIN d USING (station_id) JOIN a USING (station_id)
"""

OLDEST_COHORT_MAX_YEAR = 1945
YOUNGEST_COHORT_MIN_YEAR = 2000


def rider_cohorts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the trips of the oldest riders (0 < birthyear <= 1945) and of the youngest
    (birthyear > 2000) as two tables, then summarise them as stored."""
    root = out or run_dir(spark, "rider_cohorts")
    trips = Tables(spark, data_dir).bike_trips
    sink_parquet(trips.filter((F.col("birthyear") > 0) & (F.col("birthyear") <= OLDEST_COHORT_MAX_YEAR)), f"{root}/older_riders")
    sink_parquet(trips.filter(F.col("birthyear") > YOUNGEST_COHORT_MIN_YEAR), f"{root}/younger_riders")
    older = spark.read.parquet(f"{root}/older_riders").select("birthyear", F.lit(True).alias("_old"))
    younger = spark.read.parquet(f"{root}/younger_riders").select("birthyear", F.lit(False).alias("_old"))
    both = older.unionByName(younger)
    return both.agg(
        F.count_if(F.col("_old")).alias("older_trips"),
        F.count_if(~F.col("_old")).alias("younger_trips"),
        F.min(F.when(F.col("_old"), F.col("birthyear"))).alias("oldest_birthyear"),
        F.max(F.when(~F.col("_old"), F.col("birthyear"))).alias("youngest_birthyear"),
    )


RIDER_COHORTS_SQL = """
SELECT count(*) FILTER (WHERE birthyear > 0 AND birthyear <= 1945) AS older_trips,
       count(*) FILTER (WHERE birthyear > 2000) AS younger_trips,
       min(birthyear) FILTER (WHERE birthyear > 0 AND birthyear <= 1945) AS oldest_birthyear,
       max(birthyear) FILTER (WHERE birthyear > 2000) AS youngest_birthyear
FROM bike_trips
"""


def lifetime_rides(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Trips per bike, stored as a summary table replaced on rerun."""
    path = out or f"{run_dir(spark, 'lifetime_rides')}/lifetime_rides"
    rides = Tables(spark, data_dir).bike_trips.groupBy("bikeid").agg(F.count(F.lit(1)).alias("rides"))
    sink_parquet(rides, path)
    return spark.read.parquet(path)


LIFETIME_RIDES_SQL = "SELECT bikeid, count(*) AS rides FROM bike_trips GROUP BY 1"


def trip_duration_facts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Longest, shortest and average trip duration per bike, stored (replacing the destination)."""
    path = out or f"{run_dir(spark, 'trip_duration_facts')}/bike_duration_facts"
    facts = Tables(spark, data_dir).bike_trips.groupBy("bikeid").agg(
        F.max("tripduration").alias("max_tripduration"),
        F.min("tripduration").alias("min_tripduration"),
        F.avg(F.col("tripduration").cast("double")).alias("average_tripduration"),
    )
    sink_parquet(facts, path)
    return spark.read.parquet(path)


TRIP_DURATION_FACTS_SQL = """
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       avg(tripduration)::DOUBLE AS average_tripduration
FROM bike_trips GROUP BY 1
"""


def city_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per city, with suppliers as stations located in their nation's city."""
    t = Tables(spark, data_dir)
    stations = t.supplier.join(t.nation, F.col("s_nationkey") == F.col("n_nationkey"))
    return stations.groupBy(F.col("n_name").alias("city")).agg(F.count(F.lit(1)).alias("stations"))


CITY_STATION_COUNTS_SQL = """
SELECT n.n_name AS city, count(*) AS stations FROM supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey GROUP BY 1
"""


def station_traffic_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals for every station and name, one-way stations with zero counts."""
    return station_traffic(spark, data_dir, how="full")


STATION_TRAFFIC_FULL_SQL = """
WITH d AS (SELECT from_station_id AS station_id, count(*) AS num_departures FROM bike_trips GROUP BY 1),
a AS (SELECT to_station_id AS station_id, count(*) AS num_arrivals FROM bike_trips GROUP BY 1),
n AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM bike_trips
      UNION SELECT DISTINCT to_station_id, to_station_name FROM bike_trips)
SELECT n.station_id, n.station_name, coalesce(d.num_departures, 0) AS num_departures, coalesce(a.num_arrivals, 0) AS num_arrivals
FROM n LEFT JOIN d USING (station_id) LEFT JOIN a USING (station_id)
"""


def hourly_peak_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per departure station and weekday, the hour of day with the most departures
    (ties: the earliest hour), with its departures."""
    trips = Tables(spark, data_dir).bike_trips
    counts = trips.groupBy(
        F.col("from_station_id").alias("station_id"),
        F.date_format("start_time", "EEEE").alias("weekday"),
        F.hour("start_time").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("departures"))
    ranked = counts.withColumn("_neg", -F.col("departures"))
    best = first_per_key(ranked, ["station_id", "weekday"], ["_neg", "hour"], payload=["departures"])
    return best.select("station_id", "weekday", "hour", "departures")


HOURLY_PEAK_STATIONS_SQL = """
WITH c AS (SELECT from_station_id AS station_id, dayname(start_time) AS weekday, hour(start_time)::INT AS hour,
                  count(*) AS departures FROM bike_trips GROUP BY 1, 2, 3)
SELECT station_id, weekday, hour, departures FROM c
QUALIFY row_number() OVER (PARTITION BY station_id, weekday ORDER BY departures DESC, hour) = 1
"""


# ---------------------------------------------------------------------------
# Bikes and free docks that a station needs in the morning.

HOUR_MICROS = 3_600_000_000


def daily_stock(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and day with a move: how far the number of bikes falls below and rises above the morning's.

    A trip takes a bike from one station when it starts and brings it to another when it ends.
    Stations that are not listed are left out.
    """
    once = once_per(trips, ["trip_id"])
    moves = once.select(F.col("from_station_id").alias("station_id"), F.col("start_time").alias("at"), F.lit(-1).alias("change")).unionAll(
        once.select("to_station_id", "end_time", F.lit(1))
    )
    moves = moves.select("station_id", F.to_date("at").alias("day"), micros_of("at").alias("at"), "change")
    counts = moves.groupBy("station_id", "day").agg(
        F.count_if(F.col("change") < 0).alias("departures"), F.count_if(F.col("change") > 0).alias("arrivals")
    )
    levels = running_extremes(moves, ["station_id", "day"], "at", F.col("change"), HOUR_MICROS)
    listed = stations.select(F.col("id").alias("station_id"), "dpcapacity")
    needs = counts.join(levels, ["station_id", "day"]).join(listed, "station_id")
    bikes, docks = -F.col("low"), F.col("high")
    return needs.select(
        "station_id", "day", "departures", "arrivals", bikes.alias("bikes_needed"), docks.alias("docks_needed"), "dpcapacity",
        (bikes + docks > F.col("dpcapacity")).alias("overloaded"),
    )


def station_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bikes and free docks each station must have in the morning so that no rider is turned away."""
    utc(spark)
    t = Tables(spark, data_dir)
    return daily_stock(t.bike_trips, t.stations)


STATION_DAILY_STOCK_SQL = """
WITH t AS (SELECT * FROM bike_trips QUALIFY row_number() OVER (PARTITION BY trip_id) = 1),
m AS (SELECT from_station_id AS station_id, start_time AS moment, -1 AS change FROM t
      UNION ALL SELECT to_station_id, end_time, 1 FROM t),
i AS (SELECT station_id, moment::DATE AS day, moment, sum(change) AS change, count_if(change < 0) AS departures,
             count_if(change > 0) AS arrivals FROM m GROUP BY ALL),
l AS (SELECT *, sum(change) OVER (PARTITION BY station_id, day ORDER BY moment) AS level FROM i),
d AS (SELECT station_id, day, sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals,
             greatest(-min(level), 0)::BIGINT AS bikes_needed, greatest(max(level), 0)::BIGINT AS docks_needed
      FROM l GROUP BY ALL)
SELECT d.*, s.dpcapacity, bikes_needed + docks_needed > s.dpcapacity AS overloaded
FROM d JOIN stations s ON s.id = d.station_id
"""
