"""Declared schemas of the raw input tables and a reader for a table folder.

A table folder holds one Parquet dataset per table, `<folder>/<name>.parquet`.
Reading with a declared schema skips inference and lets Catalyst prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Music streaming service.
    "song_files": (
        "num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
        "artist_location STRING, artist_name STRING, song_id STRING, title STRING, duration DOUBLE, year INT"
    ),
    "listen_events": (
        "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, lastName STRING, "
        "length DOUBLE, level STRING, location STRING, method STRING, page STRING, registration DOUBLE, "
        "sessionId BIGINT, song STRING, status INT, ts BIGINT, userAgent STRING, userId STRING"
    ),
    # Film rental chain.
    "films": (
        "film_id BIGINT, title STRING, description STRING, release_year INT, language STRING, "
        "original_language STRING, rental_duration SMALLINT, rental_rate DECIMAL(4,2), length SMALLINT, "
        "replacement_cost DECIMAL(5,2), rating STRING, special_features ARRAY<STRING>, categories ARRAY<STRING>, "
        "cast_members ARRAY<STRUCT<actor_id: BIGINT, first_name: STRING, last_name: STRING>>, "
        "last_update TIMESTAMP_NTZ"
    ),
    "stores": (
        "store_id BIGINT, manager_staff_id BIGINT, address STRING, address2 STRING, district STRING, "
        "city STRING, country STRING, postal_code STRING, phone STRING, "
        "staff ARRAY<STRUCT<staff_id: BIGINT, first_name: STRING, last_name: STRING, email: STRING, "
        "active: BOOLEAN, username: STRING>>, last_update TIMESTAMP_NTZ"
    ),
    "customers": (
        "customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "activebool BOOLEAN, create_date DATE, active INT, address STRING, address2 STRING, district STRING, "
        "city STRING, country STRING, postal_code STRING, phone STRING, last_update TIMESTAMP_NTZ"
    ),
    "inventory": "inventory_id BIGINT, film_id BIGINT, store_id BIGINT, last_update TIMESTAMP_NTZ",
    "rentals": (
        "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, "
        "return_date TIMESTAMP_NTZ, staff_id BIGINT, last_update TIMESTAMP_NTZ"
    ),
    "payments": (
        "payment_id BIGINT, customer_id BIGINT, staff_id BIGINT, rental_id BIGINT, amount DECIMAL(5,2), "
        "payment_date TIMESTAMP_NTZ"
    ),
    # Border arrivals: every column typed as the raw feed types it.
    "border_visits": (
        "cicid DOUBLE, i94yr DOUBLE, i94mon DOUBLE, i94cit DOUBLE, i94res DOUBLE, i94port STRING, "
        "arrdate DOUBLE, i94mode DOUBLE, i94addr STRING, depdate DOUBLE, i94bir DOUBLE, i94visa DOUBLE, "
        "count DOUBLE, biryear DOUBLE, gender STRING, airline STRING, admnum DOUBLE, fltno STRING, visatype STRING"
    ),
    "visit_codes": "line_no INT, line STRING",
    # Bike share.
    "bike_trips": (
        "trip_id BIGINT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, bikeid BIGINT, "
        "tripduration DECIMAL(16,2), from_station_id BIGINT, from_station_name STRING, to_station_id BIGINT, "
        "to_station_name STRING, usertype STRING, gender STRING, birthyear INT"
    ),
    "stations": (
        "id BIGINT, name STRING, city STRING, latitude DECIMAL(9,6), longitude DECIMAL(9,6), dpcapacity INT, "
        "online_date TIMESTAMP_NTZ"
    ),
    # Places, every column as text.
    "airports": (
        "name STRING, iso_country STRING, iso_region STRING, municipality STRING, iata_code STRING, local_code STRING"
    ),
    "city_demographics": (
        "city STRING, state STRING, state_code STRING, median_age STRING, male_population STRING, "
        "female_population STRING, total_population STRING, foreign_born STRING"
    ),
    # Web server.
    "access_log": "value STRING",
    # Shared order-processing star.
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, p_retailprice DOUBLE"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
        "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, l_linestatus STRING, "
        "l_shipdate TIMESTAMP_NTZ"
    ),
    # Text collection.
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}


def table_path(data_dir: str, name: str) -> str:
    """Where table `name` of a table folder lives."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table `name` of the folder `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one folder: `Tables(spark, d).payments`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
