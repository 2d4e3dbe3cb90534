"""Tables replaced from delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimspark.operators.loading import sink_parquet
from dimspark.operators.quality import check_has_rows, quality_gate
from dimspark.session import run_dir, utc
from dimspark.sources.files import scan_csv_arrays, scan_gzip_parts
from dimspark.sources.tables import SCHEMAS

FILM_COLUMNS = (
    "film_id BIGINT, title STRING, description STRING, release_year INT, rental_rate DECIMAL(4,2), length SMALLINT, "
    "rating STRING, special_features STRING, categories STRING"
)


def _replaced(spark: SparkSession, rows: DataFrame, name: str, out: str | None) -> DataFrame:
    """Replace the table, fail when no row was loaded, and return it as stored."""
    path = out or f"{run_dir(spark, name)}/{name}"
    sink_parquet(rows, path)
    table = spark.read.parquet(path)
    quality_gate(check_has_rows(table, name))
    return table


def import_trips(spark: SparkSession, prefix: str, out: str | None = None) -> DataFrame:
    """Replace the trips table from all gzip parts under `prefix`, each with a header line."""
    utc(spark)
    return _replaced(spark, scan_gzip_parts(spark, prefix, SCHEMAS["bike_trips"], header=True), "trips", out)


def import_films(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Replace the film catalogue from delimited text whose features and categories are lists in braces."""
    utc(spark)
    return _replaced(spark, scan_csv_arrays(spark, path, FILM_COLUMNS, ["special_features", "categories"]), "films", out)
