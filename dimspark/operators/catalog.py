"""Catalog and SQL helpers: databases and tables, named views with bound parameters,
materialised query results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def reset_tables(spark: SparkSession, database: str, tables: Mapping[str, str], location: str | None = None) -> None:
    """Create `database` if missing, make it current, and (re)create each table from its column DDL.

    Existing tables of those names are dropped first, so a reset always gives empty tables.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    spark.catalog.setCurrentDatabase(database)
    for name, ddl in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} ({ddl}) USING parquet")


def create_if_missing(spark: SparkSession, table: str, ddl: str, partitioned_by: str | None = None) -> None:
    """Create a Parquet table unless it exists."""
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet{part}")


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str, args: Mapping | None = None) -> DataFrame:
    """Register DataFrames as temporary views and run SQL with named, bound parameters (`:name`)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))


def materialize(df: DataFrame, table: str) -> DataFrame:
    """Replace `table` in the catalog with the query result and return the stored table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)
