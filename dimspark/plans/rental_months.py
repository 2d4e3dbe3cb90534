"""The stored sales star, grown month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.functions.time import ts_lit
from dimspark.operators.loading import load_dimension, overwrite_partitions
from dimspark.operators.quality import check_has_rows, quality_gate, union_reports
from dimspark.plans.rental_sales import MONEY, money_sum, sales_of
from dimspark.plans.rental_star import DEFAULT_AS_OF, dim_customer, dim_date, dim_movie, dim_store, sales_facts
from dimspark.session import run_dir, utc
from dimspark.sources.tables import Tables

MONTH = ["year", "month"]


def months_with_sales(t: Tables) -> list[dt.date]:
    """The first days of the calendar months that have a sale, in order (one row per month)."""
    months = sales_of(t.payments, t.rentals, t.inventory).select(F.trunc("payment_date", "month").alias("m")).distinct()
    return sorted(row["m"] for row in months.collect())


def load_sales_month(t: Tables, root: str, first: dt.date, as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Load one month of sales into the star under `root`, creating its tables if missing.

    The month replaces its own partition, so loading it again stores it once, and other months
    stay as they are.  The four dimensions are emptied and refilled.  An empty table stops the run.
    """
    after = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    paid = t.payments.where((F.col("payment_date") >= ts_lit(first)) & (F.col("payment_date") < ts_lit(after)))
    sold = sales_facts(sales_of(paid, t.rentals, t.inventory))
    overwrite_partitions(sold.withColumns({"year": F.lit(first.year), "month": F.lit(first.month)}), f"{root}/fact_sales", MONTH)
    dimensions = {
        "dim_date": dim_date(t.payments),
        "dim_customer": dim_customer(t.customers, as_of),
        "dim_movie": dim_movie(t.films),
        "dim_store": dim_store(t.stores, as_of),
    }
    for name, rows in dimensions.items():
        load_dimension(rows, f"{root}/{name}")
    stored = {name: t.spark.read.parquet(f"{root}/{name}") for name in ["fact_sales", *dimensions]}
    quality_gate(union_reports([check_has_rows(table, name) for name, table in stored.items()]))


def stored_sales(spark: SparkSession, root: str, until: dt.date) -> DataFrame:
    """One row on the stored fact after the load of a month: sales of that month, all sales, and their amount."""
    own = (F.col("year") == until.year) & (F.col("month") == until.month)
    return spark.read.parquet(f"{root}/fact_sales").agg(
        F.lit(until.year).alias("year"),
        F.lit(until.month).alias("month"),
        F.count_if(own).alias("sales_added"),
        F.count(F.lit(1)).alias("sales_stored"),
        money_sum("sales_amount").cast(MONEY).alias("amount_stored"),
    )


def sales_monthly_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load every month that has a sale, in order, and report the stored fact after each run."""
    utc(spark)
    root, t = out or run_dir(spark, "sales_monthly_load"), Tables(spark, data_dir)
    runs = []
    for first in months_with_sales(t):
        load_sales_month(t, root, first)
        runs += stored_sales(spark, root, first).collect()  # one row; later runs change the table
    return spark.createDataFrame(runs, "year int, month int, sales_added long, sales_stored long, amount_stored decimal(18,2)")


SALES_MONTHLY_LOAD_SQL = """
WITH p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
r AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id) = 1),
m AS (SELECT year(payment_date)::INT AS year, month(payment_date)::INT AS month, count(*) AS n, sum(amount) AS amount
      FROM p JOIN r USING (rental_id) JOIN inventory i USING (inventory_id) GROUP BY ALL)
SELECT year, month, n AS sales_added, (sum(n) OVER w)::BIGINT AS sales_stored, (sum(amount) OVER w)::DECIMAL(18,2) AS amount_stored
FROM m WINDOW w AS (ORDER BY year, month)
"""
