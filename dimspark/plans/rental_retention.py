"""Remove old rentals, old payments and closed accounts without leaving references to missing rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.functions.time import ts_lit
from dimspark.operators.dedup import once_per
from dimspark.operators.loading import propagate_keys, read_versioned, write_versioned
from dimspark.operators.quality import union_reports
from dimspark.plans.rental_sales import current_customers
from dimspark.session import run_dir, utc
from dimspark.sources.tables import Tables

RENTALS_BEFORE, PAYMENTS_BEFORE = dt.datetime(2025, 3, 1), dt.datetime(2025, 2, 1)
TABLES = {"rentals": "rental_id", "payments": "payment_id", "customers": "customer_id"}


def purged(
    rentals: DataFrame, payments: DataFrame, customers: DataFrame, rentals_before: dt.datetime, payments_before: dt.datetime
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The three tables after the purge, and the closed accounts that may not go.

    Rentals go by return date and payments by payment date.  A payment that outlives its
    rental loses the reference.  A closed account goes unless a remaining row names it.
    """
    old = F.coalesce(F.col("return_date") < ts_lit(rentals_before), F.lit(False))
    gone = rentals.where(old).select("rental_id", F.lit(None).cast("long").alias("new_id"))
    kept = {"rentals": rentals.where(~old)}
    recent = payments.where(F.col("payment_date") >= ts_lit(payments_before))
    kept["payments"] = propagate_keys(recent, gone, "rental_id", "rental_id", "new_id", action="set_null")
    closed = current_customers(customers).where("active = 0").select("customer_id")
    named = kept["rentals"].select("customer_id").union(kept["payments"].select("customer_id")).distinct()
    refused = closed.join(named, "customer_id", "left_semi")
    kept["customers"] = customers.join(closed.join(named, "customer_id", "left_anti"), "customer_id", "left_anti").select(customers.columns)
    return kept, refused


def purge(spark: SparkSession, root: str, rentals_before: dt.datetime = RENTALS_BEFORE, payments_before: dt.datetime = PAYMENTS_BEFORE) -> DataFrame:
    """Purge the stored tables under `root` and report what went, per table.

    Each table is written as a new version.  Customers are switched last and rentals after
    payments, so a purge that breaks off leaves no orphans, and running it again ends it.
    """
    before = {name: read_versioned(spark, f"{root}/{name}") for name in TABLES}
    kept, refused = purged(*before.values(), rentals_before, payments_before)
    held = refused.agg(F.count(F.lit(1)).alias("refused"))
    for name in ("payments", "rentals", "customers"):
        write_versioned(spark, kept[name], f"{root}/{name}")
    after = {name: read_versioned(spark, f"{root}/{name}") for name in TABLES}
    lost = before["payments"].where("rental_id IS NOT NULL").select("payment_id").join(
        after["payments"].where("rental_id IS NULL").select("payment_id"), "payment_id", "left_semi"
    )
    none = before["rentals"].limit(1).agg(F.lit(0).cast("long").alias("n"))
    rows = []
    for name, key in TABLES.items():
        counts = before[name].agg(F.count_distinct(key).alias("before")).join(after[name].agg(F.count_distinct(key).alias("kept")))
        counts = counts.join(held if name == "customers" else none.toDF("refused"))
        counts = counts.join(lost.agg(F.count(F.lit(1)).alias("unlinked")) if name == "payments" else none.toDF("unlinked"))
        removed = (F.col("before") - F.col("kept")).alias("removed")
        rows.append(counts.select(F.lit(name).alias("table_name"), removed, "refused", "unlinked", "kept"))
    return union_reports(rows)


def rental_retention_purge(
    spark: SparkSession,
    data_dir: str,
    rentals_before: dt.datetime = RENTALS_BEFORE,
    payments_before: dt.datetime = PAYMENTS_BEFORE,
    out: str | None = None,
) -> DataFrame:
    """Store rentals, payments and customers, purge them, and report what went."""
    utc(spark)
    root, t = out or run_dir(spark, "rental_retention_purge"), Tables(spark, data_dir)
    write_versioned(spark, once_per(t.rentals, ["rental_id"]), f"{root}/rentals")
    write_versioned(spark, once_per(t.payments, ["payment_id"]), f"{root}/payments")
    write_versioned(spark, t.customers, f"{root}/customers")
    return purge(spark, root, rentals_before, payments_before)


RENTAL_RETENTION_PURGE_SQL = """
WITH r AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id) = 1),
p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1),
rk AS (SELECT * FROM r WHERE return_date IS NULL OR return_date >= TIMESTAMP '2025-03-01'),
pk AS (SELECT * FROM p WHERE payment_date >= TIMESTAMP '2025-02-01'),
n AS (SELECT customer_id FROM rk UNION SELECT customer_id FROM pk),
x AS (SELECT count_if(active = 0 AND customer_id NOT IN (SELECT customer_id FROM n))::BIGINT AS removed,
             count_if(active = 0 AND customer_id IN (SELECT customer_id FROM n))::BIGINT AS refused, count(*) AS total FROM c)
SELECT 'rentals' AS table_name, (SELECT count(*) FROM r) - count(*) AS removed, 0::BIGINT AS refused, 0::BIGINT AS unlinked, count(*) AS kept FROM rk
UNION ALL SELECT 'payments', (SELECT count(*) FROM p) - count(*), 0,
  count_if(rental_id IN (SELECT rental_id FROM r) AND rental_id NOT IN (SELECT rental_id FROM rk))::BIGINT, count(*) FROM pk
UNION ALL SELECT 'customers', removed, refused, 0, total - removed FROM x
"""
