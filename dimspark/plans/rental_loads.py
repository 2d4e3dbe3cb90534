"""Film-rental loads: customer change merge, monthly payment partitions, extract checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.operators.dedup import first_per_key, latest_per_key, once_per
from dimspark.operators.loading import (
    bucket_count,
    read_bucketed,
    read_manifest,
    sink_parquet,
    touched_buckets,
    write_buckets,
)
from dimspark.operators.ordering import top_k
from dimspark.operators.quality import (
    check_domain,
    check_foreign_keys,
    check_has_rows,
    check_schema,
    check_unique,
    quality_gate,
    union_reports,
)
from dimspark.plans.rental_sales import MONEY, current_customers, money_sum
from dimspark.session import run_dir, utc
from dimspark.sources.tables import SCHEMAS, Tables, table_path

# ---------------------------------------------------------------------------
# Customer change merge.


def merge_changes(history: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Fold change rows into a keyed history of distinct versions.

    Returns (new history, current table).  The current table holds, per key,
    the version with the greatest `order` plus `versions`, the number of
    distinct versions.  Merging the same changes twice gives the same result,
    because the history is a set.
    """
    new_history = history.unionByName(changes.select(history.columns)).distinct()
    counts = new_history.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("versions"))
    current = latest_per_key(new_history, keys, order).select(history.columns).join(counts, list(keys))
    return new_history, current


def apply_customer_changes(spark: SparkSession, root: str, changes: DataFrame, buckets: int | None = None) -> bool:
    """Merge change rows into the bucketed history and current tables under `root`.

    Changes are compared only with the buckets their keys fall in.  Only buckets
    holding a new version are rewritten; the others keep their files, and both
    tables switch together.  New tables get `buckets` buckets, or one per shuffle
    partition.  Returns False (and writes nothing) when every change is already
    stored, so replaying the same changes is a no-op.
    """
    keys = ["customer_id"]
    buckets = bucket_count(spark, root, buckets)
    history = read_bucketed(spark, root, "history", only=touched_buckets(changes, keys, buckets))
    if history is None:
        fresh = changes.distinct()
    else:
        same = [changes[c].eqNullSafe(history[c]) for c in history.columns]
        fresh = changes.join(history, same, "left_anti").distinct()
    touched = touched_buckets(fresh, keys, buckets)
    if not touched:
        return False
    old = read_bucketed(spark, root, "history", only=touched)
    base = fresh if old is None else old.unionByName(fresh)
    new_history, current = merge_changes(base, fresh.limit(0), keys, ["last_update"])
    write_buckets(spark, {"history": new_history, "current": current}, root, keys, buckets, touched)
    return True


def customer_change_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge customer change rows into the stored customer table.

    The stored state is each customer's earliest row; the later rows are the
    changes.  Tables are bucketed by customer id; a merge writes new files for
    the touched buckets only and then switches the manifest of both tables.  The
    changes are applied twice: the second application finds nothing new and
    writes nothing.  Returns the stored current table.
    """
    utc(spark)
    customers = Tables(spark, data_dir).customers
    root = out or run_dir(spark, "customer_change_merge")
    initial = first_per_key(customers, ["customer_id"], ["last_update"]).select(customers.columns)
    changes = customers.select(customers.columns)
    if read_manifest(spark, root) is None:
        apply_customer_changes(spark, root, initial)
    for _ in range(2):
        apply_customer_changes(spark, root, changes)
    return read_bucketed(spark, root, "current")


CUSTOMER_CHANGE_MERGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM customers),
v AS (SELECT customer_id, count(*)::INT AS versions FROM d GROUP BY 1),
cur AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1)
SELECT cur.*, v.versions FROM cur JOIN v USING (customer_id)
"""


# ---------------------------------------------------------------------------
# Payments routed into monthly partitions.

# Declared monthly partitions: half-open months from 2024-10 up to 2025-03.
PAYMENT_MONTHS = ["2024-10", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03"]
DEFAULT_PARTITION = "default"


def route_by_month(df: DataFrame, ts: str, months: Sequence[str], default: str = DEFAULT_PARTITION) -> DataFrame:
    """Add `partition` = 'yyyy_MM' of the declared month holding `ts`, else `default`."""
    name = F.date_format(ts, "yyyy_MM")
    declared = [m.replace("-", "_") for m in months]
    return df.withColumn("partition", F.when(name.isin(declared), name).otherwise(F.lit(default)))


def payment_month_partitions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store payments partitioned by routed month (rerun replaces), then summarise the stored partitions."""
    utc(spark)
    path = out or f"{run_dir(spark, 'payment_month_partitions')}/payments"
    routed = route_by_month(once_per(Tables(spark, data_dir).payments, ["payment_id"]), "payment_date", PAYMENT_MONTHS)
    sink_parquet(routed, path, ["partition"])
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("partition").cast("string").alias("partition")).agg(
        F.count(F.lit(1)).alias("rows"), money_sum("amount").cast(MONEY).alias("amount")
    )


PAYMENT_MONTH_PARTITIONS_SQL = """
WITH p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)
SELECT CASE WHEN payment_date >= TIMESTAMP '2024-10-01' AND payment_date < TIMESTAMP '2025-04-01'
            THEN strftime(payment_date, '%Y_%m') ELSE 'default' END AS partition,
       count(*) AS rows, sum(amount)::DECIMAL(18,2) AS amount
FROM p GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Extract quality report.


def rental_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emptiness, repeated keys and orphan references of the rental extracts."""
    t = Tables(spark, data_dir)
    tables = {
        "customers": (t.customers, "customer_id"),
        "inventory": (t.inventory, "inventory_id"),
        "rentals": (t.rentals, "rental_id"),
        "payments": (t.payments, "payment_id"),
    }
    parts = []
    for name, (df, key) in tables.items():
        parts.append(check_has_rows(df, name))
        parts.append(check_unique(df, name, [key]))
    parts.append(
        check_foreign_keys(
            t.rentals,
            "rentals",
            [("orphan_inventory", "inventory_id", t.inventory, "inventory_id"), ("orphan_customer", "customer_id", t.customers, "customer_id")],
        )
    )
    parts.append(
        check_foreign_keys(
            t.payments,
            "payments",
            [("orphan_rental", "rental_id", t.rentals, "rental_id"), ("orphan_customer", "customer_id", t.customers, "customer_id")],
        )
    )
    return union_reports(parts)


RENTAL_QUALITY_CHECKS_SQL = """
SELECT 'customers' AS table_name, 'row_count' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM customers
UNION ALL SELECT 'inventory', 'row_count', count(*), count(*) > 0 FROM inventory
UNION ALL SELECT 'rentals', 'row_count', count(*), count(*) > 0 FROM rentals
UNION ALL SELECT 'payments', 'row_count', count(*), count(*) > 0 FROM payments
UNION ALL SELECT 'customers', 'duplicate_keys', count(*), count(*) = 0 FROM
  (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'inventory', 'duplicate_keys', count(*), count(*) = 0 FROM
  (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'rentals', 'duplicate_keys', count(*), count(*) = 0 FROM
  (SELECT rental_id FROM rentals WHERE rental_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'payments', 'duplicate_keys', count(*), count(*) = 0 FROM
  (SELECT payment_id FROM payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'rentals', 'orphan_inventory', count(*), count(*) = 0 FROM rentals
  WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL)
UNION ALL SELECT 'rentals', 'orphan_customer', count(*), count(*) = 0 FROM rentals
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'payments', 'orphan_rental', count(*), count(*) = 0 FROM payments
  WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rentals WHERE rental_id IS NOT NULL)
UNION ALL SELECT 'payments', 'orphan_customer', count(*), count(*) = 0 FROM payments
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
"""


def top_districts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Districts with the most customers (each customer once, in its current district)."""
    c = current_customers(Tables(spark, data_dir).customers)
    counts = c.groupBy("district").agg(F.count(F.lit(1)).alias("customers"))
    return top_k(counts, [F.desc("customers"), "district"], k)


TOP_DISTRICTS_SQL = """
WITH cur AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1)
SELECT district, count(*) AS customers FROM cur GROUP BY 1 ORDER BY customers DESC, district LIMIT 10
"""


# ---------------------------------------------------------------------------
# Value rules of the rental extracts.

FILM_RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]
FIRST_YEAR, LAST_YEAR = 1901, 2155
LONGEST_TITLE = 255
LONGEST_CUSTOMER_TEXT = {
    "first_name": 45, "last_name": 45, "email": 50, "address": 50, "address2": 50, "district": 20, "phone": 20, "postal_code": 10,
}


def rental_domain_checks(spark: SparkSession, data_dir: str, on_fail: str = "report") -> DataFrame:
    """How many film and customer rows break the value rules, after comparing the files' own schemas.

    With on_fail='raise' a broken rule raises instead.
    """
    films, customers = (spark.read.parquet(table_path(data_dir, name)) for name in ("films", "customers"))
    for name, table in (("films", films), ("customers", customers)):
        check_schema(table, name, SCHEMAS[name])
    film_rules = {
        ("rating", "members"): F.col("rating").isin(FILM_RATINGS),
        ("release_year", "range"): F.col("release_year").between(FIRST_YEAR, LAST_YEAR),
        ("title", "length"): F.char_length("title") <= LONGEST_TITLE,
    }
    customer_rules = {(column, "length"): F.char_length(column) <= most for column, most in LONGEST_CUSTOMER_TEXT.items()}
    report = union_reports([check_domain(films, "films", film_rules), check_domain(customers, "customers", customer_rules)])
    if on_fail == "raise":
        quality_gate(report, on_fail)
    return report


RENTAL_DOMAIN_CHECKS_SQL = (
    """
WITH n AS (
SELECT 'films' AS table_name, 'rating' AS column_name, 'members' AS check_name,
       count_if(rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')) AS observed FROM films
UNION ALL SELECT 'films', 'release_year', 'range', count_if(release_year NOT BETWEEN 1901 AND 2155) FROM films
UNION ALL SELECT 'films', 'title', 'length', count_if(length(title) > 255) FROM films
"""
    + "\n".join(
        f"UNION ALL SELECT 'customers', '{column}', 'length', count_if(length({column}) > {most}) FROM customers"
        for column, most in LONGEST_CUSTOMER_TEXT.items()
    )
    + ")\nSELECT * REPLACE (observed::BIGINT AS observed), observed = 0 AS passed FROM n"
)
