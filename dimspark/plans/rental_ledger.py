"""Customer accounts of the film rental: the ledger of charges and payments, and sales by customer version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimspark.functions.time import micros_of, overdue_days
from dimspark.operators.dedup import once_per
from dimspark.operators.sequences import running_sum
from dimspark.plans.rental_sales import MONEY
from dimspark.plans.rental_views import LATE_FEE_PER_DAY
from dimspark.session import utc
from dimspark.sources.tables import Tables

MONTH_MICROS = 30 * 86_400_000_000


def ledger_entries(rentals: DataFrame, payments: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """Every rental as a charge with its late fee, and every payment with its sign turned."""
    charged = (
        once_per(rentals, ["rental_id"])
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(films.select("film_id", "rental_rate", "rental_duration"), "film_id")
    )
    late = F.coalesce(overdue_days("rental_date", "return_date", "rental_duration"), F.lit(0)) * F.lit(LATE_FEE_PER_DAY)
    late = F.when(F.col("return_date").isNull(), 0).otherwise(late)

    def entries(rows, kind, key, time, amount):
        return rows.select(
            "customer_id", F.lit(kind).alias("entry_type"), F.col(key).alias("entry_id"), F.col(time).alias("entry_time"),
            amount.cast(MONEY).alias("amount"),
        )

    paid = once_per(payments, ["payment_id"])
    return entries(charged, "rental", "rental_id", "rental_date", F.col("rental_rate") + late).unionByName(
        entries(paid, "payment", "payment_id", "payment_date", -F.col("amount"))
    )


def with_balance(entries: DataFrame) -> DataFrame:
    """Add the customer's balance after each entry; at one moment rentals come before payments.

    Amounts are summed as whole cents, month by month, so an account with very many entries
    is spread over many tasks.
    """
    ordered = entries.withColumns({"_at": micros_of("entry_time"), "_kind": (F.col("entry_type") != "rental").cast("int")})
    cents = (F.col("amount") * 100).cast("long")
    summed = running_sum(ordered, ["customer_id"], "_at", cents, "_cents", bucket_width=MONTH_MICROS, tiebreak=["_kind", "entry_id"])
    balance = (F.col("_cents").cast("decimal(20,0)") / 100).cast(MONEY)
    return summed.select(*entries.columns, balance.alias("balance"))


def customer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every charge and payment of every customer in time order, with the running balance."""
    utc(spark)
    t = Tables(spark, data_dir)
    return with_balance(ledger_entries(t.rentals, t.payments, t.inventory, t.films))


CUSTOMER_LEDGER_SQL = """
WITH r AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id) = 1),
p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
e AS (SELECT r.customer_id, 'rental' AS entry_type, r.rental_id AS entry_id, r.rental_date AS entry_time,
             (f.rental_rate + CASE WHEN r.return_date IS NULL THEN 0 ELSE greatest(
                 (epoch_us(r.return_date) - epoch_us(r.rental_date)) // 86400000000 - f.rental_duration, 0) END)::DECIMAL(18,2) AS amount
      FROM r JOIN inventory i USING (inventory_id) JOIN films f USING (film_id)
      UNION ALL SELECT customer_id, 'payment', payment_id, payment_date, (-amount)::DECIMAL(18,2) FROM p)
SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY entry_time, entry_type = 'payment', entry_id
                            ROWS UNBOUNDED PRECEDING)::DECIMAL(18,2) AS balance FROM e
"""


VERSION_COLUMNS = ["last_name", "email", "address", "city", "country", "active"]


def versions_with_payments(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Every version of a customer with its time and the payments made in it.

    Payments and versions are merged into one order per customer, where a payment belongs to
    the latest version before it, or to the first.  Payments are summed by day first, except
    on days on which a version begins; so an account with very many payments stays small.
    """
    by = Window.partitionBy("customer_id").orderBy("last_update")
    versions = once_per(customers, ["customer_id", "last_update"]).select(
        "customer_id",
        F.row_number().over(by).alias("version"),
        F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(by).alias("valid_to"),
        *VERSION_COLUMNS,
    )
    begins = versions.select("customer_id", F.to_date("valid_from").alias("day")).distinct().withColumn("_begins", F.lit(True))
    paid = once_per(payments, ["payment_id"]).select("customer_id", "payment_date", F.to_date("payment_date").alias("day"), "amount")
    paid = paid.join(begins, ["customer_id", "day"], "left")
    moment = F.when(F.col("_begins"), F.col("payment_date")).otherwise(F.col("day").cast("timestamp_ntz"))
    sums = paid.groupBy("customer_id", moment.alias("at")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum((F.col("amount") * 100).cast("long")).alias("cents")
    )
    marks = versions.select("customer_id", F.col("valid_from").alias("at"), "version", F.lit(0).cast("long").alias("payments"), F.lit(0).cast("long").alias("cents"))
    merged = marks.unionByName(sums.withColumn("version", F.lit(None).cast("int")))
    # At one moment the version comes first, since it is valid from then on.
    order = Window.partitionBy("customer_id").orderBy("at", F.col("version").asc_nulls_last())
    owned = merged.withColumn("version", F.coalesce(F.last("version", ignorenulls=True).over(order), F.lit(1)))
    totals = owned.groupBy("customer_id", "version").agg(F.sum("payments").alias("payments"), F.sum("cents").alias("cents"))
    return versions.join(totals, ["customer_id", "version"]).select(
        *versions.columns, "payments", (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("amount")
    )


def customer_history_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension with history, and what each customer paid during each version."""
    utc(spark)
    t = Tables(spark, data_dir)
    return versions_with_payments(t.customers, t.payments)


CUSTOMER_HISTORY_SALES_SQL = """
WITH c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id, last_update) = 1),
v AS (SELECT customer_id, (row_number() OVER w)::INT AS version, last_update AS valid_from, lead(last_update) OVER w AS valid_to,
             last_name, email, address, city, country, active
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY last_update)),
p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)
SELECT v.*, count(p.payment_id) AS payments, coalesce(sum(p.amount), 0)::DECIMAL(18,2) AS amount
FROM v LEFT JOIN p ON p.customer_id = v.customer_id AND (v.version = 1 OR p.payment_date >= v.valid_from)
                  AND (v.valid_to IS NULL OR p.payment_date < v.valid_to)
GROUP BY ALL
"""
