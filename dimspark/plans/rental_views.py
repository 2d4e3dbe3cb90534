"""Film-rental listings, stock lookups, balances, rewards and full-text search.

These restate the rental database's views and stored functions as set-based
jobs: each answers for every film, copy or customer at once, so a per-key
question is a filter on the result instead of a loop of lookups.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.functions.time import month_bounds, overdue_days, ts_lit
from dimspark.operators.dedup import first_per_key, latest_per_key, once_per
from dimspark.plans.rental_sales import MONEY, current_customers, money_sum
from dimspark.session import utc
from dimspark.sources.tables import Tables

# ---------------------------------------------------------------------------
# Listings.


def _cast_names(films: DataFrame) -> DataFrame:
    return films.select(
        "film_id",
        F.explode("cast_members").alias("m"),
    ).select("film_id", F.col("m.actor_id").alias("actor_id"), F.col("m.first_name").alias("first_name"), F.col("m.last_name").alias("last_name"))


def actor_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor, 'Category: title, title; Category: ...' over the actor's films.

    Two aggregation levels: titles per (actor, category), then categories per
    actor.  Each collected list is bounded by the film catalogue.
    """
    films = Tables(spark, data_dir).films
    cast = _cast_names(films)
    names = first_per_key(cast, ["actor_id"], ["first_name", "last_name"], payload=[])
    cats = films.select("film_id", "title", F.explode("categories").alias("category"))
    per_cat = (
        cast.select("actor_id", "film_id")
        .join(cats, "film_id")
        .groupBy("actor_id", "category")
        .agg(F.array_join(F.array_sort(F.collect_set("title")), ", ").alias("titles"))
        .select("actor_id", F.struct("category", F.concat("category", F.lit(": "), "titles").alias("entry")).alias("e"))
    )
    per_actor = per_cat.groupBy("actor_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("e")), lambda x: x["entry"]), "; ").alias("film_info")
    )
    return names.join(per_actor, "actor_id", "left").select("actor_id", "first_name", "last_name", "film_info")


ACTOR_INFO_SQL = """
WITH c AS (SELECT f.film_id, f.title, unnest(f.cast_members, recursive := true) FROM films f),
names AS (SELECT actor_id, min((first_name, last_name)) AS n FROM c GROUP BY actor_id),
cats AS (SELECT film_id, unnest(categories) AS category FROM films),
t AS (SELECT DISTINCT c.actor_id, cats.category, c.title FROM c JOIN cats USING (film_id)),
pc AS (SELECT actor_id, category, category || ': ' || string_agg(title, ', ' ORDER BY title) AS entry FROM t GROUP BY 1, 2),
pa AS (SELECT actor_id, string_agg(entry, '; ' ORDER BY category) AS film_info FROM pc GROUP BY 1)
SELECT names.actor_id, names.n[1] AS first_name, names.n[2] AS last_name, pa.film_info
FROM names LEFT JOIN pa USING (actor_id)
"""


def customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer listing: name, address, geography, store and an 'active' note."""
    c = current_customers(Tables(spark, data_dir).customers)
    return c.select(
        F.col("customer_id").alias("id"),
        F.concat("first_name", F.lit(" "), "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"),
    )


CUSTOMER_LIST_SQL = """
WITH cur AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1)
SELECT customer_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code, phone, city,
       country, CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM cur
"""


def staff_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff listing: name with the address, geography and id of their store."""
    stores = Tables(spark, data_dir).stores
    staff = stores.select(
        F.explode("staff").alias("s"), "store_id", "address", "postal_code", "phone", "city", "country"
    ).select(
        F.col("s.staff_id").alias("id"),
        F.concat(F.col("s.first_name"), F.lit(" "), F.col("s.last_name")).alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        F.col("store_id").alias("sid"),
    )
    return first_per_key(staff, ["id"], ["sid"]).select("id", "name", "address", "zip_code", "phone", "city", "country", "sid")


STAFF_LIST_SQL = """
WITH s AS (SELECT unnest(staff) AS m, store_id, address, postal_code, phone, city, country FROM stores)
SELECT m.staff_id AS id, m.first_name || ' ' || m.last_name AS name, address, postal_code AS zip_code, phone,
       city, country, store_id AS sid
FROM s QUALIFY row_number() OVER (PARTITION BY m.staff_id ORDER BY store_id) = 1
"""


def capitalized(c: Column) -> Column:
    """First character upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def _film_listing(films: DataFrame, actor_name) -> DataFrame:
    names = F.transform("cast_members", actor_name)
    return (
        films.filter(F.size("cast_members") > 0)
        .select(
            F.col("film_id").alias("fid"),
            "title",
            "description",
            F.explode(F.array_distinct("categories")).alias("category"),
            F.col("rental_rate").alias("price"),
            "length",
            "rating",
            F.array_join(F.array_sort(names), ", ").alias("actors"),
        )
    )


def film_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film listing per (film, category) with price and the cast as one string."""
    return _film_listing(
        Tables(spark, data_dir).films, lambda m: F.concat(m["first_name"], F.lit(" "), m["last_name"])
    )


def film_list_capitalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film listing with actor names capitalised and joined without a space."""
    return _film_listing(
        Tables(spark, data_dir).films, lambda m: F.concat(capitalized(m["first_name"]), capitalized(m["last_name"]))
    )


FILM_LIST_SQL = """
SELECT film_id AS fid, title, description, unnest(list_distinct(categories)) AS category, rental_rate AS price,
       length, rating,
       array_to_string(list_sort([m.first_name || ' ' || m.last_name FOR m IN cast_members]), ', ') AS actors
FROM films WHERE len(cast_members) > 0
"""

FILM_LIST_CAPITALIZED_SQL = """
SELECT film_id AS fid, title, description, unnest(list_distinct(categories)) AS category, rental_rate AS price,
       length, rating,
       array_to_string(list_sort([upper(m.first_name[1]) || lower(m.first_name[2:]) ||
                                  upper(m.last_name[1]) || lower(m.last_name[2:]) FOR m IN cast_members]), ', ') AS actors
FROM films WHERE len(cast_members) > 0
"""


# ---------------------------------------------------------------------------
# Stock: which copies are out, and who holds them.


def open_rentals(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals (once per rental_id) with no return date that name a known copy."""
    r = once_per(rentals.filter(F.col("return_date").isNull()), ["rental_id"])
    return r.join(inventory.select("inventory_id"), "inventory_id", "left_semi")


def inventory_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every copy, whether it is on the shelf."""
    t = Tables(spark, data_dir)
    out = open_rentals(t.rentals, t.inventory).select("inventory_id").distinct().withColumn("_out", F.lit(True))
    return t.inventory.select("inventory_id").join(out, "inventory_id", "left").select(
        "inventory_id", F.col("_out").isNull().alias("in_stock")
    )


def film_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies on the shelf, for every film and store at once."""
    t = Tables(spark, data_dir)
    return t.inventory.join(open_rentals(t.rentals, t.inventory), "inventory_id", "left_anti").select(
        "film_id", "store_id", "inventory_id"
    )


def film_not_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies currently on loan, for every film and store at once."""
    t = Tables(spark, data_dir)
    return t.inventory.join(open_rentals(t.rentals, t.inventory), "inventory_id", "left_semi").select(
        "film_id", "store_id", "inventory_id"
    )


def inventory_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every copy, the customer holding it now (latest open rental), or null."""
    t = Tables(spark, data_dir)
    holder = latest_per_key(
        open_rentals(t.rentals, t.inventory), ["inventory_id"], ["rental_date", "rental_id"], payload=["customer_id"]
    )
    return t.inventory.select("inventory_id").join(holder.select("inventory_id", "customer_id"), "inventory_id", "left")


OPEN_SQL = """
WITH r AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id) = 1),
open AS (SELECT * FROM r WHERE return_date IS NULL AND inventory_id IN (SELECT inventory_id FROM inventory))
"""

INVENTORY_IN_STOCK_SQL = OPEN_SQL + """
SELECT inventory_id, inventory_id NOT IN (SELECT inventory_id FROM open) AS in_stock FROM inventory
"""

FILM_IN_STOCK_SQL = OPEN_SQL + """
SELECT film_id, store_id, inventory_id FROM inventory WHERE inventory_id NOT IN (SELECT inventory_id FROM open)
"""

FILM_NOT_IN_STOCK_SQL = OPEN_SQL + """
SELECT film_id, store_id, inventory_id FROM inventory WHERE inventory_id IN (SELECT inventory_id FROM open)
"""

INVENTORY_HOLDER_SQL = OPEN_SQL + """
, h AS (SELECT inventory_id, customer_id FROM open
        QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1)
SELECT i.inventory_id, h.customer_id FROM inventory i LEFT JOIN h USING (inventory_id)
"""


# ---------------------------------------------------------------------------
# Balances and rewards.

# The moment balances are taken at when the caller gives none.
DEFAULT_BALANCE_AS_OF = dt.datetime(2025, 4, 1)
LATE_FEE_PER_DAY = Decimal("1.00")


def customer_balance(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_BALANCE_AS_OF) -> DataFrame:
    """Rental fees plus late fees minus payments, per customer, up to `as_of`.

    Charges and payments are aggregated per customer separately and then
    joined, so neither side fans out the other.
    """
    utc(spark)
    t = Tables(spark, data_dir)
    at = ts_lit(as_of)
    # Copies of a rental are identical rows, so filtering before de-duplicating
    # gives the same rows and lets the date filter reach the scan.
    r = once_per(t.rentals.filter(F.col("rental_date") <= at), ["rental_id"])
    films = t.films.select("film_id", "rental_rate", "rental_duration")
    charged = r.join(t.inventory.select("inventory_id", "film_id"), "inventory_id").join(films, "film_id")
    late = F.when(
        F.col("return_date").isNotNull(),
        overdue_days("rental_date", "return_date", "rental_duration") * F.lit(LATE_FEE_PER_DAY),
    ).otherwise(F.lit(Decimal("0.00")))
    charges = charged.groupBy("customer_id").agg(money_sum(F.col("rental_rate") + late).alias("charges"))
    paid = (
        once_per(t.payments.filter(F.col("payment_date") <= at), ["payment_id"])
        .groupBy("customer_id")
        .agg(money_sum("amount").alias("paid"))
    )
    cust = t.customers.select("customer_id").distinct()
    return (
        cust.join(charges, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            (F.coalesce("charges", F.lit(Decimal("0.00"))) - F.coalesce("paid", F.lit(Decimal("0.00"))))
            .cast(MONEY)
            .alias("balance"),
        )
    )


CUSTOMER_BALANCE_SQL = """
WITH r AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id) = 1),
p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
ch AS (
  SELECT r.customer_id,
         sum(f.rental_rate + CASE WHEN r.return_date IS NULL THEN 0
             ELSE greatest((epoch_us(r.return_date) - epoch_us(r.rental_date)) // 86400000000 - f.rental_duration, 0) * 1.00
             END) AS charges
  FROM r JOIN inventory i USING (inventory_id) JOIN films f USING (film_id)
  WHERE r.rental_date <= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1),
pa AS (SELECT customer_id, sum(amount) AS paid FROM p WHERE payment_date <= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1)
SELECT c.customer_id, (coalesce(ch.charges, 0) - coalesce(pa.paid, 0))::DECIMAL(18,2) AS balance
FROM (SELECT DISTINCT customer_id FROM customers) c LEFT JOIN ch USING (customer_id) LEFT JOIN pa USING (customer_id)
"""

# Defaults of the rewards report: more than 7 purchases and more than 20.00
# spent in the calendar month three months before 2025-04-01.
REWARDS_MIN_PURCHASES = 7
REWARDS_MIN_AMOUNT = Decimal("20.00")
REWARDS_AS_OF = dt.date(2025, 4, 1)


def rewards_report(
    spark: SparkSession,
    data_dir: str,
    min_purchases: int = REWARDS_MIN_PURCHASES,
    min_amount: Decimal = REWARDS_MIN_AMOUNT,
    as_of: dt.date = REWARDS_AS_OF,
) -> DataFrame:
    """Customers strictly above both thresholds in the calendar month three months back."""
    if min_purchases <= 0:
        raise ValueError("min_purchases must be greater than 0")
    if Decimal(min_amount) <= 0:
        raise ValueError("min_amount must be greater than 0")
    utc(spark)
    t = Tables(spark, data_dir)
    start, end = month_bounds(F.lit(as_of), 3)
    in_window = (F.col("payment_date") >= start.cast("timestamp_ntz")) & (F.col("payment_date") < end.cast("timestamp_ntz"))
    p = once_per(t.payments.filter(in_window), ["payment_id"])
    totals = (
        p.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("purchases"), money_sum("amount").cast(MONEY).alias("amount"))
        .filter((F.col("purchases") > min_purchases) & (F.col("amount") > F.lit(Decimal(min_amount))))
    )
    cust = current_customers(t.customers).select("customer_id", "first_name", "last_name", "email")
    return totals.join(cust, "customer_id").select("customer_id", "first_name", "last_name", "email", "purchases", "amount")


REWARDS_REPORT_SQL = """
WITH p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
cur AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1),
t AS (SELECT customer_id, count(*) AS purchases, sum(amount)::DECIMAL(18,2) AS amount FROM p
      WHERE payment_date >= TIMESTAMP '2025-01-01' AND payment_date < TIMESTAMP '2025-02-01'
      GROUP BY 1 HAVING count(*) > 7 AND sum(amount) > 20.00)
SELECT t.customer_id, c.first_name, c.last_name, c.email, t.purchases, t.amount FROM t JOIN cur c USING (customer_id)
"""


# ---------------------------------------------------------------------------
# Full-text search.

# English stop words dropped from film text and queries.
STOP_WORDS = ["a", "an", "and", "the", "of", "who", "must", "to", "in", "is", "on", "at"]
# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def query_terms(query: str) -> list[str]:
    """Terms of a search string, formed as film terms are."""
    terms = regex.findall(TERM_PATTERN, query.lower())
    return sorted({w for w in terms if w not in STOP_WORDS})


def text_terms(c: Column) -> Column:
    """Distinct search terms of a text column, stop words removed."""
    found = F.regexp_extract_all(F.lower(c), F.lit(f"({TERM_PATTERN})"), 1)
    return F.array_except(found, F.array(*[F.lit(w) for w in STOP_WORDS]))


def film_fulltext_search(spark: SparkSession, data_dir: str, query: str = "ghost machine") -> DataFrame:
    """Films whose title and description together contain every query term."""
    films = Tables(spark, data_dir).films
    terms = query_terms(query)
    if not terms:
        return films.select("film_id", "title").limit(0)
    doc = text_terms(F.concat_ws(" ", "title", "description"))
    wanted = F.array(*[F.lit(w) for w in terms])
    return films.filter(F.size(F.array_except(wanted, doc)) == 0).select("film_id", "title")


FILM_FULLTEXT_SEARCH_SQL = """
WITH t AS (SELECT film_id, title,
                  regexp_extract_all(lower(concat_ws(' ', title, description)), '[\\p{L}\\p{N}]+') AS terms FROM films)
SELECT film_id, title FROM t WHERE list_contains(terms, 'ghost') AND list_contains(terms, 'machine')
"""


def store_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies out on loan and on the shelf per store and film rating, with the share out."""
    t = Tables(spark, data_dir)
    out = open_rentals(t.rentals, t.inventory).select("inventory_id").distinct().withColumn("_out", F.lit(True))
    copies = t.inventory.join(out, "inventory_id", "left").join(t.films.select("film_id", "rating"), "film_id")
    counts = copies.groupBy("store_id", "rating").agg(
        F.count_if(F.col("_out").isNotNull()).alias("copies_out"),
        F.count_if(F.col("_out").isNull()).alias("copies_in"),
    )
    return counts.withColumn("share_out", F.col("copies_out") / (F.col("copies_out") + F.col("copies_in")))


STORE_UTILISATION_SQL = OPEN_SQL + """
, c AS (SELECT i.store_id, f.rating, i.inventory_id IN (SELECT inventory_id FROM open) AS is_out
        FROM inventory i JOIN films f USING (film_id))
SELECT store_id, rating, count(*) FILTER (WHERE is_out) AS copies_out, count(*) FILTER (WHERE NOT is_out) AS copies_in,
       (count(*) FILTER (WHERE is_out))::DOUBLE / count(*) AS share_out
FROM c GROUP BY 1, 2
"""
