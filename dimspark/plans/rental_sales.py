"""Film-rental revenue: the sales set and the OLAP queries over it.

A sale is a payment (once per payment_id) whose rental (once per rental_id)
names a copy that exists in the inventory; the copy gives the film and the
store.  Every revenue query starts from `sales`, so the payment -> rental ->
inventory joins are written once.  Dimension tables (films, stores, current
customers) are joined without broadcast hints: adaptive execution broadcasts
them only when their measured size is under the threshold, and falls back to
a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.operators.dedup import latest_per_key, once_per
from dimspark.operators.olap import olap_cube, olap_grouping_sets, union_of_aggregates
from dimspark.operators.ordering import top_k
from dimspark.session import utc
from dimspark.sources.tables import Tables

MONEY = "decimal(18,2)"


def money_sum(col) -> F.Column:
    """Exact sum of a money column (two decimal places) as DECIMAL(38,2).

    Whole cents are summed as a long: as fast as Spark's own small-decimal sum,
    but without its DECIMAL(15,2) result type, which overflows near 10^13.
    """
    c = F.col(col) if isinstance(col, str) else col
    cents = (c * 100).cast("long")
    return (F.sum(cents).cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")


def revenue(col: str = "amount", name: str = "revenue"):
    """Sum of money as DECIMAL(18,2)."""
    return money_sum(col).cast(MONEY).alias(name)


def sales_of(payments: DataFrame, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """payment_id, customer_id, amount, payment_date, rental_id, film_id, store_id per sale."""
    p = once_per(payments, ["payment_id"]).select("payment_id", "customer_id", "amount", "payment_date", "rental_id")
    r = once_per(rentals, ["rental_id"]).select("rental_id", "inventory_id")
    i = inventory.select("inventory_id", "film_id", "store_id")
    return p.join(r, "rental_id", "inner").join(i, "inventory_id", "inner").drop("inventory_id")


def current_customers(customers: DataFrame) -> DataFrame:
    """Each customer's row with the greatest last_update (identical repeats once)."""
    return latest_per_key(customers, ["customer_id"], ["last_update"]).select(customers.columns)


def sales(t: Tables) -> DataFrame:
    """The sales of a table folder."""
    return sales_of(t.payments, t.rentals, t.inventory)


def sales_with_levels(t: Tables) -> DataFrame:
    """Sales with day of month, film rating and the paying customer's city, district and country."""
    cust = current_customers(t.customers).select("customer_id", "city", "district", "country")
    films = t.films.select("film_id", "rating")
    return (
        sales(t)
        .join(films, "film_id", "inner")
        .join(cust, "customer_id", "inner")
        .withColumn("day", F.dayofmonth("payment_date"))
    )


# ---------------------------------------------------------------------------
# Cube and grouping sets over payment month and store country.

SALES_SQL = """
WITH p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
r AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id) = 1),
sales AS (
  SELECT p.payment_id, p.customer_id, p.amount, p.payment_date, i.film_id, i.store_id
  FROM p JOIN r ON p.rental_id = r.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
),
cur AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1)
"""


def _month_country(t: Tables) -> DataFrame:
    stores = t.stores.select("store_id", "country")
    return sales(t).join(stores, "store_id", "inner").select(
        F.month("payment_date").alias("month"), "country", "amount"
    )


def revenue_cube_month_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue cube over payment month and store country, every subtotal in one pass."""
    utc(spark)
    cube = olap_cube(_month_country(Tables(spark, data_dir)), ["month", "country"], [revenue()])
    return cube.select("month", "country", F.col("grouping_id").cast("int"), "revenue")


REVENUE_CUBE_MONTH_COUNTRY_SQL = SALES_SQL + """
SELECT month(s.payment_date)::INT AS month, st.country,
       grouping(month(s.payment_date), st.country)::INT AS grouping_id,
       sum(s.amount)::DECIMAL(18,2) AS revenue
FROM sales s JOIN stores st ON st.store_id = s.store_id
GROUP BY CUBE (month(s.payment_date), st.country)
"""


def revenue_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, by month, by store country and by both, as explicit grouping sets."""
    utc(spark)
    sets = [[], ["month"], ["country"], ["month", "country"]]
    out = olap_grouping_sets(_month_country(Tables(spark, data_dir)), ["month", "country"], sets, [revenue()])
    return out.select("month", "country", F.col("grouping_id").cast("int"), "revenue")


REVENUE_GROUPING_SETS_SQL = SALES_SQL + """
SELECT month(s.payment_date)::INT AS month, st.country,
       grouping(month(s.payment_date), st.country)::INT AS grouping_id,
       sum(s.amount)::DECIMAL(18,2) AS revenue
FROM sales s JOIN stores st ON st.store_id = s.store_id
GROUP BY GROUPING SETS ((), (month(s.payment_date)), (st.country), (month(s.payment_date), st.country))
"""


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment revenue per month number, years merged; every payment counts once."""
    utc(spark)
    p = once_per(Tables(spark, data_dir).payments, ["payment_id"])
    return p.groupBy(F.month("payment_date").alias("month")).agg(revenue())


REVENUE_BY_MONTH_SQL = """
WITH p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)
SELECT month(payment_date)::INT AS month, sum(amount)::DECIMAL(18,2) AS revenue FROM p GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Slice, dice, roll-up and drill-down over (day, rating, customer place).


def revenue_day_rating_city(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top k (day, rating, customer city) cells by revenue."""
    utc(spark)
    cells = sales_with_levels(Tables(spark, data_dir)).groupBy("day", "rating", "city").agg(revenue())
    return top_k(cells, [F.desc("revenue"), "day", "rating", "city"], k)


REVENUE_DAY_RATING_CITY_SQL = SALES_SQL + """
SELECT day(s.payment_date)::INT AS day, f.rating, c.city, sum(s.amount)::DECIMAL(18,2) AS revenue
FROM sales s JOIN films f USING (film_id) JOIN cur c USING (customer_id)
GROUP BY 1, 2, 3 ORDER BY revenue DESC, day, rating, city LIMIT 20
"""


def revenue_slice_rating(spark: SparkSession, data_dir: str, rating: str = "PG-13") -> DataFrame:
    """Revenue by day and customer city for one film rating, the rating kept in the output."""
    utc(spark)
    s = sales_with_levels(Tables(spark, data_dir)).filter(F.col("rating") == rating)
    return s.groupBy("day", "rating", "city").agg(revenue())


REVENUE_SLICE_RATING_SQL = SALES_SQL + """
SELECT day(s.payment_date)::INT AS day, f.rating, c.city, sum(s.amount)::DECIMAL(18,2) AS revenue
FROM sales s JOIN films f USING (film_id) JOIN cur c USING (customer_id)
WHERE f.rating = 'PG-13' GROUP BY 1, 2, 3
"""


def top_customer_cities_by_count(customers: DataFrame, n: int) -> DataFrame:
    """The n cities with the most current customers, ties by name (a bounded, n-row result)."""
    counts = current_customers(customers).groupBy("city").agg(F.count("*").alias("n"))
    return top_k(counts, [F.desc("n"), "city"], n).select("city")


def revenue_dice(
    spark: SparkSession,
    data_dir: str,
    ratings: Sequence[str] = ("PG-13",),
    cities: Sequence[str] | None = None,
    days: Sequence[int] = (1, 15, 30),
) -> DataFrame:
    """Revenue by day, rating and city restricted to member lists on all three levels.

    Without explicit cities, the two cities with the most current customers are used.
    """
    utc(spark)
    t = Tables(spark, data_dir)
    s = sales_with_levels(t).filter(F.col("rating").isin(list(ratings)) & F.col("day").isin(list(days)))
    if cities is None:
        # Two rows at most, so the broadcast is bounded.
        s = s.join(F.broadcast(top_customer_cities_by_count(t.customers, 2)), "city", "left_semi")
    else:
        s = s.filter(F.col("city").isin(list(cities)))
    return s.groupBy("day", "rating", "city").agg(revenue())


REVENUE_DICE_SQL = SALES_SQL + """
, top_cities AS (SELECT city FROM cur GROUP BY city ORDER BY count(*) DESC, city LIMIT 2)
SELECT day(s.payment_date)::INT AS day, f.rating, c.city, sum(s.amount)::DECIMAL(18,2) AS revenue
FROM sales s JOIN films f USING (film_id) JOIN cur c USING (customer_id)
WHERE f.rating IN ('PG-13') AND day(s.payment_date) IN (1, 15, 30) AND c.city IN (SELECT city FROM top_cities)
GROUP BY 1, 2, 3
"""


def revenue_rollup_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by day, rating and customer country (rolled up from city)."""
    utc(spark)
    return sales_with_levels(Tables(spark, data_dir)).groupBy("day", "rating", "country").agg(revenue())


REVENUE_ROLLUP_COUNTRY_SQL = SALES_SQL + """
SELECT day(s.payment_date)::INT AS day, f.rating, c.country, sum(s.amount)::DECIMAL(18,2) AS revenue
FROM sales s JOIN films f USING (film_id) JOIN cur c USING (customer_id) GROUP BY 1, 2, 3
"""


def revenue_drilldown_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by day, rating and customer district (drilled down from city)."""
    utc(spark)
    return sales_with_levels(Tables(spark, data_dir)).groupBy("day", "rating", "district").agg(revenue())


REVENUE_DRILLDOWN_DISTRICT_SQL = SALES_SQL + """
SELECT day(s.payment_date)::INT AS day, f.rating, c.district, sum(s.amount)::DECIMAL(18,2) AS revenue
FROM sales s JOIN films f USING (film_id) JOIN cur c USING (customer_id) GROUP BY 1, 2, 3
"""


def revenue_movie_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by film title, customer city and payment month, ordered by month then revenue."""
    utc(spark)
    t = Tables(spark, data_dir)
    cust = current_customers(t.customers).select("customer_id", "city")
    s = sales(t).join(t.films.select("film_id", "title"), "film_id").join(cust, "customer_id")
    out = s.groupBy("title", "city", F.month("payment_date").alias("month")).agg(revenue())
    return out.orderBy("month", F.desc("revenue"), "title", "city")


REVENUE_MOVIE_CITY_MONTH_SQL = SALES_SQL + """
SELECT f.title, c.city, month(s.payment_date)::INT AS month, sum(s.amount)::DECIMAL(18,2) AS revenue
FROM sales s JOIN films f USING (film_id) JOIN cur c USING (customer_id)
GROUP BY 1, 2, 3 ORDER BY month, revenue DESC, title, city
"""


def top_movies_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k film titles that earned the most (films sharing a title form one group)."""
    utc(spark)
    t = Tables(spark, data_dir)
    s = sales(t).join(t.films.select("film_id", "title"), "film_id")
    return top_k(s.groupBy("title").agg(revenue()), [F.desc("revenue"), "title"], k)


TOP_MOVIES_BY_REVENUE_SQL = SALES_SQL + """
SELECT f.title, sum(s.amount)::DECIMAL(18,2) AS revenue FROM sales s JOIN films f USING (film_id)
GROUP BY 1 ORDER BY revenue DESC, title LIMIT 10
"""


def top_customer_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customer cities whose customers paid the most."""
    utc(spark)
    t = Tables(spark, data_dir)
    cust = current_customers(t.customers).select("customer_id", "city")
    s = sales(t).join(cust, "customer_id")
    return top_k(s.groupBy("city").agg(revenue()), [F.desc("revenue"), "city"], k)


TOP_CUSTOMER_CITIES_SQL = SALES_SQL + """
SELECT c.city, sum(s.amount)::DECIMAL(18,2) AS revenue FROM sales s JOIN cur c USING (customer_id)
GROUP BY 1 ORDER BY revenue DESC, city LIMIT 10
"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per film category; a film in two categories counts in both.

    Sales are summed per film first, so the category fan-out touches one row
    per film instead of one per payment.
    """
    utc(spark)
    t = Tables(spark, data_dir)
    per_film = sales(t).groupBy("film_id").agg(money_sum("amount").alias("amount"))
    cats = t.films.select("film_id", F.explode(F.array_distinct("categories")).alias("category"))
    return per_film.join(cats, "film_id").groupBy("category").agg(revenue("amount", "total_sales"))


SALES_BY_CATEGORY_SQL = SALES_SQL + """
, cats AS (SELECT DISTINCT film_id, unnest(categories) AS category FROM films)
SELECT category, sum(s.amount)::DECIMAL(18,2) AS total_sales FROM sales s JOIN cats USING (film_id) GROUP BY 1
"""


def store_managers(stores: DataFrame) -> DataFrame:
    """store_id with the manager's first and last name (the staff element whose id is manager_staff_id)."""
    mgr = F.filter("staff", lambda s: s["staff_id"] == F.col("manager_staff_id"))
    return stores.select(
        "store_id",
        F.element_at(mgr, 1)["first_name"].alias("manager_first_name"),
        F.element_at(mgr, 1)["last_name"].alias("manager_last_name"),
    )


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store, labelled 'city,country', with the manager's name."""
    utc(spark)
    t = Tables(spark, data_dir)
    per_store = sales(t).groupBy("store_id").agg(revenue("amount", "total_sales"))
    stores = t.stores
    label = stores.select("store_id", F.concat("city", F.lit(","), "country").alias("store")).join(
        store_managers(stores), "store_id"
    )
    return per_store.join(label, "store_id").select(
        "store_id",
        "store",
        F.concat("manager_first_name", F.lit(" "), "manager_last_name").alias("manager"),
        "total_sales",
    )


SALES_BY_STORE_SQL = SALES_SQL + """
, mgr AS (SELECT store_id, list_filter(staff, lambda x: x.staff_id = manager_staff_id)[1] AS m, city, country FROM stores)
SELECT s.store_id, mgr.city || ',' || mgr.country AS store, mgr.m.first_name || ' ' || mgr.m.last_name AS manager,
       sum(s.amount)::DECIMAL(18,2) AS total_sales
FROM sales s JOIN mgr USING (store_id) GROUP BY s.store_id, mgr.city, mgr.country, mgr.m.first_name, mgr.m.last_name
"""


def revenue_union_month_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cube's rows computed as four separate aggregates stacked together.

    Kept to compare with the one-pass forms: the input is scanned once per
    grouping instead of once in all.
    """
    utc(spark)
    sets = [[], ["month"], ["country"], ["month", "country"]]
    out = union_of_aggregates(
        _month_country(Tables(spark, data_dir)), ["month", "country"], sets, [revenue(), F.count(F.lit(1)).alias("_rows")]
    )
    return out.select("month", "country", F.col("grouping_id").cast("int"), "revenue")


REVENUE_UNION_MONTH_COUNTRY_SQL = REVENUE_CUBE_MONTH_COUNTRY_SQL
