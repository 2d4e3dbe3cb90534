"""Star-schema benchmark shapes over the order-processing tables, co-located layout,
and the row-against-columnar review comparison.

lineitem joined to orders stands in for the line-order fact; nations stand in
for cities.  Filters on dimension attributes are applied before the joins so
adaptive execution sees small dimension sides and broadcasts them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.functions.time import ts_lit
from dimspark.operators.layout import layout_bucketed
from dimspark.plans.music_jobs import read_csv, write_csv
from dimspark.operators.quality import QualityError
from dimspark.session import run_dir, utc
from dimspark.sources.tables import Tables


def ssb_discount_revenue(spark: SparkSession, data_dir: str, year: int = 1997) -> DataFrame:
    """Discount revenue for one order year, discounts 0.01-0.03, quantity under 24."""
    utc(spark)
    t = Tables(spark, data_dir)
    lo = dt.datetime(year, 1, 1)
    hi = dt.datetime(year + 1, 1, 1)
    lines = t.lineitem.filter(F.col("l_discount").between(0.01, 0.03) & (F.col("l_quantity") < 24))
    orders = t.orders.filter(
        (F.col("o_orderdate") >= ts_lit(lo)) & (F.col("o_orderdate") < ts_lit(hi))
    )
    joined = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return joined.agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("revenue"))


SSB_DISCOUNT_REVENUE_SQL = """
SELECT sum(l_extendedprice * l_discount) AS revenue FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE year(o_orderdate) = 1997 AND l_discount BETWEEN 0.01 AND 0.03 AND l_quantity < 24
"""


def ssb_brand_revenue(spark: SparkSession, data_dir: str, category: str = "STANDARD", region: str = "AMERICA") -> DataFrame:
    """Revenue by order year and brand for one part type and supplier region."""
    utc(spark)
    t = Tables(spark, data_dir)
    parts = t.part.filter(F.col("p_type") == category).select("p_partkey", "p_brand")
    regions = t.region.filter(F.col("r_name") == region).select("r_regionkey")
    suppliers = (
        t.supplier.join(t.nation, F.col("s_nationkey") == F.col("n_nationkey"))
        .join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left_semi")
        .select("s_suppkey")
    )
    # The small sides thin out the lines before the largest join.
    lines = (
        t.lineitem.join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"), "left_semi")
        .join(t.orders, F.col("l_orderkey") == F.col("o_orderkey"))
    )
    out = lines.groupBy(F.year("o_orderdate").alias("year"), F.col("p_brand").alias("brand")).agg(
        F.sum("l_extendedprice").alias("revenue")
    )
    return out.orderBy("year", "brand")


SSB_BRAND_REVENUE_SQL = """
SELECT year(o_orderdate)::INT AS year, p_brand AS brand, sum(l_extendedprice) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON p_partkey = l_partkey
JOIN supplier ON s_suppkey = l_suppkey JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
WHERE p_type = 'STANDARD' AND r_name = 'AMERICA'
GROUP BY 1, 2 ORDER BY 1, 2
"""


def ssb_city_revenue(
    spark: SparkSession, data_dir: str, places: Sequence[str] = ("NATION_1", "NATION_2"), month: str = "1997-12"
) -> DataFrame:
    """Revenue between places for one month, by customer place, supplier place and year."""
    utc(spark)
    t = Tables(spark, data_dir)
    y, m = (int(x) for x in month.split("-"))
    lo = dt.datetime(y, m, 1)
    hi = dt.datetime(y + m // 12, m % 12 + 1, 1)
    nations = t.nation.filter(F.col("n_name").isin(list(places)))
    cust = t.customer.join(nations, F.col("c_nationkey") == F.col("n_nationkey")).select(
        "c_custkey", F.col("n_name").alias("c_city")
    )
    supp = t.supplier.join(nations, F.col("s_nationkey") == F.col("n_nationkey")).select(
        "s_suppkey", F.col("n_name").alias("s_city")
    )
    orders = t.orders.filter(
        (F.col("o_orderdate") >= ts_lit(lo)) & (F.col("o_orderdate") < ts_lit(hi))
    ).join(cust, F.col("o_custkey") == F.col("c_custkey"))
    lines = t.lineitem.join(supp, F.col("l_suppkey") == F.col("s_suppkey")).join(
        orders, F.col("l_orderkey") == F.col("o_orderkey")
    )
    out = lines.groupBy("c_city", "s_city", F.year("o_orderdate").alias("year")).agg(
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")
    )
    return out.orderBy("year", F.desc("revenue"))


SSB_CITY_REVENUE_SQL = """
SELECT cn.n_name AS c_city, sn.n_name AS s_city, year(o_orderdate)::INT AS year,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON c_custkey = o_custkey
JOIN nation cn ON c_nationkey = cn.n_nationkey JOIN supplier ON s_suppkey = l_suppkey JOIN nation sn ON s_nationkey = sn.n_nationkey
WHERE cn.n_name IN ('NATION_1', 'NATION_2') AND sn.n_name IN ('NATION_1', 'NATION_2')
  AND o_orderdate >= TIMESTAMP '1997-12-01' AND o_orderdate < TIMESTAMP '1998-01-01'
GROUP BY 1, 2, 3 ORDER BY year, revenue DESC
"""


def daily_discount_revenue(lines: DataFrame, parts: DataFrame, orders: DataFrame) -> DataFrame:
    """Discount revenue per order date for lines whose part is known."""
    known = lines.join(parts.select("p_partkey"), F.col("l_partkey") == F.col("p_partkey"), "left_semi")
    joined = known.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return joined.groupBy(F.to_date("o_orderdate").alias("order_date")).agg(
        F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("revenue")
    )


def colocate_on_part(spark: SparkSession, data_dir: str, root: str, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Store lineitem and part bucketed alike on the part key, so joining them needs no shuffle."""
    t = Tables(spark, data_dir)
    lines = layout_bucketed(
        spark, t.lineitem.select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount"),
        f"{root}/lineitem_by_part", "l_partkey", buckets, ["l_partkey"],
    )
    parts = layout_bucketed(spark, t.part.select("p_partkey"), f"{root}/part_by_key", "p_partkey", buckets, ["p_partkey"])
    return lines, parts


def ssb_daily_revenue(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Discount revenue per order date for lines with a known part, joined on the
    co-location key of two tables stored bucketed by part key."""
    utc(spark)
    root = out or run_dir(spark, "ssb_daily_revenue")
    lines, parts = colocate_on_part(spark, data_dir, root)
    return daily_discount_revenue(lines, parts, Tables(spark, data_dir).orders)


def ssb_daily_revenue_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same answer from the plain (unbucketed) tables."""
    utc(spark)
    t = Tables(spark, data_dir)
    return daily_discount_revenue(t.lineitem, t.part, t.orders)


SSB_DAILY_REVENUE_SQL = """
SELECT o_orderdate::DATE AS order_date, sum(l_extendedprice * l_discount) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_partkey IN (SELECT p_partkey FROM part) GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Reviews in row-oriented text against columnar storage.

REVIEW_START = dt.date(1995, 1, 1)
REVIEW_END = dt.date(1995, 12, 31)
REVIEW_SCHEMA = "product_title STRING, review_date DATE, review_rating INT"


def reviews_of(t: Tables) -> DataFrame:
    """One review per lineitem row whose part exists: title, ship date, rating 1-5 from the quantity."""
    return t.lineitem.join(t.part, F.col("l_partkey") == F.col("p_partkey")).select(
        F.col("p_name").alias("product_title"),
        F.to_date("l_shipdate").alias("review_date"),
        (F.lit(1) + F.pmod(F.floor("l_quantity"), F.lit(5))).cast("int").alias("review_rating"),
    )


def avg_rating(reviews: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Review count and mean rating per title within an inclusive date range."""
    in_range = reviews.filter(F.col("review_date").between(F.lit(start), F.lit(end)))
    return in_range.groupBy("product_title").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_rating").cast("double").alias("avg_rating")
    )


def store_reviews(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the reviews once as delimited text (row storage) and once as
    compressed Parquet (columnar); return both read back.  Titles keep spaces at their edges."""
    reviews = reviews_of(Tables(spark, data_dir))
    reviews.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/reviews_columnar")
    columnar = spark.read.parquet(f"{root}/reviews_columnar")
    write_csv(columnar, f"{root}/reviews_text")
    return read_csv(spark, f"{root}/reviews_text", REVIEW_SCHEMA), columnar


def avg_rating_by_product(
    spark: SparkSession, data_dir: str, start: dt.date = REVIEW_START, end: dt.date = REVIEW_END, out: str | None = None
) -> DataFrame:
    """Average rating per product title in an inclusive date range, from the columnar copy.

    The text copy must give the same answer; a difference is an error.
    """
    utc(spark)
    root = out or run_dir(spark, "avg_rating_by_product")
    from_text, answer = (avg_rating(copy, start, end) for copy in store_reviews(spark, data_dir, root))
    both = answer.unionByName(from_text).groupBy(*answer.columns).agg(F.count(F.lit(1)).alias("copies"))
    if both.where("copies != 2").limit(1).count():
        raise QualityError("text and columnar reviews give different ratings")
    return answer


AVG_RATING_BY_PRODUCT_SQL = """
SELECT p_name AS product_title, count(*) AS reviews, avg(1 + (floor(l_quantity)::BIGINT % 5))::DOUBLE AS avg_rating
FROM lineitem JOIN part ON p_partkey = l_partkey
WHERE l_shipdate::DATE BETWEEN DATE '1995-01-01' AND DATE '1995-12-31' GROUP BY 1
"""
