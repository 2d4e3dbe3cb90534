"""Web-server access logs: schema on read and the usual top-k reports.

Each line is checked once against the format's regular expression and cut
into fields with native string functions, all inside whole-stage code
generation; unparsable lines are kept and flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.operators.ordering import top_k
from dimspark.session import utc
from dimspark.sources.tables import Tables

# Common Log Format: host identd user [date] "method endpoint[ protocol]" status size
LOG_LINE = r'^(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)\z'
LOG_TIME = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_access_log(df: DataFrame, col: str = "value") -> DataFrame:
    """Split log lines into typed fields; lines not in the format keep only the text and parsed_ok=false.

    The format is checked once per line with the regular expression; fields
    are then cut with plain string functions, which is exact once the shape
    is known: host, identd, user, method, endpoint and protocol hold no white
    space, the date holds no ']', and status and size are the last two words.
    The helper columns below collapse into a single projection.
    """
    cut = (
        df.select(F.col(col).alias("value"))
        .withColumn("_ok", F.col("value").rlike(LOG_LINE))
        .withColumn("_w", F.split("value", " ", 4))
        .withColumn("_rest", F.get("_w", 3))  # '[date] "request" status size'
        .withColumn("_size", F.substring_index("value", " ", -1))
        .withColumn("_status", F.substring_index(F.substring_index("value", " ", -2), " ", 1))
        .withColumn("_date", F.expr("substring(_rest, 2, instr(_rest, ']') - 2)"))
        .withColumn("_after", F.expr("substring(_rest, instr(_rest, ']') + 3)"))  # 'request" status size'
        .withColumn("_req", F.expr("substring(_after, 1, length(_after) - length(_size) - 6)"))
        .withColumn("_method", F.substring_index("_req", " ", 1))
        .withColumn("_target", F.expr("substring(_req, length(_method) + 2)"))  # 'endpoint[ protocol]'
    )

    def when_ok(c):
        return F.when(F.col("_ok"), c)

    return cut.select(
        "value",
        when_ok(F.get("_w", 0)).alias("host"),
        when_ok(F.get("_w", 1)).alias("client_identd"),
        when_ok(F.get("_w", 2)).alias("user_id"),
        when_ok(F.col("_date")).alias("date_time"),
        # An instant read with its offset, written as UTC wall time (the session zone is UTC).
        when_ok(F.try_to_timestamp(F.col("_date"), F.lit(LOG_TIME)).cast("timestamp_ntz")).alias("ts"),
        when_ok(F.col("_method")).alias("method"),
        when_ok(F.substring_index("_target", " ", 1)).alias("endpoint"),
        when_ok(F.when(F.col("_target").contains(" "), F.substring_index("_target", " ", -1))).alias("protocol"),
        when_ok(F.col("_status").try_cast("int")).alias("response_code"),
        when_ok(F.when(F.col("_size") == "-", F.lit(0).cast("bigint")).otherwise(F.col("_size").try_cast("bigint"))).alias(
            "content_size"
        ),
        F.col("_ok").alias("parsed_ok"),
    )


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log lines that parse, with their fields."""
    utc(spark)
    return parse_access_log(Tables(spark, data_dir).access_log).filter("parsed_ok")


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line with its typed fields, unparsable lines flagged."""
    utc(spark)
    return parse_access_log(Tables(spark, data_dir).access_log)


def top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Hosts that sent the most requests."""
    counts = parsed_lines(spark, data_dir).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.desc("requests"), "host"], k)


def top_endpoints(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most requested paths."""
    counts = parsed_lines(spark, data_dir).groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.desc("requests"), "endpoint"], k)


def largest_responses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k requests with the largest bodies (ties by time, endpoint, host)."""
    lines = parsed_lines(spark, data_dir).select("endpoint", "content_size", "host", "ts")
    return top_k(lines, [F.desc("content_size"), F.asc_nulls_first("ts"), "endpoint", "host"], k)


PARSED_SQL = """
WITH m AS (SELECT value, regexp_extract(value, '^(\\S+) (\\S+) (\\S+) \\[([^\\]]*)\\] "(\\S+) (\\S+)(?: (\\S+))?" (\\d{3}) (\\d+|-)$',
                  ['host', 'identd', 'usr', 'dt', 'method', 'endpoint', 'protocol', 'code', 'size']) AS g,
                  regexp_matches(value, '^(\\S+) (\\S+) (\\S+) \\[([^\\]]*)\\] "(\\S+) (\\S+)(?: (\\S+))?" (\\d{3}) (\\d+|-)$') AS ok
           FROM access_log),
p AS (SELECT value,
             CASE WHEN ok THEN g.host END AS host, CASE WHEN ok THEN g.identd END AS client_identd,
             CASE WHEN ok THEN g.usr END AS user_id, CASE WHEN ok THEN g.dt END AS date_time,
             CASE WHEN ok THEN timezone('UTC', try_strptime(g.dt, '%d/%b/%Y:%H:%M:%S %z')) END AS ts,
             CASE WHEN ok THEN g.method END AS method, CASE WHEN ok THEN g.endpoint END AS endpoint,
             CASE WHEN ok AND g.protocol <> '' THEN g.protocol END AS protocol,
             CASE WHEN ok THEN TRY_CAST(g.code AS INT) END AS response_code,
             CASE WHEN ok THEN (CASE WHEN g.size = '-' THEN 0 ELSE TRY_CAST(g.size AS BIGINT) END) END AS content_size,
             ok AS parsed_ok
      FROM m)
"""

ACCESS_LOG_PARSE_SQL = PARSED_SQL + "SELECT * FROM p"
TOP_HOSTS_SQL = PARSED_SQL + """
SELECT host, count(*) AS requests FROM p WHERE parsed_ok GROUP BY 1 ORDER BY requests DESC, host LIMIT 10
"""
TOP_ENDPOINTS_SQL = PARSED_SQL + """
SELECT endpoint, count(*) AS requests FROM p WHERE parsed_ok GROUP BY 1 ORDER BY requests DESC, endpoint LIMIT 10
"""
LARGEST_RESPONSES_SQL = PARSED_SQL + """
SELECT endpoint, content_size, host, ts FROM p WHERE parsed_ok
ORDER BY content_size DESC, ts ASC NULLS FIRST, endpoint, host LIMIT 10
"""
