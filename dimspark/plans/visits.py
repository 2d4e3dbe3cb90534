"""Border arrivals: code lists parsed from the label text, cleaning, the partitioned
fact, the stored star and its validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.functions.time import days_since_1960
from dimspark.operators.dedup import first_per_key, once_per
from dimspark.operators.loading import sink_parquet
from dimspark.operators.quality import check_has_rows, check_rows_and_nulls, check_unique, quality_gate, union_reports
from dimspark.operators.sequences import running_sums
from dimspark.session import ensure_checkpoint_dir, run_dir, utc
from dimspark.sources.tables import Tables

# Section headers of the label text and the list each one feeds.
SECTION_LISTS = {"i94cntyl": "country", "$i94prtl": "port", "i94model": "mode", "i94addrl": "region"}
# Labels marking a code that must not be used.
PLACEHOLDER_PREFIXES = ["INVALID", "No Country Code", "No PORT Code", "Collapsed"]
PLACEHOLDER_LABELS = ["All Other Codes"]

VALUE_HEADER = r"^\s*value\s+(\S+)"
VISA_HEADER = r"^\s*/\*\s*I94VISA"
QUOTED = r"'(?:[^']|'')*'"
ENTRY = r"^\s*'?([^'=\s]+)'?\s*=\s*'((?:[^']|'')*)'"
VISA_ENTRY = r"^\s*(\d+)\s*=\s*(.*?)\s*$"
LINE_BLOCK = 256


def _sections(lines: DataFrame, kinds: dict[str, tuple]) -> dict[str, DataFrame]:
    """For each kind of section, the lines inside it.

    A section of a kind opens at a line matching its start condition and
    closes at the first line at or after it matching its end condition.
    Member lines (the opening line excluded) get `_head`, the opening line.

    Section numbers and end counts are running counts over line_no, computed
    for all kinds in one block-wise pass so no single task holds the text.
    """
    flags = {}
    for kind, (start, end) in kinds.items():
        flags[f"{kind}_s"] = start.cast("int")
        flags[f"{kind}_e"] = end.cast("int")
    marked = lines.withColumns(flags)
    marked = running_sums(
        marked, [], "line_no", {f"{k}_{x}_n": F.col(f"{k}_{x}") for k in kinds for x in ("s", "e")}, "up_to", LINE_BLOCK
    )
    out = {}
    for kind in kinds:
        sec, ends = F.col(f"{kind}_s_n"), F.col(f"{kind}_e_n") - F.col(f"{kind}_e")
        rows = marked.select("line_no", "line", sec.alias("_sec"), ends.alias("_ends_before"), F.col(f"{kind}_s").alias("_s"))
        heads = rows.filter(F.col("_s") == 1).select(
            F.col("_sec").alias("_hsec"), F.col("_ends_before").alias("_head_ends"),
            F.col("line_no").alias("_head_line"), F.col("line").alias("_head"),
        )
        inside = rows.join(heads, F.col("_sec") == F.col("_hsec"))
        inside = inside.filter((F.col("_ends_before") == F.col("_head_ends")) & (F.col("line_no") > F.col("_head_line")))
        out[kind] = inside.select("line_no", "line", "_head")
    return out


def _label(raw) -> F.Column:
    unq = F.replace(raw, F.lit("''"), F.lit("'"))
    return F.regexp_replace(unq, r"^\s+|\s+$", "")


def _valid(label) -> F.Column:
    bad = F.lit(False)
    for p in PLACEHOLDER_PREFIXES:
        bad = bad | label.startswith(p)
    return ~(bad | label.isin(PLACEHOLDER_LABELS))


def code_lists(visit_codes: DataFrame) -> DataFrame:
    """(list_name, code, label, valid) from the label text."""
    lines = visit_codes.select("line_no", "line")
    header = F.regexp_extract("line", VALUE_HEADER, 1)
    ends_value = F.regexp_replace("line", QUOTED, "").contains(";")
    parts = _sections(
        lines,
        {
            "value": (header != "", ends_value),
            "visa": (F.col("line").rlike(VISA_HEADER), F.col("line").contains("*/")),
        },
    )
    values = parts["value"]
    names = F.create_map(*[x for k, v in SECTION_LISTS.items() for x in (F.lit(k), F.lit(v))])
    entries = values.select(
        F.element_at(names, F.regexp_extract("_head", VALUE_HEADER, 1)).alias("list_name"),
        "line_no",
        F.regexp_extract("line", ENTRY, 1).alias("code"),
        F.regexp_extract("line", ENTRY, 2).alias("raw"),
        F.col("line").rlike(ENTRY).alias("ok"),
    ).filter(F.col("ok") & F.col("list_name").isNotNull())

    visas = parts["visa"].filter(F.col("line").rlike(VISA_ENTRY)).select(
        F.lit("visa").alias("list_name"),
        "line_no",
        F.regexp_extract("line", VISA_ENTRY, 1).alias("code"),
        F.regexp_extract("line", VISA_ENTRY, 2).alias("raw"),
    )
    both = entries.drop("ok").unionByName(visas).withColumn("label", _label(F.col("raw")))
    # A code listed twice keeps its first entry.
    one = first_per_key(both, ["list_name", "code"], ["line_no"], payload=["label"])
    return one.select("list_name", "code", "label", _valid(F.col("label")).alias("valid"))


def visit_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, port, mode, region and visa code lists parsed from the label text, placeholders flagged."""
    return code_lists(Tables(spark, data_dir).visit_codes)


def valid_codes(lists: DataFrame, name: str) -> DataFrame:
    """The usable (code, label) entries of one list."""
    return lists.filter((F.col("list_name") == name) & F.col("valid")).select("code", "label")


def clean_visits_of(visits: DataFrame, lists: DataFrame) -> DataFrame:
    """Decode raw arrivals (once per cicid) and keep those whose country, port,
    region and visa codes are all valid.  Repeats are copies, so they are removed from
    the valid ones only.  Code lists are small; adaptive
    execution broadcasts them when their measured size allows."""
    countries = valid_codes(lists, "country").select(F.col("code").try_cast("int").alias("_c"))
    ports = valid_codes(lists, "port").select(F.col("code").alias("_p"))
    regions = valid_codes(lists, "region").select(F.col("code").alias("_r"))
    visas = valid_codes(lists, "visa").select(F.col("code").try_cast("int").alias("_v"))
    typed = visits.select(
        "cicid",
        F.col("cicid").try_cast("bigint").alias("id"),
        F.col("i94cit").try_cast("int").alias("country_citizenship"),
        F.col("i94res").try_cast("int").alias("country_residence"),
        F.col("i94bir").try_cast("int").alias("age"),
        F.col("i94visa").try_cast("int").alias("visa"),
        days_since_1960("arrdate").alias("arrival_date"),
        days_since_1960("depdate").alias("departure_date"),
        F.col("i94port").alias("port"),
        F.col("i94addr").alias("state"),
        "gender",
        "airline",
    )
    valid = (
        typed.join(countries, F.col("country_citizenship") == F.col("_c"), "left_semi")
        .join(countries, F.col("country_residence") == F.col("_c"), "left_semi")
        .join(ports, F.col("port") == F.col("_p"), "left_semi")
        .join(regions, F.col("state") == F.col("_r"), "left_semi")
        .join(visas, F.col("visa") == F.col("_v"), "left_semi")
    )
    return once_per(valid, ["cicid"]).drop("cicid")


def stored_code_lists(spark: SparkSession, visit_codes: DataFrame) -> DataFrame:
    """Parse the code lists once and checkpoint them to the shared folder: the small
    result feeds five joins, and the parse should not run once per join."""
    ensure_checkpoint_dir(spark)
    return code_lists(visit_codes).checkpoint(eager=True)


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals decoded and kept only when all their codes are valid."""
    t = Tables(spark, data_dir)
    return clean_visits_of(t.border_visits, stored_code_lists(spark, t.visit_codes))


def with_arrival_parts(df: DataFrame) -> DataFrame:
    """Add arrival year, month and day (the fact's partition columns)."""
    return df.withColumns(
        {
            "arrival_year": F.year("arrival_date"),
            "arrival_month": F.month("arrival_date"),
            "arrival_day": F.dayofmonth("arrival_date"),
        }
    )


FACT_PARTITIONS = ["arrival_year", "arrival_month", "arrival_day"]
FACT_COLUMNS = [
    "id", "country_citizenship", "country_residence", "age", "visa", "arrival_date", "departure_date",
    "port", "state", "gender", "airline", "arrival_year", "arrival_month", "arrival_day",
]


def visits_fact(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned arrivals stored partitioned by arrival year, month and day; read back."""
    path = out or f"{run_dir(spark, 'visits_fact')}/visits"
    sink_parquet(with_arrival_parts(clean_visits(spark, data_dir)), path, FACT_PARTITIONS)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def build_visits_star(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write the country, state and visa lists and the partitioned fact under `root`."""
    t = Tables(spark, data_dir)
    lists = stored_code_lists(spark, t.visit_codes)
    sink_parquet(
        valid_codes(lists, "country").select(F.col("code").try_cast("int").alias("country_code"), F.col("label").alias("country_name")),
        f"{root}/countries",
    )
    sink_parquet(valid_codes(lists, "region").select("code", F.col("label").alias("name")), f"{root}/states")
    sink_parquet(valid_codes(lists, "visa").select(F.col("code").try_cast("int").alias("id"), F.col("label").alias("visa")), f"{root}/visas")
    sink_parquet(with_arrival_parts(clean_visits_of(t.border_visits, lists)), f"{root}/visits", FACT_PARTITIONS)


REQUIRED_FACT_COLUMNS = ["id", "country_citizenship", "country_residence", "visa", "arrival_date", "port", "state"]
STAR_TABLES = ["countries", "states", "visas", "visits"]


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Checks on the tables as stored under `root`."""
    stored = {n: spark.read.parquet(f"{root}/{n}") for n in STAR_TABLES}
    parts = [check_has_rows(stored[n], n) for n in STAR_TABLES if n != "visits"]
    parts.append(check_rows_and_nulls(stored["visits"], "visits", REQUIRED_FACT_COLUMNS, null_check="null_required"))
    parts.append(check_unique(stored["visits"], "visits", ["id"], check="duplicate_ids"))
    return union_reports(parts)


def visits_star(spark: SparkSession, data_dir: str, out: str | None = None, on_fail: str = "raise") -> DataFrame:
    """Parse code lists, clean visits, store the code-list dimensions and the partitioned
    fact, validate what was stored; return (table_name, rows)."""
    utc(spark)
    root = out or run_dir(spark, "visits_star")
    build_visits_star(spark, data_dir, root)
    quality_gate(validation_report(spark, root), on_fail)
    counts = [
        spark.read.parquet(f"{root}/{n}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n in STAR_TABLES
    ]
    return union_reports(counts)


def visits_validation(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the arrivals star and return the validation report read from storage."""
    utc(spark)
    root = out or run_dir(spark, "visits_validation")
    build_visits_star(spark, data_dir, root)
    return validation_report(spark, root)


CODE_LISTS_SQL = """
WITH l AS (SELECT line_no, line,
                  regexp_extract(line, '^\\s*value\\s+(\\S+)', 1) AS hdr,
                  regexp_replace(line, '''(?:[^'']|'''')*''', '', 'g') LIKE '%;%' AS is_end,
                  regexp_matches(line, '^\\s*/\\*\\s*I94VISA') AS visa_hdr,
                  line LIKE '%*/%' AS visa_end
           FROM visit_codes),
c AS (SELECT *, sum((hdr <> '')::INT) OVER (ORDER BY line_no) AS sec,
             sum(is_end::INT) OVER (ORDER BY line_no) - is_end::INT AS ends_before,
             sum(visa_hdr::INT) OVER (ORDER BY line_no) AS vsec,
             sum(visa_end::INT) OVER (ORDER BY line_no) - visa_end::INT AS vends_before FROM l),
h AS (SELECT sec, hdr, ends_before AS h_ends, line_no AS h_line FROM c WHERE hdr <> ''),
vh AS (SELECT vsec, vends_before AS h_ends, line_no AS h_line FROM c WHERE visa_hdr),
e AS (
  SELECT CASE h.hdr WHEN 'i94cntyl' THEN 'country' WHEN '$i94prtl' THEN 'port' WHEN 'i94model' THEN 'mode'
                    WHEN 'i94addrl' THEN 'region' END AS list_name, c.line_no,
         regexp_extract(c.line, '^\\s*''?([^''=\\s]+)''?\\s*=\\s*''((?:[^'']|'''')*)''', 1) AS code,
         regexp_extract(c.line, '^\\s*''?([^''=\\s]+)''?\\s*=\\s*''((?:[^'']|'''')*)''', 2) AS raw
  FROM c JOIN h ON c.sec = h.sec
  WHERE c.ends_before = h.h_ends AND c.line_no > h.h_line
    AND regexp_matches(c.line, '^\\s*''?([^''=\\s]+)''?\\s*=\\s*''((?:[^'']|'''')*)''')
  UNION ALL
  SELECT 'visa', c.line_no, regexp_extract(c.line, '^\\s*(\\d+)\\s*=\\s*(.*?)\\s*$', 1),
         regexp_extract(c.line, '^\\s*(\\d+)\\s*=\\s*(.*?)\\s*$', 2)
  FROM c JOIN vh ON c.vsec = vh.vsec
  WHERE c.vends_before = vh.h_ends AND c.line_no > vh.h_line AND regexp_matches(c.line, '^\\s*(\\d+)\\s*=\\s*(.*?)\\s*$')
),
f AS (SELECT list_name, code, regexp_replace(replace(raw, '''''', ''''), '^\\s+|\\s+$', '', 'g') AS label FROM e
      WHERE list_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY list_name, code ORDER BY line_no) = 1)
SELECT list_name, code, label,
       NOT (label LIKE 'INVALID%' OR label LIKE 'No Country Code%' OR label LIKE 'No PORT Code%'
            OR label LIKE 'Collapsed%' OR label = 'All Other Codes') AS valid
FROM f
"""

VISIT_CODE_LISTS_SQL = CODE_LISTS_SQL

CLEAN_VISITS_SQL = (
    "WITH codes AS (" + CODE_LISTS_SQL + """),
ok AS (SELECT * FROM codes WHERE valid),
v AS (SELECT * FROM border_visits QUALIFY row_number() OVER (PARTITION BY cicid) = 1)
SELECT trunc(cicid)::BIGINT AS id, trunc(i94cit)::INT AS country_citizenship, trunc(i94res)::INT AS country_residence,
       trunc(i94bir)::INT AS age, trunc(i94visa)::INT AS visa, DATE '1960-01-01' + trunc(arrdate)::INT AS arrival_date,
       DATE '1960-01-01' + trunc(depdate)::INT AS departure_date,
       i94port AS port, i94addr AS state, gender, airline
FROM v
WHERE trunc(i94cit)::INT IN (SELECT TRY_CAST(code AS INT) FROM ok WHERE list_name = 'country')
  AND trunc(i94res)::INT IN (SELECT TRY_CAST(code AS INT) FROM ok WHERE list_name = 'country')
  AND i94port IN (SELECT code FROM ok WHERE list_name = 'port')
  AND i94addr IN (SELECT code FROM ok WHERE list_name = 'region')
  AND trunc(i94visa)::INT IN (SELECT TRY_CAST(code AS INT) FROM ok WHERE list_name = 'visa')
"""
)

VISITS_FACT_SQL = (
    "WITH cv AS (" + CLEAN_VISITS_SQL + ")\n"
    "SELECT *, year(arrival_date)::INT AS arrival_year, month(arrival_date)::INT AS arrival_month, "
    "day(arrival_date)::INT AS arrival_day FROM cv"
)

VISITS_STAR_SQL = (
    "WITH codes AS (" + CODE_LISTS_SQL + "), cv AS (" + CLEAN_VISITS_SQL + ")\n"
    "SELECT 'countries' AS table_name, count(*) AS rows FROM codes WHERE valid AND list_name = 'country'\n"
    "UNION ALL SELECT 'states', count(*) FROM codes WHERE valid AND list_name = 'region'\n"
    "UNION ALL SELECT 'visas', count(*) FROM codes WHERE valid AND list_name = 'visa'\n"
    "UNION ALL SELECT 'visits', count(*) FROM cv"
)

VISITS_VALIDATION_SQL = (
    "WITH s AS (" + VISITS_STAR_SQL + "), cv AS (" + CLEAN_VISITS_SQL + ")\n"
    "SELECT table_name, 'row_count' AS check_name, rows AS observed, rows > 0 AS passed FROM s\n"
    "UNION ALL SELECT 'visits', 'duplicate_ids', count(*), count(*) = 0 FROM\n"
    "  (SELECT id FROM cv WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)\n"
    "UNION ALL SELECT 'visits', 'null_required', count(*), count(*) = 0 FROM cv\n"
    "  WHERE id IS NULL OR country_citizenship IS NULL OR country_residence IS NULL OR visa IS NULL\n"
    "     OR arrival_date IS NULL OR port IS NULL OR state IS NULL"
)


def arrivals_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned arrivals per citizenship country (code and name) and arrival month."""
    t = Tables(spark, data_dir)
    lists = stored_code_lists(spark, t.visit_codes)
    names = valid_codes(lists, "country").select(
        F.col("code").try_cast("int").alias("country_citizenship"), F.col("label").alias("country_name")
    )
    visits = clean_visits_of(t.border_visits, lists)
    return (
        visits.join(names, "country_citizenship")
        .groupBy(
            "country_citizenship",
            "country_name",
            F.year("arrival_date").alias("arrival_year"),
            F.month("arrival_date").alias("arrival_month"),
        )
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


ARRIVALS_BY_COUNTRY_MONTH_SQL = (
    "WITH codes AS (" + CODE_LISTS_SQL + "), cv AS (" + CLEAN_VISITS_SQL + ")\n"
    "SELECT cv.country_citizenship, c.label AS country_name, year(arrival_date)::INT AS arrival_year,\n"
    "       month(arrival_date)::INT AS arrival_month, count(*) AS arrivals\n"
    "FROM cv JOIN codes c ON c.list_name = 'country' AND c.valid AND TRY_CAST(c.code AS INT) = cv.country_citizenship\n"
    "GROUP BY 1, 2, 3, 4"
)
