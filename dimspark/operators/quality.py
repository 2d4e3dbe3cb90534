"""Data-quality checks.

Every check yields rows (table_name, check_name, observed, passed).  The checks
are aggregates evaluated on the cluster; only the small report reaches the
driver, and only when the caller asks for a gate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REPORT_COLUMNS = ["table_name", "check_name", "observed", "passed"]


class QualityError(RuntimeError):
    """Raised by `quality_gate` when a check fails."""


def _row(table: str, check: str, observed: Column, passed: Callable[[Column], Column]) -> list[Column]:
    obs = observed.cast("long")
    return [F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), obs.alias("observed"), passed(obs).alias("passed")]


def positive(c: Column) -> Column:
    """Pass rule: the observed value is above zero."""
    return c > 0


def zero(c: Column) -> Column:
    """Pass rule: the observed value is zero."""
    return c == 0


def check_has_rows(df: DataFrame, table: str) -> DataFrame:
    """'row_count': number of rows, passed when > 0."""
    return df.agg(F.count(F.lit(1)).alias("n")).select(*_row(table, "row_count", F.col("n"), positive))


def check_unique(df: DataFrame, table: str, keys: Sequence[str], check: str = "duplicate_keys") -> DataFrame:
    """Number of key values held by more than one row (not surplus rows), passed when 0.

    Rows whose key is null are not counted here; `check_not_null` covers them.
    """
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    dup = df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return dup.agg(F.count(F.lit(1)).alias("d")).select(*_row(table, check, F.col("d"), zero))


def check_not_null(df: DataFrame, table: str, cols: Sequence[str], check: str = "null_keys") -> DataFrame:
    """Rows where any of `cols` is null, passed when 0."""
    anynull = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.agg(F.count_if(anynull).alias("n")).select(*_row(table, check, F.col("n"), zero))


def check_foreign_key(child: DataFrame, parent: DataFrame, table: str, check: str, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null key is absent from the parent; null keys pass."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    orphans = child.filter(F.col(child_key).isNotNull()).join(keys, F.col(child_key) == F.col("_pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("n")).select(*_row(table, check, F.col("n"), zero))


def check_domain(df: DataFrame, table: str, rules: dict[tuple[str, str], Column]) -> DataFrame:
    """One row per (column, check): rows that break the rule, passed when 0.  Null breaks none.

    All rules of a table are counted in one pass.
    """
    counts = df.agg(*[F.count_if(~F.coalesce(rule, F.lit(True))).alias(f"_{i}") for i, rule in enumerate(rules.values())])
    rows = [F.struct(F.lit(column).alias("column"), F.lit(check).alias("check"), F.col(f"_{i}").alias("n")) for i, (column, check) in enumerate(rules)]
    return counts.select(F.explode(F.array(*rows)).alias("_rule")).select(
        F.lit(table).alias("table_name"),
        F.col("_rule.column").alias("column_name"),
        F.col("_rule.check").alias("check_name"),
        F.col("_rule.n").alias("observed"),
        (F.col("_rule.n") == 0).alias("passed"),
    )


def union_reports(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack report parts into one report."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def quality_gate(report: DataFrame, on_fail: str = "raise") -> list:
    """Collect the (small) report; raise QualityError when a check failed and on_fail='raise'."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed and on_fail == "raise":
        names = ", ".join(f"{r['table_name']}.{r['check_name']}={r['observed']}" for r in failed)
        raise QualityError(f"data quality checks failed: {names}")
    return rows


def check_schema(df: DataFrame, table: str, declared: str) -> None:
    """Raise QualityError unless `df` has the declared columns, in any order, with the declared types."""
    found, wanted = ({f.name: f.dataType.simpleString() for f in schema.fields} for schema in (df.schema, StructType.fromDDL(declared)))
    wrong = [f"{c} is {found.get(c, 'missing')}, not {wanted.get(c, 'declared')}" for c in {**wanted, **found} if found.get(c) != wanted.get(c)]
    if wrong:
        raise QualityError(f"table {table}: {'; '.join(wrong)}")


def _stack(agg: DataFrame, table: str, rows: list[tuple[str, str, Callable[[Column], Column]]]) -> DataFrame:
    """Turn one aggregate row into report rows: (check name, aggregate column, pass rule).

    The aggregate is evaluated once, however many rows are made of it."""
    made = F.array(*[F.struct(*_row(table, check, F.col(col), rule)) for check, col, rule in rows])
    return agg.select(F.explode(made).alias("_made")).select("_made.*")


def check_rows_and_nulls(df: DataFrame, table: str, keys: Sequence[str], null_check: str = "null_keys") -> DataFrame:
    """'row_count' (passed when > 0) and rows with a null in `keys` (passed when 0), from one scan."""
    anynull = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in keys])
    agg = df.agg(F.count(F.lit(1)).alias("_n"), F.count_if(anynull).alias("_nulls"))
    return _stack(agg, table, [("row_count", "_n", positive), (null_check, "_nulls", zero)])


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The number of rows, `_n`, of every key value, the null ones too."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def check_key_counts(counts: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """'row_count', 'null_keys' and 'duplicate_keys' of a table, all from its `key_counts`."""
    anynull = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    agg = counts.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(anynull, F.col("_n"))), F.lit(0)).alias("_nulls"),
        F.count_if(~anynull & (F.col("_n") > 1)).alias("_repeated"),
    )
    return _stack(agg, table, [("row_count", "_rows", positive), ("null_keys", "_nulls", zero), ("duplicate_keys", "_repeated", zero)])


def check_foreign_keys(child: DataFrame, table: str, refs: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Orphan counts for several references of one child table.

    refs: (check name, child key, parent table, parent key).  Rows are counted per
    non-null key first, so frequent and missing keys cost one row per task; an
    orphan is a row whose key has no parent.
    """
    parts = []
    for check, key, parent, parent_key in refs:
        uses = child.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_uses"))
        orphans = uses.join(parent.select(F.col(parent_key).alias("_key")), "_key", "left_anti")
        total = orphans.agg(F.coalesce(F.sum("_uses"), F.lit(0)).alias("_orphans"))
        parts.append(_stack(total, table, [(check, "_orphans", zero)]))
    return union_reports(parts)


def sql_check(spark, tables: Sequence[str], sql: str, expect: Callable[[Column], Column], check: str) -> DataFrame:
    """Run a templated scalar query once per table and judge its value.

    `sql` names its table as IDENTIFIER(:table), for example
    "SELECT count(*) FROM IDENTIFIER(:table)"; `expect` turns the value into
    the pass flag, e.g. `positive`.
    """
    parts = []
    for t in tables:
        value = spark.sql(sql, args={"table": t})
        parts.append(value.select(*_row(t, check, F.col(value.columns[0]), expect)))
    return union_reports(parts)
