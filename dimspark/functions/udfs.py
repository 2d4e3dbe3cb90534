"""The user-defined function surface.

The library's own jobs use built-in expressions only.  These helpers are for
callers who bring Python logic: they choose the Arrow-batched paths
(`useArrow=True` UDFs, pandas UDFs, `mapInPandas`) so rows cross into Python in
columnar batches rather than one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def udf_scalar(fn: Callable, return_type: str = "string"):
    """A Python column function, Arrow-batched.  Untyped functions return strings."""
    return F.udf(fn, return_type, useArrow=True)


def pandas_scalar(fn: Callable[[pd.Series], pd.Series], return_type: str):
    """A vectorised column function over pandas Series."""
    return F.pandas_udf(fn, return_type)


def udf_map(fn: Callable[[str], dict], value_type: str = "string"):
    """A Python function returning a map (string keys)."""
    return F.udf(fn, f"map<string,{value_type}>", useArrow=True)


def udf_register(spark: SparkSession, name: str, fn: Callable, return_type: str = "string") -> None:
    """Make a Python function callable from SQL under `name`."""
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a pandas function to every batch of rows of every partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A scalar function defined in SQL, e.g. ('last_day_of', 'ts TIMESTAMP', 'DATE', 'last_day(ts)')."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def sql_table_function(spark: SparkSession, name: str, params: str, columns: str, query: str) -> None:
    """A parameterised set-returning function defined in SQL."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS TABLE ({columns}) RETURN {query}")


def group_concat(col: str, distinct: bool = False, sep: str = ", ") -> Column:
    """Aggregate joining non-null strings in code-point order; all-null (or no rows) gives null."""
    values = F.collect_set(col) if distinct else F.collect_list(col)
    joined = F.array_join(F.array_sort(values), sep)
    return F.when(F.size(values) > 0, joined)
