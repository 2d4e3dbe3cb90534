"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


class Approx(float):
    """A float that sorts by 6 significant digits and compares with a relative tolerance."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"{float(self):.6g}"


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return Approx(v)
    if isinstance(v, decimal.Decimal):
        return Approx(float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_key(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


# DuckDB type names and the Spark type each should arrive as.
SPARK_TYPE_OF = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "SMALLINT": "smallint",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
}


def duck_types(data_dir: str, sql: str) -> list[str]:
    types = [str(t) for t in duck(data_dir).sql(sql).types]
    return [SPARK_TYPE_OF.get(t, t.lower().replace(" ", "")) for t in types]


def assert_same(df, data_dir: str, sql: str, drop: tuple[str, ...] = ()):
    names, expected = duck_rows(data_dir, sql)
    cols = [c for c in df.columns if c not in drop]
    assert cols == [n for n in names if n not in drop], (cols, names)
    spark_types = [t for c, t in df.dtypes if c not in drop]
    sql_types = [t for n, t in zip(names, duck_types(data_dir, sql)) if n not in drop]
    assert spark_types == sql_types, list(zip(cols, spark_types, sql_types))
    keep = [i for i, n in enumerate(names) if n not in drop]
    got = spark_rows(df.select(*cols))
    exp = [tuple(r[i] for i in keep) for r in expected]
    g, e = rows_key(got), rows_key(exp)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"first difference: spark {a} != duckdb {b}"
