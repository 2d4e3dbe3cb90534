"""Key expressions: trimmed integer ids and hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_id(c) -> Column:
    """Text id -> BIGINT after trimming white space; empty or non-numeric gives null, never an error."""
    return trim_ws(c).try_cast("bigint")


def md5_key(*parts) -> Column:
    """Lower-case hex MD5 of the parts written one after another; null if any part is null."""
    return F.md5(F.concat(*[F.col(p) if isinstance(p, str) else p for p in parts]))

# Characters treated as surrounding white space when ids are trimmed:
# space, tab, line feed, carriage return, vertical tab, form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def trim_ws(c) -> Column:
    """Remove surrounding white space (not only spaces)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITE_SPACE))
