"""Time expressions.  Stored times are zone-less and mean UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
SAS_EPOCH = "DATE'1960-01-01'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal: the wall-clock value as given, whatever the zones of
    the Python process or the session (a plain `lit(datetime)` is zoned)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_ms_to_ts(c, precision: str = "ms") -> Column:
    """Epoch milliseconds -> TIMESTAMP_NTZ in UTC, independent of the session zone.

    precision='ms' keeps milliseconds; 's' cuts to whole seconds.
    """
    ms = _col(c)
    if precision == "s":
        ms = F.floor(ms / 1000) * 1000
    elif precision != "ms":
        raise ValueError(f"precision must be 'ms' or 's', not {precision!r}")
    return F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))


def date_parts(c, prefix: str = "") -> dict[str, Column]:
    """Hour, day, ISO week, month, quarter and calendar year of a time or date."""
    t = _col(c)
    return {
        f"{prefix}hour": F.hour(t),
        f"{prefix}day": F.dayofmonth(t),
        f"{prefix}week": F.weekofyear(t),
        f"{prefix}month": F.month(t),
        f"{prefix}quarter": F.quarter(t),
        f"{prefix}year": F.year(t),
    }


def weekday_label(c, style: str = "name") -> Column:
    """Weekday as 'Sunday' (name), 'SUNDAY   ' (padded upper) or 0-6 from Sunday (number)."""
    t = _col(c)
    if style == "name":
        return F.date_format(t, "EEEE")
    if style == "padded":
        return F.rpad(F.upper(F.date_format(t, "EEEE")), 9, " ")
    if style == "number":
        return F.dayofweek(t) - 1
    raise ValueError(f"unknown weekday style {style!r}")


def is_weekend(c) -> Column:
    """True on Saturday and Sunday (ISO days 6 and 7)."""
    return F.weekday(_col(c)) >= 5


def date_key(c) -> Column:
    """Calendar date as the integer yyyyMMdd."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def days_since_1960(c) -> Column:
    """A day offset from 1960-01-01 (often typed DOUBLE) -> DATE; null stays null."""
    return F.date_add(F.expr(SAS_EPOCH), _col(c).try_cast("int"))


def month_bounds(as_of, months_back: int) -> tuple[Column, Column]:
    """[first day, first day of next month) of the calendar month `months_back` before `as_of`."""
    first = F.add_months(F.trunc(F.to_date(_col(as_of)), "month"), -months_back)
    return first, F.add_months(first, 1)


def whole_days_between(start, end) -> Column:
    """Whole days elapsed from `start` to `end`, truncated toward zero (no time zone involved)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def overdue_days(start, end, allowed_days) -> Column:
    """Whole days between start and end beyond an allowed number of days, never negative."""
    return F.greatest(whole_days_between(start, end) - _col(allowed_days), F.lit(0))


def micros_of(c) -> Column:
    """Microseconds from 1970-01-01 to a zone-less time, as an integer."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(c))


def week_start(c) -> Column:
    """The Monday on or before a time or date."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.weekday(d))
