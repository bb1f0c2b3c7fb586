"""Month handling.

Reports group by a ``month_start`` date (the first day of the month) and only
format it as text at the very end, so that grouping and joining use a compact
date key instead of a string built for every sale line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'M YYYY' or 'MM YYYY': a month number of one or two digits, one blank and a
# four-digit year, as the penetration source writes its months.
MONTH_TEXT_PATTERN = r"^([0-9]{1,2}) ([0-9]{4})$"
# 'YYYYMM', as the objectives source writes its months.
MONTH_KEY_PATTERN = r"^([0-9]{4})([0-9]{2})$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_of(d), "month")


def month_end(d: Column | str) -> Column:
    """Last day of the month of a date."""
    return F.last_day(col_of(d))


def month_label(d: Column | str) -> Column:
    """The month written as 'YYYY Month' in English, e.g. '2017 March'."""
    return F.date_format(col_of(d), "yyyy MMMM")


def month_key(d: Column | str) -> Column:
    """The month written as 'YYYYMM', e.g. '201703'."""
    return F.date_format(col_of(d), "yyyyMM")


def _first_of_month(year: Column, month: Column, valid: Column) -> Column:
    ok = valid & (month >= 1) & (month <= 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def parse_month_text(text: Column | str) -> Column:
    """First day of a month written 'M YYYY' or 'MM YYYY'; NULL otherwise."""
    t = col_of(text)
    ok = t.rlike(MONTH_TEXT_PATTERN)
    month = F.regexp_extract(t, MONTH_TEXT_PATTERN, 1).try_cast("int")
    year = F.regexp_extract(t, MONTH_TEXT_PATTERN, 2).try_cast("int")
    return _first_of_month(year, month, F.coalesce(ok, F.lit(False)))


def parse_month_key(text: Column | str) -> Column:
    """First day of a month written 'YYYYMM'; NULL when it names no month."""
    t = col_of(text)
    ok = t.rlike(MONTH_KEY_PATTERN)
    year = F.regexp_extract(t, MONTH_KEY_PATTERN, 1).try_cast("int")
    month = F.regexp_extract(t, MONTH_KEY_PATTERN, 2).try_cast("int")
    return _first_of_month(year, month, F.coalesce(ok, F.lit(False)))


def utc_wall_clock(ts: Column | str, session_tz: str) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ.

    Casting a timestamp to TIMESTAMP_NTZ keeps its wall clock in the session
    zone; converting that from the session zone to UTC makes every later
    comparison (load day, month close) independent of the session zone.
    """
    local = col_of(ts).cast("timestamp_ntz")
    if session_tz.upper() in ("UTC", "Z", "+00:00", "ETC/UTC", "GMT"):
        return local
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), local)


def midnight(d: Column | str) -> Column:
    """00:00 of a date, as TIMESTAMP_NTZ (to compare with UTC wall clocks)."""
    return col_of(d).cast("timestamp_ntz")
