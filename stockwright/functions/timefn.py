"""Time helpers.

``as_of`` is always an explicit argument: operators never read the clock.
Boundaries derived from it are computed once on the driver and enter the
plan as ``timestamp_ntz`` literals, so Catalyst folds them and pushes the
comparisons into the Parquet scan.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF


def parse_ts(value: str | datetime | None) -> datetime:
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def ts_lit(value: str | datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    dt = parse_ts(value)
    return F.lit(dt.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def days_before(as_of: str | datetime, days: float) -> datetime:
    return parse_ts(as_of) - timedelta(days=days)


def months_before(as_of: str | datetime, months: int = 1) -> datetime:
    """Calendar months back at the same time of day.

    The last day of a month maps to the last day of the target month;
    otherwise the day number is kept, capped at the target month's length
    (2024-04-30 12:00 gives 2024-03-31 12:00).
    """
    dt = parse_ts(as_of)
    y, m = dt.year, dt.month - months
    while m <= 0:
        m += 12
        y -= 1
    last_src = calendar.monthrange(dt.year, dt.month)[1]
    last_dst = calendar.monthrange(y, m)[1]
    day = last_dst if dt.day == last_src else min(dt.day, last_dst)
    return dt.replace(year=y, month=m, day=day)


def month_bounds(year: int, month: int) -> tuple[datetime, datetime]:
    start = datetime(year, month, 1)
    end = datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def dd_mon_hhmi(col: str) -> Column:
    """``DD-MON HH24:MI`` with an upper-case English month (05-DEC 14:03).

    Cut from the timestamp's text: formatting functions would shift times that the
    session's zone skips in spring.
    """
    text = F.col(col).cast("string")
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(col))
    return F.concat(F.substring(text, 9, 2), F.lit("-"), month, F.lit(" "),
                    F.substring(text, 12, 5))


def iso_seconds(col: str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` of a ``timestamp_ntz``, whatever the session zone."""
    return F.substring(F.col(col).cast("string"), 1, 19)


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970 of a ``timestamp_ntz``, whatever the session zone."""
    return (F.unix_date(F.to_date(col)).cast("long") * 86400 + F.hour(col) * 3600
            + F.minute(col) * 60 + F.second(col))


def epoch_micros(col: str) -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz``, whatever the session zone."""
    fraction = F.date_part(F.lit("SECOND"), F.col(col)) - F.second(col)
    return epoch_seconds(col) * 1_000_000 + (fraction * 1_000_000).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Fractional days from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return (epoch_seconds(end) - epoch_seconds(start)) / 86400.0
