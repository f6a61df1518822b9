"""Date and time column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: str | dt.date | None) -> Column:
    """A pinned reference day, or the run's current date."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def year_range(c: str | Column, year: int, op: str = "=") -> Column:
    """Rows in (``=``) or after (``>``) a calendar year.

    Written as a range on the bare column so the predicate reaches the
    parquet scan; ``year(c) = y`` would not push down.
    """
    start = F.lit(dt.date(year, 1, 1))
    end = F.lit(dt.date(year + 1, 1, 1))
    if op == "=":
        return (_c(c) >= start) & (_c(c) < end)
    if op == ">":
        return _c(c) >= end
    raise ValueError(f"unknown year comparison {op!r}")


def render_dmy(c: str | Column) -> Column:
    """Day-month-two-digit-year text, e.g. 2023-07-15 as '15-07-23'."""
    return F.date_format(_c(c), "dd-MM-yy")


def weekday_name(c: str | Column) -> Column:
    """Full English weekday name ('Monday' ... 'Sunday')."""
    return F.date_format(_c(c), "EEEE")


def age_years(c: str | Column, as_of: str | dt.date | None = None) -> Column:
    """Days from ``c`` to ``as_of`` divided by 365, as a double."""
    return F.datediff(as_of_date(as_of), _c(c)).cast("double") / F.lit(365.0)


def minute_number(ts: str | Column) -> Column:
    """Minutes since 1970 of a timestamp without time zone, by its own clock.

    ``date_trunc`` would move it through the session's zone, where an
    hour may be missing or come twice.
    """
    day = F.datediff(F.to_date(_c(ts)), F.lit("1970-01-01").cast("date")).cast("long")
    return day * 1440 + F.hour(_c(ts)) * 60 + F.minute(_c(ts))


def micros_number(ts: str | Column) -> Column:
    """Microseconds since 1970, by the timestamp's own clock like ``minute_number``."""
    return minute_number(ts) * 60_000_000 + (F.date_part(F.lit("SECOND"), _c(ts)) * 1_000_000).cast("long")


def clock12(ts: str | Column) -> Column:
    """Time of a timestamp without time zone as 'hh:mm:ssAM' or 'hh:mm:ssPM'."""
    hour, two = F.hour(_c(ts)), lambda n: F.lpad(n.cast("string"), 2, "0")
    clock = F.concat_ws(":", two((hour + 11) % 12 + 1), two(F.minute(_c(ts))), two(F.second(_c(ts)).cast("int")))
    return F.when(hour.isNotNull(), F.concat(clock, F.when(hour < 12, "AM").otherwise("PM")))


def clock12_to_24(text: str | Column) -> Column:
    """'hh:mm:ssAM' text as 'HH:mm:ss'; NULL when the text does not parse."""
    parsed = F.try_to_timestamp(_c(text), F.lit("hh:mm:ssa"))
    return F.date_format(parsed, "HH:mm:ss")


def parse_date_layouts(text: str | Column) -> Column:
    """A date from 'YYYY-MM-DD', 'YYYY-M-D' or 'DD-MM-YY' (years 2000-2099).

    NULL when the text names no valid date. Each layout is matched by
    shape first, then parsed strictly, so 31-02-24 gives NULL.
    """
    t = _c(text)
    ymd = F.try_to_date(t, "y-M-d")
    dmy = F.try_to_date(t, "dd-MM-yy")
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), ymd)
        .when(t.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}$"), dmy)
        .otherwise(F.lit(None).cast("date"))
    )
