"""Date and time column expressions for the report calendar.

Week numbering follows the reports' own conventions, not ISO weeks:
``week_of_year`` counts 7-day blocks from 1 January, ``week_of_month`` is the
Sunday-start calendar row of the month (1 to 6).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(col)), "month")


def month_bounds(col) -> tuple[Column, Column]:
    d = F.to_date(_c(col))
    return F.trunc(d, "month"), F.last_day(d)


def week_of_year(col) -> Column:
    """7-day blocks from 1 January: 1 Jan to 7 Jan is week 1."""
    return (F.floor((F.dayofyear(_c(col)) - 1) / 7) + 1).cast("int")


def week_of_month(col) -> Column:
    """Sunday-start calendar row of the month, 1 to 6."""
    d = F.to_date(_c(col))
    first_dow = F.dayofweek(F.trunc(d, "month"))  # 1 = Sunday
    return (F.floor((F.dayofmonth(d) + first_dow - 2) / 7) + 1).cast("int")


def weekday_abbr(col) -> Column:
    """English three-letter weekday: Mon ... Sun."""
    return F.date_format(_c(col), "EEE")


def date_parts(df, col: str, prefix: str = ""):
    """Year, month, day, weekday and both week numbers of ``col``."""
    c = F.col(col)
    return df.withColumns({
        f"{prefix}year": F.year(c),
        f"{prefix}month": F.month(c),
        f"{prefix}day": F.dayofmonth(c),
        f"{prefix}weekday": weekday_abbr(c),
        f"{prefix}week_of_year": week_of_year(c),
        f"{prefix}week_of_month": week_of_month(c),
    })


def parse_time(col, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Lenient text-to-timestamp (no time zone); unparsable text gives null."""
    return F.try_to_timestamp(_c(col), F.lit(fmt)).cast("timestamp_ntz")


def parse_date(col, fmt: str = "dd/MM/yyyy") -> Column:
    return F.to_date(F.try_to_timestamp(_c(col), F.lit(fmt)))


def parse_period(col) -> Column:
    """``MM/yyyy`` or ``M/yyyy`` text to the first day of that month; otherwise null."""
    c = F.trim(_c(col))
    ok = c.rlike(r"^(0?[1-9]|1[0-2])/[0-9]{4}$")
    m = F.split_part(c, F.lit("/"), F.lit(1)).cast("int")
    y = F.split_part(c, F.lit("/"), F.lit(2)).cast("int")
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def period_label(col, fmt: str = "yyyy-MM") -> Column:
    return F.date_format(_c(col), fmt)


def clock(col) -> Column:
    """Time of day as HH:mm:ss, fraction dropped."""
    return F.date_format(_c(col), "HH:mm:ss")
