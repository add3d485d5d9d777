"""Column expressions for call-centre exports: caller fields, phones, durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def caller_account(col) -> Column:
    """Text between the first '<' and the next '>'; '' when the field has neither."""
    c = _c(col)
    has = F.contains(c, F.lit("<")) | F.contains(c, F.lit(">"))
    acc = F.regexp_extract(c, r"<([^>]*)>", 1)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(has, acc).otherwise(F.lit(""))


def caller_display(col) -> Column:
    """Quoted display name (trailing spaces removed) of ``"Name" <acct>``; bare values as is."""
    c = _c(col)
    has = F.contains(c, F.lit("<")) | F.contains(c, F.lit(">"))
    name = F.rtrim(F.regexp_extract(c, r'"([^"]*)"', 1))
    return F.when(has, name).otherwise(c)


def respondent_phone(col, strip_prefix: str = "45") -> Column:
    """'0' + the number after removing one leading dial prefix; null when blank."""
    c = _c(col)
    body = F.when(F.startswith(c, F.lit(strip_prefix)), F.substring(c, len(strip_prefix) + 1, 1 << 30)).otherwise(c)
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(None).cast("string")).otherwise(F.concat(F.lit("0"), body))


def to_seconds(col) -> Column:
    """``H:mm:ss`` (hours may pass 24) to seconds; anything else gives null."""
    c = _c(col)
    ok = c.rlike(r"^[0-9]+:[0-9]{2}:[0-9]{2}$")
    h = F.split_part(c, F.lit(":"), F.lit(1)).cast("long")
    m = F.split_part(c, F.lit(":"), F.lit(2)).cast("long")
    s = F.split_part(c, F.lit(":"), F.lit(3)).cast("long")
    return F.when(ok, h * 3600 + m * 60 + s)


def to_hms(col) -> Column:
    """Seconds to ``HH:MM:SS`` with at least two hour digits; negative or null gives null."""
    c = _c(col).cast("long")
    return F.when(c >= 0, F.format_string("%02d:%02d:%02d", F.floor(c / 3600), F.floor(c % 3600 / 60), c % 60))
