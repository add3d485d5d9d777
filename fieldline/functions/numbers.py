"""Numeric column expressions: typed-in amounts, null-as-zero arithmetic, ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_amount(col, cast: str = MONEY) -> Column:
    """Typed amount text: remove ',' and '-', trim; blank gives null; a whole number or null."""
    s = F.trim(F.regexp_replace(_c(col), r"[,\-]", ""))
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast(cast))


def to_count(col) -> Column:
    return to_amount(col, "bigint")


def zero_if_null(col) -> Column:
    return F.coalesce(_c(col), F.lit(0))


def deduct(a, b) -> Column:
    """a - b with null read as 0."""
    return F.coalesce(_c(a), F.lit(0)) - F.coalesce(_c(b), F.lit(0))


def row_sum(cols) -> Column:
    out = None
    for c in cols:
        term = F.coalesce(_c(c), F.lit(0))
        out = term if out is None else out + term
    return out


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Half-even rounding of a double at ``digits`` decimals, as SQL engines round doubles:
    the value times 10^digits is rounded to the nearest integer, ties to even.

    The tie is decided on the double itself, so 1143.215 (stored as 1143.21499...) gives
    1143.21, the same result as other engines computing in doubles.
    """
    m = float(10 ** digits)
    return F.rint(x.cast("double") * m) / m


def ratio(num, den, scale: float = 100.0, digits: int = 2) -> Column:
    """round half even(num × scale / den, digits) in doubles; null when den is null or 0."""
    n = _c(num).cast("double")
    d = _c(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(round_half_even(n * scale / d, digits))


def exact_percent(num, den) -> Column:
    """num × 100 / den, the exact quotient rounded half to even to 2 places; null when den is null or 0.

    Works on whole numbers, so a quotient next to a half is never taken for one.
    """
    n, d = _c(num).cast("decimal(28,4)"), _c(den).cast("decimal(28,4)")
    hundredths = F.abs(n) * 10_000
    whole = F.floor(hundredths / F.nullif(F.abs(d), F.lit(0)))
    # the division itself is rounded, so its floor can be one too large
    whole = F.when(whole * F.abs(d) > hundredths, whole - 1).otherwise(whole)
    twice = (hundredths - whole * F.abs(d)) * 2
    up = (twice > F.abs(d)) | ((twice == F.abs(d)) & (whole % 2 == 1))
    return F.signum(n) * F.signum(d) * (whole + up.cast("int")).cast("double") / 100


def mask_zero(col) -> Column:
    """Zero, NaN and infinity become null."""
    c = _c(col)
    d = c.cast("double")
    return F.when((d == 0) | F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None)).otherwise(c)


def thousands(col, digits: int = 0) -> Column:
    return F.format_number(_c(col), digits)
