"""Text column expressions: trimming, case, accent folding, phones, addresses, tokens.

Everything here returns a Column built from Spark's own functions, so it runs inside
whole-stage code generation. The one exception is Unicode NFC composition, which Spark
SQL does not offer; it is a small Arrow-batched pandas function.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def squish(col) -> Column:
    """Trim and collapse every run of white space to one space."""
    return F.trim(F.regexp_replace(_c(col), r"\s+", " "))


def blank_to_null(col) -> Column:
    """Empty or all-space text becomes null."""
    c = _c(col)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def clean_text(col) -> Column:
    """Trim, collapse spaces, blank to null."""
    s = squish(col)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def recase(col, mode: str = "upper") -> Column:
    c = _c(col)
    if mode == "upper":
        return F.upper(c)
    if mode == "lower":
        return F.lower(c)
    if mode == "title":
        return F.initcap(c)
    raise ValueError(f"unknown case mode {mode!r}")


def join_present(cols, sep: str = " - ") -> Column:
    """Trim each part, skip nulls and blanks, join with ``sep``; nothing left gives null."""
    parts = [F.nullif(F.trim(_c(c)), F.lit("")) for c in cols]
    joined = F.concat_ws(sep, *parts)
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def address(number, parts, sep: str = " - ", label: str = "SN: ") -> Column:
    """``SN: <no> - street - ward - district - city`` with null parts skipped."""
    head = F.concat(F.lit(label), F.coalesce(_c(number), F.lit("")))
    rest = [_c(p) for p in parts]
    return F.concat_ws(sep, head, *rest)


# Vietnamese precomposed letters, lower then upper case, and the base Latin letter of
# each, in the same order: a-group, e-group, i-group, o-group, u-group, y-group, d.
VIET_LETTERS = (
    "àáảãạăằắẳẵặâầấẩẫậèéẻẽẹêềếểễệìíỉĩịòóỏõọôồốổỗộơờớởỡợùúủũụưừứửữựỳýỷỹỵđ"
    "ÀÁẢÃẠĂẰẮẲẴẶÂẦẤẨẪẬÈÉẺẼẸÊỀẾỂỄỆÌÍỈĨỊÒÓỎÕỌÔỒỐỔỖỘƠỜỚỞỠỢÙÚỦŨỤƯỪỨỬỮỰỲÝỶỸỴĐ"
)
VIET_BASES = (
    "aaaaaaaaaaaaaaaaaeeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd"
    "AAAAAAAAAAAAAAAAAEEEEEEEEEEEIIIIIOOOOOOOOOOOOOOOOOUUUUUUUUUUUYYYYYD"
)


def fold_accents(col) -> Column:
    """Vietnamese letters to their base Latin letter, composed or decomposed input alike.

    Precomposed letters are translated; combining marks left by decomposed spellings
    are removed, so both spellings fold to the same text.
    """
    return F.regexp_replace(F.translate(_c(col), VIET_LETTERS, VIET_BASES), r"\p{M}+", "")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition (Arrow-batched; Spark SQL has no built-in for it)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_phone(col) -> Column:
    """Drop the parenthesised note (first '(' to last ')'), keep digits, ensure a leading 0.

    An empty result is null; a clean number is returned unchanged.
    """
    no_note = F.regexp_replace(_c(col), r"\(.*\)", "")
    digits = F.regexp_replace(no_note, r"[^0-9]", "")
    return (F.when(digits == "", F.lit(None).cast("string"))
            .when(F.startswith(digits, F.lit("0")), digits)
            .otherwise(F.concat(F.lit("0"), digits)))


def media_url(col, base: str, placeholder: str = "[formfile]") -> Column:
    """Expand the form-file placeholder; blank, null or ``NA`` gives ''."""
    c = _c(col)
    empty = c.isNull() | (F.trim(c) == "") | (c == "NA")
    return F.when(empty, F.lit("")).otherwise(F.replace(c, F.lit(placeholder), F.lit(base)))


def decode(col, mapping: dict, default=None, pass_through: bool = True) -> Column:
    """Code to label through a literal map; unmatched codes pass through or get ``default``."""
    c = _c(col)
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(m, c)
    fallback = c if pass_through else F.lit(default)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(hit, fallback))


def tokens(col, sep: str = " ") -> Column:
    """Space-separated multi-select text as an array of non-empty tokens."""
    return F.filter(F.split(F.coalesce(_c(col), F.lit("")), sep), lambda t: t != "")


def map_tokens(col, mapping: dict, sep: str = " ") -> Column:
    """Translate every token through ``mapping`` (unmatched tokens kept) and re-join."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.array_join(F.transform(tokens(col, sep), lambda t: F.coalesce(F.try_element_at(m, t), t)), sep)


def merge_tokens(cols, extra=None, sep: str = " ") -> Column:
    """Ordered distinct list of the non-null values of ``cols`` then the ``extra`` array."""
    arr = F.filter(F.array(*[_c(c) for c in cols]), lambda t: t.isNotNull())
    if extra is not None:
        arr = F.concat(arr, F.filter(_c(extra), lambda t: t.isNotNull()))
    return F.array_join(F.array_distinct(arr), sep)


def explode_tokens(df, col: str, out: str, sep: str = " "):
    """One row per non-empty token of a multi-select text column."""
    return df.withColumn(out, F.explode(tokens(col, sep)))


def flags_to_tokens(cols, labels, sep: str = " ") -> Column:
    """Space-joined labels of the flag columns that are non-null (in the given order); none gives null."""
    joined = F.concat_ws(sep, *[F.when(_c(c).isNotNull(), F.lit(lb)) for c, lb in zip(cols, labels)])
    return F.nullif(joined, F.lit(""))


def tokens_to_flags(col, values, sep: str = " ") -> dict[str, Column]:
    """One 0/1 column per value (``value`` -> flag) and ``frequency``: distinct listed values present."""
    tok = tokens(col, sep)
    flags = {v: F.array_contains(tok, v).cast("int") for v in values}
    flags["frequency"] = F.size(F.array_distinct(F.filter(tok, lambda x: x.isin(*values)))).cast("int")
    return flags
