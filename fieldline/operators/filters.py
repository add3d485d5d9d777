"""Row and column filters shared by every report.

Predicates are plain Column expressions, so Catalyst pushes them into the Parquet
scan. Null handling is explicit: a negated pattern test keeps null values, as the
reports expect (``coalesce(p, false)`` before negation).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_text

PRODUCTION_PREFIX = "fs"
TEST_STORE_PREFIX = "TEST"
ALL = "All"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def production_user(col="username", prefix: str = PRODUCTION_PREFIX) -> Column:
    """Row predicate: the account starts with the production prefix (null accounts fail).

    Written as a plain prefix test so Parquet can skip row groups with it.
    """
    return _c(col).startswith(prefix)


def live_rows(df: DataFrame, prefix: str = PRODUCTION_PREFIX) -> DataFrame:
    """Keep undeleted rows of production accounts, each rule only if its column exists."""
    cols = set(df.columns)
    if "marked_as_deleted" in cols:
        df = df.where(F.col("marked_as_deleted") == 0)
    if "username" in cols:
        df = df.where(production_user("username", prefix))
    return df


def active_status(col="staff_status") -> Column:
    """Status other than 'inactive' after trimming and case folding; null is active."""
    return F.coalesce(F.lower(F.trim(_c(col))) != "inactive", F.lit(True))


def live_staff(staff: DataFrame, prefix: str = PRODUCTION_PREFIX) -> DataFrame:
    return live_rows(staff, prefix).where(active_status("staff_status"))


def not_test_store(col="store_id", prefix: str = TEST_STORE_PREFIX) -> Column:
    """True unless the id starts with the test prefix; null ids are kept."""
    return ~F.coalesce(F.startswith(_c(col), F.lit(prefix)), F.lit(False))


def exclude_test_rows(df: DataFrame, store_col: str = "store_id", prefix: str = PRODUCTION_PREFIX,
                      test_prefix: str = TEST_STORE_PREFIX) -> DataFrame:
    return live_rows(df, prefix).where(not_test_store(store_col, test_prefix))


def in_period(df: DataFrame, col: str, first=None, last=None, year: int | None = None,
              month: int | None = None, week_of_month: int | None = None,
              months: tuple | None = None) -> DataFrame:
    """Rows whose date ``col`` falls in the period.

    ``first``/``last``: inclusive dates (a range whose start is after its end keeps
    nothing). ``year`` and ``month``: a calendar month (or year). ``week_of_month``:
    the Sunday-start calendar row 1-6 within that month. ``months``: an inclusive
    range of months as (first 'yyyy-MM', last 'yyyy-MM'). Every predicate is on the
    raw column or a range of it, so it reaches the scan.
    """
    from ..functions.calendar import week_of_month as wom

    c = F.col(col)
    if first is not None and last is not None and str(first) > str(last):
        return df.where(F.lit(False))
    if first is not None:
        df = df.where(c >= F.to_date(F.lit(str(first))))
    if last is not None:
        df = df.where(c <= F.to_date(F.lit(str(last))))
    if year is not None and month is not None:
        start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
        df = df.where((c >= start) & (c <= F.last_day(start)))
    elif year is not None:
        df = df.where((c >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                      & (c <= F.make_date(F.lit(year), F.lit(12), F.lit(31))))
    if week_of_month is not None:
        df = df.where(wom(c) == week_of_month)
    if months is not None:
        lo = F.to_date(F.lit(f"{months[0]}-01"))
        hi = F.last_day(F.to_date(F.lit(f"{months[1]}-01")))
        df = df.where((c >= lo) & (c <= hi))
    return df


def in_selection(df: DataFrame, **choices) -> DataFrame:
    """Optional list filters; the value 'All' (or None) disables one. Nulls never match."""
    for col, values in choices.items():
        if values is None or values == ALL:
            continue
        if isinstance(values, str):
            values = [values]
        df = df.where(F.coalesce(F.col(col).isin(list(values)), F.lit(False)))
    return df


def _viewer(staff: DataFrame, username) -> DataFrame:
    """The staff rows of the viewer: ``username`` is a name or a one-column DataFrame of names."""
    if isinstance(username, DataFrame):
        names = username.select(F.col(username.columns[0]).alias("_who"))
        # the viewer table holds one name (a bounded broadcast)
        return staff.join(F.broadcast(names), staff["username"] == names["_who"], "left_semi")
    return staff.where(F.col("username") == F.lit(username))


def visible_staff(staff: DataFrame, username) -> DataFrame:
    """Staff ids a user may see, by role.

    SR: itself. ASM/RSM/SD: itself and every staff member whose supasm_id / suprsm_id /
    supsd_id is the user. NPP: staff of the same distributor. ADMIN: everyone.
    Unknown users and other roles see nothing.
    """
    me = _viewer(staff, username).select(
        F.col("staff_id").alias("me_id"), F.col("user_role").alias("me_role"),
        F.col("npp_id").alias("me_npp"), F.lit(1).alias("_one"))
    s = staff.select("staff_id", "supasm_id", "suprsm_id", "supsd_id", "npp_id", F.lit(1).alias("_one"))

    def via(col: str, me_col: str, roles) -> DataFrame:
        # ``me`` holds the rows of one username: a bounded broadcast side
        m = F.broadcast(me.where(F.col("me_role").isin(*roles)))
        return s.join(m, s[col] == m[me_col], "inner").select(s["staff_id"])

    parts = [
        via("staff_id", "me_id", ["SR", "ASM", "RSM", "SD"]),
        via("supasm_id", "me_id", ["ASM"]),
        via("suprsm_id", "me_id", ["RSM"]),
        via("supsd_id", "me_id", ["SD"]),
        via("npp_id", "me_npp", ["NPP"]),
        via("_one", "_one", ["ADMIN"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("staff_id").isNotNull()).distinct()


def scope_to_user(df: DataFrame, staff: DataFrame, username, staff_col: str = "staff_id") -> DataFrame:
    """Rows of ``df`` the user may see; an ADMIN sees every row, unknown users none."""
    vis = visible_staff(staff, username).withColumnRenamed("staff_id", "_vis_id")
    admin = (_viewer(staff, username).where(F.col("user_role") == "ADMIN")
             .agg((F.count(F.lit(1)) > 0).alias("_admin")))
    # one-row flag joined to every row: a bounded broadcast
    j = df.join(F.broadcast(admin), F.lit(True), "inner")
    scoped = j.join(vis, F.col(staff_col) == F.col("_vis_id"), "left_semi")
    everything = j.where(F.col("_admin"))
    return scoped.where(~F.col("_admin")).unionByName(everything).drop("_admin")


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            pattern: str | None = None) -> DataFrame:
    if pattern is not None:
        df = df.select(df.colRegex(f"`{pattern}`"))
    if keep is not None:
        df = df.select(*keep)
    return df.drop(*drop)


def relabel(df: DataFrame, mapping: dict[str, str] | None = None, suffix: str = "") -> DataFrame:
    if mapping:
        df = df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
    if suffix:
        df = df.withColumnsRenamed({c: c + suffix for c in df.columns})
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order; missing ones are typed nulls."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Lenient bulk cast: a value that does not convert becomes null."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def blanks_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    names = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: clean_text(c) for c in names})


def fill_defaults(df: DataFrame, values: dict) -> DataFrame:
    return df.fillna(values)


def drop_empty(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row (one aggregate pass), then all-null rows."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first().asDict()
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*keep).dropna(how="all")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()
