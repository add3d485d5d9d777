"""Rep KPI reports: the monthly KPI table and the views built on it.

``monthly_kpis`` aggregates each source (order lines, order headers, returns,
visits) to the (rep, year, month) grain first and only then aligns the small
aggregates with full outer joins, so no fact table is ever joined to another.
Shares are computed on the whole company table before any viewer scoping, so a
manager sees each rep's share of the company total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..functions.numbers import ratio
from ..operators.aggregates import pivot_measures, stack, total
from ..operators.filters import live_rows, live_staff as live_staff_rows, scope_to_user
from ..operators.joins import align, lookup
from ..session import cut_lineage, job_folder, root_tag
from ..sources.snapshots import current_path, publish
from ..sources.tables import Tables
from .facts import build_order_facts, facts_of_kept, kept_forms, store_attribute

KEY = ["staff_id", "year", "month"]


def _by_start_month(df: DataFrame) -> DataFrame:
    return (df.where(F.col("staff_id").isNotNull() & F.col("starttime").isNotNull())
            .withColumn("year", F.year("starttime")).withColumn("month", F.month("starttime")))


def monthly_kpis(facts: DataFrame, forms: DataFrame, returns: DataFrame, visits: DataFrame) -> DataFrame:
    """Per rep and month of ``starttime``: sales, payments, returns, derived revenue and shares."""
    # an order is one form at one store: lines add up to orders, orders to stores, and nothing is counted twice
    form = [c for c in facts.columns if c == "instance_id"]  # facts lie together by form, if they have it
    orders = _by_start_month(facts).groupBy(*KEY, "store_id", "sales_code", *form).agg(F.sum("product_total_money").alias("money"))
    stores = orders.groupBy(*KEY, "store_id").agg(F.sum("money").alias("money"), F.count("sales_code").alias("n_orders"))
    sales = stores.groupBy(*KEY).agg(total("money").alias("total_money"), F.sum("n_orders").alias("n_orders"),
                                     F.count("store_id").alias("n_buyers"))
    paid = _by_start_month(forms).groupBy(*KEY).agg(total("total_money_payment").alias("total_payment"))
    ret = _by_start_month(live_rows(returns)).groupBy(*KEY).agg(total("money_total").alias("total_return"))
    work = _by_start_month(live_rows(visits)).groupBy(*KEY).agg(F.count_distinct("work_date").alias("n_work"))
    k = align([sales, paid, ret, work], KEY)
    zero = {"total_money": 0, "total_payment": 0, "total_return": 0, "n_orders": 0, "n_buyers": 0, "n_work": 0}
    k = k.fillna(zero)
    money = "decimal(18,2)"
    k = k.withColumns({
        "revenue": (F.col("total_money") - F.col("total_return")).cast(money),
        "payment": (F.col("total_payment") - F.col("total_return")).cast(money),
    }).withColumn("discount", (F.col("revenue") - F.col("payment")).cast(money))
    # the window runs over the aggregate (reps x months), not over facts
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    k = k.withColumn("pct_revenue", ratio("revenue", month_total)).withColumn(
        "revenue_avg", ratio("revenue", "n_work", scale=1.0))
    return k.select("staff_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                    *[F.col(c).cast(money).alias(c) for c in
                      ("total_money", "total_payment", "total_return", "revenue", "payment", "discount")],
                    *[F.col(c).cast("bigint").alias(c) for c in ("n_orders", "n_buyers", "n_work")],
                    "pct_revenue", "revenue_avg")


def rep_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_kpis(build_order_facts(spark, root), kept_forms(t.order_forms), t.return_forms,
                        t.visit_checkins)


def rep_kpi_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each rep's share of the month's payments, orders and buyers, and orders and buyers a working day."""
    kpis = rep_monthly_kpis(spark, root)
    month = Window.partitionBy("year", "month")  # a row for each rep
    # in decimals, so that a quotient halfway between two roundings is seen as such
    exact = lambda a, b: F.bround(a.cast("decimal(26,2)") / F.nullif(b, F.lit(0)).cast("decimal(26,2)"), 2).cast("double")
    share = lambda c: exact(F.col(c) * 100, F.sum(c).over(month))
    return kpis.select("staff_id", "year", "month", share("payment").alias("pct_payment"), share("n_orders").alias("pct_orders"),
                       share("n_buyers").alias("pct_buyers"), exact(F.col("n_orders"), F.col("n_work")).alias("orders_avg"),
                       exact(F.col("n_buyers"), F.col("n_work")).alias("buyers_avg"))


def kpi_by_manager(spark: SparkSession, root: str, level: str = "ASM") -> DataFrame:
    """Monthly KPI sums per area ('ASM') or regional ('RSM') manager."""
    col = {"ASM": "supasm_id", "RSM": "suprsm_id"}[level.upper()]
    t = Tables(spark, root)
    mgr = (t.staff_roster.where(F.col("staff_id").isNotNull()).dropDuplicates(["staff_id"])
           .select("staff_id", F.col(col).alias("manager_id")))
    k = rep_monthly_kpis(spark, root).join(mgr, "staff_id", "inner").where(F.col("manager_id").isNotNull())
    return k.groupBy("manager_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n_reps"), total("revenue").alias("revenue"), total("payment").alias("payment"),
        total("discount").alias("discount"), F.sum("n_orders").cast("bigint").alias("n_orders"),
        F.sum("n_buyers").cast("bigint").alias("n_buyers"), F.avg(F.col("n_work").cast("double")).alias("avg_work"))


TREND_MONTHS = [(y, m) for y in (2018, 2019) for m in range(1, 13)]


def kpi_trend_matrix(spark: SparkSession, root: str, months=None, measure: str = "revenue") -> DataFrame:
    """Staff x month matrix of one KPI (revenue by default); one fixed column ``mYYYY_MM`` per month."""
    months = months or TREND_MONTHS
    k = rep_monthly_kpis(spark, root).withColumn("_ym", F.col("year") * 100 + F.col("month"))
    typ = k.schema[measure].dataType.simpleString()
    wide = pivot_measures(
        k, ["staff_id"], "_ym", [y * 100 + m for y, m in months],
        {measure: lambda hit: F.sum(F.when(hit, F.col(measure))).cast(typ)},
        name=lambda v, _: f"m{v // 100}_{v % 100:02d}")
    return wide


def kpi_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per rep with assigned stores: store count and all-month KPI sums, plus a company row."""
    t = Tables(spark, root)
    assigned = (t.outlets.where(F.col("salerep_id").isNotNull() & F.col("store_id").isNotNull())
                .select(F.col("salerep_id").alias("staff_id"), "store_id").distinct())
    stores = assigned.groupBy("staff_id").agg(F.count(F.lit(1)).alias("n_stores"))
    sums = rep_monthly_kpis(spark, root).groupBy("staff_id").agg(
        total("revenue").alias("revenue"), total("payment").alias("payment"),
        F.sum("n_orders").cast("bigint").alias("n_orders"), F.sum("n_work").cast("bigint").alias("n_work"))
    reps = stores.join(sums, "staff_id", "left").fillna({"revenue": 0, "payment": 0, "n_orders": 0, "n_work": 0})
    reps = reps.withColumn("is_total", F.lit(False))
    company = reps.agg(total("revenue").alias("revenue"), total("payment").alias("payment"),
                       F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
                       F.coalesce(F.sum("n_work"), F.lit(0)).cast("bigint").alias("n_work"))
    all_stores = assigned.agg(F.count_distinct("store_id").alias("n_stores"))
    company = (company.crossJoin(all_stores)  # two one-row aggregates
               .withColumn("staff_id", F.lit(None).cast("string")).withColumn("is_total", F.lit(True)))
    out = reps.unionByName(company)
    return out.select("staff_id", "is_total", F.col("n_stores").cast("bigint").alias("n_stores"),
                      F.col("revenue").cast("decimal(18,2)").alias("revenue"),
                      F.col("payment").cast("decimal(18,2)").alias("payment"),
                      F.col("n_orders").cast("bigint").alias("n_orders"),
                      F.col("n_work").cast("bigint").alias("n_work"),
                      ratio("n_orders", "n_work", scale=1.0).alias("orders_per_day"))


def default_viewer(staff: DataFrame) -> DataFrame:
    """The first production area manager by username: a preview of a manager's view."""
    return (staff.where(F.col("user_role") == "ASM").where(F.startswith("username", F.lit("fs")))
            .agg(F.min("username").alias("username")))


def scoped_kpis(spark: SparkSession, root: str, username: str | None = None) -> DataFrame:
    """KPI rows visible to ``username`` by role; shares stay relative to the company."""
    t = Tables(spark, root)
    k = rep_monthly_kpis(spark, root)
    viewer = default_viewer(t.staff_roster) if username is None else username
    out = scope_to_user(k, t.staff_roster, viewer)
    return out.select("staff_id", "year", "month", "revenue", "payment", "n_orders", "pct_revenue")


def short_working_months(spark: SparkSession, root: str, min_days: int = 10) -> DataFrame:
    """Rep-months with fewer than ``min_days`` distinct working days of visits."""
    t = Tables(spark, root)
    v = _by_start_month(live_rows(t.visit_checkins))
    return (v.groupBy(*KEY).agg(F.count_distinct("work_date").alias("n_work"))
            .where(F.col("n_work") < min_days)
            .select("staff_id", F.col("year").cast("int"), F.col("month").cast("int"), "n_work"))


def return_totals(spark: SparkSession, root: str) -> DataFrame:
    """Returned value and quantity per rep, month and product."""
    t = Tables(spark, root)
    r = live_rows(t.return_forms).dropDuplicates()
    return (r.groupBy("staff_id", month_start("work_date").alias("month"), "product_id")
            .agg(total("money_total").alias("money_total"), total("product_qty").alias("product_qty"),
                 F.count_distinct("instance_id").alias("n_forms")))


def late_submissions(spark: SparkSession, root: str, days: int = 2) -> DataFrame:
    """Forms submitted more than ``days`` days after their work date, per source, rep and month."""
    t = Tables(spark, root)
    cols = ["staff_id", "work_date", "submission_date"]
    parts = []
    for name in ("order_forms", "visit_checkins", "return_forms"):
        df = getattr(t, name).dropDuplicates()
        parts.append(df.select(*cols).withColumn("source", F.lit(name)))
    rows = stack(parts).where(F.col("staff_id").isNotNull() & F.col("submission_date").isNotNull())
    delay = F.datediff(F.to_date("submission_date"), F.col("work_date"))
    rows = rows.withColumn("_delay", delay)
    return (rows.groupBy("source", "staff_id", month_start("work_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("_delay") > days).alias("n_late"),
                 F.max("_delay").cast("int").alias("max_delay_days")))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose store, staff or product reference is absent from its master."""
    t = Tables(spark, root)
    masters = {
        "store_id": t.outlets.select(F.col("store_id").alias("_v")),
        "staff_id": t.staff_roster.select(F.col("staff_id").alias("_v")),
        "product_id": t.products.select(F.col("product_id").alias("_v")),
    }
    checks = [("order_forms", "store_id"), ("visit_checkins", "store_id"), ("return_forms", "store_id"),
              ("order_forms", "staff_id"), ("visit_checkins", "staff_id"), ("return_forms", "staff_id"),
              ("order_lines", "product_id"), ("return_forms", "product_id")]
    parts = []
    for table, col in checks:
        vals = (getattr(t, table).where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows")))
        master = masters[col].where(F.col("_v").isNotNull()).distinct()
        missing = vals.join(master, vals["value"] == master["_v"], "left_anti")
        parts.append(missing.select(F.lit(f"{table}.{col}").alias("source"), "value", "n_rows"))
    return stack(parts)


def approx_monthly_buyers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying stores per region and month (HyperLogLog++ sketch).

    Each group keeps a fixed-size sketch, so the aggregate's memory does not grow
    with the number of stores; ``rsd`` is the relative standard deviation.
    """
    t = Tables(spark, root)
    forms = kept_forms(t.order_forms).where(F.col("store_id").isNotNull()).select("store_id", "work_date")
    region = store_attribute(t.outlets, "region_id").withColumnRenamed("store_id", "_sid")
    f = forms.join(region, forms["store_id"] == region["_sid"], "left")  # store ids are non-null here
    return (f.groupBy("region_id", month_start("work_date").alias("month"))
            .agg(F.approx_count_distinct("store_id", rsd).cast("double").alias("buyers")))


def approx_order_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order value per region and month.

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank error
    is at most n / ``accuracy``.
    """
    t = Tables(spark, root)
    forms = kept_forms(t.order_forms).where(F.col("sum_money").isNotNull()).select(
        "instance_id", "store_id", "work_date", "sum_money")
    region = store_attribute(t.outlets, "region_id").withColumnRenamed("store_id", "_sid")
    f = lookup(forms, region, "store_id", "_sid", ["instance_id"])
    q = F.percentile_approx("sum_money", [0.5, 0.9], accuracy)
    agg = f.groupBy("region_id", month_start("work_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
    return agg.select("region_id", "month", "n_orders", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                      F.col("_q")[1].cast("decimal(18,2)").alias("p90"))


def filter_choices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct id and label pairs for the report filters."""
    t = Tables(spark, root)
    srcs = [("staff", t.staff_roster, "staff_id", "staff_lb"), ("product", t.products, "product_id", "product_lb"),
            ("city", t.outlets, "city_id", "city_lb"), ("region", t.staff_roster, "region_id", "region_lb")]
    parts = [df.select(F.lit(kind).alias("kind"), F.col(i).alias("id"), F.trim(F.col(lb)).alias("label"))
             for kind, df, i, lb in srcs]
    out = stack(parts)
    return out.where(F.col("id").isNotNull() & (F.trim("id") != "") & F.col("label").isNotNull()
                     & (F.col("label") != "")).distinct()


def live_staff(spark: SparkSession, root: str) -> DataFrame:
    """Active production staff rows."""
    t = Tables(spark, root)
    return live_staff_rows(t.staff_roster).select(
        "staff_id", "username", "user_role", "region_id", "supasm_id", "suprsm_id", "supsd_id", "npp_id")


def return_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Returned value and quantity per reason and month, with the reason's share of the month's value."""
    t = Tables(spark, root)
    r = live_rows(t.return_forms).dropDuplicates()
    g = (r.groupBy(month_start("work_date").alias("month"), F.trim("reason").alias("reason"))
         .agg(total("money_total").alias("money_total"), total("product_qty").alias("product_qty"),
              F.count_distinct("instance_id").alias("n_forms"), F.count_distinct("store_id").alias("n_stores")))
    # the window runs over the aggregate (months x reasons)
    month_total = F.sum("money_total").over(Window.partitionBy("month"))
    return g.withColumn("pct_value", ratio("money_total", month_total))


REFRESHED = {"revenue": "revenue", "payment": "payment", "n_orders": "orders", "n_buyers": "buyers", "n_work": "work"}


def _kpis_of(t: Tables, forms: dict[str, DataFrame], months: DataFrame) -> DataFrame:
    """Rep KPIs of some months; ``forms`` has the order forms, returns and check-ins to use."""
    in_months = lambda df: df.where(F.col("starttime").isNotNull()).join(months, month_start("starttime") == F.col("_month"), "left_semi")
    # orders are resolved to their latest submission first, which may lie in another month
    kept = in_months(kept_forms(forms["order_forms"]))
    facts = facts_of_kept(kept, t.order_lines, t.outlets, t.staff_roster, t.products)
    return monthly_kpis(facts, kept, in_months(forms["return_forms"]), in_months(forms["visit_checkins"]))


def refresh_rep_kpis(spark: SparkSession, root: str, since=None, out: str | None = None) -> DataFrame:
    """Bring the stored rep KPIs up to date with forms submitted from ``since`` on; returns what changed.

    Only months that such a form touches are worked out again: its own, and for an order that
    was submitted again also the month it stood in before. All other months are copied from
    the stored table. The first run works out every month. Each run writes a new version
    below ``out``, and the one before stays readable until it is complete. By default
    ``since`` is the start of the month of the latest order.
    """
    t = Tables(spark, root)
    folder = out or job_folder(spark, "rep_kpis", root_tag(root))
    if since is None:
        since = t.order_forms.agg(F.trunc(F.max("work_date"), "month")).first()[0] or "1970-01-01"
    is_new = F.coalesce(F.col("submission_date") >= F.lit(str(since)).cast("timestamp_ntz"), F.lit(False))
    forms = {name: getattr(t, name) for name in ("order_forms", "return_forms", "visit_checkins")}
    earlier = {name: df.where(~is_new) for name, df in forms.items()}

    resubmitted = t.order_forms.where(is_new).select("sales_code").distinct()
    touched = stack([t.order_forms.join(resubmitted, "sales_code", "left_semi").select("starttime"),
                     *[forms[name].where(is_new).select("starttime") for name in ("return_forms", "visit_checkins")]])
    # a row for each month of the calendar at most
    months = cut_lineage(touched.where(F.col("starttime").isNotNull()).select(month_start("starttime").alias("_month")).distinct())
    old, new = (cut_lineage(_kpis_of(t, f, F.broadcast(months))) for f in (earlier, forms))

    stored = current_path(spark, folder)
    if stored is None:
        table = rep_monthly_kpis(spark, root)
    else:
        month = F.make_date("year", "month", F.lit(1))
        table = spark.read.schema(new.schema).parquet(stored).join(F.broadcast(months), month == F.col("_month"), "left_anti").unionByName(new)
    publish(table, folder)

    sides = [k.select(*KEY, *[F.col(c).alias(f"{side}_{name}") for c, name in REFRESHED.items()]) for side, k in (("old", old), ("new", new))]
    both = align(sides, KEY).fillna(0)
    changed = F.lit(False)
    for name in REFRESHED.values():
        changed = changed | (F.col(f"old_{name}") != F.col(f"new_{name}"))
    return both.where(changed).select(*KEY, *[f"{side}_{name}" for name in REFRESHED.values() for side in ("old", "new")])
