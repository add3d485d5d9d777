"""Sales-by-store reports and their per-order, per-month and calendar views.

All reports start from the order facts (``facts.order_facts``) or from the kept
forms (one per order code) and aggregate before joining anything else. Amounts are
decimal(18,2) throughout, so totals do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import ratio
from ..functions.calendar import month_start, week_of_month, week_of_year, weekday_abbr
from ..operators.aggregates import pivot_measures, subtotals, total
from ..operators.filters import in_period
from ..operators.joins import lookup
from ..session import cut_lineage, job_folder, root_tag
from ..sources.tables import Tables
from .facts import active_stores, facts_of_kept, kept_forms, latest_outlets, build_order_facts, spread, store_attribute


def _facts(spark, root, first=None, last=None) -> DataFrame:
    return in_period(build_order_facts(spark, root), "work_date", first, last)


def sales_by_sku(facts: DataFrame, credit: str = "assigned") -> DataFrame:
    """Per rep, store and SKU: distinct orders, quantity, gross and net.

    ``credit='assigned'`` credits sales to the store's assigned rep (``salerep_id``);
    ``credit='seller'`` to the rep who took the order (reported in ``salerep_id``).
    """
    f = facts if credit == "assigned" else facts.withColumn("salerep_id", F.col("staff_id"))
    keys = ["salerep_id", "store_id", "product_id"]
    # an order is one form, and facts lie together by form: orders are told apart before the only shuffle
    orders = (f.where(F.col("product_id").isNotNull()).groupBy(*keys, "sales_code", "instance_id")
              .agg(*[F.sum(c).alias(c) for c in ("product_qty", "product_total_money", "pro_money_payment")]))
    return orders.groupBy(*keys).agg(
        F.count("sales_code").alias("n_orders"), total("product_qty").alias("qty"),
        total("product_total_money").alias("revenue"), total("pro_money_payment").alias("revenue_ck"))


def store_sales_by_sku(spark: SparkSession, root: str, first=None, last=None, credit: str = "assigned") -> DataFrame:
    return sales_by_sku(_facts(spark, root, first, last), credit)


def sales_subtotals(facts: DataFrame, staff: DataFrame) -> DataFrame:
    """Store detail rows plus area-manager, regional-manager and company totals.

    Managers come from the assigned rep of each store. Order lines are summed once, to a row
    for each rep and store, from which all levels are made. Subtotals of a missing manager
    are dropped, so rows with unknown managers count only in the detail and the company
    total. The total has its row also when there are no sales.
    """
    mgr = (staff.where(F.col("staff_id").isNotNull()).dropDuplicates(["staff_id"])
           .select(F.col("staff_id").alias("_rep"), F.col("supasm_id").alias("_asm"),
                   F.col("suprsm_id").alias("_rsm")))
    f = cut_lineage(facts.groupBy("salerep_id", "store_id").agg(
        *[F.sum(c).alias(c) for c in ("product_total_money", "pro_money_payment", "product_qty")]))
    f = f.join(mgr, f["salerep_id"] == mgr["_rep"], "left").select(
        F.col("_rsm").alias("rsm_id"), F.col("_asm").alias("asm_id"), "salerep_id", "store_id",
        "product_total_money", "pro_money_payment", "product_qty")
    levels = [
        ("store", ["rsm_id", "asm_id", "salerep_id", "store_id"], None),
        ("asm", ["rsm_id", "asm_id"], "asm_id"),
        ("rsm", ["rsm_id"], "rsm_id"),
        ("total", [], None),
    ]
    measures = {"revenue": total("product_total_money"), "revenue_ck": total("pro_money_payment"),
                "qty": total("product_qty")}
    return subtotals(f, levels, measures)


def store_sales_subtotals(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    t = Tables(spark, root)
    return sales_subtotals(_facts(spark, root, first, last), t.staff_roster)


def director_totals(facts: DataFrame, staff: DataFrame) -> DataFrame:
    """Amounts, reps and stores per sales director of the stores' assigned reps, and a company total."""
    directors = staff.where(F.col("staff_id").isNotNull()).groupBy(F.col("staff_id").alias("_rep")).agg(F.min("supsd_id").alias("sd_id"))
    # one row for each rep and store meets the staff table, and feeds both levels
    stores = cut_lineage(facts.groupBy("salerep_id", "store_id").agg(
        *(F.sum(c).alias(name) for c, name in (("product_total_money", "revenue"), ("pro_money_payment", "revenue_ck"), ("product_qty", "qty")))))
    stores = lookup(stores, directors, "salerep_id", "_rep", ["store_id"])
    amounts = [F.count_distinct("salerep_id").alias("n_reps"), F.count_distinct("store_id").alias("n_stores"),
               *(total(c).alias(c) for c in ("revenue", "revenue_ck", "qty"))]
    # an aggregate without keys has its row also when there are no sales
    company = stores.agg(*amounts).select(F.lit(None).cast("string").alias("sd_id"), F.lit(True).alias("is_total"), "*")
    each = stores.where(F.col("sd_id").isNotNull()).groupBy("sd_id").agg(*amounts)
    return each.withColumn("is_total", F.lit(False)).select(*company.columns).unionByName(company)


def director_sales_totals(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Sales per sales director with the company total."""
    return director_totals(_facts(spark, root, first, last), Tables(spark, root).staff_roster)


def header_totals(forms: DataFrame) -> DataFrame:
    """Order-level amounts per rep and store, each order counted once."""
    return forms.groupBy("staff_id", "store_id").agg(
        F.count_distinct("sales_code").alias("n_orders"), total("sum_money").alias("sum_money"),
        total("total_money_payment").alias("total_money_payment"))


def store_header_totals(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    t = Tables(spark, root)
    return header_totals(in_period(kept_forms(t.order_forms), "work_date", first, last))


def stores_without_sales(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Active stores with no order in the period (whole history when no bounds are given)."""
    t = Tables(spark, root)
    stores = active_stores(t.outlets)
    sold = _facts(spark, root, first, last).where(F.col("store_id").isNotNull()).select("store_id")
    return (stores.join(sold, "store_id", "left_anti")
            .select("store_id", "store_lb", "salerep_id", "city_id", "store_type_id"))


def sell_through(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Sold minus counted shelf stock per rep, store, SKU and month (or day), driven by sales."""
    t = Tables(spark, root)
    keys = ["staff_id", "store_id", "product_id", "month"]
    bucket = month_start if grain == "month" else (lambda c: F.col(c))
    sales = (build_order_facts(spark, root)
             .where(F.col("staff_id").isNotNull() & F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
             .withColumn("month", bucket("work_date"))
             .groupBy(*keys).agg(total("product_qty").alias("sold")))
    stock = (t.store_audits.where(F.col("form") == "stock").dropDuplicates()
             .where(F.col("staff_id").isNotNull() & F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
             .withColumn("month", bucket("work_date"))
             .groupBy(*keys).agg(total(F.col("qty").cast("decimal(18,2)")).alias("counted")))
    out = sales.join(stock, keys, "left").withColumn("counted", F.coalesce("counted", F.lit(0)).cast("decimal(18,2)"))
    return out.select(*keys, "sold", "counted", (F.col("sold") - F.col("counted")).cast("decimal(18,2)").alias("diff"))


def order_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Paid amount per rep and month of ``starttime``, each order counted once."""
    t = Tables(spark, root)
    forms = kept_forms(t.order_forms).where(F.col("starttime").isNotNull())
    return (forms.groupBy("staff_id", F.year("starttime").alias("year"), F.month("starttime").alias("month"))
            .agg(total("total_money_payment").alias("total_payment")))


def sales_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Report calendar of each kept order's work date."""
    t = Tables(spark, root)
    d = F.col("work_date")
    return kept_forms(t.order_forms).select(
        "sales_code", "work_date", F.year(d).alias("year"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), weekday_abbr(d).alias("weekday"),
        week_of_year(d).alias("week_of_year"), week_of_month(d).alias("week_of_month"))


def rep_weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and stores per rep and Sunday-start week of the month."""
    facts = build_order_facts(spark, root).where(F.col("staff_id").isNotNull())
    return (facts.groupBy("staff_id", month_start("work_date").alias("month"),
                          week_of_month("work_date").alias("week"))
            .agg(total("product_total_money").alias("revenue"),
                 F.count_distinct("sales_code").alias("n_orders"),
                 F.count_distinct("store_id").alias("n_stores")))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Category revenue per month and its share of the month's revenue."""
    agg = (build_order_facts(spark, root)
           .groupBy(month_start("work_date").alias("month"), "categ_id")
           .agg(total("product_total_money").alias("revenue")))
    # the window runs over the aggregate (months x categories), not over the facts
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return agg.withColumn("pct", ratio("revenue", month_total))


def store_type_of(outlets: DataFrame) -> DataFrame:
    return store_attribute(outlets, "store_type_id")


def buyer_mix_days(forms: DataFrame, outlets: DataFrame) -> DataFrame:
    """Distinct buying stores per day, rep and store type, with the share of the rep's day."""
    f = forms.where(F.col("staff_id").isNotNull() & F.col("store_id").isNotNull()).select(
        "work_date", "staff_id", "store_id")
    types = store_type_of(outlets).withColumnRenamed("store_id", "_sid")
    f = lookup(f, types, "store_id", "_sid", ["staff_id", "work_date"])
    agg = f.groupBy("work_date", "staff_id", "store_type_id").agg(F.count_distinct("store_id").alias("n_stores"))
    day_total = F.sum("n_stores").over(Window.partitionBy("work_date", "staff_id"))
    return agg.withColumn("pct", ratio("n_stores", day_total))


def buyer_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return buyer_mix_days(kept_forms(t.order_forms), t.outlets)


def buyer_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sums of the daily buying-store counts per rep and store type."""
    daily = buyer_mix_daily(spark, root)
    agg = (daily.groupBy(month_start("work_date").alias("month"), "staff_id", "store_type_id")
           .agg(F.sum("n_stores").cast("bigint").alias("store_days")))
    rep_total = F.sum("store_days").over(Window.partitionBy("month", "staff_id"))
    return agg.withColumn("pct", ratio("store_days", rep_total))


def store_recency(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Last purchase date per store and the days since it, as of ``as_of``.

    Without ``as_of`` the latest work date among the order forms is used, so the
    report is reproducible for a given snapshot.
    """
    t = Tables(spark, root)
    forms = kept_forms(t.order_forms).where(
        F.col("store_id").isNotNull() & F.coalesce(F.col("total_money_payment") != 0, F.lit(True)))
    if as_of is None:
        ref = t.order_forms.agg(F.max("work_date").alias("_as_of"))
    else:
        ref = t.order_forms.sparkSession.range(1).select(F.to_date(F.lit(str(as_of))).alias("_as_of"))
    # one-row reference date: a bounded broadcast
    forms = forms.crossJoin(F.broadcast(ref)).where(F.col("work_date") <= F.col("_as_of"))
    return forms.groupBy("store_id").agg(
        F.max("work_date").alias("last_purchase"),
        F.datediff(F.first("_as_of"), F.max("work_date")).cast("int").alias("days_since"),
        F.count_distinct("sales_code").alias("n_orders"))


def sales_report(facts: DataFrame, forms: DataFrame, staff: DataFrame) -> dict[str, DataFrame]:
    """The three result tables of the sales-by-store report from one input."""
    return {"detail": sales_by_sku(facts), "subtotals": sales_subtotals(facts, staff),
            "header_totals": header_totals(forms)}


def sales_report_bundle(spark: SparkSession, root: str, out: str | None = None, first=None, last=None) -> DataFrame:
    """Write the sales-by-store report's tables under ``out``; return each table's row count.

    The facts are materialised once (checkpointed to the shared checkpoint folder)
    so every table comes from the same consistent input. Without ``out`` the tables
    go to a run folder under the checkpoint folder.
    """
    from ..sources.files import write_report

    t = Tables(spark, root)
    forms = cut_lineage(in_period(kept_forms(t.order_forms), "work_date", first, last))
    facts = in_period(facts_of_kept(forms, t.order_lines, t.outlets, t.staff_roster, t.products),
                      "work_date", first, last)
    facts = cut_lineage(facts)
    tables = sales_report(facts, forms, t.staff_roster)
    out = out or job_folder(spark, "sales_report_bundle", root_tag(root))
    counts = write_report(tables, out)
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "name string, rows bigint")


def product_month_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and quantity per SKU and month, with the change against the previous month
    and against the same month a year earlier (percent, null when the earlier value is 0 or absent).

    The comparisons join the monthly aggregate (SKUs x months, small) to itself shifted
    by one and by twelve months, so months without sales never borrow a neighbour.
    """
    agg = (build_order_facts(spark, root).where(F.col("product_id").isNotNull())
           .groupBy("product_id", month_start("work_date").alias("month"))
           .agg(total("product_total_money").alias("revenue"), total("product_qty").alias("qty")))
    prev = agg.select("product_id", F.add_months("month", 1).alias("month"), F.col("revenue").alias("_prev"))
    last_year = agg.select("product_id", F.add_months("month", 12).alias("month"), F.col("revenue").alias("_ly"))
    out = agg.join(prev, ["product_id", "month"], "left").join(last_year, ["product_id", "month"], "left")

    def change(old):
        return ratio(F.col("revenue") - F.col(old), F.col(old))
    return out.select("product_id", "month", "revenue", "qty", F.col("_prev").alias("revenue_prev_month"),
                      change("_prev").alias("pct_vs_prev_month"), F.col("_ly").alias("revenue_last_year"),
                      change("_ly").alias("pct_vs_last_year"))


def store_sales_wide(spark: SparkSession, root: str, skus: list[str] | None = None, first=None, last=None) -> DataFrame:
    """The sales-by-store report in its wide layout: one row per assigned rep and store,
    and per SKU the columns ``<sku>_orders``, ``<sku>_qty``, ``<sku>_revenue``, ``<sku>_revenue_ck``.

    The SKU list fixes the columns; by default it is every SKU in the product master or on
    an order line, tens of entries. All SKUs and measures come
    from one aggregate over the long form.
    """
    t = Tables(spark, root)
    if skus is None:
        sold = t.order_lines.select("product_id").union(t.products.select("product_id"))
        skus = sorted(r[0] for r in sold.where(F.col("product_id").isNotNull()).distinct().collect())
    # the short rows of a store meet before they are made wide, so that no task holds all stores
    long = spread(sales_by_sku(_facts(spark, root, first, last)), ["salerep_id", "store_id"], t.order_lines)
    measures = {
        "orders": lambda hit: F.coalesce(F.sum(F.when(hit, F.col("n_orders"))), F.lit(0)).cast("bigint"),
        "qty": lambda hit: F.sum(F.when(hit, F.col("qty"))).cast("decimal(18,2)"),
        "revenue": lambda hit: F.sum(F.when(hit, F.col("revenue"))).cast("decimal(18,2)"),
        "revenue_ck": lambda hit: F.sum(F.when(hit, F.col("revenue_ck"))).cast("decimal(18,2)"),
    }
    return pivot_measures(long, ["salerep_id", "store_id"], "product_id", skus, measures)
