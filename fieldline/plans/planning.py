"""Weekly visit plans against what happened, and product targets that managers assign.

Plans and targets are submitted again and again; the latest submission counts. Planned and
actual rows are brought to one grain first and then met in a single grouped pass, so that
neither side can multiply the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start, parse_period, week_of_month
from ..functions.numbers import exact_percent, ratio
from ..operators.aggregates import total
from ..operators.filters import live_rows
from ..operators.joins import align, lookup
from ..operators.windows import latest_version
from ..sources.tables import Tables
from .facts import build_order_facts, store_remap
from .visits import live_visits

MONEY = "decimal(18,2)"


def current_plan(week_plan: DataFrame) -> DataFrame:
    """Plan lines of each rep's latest submission for a week (Monday to Sunday), ties all kept."""
    lines = live_rows(week_plan).distinct().withColumn("week", F.to_date(F.date_trunc("week", "work_date")))
    return latest_version(lines, ["staff_id", "week"], "submission_date").drop("week")


def with_current_stores(rows: DataFrame, outlets: DataFrame, salt: list[str]) -> DataFrame:
    """``rows`` with retired store ids replaced by those of their successors."""
    successors = store_remap(outlets).withColumnRenamed("store_id", "_retired")
    found = lookup(rows, successors, "store_id", "_retired", salt)
    return found.withColumn("store_id", F.coalesce("merged_into", "store_id")).drop("merged_into")


def follow_up(plan: DataFrame, sales: DataFrame, visits: DataFrame) -> DataFrame:
    """What became of each planned visit of ``plan``: one row for each rep, day and store.

    ``sales`` are order facts, ``visits`` check-ins. A planned day can be ordered, visited,
    made up for on another day of that week, or missed.
    """
    keys = ["staff_id", "work_date", "store_id"]
    planned = plan.where(F.col("store_id").isNotNull()).groupBy(*keys).agg(
        total("target_qty").alias("planned_qty"), total("target_money").alias("planned_money"), F.lit(True).alias("planned"))
    sold = sales.where(F.col("staff_id").isNotNull() & F.col("store_id").isNotNull()).groupBy(*keys).agg(
        total("product_qty").alias("sold_qty"), total("product_total_money").alias("revenue"), F.lit(True).alias("ordered"))
    seen = visits.select(*keys).distinct().withColumn("visited", F.lit(True))
    days = align([planned, sold, seen], keys)
    # at most seven rows each
    week = Window.partitionBy("staff_id", "store_id", F.date_trunc("week", "work_date"))
    days = days.withColumn("that_week", F.max(F.coalesce("ordered", "visited")).over(week))
    status = (F.when(F.col("ordered"), "ordered").when(F.col("visited"), "visited").when(F.col("that_week"), "other day")
              .otherwise("missed"))
    amounts = [F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("planned_qty", "planned_money", "sold_qty", "revenue")]
    return days.where("planned").select(*keys, *amounts, status.alias("status"))


def week_plan_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """Every planned store visit: whether it took place, and what was sold against the plan."""
    t = Tables(spark, root)
    plan = with_current_stores(current_plan(t.week_plan), t.outlets, ["plan_id", "line_no"])
    visits = live_visits(t).where(F.col("staff_id").isNotNull() & F.col("store_id").isNotNull())
    return follow_up(plan, build_order_facts(spark, root), with_current_stores(visits, t.outlets, ["instance_id"]))


def plan_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Planned money, quantity and stores of each rep and week of a month against actual sales."""
    t = Tables(spark, root)
    keys = ["staff_id", "month", "week"]

    def weekly(rows: DataFrame, qty: str, money: str, name: str) -> DataFrame:
        rows = rows.where(F.col("staff_id").isNotNull()).withColumns({"month": month_start("work_date"), "week": week_of_month("work_date")})
        return rows.groupBy(*keys).agg(total(money).alias(f"{name}_money"), total(qty).alias(f"{name}_qty"),
                                       F.count_distinct("store_id").alias(f"{name}_stores"))

    plan = with_current_stores(current_plan(t.week_plan), t.outlets, ["plan_id", "line_no"])
    both = align([weekly(plan, "target_qty", "target_money", "plan"),
                  weekly(build_order_facts(spark, root), "product_qty", "product_total_money", "actual")], keys).fillna(0)
    return both.select(*keys, "plan_money", "actual_money", ratio("actual_money", "plan_money").alias("att_money"),
                       "plan_qty", "actual_qty", ratio("actual_qty", "plan_qty").alias("att_qty"), "plan_stores", "actual_stores")


def assigned_targets(spark: SparkSession, root: str) -> DataFrame:
    """Product targets that managers assigned to their reps, at list price, against the reps' sales."""
    t = Tables(spark, root)
    keys = ["staff_id", "month", "product_id"]
    lines = t.target_lines.distinct().withColumn("month", parse_period("period")).where(F.col("month").isNotNull())
    targets = latest_version(lines, ["staff_id", "month"], "submission_date").groupBy(*keys).agg(
        F.sum("target_qty").cast(MONEY).alias("target_qty"), F.lit(True).alias("assigned"))
    sold = build_order_facts(spark, root).where(F.col("staff_id").isNotNull()).groupBy(
        "staff_id", month_start("work_date").alias("month"), "product_id").agg(total("product_total_money").alias("revenue"))
    # a fixed list of products
    prices = F.broadcast(t.products.groupBy("product_id").agg(F.max("product_price").alias("price")))
    valued = align([targets, sold], keys).where("assigned").join(prices, "product_id", "left")
    money, revenue = F.col("target_qty") * F.col("price"), F.coalesce("revenue", F.lit(0)).cast(MONEY)
    return valued.select(*keys, "target_qty", money.cast("decimal(38,4)").alias("target_money"), revenue.alias("revenue")).withColumn(
        "attainment", exact_percent("revenue", "target_money"))
