"""Distributor receivables statements.

Balances are given by the distributor's statements and are never recomputed
here; the reports only attach names and sum the given amounts to coarser grains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..operators.aggregates import total
from ..operators.joins import lookup
from ..sources.tables import Tables
from .facts import store_attribute

AMOUNTS = ["received", "returned", "inventory", "money", "discount", "paymented", "balance_now"]


def receivables_detail(spark: SparkSession, root: str, npp_id: str | None = None) -> DataFrame:
    """Daily statement lines by store and SKU with store and product names."""
    t = Tables(spark, root)
    b = t.balance_lines if npp_id is None else t.balance_lines.where(F.col("npp_id") == F.lit(npp_id))
    stores = store_attribute(t.outlets, "store_lb").withColumnRenamed("store_id", "_sid")
    # fixed SKU list (tens of rows, does not grow with the data): a bounded broadcast
    prods = F.broadcast(t.products.where(F.col("product_id").isNotNull()).dropDuplicates(["product_id"])
                        .select(F.col("product_id").alias("_pid"), "product_lb"))
    out = lookup(b, stores, "store_id", "_sid", ["balance_id"]).join(prods, F.col("product_id") == prods["_pid"], "left")
    return out.select("balance_id", "work_date", "npp_id", "store_id", "store_lb", "product_id", "product_lb",
                      "received", "returned", "money", "discount", "paymented", "balance_now", "work_date_last")


def receivables_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sums per distributor, store and SKU."""
    t = Tables(spark, root)
    return (t.balance_lines.groupBy("npp_id", "store_id", "product_id", month_start("work_date").alias("month"))
            .agg(*[total(c).alias(c) for c in AMOUNTS], F.count(F.lit(1)).alias("n_rows")))


def receivables_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Per distributor, store, order code and day: amounts summed over the order's SKUs."""
    t = Tables(spark, root)
    return (t.balance_lines.groupBy("npp_id", "store_id", "sales_code", "work_date")
            .agg(*[total(c).alias(c) for c in ("money", "discount", "paymented", "balance_now")],
                 F.count_distinct("product_id").alias("n_skus")))


def receivables_aging(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Outstanding balance of each distributor and store by days since the statement.

    ``as_of`` is a date; by default that of the latest statement. Later lines don't count.
    """
    lines = Tables(spark, root).balance_lines
    day = lines.agg(F.max("work_date").alias("as_of")) if as_of is None else spark.range(1).select(F.lit(str(as_of)).cast("date").alias("as_of"))
    open_ = lines.where("balance_now != 0").join(F.broadcast(day), F.col("work_date") <= F.col("as_of"))  # one row
    age = F.date_diff("as_of", "work_date")
    due = lambda first, last, name: F.coalesce(F.sum(F.when(age.between(first, last), F.col("balance_now"))), F.lit(0)).cast("decimal(18,2)").alias(name)
    return open_.groupBy("npp_id", "store_id").agg(
        due(0, 30, "due_0_30"), due(31, 60, "due_31_60"), due(61, 90, "due_61_90"), due(91, 1 << 30, "due_over_90"),
        total("balance_now").alias("balance"), F.min("work_date").alias("oldest_date"), F.count("*").alias("n_lines"))
