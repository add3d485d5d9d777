"""The cleaned order facts every sales report starts from.

Raw order forms arrive with deleted rows, test accounts, exact repeats and
re-submissions (a new form with the same ``sales_code``). ``kept_forms`` resolves
them to one form per order code; ``order_facts`` attaches the order lines and
the store, rep and product attributes.

Plan shape: the store and staff lookups happen on the form headers (one row per
order) before the join to the much larger line table, so the line table is
shuffled once, on ``instance_id``. The product table is small and does not grow
with the data (a fixed SKU list), so it is broadcast; that also keeps the hot SKU
from skewing a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..operators.filters import in_period, live_rows, not_test_store
from ..operators.joins import lookup
from ..operators.windows import keep_one
from ..session import job_folder, root_tag
from ..sources.snapshots import replace_table
from ..sources.tables import Tables

LINES_PER_TASK = 250_000


def latest_version_order() -> list[Column]:
    """Preference among versions of one order: latest submission first (a missing
    submission time ranks lowest), then the greatest form id."""
    return [F.col("submission_date").desc_nulls_last(), F.col("instance_id").desc()]


FACT_COLUMNS = [
    "sales_code", "instance_id", "line_no", "channel", "staff_id", "store_id", "work_date",
    "starttime", "product_id", "categ_id", "product_qty", "product_total_money",
    "pro_money_payment", "city_id", "salerep_id", "asm_id", "rsm_id",
]


def kept_forms(order_forms: DataFrame) -> DataFrame:
    """One form per ``sales_code``: undeleted, production account, latest version.

    Exact repeats of a form share its ``instance_id`` and collapse in the same step.
    """
    return keep_one(live_rows(order_forms), ["sales_code"], latest_version_order())


def latest_outlets(outlets: DataFrame, tie: str | None = None, cols=None) -> DataFrame:
    """One outlets row per ``store_id``: greatest ``update_hour``, then smallest ``tie`` (nulls last)."""
    order: list[Column] = [F.col("update_hour").desc_nulls_last()]
    if tie:
        order.append(F.col(tie).asc_nulls_last())
    keep = [c for c in (cols or []) if c not in ("store_id", "update_hour")]
    src = outlets if cols is None else outlets.select("store_id", "update_hour", *keep)
    # the remaining columns decide any further tie, so a recomputed task picks the same row
    order += [F.col(c).asc_nulls_last() for c in src.columns
              if c not in ("store_id", "update_hour", tie) and _orderable(src.schema[c].dataType)]
    return keep_one(src.where(F.col("store_id").isNotNull()), ["store_id"], order)


def active_stores(outlets: DataFrame) -> DataFrame:
    """Latest rows of stores that are open, not deleted and no test stores."""
    return latest_outlets(outlets, tie="salerep_id").where(
        (F.col("marked_as_deleted") == 0) & F.col("store_status").isin("ON", "ON1/2") & not_test_store("store_id"))


def _orderable(t) -> bool:
    from pyspark.sql import types as T

    return not isinstance(t, (T.MapType, T.ArrayType, T.StructType))


def store_attribute(outlets: DataFrame, col: str) -> DataFrame:
    """``store_id`` -> ``col`` taken from the store's latest row, ties broken by the smallest ``col``."""
    return latest_outlets(outlets, tie=col, cols=[col]).select("store_id", col)


def store_remap(outlets: DataFrame) -> DataFrame:
    """Retired store id -> replacing id; the smallest target wins when a store has several."""
    return (outlets.where(F.col("store_id").isNotNull() & F.col("merged_into").isNotNull())
            .groupBy("store_id").agg(F.min("merged_into").alias("merged_into")))


def latest_first(tie: str) -> Column:
    """Ordering key whose minimum is a store's latest row, ties broken by the smallest ``tie`` (nulls last)."""
    newest = F.coalesce(-F.unix_micros(F.col("update_hour").cast("timestamp")), F.lit(2 ** 63 - 1))
    return F.struct(newest, F.col(tie).isNull(), F.col(tie))


def store_dimension(outlets: DataFrame) -> DataFrame:
    """Per known store id: the id after one remap hop, and that store's city and rep.

    One grouped pass over the store master gives each id its remap target and its
    own latest attributes; a second lookup of that small result (one row per store)
    attaches the target's attributes. Fact tables then join it once.
    """
    per_store = (outlets.where(F.col("store_id").isNotNull()).groupBy("store_id")
                 .agg(F.min("merged_into").alias("merged_into"),
                      F.min_by(F.struct("city_id", "salerep_id"), latest_first("salerep_id")).alias("_a")))
    mapped = per_store.select("store_id", F.coalesce("merged_into", "store_id").alias("final_store_id"))
    attrs = per_store.select(F.col("store_id").alias("_target"), F.col("_a.city_id").alias("city_id"),
                             F.col("_a.salerep_id").alias("salerep_id"))
    return (mapped.join(attrs, mapped["final_store_id"] == attrs["_target"], "left")
            .select("store_id", "final_store_id", "city_id", "salerep_id"))


def enrich_forms(forms: DataFrame, outlets: DataFrame, staff: DataFrame) -> DataFrame:
    """Remap store ids and attach city, assigned rep and the form staff's managers."""
    dim = store_dimension(outlets).withColumnRenamed("store_id", "_sid")
    managers = (staff.where(F.col("staff_id").isNotNull())
                .select(F.col("staff_id").alias("_stid"), F.col("supasm_id").alias("asm_id"),
                        F.col("suprsm_id").alias("rsm_id"))
                .dropDuplicates(["_stid"]))
    # forms without a store scatter instead of meeting in one reducer
    out = lookup(forms, dim, "store_id", "_sid", ["instance_id"])
    out = out.withColumn("store_id", F.coalesce(F.col("final_store_id"), F.col("store_id")))
    out = out.join(managers, out["staff_id"] == managers["_stid"], "left")
    return out.drop("final_store_id", "_stid")


def order_facts(order_forms: DataFrame, order_lines: DataFrame, outlets: DataFrame,
                staff: DataFrame, products: DataFrame) -> DataFrame:
    """Order-line facts of kept forms with remapped stores and attached attributes."""
    return facts_of_kept(kept_forms(order_forms), order_lines, outlets, staff, products)


def spread(df: DataFrame, keys: Sequence[str], order_lines: DataFrame) -> DataFrame:
    """``df``, made from ``order_lines``, by ``keys`` in parts that a task holds in little memory.

    Adaptive execution sizes parts by their compressed bytes, which can be few for many
    rows, and never makes more than the session's number. Large tables get one part for
    each ``LINES_PER_TASK`` lines instead. Counting the lines of a stored table reads no rows.
    """
    parts = -(-order_lines.count() // LINES_PER_TASK)
    return df.repartition(*([parts] if parts > df.sparkSession.sparkContext.defaultParallelism else []), *keys)


def facts_of_kept(kept: DataFrame, order_lines: DataFrame, outlets: DataFrame,
                  staff: DataFrame, products: DataFrame) -> DataFrame:
    """``order_facts`` for forms already resolved to one per order code."""
    forms = enrich_forms(kept, outlets, staff).select(
        "instance_id", "sales_code", "channel", "staff_id", "store_id", "work_date", "starttime",
        "city_id", "salerep_id", "asm_id", "rsm_id")
    # repeated lines are full copies, so a distinct over the projected columns drops them.
    # Partitioning by the form id first means the distinct and the join with the forms
    # share one shuffle of the line table (the largest table) instead of two.
    lines = order_lines.select("instance_id", "line_no", "product_id", "product_qty",
                               "product_total_money", "pro_money_payment")
    lines = spread(lines, ["instance_id"], order_lines).distinct()
    # fixed SKU list (tens of rows, does not grow with the data): a bounded broadcast
    cat = F.broadcast(products.select(F.col("product_id").alias("_pid"), "categ_id")
                      .where(F.col("_pid").isNotNull()).dropDuplicates(["_pid"]))
    facts = lines.join(forms, "instance_id", "inner")
    facts = facts.join(cat, facts["product_id"] == cat["_pid"], "left").drop("_pid")
    return facts.select(*FACT_COLUMNS)


def build_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order-line facts of the tables under ``root``, which the reports start from."""
    t = Tables(spark, root)
    return t.given("order_facts") or order_facts(t.order_forms, t.order_lines, t.outlets, t.staff_roster, t.products)


def load_order_facts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write a new version of the fact table, partitioned by work month, and return it.

    Without a ``path`` each input folder has a table of its own in the jobs folder. The
    DataFrame can be given to every report step that takes ``facts``.
    """
    path = path or job_folder(spark, "order_fact_table", root_tag(root))
    facts = build_order_facts(spark, root).withColumn("work_month", month_start("work_date"))
    return replace_table(facts, path, partition_by="work_month").select(*FACT_COLUMNS)


def selected_order_facts(spark: SparkSession, root: str, first=None, last=None, region_id="All",
                         city_id="All", categ_id="All", store_type_id="All", staff_id="All") -> DataFrame:
    """Order facts narrowed by the report filters; the value 'All' disables a filter."""
    from ..operators.filters import in_selection

    t = Tables(spark, root)
    facts = in_period(build_order_facts(spark, root), "work_date", first, last)
    attrs = (latest_outlets(t.outlets, tie="store_type_id", cols=["region_id", "store_type_id"])
             .select(F.col("store_id").alias("_sid"), "region_id", "store_type_id"))
    facts = lookup(facts, attrs, "store_id", "_sid", ["instance_id", "line_no"])
    facts = in_selection(facts, region_id=region_id, city_id=city_id, categ_id=categ_id,
                         store_type_id=store_type_id, staff_id=staff_id)
    return facts.select("instance_id", "line_no", "sales_code", "staff_id", "store_id", "work_date",
                        "product_id", "categ_id", "city_id", "region_id", "store_type_id",
                        "product_total_money")


def remap_store_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order forms with retired store ids replaced by their successor (one hop)."""
    t = Tables(spark, root)
    m = store_remap(t.outlets).withColumnRenamed("store_id", "_sid")
    f = t.order_forms.select("instance_id", "sales_code", "store_id")
    out = lookup(f, m, "store_id", "_sid", ["instance_id"])
    new = F.coalesce(F.col("merged_into"), F.col("store_id"))
    return out.select("instance_id", "sales_code", "store_id", new.alias("new_store_id"),
                      F.coalesce(new != F.col("store_id"), F.lit(False)).alias("remapped"))


def latest_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per order code: the submission that counts, how many versions, and whether it was edited."""
    t = Tables(spark, root)
    forms = t.order_forms.where(F.col("marked_as_deleted") == 0).select(
        "sales_code", "instance_id", "submission_date", "sum_money")
    latest_key = F.struct(F.col("submission_date").isNotNull(), F.col("submission_date"), F.col("instance_id"))
    # earliest: smallest submission time with nulls first, then smallest id
    earliest_key = F.struct(F.col("submission_date").isNotNull(), F.col("submission_date"), F.col("instance_id"))
    agg = forms.groupBy("sales_code").agg(
        F.max_by(F.struct("instance_id", "submission_date", "sum_money"), latest_key).alias("_last"),
        F.min_by(F.col("sum_money"), earliest_key).alias("_first_money"),
        F.count_distinct("instance_id").alias("versions"))
    return agg.select(
        "sales_code", F.col("_last.instance_id").alias("instance_id"),
        F.col("_last.submission_date").alias("submission_date"), "versions",
        (~F.col("_last.sum_money").eqNullSafe(F.col("_first_money"))).alias("edited"))


def exclude_test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order forms without deleted rows, non-production accounts or test stores."""
    from ..operators.filters import exclude_test_rows as drop_tests

    t = Tables(spark, root)
    return drop_tests(t.order_forms).select("instance_id", "username", "staff_id", "store_id",
                                            "sales_code", "work_date")
