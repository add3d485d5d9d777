"""Store audit reports: merchandising (POSM) logs, shelf stock, competitor prices, quizzes.

The six audit forms arrive stacked in one table under a ``form`` tag, each
filling its own columns. Every report filters its form first, so the scan reads
only the columns and row groups it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import clock, month_start
from ..functions.text import decode, media_url, squish
from ..operators.joins import lookup
from ..operators.windows import keep_one
from ..session import job_folder, root_tag
from ..sources.snapshots import replace_table
from ..sources.tables import SCHEMAS, Tables
from .facts import latest_outlets, store_attribute

# form tag -> source name in the merchandising log
POSM_SOURCES = {"posm_track": "tracking", "posm_check": "monitoring", "posm_handover": "handover"}
# merchandising check verdict codes and their labels
VERDICTS = {"1": "Tốt", "2": "Đạt", "3": "Không đạt"}
DEFAULT_MEDIA_BASE = "/media/"


def _form(t: Tables, *forms: str) -> DataFrame:
    return t.store_audits.where(F.col("form").isin(*forms)).dropDuplicates()


def posm_entries(audits: DataFrame, base_url: str) -> DataFrame:
    """The three merchandising forms as one log: source tag, decoded verdict, photo link."""
    a = audits.where(F.col("form").isin(*POSM_SOURCES))
    return a.select(
        "instance_id", decode("form", POSM_SOURCES).alias("source"), "staff_id", "store_id", "work_date",
        clock("starttime").alias("clock"), "posm_id", "posm_lb", "qty",
        decode("evaluate", VERDICTS).alias("verdict"), media_url("image1", base_url).alias("image_url"), "note")


def posm_log(spark: SparkSession, root: str, base_url: str = DEFAULT_MEDIA_BASE) -> DataFrame:
    t = Tables(spark, root)
    return posm_entries(_form(t, *POSM_SOURCES), base_url)


def posm_verdict_summary(spark: SparkSession, root: str) -> DataFrame:
    """Checked merchandising items per store and month by verdict code."""
    t = Tables(spark, root)
    a = _form(t, "posm_check")
    ev = F.col("evaluate")
    return (a.groupBy("store_id", month_start("work_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_items"), F.count_if(ev == "1").alias("n_1"),
                 F.count_if(ev == "2").alias("n_2"), F.count_if(ev == "3").alias("n_3"),
                 F.count_if(~F.coalesce(ev.isin("1", "2", "3"), F.lit(False))).alias("n_other")))


def stock_levels_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest shelf count per store and SKU: the most recent stock form's total for the SKU."""
    t = Tables(spark, root)
    a = _form(t, "stock").where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                                & F.col("starttime").isNotNull())
    per_form = a.groupBy("store_id", "product_id", "instance_id").agg(
        F.max("starttime").alias("counted_at"), F.sum("qty").cast("bigint").alias("qty"))
    latest = keep_one(per_form, ["store_id", "product_id"],
                      [F.col("counted_at").desc(), F.col("instance_id").desc()])
    return latest.select("store_id", "product_id", "counted_at", "instance_id", "qty")


def competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Monthly competitor price statistics per brand."""
    t = Tables(spark, root)
    a = _form(t, "competitor").where(F.col("competitor_brand").isNotNull() & F.col("competitor_price").isNotNull())
    return (a.groupBy(F.trim("competitor_brand").alias("competitor_brand"), month_start("work_date").alias("month"))
            .agg(F.min("competitor_price").alias("min_price"),
                 F.avg(F.col("competitor_price").cast("double")).alias("mean_price"),
                 F.max("competitor_price").alias("max_price"),
                 F.count_distinct("store_id").alias("n_stores"), F.count(F.lit(1)).alias("n_obs")))


def quiz_answer_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Counts of coded quiz answers per region, question and answer."""
    t = Tables(spark, root)
    a = _form(t, "quiz").where(F.col("quiz_answers").isNotNull())
    region = store_attribute(t.outlets, "region_id").withColumnRenamed("store_id", "_sid")
    a = lookup(a, region, "store_id", "_sid", ["instance_id", "starttime"])
    answers = a.select("region_id", F.posexplode("quiz_answers").alias("_pos", "answer"))
    return (answers.groupBy("region_id", (F.col("_pos") + 1).cast("int").alias("question"), "answer")
            .agg(F.count(F.lit(1)).alias("n")))


def audit_activity_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Audit forms, audited stores and auditing staff per region, form and month."""
    t = Tables(spark, root)
    a = t.store_audits.dropDuplicates()
    region = store_attribute(t.outlets, "region_id").withColumnRenamed("store_id", "_sid")
    a = lookup(a, region, "store_id", "_sid", ["instance_id", "starttime", "product_id", "posm_id"])
    return (a.groupBy("region_id", "form", month_start("work_date").alias("month"))
            .agg(F.count_distinct("instance_id").alias("n_forms"), F.count_distinct("store_id").alias("n_stores"),
                 F.count_distinct("staff_id").alias("n_staff")))


def form_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per form and column: rows of the form and how many fill the column (one pass)."""
    t = Tables(spark, root)
    cols = [f.name for f in SCHEMAS["store_audits"].fields if f.name != "form"]
    counts = t.store_audits.groupBy("form").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = counts.unpivot(["form", "rows"], cols, "column", "filled")
    return long.select("form", "column", "rows", F.col("filled").cast("bigint").alias("filled"),
                       (F.col("filled") == 0).alias("empty"))


def survey_tables(audits: DataFrame, outlets: DataFrame, staff: DataFrame, by: str = "staff") -> dict[str, DataFrame]:
    """The five decoded store-survey tables, grouped by staff or by region.

    posm: merchandising pieces and checks per group and material; stock: counted
    quantity per group and SKU; competitors: observed prices per group and brand;
    stores: per audited store its profile and audit count; quiz: answer counts per
    group, question and answer.
    """
    stores = (latest_outlets(outlets, tie="region_id", cols=["store_lb", "store_type_id", "city_id", "region_id"])
              .select(F.col("store_id").alias("_sid"), "store_lb", "store_type_id", "city_id", "region_id"))
    names = (staff.where(F.col("staff_id").isNotNull()).dropDuplicates(["staff_id"])
             .select(F.col("staff_id").alias("_stid"), "staff_lb"))
    a = (audits.dropDuplicates().join(stores, audits["store_id"] == stores["_sid"], "left")
         .join(names, audits["staff_id"] == names["_stid"], "left"))
    group = ["staff_id", "staff_lb"] if by == "staff" else ["region_id"]
    posm = (a.where(F.col("form").isin(*POSM_SOURCES)).withColumn("source", decode("form", POSM_SOURCES))
            .groupBy(*group, "source", "posm_id", "posm_lb")
            .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("pieces"),
                 *[F.count_if(F.col("evaluate") == code).alias(f"n_{code}") for code in VERDICTS]))
    stock = (a.where(F.col("form") == "stock").groupBy(*group, "product_id")
             .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("counted"),
                  F.count_distinct("store_id").alias("n_stores")))
    comp = (a.where((F.col("form") == "competitor") & F.col("competitor_brand").isNotNull())
            .groupBy(*group, F.trim("competitor_brand").alias("competitor_brand"))
            .agg(F.min("competitor_price").alias("min_price"), F.max("competitor_price").alias("max_price"),
                 F.avg(F.col("competitor_price").cast("double")).alias("mean_price")))
    prof = (a.where(F.col("store_id").isNotNull())
            .groupBy(*group, "store_id", "store_lb", "store_type_id", "city_id")
            .agg(F.count_distinct("instance_id").alias("n_audits"), F.max("work_date").alias("last_audit")))
    quiz = (a.where((F.col("form") == "quiz") & F.col("quiz_answers").isNotNull())
            .select(*group, F.posexplode("quiz_answers").alias("_pos", "answer"))
            .groupBy(*group, (F.col("_pos") + 1).cast("int").alias("question"), "answer")
            .agg(F.count(F.lit(1)).alias("n")))
    return {"posm": posm, "stock": stock, "competitors": comp, "stores": prof, "quiz": quiz}


def store_survey_report(spark: SparkSession, root: str, by: str = "staff", out: str | None = None) -> DataFrame:
    """Write the five survey tables as one multi-table report; return each table's row count."""
    from ..sources.files import write_report

    t = Tables(spark, root)
    tables = survey_tables(t.store_audits, t.outlets, t.staff_roster, by)
    counts = write_report(tables, out or job_folder(spark, "store_survey_report", root_tag(root), by))
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "name string, rows bigint")


# form: the table that its rows go to
SURVEY_TABLES = {"stock": "stock", "posm_track": "merchandising", "posm_check": "merchandising", "posm_handover": "merchandising",
                 "competitor": "competitor", "quiz": "quiz"}
SURVEY_COLUMNS = ["instance_id", "form", "staff_id", "staff_lb", "region_id", "region_lb", "store_id", "store_lb", "store_add", "work_date",
                  "starttime", "product_id", "product_lb", "posm_id", "posm_lb", "qty", "verdict", "image1", "competitor_brand",
                  "competitor_price", *[f"q{i}" for i in range(1, 8)], "note"]


def survey_rows(t: Tables) -> DataFrame:
    """Survey rows with names in place of ids, decoded verdicts and a column for each quiz answer."""
    stores = latest_outlets(t.outlets, tie="store_lb", cols=["store_lb", "store_add", "region_id"]).drop("update_hour").withColumnRenamed("store_id", "_store")
    names = t.staff_roster.where(F.col("staff_id").isNotNull()).groupBy(F.col("staff_id").alias("_staff")).agg(F.min("staff_lb").alias("staff_lb"))
    regions = t.staff_roster.where(F.col("region_id").isNotNull()).groupBy(F.col("region_id").alias("_region")).agg(F.min("region_lb").alias("region_lb"))
    # a fixed list of products
    products = F.broadcast(t.products.where(F.col("product_id").isNotNull()).groupBy(F.col("product_id").alias("_product")).agg(F.min("product_lb").alias("product_lb")))
    stores = lookup(stores, regions, "region_id", "_region", ["_store"])
    rows = lookup(lookup(t.store_audits.distinct(), stores, "store_id", "_store", ["instance_id"]), names, "staff_id", "_staff", ["instance_id"])
    rows = rows.join(products, F.col("product_id") == F.col("_product"), "left")
    filled = lambda c: F.when(squish(c) != "", F.col(c))
    return rows.withColumns({"verdict": decode("evaluate", VERDICTS), "note": filled("note"), "image1": filled("image1")} | {
        f"q{i}": F.get("quiz_answers", F.lit(i - 1)) for i in range(1, 8)}).select(*SURVEY_COLUMNS)


def store_survey_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the decoded survey rows and return them.

    One pass over the forms writes them all; each kind has a folder of its own below the
    version (``report=stock``, ``merchandising``, ``competitor`` and ``quiz``).
    """
    rows = survey_rows(Tables(spark, root)).withColumn("report", F.coalesce(decode("form", SURVEY_TABLES), F.lit("other")))
    return replace_table(rows, out or job_folder(spark, "store_survey_rows", root_tag(root)), partition_by="report").select(*SURVEY_COLUMNS)
