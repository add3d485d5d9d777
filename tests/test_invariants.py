"""Laws the jobs must keep, checked on the real tables."""

import datetime as dt
import inspect
import os

import pytest
from pyspark.sql import functions as F

from fieldline.plans import  facts, kpis, masterdata, sales, visits
from fieldline.sources.tables import Tables

from .compare import rows_of_spark


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _same(a, b):
    key = str
    assert sorted(rows_of_spark(a), key=key) == sorted(rows_of_spark(b), key=key)


def test_results_survive_repartitioning(spark, root):
    t = Tables(spark, root)
    base = facts.order_facts(t.order_forms, t.order_lines, t.outlets, t.staff_roster, t.products)
    shuffled = facts.order_facts(t.order_forms.repartition(7), t.order_lines.repartition(3),
                                 t.outlets.repartition(5), t.staff_roster, t.products)
    _same(base, shuffled)
    _same(sales.sales_subtotals(base, t.staff_roster), sales.sales_subtotals(shuffled.repartition(11), t.staff_roster))


def test_subtotals_add_up(spark, root):
    sub = sales.store_sales_subtotals(spark, root)
    store = sub.where("level = 'store'").agg(F.sum("revenue")).first()[0]
    total = sub.where("level = 'total'").first().revenue
    assert store == total
    # every area subtotal equals its store rows
    s = sub.where("level = 'store' AND asm_id IS NOT NULL").groupBy("rsm_id", "asm_id").agg(F.sum("revenue").alias("r"))
    a = sub.where("level = 'asm'").select("rsm_id", "asm_id", F.col("revenue").alias("r"))
    assert s.exceptAll(a).count() == 0 and a.exceptAll(s).count() == 0


def test_lookups_keep_row_counts(spark, root):
    t = Tables(spark, root)
    kept = facts.kept_forms(t.order_forms)
    assert facts.enrich_forms(kept, t.outlets, t.staff_roster).count() == kept.count()


def test_new_ids_unique_and_unused(spark, root):
    t = Tables(spark, root)
    ids = masterdata.allocate_store_ids(spark, root)
    assert ids.select("store_id").distinct().count() == ids.count()
    assert ids.join(t.outlets, "store_id", "left_semi").count() == 0


def test_reapplying_an_upload_with_ids_changes_no_business_field(spark, root):
    t = Tables(spark, root)
    prepared = masterdata.upload_with_ids(t.outlet_uploads, t.outlets, t.staff_roster)
    master = facts.latest_outlets(t.outlets, tie="salerep_id")
    stamp1 = spark.createDataFrame([(dt.datetime(2020, 1, 1),)], "_t timestamp_ntz")
    once = masterdata.merge_master(master, prepared, stamp1)
    stamp2 = spark.createDataFrame([(dt.datetime(2020, 2, 1),)], "_t timestamp_ntz")
    twice = masterdata.merge_master(once, prepared, stamp2)
    fields = ["store_id"] + masterdata.MERGE_FIELDS + ["city_id"]
    _same(once.select(*fields), twice.select(*fields))
# jobs that write files, and the two whose Unicode normalisation is an Arrow-batched pandas function
WRITERS = {"sales_report_bundle", "store_survey_report", "append_call_log", "merge_outlet_master",
           "merge_outlets_by_natural_key", "export_outlet_master_csv", "export_new_stores_json",
           "import_outlet_sheets", "store_survey_rows", "refresh_rep_kpis", "load_order_facts"}
NFC_USERS = {"standardise_store_names", "ascii_store_names"}


def unpartitioned_windows(node) -> int:
    """Window operators in a logical plan that have no partition key."""
    n = 1 if node.getClass().getSimpleName() == "Window" and node.partitionSpec().isEmpty() else 0
    children = node.children()
    return n + sum(unpartitioned_windows(children.apply(i)) for i in range(children.size()))


def test_window_check_detects_global_windows(spark):
    from pyspark.sql import Window

    bad = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert unpartitioned_windows(bad._jdf.queryExecution().optimizedPlan()) == 1
    assert unpartitioned_windows(good._jdf.queryExecution().optimizedPlan()) == 0


def test_wide_sales_report_matches_long_form(spark, root):
    long = {(r.salerep_id, r.store_id, r.product_id): r for r in sales.store_sales_by_sku(spark, root).collect()}
    wide = sales.store_sales_wide(spark, root, skus=["SP007", "SP001", "SP999"])
    for r in wide.collect():
        for sku in ("SP007", "SP001", "SP999"):
            lr = long.get((r.salerep_id, r.store_id, sku))
            assert getattr(r, f"{sku}_orders") == (lr.n_orders if lr else 0)
            assert getattr(r, f"{sku}_revenue") == (lr.revenue if lr else None)
    assert wide.count() == len({(k[0], k[1]) for k in long})


def test_each_folder_has_its_own_fact_table(spark, root):
    other = os.path.join(os.path.dirname(root), "sf0.001")
    first, second = facts.load_order_facts(spark, root), facts.load_order_facts(spark, other)
    assert sorted(rows_of_spark(first), key=str) == sorted(rows_of_spark(facts.build_order_facts(spark, root)), key=str)
    assert sorted(rows_of_spark(second), key=str) == sorted(rows_of_spark(facts.build_order_facts(spark, other)), key=str)


@pytest.mark.parametrize("report", [kpis.rep_monthly_kpis, sales.store_sales_subtotals,
                                    sales.director_sales_totals, visits.no_purchase_by_sku])
def test_reports_read_the_order_lines_at_most_once(spark, root, report):
    """What several parts of a report need is written as a small table first, or comes from one aggregate."""
    plan = report(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "product_total_money" in line for line in plan.splitlines()) <= 1
