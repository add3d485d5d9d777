"""Large order tables are dealt out to more tasks than the session's number of partitions.

All rows here are made up for the tests.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldline.plans import facts, sales
from fieldline.session import cut_lineage
from fieldline.sources.tables import SCHEMAS

FORMS = 600


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Forms of one store each, with two lines of P1 and one of P2."""
    folder = str(tmp_path_factory.mktemp("orders"))
    form = {"instance_id": "concat('f', id)", "sales_code": "concat('s', id)", "store_id": "concat('o', id)", "username": "'fs1'",
            "work_date": "date'2019-03-05'", "marked_as_deleted": "0", "update_hour": "timestamp_ntz'2019-01-01 00:00:00'", "salerep_id": "'R1'",
            "staff_id": "'R1'", "line_no": "line", "product_id": "if(line < 2, 'P1', 'P2')", "product_qty": "1", "product_total_money": "10", "pro_money_payment": "9"}
    for name, rows in (("order_forms", spark.range(FORMS)), ("outlets", spark.range(FORMS)), ("staff_roster", spark.range(1)), ("products", spark.range(2).withColumn("line", F.col("id") * 2)),
                       ("order_lines", spark.range(FORMS).withColumn("line", F.explode(F.sequence(F.lit(0), F.lit(2)))))):
        rows.select(*[F.expr(form.get(c.name, "null")).cast(c.dataType).alias(c.name) for c in SCHEMAS[name]]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_facts_of_many_lines_have_many_parts(spark, root, monkeypatch):
    monkeypatch.setattr(facts, "LINES_PER_TASK", 30)
    built = facts.build_order_facts(spark, root)
    assert tasks(built) > 50
    assert built.count() == 3 * FORMS


def test_sales_by_sku_shuffle_facts_once(spark, root):
    sold = sales.sales_by_sku(cut_lineage(facts.build_order_facts(spark, root)).repartition("instance_id"))
    # the one by form, and one more
    assert sold._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sold.groupBy("product_id", "n_orders", "qty", "revenue").count().orderBy("product_id").collect() == [
        ("P1", 1, Decimal(2), Decimal(20), FORMS), ("P2", 1, Decimal(1), Decimal(10), FORMS)]


def test_wide_sales_of_many_stores_have_many_parts(spark, root, monkeypatch):
    monkeypatch.setattr(facts, "LINES_PER_TASK", 30)
    wide = sales.store_sales_wide(spark, root)
    assert tasks(wide) > 50
    assert wide.agg(F.count("*"), F.sum("P1_orders"), F.sum("P2_qty")).first() == (FORMS, FORMS, FORMS)
