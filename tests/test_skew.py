"""A hot store and many store-less forms: results stay whole and the hot join partition is split.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fieldline.operators.filters import conform
from fieldline.plans import facts
from fieldline.sources.tables import SCHEMAS


def _forms(spark, n):
    rows = []
    for i in range(n):
        store = "HOT0000001" if i % 3 == 0 else (None if i % 3 == 1 else f"S{i:07d}")
        rows.append((f"uuid:{i}", "onsite", "fs1", "R1", store, dt.date(2019, 1, 1 + i % 28),
                     dt.datetime(2019, 1, 1, 8), dt.datetime(2019, 1, 1, 9), f"DH{i}", Decimal("1"), Decimal("1"),
                     None, 0))
    return spark.createDataFrame(rows, SCHEMAS["order_forms"])


def test_hot_and_missing_store_keys(spark):
    n = 3000
    forms = _forms(spark, n)
    lines = spark.createDataFrame([(f"uuid:{i}", 1, "P1", Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1"), None)
                                   for i in range(n)], SCHEMAS["order_lines"])
    outlets = conform(spark.createDataFrame(
        [("HOT0000001", "C1", "R1", dt.datetime(2019, 1, 1))] +
        [(f"S{i:07d}", "C1", "R2", dt.datetime(2019, 1, 1)) for i in range(n) if i % 3 == 2],
        "store_id string, city_id string, salerep_id string, update_hour timestamp_ntz"), SCHEMAS["outlets"])
    staff = conform(spark.createDataFrame([("R1", "fs1")], "staff_id string, username string"), SCHEMAS["staff_roster"])
    products = conform(spark.createDataFrame([("P1", "C1")], "product_id string, categ_id string"), SCHEMAS["products"])
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        f = facts.order_facts(forms, lines, outlets, staff, products)
        counts = {r.store_id: r.n for r in f.groupBy("store_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        assert sum(counts.values()) == n
        assert counts["HOT0000001"] == n // 3 and counts[None] == n // 3
        assert f.where(F.col("store_id") == "HOT0000001").where(F.col("city_id") != "C1").count() == 0
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
