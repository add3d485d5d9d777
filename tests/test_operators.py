"""Hand-made edge cases for the shared expressions and operators.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldline.functions.calendar import week_of_month, week_of_year
from fieldline.functions.calls import caller_account, caller_display, to_hms, to_seconds
from fieldline.functions.text import clean_phone, join_present, squish
from fieldline.operators.filters import conform, scope_to_user
from fieldline.operators.windows import dense_number, last_event_date, latest_version, number_within
from fieldline.plans.kpis import monthly_kpis
from fieldline.plans.masterdata import allocate_ids, merge_master
from fieldline.plans.sales import sales_subtotals
from fieldline.sources.tables import SCHEMAS


def table(spark, name, rows):
    """A DataFrame with the declared schema of ``name``; missing columns are null."""
    cols = sorted({k for r in rows for k in r})
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                               ", ".join(f"{c} {SCHEMAS[name][c].dataType.simpleString()}" for c in cols))
    return conform(df, SCHEMAS[name])


def one(df):
    return [tuple(r) for r in df.collect()]


def test_text_expressions(spark):
    df = spark.createDataFrame([(" a ", None, "b"), (None, None, None)], "x string, y string, z string")
    assert [r[0] for r in df.select(join_present(["x", "y", "z"], "-")).collect()] == ["a-b", None]
    assert spark.range(1).select(squish(F.lit(" a  b "))).first()[0] == "a b"
    ph = spark.createDataFrame([("912.345-678 (home)",), (None,), ("0912345678",)], "p string")
    assert [r[0] for r in ph.select(clean_phone("p")).collect()] == ["0912345678", None, "0912345678"]


def test_caller_parts(spark):
    df = spark.createDataFrame([('"Desk 1" <101>',), ("102",)], "c string")
    assert one(df.select(caller_display("c"), caller_account("c"))) == [("Desk 1", "101"), ("102", "")]


def test_calendar_weeks(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 7),), (dt.date(2018, 1, 8),), (dt.date(2018, 9, 1),),
                                (dt.date(2018, 9, 2),), (dt.date(2018, 9, 30),)], "d date")
    # 2018-01-07 is a Sunday: it opens the second calendar row of January
    assert one(df.select(week_of_year("d"), week_of_month("d"))) == [(1, 2), (2, 2), (35, 1), (35, 2), (39, 6)]


def test_durations(spark):
    df = spark.createDataFrame([(3725,), (90000,), (-1,), (None,)], "s long")
    assert [r[0] for r in df.select(to_hms("s")).collect()] == ["01:02:05", "25:00:00", None, None]
    t = spark.createDataFrame([("1:02:05",), ("25:00:00",), ("x",), ("1:2:3",)], "t string")
    assert [r[0] for r in t.select(to_seconds("t")).collect()] == [3725, 90000, None, None]


def test_subtotals_drop_missing_managers(spark):
    staff = table(spark, "staff_roster", [
        {"staff_id": "R1", "supasm_id": "A1", "suprsm_id": "M1"},
        {"staff_id": "R2", "supasm_id": "A1", "suprsm_id": "M1"},
        {"staff_id": "R3"}])
    facts = spark.createDataFrame(
        [("R1", "S1", Decimal("10"), Decimal("10"), Decimal("1")), ("R2", "S2", Decimal("20"), Decimal("20"), Decimal("1")),
         ("R3", "S3", Decimal("5"), Decimal("5"), Decimal("1"))],
        "salerep_id string, store_id string, product_total_money decimal(18,2), pro_money_payment decimal(18,2), "
        "product_qty decimal(18,2)")
    rows = sales_subtotals(facts, staff).collect()
    out = {(r.level, r.asm_id, r.rsm_id): r.revenue for r in rows if r.level != "store"}
    assert out == {("asm", "A1", "M1"): 30, ("rsm", None, "M1"): 30, ("total", None, None): 35}
    assert sum(r.revenue for r in rows if r.level == "store") == 35


def test_latest_version_keeps_ties(spark):
    df = spark.createDataFrame([("k", 1, dt.datetime(2019, 1, 2)), ("k", 2, dt.datetime(2019, 1, 2)),
                                ("k", 3, dt.datetime(2019, 1, 1)), ("n", 4, None), ("n", 5, None)],
                               "k string, v int, ts timestamp_ntz")
    assert sorted(r.v for r in latest_version(df, ["k"], "ts").collect()) == [1, 2, 4, 5]


def test_last_purchase_carried_forward(spark):
    ev = spark.createDataFrame([("A", dt.date(2019, 1, 1), True), ("A", dt.date(2019, 1, 3), False),
                                ("A", dt.date(2019, 1, 5), False), ("B", dt.date(2019, 1, 2), False)],
                               "store_id string, work_date date, purchase boolean")
    got = {(r.store_id, r.work_date.day): r.last_purchase
           for r in last_event_date(ev, ["store_id"], "work_date", "purchase", "last_purchase").collect()}
    assert got[("A", 3)] == dt.date(2019, 1, 1) and got[("A", 5)] == dt.date(2019, 1, 1) and got[("B", 2)] is None


def test_numbering_is_dense_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).cast("string").alias("g"), F.col("id"))
    n = dense_number(df, ["id"], out="n", start=10, buckets=5)
    assert sorted(r.n for r in n.collect()) == list(range(11, 1011))
    w = number_within(df, ["g"], [F.col("id")], out="k", buckets=5)
    for g, rows in w.groupBy("g").agg(F.sort_array(F.collect_list("k")).alias("ks")).collect():
        assert rows == list(range(1, len(rows) + 1))


def test_new_ids_continue_the_prefix(spark):
    outlets = table(spark, "outlets", [{"store_id": "BLM00000007"}, {"store_id": "BLM00000003"},
                                       {"store_id": "TDX10000002"}, {"store_id": "BLMX0000099"}])
    new = spark.createDataFrame(
        [("u", 5, dt.datetime(2019, 1, 1), "BLM", "MB"), ("u", 3, dt.datetime(2019, 1, 1), "BLM", "MB"),
         ("u", 4, dt.datetime(2019, 1, 1), "TDX", "T1"), ("u", 6, dt.datetime(2019, 1, 1), "NEW", "MB")],
        "upload_id string, row_no long, uploaded_at timestamp_ntz, city_id string, region_id string")
    got = {r.row_no: r.store_id for r in allocate_ids(new, outlets).collect()}
    assert got == {3: "BLM00000008", 5: "BLM00000009", 4: "TDX10000003", 6: "NEW00000001"}


def test_merge_scope_uses_two_separate_sets(spark):
    master = table(spark, "outlets", [
        {"store_id": "S1", "city_id": "A", "salerep_id": "R1", "store_status": "ON"},
        {"store_id": "S2", "city_id": "B", "salerep_id": "R2", "store_status": "ON"},
        {"store_id": "S3", "city_id": "A", "salerep_id": "R2", "store_status": "ON"},
        {"store_id": "S4", "city_id": "C", "salerep_id": "R1", "store_status": "ON"},
        {"store_id": "TEST1", "city_id": "A", "salerep_id": "R1", "store_status": "ON"}])
    up = spark.createDataFrame(
        [("S1", "A", "R1", "n1", ".", None, "ON", "Mon", dt.datetime(2019, 1, 1), 3),
         ("S2", "B", "R2", "n2", ".", None, "ON", "Tue", dt.datetime(2019, 1, 1), 4),
         ("S9", "A", "R1", "n9", ".", None, "ON", "Wed", dt.datetime(2019, 1, 1), 5)],
        "store_id string, city_id string, salerep_id string, store_lb string, store_type_id string, "
        "store_phone string, store_status string, visitday_id string, uploaded_at timestamp_ntz, row_no long")
    stamp = spark.createDataFrame([(dt.datetime(2020, 1, 1),)], "_t timestamp_ntz")
    got = {r.store_id: (r.action, r.store_status) for r in merge_master(master, up, stamp).collect()}
    assert got == {"S1": ("update", "ON"), "S2": ("update", "ON"), "S3": ("off", "OFF"),
                   "S4": ("keep", "ON"), "TEST1": ("keep", "ON"), "S9": ("insert", "ON")}


def test_returns_without_sales(spark):
    d = dt.datetime(2019, 3, 5, 9)
    empty_facts = spark.createDataFrame([], "staff_id string, starttime timestamp_ntz, product_total_money "
                                            "decimal(18,2), sales_code string, store_id string")
    forms = table(spark, "order_forms", [{"instance_id": "x", "staff_id": None}]).where(F.lit(False))
    returns = table(spark, "return_forms", [{"instance_id": "r", "username": "fs1", "staff_id": "R1",
                                             "starttime": d, "money_total": Decimal("40"), "marked_as_deleted": 0}])
    visits = table(spark, "visit_checkins", [{"instance_id": "v"}]).where(F.lit(False))
    r = monthly_kpis(empty_facts, forms, returns, visits).collect()[0]
    assert (r.revenue, r.payment, r.discount, r.revenue_avg) == (Decimal("-40.00"), Decimal("-40.00"), 0, None)


@pytest.mark.parametrize("user,expected", [("fs9", []), ("nobody", []), ("fsa", ["R1", "R2"]), ("fsad", ["R1", "R2", "R9"])])
def test_scope_by_role(spark, user, expected):
    staff = table(spark, "staff_roster", [
        {"staff_id": "R1", "username": "fs1", "user_role": "SR", "supasm_id": "A"},
        {"staff_id": "R2", "username": "fs2", "user_role": "SR", "supasm_id": "A"},
        {"staff_id": "A", "username": "fsa", "user_role": "ASM"},
        {"staff_id": "X", "username": "fs9", "user_role": "GUEST"},
        {"staff_id": "Z", "username": "fsad", "user_role": "ADMIN"}])
    rows = spark.createDataFrame([("R1",), ("R2",), ("R9",)], "staff_id string")
    got = sorted(r.staff_id for r in scope_to_user(rows, staff, user).collect())
    assert got == expected


def test_half_even_rounding_follows_the_double(spark):
    from fieldline.functions.numbers import ratio

    df = spark.createDataFrame([(228643000, 20000000), (1, 8), (3, 8), (1, 0)], "n long, d long")
    # 1143.215 is stored as 1143.2149...; 12.5 and 37.5 are exact ties that go to even
    assert [r[0] for r in df.select(ratio("n", "d")).collect()] == [1143.21, 12.5, 37.5, None]
    assert [r[0] for r in df.select(ratio("n", "d", scale=1.0, digits=1)).collect()][1:3] == [0.1, 0.4]


def test_global_numbering_on_wide_rows(spark, data_dir):
    import os

    from pyspark.sql import Window

    from fieldline.plans.calls import normalise_calls
    from fieldline.sources.tables import Tables

    # wide rows: adaptive execution coalesces partitions differently per branch
    rows = normalise_calls(Tables(spark, os.path.join(data_dir, "sf0.1")).call_log)
    got = dense_number(rows, ["batch_id", "row_no"], out="keyid")
    want = rows.withColumn("keyid", F.row_number().over(Window.orderBy("batch_id", "row_no")))
    assert got.select("keyid").distinct().count() == got.count()
    a = got.groupBy("batch_id").agg(F.min("keyid"), F.max("keyid"))
    b = want.groupBy("batch_id").agg(F.min("keyid"), F.max("keyid"))
    assert a.exceptAll(b).count() == 0


def test_a_period_without_sales_has_its_total(spark, data_dir):
    from fieldline.plans.sales import store_sales_subtotals

    rows = store_sales_subtotals(spark, f"{data_dir}/sf0.001", first="2035-01-01").collect()
    assert [(r.level, r.store_id, r.revenue, r.qty) for r in rows] == [("total", None, 0, 0)]


def test_call_history_goes_on_after_a_stopped_write(spark, data_dir, tmp_path):
    from fieldline.plans.calls import append_call_log

    history = tmp_path / "history"
    (history / "_temporary").mkdir(parents=True)  # what a write leaves that stopped before its first file
    first = append_call_log(spark, f"{data_dir}/sf0.001", str(history)).count()
    ids = sorted(r.keyid for r in append_call_log(spark, f"{data_dir}/sf0.001", str(history)).collect())
    assert first > 0 and ids == list(range(1, 2 * first + 1))
