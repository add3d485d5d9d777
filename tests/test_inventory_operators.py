"""Operators of the shared vocabulary that the reports use only in part.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fieldline.functions.text import explode_tokens, flags_to_tokens, tokens_to_flags
from fieldline.operators.aggregates import conditional_counts, densify, grand_total, order_hierarchy, pivot_measures
from fieldline.operators.joins import align, flatten_nested, remap_ids
from fieldline.operators.windows import overlay
from fieldline.sources.files import read_form, write_csv
from fieldline.sources.tables import SCHEMAS


def test_read_form_round_trip(spark, tmp_path):
    schema = SCHEMAS["order_forms"]
    rows = [("uuid:1", "onsite", "fs1", "R1", "S1", dt.date(2019, 1, 2), dt.datetime(2019, 1, 2, 8, 30),
             dt.datetime(2019, 1, 2, 9), "DH1", Decimal("10.50"), Decimal("10.00"), "1 2", 0),
            ("uuid:2", "remote", "fs2", None, None, None, None, None, "DH2", None, None, None, 1)]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "forms")
    write_csv(df, path)
    back = read_form(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_read_form_bad_cells_become_null(spark, tmp_path):
    p = tmp_path / "f.csv"
    p.write_text("instance_id,sum_money,work_date,marked_as_deleted\nuuid:1,abc,2019-13-45,x\n", encoding="utf-8")
    schema = SCHEMAS["order_forms"]
    back = read_form(spark, str(p), schema).first()
    assert back.instance_id == "uuid:1" and back.sum_money is None and back.work_date is None
    assert back.marked_as_deleted is None


def test_overlay_prefers_edits(spark):
    base = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    edits = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    assert sorted(map(tuple, overlay(base, edits, ["k"]).collect())) == [("a", 1), ("b", 20), ("c", 30)]


def test_densify_and_conditional_counts(spark):
    df = spark.createDataFrame([("s1", "p1", 2), ("s2", "p2", 0)], "s string, p string, q int")
    skus = spark.createDataFrame([("p1",), ("p2",), (None,)], "p string")
    assert densify(df, ["s"], skus, "p").count() == 4
    c = conditional_counts(df, [], {"positive": F.col("q") > 0}, {"stores": (F.col("q") >= 0, "s")}).first()
    assert (c.positive, c.stores) == (1, 2)


def test_grand_total_and_hierarchy_order(spark):
    df = spark.createDataFrame([("A", "x", 1), ("A", None, 3), ("B", "y", 2)], "g string, h string, v int")
    tot = grand_total(df, {"v": F.sum("v")})
    assert tot.where("is_total").first().v == 6
    assert [tuple(r) for r in order_hierarchy(df, ["g", "h"]).collect()] == [("A", "x", 1), ("A", None, 3), ("B", "y", 2)]


def test_pivot_has_fixed_columns(spark):
    df = spark.createDataFrame([("r", "C1", 5), ("r", "C9", 7)], "r string, c string, v int")
    wide = pivot_measures(df, ["r"], "c", ["C1", "C2"], {"v": F.col("v")})
    assert wide.columns == ["r", "C1_v", "C2_v"] and tuple(wide.first()) == ("r", 5, None)


def test_token_helpers(spark):
    df = spark.createDataFrame([("x", None, "x"), (None, None, None)], "a string, b string, c string")
    assert [r[0] for r in df.select(flags_to_tokens(["a", "b", "c"], ["Mon", "Tue", "Wed"])).collect()] == ["Mon Wed", None]
    t = spark.createDataFrame([("Mon  Wed Mon",), (None,)], "d string")
    f = tokens_to_flags("d", ["Mon", "Tue", "Wed"])
    assert [tuple(r) for r in t.select(f["Mon"], f["Tue"], f["frequency"]).collect()] == [(1, 0, 2), (0, 0, 0)]
    assert explode_tokens(t, "d", "day").count() == 3


def test_nested_form_and_alignment(spark):
    top = spark.createDataFrame([("u1", "f1")], "_URI string, instance_id string")
    mid = spark.createDataFrame([("m1", "u1", "C1"), ("m2", "u1", "C2")], "_URI string, _PARENT_AURI string, categ string")
    low = spark.createDataFrame([("l1", "m1", "p1"), ("l2", "m2", "p2"), ("l3", "m2", "p3")],
                                "_URI string, _PARENT_AURI string, product string")
    flat = flatten_nested([top, mid, low])
    assert sorted((r.categ, r.product) for r in flat.collect()) == [("C1", "p1"), ("C2", "p2"), ("C2", "p3")]
    a = spark.createDataFrame([(None, 1), ("k", 2)], "k string, x int")
    b = spark.createDataFrame([(None, 10)], "k string, y int")
    got = {(r.k, r.x, r.y) for r in align([a, b], ["k"]).collect()}
    assert got == {("k", 2, None), (None, 1, 10)}, "null keys align with null keys"
    m = spark.createDataFrame([("old", "new"), ("old", "newer")], "o string, n string")
    ids = spark.createDataFrame([("old",), ("x",), (None,)], "sid string")
    assert sorted(map(str, [r.sid for r in remap_ids(ids, m, "sid", "o", "n").collect()])) == ["None", "new", "x"]


def test_period_filters(spark):
    from fieldline.operators.filters import in_period

    df = spark.createDataFrame([(dt.date(2018, 9, 1),), (dt.date(2018, 9, 2),), (dt.date(2018, 10, 1),),
                                (dt.date(2019, 9, 2),)], "d date")
    assert in_period(df, "d", "2018-09-02", "2018-09-01").count() == 0
    assert in_period(df, "d", "2018-09-01", "2018-09-30").count() == 2
    assert in_period(df, "d", year=2018, month=9).count() == 2
    assert in_period(df, "d", year=2018).count() == 3
    assert in_period(df, "d", year=2018, month=9, week_of_month=2).count() == 1
    assert in_period(df, "d", months=("2018-09", "2018-10")).count() == 3


def test_upload_intake_and_header_promotion(spark, tmp_path):
    from fieldline.sources.files import read_uploads
    from fieldline.sources.uploads import promote_header

    # two made-up sheets: a banner line, the header (columns in different orders), data rows
    (tmp_path / "a.csv").write_text(
        "DANH SÁCH KHÁCH HÀNG,,\nTên KH,MÃ  KH ,Mã Tỉnh\nNT An,BLM00000001,BLM\nNT Bình,,HVA\n",
        encoding="utf-8")
    (tmp_path / "b.csv").write_text("Mã Tỉnh,Tên KH,Số ĐT\nNGS,NT Chi,0912\n,,\n", encoding="utf-8")
    raw = read_uploads(spark, str(tmp_path), n_cells=3)
    got = promote_header(raw).select("row_no", "store_lb", "store_id", "city_id", "store_phone").collect()
    rows = sorted(tuple(r) for r in got)
    assert rows == [(2, "NT Chi", None, "NGS", "0912"), (3, "NT An", "BLM00000001", "BLM", None),
                    (4, "NT Bình", None, "HVA", None)]
