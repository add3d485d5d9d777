"""Restarts: replayed micro-batches and files arriving between runs."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldline.sources.tables import Tables
from fieldline.streaming import calls, sales, streams_sql, visits
from fieldline.streaming.common import epoch_sink

from .compare import assert_same, duck


def test_replayed_epoch_replaces_its_output(spark, tmp_path):
    out = str(tmp_path / "out")
    sink = epoch_sink(out)
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sink(batch, 0)
    sink(batch, 0)  # the same micro-batch again, as after a failure before the commit
    sink(batch.where("k = 2"), 1)
    assert spark.read.parquet(out).count() == 3


def test_history_sink_replay_keeps_ids(spark, tmp_path):
    hist = str(tmp_path / "hist")
    raw = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).call_log
    first, second = raw.where(F.col("batch_id") <= "CB0000000"), raw.where(F.col("batch_id") > "CB0000000")
    sink = calls.history_sink(spark, hist)
    sink(first.drop("pin"), 0)
    sink(second.drop("pin"), 1)
    before = sorted(map(tuple, spark.read.parquet(hist).collect()), key=str)
    sink(second.drop("pin"), 1)  # replay of the second micro-batch
    after = sorted(map(tuple, spark.read.parquet(hist).collect()), key=str)
    assert before == after


def test_files_arriving_between_runs(spark, tmp_path):
    src = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).call_log
    table = tmp_path / "tables"
    folder = str(table / "call_log.parquet")
    batches = sorted(r[0] for r in src.select("batch_id").distinct().collect())
    half = len(batches) // 2
    src.where(F.col("batch_id").isin(batches[:half])).write.parquet(folder)
    first = calls.stream_call_log_ingest(spark, str(table))
    n1 = first.count()
    m1 = first.agg(F.max("keyid")).first()[0]
    # a later export lands in the same folder; the stream resumes where it stopped
    src.where(F.col("batch_id").isin(batches[half:])).write.mode("append").parquet(folder)
    hist = calls.stream_call_log_ingest(spark, str(table))
    assert n1 == src.where(F.col("batch_id").isin(batches[:half])).count()
    assert hist.count() == src.count()
    assert hist.select("keyid").distinct().count() == src.count()
    assert hist.where(F.col("keyid") <= 0).count() == 0
    # all rows of the first run keep their ids; the new ones come after them
    assert hist.where(F.col("batch_id").isin(batches[half:])).agg(F.min("keyid")).first()[0] > m1
    assert "pin" not in hist.columns


@pytest.mark.parametrize("job, table, order, sql", [
    (visits.stream_visit_counts, "visit_checkins", "work_date", streams_sql.STREAM_VISIT_COUNTS),
    (sales.stream_daily_sales, "order_forms", "work_date", streams_sql.STREAM_DAILY_SALES),
    (calls.stream_agent_talk_time, "call_log", "starttime", streams_sql.STREAM_AGENT_TALK_TIME),
])
def test_newest_files_first_lose_nothing(spark, tmp_path, job, table, order, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = getattr(Tables(spark, root), table).withColumn("part", F.ntile(5).over(Window.orderBy(F.col(order).desc())))
    folder = str(tmp_path / f"{table}.parquet")
    for part in range(1, 6):
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
        if part == 3:
            job(spark, str(tmp_path), max_files_per_trigger=1)  # stops here, then goes on with the rest
    assert_same(job(spark, str(tmp_path), max_files_per_trigger=1), duck(root), sql)


def test_forms_that_arrive_late_join_the_facts(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for table in ("order_lines", "outlets", "staff_roster", "products"):
        os.symlink(f"{root}/{table}.parquet", tmp_path / f"{table}.parquet")
    forms = Tables(spark, root).order_forms
    late = F.pmod(F.xxhash64("instance_id"), F.lit(10)) == 0
    path = str(tmp_path / "order_forms.parquet")
    forms.where(~late).write.parquet(path)
    sales.upsert_order_facts(spark, str(tmp_path), batches=2).count()
    forms.where(late).write.mode("append").parquet(path)
    assert_same(sales.upsert_order_facts(spark, str(tmp_path), batches=2), duck(root), streams_sql.UPSERT_ORDER_FACTS)


def test_lines_that_arrive_after_their_form_join_the_facts(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for table in ("order_forms", "outlets", "staff_roster", "products"):
        os.symlink(f"{root}/{table}.parquet", tmp_path / f"{table}.parquet")
    lines = Tables(spark, root).order_lines
    late = F.pmod(F.xxhash64("instance_id", "line_no"), F.lit(10)) == 0
    path = str(tmp_path / "order_lines.parquet")
    lines.where(~late).write.parquet(path)
    before = sales.upsert_order_facts(spark, str(tmp_path), batches=2).count()
    lines.where(late).write.mode("append").parquet(path)
    for _ in range(2):  # the second run finds nothing new
        after = sales.upsert_order_facts(spark, str(tmp_path), batches=2)
        assert_same(after, duck(root), streams_sql.UPSERT_ORDER_FACTS)
    assert after.count() > before


def test_history_survives_a_stop_during_its_first_write(spark, tmp_path):
    history = tmp_path / "history"
    (history / "epoch=0" / "_temporary").mkdir(parents=True)  # what a stopped writer leaves
    raw = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).call_log.drop("pin")
    calls.history_sink(spark, str(history))(raw, 0)
    assert spark.read.parquet(str(history)).select("keyid").distinct().count() == raw.count()


def test_only_days_with_new_rows_are_totalled_again(spark, tmp_path):
    from fieldline.streaming.common import totals_by_day

    schema = "rep string, day date, amount long"
    folder, source = str(tmp_path / "job"), str(tmp_path / "rows")
    rounds = [[("a", "2024-01-01", 1), ("a", "2024-01-02", 2), ("b", None, 4)], [("b", "2024-01-02", 8), ("a", "2024-01-02", 16)],
              [], [("c", None, 32)]]
    want, versions = {}, []
    for new in rounds:
        if new:
            rows = spark.createDataFrame(new, "rep string, day string, amount long")
            rows.withColumn("day", F.col("day").cast("date")).write.mode("append").parquet(source)
        for rep, day, amount in new:
            want[rep, day] = want.get((rep, day), 0) + amount
        got = totals_by_day(spark.readStream.schema(schema).parquet(source), folder, "day",
                            lambda rows: rows.groupBy("rep", "day").agg(F.sum("amount").alias("amount")))
        assert {(r.rep, r.day and str(r.day)): r.amount for r in got.collect()} == want
        versions.append(sorted((tmp_path / "job" / "totals").iterdir()))
    assert [len(v) for v in versions] == [1, 2, 2, 3]
    second = spark.read.parquet(str(versions[1][-1])).collect()
    assert {str(r.day) for r in second} == {"2024-01-02"} and len(second) == 2
