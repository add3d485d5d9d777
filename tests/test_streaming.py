"""Incremental jobs must end equal to their batch definitions, and reruns change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from fieldline.streaming import calls, sales, streams_sql, visits

from .compare import assert_same, duck

ROOT_NAMES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=ROOT_NAMES)
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("job,sql", [
    (calls.stream_agent_talk_time, streams_sql.STREAM_AGENT_TALK_TIME),
    (sales.stream_daily_sales, streams_sql.STREAM_DAILY_SALES),
    (visits.stream_visit_counts, streams_sql.STREAM_VISIT_COUNTS),
    (sales.upsert_order_facts, streams_sql.UPSERT_ORDER_FACTS),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_incremental_equals_batch_and_rerun_is_idempotent(spark, root, con, job, sql):
    first = job(spark, root)
    assert_same(first, con, sql)
    # a second run resumes from the stored progress: nothing new, same result
    assert_same(job(spark, root), con, sql)


def test_call_history_stream(spark, root, con):
    hist = calls.stream_call_log_ingest(spark, root)
    assert_same(hist.drop("keyid"), con, streams_sql.STREAM_CALL_LOG_INGEST_ROWS)
    assert hist.where(F.col("keyid") <= 0).count() == 0
    assert hist.select("keyid").distinct().count() == hist.count()
    # within a batch, key ids increase with row_no
    from pyspark.sql import Window
    w = Window.partitionBy("batch_id").orderBy("keyid")
    bad = hist.withColumn("_prev", F.lag("row_no").over(w)).where(F.col("row_no") < F.col("_prev"))
    assert bad.count() == 0
    again = calls.stream_call_log_ingest(spark, root)
    assert again.count() == hist.count()


def test_upsert_batch_split_does_not_matter(spark, root, con, tmp_path):
    one = sales.upsert_order_facts(spark, root, batches=1, path=str(tmp_path / "one"))
    many = sales.upsert_order_facts(spark, root, batches=7, path=str(tmp_path / "many"))
    assert_same(one, con, streams_sql.UPSERT_ORDER_FACTS)
    assert_same(many, con, streams_sql.UPSERT_ORDER_FACTS)
