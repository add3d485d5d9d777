"""Streaming call-centre jobs: history ingest and per-agent daily talk time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import parse_time
from ..functions.calls import caller_account, to_seconds
from ..operators.windows import dense_number
from ..plans.calls import ANSWERED, normalise_calls
from .common import read_epochs, row_hash, run_available, stream_folder, table_stream, totals_by_day

STREAM_HISTORY_COLUMNS = ["keyid", "batch_id", "row_no", "starttime", "ip_acc", "ip_display", "receiver_telno",
                          "call_status", "actual_duration"]


KEY_ID = T.StructType([T.StructField("keyid", T.LongType())])


def history_sink(spark: SparkSession, history: str):
    """Append each micro-batch to the history, numbering after the earlier epochs' maximum.

    The maximum is taken over epochs before the current one only, so a replayed
    micro-batch gets exactly the same key ids and overwrites its own folder.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = normalise_calls(batch)
        earlier = read_epochs(spark, history, KEY_ID).where(F.col("epoch") < epoch_id)
        start = int(earlier.agg(F.max("keyid")).first()[0] or 0)
        numbered = dense_number(rows, ["batch_id", "row_no"], out="keyid", start=start)
        numbered.write.mode("overwrite").parquet(f"{history}/epoch={epoch_id}")
    return write


def stream_call_log_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append new call export files to the call history as they arrive; return the history."""
    base = stream_folder(spark, "call_history", root)
    history = f"{base}/history"
    src = table_stream(spark, root, "call_log", max_files_per_trigger).drop("pin")
    run_available(src, f"{base}/checkpoint", history_sink(spark, history))
    return spark.read.parquet(history).select(*STREAM_HISTORY_COLUMNS)


def _talk_time(calls: DataFrame) -> DataFrame:
    return (calls.dropDuplicates(["row"]).groupBy("ip_acc", "day")
            .agg(F.count("*").alias("calls"), F.count_if("answered").alias("answered"),
                 F.coalesce(F.sum(F.when(F.col("answered"), F.col("seconds"))), F.lit(0)).cast("bigint").alias("talk_seconds"))
            .select("ip_acc", "day", "calls", "answered", (F.col("answered") / F.col("calls")).cast("double").alias("answer_rate"), "talk_seconds"))


def stream_agent_talk_time(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per agent and day: calls, answered calls, answer rate and talk time, kept current."""
    src = table_stream(spark, root, "call_log", max_files_per_trigger)
    calls = src.select(row_hash(src).alias("row"), caller_account("out_ipacc").alias("ip_acc"), F.to_date(parse_time("starttime")).alias("day"),
                       (F.col("call_status") == ANSWERED).alias("answered"), to_seconds("actual_duration").alias("seconds"))
    return totals_by_day(calls.where(F.col("day").isNotNull()), stream_folder(spark, "agent_talk_time_by_day", root), "day", _talk_time)
