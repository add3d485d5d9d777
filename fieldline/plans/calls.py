"""Call-centre exports: ingest into the call history, agent and respondent summaries.

The raw export is all text. Caller fields look like ``"Name" <account>`` or a bare
account, durations are ``H:mm:ss`` with hours that may pass 24, and every row
carries a PIN that must never be stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calls import caller_account, caller_display, respondent_phone, to_hms, to_seconds
from ..functions.calendar import parse_time
from ..operators.windows import dense_number
from ..sources.tables import Tables

ANSWERED = "ANSWERED"
HISTORY_COLUMNS = ["keyid", "batch_id", "row_no", "starttime", "ip_acc", "ip_display", "out_telno",
                   "receiver_telno", "call_status", "call_duration", "actual_duration"]


def normalise_calls(raw: DataFrame) -> DataFrame:
    """History columns of raw export rows (no ``keyid`` yet); the PIN is dropped first."""
    c = raw.drop("pin")
    started = parse_time("starttime")
    return c.select(
        "batch_id", "row_no", F.date_format(started, "dd/MM/yyyy HH:mm").alias("starttime"),
        caller_account("out_ipacc").alias("ip_acc"), caller_display("out_ipacc").alias("ip_display"),
        "out_telno", "receiver_telno", "call_status",
        F.concat(F.lit("0"), F.col("call_duration")).alias("call_duration"),
        F.concat(F.lit("0"), F.col("actual_duration")).alias("actual_duration"))


def stored_max_keyid(spark: SparkSession, history: str) -> int:
    """Largest ``keyid`` already in the history folder (0 when it holds no finished rows yet)."""
    from ..session import path_exists

    if not path_exists(spark, history):
        return 0
    # a first write that stopped leaves a folder without a file to take the schema from
    row = spark.read.schema("keyid long").parquet(history).agg(F.max("keyid").alias("m")).first()
    return int(row["m"] or 0)


def append_calls(spark: SparkSession, history: str, raw: DataFrame) -> DataFrame:
    """Append one export to the call history, numbering rows after the stored maximum.

    Rows are numbered in (batch_id, row_no) order with a distributed numbering
    (range partitions plus per-partition offsets), never through one task. Rows
    are appended as they are: repeats are kept.
    """
    start = stored_max_keyid(spark, history)
    rows = dense_number(normalise_calls(raw), ["batch_id", "row_no"], out="keyid", start=start)
    rows.select(*HISTORY_COLUMNS).write.mode("append").parquet(history)
    return spark.read.parquet(history)


def append_call_log(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Ingest the call export under ``root`` into ``history`` (a new history when not given)."""
    from ..session import job_folder

    t = Tables(spark, root)
    history = history or job_folder(spark, "call_history", uuid.uuid4().hex)
    return append_calls(spark, history, t.call_log).select(*HISTORY_COLUMNS)


def _phone_rows(calls: DataFrame) -> DataFrame:
    return calls.withColumn("phone", respondent_phone("receiver_telno")).where(F.col("phone").isNotNull())


def call_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per respondent phone: answered talk time per agent as one line, and the first call."""
    t = Tables(spark, root)
    return summarise_calls(t.call_log)


def call_duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Call and talk durations in seconds, and talk time back as HH:MM:SS, for every row."""
    t = Tables(spark, root)
    talk = to_seconds("actual_duration")
    return t.call_log.select("batch_id", "row_no", to_seconds("call_duration").alias("call_seconds"),
                             talk.alias("talk_seconds"), to_hms(talk).alias("talk_hms"))


def caller_parts(spark: SparkSession, root: str) -> DataFrame:
    """Display name and account of each distinct caller field, with its call count."""
    t = Tables(spark, root)
    g = t.call_log.where(F.col("out_ipacc").isNotNull()).groupBy("out_ipacc").agg(F.count(F.lit(1)).alias("n_calls"))
    return g.select("out_ipacc", caller_display("out_ipacc").alias("ip_display"),
                    caller_account("out_ipacc").alias("ip_acc"), "n_calls")


def agent_calls_by_day(calls: DataFrame) -> DataFrame:
    """Calls, answered calls, answer rate and talk seconds per agent account and day."""
    c = calls.dropDuplicates().withColumn("_start", parse_time("starttime")).where(F.col("_start").isNotNull())
    answered = F.col("call_status") == ANSWERED
    g = c.groupBy(caller_account("out_ipacc").alias("ip_acc"), F.to_date("_start").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(answered).alias("answered"),
        F.coalesce(F.sum(F.when(answered, to_seconds("actual_duration"))), F.lit(0)).cast("bigint").alias("talk_seconds"))
    return g.select("ip_acc", "day", "calls", "answered",
                    (F.col("answered") / F.col("calls")).cast("double").alias("answer_rate"), "talk_seconds")


def agent_daily_calls(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return agent_calls_by_day(t.call_log)


def phone_contact_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Per respondent phone: attempts, answered attempts, first answered time, agents used."""
    t = Tables(spark, root)
    c = _phone_rows(t.call_log.dropDuplicates())
    answered = F.col("call_status") == ANSWERED
    return c.groupBy("phone").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(answered).alias("answered"),
        F.min(F.when(answered, parse_time("starttime"))).alias("first_answered"),
        F.count_distinct("out_ipacc").alias("agents"))


def call_export_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rows exported more than once (equal in every column), with their number of copies."""
    t = Tables(spark, root)
    g = t.call_log.groupBy(*t.call_log.columns).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("batch_id", "row_no", "copies")


def summarise_calls(calls: DataFrame) -> DataFrame:
    """Per respondent phone: the first answered call, and the talk time in all and by agent."""
    c = _phone_rows(calls.where(F.col("call_status") == ANSWERED).dropDuplicates())
    c = c.select("phone", caller_account("out_ipacc").alias("ip_acc"), caller_display("out_ipacc").alias("ip_display"),
                 parse_time("starttime").alias("_start"), to_seconds("actual_duration").alias("_talk"))
    per_agent = c.groupBy("phone", "ip_acc").agg(
        F.min("_start").alias("first"), F.coalesce(F.sum("_talk"), F.lit(0)).cast("bigint").alias("talk"),
        F.min_by("ip_display", F.struct(F.col("_start").isNull(), "_start", "ip_display")).alias("ip_display"))
    entry = F.concat(F.coalesce("ip_display", F.lit("")), F.lit(": "), to_hms("talk"))
    # agents by their first call, missing times last
    order = F.struct(F.col("first").isNull(), "first", "ip_acc", entry.alias("entry"))
    phones = per_agent.groupBy("phone").agg(F.min("first").alias("first_call"), F.array_sort(F.collect_list(order)).alias("agents"),
                                            F.sum("talk").cast("bigint").alias("total_seconds"))
    return phones.select("phone", "first_call", F.array_join("agents.entry", ", ").alias("talk_by_agent"), "total_seconds")
