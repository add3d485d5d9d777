"""The phone survey: who was sampled, called, reached and surveyed.

Respondents are asked to take part (``sample`` forms) and interviewed later (``survey``
forms). The first characters of a form's sampling id name the respondent; samples are
submitted again, and the latest counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import parse_time
from ..functions.calls import respondent_phone
from ..functions.text import decode
from ..operators.filters import in_period
from ..operators.joins import lookup
from ..operators.windows import keep_one
from ..sources.tables import Tables
from .calls import ANSWERED, summarise_calls

ID_LENGTH = 41
RESPONSES = {"1": "Accepted", "2": "Declined", "3": "Contact again"}
# coded survey answers and their labels
SEX_LABELS = {"1": "Nữ", "2": "Nam"}
EDUCATION_LABELS = {"1": "Không có", "2": "Tiểu học", "3": "Trung học cơ sở", "4": "Trung học phổ thông",
                    "5": "Đào tạo nghề", "6": "Bằng cấp cao", "98": "Không biết", "99": "Không muốn trả lời"}
SHIFT_LABELS = {"1": "Sáng", "2": "Chiều", "3": "Tối"}


def _with_respondent(forms: DataFrame) -> DataFrame:
    return forms.withColumn("respondent_id", F.left("sampling_id", F.lit(ID_LENGTH)))


def latest_samples(forms: DataFrame) -> DataFrame:
    """The latest sample form of each respondent."""
    samples = _with_respondent(forms.where(F.col("form") == "sample"))
    return keep_one(samples, ["respondent_id"], [F.col("submission_date").desc_nulls_last(), F.col("instance_id").desc_nulls_last()])


def surveyed_respondents(forms: DataFrame) -> DataFrame:
    return _with_respondent(forms.where(F.col("form") == "survey")).select("respondent_id").distinct()


def calls_by_phone(calls: DataFrame) -> DataFrame:
    """Per respondent phone (``_phone``): attempts, answered ones and the time of the last."""
    rows = calls.distinct().withColumn("_phone", respondent_phone("receiver_telno")).where(F.col("_phone").isNotNull())
    return rows.groupBy("_phone").agg(F.count("*").alias("attempts"), F.count_if(F.col("call_status") == ANSWERED).alias("answered"),
                                      F.max(parse_time("starttime")).alias("last_call"))


def respondent_callbacks(spark: SparkSession, root: str) -> DataFrame:
    """Sampled respondents who neither declined nor were surveyed, with the calls made so far."""
    t = Tables(spark, root)
    open_ = latest_samples(t.respondent_forms).where(F.coalesce(F.col("response") != "2", F.lit(True)))
    open_ = open_.join(surveyed_respondents(t.respondent_forms), "respondent_id", "left_anti")
    called = lookup(open_, calls_by_phone(t.call_log), "respondent_phone", "_phone", ["respondent_id"])
    return called.select("respondent_id", decode("response", RESPONSES).alias("status"), "respondent_lb", "respondent_phone", "appoint_date",
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in ("attempts", "answered")], "last_call")


def survey_fieldwork(spark: SparkSession, root: str) -> DataFrame:
    """Per enumerator and day: respondents sampled, willing, called, reached and surveyed."""
    t = Tables(spark, root)
    surveyed = surveyed_respondents(t.respondent_forms).select(F.col("respondent_id").alias("_surveyed"))
    found = latest_samples(t.respondent_forms).join(surveyed, F.col("respondent_id") == F.col("_surveyed"), "left")
    found = lookup(found, calls_by_phone(t.call_log), "respondent_phone", "_phone", ["respondent_id"])
    done, reached = F.col("_surveyed").isNotNull(), F.coalesce(F.col("answered") > 0, F.lit(False))
    return found.groupBy("username", F.to_date("submission_date").alias("day")).agg(
        F.count("*").alias("sampled"), F.count_if(F.col("response") == "1").alias("accepted"),
        F.count_if(F.col("response") == "2").alias("declined"), F.count_if(F.col("response") == "3").alias("contact_again"),
        F.count_if(F.col("attempts") > 0).alias("called"), F.count_if(reached).alias("reached"),
        F.count_if(done).alias("surveyed"), F.count_if(done & ~reached).alias("unverified"))


def survey_call_verification(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Every survey with its respondent's sample, and whether an answered call reached that respondent.

    One row for each survey form, within the optional range of submission dates. A survey
    without a sample has no phone and counts as not reached.
    """
    t = Tables(spark, root)
    surveys = in_period(_with_respondent(t.respondent_forms.where(F.col("form") == "survey"))
                        .withColumn("date", F.to_date("submission_date")), "date", first, last)
    surveys = surveys.select("respondent_id", F.col("instance_id").alias("survey_id"), "submission_date", "date", "a1", "a2", "a3")
    samples = latest_samples(t.respondent_forms).select("respondent_id", F.col("instance_id").alias("sample_id"), "respondent_lb",
                                                        "respondent_sex", "respondent_phone", "shift")
    calls = summarise_calls(t.call_log).withColumnRenamed("phone", "_phone")
    found = lookup(surveys.join(samples, "respondent_id", "left"), calls, "respondent_phone", "_phone", ["survey_id"])
    return found.select(
        "survey_id", "respondent_id", "submission_date", "date", decode("a1", SEX_LABELS).alias("answer_sex"), F.col("a2").alias("answer_age"),
        decode("a3", EDUCATION_LABELS).alias("answer_education"), "sample_id", "respondent_lb",
        decode("respondent_sex", SEX_LABELS).alias("respondent_sex"), "respondent_phone", decode("shift", SHIFT_LABELS).alias("shift"),
        F.col("total_seconds").isNotNull().alias("reached"), "talk_by_agent", "first_call")
