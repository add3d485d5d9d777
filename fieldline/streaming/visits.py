"""Streaming visit counts per rep and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import row_hash, stream_folder, table_stream, totals_by_day


def _counts(visits: DataFrame) -> DataFrame:
    return (visits.dropDuplicates(["row"]).groupBy("staff_id", "work_date")
            .agg(F.count("*").alias("n_visits"), F.count_distinct("store_id").alias("n_stores"), F.min("starttime").alias("first_visit")))


def stream_visit_counts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits, visited stores and first visit per rep and work day, kept current."""
    v = table_stream(spark, root, "visit_checkins", max_files_per_trigger)
    v = v.withColumn("row", row_hash(v)).where((F.col("marked_as_deleted") == 0) & F.col("staff_id").isNotNull())
    return totals_by_day(v.select("row", "staff_id", "work_date", "store_id", "starttime"), stream_folder(spark, "visit_counts_by_day", root),
                         "work_date", _counts)
