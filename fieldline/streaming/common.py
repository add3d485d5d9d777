"""Shared pieces of the incremental jobs: table streams, idempotent epoch sinks, runs.

Every streaming job here writes through ``foreachBatch`` into an output folder
with one sub-folder per micro-batch (``epoch=<id>``), overwritten as a whole. A
micro-batch that is replayed after a failure therefore replaces its own earlier,
partial output instead of adding to it, which together with the checkpointed
source offsets gives exactly-once output. Repeats are removed and totals taken when
the stored rows are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.windows import latest_version
from ..session import job_folder, path_exists, root_tag
from ..sources.snapshots import finished_versions, publish
from ..sources.tables import SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table under ``root`` with its declared schema.

    A table stored as a folder of part files is watched as that folder; a table
    stored as a single file is watched through its parent folder with a file-name
    filter, so files added later under the same name pattern are picked up too.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_folder(spark: SparkSession, job: str, root: str) -> str:
    """The job's folder (checkpoint and output) for one input location, on shared storage."""
    return job_folder(spark, "streams", job, root_tag(root))


def epoch_sink(out: str, partition_by: str | None = None):
    """``foreachBatch`` function writing each micro-batch to ``out/epoch=<id>`` (replaced whole)."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        # rebalanced, so that a day has few files and a very large one several tasks
        writer = batch.hint("rebalance", partition_by).write.partitionBy(partition_by) if partition_by else batch.write
        writer.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")
    return write


def run_available(df: DataFrame, checkpoint: str, sink, mode: str = "append") -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    q = (df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_epochs(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The micro-batches written so far, with their ``epoch``; none if the first never ended."""
    schema = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    return spark.read.schema(schema).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], schema)


def collect_rows(rows: DataFrame, folder: str) -> DataFrame:
    """Store the rows of a stream that are new since the last run; return all stored so far.

    Nothing is held in streaming state, so a row counts however late it arrives.
    """
    spark = rows.sparkSession
    run_available(rows, f"{folder}/progress", epoch_sink(f"{folder}/rows"))
    return read_epochs(spark, f"{folder}/rows", rows.schema).drop("epoch")


def totals_by_day(rows: DataFrame, folder: str, day: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``summarise`` of all rows that a stream has brought so far, where each result belongs to one ``day``.

    Rows are stored by day. A run totals only the days that its new rows fall on, from all
    rows of those days, and publishes them as a version of their own; the newest version
    that has a day gives its totals. A run that stops half-way is made up for by the next.
    """
    spark = rows.sparkSession
    run_available(rows, f"{folder}/progress", epoch_sink(f"{folder}/rows", day))
    stored = read_epochs(spark, f"{folder}/rows", rows.schema)
    totals = finished_versions(spark, f"{folder}/totals")
    done = totals.agg(F.max("through")).first()[0] if totals is not None else None
    touched = stored.where(F.col("epoch") > (-1 if done is None else done)).groupBy(day).agg(F.max("epoch").alias("epoch")).collect()
    if touched or totals is None:
        # a row for each day of the calendar at most: a plain filter, which leaves out the files of all other days
        here = F.col(day).isin([r[day] for r in touched if r[day] is not None])
        if any(r[day] is None for r in touched):
            here = F.col(day).isNull() | F.coalesce(here, F.lit(False))
        through = F.lit(max((r["epoch"] for r in touched), default=-1)).cast("long")
        publish(summarise(stored.where(here).drop("epoch")).withColumn("through", through), f"{folder}/totals")
        totals = finished_versions(spark, f"{folder}/totals")
    return latest_version(totals, [day], "through").drop("through")


def row_hash(df: DataFrame) -> F.Column:
    """A 256-bit digest of the whole row: the identity of an exact repeat."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
