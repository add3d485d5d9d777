"""Incremental sales jobs: streaming daily sales and the batch-wise order-fact upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import total
from ..operators.filters import live_rows
from ..operators.windows import keep_one
from ..plans.facts import facts_of_kept, latest_version_order
from ..session import job_folder, path_exists, root_tag
from ..sources.tables import Tables
from .common import collect_rows, stream_folder, table_stream

FORM_FIELDS = ["instance_id", "submission_date", "staff_id", "work_date", "sum_money", "total_money_payment"]


def _version_key() -> F.Column:
    """Orders versions of one order code: latest submission (missing lowest), then greatest id."""
    return F.struct(F.col("submission_date").isNotNull(), F.col("submission_date"), F.col("instance_id"))


def stream_daily_sales(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily sales per rep over streamed order forms, re-submissions folded in.

    Every version of an order is stored; the winning one is chosen when reading, so a
    re-submission replaces its original whichever arrives first.
    """
    forms = live_rows(table_stream(spark, root, "order_forms", max_files_per_trigger)).select("sales_code", *FORM_FIELDS)
    versions = collect_rows(forms, stream_folder(spark, "daily_sales", root))
    winners = versions.groupBy("sales_code").agg(F.max_by(F.struct(*FORM_FIELDS), _version_key()).alias("v")).select("v.*")
    return (winners.where(F.col("staff_id").isNotNull()).groupBy("staff_id", "work_date")
            .agg(F.count(F.lit(1)).alias("n_orders"), total("sum_money").alias("sum_money"),
                 total("total_money_payment").alias("total_money_payment")))


UPSERT_COLUMNS = ["sales_code", "instance_id", "line_no", "staff_id", "store_id", "work_date", "product_id",
                  "product_qty", "product_total_money", "pro_money_payment"]


class FactTable:
    """Order forms and their lines as they were submitted: a folder for each batch, with a commit marker.

    A batch counts only once its marker is written, after its data, so one that was
    interrupted leaves the table as it was and is written anew. The marker records the
    last submission time (microseconds) that the table has taken.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _marker(self, k: int) -> str:
        return f"{self.path}/_commits/{k}"

    def committed(self) -> int:
        """Number of committed batches."""
        k = 0
        while path_exists(self.spark, f"{self._marker(k + 1)}/_SUCCESS"):
            k += 1
        return k

    def last_submission(self, k: int) -> int | None:
        if k == 0:
            return None
        return self.spark.read.schema("last_submission bigint").json(self._marker(k)).first()["last_submission"]

    def read(self, part: str, like: DataFrame) -> DataFrame:
        """The forms or lines of all committed batches."""
        folders = [f"{self.path}/batch={k}/{part}" for k in range(1, self.committed() + 1)]
        return self.spark.read.schema(like.schema).parquet(*folders) if folders else like.limit(0)

    def commit(self, forms: DataFrame, lines: DataFrame, last_submission: int) -> None:
        k = self.committed() + 1
        forms.write.mode("overwrite").parquet(f"{self.path}/batch={k}/forms")
        stored = self.spark.read.schema(forms.schema).parquet(f"{self.path}/batch={k}/forms")
        self._finish(k, lines.join(stored.select("instance_id").distinct(), "instance_id", "left_semi"), last_submission)

    def commit_lines(self, lines: DataFrame, like: DataFrame) -> None:
        """A batch of lines alone, whose forms (columns as in ``like``) earlier batches hold."""
        k = self.committed() + 1
        like.limit(0).write.mode("overwrite").parquet(f"{self.path}/batch={k}/forms")
        self._finish(k, lines, self.last_submission(k - 1))

    def _finish(self, k: int, lines: DataFrame, last_submission: int) -> None:
        lines.write.mode("overwrite").parquet(f"{self.path}/batch={k}/lines")
        marker = self.spark.createDataFrame([(int(last_submission),)], "last_submission bigint")
        marker.coalesce(1).write.mode("overwrite").json(self._marker(k))


def _submitted_micros() -> F.Column:
    return F.unix_micros(F.col("submission_date").cast("timestamp"))


def unseen_forms(table: FactTable, t: Tables) -> DataFrame:
    """Live order forms that no committed batch holds, however late they arrived."""
    forms = live_rows(t.order_forms).where(F.col("instance_id").isNotNull())
    return forms.join(table.read("forms", t.order_forms).select("instance_id").distinct(), "instance_id", "left_anti").select(*t.order_forms.columns)


def late_lines(table: FactTable, t: Tables) -> DataFrame:
    """Order lines that no committed batch holds although one holds their form."""
    forms = table.read("forms", t.order_forms).select("instance_id").distinct()
    known = t.order_lines.join(forms, "instance_id", "left_semi").select(*t.order_lines.columns)
    return known.subtract(table.read("lines", t.order_lines))


def upsert_order_facts(spark: SparkSession, root: str, batches: int = 4, path: str | None = None) -> DataFrame:
    """Keep the order facts current by adding new submissions in ``batches`` time slices.

    A batch writes its own forms and lines and nothing else. Which version of an order
    counts, and which store took over a closed one, is decided when the table is read.
    Slice bounds are approximate quantiles of the submission time of the forms not yet
    taken; forms without one go with the first slice. Lines that arrived after their form
    was taken are a batch of their own. A rerun with nothing new leaves the table as it is.
    """
    t = Tables(spark, root)
    table = FactTable(spark, path or job_folder(spark, "order_submissions", root_tag(root)))
    if table.committed():
        late = late_lines(table, t)
        if not late.isEmpty():
            table.commit_lines(late, t.order_forms)
    new = unseen_forms(table, t).withColumn("_us", _submitted_micros())
    count, top = new.agg(F.count("*"), F.max("_us")).first()
    if count:
        cuts = new.where("_us is not null").approxQuantile("_us", [i / batches for i in range(1, batches)], 0.001) if batches > 1 else []
        done = table.last_submission(table.committed())
        for bound in sorted({int(c) for c in cuts} | {top or 0}):
            batch = unseen_forms(table, t).where(F.coalesce(_submitted_micros() <= bound, F.lit(True)))
            table.commit(batch, t.order_lines, max(bound, done or 0))
    kept = keep_one(table.read("forms", t.order_forms), ["sales_code"], latest_version_order())
    facts = facts_of_kept(kept, table.read("lines", t.order_lines), t.outlets, t.staff_roster, t.products)
    return facts.select(*UPSERT_COLUMNS)
