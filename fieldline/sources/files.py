"""File sinks and sources: all-text CSV, JSON Lines rows, multi-table reports, uploads.

Writers are distributed: every task writes its own part file, so no table passes
through the driver or a single task. A "file" is therefore a Spark output folder
of part files, each with its own header for CSV.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(df: DataFrame, ts_format: str = "yyyy-MM-dd HH:mm:ss", date_format: str = "yyyy-MM-dd",
            null_as: str | None = "") -> DataFrame:
    """Every column as text: dates and timestamps formatted, decimals in plain notation."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType
        if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            s = F.date_format(c, ts_format)
        elif isinstance(t, T.DateType):
            s = F.date_format(c, date_format)
        elif isinstance(t, (T.FloatType, T.DoubleType)):
            # shortest round-trip text; plain decimal notation where it would be scientific
            short = c.cast("string")
            plain = F.regexp_replace(F.regexp_replace(
                c.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
            s = F.when(F.contains(short, F.lit("E")), plain).otherwise(short)
        elif isinstance(t, T.StringType):
            s = c
        else:
            s = c.cast("string")
        if null_as is not None:
            s = F.coalesce(s, F.lit(null_as))
        cols.append(s.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, order: Sequence[Column] | None = None, mode: str = "overwrite") -> None:
    """All-text CSV with a header row; nulls are empty cells.

    With ``order`` the rows are range-partitioned and sorted, so the part files,
    read in name order, hold the rows in that order.
    """
    out = as_text(df.orderBy(*order) if order else df)
    (out.write.mode(mode).option("header", True).option("emptyValue", "").option("nullValue", "").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read back an all-text CSV written by ``write_csv``; empty cells are ''."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("multiLine", True).option("escape", '"').csv(path))
    return df.fillna("")


def json_array_line(cols: Sequence[str | Column]) -> Column:
    """One JSON array of the values as text; nulls as JSON null, no spaces, UTF-8 kept."""
    return F.to_json(F.array(*[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]))


def write_json_rows(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines: the single string column ``line`` of ``df``, one line per row."""
    df.select("line").write.mode(mode).text(path)


def write_report(tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> dict[str, int]:
    """Write each named table to ``path/<name>``; return the row count of each written table.

    Counts are read from the written files (a metadata-light aggregate per table).
    """
    spark = next(iter(tables.values())).sparkSession
    counts = {}
    for name, df in tables.items():
        target = f"{path.rstrip('/')}/{name}"
        df.write.mode("overwrite").format(fmt).save(target)
        counts[name] = spark.read.format(fmt).load(target).count()
    return counts


def read_uploads(spark: SparkSession, path: str, n_cells: int, sep: str = ",") -> DataFrame:
    """Uploaded sheets exported as CSV: one row per sheet line, with exact line numbers.

    Each file is one upload (``upload_id`` = its path). A sheet is small, so each file is
    read whole by one task, which keeps its line order; lines are numbered from 1 with
    ``posexplode`` and parsed into ``cells``, a list of ``n_cells`` texts.
    Files are spread over tasks, so many uploads are read in parallel. Header rows are
    found afterwards by ``sources.uploads.promote_header``.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("upload_id"), "value"))
    # a line break within quotes belongs to its cell
    records = F.regexp_extract_all("value", F.lit(r'((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+)(?:\r?\n|$)'), F.lit(1))
    lines = files.select("upload_id", F.posexplode(records).alias("_pos", "_line"))
    lines = lines.where(F.trim("_line") != "")
    schema = ", ".join(f"c{i:02d} string" for i in range(1, n_cells + 1))
    parsed = lines.select("upload_id", (F.col("_pos") + 1).cast("long").alias("row_no"),
                          F.from_csv("_line", schema, {"sep": sep, "escape": '"', "multiLine": "true"}).alias("_r"))
    return parsed.select("upload_id", "row_no", F.array(*[f"_r.c{i:02d}" for i in range(1, n_cells + 1)]).alias("cells"))


def read_form(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Form export as CSV: every column read as text, then cast leniently to ``schema``.

    Quoted multi-line cells are supported; a value that does not convert becomes
    null instead of failing the job.
    """
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(text).option("header", True).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.try_to_timestamp(c).cast(f.dataType).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
