"""Declared schemas of the field-sales tables and a loader that applies them.

Every table is read with its schema declared up front (no inference), so a report
never depends on what a sample of files happens to contain, and Parquet column
pruning and filter push-down apply from the first scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()
DBL = T.DoubleType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("product_id", S), ("product_lb", S), ("categ_id", S), ("categ_lb", S),
        ("brand_lb", S), ("product_price", MONEY), ("marked_as_deleted", I)),
    "staff_roster": _schema(
        ("staff_id", S), ("username", S), ("staff_lb", S), ("user_role", S), ("title", S),
        ("staff_status", S), ("region_id", S), ("region_lb", S), ("supasm_id", S),
        ("supasm_lb", S), ("suprsm_id", S), ("suprsm_lb", S), ("supsd_id", S), ("supsd_lb", S),
        ("npp_id", S), ("npp_lb", S), ("marked_as_deleted", I)),
    "outlets": _schema(
        ("store_id", S), ("legacy_store_id", S), ("store_lb", S), ("store_hnumber", S),
        ("store_street", S), ("store_ward_lb", S), ("store_district_lb", S), ("city_id", S),
        ("city_lb", S), ("region_id", S), ("subregion_id", S), ("store_add", S),
        ("store_phone", S), ("store_owner_name", S), ("store_owner_dob", S),
        ("store_type_id", S), ("store_type_lb", S), ("visitday_id", S), ("visitday_lb", S),
        ("store_status", S), ("salerep_id", S), ("asm_id", S), ("rsm_id", S), ("supall_id", S),
        ("merged_into", S), ("approve_status", S), ("opened_by", S), ("gps_lat", DBL),
        ("gps_lon", DBL), ("opened_at", TS), ("update_time", D), ("update_hour", TS),
        ("update_time_off", TS), ("update_time_on", TS), ("store_marker", I),
        ("marked_as_deleted", I)),
    "outlet_uploads": _schema(
        ("upload_id", S), ("row_no", L), ("uploaded_at", TS), ("store_id", S),
        ("legacy_store_id", S), ("store_lb", S), ("store_hnumber", S), ("store_street", S),
        ("store_ward_lb", S), ("store_district_lb", S), ("city_id", S), ("region_id", S),
        ("store_type_id", S), ("store_owner_name", S), ("store_owner_dob", S),
        ("store_phone", S), ("store_status", S), ("username", S), ("visitday_id_mon", S),
        ("visitday_id_tue", S), ("visitday_id_wed", S), ("visitday_id_thu", S),
        ("visitday_id_fri", S), ("visitday_id_sat", S)),
    "order_forms": _schema(
        ("instance_id", S), ("channel", S), ("username", S), ("staff_id", S), ("store_id", S),
        ("work_date", D), ("starttime", TS), ("submission_date", TS), ("sales_code", S),
        ("sum_money", MONEY), ("total_money_payment", MONEY), ("new_store", S),
        ("marked_as_deleted", I)),
    "order_lines": _schema(
        ("instance_id", S), ("line_no", L), ("product_id", S), ("product_qty", MONEY),
        ("product_price", MONEY), ("product_total_money", MONEY), ("pro_money_payment", MONEY),
        ("promo_note", S)),
    "visit_checkins": _schema(
        ("instance_id", S), ("username", S), ("staff_id", S), ("store_id", S), ("work_date", D),
        ("starttime", TS), ("submission_date", TS), ("gps_lat", DBL), ("gps_lon", DBL),
        ("marked_as_deleted", I)),
    "return_forms": _schema(
        ("instance_id", S), ("username", S), ("staff_id", S), ("store_id", S), ("work_date", D),
        ("starttime", TS), ("submission_date", TS), ("product_id", S), ("product_qty", MONEY),
        ("money_total", MONEY), ("reason", S), ("marked_as_deleted", I)),
    "store_audits": _schema(
        ("instance_id", S), ("form", S), ("username", S), ("staff_id", S), ("store_id", S),
        ("work_date", D), ("starttime", TS), ("submission_date", TS), ("product_id", S),
        ("qty", I), ("posm_id", S), ("posm_lb", S), ("evaluate", S), ("image1", S), ("note", S),
        ("competitor_brand", S), ("competitor_price", MONEY),
        ("quiz_answers", T.ArrayType(S, True))),
    "rep_targets": _schema(
        ("username", S), ("staff_id", S), ("period", S), ("categ_id", S), ("target_revenue", S),
        ("target_coverage", S), ("target_new", S), ("target_revenue_w1", S),
        ("target_revenue_w2", S), ("target_revenue_w3", S), ("target_revenue_w4", S),
        ("target_revenue_w5", S), ("submission_date", TS)),
    "balance_lines": _schema(
        ("balance_id", S), ("work_date", D), ("npp_id", S), ("store_id", S), ("product_id", S),
        ("sales_code", S), ("received", MONEY), ("returned", MONEY), ("inventory", MONEY),
        ("money", MONEY), ("discount", MONEY), ("paymented", MONEY), ("balance_now", MONEY),
        ("work_date_last", D)),
    "call_log": _schema(
        ("batch_id", S), ("row_no", L), ("starttime", S), ("out_ipacc", S), ("out_telno", S),
        ("receiver_telno", S), ("call_status", S), ("call_duration", S),
        ("actual_duration", S), ("pin", S)),
    "week_plan": _schema(
        ("plan_id", S), ("line_no", L), ("username", S), ("staff_id", S), ("submission_date", TS), ("work_date", D),
        ("store_id", S), ("product_id", S), ("target_qty", MONEY), ("target_money", MONEY)),
    "target_lines": _schema(
        ("form_id", S), ("username", S), ("staff_id", S), ("period", S), ("submission_date", TS), ("product_id", S),
        ("target_qty", MONEY)),
    "respondent_forms": _schema(
        ("instance_id", S), ("form", S), ("sampling_id", S), ("username", S), ("submission_date", TS), ("company_lb", S),
        ("company_size", S), ("city_id", S), ("respondent_lb", S), ("respondent_sex", S), ("respondent_phone", S),
        ("shift", S), ("response", S), ("decline_reason", S), ("appoint_date", TS), ("a1", S), ("a2", I), ("a3", S)),
    "sheet_rows": _schema(("upload_id", S), ("row_no", L), ("uploaded_at", TS), ("cells", T.ArrayType(S))),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, where=None) -> DataFrame:
    """Read one named table under ``root`` with its declared schema.

    ``where`` is an optional Column or SQL predicate applied straight after the scan,
    where Catalyst pushes it into the Parquet reader.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if where is not None:
        df = df.where(where)
    return df


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).order_forms``.

    Reports that take a folder also take a ``Tables``, some of whose tables may be replaced.
    """

    def __init__(self, spark: SparkSession, root: str | Tables):
        self.spark = spark
        self.root = root.root if isinstance(root, Tables) else root
        self._cache: dict[str, DataFrame] = dict(root._cache) if isinstance(root, Tables) else {}

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables with some others in place of theirs."""
        other = Tables(self.spark, self)
        other._cache.update(tables)
        return other

    def given(self, name: str) -> DataFrame | None:
        """A table that was put in by ``replaced`` and has no file of its own."""
        return self._cache.get(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
