"""Store master data: upload preparation and validation, id allocation, the scoped
master merge, exports, schedule templates and duplicate detection.

The store master is a snapshot table with several versions per store id. Every
job here reads a snapshot and writes a new one; nothing is updated in place. The
merge is one full outer join between the current master and the prepared upload,
with an ``action`` column saying what happened to each store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import (address, clean_phone, flags_to_tokens, fold_accents, merge_tokens, nfc, squish,
                              tokens, tokens_to_flags)
from ..operators.filters import not_test_store
from ..operators.graph import components
from ..operators.quality import Rule, in_allowed, known_in, not_null, unique_within, violations
from ..operators.windows import keep_one, number_within
from ..session import cut_lineage, job_folder, root_tag
from ..sources.files import json_array_line, read_csv_text, write_csv, write_json_rows
from ..sources.snapshots import publish, replace_table
from ..sources.tables import SCHEMAS, Tables
from ..sources.uploads import promote_header, sheet_headers
from .facts import latest_outlets

# weekday tokens of the visit schedule, in week order, and their upload column suffixes
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
WEEKDAY_COLS = [f"visitday_id_{d.lower()}" for d in WEEKDAYS]
STORE_TYPES = ["A", "B", "C"]
# the city split into sub-regions, and the sub-region codes allowed with it
SPLIT_CITY = "TDX"
SUB_REGIONS = ["T1", "T2", "T3", "T4"]
ACTIVE_STATUSES = ["ON", "ON1/2"]
UPLOAD_CELLS = [f.name for f in SCHEMAS["outlet_uploads"].fields if f.name not in ("upload_id", "row_no", "uploaded_at")]
UPLOAD_ORDER = ["uploaded_at", "upload_id", "row_no"]
DEDUP_FIELDS = ["store_lb", "store_add", "store_type_id", "store_owner_name", "store_phone", "visitday_id"]


def clean_cells(upload: DataFrame) -> DataFrame:
    """Trim, collapse inner space runs, blank to null, upper case: every sheet cell."""
    def cell(c):
        s = squish(c)
        return F.upper(F.when(s == "", F.lit(None).cast("string")).otherwise(s))
    return upload.withColumns({c: cell(c) for c in UPLOAD_CELLS})


# ---------------------------------------------------------------- preparation

def prepare_upload(upload: DataFrame, staff: DataFrame) -> DataFrame:
    """Master-ready records from uploaded sheet rows (see ``prepare_outlet_upload``)."""
    u = clean_cells(upload).where(F.col("store_lb").isNotNull() & F.col("city_id").isNotNull()
                                  & F.col("username").isNotNull())
    status = F.col("store_status")
    u = u.select(
        "upload_id", "row_no", "uploaded_at", "store_id", "store_lb",
        address("store_hnumber", ["store_street", "store_ward_lb", "store_district_lb"]).alias("store_add"),
        "city_id", "region_id", F.coalesce("store_type_id", F.lit(".")).alias("store_type_id"),
        F.coalesce("store_owner_name", F.lit(".")).alias("store_owner_name"),
        clean_phone("store_phone").alias("store_phone"),
        F.when(status.isNull() | (status == "ON1/2"), F.lit("ON")).otherwise(status).alias("store_status"),
        flags_to_tokens(WEEKDAY_COLS, WEEKDAYS).alias("visitday_id"), "username")
    reps = (staff.where(F.col("username").isNotNull() & F.col("staff_id").isNotNull())
            .groupBy(F.upper("username").alias("_user")).agg(F.min("staff_id").alias("salerep_id")))
    u = u.join(reps, u["username"] == reps["_user"], "left").drop("_user")
    return keep_one(u, DEDUP_FIELDS, [F.col(c).asc_nulls_last() for c in UPLOAD_ORDER])


def prepare_outlet_upload(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return prepare_upload(t.outlet_uploads, t.staff_roster).select(
        "upload_id", "row_no", "uploaded_at", "store_id", "store_lb", "store_add", "city_id", "region_id",
        "store_type_id", "store_owner_name", "store_phone", "store_status", "visitday_id", "username", "salerep_id")


def upload_rule_violations(upload: DataFrame, outlets: DataFrame, staff: DataFrame) -> DataFrame:
    """Every rule violation of uploaded rows, evaluated in one pass."""
    u = clean_cells(upload)
    u = unique_within(u, ["upload_id"], "store_id", "_dup")
    u = known_in(u, "store_id", outlets, "store_id", "_unknown_store")
    u = known_in(u, "city_id", outlets, "city_id", "_unknown_city")
    u = known_in(u, "username", staff, F.upper("username"), "_unknown_user")
    rules = not_null(["store_lb", "city_id", "username"]) + [
        Rule("duplicate_id", "store_id", F.col("_dup")),
        Rule("unknown_store", "store_id", F.col("_unknown_store")),
        Rule("unknown_city", "city_id", F.col("_unknown_city")),
        Rule("unknown_user", "username", F.col("_unknown_user")),
        Rule("bad_type", "store_type_id", in_allowed("store_type_id", STORE_TYPES)),
        Rule("bad_pair", "region_id", F.coalesce(F.col("city_id") == SPLIT_CITY, F.lit(False))
             & ~F.coalesce(F.col("region_id").isin(*SUB_REGIONS), F.lit(False))),
    ]
    return violations(u, ["upload_id", "row_no"], rules)


def upload_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return upload_rule_violations(t.outlet_uploads, t.outlets, t.staff_roster)


# ---------------------------------------------------------------- id allocation

def id_prefix(city: Column, region: Column) -> Column:
    """City id + '0', or the split city's code + the sub-region digit."""
    return (F.when((city == SPLIT_CITY) & region.isin(*SUB_REGIONS),
                   F.concat(F.lit(SPLIT_CITY), F.substring(region, 2, 1)))
            .otherwise(F.concat(city, F.lit("0"))))


def max_suffix_by_prefix(outlets: DataFrame) -> DataFrame:
    """For every way to cut a master id into prefix + digits: the largest digit suffix.

    Each id yields one candidate prefix per position in its trailing digit run, so
    the lookup for any prefix is an equi-join, never a scan of all ids per prefix.
    """
    ids = outlets.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    digits = F.regexp_extract("store_id", r"([0-9]+)$", 1)
    ids = ids.withColumn("_d", digits).where(F.length("_d") > 0).withColumn(
        "_base", F.expr("substring(store_id, 1, length(store_id) - length(_d))"))
    cut = ids.select("_base", "_d", F.explode(F.sequence(F.lit(0), F.length("_d") - 1)).alias("_k"))
    cand = cut.select(F.concat("_base", F.expr("substring(_d, 1, _k)")).alias("prefix"),
                      F.expr("substring(_d, _k + 1)").try_cast("decimal(38,0)").alias("_suffix"))
    return cand.groupBy("prefix").agg(F.max("_suffix").alias("max_suffix"))


def allocate_ids(new_rows: DataFrame, outlets: DataFrame) -> DataFrame:
    """Ids for new stores: per prefix, continue after the master's largest suffix."""
    rows = new_rows.withColumn("prefix", id_prefix(F.col("city_id"), F.col("region_id")))
    used = max_suffix_by_prefix(outlets)
    rows = rows.join(used, "prefix", "left")
    numbered = number_within(rows, ["prefix"], [F.col(c).asc_nulls_last() for c in UPLOAD_ORDER], out="_seq")
    nxt = (F.coalesce(F.col("max_suffix"), F.lit(0)) + F.col("_seq")).cast("long")
    # zero-padded to at least 7 digits; longer numbers are never cut
    return numbered.withColumn("store_id", F.format_string("%s%07d", F.col("prefix"), nxt)).drop("_seq", "max_suffix")


def allocate_store_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    new = prepare_upload(t.outlet_uploads, t.staff_roster).where(F.col("store_id").isNull())
    out = allocate_ids(new, t.outlets)
    return out.select("upload_id", "row_no", "city_id", "prefix", "store_id")


# ---------------------------------------------------------------- master merge

MERGE_FIELDS = ["store_lb", "store_type_id", "store_phone", "store_status", "visitday_id", "salerep_id"]
MERGE_COLUMNS = ["store_id", "action", "store_lb", "city_id", "salerep_id", "store_type_id", "store_phone",
                 "store_status", "visitday_id", "update_hour", "update_time_off"]
# further upload fields a newly inserted store takes (an update keeps the master's)
INSERT_FIELDS = ["store_add", "store_owner_name", "region_id"]


def merge_master(master: DataFrame, prepared: DataFrame, stamp: DataFrame) -> DataFrame:
    """Scoped upsert of prepared upload rows into the latest master rows.

    ``prepared`` carries a store id on every row (given or allocated). Scope: master
    stores whose city is among the upload's cities and whose rep is among its reps
    (two separate sets). Actions: update (id in both), off (in scope, absent from
    the upload), insert (upload id unknown to the master), keep (everything else,
    and every test store). ``stamp`` is a one-row table whose ``_t`` is the run time.
    """
    order = [F.col("uploaded_at").desc_nulls_last(), F.col("row_no").desc_nulls_last()]
    if "upload_id" in prepared.columns:
        order.append(F.col("upload_id").desc_nulls_last())
    up = keep_one(prepared, ["store_id"], order)
    cities = prepared.select(F.col("city_id").alias("_c")).where(F.col("_c").isNotNull()).distinct()
    reps = prepared.select(F.col("salerep_id").alias("_r")).where(F.col("_r").isNotNull()).distinct()
    m = (master.join(cities.withColumn("_in_city", F.lit(True)), master["city_id"] == cities["_c"], "left")
         .join(reps.withColumn("_in_rep", F.lit(True)), master["salerep_id"] == F.col("_r"), "left")
         .withColumn("_scope", F.coalesce(F.col("_in_city") & F.col("_in_rep"), F.lit(False))))
    mcols = ["store_id", "city_id", "update_hour", "update_time_off"] + MERGE_FIELDS
    carried = [c for c in master.columns if c not in mcols and c not in MERGE_COLUMNS]
    m = m.select(*[F.col(c).alias(f"m_{c}") for c in mcols + carried], "_scope")
    ucols = ["store_id", "city_id"] + MERGE_FIELDS + [c for c in INSERT_FIELDS if c in prepared.columns]
    u = up.select(*[F.col(c).alias(f"u_{c}") for c in ucols])
    j = m.join(u, m["m_store_id"] == u["u_store_id"], "full")
    # the run time is a one-row table joined to every row: a bounded broadcast
    j = j.join(F.broadcast(stamp.select("_t")), F.lit(True), "inner")
    run_time = F.col("_t")
    is_test = ~not_test_store(F.coalesce("m_store_id", "u_store_id"))
    in_m, in_u = F.col("m_store_id").isNotNull(), F.col("u_store_id").isNotNull()
    action = (F.when(is_test & in_m, F.lit("keep"))
              .when(in_m & in_u, F.lit("update"))
              .when(in_m & F.col("_scope"), F.lit("off"))
              .when(in_u & ~in_m, F.lit("insert"))
              .otherwise(F.lit("keep")))
    j = j.withColumn("action", action)
    a = F.col("action")
    already_off = F.coalesce(F.col("m_store_status") == "OFF", F.lit(False))
    fields = {}
    for f in MERGE_FIELDS:
        fields[f] = F.when(a.isin("update", "insert"), F.col(f"u_{f}")).otherwise(F.col(f"m_{f}"))
    fields["store_status"] = (F.when(a.isin("update", "insert"), F.col("u_store_status"))
                              .when(a == "off", F.lit("OFF")).otherwise(F.col("m_store_status")))
    changed_off = (a == "off") & ~already_off
    ucols_set = {f"u_{c}" for c in ucols}
    out = j.select(
        F.coalesce("m_store_id", "u_store_id").alias("store_id"), "action",
        F.when(a == "insert", F.col("u_city_id")).otherwise(F.col("m_city_id")).alias("city_id"),
        *[v.alias(k) for k, v in fields.items()],
        F.when(a.isin("update", "insert") | changed_off, run_time).otherwise(F.col("m_update_hour")).alias("update_hour"),
        F.when(changed_off, run_time).otherwise(F.col("m_update_time_off")).alias("update_time_off"),
        *[(F.when(a == "insert", F.col(f"u_{c}")).otherwise(F.col(f"m_{c}")) if f"u_{c}" in ucols_set
           else F.col(f"m_{c}")).alias(c) for c in carried])
    return out.select(*MERGE_COLUMNS, *carried)


def refresh_managers(merged: DataFrame, staff: DataFrame) -> DataFrame:
    """Manager ids and the viewer usernames of each store, from its rep's staff row.

    ``supall_id`` is the ordered distinct list of the usernames of the rep, its area
    and regional managers and its director, then every active director and admin.
    """
    s = staff.where(F.col("staff_id").isNotNull()).dropDuplicates(["staff_id"])
    user = s.select(F.col("staff_id").alias("_uid"), F.col("username").alias("_uname"))
    mgr = s.select(F.col("staff_id").alias("_rep"), F.col("username").alias("_u_rep"),
                   F.col("supasm_id").alias("_asm"), F.col("suprsm_id").alias("_rsm"), F.col("supsd_id").alias("_sd"))
    for role in ("asm", "rsm", "sd"):
        u = user.select(F.col("_uid").alias(f"_{role}_id"), F.col("_uname").alias(f"_u_{role}"))
        mgr = mgr.join(u, mgr[f"_{role}"] == u[f"_{role}_id"], "left").drop(f"_{role}_id")
    # active directors and admins: bounded by the roster's senior roles, one array row
    senior = (s.where(F.col("user_role").isin("SD", "ADMIN") & F.coalesce(F.col("staff_status") != "Inactive", F.lit(True))
                      & F.col("username").isNotNull())
              .agg(F.array_sort(F.collect_set("username")).alias("_senior")))
    out = merged.drop("asm_id", "rsm_id", "supall_id").join(mgr, merged["salerep_id"] == mgr["_rep"], "left")
    out = out.join(F.broadcast(senior), F.lit(True), "left")
    viewers = merge_tokens(["_u_rep", "_u_asm", "_u_rsm", "_u_sd"], F.coalesce("_senior", F.array().cast("array<string>")))
    return (out.withColumn("asm_id", F.col("_asm")).withColumn("rsm_id", F.col("_rsm"))
            .withColumn("supall_id", F.nullif(viewers, F.lit("")))
            .drop("_rep", "_u_rep", "_asm", "_rsm", "_sd", "_u_asm", "_u_rsm", "_u_sd", "_senior"))


def upload_with_ids(upload: DataFrame, outlets: DataFrame, staff: DataFrame) -> DataFrame:
    """Prepared upload rows, new stores given allocated ids."""
    prepared = prepare_upload(upload, staff)
    new = allocate_ids(prepared.where(F.col("store_id").isNull()), outlets).drop("prefix")
    return prepared.where(F.col("store_id").isNotNull()).unionByName(new)


def merged_snapshot(prepared: DataFrame, outlets: DataFrame, staff: DataFrame, stamp: DataFrame) -> DataFrame:
    """The master after a merge, with managers and viewers taken from the staff table."""
    return refresh_managers(merge_master(latest_outlets(outlets, tie="salerep_id"), prepared, stamp), staff)


def upload_stamp(upload: DataFrame, run_time=None) -> DataFrame:
    """One row whose ``_t`` is the run time: as given, or the time of the newest upload."""
    if run_time is None:
        return upload.agg(F.max("uploaded_at").alias("_t"))
    return upload.sparkSession.range(1).select(F.lit(str(run_time)).cast("timestamp_ntz").alias("_t"))


def merge_outlet_master(spark: SparkSession, root: str, run_time=None, out: str | None = None,
                        reject_invalid: bool = False) -> DataFrame:
    """Validate the upload, merge it into the master, write the new snapshot and return it.

    ``run_time`` stamps changed rows; by default the time of the newest upload. With
    ``reject_invalid`` every upload that has a rule violation is left out whole. Each run
    writes a new version below ``out``; the one before stays readable until it is finished.
    """
    t = Tables(spark, root)
    target = out or job_folder(spark, "store_master", root_tag(root))
    # the upload's violations are recorded first, next to the snapshot they lead to
    violated = replace_table(upload_rule_violations(t.outlet_uploads, t.outlets, t.staff_roster), target.rstrip("/") + "_violations")
    upload = t.outlet_uploads
    if reject_invalid:
        upload = upload.join(violated.select("upload_id").distinct(), "upload_id", "left_anti")
    # several steps of the merge look at the prepared rows, which are worked out once
    prepared = cut_lineage(upload_with_ids(upload, t.outlets, t.staff_roster))
    snapshot = merged_snapshot(prepared, t.outlets, t.staff_roster, upload_stamp(upload, run_time))
    return replace_table(snapshot, target).select(*MERGE_COLUMNS)


def import_outlet_sheets(spark: SparkSession, root: str, run_time=None, out: str | None = None) -> DataFrame:
    """Take raw store sheets into the store master; returns what became of each sheet.

    A sheet is accepted or rejected as a whole: it needs a header with every known label, at
    least one data row and no violated rule. The accepted ones are merged together. Written
    below ``out``: the new ``master``, the ``violations`` with their row and column, and the
    rows of ``rejected`` sheets as they came.
    """
    t = Tables(spark, root)
    out = (out or job_folder(spark, "sheet_import", root_tag(root))).rstrip("/")
    headers = cut_lineage(sheet_headers(t.sheet_rows).withColumn("complete", ~F.array_contains("positions", 0)))
    rows = cut_lineage(promote_header(t.sheet_rows, headers))
    known = rows.join(headers.where("complete"), "upload_id", "left_semi")
    violated = replace_table(upload_rule_violations(known, t.outlets, t.staff_roster), f"{out}/violations")

    counts = rows.groupBy("upload_id").agg(F.count("*").alias("n_rows"), F.count_if(F.coalesce(squish("store_id"), F.lit("")) == "").alias("n_new"))
    faults = violated.groupBy("upload_id").agg(F.count("*").alias("n_violations"))
    report = (t.sheet_rows.select("upload_id").distinct().join(headers, "upload_id", "left").join(counts, "upload_id", "left")
              .join(faults, "upload_id", "left"))
    checked = lambda c: F.when(F.col("complete"), F.coalesce(c, F.lit(0)))
    report = report.select("upload_id", "header_row", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                           checked("n_violations").alias("n_violations"), checked("n_new").alias("n_new"))
    accepted = F.coalesce((F.col("n_rows") > 0) & (F.col("n_violations") == 0), F.lit(False))
    report = cut_lineage(report.select("upload_id", F.when(accepted, "accepted").otherwise("rejected").alias("status"),
                                       "header_row", "n_rows", "n_violations", "n_new"))

    good = report.where("status = 'accepted'").select("upload_id")
    publish(t.sheet_rows.join(good, "upload_id", "left_anti"), f"{out}/rejected")
    upload = known.join(good, "upload_id", "left_semi")
    prepared = cut_lineage(upload_with_ids(upload, t.outlets, t.staff_roster))
    publish(merged_snapshot(prepared, t.outlets, t.staff_roster, upload_stamp(upload, run_time)), f"{out}/master")
    return report


def promoted_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of the raw store sheets in the columns of the upload table."""
    return promote_header(Tables(spark, root).sheet_rows)


def merge_outlets_by_natural_key(spark: SparkSession, root: str, run_time=None, out: str | None = None) -> DataFrame:
    """The master merge matching uploaded stores by name, phone and type within a city.

    Upload rows take the id of the master store with the same city, standardised
    name, cleaned phone and type (the smallest id when several match); unmatched
    rows get new ids. The rest is the id-based merge.
    """
    t = Tables(spark, root)
    master = latest_outlets(t.outlets, tie="salerep_id")
    prepared = prepare_upload(t.outlet_uploads, t.staff_roster)
    key = ["_city", "_name", "_phone", "_type"]
    mk = master.select(F.col("store_id").alias("_mid"), F.col("city_id").alias("_city"),
                       F.upper(squish("store_lb")).alias("_name"), clean_phone("store_phone").alias("_phone"),
                       F.coalesce("store_type_id", F.lit(".")).alias("_type"))
    mk = mk.where(F.col("_name").isNotNull() & F.col("_phone").isNotNull()).groupBy(*key).agg(
        F.min("_mid").alias("_mid"))
    p = prepared.withColumns({"_city": F.col("city_id"), "_name": F.col("store_lb"), "_phone": F.col("store_phone"),
                              "_type": F.col("store_type_id")})
    p = p.join(mk, key, "left").withColumn("store_id", F.col("_mid")).drop(*key, "_mid")
    new = allocate_ids(p.where(F.col("store_id").isNull()), t.outlets).drop("prefix")
    with_ids = p.where(F.col("store_id").isNotNull()).unionByName(new)
    snapshot = merged_snapshot(cut_lineage(with_ids), t.outlets, t.staff_roster, upload_stamp(t.outlet_uploads, run_time))
    return replace_table(snapshot, out or job_folder(spark, "store_master_by_key", root_tag(root))).select(*MERGE_COLUMNS)


# ---------------------------------------------------------------- snapshot views

def outlet_master_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current row per store id; tied distinct rows blank the columns they disagree on."""
    t = Tables(spark, root)
    rows = t.outlets.dropDuplicates()
    w = Window.partitionBy("store_id")
    rows = rows.withColumn("_top", F.max("update_hour").over(w)).withColumn("versions", F.count(F.lit(1)).over(w))
    top = rows.where(F.col("update_hour").eqNullSafe(F.col("_top")))
    cols = ["store_lb", "city_id", "salerep_id", "store_status", "visitday_id", "update_hour"]

    def agreed(c):
        return F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c))
    return top.groupBy("store_id").agg(*[agreed(c).alias(c) for c in cols],
                                       F.max("versions").cast("bigint").alias("versions"))


def current_rows(outlets: DataFrame) -> DataFrame:
    """Distinct master rows at each store's greatest ``update_hour`` (all tied rows kept)."""
    rows = outlets.dropDuplicates()
    top = F.max("update_hour").over(Window.partitionBy("store_id"))
    return rows.withColumn("_top", top).where(F.col("update_hour").eqNullSafe(F.col("_top"))).drop("_top")


EXPORT_COLUMNS = ["store_id", "store_lb", "store_add", "city_id", "region_id", "store_phone", "store_type_id",
                  "visitday_id", "store_status", "salerep_id", "update_hour", "gps_lat", "gps_lon"]


def export_outlet_master_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the current master as all-text CSV (nulls empty); return what the files hold."""
    t = Tables(spark, root)
    rows = current_rows(t.outlets).select(*EXPORT_COLUMNS)
    target = out or job_folder(spark, "store_master_csv", root_tag(root))
    write_csv(rows, target, order=[F.col("update_hour").desc_nulls_last()])
    return read_csv_text(spark, target, EXPORT_COLUMNS)


def schedule_template(spark: SparkSession, root: str) -> DataFrame:
    """The current active master in the upload sheet layout, one row per store."""
    t = Tables(spark, root)
    # the store's current rows decide: a store whose latest version is deleted stays out
    cur = current_rows(t.outlets).where((F.col("marked_as_deleted") == 0) & F.col("store_status").isin(*ACTIVE_STATUSES)
                                        & not_test_store("store_id"))
    cur = cur.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("store_id"))).where(F.col("_n") == 1)
    users = (t.staff_roster.where(F.col("staff_id").isNotNull()).dropDuplicates(["staff_id"])
             .select(F.col("staff_id").alias("_sid"), "username"))
    cur = cur.join(users, cur["salerep_id"] == users["_sid"], "left")
    tok = tokens("visitday_id")
    return cur.select(
        "store_id", "store_lb", "store_hnumber", "store_street", "store_ward_lb", "store_district_lb", "city_id",
        "region_id", "store_type_id", "store_owner_name", "store_phone", "store_status", "username",
        *[F.when(F.array_contains(tok, d), F.lit("x")).alias(c) for d, c in zip(WEEKDAYS, WEEKDAY_COLS)])


def clean_store_phones(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw phone of the master with its cleaned form and store count."""
    t = Tables(spark, root)
    return (t.outlets.where(F.col("store_phone").isNotNull()).groupBy("store_phone")
            .agg(F.count_distinct("store_id").alias("n_stores"))
            .select("store_phone", clean_phone("store_phone").alias("clean"), "n_stores"))


def standard_text(col) -> Column:
    """NFC, trimmed, space runs collapsed, upper case; blank gives null."""
    s = F.upper(squish(nfc(col)))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def standardise_store_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    d = t.outlets.select("store_id", "store_lb", "store_add").distinct()
    return d.select("store_id", "store_lb", "store_add", standard_text("store_lb").alias("name_clean"),
                    standard_text("store_add").alias("add_clean"))


def ascii_store_names(spark: SparkSession, root: str) -> DataFrame:
    """Store names with Vietnamese letters folded to ASCII, case kept."""
    t = Tables(spark, root)
    d = t.outlets.select("store_id", "store_lb").distinct()
    return d.select("store_id", "store_lb", squish(fold_accents(nfc("store_lb"))).alias("ascii_lb"))


def visitday_flags(spark: SparkSession, root: str) -> DataFrame:
    """Weekday flags and weekly visit frequency of each store schedule."""
    t = Tables(spark, root)
    d = t.outlets.select("store_id", "visitday_id").distinct()
    flags = tokens_to_flags("visitday_id", WEEKDAYS)
    return d.select("store_id", "visitday_id", *[flags[w].alias(w.lower()) for w in WEEKDAYS],
                    flags["frequency"].alias("frequency"))


def store_viewer_list(spark: SparkSession, root: str) -> DataFrame:
    """Per store and rep: its managers, then every active director and admin, deduplicated."""
    t = Tables(spark, root)
    stores = t.outlets.select("store_id", "salerep_id").distinct()
    mgr = (t.staff_roster.where(F.col("staff_id").isNotNull()).dropDuplicates(["staff_id"])
           .select(F.col("staff_id").alias("_rep"), "supasm_id", "suprsm_id", "supsd_id"))
    # directors and admins: bounded by the roster's senior roles, gathered into one array row
    extra = (t.staff_roster.where(F.col("user_role").isin("SD", "ADMIN")
                                  & F.coalesce(F.col("staff_status") != "Inactive", F.lit(True))
                                  & F.col("staff_id").isNotNull())
             .agg(F.array_sort(F.collect_set("staff_id")).alias("_extra")))
    j = stores.join(mgr, stores["salerep_id"] == mgr["_rep"], "left").join(F.broadcast(extra), F.lit(True), "left")
    listed = F.concat(F.filter(F.array("supasm_id", "suprsm_id", "supsd_id"), lambda x: x.isNotNull()),
                      F.coalesce(F.col("_extra"), F.array().cast("array<string>")))
    return j.select("store_id", "salerep_id", F.array_join(F.array_distinct(listed), " ").alias("viewers"))


def export_new_stores_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write field-opened stores as JSON Lines of text arrays; return the written lines."""
    t = Tables(spark, root)
    rows = t.outlets.where(F.col("opened_at").isNotNull()).dropDuplicates()
    line = json_array_line(["store_id", "store_lb", "store_add", "city_id", "salerep_id", "opened_by",
                            "approve_status", F.date_format("opened_at", "yyyy-MM-dd HH:mm:ss")])
    target = out or job_folder(spark, "new_stores_json", root_tag(root))
    write_json_rows(rows.select(line.alias("line")), target)
    return spark.read.text(target).select(F.col("value").alias("line"))


def new_store_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Field-opened stores per opener and approval status, with a company total."""
    t = Tables(spark, root)
    opened = keep_one(t.outlets.where(F.col("opened_at").isNotNull() & F.col("store_id").isNotNull()), ["store_id"],
                      [F.col("update_hour").desc_nulls_last(), F.col("approve_status").asc_nulls_last(),
                       F.col("opened_by").asc_nulls_last()])
    g = opened.groupingSets([[F.col("opened_by"), F.col("approve_status")], []], "opened_by", "approve_status").agg(
        F.count_distinct("store_id").alias("n_stores"), F.grouping_id().alias("_g"))
    return g.select(F.when(F.col("_g") == 0, F.col("opened_by")).alias("opened_by"),
                    F.when(F.col("_g") == 0, F.col("approve_status")).otherwise(F.lit("Total")).alias("approve_status"),
                    "n_stores")


def new_store_list(spark: SparkSession, root: str) -> DataFrame:
    """Stores opened from the field, with the rep who opened them, their managers and distributor.

    The latest version of a store counts; versions that tie and differ all appear.
    """
    t = Tables(spark, root)
    opened = t.outlets.where(F.col("opened_at").isNotNull() & F.col("store_id").isNotNull())
    latest = opened.groupBy("store_id").agg(F.max("update_hour").alias("_latest"))
    opened = opened.join(latest, "store_id").where(F.col("update_hour").eqNullSafe(F.col("_latest")))
    opened = opened.where((F.col("marked_as_deleted") == 0) & F.col("opened_by").startswith("fs"))
    people = ["staff_id", "staff_lb", "supasm_lb", "suprsm_lb", "supsd_lb", "npp_id", "npp_lb"]
    staff = keep_one(t.staff_roster.where(F.col("marked_as_deleted") == 0), ["username"], [F.col("staff_id").asc_nulls_last()])
    stores = opened.select(F.to_date("opened_at").alias("opened_on"), "approve_status", "store_id", "store_lb", "store_owner_name",
                           "store_phone", "store_add", "store_district_lb", "region_id", F.col("opened_by").alias("username"))
    return stores.join(staff.select("username", *people), "username", "left").drop("username").distinct()


def manager_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Four copies of each field-opened store: the submitter's own and its managers'."""
    t = Tables(spark, root)
    opened = t.outlets.where(F.col("opened_at").isNotNull()).select("store_id", "opened_by").distinct()
    sub = (t.staff_roster.where(F.col("username").isNotNull())
           .groupBy("username").agg(F.min_by(F.struct("staff_id", "supasm_id", "suprsm_id", "supsd_id"),
                                             F.col("staff_id")).alias("_s")))
    j = opened.join(sub, opened["opened_by"] == sub["username"], "inner")
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"_s.{c}").alias("salerep_id"))
                      for r, c in [("SR", "staff_id"), ("ASM", "supasm_id"), ("RSM", "suprsm_id"), ("SD", "supsd_id")]])
    rows = j.select("store_id", "opened_by", F.col("_s.staff_id").alias("_submitter"),
                    F.explode(roles).alias("_r")).select("store_id", "opened_by", "_submitter", "_r.*")
    vacant = F.col("salerep_id").isNull() | (F.trim("salerep_id") == "") | (F.lower(F.trim("salerep_id")) == "vacant")
    rows = rows.withColumn("sup_id", F.when(vacant, F.col("_submitter")).otherwise(F.col("salerep_id")))
    mgr = (t.staff_roster.where(F.col("staff_id").isNotNull()).dropDuplicates(["staff_id"])
           .select(F.col("staff_id").alias("_sid"), F.col("supasm_id").alias("asm_id"),
                   F.col("suprsm_id").alias("rsm_id"), F.col("supsd_id").alias("sd_id")))
    out = rows.join(mgr, rows["sup_id"] == mgr["_sid"], "left")
    return out.select("store_id", "opened_by", "role", "salerep_id", "sup_id", "asm_id", "rsm_id", "sd_id")


# ---------------------------------------------------------------- duplicate stores

# rule name -> the store fields that must all agree
DUPLICATE_RULES = {
    "phone_visit_type": ["store_phone", "visitday_id", "store_type_id"],
    "visit_name": ["visitday_id", "store_lb"],
    "name_address": ["store_lb", "store_add"],
    "phone": ["store_phone"],
}
DUPLICATE_FIELDS = ["store_lb", "store_add", "store_phone", "store_type_id", "visitday_id"]


def match_keys(outlets: DataFrame) -> DataFrame:
    """(store_id, rule, key): one row per store and rule whose fields are all present.

    Fields are trimmed, space runs collapsed and lower-cased; a rule's key is the
    tuple of its fields, so equal keys mean the stores agree on the whole rule.
    """
    stores = outlets.select("store_id", *DUPLICATE_FIELDS).where(F.col("store_id").isNotNull()).distinct()
    norm = {f: F.nullif(F.lower(squish(f)), F.lit("")) for f in DUPLICATE_FIELDS}
    stores = stores.select("store_id", *[v.alias(k) for k, v in norm.items()])
    parts = []
    for rule, fields in DUPLICATE_RULES.items():
        present = F.lit(True)
        for f in fields:
            present = present & F.col(f).isNotNull()
        parts.append(stores.where(present).select(
            "store_id", F.lit(rule).alias("rule"), F.to_json(F.array(*fields)).alias("key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def duplicate_store_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct store ids that agree on all fields of a rule.

    The output is the set of pairs, so its size is quadratic in the size of each
    agreeing group by definition; the join runs on de-duplicated (rule, key, store)
    rows, so repeated master versions never multiply it.
    """
    t = Tables(spark, root)
    k = match_keys(t.outlets)
    a = k.select(F.col("store_id").alias("store_id_a"), "rule", "key")
    b = k.select(F.col("store_id").alias("store_id_b"), "rule", "key")
    pairs = a.join(b, ["rule", "key"]).where(F.col("store_id_a") < F.col("store_id_b"))
    return pairs.select("store_id_a", "store_id_b", "rule").distinct()


def duplicate_store_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the candidate-duplicate graph, named by their smallest id.

    Components are found through the shared keys themselves (label propagation
    over store-key membership), so no pair is ever materialised.
    """
    t = Tables(spark, root)
    k = match_keys(t.outlets).withColumn("group", F.concat_ws("|", "rule", "key"))
    shared = k.groupBy("group").agg(F.count_distinct("store_id").alias("_n")).where(F.col("_n") > 1).select("group")
    membership = k.join(shared, "group", "left_semi").select(F.col("store_id").alias("member"), "group")
    labels = components(membership, "member", "group")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("member").alias("store_id"), F.col("label").alias("cluster_id"),
                                              "size")



def duplicate_store_groups(spark: SparkSession, root: str) -> DataFrame:
    """Candidate duplicates as group membership: (rule, key, store_id, group_size).

    Every set of two or more stores agreeing on all fields of a rule is one group,
    listed once per member. This says the same as the candidate pairs, but its size
    grows linearly with the stores, not with the square of a group's size.
    """
    t = Tables(spark, root)
    k = match_keys(t.outlets)
    sizes = k.groupBy("rule", "key").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return k.join(sizes, ["rule", "key"]).select("rule", "key", "store_id", "group_size")
