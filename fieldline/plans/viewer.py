"""The main reports as one user may see them, for a period and a choice of regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_start, parse_period
from ..operators.filters import ALL, in_period, in_selection, visible_staff
from ..session import cut_lineage, job_folder, root_tag
from ..sources.snapshots import replace_table
from ..sources.tables import Tables
from . import kpis, receivables, sales, targets, visits
from .facts import build_order_facts, kept_forms

MONEY = "decimal(18,2)"


def tables_in_period(spark: SparkSession, root: str, first=None, last=None) -> Tables:
    """The tables with the orders, returns, check-ins and balances of a period, and the targets of its months.

    Every report takes these in place of the tables' folder. Orders are resolved to their
    latest submission before the period is cut out, so an order that moved out of it is gone.
    The order facts are worked out once for all reports.
    """
    t = Tables(spark, root)
    month = parse_period("period")
    sheets = t.rep_targets
    if first is not None:
        sheets = sheets.where(month >= month_start(F.lit(str(first)).cast("date")))
    if last is not None:
        sheets = sheets.where(month <= F.lit(str(last)).cast("date"))
    forms = cut_lineage(in_period(kept_forms(t.order_forms), "work_date", first, last))
    dated = {name: in_period(getattr(t, name), "work_date", first, last) for name in ("return_forms", "visit_checkins", "balance_lines")}
    t = t.replaced(order_forms=forms, rep_targets=sheets, **dated)
    return t.replaced(order_facts=cut_lineage(build_order_facts(spark, t)))


def first_regional_manager(staff: DataFrame) -> DataFrame:
    return staff.where(F.col("user_role") == "RSM").agg(F.min("username").alias("username"))


def viewer_reports(spark: SparkSession, root: str, username: str | None = None, first=None, last=None, region_id=ALL) -> dict[str, DataFrame]:
    """Each report's rows that the user may see.

    Reports are worked out for the whole company and only then limited to the visible staff
    of the chosen regions, so that shares stay those of the company. Receivables are limited
    to the distributors of those staff.
    """
    t = tables_in_period(spark, root, first, last)
    staff = t.staff_roster
    seen = visible_staff(staff, first_regional_manager(staff) if username is None else username)
    seen = cut_lineage(in_selection(staff, region_id=region_id).join(seen, "staff_id", "left_semi").select("staff_id", "npp_id"))
    limited = lambda report, column, key="staff_id": report.join(seen.select(F.col(key).alias("_seen")), F.col(column) == F.col("_seen"), "left_semi")
    return {
        "sales": limited(sales.store_sales_by_sku(spark, t), "salerep_id"),
        "kpis": limited(kpis.rep_monthly_kpis(spark, t), "staff_id"),
        "visits": limited(visits.visit_compliance(spark, t), "staff_id"),
        "targets": limited(targets.target_vs_actual_monthly(spark, t), "staff_id"),
        "receivables": limited(receivables.receivables_monthly(spark, t), "npp_id", "npp_id"),
    }


def viewer_report_bundle(spark: SparkSession, root: str, username: str | None = None, first=None, last=None, region_id=ALL,
                         out: str | None = None) -> DataFrame:
    """Write the viewer's reports as tables below ``out``; returns the rows and the amount of each."""
    out = out or job_folder(spark, "viewer_reports", root_tag(root))
    amounts = {"visits": F.lit(None), "receivables": F.coalesce(F.sum("balance_now"), F.lit(0))}
    summary = None
    for name, report in viewer_reports(spark, root, username, first, last, region_id).items():
        amount = amounts.get(name, F.coalesce(F.sum("revenue"), F.lit(0)) if "revenue" in report.columns else F.lit(None))
        row = replace_table(report, f"{out}/{name}").agg(F.count("*").alias("n_rows"), amount.cast(MONEY).alias("amount"))
        row = row.select(F.lit(name).alias("report"), "n_rows", "amount")
        summary = row if summary is None else summary.unionByName(row)
    return summary
