"""Raw uploaded sheets: find the in-sheet header row and name the columns from it.

Sheets arrive row by row as lists of cells, with banner rows above the header. Each sheet
may order its columns differently, so its header gives a list of positions, one for each
known column. The rows of the sheet then pick their cells by position: one join on the
sheet, and no cell ever becomes a row of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import squish

# upload column: its label in the header of a store sheet
STORE_SHEET_LABELS = {
    "store_id": "Mã KH",
    "legacy_store_id": "Mã KH cũ",
    "store_lb": "Tên KH",
    "store_hnumber": "Số nhà",
    "store_street": "Đường",
    "store_ward_lb": "Phường/Xã",
    "store_district_lb": "Quận/Huyện",
    "city_id": "Mã tỉnh",
    "region_id": "Mã khu vực",
    "store_type_id": "Loại KH",
    "store_owner_name": "Họ tên chủ",
    "store_owner_dob": "Ngày sinh",
    "store_phone": "Số ĐT",
    "store_status": "Trạng thái",
    "username": "Tài khoản",
    "visitday_id_mon": "Thứ 2",
    "visitday_id_tue": "Thứ 3",
    "visitday_id_wed": "Thứ 4",
    "visitday_id_thu": "Thứ 5",
    "visitday_id_fri": "Thứ 6",
    "visitday_id_sat": "Thứ 7",
}
# columns whose label marks a row as the header
STORE_SHEET_MARKERS = ("store_id", "store_lb")


def label_key(col) -> Column:
    """Header labels are compared trimmed, with single spaces, upper-cased."""
    return F.upper(squish(col))


def sheet_headers(sheets: DataFrame, labels: dict[str, str] = STORE_SHEET_LABELS, markers=STORE_SHEET_MARKERS) -> DataFrame:
    """One row for each sheet with a header: ``header_row`` and ``positions`` of the known columns.

    The header is the first row that holds the label of a marker column. ``positions`` has an
    entry for each label in order, from 1, and 0 where the sheet lacks it; a label that
    repeats counts where it stands first.
    """
    keys = F.transform("cells", label_key)
    marked = sheets.select("upload_id", "row_no", keys.alias("keys")).where(
        F.arrays_overlap("keys", F.array(*[F.lit(labels[m].upper()) for m in markers])))
    header = marked.groupBy("upload_id").agg(F.min("row_no").alias("header_row"), F.min_by("keys", "row_no").alias("keys"))
    wanted = F.array(*[F.lit(label.upper()) for label in labels.values()])
    positions = F.transform(wanted, lambda label: F.coalesce(F.array_position("keys", label), F.lit(0)).cast("int"))
    return header.select("upload_id", "header_row", positions.alias("positions"))


def promote_header(sheets: DataFrame, headers: DataFrame | None = None, labels: dict[str, str] = STORE_SHEET_LABELS) -> DataFrame:
    """Data rows of raw sheets, with their cells in the columns that the sheet's header names.

    ``sheets`` has upload_id, row_no, cells (a list of texts) and any other columns, which
    stay. Rows above the header, the header itself, rows without a filled cell under a known
    label and sheets without a header are left out; unknown labels are ignored, and a column
    that the sheet lacks is null.
    """
    headers = sheet_headers(sheets, labels) if headers is None else headers
    others = [c for c in sheets.columns if c != "cells" and c not in labels]
    rows = sheets.join(headers, "upload_id").where(F.col("row_no") > F.col("header_row"))
    # filtered while the cells are one column, before they get their names
    picked = rows.select(*others, F.transform("positions", lambda at: F.get("cells", at - 1)).alias("picked"))
    filled = picked.where(F.exists("picked", lambda cell: F.coalesce(squish(cell), F.lit("")) != ""))
    return filled.select(*others, *[F.get("picked", F.lit(i)).alias(name) for i, name in enumerate(labels)])
