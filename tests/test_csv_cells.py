"""Cells with quotes, separators and line breaks survive a round trip."""

from fieldline.sources.files import read_csv_text, read_uploads, write_csv

# made-up cells
ROWS = [('a "b", c', "x"), ("two\nlines", '"'), ("plain", "comma, here"), (" spaced ", "")]


def test_written_cells_read_back(spark, tmp_path):
    write_csv(spark.createDataFrame(ROWS, "a string, b string").coalesce(1), str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv_text(spark, str(tmp_path / "out"), ["a", "b"]).collect())) == sorted(ROWS)


def test_upload_cells_keep_their_line_breaks(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text('Banner,\r\na,"two\nlines, ""quoted"""\r\n\r\nlast,row')
    rows = read_uploads(spark, str(tmp_path / "sheet.csv"), 2).sort("row_no").collect()
    assert [(r.row_no, *r.cells) for r in rows] == [(1, "Banner", None), (2, "a", 'two\nlines, "quoted"'), (4, "last", "row")]
