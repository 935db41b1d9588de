"""Jobs over delivered files: CSV line tables and spreadsheet workbooks.

Deliveries are read with the parsers in ``surveytab.sources`` and then fed to
the same tabulation operators as the main response table. Unreadable input is
never dropped silently: malformed CSV lines and unreadable workbooks are
written to a quarantine dataset next to the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveytab.functions import col_of
from surveytab.operators import crosstab as X
from surveytab.operators.answers import answer_histogram
from surveytab.operators.banners import Cut, collect_cuts
from surveytab.operators.codebook import MAX_INLINE_LABELS, prepare_codebook
from surveytab.operators.labels import RowLabels
from surveytab.plans.ratings import summary_rows
from surveytab.plans.study import BANNER_QUESTIONS, Study
from surveytab.plans.tables import write_total_report
from surveytab.sources import csv_lines as C
from surveytab.sources import workbook as W
from surveytab.sources.sinks import write_and_read
from surveytab.sources.tables import FILE_COL, ROW_COL, read_table, with_position_key

# The declared layout of the 'Raw Data' sheet of wave workbooks.
WAVE_SCHEMA = T.StructType([
    T.StructField("record", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("gender", T.DoubleType()),
    T.StructField("region", T.DoubleType()),
    T.StructField("aware", T.DoubleType()),
    T.StructField("sat", T.DoubleType()),
    T.StructField("nps", T.DoubleType()),
    T.StructField("member", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("comment", T.StringType()),
])

RAW_SHEET = "Raw Data"
LABEL_SHEET = "Val labels"
BANNER_SHEET = "Banners"
WAVE_PREFIX = "waves/"
BANNER_PREFIX = "banners/"


# ---------------------------------------------------------------- file types

def reader_for(name) -> F.Column:
    """Reader chosen by the lower-cased file name's extension."""
    low = F.lower(name)
    return (F.when(low.endswith(".csv"), F.lit("csv"))
            .when(low.endswith(".xlsx") | low.endswith(".xls"), F.lit("workbook"))
            .when(low.endswith(".sav"), F.lit("labelled"))
            .otherwise(F.lit("unsupported")))


def scan_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, reader) for every delivered file; only the name decides."""
    names = (read_table(spark, data_dir, "upload_lines").select("file_name")
             .unionByName(read_table(spark, data_dir, "workbook_files").select("file_name"))
             .distinct())
    return names.select("file_name", reader_for(F.col("file_name")).alias("reader"))


# ---------------------------------------------------------------- CSV lines

def parsed_csv(spark: SparkSession, data_dir: str, write_quarantine: bool = True) -> DataFrame:
    """The tracker CSV files parsed into a written table of typed rows; malformed lines are quarantined.

    The parsed table is written once, so the reports built on it read typed
    rows instead of parsing the lines again for every step.
    """
    rows, quarantine = C.scan_csv_lines(read_table(spark, data_dir, "upload_lines", spread=True))
    if write_quarantine:
        write_and_read(quarantine, "csv-quarantine", partition_by=None)
    return write_and_read(rows, "csv-rows", partition_by=None)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delivered CSV files with file_name and line_no."""
    return parsed_csv(spark, data_dir)


def _positioned(rows: DataFrame, file_col: str, row_col: str) -> DataFrame:
    """Rows with their delivery order as the stored position (file, then line or row)."""
    data = [c for c in rows.columns if c not in (file_col, row_col)]
    renamed = rows.select(F.col(file_col).alias(FILE_COL), F.col(row_col).alias(ROW_COL), *map(col_of, data))
    return with_position_key(renamed)


def _total_report(rows: DataFrame, purpose: str) -> DataFrame:
    """Total report of an in-memory table with no question texts (titles are the names)."""
    s = Study.of(rows)
    questions = s.questions
    hist = answer_histogram(rows, questions, with_first_seen=True)
    return write_total_report(s, questions, hist, purpose)


def csv_total_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total report of the tracker study delivered as CSV lines."""
    rows = _positioned(parsed_csv(spark, data_dir), "file_name", "line_no")
    return _total_report(rows, "csv-total-report")


CSV_QUESTIONS = ("gender", "age", "sat", "nps", "brand", "comment")


def csv_banner_report(spark: SparkSession, data_dir: str, questions: Sequence[str] = CSV_QUESTIONS) -> DataFrame:
    """Banner report of the tracker study delivered as CSV lines."""
    s = Study(spark, data_dir, responses=parsed_csv(spark, data_dir).drop("file_name", "line_no"))
    rows = X.banner_report_rows(s.labelled_responses, X.select_questions(s.labelled_responses, questions), s.cuts, s.maps)
    return write_and_read(rows, "csv-banner-report")


def csv_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating summary of the tracker study delivered as CSV lines."""
    rows = parsed_csv(spark, data_dir, write_quarantine=False).drop("file_name", "line_no")
    return summary_rows(Study.of(rows))


# ---------------------------------------------------------------- workbooks

def _cells(spark: SparkSession, data_dir: str, prefix: str, sheets: Sequence[str]) -> DataFrame:
    files = read_table(spark, data_dir, "workbook_files").where(F.col("file_name").startswith(prefix))
    # Decoded once and kept as a written table: later steps read it several times.
    return write_and_read(W.workbook_cells(files, sheets), "workbook-cells", partition_by=None)


def sheet_rows(cells: DataFrame, sheet: str, header_row: int = 1) -> tuple[DataFrame, DataFrame]:
    """(headers, values) of one sheet: header texts per column and the cells below them."""
    sheet_cells = cells.where((F.col("sheet") == sheet) & F.col("error").isNull())
    headers = (sheet_cells.where((F.col("row") == header_row) & (F.col("col") > 0))
               .select("file_name", "col", F.col("text").alias("header")))
    values = sheet_cells.where(F.col("row") > header_row)
    return headers, values


def wave_rows(files: DataFrame, purpose: str = "workbook") -> tuple[DataFrame, DataFrame]:
    """(rows, unreadable files) of the 'Raw Data' sheets, decoded once and kept as a written table."""
    read = write_and_read(W.workbook_rows(files, RAW_SHEET, WAVE_SCHEMA), f"{purpose}-rows", partition_by=None)
    return read.where("error is null").drop("error"), W.quarantine(read)


def _wave_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files").where(F.col("file_name").startswith(WAVE_PREFIX))


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All wave workbooks in one response table with file_name and row_no; unreadable files quarantined."""
    rows, unread = wave_rows(_wave_files(spark, data_dir))
    write_and_read(unread, "workbook-quarantine", partition_by=None)
    return write_and_read(rows, "workbook-responses", partition_by=None)


def workbook_total_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total report over the wave workbooks, rows ordered by file, then sheet row."""
    rows = _positioned(wave_rows(_wave_files(spark, data_dir))[0], "file_name", "row_no")
    out = _total_report(rows, "workbook-total-report")
    return out.drop("table_name")


def workbook_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating summary of the wave data delivered as workbooks."""
    rows = wave_rows(_wave_files(spark, data_dir))[0].drop("file_name", "row_no")
    return summary_rows(Study.of(rows))


def codebook_sheets(cells: DataFrame) -> DataFrame:
    """Raw codebook rows of every 'Val labels' sheet: (file_name, row_no, variable, code, label).

    Row 1 is skipped and row 2 is the header; the first three columns are
    variable, code and label whatever their headers, and empty text is NULL. A
    sheet with fewer than three columns is an error for its file and contributes
    nothing.
    """
    sheet = cells.where((F.col("sheet") == LABEL_SHEET) & F.col("error").isNull())
    widths = (sheet.where(F.col("row") >= 2).groupBy("file_name").agg(F.max("col").alias("_width"))
              .where(F.col("_width") >= 3).select("file_name"))
    body = sheet.where(F.col("row") >= 3).join(widths, "file_name", "left_semi")
    text = F.nullif(F.col("text"), F.lit(""))
    rows = body.groupBy("file_name", "row").agg(
        F.max(F.when(F.col("col") == 1, text)).alias("variable"),
        F.max(F.when(F.col("col") == 2, text)).alias("code"),
        F.max(F.when(F.col("col") == 3, text)).alias("label"))
    return rows.select("file_name", (F.col("row") - 2).alias("row_no"), "variable", "code", "label")


def load_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw codebook rows of every readable wave workbook, before filling or de-duplicating."""
    return codebook_sheets(_cells(spark, data_dir, WAVE_PREFIX, [LABEL_SHEET]))


def _all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, content) of all wave workbooks, first deliveries and corrections.

    A corrected workbook may bear the name of the first one, so names have a
    digit in front: 0 for first deliveries, 1 for corrections.
    """
    files = [read_table(spark, data_dir, name).where(F.col("file_name").startswith(WAVE_PREFIX))
             .select(F.concat(F.lit(str(i)), "file_name").alias("file_name"), "content")
             for i, name in enumerate(("workbook_files", "revised_workbooks"))]
    return files[0].unionByName(files[1])


def _set_aside(unread: DataFrame, purpose: str) -> None:
    """Quarantine the unreadable files among :func:`_all_deliveries` under their own names."""
    write_and_read(unread.withColumn("file_name", F.substring("file_name", 2, 1 << 30)), f"{purpose}-quarantine", partition_by=None)


def workbook_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per interview over first deliveries and corrections, the last delivery winning as a whole.

    Rows without a record number are quarantined.
    """
    rows, unread = wave_rows(_all_deliveries(spark, data_dir), "corrections")
    _set_aside(unread, "corrections")
    delivered = read_table(spark, data_dir, "revised_workbooks").select(F.concat(F.lit("1"), "file_name").alias("_file"), "delivered")
    # One row per corrected file; first deliveries have no time and come before all of them.
    rows = write_and_read(rows.join(F.broadcast(delivered), F.col("file_name") == F.col("_file"), "left").drop("_file"),
                          "corrections-rows", partition_by=None)
    write_and_read(rows.where("record is null").withColumn("file_name", F.substring("file_name", 2, 1 << 30)),
                   "corrections-without-record", partition_by=None)
    fields = [f.name for f in WAVE_SCHEMA.fields if f.name != "record"]
    order = F.struct(F.coalesce("delivered", F.lit("0001-01-01").cast("timestamp")), "file_name", "row_no")
    merged = rows.where("record is not null").groupBy("record").agg(
        F.count("*").alias("n_versions"), F.max_by(F.struct("file_name", *fields), order).alias("_last"))
    return write_and_read(merged.select(
        "record", "n_versions", F.substring(F.col("_last.file_name"), 2, 1 << 30).alias("file_name"),
        *[F.col(f"_last.{name}").alias(name) for name in fields]), "corrected-responses", partition_by=None)


def codebook_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose label differs between the delivered codebooks, first deliveries and corrections alike.

    A blank label counts as a label of its own.
    """
    cells = write_and_read(W.workbook_cells(_all_deliveries(spark, data_dir), [LABEL_SHEET]), "codebook-cells", partition_by=None)
    _set_aside(W.quarantine(cells), "codebook")
    sheets = codebook_sheets(cells)
    labels = (prepare_codebook(sheets, by=["file_name"]).groupBy("variable", "code", "label")
              .agg(F.count("*").alias("n_files"), F.min(F.substring("file_name", 2, 1 << 30)).alias("first_file")))
    differing = labels.groupBy("variable", "code").count().where("count > 1").select("variable", "code")
    return labels.join(differing, ["variable", "code"], "left_semi")


def banner_sheets(cells: DataFrame) -> DataFrame:
    """Cuts of the 'Banners' sheet: (banner_id, variable, value), ids by position after the header."""
    headers, values = sheet_rows(cells, BANNER_SHEET, header_row=2)
    var_cols = headers.where(F.col("header") == "var labels").select("file_name", F.col("col").alias("_vc"))
    val_cols = headers.where(F.col("header") == "Val labels").select("file_name", F.col("col").alias("_lc"))
    body = values.where(F.col("row") >= 3).join(var_cols, "file_name").join(val_cols, "file_name")
    text = F.col("text")
    rows = body.groupBy("file_name", "row").agg(
        F.max(F.when(F.col("col") == F.col("_vc"), text)).alias("variable"),
        F.max(F.when(F.col("col") == F.col("_lc"), text)).alias("value"))
    return rows.select((F.col("row") - 2).cast("int").alias("banner_id"), "variable", "value")


def load_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The banner-cut sheet as an ordered cut list, invalid cuts included."""
    return banner_sheets(_cells(spark, data_dir, BANNER_PREFIX, [BANNER_SHEET]))


def file_label_maps(codebook: DataFrame) -> DataFrame:
    """(file_name, _labels): each file's codebook as map<variable, map<code, label>>.

    Only non-empty labels are kept; a blank label leaves its code unchanged.
    """
    usable = codebook.where(F.col("label").isNotNull() & (F.col("label") != ""))
    per_var = usable.groupBy("file_name", "variable").agg(
        F.map_from_entries(F.collect_list(F.struct("code", "label"))).alias("_m"))
    return per_var.groupBy("file_name").agg(
        F.map_from_entries(F.collect_list(F.struct("variable", "_m"))).alias("_labels"))


def workbook_banner_report(spark: SparkSession, data_dir: str,
                           questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """The banner report over delivered workbooks, each wave file labelled by its own codebook."""
    rows, unread = wave_rows(_wave_files(spark, data_dir), "workbook-banner")
    cells = _cells(spark, data_dir, "", [LABEL_SHEET, BANNER_SHEET])
    write_and_read(unread.union(W.quarantine(cells)).distinct(), "workbook-banner-quarantine", partition_by=None)
    codebook = prepare_codebook(codebook_sheets(cells.where(F.col("file_name").startswith(WAVE_PREFIX))), by=["file_name"])
    maps = file_label_maps(codebook)
    # One map row per file; broadcast only when the whole codebook volume is known to be small.
    n_labels = codebook.count()
    if n_labels <= MAX_INLINE_LABELS:
        maps = F.broadcast(maps)
    labelled = rows.join(maps, "file_name", "left")
    columns = [c for c in rows.columns if c not in ("file_name", "row_no")]
    sheet = banner_sheets(cells.where(F.col("file_name").startswith(BANNER_PREFIX)))
    valid = (sheet.where(F.col("variable").isNotNull() & F.col("value").isNotNull()
                         & F.col("variable").isin(*columns))
             .select("banner_id", "variable", "value", F.col("value").alias("banner")))
    cuts: list[Cut] = collect_cuts(valid)
    qs = X.select_questions(rows, questions)
    report = X.banner_report_rows(labelled, qs, cuts, RowLabels("_labels"))
    return write_and_read(report, "workbook-banner-report")
