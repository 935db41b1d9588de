"""Read response files straight from storage: CSV, workbooks and labelled datasets.

These readers take paths (a file, a folder or a glob) and return the same
tables the line- and content-based parsers produce, so every report runs on
files as delivered:

* CSV: columns are matched by name through each file's own header, the common
  missing-value tokens become NULL and column types are inferred in one
  aggregate pass (long, else double, else text);
* workbooks: ``binaryFile`` lists and loads the files, which are decoded on
  the executors one file per task;
* labelled datasets: Parquet whose field metadata carries question texts and
  value labels.

The reader is chosen by the lower-cased extension; anything else is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveytab.sources import csv_lines as C
from surveytab.sources import labelled as L
from surveytab.sources import workbook as W

def csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, names) of CSV files: the first line of each.

    A file's first block is read by one task in order, so the line with the
    smallest row number of that task is the file's first.
    """
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value"), F.monotonically_increasing_id().alias("at"))
    first = lines.groupBy("file_name").agg(F.min_by("value", "at").alias("line"))
    return C.headers(first.withColumn("line_no", F.lit(1)))


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with a header row each into (rows, malformed).

    rows carries ``file_name`` and one column for each column that any header
    names, typed as declared by ``schema`` or inferred in one pass; malformed
    lines are returned separately with their file name and the reason.
    """
    heads = csv_headers(spark, path)
    names = [f.name for f in schema.fields] if schema is not None else C.column_names(heads)
    # Without separator and quotes, the reader gives whole lines and leaves out each file's first one.
    lines = (spark.read.schema("line string").option("header", "true").option("sep", "\u0001").option("quote", "").csv(path)
             .select(F.col("_metadata.file_path").alias("file_name"), "line").where("line is not null"))
    parsed = C.parse_lines(lines, heads, names)
    malformed = parsed.where("reason is not null").select("file_name", "reason", "line")
    return C.typed(C.text_columns(parsed, names, ["file_name"]), names, schema, ["file_name"]), malformed


def workbook_contents(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, content) of the workbooks under a path."""
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("file_name"), "content")


def reader_name(path: str) -> str:
    """The reader for a path, from its lower-cased extension."""
    low = path.lower().rstrip("/")
    if low.endswith(".csv"):
        return "csv"
    if low.endswith((".xlsx", ".xls")):
        return "workbook"
    if low.endswith(".parquet"):
        return "labelled"
    if low.endswith(".sav"):
        raise ValueError(f"statistics-package files are not decoded: {path!r}; use a labelled Parquet dataset")
    raise ValueError(f"unsupported file type: {path!r}; use .csv, .xlsx or a labelled Parquet dataset")


def scan_path(spark: SparkSession, path: str) -> DataFrame:
    """Read responses from a path with the reader its extension names.

    CSV gives typed rows, a workbook gives the rows of its first sheet with a
    header on row 1, a labelled dataset gives its rows (labels stay in the
    schema). An unknown extension raises ValueError.
    """
    kind = reader_name(path)
    if kind == "csv":
        return read_csv_files(spark, path)[0]
    if kind == "workbook":
        if path.lower().endswith(".xls"):
            raise ValueError(f"legacy .xls workbooks are not decoded: {path!r}")
        return first_sheet_rows(workbook_contents(spark, path))
    return L.scan_labelled(spark, path)[0]


def first_sheet_rows(files: DataFrame) -> DataFrame:
    """Rows of each workbook's first sheet, header on row 1, values as text."""
    names = (W.workbook_headers(files, 1).where("error is null").groupBy("header").agg(F.min("col").alias("col"))
             .orderBy("col", "header").collect())
    schema = T.StructType([T.StructField(r.header, T.StringType()) for r in names])
    return W.workbook_rows(files, 1, schema).where("error is null").drop("error")
