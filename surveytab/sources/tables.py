"""Readers for the response, codebook, banner and question-text tables.

Row order matters in survey work (first-seen stub order, previews), but Spark
has none. Every reader here can attach the stored position of each row: the
file it came from and its index inside that file, both free from Parquet's
hidden ``_metadata`` columns, so no pass over the data is needed.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from surveytab.session import small_frame

# Names of the columns that readers and label joins add to a response table.
FILE_COL = "__stored_file"
ROW_COL = "__stored_row"
POS_COL = "__stored_position"
LABEL_COL = "__label_of_"


def data_columns(df: DataFrame) -> list[str]:
    """The columns of a table without those added here; any other name is data, '_q1' too."""
    added = {FILE_COL, ROW_COL, POS_COL, *(LABEL_COL + c for c in df.columns)}
    return [c for c in df.columns if c not in added]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Inputs below this estimated size may be spread over all cores after the scan.
SMALL_INPUT_BYTES = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str, with_position: bool = False,
               spread: bool = False) -> DataFrame:
    """Read one Parquet table of a data folder, optionally with its stored position.

    ``spread`` is for the row tables (responses, delivered lines): a small one
    is spread over the cores after the scan. Sheets are read as they are.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if with_position:
        df = with_stored_position(df)
    if not spread:
        return df
    return spread_small_input(df, F.col(ROW_COL if with_position else "_metadata.row_index"))


def is_small(df: DataFrame) -> bool:
    """Whether Catalyst estimates a table below ``SMALL_INPUT_BYTES``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= SMALL_INPUT_BYTES


def spread_small_input(df: DataFrame, row: Column) -> DataFrame:
    """Spread a small table that arrives in fewer splits than the session has cores.

    A Parquet file is split by row group, so a small table stored as one file
    is read by one task. When Catalyst estimates the input below
    SMALL_INPUT_BYTES and the scan yields fewer partitions than the default
    parallelism, the rows are spread by a hash of ``row``, their index in the file
    (stable under task retries, unlike round-robin, and without the sort
    round-robin needs for that) so the per-row work (unpivot, labelling, partial
    aggregation) uses every core. The index is no column of the table, so a job
    still reads and moves only the columns it uses. Large inputs already have many
    splits and are returned unchanged, so they never pay this shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    if not is_small(df):
        return df
    return df.repartition(cores, row)


# A stored position is one long: the file's ordinal in name order in the high
# bits, the row index inside the file in the low ROW_BITS bits. Comparing two
# positions compares (file name, row) without a struct, so first-seen
# aggregates stay hash aggregates.
ROW_BITS = 40

# Most files a table may have for its file list to be broadcast to every task.
MAX_BROADCAST_FILES = 1_000_000


def _path_key(path: Column) -> Column:
    """A file path without its scheme and authority, so listings and row metadata compare equal."""
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def stored_files(df: DataFrame) -> list[str]:
    """The files of a freshly read table in name order, as paths that a reader takes.

    Spark lists them as encoded addresses, in which a space is ``%20``; a reader
    would look for that name, and take other special characters for a pattern.
    """
    paths = (unquote(file) for file in df.inputFiles())
    return sorted(re.sub(r"([\\\[\]{}*?])", r"\\\1", path) for path in paths)


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add the stored position to a freshly read Parquet table.

    ``FILE_COL`` is the source file and ``ROW_COL`` the 0-based row index inside
    it, both from Parquet's hidden metadata. ``POS_COL`` packs them into one
    sortable long. File ordinals come from the file listing the driver already holds,
    so no pass over the data is needed; the listing is broadcast after its
    size is checked.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    ordinals = small_frame(spark, [(f, i) for i, f in enumerate(files)], "_path string, _ordinal long")
    ordinals = ordinals.select(_path_key(F.col("_path")).alias("_key"), "_ordinal")
    if len(files) <= MAX_BROADCAST_FILES:
        ordinals = F.broadcast(ordinals)
    with_meta = df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                          F.col("_metadata.row_index").alias(ROW_COL))
    joined = with_meta.join(ordinals, _path_key(F.col(FILE_COL)) == F.col("_key"), "left")
    return joined.withColumn(POS_COL, pack_position(F.col("_ordinal"), F.col(ROW_COL))).drop("_key", "_ordinal")


def with_position_key(df: DataFrame, file_col: str = FILE_COL, row_col: str = ROW_COL) -> DataFrame:
    """Add ``POS_COL`` for rows that name their source file and row in ordinary columns.

    File ordinals come from the distinct file names (one row per file), numbered
    in name order.
    """
    files = df.select(file_col).distinct()
    ordinals = files.select(F.col(file_col).alias("_name"), (F.row_number().over(Window.orderBy(file_col)) - 1).alias("_ordinal"))
    # One row per file: as many as the driver can list, else left to the optimizer.
    if ordinals.count() <= MAX_BROADCAST_FILES:
        ordinals = F.broadcast(ordinals)
    return (df.join(ordinals, F.col(file_col) == F.col("_name"), "left").drop("_name")
            .withColumn(POS_COL, pack_position(F.col("_ordinal"), F.col(row_col))).drop("_ordinal"))


def pack_position(ordinal: Column, row: Column) -> Column:
    return F.shiftleft(ordinal.cast("long"), ROW_BITS) + row.cast("long")


def position_key() -> Column:
    """Sortable stored-order key of a row, usable inside min() aggregates."""
    return F.col(POS_COL)


def file_offsets(df: DataFrame) -> DataFrame:
    """Rows stored before each file: (``_ordinal``, ``_offset``), one row per input file.

    Counting rows per file reads no data columns, and the running sum runs over
    one row per file, so this stays small however large the table grows.
    """
    counts = df.groupBy(F.shiftright(F.col(POS_COL), ROW_BITS).alias("_ordinal")).count()
    before = Window.orderBy("_ordinal").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_ordinal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))


def with_global_position(df: DataFrame, offsets: DataFrame, pos_col: str = "first_key",
                         out_col: str = "first_row") -> DataFrame:
    """Turn a packed position into the 1-based row number over the whole table.

    ``offsets`` comes from :func:`file_offsets`: one row per input file, a
    size the driver knows from the file listing, so it is broadcast.
    """
    keyed = df.withColumn("_ordinal", F.shiftright(F.col(pos_col), ROW_BITS))
    row = F.col(pos_col) - F.shiftleft(F.col("_ordinal"), ROW_BITS)
    return (keyed.join(F.broadcast(offsets), "_ordinal", "left")
            .withColumn(out_col, F.col("_offset") + row + F.lit(1))
            .drop("_offset", "_ordinal"))
