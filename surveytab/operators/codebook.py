"""Codebook preparation: the value-label sheet turned into (variable, code, label) rows.

The sheet names a variable only on the first row of its block, may list a code
twice (the later row counts) and may hold blocks for variables that are not
columns. The sheet is small metadata; the data it labels is what is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveytab.functions import normalize_code
from surveytab.session import small_frame

# Largest codebook that is turned into in-plan lookup maps. A value-label sheet
# is written by people, so real ones are far smaller; beyond this the labels
# are applied by joins instead (surveytab.operators.labels.join_labels).
MAX_INLINE_LABELS = 100_000


# Rows of a sheet that are filled down together.
SLICE_ROWS = 1 << 20


def filled_down(codebook: DataFrame, by: Sequence[str] = (), slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``codebook`` with the last named variable carried down; NULL before the first name.

    Each slice of the sheet is filled by itself. What it has before its own
    first name comes from the last slice that names a variable, which takes a
    window over one row per slice.
    """
    keys = [*by, "_slice"]
    sliced = codebook.withColumn("_slice", F.floor(F.col("row_no") / slice_rows))
    ends = sliced.groupBy(*keys).agg(F.max_by("variable", F.when(F.col("variable").isNotNull(), F.col("row_no"))).alias("_last"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    inside = Window.partitionBy(*keys).orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    filled = sliced.withColumn("_own", F.last("variable", ignorenulls=True).over(inside)).join(carried, keys)
    return filled.withColumn("variable", F.coalesce("_own", "_carried")).select(*codebook.columns)


def codebook_ffill(codebook: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Carry the last named variable down each block; rows before the first name are dropped.

    ``by`` names columns that separate sheets (for example the source file), so
    one sheet never fills into another.
    """
    return filled_down(codebook, by).where(F.col("variable").isNotNull()).select(*by, "row_no", "variable", "code", "label")


def codebook_last_wins(filled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One label per (variable, code): codes as stub text, the later sheet row winning.

    Rows without a code are dropped. The winning label is kept as it is, even
    when it is blank.
    """
    coded = (filled.where(F.col("code").isNotNull())
             .withColumn("code", normalize_code(F.col("code"))))
    w = Window.partitionBy(*by, "variable", "code").orderBy(F.col("row_no").desc())
    return (coded.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*by, "variable", "code", "label", "row_no"))


def prepare_codebook(codebook_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Forward fill, then keep the last label per code."""
    return codebook_last_wins(codebook_ffill(codebook_rows, by), by)


def codebook_variables(codebook_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct filled codebook variables that name a data column exactly (case-sensitive)."""
    filled = codebook_ffill(codebook_rows)
    cols = small_frame(filled.sparkSession, [(c,) for c in columns], "variable string")
    return filled.select("variable").distinct().join(F.broadcast(cols), "variable", "left_semi")


def label_maps(prepared: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, str]]:
    """Codebook blocks of the given columns as {column: {code: label}} on the driver.

    Only non-empty labels are kept: a blank label leaves the code as it is. The
    size is checked before anything is collected.
    """
    usable = (prepared.where(F.col("variable").isin(*columns) & F.col("label").isNotNull()
                             & (F.col("label") != ""))
              .select("variable", "code", "label"))
    rows = usable.limit(MAX_INLINE_LABELS + 1).collect()
    if len(rows) > MAX_INLINE_LABELS:
        raise LabelSetTooLarge(len(rows))
    maps: dict[str, dict[str, str]] = {}
    for row in rows:
        maps.setdefault(row["variable"], {})[row["code"]] = row["label"]
    return maps


class LabelSetTooLarge(ValueError):
    """Raised when a codebook is too large to inline; callers fall back to a join."""

    def __init__(self, count: int):
        super().__init__(f"codebook has {count} usable labels, more than {MAX_INLINE_LABELS} to inline")
        self.count = count


def _key(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def variable_label_sets(codebook_rows: DataFrame, questions: Sequence[str]) -> DataFrame:
    """Each question's label block, matched on the trimmed, lower-cased name.

    When several blocks match, the one that starts earliest in the sheet wins.
    Returns (question, set_variable, n_codes); unmatched questions get NULL and 0.
    """
    spark = codebook_rows.sparkSession
    filled = codebook_ffill(codebook_rows)
    blocks = (filled.groupBy("variable").agg(F.min("row_no").alias("first_row"))
              .withColumn("_key", _key(F.col("variable"))))
    chosen = blocks.groupBy("_key").agg(F.min_by("variable", "first_row").alias("set_variable"))
    n_codes = (codebook_last_wins(filled).groupBy("variable")
               .agg(F.count_distinct("code").alias("n_codes"))
               .withColumnRenamed("variable", "set_variable"))
    qs = small_frame(spark, [(i + 1, q) for i, q in enumerate(questions)], "col_no int, question string")
    return (qs.withColumn("_key", _key(F.col("question")))
            .join(chosen, "_key", "left")
            .join(n_codes, "set_variable", "left")
            .select("col_no", "question", "set_variable",
                    F.coalesce(F.col("n_codes"), F.lit(0)).cast("long").alias("n_codes")))


def codebook_issues(codebook_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Problems of each codebook row, one (row_no, issue) per problem found.

    Issues: no_variable (no named variable at or above the row), no_code (a
    filled row without a code), superseded (a later row has the same variable
    and code), blank_label (a coded row whose label is NULL or empty) and
    not_a_column (the filled variable is not a data column).
    """
    spark = codebook_rows.sparkSession
    filled = filled_down(codebook_rows).withColumnRenamed("variable", "fvar")
    code_text = normalize_code(F.col("code"))
    later = Window.partitionBy("fvar", "_code").orderBy(F.col("row_no").desc())
    cols = small_frame(spark, [(c,) for c in columns], "fvar string").withColumn("_is_col", F.lit(True))
    flagged = (filled.withColumn("_code", code_text)
               .withColumn("_rank", F.when(F.col("code").isNotNull() & F.col("fvar").isNotNull(),
                                           F.row_number().over(later)))
               .join(F.broadcast(cols), "fvar", "left"))
    issues = F.array(
        F.when(F.col("fvar").isNull(), F.lit("no_variable")),
        F.when(F.col("fvar").isNotNull() & F.col("code").isNull(), F.lit("no_code")),
        F.when(F.col("_rank") > 1, F.lit("superseded")),
        F.when(F.col("code").isNotNull() & (F.col("label").isNull() | (F.col("label") == "")),
               F.lit("blank_label")),
        F.when(F.col("fvar").isNotNull() & F.col("_is_col").isNull(), F.lit("not_a_column")),
    )
    return (flagged.select("row_no", F.explode(F.array_compact(issues)).alias("issue")))
