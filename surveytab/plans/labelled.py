"""Codebook checks and label-aware reports over a study folder.

The codebook jobs show how the value-label sheet is read (filled, de-duplicated,
matched to columns) and what is wrong with it. The labelled reports compute on
the raw codes and show labels only afterwards, so DK codes are found whatever
their labels say and codes that share a label stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions import DEFAULT_DK_CODES, clean_title, parse_number
from surveytab.operators import codebook as CB
from surveytab.operators.answers import answer_histogram, shared
from surveytab.operators.crosstab import table_names
from surveytab.operators.frequency import frequency_rows
from surveytab.plans.study import Study
from surveytab.plans.tables import SUMMARY_TABLE, contents, positioned
from surveytab.session import new_work_dir, small_frame
from surveytab.sources import labelled as L
from surveytab.sources.sinks import write_and_read
from surveytab.sources.tables import read_table


def codebook_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codebook rows with the variable name filled down each block."""
    return CB.codebook_ffill(Study(spark, data_dir).codebook_rows)


def codebook_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per (variable, code), the later sheet row winning."""
    return Study(spark, data_dir).codebook


def codebook_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codebook variables that name a response column exactly."""
    s = Study(spark, data_dir)
    return CB.codebook_variables(s.codebook_rows, s.columns)


def codebook_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of each codebook row, so the sheet can be fixed before labelling."""
    s = Study(spark, data_dir)
    return CB.codebook_issues(s.codebook_rows, s.columns)


def label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's value-label block, matched on the trimmed, lower-cased name."""
    s = Study(spark, data_dir)
    return CB.variable_label_sets(s.codebook_rows, s.questions).select("question", "set_variable", "n_codes")


def _set_labels(s: Study) -> DataFrame:
    """(question, code, label, row_no) of each question's case-insensitively matched label block."""
    sets = CB.variable_label_sets(s.codebook_rows, s.questions).where(F.col("set_variable").isNotNull())
    return (sets.select("question", F.col("set_variable").alias("variable"))
            .join(s.codebook, "variable").select("question", "code", "label", "row_no"))


def _question_text_map(s: Study) -> dict[str, str | None]:
    """{column: text} for columns with a question_texts row of their exact name (one row per column)."""
    cols = set(s.columns)
    return {r["variable"]: r["text"] for r in s.question_texts.collect() if r["variable"] in cols}


def scan_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses with their labels as a labelled dataset and list the labels read back."""
    # Rows are written in their stored order, whatever the size of the table.
    s = Study(spark, data_dir, responses=read_table(spark, data_dir, "responses"))
    path = L.write_labelled(s.responses, new_work_dir(spark, "labelled-dataset"), _question_text_map(s), s.codebook)
    back, _, codebook = L.scan_labelled(spark, path)
    return L.label_rows(spark, back, codebook)


def labelled_total_report(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Total report with codebook labels and question texts: counted on codes, labelled afterwards.

    A column takes the label block matched on its trimmed, lower-cased name. A
    code's non-empty label replaces its stub text after counting, and NULL stays
    NULL.
    """
    s = positioned(spark, data_dir)
    questions = s.questions
    hist = shared(answer_histogram(s.responses, questions, with_first_seen=True))
    freq = frequency_rows(hist, DEFAULT_DK_CODES, 1)

    labels = _set_labels(s).where(F.col("label") != "").select("question", F.col("code").alias("stub"), "label")
    texts = _question_text_map(s)
    title_rows = [(i + 1, q, texts.get(q) if q in texts else q) for i, q in enumerate(questions)]
    meta = (small_frame(spark, title_rows, "table_no int, question string, raw_title string")
            .join(table_names(spark, questions), ["table_no", "question"])
            .select("table_no", "question", "table_name", clean_title(F.col("raw_title")).alias("title")))
    # Spark broadcasts the labels if they are few.
    rows = (freq.join(labels, ["question", "stub"], "left")
            .join(F.broadcast(meta), "question")
            .select(F.col("table_no").cast("int").alias("table_no"), "table_name", "question", "title",
                    F.col("stub_no").cast("int").alias("stub_no"),
                    F.coalesce(F.col("label"), F.col("stub")).alias("stub"), "n", "base", "pct"))
    if not write:
        return rows
    out = write_and_read(rows, "labelled-total-report-frequencies")
    from surveytab.plans.ratings import summary_rows
    titles = meta.select("table_no", "question", "title")
    summary = write_and_read(summary_rows(s, answer_hist=hist, titles=titles).withColumn("table_name", F.lit(SUMMARY_TABLE)),
                             "labelled-total-report-summary")
    write_and_read(contents(s, questions, len(summary.take(1)) > 0, meta=meta), "labelled-total-report-contents", partition_by=None)
    return out


def lenient_stub_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables with stubs labelled after counting by a lenient lookup.

    Lookup order: the trimmed stub equals a code; the stub's number truncated
    toward zero equals a code; the stub equals a code ignoring case. Missing
    answers show as '<No Answer>'; no hit keeps the stub.
    """
    s = positioned(spark, data_dir)
    hist = shared(answer_histogram(s.responses, s.questions, with_first_seen=True))
    freq = frequency_rows(hist, DEFAULT_DK_CODES, 1)
    trimmed = (_set_labels(s)
               .select("question", F.regexp_replace("code", r"^\s+|\s+$", "").alias("code"),
                       F.regexp_replace("label", r"^\s+|\s+$", "").alias("label"), "row_no"))
    has_set = trimmed.select("question").distinct().withColumn("_has_set", F.lit(True))

    def lookup(key_expr, name, pick):
        # One label per (question, key): a duplicate key after trimming takes the
        # later row for exact keys and the earlier row for case-insensitive keys.
        keyed = trimmed.withColumn("_k", key_expr)
        return (keyed.groupBy("question", "_k").agg(pick("label", "row_no").alias(name))
                .select(F.col("question").alias(name + "_q"), F.col("_k").alias(name + "_key"), name,
                        F.lit(True).alias(name + "_hit")))

    stub = F.col("stub")
    trimmed_stub = F.regexp_replace(stub, r"^\s+|\s+$", "")
    num = parse_number(stub)
    keys = {"_l1": trimmed_stub,
            "_l2": num.try_cast("long").cast("string"),
            "_l3": F.lower(trimmed_stub)}
    tables = {"_l1": lookup(F.col("code"), "_l1", F.max_by),
              "_l2": lookup(F.col("code"), "_l2", F.max_by),
              "_l3": lookup(F.lower(F.col("code")), "_l3", F.min_by)}
    rows = freq.join(F.broadcast(has_set), "question", "left")
    for name, table in tables.items():
        rows = rows.join(table, (F.col("question") == F.col(name + "_q"))
                         & (keys[name] == F.col(name + "_key")), "left")
    shown = (F.when(stub.isNull(), F.lit("<No Answer>"))
             .when(F.col("_has_set").isNull(), stub)
             .when(F.col("_l1_hit"), F.col("_l1"))
             .when(F.col("_l2_hit"), F.col("_l2"))
             .when(F.col("_l3_hit"), F.col("_l3"))
             .otherwise(stub))
    return rows.select("question", F.col("stub_no").cast("int").alias("stub_no"), shown.alias("stub"),
                       "n", "base", "pct")
