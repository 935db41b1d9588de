"""Total report jobs: a titled frequency table for every non-system column.

All frequency outputs come from one answer histogram per job: (question, stub)
with its count, its numeric value and the stored position of its first
appearance. Bases, percentages, DK exclusion and stub order are computed on
that histogram, never on respondent rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveytab.functions import (
    DEFAULT_DK_CODES,
    clean_title,
    col_of,
    percent,
    round_half_even,
)
from surveytab.operators.answers import DkCodes, answer_histogram, dk_flag, long_answers, shared
from surveytab.operators.crosstab import table_names
from surveytab.operators.frequency import first_frequencies, frequency_rows, frequency_text
from surveytab.plans.study import Study, with_question_texts
from surveytab.sources.sinks import write_and_read
from surveytab.sources.tables import POS_COL, data_columns, file_offsets, read_table, stored_files, with_global_position, with_stored_position
from surveytab.session import small_frame

SUMMARY_TABLE = "Mean_Top2_Bottom2_Summary"
SUMMARY_TITLE = "Summary"


def positioned(spark: SparkSession, data_dir: str) -> Study:
    """A study whose response rows carry their stored position."""
    return Study(spark, data_dir, with_position=True)


def titles(s: Study, questions: Sequence[str]) -> DataFrame:
    """(col_no, question, title): question text by exact name (else the name), cleaned."""
    return with_question_texts(s, questions).select(
        "col_no", "question", clean_title(F.col("raw_title")).alias("title"))


def report_meta(s: Study, questions: Sequence[str]) -> DataFrame:
    """(table_no, question, table_name, title) of every tabulated question: a tiny table."""
    names = table_names(s.spark, questions)
    t = titles(s, questions).withColumnRenamed("col_no", "table_no")
    return names.join(t, ["table_no", "question"]).select("table_no", "question", "table_name", "title")


def contents(s: Study, questions: Sequence[str], has_summary: bool, meta: DataFrame | None = None) -> DataFrame:
    """Report contents: one entry per tabulated question, then the summary table if any."""
    spark = s.spark
    meta = meta if meta is not None else report_meta(s, questions)
    rows = meta.select("table_no", "table_name", "question", "title")
    if has_summary:
        extra = small_frame(spark, [(len(questions) + 1, SUMMARY_TABLE, None, SUMMARY_TITLE)],
                            "table_no int, table_name string, question string, title string")
        rows = rows.unionByName(extra)
    return rows


def frequency_report(s: Study, questions: Sequence[str], hist: DataFrame,
                     dk_codes: DkCodes = DEFAULT_DK_CODES, decimals: int = 1,
                     meta: DataFrame | None = None) -> DataFrame:
    """Frequency rows with table number, sheet name and title attached."""
    freq = frequency_rows(hist, dk_codes, decimals)
    meta = meta if meta is not None else report_meta(s, questions)
    return (freq.join(F.broadcast(meta), "question")
            .select(F.col("table_no").cast("int").alias("table_no"), "table_name", "question", "title",
                    F.col("stub_no").cast("int").alias("stub_no"), "stub", "n", "base", "pct"))


def total_report(spark: SparkSession, data_dir: str, write: bool = True,
                 dk_codes: DkCodes = DEFAULT_DK_CODES, decimals: int = 1) -> DataFrame:
    """The total report: frequencies of every non-system column, plus summary and contents.

    Writes three datasets (frequencies partitioned by table_name, the rating
    summary and the contents) and returns the frequencies as read back.
    """
    s = positioned(spark, data_dir)
    questions = s.questions
    hist = answer_histogram(s.responses, questions, with_first_seen=True)
    if not write:
        return frequency_report(s, questions, shared(hist), dk_codes, decimals)
    return write_total_report(s, questions, hist, "total-report", dk_codes, decimals)


def write_total_report(s: Study, questions: Sequence[str], hist: DataFrame, purpose: str,
                       dk_codes: DkCodes = DEFAULT_DK_CODES, decimals: int = 1) -> DataFrame:
    """Write the frequencies, summary and contents datasets; return the frequencies as read back.

    The histogram feeds the frequencies and the summary, and the titles feed
    all three datasets, so each is computed once.
    """
    from surveytab.plans.ratings import summary_rows

    hist = shared(hist)
    meta = shared(report_meta(s, questions))
    freq = frequency_report(s, questions, hist, dk_codes, decimals, meta=meta)
    out = write_and_read(freq, f"{purpose}-frequencies")
    summary = summary_rows(s, dk_codes, answer_hist=hist, titles=meta)
    summary = write_and_read(summary.withColumn("table_name", F.lit(SUMMARY_TABLE)), f"{purpose}-summary").drop("table_name")
    has_summary = len(summary.take(1)) > 0
    write_and_read(contents(s, questions, has_summary, meta=meta), f"{purpose}-contents", partition_by=None)
    return out


#: DK codes of each question of the standard questionnaire; all other questions have none.
DECLARED_DK = {"age": [-1], "income": [98, 99], "region": [99], "aware": [99], "sat": [99], "q12_r1": [99], "q12_r2": [99],
               "ease": [98], "nps_dk": [98], "brand": [99, 98, -1]}


def declared_total_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total report with DK codes per question, so that an age of 88 counts as an age."""
    return total_report(spark, data_dir, dk_codes=DECLARED_DK)


def latest_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per interview: its latest submission as a whole, and how many rows it arrived in."""
    df = read_table(spark, data_dir, "responses", with_position=True)
    columns = data_columns(df)
    latest = df.groupBy("record").agg(
        F.max_by(F.struct(*map(col_of, columns)), F.struct("date", POS_COL)).alias("_latest"), F.count("*").alias("n_received"))
    return latest.select("record", "n_received", *[F.col("_latest")[c].alias(c) for c in columns if c != "record"])


def report_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents of the total report, the summary entry included when a rating exists."""
    from surveytab.plans.ratings import summary_rows

    s = Study(spark, data_dir)
    has_summary = len(summary_rows(s).select("question").take(1)) > 0
    return contents(s, s.questions, has_summary)


def report_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet-safe, unique table names of the total report."""
    s = Study(spark, data_dir)
    return table_names(spark, s.questions)


def question_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of each tabulated question: its cleaned question text, or its name."""
    s = Study(spark, data_dir)
    return titles(s, s.questions).select("question", "title")


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored question text cleaned of answer instructions."""
    texts = read_table(spark, data_dir, "question_texts")
    return texts.select("variable", clean_title(F.col("text")).alias("title"))


def tabulated_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """(col_no, question): the columns a total report tabulates."""
    s = Study(spark, data_dir)
    return small_frame(spark, [(i + 1, q) for i, q in enumerate(s.questions)], "col_no int, question string")


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows and of columns of the response table."""
    df = read_table(spark, data_dir, "responses")
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def frequency_table(spark: SparkSession, data_dir: str, decimals: int = 1) -> DataFrame:
    """(question, stub_no, stub, n, base, pct) for every non-system column."""
    s = positioned(spark, data_dir)
    hist = shared(answer_histogram(s.responses, s.questions, with_first_seen=True))
    return frequency_rows(hist, DEFAULT_DK_CODES, decimals).withColumn("stub_no", F.col("stub_no").cast("int"))


def frequency_decimals(spark: SparkSession, data_dir: str, places: Sequence[int] = (0, 2)) -> DataFrame:
    """Frequency tables rounded to each of ``places`` decimals, half to even."""
    base = frequency_table(spark, data_dir)
    raw = percent(F.col("n"), F.col("base"))
    cells = F.array(*[F.struct(F.lit(d).alias("decimals"), round_half_even(raw, d).alias("pct")) for d in places])
    return base.select("question", "stub_no", "stub", "n", F.inline(cells)).select(
        "decimals", "question", "stub_no", "stub", "n", "pct")


def frequency_percent_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables with the percent as text ('27.3%')."""
    return frequency_text(frequency_table(spark, data_dir)).select(
        "question", "stub_no", "stub", "n", "pct_text")


def frequency_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of every non-system column within each wave (NULL wave is a group)."""
    s = Study(spark, data_dir)
    questions = [q for q in s.questions if q != "wave"]
    hist = shared(answer_histogram(s.responses, questions, group=["wave"]))
    return frequency_rows(hist, group=["wave"], ordered=False).select(
        F.col("wave").cast("int").alias("wave"), "question", "stub", "n", "base", "pct")


def stub_order_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """(question, stub, first_row, stub_no): frequency stubs in order of first appearance."""
    s = positioned(spark, data_dir)
    hist = shared(answer_histogram(s.responses, s.questions, with_first_seen=True))
    freq = frequency_rows(hist, keep_first_key=True)
    pos = with_global_position(freq, file_offsets(s.responses))
    return pos.select("question", "stub", F.col("first_row").cast("long").alias("first_row"),
                      F.col("stub_no").cast("int").alias("stub_no"))


def dk_share(spark: SparkSession, data_dir: str, dk_codes: DkCodes = DEFAULT_DK_CODES) -> DataFrame:
    """Per question: rows, missing answers and DK answers, with the DK share in percent."""
    s = Study(spark, data_dir)
    hist = answer_histogram(s.responses, s.questions)
    agg = hist.groupBy("question").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("stub").isNull(), F.col("n")).otherwise(0)).cast("long").alias("n_null"),
        F.sum(F.when(dk_flag(dk_codes), F.col("n")).otherwise(0)).cast("long").alias("n_dk"))
    return agg.select("question", "n_rows", "n_null", "n_dk",
                      (F.lit(100.0) * F.col("n_dk") / F.col("n_rows")).alias("dk_pct"))


def approx_cardinality(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null answers per column, from HyperLogLog sketches.

    The answers are unpivoted and sketched per question: each task keeps one
    fixed-size sketch per question and only sketches cross the shuffle, so
    the cost does not grow with the number of distinct answers. Rating
    detection never uses this estimate.
    """
    s = Study(spark, data_dir)
    long = long_answers(s.responses, s.questions)
    return long.groupBy("question").agg(
        F.approx_count_distinct("stub", rsd).cast("double").alias("n_distinct_approx"))


def long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record, question, stub, num): one row per response row and non-system question."""
    s = Study(spark, data_dir)
    return long_answers(s.responses, s.questions, keep=["record"])


def answers_in_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record, question, stub): answers that stay in the frequency base (DK out, NULL in)."""
    from surveytab.operators.answers import exclude_dk_answers
    s = Study(spark, data_dir)
    return exclude_dk_answers(s.responses, s.questions)


PREVIEW_COLUMNS = ("record", "uuid", "date", "sat", "nps", "comment")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 8,
                 columns: Sequence[str] = PREVIEW_COLUMNS) -> DataFrame:
    """The first ``n`` response rows in stored order, numbered by row_pos.

    Shows the listed columns the table has, in the listed order.
    """
    files = stored_files(read_table(spark, data_dir, "responses"))
    used = 1
    # Only as many of the first files as it takes; Parquet keeps their row counts.
    while used < len(files) and spark.read.parquet(*files[:used]).count() < n:
        used *= 2
    df = with_stored_position(spark.read.parquet(*files[:used]))
    shown = [c for c in columns if c in df.columns]
    top = df.orderBy(POS_COL).limit(n)
    numbered = top.withColumn("row_pos", F.row_number().over(Window.orderBy(POS_COL)))
    return numbered.select(F.col("row_pos").cast("int").alias("row_pos"), *map(col_of, shown))


def preview_tables(spark: SparkSession, data_dir: str, tables: int = 5, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows of each of the first ``tables`` tables of the total report."""
    s = positioned(spark, data_dir)
    meta = report_meta(s, s.questions).where(F.col("table_no") <= tables)
    return (first_frequencies(s.responses, s.questions[:tables], rows).join(F.broadcast(meta), "question")
            .select(F.col("table_no").cast("int").alias("table_no"), "question", "title", F.col("stub_no").cast("int").alias("stub_no"),
                    "stub", "n", "pct"))
