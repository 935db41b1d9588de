"""Banner crosstab jobs over a study folder.

Each function takes (spark, data_dir) and returns a DataFrame. They label the
coded answers with the codebook, apply the banner sheet's cuts and count
labelled answers within Total and every cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions import col_of, stub_text
from surveytab.operators import banners as B
from surveytab.operators import crosstab as X
from surveytab.operators.answers import question_columns
from surveytab.operators.labels import apply_value_labels, label_hit
from surveytab.operators.weights import Targets, population_weight
from surveytab.plans.study import BANNER_QUESTIONS, LABELLED_EXPORT_ORDER, Study
from surveytab.sources.sinks import write_and_read


def labelled_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses with coded answers replaced by their labels (record plus labelled columns)."""
    s = Study(spark, data_dir)
    listed = [c for c in LABELLED_EXPORT_ORDER if c in s.labelled_columns]
    columns = listed + [c for c in s.labelled_columns if c not in listed]
    return apply_value_labels(s.labelled_responses, s.maps, columns, keep=["record"])


def valid_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banner cuts that can be applied, with their display names."""
    return Study(spark, data_dir).valid_banners


def membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record, banner_id) for Total and every valid cut each response row belongs to."""
    s = Study(spark, data_dir)
    return B.banner_membership(s.labelled_responses, s.cuts, s.maps, keep=["record"])


def subgroup(spark: SparkSession, data_dir: str, variable: str = "segment", value: str = "Retail") -> DataFrame:
    """Respondents of one cut, matched on exact text: (record, uuid, variable)."""
    s = Study(spark, data_dir)
    df = s.responses
    return df.where(col_of(variable) == F.lit(value)).select("record", "uuid", col_of(variable))


def _grid(s: Study, questions: Sequence[str]) -> DataFrame:
    return X.banner_grid(s.labelled_responses, X.select_questions(s.labelled_responses, questions), s.cuts, s.maps)


def grid(spark: SparkSession, data_dir: str, questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """Dense crosstab grid: every Total stub against Total and every cut, zeros included."""
    return _grid(Study(spark, data_dir), questions)


def counts(spark: SparkSession, data_dir: str, questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """Labelled answer counts within Total and every cut, non-zero cells only."""
    return grid(spark, data_dir, questions).where(F.col("n") > 0)


def total_counts(spark: SparkSession, data_dir: str, questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """Labelled answer counts over all respondents; missing answers out, DK codes in."""
    s = Study(spark, data_dir)
    wide = X.wide_counts(s.labelled_responses, X.select_questions(s.labelled_responses, questions), [], s.maps)
    return wide.select("question", "stub", F.col("_n0").cast("long").alias("n"))


def bases(spark: SparkSession, data_dir: str, questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """Base of every crosstab column: cut members who answered, zero for empty cuts."""
    return X.column_bases(grid(spark, data_dir, questions)).select(
        "question", F.col("banner_id").cast("int").alias("banner_id"), "base")


def percentages(spark: SparkSession, data_dir: str, questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """Column percentages of the grid, unrounded, NULL for empty columns."""
    s = Study(spark, data_dir)
    qs = X.select_questions(s.labelled_responses, questions)
    g = X.with_grid_bases(_grid(s, qs), qs, s.cuts)
    return X.percent_of_base(g).select("question", "stub", F.col("banner_id").cast("int").alias("banner_id"),
                                       "n", "base", "pct")


def cells(spark: SparkSession, data_dir: str, questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """Formatted crosstab cells 'n (p.p%)'."""
    s = Study(spark, data_dir)
    qs = X.select_questions(s.labelled_responses, questions)
    g = X.with_grid_bases(_grid(s, qs), qs, s.cuts)
    return X.banner_cells(g).select("question", "stub", F.col("banner_id").cast("int").alias("banner_id"), "cell")


def stub_order(spark: SparkSession, data_dir: str, questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """Crosstab stub order: unlabelled numbers first by value, then text by code point."""
    s = Study(spark, data_dir)
    qs = X.select_questions(s.labelled_responses, questions)
    wide = X.with_stub_order(X.count_by_cut(s.labelled_responses, qs, [], s.maps), s.labelled_responses, qs)
    return wide.select("question", "stub", F.col("stub_no").cast("int").alias("stub_no"))


def report(spark: SparkSession, data_dir: str, questions: Sequence[str] = BANNER_QUESTIONS,
           write: bool = True) -> DataFrame:
    """The banner report: labelled answers of the chosen questions crossed with Total and every cut.

    Written as one dataset partitioned by table_name (one table per question)
    under the shared work folder and returned as read back.
    """
    s = Study(spark, data_dir)
    qs = X.select_questions(s.labelled_responses, questions)
    rows = X.banner_report_rows(s.labelled_responses, qs, s.cuts, s.maps)
    return write_and_read(rows, "banner-report") if write else rows


def report_all_questions(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """The banner report at full width: every non-system column against every cut."""
    s = Study(spark, data_dir)
    return report(spark, data_dir, question_columns(s.labelled_responses), write)


def report_by_wave(spark: SparkSession, data_dir: str, questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """The banner report within each fieldwork wave, with the wave's own stubs and bases."""
    s = Study(spark, data_dir)
    qs = X.select_questions(s.labelled_responses, questions)
    rows = X.banner_report_rows(s.labelled_responses, qs, s.cuts, s.maps, group=["wave"])
    return write_and_read(rows, "banner-report-by-wave", partition_by=["wave", "table_name"])


def wide_report(spark: SparkSession, data_dir: str, questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """The banner report as its readers see it: one line per answer, all columns side by side."""
    s = Study(spark, data_dir)
    rows = X.banner_table(s.labelled_responses, X.select_questions(s.labelled_responses, questions), s.cuts, s.maps)
    names = X.table_names(spark, questions).select("question", "table_name")
    return write_and_read(rows.join(F.broadcast(names), "question"), "banner-table").drop("table_name")


#: Population shares in percent, by code.
POPULATION = {"gender": {1: 48.0, 2: 50.0, 3: 2.0}, "region": {1: 23.0, 2: 27.0, 3: 18.0, 4: 17.0, 5: 15.0}}


def weighted_report(spark: SparkSession, data_dir: str, targets: Targets = POPULATION,
                    questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """The banner report with respondents weighted to population shares; the weights are written too."""
    s = Study(spark, data_dir)
    df = s.labelled_responses
    weight = population_weight(s.responses, targets)
    write_and_read(s.responses.select("record", weight.alias("weight")), "response-weights", partition_by=None)
    return X.weighted_report_rows(df, X.select_questions(df, questions), s.cuts, s.maps, weight)


def significance(spark: SparkSession, data_dir: str, questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """Which differences between the cuts of one variable are statistically significant."""
    s = Study(spark, data_dir)
    return X.cut_differences(s.labelled_responses, X.select_questions(s.labelled_responses, questions), s.cuts, s.maps)


def invalid_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banner rows that are skipped or select nobody, with the first reason that applies."""
    s = Study(spark, data_dir)
    members = B.cut_sizes(s.labelled_responses, s.cuts, s.maps)
    return B.invalid_banners(s.banner_rows, s.columns, members).select(
        F.col("banner_id").cast("int").alias("banner_id"), "reason")


def unlabelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of labelled columns that have no non-empty label, with their counts."""
    s = Study(spark, data_dir)
    df = s.labelled_responses
    structs = F.array(*[
        F.struct(F.lit(c).alias("question"), stub_text(col_of(c), df.schema[c].dataType).alias("stub"),
                 label_hit(df, c, s.maps).alias("hit"))
        for c in s.labelled_columns])
    long = df.select(F.inline(structs))
    return (long.where(F.col("stub").isNotNull() & ~F.col("hit"))
            .groupBy("question", "stub").agg(F.count(F.lit(1)).alias("n")))
