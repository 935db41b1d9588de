"""Rating summary jobs: detection and metrics, in total and per group.

Every job here reads the response table once. It builds a histogram of
numeric answers keyed by (group, question, value); rating detection sums that
histogram over the groups, and the metrics of each group come from its own
rows. No list of ratings has to reach the driver first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions import DEFAULT_DK_CODES, clean_title
from surveytab.operators import ratings as R
from surveytab.operators.answers import DkCodes, long_answers, numeric_questions, shared
from surveytab.plans.study import Study, with_question_texts
from surveytab.sources.sinks import write_and_read

METRICS = ("base", "mean", "sd", "top2_pct", "bottom2_pct", "nps")


def detected(hist: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(question) of numeric questions whose whole-table histogram has 3 to 11 distinct values."""
    whole = hist.groupBy("question", "num").agg(F.sum("n").alias("n")) if group else hist
    return (whole.where(F.col("num").isNotNull()).groupBy("question")
            .agg(F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_distinct").between(R.RATING_MIN_POINTS, R.RATING_MAX_POINTS))
            .select("question"))


def of_ratings(hist: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rows of a histogram that belong to ratings (one row per question column at most)."""
    return hist.join(F.broadcast(ratings), "question", "left_semi")


def grouped_metrics(df: DataFrame, questions: Sequence[str], group: Sequence[str] = (),
                    dk_codes: DkCodes = DEFAULT_DK_CODES) -> DataFrame:
    """Rating metrics per (group..., question) for the numeric questions that prove to be ratings."""
    hist = R.value_histogram(df, R.rating_candidates(df, questions), group=group)
    if not group:
        return R.rating_metrics(R.of_few_values(hist), ["question"], dk_codes)
    hist = shared(hist)
    return R.rating_metrics(of_ratings(hist, detected(hist, group)), [*group, "question"], dk_codes)


def summary_rows(s: Study, dk_codes: DkCodes = DEFAULT_DK_CODES,
                 answer_hist: DataFrame | None = None, titles: DataFrame | None = None) -> DataFrame:
    """The rating summary: (col_no, question, title, base, mean, sd, top2_pct, bottom2_pct, nps).

    ``answer_hist`` is a stored answer histogram (question, stub, num, n) already
    computed for the same table, such as the one behind its frequency tables;
    given one, the summary needs no further pass over the data.
    """
    df = s.responses
    questions = s.questions
    candidates = numeric_questions(df, questions)
    if answer_hist is not None:
        hist = (answer_hist.where(F.col("question").isin(*candidates))
                .groupBy("question", "num").agg(F.sum("n").alias("n")))
        metrics = R.rating_metrics(of_ratings(hist, detected(hist)), ["question"], dk_codes)
    else:
        metrics = grouped_metrics(df, candidates, dk_codes=dk_codes)
    if titles is not None:
        titles = titles.select(F.col("table_no").alias("col_no"), "question", "title")
    else:
        titles = with_question_texts(s, questions).select(
            "col_no", "question", clean_title(F.col("raw_title")).alias("title"))
    return (metrics.join(F.broadcast(titles), "question")
            .select("col_no", "question", "title", *METRICS))


def rating_summary(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """One row per detected rating with base, mean, SD, boxes and NPS.

    Written as the summary dataset ``Mean_Top2_Bottom2_Summary`` with title
    ``Summary`` and returned as read back.
    """
    rows = summary_rows(Study(spark, data_dir))
    if not write:
        return rows
    out = rows.withColumn("table_name", F.lit("Mean_Top2_Bottom2_Summary")).withColumn(
        "table_title", F.lit("Summary"))
    return write_and_read(out, "rating-summary").select(*rows.columns)


#: Scale ends of the ratings that the standard questionnaire declares, and their own DK codes.
DECLARED_SCALES = {"sat": (1, 5), "ease": (1, 7), "value_rating": (1, 5), "nps": (0, 10), "nps_dk": (0, 10),
                   "likely": (0, 10), "q12_r1": (1, 5), "q12_r2": (1, 5)}
DECLARED_RATING_DK = {"sat": [99], "ease": [98], "nps_dk": [98], "q12_r1": [99], "q12_r2": [99]}


def declared_summary(spark: SparkSession, data_dir: str, scales: Mapping[str, tuple[int, int]] = DECLARED_SCALES,
                     dk_codes: DkCodes = DECLARED_RATING_DK) -> DataFrame:
    """Rating summary of declared questions: a scale point that nobody chose changes neither boxes nor NPS."""
    s = Study(spark, data_dir)
    metrics = R.rating_metrics(R.value_histogram(s.responses, list(scales)), ["question"], dk_codes, scales)
    titles = with_question_texts(s, list(scales)).select("question", clean_title(F.col("raw_title")).alias("title"))
    return titles.join(F.broadcast(metrics), "question", "left").select("question", "title", *METRICS)


def _metric_view(spark: SparkSession, data_dir: str, cols: Sequence[str]) -> DataFrame:
    s = Study(spark, data_dir)
    candidates = numeric_questions(s.responses, s.questions)
    return grouped_metrics(s.responses, candidates).select("question", *cols)


def moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base, mean and population SD of each rating question."""
    return _metric_view(spark, data_dir, ["base", "mean", "sd"])


def bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed scale ends of each rating question, truncated toward zero."""
    return _metric_view(spark, data_dir, ["lo", "hi"])


def top2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-2 box percent of each rating question."""
    return _metric_view(spark, data_dir, ["top2_pct"])


def bottom2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottom-2 box percent of each rating question."""
    return _metric_view(spark, data_dir, ["bottom2_pct"])


def nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net Promoter Score of each rating question on an observed 0-10 scale, else NULL."""
    return _metric_view(spark, data_dir, ["nps"])


def detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """(question, n_distinct, is_rating) for every non-system column."""
    from surveytab.operators.answers import answer_histogram
    s = Study(spark, data_dir)
    hist = answer_histogram(s.responses, s.questions)
    return R.detect_ratings(hist, s.responses, s.questions).select("question", "n_distinct", "is_rating")


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record, question, num): valid numeric answers of rating questions, repeats kept."""
    s = Study(spark, data_dir)
    df = s.responses
    candidates = numeric_questions(df, s.questions)
    candidates = R.rating_candidates(df, candidates)
    ratings = detected(R.value_histogram(df, candidates))
    long = long_answers(df, candidates, keep=["record"])
    valid = F.col("num").isNotNull() & ~F.col("num").isin(*[float(x) for x in DEFAULT_DK_CODES])
    return (long.where(valid).join(F.broadcast(ratings), "question", "left_semi")
            .select("record", "question", "num"))


def by_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating metrics within Total and every valid cut; cuts compare labelled values, metrics use codes."""
    s = Study(spark, data_dir)
    df = s.labelled_responses
    candidates = R.rating_candidates(df, numeric_questions(df, s.questions))
    hist = R.rating_histogram_by_cut(df, candidates, s.cuts, s.maps)
    # Every (cut, rating) pair keeps a row, even for a cut nobody belongs to: a
    # cut with no members has n = 0 everywhere and so a NULL base.
    metrics = R.rating_metrics(hist, ["banner_id", "question"])
    return (metrics.select(F.col("banner_id").cast("int").alias("banner_id"), "question", *METRICS))


def by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating metrics of every rating question per fieldwork wave (NULL wave is a group)."""
    s = Study(spark, data_dir)
    df = s.responses
    candidates = [q for q in numeric_questions(df, s.questions) if q != "wave"]
    metrics = grouped_metrics(df, candidates, group=["wave"])
    return metrics.select(F.col("wave").cast("int").alias("wave"), "question", *METRICS)


def by_outlet(spark: SparkSession, data_dir: str, questions: Sequence[str] = ("sat", "nps")) -> DataFrame:
    """Satisfaction and NPS metrics per outlet; rows without an outlet are left out.

    One outlet may hold a large share of all rows. The histogram is partially
    aggregated inside each task before the shuffle, so the hot outlet arrives
    as a few rows per task rather than all of its respondents.
    """
    s = Study(spark, data_dir)
    # One histogram keyed by outlet, rows without an outlet included: summed over
    # outlets it detects the ratings over the whole table; without the NULL
    # outlet it gives the per-outlet metrics.
    hist = shared(R.value_histogram(s.responses, R.rating_candidates(s.responses, questions), group=["outlet_id"]))
    ratings = detected(hist, ["outlet_id"])
    known = of_ratings(hist.where(F.col("outlet_id").isNotNull()), ratings)
    return (R.rating_metrics(known, ["outlet_id", "question"])
            .select("outlet_id", "question", *METRICS))
