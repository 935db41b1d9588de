"""Analyses beyond the tables: trends, drivers, weighted ratings, open answers and segments.

Respondents are reduced to a small table by one or two grouped aggregates; the
statistics are computed from that.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveytab.functions import DEFAULT_DK_CODES, clean_title, col_of
from surveytab.operators import ratings as R
from surveytab.operators.answers import dk_flag, long_answers, numeric_questions, shared
from surveytab.operators.labels import labelled_text
from surveytab.operators.statistics import chi_square_tail, driver_importance, segments
from surveytab.operators.weights import Targets, population_weight
from surveytab.plans.crosstabs import POPULATION
from surveytab.plans.ratings import detected, of_ratings
from surveytab.plans.study import Study, with_question_texts
from surveytab.session import small_frame
from surveytab.sources.sinks import write_and_read

#: The answer's part in the Net Promoter Score.
_SCORE = "case when num between 9 and 10 then 100d when num between 0 and 6 then -100d else 0d end"


def _valid(hist: DataFrame) -> DataFrame:
    return hist.where(F.col("num").isNotNull() & ~dk_flag())


def weighted_rating_summary(spark: SparkSession, data_dir: str, targets: Targets = POPULATION) -> DataFrame:
    """Rating metrics with respondents weighted to population shares; the weights are written too.

    Weights change neither what counts as a rating nor its scale ends. A rating
    without valid answers keeps its row, with every metric NULL.
    """
    s = Study(spark, data_dir)
    weight = population_weight(s.responses, targets)
    write_and_read(s.responses.select("record", weight.alias("weight")), "response-weights", partition_by=None)
    candidates = R.rating_candidates(s.responses, numeric_questions(s.responses, s.questions))
    long = long_answers(s.responses, candidates, extra=[weight.alias("w")])
    hist = shared(long.groupBy("question", "num").agg(F.count("*").alias("n"), F.sum("w").alias("w")))
    ratings = detected(hist)
    valid = _valid(of_ratings(hist, ratings))
    ends = valid.groupBy("question").agg(
        F.sum("n").alias("base"), F.sum("w").alias("weighted_base"), (F.sum(F.col("w") * F.col("num")) / F.sum("w")).alias("mean"),
        R.toward_zero(F.min("num")).alias("lo"), R.toward_zero(F.max("num")).alias("hi"))

    def share(test: Column) -> Column:
        return F.sum(F.when(test, F.col("w")).otherwise(0.0)) / F.max("weighted_base") * 100

    num = F.col("num")
    metrics = valid.join(F.broadcast(ends), "question").groupBy("question").agg(
        F.max("base").alias("base"), F.max("weighted_base").alias("weighted_base"), F.max("mean").alias("mean"),
        F.sqrt(F.sum(F.col("w") * (num - F.col("mean")) ** 2) / F.max("weighted_base")).alias("sd"),
        share(num >= F.col("hi") - 1).alias("top2_pct"), share(num <= F.col("lo") + 1).alias("bottom2_pct"),
        F.when((F.max("lo") == 0) & (F.max("hi") == 10), share(num.between(9, 10)) - share(num.between(0, 6))).alias("nps"))
    titles = with_question_texts(s, s.questions).select("question", clean_title(F.col("raw_title")).alias("title"))
    return titles.join(ratings, "question", "left_semi").join(metrics, "question", "left")


def rating_trend(spark: SparkSession, data_dir: str, critical: float = 1.96) -> DataFrame:
    """Change of each rating's mean and NPS from one fieldwork wave to the next, with its confidence interval."""
    s = Study(spark, data_dir)
    candidates = R.rating_candidates(s.responses, [q for q in numeric_questions(s.responses, s.questions) if q != "wave"])
    hist = shared(R.value_histogram(s.responses, candidates, group=["wave"]))
    ratings = detected(hist, ["wave"])
    valid = _valid(of_ratings(hist, ratings)).withColumn("score", F.expr(_SCORE))
    promoted = valid.groupBy("question").agg(
        ((R.toward_zero(F.min("num")) == 0) & (R.toward_zero(F.max("num")) == 10)).alias("promoted"))
    # A rating has a handful of values in each wave.
    values = Window.partitionBy("question", "wave")
    for name in ("num", "score"):
        valid = valid.withColumn(f"{name}_mean", F.sum(F.col("n") * F.col(name)).over(values) / F.sum("n").over(values))
    stats = shared(valid.where("wave is not null").groupBy("question", "wave").agg(F.sum("n").alias("base"), *[
        x for name in ("num", "score") for x in (
            F.max(f"{name}_mean").alias(f"{name}_mean"),
            (F.sum(F.col("n") * (F.col(name) - F.col(f"{name}_mean")) ** 2) / F.sum("n")).alias(f"{name}_var"))]))
    waves = s.responses.where("wave is not null").select("wave").distinct()
    pairs = waves.withColumn("previous_wave", F.lag("wave").over(Window.orderBy("wave"))).where("previous_wave is not null")
    rows = ratings.join(promoted, "question", "left").join(F.broadcast(pairs))
    for end, wave in (("a", "wave"), ("b", "previous_wave")):
        own = stats.select(*[F.col(c).alias(f"{end}_{c}") for c in stats.columns])
        rows = rows.join(own, (F.col("question") == F.col(f"{end}_question")) & (F.col(wave) == F.col(f"{end}_wave")), "left")

    def change(name: str, out: str, given: Column) -> list[Column]:
        moved = F.when(given, F.col(f"a_{name}_mean") - F.col(f"b_{name}_mean"))
        margin = critical * F.sqrt(F.col(f"a_{name}_var") / F.col("a_base") + F.col(f"b_{name}_var") / F.col("b_base"))
        return [moved.alias(f"{out}_change"), (moved - margin).alias(f"{out}_low"), (moved + margin).alias(f"{out}_high")]

    return rows.select(
        "question", F.col("wave").cast("int").alias("wave"), F.col("previous_wave").cast("int").alias("previous_wave"),
        F.coalesce("a_base", F.lit(0)).alias("base"), F.coalesce("b_base", F.lit(0)).alias("previous_base"),
        *change("num", "mean", F.lit(True)), *change("score", "nps", F.col("promoted")))


def _complete(df: DataFrame, questions: Sequence[str]) -> DataFrame:
    """The rows that answer all ``questions``, no answer being a DK code."""
    for q in questions:
        df = df.where(col_of(q).isNotNull() & ~col_of(q).isin(*DEFAULT_DK_CODES))
    return df


def nps_drivers(spark: SparkSession, data_dir: str, outcome: str = "nps",
                drivers: Sequence[str] = ("sat", "ease", "value_rating", "q12_r1", "q12_r2")) -> DataFrame:
    """How much each rated aspect accounts for differences in the likelihood to recommend.

    One aggregate gives the sums of all answers and of their products, from which
    the fits on all sets of drivers follow. Sums of whole numbers are exact.
    """
    names = [outcome, *drivers]
    rows = _complete(Study(spark, data_dir).responses, names)
    value = [col_of(name).cast("decimal(20,6)") for name in names]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    n, *sums = rows.agg(F.count("*"), *[F.sum(v) for v in value], *[F.sum((value[i] * value[j]).cast("decimal(38,6)")) for i, j in pairs]).first()
    found = [[None] * len(drivers)] * 3
    if n:
        covariances = np.zeros((len(names), len(names)))
        for (i, j), product in zip(pairs, sums[len(names):]):
            covariances[i, j] = covariances[j, i] = float((n * product - sums[i] * sums[j]) / n) / n
        found = driver_importance(covariances)
    return small_frame(spark, [(name, n, *values) for name, *values in zip(drivers, *found)],
                       "driver string, n long, correlation double, coefficient double, importance double")


BACKGROUND = ("gender", "region", "segment", "income", "channel", "member", "source", "wave")
CROSSED = ("aware", "sat", "ease", "value_rating", "nps", "nps_dk", "brand", "q12_r1", "q12_r2")


def banner_candidates(spark: SparkSession, data_dir: str, variables: Sequence[str] = BACKGROUND,
                      questions: Sequence[str] = CROSSED) -> DataFrame:
    """How strongly each background variable is associated with each question: chi-square test and Cramer's V."""
    s = Study(spark, data_dir)
    df, pair = s.labelled_responses, ["variable", "question"]

    def answers(names: Sequence[str], name: str, value: str) -> Column:
        return F.array(*[F.struct(F.lit(q).alias(name), labelled_text(df, q, s.maps).alias(value)) for q in names])

    long = df.select(answers(questions, "question", "stub").alias("answers"), F.inline(answers(variables, "variable", "value")))
    long = long.where("value is not null").select("variable", "value", F.inline("answers")).where("stub is not null")
    cells = shared(long.groupBy(*pair, "value", "stub").agg(F.count("*").alias("n")))
    rows, columns = (cells.groupBy(*pair, side).agg(F.sum("n").alias(f"{side}_n")) for side in ("value", "stub"))
    parts = cells.join(rows, [*pair, "value"]).join(columns, [*pair, "stub"]).groupBy(*pair).agg(
        F.sum("n").alias("n"), F.sum(F.col("n").cast("double") * F.col("n") / F.col("value_n") / F.col("stub_n")).alias("fit"))
    counts = [x.groupBy(*pair).agg(F.count("*").alias(name)) for x, name in ((rows, "r"), (columns, "c"))]
    # One row per pair of columns.
    found = {(x.variable, x.question): x for x in parts.join(counts[0], pair).join(counts[1], pair).collect()}
    out = []
    for key in ((v, q) for v in variables for q in questions):
        x = found.get(key)
        df_ = (x.r - 1) * (x.c - 1) if x else 0
        if not df_:
            out.append((*key, x.n if x else 0, 0, None, None, None))
            continue
        chi2 = max(0.0, x.n * (x.fit - 1))
        out.append((*key, x.n, df_, chi2, (chi2 / (x.n * min(x.r - 1, x.c - 1))) ** 0.5, round(chi_square_tail(chi2, df_), 6)))
    return small_frame(spark, out, "variable string, question string, n long, df long, chi2 double, cramers_v double, p_value double")


def comment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of open answers, and how much more typical each is of detractors than of promoters."""
    found = F.array_distinct(F.transform(F.regexp_extract_all("comment", F.lit(r"([\p{L}\p{M}\p{Nd}]+)")), F.lower))
    comments = Study(spark, data_dir).responses.where("nps between 0 and 6 or nps in (9, 10)").select(
        (F.col("nps") > 6).alias("promoter"), found.alias("words")).where("size(words) > 0")
    totals = comments.agg(F.count_if("promoter").alias("p"), F.count_if(~F.col("promoter")).alias("d"))
    words = comments.select("promoter", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("promoter").alias("n_promoters"), F.count_if(~F.col("promoter")).alias("n_detractors"))

    def log_odds(n: str, of: str) -> Column:
        return F.log((F.col(n) + 0.5) / (F.col(of) - F.col(n) + 0.5))

    # The totals are one row.
    return words.join(F.broadcast(totals)).select(
        "word", "n_promoters", "n_detractors", (log_odds("n_detractors", "d") - log_odds("n_promoters", "p")).alias("log_odds"))


ATTITUDES = ("sat", "ease", "value_rating", "nps", "q12_r1", "q12_r2")
#: Most patterns of answers to group; the ratings above can't have more than 48,125.
MAX_PATTERNS = 500_000


def attitude_segments(spark: SparkSession, data_dir: str, questions: Sequence[str] = ATTITUDES, k: int = 5) -> DataFrame:
    """Respondents in ``k`` groups with similar ratings; each group's size and mean ratings are written too.

    Respondents with the same ratings belong together, so the groups are found
    among the patterns of answers with their counts, of which scales allow only so
    many, and then looked up for every respondent.
    """
    rows = _complete(Study(spark, data_dir).responses, questions)
    patterns = rows.groupBy(*map(col_of, questions)).count().orderBy(*map(col_of, questions)).limit(MAX_PATTERNS + 1).collect()
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"{list(questions)} have too many different answers to be ratings")
    schema = ", ".join([*(f"_{i} double" for i in range(len(questions))), "_segment int", "_distance double"])
    values, counts = np.array([r[:-1] for r in patterns], float).reshape(-1, len(questions)), np.array([r[-1] for r in patterns], float)
    places = []
    if len(patterns):
        mean = np.average(values, axis=0, weights=counts)
        sd = np.sqrt(np.average((values - mean) ** 2, axis=0, weights=counts))
        scaled = (values - mean) / np.where(sd > 0, sd, 1.0)
        group, centres = segments(scaled, counts, k)
        distance = ((scaled - centres[group]) ** 2).sum(1)
        places = [(*map(float, v), int(g) + 1, float(d)) for v, g, d in zip(values, group, distance)]
    same = [col_of(q).cast("double") == F.col(f"_{i}") for i, q in enumerate(questions)]
    found = shared(rows.join(F.broadcast(small_frame(spark, places, schema)), same).select(
        "record", F.col("_segment").alias("segment"), F.col("_distance").alias("distance"), *[col_of(q) for q in questions]))
    write_and_read(found.groupBy("segment").agg(F.count("*").alias("n"), *[F.avg(col_of(q)).alias(q) for q in questions]),
                   "attitude-segments", partition_by=None)
    return found.select("record", "segment", "distance")
