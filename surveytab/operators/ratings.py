"""Rating scales: detection and summary metrics.

A rating is a numeric column with 3 to 11 distinct non-null values, DK codes
counted. Its valid answers (not NULL, NaN or DK) give the base, mean,
population SD, observed scale ends, Top-2 / Bottom-2 box and, on an observed
0-10 scale, the Net Promoter Score.

All metrics come from a histogram of (group, question, value) -> n. A rating
has at most 11 distinct values, so each group holds a handful of rows however
many respondents answered; a hot group (one outlet with a third of all rows)
is pre-aggregated on the map side like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveytab.functions import DEFAULT_DK_CODES, col_of, number_value, percent, round_half_even
from surveytab.operators.answers import DkCodes, answer_struct, dk_flag, numeric_questions, shared, unpivoted
from surveytab.operators.banners import MAX_CUTS_AS_COLUMNS, TOTAL_ID, Cut, cut_conditions, cut_table, joined_members
from surveytab.operators.labels import LabelSource
from surveytab.session import small_frame
from surveytab.sources.tables import is_small

RATING_MIN_POINTS = 3
RATING_MAX_POINTS = 11


def distinct_counts(hist: DataFrame) -> DataFrame:
    """(question, n_distinct): distinct non-null answers per question, from a histogram."""
    return (hist.where(F.col("stub").isNotNull()).groupBy("question")
            .agg(F.count(F.lit(1)).cast("long").alias("n_distinct")))


def detect_ratings(hist: DataFrame, df: DataFrame, questions: Sequence[str],
                   lo: int = RATING_MIN_POINTS, hi: int = RATING_MAX_POINTS) -> DataFrame:
    """(col_no, question, n_distinct, is_rating) for every question, in column order."""
    spark = df.sparkSession
    numeric = set(numeric_questions(df, questions))
    qs = small_frame(spark, [(i + 1, q, q in numeric) for i, q in enumerate(questions)],
                               "col_no int, question string, numeric boolean")
    counts = distinct_counts(hist)
    n = F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long")
    return (qs.join(F.broadcast(counts), "question", "left")
            .select("col_no", "question", n.alias("n_distinct"),
                    (F.col("numeric") & n.between(lo, hi)).alias("is_rating")))


def long_numbers(df: DataFrame, questions: Sequence[str], group: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """(group..., extra..., question, num): long answers as numbers only, so no value is turned into text."""
    kept = [*map(col_of, group), *extra]
    if not questions:
        return df.limit(0).select(*kept, F.lit("").alias("question"), F.lit(0.0).alias("num"))
    types = {f.name: f.dataType for f in df.schema.fields}
    return unpivoted(df, kept, [
        F.struct(F.lit(q).alias("question"), number_value(col_of(q), types[q]).alias("num")) for q in questions])


def possible_ratings(df: DataFrame, questions: Sequence[str], hi: int = RATING_MAX_POINTS) -> list[str]:
    """The numeric ``questions`` that may have no more than ``hi`` distinct values.

    One sketch per question and task crosses the shuffle, so an id column is
    ruled out without dealing out its values. The estimate for few values is their
    number plus hardly anything: the sketch counts hit registers, and ``hi``
    values hit no more than ``hi`` of them. So no rating is lost, and the exact
    histogram decides about what is left.
    """
    if not questions:
        return []
    few = (long_numbers(df, questions).groupBy("question").agg(F.approx_count_distinct("num").alias("n"))
           .where(F.col("n") <= 2 * hi).select("question").collect())
    found = {r.question for r in few}
    return [q for q in questions if q in found]


def rating_candidates(df: DataFrame, questions: Sequence[str]) -> list[str]:
    """The numeric ``questions`` whose values are worth counting to find the ratings.

    Of a small table that is all of them: dealing out its values costs less than
    another pass over it.
    """
    return list(questions) if is_small(df) else possible_ratings(df, questions)


def value_histogram(df: DataFrame, ratings: Sequence[str], group: Sequence[str] = (),
                    extra=()) -> DataFrame:
    """(group..., question, num, n) over every row, missing and DK answers included."""
    long = long_numbers(df, ratings, group, extra)
    return long.groupBy(*group, "question", "num").agg(F.count(F.lit(1)).alias("n"))


def of_few_values(hist: DataFrame, lo: int = RATING_MIN_POINTS, hi: int = RATING_MAX_POINTS) -> DataFrame:
    """The rows of a (question, num, ...) histogram whose question has ``lo`` to ``hi`` distinct values.

    One value more than a rating may have settles that a question is none, so each
    task passes on no more rows of a question than that, and one pass is enough.
    """
    first = Window.partitionBy("question").orderBy(F.col("num").asc_nulls_last())
    some = hist.withColumn("_at", F.row_number().over(first)).where(F.col("_at") <= hi + 1)
    found = some.withColumn("_distinct", F.count("num").over(Window.partitionBy("question")))
    return found.where(F.col("_distinct").between(lo, hi)).drop("_at", "_distinct")


def rating_histogram_by_cut(df: DataFrame, questions: Sequence[str], cuts: Sequence[Cut], maps: LabelSource) -> DataFrame:
    """(banner_id, question, num, n) of the ratings within Total and every cut; n is 0 where a cut has nobody.

    Few cuts are counted side by side, so no row is repeated for its cuts. A longer
    list is joined with the rows, of which only the answers to ratings go along.
    """
    if len(cuts) <= MAX_CUTS_AS_COLUMNS:
        members = {c.banner_id: cond.alias(f"_cut{c.banner_id}") for c, cond in zip(cuts, cut_conditions(df, cuts, maps))}
        counts = {TOTAL_ID: F.count(F.lit(1))} | {i: F.count_if(F.col(f"_cut{i}")) for i in members}
        wide = long_numbers(df, questions, extra=list(members.values())).groupBy("question", "num").agg(
            *[n.alias(f"_n{i}") for i, n in counts.items()])
        cells = [F.struct(F.lit(i).alias("banner_id"), F.col(f"_n{i}").alias("n")) for i in counts]
        return of_few_values(wide).select("question", "num", F.inline(F.array(*cells)))
    total = shared(of_few_values(value_histogram(df, questions)).withColumn("banner_id", F.lit(TOTAL_ID)))
    ratings = [r.question for r in total.select("question").distinct().collect()]
    if not ratings:
        return total
    answers = F.array(*[answer_struct(df, q) for q in ratings]).alias("_answers")
    counted = (joined_members(df, cuts, maps, [answers]).select("banner_id", F.inline("_answers"))
               .groupBy("banner_id", "question", "num").agg(F.count(F.lit(1)).alias("n")))
    nobody = cut_table(df.sparkSession, cuts).select(
        "banner_id", F.explode(F.array(*map(F.lit, ratings))).alias("question"),
        F.lit(None).cast("double").alias("num"), F.lit(0).cast("long").alias("n"))
    return total.unionByName(counted).unionByName(nobody)


def toward_zero(value: Column) -> Column:
    """A double without its fraction; unlike a cast, it takes values beyond the range of a long."""
    whole = value - value % 1
    return F.when(F.abs(value) < 2.0**52, whole).otherwise(value)


def rating_metrics(hist: DataFrame, keys: Sequence[str], dk_codes: DkCodes = DEFAULT_DK_CODES,
                   scales: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Metrics per ``keys`` from a value histogram (keys..., num, n).

    Output: keys..., base, mean, sd, lo, hi, top2_pct, bottom2_pct, nps. A key
    with no valid answers keeps its row with every metric NULL. The windows
    hold all values of a key, so ``hist`` should hold ratings only: these have
    at most 11 values. ``scales`` declares the ends of questions; others have
    those observed.
    """
    num = F.col("num")

    def scale_end(end: int, observed: Column) -> Column:
        declared = [F.when(F.col("question") == q, F.lit(float(ends[end]))) for q, ends in (scales or {}).items()]
        return F.coalesce(*declared, observed)

    # Only values somebody gave count: a grouped histogram may hold zero counts,
    # and those must not move the observed scale ends.
    valid = num.isNotNull() & ~dk_flag(dk_codes) & (F.col("n") > 0)
    w = Window.partitionBy(*keys)
    given = hist.select(*keys, F.when(valid, num).alias("_v"), F.when(valid, F.col("n")).otherwise(F.lit(0)).alias("_a"))
    sums = given.select(
        "*", F.sum("_a").over(w).alias("_base"), F.sum(F.col("_a") * F.coalesce(F.col("_v"), F.lit(0.0))).over(w).alias("_sum"),
        F.min("_v").over(w).alias("_min"), F.max("_v").over(w).alias("_max"))
    h = sums.select(
        *keys, "_v", "_a", "_base", F.when(F.col("_base") > 0, F.col("_sum") / F.col("_base")).alias("_mean"),
        scale_end(0, toward_zero(F.col("_min"))).alias("_lo"), scale_end(1, toward_zero(F.col("_max"))).alias("_hi"))
    v = F.col("_v")
    a = F.col("_a")
    agg = h.groupBy(*keys).agg(
        F.max("_base").alias("_base"),
        F.max("_mean").alias("_mean"),
        F.max("_lo").alias("lo"),
        F.max("_hi").alias("hi"),
        F.sum(F.when(v.isNotNull(), a * (v - F.col("_mean")) * (v - F.col("_mean")))).alias("_ss"),
        F.sum(F.when(v >= F.col("_hi") - 1, a).otherwise(0)).alias("_top"),
        F.sum(F.when(v <= F.col("_lo") + 1, a).otherwise(0)).alias("_bottom"),
        F.sum(F.when(v.between(9, 10), a).otherwise(0)).alias("_prom"),
        F.sum(F.when(v.between(0, 6), a).otherwise(0)).alias("_detr"),
    )
    base = F.col("_base")
    has = base > 0
    nps_scale = (F.col("lo") == 0) & (F.col("hi") == 10)
    return agg.select(
        *keys,
        F.when(has, base).cast("long").alias("base"),
        F.when(has, round_half_even(F.col("_mean"), 2)).alias("mean"),
        F.when(has, round_half_even(F.sqrt(F.col("_ss") / base), 2)).alias("sd"),
        F.col("lo").try_cast("long").alias("lo"), F.col("hi").try_cast("long").alias("hi"),
        F.when(has, round_half_even(percent(F.col("_top"), base), 1)).alias("top2_pct"),
        F.when(has, round_half_even(percent(F.col("_bottom"), base), 1)).alias("bottom2_pct"),
        F.when(has & nps_scale, round_half_even(percent(F.col("_prom") - F.col("_detr"), base), 1)).alias("nps"),
    )
