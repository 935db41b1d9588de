"""Banner crosstabs: labelled answers counted within Total and every banner cut.

Plan shape. Each respondent row is read once; its cut memberships are
evaluated once (one boolean per cut) and its chosen questions are unpivoted.
A single grouped aggregate on (question, stub) then computes the Total count
and one ``count_if`` per cut side by side, with partial aggregation before the
shuffle. Unpivoting that wide result gives the dense grid (every Total stub x
every cut, zeros included) with no join and no cross product.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions import (
    col_of,
    format_cell,
    is_numeric_type,
    parse_number,
    percent,
    sheet_name,
    unique_sheet_name,
)
from surveytab.operators.answers import labelled_long, shared
from surveytab.operators.banners import MAX_CUTS_AS_COLUMNS, TOTAL_ID, TOTAL_NAME, Cut, cut_conditions, cut_table, joined_members
from surveytab.operators.labels import labelled_text
from surveytab.operators.ordering import rank_in_groups, stub_sort_keys
from surveytab.session import small_frame

# Most column bases that are broadcast.
SMALL_BASES = 100_000


def _cut_col(cut: Cut) -> str:
    return f"_cut{cut.banner_id}"


def wide_counts(df: DataFrame, questions: Sequence[str], cuts: Sequence[Cut],
                maps: Mapping[str, Mapping[str, str]], group: Sequence[str] = ()) -> DataFrame:
    """(question, stub, labelled, _n0, _cut<id>...): Total and per-cut counts per labelled answer.

    NULL answers are left out; DK codes are ordinary answers here. The result
    is computed once and kept, since stub numbering and the grid both read it.
    """
    return shared(count_by_cut(df, questions, cuts, maps, group))


def count_by_cut(df: DataFrame, questions: Sequence[str], cuts: Sequence[Cut],
                 maps: Mapping[str, Mapping[str, str]], group: Sequence[str] = ()) -> DataFrame:
    """The aggregate behind :func:`wide_counts`, as a lazy plan: one scan, one shuffle."""
    conds = cut_conditions(df, cuts, maps)
    flags = [cond.alias(_cut_col(c)) for c, cond in zip(cuts, conds)]
    long = labelled_long(df, questions, maps, keep=group, extra=flags).where(F.col("stub").isNotNull())
    aggs = [F.count(F.lit(1)).alias("_n0"), F.max("labelled").alias("labelled")]
    aggs += [F.count_if(F.col(_cut_col(c))).alias(_cut_col(c)) for c in cuts]
    return long.groupBy(*group, "question", "stub").agg(*aggs)


def grid_from_wide(wide: DataFrame, cuts: Sequence[Cut], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot wide counts into (keep..., question, stub, banner_id, n) for Total and every cut."""
    cells = [F.struct(F.lit(TOTAL_ID).alias("banner_id"), F.col("_n0").cast("long").alias("n"))]
    cells += [F.struct(F.lit(c.banner_id).alias("banner_id"), F.col(_cut_col(c)).cast("long").alias("n"))
              for c in cuts]
    return wide.select(*keep, "question", "stub", F.inline(F.array(*cells)))


def answers_by_cut(df: DataFrame, questions: Sequence[str], cuts: Sequence[Cut], maps: Mapping[str, Mapping[str, str]],
                   group: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """(group..., extra..., banner_id, question, stub): each labelled answer, once for every cut its row belongs to."""
    answers = F.array(*[F.struct(F.lit(q).alias("question"), labelled_text(df, q, maps).alias("stub")) for q in questions])
    members = joined_members(df, cuts, maps, [*map(col_of, group), *extra, answers.alias("_answers")])
    return members.select(*[col_of(c) for c in members.columns if c != "_answers"], F.inline("_answers")).where(F.col("stub").isNotNull())


def grid_by_join(df: DataFrame, stubs: DataFrame, questions: Sequence[str], cuts: Sequence[Cut],
                 maps: Mapping[str, Mapping[str, str]], group: Sequence[str] = (), weight: Column | None = None) -> DataFrame:
    """The dense grid for more cuts than fit side by side: ``stubs`` with banner_id and n for Total and every cut.

    ``stubs`` are wide counts without cuts. Rows are joined with the cuts they
    belong to and counted, which gives the cells that somebody is in; the others
    are filled up with 0. With a ``weight``, ``stubs`` hold its sum in ``_w0`` and
    the grid has weighted_n too.
    """
    measures = {"n": ("_n0", F.count(F.lit(1)), "long")}
    if weight is not None:
        measures["weighted_n"] = ("_w0", F.sum("_weight"), "double")
    keys = [*group, "question", "stub", "banner_id"]
    counts = (answers_by_cut(df, questions, cuts, maps, group, [] if weight is None else [weight.alias("_weight")])
              .groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(*[total.alias(f"_{n}") for n, (_, total, _) in measures.items()]))
    every = stubs.join(cut_table(df.sparkSession, cuts).select("banner_id"))
    cells = every.join(counts, _same(keys), "left").select(
        *stubs.columns, "banner_id", *[F.coalesce(f"_{n}", F.lit(0)).cast(kind).alias(n) for n, (_, _, kind) in measures.items()])
    total = stubs.select("*", F.lit(TOTAL_ID).alias("banner_id"), *[F.col(c).cast(kind).alias(n) for n, (c, _, kind) in measures.items()])
    return total.unionByName(cells).drop(*[c for c, _, _ in measures.values()])


def _same(keys: Sequence[str]) -> Column:
    """Join condition of a table with one whose keys are named ``_of_<key>``; NULL keys are equal."""
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])


def with_bases_and_names(grid: DataFrame, cuts: Sequence[Cut], group: Sequence[str] = (),
                         sums: Mapping[str, str] = {"n": "base"}) -> DataFrame:
    """Add the column bases (``sums`` names the base of each count) and ``banner`` to a joined grid.

    The bases are stored first: Spark then broadcasts them if they are small, and can
    else split the cells of a free-text question over several tasks.
    """
    keys = [*group, "question", "banner_id"]
    bases = shared(grid.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(*[F.sum(n).alias(base) for n, base in sums.items()]))
    named = cut_table(grid.sparkSession, cuts).select("banner_id", F.col("value").alias("banner"))
    rows = grid.join(bases, _same(keys)).drop(*[f"_of_{k}" for k in keys]).join(F.broadcast(named), "banner_id", "left")
    return rows.fillna(TOTAL_NAME, "banner")


def banner_grid(df: DataFrame, questions: Sequence[str], cuts: Sequence[Cut],
                maps: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Dense grid (question, stub, banner_id, n): every Total stub against Total and every cut."""
    if len(cuts) > MAX_CUTS_AS_COLUMNS:
        return grid_by_join(df, wide_counts(df, questions, [], maps), questions, cuts, maps).drop("labelled")
    return grid_from_wide(wide_counts(df, questions, cuts, maps), cuts)


def column_bases(grid: DataFrame) -> DataFrame:
    """(question, banner_id, base): members of each cut who answered, from the grid."""
    return grid.groupBy("question", "banner_id").agg(F.sum("n").cast("long").alias("base"))


def with_grid_bases(grid: DataFrame, questions: Sequence[str], cuts: Sequence[Cut]) -> DataFrame:
    """Join each grid cell to its column base.

    The base table has one row per (question, cut), a size the driver knows
    before running anything, so it is broadcast if that is small.
    """
    bases = column_bases(grid)
    if len(questions) * (len(cuts) + 1) <= SMALL_BASES:
        bases = F.broadcast(bases)
    return grid.join(bases, ["question", "banner_id"], "inner")


def percent_of_base(grid_with_bases: DataFrame) -> DataFrame:
    """Column percentage n / base * 100, NULL where the base is zero."""
    return grid_with_bases.withColumn("pct", percent(F.col("n"), F.col("base")))


def banner_cells(grid_with_bases: DataFrame) -> DataFrame:
    """Text cells 'n (p.p%)', correctly rounded to one place; '0 (0.0%)' for an empty column."""
    return grid_with_bases.withColumn("cell", format_cell(F.col("n"), F.col("base")))


def numeric_stub(df: DataFrame, questions: Sequence[str]) -> Column:
    """On wide counts: is this stub an unlabelled answer of a numeric column?"""
    numeric = [q for q in questions if is_numeric_type(df.schema[q].dataType)]
    is_num_col = F.col("question").isin(*numeric) if numeric else F.lit(False)
    return is_num_col & ~F.col("labelled")


def with_stub_order(wide: DataFrame, df: DataFrame, questions: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Add stub_no: unlabelled numbers first in numeric order, then text by code point."""
    keyed = (wide.withColumn("_numeric", numeric_stub(df, questions))
             .withColumn("_num", parse_number(F.col("stub"))))
    order = stub_sort_keys(F.col("_numeric"), F.col("_num"), F.col("stub"))
    return rank_in_groups(keyed, [*group, "question"], order, "stub_no").drop("_numeric", "_num")


def table_names(spark: SparkSession, questions: Sequence[str], unique: bool = True) -> DataFrame:
    """(table_no, question, table_name): sheet-safe names, unique ignoring case."""
    qs = small_frame(spark, [(i + 1, q) for i, q in enumerate(questions)], "table_no int, question string")
    named = qs.withColumn("_name", sheet_name(F.col("question"), F.col("table_no")))
    if not unique:
        return named.select("table_no", "question", F.col("_name").alias("table_name"))
    firsts = named.groupBy(F.lower("_name").alias("_lname")).agg(F.min("table_no").alias("_first"))
    return (named.join(firsts, F.lower(named["_name"]) == firsts["_lname"])
            .select("table_no", "question",
                    unique_sheet_name(F.col("_name"), F.col("table_no"), F.col("_first")).alias("table_name")))


def banner_names(cuts: Sequence[Cut]) -> Column:
    """Display name of a banner_id column: 'Total' for 0, else the cut's value."""
    expr = F.when(F.col("banner_id") == TOTAL_ID, F.lit(TOTAL_NAME))
    for c in cuts:
        expr = expr.when(F.col("banner_id") == c.banner_id, F.lit(c.banner))
    return expr


def with_wide_bases(wide: DataFrame, cuts: Sequence[Cut], group: Sequence[str] = ()) -> DataFrame:
    """Add ``cuts`` to wide counts: an array of (banner_id, n, base) for Total and every cut.

    Bases are summed over the counts side by side, one row per question and group.
    They are broadcast: a join on the question would put all answers to a
    free-text question into one task. With groups, whose number isn't known
    before, they are stored first, so that Spark sees whether they are small enough.
    """
    columns = {TOTAL_ID: "_n0"} | {c.banner_id: _cut_col(c) for c in cuts}
    keys = [*group, "question"]
    bases = wide.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(*[F.sum(c).alias(f"_base{c}") for c in columns.values()])
    bases = shared(bases) if group else F.broadcast(bases)
    cells = F.array(*[F.struct(F.lit(i).alias("banner_id"), F.col(c).cast("long").alias("n"), F.col(f"_base{c}").cast("long").alias("base"))
                      for i, c in columns.items()])
    return wide.join(bases, _same(keys)).select(*[c for c in wide.columns if c not in columns.values()], cells.alias("cuts"))


def weighted_report_rows(df: DataFrame, questions: Sequence[str], cuts: Sequence[Cut], maps: Mapping[str, Mapping[str, str]],
                         weight: Column) -> DataFrame:
    """The banner report on weights: unweighted and weighted counts and bases, and weighted percentages."""
    if len(cuts) > MAX_CUTS_AS_COLUMNS:
        long = labelled_long(df, questions, maps, extra=[weight.alias("_weight")]).where(F.col("stub").isNotNull())
        stubs = long.groupBy("question", "stub").agg(
            F.max("labelled").alias("labelled"), F.count(F.lit(1)).alias("_n0"), F.sum("_weight").alias("_w0"))
        grid = shared(grid_by_join(df, shared(with_stub_order(stubs, df, questions)), questions, cuts, maps, weight=weight))
        return _weighted_cells(with_bases_and_names(grid, cuts, sums={"n": "base", "weighted_n": "weighted_base"}), F.col("banner"))
    every = {TOTAL_ID: F.lit(True)} | {c.banner_id: F.col(_cut_col(c)) for c in cuts}
    flags = [cond.alias(_cut_col(c)) for c, cond in zip(cuts, cut_conditions(df, cuts, maps))]
    long = labelled_long(df, questions, maps, extra=[*flags, weight.alias("_weight")]).where(F.col("stub").isNotNull())
    counts = shared(long.groupBy("question", "stub").agg(
        F.max("labelled").alias("labelled"), *[F.count_if(member).alias(f"_n{i}") for i, member in every.items()],
        *[F.sum(F.when(member, F.col("_weight")).otherwise(0.0)).alias(f"_w{i}") for i, member in every.items()]))
    bases = counts.groupBy("question").agg(*[F.sum(f"_{x}{i}").alias(f"_base_{x}{i}") for i in every for x in "nw"])
    cells = F.array(*[F.struct(
        F.lit(i).cast("int").alias("banner_id"), F.col(f"_n{i}").alias("n"), F.col(f"_base_n{i}").alias("base"),
        F.col(f"_w{i}").alias("weighted_n"), F.col(f"_base_w{i}").alias("weighted_base")) for i in every])
    # One row of bases per question.
    rows = with_stub_order(counts, df, questions).join(F.broadcast(bases), "question").select("question", "stub", "stub_no", F.inline(cells))
    return _weighted_cells(rows, banner_names(cuts))


def _weighted_cells(rows: DataFrame, banner: Column) -> DataFrame:
    return rows.select("question", "stub", F.col("stub_no").cast("int").alias("stub_no"), "banner_id", banner.alias("banner"),
                       "n", "base", "weighted_n", "weighted_base",
                       F.when(F.col("base") > 0, F.col("weighted_n") / F.col("weighted_base") * 100).alias("pct"))


def banner_table(df: DataFrame, questions: Sequence[str], cuts: Sequence[Cut], maps: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row per stub: the cells of Total and every cut side by side, told apart by their ids."""
    if len(cuts) > MAX_CUTS_AS_COLUMNS:
        cells = F.array_sort(F.collect_list(F.struct("banner_id", "banner", "cell"))).alias("_cells")
        lines = banner_report_rows(df, questions, cuts, maps).groupBy("question", "stub_no", "stub").agg(cells)
        return lines.select("question", "stub_no", "stub", F.col("_cells.banner_id").alias("banner_ids"),
                            F.col("_cells.banner").alias("banners"), F.col("_cells.cell").alias("cells"))
    wide = with_wide_bases(with_stub_order(count_by_cut(df, questions, cuts, maps), df, questions), cuts)
    names = F.array(F.lit(TOTAL_NAME), *[F.lit(c.banner) for c in cuts])
    return wide.select("question", F.col("stub_no").cast("int").alias("stub_no"), "stub",
                       F.transform("cuts", lambda x: x.banner_id).alias("banner_ids"), names.alias("banners"),
                       F.transform("cuts", lambda x: format_cell(x.n, x.base)).alias("cells"))


def _pairs_side_by_side(df: DataFrame, questions: Sequence[str], cuts: Sequence[Cut], maps: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """(question, stub, a, b): the counts and bases of every two cuts to compare."""
    wide = with_wide_bases(wide_counts(df, questions, cuts, maps), cuts)
    at = {c.banner_id: i + 1 for i, c in enumerate(cuts)}
    ordered = sorted(cuts, key=lambda c: c.banner_id)
    pairs = [F.struct(F.col("cuts")[at[a.banner_id]].alias("a"), F.col("cuts")[at[b.banner_id]].alias("b"))
             for i, a in enumerate(ordered) for b in ordered[i + 1:] if a.variable == b.variable and a.value != b.value]
    if not pairs:
        pairs = [F.struct(F.col("cuts")[0].alias("a"), F.col("cuts")[0].alias("b"))]
        wide = wide.where(F.lit(False))
    return wide.select("question", "stub", F.inline(F.array(*pairs)))


def _joined_pairs(df: DataFrame, questions: Sequence[str], cuts: Sequence[Cut], maps: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """The same for more cuts than fit side by side: the grid joined with itself on question, stub and variable."""
    cells = shared(banner_report_rows(df, questions, cuts, maps).select("question", "stub", "banner_id", "n", "base"))
    cells = cells.join(cut_table(df.sparkSession, cuts), "banner_id")
    one, other = (cells.select("question", "stub", "variable", F.struct("banner_id", "n", "base", "value").alias(x)) for x in "ab")
    return (one.join(other, ["question", "stub", "variable"])
            .where((F.col("a.banner_id") < F.col("b.banner_id")) & (F.col("a.value") != F.col("b.value"))))


def cut_differences(df: DataFrame, questions: Sequence[str], cuts: Sequence[Cut], maps: Mapping[str, Mapping[str, str]],
                    critical: float = 1.96) -> DataFrame:
    """Two-sided z-tests between every two cuts that test one variable for different values."""
    rows = (_joined_pairs if len(cuts) > MAX_CUTS_AS_COLUMNS else _pairs_side_by_side)(df, questions, cuts, maps)
    share = F.try_divide(F.col("a.n") + F.col("b.n"), F.col("a.base") + F.col("b.base"))
    error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), F.col("a.base")) + F.try_divide(F.lit(1), F.col("b.base"))))
    # NULL where a base is 0, or where all or none of both cuts gave the answer.
    z = F.try_divide(F.try_divide(F.col("a.n"), F.col("a.base")) - F.try_divide(F.col("b.n"), F.col("b.base")), error)
    return rows.select(
        "question", "stub", F.col("a.banner_id").cast("int").alias("banner_id"), F.col("b.banner_id").cast("int").alias("other_id"),
        percent(F.col("a.n"), F.col("a.base")).alias("pct"), percent(F.col("b.n"), F.col("b.base")).alias("other_pct"), z.alias("z"),
        F.coalesce(F.abs(z) >= critical, F.lit(False)).alias("significant"))


def banner_report_rows(df: DataFrame, questions: Sequence[str], cuts: Sequence[Cut],
                       maps: Mapping[str, Mapping[str, str]], group: Sequence[str] = ()) -> DataFrame:
    """The long banner report: counts, bases, percentages, cells, stub order and table names.

    ``group`` columns split the report: each of their values has its own stubs and bases.
    """
    spark = df.sparkSession
    if len(cuts) > MAX_CUTS_AS_COLUMNS:
        stubs = shared(with_stub_order(wide_counts(df, questions, [], maps, group), df, questions, group))
        grid = with_bases_and_names(shared(grid_by_join(df, stubs, questions, cuts, maps, group)), cuts, group)
        banner = F.col("banner")
    else:
        wide = with_stub_order(count_by_cut(df, questions, cuts, maps, group), df, questions, group)
        grid = with_wide_bases(wide, cuts, group).select(*group, "question", "stub", "stub_no", F.inline("cuts"))
        banner = banner_names(cuts)
    rows = banner_cells(percent_of_base(grid))
    names = table_names(spark, questions).select("question", "table_name")
    return (rows.join(F.broadcast(names), "question")
            .select(*group, "question", "stub", F.col("stub_no").cast("int").alias("stub_no"),
                    F.col("banner_id").cast("int").alias("banner_id"),
                    banner.alias("banner"), "n", "base", "pct", "cell", "table_name"))


def select_questions(df: DataFrame, questions: Sequence[str]) -> list[str]:
    """Validate a chosen question list against the data; an empty list is refused."""
    questions = list(questions)
    if not questions:
        raise ValueError("choose at least one question to tabulate")
    missing = [q for q in questions if q not in df.columns]
    if missing:
        raise ValueError(f"not columns of the data: {missing}")
    return questions
