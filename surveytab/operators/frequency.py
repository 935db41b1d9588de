"""Frequency tables: count and percent per raw answer, DK codes out of the base.

Built on the answer histogram, so respondent rows are read once and only
distinct answers reach the later steps. Bases are a per-question aggregate
joined back, never a window over a whole question.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveytab.functions import DEFAULT_DK_CODES, percent, percent_text, round_half_even
from surveytab.operators.answers import DkCodes, dk_flag, long_answers, shared
from surveytab.operators.ordering import rank_by_position
from surveytab.sources.tables import position_key


#: Bases up to this number are broadcast, so that a wave's comments are not dealt to one task.
SMALL_BASES = 100_000


def with_bases(rows: DataFrame, keys: Sequence[str], small: bool) -> DataFrame:
    """Add ``base`` = sum of ``n`` over rows sharing ``keys`` (NULL keys form their own group).

    The bases are aggregated and joined back; ``small`` marks a base table whose
    size the caller knows to be bounded (one row per question), which is broadcast.
    """
    bases = rows.groupBy(*keys).agg(F.sum("n").alias("base"))
    if small or bases.count() <= SMALL_BASES:
        bases = F.broadcast(bases)
    b = bases.alias("_b")
    r = rows.alias("_r")
    cond = [F.col(f"_r.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in keys]
    return r.join(b, cond, "inner").select(*[F.col(f"_r.{c}") for c in rows.columns], F.col("_b.base"))


def frequency_rows(hist: DataFrame, dk_codes: DkCodes = DEFAULT_DK_CODES, decimals: int = 1,
                   group: Sequence[str] = (), ordered: bool = True, keep_first_key: bool = False) -> DataFrame:
    """Frequency table rows from a stored answer histogram, which is read several times.

    Output: group..., question, [stub_no], stub, n, base, pct. DK answers leave
    the base; NULL answers stay as their own stub. ``stub_no`` numbers stubs by
    first appearance in stored order and needs ``first_key`` in the histogram.
    """
    rows = with_bases(hist.where(~dk_flag(dk_codes)), [*group, "question"], small=not group)
    rows = rows.withColumn("pct", round_half_even(percent(F.col("n"), F.col("base")), decimals))
    cols = [*group, "question", "stub", F.col("n").cast("long").alias("n"),
            F.col("base").cast("long").alias("base"), "pct"]
    if ordered:
        rows = rank_by_position(rows, [*group, "question"], "first_key", "stub_no")
        cols = [*group, "question", "stub_no", *cols[len(group) + 1:]]
        if keep_first_key:
            cols.append("first_key")
    return rows.select(*cols)


def first_frequencies(df: DataFrame, questions: Sequence[str], rows: int, dk_codes: DkCodes = DEFAULT_DK_CODES) -> DataFrame:
    """The first ``rows`` rows of each question's frequency table: (question, stub_no, stub, n, pct).

    ``df`` carries its stored position. A stub that is among the first of its
    question is also among the first in the task that meets it first, so no task
    passes on more than ``rows`` stubs of a question, however many there are. A
    second pass counts these and the base.
    """
    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            held = held.groupby(["question", "stub"], dropna=False, as_index=False)["at"].min().sort_values("at").groupby("question").head(rows)
        if held is not None:
            yield held

    long = long_answers(df, questions, extra=[position_key().alias("at")]).where(~dk_flag(dk_codes))
    found = (long.select("question", "stub", "at").mapInPandas(first, "question string, stub string, at long")
             .groupBy("question", "stub").agg(F.min("at").alias("at")))
    # Spark passes the limit on to the tasks before it deals out the rows.
    found = found.withColumn("stub_no", F.row_number().over(Window.partitionBy("question").orderBy("at"))).where(F.col("stub_no") <= rows)
    shown = F.broadcast(shared(found.select(F.col("question").alias("_question"), F.col("stub").alias("_stub"), "stub_no")))
    counts = long.join(shown, (F.col("question") == F.col("_question")) & F.col("stub").eqNullSafe(F.col("_stub")), "left").groupBy(
        "question", "stub_no").agg(F.count("*").alias("n"), F.any_value("_stub").alias("stub"))
    counts = shared(counts)
    return with_bases(counts, ["question"], small=True).where("stub_no is not null").select(
        "question", "stub_no", "stub", "n", round_half_even(percent(F.col("n"), F.col("base")), 1).alias("pct"))


def frequency_text(freq: DataFrame) -> DataFrame:
    """Frequency rows with the percent as text, as the interactive report shows it."""
    return freq.withColumn("pct_text", percent_text(F.col("pct")))
