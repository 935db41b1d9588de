"""Answers in long form and their histogram.

Most reports need, per question, the distinct answers and how often each one
was given. The wide response table is unpivoted inside the scan stage (one
``inline`` over an array of structs) and counted with a partial + final hash
aggregate, so only one row per distinct (question, answer) per task crosses
the shuffle, however many respondents there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveytab.functions import (
    DEFAULT_DK_CODES,
    SYSTEM_VARIABLES,
    col_of,
    dk_test,
    is_numeric_type,
    number_value,
    stub_text,
)
from surveytab.operators.labels import label_hit, labelled_text
from surveytab.sources.sinks import write_and_read
from surveytab.sources.tables import data_columns, position_key


def question_columns(df: DataFrame, system: Iterable[str] = SYSTEM_VARIABLES) -> list[str]:
    """Columns a total report tabulates: all but system variables (case-insensitive), in order.

    Columns that a reader added (the stored position) are never questions.
    """
    sys_names = {s.lower() for s in system}
    return [c for c in data_columns(df) if c.lower() not in sys_names]


def answer_struct(df: DataFrame, question: str, maps: Mapping[str, Mapping[str, str]] | None = None) -> Column:
    """(question, stub, num) of one column; with ``maps`` the stub is the labelled answer."""
    dtype = df.schema[question].dataType
    c = col_of(question)
    stub = labelled_text(df, question, maps) if maps is not None else stub_text(c, dtype)
    return F.struct(F.lit(question).alias("question"), stub.alias("stub"),
                    number_value(c, dtype).alias("num"))


def unpivoted(df: DataFrame, kept: Sequence[Column], answers: Sequence[Column]) -> DataFrame:
    """``kept`` and the fields of one answer, for each of the ``answers`` (structs) of a row.

    The row's own columns are worked out before it is unpivoted. Beside the
    generator in one projection, they would be evaluated again for each answer.
    """
    rows = df.select(*kept, F.array(*answers).alias("__answers"))
    return rows.select(*map(col_of, rows.columns[:-1]), F.inline("__answers"))


def long_answers(df: DataFrame, questions: Sequence[str], keep: Sequence[str] = (),
                 maps: Mapping[str, Mapping[str, str]] | None = None,
                 extra: Sequence[Column] = ()) -> DataFrame:
    """One row per (input row, question): ``keep`` columns, question, stub text and number.

    NULL answers are kept. ``extra`` columns are evaluated once per input row
    and carried along (for example banner membership).
    """
    kept = [*[col_of(k) for k in keep], *extra]
    if not questions:
        none = F.struct(F.lit("").alias("question"), F.lit("").alias("stub"), F.lit(0.0).alias("num"))
        return df.limit(0).select(*kept, F.inline(F.array(none)))
    return unpivoted(df, kept, [answer_struct(df, q, maps) for q in questions])


def answer_histogram(df: DataFrame, questions: Sequence[str], with_first_seen: bool = False,
                     group: Sequence[str] = ()) -> DataFrame:
    """Distinct answers per question: (group..., question, stub, num, n[, first_key]).

    ``first_key`` is the stored position (file, row) of the first row giving the
    answer; ``df`` must then carry the stored position columns.
    """
    extra = [position_key().alias("_first")] if with_first_seen else []
    long = long_answers(df, questions, keep=group, extra=extra)
    aggs = [F.count(F.lit(1)).alias("n"), F.min("num").alias("num")]
    if with_first_seen:
        aggs.append(F.min("_first").alias("first_key"))
    return long.groupBy(*group, "question", "stub").agg(*aggs)


def shared(df: DataFrame) -> DataFrame:
    """Compute once an aggregate that several branches of one plan read.

    Branches that need different columns of the same aggregate are pruned
    differently, so Spark cannot reuse the exchange between them, and
    adaptive execution starts independent stages at the same time; either way
    the input would be scanned and aggregated once per branch. Aggregates are
    small next to the input, so the result is written to the session's shared
    folder: it takes no executor storage and outlives lost executors.
    """
    return write_and_read(df, "shared", partition_by=None)


def numeric_questions(df: DataFrame, questions: Sequence[str]) -> list[str]:
    """The questions whose column type is numeric (not boolean, not text)."""
    return [q for q in questions if is_numeric_type(df.schema[q].dataType)]


#: DK codes of all questions, or those of each question by name.
DkCodes = Iterable[float] | Mapping[str, Iterable[float]]


def dk_flag(dk_codes: DkCodes = DEFAULT_DK_CODES) -> Column:
    """On a histogram or long frame: is this answer a DK code? (num NULL is never DK)."""
    if not isinstance(dk_codes, Mapping):
        return dk_test(F.col("num"), dk_codes)
    own = [(F.col("question") == question) & dk_test(F.col("num"), codes) for question, codes in dk_codes.items()]
    return reduce(Column.__or__, own, F.lit(False))


def exclude_dk_answers(df: DataFrame, questions: Sequence[str], dk_codes: Iterable[float] = DEFAULT_DK_CODES,
                       keep: Sequence[str] = ("record",)) -> DataFrame:
    """Long answers that stay in each question's frequency base: DK out, NULL in."""
    long = long_answers(df, questions, keep=keep)
    return long.where(~dk_flag(dk_codes)).select(*keep, "question", "stub")


def rating_answers(df: DataFrame, ratings: Sequence[str], dk_codes: Iterable[float] = DEFAULT_DK_CODES,
                   keep: Sequence[str] = ("record",)) -> DataFrame:
    """Long numeric answers of rating questions with DK codes and missing values removed."""
    long = long_answers(df, ratings, keep=keep)
    return long.where(F.col("num").isNotNull() & ~dk_flag(dk_codes)).select(*keep, "question", "num")


def labelled_long(df: DataFrame, questions: Sequence[str], maps: Mapping[str, Mapping[str, str]],
                  keep: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """Long answers with labelled stubs and a flag telling whether a label replaced the code."""
    structs = [
        F.struct(F.lit(q).alias("question"), labelled_text(df, q, maps).alias("stub"),
                 label_hit(df, q, maps).alias("labelled"))
        for q in questions]
    return unpivoted(df, [*map(col_of, keep), *extra], structs)
