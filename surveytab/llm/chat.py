r"""Chat conversations as training text that can be read back exactly.

A conversation is a row of turns, ``### role: text</turn>`` and a line feed
each. ``### `` and ``</turn>`` stand nowhere else: :func:`parsed` reads a text
back by them, and a turn that doesn't come back as it was is escaped, with a
backslash inside each control string and a second one before each backslash. The
escaped turn is read back too; should it still differ, the job ends with an error
rather than write a wrong text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BEGIN, NAMED, END = "### ", ": ", "</turn>"
#: The role whose texts a model learns to write.
LEARNED = "assistant"

_SEGMENTS = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("loss", T.BooleanType())]))


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in (BEGIN, NAMED, END):
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(BEGIN), role, F.lit(NAMED), text, F.lit(END + "\n"))


def parsed(conversation: Column) -> Column:
    """The turns (``role``, ``text``) of a rendered conversation."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, NAMED, 1)
        text = F.substring(part, F.char_length(role) + len(NAMED) + 1, F.char_length(part))
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring_index(text, END, 1)).alias("text"))

    parts = F.split(conversation, BEGIN)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def _comes_back(role: Column, text: Column) -> Column:
    """Whether a turn that is rendered so reads back as ``role`` and ``text`` of its row."""
    only = F.struct(F.col("role").alias("role"), F.col("text").alias("text"))
    return parsed(rendered(role, text)) == F.array(only)


def formatted(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its ``segments``.

    The segments make up the formatted text; those with ``loss`` are what a
    model learns to write. Turns stand in the order of ``turn``, null first, and
    of role and text where it repeats. A null role or text is empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    safe = turns.withColumn("same", _comes_back(F.col("role"), F.col("text"))).select(
        "conv_id", "turn", "role", "text", "same",
        F.when(F.col("same"), F.col("role")).otherwise(escaped(F.col("role"))).alias("safe_role"),
        F.when(F.col("same"), F.col("text")).otherwise(escaped(F.col("text"))).alias("safe_text"))
    proven = F.col("same") | _comes_back(F.col("safe_role"), F.col("safe_text"))
    safe = safe.withColumn("safe_text", F.when(proven, F.col("safe_text")).otherwise(
        F.raise_error(F.concat(F.lit("a turn doesn't read back as it was, in conversation "), F.col("conv_id").cast("string")))))
    ordered = safe.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "safe_role", "safe_text"))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda x: F.array(
        F.struct(F.concat(F.lit(BEGIN), x.safe_role, F.lit(NAMED)).alias("text"), F.lit(False).alias("loss")),
        F.struct(x.safe_text.alias("text"), (x.role == LEARNED).alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss"))))).cast(_SEGMENTS)
    return ordered.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda x: x.text), "").alias("formatted"), "segments")


def digests(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations hold when they are read back.

    One row per conversation: ``n_turns`` and ``turns_sha256`` of its turns (role
    and text, a line feed after each), ``loss_chars`` and ``loss_sha256`` of the
    text to learn, and ``formatted_chars``.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda x: x.loss), lambda x: unescaped(x.text)), "")
    back = formatted(conversations).select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
        parsed(F.col("formatted")).alias("turns"), learned.alias("learned"))
    content = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(content, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
