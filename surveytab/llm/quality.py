"""Quality rules for documents, as a cascade that stops at the first rejection.

What a rule costs and how much it rejects is measured on a few documents. The
rules then run in the order of what they reject per cost, and a document that
one of them rejects never reaches the next. The order changes the time, never
the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.tables import WORD, table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window that counts as repeated when its text has it twice.
WINDOW = 8
#: Documents on which costs and rejections are measured.
SAMPLE_ROWS = 1000


#: What each rule rejects, in terms of ``text``, ``words`` and the counts of :func:`counted`.
RULES = {
    "symbols": "n_symbols > 0.3 * n_words",
    "word length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "repeated lines": r"n_dup_lines > 0.5 * (regexp_count(text, '\n') + 1)",
    "capitals": r"regexp_count(text, r'\p{Lu}') > 0.5 * word_chars",
    "few letters": r"regexp_count(text, r'\p{L}') < 0.5 * word_chars",
    "stuttering": r"regexp_count(text, r'(?<!\S)(\S+)(?=\s+\1(?!\S))') > 0.2 * n_words",
}


def counted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``text`` (null: empty), its ``words`` and the counts that every document gets.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one) and ``n_repeat_words`` (words in windows of
    eight that the text has twice or more).
    """
    text = F.col("text")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    found = (docs.withColumn("text", F.coalesce(F.col(text_col).cast("string"), F.lit("")))
             .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
             .withColumn("lines", lines)
             .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
             .withColumn("windows", F.when(F.size("hashes") >= WINDOW, F.transform(
                 F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))))
             # Most texts repeat no window, and only the others need their windows sorted.
             .withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
                 F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))))
             .withColumn("repeated", F.sort_array(F.transform(F.filter("ordered", lambda x, i: (
                 x.window == F.get("ordered", i - 1).window) | (x.window == F.get("ordered", i + 1).window)), lambda x: x.at))))
    covered = F.aggregate(
        "repeated", F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda so_far, at: F.struct((so_far.words + F.least(at - so_far.last, F.lit(WINDOW))).alias("words"), at.alias("last")),
        lambda so_far: so_far.words)
    return found.select(
        *docs.drop("text", "words").columns, "text", "words", F.size("words").cast("long").alias("n_words"),
        (F.char_length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def by_rejection_per_cost(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """The names of ``rules``, those first that reject most documents of ``sample`` per second."""
    sample = sample.cache()
    documents = sample.count()

    def measured(rule: str) -> tuple[int, float]:
        begun = time.perf_counter()
        return sample.where(rule).count(), time.perf_counter() - begun

    idle = min(measured("n_words < 0")[1] for _ in range(2))
    gain = {}
    for name, rule in rules.items():
        rejected, seconds = min((measured(rule) for _ in range(2)), key=lambda x: x[1])
        gain[name] = rejected / max(documents, 1) / max(seconds - idle, 1e-4)
    sample.unpersist()
    return sorted(rules, key=gain.get, reverse=True)


def judged(docs: DataFrame, rules: dict[str, str] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the counts, ``base_failed``, ``kept`` and ``rejected_by``.

    Documents with fewer than 20 words, or with over 30 % of them in repeated
    windows, fail at once; the others pass through the cascade. A null text
    has no words. Repeated rows are judged each for itself.
    """
    counts = counted(docs.select(F.col(id_col), F.col(text_col).alias("text")))
    # Collected, the sample comes from as few partitions as it takes; a limit within a plan would take it from each.
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    sample = docs.sparkSession.createDataFrame(texts.limit(SAMPLE_ROWS).collect(), texts.schema)
    order = by_rejection_per_cost(counted(sample), rules)
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    verdict = F.when(F.col("base_failed"), F.lit("base"))
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), F.lit(name))
    return (counts.withColumn("base_failed", failed).withColumn("rejected_by", verdict)
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    F.isnull("rejected_by").alias("kept"), "rejected_by"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, and what the others fail."""
    return judged(table(spark, data_dir, "documents"))
