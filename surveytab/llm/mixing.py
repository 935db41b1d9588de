"""Mixing sources to target weights by systematic sampling.

A source's target sets how many copies of each of its documents to expect.
The expected copies are summed along the source's documents, one random offset
is added, and a document is taken once for every whole number its own share
crosses. Documents run from short to long, so that the words taken miss the
target by no more than about the longest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.tables import WORD, numbered, stored, table

#: Weights of the sources in code-point order of their names, repeated as needed.
WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this.
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size`` (words, one row per source).

    The targets share out all words by weight. Where a source's share is over
    ``repeats`` times its size, it gets that much, and the excess is shared out
    again among the others until none is above.
    """
    ranked = numbered(sizes, [], [F.col("source").asc_nulls_last()], "_rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("_weight")), "weights")
    limit = F.col("source_size") * float(repeats)
    share, full = 0.0, -1
    while True:
        capped = F.col("_weight") * share >= limit
        total, held, open_weight, n = ranked.agg(
            F.sum("source_size"), F.sum(F.when(capped, limit).otherwise(0.0)),
            F.sum(F.when(capped, 0).otherwise(F.col("_weight"))), F.count_if(capped)).first()
        if not open_weight or n == full:
            break
        share, full = (total - held) / open_weight, n
    return ranked.select("source", "source_size", F.least(limit, F.col("_weight") * share).alias("target"))


def mix(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """One row per document: its id, ``size``, ``source_size``, ``target`` and ``copies``.

    A size is a number of words, 0 for a null text. A null source is a source of
    its own. The offset of a source depends on its name and ``seed`` alone, and
    rows with equal id and size are interchangeable, so reruns agree.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.withColumnRenamed("source", "_source")
    ranked = numbered(sized, ["source"], [F.col("size").asc(), F.col("id").asc()], "_rank")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A multiple of 1/1024, so that adding it to a whole number is exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1024)) / 1024
    crossed = F.floor((F.col("_rank") + 1) * expected + offset) - F.floor(F.col("_rank") * expected + offset)
    return ranked.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", crossed.alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    plan = mix(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    copies = mix(docs, seed, id_col, text_col, source_col).groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies.where("_copies > 0"), F.col(id_col).eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)
