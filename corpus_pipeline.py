"""From raw documents to packed training sequences.

Each stage gets all that the stage before it kept. Between stages the documents
are written to the session's shared folder, so that a lost executor costs no
more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm import exact_dedup, language, mixing, near_dedup, packing
from surveytab.llm.tables import small_batches, stored, table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what is in no language; name the language where it was missing.

    Where no document names one, there is nothing to learn from: all texts with
    a letter stay as they are.
    """
    examples = docs.select(F.col("doc_id").alias("id"), "text", "lang")
    network = language.learn(examples)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, network)
    with small_batches(spark):
        return stored(found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred"))
                      .select(*docs.columns), "languages")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most runs of five words."""
    return near_dedup.without_near_copies(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents from each source by its weight, some of them repeatedly."""
    return mixing.mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of equal length."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_content),
    ("source mixing", weighted_sources),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
