"""Exact deduplication of documents by Grace hashing.

Spark deals the texts out by their hash. A task then puts its texts into an
open-addressing table (a Python dict) that compares complete contents. Texts
that no longer fit the table's memory go to spill files by further bits of
their hash, and each file is settled in the same way, so memory stays bounded
whatever a task receives. Spill files are private to the task that writes them
and gone when it ends; a task that is run again writes its own.

Copies are folded together before the shuffle, so a text that makes up a third
of the corpus reaches its task once per scanning task, not once per copy.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.tables import small_batches, stored, table

#: Bytes of distinct text that a task holds at once.
TABLE_BYTES = 64 << 20
#: Spill files per level: the next four bits of the hash choose one.
FAN_OUT_BITS = 4

Record = tuple[str, bytes, int | None, int]  # hash, text, largest id, copies


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, bytes]]:
    """Id, SHA-256 and UTF-8 bytes of each normalised text; a null text counts as empty."""
    for batch in batches:
        texts = pc.ascii_lower(pc.fill_null(batch.column("text"), "")).cast(pa.binary())
        for key, text in zip(batch.column("id").to_pylist(), texts):
            text = text.as_py()
            yield key, hashlib.sha256(text).hexdigest(), text


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


_DIGESTS = pa.schema([("id", pa.int64()), ("sha256", pa.string())])
_FOLDED = pa.schema([("sha256", pa.string()), ("text", pa.binary()), ("keep", pa.int64()), ("copies", pa.int64())])
_GROUPS = pa.schema([("sha256_of_group", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if rows := [(key, digest) for key, digest, _ in _texts(iter([batch]))]:
            yield _batch(_DIGESTS, rows)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge copies that one task scans; hand the table on whenever it is full."""
    found: dict[bytes, tuple] = {}
    held = 0
    for key, digest, text in _texts(batches):
        if text in found:
            _, keep, copies = found[text]
            found[text] = digest, _larger(keep, key), copies + 1
            continue
        found[text] = digest, key, 1
        held += len(text)
        if held >= TABLE_BYTES // 4:
            yield _batch(_FOLDED, [(d, t, k, n) for t, (d, k, n) in found.items()])
            found, held = {}, 0
    if found:
        yield _batch(_FOLDED, [(d, t, k, n) for t, (d, k, n) in found.items()])


def settle(records: Iterator[Record], memory: int, level: int = 0) -> Iterator[tuple[str, int | None, int]]:
    """Hash, largest id and size of every group of equal texts, each group once.

    The first text always enters the table, so every level settles at least
    one and the recursion ends even where all hashes agree.
    """
    found: dict[bytes, tuple] = {}
    held = 0
    with tempfile.TemporaryDirectory() as folder:
        files: dict[int, object] = {}
        for digest, text, keep, copies in records:
            if text in found:
                _, other, n = found[text]
                found[text] = digest, _larger(other, keep), n + copies
            elif not found or held + len(text) <= memory:
                found[text] = digest, keep, copies
                held += len(text)
            else:
                bucket = int(digest[-1 - level % len(digest)], 1 << FAN_OUT_BITS)
                if bucket not in files:
                    files[bucket] = open(f"{folder}/{bucket}", "w+b")
                pickle.dump((digest, text, keep, copies), files[bucket])
        yield from found.values()
        found.clear()
        for file in files.values():
            file.seek(0)
            yield from settle(_spilled(file), memory, level + 1)
            file.close()


def _spilled(file) -> Iterator[Record]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = ((d.as_py(), t.as_py(), k.as_py(), n.as_py()) for b in batches for d, t, k, n in zip(*b.columns))
    rows = []
    for row in settle(records, TABLE_BYTES):
        rows.append(row)
        if len(rows) == 10_000:
            yield _batch(_GROUPS, rows)
            rows = []
    if rows:
        yield _batch(_GROUPS, rows)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty. Of equal texts the row with the largest id stays. Rows that repeat
    an id with the same text are kept or dropped together, and a null id is
    smaller than any other. Further columns of ``docs`` are not looked at.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    folded = texts.mapInArrow(_fold, "sha256 string, text binary, keep long, copies long")
    groups = folded.repartition("sha256").mapInArrow(
        _settled, "sha256_of_group string, keep_id long, group_size long")
    digests = texts.mapInArrow(_digests, "id long, sha256 string")
    return digests.join(groups, F.col("sha256") == F.col("sha256_of_group")).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat an earlier text exactly, and which copy stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one of each group of equal texts.

    A row that repeats both id and text of another is a copy too.
    """
    found = exact_duplicates(docs, id_col, text_col)
    with small_batches(docs.sparkSession):
        found = stored(found.select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha256"), "kept"), "copies")
    same_id = F.col(id_col).eqNullSafe(F.col("_id"))
    repeated = found.groupBy("_id").count().where("count > 1").select("_id")
    single = docs.join(found.where("not kept").select("_id").union(repeated), same_id, "left_anti")
    # The few ids that are not unique are told apart by their texts.
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), capitals, capitals.lower())
    others = docs.join(repeated, same_id, "left_semi").withColumn("_text", F.sha2(text, 256))
    others = others.join(found.where("kept"), same_id & (F.col("_text") == F.col("_sha256")), "left_semi")
    return single.unionByName(others.dropDuplicates([id_col, "_text"]).drop("_text"))
