"""Stupid-backoff scores: how expected each document's words are in the corpus.

A word scores its share among the words that follow its predecessor. If the
corpus has the pair fewer than ``LEAST_COUNT`` times, it scores ``BACKOFF``
times the word's own share of the corpus. The logarithms are summed per
document.

Words and pairs are told apart by 64-bit hashes, their keys. Each document is
first scored as if no pair counted; a pair that does then adds its gain, so that
each key has one value, whatever the text around it.

1. Words are counted over the whole corpus. Frequent ones are known to all
   tasks: at most ``1 / FREQUENT`` of them exist, so that table stays small.
2. Pairs are counted where they are read, dealt out by their key and summed.
   Their gains take the counts of frequent words from memory and those of all
   others from a join.
3. The documents' keys are dealt out likewise and joined with the values of
   their bucket. Frequent words and pairs, whose bucket would be larger than
   others, are looked up where they are read instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.tables import stored, table
from surveytab.llm.words import chunks, mixed, word_hashes

BACKOFF = 0.4
LEAST_COUNT = 2
#: Share of all words from which a word or pair is looked up where it is read.
FREQUENT = 2.5e-7
#: Words in a bucket, about.
BUCKET_WORDS = 2_000_000
#: Pairs that a task gathers before it merges equal ones and hands them on, about.
MERGED_PAIRS = 1_000_000

_VALUES = "bucket long, keys binary, values binary"


def _find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands among the known ones, which ascend; their number if it is not there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64)
    places = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[places] == wanted, places, len(known))


class Words(NamedTuple):
    """The frequent words, and how many words the corpus has in all."""

    hashes: np.ndarray  # ascending
    counts: np.ndarray
    total: int

    def places(self, hashes: np.ndarray) -> np.ndarray:
        return _find(self.hashes, hashes).astype("<u4")

    def hashes_at(self, places: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """The hashes again; those of the other words are given in their order."""
        hashes = np.append(self.hashes, np.uint64(0))[places]
        hashes[places == len(self.hashes)] = rare
        return hashes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [word_hashes(data, bounds)[0] for _, data, bounds in chunks(batch.column("text"))]
        if hashes:
            words, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def frequent_words(counts: DataFrame, share: float) -> Words:
    total = counts.agg(F.sum("n")).first()[0] or 0
    most = counts.where(F.col("n") >= total * share).toPandas()
    hashes, n = most["word"].to_numpy(np.int64).view(np.uint64), most["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    return Words(hashes[order], n[order], total)


def _followers(first: np.ndarray) -> np.ndarray:
    """The places of all words that have a predecessor in their text."""
    follows = np.ones(first[-1], bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    return np.flatnonzero(follows)


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(mixed(before) + words)


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that has keys, and where they stand, in order."""
    if len(keys):
        bucket = (mixed(keys) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        yield from zip(found.tolist(), np.split(order, starts[1:]))


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _batch(rows: list, names: str) -> pa.RecordBatch:
    """Rows of a bucket or chunk and binary columns."""
    columns = names.split()
    kinds = [pa.int64() if name in ("bucket", "chunk") else pa.binary() for name in columns]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], columns)


def pair_gains(texts: DataFrame, words: Words, buckets: int) -> DataFrame:
    """The pairs that count, one row per bucket: their ``keys``, ``values`` and ``counts``.

    The values lack the counts of words that are not frequent: ``rare`` has the
    hashes of these and ``rare_keys`` the pair of each.
    """
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """The keys of the pairs in some texts, both words of each and its count."""
        places = _followers(first)
        keys, at, counts = np.unique(_pair_keys(hashes[places - 1], hashes[places]), return_index=True, return_counts=True)
        return keys, hashes[places[at] - 1], hashes[places[at]], counts.astype("<u4")

    def merged(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        words = shared.value
        keys, before, word, counts = (np.concatenate(part) for part in zip(*found))
        found.clear()
        keys, at, place = np.unique(keys, return_index=True, return_inverse=True)
        counts = np.bincount(place, counts, len(keys)).astype("<u4")
        sides = [(side, words.places(side)) for side in (before[at], word[at])]
        return _batch([(bucket, counts[own].tobytes(), *(
            part.tobytes() for side, places in sides for part in (places[own], side[own][places[own] == len(words.hashes)])))
            for bucket, own in _by_bucket(keys, buckets)], "bucket counts before before_rare word word_rare")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, bounds in chunks(batch.column("text")):
                found.append(distinct(*word_hashes(data, bounds)))
                if sum(len(keys) for keys, *_ in found) > MERGED_PAIRS:
                    yield merged(found)
            if found:
                yield merged(found)

    def add(rows: pa.Table) -> pa.Table:
        words = shared.value
        before, word = (
            words.hashes_at(_joined(rows[side], "<u4"), _joined(rows[f"{side}_rare"], "<u8")) for side in ("before", "word"))
        keys, at, place = np.unique(_pair_keys(before, word), return_index=True, return_inverse=True)
        counts = np.bincount(place, _joined(rows["counts"], "<u4")).astype("<i8")
        often = counts >= LEAST_COUNT
        keys, at, counts = keys[often], at[often], counts[often]
        values = np.log(counts) + np.log(words.total) - np.log(BACKOFF)
        rare, rare_keys = [], []
        for side in (before[at], word[at]):
            place = _find(words.hashes, side)
            values -= np.log(np.append(words.counts, 1))[place]
            rare.append(side[place == len(words.hashes)])
            rare_keys.append(keys[place == len(words.hashes)])
        row = int(rows["bucket"][0].as_py()), *(x.tobytes() for x in (keys, values, counts, np.concatenate(rare), np.concatenate(rare_keys)))
        return pa.Table.from_batches([_batch([row], "bucket keys values counts rare rare_keys")])

    dealt = texts.mapInArrow(count, "bucket long, counts binary, before binary, before_rare binary, word binary, word_rare binary")
    return dealt.groupBy("bucket").applyInArrow(add, f"{_VALUES}, counts binary, rare binary, rare_keys binary")


def key_values(pairs: DataFrame, counts: DataFrame, words: Words, share: float, buckets: int) -> DataFrame:
    """``bucket``, ``keys`` and ``values`` of all pairs that count and all words that are not frequent.

    What stands in several rows for one key adds up.
    """
    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_joined(batch.column(c), "<i8")) for c in ("rare", "rare_keys")], ["word", "key"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = batch.column("key").to_numpy().view(np.uint64), batch.column("value").to_numpy()
            if len(keys):
                yield _batch([(b, keys[at].tobytes(), values[at].tobytes()) for b, at in _by_bucket(keys, buckets)], "bucket keys values")

    rare = counts.where(F.col("n") < words.total * share)
    in_pairs = pairs.select("rare", "rare_keys").mapInArrow(rare_words, "word long, key long").join(rare, "word")
    single = in_pairs.select("key", (-F.log("n")).alias("value")).unionAll(
        rare.select(F.col("word").alias("key"), F.log(F.col("n") / words.total).alias("value")))
    return pairs.select("bucket", "keys", "values").unionAll(single.mapInArrow(pack, _VALUES))


def _frequent_pairs(pairs: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The keys and values of pairs that occur at least so often; their words are frequent too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            often = _joined(batch.column("counts"), "<i8") >= least
            yield pa.RecordBatch.from_arrays([pa.array(_joined(batch.column(c), kind)[often]) for c, kind in (("keys", "<i8"), ("values", "<f8"))], ["key", "value"])

    rows = pairs.select("keys", "values", "counts").mapInArrow(run, "key long, value double").toPandas()
    return rows["key"].to_numpy(np.int64).view(np.uint64), rows["value"].to_numpy(np.float64)


def log_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = FREQUENT) -> DataFrame:
    """One row per document: its id, ``n_words``, ``log_score`` and ``log_score_per_word``.

    The first word of a text scores its share of the corpus. A text without
    words, or null, has a log-score of 0 and none per word. Rows that repeat an
    id are added up, and a null id counts as -1. ``share`` says which words and pairs are looked up where
    they are read; it changes no score.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    words = frequent_words(counts, share)
    buckets = words.total // BUCKET_WORDS + 1
    pairs = stored(pair_gains(texts, words, buckets), "pairs")
    pair_keys, gains = _frequent_pairs(pairs, words.total * share)
    keys, values = np.append(words.hashes, pair_keys), np.append(np.log(words.counts / max(words.total, 1)), gains)
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], np.append(values[order], 0.0)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, values = shared.value
        for batch in batches:
            for rows, data, bounds in chunks(batch.column("text")):
                ids = batch.column("id").fill_null(-1).to_numpy()[rows]
                hashes, first = word_hashes(data, bounds)
                sizes = np.diff(first)
                places, text = _followers(first), np.repeat(np.arange(len(ids)), sizes)
                keys, text = np.append(hashes, _pair_keys(hashes[places - 1], hashes[places])), np.append(text, text[places])
                found = _find(frequent, keys)
                sums = np.bincount(text, values[found], len(ids)) + np.log(BACKOFF) * np.maximum(sizes - 1, 0)
                rest = np.flatnonzero(found == len(frequent))
                rest = rest[np.argsort(text[rest], kind="stable")]
                keys, text = keys[rest], text[rest]
                # Chunks with the same ids may share a name: what belongs to an id adds up.
                chunk = int.from_bytes(hashlib.blake2b(ids.tobytes(), digest_size=8).digest(), "little", signed=True)
                out = [(chunk % buckets, chunk, np.arange(len(ids), dtype="<u4").tobytes(), None, None, sums.tobytes(), ids.tobytes(), sizes.astype("<i8").tobytes())]
                for bucket, at in _by_bucket(keys, buckets):
                    texts_in, each = np.unique(text[at], return_counts=True)
                    out.append((bucket, chunk, texts_in.astype("<u4").tobytes(), each.astype("<u4").tobytes(), keys[at].tobytes(), None, None, None))
                yield _batch(out, "bucket chunk texts each keys sums ids sizes")

    def look_up(dealt: pa.Table, known_values: pa.Table) -> pa.Table:
        known, place = np.unique(_joined(known_values["keys"], "<u8"), return_inverse=True)
        values = np.append(np.bincount(place, _joined(known_values["values"], "<f8"), len(known)), 0.0)
        found = []
        for row in range(len(dealt)):
            _, chunk, texts, each, keys, sums, ids, sizes = (dealt[c][row].as_py() for c in dealt.column_names)
            if sums is None:
                each = np.frombuffer(each, "<u4").astype(np.int64)
                sums = np.add.reduceat(values[_find(known, np.frombuffer(keys, "<u8"))], np.cumsum(each) - each)
                texts, sums = np.frombuffer(texts, "<u4")[sums != 0].tobytes(), sums[sums != 0].tobytes()
            found.append((chunk, texts, sums, ids, sizes))
        return pa.Table.from_batches([_batch(found, "chunk texts sums ids sizes")])

    def add_up(rows: pa.Table) -> pa.Table:
        ids, sizes = (rows[c].drop_null().to_pylist() for c in ("ids", "sizes"))
        return pa.table({"id": np.frombuffer(ids[0], "<i8"), "n_words": np.sum([np.frombuffer(s, "<i8") for s in sizes], axis=0),
                         "log_score": np.bincount(_joined(rows["texts"], "<u4"), _joined(rows["sums"], "<f8"))})

    dealt = texts.mapInArrow(deal, "bucket long, chunk long, texts binary, each binary, keys binary, sums binary, ids binary, sizes binary")
    table_of = key_values(pairs, counts, words, share, buckets)
    # Sums travel back packed by the texts that were read together, not document by document.
    looked_up = dealt.groupBy("bucket").cogroup(table_of.groupBy("bucket")).applyInArrow(look_up, "chunk long, texts binary, sums binary, ids binary, sizes binary")
    partial = looked_up.groupBy("chunk").applyInArrow(add_up, "id long, n_words long, log_score double")
    found = partial.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    return found.select(F.col("id").alias(id_col), "n_words", "log_score",
                        F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("log_score_per_word"))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How expected the words of every document are in the corpus."""
    return log_scores(table(spark, data_dir, "documents"))
