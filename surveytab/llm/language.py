"""Language identification with a convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths run over
the bytes of a window, each filter's largest response counts, and a softmax
turns these into a probability for each language. The network learns in NumPy,
on the driver, from a few windows of each language; all windows of all texts
are then judged on the executors, and a text's windows vote together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.tables import table
from surveytab.llm.words import chunks

#: Bytes in a window.
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows of each language that the network learns from, about.
EXAMPLES = 1500
EPOCHS = 12
#: Windows judged together.
BATCH = 256
UNKNOWN = "und"


class Network(NamedTuple):
    languages: list[str]
    filters: list[np.ndarray]  # by width: response by place in the filter, byte and filter
    output: np.ndarray  # by filter, and a last row that always counts, and language


def responses(filters: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The response of each filter at each place of each window."""
    places = windows.shape[1] - len(filters) + 1
    found = filters[0].take(windows[:, :places], axis=0)
    for i in range(1, len(filters)):
        found += filters[i].take(windows[:, i:i + places], axis=0)
    return found


def probabilities(pooled: np.ndarray, output: np.ndarray) -> np.ndarray:
    scores = pooled @ output[:-1] + output[-1]
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def judge(network: Network, windows: np.ndarray) -> np.ndarray:
    """The log-probability of each language for each window."""
    found = [np.log(probabilities(np.hstack([responses(f, part).max(1) for f in network.filters]), network.output) + 1e-9)
             for part in np.split(windows, range(BATCH, len(windows), BATCH))]
    return np.concatenate(found)


def train(windows: np.ndarray, languages: list[str], seed: int = 0) -> Network:
    """A network for ``windows`` (one per row), whose languages are given in ``languages``."""
    rng = np.random.default_rng(seed)
    names, wanted = np.unique(np.array(languages, dtype=object).astype(str), return_inverse=True)
    weights = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights.append(rng.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(names))).astype(np.float32))
    means, squares = ([np.zeros_like(w) for w in weights] for _ in "ab")
    step = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(windows)), len(windows) // 64 + 1):
            if not len(rows):
                continue
            x, found = windows[rows], [responses(f, windows[rows]) for f in weights[:-1]]
            best = [f.argmax(1) for f in found]
            pooled = np.hstack([np.take_along_axis(f, b[:, None], 1)[:, 0] for f, b in zip(found, best)])
            error = probabilities(pooled, weights[-1])
            error[np.arange(len(rows)), wanted[rows]] -= 1
            error /= len(rows)
            back = np.split(error @ weights[-1][:-1].T, len(WIDTHS), axis=1)
            slopes = [np.zeros_like(w) for w in weights]
            for slope, at, part in zip(slopes, best, back):
                for i in range(len(slope)):
                    np.add.at(slope[i], (np.take_along_axis(x, at + i, 1), np.arange(FILTERS)[None]), part)
            slopes[-1][:-1], slopes[-1][-1] = pooled.T @ error, error.sum(0)
            step += 1
            for w, slope, mean, square in zip(weights, slopes, means, squares):  # Adam
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= 0.01 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Network(names.tolist(), weights[:-1], weights[-1])


def cut(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as windows, the last of each filled up with zeros, and the first window of each text."""
    lengths = np.diff(bounds)
    counts = np.maximum(1, -(-lengths // WINDOW))
    first = np.concatenate([[0], np.cumsum(counts)])
    windows = np.zeros(first[-1] * WINDOW, np.uint8)
    if len(lengths) == 1:  # a text too long to share its windows with others
        windows[:len(data)] = data
    else:
        windows[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - bounds[:-1], lengths)] = data
    return windows.reshape(-1, WINDOW), first


def held_out(key: str) -> Column:
    """Whether a document is kept from learning: a quarter of all, by id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def learn(docs: DataFrame, examples: int = EXAMPLES) -> Network | None:
    """A network from about ``examples`` windows of each language in ``text`` and ``lang``."""
    known = docs.where("lang is not null and length(text) > 0")
    counts = known.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    start = F.pmod(F.xxhash64("id", F.lit("start")), F.greatest(F.char_length("text") - WINDOW, F.lit(1))) + 1
    # One row per language, as many as the network has outputs.
    rows = (known.join(F.broadcast(counts), "lang").where(draw * F.col("count") < examples).orderBy("id")
            .select("lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text")).toPandas())
    if rows.empty:
        return None
    texts = [text.encode()[:WINDOW] for text in rows["text"]]
    windows, _ = cut(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    return train(windows, rows["lang"].tolist())


def identify(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    A text that is null or has no letter is of language ``und``, with score 0,
    and so is every text when there was nothing to learn from.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*columns)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            texts = batch.column(text_col)
            languages, scores = [], []
            for _, data, bounds in chunks(texts) if network else ():
                windows, first = cut(data, bounds)
                votes = np.add.reduceat(judge(network, windows), first[:-1]) / np.diff(first)[:, None]
                votes = np.exp(votes - votes.max(1, keepdims=True))
                languages += [network.languages[i] for i in votes.argmax(1)]
                scores.append(1 / votes.sum(1))
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            if not network:
                languages, scores, lettered = [UNKNOWN] * len(texts), [np.zeros(len(texts))], pa.array([False] * len(texts))
            found = [pc.if_else(lettered, pa.array(languages, pa.string()), UNKNOWN),
                     pc.if_else(lettered, pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64()), 0.0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*columns, "lang_pred", "score"])

    return docs.mapInArrow(run, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    known = docs.where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), "text", "lang")
    found = identify(docs.select("doc_id", "text"), learn(known))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
