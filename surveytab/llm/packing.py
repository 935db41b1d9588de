"""Packing token sequences: shortest-pack-first over the length histogram.

Documents are tokenised and cut into pieces of at most one sequence. The
histogram of piece lengths, which has no more entries than a sequence has
tokens, is packed on the driver: lengths are placed from the longest on, each
into the packs that are shortest so far, by changing how often each packing
pattern occurs. The pieces of a length are then numbered, and a piece's number
tells which pattern, sequence and place it gets.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from surveytab.llm.tables import numbered, small_batches, stored, table

SEQUENCE_TOKENS = 1024
#: Stands after each document.
END_TOKEN = 0
#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long"


@functools.cache
def byte_encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE ``tokenizer.json``, given as text.

    It returns the ids that the ``tokenizers`` library returns for the file,
    several times faster. Strings of added tokens get the ids of these.
    """
    model = json.loads(vocabulary)["model"]["vocab"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model.items() if all(c in byte_of for c in token)}
    special = {token["content"]: token["id"] for token in json.loads(vocabulary)["added_tokens"]}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, special_tokens=special,
                             mergeable_ranks={t: i for t, i in ranks.items() if t.decode("utf-8", "replace") not in special})


def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """The ids of any text. The fast encoder gives up on white space of a million characters; such a text takes the slow one."""
    fast = byte_encoder(vocabulary)

    def ids_of(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids)

    return ids_of


def cut(ids: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and CRC-32 of consecutive pieces of at most ``size`` ids."""
    for start in range(0, len(ids), size):
        piece = ids[start:start + size]
        yield start, len(piece), zlib.crc32(piece.astype("<u4").tobytes())


def shortest_pack_first(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths that share a sequence) and how often each occurs."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by free space
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max(packs, default=0)
            if space < length:
                packs.setdefault(size - length, []).append(((length,), left))
                break
            pattern, n = packs[space].pop()
            if n > left:
                packs[space].append((pattern, n - left))
            if not packs[space]:
                del packs[space]
            packs.setdefault(space - length, []).append(((*pattern, length), min(n, left)))
            left -= min(n, left)
    return [pack for space in sorted(packs) for pack in packs[space]]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Length, first and last number, first sequence and offset of the pieces in each place of each pattern."""
    places, used, sequence = [], {}, 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            first = used.get(length, 0)
            places.append((length, first, first + n - 1, sequence, offset))
            used[length] = first + n
            offset += length
        sequence += n
    return places


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes.

    One row per piece: the document's id, ``start`` and ``length`` in its
    tokens, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``
    that the driver reads. A null text is empty and leaves the end token alone.
    Rows that repeat an id are packed each for itself.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(vocabulary.value)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("id"), batch.column("text")):
                ids = np.append(ids_of(text.as_py() or ""), END_TOKEN)
                rows += [(key.as_py(), *piece, len(ids)) for piece in cut(ids, size)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)], ["id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    with small_batches(docs.sparkSession):
        found = stored(texts.mapInArrow(pieces, _PIECES), "pieces")
    counts = {r.length: r["count"] for r in found.groupBy("length").count().collect()}
    # At most as many rows as ``size`` patterns have places, whatever the number of documents.
    places = F.broadcast(docs.sparkSession.createDataFrame(
        _places(shortest_pack_first(counts, size)),
        "_length long, _first long, _last long, _sequence long, offset long"))
    ranked = numbered(found, ["length"], [F.col("id").asc(), F.col("start").asc()], "_rank")
    return ranked.join(places, (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_last"))).select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences, with little padding."""
    return pack(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
