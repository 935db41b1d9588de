"""Fill-in-the-middle training texts by a piece table.

A document is a list of descriptors: which part of which buffer comes next. The
buffers, its text and the sentinels, never change. Cutting a text splits its
descriptor, arranging the parts permutes the descriptors, and the inverse
permutation gives the text back. Hashes run over the described parts, without
joining them.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.tables import table

PREFIX, SUFFIX, MIDDLE = SENTINELS = b"<P>", b"<S>", b"<M>"
#: Per cent of the texts that are rearranged, and per cent of these whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: For each form, the order of prefix, middle, suffix (0 to 2) and the sentinels (3 to 5).
FORMS = {"plain": (0, 1, 2), "psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
#: Bytes of a text looked at together.
BLOCK_BYTES = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Bytes that begin a character in UTF-8.
_FIRST = (np.arange(256) & 0xC0) != 0x80

_DIGESTS = ("id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")


class Piece(NamedTuple):
    buffer: memoryview
    start: int
    end: int

    def view(self) -> memoryview:
        return self.buffer[self.start:self.end]


_MARKS = [Piece(memoryview(mark), 0, len(mark)) for mark in SENTINELS]


def split(pieces: list[Piece], number: int, *places: int) -> list[Piece]:
    """``pieces`` with one of them cut at the given places of its buffer."""
    buffer, start, end = pieces[number]
    edges = (start, *places, end)
    return [*pieces[:number], *(Piece(buffer, a, b) for a, b in zip(edges, edges[1:])), *pieces[number + 1:]]


def sha256(pieces: list[Piece]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.view())
    return digest.hexdigest()


def _begins(data: np.ndarray, start: int) -> np.ndarray:
    """Where a unit (a run of A-Z and a-z, or any other character) begins in the block from ``start`` on."""
    block = data[start:start + BLOCK_BYTES]
    letter = _LETTER[block]
    begins = _FIRST[block]
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[:1] &= not (start and letter[0] and _LETTER[data[start - 1]])
    return begins


def unit_counts(data: np.ndarray) -> list[int]:
    """How many units begin in each block of a text."""
    return [int(np.count_nonzero(_begins(data, start))) for start in range(0, len(data), BLOCK_BYTES)]


def unit_start(data: np.ndarray, counts: list[int], number: int) -> int:
    """The byte at which a unit begins; the end of the text for the one after the last."""
    for i, n in enumerate(counts):
        if number < n:
            return i * BLOCK_BYTES + int(np.flatnonzero(_begins(data, i * BLOCK_BYTES))[number])
        number -= n
    return len(data)


def _chars(piece: Piece) -> int:
    data = np.frombuffer(piece.buffer, np.uint8)
    return sum(int(np.count_nonzero(_FIRST[data[i:min(i + BLOCK_BYTES, piece.end)]])) for i in range(piece.start, piece.end, BLOCK_BYTES))


class Arranged(NamedTuple):
    units: int
    form: str
    parts: list[Piece]  # prefix, middle, suffix; for a plain text all is prefix
    output: list[Piece]


def arranged(key: str, text: pa.Buffer, seed: int, rearranged: int, suffix_first: int) -> Arranged:
    """Cut a text at two places and put the parts in the order of its form, all drawn by a hash of ``key``."""
    data = np.frombuffer(text, np.uint8)
    counts = unit_counts(data)
    units = sum(counts)
    first, second, kept, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])
    whole = [Piece(memoryview(text), 0, len(data))]
    content = bytes(text)
    if not len(data) or kept % 100 >= rearranged or any(mark in content for mark in SENTINELS):
        parts, form = split(whole, 0, len(data), len(data)), "plain"
    else:
        cuts = sorted((first % (units + 1), second % (units + 1)))
        parts = split(whole, 0, *(unit_start(data, counts, cut) for cut in cuts))
        form = "spm" if order % 100 < suffix_first else "psm"
    table = [*parts, *_MARKS]
    return Arranged(units, form, parts, [table[i] for i in FORMS[form]])


def restored(output: bytes, form: str) -> list[Piece]:
    """The parts of the text that an output was made from, in their old order.

    Only texts without sentinels are rearranged, so the first sentinel of each
    kind is the one that was put in.
    """
    pieces = [Piece(memoryview(output), 0, len(output))]
    order = FORMS[form]
    if form == "plain":
        return pieces
    for number in order:
        if number > 2:
            mark = SENTINELS[number - 3]
            place = output.index(mark, pieces[-1].start)
            pieces = split(pieces, len(pieces) - 1, place, place + len(mark))
    # What lies before the first sentinel is empty.
    return [pieces[1:][order.index(part)] for part in range(3)]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[F.Column, F.Column]:
    return F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def infilling(docs: DataFrame, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, seed: int = 1,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each text rearranged, and its ``form``: psm, spm or plain.

    Empty texts and those that hold a sentinel stay plain; a null text is empty.
    Cuts and form depend on seed and id alone (a null id counts as an empty one),
    so rows that repeat an id and a text get the same result. A column called
    ``form`` is replaced.
    """
    names = [c for c in docs.columns if c != "form"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [arranged(key.as_py(), text.as_buffer(), seed, rearranged, suffix_first)
                     for key, text in zip(batch.column("key"), batch.column("text"))]
            outputs = pa.array([b"".join(p.view() for p in x.output) for x in found], pa.binary()).cast(pa.string())
            columns = [outputs if name == text_col else batch.column(i) for i, name in enumerate(names)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([x.form for x in found], pa.string())], [*names, "form"])

    key, text = _texts(docs, id_col, text_col)
    others = [(F.lit(None) if name == text_col else F.col(f"`{name}`")).alias(f"_{i}") for i, name in enumerate(names)]
    schema = docs.select(*(F.lit("").alias(name) if name == text_col else F.col(f"`{name}`") for name in names), F.lit("").alias("form")).schema
    return docs.select(*others, key.alias("key"), text.alias("text")).mapInArrow(run, schema)


def original(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """What :func:`infilling` was given: the texts in their old order, without ``form``."""
    schema = docs.drop("form").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(p.view() for p in restored(text.as_py().encode(), form.as_py()))
                     for text, form in zip(batch.column(text_col), batch.column("form"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.binary()).cast(pa.string()) if name == text_col else batch.column(name) for name in schema.names], schema.names)

    return docs.mapInArrow(run, schema)


def digests(docs: DataFrame, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, seed: int = 1,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What :func:`infilling` makes of each document, without its text.

    One row per document: its id, the number ``n`` of units it can be cut between, its ``form``, the
    characters of prefix and middle (null if plain), and the SHA-256 of the output and
    of the text restored from it.
    """
    def row(key: int | None, name: str, text: pa.Buffer) -> tuple:
        found = arranged(name, text, seed, rearranged, suffix_first)
        chars = (None, None) if found.form == "plain" else tuple(map(_chars, found.parts[:2]))
        output = b"".join(p.view() for p in found.output)
        return key, found.units, found.form, *chars, sha256(found.output), sha256(restored(output, found.form))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(key.as_py(), name.as_py(), text.as_buffer()) for key, name, text in zip(*batch.columns)]
            if rows:
                types = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"])

    key, text = _texts(docs, id_col, text_col)
    return docs.select(F.col(id_col).cast("long").alias("id"), key.alias("key"), text.alias("text")).mapInArrow(run, _DIGESTS).withColumnRenamed("id", id_col)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and rearranged for learning to fill in its middle."""
    return digests(table(spark, data_dir, "documents"))
