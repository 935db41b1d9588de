"""Near-duplicate documents by MinHash bands and odd sketches.

1. One pass over the texts gives each document its set of word shingles, a
   MinHash of it, and an odd sketch: a small bitmap in which every MinHash
   sample flips one bit. The bits in which two bitmaps differ tell how similar
   two similar sets are.
2. Documents with equal sets are one from here on.
3. Documents that agree on a band of the MinHash are candidates. The one that
   meets most others is the centre of the band, and each is compared with its
   centres only, so the work grows with the documents and not with the square of
   a group.
4. What is left are links between documents of which at least one is not linked
   with their common centre. Two such documents are similar only if they differ
   from the centre in the same shingles, so a join on the rarest of these
   differences finds them (:func:`across`).
5. Odd sketches drop hopeless candidates, full sets confirm the others, and
   linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveytab.llm.components import components
from surveytab.llm.tables import joined, small_batches, stored, table
from surveytab.llm.words import mixed, shingle_sets

#: Two sets with a similarity of 0.8 share no band with probability (1 - 0.8**6)**45, about one in a million.
BANDS, ROWS = 45, 6
SAMPLES = BANDS * ROWS
#: 64-bit words of an odd sketch.
SKETCH_WORDS = 8
FILTER_ROWS = 1 << 20
#: Documents or pairs whose shingles a task holds at a time.
SLICE_ROWS = 256
#: Shingles that draw their samples together.
SLICE_ITEMS = 1 << 16
#: Deviations by which a sketch may miss before a candidate is dropped.
SKETCH_MARGIN = 6

_SKETCHES = "id long, n_shingles long, same binary, bands array<long>, odd array<long>"


def minhash(items: np.ndarray) -> np.ndarray:
    """A sample of ``items`` for each of the positions, equal in two sets as often as their similarity says.

    In each round every item draws a position and a value. A position keeps the
    least value of the first round that reaches it; rounds go on until all are
    reached.
    """
    sample = np.full(SAMPLES, np.iinfo(np.uint64).max)
    done = 0
    while (sample == np.iinfo(np.uint64).max).any():
        rounds = np.arange(done, done + max(1, 6 * SAMPLES // len(items)), dtype=np.uint64)
        for start in range(0, len(items), SLICE_ITEMS):
            drawn = mixed(items[start:start + SLICE_ITEMS] + (rounds[:, None] + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
            value = (rounds[:, None] << np.uint64(40)) | (drawn >> np.uint64(24))
            np.minimum.at(sample, ((drawn & np.uint64(0xFFFFFF)) % np.uint64(SAMPLES)).astype(np.int64).ravel(), value.ravel())
        done += len(rounds)
    return sample


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A hash of each band of each sample (one per row)."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(samples), BANDS))
    for column in np.moveaxis(samples.reshape(-1, BANDS, ROWS), 2, 0):
        keys = mixed(keys + column)
    return keys


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """For each sample a bitmap in which those bits are set that an odd number of its values fall on."""
    bits = 64 * SKETCH_WORDS
    own = np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(50)
    places = (mixed(samples ^ own) % np.uint64(bits)).astype(np.int64) + np.arange(len(samples))[:, None] * bits
    odd = np.bincount(places.ravel(), minlength=len(samples) * bits) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64).reshape(-1, SKETCH_WORDS)


def _lists(rows: np.ndarray, places: pa.Array) -> pa.Array:
    """The rows as lists of longs, at the given places; null where there is none."""
    ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel().view(np.int64))).take(places)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            counts, same, samples = [], [], []
            for items in shingle_sets(batch.column("text"), size):
                counts.append(len(items))
                if len(items):
                    same.append(np.array([np.bitwise_xor.reduce(items), np.add.reduce(mixed(items)), len(items)], np.uint64).tobytes())
                    samples.append(minhash(items))
            samples = np.array(samples, np.uint64).reshape(-1, SAMPLES)
            some = np.array(counts, np.int64) > 0
            places = pa.array(np.cumsum(some) - 1, mask=~some)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(same, pa.binary()).take(places),
                 _lists(band_keys(samples), places), _lists(odd_sketches(samples), places)],
                ["id", "n_shingles", "same", "bands", "odd"])

    return run


def most_bits(percent: int) -> int:
    """Bits in which the odd sketches of sets with at least this similarity differ at most."""
    bits, share = 64 * SKETCH_WORDS, percent / 100
    flips = 2 * SAMPLES * (1 - share)
    mean = bits / 2 * (1 - np.exp(-2 * flips / bits))
    spread = np.sqrt(bits / 4 * (1 - np.exp(-4 * flips / bits)) + 4 * SAMPLES * share * (1 - share) * np.exp(-4 * flips / bits))
    return int(mean + SKETCH_MARGIN * spread)


def stars(shared: DataFrame) -> DataFrame:
    """Each document ``x`` with the centres ``y`` of its bands.

    ``shared`` has a row for each ``id`` in each ``band`` and the number ``n`` of
    documents there. The centre is the document that meets most others in all its
    bands: it lies in the middle of its group, so most are linked with it, and the
    bands of a group have few centres between them.
    """
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    centres = shared.join(met, "id").groupBy("band").agg(F.max_by("id", F.struct("met", F.bitwise_not("id"))).alias("y"))
    return shared.join(centres, "band").where("id <> y").select(F.col("id").alias("x"), "y").distinct()


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with ``possible``: whether sizes and odd sketches of ``x`` and ``y`` allow the similarity."""
    for end in "xy":
        pairs = pairs.join(sketches.select(F.col("id").alias(end), F.col("n_shingles").alias(f"{end}_n"), F.col("odd").alias(f"{end}_odd")), end)
    differing = sum((F.bit_count(F.col("x_odd")[i].bitwiseXOR(F.col("y_odd")[i])) for i in range(1, SKETCH_WORDS)),
                    F.bit_count(F.col("x_odd")[0].bitwiseXOR(F.col("y_odd")[0])))
    near = F.least("x_n", "y_n") * 100 >= F.greatest("x_n", "y_n") * percent
    return pairs.withColumn("possible", near & (differing <= most_bits(percent))).drop("x_odd", "y_odd")


def _of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with these ids.

    Most others are left out before the shuffle, by a table of hashed ids that
    has ``FILTER_ROWS`` rows at most, however many ids there are.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_ROWS))
    ids = ids.distinct()
    return (texts.join(F.broadcast(ids.select(place.alias("place")).distinct()), place == F.col("place"), "left_semi")
            .join(ids, "id", "left_semi"))


def _compared(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``x`` and ``y`` of the pairs, whether their full sets are ``linked``, and the shingles that only one has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_text, last = None, None
        for batch in _slices(batches):
            linked, differences = [], []
            for items, other in zip(shingle_sets(batch.column("x_text"), size), batch.column("y_text")):
                if last_text is None or other != last_text:
                    last_text, last = other, next(shingle_sets(pa.array([other.as_py()]), size))
                differences.append(np.setxor1d(items, last, assume_unique=True).view(np.int64))
                both, either = len(items) + len(last) - len(differences[-1]), len(items) + len(last) + len(differences[-1])
                linked.append(100 * both >= percent * either)
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("y"), pa.array(linked, pa.bool_()), pa.array(differences, pa.list_(pa.int64()))],
                ["x", "y", "linked", "differences"])

    pairs = stored(pairs, "candidates")
    ids = pairs.select(F.col("x").alias("id")).distinct().union(pairs.select("y").distinct())
    wanted = stored(_of(texts, ids).dropDuplicates(["id"]), "candidate-texts")
    for end in "xy":
        pairs = pairs.join(wanted.select(F.col("id").alias(end), F.col("text").alias(f"{end}_text")), end)
    return pairs.select("x", "y", "x_text", "y_text").mapInArrow(run, "x long, y long, linked boolean, differences array<long>")


def across(balls: DataFrame, percent: int) -> DataFrame:
    """Candidates ``x``, ``y`` for links that don't go through a common centre.

    ``balls`` has each document ``x`` with its centre ``y``, their numbers of
    shingles ``x_n`` and ``y_n``, whether they are ``linked``, their
    ``differences`` and the ``group`` of ``x``.

    Sets of n and m shingles are similar enough if they differ in at most
    ``s * (n + m)``. Two sets with d and e differences from the centre then have
    ``(d + e - s * (n + m)) / 2`` of these in common, which is above 0 if one of
    them is not linked with the centre. Order the differences of both by rarity:
    at the first common one, at least that many must still be left in either.
    """
    s = (100 - percent) / (100 + percent)
    open_balls = balls.where("not linked").select("y").distinct()
    rows = stored(balls.join(open_balls, "y", "left_semi").select(
        "x", "y", "group", "linked", "x_n", F.size("differences").alias("d"),
        # What is left at least in a set whose partner is far from the centre.
        ((F.size("differences") + s * (F.col("y_n") - F.col("x_n"))) / 2).alias("least"),
        F.explode("differences").alias("shingle")), "differences")
    common = rows.groupBy("y", "shingle").agg(F.count("*").alias("n"), (F.min("group") < F.max("group")).alias("joins"))
    rank = F.row_number().over(Window.partitionBy("y", "x").orderBy("n", "shingle"))
    rows = rows.join(common, ["y", "shingle"]).withColumn("left", F.col("d") - rank + 1)
    # What only documents of one group have in common finds no new link.
    rows = rows.where("joins")
    rows = stored(rows.select("y", "shingle", "x", "group", "linked", "x_n", "d", "left", "least"), "rare-differences")
    a, b = (rows.select(*(F.col(c).alias(f"{end}_{c}") for c in rows.columns)) for end in "ab")
    needed = (F.col("a_d") + F.col("b_d") - s * (F.col("a_x_n") + F.col("b_x_n"))) / 2 - 1e-6
    return a.where("a_left >= a_least - 1e-6").join(b.where("not b_linked"), (
        F.col("a_y") == F.col("b_y")) & (F.col("a_shingle") == F.col("b_shingle")) & (F.col("a_group") != F.col("b_group"))
        & (F.least("a_left", "b_left") >= needed)).select(
        F.greatest("a_x", "b_x").alias("x"), F.least("a_x", "b_x").alias("y")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` per cent; a component is all that
    links reach, named by its smallest id, which is the document that stays. A
    shorter text is one shingle; a text without words, or null, is linked with
    nothing. Rows that repeat an id are one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    with small_batches(docs.sparkSession):
        sketches = stored(texts.mapInArrow(_sketches(words), _SKETCHES), "sketches")
    firsts = stored(sketches.where("n_shingles > 0").groupBy(F.col("same").alias("set")).agg(
        F.min("id").alias("first"), F.count("*").alias("copies")), "firsts")
    alone = stored(sketches.join(firsts, (F.col("id") == F.col("first")) & (F.col("same") == F.col("set")), "left_semi")
                   .dropDuplicates(["id"]).select("id", "n_shingles", "bands", "odd"), "distinct")
    banded = alone.select("id", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(banded.join(sizes, "band"), "shared-bands")
    pairs = stars(shared)
    pairs = stored(_possible(pairs, alone, percent), "pairs")
    # What surely isn't linked with its centre may be linked with others around it.
    crowded = pairs.groupBy("y").count().where("count > 1")
    pairs = pairs.where("possible").unionByName(pairs.where("not possible").join(crowded.select("y"), "y", "left_semi"))
    with small_batches(docs.sparkSession):
        compared = stored(_compared(pairs.select("x", "y"), texts, words, percent), "compared")
    groups = components(compared.where("linked").select(F.col("x").alias("a"), F.col("y").alias("b")))

    balls = (compared.join(pairs.select("x", "y", "x_n", "y_n"), ["x", "y"]).join(groups.withColumnRenamed("id", "x"), "x", "left")
             .withColumn("group", F.coalesce("component", "x")))
    rest = _possible(across(balls, percent), alone, percent).where("possible").select("x", "y")
    with small_batches(docs.sparkSession):
        found = stored(_compared(rest, texts, words, percent).where("linked").select("x", "y"), "links")
    if not found.isEmpty():
        groups = components(groups.union(found))

    named = stored(firsts.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("set").alias("same"), "copies", F.coalesce("component", "first").alias("component_id")), "named")
    found = joined(sketches.select("id", "n_shingles", "same").where("n_shingles > 0"), named, "same", "copies")
    alone = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.select("id", "n_shingles", "component_id").unionByName(alone).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and which one stays."""
    return near_duplicates(table(spark, data_dir, "documents"), words=2)


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: those of one document of each component."""
    found = near_duplicates(docs, words, percent, id_col, text_col)
    return docs.join(found.where("not kept").select(id_col), id_col, "left_anti").select(*docs.columns)
