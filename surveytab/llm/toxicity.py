"""Toxicity of documents by their nearest labelled examples.

Labelled examples tell which terms (words and their beginnings) speak for
toxicity. Documents are TF-IDF vectors over these terms, and each is compared
with the examples by cosine. The examples lie in blocks of an inverted index
that knows each term's greatest weight in each block; a block that can't hold a
nearer example than those found is skipped, so the neighbours are exact. They
vote by nearness, and the nearest are given as evidence.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.language import held_out
from surveytab.llm.tables import stored, table

#: Labelled documents to learn from, about; all if there are fewer.
EXAMPLES = 20_000
#: A term counts if at least so many toxic examples have it, and so many times the share of the clean ones.
LEAST_TOXIC, LIFT = 3, 4
NEIGHBOURS = 15
#: Weight of the examples without any term in every vote.
PRIOR = 0.5
BLOCK = 64
#: Words whose terms a task remembers.
WORDS_SEEN = 200_000
TOXIC_SCORE = 0.3

#: Chinese characters and kana, which are written without spaces between words.
_UNSPACED = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W\d_{_UNSPACED}]+|[{_UNSPACED}]+")


def words(text: str) -> Counter[str]:
    """The words in lower case, with their counts; Chinese and Japanese ones as they run on."""
    return Counter(_WORD.findall(text.lower()))


def terms(word: str) -> tuple[str, ...]:
    """A word and, if it is long enough, its first four and five letters; of Chinese, each two neighbouring characters."""
    if word[0] >= "\u3040" and re.match(f"[{_UNSPACED}]", word):
        return tuple({word, *(word[i:i + 2] for i in range(len(word) - 1))})
    return (word, f"{word[:4]}-", f"{word[:5]}-") if len(word) > 3 else (word,)


class Index(NamedTuple):
    """Distinct example vectors, in blocks, with the examples that each stands for."""

    idf: np.ndarray
    examples: np.ndarray  # how many, how many toxic, and the id of one
    postings: dict[int, tuple[np.ndarray, np.ndarray]]  # by term: vectors that have it, and its weight there
    highest: np.ndarray  # weight by term and block
    base: float  # share of toxic examples among those without any term


def weights(idf: np.ndarray, found: list[int], counts: list[int]) -> np.ndarray:
    raw = (1 + np.log(counts)) * idf[found]
    return raw / np.sqrt((raw * raw).sum())


def build(examples: list[tuple[int, int, list[int], list[int]]], idf: np.ndarray) -> Index:
    """An index of examples, each with id, label, terms and counts."""
    groups: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
    for key, toxic, found, counts in examples:
        group = groups[(*found,), (*counts,)]
        group[:] = group[0] + 1, group[1] + toxic, max(group[2], key)
    plain = groups.pop(((), ()), [0, 0, 0])
    vectors = [(found, weights(idf, [*found], [*counts]), group) for (found, counts), group in groups.items()]
    # Vectors with the same main term share blocks, so that few blocks matter to a document.
    vectors.sort(key=lambda x: (x[0][int(x[1].argmax())], x[0]))
    highest = np.zeros((len(idf), -(-len(vectors) // BLOCK)), np.float64)
    lists = defaultdict(list)
    for i, (found, weight, _) in enumerate(vectors):
        for term, w in zip(found, weight):
            lists[term].append((i, w))
            highest[term, i // BLOCK] = max(highest[term, i // BLOCK], w)
    postings = {t: (np.array([i for i, _ in x]), np.array([w for _, w in x])) for t, x in lists.items()}
    return Index(idf, np.array([g for *_, g in vectors], np.int64).reshape(-1, 3), postings, highest, plain[1] / max(plain[0], 1))


def nearest(index: Index, found: list[int], counts: list[int], k: int = NEIGHBOURS) -> list[tuple[int, float]]:
    """The vectors nearest to a document and their cosines: as many as it takes to stand for ``k`` examples."""
    query = weights(index.idf, found, counts)
    bounds = query @ index.highest[found]
    near: list[tuple[float, int]] = []
    floor = 0.0
    for block in np.argsort(-bounds, kind="stable"):
        if bounds[block] <= floor - 1e-12 or bounds[block] <= 0:
            break
        cosines = np.zeros(BLOCK)
        for term, w in zip(found, query):
            if index.highest[term, block]:
                at, weight = index.postings[term]
                a, b = np.searchsorted(at, (block * BLOCK, (block + 1) * BLOCK))
                cosines[at[a:b] - block * BLOCK] += w * weight[a:b]
        near += [(-cosines[i], block * BLOCK + i) for i in np.flatnonzero((cosines > 0) & (cosines >= floor - 1e-12))]
        near.sort()
        sizes = np.cumsum([index.examples[i, 0] for _, i in near])
        enough = int(np.searchsorted(sizes, k))
        if enough < len(near):
            floor = -near[enough][0]
            near = [x for x in near if -x[0] >= floor - 1e-12]
    return [(int(i), -cosine) for cosine, i in near]


def vote(index: Index, near: list[tuple[int, float]]) -> float:
    """The share of toxic examples among the neighbours, each weighted by its squared cosine."""
    weight = sum(c * c * index.examples[i, 0] for i, c in near)
    toxic = sum(c * c * index.examples[i, 1] for i, c in near)
    return float((toxic + PRIOR * index.base) / (weight + PRIOR))


def _telling(labelled: DataFrame) -> list[str]:
    """The terms that speak for toxicity in labelled texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                found[toxic].update({term for word in words(text.as_py() or "") for term in terms(word)})
        names = [*(found[0].keys() | found[1].keys())]
        for i in range(0, len(names), 100_000):
            part = names[i:i + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.string()), *(pa.array([x[t] for t in part], pa.int64()) for x in found)], ["term", "clean", "toxic"])

    clean, toxic = labelled.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    counts = labelled.select("text", "toxic").mapInArrow(run, "term string, clean long, toxic long")
    rows = (counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") * clean > LIFT * (F.col("clean") + 1) * toxic)).select("term").collect())
    return sorted(r.term for r in rows)


def _vectors(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``id``, ``terms`` (places in the vocabulary, ascending) and ``counts`` of every document."""
    places = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = places.value
        seen: set[str] = set()
        telling: dict[str, list[int]] = {}
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = Counter()
                counts = words(text.as_py() or "")
                new = set(counts) - seen
                for word in new:
                    if own := [known[term] for term in terms(word) if term in known]:
                        telling[word] = own
                seen |= new
                for word in counts.keys() & telling.keys():
                    for place in telling[word]:
                        found[place] += counts[word]
                rows.append(sorted(found.items()))
                if len(seen) > WORDS_SEEN:
                    seen.clear()
                    telling.clear()
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([[t for t, _ in x] for x in rows], kind), pa.array([[n for _, n in x] for x in rows], kind)],
                ["id", "terms", "counts"])

    return docs.mapInArrow(run, "id long, terms array<int>, counts array<int>")


def scored(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``evidence``.

    ``labels`` has the id and ``toxic`` (0 or 1; other rows don't count) of
    examples among ``docs``. The evidence is up to three near examples: id,
    cosine and share of toxic ones among those just like it. A text without
    telling terms, an empty or null one too, gets the share of toxic examples
    among texts of that kind.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    labels = labels.where("toxic in (0, 1)").groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max("toxic").cast("long").alias("toxic"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    # About EXAMPLES small rows, whatever the size of the corpus.
    sample = F.broadcast(stored(labels.where(draw * max(labels.count(), 1) < EXAMPLES), "examples"))
    vocabulary = _telling(texts.join(sample, "id"))
    vectors = stored(_vectors(texts, vocabulary), "vectors")
    frequency = {r.term: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    idf = np.log((1 + vectors.count()) / np.array([1 + frequency.get(i, 0) for i in range(len(vocabulary))])) + 1e-3
    rows = vectors.join(sample, "id").select("id", "toxic", "terms", "counts").orderBy("id").collect()
    index = spark.sparkContext.broadcast(build([tuple(r) for r in rows], idf))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = index.value
        known: dict[tuple, tuple] = {}
        for batch in batches:
            scores, evidence = [], []
            for found, counts in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist()):
                key = (*found, *(counts if len(found) > 1 else ()))
                if key not in known:
                    near = nearest(examples, found, counts) if found else []
                    known[key] = vote(examples, near) if near else examples.base, [
                        {"id": int(examples.examples[i, 2]), "cosine": min(c, 1.0), "toxic": examples.examples[i, 1] / examples.examples[i, 0]}
                        for i, c in near[:3]]
                score, why = known[key]
                scores.append(score)
                evidence.append(why)
            if len(known) > 100_000:
                known.clear()
            kind = pa.list_(pa.struct([("id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64()), pa.array(evidence, kind)], [id_col, "score", "evidence"])

    return vectors.mapInArrow(run, f"`{id_col}` long, score double, evidence array<struct<id: long, cosine: double, toxic: double>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from three quarters of the labels."""
    found = scored(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")
