"""Clusters of vectors around centroids, by a progressive search in the Walsh-Hadamard domain.

Vectors and centroids are turned into integers and transformed by additions and
subtractions alone, so all distances are exact. The transform keeps distances
(times the number of components) and gathers most of a smooth vector in its
first coefficients. The search adds up squared differences from these on: a
centroid whose sum is above the whole distance of another one is out, and those
that are left are compared in all coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.tables import stored, table

#: Components of a vector, a power of two.
SIZE = 64
#: A component x becomes the integer floor(SCALE * x).
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
#: Coefficients that the search adds at a time.
STEP = 8
#: Integers below this keep all sums within 64 bits; larger ones are computed with Python's own.
_NARROW = 1 << 24
_LARGEST = np.iinfo(np.int64).max


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, in natural order."""
    n, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(n, size // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
        half *= 2
    return rows


def coarse_to_fine(size: int) -> np.ndarray:
    """Coefficients by how often their pattern changes its sign."""
    patterns = hadamard(np.eye(size, dtype=np.int64))
    return np.argsort(np.count_nonzero(np.diff(patterns, axis=0), axis=0))


def nearest(vectors: np.ndarray, centroids: np.ndarray, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the squared distance."""
    size = vectors.shape[1]
    if max(abs(vectors).max(initial=0), abs(centroids).max(initial=0)) >= _NARROW:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    order = coarse_to_fine(size)
    vectors, centroids = hadamard(vectors)[:, order], hadamard(centroids)[:, order]
    sums = ((vectors[:, None, :step] - centroids[None, :, :step]) ** 2).sum(2)
    reached = ((vectors - centroids[sums.argmin(1)]) ** 2).sum(1)
    for start in range(step, size, step):
        row, centroid = np.nonzero(sums <= reached[:, None])
        part = slice(start, start + step)
        sums[row, centroid] += ((vectors[row, part] - centroids[centroid, part]) ** 2).sum(1)
    found = sums.argmin(1)
    return found, np.minimum(sums[np.arange(len(sums)), found] // size, _LARGEST).astype(np.int64)


def _integers(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale).astype(np.int64).reshape(-1, size)


def _usable(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``vector`` of the rows whose components are all there and fit a long once scaled."""
    components = F.col(vector_col).cast("array<double>")
    return vectors.select(F.col(id_col).cast("long").alias("id"), components.alias("vector")).where(
        (F.size("vector") == size) & F.forall("vector", lambda x: F.abs(x) < 2.0**63 / scale))


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    number, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(number, np.int64), np.zeros((number, size), object)
        for batch in batches:
            rows = _integers(batch.column("vector"), size, scale)
            found, _ = nearest(rows, centroids)
            if abs(rows).max(initial=0) >= _NARROW:
                rows = rows.astype(object)
            for i in np.unique(found):
                counts[i] += np.count_nonzero(found == i)
                sums[i] += rows[found == i].sum(0).astype(object)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array(counts[some], pa.int64()),
             pa.array([[Decimal(int(x)) for x in sums[i]] for i in some], pa.list_(pa.decimal128(38, 0)))], ["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(run, "cluster int, n long, sums array<decimal(38,0)>")
    totals = parts.groupBy("cluster").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(size))).collect()
    centroids = centroids.copy()
    for cluster, n, *sums in totals:
        centroids[cluster] = [int(x) // n for x in sums]
    return centroids


def clustered(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE,
              seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The ``cluster`` and squared ``distance`` of each vector, and the centroids (one per row).

    A vector counts if it has exactly ``size`` components, none null, infinite,
    NaN or too large for a long once scaled; other rows are left out. The first centroids are those with the
    smallest SHA-256 of seed and id, so reruns agree; fewer vectors make fewer
    centroids, and none make an empty result. Of equally near centroids the first
    one counts. Rows that repeat an id or a vector are clustered each for itself. A
    distance that doesn't fit a long is the largest long.
    """
    usable = _usable(vectors, id_col, vector_col, size, scale)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(key.asc_nulls_last(), "vector").limit(centroids).collect()
    centres = np.floor(np.array([r.vector for r in first], float).reshape(-1, size) * scale).astype(np.int64)
    for _ in range(rounds if len(centres) else 0):
        centres = _moved(usable, centres, scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found, distance = nearest(_integers(batch.column("vector"), size, scale), centres)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return usable.mapInArrow(run, "id long, cluster int, distance long").withColumnRenamed("id", id_col), centres


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight the clusters are and where their centroids lie."""
    found, centres = clustered(table(spark, data_dir, "embeddings"))
    found = stored(found, "clusters")
    spread = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("spread")).collect()
    total = sum(r.spread for r in spread)
    rows = [(r.cluster, min(int(r.spread), int(_LARGEST)), min(int(total), int(_LARGEST)),
             hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()) for r in spread]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
