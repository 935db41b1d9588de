"""Clusters against plain Python on small made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from surveytab.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, k, rounds, size=64):
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [kept[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centres))

    for _ in range(rounds):
        found = {i: nearest(v)[1] for i, v in kept.items()}
        for number in range(len(centres)):
            own = [kept[i] for i in kept if found[i] == number]
            if own:
                centres[number] = [sum(column) // len(own) for column in zip(*own)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centres


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around a few centres, with repeats, ties and unusable ones."""
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(40)] + [(400 + i, [float(i % 2)] * 64) for i in range(20)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63]
    return rows + [(500 + i, v) for i, v in enumerate(odd)]


def test_clusters(spark, vectors):
    wanted, wanted_centres = plain_clusters(vectors, 16, 3)
    found, centres = clustering.clustered(spark.createDataFrame([(i, v, "x") for i, v in vectors], SCHEMA))
    assert centres.tolist() == wanted_centres
    assert {r.vec_id: (r.cluster, r.distance) for r in found.select("vec_id", "cluster", "distance").collect()} == wanted


def test_large_numbers_stay_exact(spark):
    rows = [(i, [(-1) ** i * 2.0**e + j for j in range(64)]) for i, e in enumerate((3, 20, 21, 22, 20, 3))]
    wanted, _ = plain_clusters(rows, 2, 2)
    found, _ = clustering.clustered(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA), centroids=2, rounds=2)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == wanted


def test_search_gives_up_no_centroid_that_could_win():
    rng = np.random.default_rng(1)
    vectors, centres = rng.integers(-3, 4, (500, 64)), rng.integers(-3, 4, (40, 64))
    distances = ((vectors[:, None] - centres) ** 2).sum(2)
    found, distance = clustering.nearest(vectors, centres)
    assert (found == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_report_on_few_or_no_vectors(spark, tmp_path):
    for name, rows in (("none", []), ("few", [(1, [0.5] * 64, "x"), (2, [1.0] * 64, "x"), (3, None, "x")])):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
        found = clustering.vector_clusters(spark, folder).collect()
        assert sorted(r.vec_id for r in found) == [1, 2][:len(rows)]
        assert all(r.distance == r.inertia == 0 and len(r.centroid_sha256) == 64 for r in found)
