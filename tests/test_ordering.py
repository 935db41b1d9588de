"""Ranking helpers against a brute-force ranking of small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from surveytab.operators.ordering import rank_by_position, rank_in_groups


def _brute(rows, key):
    out = {}
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    for g, members in by_group.items():
        for i, r in enumerate(sorted(members, key=key), start=1):
            out[(g, r[1])] = i
    return out


def test_rank_in_groups_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None, "c"]:
        n = rnd.randint(1, 60) if g != "c" else 400
        vals = rnd.sample(range(10_000), n)
        rows += [(g, f"s{v:05d}", float(v % 13) if v % 3 else None) for v in vals]
    df = spark.createDataFrame(rows, "g string, stub string, num double")
    ranked = rank_in_groups(df, ["g"], [F.col("num").asc_nulls_last(), F.col("stub")], "rank", num_slices=5)
    got = {(r["g"], r["stub"]): r["rank"] for r in ranked.collect()}
    want = _brute(rows, key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[1]))
    assert got == want


def test_rank_in_groups_with_many_slices(spark):
    rnd = random.Random(11)
    rows = [(g, "".join(rnd.choice("abcXYZ éü") for _ in range(rnd.randint(1, 12))) + f"#{i}", None)
            for g in ["big", "small"] for i in range(6000 if g == "big" else 50)]
    df = spark.createDataFrame(rows, "g string, stub string, num double")
    ranked = rank_in_groups(df, ["g"], [F.col("stub")], "rank", num_slices=16)
    got = {(r["g"], r["stub"]): r["rank"] for r in ranked.collect()}
    assert got == _brute(rows, key=lambda r: r[1].encode("utf-8"))


def test_rank_by_position_crosses_buckets(spark):
    rnd = random.Random(3)
    rows = [(q, f"v{i}", p) for q in ["x", "y"] for i, p in enumerate(rnd.sample(range(5000), 300))]
    df = spark.createDataFrame(rows, "g string, stub string, pos long")
    ranked = rank_by_position(df, ["g"], "pos", "rank", bucket_bits=6)
    got = {(r["g"], r["stub"]): r["rank"] for r in ranked.collect()}
    assert got == _brute(rows, key=lambda r: r[2])
