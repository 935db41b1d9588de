"""Approximate answers are checked against exact ones on the sf0.01 study."""

from __future__ import annotations

from surveytab.plans import ratings, tables


def test_cardinality_estimate_is_within_five_percent(spark, sf001):
    exact = {r["question"]: r["n_distinct"] for r in ratings.detection(spark, sf001).collect()}
    approx = {r["question"]: r["n_distinct_approx"] for r in tables.approx_cardinality(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for q, n in exact.items():
        assert abs(approx[q] - n) <= 0.05 * n, (q, n, approx[q])
