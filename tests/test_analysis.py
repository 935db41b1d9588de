"""Analyses against plain Python on a small made-up study."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from conftest import write_study
from surveytab.operators.statistics import chi_square_tail, driver_importance, segments
from surveytab.plans import analysis
from surveytab.plans.crosstabs import POPULATION

DK = {88, 98, 99, -1}
COLUMNS = ("record", "wave", "gender", "region", "sat", "ease", "value_rating", "nps", "q12_r1", "q12_r2", "comment")
SCHEMA = ", ".join(f"{c} {'string' if c == 'comment' else 'long' if c == 'record' else 'int'}" for c in COLUMNS)


@pytest.fixture(scope="module")
def people():
    """Made-up answers with missing ones, DK codes, a wave without ratings and repeated rows."""
    rng = random.Random(12)
    rows = []
    for i in range(600):
        mood = rng.randint(0, 4)
        near = lambda top: max(1, min(top, mood + rng.randint(0, 2)))
        rows.append({"record": i, "wave": rng.choice([1, 2, 4, None]), "gender": rng.choice([1, 1, 2, 3, None]), "region": rng.choice([1, 2, 3, 4, 5, 99]),
                     "sat": rng.choice([near(5)] * 9 + [99]), "ease": near(7), "value_rating": rng.choice([near(5), None]) if i % 9 == 0 else near(5),
                     "nps": rng.choice([min(10, 2 * mood + rng.randint(0, 3)), 10, 0]), "q12_r1": near(5), "q12_r2": rng.randint(1, 5),
                     "comment": rng.choice([None, "", "Good, good ÇA va!", "ca va", "sloẃ slow 24h", "naïve—bad", "BAD bad"])})
    rows += rows[:20] + [{**dict.fromkeys(COLUMNS), "record": 900, "wave": 3, "gender": 1, "region": 1}]
    return rows


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory, people):
    return write_study(spark, str(tmp_path_factory.mktemp("people")), [tuple(r[c] for c in COLUMNS) for r in people], SCHEMA)


def complete(people, names):
    return [r for r in people if all(r[n] is not None and r[n] not in DK for n in names)]


def test_drivers(spark, study, people):
    drivers = ["sat", "ease", "value_rating", "q12_r1", "q12_r2"]
    rows = complete(people, ["nps", *drivers])
    y, x = np.array([r["nps"] for r in rows], float), np.array([[r[d] for d in drivers] for r in rows], float)

    def fit(used):
        a = np.column_stack([np.ones(len(y)), x[:, list(used)]])
        beta = np.linalg.lstsq(a, y, rcond=None)[0]
        return 1 - ((y - a @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum(), beta

    gains = np.zeros(5)
    for order in itertools.permutations(range(5)):
        for i, driver in enumerate(order):
            gains[driver] += fit(order[:i + 1])[0] - fit(order[:i])[0]
    found = {r.driver: r for r in analysis.nps_drivers(spark, study).collect()}
    for i, driver in enumerate(drivers):
        wanted = len(rows), np.corrcoef(y, x[:, i])[0, 1], fit(range(5))[1][i + 1], gains[i] / 120
        assert tuple(found[driver])[1:] == pytest.approx(wanted, abs=1e-9)


def test_drivers_that_are_constant_or_alike():
    data = np.random.default_rng(1).normal(size=(4, 50))
    data[2] = data[1]
    correlation, slopes, importance = driver_importance(np.cov(data, bias=True))
    assert slopes == [None] * 3 and importance[0] == pytest.approx(importance[1]) and None not in correlation
    data[2] = 1
    assert driver_importance(np.cov(data, bias=True))[0][1] is None
    data[0] = 1
    assert driver_importance(np.cov(data, bias=True))[2] == [None] * 3


def test_trend(spark, study, people):
    found = {(r.question, r.wave): r for r in analysis.rating_trend(spark, study).collect()}
    assert {w for q, w in found if q == "nps"} == {2, 3, 4} and not [q for q, _ in found if q in ("wave", "record", "comment")]

    def stats(wave, value):
        got = [value(r["nps"]) for r in people if r["wave"] == wave and r["nps"] is not None]
        return len(got), np.mean(got), np.var(got)

    row = found["nps", 2]
    for value, names in ((float, ("mean_change", "mean_low", "mean_high")),
                         (lambda x: 100 if x > 8 else -100 if x < 7 else 0, ("nps_change", "nps_low", "nps_high"))):
        (n, mean, var), (m, before, old) = stats(2, value), stats(1, value)
        margin = 1.96 * math.sqrt(var / n + old / m)
        assert [row[c] for c in names] == pytest.approx([mean - before, mean - before - margin, mean - before + margin])
        assert (row.base, row.previous_base, row.previous_wave) == (n, m, 1)
    assert found["sat", 2].nps_change is None
    assert found["sat", 3].base == 0 and found["sat", 4].previous_base == 0 and found["sat", 3].mean_change is found["sat", 4].mean_low is None


def test_weighted_ratings(spark, study, people):
    cells = Counter((r["gender"], r["region"]) for r in people if r["gender"] and r["region"] in range(1, 6))
    weight = dict.fromkeys(cells, 1.0)
    for _ in range(500):
        for i, name in enumerate(("gender", "region")):
            for code, share in POPULATION[name].items():
                own = [c for c in cells if c[i] == code]
                scale = sum(cells.values()) * share / 100 / sum(weight[c] * cells[c] for c in own)
                weight |= {c: weight[c] * scale for c in own}
    rows = [(r["sat"], weight.get((r["gender"], r["region"]), 1.0)) for r in people if r["sat"] is not None and r["sat"] not in DK]
    total = sum(w for _, w in rows)
    mean = sum(x * w for x, w in rows) / total
    wanted = (len(rows), total, mean, math.sqrt(sum(w * (x - mean) ** 2 for x, w in rows) / total),
              sum(w for x, w in rows if x >= 4) / total * 100, sum(w for x, w in rows if x <= 2) / total * 100)
    found = {r.question: r for r in analysis.weighted_rating_summary(spark, study).collect()}
    assert tuple(found["sat"])[2:8] == pytest.approx(wanted) and found["sat"].nps is None and found["nps"].nps is not None


def test_background_variables(spark, study, people):
    found = {(r.variable, r.question): r for r in analysis.banner_candidates(spark, study, ["gender", "wave"], ["sat", "nps"]).collect()}
    for (variable, question), row in found.items():
        pairs = Counter((r[variable], r[question]) for r in people if r[variable] is not None and r[question] is not None)
        a, b, n = Counter(), Counter(), sum(pairs.values())
        for (x, y), m in pairs.items():
            a[x] += m
            b[y] += m
        chi2 = sum((pairs[x, y] - a[x] * b[y] / n) ** 2 / (a[x] * b[y] / n) for x in a for y in b)
        assert (row.n, row.df, row.chi2) == (n, (len(a) - 1) * (len(b) - 1), pytest.approx(chi2))
        assert row.cramers_v == pytest.approx(math.sqrt(chi2 / n / (min(len(a), len(b)) - 1)))


@pytest.mark.parametrize("x, df, p", [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (14.06714, 7, 0.05), (18.30704, 10, 0.05), (0, 3, 1), (1074.679, 1000, 0.05)])
def test_chi_square_tail(x, df, p):
    assert chi_square_tail(x, df) == pytest.approx(p, abs=1e-6)


def test_words_of_comments(spark, study, people):
    counts, totals = {True: Counter(), False: Counter()}, Counter()
    for r in people:
        words = {w.lower() for w in re.findall("(?:[^\\W_]|́)+", r["comment"] or "")}
        if words and r["nps"] is not None and r["nps"] not in (7, 8):
            counts[r["nps"] > 8].update(words)
            totals[r["nps"] > 8] += 1
    found = {r.word: r for r in analysis.comment_words(spark, study).collect()}
    assert {w: (r.n_promoters, r.n_detractors) for w, r in found.items()} == {w: (counts[True][w], counts[False][w]) for w in counts[True] | counts[False]}
    assert {"ça", "ca", "sloẃ", "24h"} <= found.keys()
    d, p = counts[False]["bad"] + 0.5, counts[True]["bad"] + 0.5
    assert found["bad"].log_odds == pytest.approx(math.log(d / (totals[False] + 1 - d)) - math.log(p / (totals[True] + 1 - p)))


def test_segments_of_respondents(spark, study, people):
    rows = complete(people, analysis.ATTITUDES)
    found = analysis.attitude_segments(spark, study).collect()
    assert Counter(r.record for r in found) >= Counter(r["record"] for r in rows) and {r.segment for r in found} == {1, 2, 3, 4, 5}
    x = np.array([[r[q] for q in analysis.ATTITUDES] for r in rows], float)
    x = (x - x.mean(0)) / x.std(0)
    segment = {r.record: r.segment for r in found}
    own = np.array([segment[r["record"]] for r in rows])
    centres = np.stack([x[own == i].mean(0) for i in range(1, 6)])
    squares = ((x[:, None] - centres) ** 2).sum(2)
    assert (squares.argmin(1) + 1 == own).all()
    assert sum(r.distance for r in found) == pytest.approx(squares.min(1).sum())


def test_few_patterns_are_a_segment_each():
    assert segments(np.eye(3), [5, 1, 1], 5)[0].tolist() == [0, 1, 2]
