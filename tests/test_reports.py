"""Golden tests on a made-up 12-respondent study: crosstabs, frequencies and rating summaries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import write_study
from surveytab.plans import crosstabs, labelled, ratings, tables


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_banner_table_for_sat(spark, tiny):
    report = crosstabs.report(spark, tiny, questions=["sat"])
    cells = {(r["stub"], r["banner"]): r["cell"] for r in report.collect()}
    expected = {
        "Don't know": ["1 (9.1%)", "1 (16.7%)", "0 (0.0%)", "0 (0.0%)"],
        "Fair": ["2 (18.2%)", "0 (0.0%)", "1 (25.0%)", "0 (0.0%)"],
        "Good": ["3 (27.3%)", "1 (16.7%)", "2 (50.0%)", "0 (0.0%)"],
        "Poor": ["1 (9.1%)", "1 (16.7%)", "0 (0.0%)", "0 (0.0%)"],
        "Very good": ["3 (27.3%)", "3 (50.0%)", "0 (0.0%)", "0 (0.0%)"],
        "Very poor": ["1 (9.1%)", "0 (0.0%)", "1 (25.0%)", "0 (0.0%)"],
    }
    for stub, want in expected.items():
        assert [cells[(stub, b)] for b in ["Total", "Male", "Female", "Other"]] == want
    bases = {r["banner"]: r["base"] for r in report.collect()}
    assert bases == {"Total": 11, "Male": 6, "Female": 4, "Other": 0}
    order = sorted({(r["stub_no"], r["stub"]) for r in report.collect()})
    assert [s for _, s in order] == ["Don't know", "Fair", "Good", "Poor", "Very good", "Very poor"]
    assert {r["table_name"] for r in report.collect()} == {"sat"}


def test_grid_properties(spark, tiny):
    grid = crosstabs.grid(spark, tiny, questions=["sat", "aware", "brand"])
    rows = grid.collect()
    total = {(r["question"], r["stub"]): r["n"] for r in rows if r["banner_id"] == 0}
    for r in rows:
        assert 0 <= r["n"] <= total[(r["question"], r["stub"])]
    assert len(rows) == len(total) * 4
    bases = crosstabs.bases(spark, tiny, questions=["sat", "aware", "brand"])
    by = {(r["question"], r["banner_id"]): r["base"] for r in bases.collect()}
    for (q, b), base in by.items():
        assert base == sum(r["n"] for r in rows if r["question"] == q and r["banner_id"] == b)


def test_partly_labelled_numeric_question_orders_numbers_first(spark, tiny):
    order = crosstabs.stub_order(spark, tiny, questions=["aware", "age"])
    aware = [s for _, q, s in sorted((r["stub_no"], r["question"], r["stub"]) for r in order.collect())
             if q == "aware"]
    assert aware == ["99", "No", "Yes"]
    age = [s for n, q, s in sorted((r["stub_no"], r["question"], r["stub"]) for r in order.collect())
           if q == "age"]
    assert age == sorted(age, key=int)


def test_cuts_with_equal_names_stay_separate_and_codes_select_nobody(spark, tmp_path):
    folder = write_study(
        spark, str(tmp_path), [(1, 1, "Yes"), (2, 2, "Yes"), (3, 1, None)], "record long, aware int, buyer string",
        codebook=[(1, "aware", "1", "Yes"), (2, None, "2", "No")],
        banners=[(1, "aware", "Yes"), (2, "buyer", "Yes"), (3, "aware", "1"), (4, None, "Yes"), (5, "x", "y")])
    members = rows_of(crosstabs.membership(spark, folder), "record", "banner_id")
    assert members == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 2), (3, 0), (3, 1)]
    invalid = rows_of(crosstabs.invalid_cuts(spark, folder), "banner_id", "reason")
    assert invalid == [(3, "empty"), (4, "no_variable"), (5, "not_a_column")]


def test_unlabelled_numbers_are_counted(spark, tmp_path):
    folder = write_study(spark, str(tmp_path), [(1, 10), (2, 2), (3, 2)], "record long, score int")
    order = crosstabs.stub_order(spark, folder, questions=["score"])
    counts = crosstabs.total_counts(spark, folder, questions=["score"])
    assert rows_of(order, "stub_no", "stub") == [(1, "2"), (2, "10")]
    assert rows_of(counts, "stub", "n") == [("10", 1), ("2", 2)]


def test_empty_question_list_is_refused(spark, tiny):
    with pytest.raises(ValueError):
        crosstabs.report(spark, tiny, questions=[])


def test_frequency_tables_in_first_seen_order(spark, tiny):
    freq = tables.frequency_table(spark, tiny).collect()
    sat = sorted((r["stub_no"], r["stub"], r["n"], r["pct"], r["base"]) for r in freq if r["question"] == "sat")
    assert [(s, n, p) for _, s, n, p, _ in sat] == [
        ("5", 3, 27.3), ("4", 3, 27.3), ("3", 2, 18.2), ("1", 1, 9.1), (None, 1, 9.1), ("2", 1, 9.1)]
    assert {b for *_, b in sat} == {11}
    brand = sorted((r["stub_no"], r["stub"], r["n"], r["pct"]) for r in freq if r["question"] == "brand")
    assert [(s, n, p) for _, s, n, p in brand] == [("A", 5, 50.0), ("B", 2, 20.0), ("C", 2, 20.0), (None, 1, 10.0)]


def test_first_seen_rows_are_table_positions(spark, tiny):
    first = tables.stub_order_first_seen(spark, tiny).where(F.col("question") == "sat")
    assert rows_of(first, "stub_no", "stub", "first_row") == [
        (1, "5", 1), (2, "4", 2), (3, "3", 4), (4, "1", 6), (5, None, 8), (6, "2", 9)]


def test_rating_summary_golden(spark, tiny):
    summary = {r["question"]: r for r in ratings.rating_summary(spark, tiny).collect()}
    assert set(summary) == {"aware", "sat", "nps"}
    want = {"aware": (11, 1.36, 0.48, 100.0, 100.0, None), "sat": (10, 3.6, 1.28, 60.0, 20.0, None),
            "nps": (10, 7.2, 3.19, 50.0, 10.0, 20.0)}
    for q, w in want.items():
        r = summary[q]
        assert (r["base"], r["mean"], r["sd"], r["top2_pct"], r["bottom2_pct"], r["nps"]) == w
    assert summary["sat"]["title"] == "Overall satisfaction"
    assert summary["nps"]["title"] == "Likelihood to recommend"


@pytest.mark.parametrize("values, expect", [
    ([88, 98, 99], (None, None, None, None, None, None)),
    ([1, 2, 3], (3, 2.0, 0.82, 66.7, 66.7, None)),
    (list(range(1, 11)), (10, 5.5, 2.87, 20.0, 20.0, None)),
])
def test_rating_edge_cases(spark, tmp_path, values, expect):
    rows = [(i, v) for i, v in enumerate(values)]
    folder = write_study(spark, str(tmp_path), rows, "record long, q int")
    r = ratings.rating_summary(spark, folder).first()
    assert (r["base"], r["mean"], r["sd"], r["top2_pct"], r["bottom2_pct"], r["nps"]) == expect


def test_observed_bounds_are_truncated(spark, tmp_path):
    folder = write_study(spark, str(tmp_path), [(1, 0.5), (2, 6.5), (3, 10.5)], "record long, q double")
    assert rows_of(ratings.bounds(spark, folder), "lo", "hi") == [(0, 10)]
    assert rows_of(ratings.nps(spark, folder), "nps") == [(-33.3,)]


def test_only_dk_column_has_no_frequency_rows_but_a_table(spark, tmp_path):
    folder = write_study(spark, str(tmp_path), [(1, 99, 1), (2, 99, 2)], "record long, q int, r int")
    freq = tables.frequency_table(spark, folder)
    assert freq.where(F.col("question") == "q").count() == 0
    names = rows_of(tables.report_contents(spark, folder), "table_no", "question")
    assert names == [(1, "q"), (2, "r")]


def test_total_report_writes_three_datasets(spark, tiny):
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    before = set(os.listdir(root))
    out = tables.total_report(spark, tiny)
    assert out.count() > 0
    made = set(os.listdir(root)) - before
    for part in ("total-report-frequencies", "total-report-summary", "total-report-contents"):
        assert any(m.startswith(part) for m in made)


def test_lenient_labels(spark, tmp_path):
    rows = [(1, "1"), (2, "1.7"), (3, "A"), (4, "z"), (5, None)]
    folder = write_study(spark, str(tmp_path), rows, "record long, q string",
                         codebook=[(1, "Q ", "1", "Yes"), (2, None, "a", " Alpha ")])
    got = rows_of(labelled.lenient_stub_labels(spark, folder), "stub_no", "stub")
    assert got == [(1, "Yes"), (2, "Yes"), (3, "Alpha"), (4, "z"), (5, "<No Answer>")]


def test_labelled_total_report_keeps_codes_apart(spark, tmp_path):
    rows = [(1, 1), (2, 2), (3, 99), (4, None)]
    folder = write_study(spark, str(tmp_path), rows, "record long, q int",
                         codebook=[(1, "Q", "1", "Same"), (2, None, "2", "Same"), (3, None, "99", "Don't know")],
                         texts=[("q", "Pick: select one")])
    out = labelled.labelled_total_report(spark, folder)
    assert rows_of(out, "stub_no", "stub", "n") == [(1, "Same", 1), (2, "Same", 1), (3, None, 1)]
    assert {r["title"] for r in out.collect()} == {"Pick"}


def test_large_codebooks_are_joined_not_inlined(spark, tiny, monkeypatch):
    inline = crosstabs.report(spark, tiny, questions=["sat", "aware"], write=False)
    want = rows_of(inline, "question", "stub", "stub_no", "banner_id", "n", "cell")
    from surveytab.operators import codebook
    monkeypatch.setattr(codebook, "MAX_INLINE_LABELS", 2)
    joined = crosstabs.report(spark, tiny, questions=["sat", "aware"], write=False)
    assert rows_of(joined, "question", "stub", "stub_no", "banner_id", "n", "cell") == want
    labels = rows_of(crosstabs.labelled_responses(spark, tiny), "record", "gender", "sat")
    monkeypatch.setattr(codebook, "MAX_INLINE_LABELS", 100_000)
    assert labels == rows_of(crosstabs.labelled_responses(spark, tiny), "record", "gender", "sat")


def test_previews(spark, tiny):
    rows = tables.preview_rows(spark, tiny).collect()
    assert [(r["row_pos"], r["record"]) for r in rows] == [(i, i) for i in range(1, 9)]
    assert rows[0]["sat"] == 5 and rows[7]["sat"] is None
    preview = tables.preview_tables(spark, tiny, tables=2, rows=3).collect()
    # gender has stubs 1, 2 and a missing answer; aware's 99 is a DK code, leaving 1 and 2.
    assert sorted((r["table_no"], r["stub_no"]) for r in preview) == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2)]
    assert {r["question"] for r in preview} == {"gender", "aware"}
