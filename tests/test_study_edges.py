"""Studies that used to lose data or stop a report: odd column names, huge numbers, large codebooks."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from conftest import TINY_CODEBOOK, TINY_ROWS, TINY_SCHEMA, write_study
from test_sources import _xlsx
from surveytab.operators import banners, codebook, crosstab
from surveytab.operators import ratings as rating_operators
from surveytab.operators.ratings import possible_ratings
from surveytab.operators.weights import fitted_factors
from surveytab.plans import crosstabs, delivery, labelled, ratings, tables
from surveytab.sources import csv_lines as C
from surveytab.sources.files import reader_name
from surveytab.streaming import jobs as streams


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def tracker(spark, folder, lines):
    header = "record,uuid,source,date,gender,age,sat,nps,brand,comment"
    rows = [("t/a.csv", i + 1, line) for i, line in enumerate([header, *lines])]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{folder}/upload_lines.parquet")
    return folder


def test_a_question_may_start_with_an_underscore(spark, tmp_path):
    folder = write_study(spark, str(tmp_path), [(1, 1, 5), (2, 2, 4), (3, 1, 3)], "record long, _q1 int, _row int",
                         codebook=[(1, "_q1", "1", "Yes"), (2, None, "2", "No")], banners=[(1, "_q1", "Yes")])
    assert rows_of(tables.frequency_table(spark, folder).where("question = '_q1'"), "stub", "n") == [("1", 2), ("2", 1)]
    assert {r.question for r in tables.total_report(spark, folder).collect()} == {"_q1", "_row"}
    assert rows_of(crosstabs.valid_cuts(spark, folder), "banner") == [("Yes",)]
    assert crosstabs.report(spark, folder, ["_row"]).where("banner = 'Yes' and n = 1").count() == 2
    assert labelled.codebook_variables(spark, folder).count() == 1


def test_a_huge_number_does_not_stop_the_ratings(spark, tmp_path):
    rows = [(i, i % 5 + 1, 1e30 if i == 3 else float(i), [1e30, 2.0, 3.5][i % 3]) for i in range(20)]
    folder = write_study(spark, str(tmp_path), rows, "record long, sat int, spend double, odd double")
    assert rows_of(ratings.rating_summary(spark, folder), "question", "base", "mean")[1] == ("sat", 20, 3.0)
    assert rows_of(ratings.bounds(spark, folder), "question", "lo", "hi") == [("odd", 2, None), ("sat", 1, 5)]
    assert tables.total_report(spark, folder).where("question = 'spend'").count() == 20
    plan = ratings.rating_summary(spark, folder, write=False)._jdf.queryExecution().optimizedPlan().toString()
    # The metrics' windows get no more rows of a question than a rating has.
    assert plan.rindex("WindowGroupLimit") > plan.rindex("Window [") > plan.index("Window [")


def test_long_numbers_and_many_quotes_survive_csv(spark, tmp_path):
    comment = 'say "hi", ' * 2500
    quoted = comment.replace('"', '""')
    folder = tracker(spark, str(tmp_path), [f'12345678901234567890,u,s,d,1,30,4,9,b,"{quoted}"', "7,u,s,d,1,30,4,9,b,,,", '8,u,s,d,1,30,4,9,"",x'])
    rows = delivery.scan_csv(spark, folder).collect()
    assert sorted((r.record, r.brand, r.comment) for r in rows if r.comment != "x") == [("12345678901234567890", "b", comment)]
    assert [r.brand for r in rows if r.comment == "x"] == [None]
    _, bad = C.scan_csv_lines(spark.read.parquet(f"{folder}/upload_lines.parquet"))
    assert rows_of(bad, "line_no", "reason") == [(3, "field_count")]


def test_csv_reports(spark, tmp_path):
    folder = tracker(spark, str(tmp_path), [f"{i},u{i},s,d,{i % 2 + 1},{30 + i % 2},{i % 3 + 1},{i % 3 * 5},b," for i in range(6)])
    write_study(spark, folder, [(1,)], "record long", codebook=[(1, "gender", "1", "Man")], banners=[(4, "gender", "Man"), (5, "wave", "1")])
    report = rows_of(delivery.csv_total_report(spark, folder).where("question in ('age', 'sat')"), "question", "stub_no", "stub", "n", "pct")
    assert report == [("age", 1, "30", 3, 50.0), ("age", 2, "31", 3, 50.0), ("sat", 1, "1", 2, 33.3), ("sat", 2, "2", 2, 33.3), ("sat", 3, "3", 2, 33.3)]
    summary = rows_of(delivery.csv_rating_summary(spark, folder), "question", "base", "mean", "top2_pct", "nps")
    assert summary == [("nps", 6, 5.0, 33.3, -33.3), ("sat", 6, 2.0, 66.7, None)]
    cells = rows_of(delivery.csv_banner_report(spark, folder, ["sat"]), "stub", "banner_id", "cell")
    assert cells == [(s, b, c) for s in "123" for b, c in ((0, "2 (33.3%)"), (4, "1 (33.3%)"))]


def test_large_codebooks_label_datasets_and_streams(spark, tiny, tmp_path, monkeypatch):
    want = rows_of(crosstabs.counts(spark, tiny, ["sat"]), "stub", "banner_id", "n")
    monkeypatch.setattr(codebook, "MAX_INLINE_LABELS", 2)
    assert labelled.scan_labelled(spark, tiny).count() > 10
    assert labelled.labelled_total_report(spark, tiny).where("stub = 'Very good'").count() == 1
    counts = streams.streaming_banner_counts(spark, tiny, root=str(tmp_path), questions=["sat"])
    assert rows_of(counts, "stub", "banner_id", "n") == want


def test_labelled_contents_list_the_summary(spark, tiny):
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    before = set(os.listdir(root))
    labelled.labelled_total_report(spark, tiny)
    made = next(d for d in set(os.listdir(root)) - before if d.startswith("labelled-total-report-contents"))
    assert "Mean_Top2_Bottom2_Summary" in {r.table_name for r in spark.read.parquet(f"{root}/{made}").collect()}


def test_a_long_answer_keeps_its_stub(spark, tmp_path):
    folder = write_study(spark, str(tmp_path), [(1, "9" * 20), (2, "1.0")], "record long, q string", codebook=[(1, "q", "1", "Yes")])
    assert rows_of(labelled.lenient_stub_labels(spark, folder), "stub_no", "stub") == [(1, "9" * 20), (2, "Yes")]


def test_values_of_the_wrong_type_are_quarantined(spark, tmp_path):
    folder = tracker(spark, str(tmp_path / "in"), ["1,u,s,d,1,30,4,9,b,", "x1,u,s,d,1,30,4,9,b,", "2,u,s,d,1,old,4,9,b,"])
    out = streams.csv_wave_ingest(spark, folder, root=str(tmp_path / "out"))
    assert rows_of(out, "record", "comment") == [(1, None)]
    assert rows_of(spark.read.parquet(str(tmp_path / "out/quarantine")), "line_no", "reason") == [(3, "value_type"), (4, "value_type")]


def test_unreadable_stream_output_is_an_error(spark, tmp_path):
    (tmp_path / "output/epoch=000000000000").mkdir(parents=True)
    (tmp_path / "output/epoch=000000000000/part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception, match="Parquet|FAILED_READ_FILE|parquet"):
        streams.latest(spark, str(tmp_path / "output"), ["id"], spark.range(1).schema).collect()


def test_statistics_package_files_are_refused_by_name():
    with pytest.raises(ValueError, match="not decoded"):
        reader_name("wave.SAV")


def test_wide_table_keeps_cuts_of_one_name_apart(spark, tmp_path):
    folder = write_study(spark, str(tmp_path), [(1, 1, 1), (2, 2, 1), (3, 1, 2)], "record long, a int, b int",
                         banners=[(1, "a", "1"), (2, "b", "1"), (3, "b", "9")])
    assert rows_of(crosstabs.wide_report(spark, folder, ["a"]), "stub", "banner_ids", "banners", "cells") == [
        ("1", [0, 1, 2, 3], ["Total", "1", "1", "9"], ["2 (66.7%)", "2 (100.0%)", "1 (50.0%)", "0 (0.0%)"]),
        ("2", [0, 1, 2, 3], ["Total", "1", "1", "9"], ["1 (33.3%)", "0 (0.0%)", "1 (50.0%)", "0 (0.0%)"])]


def test_full_width_report_crosses_every_question(spark, tiny):
    full = crosstabs.report_all_questions(spark, tiny)
    part = crosstabs.report(spark, tiny, ["sat"])
    columns = ["stub", "stub_no", "banner_id", "n", "base", "cell"]
    assert rows_of(full.where("question = 'sat'"), *columns) == rows_of(part, *columns)
    assert {r.question for r in full.select("question").collect()} == {"gender", "aware", "sat", "nps", "age", "brand"}


@pytest.mark.parametrize("group", [[], ["wave"]])
def test_a_free_text_question_is_spread_over_tasks(spark, group):
    answers = spark.range(5000).select(F.lit(1).alias("wave"), F.sha1(F.col("id").cast("string")).alias("comment"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        counts = crosstab.with_stub_order(crosstab.count_by_cut(answers, ["comment"], [], {}, group), answers, ["comment"], group)
        rows = crosstab.with_wide_bases(counts, [], group).select(F.spark_partition_id().alias("task"), F.col("cuts")[0]["base"].alias("base"))
        tasks = rows.groupBy("task", "base").count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r["base"] for r in tasks} == {5000} and sum(r["count"] for r in tasks) == 5000
    assert max(r["count"] for r in tasks) < 1000


def test_waves_have_their_own_stubs_and_bases(spark, tmp_path):
    rows = [(1, 1, 5, 1), (2, 1, 4, 2), (3, 2, 5, 1), (4, None, 3, 1)]
    folder = write_study(spark, str(tmp_path), rows, "record long, wave int, sat int, g int", banners=[(1, "g", "2")])
    got = rows_of(crosstabs.report_by_wave(spark, folder, ["sat"]), "wave", "stub", "stub_no", "banner_id", "n", "base")
    assert got == sorted([(1, "4", 1, 0, 1, 2), (1, "4", 1, 1, 1, 1), (1, "5", 2, 0, 1, 2), (1, "5", 2, 1, 0, 1), (2, "5", 1, 0, 1, 1),
                          (2, "5", 1, 1, 0, 0), (None, "3", 1, 0, 1, 1), (None, "3", 1, 1, 0, 0)], key=repr)


def test_differences_between_cuts(spark, tmp_path):
    rows = [(i, 1 if i < 100 else 2, 1 if i % 100 < (60 if i < 100 else 40) else 2) for i in range(200)]
    folder = write_study(spark, str(tmp_path), rows, "record long, g int, q int", banners=[(1, "g", "1"), (2, "g", "2"), (3, "q", "1")])
    r = crosstabs.significance(spark, folder, ["q"]).where("stub = '1'").collect()
    assert [(x.banner_id, x.other_id, x.pct, x.other_pct, x.significant) for x in r] == [(1, 2, 60.0, 40.0, True)]
    assert r[0].z == pytest.approx(0.2 / (0.25 * 0.02) ** 0.5)


def test_declared_scales_and_codes(spark, tmp_path):
    folder = write_study(spark, str(tmp_path), [(1, 2, 88), (2, 3, -1), (3, 99, 30), (4, 4, 98)], "record long, sat int, age int")
    r = ratings.declared_summary(spark, folder, {"sat": (1, 5)}, {"sat": [99]}).first()
    assert (r.base, r.mean, r.top2_pct, r.bottom2_pct, r.nps) == (3, 3.0, 33.3, 33.3, None)
    report = tables.total_report(spark, folder, dk_codes={"age": [-1], "sat": [99]})
    assert rows_of(report.where("question = 'age'"), "stub", "base") == [("30", 3), ("88", 3), ("98", 3)]


def test_latest_interview_is_taken_whole(spark, tmp_path):
    rows = [(1, "2026-01-02", 5), (1, "2026-01-03", None), (1, "2026-01-01", 4), (2, "2026-01-01", 1), (2, "2026-01-01", 2)]
    folder = write_study(spark, str(tmp_path), rows, "record long, date string, sat int")
    assert rows_of(tables.latest_interviews(spark, folder), "record", "n_received", "date", "sat") == [
        (1, 3, "2026-01-03", None), (2, 2, "2026-01-01", 2)]


def test_percentages_as_numbers_and_text(spark, tiny):
    texts = rows_of(tables.frequency_percent_text(spark, tiny).where("question = 'sat' and stub = '5'"), "n", "pct_text")
    decimals = rows_of(tables.frequency_decimals(spark, tiny).where("question = 'sat' and stub = '5'"), "decimals", "n", "pct")
    assert texts == [(3, "27.3%")] and decimals == [(0, 3, 27.0), (2, 3, 27.27)]


def test_weights_meet_the_targets():
    cells = {(1, 1): 30, (1, 2): 10, (2, 1): 20, (2, 2): 40}
    factors = fitted_factors(cells, {"g": {1: 50, 2: 45, 3: 5}, "r": {1: 70, 2: 30}})
    weighted = {cell: n * factors["g"][cell[0]] * factors["r"][cell[1]] for cell, n in cells.items()}
    assert sum(weighted.values()) == pytest.approx(100)
    assert weighted[1, 1] + weighted[1, 2] == pytest.approx(100 * 50 / 95) and weighted[1, 1] + weighted[2, 1] == pytest.approx(70)
    with pytest.raises(ValueError, match="together"):
        fitted_factors({(1, 1): 5, (2, 2): 5}, {"g": {1: 50, 2: 50}, "r": {1: 20, 2: 80}})


def test_weighted_report(spark, tmp_path):
    rows = [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 2, 1), (5, None, 2)]
    folder = write_study(spark, str(tmp_path), rows, "record long, g int, q int", banners=[(7, "g", "2")])
    got = rows_of(crosstabs.weighted_report(spark, folder, {"g": {1: 50.0, 2: 50.0}}, ["q"]), "stub", "banner_id", "n", "base", "weighted_n", "pct")
    third = 2 / 3
    assert [x[:4] for x in got] == [("1", 0, 3, 5), ("1", 7, 1, 1), ("2", 0, 2, 5), ("2", 7, 0, 1)]
    assert [x[4] for x in got] == pytest.approx([2 * third + 2, 2, third + 1, 0])
    assert [x[5] for x in got] == pytest.approx([200 / 3, 100, 100 / 3, 0])


def test_codebooks_that_differ_between_deliveries(spark, tmp_path):
    def book(labels):
        return _xlsx({"Val labels": [["Val labels"], ["Variable", "Value", "Label"], *labels]})

    first = [("waves/a.xlsx", book([["g", 1, "Man"], [None, 2, "Woman"]])), ("waves/b.xlsx", book([["g", "1.0", "Male"], [None, 3, "x"]]))]
    again = [("waves/a.xlsx", book([["g", 1, "Man"], [None, 2, None]]))]
    for name, files in (("workbook_files", first), ("revised_workbooks", again)):
        spark.createDataFrame(files, "file_name string, content binary").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rows_of(delivery.codebook_drift(spark, str(tmp_path)), "code", "label", "n_files", "first_file") == sorted([
        ("1", "Male", 1, "waves/b.xlsx"), ("1", "Man", 2, "waves/a.xlsx"), ("2", "Woman", 1, "waves/a.xlsx"), ("2", None, 1, "waves/a.xlsx")], key=repr)


def test_the_last_delivery_of_an_interview_wins(spark, tmp_path):
    header = ["record", "uuid", "date", "gender", "region", "aware", "sat", "nps", "member", "brand", "comment"]

    def book(*rows):
        return _xlsx({"Raw Data": [header, *rows]})

    when = datetime.datetime(2026, 3, 1)
    spark.createDataFrame([("waves/a.xlsx", book([1, "u1", "d", 1, 1, 1, 5], [2, "u2", "d", 1]))], "file_name string, content binary").write.parquet(
        str(tmp_path / "workbook_files.parquet"))
    again = [("waves/a.xlsx", when, book([1, "u1", "e", 2], [None, "lost"])), ("waves/0.xlsx", when + datetime.timedelta(1), book([1, "u1", "f", 3], [1, "u1", "g", 4]))]
    spark.createDataFrame(again, "file_name string, delivered timestamp, content binary").write.parquet(str(tmp_path / "revised_workbooks.parquet"))
    assert rows_of(delivery.workbook_corrections(spark, str(tmp_path)), "record", "n_versions", "file_name", "date", "gender", "sat") == [
        (1, 4, "waves/0.xlsx", "g", 4.0, None), (2, 1, "waves/a.xlsx", "d", 1.0, None)]


def test_significance_where_two_cuts_are_empty(spark, tmp_path):
    folder = write_study(spark, str(tmp_path / "a study"), TINY_ROWS, TINY_SCHEMA, TINY_CODEBOOK,
                         [(1, "gender", "Male"), (2, "gender", "Nobody"), (3, "gender", "No one"), (4, "gender", "Female")])
    found = crosstabs.significance(spark, folder, ["sat"]).collect()
    tested = {(r.banner_id, r.other_id) for r in found if r.z is not None}
    assert tested == {(1, 4)} and {(r.pct, r.other_pct) for r in found if (r.banner_id, r.other_id) == (2, 3)} == {(None, None)}
    # The folder's name has a space.
    assert [r.record for r in tables.preview_rows(spark, folder, 3).orderBy("row_pos").collect()] == [1, 2, 3]


def test_slices_of_a_sheet_fill_down_like_the_whole(spark):
    rows = [(f, i, "v%d" % i if i % 7 == 3 else None, str(i), "x") for f in ("a", "b", None) for i in range(1, 60) if f != "b" or i > 30]
    sheet = spark.createDataFrame(rows, "file string, row_no long, variable string, code string, label string").where("file is not null")
    for size in (1, 4, 1000):
        found = {(r.file, r.row_no): r.variable for r in codebook.filled_down(sheet, ["file"], size).collect()}
        last = {}
        for file, i, variable, *_ in rows:
            if file:
                last[file] = variable or last.get(file)
                assert found[file, i] == last[file]


def test_many_cuts_give_the_same_cells_as_few(spark, tmp_path):
    rows = [(i, i % 3 + 1, i % 5 + 1, i % 400, None if i % 11 == 0 else "B") for i in range(2000)]
    wanted = [(1, "gender", "Male"), (2, "outlet", "7"), (3, "brand", "B"), (4, "outlet", "nobody"), (5, "outlet", "399"), (6, "gender", "Total")]
    few, many = (write_study(spark, str(tmp_path / name), rows, "record long, gender int, sat int, outlet int, brand string", TINY_CODEBOOK, cuts)
                 for name, cuts in (("few", wanted), ("many", wanted + [(i, "outlet", str(i)) for i in range(10, 20_010)])))
    cells = ("question", "stub", "stub_no", "banner_id", "banner", "n", "base", "pct", "cell")
    report = crosstabs.report(spark, many, ["sat", "brand"])
    assert report.count() == 6 * 20_007
    assert rows_of(report.where("banner_id < 10"), *cells) == rows_of(crosstabs.report(spark, few, ["sat", "brand"]), *cells)
    members = crosstabs.membership(spark, many)
    assert rows_of(members.where("banner_id < 10"), "record", "banner_id") == rows_of(crosstabs.membership(spark, few), "record", "banner_id")
    grid = crosstabs.grid(spark, many, ["sat"])
    assert rows_of(grid.where("banner_id < 10"), *grid.columns) == rows_of(crosstabs.grid(spark, few, ["sat"]), *grid.columns)


def test_long_cut_lists_give_the_same_further_tables(spark, tmp_path, monkeypatch):
    rows = [(i, i % 3 + 1 if i % 13 else None, i % 5 + 1 if i % 7 else None, i % 4, i % 50) for i in range(300)]
    cuts = [(1, "gender", "Male"), (2, "area", "1"), (3, "area", "2"), (4, "gender", "Nobody"), (5, "area", "2"), (6, "gone", "1"), (7, "gender", "Female")]
    folder = write_study(spark, str(tmp_path), rows, "record long, gender int, sat int, area int, age int", TINY_CODEBOOK, cuts)

    def found():
        weighted = crosstabs.weighted_report(spark, folder, {"gender": {1: 40.0, 2: 60.0}}, ["sat"])
        jobs = [weighted, crosstabs.wide_report(spark, folder, ["sat", "area"]), crosstabs.significance(spark, folder, ["sat"]),
                crosstabs.invalid_cuts(spark, folder), crosstabs.cells(spark, folder, ["sat"]), ratings.by_banner(spark, folder),
                streams.streaming_banner_counts(spark, folder, questions=["sat"])]
        return [(df.dtypes, sorted(([round(v, 9) if isinstance(v, float) else v for v in r] for r in df.collect()), key=repr)) for df in jobs]

    side_by_side = found()
    assert all(rows for _, rows in side_by_side)
    for module in (banners, crosstab, rating_operators, streams):
        monkeypatch.setattr(module, "MAX_CUTS_AS_COLUMNS", 2)
    for joined, few in zip(found(), side_by_side, strict=True):
        assert joined == few


def test_only_columns_with_few_values_may_be_ratings(spark):
    df = spark.range(5000).selectExpr("id", "cast(id % 11 as int) eleven", "id % 12 twelve", "id % 2 two", "double('NaN') none", "cast(id as string) text", "id % 40 + 0.5 forty")
    possible = possible_ratings(df, ["id", "eleven", "twelve", "two", "none", "forty"])
    assert {"eleven", "two"} <= set(possible) and not {"id", "forty"} & set(possible)


def test_preview_shows_the_first_rows_of_each_table(spark, tiny, tmp_path):
    whole = tables.total_report(spark, tiny).where("table_no <= 3 and stub_no <= 2")
    columns = ("table_no", "question", "title", "stub_no", "stub", "n", "pct")
    assert rows_of(tables.preview_tables(spark, tiny, 3, 2), *columns) == rows_of(whole, *columns)
