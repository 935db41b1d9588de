"""Readers: CSV line tables, workbooks decoded on executors, labelled datasets."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveytab.plans import delivery, labelled
from surveytab.sources import csv_lines as C
from surveytab.sources import labelled as L
from surveytab.sources import workbook as W

HEADER = "record,uuid,source,date,gender,age,sat,nps,brand,comment"


def lines_frame(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_csv_parsing_quotes_tokens_and_types(spark):
    # Made-up tracker lines, including malformed ones, for the test.
    files = {
        "t/a.csv": [HEADER,
                    '1,u1,web,2026-01-01 10:00:00,1.0,30,4,9,"Brand ""Z""","a, b"',
                    "2,u2,web,2026-01-02 10:00:00,2,NA,99,#N/A,Brand A,",
                    '3,u3,web,2026-01-03,1,40,5,10,"unclosed,x',
                    "4,u4,web,2026-01-04,1,41,5",
                    ""],
        "t/b.CSV": [HEADER, "5,u5,panel,2026-01-05 00:00:00,n/a,-1,3.5,0,None,  spaced  "],
        "t/c.txt": [HEADER, "6,u6,x,d,1,1,1,1,b,c"],
    }
    rows, quarantine = C.scan_csv_lines(lines_frame(spark, files))
    got = {r["line_no"] if r["file_name"] == "t/a.csv" else r["file_name"]: r.asDict() for r in rows.collect()}
    assert set(got) == {2, 3, "t/b.CSV"}
    assert got[2]["brand"] == 'Brand "Z"' and got[2]["comment"] == "a, b"
    assert got[3]["age"] is None and got[3]["nps"] is None and got[3]["comment"] is None
    assert got["t/b.CSV"]["comment"] == "  spaced  " and got["t/b.CSV"]["gender"] is None
    types = {f.name: f.dataType for f in rows.schema.fields}
    assert types["record"] == T.LongType() and types["gender"] == T.DoubleType()
    assert types["sat"] == T.DoubleType() and types["nps"] == T.LongType() and types["date"] == T.StringType()
    bad = sorted((r["line_no"], r["reason"]) for r in quarantine.collect())
    assert bad == [(4, "unclosed_quote"), (5, "field_count")]


def test_repeated_lines_count_once(spark):
    files = {"t/a.csv": [HEADER, "1,u,s,d,1,2,3,4,b,c"]}
    df = lines_frame(spark, files)
    rows, _ = C.scan_csv_lines(df.unionByName(df))
    assert rows.count() == 1


def _xlsx(sheets: dict[str, list[list]]) -> bytes:
    """Build a minimal workbook with inline strings, numbers and booleans."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, bool):
            return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheet_tags, rels = [], []
        for i, (name, rows) in enumerate(sheets.items(), start=1):
            sheet_tags.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                        f'relationships/worksheet" Target="worksheets/sheet{i}.xml"/>')
            body = "".join(
                f'<row r="{r}">' + "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(vals)) + "</row>"
                for r, vals in enumerate(rows, start=1))
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rns}><sheets>{''.join(sheet_tags)}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(rels) + "</Relationships>")
    return buf.getvalue()


def test_workbook_decoding_and_quarantine(spark, tmp_path):
    raw = [["record", "uuid", "date", "gender", "region", "aware", "sat", "nps", "member", "brand", "comment"],
           [1, "u1", "2026-01-01", 1, 2, 1, "4", 10, True, 99, "ok"],
           [None] * 11,
           [2, "u2", "2026-01-02", 2, None, 2, 5, 0, "No", "Brand A", None]]
    labels = [["Val labels"], ["Variable", "Value", "Label"], ["gender", 1, "Man"], [None, 2, "Woman"],
              [], ["sat", 4, "Good"]]
    good = _xlsx({"Raw Data": raw, "Val labels": labels})
    banners = _xlsx({"Banners": [["Banners"], ["var labels", "Val labels", "Notes"], ["gender", "Man", "x"],
                                 ["gender", "Woman"], [None, "Nobody"]]})
    # Made-up delivery: one good wave file, one truncated file and the banner file.
    files = [("waves/w1.xlsx", good), ("waves/w2_resent.xlsx", good[:100]), ("banners/banner_cuts.xlsx", banners)]
    df = spark.createDataFrame(files, "file_name string, content binary")
    df.write.parquet(os.path.join(str(tmp_path), "workbook_files.parquet"))
    folder = str(tmp_path)
    cells = W.workbook_cells(df)
    assert [r["file_name"] for r in W.quarantine(cells).collect()] == ["waves/w2_resent.xlsx"]
    ingested = {r["row_no"]: r.asDict() for r in delivery.workbook_ingest(spark, folder).collect()}
    assert set(ingested) == {2, 4}
    assert ingested[2]["member"] == "true" and ingested[2]["brand"] == "99" and ingested[2]["sat"] == 4.0
    assert ingested[4]["region"] is None and ingested[4]["record"] == 2
    codebook = sorted((r["row_no"], r["variable"], r["code"], r["label"])
                      for r in delivery.load_codebook(spark, folder).collect())
    assert codebook == [(1, "gender", "1", "Man"), (2, None, "2", "Woman"), (3, None, None, None),
                        (4, "sat", "4", "Good")]
    cuts = sorted(tuple(r) for r in delivery.load_banners(spark, folder).collect())
    assert cuts == [(1, "gender", "Man"), (2, "gender", "Woman"), (3, None, "Nobody")]
    report = delivery.workbook_banner_report(spark, folder, questions=["sat"])
    got = sorted((r["stub"], r["banner"], r["n"]) for r in report.collect())
    assert got == [("5", "Man", 0), ("5", "Total", 1), ("5", "Woman", 1),
                   ("Good", "Man", 1), ("Good", "Total", 1), ("Good", "Woman", 0)]


@pytest.mark.parametrize("most", [2, 1])
def test_labelled_dataset_round_trip(spark, tmp_path, most):
    """Two labels, which fit the schema or, with a limit of one, lie beside the data."""
    df = spark.createDataFrame([(1, 2), (2, None)], "record long, q int")
    labels = spark.createDataFrame([("q", "1", "Yes"), ("q", "2", ""), ("gone", "1", "x")], "variable string, code string, label string")
    path = L.write_labelled(df, str(tmp_path / "labelled"), {"q": "Question text", "record": None}, labels, most)
    assert (tmp_path / "labelled.labels").exists() == (most == 1)
    back, texts, codebook = L.scan_labelled(spark, path)
    assert texts == {"q": "Question text", "record": None}
    assert sorted(tuple(r) for r in codebook.collect()) == [("q", "1", "Yes"), ("q", "2", "")]
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_scan_labelled_job_lists_labels(spark, tiny):
    got = labelled.scan_labelled(spark, tiny).collect()
    kinds = {(r["kind"], r["variable"]) for r in got}
    assert ("variable", "sat") in kinds and ("value", "gender") in kinds
    assert ("value", "ghost") not in kinds


def test_scan_auto(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([("a.CSV", 1, "x"), ("b.txt", 1, "y")], "file_name string, line_no long, line string") \
        .write.parquet(os.path.join(folder, "upload_lines.parquet"))
    spark.createDataFrame([("c.xlsx", b"1"), ("d.sav", b"2"), ("e.XLS", b"3")], "file_name string, content binary") \
        .write.parquet(os.path.join(folder, "workbook_files.parquet"))
    got = dict((r["file_name"], r["reader"]) for r in delivery.scan_auto(spark, folder).collect())
    assert got == {"a.CSV": "csv", "b.txt": "unsupported", "c.xlsx": "workbook", "d.sav": "labelled",
                   "e.XLS": "workbook"}


def test_csv_files_read_like_delivered_lines(spark, tmp_path):
    from surveytab.sources import files
    # Made-up tracker file with quoting, missing-value tokens and one malformed line.
    text = "\n".join([HEADER, '1,u1,web,2026-01-01,1.0,30,4,9,"Brand ""Z""","a, b"',
                      "2,u2,web,2026-01-02,2,NA,99,#N/A,Brand A,", "3,u3,web,2026-01-03,1,41,5"]) + "\n"
    path = tmp_path / "t.csv"
    path.write_text(text)
    rows, malformed = files.read_csv_files(spark, str(path))
    got = {r["record"]: r.asDict() for r in rows.collect()}
    assert set(got) == {1, 2}
    assert got[1]["brand"] == 'Brand "Z"' and got[1]["comment"] == "a, b" and got[1]["gender"] == 1.0
    assert got[2]["age"] is None and got[2]["nps"] is None and got[2]["comment"] is None
    assert dict((f.name, f.dataType) for f in rows.schema.fields)["age"] == T.LongType()
    assert malformed.count() == 1


def test_scan_path_dispatches_by_extension(spark, tmp_path):
    import pytest
    from surveytab.sources import files
    book = _xlsx({"Raw Data": [["record", "sat"], [1, 4], [2, "5"]], "Other": [["x"], [1]]})
    path = tmp_path / "wave.xlsx"
    path.write_bytes(book)
    rows = files.scan_path(spark, str(path))
    assert sorted((r["row_no"], r["record"], r["sat"]) for r in rows.collect()) == [(2, "1", "4"), (3, "2", "5")]
    with pytest.raises(ValueError):
        files.scan_path(spark, str(tmp_path / "notes.txt"))
    with pytest.raises(ValueError):
        files.scan_path(spark, str(tmp_path / "old.xls"))


def test_columns_are_found_by_each_files_header(spark, tmp_path):
    """Made-up deliveries with other column orders, an added column, a dotted and a repeated name."""
    first, second = ["record,q.1,age", "1,5,30"], ["﻿Age,record,new,new,", '31,2,"x, ""y""",z,w', "32,3,x,z"]
    rows, bad = C.scan_csv_lines(lines_frame(spark, {"a.csv": first, "b.csv": second, "c.csv": []}))
    assert rows.columns == ["file_name", "line_no", "record", "q.1", "age", "new", "new.1", "Unnamed: 4"]
    assert [tuple(r)[2:] for r in rows.orderBy("record").collect()] == [
        (1, 5, 30, None, None, None), (2, None, 31, 'x, "y"', "z", "w")]
    assert [tuple(r)[:3] for r in bad.collect()] == [("b.csv", 3, "field_count")]

    folder = tmp_path / "csv files"
    folder.mkdir()
    for name, lines in (("a.csv", first), ("b.csv", second)):
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    from surveytab.sources import files
    rows, bad = files.read_csv_files(spark, str(folder))
    assert [tuple(r)[1:] for r in rows.orderBy("record").collect()] == [
        (1, 5, 30, None, None, None), (2, None, 31, 'x, "y"', "z", "w")]
    assert [r.reason for r in bad.collect()] == ["field_count"]


def test_commas_between_quotes_within_a_field_do_not_split_it(spark):
    lines = {"a.csv": ["a,b", '5" x, 7" y,1', ",", '"",""', '"' + "a,b" * 50_000 + '",2', '""' * 20_000 + ",3"]}
    rows, bad = C.scan_csv_lines(lines_frame(spark, lines))
    got = {r.line_no: (r.a, r.b) for r in rows.collect()}
    assert got[2] == ('5" x, 7" y', 1) and got[3] == got[4] == (None, None) and bad.isEmpty()
    assert got[5] == ("a,b" * 50_000, 2) and got[6] == ('"' * 19_999, 3)


def test_a_million_labels_survive_the_round_trip(spark, tmp_path):
    n = 1_000_000
    labels = spark.range(n).select(F.lit("q").alias("variable"), F.col("id").cast("string").alias("code"), F.concat(F.lit("label "), "id").alias("label"))
    path = L.write_labelled(spark.range(3).select(F.col("id").alias("q")), str(tmp_path / "big"), {"q": "Which one?"}, labels)
    back, texts, codebook = L.scan_labelled(spark, path)
    assert texts == {"q": "Which one?"} and back.count() == 3
    assert codebook.distinct().count() == n and codebook.exceptAll(labels).isEmpty()


def test_batches_of_a_sheet_wait_until_the_workbook_is_read(monkeypatch):
    monkeypatch.setattr(W, "_BATCH_ROWS", 2)
    book = _xlsx({"Data": [["a", "b", "a"], [1, "x", 9], [None, None, None], ["2", True, None], [3.5, 7, None]]})
    read = [row for batch in W._spooled(W._rows(book, "Data", [("a", False), ("b", True), ("c", True)], 1)) for row in batch]
    assert read == [(2, 1.0, "x", None), (4, 2.0, "true", None), (5, 3.5, "7", None)]

    def broken():
        yield from [(1,), (2,), (3,)]
        raise ValueError("made up for the test")

    seen = []
    with pytest.raises(ValueError):
        seen.extend(W._spooled(broken()))
    assert seen == []


def test_workbooks_with_different_headers(spark):
    books = [("a.xlsx", _xlsx({"One": [["x", "y"], [1, "p"]], "Two": [["z"], [5]]})), ("b.xlsx", _xlsx({"One": [["y", "w"], ["q", 2]]})), ("c.xlsx", b"PK")]
    from surveytab.sources.files import first_sheet_rows
    rows = first_sheet_rows(spark.createDataFrame(books, "file_name string, content binary"))
    assert rows.columns == ["file_name", "row_no", "x", "y", "w"]
    assert sorted(map(tuple, rows.collect())) == [("a.xlsx", 2, "1", "p", None), ("b.xlsx", 2, None, "q", "2")]


def test_files_of_a_report_follow_the_size_of_its_tables(spark, tmp_path):
    from surveytab.sources.sinks import write_report
    rows = spark.range(0, 200_000, numPartitions=16).select(
        F.when(F.col("id") % 1000 > 0, F.lit("large")).otherwise(F.concat(F.lit("t"), (F.col("id") / 1000 % 20).cast("int"))).alias("table_name"),
        F.sha2(F.col("id").cast("string"), 256).alias("cell"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_report(rows, str(tmp_path / "report"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {p.name: len([*p.glob("*.parquet")]) for p in (tmp_path / "report").iterdir() if p.is_dir()}
    # Only small tables that share a shuffle partition with the large one are split with it.
    assert files.pop("table_name=large") > 4 and len(files) == 20 and sum(n > 1 for n in files.values()) < 10
