"""Scalar expressions: stub text, parsing, DK tests, rounding, cells, titles and sheet names."""

from __future__ import annotations

from pyspark.sql import functions as F

from surveytab.functions import (
    clean_title,
    dk_test,
    format_cell,
    normalize_code,
    parse_number,
    percent,
    percent_text,
    round_half_even,
    sheet_name,
    stub_text,
    unique_sheet_name,
)
from surveytab.operators.answers import question_columns


def test_format_cell_rounds_the_double_correctly(spark):
    df = spark.createDataFrame([(1, 16), (23, 80), (1, 2000), (3, 2000), (0, 0), (5, 0)], "n long, base long")
    got = [r[0] for r in df.select(format_cell(F.col("n"), F.col("base"))).collect()]
    assert got == ["1 (6.2%)", "23 (28.7%)", "1 (0.1%)", "3 (0.1%)", "0 (0.0%)", "0 (0.0%)"]


def test_round_half_even_matches_scaled_rint(spark):
    df = spark.createDataFrame([(1, 16), (23, 80), (1, 2000), (3, 2000)], "n long, base long")
    got = [r[0] for r in df.select(round_half_even(percent(F.col("n"), F.col("base")), 1)).collect()]
    assert got == [6.2, 28.7, 0.0, 0.2]


def test_percent_text(spark):
    df = spark.createDataFrame([(1, 3, 0), (1, 8, 2), (1, 2, 1), (0, 5, 1)], "n long, base long, d int")
    rows = df.collect()
    got = [spark.createDataFrame([r], df.schema)
           .select(percent_text(round_half_even(percent(F.col("n"), F.col("base")), r["d"]))).first()[0]
           for r in rows]
    assert got == ["33.0%", "12.5%", "50.0%", "0.0%"]


def test_stub_text_of_each_type(spark):
    df = spark.createDataFrame([(1, 4.0, 6.5, float("nan"), " x ")], "i int, d double, e double, n double, s string")
    row = df.select(*[stub_text(F.col(c), df.schema[c].dataType).alias(c) for c in df.columns]).first()
    assert tuple(row) == ("1", "4", "6.5", None, " x ")


def test_parse_number_accepts_decimal_syntax_only(spark):
    values = ["99", "99.0", " 98 ", "-1", "99d", "Don't know", None, "NaN", "1e2", "9_9"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [99.0, 99.0, 98.0, -1.0, None, None, None, None, 100.0, None]


def test_dk_test_keeps_nulls_and_respects_an_empty_list(spark):
    df = spark.createDataFrame([(99.0,), (None,), (3.0,)], "v double")
    assert [r[0] for r in df.select(dk_test(F.col("v"))).collect()] == [True, False, False]
    assert [r[0] for r in df.select(dk_test(F.col("v"), [])).collect()] == [False, False, False]


def test_normalize_code(spark):
    df = spark.createDataFrame([("1.0",), ("1",), ("1.5",), ("Yes",), (" 2 ",)], "c string")
    assert [r[0] for r in df.select(normalize_code(F.col("c"))).collect()] == ["1", "1", "1.5", "Yes", "2"]


def test_clean_title_removes_lower_case_phrases_once(spark):
    texts = ["Gender: Please select one", "Overall satisfaction - please select one",
             "Likelihood to recommend; tick one", None, "   ", "\tThe store was clean\t",
             "Number of visits: select one please select one"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_title(F.col("t"))).collect()]
    assert got == ["Gender: Please", "Overall satisfaction", "Likelihood to recommend", "", "",
                   "The store was clean", "Number of visits"]


def test_clean_title_ignore_case_option(spark):
    df = spark.createDataFrame([("Gender: Please select one",)], "t string")
    assert df.select(clean_title(F.col("t"), ignore_case=True)).first()[0] == "Gender"


def test_sheet_names(spark):
    df = spark.createDataFrame([("Q1: a/b?", 1), ("   ", 2), ("x" * 40, 3)], "q string, p int")
    got = [r[0] for r in df.select(sheet_name(F.col("q"), F.col("p"))).collect()]
    assert got == ["Q1_ a_b_", "Table_2", "x" * 31]


def test_unique_sheet_names_suffix_later_tables(spark):
    df = spark.createDataFrame([("a" * 31, 1, 1), ("A" * 31, 12, 1)], "n string, p int, f int")
    got = [r[0] for r in df.select(unique_sheet_name(F.col("n"), F.col("p"), F.col("f"))).collect()]
    assert got == ["a" * 31, "A" * 28 + "_12"]
    assert len(got[1]) == 31


def test_system_variables_match_case_insensitively(spark):
    df = spark.createDataFrame([(1, "u", "2026-01-01", 3)], "Record long, UUID string, start_date string, q int")
    assert question_columns(df) == ["start_date", "q"]
