"""Jobs against their DuckDB reference SQL on the sf0.01 study tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from surveytab.plans import crosstabs, delivery, labelled, ratings, tables
from surveytab.plans.oracle import ORACLE_SQL, RESPONSE_QUESTIONS, stub_order_sql

JOBS = {
    "clean_titles": tables.clean_titles,
    "question_titles": tables.question_titles,
    "tabulated_variables": tables.tabulated_variables,
    "dataset_shape": tables.dataset_shape,
    "detect_ratings": ratings.detection,
    "rating_moments": ratings.moments,
    "scale_bounds": ratings.bounds,
    "top2_box": ratings.top2,
    "bottom2_box": ratings.bottom2,
    "nps_score": ratings.nps,
    "rating_answers": ratings.answers,
    "rating_summary": ratings.rating_summary,
    "dk_share_by_question": tables.dk_share,
    "frequency_by_wave": tables.frequency_by_wave,
    "codebook_ffill": labelled.codebook_ffill,
    "codebook_last_wins": labelled.codebook_last_wins,
    "codebook_variables": labelled.codebook_variables,
    "valid_banners": crosstabs.valid_cuts,
    "total_counts": crosstabs.total_counts,
    "banner_counts": crosstabs.counts,
    "banner_grid": crosstabs.grid,
    "column_bases": crosstabs.bases,
    "percent_of_base": crosstabs.percentages,
    "banner_cells": crosstabs.cells,
    "banner_membership": crosstabs.membership,
    "banner_subgroup": crosstabs.subgroup,
    "stub_order_sorted": crosstabs.stub_order,
    "rating_summary_by_wave": ratings.by_wave,
    "outlet_rating_summary": ratings.by_outlet,
    "rating_summary_by_banner": ratings.by_banner,
    "apply_value_labels": crosstabs.labelled_responses,
    "unlabelled_codes": crosstabs.unlabelled_codes,
    "invalid_banners": crosstabs.invalid_cuts,
    "variable_label_sets": labelled.label_sets,
    "codebook_issues": labelled.codebook_issues,
    "long_answers": tables.long_form,
    "exclude_dk_answers": tables.answers_in_base,
    "banner_report": crosstabs.report,
    "scan_auto": delivery.scan_auto,
    "report_table_names": tables.report_table_names,
    "report_contents": tables.report_contents,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ["responses", "codebook_rows", "banner_rows", "question_texts", "upload_lines", "workbook_files"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


def test_every_reference_statement_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    df = JOBS[name](spark, sf001)
    rel = duck.sql(ORACLE_SQL[name])
    assert df.columns == rel.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert got == want


def test_full_width_stub_order_matches_reference_sql(spark, sf001, duck):
    questions = tuple(q for q, _ in RESPONSE_QUESTIONS)
    got = sorted(tuple(r) for r in crosstabs.stub_order(spark, sf001, questions=list(questions)).collect())
    want = sorted(duck.sql(stub_order_sql(questions)).fetchall())
    assert got == want
