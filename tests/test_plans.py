"""Plan shapes that matter at scale: one scan, no Python in the hot path, pushdown and pruning."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from surveytab.operators import crosstab as X
from surveytab.operators.answers import answer_histogram, long_answers
from surveytab.operators.ratings import value_histogram
from surveytab.plans import crosstabs
from surveytab.plans.study import Study


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet", plan))


def test_grid_reads_responses_once_whatever_the_width(spark, sf001):
    s = Study(spark, sf001)
    narrow = X.grid_from_wide(X.count_by_cut(s.responses, ["sat"], s.cuts[:2], s.maps), s.cuts[:2])
    wide = X.grid_from_wide(X.count_by_cut(s.responses, s.questions, s.cuts, s.maps), s.cuts)
    assert _scans(_plan(narrow)) == 1
    assert _scans(_plan(wide)) == 1


def test_no_python_evaluation_in_reports(spark, sf001):
    s = Study(spark, sf001)
    grid = X.count_by_cut(s.responses, s.questions, s.cuts, s.maps)
    hist = answer_histogram(s.responses, s.questions)
    for df in (grid, hist):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_columns_are_pruned_at_the_scan(spark, sf001):
    s = Study(spark, sf001)
    grid = X.count_by_cut(s.responses, ["sat"], [c for c in s.cuts if c.variable == "gender"], s.maps)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", grid._jdf.queryExecution().executedPlan().toString()
                       .replace("\n", " "))
    plan = _plan(grid)
    assert "comment" not in plan.split("ReadSchema")[-1]
    assert schema is None or "comment" not in schema.group(1)


def test_subgroup_filter_is_pushed_to_parquet(spark, sf001):
    plan = _plan(crosstabs.subgroup(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(segment,Retail)" in plan


def test_a_spread_table_is_read_only_where_it_is_used(spark, tmp_path):
    folder = str(tmp_path)
    spark.range(50).selectExpr("id AS record", "CAST(id % 5 AS INT) AS sat", "'long text' AS comment").coalesce(1).write.parquet(
        f"{folder}/responses.parquet")
    counts = value_histogram(Study(spark, folder).responses, ["sat"])
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    read = plan.split("ReadSchema")[-1]
    assert "sat:int" in read and "comment" not in read and "record" not in read
    assert {(r.num, r.n) for r in counts.collect()} == {(float(i), 10) for i in range(5)}


def test_columns_of_a_row_are_worked_out_before_it_is_unpivoted(spark):
    df = spark.createDataFrame([(1, 2, "x"), (3, None, "y")], "a int, b int, c string")
    long = long_answers(df, ["a", "b"], extra=[(F.col("c") == "x").alias("member")])
    plan = long._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate", 1)
    assert "= x" in below and "= x" not in above
    assert sorted(map(tuple, long.select("member", "question", "stub").collect()), key=str) == sorted(
        [(True, "a", "1"), (True, "b", "2"), (False, "a", "3"), (False, "b", None)], key=str)
