"""Streaming jobs: the final state equals the batch result, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os

from surveytab.plans import crosstabs, ratings, tables
from surveytab.streaming import jobs as streams


def _sorted(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_streaming_results_equal_batch(spark, tiny, tmp_path):
    counts = streams.streaming_banner_counts(spark, tiny, root=str(tmp_path / "b"), questions=["sat", "aware"])
    batch = crosstabs.counts(spark, tiny, questions=["sat", "aware"])
    cols = ["question", "stub", "banner_id", "n"]
    assert _sorted(counts, cols) == _sorted(batch, cols)

    freq = streams.streaming_frequency_table(spark, tiny, root=str(tmp_path / "f"))
    bfreq = tables.frequency_table(spark, tiny)
    cols = ["question", "stub", "n", "base", "pct"]
    assert _sorted(freq, cols) == _sorted(bfreq, cols)

    summary = streams.streaming_rating_summary(spark, tiny, root=str(tmp_path / "r"))
    bsum = ratings.rating_summary(spark, tiny)
    cols = ["question", "base", "mean", "sd", "top2_pct", "bottom2_pct", "nps"]
    assert _sorted(summary, cols) == _sorted(bsum, cols)


def test_restart_neither_loses_nor_repeats(spark, tiny, tmp_path):
    # Deliver the responses in two parts: run, stop, add the second part, run again.
    src = str(tmp_path / "incoming")
    df = spark.read.parquet(os.path.join(tiny, "responses.parquet"))
    df.where("record <= 6").coalesce(1).write.parquet(os.path.join(src, "part=1"))
    root = str(tmp_path / "run")
    first = streams.streaming_frequency_table(spark, tiny, root=root, source=src)
    assert sum(r["n"] for r in first.where("question = 'sat'").collect()) == 5  # one DK answer out
    df.where("record > 6").coalesce(1).write.parquet(os.path.join(src, "part=2"))
    second = streams.streaming_frequency_table(spark, tiny, root=root, source=src)
    again = streams.streaming_frequency_table(spark, tiny, root=root, source=src)
    sat = [r["n"] for r in second.where("question = 'sat'").collect()]
    assert sum(sat) == 11  # 12 rows, one DK answer out
    assert _sorted(again, ["question", "stub", "n"]) == _sorted(second, ["question", "stub", "n"])


def test_csv_ingest_lands_each_line_once(spark, tmp_path):
    header = "record,uuid,source,date,gender,age,sat,nps,brand,comment"
    # Made-up tracker lines; line 3 is delivered twice and line 4 is malformed.
    rows = [("t/a.csv", 1, header), ("t/a.csv", 2, "1,u,s,d,1,30,4,9,b,"),
            ("t/a.csv", 3, "2,u,s,d,2,31,5,10,b,c"), ("t/a.csv", 4, "3,u,s"),
            ("t/skip.txt", 2, "9,u,s,d,1,1,1,1,b,c")]
    src = str(tmp_path / "lines")
    spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1) \
        .write.parquet(os.path.join(src, "batch=1"))
    root = str(tmp_path / "ingest")
    out = streams.csv_wave_ingest(spark, "", root=root, source=src)
    assert _sorted(out, ["file_name", "line_no", "record"]) == [("t/a.csv", 2, 1), ("t/a.csv", 3, 2)]
    spark.createDataFrame([("t/a.csv", 3, "2,u,s,d,2,31,5,10,b,c"), ("t/a.csv", 5, "4,u,s,d,1,1,1,1,b,c")],
                          "file_name string, line_no long, line string").coalesce(1) \
        .write.parquet(os.path.join(src, "batch=2"))
    out = streams.csv_wave_ingest(spark, "", root=root, source=src)
    assert _sorted(out, ["file_name", "line_no", "record"]) == [("t/a.csv", 2, 1), ("t/a.csv", 3, 2),
                                                                ("t/a.csv", 5, 4)]
    quarantined = spark.read.parquet(os.path.join(root, "quarantine")).collect()
    assert [(r["line_no"], r["reason"]) for r in quarantined] == [(4, "field_count")]


def test_many_batches_are_read_at_once(spark, tmp_path):
    from pyspark.sql import functions as F
    out = str(tmp_path / "output")
    # Key k was last updated by the highest batch that it divides.
    updates = spark.range(1, 1001).select(F.col("id").alias("epoch"), F.explode(F.array(*map(F.lit, range(1, 8)))).alias("k")).where("epoch % k = 0")
    updates.select("k", (F.col("epoch") * 10).alias("n"), "epoch").repartition(4, "epoch").write.partitionBy("epoch").parquet(out)
    schema = updates.select("k", F.lit(1).cast("long").alias("n")).schema
    wanted = {(k, 10 * (1000 - 1000 % k)) for k in range(1, 8)}
    assert {tuple(r) for r in streams.latest(spark, out, ["k"], schema).collect()} == wanted
    spark.createDataFrame([(3, 7)], "k int, n long").write.parquet(f"{out}/epoch=000000001001")
    assert {tuple(r) for r in streams.latest(spark, out, ["k"], schema).collect()} == {(k, n) for k, n in wanted if k != 3} | {(3, 7)}
