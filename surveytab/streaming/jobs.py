"""Streaming jobs: keep tabulations current while interviews and deliveries arrive.

Each job reads its table as a file stream, keeps running aggregates in Spark's
checkpointed state store and writes every micro-batch's changed rows to an
output folder keyed by the batch id. A batch that is replayed after a restart
overwrites its own folder, so output is exactly-once; the current table is the
latest row per key. Rows count whatever their date: there is no event-time
cut-off, so late interviews are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveytab.functions import DEFAULT_DK_CODES, percent, round_half_even
from surveytab.operators.answers import dk_flag, labelled_long, long_answers, numeric_questions, question_columns
from surveytab.operators.banners import MAX_CUTS_AS_COLUMNS, membership_ids
from surveytab.operators.crosstab import answers_by_cut
from surveytab.operators.labels import JoinedLabels, join_labels
from surveytab.operators.ratings import rating_metrics
from surveytab.plans.ratings import METRICS, detected, of_ratings
from surveytab.plans.study import BANNER_QUESTIONS, Study
from surveytab.session import new_work_dir, small_frame
from surveytab.sources import csv_lines as C
from surveytab.sources.tables import table_path

# The declared layout of the tracker CSV files.
TRACKER_SCHEMA = T.StructType([
    T.StructField("record", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("gender", T.DoubleType()),
    T.StructField("age", T.LongType()),
    T.StructField("sat", T.DoubleType()),
    T.StructField("nps", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("comment", T.StringType()),
])


def _storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it wants it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, found = _storage(spark, path)
    return fs.getFileStatus(found).isDirectory()


def _batches(spark: SparkSession, out: str) -> dict[int, str]:
    """Folders of the batches written under ``out``, by number; none before the first batch."""
    fs, found = _storage(spark, out)
    if not fs.exists(found):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(found)]
    return {int(n.partition("=")[2]): f"{out}/{n}" for n in names if n.startswith("epoch=")}


#: Input that a batch takes at most, if its first file isn't larger.
BATCH_BYTES = 4 << 30


def table_stream(spark: SparkSession, path: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over a Parquet table, files taken in name order, as many per batch as fit ``batch_bytes``.

    A table stored as a single file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if not _is_directory(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = parent
    return reader.parquet(path)


def _epoch_writer(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch:012d}")
    return write


def run_to_end(stream: DataFrame, out: str, checkpoint: str, mode: str = "update") -> None:
    """Run a streaming query until the input present now is consumed, then stop.

    Restarting with the same ``checkpoint`` resumes where it stopped.
    """
    query = (stream.writeStream.outputMode(mode).foreachBatch(_epoch_writer(out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest(spark: SparkSession, out: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current table: for each key, the row of the latest batch that updated it.

    The table is kept next to the batches, numbered by the last one in it, and
    the next call reads it and the batches since. Called between runs, when every
    batch is complete, so a restart never rewrites one that is in the table.
    """
    batches, tables = _batches(spark, out), _batches(spark, f"{out}-current")
    if not batches:
        return small_frame(spark, [], schema)
    last, done = max(batches), max(tables, default=-1)
    if last > done:
        # One read over all batches, of which the folder names leave out the old ones.
        numbered = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
        updates = spark.read.schema(numbered).parquet(out).where(F.col("epoch") > done).withColumnRenamed("epoch", "_batch")
        if done in tables:
            updates = updates.unionByName(spark.read.schema(schema).parquet(tables[done]).withColumn("_batch", F.lit(done).cast("long")))
        newest = F.max_by(F.struct(*[f.name for f in schema.fields]), "_batch").alias("row")
        tables[last] = f"{out}-current/epoch={last:012d}"
        updates.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(newest).select("row.*").write.mode("overwrite").parquet(tables[last])
    return spark.read.schema(schema).parquet(tables[last])


class StreamRun:
    """Folders of one streaming job run: output and checkpoint under the shared work root."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        base = root or new_work_dir(spark, name)
        self.out = f"{base}/output"
        self.checkpoint = f"{base}/checkpoint"


def counts_stream(spark: SparkSession, data_dir: str, build: Callable[[DataFrame], DataFrame],
                  name: str, keys: Sequence[str], root: str | None = None,
                  source: str | None = None) -> DataFrame:
    """Run ``build`` (a streaming aggregation) over the response stream and return the current counts."""
    path = source or table_path(data_dir, "responses")
    schema = spark.read.parquet(path).schema
    agg = build(table_stream(spark, path, schema))
    run = StreamRun(spark, name, root)
    run_to_end(agg, run.out, run.checkpoint)
    return latest(spark, run.out, keys, agg.schema)


def streaming_banner_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                            source: str | None = None,
                            questions: Sequence[str] = BANNER_QUESTIONS) -> DataFrame:
    """Crosstab counts kept current over the response stream; codebook and banner read once."""
    study = Study(spark, data_dir, responses=spark.read.parquet(source or table_path(data_dir, "responses")))
    maps, cuts = study.maps, study.cuts

    def build(stream: DataFrame) -> DataFrame:
        if isinstance(maps, JoinedLabels):
            stream = join_labels(stream, study.codebook, sorted(maps.columns))[0]
        few = cuts if len(cuts) <= MAX_CUTS_AS_COLUMNS else []
        member = membership_ids(stream, few, maps).alias("_member")
        long = labelled_long(stream, list(questions), maps, extra=[member]).where(F.col("stub").isNotNull())
        answers = long.select("question", "stub", F.explode("_member").alias("banner_id"))
        if not few and cuts:
            answers = answers.unionByName(answers_by_cut(stream, questions, cuts, maps))
        return (answers.groupBy("question", "stub", "banner_id").agg(F.count(F.lit(1)).alias("n")))

    counts = counts_stream(spark, data_dir, build, "streaming-banner-counts",
                           ["question", "stub", "banner_id"], root, source)
    return counts.select("question", "stub", F.col("banner_id").cast("int").alias("banner_id"),
                         F.col("n").cast("long").alias("n"))


def streaming_frequency_table(spark: SparkSession, data_dir: str, root: str | None = None,
                              source: str | None = None) -> DataFrame:
    """Frequency counts kept current over the response stream, with bases and percentages."""

    def build(stream: DataFrame) -> DataFrame:
        long = long_answers(stream, question_columns(stream))
        return (long.where(~dk_flag(DEFAULT_DK_CODES)).groupBy("question", "stub")
                .agg(F.count(F.lit(1)).alias("n")))

    counts = counts_stream(spark, data_dir, build, "streaming-frequency", ["question", "stub"], root, source)
    bases = counts.groupBy("question").agg(F.sum("n").alias("base"))
    return (counts.join(F.broadcast(bases), "question")
            .select("question", "stub", F.col("n").cast("long").alias("n"), F.col("base").cast("long").alias("base"),
                    round_half_even(percent(F.col("n"), F.col("base")), 1).alias("pct")))


def streaming_rating_summary(spark: SparkSession, data_dir: str, root: str | None = None,
                             source: str | None = None) -> DataFrame:
    """Rating metrics kept current over the response stream.

    The state is a histogram of numeric answers; detection and metrics are
    recomputed from it, so the final result equals the batch summary.
    """

    def build(stream: DataFrame) -> DataFrame:
        candidates = numeric_questions(stream, question_columns(stream))
        long = long_answers(stream, candidates)
        return long.groupBy("question", "num").agg(F.count(F.lit(1)).alias("n"))

    hist = counts_stream(spark, data_dir, build, "streaming-ratings", ["question", "num"], root, source)
    return rating_metrics(of_ratings(hist, detected(hist)), ["question"]).select("question", *METRICS)


def _ingest_writer(out: str, quarantine: str, headers: str, schema: T.StructType) -> Callable[[DataFrame, int], None]:
    names = [f.name for f in schema.fields]

    def write(batch: DataFrame, epoch: int) -> None:
        # A file's lines may come in several batches, its header in the first of them.
        C.headers(batch).write.mode("overwrite").parquet(f"{headers}/epoch={epoch:012d}")
        heads = batch.sparkSession.read.schema("file_name string, names array<string>").parquet(headers).select("file_name", "names")
        parsed = C.parse_lines(C.data_lines(batch), heads, names, default=True)
        values = {f.name: C.missing_to_null(F.col("fields")[i]) for i, f in enumerate(schema.fields)}
        typed = {f.name: values[f.name].try_cast(f.dataType) for f in schema.fields}
        misfit = F.exists(F.array(*[values[n].isNotNull() & typed[n].isNull() for n in names]), lambda x: x)
        # Both datasets come from one computation of the batch, state included.
        lines = parsed.withColumn("reason", F.coalesce("reason", F.when(misfit, F.lit("value_type")))).persist()
        try:
            good = lines.where(F.col("reason").isNull()).select("file_name", "line_no", *[typed[n].alias(n) for n in names])
            bad = lines.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
            good.write.mode("overwrite").parquet(f"{out}/epoch={epoch:012d}")
            bad.write.mode("overwrite").parquet(f"{quarantine}/epoch={epoch:012d}")
        finally:
            lines.unpersist()

    return write


def csv_wave_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                    source: str | None = None, schema: T.StructType = TRACKER_SCHEMA) -> DataFrame:
    """Stream tracker CSV lines into a responses table; malformed lines go to a quarantine.

    Lines of files that are not CSV are skipped. A file's columns are found by its
    header; lines that come before it are taken to be in the declared order. Each (file_name, line_no) is
    appended at most once: duplicates are dropped with checkpointed state, and
    a replayed batch overwrites its own output folder.
    """
    path = source or table_path(data_dir, "upload_lines")
    lines_schema = spark.read.parquet(path).schema
    stream = table_stream(spark, path, lines_schema)
    unique = (stream.where(C.is_csv_name(F.col("file_name")))
              .dropDuplicates(["file_name", "line_no"]))
    base = root or new_work_dir(spark, "csv-wave-ingest")
    out, quarantine, checkpoint = f"{base}/responses", f"{base}/quarantine", f"{base}/checkpoint"
    query = (unique.writeStream.foreachBatch(_ingest_writer(out, quarantine, f"{base}/headers", schema))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    full = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                         *schema.fields])
    if not _batches(spark, out):
        return small_frame(spark, [], full)
    return spark.read.schema(full).parquet(out).select(*full.names)
