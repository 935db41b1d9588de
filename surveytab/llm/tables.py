"""Reading corpus tables, keeping intermediate results and numbering rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveytab.session import new_work_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of a small batch; a longer row comes alone.
BATCH_BYTES = 1 << 22
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile hand their rows to Python in batches of about ``BATCH_BYTES``.

    A task holds a batch several times: while it is filled, as a message and in
    Python. By default a batch of texts has up to 64 MB.
    """
    before = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written once to the shared folder of the session and read back.

    Later steps no longer depend on the executors that computed it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: each row's position in its group under ``order``, from 0.

    A group may hold most of the rows, so no window runs over a whole group:
    the rows are range-partitioned by group and order, and a row's position is
    that within its slice plus the sizes of the group's earlier slices. The
    sorted slices are written first, since a range partitioning that is
    computed again may cut elsewhere. Group keys may be null.
    """
    keys = [*(F.col(g).asc_nulls_last() for g in groups), *order]
    sliced = stored(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright("_row", 33)),
        "numbered")
    starts = sliced.groupBy(*groups, "_slice").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(
        *(F.col(g).alias(f"_of_{g}") for g in groups), F.col("_slice").alias("_of_slice"),
        (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_slice") == F.col("_of_slice")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return sliced.join(starts, same).select(*df.columns, (F.col("_row") + F.col("_shift")).alias(out))


#: A key with more than one in this many rows is frequent.
FREQUENT = 1000


def joined(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their ``groups`` (one row per ``key``, its number of rows in ``size``).

    Both tables should be stored ones. A frequent key would put its rows into
    one task, so the groups of these, of which there are ``FREQUENT`` at most,
    are broadcast, and only the other rows are shuffled.
    """
    least = (groups.agg(F.sum(size)).first()[0] or 0) / FREQUENT
    frequent = F.broadcast(groups.where(F.col(size) > least))
    rest = rows.join(frequent.select(key), key, "left_anti").join(groups.where(F.col(size) <= least), key)
    return rows.join(frequent, key).unionByName(rest)
