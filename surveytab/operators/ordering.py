"""Numbering rows within groups without putting a whole group into one task.

A window ``row_number() OVER (PARTITION BY question ORDER BY ...)`` sends every
stub of a question to one task. For coded questions that is a handful of rows,
but a free-text or id column has about as many stubs as respondents. Both
helpers here split a group into ordered buckets of bounded size, number rows
inside each bucket, and add the counts of the earlier buckets:

* :func:`rank_by_position` orders by a packed stored position; its buckets are
  fixed ranges of positions, so no sampling is needed;
* :func:`rank_in_groups` orders by any key; its buckets are the slices of a
  range partitioning; the numbered slices are checkpointed so the counts and
  the rows always come from one partitioning.

:func:`rank_by_position` reads its input more than once, so that should be a table
that is stored; :func:`rank_in_groups` stores what it numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveytab.session import work_root


_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits

# Positions per bucket in rank_by_position: a bucket never holds more rows.
BUCKET_BITS = 20


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_in_groups(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                   out_col: str, num_slices: int | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within its group under ``order``.

    ``order`` must be a total order within a group (no ties), as it is for
    distinct stubs. Group keys may be NULL; a NULL key is a group of its own.
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*(F.col(g).asc_nulls_first() for g in group), *(_as_col(o) for o in order)]
    # The slice bounds are sampled when the range exchange runs, so the numbered
    # rows are computed once and checkpointed to the shared checkpoint folder:
    # the per-slice counts and the rows must come from the same partitioning,
    # even if executors are lost and blocks have to be recomputed.
    work_root(spark)
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_slice", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .checkpoint(eager=True))
    # One row per (group, slice): at most groups + slices rows, so safe to broadcast.
    slices = ranged.groupBy(*group, "_slice").agg(F.min("_mid").alias("_first"),
                                                   F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    s = slices.alias("_s")
    r = ranged.alias("_r")
    cond = [F.col(f"_r.{g}").eqNullSafe(F.col(f"_s.{g}")) for g in group]
    cond.append(F.col("_r._slice") == F.col("_s._slice"))
    joined = r.join(F.broadcast(s), cond, "inner")
    rank = (F.col("_s._offset") + F.col("_r._mid") - F.col("_s._first") + F.lit(1)).cast("int")
    return joined.select(*[F.col(f"_r.{c}") for c in df.columns], rank.alias(out_col))


def rank_by_position(df: DataFrame, group: Sequence[str], pos_col: str, out_col: str,
                     bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``out_col``: the 1-based rank of each row within its group by a unique position.

    Buckets are fixed ranges of 2**bucket_bits positions, so each window
    partition holds at most that many rows and each group at most
    rows / 2**bucket_bits buckets. Group keys may be NULL.
    """
    keyed = df.withColumn("_bucket", F.shiftright(F.col(pos_col), bucket_bits))
    local = keyed.withColumn("_local", F.row_number().over(
        Window.partitionBy(*group, "_bucket").orderBy(pos_col)))
    sizes = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    o = offsets.alias("_o")
    r = local.alias("_r")
    cond = [F.col(f"_r.{g}").eqNullSafe(F.col(f"_o.{g}")) for g in group]
    cond.append(F.col("_r._bucket") == F.col("_o._bucket"))
    rank = (F.col("_o._offset") + F.col("_r._local")).cast("int")
    return r.join(o, cond, "inner").select(*[F.col(f"_r.{c}") for c in df.columns], rank.alias(out_col))


def stub_sort_keys(numeric: Column, num: Column, stub: Column) -> list[Column]:
    """Crosstab stub order: numeric stubs first by value, then text by code point."""
    return [F.when(numeric, F.lit(0)).otherwise(F.lit(1)).asc(),
            F.when(numeric, num).asc_nulls_last(),
            stub.asc_nulls_last()]
