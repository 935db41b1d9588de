"""Report sinks: one dataset per report part, one partition per table.

A spreadsheet report has one sheet per question; here each table is a
partition of a Parquet (or CSV) dataset, so a report of any size is written in
parallel and a reader can prune to the tables it needs. Rows are gathered by table
before they are written: small tables become one file, or a few, and large ones are
split by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveytab.functions import col_of
from surveytab.session import new_work_dir


def write_report(df: DataFrame, path: str, partition_by: str | list[str] | None = "table_name",
                 fmt: str = "parquet") -> str:
    """Write a report part to ``path`` (overwriting it) and return the path."""
    if partition_by:
        df = df.hint("rebalance", *([partition_by] if isinstance(partition_by, str) else partition_by))
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return path


def read_report(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a written report part back with the schema and column order of ``like``.

    Giving the schema keeps partition values such as '1' as text.
    """
    return spark.read.format(fmt).schema(like.schema).load(path).select(*map(col_of, like.columns))


def write_and_read(df: DataFrame, purpose: str, partition_by: str | list[str] | None = "table_name") -> DataFrame:
    """Write a report part under a fresh folder of the shared work root and read it back."""
    spark = df.sparkSession
    path = write_report(df, new_work_dir(spark, purpose), partition_by)
    return read_report(spark, path, df)
