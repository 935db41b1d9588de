"""Self-describing labelled datasets: question texts and value labels in field metadata.

A statistics package stores, with each column, the question text and the
labels of its codes. Here the same information rides in Parquet field
metadata, so it travels with the data through any Spark job and file copy:

* ``label``: the question text (JSON null when the study gave an empty text);
* ``value_labels``: a list of {"code", "label"} objects, codes as stub text;
* ``labels_beside``: value labels are too many for a schema, which every file
  repeats, and lie in a dataset of their own, named after the data with
  ``.labels`` behind.

Labels in the schema are read back without touching a data row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions import col_of
from surveytab.session import small_frame

LABEL_KEY = "label"
VALUE_LABELS_KEY = "value_labels"
BESIDE_KEY = "labels_beside"

# Most value labels that are kept in the schema.
MAX_SCHEMA_LABELS = 10_000
_MISSING = object()


def attach_labels(df: DataFrame, variable_labels: Mapping[str, str | None],
                  value_labels: Mapping[str, Mapping[str, str | None]]) -> DataFrame:
    """Return ``df`` with question texts and value labels stored in its field metadata.

    A key present in ``variable_labels`` with value None is stored as JSON null,
    so "text given but empty" stays distinct from "no text".
    """
    exprs = []
    for field in df.schema.fields:
        meta = dict(field.metadata)
        name = field.name
        if name in variable_labels:
            meta[LABEL_KEY] = variable_labels[name]
        if name in value_labels:
            meta[VALUE_LABELS_KEY] = [{"code": c, "label": lab} for c, lab in sorted(value_labels[name].items())]
        exprs.append(col_of(name).alias(name, metadata=meta) if meta != dict(field.metadata) else col_of(name))
    return df.select(*exprs)


def variable_labels_of(df: DataFrame) -> dict[str, str | None]:
    """Question texts stored in the schema: {column: text}, only for columns that carry one."""
    out = {}
    for f in df.schema.fields:
        value = f.metadata.get(LABEL_KEY, _MISSING)
        if value is not _MISSING:
            out[f.name] = value
    return out


def value_labels_of(df: DataFrame) -> dict[str, dict[str, str | None]]:
    """Value labels stored in the schema: {column: {code: label}}."""
    out: dict[str, dict[str, str | None]] = {}
    for f in df.schema.fields:
        entries = f.metadata.get(VALUE_LABELS_KEY)
        if entries is not None:
            out[f.name] = {e["code"]: e.get("label") for e in entries}
    return out


def label_rows(spark: SparkSession, df: DataFrame, codebook: DataFrame) -> DataFrame:
    """The labels a dataset carries as rows (kind, variable, code, label)."""
    texts = [("variable", name, None, text) for name, text in variable_labels_of(df).items() if text is not None]
    return codebook.select(F.lit("value").alias("kind"), "variable", "code", "label").unionByName(
        small_frame(spark, texts, "kind string, variable string, code string, label string"))


def write_labelled(df: DataFrame, path: str, variable_labels: Mapping[str, str | None], codebook: DataFrame,
                   most: int = MAX_SCHEMA_LABELS) -> str:
    """Write ``df`` as a labelled dataset with its question texts and the (variable, code, label) rows of its columns."""
    codebook = codebook.where(F.col("variable").isin(*df.columns)).select("variable", "code", "label")
    few = codebook.limit(most + 1).collect()
    value_labels: dict[str, dict[str, str | None]] = {}
    if len(few) <= most:
        for r in few:
            value_labels.setdefault(r.variable, {})[r.code] = r.label
    df = attach_labels(df, variable_labels, value_labels)
    if len(few) > most:
        first = df.columns[0]
        df = df.withMetadata(first, {**df.schema[first].metadata, BESIDE_KEY: True})
        codebook.write.mode("overwrite").parquet(f"{path.rstrip('/')}.labels")
    df.write.mode("overwrite").parquet(path)
    return path


def scan_labelled(spark: SparkSession, path: str) -> tuple[DataFrame, dict, DataFrame]:
    """Read a labelled dataset: (responses, variable labels, codebook rows).

    The codebook comes back as (variable, code, label) rows, ready for the
    labelling operators.
    """
    df = spark.read.parquet(path)
    if any(BESIDE_KEY in f.metadata for f in df.schema.fields):
        return df, variable_labels_of(df), spark.read.parquet(f"{path.rstrip('/')}.labels")
    rows = [(name, code, label) for name, labels in value_labels_of(df).items() for code, label in labels.items()]
    return df, variable_labels_of(df), small_frame(spark, rows, "variable string, code string, label string")
