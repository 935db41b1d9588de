"""Apply value labels to answers.

Labels are looked up by the answer's stub text, so the number 1, the double
1.0 and the text "1" all find code "1". An unknown code or a blank label keeps
the stub text, and codes that share a label become equal answers.

The codebook arrives on the driver as small per-column maps and becomes a
literal ``map`` expression per column: labelling is then a projection inside
the scan stage, with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveytab.functions import col_of, stub_text
from surveytab.sources.tables import LABEL_COL


def map_literal(mapping: Mapping[str, str]) -> Column:
    """A literal map<string,string> column built from a driver-side dict."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    items = sorted(mapping.items())
    return F.map_from_arrays(F.array(*[F.lit(k) for k, _ in items]),
                             F.array(*[F.lit(v) for _, v in items]))


class RowLabels:
    """Labels carried by each row in a ``map<string, map<string,string>>`` column.

    Used when every source file brings its own codebook: the per-file label
    maps are joined to the rows by file name, and each answer is looked up in
    the map of its own file.
    """

    def __init__(self, column: str = "_labels"):
        self.column = column

    def block(self, column: str) -> Column:
        return F.try_element_at(F.col(self.column), F.lit(column))


class JoinedLabels:
    """Labels joined onto the rows as one label column per labelled column.

    The path for codebooks too large to inline as map literals: each labelled
    column gets a left join with its codes. Spark picks a broadcast or a
    shuffle join from the size of the codes, and adaptive execution splits
    answer keys that hold a large share of the rows.
    """

    def __init__(self, columns: Sequence[str]):
        self.columns = set(columns)

    @staticmethod
    def column(name: str) -> str:
        return LABEL_COL + name


def join_labels(df: DataFrame, codebook: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, JoinedLabels]:
    """Join each column's non-empty labels onto ``df`` by the answer's stub text."""
    usable = codebook.where(F.col("label").isNotNull() & (F.col("label") != ""))
    for c in columns:
        codes = usable.where(F.col("variable") == c).select(F.col("code").alias("_code"),
                                                          F.col("label").alias(JoinedLabels.column(c)))
        key = stub_text(col_of(c), df.schema[c].dataType)
        df = df.join(codes, key == F.col("_code"), "left").drop("_code")
    return df, JoinedLabels(columns)


LabelSource = Mapping[str, Mapping[str, str]] | RowLabels | JoinedLabels


def labelled_text(df: DataFrame, column: str, maps: LabelSource) -> Column:
    """The labelled answer of one column as text; unlabelled columns give their stub text."""
    raw = stub_text(col_of(column), df.schema[column].dataType)
    if isinstance(maps, RowLabels):
        return F.coalesce(F.try_element_at(maps.block(column), raw), raw)
    if isinstance(maps, JoinedLabels):
        return F.coalesce(F.col(maps.column(column)), raw) if column in maps.columns else raw
    mapping = maps.get(column)
    if not mapping:
        return raw
    return F.coalesce(F.try_element_at(map_literal(mapping), raw), raw)


def label_hit(df: DataFrame, column: str, maps: LabelSource) -> Column:
    """True when the answer of ``column`` was replaced by a label."""
    raw = stub_text(col_of(column), df.schema[column].dataType)
    if isinstance(maps, RowLabels):
        return F.coalesce(F.try_element_at(maps.block(column), raw).isNotNull(), F.lit(False))
    if isinstance(maps, JoinedLabels):
        return F.col(maps.column(column)).isNotNull() if column in maps.columns else F.lit(False)
    mapping = maps.get(column)
    if not mapping:
        return F.lit(False)
    return F.coalesce(raw.isin(*mapping.keys()), F.lit(False))


def apply_value_labels(df: DataFrame, maps: LabelSource,
                       columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Labelled copy of ``columns`` as strings, with ``keep`` columns passed through."""
    if columns is None:
        columns = [c for c in maps if c in df.columns] if isinstance(maps, Mapping) else []
    exprs = [col_of(k) for k in keep]
    exprs += [labelled_text(df, c, maps).alias(c) for c in columns]
    return df.select(*exprs)


def equals_labelled(df: DataFrame, column: str, value: str, maps: LabelSource) -> Column:
    """Does the labelled answer of ``column`` equal ``value`` exactly? NULL never matches.

    With a driver-side codebook this is folded before running: the answer
    matches when its code carries that label, or when it is an unlabelled
    answer whose text is the value itself.
    """
    if isinstance(maps, (RowLabels, JoinedLabels)):
        return F.coalesce(labelled_text(df, column, maps) == F.lit(value), F.lit(False))
    raw = stub_text(col_of(column), df.schema[column].dataType)
    mapping = maps.get(column) or {}
    codes = [code for code, label in mapping.items() if label == value]
    cond = F.lit(False)
    if codes:
        cond = raw.isin(*codes)
    if value not in mapping:
        # A labelled code is replaced by its label, so only unlabelled text can equal the value.
        cond = cond | (raw == F.lit(value))
    return F.coalesce(cond, F.lit(False))
