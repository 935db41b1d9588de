"""Banner cuts: which subgroups a crosstab shows, and who belongs to each.

A cut is one equality on a labelled answer. A banner sheet usually describes the
columns of a printed table, so it is collected to build one boolean expression
per cut; membership is then evaluated per respondent inside the scan stage. A
longer list of cuts, such as one per outlet, is joined with the respondents'
answers on variable and value instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.functions import col_of
from surveytab.operators.labels import LabelSource, equals_labelled, labelled_text
from surveytab.session import small_frame

# Most cuts that are evaluated side by side: Spark generates code for up to 100 columns.
MAX_CUTS_AS_COLUMNS = 90

# Most cuts one banner may hold; their list is kept on the driver and broadcast.
MAX_CUTS = 1_000_000

TOTAL_ID = 0
TOTAL_NAME = "Total"


@dataclass(frozen=True)
class Cut:
    banner_id: int
    variable: str
    value: str

    @property
    def banner(self) -> str:
        return self.value


def banner_sheet(banner_rows: DataFrame) -> DataFrame:
    """The banner sheet as (banner_id, variable, value) in sheet order."""
    return banner_rows.select(F.col("row_no").cast("int").alias("banner_id"),
                              F.col("var_labels").alias("variable"),
                              F.col("val_labels").alias("value"))


def valid_banners(banner_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cuts that can be applied: variable and value present, variable an exact column name."""
    spark = banner_rows.sparkSession
    cols = small_frame(spark, [(c,) for c in columns], "variable string")
    sheet = banner_sheet(banner_rows)
    return (sheet.where(F.col("variable").isNotNull() & F.col("value").isNotNull())
            .join(F.broadcast(cols), "variable", "left_semi")
            .select("banner_id", "variable", "value", F.col("value").alias("banner")))


def collect_cuts(valid: DataFrame) -> list[Cut]:
    """Valid cuts on the driver, in banner_id order, after checking their number."""
    rows = valid.orderBy("banner_id").limit(MAX_CUTS + 1).collect()
    if len(rows) > MAX_CUTS:
        raise ValueError(f"banner has more than {MAX_CUTS} cuts")
    return [Cut(int(r["banner_id"]), r["variable"], r["value"]) for r in rows]


def cut_conditions(df: DataFrame, cuts: Sequence[Cut],
                   maps: Mapping[str, Mapping[str, str]]) -> list[Column]:
    """One boolean Column per cut: does this row belong to it?"""
    return [equals_labelled(df, c.variable, c.value, maps) for c in cuts]


def cut_table(spark: SparkSession, cuts: Sequence[Cut]) -> DataFrame:
    """(banner_id, variable, value) of the cuts, at most ``MAX_CUTS`` rows, for a broadcast."""
    return F.broadcast(small_frame(spark, [(c.banner_id, c.variable, c.value) for c in cuts],
                                   "banner_id int, variable string, value string"))


def joined_members(df: DataFrame, cuts: Sequence[Cut], maps: LabelSource, keep: Sequence[Column]) -> DataFrame:
    """``keep`` and ``banner_id`` for every cut that a row belongs to, Total left out.

    Each row is unpivoted into its labelled answers to the variables that cuts
    test, and these are looked up in the list of cuts.
    """
    variables = sorted({c.variable for c in cuts})
    held = F.array(*[F.struct(F.lit(v).alias("variable"), labelled_text(df, v, maps).alias("value")) for v in variables])
    rows = df.select(*keep, F.inline(held))
    return rows.join(cut_table(df.sparkSession, cuts), ["variable", "value"]).drop("variable", "value")


def cut_sizes(df: DataFrame, cuts: Sequence[Cut], maps: LabelSource) -> DataFrame:
    """(banner_id, members): how many rows belong to each cut; one that is left out has none."""
    if len(cuts) > MAX_CUTS_AS_COLUMNS:
        return joined_members(df, cuts, maps, []).groupBy("banner_id").agg(F.count(F.lit(1)).alias("members"))
    if not cuts:
        return small_frame(df.sparkSession, [], "banner_id int, members long")
    wide = df.agg(*[F.count_if(cond).alias(f"_m{c.banner_id}") for c, cond in zip(cuts, cut_conditions(df, cuts, maps))])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c.banner_id).alias("banner_id"), F.col(f"_m{c.banner_id}").alias("members")) for c in cuts])))


def membership_ids(df: DataFrame, cuts: Sequence[Cut], maps: Mapping[str, Mapping[str, str]]) -> Column:
    """Array of banner ids a row belongs to: Total (0) first, then every matching cut."""
    ids = [F.lit(TOTAL_ID)]
    ids += [F.when(cond, F.lit(c.banner_id)) for c, cond in zip(cuts, cut_conditions(df, cuts, maps))]
    return F.array_compact(F.array(*ids))


def banner_membership(df: DataFrame, cuts: Sequence[Cut], maps: Mapping[str, Mapping[str, str]],
                      keep: Sequence[str] = ("record",)) -> DataFrame:
    """One row per (respondent row, cut it belongs to), Total included."""
    if len(cuts) > MAX_CUTS_AS_COLUMNS:
        kept = [col_of(k) for k in keep]
        return df.select(*kept, F.lit(TOTAL_ID).alias("banner_id")).unionByName(joined_members(df, cuts, maps, kept))
    return df.select(*keep, F.explode(membership_ids(df, cuts, maps)).alias("banner_id"))


def invalid_banners(banner_rows: DataFrame, columns: Sequence[str], member_counts: DataFrame) -> DataFrame:
    """Cuts that are skipped or select nobody, with the first reason that applies.

    ``member_counts`` holds (banner_id, members) for the valid cuts.
    """
    spark = banner_rows.sparkSession
    cols = small_frame(spark, [(c,) for c in columns], "variable string").withColumn("_is_col", F.lit(True))
    sheet = banner_sheet(banner_rows).join(F.broadcast(cols), "variable", "left")
    reason = (F.when(F.col("variable").isNull(), F.lit("no_variable"))
              .when(F.col("value").isNull(), F.lit("no_value"))
              .when(F.col("_is_col").isNull(), F.lit("not_a_column"))
              .when(F.coalesce(F.col("members"), F.lit(0)) == 0, F.lit("empty")))
    return (sheet.join(member_counts, "banner_id", "left")
            .select("banner_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
