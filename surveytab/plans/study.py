"""A study folder: the response table plus its codebook, banner and question-text sheets.

The sheets are small metadata read once per job; what the driver keeps of them
(label maps, the cut list) is size-checked before it is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.operators.answers import question_columns
from surveytab.operators.banners import Cut, collect_cuts, valid_banners
from surveytab.operators.codebook import LabelSetTooLarge, label_maps, prepare_codebook
from surveytab.operators.labels import JoinedLabels, LabelSource, join_labels
from surveytab.sources.tables import data_columns, read_table
from surveytab.session import small_frame

# The questions the standard banner report crosses with the banner, in order.
BANNER_QUESTIONS = ("sat", "nps", "aware", "region", "brand", "member")

# Report order of the coded columns in the labelled-answers export; labelled
# columns not listed here follow in column order.
LABELLED_EXPORT_ORDER = ("gender", "region", "aware", "income", "sat", "ease", "value_rating", "brand",
                         "member", "q12_r1")


class Study:
    """Lazy access to the tables of one study folder."""

    def __init__(self, spark: SparkSession, data_dir: str | None, responses: DataFrame | None = None,
                 with_position: bool = False, question_texts: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._responses = responses
        self._with_position = with_position
        self._question_texts = question_texts

    @classmethod
    def of(cls, responses: DataFrame) -> "Study":
        """A study of an in-memory response table with no sheets: titles are the column names."""
        spark = responses.sparkSession
        return cls(spark, None, responses=responses,
                   question_texts=small_frame(spark, [], "variable string, text string"))

    @cached_property
    def responses(self) -> DataFrame:
        if self._responses is not None:
            return self._responses
        return read_table(self.spark, self.data_dir, "responses", with_position=self._with_position, spread=True)

    @cached_property
    def columns(self) -> list[str]:
        """Data columns of the response table (stored-position helpers excluded)."""
        return data_columns(self.responses)

    @cached_property
    def questions(self) -> list[str]:
        """Non-system columns, in column order."""
        return question_columns(self.responses)

    @cached_property
    def codebook_rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "codebook_rows")

    @cached_property
    def banner_rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "banner_rows")

    @cached_property
    def question_texts(self) -> DataFrame:
        if self._question_texts is not None:
            return self._question_texts
        return read_table(self.spark, self.data_dir, "question_texts")

    @cached_property
    def codebook(self) -> DataFrame:
        """Filled, de-duplicated codebook: (variable, code, label, row_no)."""
        return prepare_codebook(self.codebook_rows)

    @cached_property
    def labelled_columns(self) -> list[str]:
        """Columns that have a codebook block of their exact name, in column order."""
        names = {r["variable"] for r in self.codebook.select("variable").distinct().collect()}
        return [c for c in self.columns if c in names]

    @cached_property
    def maps(self) -> LabelSource:
        """Label lookups: in-plan maps for a codebook of checked size, else joined label columns."""
        try:
            return label_maps(self.codebook, self.columns)
        except LabelSetTooLarge:
            return JoinedLabels(self.labelled_columns)

    @cached_property
    def labelled_responses(self) -> DataFrame:
        """The responses ready for labelling with :attr:`maps` (label columns joined when needed)."""
        maps = self.maps
        if isinstance(maps, JoinedLabels):
            return join_labels(self.responses, self.codebook, sorted(maps.columns))[0]
        return self.responses

    @cached_property
    def valid_banners(self) -> DataFrame:
        return valid_banners(self.banner_rows, self.columns)

    @cached_property
    def cuts(self) -> list[Cut]:
        return collect_cuts(self.valid_banners)


def with_question_texts(study: Study, questions) -> DataFrame:
    """(col_no, question, raw_title): the question text of an exact name match, else the name."""
    spark = study.spark
    qs = small_frame(spark, [(i + 1, q) for i, q in enumerate(questions)], "col_no int, question string")
    texts = study.question_texts.select(F.col("variable").alias("question"), "text",
                                        F.lit(True).alias("_has"))
    return (qs.join(texts, "question", "left")
            .select("col_no", "question",
                    F.when(F.col("_has"), F.col("text")).otherwise(F.col("question")).alias("raw_title")))
