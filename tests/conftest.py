"""Shared fixtures: a local Spark session and small studies written to temporary folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from surveytab.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="surveytab-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="surveytab-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


# A made-up 12-respondent study used as the golden fixture; values are invented for the tests.
TINY_SCHEMA = "record long, gender int, aware int, sat int, nps int, age int, brand string"
TINY_ROWS = [
    (1, 1, 1, 5, 10, 25, "A"),
    (2, 2, 1, 4, 9, 34, "B"),
    (3, 1, 2, 4, 8, 88, "A"),
    (4, 2, 1, 3, 7, 41, "99"),
    (5, 1, 99, 99, 6, 52, "C"),
    (6, 2, 2, 1, 0, 19, "A"),
    (7, 1, 1, 5, 10, 63, None),
    (8, 2, 1, None, 9, 47, "B"),
    (9, 1, 2, 2, 3, 30, "A"),
    (10, 2, 1, 4, 10, 28, "-1"),
    (11, 1, 1, 5, 99, 71, "C"),
    (12, None, 2, 3, None, 36, "A"),
]

# Codebook sheet rows (row_no, variable, code, label): the variable is named only
# on the first row of its block, and region lists code 4 twice (the later row wins).
TINY_CODEBOOK = [
    (1, "gender", "1", "Male"), (2, None, "2", "Female"), (3, None, "3", "Other"),
    (4, "region", "1", "Africa"), (5, None, "2", "America"), (6, None, "3", "Asia"),
    (7, None, "4", "Europa"), (8, None, "5", "Middle East"), (9, None, "4", "Europe"),
    (10, "aware", "1", "Yes"), (11, None, "2", "No"),
    (12, "sat", "1", "Very poor"), (13, None, "2", "Poor"), (14, None, "3", "Fair"), (15, None, "4", "Good"),
    (16, None, "5", "Very good"), (17, None, "99", "Don't know"),
    (18, "ghost", "1", "Unused"),
]

TINY_BANNERS = [(1, "gender", "Male"), (2, "gender", "Female"), (3, "gender", "Other")]

TINY_TEXTS = [("gender", "Gender: Please select one"), ("sat", "Overall satisfaction - please select one"),
              ("nps", "Likelihood to recommend; tick one")]


def write_study(spark: SparkSession, folder: str, rows, schema, codebook=(), banners=(), texts=()) -> str:
    """Write a study folder (responses and the three sheets) as single-file Parquet tables."""
    def put(name, data, ddl):
        df = spark.createDataFrame(list(data), ddl).coalesce(1)
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    put("responses", rows, schema)
    put("codebook_rows", codebook, "row_no long, variable string, code string, label string")
    put("banner_rows", banners, "row_no long, var_labels string, val_labels string")
    put("question_texts", texts, "variable string, text string")
    return folder


@pytest.fixture(scope="session")
def tiny(spark: SparkSession, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tiny"))
    return write_study(spark, folder, TINY_ROWS, TINY_SCHEMA, TINY_CODEBOOK, TINY_BANNERS, TINY_TEXTS)
