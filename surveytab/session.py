"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``; on a cluster it must be a shared file system. Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "surveytab",
                  shuffle_partitions: int = 8, driver_memory: str | None = None, **conf: str) -> SparkSession:
    """A SparkSession with the settings the reports are tuned for (AQE on, UTC, no UI).

    ``driver_memory`` sizes the JVM heap; in local mode the driver's heap is
    also the executors' heap, so it is the one memory setting that matters.
    It only takes effect when this call starts the JVM.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="surveytab-checkpoints-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    root = work_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


# Rows up to which a driver-side list becomes a frame of literals.
SMALL_FRAME_ROWS = 2_000


def small_frame(spark: SparkSession, rows, schema):
    """A DataFrame of a short driver-side list (question names, cut ids, file ordinals).

    ``schema`` is a DDL string or a StructType. Short lists become literal
    rows evaluated in the JVM, so using the frame needs no Python worker;
    longer lists go through ``createDataFrame``.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    rows = list(rows)
    if len(rows) > SMALL_FRAME_ROWS:
        return spark.createDataFrame(rows, schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
