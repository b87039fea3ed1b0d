"""Session defaults and the shared working folder for jobs that write.

Jobs that persist intermediate tables, models or outputs write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never under a machine-local temporary folder.
Only when a session has no checkpoint folder at all (a laptop or a test) is one created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "clickpath", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution, no web UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; creates a local one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="clickpath-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/clickpath/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows under ``path``, or none as long as nothing was written there."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def materialize(df, schema=None):
    """Writes ``df`` once as Parquet under the shared checkpoint folder and returns a frame reading it.

    Used where one aggregate feeds several branches of a plan: the branches read the written
    result instead of recomputing it from the source, and the lineage is cut, so a lost executor
    costs a re-read, not a recomputation from raw input. Parquet keeps the copy columnar.
    ``schema`` reads the same columns as other types that are stored alike, such as vectors.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)
