"""Session settings and shared scratch space.

``build_session`` gives the settings this library is tuned for: adaptive query
execution with skew-join splitting, partition sizes that suit large files, and
the UI off for batch runs.  ``scratch_dir`` returns a fresh folder for jobs
that must write tables when the caller names none: under the cluster's shared
``spark.checkpoint.dir``, or else under the warehouse folder, both of which a
cluster keeps on storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "skewlog", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The Spark context is pointed at it if it is not already.  Raises when the
    session names no such folder, because intermediate data must live on
    storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured and not current:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if not current:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    return configured or current


def output_root(spark: SparkSession) -> str:
    """Shared storage for job outputs: ``spark.checkpoint.dir``, else the warehouse folder."""
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for a job's output under ``output_root``."""
    return f"{output_root(spark).rstrip('/')}/skewlog/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back, which cuts its lineage.

    Later steps then see one fixed result even when executors are lost, and
    columns such as partition numbers keep their values.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
