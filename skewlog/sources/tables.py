"""Access to the project's Parquet tables inside a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one table, e.g. ``access_log`` or ``host_lines``."""
    return spark.read.parquet(table_path(table_dir, name))


def read_with_occurrence(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a table plus ``_file`` and ``_row``, a stable key of each row occurrence.

    Tables without a unique key (the access log repeats rows) still need a key
    per occurrence for reproducible sampling; the file's path (names repeat across
    partition folders) and the row's index inside the file give one that does not depend on how the files are
    split into partitions.
    """
    df = spark.read.parquet(table_path(table_dir, name))
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
