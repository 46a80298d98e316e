"""Parquet table access by name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path as a pattern that only it matches: streams take a folder of files either way, a single file only so."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``, pruning to ``columns`` when given.

    A missing path raises Spark's path-not-found error; an unreadable file
    raises when the scan runs.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df
