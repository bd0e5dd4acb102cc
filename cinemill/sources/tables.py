"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir`` (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``base_dir``.  The scan is lazy, so later filters and column choices
    are pushed into the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))
