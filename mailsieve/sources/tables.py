"""Loading the raw tables of one data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder``; columns not used downstream are pruned at the scan by Catalyst."""
    return spark.read.parquet(table_path(folder, name))
