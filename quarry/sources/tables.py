"""Parquet tables stored one folder (or file) per table under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Only the columns a query later selects are read and filters reach the
    Parquet scan, because the plan stays declarative.
    """
    return spark.read.parquet(table_path(folder, name))


def distributed_values(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Distribute a small driver-side collection as a table (e.g. parameters)."""
    return spark.createDataFrame(rows, schema)


def register_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Register Parquet tables from ``folder`` as temporary views for ``spark.sql``."""
    frames = {name: read_table(spark, folder, name) for name in names}
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return frames
