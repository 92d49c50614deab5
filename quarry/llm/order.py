"""Consecutive numbers for rows in a given order, without putting any group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_dir


def numbered(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the place of each row, from 0, among those of its ``group`` in the given order.

    Rows are sorted across all tasks and stored with their place in the task's output.
    Only how many rows of each group lie in each task is then summed up, so a
    group of any size is numbered by many tasks.  ``group`` must not be NULL.
    """
    path = work_dir(rows.sparkSession, "sorted")
    rows.orderBy(group, *order).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_row", 33))
    parts = stored.groupBy(group, "_task").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    place = F.col("_row") - F.col("_first") + F.col("_before")
    return stored.join(parts, [group, "_task"]).withColumn(name, place).drop("_row", "_task", "_first", "_before")
