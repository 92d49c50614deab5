"""Key-value text sinks for count tables.

Both sinks refuse to write into an existing folder, so a finished result is
never mixed with a new one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def format_pairs(df: DataFrame, key: str, value: str, sep: str) -> DataFrame:
    """One ``line`` per row: key, separator, value in decimal."""
    return df.select(F.concat_ws(sep, F.col(key), F.col(value).cast("string")).alias("line"))


def write_pairs(df: DataFrame, path: str, key: str = "word", value: str = "cnt", sep: str = ";") -> None:
    """Write ``key<sep>value`` lines, one file per partition, in no set order.

    Every task writes its own part file, so this scales with the cluster.
    Fails if ``path`` exists.
    """
    format_pairs(df, key, value, sep).write.mode("errorifexists").text(path)


def write_sorted_pairs_file(
    df: DataFrame, path: str, key: str = "word", value: str = "cnt", sep: str = "\t"
) -> None:
    """Write ``key<sep>value`` lines as exactly one file, ascending by key.

    Keys sort by code point (Spark compares strings as UTF-8 bytes).  A single
    file means a single writer task; the input here is one row per distinct
    key (a vocabulary), not the raw data.  Fails and leaves ``path`` unchanged
    if it exists.
    """
    lines = (
        df.select(F.col(key).alias("_k"), F.concat_ws(sep, F.col(key), F.col(value).cast("string")).alias("line"))
        .repartition(1)
        .sortWithinPartitions("_k")
        .select("line")
    )
    lines.write.mode("errorifexists").text(path)


def for_each_row(df: DataFrame, action: Callable[[Row], None]) -> None:
    """Run a side effect for every row on the executors, in no set order."""
    df.foreach(action)


def for_each_partition(df: DataFrame, action: Callable[[Iterable[Row]], None]) -> None:
    """Run a side effect once per partition (open one connection, send many rows)."""
    df.foreachPartition(action)
