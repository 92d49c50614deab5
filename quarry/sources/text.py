"""Text sources: a folder tree of files read as one row per line.

``read_text_folder`` is the batch equivalent of reading every file of a
folder as lines while keeping the file each line came from.  ``number_rows``
gives rows of one file their 1-based position without moving all rows into a
single task: each partition is counted, the (tiny) per-partition counts are
turned into offsets, and every row adds its offset to its rank within its
partition.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?")


def _root_fragment(folder: str) -> str:
    """The part of ``folder`` that appears verbatim inside a qualified file URI."""
    stripped = _SCHEME.sub("", folder)
    if stripped == folder:  # plain local path
        stripped = os.path.abspath(folder)
    return re.sub("/{2,}", "/", stripped).rstrip("/") + "/"


def decoded_file_path() -> F.Column:
    """The source file of each row, percent-decoding the URI but keeping '+' literal."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row ``line`` per line of a file or of every file under a folder tree.

    Lines are split on ``line_sep`` only, so carriage returns and tabs stay in
    the text; a file's final newline adds no row.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", line_sep)
        .text(path)
        .withColumnRenamed("value", "line")
    )


def read_text_folder(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Rows ``(path, line)``: every line of every file under ``folder``.

    ``path`` is the file's path relative to ``folder``.  Files are split across
    tasks by size, so one very large file does not end up in a single task.
    As everywhere in Spark, files and folders whose names start with ``_`` or
    ``.`` are treated as metadata (``_SUCCESS``, checksums) and not read.
    """
    fragment = _root_fragment(folder)
    full = decoded_file_path()
    rel = F.substr(full, F.instr(full, F.lit(fragment)) + F.lit(len(fragment)))
    return read_lines(spark, folder, line_sep).select(rel.alias("path"), F.col("line"))


def number_rows(df: DataFrame, start: int = 1, name: str = "line_no") -> DataFrame:
    """Add a consecutive position to rows in their current (file) order.

    Equivalent to ``zipWithIndex``: positions follow partition order, then row
    order within a partition.  ``monotonically_increasing_id`` keeps the
    record number within its partition in the lower 33 bits, so a row's
    position is its partition's offset plus that number.  The offsets come
    from one count per partition, a table with one row per partition that is
    broadcast back; no row moves between tasks.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_within", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_within") + F.lit(start)).cast("long"))
        .drop("_pid", "_within", "_off")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(line_no, line)`` of one text file, ``line_no`` 1-based in file order."""
    lines = read_lines(spark, path)
    numbered = number_rows(lines)
    return numbered.select("line_no", "line")
