"""Ingest checks and upserts for the ratings table.

``check_ratings`` labels every raw row with the first check it fails, and
``write_outcomes`` stores good and bad rows in one pass: one scan of the input
and one write, partitioned by outcome, instead of scanning once per output.

``latest_ratings`` reduces rows to one per (user, movie) - the latest
``rated_at`` with NULL earliest, ties to the higher rating with NULL lowest.
It is idempotent: merging the same rows again changes nothing.
``merge_latest`` therefore only appends reduced updates to a stored table, and the
table is reduced again when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import DATE_LOWER, DATE_UPPER

# Valid ratings: half steps from 0.5 to 5.0.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Check names, in the order they are applied.
REASONS = ("null_field", "bad_rating", "unknown_movie", "bad_time")

VALID_DIR = "status=valid"
QUARANTINE_DIR = "status=quarantine"

#: Rows, on average, that a task reduces to the latest ratings.
ROWS_TOGETHER = 500_000

LATEST_SCHEMA = "user_id long, movie_id long, rating double, rated_at timestamp_ntz"


def check_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """All rows with ``reason``: the first failing check, NULL when all pass.

    The catalog lookup is a left join against distinct catalog ids; adaptive
    execution broadcasts that side only once it has measured it.
    """
    known = movies.select(F.col("movie_id").alias("_known_id")).distinct()
    joined = ratings.join(known, ratings["movie_id"] == known["_known_id"], "left")
    reason = (
        F.when(F.col("movie_id").isNull() | F.col("rating").isNull() | F.col("rated_at").isNull(), F.lit("null_field"))
        .when(~F.col("rating").isin(*RATING_SCALE), F.lit("bad_rating"))
        .when(F.col("_known_id").isNull(), F.lit("unknown_movie"))
        .when(~F.col("rated_at").between(F.lit(DATE_LOWER), F.lit(DATE_UPPER)), F.lit("bad_time"))
    )
    return joined.select("user_id", "movie_id", "rating", "rated_at", reason.alias("reason"))


def write_outcomes(checked: DataFrame, valid: F.Column, root: str) -> DataFrame:
    """Store rows under ``root/status=valid`` or ``root/status=quarantine``; return them as stored.

    One job writes both.  Both folders hold a table afterwards, also where no row
    is valid, or none is not.
    """
    status = F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(root)
    for folder in (VALID_DIR, QUARANTINE_DIR):
        checked.sparkSession.createDataFrame([], checked.schema).write.mode("append").parquet(f"{root}/{folder}")
    return checked.sparkSession.read.schema(checked.schema).parquet(f"{root}/{VALID_DIR}", f"{root}/{QUARANTINE_DIR}")


def reason_counts(checked: DataFrame) -> DataFrame:
    """Rows per reason (NULL = valid)."""
    return checked.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def latest_ratings(rows: DataFrame) -> DataFrame:
    """One row per (user, movie): latest ``rated_at`` (NULL earliest), then higher rating.

    Two hash aggregates over fixed-width columns, in one stage after a single
    shuffle on (user, movie): the first keeps the highest rating per exact
    time (so times become unique per pair), the second takes the latest time
    and its rating, falling back to the NULL-time rating for pairs that have
    no time at all.  Nothing is sorted, and a heavy rater's pairs are spread
    by the (user, movie) hash.  The rows are counted first, so that more of them
    mean more tasks, not larger ones.
    """
    tasks = rows.count() // ROWS_TOGETHER + 1
    per_time = (
        rows.where(F.col("movie_id").isNotNull())
        .select("user_id", "movie_id", "rating", "rated_at")
        .repartition(tasks, "user_id", "movie_id")
        .groupBy("user_id", "movie_id", "rated_at")
        .agg(F.max("rating").alias("rating"))
    )
    latest = per_time.groupBy("user_id", "movie_id").agg(
        F.max("rated_at").alias("rated_at"),
        F.max_by("rating", "rated_at").alias("_timed"),
        F.max(F.when(F.col("rated_at").isNull(), F.col("rating"))).alias("_untimed"),
    )
    rating = F.when(F.col("rated_at").isNull(), F.col("_untimed")).otherwise(F.col("_timed"))
    return latest.select("user_id", "movie_id", rating.alias("rating"), "rated_at")


def merge_latest(updates: DataFrame, path: str) -> None:
    """Merge ``updates`` into the latest-ratings table at ``path``, which is created if missing.

    Only the reduced updates are written, as new files beside the stored ones, so a
    merge costs its own size.  Nothing stored is ever changed: a merge that is
    cut off, and one that runs again, leave rows that ``read_latest_table`` reduces
    to the same result.
    """
    latest_ratings(updates).write.mode("append").parquet(path)


def read_latest_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest rating per user and movie of everything merged into ``path``."""
    return latest_ratings(spark.read.schema(LATEST_SCHEMA).parquet(path))


def compact_latest(spark: SparkSession, path: str, compacted: str) -> None:
    """Write the table at ``path`` to the new folder ``compacted`` with one row per user and movie.

    Let readers and merges use the new folder from then on.
    """
    read_latest_table(spark, path).write.mode("errorifexists").parquet(compacted)
