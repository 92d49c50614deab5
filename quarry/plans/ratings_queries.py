"""Queries over the ratings table and the movie catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import starts_with_any
from quarry.operators import ingest, ratings as ops, splits, together
from quarry.session import work_dir
from quarry.sources.tables import distributed_values, read_table

# Title prefixes used by the prefix filters.
TITLE_PREFIXES = ("The ", "A ")


def _ratings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ratings")


def _movies(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "movies")


def ratings_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Number of ratings, distinct rated movies (NULL counts) and distinct raters."""
    return ops.ratings_profile(_ratings(spark, tables))


def movie_rating_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per movie: highest and lowest rating and distinct raters."""
    return ops.movie_rating_stats(_ratings(spark, tables))


def movie_rating_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-movie rating range and distinct raters with titles, most-rated first."""
    return ops.movie_rating_report(_ratings(spark, tables), _movies(spark, tables))


def genre_rating_report(spark: SparkSession, tables: str) -> DataFrame:
    """Movies, ratings and mean rating of every genre."""
    return ops.genre_rating_report(_ratings(spark, tables), _movies(spark, tables))


def top_active_users(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most rating rows."""
    return ops.top_active_users(_ratings(spark, tables), k)


def user_activity_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rating rows of every user."""
    return ops.user_activity(_ratings(spark, tables))


def user_favourites(spark: SparkSession, tables: str, user_id: int = 4169, threshold: float = 4.0) -> DataFrame:
    """Movies one user rated above a threshold, with titles."""
    return ops.user_favourites(_ratings(spark, tables), _movies(spark, tables), user_id, threshold)


def favourites_for_users(
    spark: SparkSession, tables: str, user_ids=(7, 100, 101, 4169), threshold: float = 4.0
) -> DataFrame:
    """Movies that the listed users rated above a threshold, with titles."""
    users = distributed_values(spark, [(user,) for user in user_ids], "user_id long")
    return ops.favourites_for_users(_ratings(spark, tables), _movies(spark, tables), users, threshold)


def movies_liked_together(spark: SparkSession, tables: str) -> DataFrame:
    """For every movie, the ten other movies whose likers overlap most with its own."""
    return together.liked_together(_ratings(spark, tables))


def rating_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per rating value, to spot off-scale and missing values."""
    return ops.rating_distribution(_ratings(spark, tables))


def ratings_first_rows(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first ``n`` ratings in (user, movie, time, rating) order, with positions."""
    return ops.first_rows(_ratings(spark, tables), n)


def movie_raters_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct raters per movie, with exact row counts."""
    return ops.movie_raters_approx(_ratings(spark, tables))


def movie_rating_median_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median rating per movie."""
    return ops.movie_rating_median_approx(_ratings(spark, tables))


def ratings_hash_split(spark: SparkSession, tables: str) -> DataFrame:
    """Every rating with its repeatable 80/20 ``part``."""
    return splits.hash_split(_ratings(spark, tables))


def ratings_random_split(spark: SparkSession, tables: str) -> DataFrame:
    """Every rating with a seeded random 80/20 ``part``."""
    return splits.random_split(_ratings(spark, tables))


def rating_time_sanity(spark: SparkSession, tables: str) -> DataFrame:
    """Rating times outside the sane calendar range blanked out in ``rated_at_ok``."""
    return ops.rating_time_sanity(_ratings(spark, tables))


def title_prefix_exclusion(spark: SparkSession, tables: str, prefixes=TITLE_PREFIXES) -> DataFrame:
    """Movies whose title starts with none of the prefixes (NULL titles dropped)."""
    return _movies(spark, tables).where(~starts_with_any("title", prefixes)).select("movie_id", "title")


def title_prefix_match_any(spark: SparkSession, tables: str, prefixes=TITLE_PREFIXES) -> DataFrame:
    """Movies whose title starts with at least one of the prefixes."""
    return _movies(spark, tables).where(starts_with_any("title", prefixes)).select("movie_id", "title")


def ratings_ingest_validate(
    spark: SparkSession, tables: str, output: str | None = None, report=None
) -> DataFrame:
    """Check raw ratings, store good rows and quarantined rows, return all with ``reason``.

    Good rows land in ``<output>/status=valid`` and bad ones with their reason
    in ``<output>/status=quarantine``, written in one pass.  Row counts per
    reason (NULL for valid rows) are computed from the stored tables, reading
    only the ``reason`` column, and handed to ``report`` (printed by default).
    The returned rows are read back from both tables.
    """
    checked = ingest.check_ratings(_ratings(spark, tables), _movies(spark, tables))
    root = output or work_dir(spark, "ratings-ingest")
    stored = ingest.write_outcomes(checked, F.col("reason").isNull(), root)
    counts = {r["reason"]: r["n"] for r in ingest.reason_counts(stored).collect()}
    order = [None, *ingest.REASONS]
    (report or print)("rows per reason: " + ", ".join(f"{k or 'valid'}={counts.get(k, 0)}" for k in order))
    return stored


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each query returns; the tests compare the queries with them.

# Ratings, distinct movies (NULL counted as one value) and distinct users.
RATINGS_PROFILE_SQL = """
SELECT count(*) AS n_ratings,
       count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS n_movies,
       count(DISTINCT user_id) AS n_users
FROM ratings
"""

# Per movie, NULL one group: rating range and distinct raters.
MOVIE_RATING_STATS_SQL = """
SELECT movie_id, max(rating) AS maxr, min(rating) AS minr, count(DISTINCT user_id) AS cntu
FROM ratings GROUP BY movie_id
"""

# Per-movie statistics joined to the distinct catalog rows.
MOVIE_RATING_REPORT_SQL = """
SELECT s.movie_id, m.title, s.maxr, s.minr, s.cntu
FROM (SELECT movie_id, max(rating) AS maxr, min(rating) AS minr, count(DISTINCT user_id) AS cntu
      FROM ratings GROUP BY movie_id) s
JOIN (SELECT DISTINCT movie_id, title FROM movies) m ON s.movie_id = m.movie_id
"""

# Ten most active users, ties to the smaller id.
TOP_ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS ct FROM ratings GROUP BY user_id ORDER BY ct DESC, user_id LIMIT 10
"""

# Rating rows per user.
USER_ACTIVITY_COUNTS_SQL = "SELECT user_id, count(*) AS ct FROM ratings GROUP BY user_id"

# User 4169's ratings above 4 with titles.
USER_FAVOURITES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, m.title
FROM ratings r JOIN (SELECT DISTINCT movie_id, title FROM movies) m ON r.movie_id = m.movie_id
WHERE r.user_id = 4169 AND r.rating > 4
"""

# Rows per rating value.
RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"

# First twenty rows in the fixed order.
RATINGS_FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST,
                                        rated_at NULLS FIRST, rating NULLS FIRST) AS INTEGER) AS pos,
       user_id, movie_id, rating, rated_at
FROM ratings ORDER BY pos LIMIT 20
"""

# Every rating with its hash-split part.
RATINGS_HASH_SPLIT_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN CAST('0x' || substr(md5(concat_ws(':', '0', user_id, movie_id)), 1, 8) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS part
FROM ratings
"""

# Rating times outside the sane range blanked out.
RATING_TIME_SANITY_SQL = """
SELECT user_id, movie_id, rated_at,
       CASE WHEN rated_at BETWEEN TIMESTAMP '1910-01-01 00:00:00' AND TIMESTAMP '2200-01-01 00:00:00'
            THEN rated_at END AS rated_at_ok
FROM ratings
"""

# Titles starting with neither prefix.
TITLE_PREFIX_EXCLUSION_SQL = """
SELECT movie_id, title FROM movies
WHERE title IS NOT NULL AND NOT starts_with(title, 'The ') AND NOT starts_with(title, 'A ')
"""

# Titles starting with either prefix.
TITLE_PREFIX_MATCH_ANY_SQL = """
SELECT movie_id, title FROM movies WHERE starts_with(title, 'The ') OR starts_with(title, 'A ')
"""

# Every rating with the first failing check.
RATINGS_INGEST_VALIDATE_SQL = """
SELECT user_id, movie_id, rating, rated_at,
  CASE WHEN movie_id IS NULL OR rating IS NULL OR rated_at IS NULL THEN 'null_field'
       WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
       WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
       WHEN rated_at < TIMESTAMP '1910-01-01 00:00:00' OR rated_at > TIMESTAMP '2200-01-01 00:00:00' THEN 'bad_time'
  END AS reason
FROM ratings
"""

FAVOURITES_FOR_USERS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, m.title
FROM ratings r JOIN (SELECT DISTINCT movie_id, title FROM movies) m USING (movie_id)
WHERE r.rating > 4 AND r.user_id IN (7, 100, 101, 4169)
"""

# Movies, ratings and mean rating per genre; a movie counts in each of its genres.
GENRE_RATING_REPORT_SQL = """
WITH listed AS (SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM (SELECT DISTINCT * FROM movies)),
     rated AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT genre, count(*) AS n_movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings, sum(total) / sum(n) AS mean_rating
FROM listed LEFT JOIN rated USING (movie_id) WHERE genre <> '' GROUP BY genre
"""

# For every movie, the ten others that share the largest part of their likers with it.
MOVIES_LIKED_TOGETHER_SQL = """
WITH liked AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating > 4 AND movie_id IS NOT NULL),
     likers AS (SELECT movie_id, count(*) AS n FROM liked GROUP BY movie_id),
     pairs AS (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_both
               FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 2),
     scored AS (SELECT p.*, p.n_both / (a.n + b.n - p.n_both) AS similarity
                FROM pairs p JOIN likers a ON a.movie_id = p.movie_id JOIN likers b ON b.movie_id = p.other_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, n_both DESC, other_id) AS INTEGER) AS rank,
       other_id, n_both, similarity
FROM scored QUALIFY rank <= 10
"""
