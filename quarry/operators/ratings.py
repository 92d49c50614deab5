"""Ratings analytics: profiles, per-movie statistics, activity and previews.

Inputs are a ratings table ``(user_id, movie_id, rating, rated_at)`` and a
movie catalog ``(movie_id, title, genres)``.  Ratings are taken as they are:
repeated rows, late rows and off-scale values all count.

Scale notes.  One movie can hold a tenth of all ratings and one user a large
share too.  Every aggregate here is decomposable (count, min, max, sums) or a
distinct count, which Spark runs as a partial aggregate on the
``(movie, user)`` pair before the shuffle on ``movie``; a hot key therefore
contributes one row per map task to the final shuffle, never all its rows to
one task.  Joins with the catalog are left to adaptive execution, which turns
them into broadcast joins only after measuring the catalog side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import within_dates


def distinct_catalog(movies: DataFrame) -> DataFrame:
    """One row per movie.

    Catalog rows of the same movie are exact copies, so collapsing exact
    repeats leaves one row per movie; ``distinct`` runs as a hash aggregate
    with map-side de-duplication.
    """
    return movies.distinct()


def ratings_profile(ratings: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """One row: ``n_ratings``, ``n_movies`` (NULL counts as a value) and ``n_users``.

    The struct wrapper makes a NULL id count as one distinct value, like
    ``select(c).distinct().count()``, while staying a single aggregate.
    """
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct(F.struct(F.col(item))).alias("n_movies"),
        F.count_distinct(F.struct(F.col(user))).alias("n_users"),
    )


def movie_rating_stats(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating"
) -> DataFrame:
    """Per movie (NULL is one group): ``maxr``, ``minr`` and distinct raters ``cntu``."""
    return ratings.groupBy(item).agg(
        F.max(rating).alias("maxr"),
        F.min(rating).alias("minr"),
        F.count_distinct(F.col(user)).alias("cntu"),
    )


def movie_rating_report(ratings: DataFrame, movies: DataFrame, item: str = "movie_id") -> DataFrame:
    """Per-movie statistics with titles, most distinct raters first.

    The statistics are aggregated before the join (one row per movie), then
    matched to the de-duplicated catalog; unrated movies and ratings with a
    NULL or unknown movie drop out.  Equal titles stay separate rows.
    Ordered by ``cntu`` descending, then ``movie_id``.
    """
    stats = movie_rating_stats(ratings, item=item)
    catalog = distinct_catalog(movies.select(item, "title"))
    return (
        stats.join(catalog, item, "inner")
        .select(item, "title", "maxr", "minr", "cntu")
        .orderBy(F.desc("cntu"), F.asc(item))
    )


def user_activity(ratings: DataFrame, user: str = "user_id") -> DataFrame:
    """Rating rows per user (rows, not distinct movies): ``user_id, ct``."""
    return ratings.groupBy(user).agg(F.count(F.lit(1)).alias("ct"))


def top_active_users(ratings: DataFrame, k: int = 10, user: str = "user_id") -> DataFrame:
    """The ``k`` users with the most rating rows, ties to the smaller id.

    A sort with a limit plans as a top-k (``TakeOrderedAndProject``): each
    task keeps only ``k`` rows, there is no full sort.
    """
    return user_activity(ratings, user).orderBy(F.desc("ct"), F.asc(user)).limit(k)


def user_favourites(
    ratings: DataFrame,
    movies: DataFrame,
    user_id: int = 4169,
    threshold: float = 4.0,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
) -> DataFrame:
    """Movies one user rated strictly above ``threshold``, with their titles.

    The user filter reaches the Parquet scan, so only that user's row groups
    are decoded.  Repeated rating rows stay repeated; catalog copies count once.
    """
    mine = ratings.where((F.col(user) == F.lit(user_id)) & (F.col(rating) > F.lit(threshold)))
    catalog = distinct_catalog(movies.select(item, "title"))
    return mine.join(catalog, item, "inner").select(user, item, rating, "title")


def favourites_for_users(ratings: DataFrame, movies: DataFrame, users: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Movies that the users of a list (``user_id``, of any length) rated above ``threshold``, with titles.

    A user listed twice counts once.  Repeated ratings stay; catalog copies count once.
    """
    liked = ratings.where(F.col("rating") > F.lit(threshold)).join(users.select("user_id").distinct(), "user_id", "left_semi")
    return liked.join(movies.select("movie_id", "title").distinct(), "movie_id").select("user_id", "movie_id", "rating", "title")


def rating_distribution(ratings: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows per rating value, NULL being one value: ``rating, n``."""
    return ratings.groupBy(rating).agg(F.count(F.lit(1)).alias("n"))


def first_rows(
    ratings: DataFrame, n: int = 20, order: tuple[str, ...] = ("user_id", "movie_id", "rated_at", "rating")
) -> DataFrame:
    """A repeatable preview: the first ``n`` rows in a fixed order, with ``pos``.

    Each order column ascends with NULLs first.  The sort-with-limit keeps
    ``n`` rows per task; numbering then touches only those ``n`` rows.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    head = ratings.orderBy(*keys).limit(n)
    return head.withColumn("pos", F.row_number().over(Window.orderBy(*keys)).cast("int")).select(
        "pos", *ratings.columns
    )


def movie_raters_approx(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", lg_config_k: int = 14
) -> DataFrame:
    """Per movie: exact ``n_rows`` and an estimate ``raters`` of distinct users.

    Each task builds one HyperLogLog sketch per movie (DataSketches) and only
    the sketches are shuffled and unioned, never one row per (movie, user)
    pair.  Sketches of rarely rated movies stay small coupon lists that count
    almost exactly; the hot movie's sketch is a fixed 2^k registers.  With
    ``lg_config_k=14`` the relative standard error is about 0.8%.
    """
    return (
        ratings.where(F.col(item).isNotNull())
        .groupBy(item)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(user), lg_config_k)).alias("raters"),
        )
    )


def movie_rating_median_approx(
    ratings: DataFrame, item: str = "movie_id", rating: str = "rating", accuracy: int = 1000
) -> DataFrame:
    """Per movie: number of non-null ratings ``n`` and an approximate ``median``.

    ``percentile_approx`` keeps a bounded summary per group and returns one of
    the actual values, with rank error at most ``n / accuracy`` (0.1% by
    default); the summary's size grows with ``accuracy``, not with ``n``.
    """
    return (
        ratings.where(F.col(item).isNotNull() & F.col(rating).isNotNull())
        .groupBy(item)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(rating, 0.5, accuracy).alias("median"),
        )
    )


def rating_time_sanity(ratings: DataFrame, time_col: str = "rated_at") -> DataFrame:
    """Rating times outside 1910-01-01 .. 2200-01-01 (inclusive) become NULL in ``rated_at_ok``."""
    return ratings.select("user_id", "movie_id", time_col, within_dates(time_col).alias(f"{time_col}_ok"))


def genre_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: ``n_movies``, ``n_ratings`` of those movies and their ``mean_rating`` (NULL if none).

    A movie counts fully in each of its genres.  Ratings are summed per movie
    before the join, so only one row per movie meets the catalog.
    """
    per_movie = (
        ratings.where("movie_id IS NOT NULL AND rating IS NOT NULL")
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )
    genres = F.array_distinct(F.split("genres", r"\|"))
    return (
        distinct_catalog(movies)
        .select("movie_id", F.explode(genres).alias("genre"))
        .where("genre <> ''")
        .join(per_movie, "movie_id", "left")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )
