import pyarrow as pa
import pytest

from quarry.operators import ratings as ops
from quarry.operators import together
from quarry.plans import ratings_queries as rq

from .conftest import data_dir, rows_of, sql_rows

ORACLE = [
    ("ratings_profile", rq.ratings_profile, rq.RATINGS_PROFILE_SQL),
    ("movie_rating_stats", rq.movie_rating_stats, rq.MOVIE_RATING_STATS_SQL),
    ("movie_rating_report", rq.movie_rating_report, rq.MOVIE_RATING_REPORT_SQL),
    ("genre_rating_report", rq.genre_rating_report, rq.GENRE_RATING_REPORT_SQL),
    ("top_active_users", rq.top_active_users, rq.TOP_ACTIVE_USERS_SQL),
    ("user_activity_counts", rq.user_activity_counts, rq.USER_ACTIVITY_COUNTS_SQL),
    ("user_favourites", rq.user_favourites, rq.USER_FAVOURITES_SQL),
    ("movies_liked_together", rq.movies_liked_together, rq.MOVIES_LIKED_TOGETHER_SQL),
    ("rating_distribution", rq.rating_distribution, rq.RATING_DISTRIBUTION_SQL),
    ("ratings_first_rows", rq.ratings_first_rows, rq.RATINGS_FIRST_ROWS_SQL),
    ("ratings_hash_split", rq.ratings_hash_split, rq.RATINGS_HASH_SPLIT_SQL),
    ("rating_time_sanity", rq.rating_time_sanity, rq.RATING_TIME_SANITY_SQL),
    ("title_prefix_exclusion", rq.title_prefix_exclusion, rq.TITLE_PREFIX_EXCLUSION_SQL),
    ("title_prefix_match_any", rq.title_prefix_match_any, rq.TITLE_PREFIX_MATCH_ANY_SQL),
    ("favourites_for_users", rq.favourites_for_users, rq.FAVOURITES_FOR_USERS_SQL),
    ("ratings_ingest_validate", rq.ratings_ingest_validate, rq.RATINGS_INGEST_VALIDATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", ORACLE, ids=[o[0] for o in ORACLE])
def test_matches_reference_sql(spark, scale, name, query, sql):
    folder = data_dir(scale) if scale != "odd" else data_dir("odd")
    assert rows_of(query(spark, folder)) == sql_rows(folder, sql)


def test_long_lists_of_likes_are_split(spark, monkeypatch):
    rows = [(u, m, 5.0) for u in range(6) for m in range(40) if (u * m) % 5 != 1]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    whole = rows_of(together.liked_together(ratings))
    monkeypatch.setattr(together, "PAIRS_EACH", 100)
    assert rows_of(together.liked_together(ratings)) == whole and len(whole) == 400


def test_pairs_are_counted_in_blocks_and_single_likers_dropped(spark, monkeypatch):
    lists = pa.array([[1, 2, 3, 9], [2, 3, 9], [4, 9]], pa.list_(pa.int32()))
    ints = lambda *values: pa.array(values, pa.int32())
    batch = pa.RecordBatch.from_arrays([lists, ints(0, 0, 0), ints(9, 1, 9), ints(3, 3, 3)], names=["liked", "low", "high", "blocks"])
    counted = pa.Table.from_batches(together.count_pairs([batch, batch.slice(0, 1)])).append_column("least", pa.array([2] * 3))
    blocks = [list(together.add_counts(counted.slice(k, 1).to_batches()))[0] for k in range(3)]
    got = sorted(tuple(r.values()) for block in blocks for r in block.to_pylist())
    assert got == [(1, 2, 2), (1, 3, 2), (1, 9, 2), (2, 3, 3), (2, 9, 3), (3, 9, 2)]
    ratings = spark.createDataFrame([(u, m, 5.0) for u in range(5) for m in range(u, 30)], "user_id long, movie_id long, rating double")
    whole = rows_of(together.liked_together(ratings))
    monkeypatch.setattr(together, "PAIRS_TOGETHER", 300)
    assert rows_of(together.liked_together(ratings)) == whole and len(whole) > 200


def test_profile_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None)], "user_id long, movie_id long")
    r = ops.ratings_profile(df).first()
    assert (r.n_ratings, r.n_movies, r.n_users) == (3, 2, 2)


def test_report_order_and_duplicate_titles(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 4.0), (2, 10, 3.0), (1, 20, 5.0), (2, 20, 1.0), (3, 30, 2.0), (3, None, 2.0), (4, 99, 1.0)],
        "user_id long, movie_id long, rating double",
    )
    movies = spark.createDataFrame(
        [(10, "Same"), (20, "Same"), (20, "Same"), (30, "Other"), (40, "Unrated")], "movie_id long, title string"
    )
    got = [tuple(r) for r in ops.movie_rating_report(ratings, movies).collect()]
    assert got == [(10, "Same", 4.0, 3.0, 2), (20, "Same", 5.0, 1.0, 2), (30, "Other", 2.0, 2.0, 1)]


def test_top_users_tie_break_and_plan(spark):
    df = spark.createDataFrame([(u,) for u in [5, 5, 3, 3, 9]], "user_id long")
    assert [tuple(r) for r in ops.top_active_users(df, 2).collect()] == [(3, 2), (5, 2)]
    plan = ops.top_active_users(df, 2)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_favourites_strictly_above_threshold(spark):
    ratings = spark.createDataFrame([(3, 1, 4.0), (3, 2, 4.5), (3, 2, 4.5), (4, 2, 5.0)], "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "movie_id long, title string")
    got = [tuple(r) for r in ops.user_favourites(ratings, movies, 3, 4.0).collect()]
    assert got == [(3, 2, 4.5, "b"), (3, 2, 4.5, "b")]


def test_approximations_within_bounds(spark):
    folder = data_dir("sf0.01")
    est = rq.movie_raters_approx(spark, folder)
    exact = sql_rows(folder, "SELECT movie_id, count(*), count(DISTINCT user_id) FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id")
    got = {r.movie_id: (r.n_rows, r.raters) for r in est.collect()}
    assert len(got) == len(exact)
    for movie, n, d in exact:
        rows, raters = got[movie]
        assert rows == n
        assert abs(raters - d) <= (2 if d < 40 else 0.05 * d)
    med = {r.movie_id: (r.n, r.median) for r in rq.movie_rating_median_approx(spark, folder).collect()}
    values = sql_rows(folder, "SELECT movie_id, list(rating ORDER BY rating) FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id")
    for movie, vals in values:
        n, m = med[movie]
        assert n == len(vals)
        mid = -(-n // 2)
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == m]
        assert any(abs(r - mid) <= tol for r in ranks)


def test_favourites_of_an_existing_user_match_sql(spark):
    folder = data_dir("sf0.01")
    sql = rq.USER_FAVOURITES_SQL.replace("4169", "7")
    got = rows_of(rq.user_favourites(spark, folder, user_id=7))
    assert got and got == sql_rows(folder, sql)
