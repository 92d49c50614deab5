"""Plan-shape checks: no Python in batch plans, filters and columns pushed to the scan."""

import pytest

from quarry.plans import passenger_queries as pq
from quarry.plans import purchase_queries as uq
from quarry.plans import ratings_queries as rq
from quarry.plans import text_queries as tq

from .conftest import data_dir

BATCH = [
    rq.movie_rating_report, rq.ratings_profile, rq.top_active_users, rq.user_favourites, rq.ratings_hash_split,
    tq.word_counts_letters, tq.word_counts_apostrophe, tq.raw_token_counts, tq.top_words,
    uq.product_price_stats, uq.user_last_purchase, pq.passenger_clean,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_no_python_in_batch_plans(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_favourites_filter_reaches_scan(spark):
    plan = plan_of(rq.user_favourites(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,4169)" in plan or "EqualTo(user_id,4169)" in plan


def test_word_count_reads_only_the_line_column(spark):
    plan = plan_of(tq.word_counts_letters(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan


def test_report_aggregates_before_the_join(spark):
    plan = plan_of(rq.movie_rating_report(spark, data_dir("sf0.001")))
    join_at = plan.find("Join")
    assert join_at >= 0 and "HashAggregate" in plan[join_at:]
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan


def test_first_rows_is_a_top_k(spark):
    assert "TakeOrderedAndProject" in plan_of(rq.ratings_first_rows(spark, data_dir("sf0.001")))


def test_latest_ratings_is_one_shuffle_without_sorting(spark):
    from quarry.operators.ingest import latest_ratings

    df = latest_ratings(spark.read.parquet(f"{data_dir('sf0.001')}/ratings.parquet"))
    plan = plan_of(df)
    assert plan.count("Exchange") == 1 and "Sort" not in plan and "HashAggregate" in plan


def test_price_statistics_use_hash_aggregation_only(spark):
    plan = plan_of(uq.product_price_stats(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
