from datetime import datetime
from decimal import Decimal

import pytest

from quarry.functions.prices import price_amount, price_is_valid
from quarry.operators import purchases as ops
from quarry.models import returning
from quarry.plans import purchase_queries as uq
from quarry.sources.tables import read_table

from .conftest import data_dir, rows_of, sql_rows

ORACLE = [
    ("purchase_price_validate", uq.purchase_price_validate, uq.PURCHASE_PRICE_VALIDATE_SQL),
    ("product_price_stats", uq.product_price_stats, uq.PRODUCT_PRICE_STATS_SQL),
    ("user_distinct_transactions", uq.user_distinct_transactions, uq.USER_DISTINCT_TRANSACTIONS_SQL),
    ("user_last_purchase", uq.user_last_purchase, uq.USER_LAST_PURCHASE_SQL),
    ("buyer_retention_report", uq.buyer_retention_report, uq.BUYER_RETENTION_REPORT_SQL),
    ("daily_sales", lambda spark, folder: ops.daily_sales(read_table(spark, folder, "purchases")), uq.DAILY_SALES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", ORACLE, ids=[o[0] for o in ORACLE])
def test_matches_reference_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert rows_of(query(spark, folder)) == sql_rows(folder, sql)


@pytest.mark.parametrize(
    "text,amount",
    [
        ("20$", "20.00"), (" 20.50 $ ", "20.50"), ("$20.50", "20.50"), ("-$4.50", "-4.50"), ("-4.5$", "-4.50"),
        ("20.50", "20.50"), ("20.50 $", "20.50"), ("N/A", None), ("20.50.0$", None), ("", None), (None, None),
        ("$20$", None), ("$ 20", None), ("20.505", None), ("$-4.50", None), ("--4", None),
    ],
)
def test_price_grammar(spark, text, amount):
    r = spark.createDataFrame([(text,)], "p string").select(
        price_amount("p").alias("a"), price_is_valid("p").alias("v")
    ).first()
    assert r.a == (Decimal(amount) if amount else None)
    assert r.v is (amount is not None)


def test_stats_count_each_transaction_once(spark):
    rows = [
        ("T1", 1, "Milk", "2$"), ("T1", 1, "Milk", "2$"), ("T2", 2, "Milk", "4$"), ("T3", 2, "Milk", "-1$"),
        ("T4", 3, "Milk", "N/A"), ("T5", 3, "milk", "10$"),
    ]
    df = ops.product_price_stats(spark.createDataFrame(rows, "trans_id string, user_id long, product string, price string"))
    got = {r.product: (r.n, float(r.total), r.avg_price, r.median_price) for r in df.collect()}
    assert got == {"Milk": (3, 5.0, 5 / 3, 2.0), "milk": (1, 10.0, 10.0, 10.0)}


def test_median_even_count_is_mean_of_middle(spark):
    rows = [(f"T{i}", 1, "P", p) for i, p in enumerate(["1$", "2$", "3$", "10$"])]
    df = ops.product_price_stats(spark.createDataFrame(rows, "trans_id string, user_id long, product string, price string"))
    assert df.first().median_price == 2.5


def test_last_purchase_ties(spark):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    rows = [("TA", 1, "x", "1$", t), ("TB", 1, "y", "2$", t), ("TC", 1, "z", "3$", None), ("TD", 2, "w", "1$", None)]
    df = spark.createDataFrame(rows, "trans_id string, user_id long, product string, price string, paid_at timestamp_ntz")
    assert [tuple(r) for r in ops.user_last_purchase(df).collect()] == [(1, "TB", "y", "2$", t)]


def test_retention_over_the_turn_of_a_year(spark):
    days = [(1, "2023-11-30"), (1, "2024-02-01"), (1, "2024-02-29"), (2, "2023-11-01"), (2, None), (3, None), (4, "2024-02-10")]
    rows = [(user, day and datetime.fromisoformat(day)) for user, day in days]
    got = ops.buyer_retention(spark.createDataFrame(rows, "user_id long, paid_at timestamp_ntz")).collect()
    assert sorted((str(r.cohort), r.months_after, r.n_buyers, r.share) for r in got) == [
        ("2023-11-01", 0, 2, 1.0), ("2023-11-01", 3, 1, 0.5), ("2024-02-01", 0, 1, 1.0),
    ]


def test_return_forecast_ranks_buyers_and_ignores_later_purchases(spark):
    purchases = read_table(spark, data_dir("sf0.01"), "purchases")
    learn, judge, said = datetime(2023, 7, 1), datetime(2024, 1, 1), []
    full = {r.user_id: r for r in returning.forecast(purchases, learn, judge, report=said.append).collect()}
    past = returning.forecast(purchases.where(f"paid_at < '{judge}'"), learn, judge, report=said.append)
    past = {r.user_id: r for r in past.collect()}
    assert full.keys() == past.keys() and not any(r.returned for r in past.values())
    assert all(abs(full[u].probability - past[u].probability) < 1e-9 and 0 <= full[u].probability <= 1 for u in full)
    came, stayed = ([r.probability for r in full.values() if r.returned is outcome] for outcome in (True, False))
    area = sum((a > b) + (a == b) / 2 for a in came for b in stayed) / len(came) / len(stayed)
    assert area >= 0.65 and float(said[0].split()[-1]) == pytest.approx(area)


def test_buyers_at_a_cutoff(spark):
    at = datetime(2024, 1, 1)
    rows = [
        (1, "a", datetime(2023, 12, 22)), (1, "a", datetime(2023, 12, 22)), (1, "b", datetime(2023, 9, 23)), (1, "c", at),
        (2, "d", datetime(2023, 12, 31)), (2, "e", datetime(2024, 3, 31)), (3, "f", at), (4, "g", None),
    ]
    got = returning.buyers_at(spark.createDataFrame(rows, "user_id long, trans_id string, paid_at timestamp_ntz"), at)
    logs = {r.user_id: (round(2.718281828459045 ** r.recency - 1), round(2.718281828459045 ** r.orders - 1), r.returned) for r in got.collect()}
    assert logs == {1: (10, 2, True), 2: (1, 1, False)}


def test_forecast_needs_known_outcomes_and_both_kinds_of_buyers(spark):
    rows = spark.createDataFrame([(1, "a", datetime(2023, 1, 1))], "user_id long, trans_id string, paid_at timestamp_ntz")
    with pytest.raises(ValueError):
        returning.forecast(rows, datetime(2023, 12, 1), datetime(2024, 1, 1))
    one = returning.forecast(rows, datetime(2023, 7, 1), datetime(2024, 1, 1), report=lambda text: None).collect()
    assert [tuple(r) for r in one] == [(1, 0.0, False)]
