"""Which buyers will buy again soon: a logistic regression over their purchase history.

A buyer is described at a cut-off by purchases before it alone: how long ago
the last one was, how long the buyer has been one, how many transactions they
made in all and lately, and how overdue the next one is by their usual pace.
The model learns at one cut-off and is applied at a later one, so it is judged
the way it is used.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.models.classify import score_auc

#: Days before the cut-off over which recent transactions are counted.
RECENT_DAYS = (30, 90, 365)

FEATURES = ("recency", "tenure", "orders", "overdue", *(f"orders_{days}" for days in RECENT_DAYS))


def buyers_at(purchases: DataFrame, cutoff: datetime, days: int = 90) -> DataFrame:
    """Every buyer with a purchase before ``cutoff``: ``user_id``, ``FEATURES`` and ``returned``.

    ``returned`` tells whether a purchase falls in the ``days`` from the cut-off on.
    A transaction paid before it and again after it counts on both sides.
    """
    at, end = F.lit(cutoff).cast("timestamp_ntz"), F.lit(cutoff + timedelta(days=days)).cast("timestamp_ntz")
    paid = purchases.where(F.col("paid_at").isNotNull() & (F.col("paid_at") < end))
    before = F.col("paid_at") < at
    orders = paid.groupBy("user_id", "trans_id").agg(F.min(F.when(before, F.col("paid_at"))).alias("first"), F.max("paid_at").alias("last"))
    age = F.date_diff(at, "first")
    buyers = orders.groupBy("user_id").agg(
        F.min(age).alias("last_age"),
        F.max(age).alias("first_age"),
        F.count("first").alias("n"),
        *[F.count_if(age <= recent).alias(f"n_{recent}") for recent in RECENT_DAYS],
        F.max(F.col("last") >= at).alias("returned"),
    )
    pace = (F.col("first_age") - F.col("last_age") + 1) / F.col("n")
    return buyers.where(F.col("n") > 0).select(
        "user_id",
        F.log1p("last_age").alias("recency"),
        F.log1p("first_age").alias("tenure"),
        F.log1p("n").alias("orders"),
        F.log1p(F.col("last_age") / pace).alias("overdue"),
        *[F.log1p(f"n_{recent}").alias(f"orders_{recent}") for recent in RECENT_DAYS],
        "returned",
    )


def forecast(purchases: DataFrame, learn_at: datetime, judge_at: datetime, days: int = 90, report=None) -> DataFrame:
    """``user_id, probability, returned`` of every buyer at ``judge_at``, by a model of those at ``learn_at``.

    The area under the ROC curve goes to ``report`` (printed by default).  The outcomes at
    ``learn_at`` must be known at ``judge_at``, so the two lie at least ``days`` apart.
    If all buyers at ``learn_at`` did the same, everyone gets that share as probability, and 0.5 if there were none.
    """
    if judge_at < learn_at + timedelta(days=days):
        raise ValueError(f"outcomes at {learn_at} are not known yet at {judge_at}")
    known = buyers_at(purchases, learn_at, days).withColumn("label", F.col("returned").cast("double"))
    known = known.persist(StorageLevel.MEMORY_AND_DISK)
    later = buyers_at(purchases, judge_at, days)
    try:
        share = known.agg(F.avg("label")).first()[0]
        if share in (None, 0.0, 1.0):
            scored = later.select("user_id", F.lit(0.5 if share is None else share).alias("probability"), "returned")
        else:
            regression = LogisticRegression(maxIter=50, regParam=0.01)
            model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), regression]).fit(known)
            chance = F.get(vector_to_array("probability"), F.lit(1))
            scored = model.transform(later).select("user_id", chance.alias("probability"), "returned")
    finally:
        known.unpersist()
    _, _, auc = score_auc(scored, "probability", "returned")
    (report or print)(f"area under the ROC curve at {judge_at:%Y-%m-%d}: {auc}")
    return scored
