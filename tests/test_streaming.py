import os
import uuid
from datetime import datetime

import pytest
from quarry.operators import ingest
from quarry.operators.wordcount import raw_token_counts


def _publish(spark, rows, schema, folder, name):
    side = os.path.join(folder + "-side", uuid.uuid4().hex)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(side)
    part = [f for f in os.listdir(side) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(side, part), os.path.join(folder, name))


LINE_BATCHES = [["a A  b,", ""], ["   ", " a "], ["a b,"]]


def test_more_ratings_are_reduced_in_more_tasks(spark, monkeypatch):
    rows = spark.range(2000).selectExpr("id % 50 AS user_id", "id % 7 AS movie_id", "CAST(id AS double) AS rating", "CAST(NULL AS timestamp_ntz) AS rated_at")
    whole = sorted(map(tuple, ingest.latest_ratings(rows).collect()))
    monkeypatch.setattr(ingest, "ROWS_TOGETHER", 100)
    split = ingest.latest_ratings(rows)
    assert split.rdd.getNumPartitions() == 21 and sorted(map(tuple, split.collect())) == whole and len(whole) == 350


@pytest.mark.parametrize("rows", [[], [(1, "a")], [(1, None)], [(1, "a"), (2, None)]])
def test_both_outcome_tables_always_exist(spark, scratch, rows):
    from pyspark.sql import functions as F

    got = ingest.write_outcomes(spark.createDataFrame(rows, "id long, reason string"), F.col("reason").isNull(), f"{scratch}/o")
    assert sorted(map(tuple, got.collect())) == rows
    assert spark.read.parquet(f"{scratch}/o/status=valid").count() == sum(r is None for _, r in rows)
    assert spark.read.parquet(f"{scratch}/o/status=quarantine").count() == sum(r is not None for _, r in rows)
