import pytest

from quarry.models import classify
from quarry.operators import passengers as ops
from quarry.plans import passenger_queries as pq

from .conftest import data_dir


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/ratings.parquet")


def test_cross_validation_chooses_best_and_scores(spark):
    folder = data_dir("sf0.01")
    train = spark.read.parquet(f"{folder}/passengers.parquet")
    cleaner = ops.PassengerCleaner().fit(train)
    cv = classify.cross_validate(cleaner.transform(train))
    results = classify.grid_results(cv)
    assert [r[0] for r in results] == [0.1, 0.01]
    assert all(r[1] >= 0.7 for r in results)
    best = max(results, key=lambda r: r[1])
    assert [r[2] for r in results].count(True) == 1 and best[2]
    manifest = spark.read.parquet(f"{folder}/manifest.parquet")
    scored = classify.predict_survival(cv.bestModel, cleaner.transform(manifest))
    assert scored.count() == manifest.count()
    assert {r.survived for r in scored.select("survived").distinct().collect()} <= {0, 1}


def test_logistic_fit_terms(spark):
    df = pq.survival_logistic_fit(spark, data_dir("sf0.01"))
    terms = [r.term for r in df.collect()]
    assert terms[0].startswith("sex=") and terms[-1] == "intercept" and "sibsp" in terms


def test_logistic_fit_training_auc(spark):
    folder = data_dir("sf0.01")
    train = spark.read.parquet(f"{folder}/passengers.parquet")
    cleaned = ops.PassengerCleaner().fit(train).transform(train)
    model = classify.survival_pipeline(0.01).fit(cleaned)
    auc = classify.auc_evaluator().evaluate(model.transform(cleaned))
    assert auc >= 0.7


def test_cross_validation_equals_crossvalidator(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    folder = data_dir("sf0.01")
    train = spark.read.parquet(f"{folder}/passengers.parquet")
    cleaned = ops.PassengerCleaner().fit(train).transform(train)
    ours = classify.cross_validate(cleaned, folds=3)
    lr = classify.logistic()
    stock = CrossValidator(
        estimator=Pipeline(stages=[classify.FormulaFeatures(), lr]),
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(classify.REG_GRID)).build(),
        evaluator=classify.auc_evaluator(), numFolds=3, foldCol="fold",
    ).fit(classify.with_folds(cleaned, 3))
    assert ours.avg_metrics == pytest.approx(list(stock.avgMetrics), abs=1e-12)
    assert classify.coefficient_rows(ours.bestModel) == classify.coefficient_rows(stock.bestModel)
