import pytest
from pyspark.ml.feature import RFormula
from pyspark.sql import functions as F

from quarry.models import classify
from quarry.operators import passengers as ops
from quarry.plans import passenger_queries as pq

from .conftest import data_dir, rows_of, sql_rows

ORACLE = [
    ("embarked_port_names", pq.embarked_port_names, pq.EMBARKED_PORT_NAMES_SQL),
    ("fare_keep_positive", pq.fare_keep_positive, pq.FARE_KEEP_POSITIVE_SQL),
    ("cabin_presence_flag", pq.cabin_presence_flag, pq.CABIN_PRESENCE_FLAG_SQL),
    ("family_size_sum", pq.family_size_sum, pq.FAMILY_SIZE_SUM_SQL),
    ("passenger_columns_renamed", pq.passenger_columns_renamed, pq.PASSENGER_COLUMNS_RENAMED_SQL),
    ("passenger_age_impute", pq.passenger_age_impute, pq.PASSENGER_AGE_IMPUTE_SQL),
    ("passenger_embarked_impute", pq.passenger_embarked_impute, pq.PASSENGER_EMBARKED_IMPUTE_SQL),
    ("passenger_clean", pq.passenger_clean, pq.PASSENGER_CLEAN_SQL),
    ("passenger_age_by_title", pq.passenger_age_by_title, pq.PASSENGER_AGE_BY_TITLE_SQL),
    ("survival_auc_by_fare", pq.survival_auc_by_fare, pq.SURVIVAL_AUC_BY_FARE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", ORACLE, ids=[o[0] for o in ORACLE])
def test_matches_reference_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert rows_of(query(spark, folder)) == sql_rows(folder, sql)


def test_age_imputation_uses_training_mean_with_zeros(spark):
    train = spark.createDataFrame([(10.0,), (20.0,), (0.0,), (None,)], "age double")
    score = spark.createDataFrame([(None,), (0.0,), (50.0,)], "age double")
    model = ops.AgeImputer().fit(train)
    assert model.mean == 10.0
    assert [r.age for r in model.transform(train).collect()] == [10.0, 20.0, 10.0, 10.0]
    assert [r.age for r in model.transform(score).collect()] == [10.0, 10.0, 50.0]


def test_embarked_default_is_constant(spark):
    df = spark.createDataFrame([("C",), ("",), (None,), (" ",), ("s",)], "embarked string")
    assert [r.embarked for r in df.select(ops.fill_embarked()).collect()] == ["C", "S", "S", " ", "s"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_formula_matches_rformula_on_training_rows(spark, scale):
    folder = data_dir(scale)
    train = spark.read.parquet(f"{folder}/passengers.parquet")
    cleaned = ops.PassengerCleaner().fit(train).transform(train)
    ours = classify.FormulaFeatures().fit(cleaned).transform(cleaned).select("passenger_id", "label", "features")
    theirs = (
        RFormula(formula="survived ~ sex + pclass + sibsp + embarked", featuresCol="f2", labelCol="l2")
        .fit(cleaned).transform(cleaned).select("passenger_id", "l2", "f2")
    )
    a = sorted((r.passenger_id, r.label, tuple(r.features.toArray())) for r in ours.collect())
    b = sorted((r.passenger_id, r.l2, tuple(r.f2.toArray())) for r in theirs.collect())
    assert a == b


def test_formula_levels_and_unseen_level(spark):
    df = spark.createDataFrame([("a", 1.0, 0), ("a", 2.0, 1), ("b", 3.0, 0), ("c", 4.0, 1)], "k string, n double, y int")
    model = classify.FormulaFeatures(label="y", terms=[("k", "category"), ("n", "number")]).fit(df)
    assert model.feature_names == ["k=a", "k=b", "n"]
    new = spark.createDataFrame([("z", 5.0, 0)], "k string, n double, y int")
    assert list(model.transform(new).first().features.toArray()) == [0.0, 0.0, 5.0]


def test_features_query_shape(spark):
    df = pq.passenger_formula_features(spark, data_dir("sf0.01"))
    assert df.dtypes == [("passenger_id", "bigint"), ("label", "double"), ("features", "array<double>")]
    sizes = {r.n for r in df.select(F.size("features").alias("n")).distinct().collect()}
    assert len(sizes) == 1


def test_auc_exact_against_pairs(spark):
    rows = [(1.0, 1), (2.0, 0), (2.0, 1), (3.0, 1), (0.5, 0), (None, 1)]
    df = spark.createDataFrame(rows, "fare double, survived int")
    n_pos, n_neg, auc = classify.score_auc(df, "fare", "survived")
    pos = [f for f, s in rows if s == 1 and f is not None]
    neg = [f for f, s in rows if s == 0 and f is not None]
    brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert (n_pos, n_neg) == (3, 2) and auc == pytest.approx(brute)
    one_class = spark.createDataFrame([(1.0, 1)], "fare double, survived int")
    assert classify.score_auc(one_class, "fare", "survived")[2] is None


def test_null_number_fails_with_a_clear_message(spark):
    df = spark.createDataFrame([("a", 1.0, 0), ("b", None, 1)], "k string, n double, y int")
    model = classify.FormulaFeatures(label="y", terms=[("k", "category"), ("n", "number")]).fit(df)
    with pytest.raises(Exception, match="formula term n is NULL"):
        model.transform(df).collect()
