"""Queries over the passenger rosters: ``passengers`` (labelled) and ``manifest`` (to score)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models import classify
from quarry.operators import passengers as ops
from quarry.sources.tables import read_table


def _passengers(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "passengers")


def _manifest(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "manifest")


def embarked_port_names(spark: SparkSession, tables: str, pairs=ops.PORT_NAMES) -> DataFrame:
    """Port names from port codes through ordered code-name pairs."""
    return ops.port_names(_passengers(spark, tables), pairs)


def fare_keep_positive(spark: SparkSession, tables: str) -> DataFrame:
    """Fares above 0 kept, others blanked out."""
    return ops.fare_keep_positive(_passengers(spark, tables))


def cabin_presence_flag(spark: SparkSession, tables: str) -> DataFrame:
    """1 when a cabin is recorded, else 0."""
    return ops.cabin_presence(_passengers(spark, tables))


def family_size_sum(spark: SparkSession, tables: str, columns=("sibsp", "parch")) -> DataFrame:
    """Row-wise sum of siblings/spouses and parents/children aboard."""
    return ops.family_size(_passengers(spark, tables), columns)


def passenger_columns_renamed(spark: SparkSession, tables: str, pairs=ops.CLASSIC_HEADER) -> DataFrame:
    """The roster with the classic column header."""
    return ops.renamed(_passengers(spark, tables), pairs)


def _both_cleaned(spark: SparkSession, tables: str, cleaner) -> DataFrame:
    train = _passengers(spark, tables)
    model = cleaner.fit(train)
    return ops.with_source(model.transform(train), "passengers").unionByName(
        ops.with_source(model.transform(_manifest(spark, tables)), "manifest")
    )


def passenger_age_impute(spark: SparkSession, tables: str) -> DataFrame:
    """Ages of both rosters with NULL or 0 replaced by the training mean."""
    train = _passengers(spark, tables)
    model = ops.AgeImputer().fit(train)
    rows = ops.with_source(model.transform(train), "passengers").unionByName(
        ops.with_source(model.transform(_manifest(spark, tables)), "manifest")
    )
    return rows.select("source", "passenger_id", "age")


def passenger_embarked_impute(spark: SparkSession, tables: str) -> DataFrame:
    """Ports of both rosters with NULL or empty replaced by the default port."""
    rows = ops.with_source(_passengers(spark, tables), "passengers").unionByName(
        ops.with_source(_manifest(spark, tables), "manifest")
    )
    return rows.select("source", "passenger_id", ops.fill_embarked())


def passenger_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Both rosters cleaned with training statistics."""
    return _both_cleaned(spark, tables, ops.PassengerCleaner())


def _cleaned_training(spark: SparkSession, tables: str) -> DataFrame:
    train = _passengers(spark, tables)
    return ops.PassengerCleaner().fit(train).transform(train)


def passenger_formula_features(spark: SparkSession, tables: str) -> DataFrame:
    """Label and feature array of every cleaned training row."""
    cleaned = _cleaned_training(spark, tables)
    model = classify.FormulaFeatures().fit(cleaned)
    return cleaned.select(
        "passenger_id",
        F.col(classify.SURVIVAL_LABEL).cast("double").alias("label"),
        model.feature_array().alias("features"),
    )


def survival_logistic_fit(spark: SparkSession, tables: str, reg_param: float = 0.01) -> DataFrame:
    """Coefficients of the formula + logistic regression model fitted on all rows."""
    model = classify.survival_pipeline(reg_param).fit(_cleaned_training(spark, tables))
    return spark.createDataFrame(classify.coefficient_rows(model), "term string, coefficient double")


def survival_auc_by_fare(spark: SparkSession, tables: str) -> DataFrame:
    """Exact ROC AUC of fare as a score for survival."""
    n_pos, n_neg, auc = classify.score_auc(_passengers(spark, tables), "fare", "survived")
    return spark.createDataFrame([(n_pos, n_neg, auc)], "n_pos bigint, n_neg bigint, auc double")


def survival_cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Mean 10-fold AUC per regularization value, and which one is chosen."""
    cv = classify.cross_validate(_cleaned_training(spark, tables))
    return spark.createDataFrame(classify.grid_results(cv), "reg_param double, mean_auc double, chosen boolean")


def passenger_age_by_title(spark: SparkSession, tables: str) -> DataFrame:
    """Passengers and mean age per title (Mr, Mrs, Miss, ...), read from their names."""
    return ops.age_by_title(read_table(spark, tables, "passengers"))


def survival_batch_score(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted survival of every manifest row with the tuned, refitted classifier."""
    train = _passengers(spark, tables)
    cleaner = ops.PassengerCleaner().fit(train)
    cv = classify.cross_validate(cleaner.transform(train))
    return classify.predict_survival(cv.bestModel, cleaner.transform(_manifest(spark, tables)))


# Reference SQL (DuckDB dialect) stating what each query returns.

# Port names by ordered code-name pairs.
EMBARKED_PORT_NAMES_SQL = """
SELECT passenger_id, embarked,
       CASE WHEN embarked = 'S' THEN 'Southampton' WHEN embarked = 'C' THEN 'Cherbourg'
            WHEN embarked = 'Q' THEN 'Queenstown' END AS port
FROM passengers
"""

# Positive fares kept.
FARE_KEEP_POSITIVE_SQL = "SELECT passenger_id, CASE WHEN fare > 0 THEN fare END AS fare_pos FROM passengers"

# Cabin recorded or not.
CABIN_PRESENCE_FLAG_SQL = """
SELECT passenger_id, CAST(CASE WHEN cabin IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_cabin FROM passengers
"""

# Siblings/spouses plus parents/children.
FAMILY_SIZE_SUM_SQL = """
SELECT passenger_id, CAST(sibsp AS BIGINT) + CAST(parch AS BIGINT) AS family FROM passengers
"""

# The classic roster header.
PASSENGER_COLUMNS_RENAMED_SQL = """
SELECT passenger_id AS PassengerId, survived AS Survived, pclass AS Pclass, name AS Name, sex AS Sex,
       age AS Age, sibsp AS SibSp, parch AS Parch, ticket AS Ticket, fare AS Fare, cabin AS Cabin,
       embarked AS Embarked
FROM passengers
"""

# Ages with NULL or 0 replaced by the training mean.
PASSENGER_AGE_IMPUTE_SQL = """
WITH m AS (SELECT avg(age) AS mean FROM passengers)
SELECT 'passengers' AS source, passenger_id, CASE WHEN age IS NULL OR age = 0 THEN m.mean ELSE age END AS age
FROM passengers, m
UNION ALL
SELECT 'manifest', passenger_id, CASE WHEN age IS NULL OR age = 0 THEN m.mean ELSE age END
FROM manifest, m
"""

# Ports with NULL or empty replaced by S.
PASSENGER_EMBARKED_IMPUTE_SQL = """
SELECT 'passengers' AS source, passenger_id,
       CASE WHEN embarked IS NULL OR embarked = '' THEN 'S' ELSE embarked END AS embarked FROM passengers
UNION ALL
SELECT 'manifest', passenger_id, CASE WHEN embarked IS NULL OR embarked = '' THEN 'S' ELSE embarked END FROM manifest
"""

# Both rosters cleaned with the training mean age.
PASSENGER_CLEAN_SQL = """
WITH m AS (SELECT avg(age) AS mean FROM passengers),
rows AS (SELECT 'passengers' AS source, * FROM passengers UNION ALL SELECT 'manifest', * FROM manifest)
SELECT source, passenger_id, survived, CAST(pclass AS VARCHAR) AS pclass, name, sex,
       CASE WHEN age IS NULL OR age = 0 THEN m.mean ELSE age END AS age, sibsp, parch, ticket, fare, cabin,
       CASE WHEN embarked IS NULL OR embarked = '' THEN 'S' ELSE embarked END AS embarked
FROM rows, m
"""

# Exact AUC of fare for survival: pairs won by the positive, ties one half.
SURVIVAL_AUC_BY_FARE_SQL = """
WITH r AS (SELECT fare, survived FROM passengers WHERE fare IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE survived = 1) AS n_pos, count(*) FILTER (WHERE survived = 0) AS n_neg FROM r),
f AS (SELECT fare, count(*) FILTER (WHERE survived = 1) AS p, count(*) FILTER (WHERE survived = 0) AS n
      FROM r GROUP BY fare),
s AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY fare ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM f)
SELECT c.n_pos, c.n_neg,
       CASE WHEN c.n_pos = 0 OR c.n_neg = 0 THEN NULL
            ELSE (SELECT sum(p * (below + 0.5 * n)) FROM s) / (c.n_pos * c.n_neg) END AS auc
FROM c
"""

PASSENGER_AGE_BY_TITLE_SQL = """
SELECT title, count(*) AS n, avg(age) AS mean_age
FROM (SELECT age, CASE WHEN regexp_matches(name, '^[^,]*,[^.]*[.]')
                       THEN trim(regexp_extract(name, '^[^,]*,([^.]*)[.]', 1)) END AS title FROM passengers)
GROUP BY title
"""
