"""The survival classifier as a stored model: trained once, loaded wherever passengers are scored.

The folder holds the fitted logistic regression in Spark's own format and, as one
JSON line, what cleaning and features need: the mean age, the default port and the
category levels.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.classify import FormulaFeaturesModel, survival_pipeline
from quarry.operators.passengers import AgeImputerModel, PassengerCleaner, PassengerCleanerModel


@dataclass(frozen=True)
class SurvivalScorer:
    """Fitted cleaning, features and regression."""

    cleaner: PassengerCleanerModel
    features: FormulaFeaturesModel
    regression: LogisticRegressionModel

    def score(self, passengers: DataFrame) -> DataFrame:
        """``passenger_id, probability, survived`` of a table or stream of passengers, one row each."""
        scored = self.regression.transform(self.features.transform(self.cleaner.transform(passengers)))
        chance = F.get(vector_to_array("probability"), F.lit(1))
        return scored.select("passenger_id", chance.alias("probability")).withColumn("survived", (F.col("probability") > 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model under ``path``, a new folder."""
        fitted = {
            "cleaner": vars(self.cleaner.spec), "mean_age": self.cleaner.ages.mean,
            "label": self.features.label, "terms": self.features.terms, "levels": self.features.levels,
        }
        self.regression.save(f"{path}/regression")
        spark.createDataFrame([(json.dumps(fitted),)], "value string").coalesce(1).write.text(f"{path}/fitted")


def train_scorer(passengers: DataFrame, reg_param: float = 0.01, max_iter: int = 10) -> SurvivalScorer:
    """Fit cleaning, features and regression on labelled passengers."""
    cleaner = PassengerCleaner().fit(passengers)
    features, regression = survival_pipeline(reg_param, max_iter).fit(cleaner.transform(passengers)).stages
    return SurvivalScorer(cleaner, features, regression)


def load_scorer(spark: SparkSession, path: str) -> SurvivalScorer:
    """The model stored under ``path``."""
    fitted = json.loads(spark.read.text(f"{path}/fitted").first()["value"])
    spec = PassengerCleaner(**fitted["cleaner"])
    return SurvivalScorer(
        PassengerCleanerModel(spec, AgeImputerModel(spec.age, fitted["mean_age"])),
        FormulaFeaturesModel(fitted["label"], [tuple(term) for term in fitted["terms"]], fitted["levels"]),
        LogisticRegressionModel.load(f"{path}/regression"),
    )
