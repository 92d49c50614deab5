"""Cleaning of passenger rosters for training and scoring.

Statistics are *fitted* on the training roster and *applied* to any roster,
so scoring rows are cleaned with exactly the training values and can never
shift them.  Fitting is one aggregate job that returns a scalar; applying is
a projection with that scalar as a literal, which Spark folds into the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quarry.functions.columns import encode, is_present, positive_only, row_sum, select_as

# Columns of a passenger roster, in table order.
ROSTER_COLUMNS = (
    "passenger_id", "survived", "pclass", "name", "sex", "age",
    "sibsp", "parch", "ticket", "fare", "cabin", "embarked",
)

# Classic roster header: (source column, output name) pairs in output order.
CLASSIC_HEADER = (
    ("passenger_id", "PassengerId"), ("survived", "Survived"), ("pclass", "Pclass"),
    ("name", "Name"), ("sex", "Sex"), ("age", "Age"), ("sibsp", "SibSp"), ("parch", "Parch"),
    ("ticket", "Ticket"), ("fare", "Fare"), ("cabin", "Cabin"), ("embarked", "Embarked"),
)

# Port of embarkation codes and names, in matching order.
PORT_NAMES = (("S", "Southampton"), ("C", "Cherbourg"), ("Q", "Queenstown"))

DEFAULT_PORT = "S"


@dataclass(frozen=True)
class AgeImputer:
    """Replace NULL or 0 ages with the mean age of the training rows.

    The mean is taken over non-null ages *including* zeros (0 marks an unknown
    age in these rosters but is still a stored value).  ``fillna`` would
    truncate on integer columns and ``pyspark.ml.feature.Imputer`` leaves the
    missing marker out of the mean, so neither gives these semantics.
    """

    column: str = "age"

    def fit(self, training: DataFrame) -> "AgeImputerModel":
        mean = training.agg(F.avg(self.column)).first()[0]
        return AgeImputerModel(self.column, mean)


@dataclass(frozen=True)
class AgeImputerModel:
    """The fitted mean age and the column it fills."""
    column: str
    mean: float | None

    def expression(self) -> Column:
        c = F.col(self.column)
        return F.when(c.isNull() | (c == F.lit(0)), F.lit(self.mean).cast("double")).otherwise(c).alias(self.column)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self.expression())


def fill_embarked(column: str = "embarked", default: str = DEFAULT_PORT) -> Column:
    """NULL or empty becomes ``default``; every other value (``' '``, ``'s'``) stays."""
    c = F.col(column)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c).alias(column)


def class_as_category(column: str = "pclass") -> Column:
    """The class number as decimal text, so the formula encodes it as a category."""
    return F.col(column).cast("string").alias(column)


@dataclass(frozen=True)
class PassengerCleaner:
    """Impute age and port and make the class a category, fitted on training rows."""

    age: str = "age"
    embarked: str = "embarked"
    pclass: str = "pclass"
    default_port: str = DEFAULT_PORT

    def fit(self, training: DataFrame) -> "PassengerCleanerModel":
        return PassengerCleanerModel(self, AgeImputer(self.age).fit(training))


@dataclass(frozen=True)
class PassengerCleanerModel:
    """Cleaning settings with the fitted age imputer."""
    spec: PassengerCleaner
    ages: AgeImputerModel

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                self.spec.age: self.ages.expression(),
                self.spec.embarked: fill_embarked(self.spec.embarked, self.spec.default_port),
                self.spec.pclass: class_as_category(self.spec.pclass),
            }
        )


def with_source(df: DataFrame, source: str) -> DataFrame:
    """Prefix the rows with a ``source`` column naming their roster."""
    return df.select(F.lit(source).alias("source"), *df.columns)


def renamed(df: DataFrame, pairs: Sequence[tuple[str, str]] = CLASSIC_HEADER) -> DataFrame:
    """Select and rename through ``(source, alias)`` pairs, in pair order."""
    return df.select(*select_as(pairs))


def port_names(df: DataFrame, pairs: Sequence[tuple[str, str]] = PORT_NAMES, column: str = "embarked") -> DataFrame:
    """``passenger_id, embarked, port``: name of the first pair whose code matches exactly."""
    return df.select("passenger_id", column, encode(column, pairs).alias("port"))


def fare_keep_positive(df: DataFrame, column: str = "fare") -> DataFrame:
    """``passenger_id, fare_pos``: fares above 0, others NULL (NaN kept)."""
    return df.select("passenger_id", positive_only(column).alias("fare_pos"))


def cabin_presence(df: DataFrame, column: str = "cabin") -> DataFrame:
    """``passenger_id, has_cabin``: 0 for a NULL cabin, else 1."""
    return df.select("passenger_id", is_present(column).alias("has_cabin"))


def family_size(df: DataFrame, columns: Sequence[str] = ("sibsp", "parch")) -> DataFrame:
    """``passenger_id, family``: row-wise sum of the columns, NULL if any is NULL."""
    sizes = df.select("passenger_id", row_sum(columns).alias("family"))
    whole = isinstance(sizes.schema["family"].dataType, IntegralType)
    return sizes.withColumn("family", F.col("family").cast("long")) if whole else sizes


def age_by_title(df: DataFrame) -> DataFrame:
    """``title, n, mean_age``: passengers and their mean known age per title.

    The title stands between the first comma of the name and the next full stop;
    names without one share the NULL title.
    """
    title = F.trim(F.regexp_extract("name", r"^[^,]*,([^.]*)\.", 1))
    title = F.when(F.col("name").rlike(r"^[^,]*,[^.]*\."), title)
    return df.select(title.alias("title"), "age").groupBy("title").agg(F.count(F.lit(1)).alias("n"), F.avg("age").alias("mean_age"))
