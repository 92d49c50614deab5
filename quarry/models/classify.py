"""Survival classifier: formula features, logistic regression, cross-validation.

``FormulaFeatures`` turns the formula ``survived ~ sex + pclass + sibsp +
embarked`` into a label and a feature vector.  Categorical terms get one 0/1
indicator per level except the last, levels ordered by falling frequency in
the fitting rows with ties in code-point order; numeric terms pass through.
That is the encoding of ``pyspark.ml.feature.RFormula``, with one difference
needed for scoring new rows: a level never seen in fitting (or a NULL level)
gives zeros for that term instead of an error.  A NULL number fails the job
with a message naming the term, as ``RFormula`` does by default.  The indicators are plain Column expressions
(no Python at transform time), and fitting is one small aggregate: the
distinct levels of the categorical columns with their counts, collected to
the driver as ``StringIndexer`` collects its labels - so categorical terms
should be low-cardinality columns.

The featurizer is a ``pyspark.ml`` Estimator, so it sits in a ``Pipeline``
with ``LogisticRegression`` and is re-fitted inside every cross-validation
fold like any built-in stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The survival formula: label, then terms in feature order with their kind.
SURVIVAL_LABEL = "survived"
SURVIVAL_TERMS = (("sex", "category"), ("pclass", "category"), ("sibsp", "number"), ("embarked", "category"))

# Regularization values tried by cross-validation, first wins ties.
REG_GRID = (0.1, 0.01)


class FormulaFeatures(Estimator):
    """Fit category levels for a formula; see the module docstring."""

    def __init__(
        self,
        label: str = SURVIVAL_LABEL,
        terms: Sequence[tuple[str, str]] = SURVIVAL_TERMS,
        features_col: str = "features",
        label_col: str = "label",
    ):
        super().__init__()
        self.label = label
        self.terms = tuple(terms)
        self.features_col = features_col
        self.label_col = label_col

    def _fit(self, dataset: DataFrame) -> "FormulaFeaturesModel":
        categories = [name for name, kind in self.terms if kind == "category"]
        levels: dict[str, list[str]] = {name: [] for name in categories}
        if categories:
            pairs = F.explode(
                F.array(*[F.struct(F.lit(n).alias("term"), F.col(n).cast("string").alias("level")) for n in categories])
            )
            counted = (
                dataset.select(pairs.alias("p"))
                .select("p.term", "p.level")
                .where(F.col("level").isNotNull())
                .groupBy("term", "level")
                .agg(F.count(F.lit(1)).alias("n"))
                .collect()
            )
            for row in sorted(counted, key=lambda r: (r["term"], -r["n"], r["level"])):
                levels[row["term"]].append(row["level"])
        kept = {name: tuple(values[:-1]) for name, values in levels.items()}
        return FormulaFeaturesModel(self.label, self.terms, kept, self.features_col, self.label_col)


class FormulaFeaturesModel(Model):
    """Fitted formula: the kept levels of every categorical term."""
    def __init__(self, label, terms, levels, features_col="features", label_col="label"):
        super().__init__()
        self.label = label
        self.terms = tuple(terms)
        self.levels = dict(levels)
        self.features_col = features_col
        self.label_col = label_col

    @property
    def feature_names(self) -> list[str]:
        names: list[str] = []
        for name, kind in self.terms:
            if kind == "category":
                names.extend(f"{name}={level}" for level in self.levels[name])
            else:
                names.append(name)
        return names

    def feature_columns(self) -> list[F.Column]:
        cols: list[F.Column] = []
        for name, kind in self.terms:
            if kind == "category":
                value = F.col(name).cast("string")
                cols.extend(
                    F.when(value == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)) for level in self.levels[name]
                )
            else:
                value = F.col(name).cast("double")
                message = F.lit(f"formula term {name} is NULL; impute it before building features")
                cols.append(F.when(value.isNull(), F.raise_error(message).cast("double")).otherwise(value))
        return cols

    def feature_array(self) -> F.Column:
        return F.array(*self.feature_columns()) if self.feature_columns() else F.array().cast("array<double>")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset.withColumn(self.features_col, array_to_vector(self.feature_array()))
        if self.label in dataset.columns:
            out = out.withColumn(self.label_col, F.col(self.label).cast("double"))
        return out


def logistic(reg_param: float = 0.01, max_iter: int = 10) -> LogisticRegression:
    """Binary logistic regression: L2 penalty, intercept, standardized features, threshold 0.5."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
        elasticNetParam=0.0, fitIntercept=True, standardization=True, threshold=0.5,
    )


def survival_pipeline(reg_param: float = 0.01, max_iter: int = 10) -> Pipeline:
    """Formula features followed by logistic regression, as one estimator."""
    return Pipeline(stages=[FormulaFeatures(), logistic(reg_param, max_iter)])


def auc_evaluator(score_col: str = "rawPrediction", label_col: str = "label") -> BinaryClassificationEvaluator:
    """Exact area under the ROC curve (no binning of scores; ties count one half)."""
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )


def coefficient_rows(model: PipelineModel) -> list[tuple[str, float]]:
    """``(term, coefficient)`` per feature, then the intercept."""
    features, lr = model.stages[0], model.stages[-1]
    rows = list(zip(features.feature_names, (float(c) for c in lr.coefficients)))
    rows.append(("intercept", float(lr.intercept)))
    return rows


def with_folds(df: DataFrame, folds: int = 10, key: str = "passenger_id") -> DataFrame:
    """Add ``fold = key mod folds``, so folds are repeatable."""
    return df.withColumn("fold", F.pmod(F.col(key), F.lit(folds)).cast("int"))


@dataclass
class TuningResult:
    """Outcome of a cross-validated search: grid, mean metric per value, refitted best model."""

    grid: list[float]
    avg_metrics: list[float]
    bestModel: PipelineModel

    @property
    def best_index(self) -> int:
        return max(range(len(self.avg_metrics)), key=lambda i: (self.avg_metrics[i], -i))


def cross_validate(
    cleaned: DataFrame, grid: Sequence[float] = REG_GRID, folds: int = 10, max_iter: int = 10, parallelism: int = 16
) -> TuningResult:
    """Choose the regularization by mean AUC over ``folds`` folds, then refit on all rows.

    For every fold and grid value the pipeline (features, then logistic
    regression) is fitted on the other folds and scored by exact AUC on the
    held-out fold.  All fold x value fits are submitted together from a pool
    of driver threads, so their small Spark jobs overlap instead of running
    fold after fold (``CrossValidator`` only overlaps the grid values of one
    fold).  The rows are cached once for the whole search.  The best mean
    wins, the earlier grid value wins ties, and the winner is refitted on all
    rows.
    """
    rows = with_folds(cleaned, folds).persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()  # fill the cache once instead of in every concurrent fit
    values = [float(g) for g in grid]

    def score(task: tuple[int, int]) -> tuple[int, int, float]:
        fold, j = task
        model = survival_pipeline(values[j], max_iter).fit(rows.where(F.col("fold") != fold))
        held_out = model.transform(rows.where(F.col("fold") == fold))
        return fold, j, float(auc_evaluator().evaluate(held_out))

    tasks = [(fold, j) for fold in range(folds) for j in range(len(values))]
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
            scores = list(pool.map(score, tasks))
    finally:
        rows.unpersist()
    avg = [sum(a for _, j, a in scores if j == k) / folds for k in range(len(values))]
    result = TuningResult(values, avg, None)
    result.bestModel = survival_pipeline(values[result.best_index], max_iter).fit(cleaned)
    return result


def grid_results(result: TuningResult) -> list[tuple[float, float, bool]]:
    """``(reg_param, mean_auc, chosen)`` per grid value, in grid order."""
    best = result.best_index
    return [(reg, auc, i == best) for i, (reg, auc) in enumerate(zip(result.grid, result.avg_metrics))]


def predict_survival(model, cleaned: DataFrame) -> DataFrame:
    """``passenger_id, survived``: 1 when the predicted probability exceeds 0.5."""
    return model.transform(cleaned).select("passenger_id", F.col("prediction").cast("int").alias("survived"))


def score_auc(df: DataFrame, score: str, label: str) -> tuple[int, int, float | None]:
    """``(n_pos, n_neg, auc)`` of a numeric score against a 0/1 label; AUC NULL if one class is empty."""
    rows = df.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label")
    )
    counts = rows.agg(
        F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg")
    ).first()
    n_pos, n_neg = counts["n_pos"], counts["n_neg"]
    if n_pos == 0 or n_neg == 0:
        return n_pos, n_neg, None
    return n_pos, n_neg, float(auc_evaluator("score", "label").evaluate(rows))
