"""Logistic regression over named feature expressions, with persistence and holdout evaluation."""

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import files

log = logging.getLogger(__name__)

_REGULARISATION = 0.01
_PRIOR_WEIGHT = 0.001


@dataclass(frozen=True)
class Classifier:
    """A trained model and its features, given as named SQL expressions that must not be null."""

    features: Mapping[str, str]
    model: LogisticRegressionModel

    @classmethod
    def train(
        cls, examples: DataFrame, features: Mapping[str, str], label_col: str
    ) -> "Classifier":
        """Fit the model, merging identical examples into weighted rows to speed up iterations."""
        feature_cols = [
            F.expr(expr).cast("double").alias(name) for name, expr in features.items()
        ]
        weighted_examples = (
            examples.groupBy(*feature_cols, label_col)
            .count()
            .select(
                array_to_vector(F.array(*features)).alias("features"),
                F.col(label_col).cast("double").alias("label"),
                F.col("count").cast("double").alias("weight"),
            )
        )
        # One low-weight pseudo-observation per class keeps the fit defined if a class is missing.
        zero_vector = array_to_vector(F.lit([0.0] * len(features)))
        prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
            zero_vector, F.col("id").cast("double"), F.lit(_PRIOR_WEIGHT)
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=_REGULARISATION, tol=1e-4
        )
        return cls(features, estimator.fit(weighted_examples.union(prior)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        features = json.loads(files.read_text(spark, f"{path}/features.json"))
        return cls(features, LogisticRegressionModel.load(f"{path}/model"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory; an existing model is never overwritten."""
        self.model.save(f"{path}/model")
        files.create_text_atomically(
            spark, f"{path}/features.json", json.dumps(dict(self.features), indent=2)
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as `output_col`, using a single column expression."""
        weights = zip(
            self.features.values(), self.model.coefficients.toArray().tolist()
        )
        terms = [F.expr(feature).cast("double") * weight for feature, weight in weights]
        log_odds = sum(terms, F.lit(self.model.intercept))
        return df.withColumn(output_col, 1 / (1 + F.exp(-log_odds)))


@dataclass(frozen=True)
class ClassifierMetrics:
    """Holdout metrics for a model and its baselines. Undefined metrics are None."""

    held_out_rows: int
    auc: float | None
    baseline_auc: float | None
    squared_error: float | None
    baseline_squared_error: float | None

    def save(self, spark: SparkSession, model_path: str) -> None:
        log.info("held-out quality of %s: %s", model_path, self)
        files.create_text_atomically(
            spark, f"{model_path}/quality.json", json.dumps(asdict(self), indent=2)
        )


def evaluate_holdout(
    scored: DataFrame, label_col: str, probability_col: str, baseline: str
) -> ClassifierMetrics:
    """Evaluate `probability_col` on the rows marked `held_out`.

    ROC AUC is compared with ranking by the `baseline` column. Mean squared error is compared with
    always predicting the positive rate of the training rows.
    """
    predictions = scored.selectExpr(
        "held_out",
        f"CAST({label_col} AS double) AS label",
        f"CAST({baseline} AS double) AS baseline",
        f"{probability_col} AS estimate",
    )
    holdout_count, holdout_rate, training_rate, mse = predictions.selectExpr(
        "count_if(held_out)",
        "avg(label) FILTER (WHERE held_out)",
        "avg(label) FILTER (WHERE NOT held_out)",
        "avg(pow(estimate - label, 2)) FILTER (WHERE held_out)",
    ).first()

    def compute_auc(score_col: str) -> float | None:
        if holdout_rate in (None, 0, 1):
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, weightCol="count"
        )
        return evaluator.evaluate(
            predictions.filter("held_out").groupBy(score_col, "label").count()
        )

    baseline_mse = None
    if holdout_rate is not None and training_rate is not None:
        baseline_mse = (
            holdout_rate * (1 - training_rate) ** 2
            + (1 - holdout_rate) * training_rate**2
        )
    return ClassifierMetrics(
        holdout_count,
        compute_auc("estimate"),
        compute_auc("baseline"),
        mse,
        baseline_mse,
    )
