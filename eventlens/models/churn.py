"""Predict churn: which users will be inactive for the next seven days."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.analytics.users import (
    CHURN_INACTIVITY_PERIOD,
    churn_labels,
    user_profiles,
)
from eventlens.functions.time import date_of, epoch_micros, time_literal
from eventlens.models.classifier import Classifier, evaluate_holdout
from eventlens.operators.calendar import greatest_time, latest_time
from eventlens.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT, build_schema
from eventlens.sinks.partitions import read_partitions, replace_partitions
from eventlens.workspace import materialize

# Log transforms keep a shared account with millions of events from dominating the fit.
SCORING_FEATURES = {
    "recency": "log1p(recency_days)",
    "active_days": "log1p(active_days)",
    "events": "log1p(events)",
    "purchases": "log1p(purchases)",
}
STUDY_FEATURES = {
    **SCORING_FEATURES,
    "tenure": "log1p(tenure_days)",
    "spend": "log1p(greatest(spend, 0))",
    "engagement": "mean_engagement",
    "visits_missed": "log1p(recency_days * active_days / (tenure_days - recency_days + 7))",
}

AT_RISK_THRESHOLD = 0.5

SCORES_SCHEMA = build_schema(
    user_id=TEXT,
    recency_days=INT,
    active_days=LONG,
    events=LONG,
    purchases=LONG,
    churn_probability=DOUBLE,
    at_risk=BOOLEAN,
    as_of_date=DATE,
)


def evaluate_churn_model(events: DataFrame, model_path: str) -> DataFrame:
    """Train a model, evaluate it on held-out users (ids ending in 0 or 5), and score all users.

    The model is saved to `model_path` with its metrics and those of a recency-only baseline.
    """
    profiles = user_profiles(
        events, latest_time(events) - F.lit(CHURN_INACTIVITY_PERIOD)
    )
    examples = profiles.drop("sessions").withColumns(
        {
            "held_out": F.expr("right(user_id, 1) IN ('0', '5')"),
            "churned": ~F.col("seen_later"),
            "silence": -epoch_micros("last_seen_at"),
        }
    )
    examples = materialize(examples, "churn-examples")
    classifier = Classifier.train(
        examples.filter("NOT held_out"), STUDY_FEATURES, "churned"
    )
    classifier.save(events.sparkSession, model_path)
    scored = classifier.predict(examples, "churn_probability")
    metrics = evaluate_holdout(
        scored, "churned", "churn_probability", baseline="silence"
    )
    metrics.save(events.sparkSession, model_path)
    return scored.select("user_id", "held_out", "churned", "churn_probability")


def train_churn_model(events: DataFrame, model_path: str) -> None:
    """Train on all users with labels from the last seven days, and save the model for scoring."""
    examples = churn_labels(events).select(
        "churned", "recency_days", "active_days", "events", "purchases"
    )
    examples = materialize(examples, "churn-examples")
    Classifier.train(examples, SCORING_FEATURES, "churned").save(
        events.sparkSession, model_path
    )


def score_churn(
    events: DataFrame, model_path: str, scores_path: str, as_of: datetime | None = None
) -> None:
    """Score every user at `as_of` with a saved model, overwriting that date's partition."""
    as_of = as_of or greatest_time(events)
    if as_of is None:
        return
    as_of_time = time_literal(as_of)
    classifier = Classifier.load(events.sparkSession, model_path)
    scores = classifier.predict(
        user_profiles(events, as_of_time), "churn_probability"
    ).withColumns(
        {
            "at_risk": F.col("churn_probability") >= AT_RISK_THRESHOLD,
            "as_of_date": date_of(as_of_time),
        }
    )
    replace_partitions(scores.select(*SCORES_SCHEMA.names), scores_path, "as_of_date")


def read_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    return read_partitions(spark, scores_path, SCORES_SCHEMA)
