"""Predict at a session's first event whether it will end in a purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.analytics.dimensions import current
from eventlens.functions.keys import sort_prefix
from eventlens.functions.rules import ADD_TO_CART, PURCHASE, all_not_null, time_of
from eventlens.functions.time import MICROSECOND, WEEK
from eventlens.models.classifier import Classifier, evaluate_holdout
from eventlens.operators.calendar import latest_time
from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.joins import lookup
from eventlens.operators.ordered import KeyedOrder
from eventlens.workspace import materialize

HELD_OUT_PERIOD = WEEK
DEVICES = ("mobile", "desktop", "tablet", "smart_tv")

FEATURES = {
    "campaign": "has_campaign",
    **{device: f"lower(trim(device_type)) <=> '{device}'" for device in DEVICES},
    # Log odds of the user's historical purchase rate, smoothed towards 20% for short histories.
    "purchase_odds": "ln((earlier_purchases + 1) / (earlier_sessions - earlier_purchases + 4))",
    "first_visit": "earlier_sessions = 0",
    "opens_with_cart": "opens_with_cart",
    "opens_with_purchase": "opens_with_purchase",
}


def evaluate_purchase_model(
    events: DataFrame, session_versions: DataFrame, model_path: str
) -> DataFrame:
    """Train a model, evaluate it on the held-out last week of sessions, and score all sessions.

    The model is saved to `model_path` with its metrics and those of a campaign-flag baseline.
    """
    held_out = F.col("started_at") > latest_time(events) - F.lit(HELD_OUT_PERIOD)
    examples = session_examples(events, session_versions).withColumn(
        "held_out", held_out
    )
    examples = materialize(examples, "session-examples")
    classifier = Classifier.train(
        examples.filter("NOT held_out"), FEATURES, "purchased"
    )
    classifier.save(events.sparkSession, model_path)
    scored = classifier.predict(examples, "purchase_probability")
    metrics = evaluate_holdout(
        scored, "purchased", "purchase_probability", baseline="has_campaign"
    )
    metrics.save(events.sparkSession, model_path)
    return scored.select(
        "session_id",
        "started_at",
        "has_campaign",
        "held_out",
        "purchased",
        "purchase_probability",
    )


def session_examples(events: DataFrame, session_versions: DataFrame) -> DataFrame:
    """Return each session's `purchased` label and point-in-time features as of its start."""
    event_time = F.col("event_timestamp")
    first_event = F.min(F.struct(event_time, F.isnull("user_id"), "user_id"))
    sessions = materialize(
        events.filter(all_not_null("session_id"))
        .groupBy(sort_prefix("session_id").alias("_lead"), "session_id")
        .agg(
            first_event["user_id"].alias("user_id"),
            F.min(event_time).alias("started_at"),
            F.min(F.when(all_not_null("campaign_code"), event_time)).alias(
                "first_campaign_at"
            ),
            F.min(time_of(ADD_TO_CART)).alias("first_cart_at"),
            F.min(time_of(PURCHASE)).alias("first_purchase_at"),
        )
        .drop("_lead"),
        "sessions",
    )
    session_starts = sessions.select("session_id", "started_at")
    known_versions = lookup(
        session_versions, session_starts, ["session_id"], "inner"
    ).filter("updated_at <= started_at")
    return (
        _with_user_history(sessions)
        .join(
            current(known_versions, "session_id", "device_type"), "session_id", "left"
        )
        .selectExpr(
            "session_id",
            "started_at",
            "device_type",
            "earlier_sessions",
            "earlier_purchases",
            "first_campaign_at <=> started_at AS has_campaign",
            "first_cart_at <=> started_at AS opens_with_cart",
            "first_purchase_at <=> started_at AS opens_with_purchase",
            "first_purchase_at IS NOT NULL AS purchased",
        )
    )


def _with_user_history(sessions: DataFrame) -> DataFrame:
    """Add counts of the user's sessions started, and converted, strictly before each session."""
    increments = (
        sessions.filter(all_not_null("user_id"))
        .selectExpr(
            "user_id",
            """stack(2, started_at, 1, 0, first_purchase_at, 0, 1)
               AS (moment, earlier_sessions, earlier_purchases)""",
        )
        .filter(all_not_null("moment"))
        .withColumn("moment", F.col("moment") + F.lit(MICROSECOND))
    )
    session_starts = sessions.selectExpr(
        "*", "started_at AS moment", "0 AS earlier_sessions", "0 AS earlier_purchases"
    )
    timeline = session_starts.unionByName(increments, allowMissingColumns=True)
    time_order = KeyedOrder.by_time(HotKeys(sessions, ["user_id"]), "moment")
    running_totals = time_order.accumulate(
        timeline, F.sum, "earlier_sessions", "earlier_purchases"
    )
    return running_totals.filter(all_not_null("session_id"))
