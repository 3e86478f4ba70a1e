"""User behaviour profiles, RFM segments and churn labels."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.rules import (
    ENGAGEMENT_SCORES,
    PURCHASE,
    engagement_score,
    event_date,
    round_to_cents,
    is_type,
    all_not_null,
    purchase_count,
    purchase_revenue,
)
from eventlens.functions.time import (
    DAY,
    HOUR,
    WEEK,
    epoch_micros,
    to_micros,
    periods_between,
)
from eventlens.operators.calendar import latest_time
from eventlens.operators.quantiles import exact_percentiles
from eventlens.operators.ranking import share_of_group, top_per_group
from eventlens.workspace import materialize

# A user who is inactive for this long is considered churned.
CHURN_INACTIVITY_PERIOD = WEEK

# Minimum scores for a buyer to count as recent (recency) or high-value (frequency + spend).
MIN_RECENCY_SCORE = 3
MIN_VALUE_SCORE = 7

_QUINTILES = {"p20": 20, "p40": 40, "p60": 60, "p80": 80}


def user_profiles(events: DataFrame, cutoff: Column) -> DataFrame:
    """Build a point-in-time profile for each user seen by `cutoff`.

    `seen_later` indicates whether the user has any events after the cutoff.
    """
    event_time = F.col("event_timestamp")
    df = events.filter(all_not_null("user_id")).withColumn("later", event_time > cutoff)
    # Null out post-cutoff values to compute features and label in one pass without data leakage.
    feature_cols = ["event_timestamp", "event_type", "session_id", "total_price"]
    masked = df.withColumns(
        {name: F.when(~F.col("later"), F.col(name)) for name in feature_cols}
    )
    profiles = masked.groupBy("user_id").agg(
        F.min(event_time).alias("first_seen_at"),
        F.max(event_time).alias("last_seen_at"),
        F.count(event_time).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(event_date()).alias("active_days"),
        purchase_count().alias("purchases"),
        purchase_revenue().alias("spend"),
        F.try_divide(F.sum(engagement_score()), F.count(event_time)).alias(
            "mean_engagement"
        ),
        F.max("later").alias("seen_later"),
    )
    return profiles.filter("events > 0").withColumns(
        {
            "recency_days": periods_between("last_seen_at", cutoff, DAY).cast("int"),
            "tenure_days": periods_between("first_seen_at", cutoff, DAY).cast("int"),
        }
    )


def user_features(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute each user's recency, activity, spend and engagement features at `as_of`.

    `as_of` defaults to the latest event timestamp.
    """
    return user_profiles(events, latest_time(events, as_of)).select(
        "user_id",
        "first_seen_at",
        "last_seen_at",
        "recency_days",
        "events",
        "sessions",
        "active_days",
        "purchases",
        "spend",
        "mean_engagement",
    )


def churn_labels(
    events: DataFrame, churn_window: timedelta = CHURN_INACTIVITY_PERIOD
) -> DataFrame:
    """Label users inactive in the last `churn_window` as churned, with features from before it."""
    return user_profiles(events, latest_time(events) - F.lit(churn_window)).selectExpr(
        "user_id",
        "NOT seen_later AS churned",
        "recency_days",
        "tenure_days",
        "events",
        "active_days",
        "purchases",
        "spend",
        "mean_engagement",
    )


def user_segments(events: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend, and assign an RFM segment.

    A score is 1 plus the number of exact quintile boundaries that the buyer exceeds. This gives
    equal values the same score and avoids ranking all buyers in a single task.
    """
    buyers = materialize(
        events.filter(is_type(PURCHASE) & all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.max("event_timestamp").alias("last_purchase_at"),
            F.count("*").alias("purchases"),
            round_to_cents(purchase_revenue()).alias("spend"),
        ),
        "buyers",
    )
    # Pair each metric with a bucket width that spans a few thousand of its values.
    metrics = {
        "recency_score": (epoch_micros("last_purchase_at"), to_micros(HOUR)),
        "frequency_score": (F.col("purchases"), 1_000),
        "spend_score": (F.col("spend"), 50),
    }
    boundaries = _quintile_boundaries(buyers, metrics)
    scores = {
        name: sum(
            ((value > bound).cast("int") for bound in boundaries.get(name, [])),
            F.lit(1),
        )
        for name, (value, _) in metrics.items()
    }
    is_recent = F.col("recency_score") >= MIN_RECENCY_SCORE
    is_high_value = F.col("frequency_score") + F.col("spend_score") >= MIN_VALUE_SCORE
    segment = (
        F.when(is_recent & is_high_value, "loyal")
        .when(is_recent, "promising")
        .when(is_high_value, "at_risk")
    )
    return buyers.withColumns(scores).withColumn(
        "segment", segment.otherwise("dormant")
    )


def _quintile_boundaries(
    buyers: DataFrame, metrics: dict[str, tuple[Column, int]]
) -> dict[str, list[float]]:
    metric_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.lit(float(bucket_width)).alias("width"),
            value.cast("double").alias("value"),
        )
        for name, (value, bucket_width) in metrics.items()
    ]
    values = buyers.select(F.inline(F.array(*metric_structs)))
    quintiles = exact_percentiles(
        values, ["measure", "width"], "value", _QUINTILES, F.col("width")
    )
    return {
        row.measure: [row[name] for name in _QUINTILES] for row in quintiles.collect()
    }


def segment_migration(events: DataFrame, period: timedelta = WEEK) -> DataFrame:
    """Count segment transitions over the last `period`. First-time buyers start as `new`."""
    prior_events = events.filter(
        F.col("event_timestamp") <= latest_time(events) - F.lit(period)
    )
    prior_segments = user_segments(prior_events).selectExpr(
        "user_id", "segment AS from_segment"
    )
    return (
        user_segments(events)
        .join(prior_segments, "user_id", "left")
        .fillna({"from_segment": "new"})
        .groupBy("from_segment", F.col("segment").alias("to_segment"))
        .agg(F.count("*").alias("buyers"))
        .withColumn("share", share_of_group("buyers", ["from_segment"]))
    )


def user_category_affinity(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each user's top categories by engagement, with their share of the user's total."""
    affinity = (
        events.filter(all_not_null("user_id", "category") & is_type(*ENGAGEMENT_SCORES))
        .groupBy("user_id", "category")
        .agg(F.sum(engagement_score()).alias("engagement"))
        .withColumn("share", share_of_group("engagement", ["user_id"]))
    )
    top_categories = top_per_group(
        affinity, ["user_id"], [F.desc("engagement"), "category"], top_n
    )
    return top_categories.select("user_id", "place", "category", "engagement", "share")
