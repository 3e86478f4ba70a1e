"""Funnel, session, segmentation and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics import cohorts, funnels, products, sessions, users
from eventlens.sources.tables import Shop


def funnel_steps(spark: SparkSession, data: str) -> DataFrame:
    """Return each session's progress through the view, cart and purchase funnel."""
    return funnels.funnel_steps(Shop(spark, data).events)


def funnel_dropoff(spark: SparkSession, data: str) -> DataFrame:
    """Return the daily session count and drop-off rate for each funnel step."""
    return funnels.funnel_dropoff(Shop(spark, data).events)


def funnel_by_device_campaign(spark: SparkSession, data: str) -> DataFrame:
    """Return funnel conversion by device, with and without a campaign."""
    tables = Shop(spark, data)
    return funnels.funnel_by_device_campaign(tables.events, tables.session_versions)


def product_conversion(spark: SparkSession, data: str) -> DataFrame:
    """Return per-product session conversion from view to cart, cart purchase or direct purchase."""
    return funnels.product_conversion(Shop(spark, data).events)


def abandoned_carts(spark: SparkSession, data: str) -> DataFrame:
    """Return abandoned cart items with their price and the time of any later purchase."""
    tables = Shop(spark, data)
    return products.abandoned_carts(tables.events, tables.product_versions)


def time_to_purchase(spark: SparkSession, data: str) -> DataFrame:
    """Return the time from first product view to purchase, by category."""
    tables = Shop(spark, data)
    return products.time_to_purchase(tables.events, tables.product_versions)


def products_carted_together(spark: SparkSession, data: str) -> DataFrame:
    """Return product pairs that co-occur in baskets, with their lift."""
    return products.products_carted_together(Shop(spark, data).events)


def product_conversion_chain(spark: SparkSession, data: str) -> DataFrame:
    """Return the probability that browsing from each product page ends in a purchase."""
    return products.product_conversion_chain(Shop(spark, data).events)


def session_summary(spark: SparkSession, data: str) -> DataFrame:
    """Return each session's user, device, duration, browsing breadth and engagement."""
    tables = Shop(spark, data)
    return sessions.session_summary(tables.events, tables.session_versions)


def gap_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity gap, alongside the source session IDs."""
    return sessions.sessionize_visits(Shop(spark, data).events)


def event_transitions(spark: SparkSession, data: str) -> DataFrame:
    """Return transitions between consecutive event types, including entries and exits."""
    return sessions.event_transitions(Shop(spark, data).events)


def user_features(spark: SparkSession, data: str) -> DataFrame:
    """Return recency, activity, spend and engagement features for each user."""
    return users.user_features(Shop(spark, data).events)


def user_segments(spark: SparkSession, data: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores and segment."""
    return users.user_segments(Shop(spark, data).events)


def segment_migration(spark: SparkSession, data: str) -> DataFrame:
    """Count the buyers who moved between each pair of segments in the last seven days."""
    return users.segment_migration(Shop(spark, data).events)


def user_category_affinity(spark: SparkSession, data: str) -> DataFrame:
    """Return each user's top three categories by affinity."""
    return users.user_category_affinity(Shop(spark, data).events)


def churn_labels(spark: SparkSession, data: str) -> DataFrame:
    """Label users inactive in the last seven days as churned, with features from before then."""
    return users.churn_labels(Shop(spark, data).events)


def retention_cohorts(spark: SparkSession, data: str) -> DataFrame:
    """Return each daily cohort's retention rate for each subsequent day."""
    return cohorts.retention_cohorts(Shop(spark, data).events)


def cohort_revenue(spark: SparkSession, data: str) -> DataFrame:
    """Return each weekly cohort's cumulative revenue per user."""
    return cohorts.cohort_revenue(Shop(spark, data).events)


def weekly_user_lifecycle(spark: SparkSession, data: str) -> DataFrame:
    """Return new, retained, returning and lapsed users by week."""
    return cohorts.weekly_user_lifecycle(Shop(spark, data).events)


def churn_survival_curve(spark: SparkSession, data: str) -> DataFrame:
    """Return the user survival curve, treating still-active users as right-censored."""
    return cohorts.survival_curve(Shop(spark, data).events)
