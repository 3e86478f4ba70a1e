"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics import quality
from eventlens.functions.messages import is_accepted
from eventlens.sources.tables import Shop
from eventlens.sources.topics import decode_records


def valid_first_view(spark: SparkSession, data: str) -> DataFrame:
    """Find sessions that do not start with a view event."""
    return quality.sessions_without_opening_view(Shop(spark, data).events)


def valid_cart_after_view(spark: SparkSession, data: str) -> DataFrame:
    """Find add-to-cart events with no prior view of the product in the same session."""
    return quality.carts_without_view(Shop(spark, data).events)


def valid_purchase_path(spark: SparkSession, data: str) -> DataFrame:
    """Find purchases made neither from the cart nor from a view while the cart was empty."""
    return quality.purchases_outside_funnel(Shop(spark, data).events)


def event_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Report duplicate timestamps and out-of-range gaps between events per session."""
    return quality.session_gap_violations(Shop(spark, data).events)


def valid_shape(spark: SparkSession, data: str) -> DataFrame:
    """Count events per day with missing IDs, unknown types or misplaced purchase fields."""
    return quality.daily_field_violations(Shop(spark, data).events)


def valid_purchase_values(spark: SparkSession, data: str) -> DataFrame:
    """Find purchases with an out-of-range quantity or unit price."""
    return quality.out_of_range_purchases(Shop(spark, data).events)


def valid_session_keys(spark: SparkSession, data: str) -> DataFrame:
    """Find sessions with multiple users or campaigns, or an ID inconsistent with the user ID."""
    return quality.sessions_with_mixed_keys(Shop(spark, data).events)


def valid_product_category(spark: SparkSession, data: str) -> DataFrame:
    """Find products reported under multiple categories, along with their dominant category."""
    return quality.products_with_mixed_categories(Shop(spark, data).events)


def unmatched_keys(spark: SparkSession, data: str) -> DataFrame:
    """Find foreign keys with no matching dimension row across all table relationships."""
    return quality.unmatched_keys(Shop(spark, data))


def topic_store_reconciliation(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile the topic and event store by day, reporting matches, mismatches and duplicates."""
    shop = Shop(spark, data)
    return quality.reconcile(
        decode_records(shop.topic_log).filter(is_accepted()), shop.events
    )
