"""Activity, revenue and campaign reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics import activity, campaigns, revenue, sketches
from eventlens.functions.rules import PAYMENT_METHODS
from eventlens.jobs.exports import store_category_visitors
from eventlens.sources.tables import Shop
from eventlens.workspace import new_staging_path


def hourly_activity(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate events, users, sessions, purchases and revenue by hour, including empty hours."""
    return activity.hourly_activity(Shop(spark, data).events)


def activity_anomalies(spark: SparkSession, data: str) -> DataFrame:
    """Detect hourly outages and spikes relative to the same hour of the previous seven days."""
    return activity.activity_anomalies(Shop(spark, data).events)


def rolling_active_users(spark: SparkSession, data: str) -> DataFrame:
    """Compute daily, weekly and monthly active users and stickiness for each day."""
    return activity.rolling_active_users(Shop(spark, data).events)


def concurrent_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Return the peak number of concurrent sessions per hour and the time of each peak."""
    return activity.concurrent_sessions(Shop(spark, data).events)


def top_products(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten products by revenue."""
    shop = Shop(spark, data)
    return revenue.top_products(shop.events, shop.product_versions)


def category_top_brands(spark: SparkSession, data: str) -> DataFrame:
    """Return the top three brands per category and week."""
    shop = Shop(spark, data)
    return revenue.category_top_brands(shop.events, shop.product_versions)


def category_subtree_revenue(spark: SparkSession, data: str) -> DataFrame:
    """Roll up purchases and revenue through the category hierarchy."""
    shop = Shop(spark, data)
    return revenue.category_subtree_revenue(
        shop.events, shop.product_versions, shop.categories
    )


def region_revenue_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Roll up buyers and revenue by city, state and country, with a grand total."""
    shop = Shop(spark, data)
    return revenue.region_rollup(shop.events, shop.user_versions, shop.regions)


def price_period_demand(spark: SparkSession, data: str) -> DataFrame:
    """Count views and purchases per product and price period to evaluate price changes."""
    shop = Shop(spark, data)
    return revenue.price_period_demand(shop.events, shop.product_versions)


def payment_method_mix(
    spark: SparkSession, data: str, names: Mapping[str, str] = PAYMENT_METHODS
) -> DataFrame:
    """Compute daily purchases, revenue and share per payment method."""
    return revenue.payment_method_mix(Shop(spark, data).events, names)


def campaign_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate activity by event type and campaign, with subtotals and a grand total."""
    return campaigns.campaign_rollup(Shop(spark, data).events)


def campaign_discount_cost(spark: SparkSession, data: str) -> DataFrame:
    """Compare each campaign's conversion and revenue with its discount cost."""
    shop = Shop(spark, data)
    return campaigns.campaign_discount_cost(shop.events, shop.product_versions)


def campaign_attribution(spark: SparkSession, data: str) -> DataFrame:
    """Attribute each purchase to the buyer's last-touch campaign within a seven-day lookback."""
    return campaigns.campaign_attribution(Shop(spark, data).events)


def approx_category_reach(spark: SparkSession, data: str) -> DataFrame:
    """Estimate daily, weekly and all-time users per category from stored daily sketches."""
    daily_sketches = store_category_visitors(
        Shop(spark, data).events, new_staging_path(spark, "visitors")
    )
    return sketches.category_reach(daily_sketches.read())


def approx_purchase_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate quantiles of purchase amounts per day."""
    return sketches.daily_purchase_quantiles(Shop(spark, data).events)


def approx_heavy_hitters(spark: SparkSession, data: str) -> DataFrame:
    """Find users, sessions and products that account for at least 1% of traffic."""
    return sketches.heavy_hitters(Shop(spark, data).events)
