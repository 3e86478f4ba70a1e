"""Streaming jobs that use the stored events as their source."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics.enrichment import Dimensions
from eventlens.sources.tables import Shop
from eventlens.streaming import metrics
from eventlens.streaming.dedupe import Deduplication
from eventlens.streaming.enrich import LiveEnrichment
from eventlens.streaming.funnel import LiveFunnel
from eventlens.streaming.job import TableJob
from eventlens.streaming.lateness import LateEventRouter
from eventlens.streaming.reminders import CartReminders
from eventlens.streaming.visits import LiveVisits
from eventlens.workspace import new_staging_path


def _drain_job[Job: TableJob](
    kind: type[Job], spark: SparkSession, data: str, *arguments
) -> Job:
    job = kind(spark, new_staging_path(spark, kind.__name__), *arguments)
    return job.drain(Shop(spark, data).stream("customer_events"))


def stream_enrich(spark: SparkSession, data: str) -> DataFrame:
    """Enrich the event stream with user, session and product attributes."""
    return _drain_job(
        LiveEnrichment, spark, data, Dimensions.of(Shop(spark, data))
    ).read()


def stream_dedupe(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate the event stream, regardless of how late duplicates arrive."""
    return _drain_job(Deduplication, spark, data).read()


def stream_late_rows(spark: SparkSession, data: str) -> DataFrame:
    """Return the side table of events too late or too far in the future for streaming windows."""
    side_table = _drain_job(LateEventRouter, spark, data).side_table.read()
    return side_table.select(
        "user_id",
        "session_id",
        "product_id",
        "event_type",
        "event_timestamp",
        "ingested_at",
        "delay_seconds",
        "reason",
    )


def stream_tumbling(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate event counts and revenue per event type in one-hour tumbling windows."""
    return _drain_job(metrics.HourlyTotals, spark, data).read()


def stream_sliding(spark: SparkSession, data: str) -> DataFrame:
    """Count views, carts and purchases per category in one-hour windows with a 15-minute slide."""
    return _drain_job(metrics.CategoryWindows, spark, data).read()


def stream_active_users(spark: SparkSession, data: str) -> DataFrame:
    """Maintain approximate distinct counts of users and sessions per hour."""
    return _drain_job(metrics.ActiveUsers, spark, data).read()


def stream_top_products(spark: SparkSession, data: str) -> DataFrame:
    """Maintain a daily ranking of the top ten products by engagement."""
    return _drain_job(metrics.TopProducts, spark, data).read()


def stream_session_totals(spark: SparkSession, data: str) -> DataFrame:
    """Maintain running totals of value and cart items per session."""
    return _drain_job(metrics.SessionTotals, spark, data).read()


def stream_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Sessionise out-of-order events into visits using a 30-minute inactivity gap."""
    return _drain_job(LiveVisits, spark, data).read()


def stream_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Track funnel progress per session, correcting it when late events arrive."""
    return _drain_job(LiveFunnel, spark, data).read()


def stream_cart_reminders(spark: SparkSession, data: str) -> DataFrame:
    """Generate reminders for products added to a cart but not purchased within an hour."""
    return _drain_job(CartReminders, spark, data).read()
