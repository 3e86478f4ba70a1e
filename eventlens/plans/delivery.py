"""Health metrics for the event pipeline from the shop to the flat table."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics import delivery, drift
from eventlens.sources.tables import Shop


def topic_partition_health(spark: SparkSession, data: str) -> DataFrame:
    """Report the load share, offset gaps and longest idle period per topic partition."""
    return delivery.partition_health(Shop(spark, data).topic_log)


def topic_schema_drift(spark: SparkSession, data: str) -> DataFrame:
    """Report the expected and unexpected fields and JSON types in topic messages per day."""
    return drift.schema_drift(Shop(spark, data).topic_log)


def arrival_delays(spark: SparkSession, data: str) -> DataFrame:
    """Summarise the daily distribution of delays between event time and ingestion time."""
    return delivery.arrival_delays(Shop(spark, data).events)


def point_collisions(spark: SparkSession, data: str) -> DataFrame:
    """Report daily events and revenue overwritten by points with the same tags and timestamp."""
    return delivery.point_collisions(Shop(spark, data).events)


def missed_by_daily_run(spark: SparkSession, data: str) -> DataFrame:
    """Report the late events and revenue missed by the daily job for each start delay."""
    return delivery.missed_by_daily_run(Shop(spark, data).events)
