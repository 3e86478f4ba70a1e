"""Event enrichment and flat table queries."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.analytics import enrichment
from eventlens.analytics.enrichment import Dimensions
from eventlens.functions.time import DAY, time_literal
from eventlens.jobs.daily_flat import DailyFlatJob
from eventlens.jobs.exports import publish_session_totals
from eventlens.jobs.flat_history import FlatHistory
from eventlens.operators.calendar import greatest_time, is_in_dates, filter_lookback
from eventlens.schemas import EVENT_FACTS_SCHEMA, SESSION_TOTALS_SCHEMA
from eventlens.sources.tables import Shop
from eventlens.sources.warehouse import SESSION_CATALOG, CatalogWarehouse
from eventlens.workspace import new_staging_path


def flat_customer_events(spark: SparkSession, data: str) -> DataFrame:
    """Run the daily job, adding dimensions, derived columns and session totals to the last day."""
    shop = Shop(spark, data)
    return _create_daily_job(spark).run(shop.events, Dimensions.of(shop))


def topic_to_flat_events(spark: SparkSession, data: str) -> DataFrame:
    """Ingest topic records into the points table, then load its last day into the flat table."""
    shop = Shop(spark, data)
    return _create_daily_job(spark).run_from_topic(
        shop.topic_stream, Dimensions.of(shop)
    )


def _create_daily_job(spark: SparkSession) -> DailyFlatJob:
    staging_path = new_staging_path(spark, "daily-flat")
    schema = f"eventlens_{uuid.uuid4().hex}"
    warehouse = CatalogWarehouse(spark, f"{staging_path}/warehouse")
    return DailyFlatJob(spark, staging_path, warehouse, SESSION_CATALOG, schema)


def flat_events_backfill(spark: SparkSession, data: str) -> DataFrame:
    """Backfill the flat table for all dates, with session totals computed per date."""
    shop = Shop(spark, data)
    history = FlatHistory(spark, new_staging_path(spark, "flat-history"))
    history.backfill(shop.events, Dimensions.of(shop))
    return history.read().drop("ingested_at")


def flat_events_late_repair(spark: SparkSession, data: str) -> DataFrame:
    """Repair a day-old flat table with newly ingested events and summarise by date and session."""
    shop = Shop(spark, data)
    events = shop.events
    dimensions = Dimensions.of(shop)
    max_ingested_at = greatest_time(events, "ingested_at") or datetime.max
    is_new = F.col("ingested_at") > time_literal(max_ingested_at - DAY)

    history = FlatHistory(spark, new_staging_path(spark, "flat-history"))
    history.backfill(events.filter(~is_new), dimensions)
    rewritten_dates = history.repair(events, dimensions)
    return (
        history.read()
        .groupBy("event_date", "session_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_new).alias("added_events"),
            is_in_dates(F.col("event_date"), rewritten_dates).alias("date_rewritten"),
            *[F.max(name).alias(name) for name in SESSION_TOTALS_SCHEMA.names],
        )
    )


def lookback_1d(spark: SparkSession, data: str) -> DataFrame:
    """Return the daily job's input: events in the 24 hours ending at the latest event."""
    return filter_lookback(Shop(spark, data).events).select(*EVENT_FACTS_SCHEMA.names)


def enriched_events(spark: SparkSession, data: str) -> DataFrame:
    """Enrich events with user, session, product, discount, engagement and payment columns."""
    shop = Shop(spark, data)
    return enrichment.enrich_events(shop.events, Dimensions.of(shop))


def enrich_region(spark: SparkSession, data: str) -> DataFrame:
    """Enrich each event with the user's country, state, city and postal code."""
    shop = Shop(spark, data)
    return enrichment.events_with_region(shop.events, shop.user_versions, shop.regions)


def session_totals(spark: SparkSession, data: str) -> DataFrame:
    """Publish all-time value and cart items per session, safe to sum without double counting."""
    staging_path = new_staging_path(spark, "session-totals")
    return publish_session_totals(Shop(spark, data).events, staging_path).read()


def purchases_as_of(spark: SparkSession, data: str) -> DataFrame:
    """Return each purchase with the product's price as of purchase time and its current price."""
    shop = Shop(spark, data)
    return enrichment.purchases_as_of(shop.events, shop.product_versions)
