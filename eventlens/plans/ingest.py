"""Ingestion pipelines for the event feed, the topic and time-series points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.analytics.delivery import ARRIVAL_ORDER
from eventlens.functions.messages import MESSAGE, is_accepted
from eventlens.functions.points import POINT, POINT_KEY, line_time, point_columns
from eventlens.jobs.event_history import EventHistory
from eventlens.jobs.exports import export_line_protocol
from eventlens.jobs.recovery import RecoveredEvents
from eventlens.operators.ranking import latest_by_key
from eventlens.schemas import EVENT_SCHEMA, RECORD_POSITION_SCHEMA
from eventlens.sinks.quarantine import Quarantine
from eventlens.sinks.tables import new_batch_label
from eventlens.sources.tables import Shop
from eventlens.sources.text import read_lines
from eventlens.sources.topics import FolderTopic, decode_records
from eventlens.streaming.dashboard import LiveDashboard
from eventlens.streaming.ingest import EventIngest, PointIngest
from eventlens.streaming.publish import EventReplay, FeedBridge
from eventlens.workspace import new_staging_path


def feed_to_topic(spark: SparkSession, data: str) -> DataFrame:
    """Publish non-empty feed lines to a topic unchanged and read the records back."""
    staging_path = new_staging_path(spark, "feed-bridge")
    topic = FolderTopic(f"{staging_path}/topic")
    FeedBridge(spark, staging_path, topic).drain(Shop(spark, data).stream("event_feed"))
    return topic.read(spark).selectExpr(
        "CAST(headers.line_id AS bigint) AS line_id",
        "CAST(record_key AS string)",
        "CAST(record_value AS string)",
        "octet_length(record_value) AS value_bytes",
    )


def ingest_decode(spark: SparkSession, data: str) -> DataFrame:
    """Decode the topic in one batch and return valid events without persisting them."""
    decoded = decode_records(Shop(spark, data).topic_log)
    return decoded.filter(is_accepted()).select(
        *RECORD_POSITION_SCHEMA.names, "appended_at", *EVENT_SCHEMA.names
    )


def topic_to_events(spark: SparkSession, data: str) -> DataFrame:
    """Stream the topic into a table of typed events, one per valid record."""
    job = EventIngest(spark, new_staging_path(spark, "event-ingest"))
    return job.drain(Shop(spark, data).topic_stream).read()


def topic_to_points(spark: SparkSession, data: str) -> DataFrame:
    """Stream the topic into a table of time-series points, deduplicating replayed records."""
    job = PointIngest(spark, new_staging_path(spark, "point-ingest"))
    return job.drain(Shop(spark, data).topic_stream).read()


def feed_to_live_dashboard(spark: SparkSession, data: str) -> DataFrame:
    """Stream the feed via the topic and points table to hourly metrics that reflect corrections."""
    staging_path = new_staging_path(spark, "live-dashboard")
    job = LiveDashboard(spark, staging_path, FolderTopic(f"{staging_path}/topic"))
    return job.drain(Shop(spark, data).stream("event_feed")).read()


def dedupe_points(spark: SparkSession, data: str) -> DataFrame:
    """Convert stored events to points, keeping the latest arrival per tag set and timestamp."""
    points = Shop(spark, data).events.select(*point_columns(), "ingested_at")
    return latest_by_key(points, POINT_KEY.names, ARRIVAL_ORDER).select(*POINT.names)


def ingest_quarantine(spark: SparkSession, data: str) -> DataFrame:
    """Quarantine invalid topic records and list them with their rejection reasons."""
    return _quarantine_invalid_records(spark, data).selectExpr(
        *RECORD_POSITION_SCHEMA.names,
        "appended_at",
        "reason",
        "octet_length(record_value) AS value_bytes",
    )


def quarantine_recovery(spark: SparkSession, data: str) -> DataFrame:
    """Recover events from records quarantined only for their envelope or timestamp format."""
    recovered = RecoveredEvents(spark, new_staging_path(spark, "recovered-events"))
    recovered.recover(_quarantine_invalid_records(spark, data))
    return recovered.read()


def _quarantine_invalid_records(spark: SparkSession, data: str) -> DataFrame:
    quarantine = Quarantine(spark, new_staging_path(spark, "quarantine"))
    quarantine.add_rejected(
        decode_records(Shop(spark, data).topic_log), new_batch_label()
    )
    return quarantine.read()


def topic_merge_into_events(spark: SparkSession, data: str) -> DataFrame:
    """Merge the topic into a copy of the event history and report each row's merge outcome."""
    shop = Shop(spark, data)
    history = EventHistory(spark, new_staging_path(spark, "event-history"))
    history.seed(shop.events)
    history.merge(shop.topic_log)
    return history.read().select(*EVENT_SCHEMA.names, "outcome")


def points_line_export(spark: SparkSession, data: str) -> DataFrame:
    """Export stored events as line-protocol files and read the lines back."""
    staging_path = new_staging_path(spark, "line-protocol")
    export_line_protocol(Shop(spark, data).events, staging_path)
    lines = read_lines(spark, staging_path).toDF("line")
    return lines.select(line_time("line").alias("event_timestamp"), "line")


def publish_records(spark: SparkSession, data: str) -> DataFrame:
    """Replay stored events to a topic as JSON and return the records with their parsed fields."""
    staging_path = new_staging_path(spark, "event-replay")
    topic = FolderTopic(f"{staging_path}/topic")
    EventReplay(spark, staging_path, topic).drain(
        Shop(spark, data).stream("customer_events")
    )
    records = topic.read(spark).selectExpr("string(record_key)", "string(record_value)")
    field_names = [
        name for name in MESSAGE.names if name not in ("session_id", "timestamp")
    ]
    return records.withColumn(
        "message", F.from_json("record_value", MESSAGE)
    ).selectExpr(
        "record_key",
        "record_value",
        "array_join(json_object_keys(record_value), ',') AS member_names",
        *[f"message.{name}" for name in field_names],
        "message.timestamp AS timestamp_text",
    )
