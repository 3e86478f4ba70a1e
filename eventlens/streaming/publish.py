"""Jobs that publish to the event topic."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlens.functions.messages import encode_message
from eventlens.sources.topics import Topic
from eventlens.streaming.job import StreamJob

# Default record key for lines published by the bridge.
FEED_KEY = "data"
# Sentinel partition ID for the feed; never a valid Kafka partition.
FEED_PARTITION = -1


class Publisher(StreamJob):
    """Converts a stream to records and publishes them; `folder` is only used for the checkpoint."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(spark, folder)
        self.topic = topic

    @abstractmethod
    def records(self, stream: DataFrame) -> DataFrame:
        """Return the `record_key`, `record_value` and optional `headers` columns to publish."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.topic.writer(self.records(stream))


class FeedBridge(Publisher):
    """Publishes raw lines from the shop's feed, skipping empty keep-alive lines.

    The line ID and arrival time are sent as headers. A constant key routes all lines to one Kafka
    partition; pass `key=None` to distribute them across partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, topic: Topic, key: str | None = FEED_KEY
    ):
        super().__init__(spark, folder, topic)
        self.key = key

    def records(self, stream: DataFrame) -> DataFrame:
        header_names = ["line_id", "received_at"]
        header_values = F.array(*[F.col(name).cast("string") for name in header_names])
        return stream.filter(F.col("line_text") != "").select(
            F.lit(self.key).cast("binary").alias("record_key"),
            F.col("line_text").cast("binary").alias("record_value"),
            F.map_from_arrays(F.lit(header_names), header_values).alias("headers"),
        )


class EventReplay(Publisher):
    """Publishes stored events as the shop's JSON messages, keyed by session."""

    def records(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            F.col("session_id").cast("binary").alias("record_key"),
            encode_message().cast("binary").alias("record_value"),
        )


def restore_feed_positions(records: DataFrame) -> DataFrame:
    """Replace the topic position of bridged records with their feed arrival time and line ID.

    This makes their order independent of when, or how often, the bridge published them. Records
    from other publishers keep their positions.
    """
    line_id = F.try_element_at("headers", F.lit("line_id")).try_cast("long")
    received_at = F.try_element_at("headers", F.lit("received_at")).try_cast(
        "timestamp_ntz"
    )
    is_bridged = line_id.isNotNull() & received_at.isNotNull()
    feed_position = {
        "appended_at": received_at,
        "partition_id": FEED_PARTITION,
        "record_offset": line_id,
    }
    return records.withColumns(
        {
            name: F.when(is_bridged, value).otherwise(F.col(name))
            for name, value in feed_position.items()
        }
    )
