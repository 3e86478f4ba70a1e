"""Message topics backed by Kafka or by a folder that emulates it.

Both accept binary `record_key` and `record_value` columns and an optional `headers` string map,
and both return the columns of `schemas.TOPIC_RECORD_SCHEMA` plus `headers`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlens.functions.messages import decode_messages, is_accepted, is_rejected
from eventlens.functions.time import from_instant
from eventlens.operators.sizing import ensure_parallelism
from eventlens.schemas import EVENT_SCHEMA, TOPIC_RECORD_SCHEMA
from eventlens.sources.tables import batch_limit_options

_KAFKA_SCHEME = "kafka://"
_BATCH_RECORDS_PER_CORE = 2_000_000


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of records."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    `options` are passed to the connector and may contain credentials, so the repr omits them.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.read.load(format="kafka", **self.reader_options(spark)))

    def stream(self, spark: SparkSession) -> DataFrame:
        max_offsets = _BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        return from_kafka(reader.load(format="kafka", **self.reader_options(spark)))

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(records)
            .writeStream.format("kafka")
            .options(**self.writer_options())
        )

    def reader_options(self, spark: SparkSession) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # A constant key skews most records into one partition, so split it by offset range.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A single-producer topic backed by a folder of Parquet files, with exactly-once publishing.

    Each file acts as a partition, and a record's offset is its row number in the file.
    """

    path: str

    _SCHEMA = (
        "appended_at timestamp_ntz, record_key binary, record_value binary,"
        " headers map<string, string>"
    )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._with_positions(spark.read.schema(self._SCHEMA).parquet(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self._SCHEMA).options(
            **batch_limit_options(spark)
        )
        return self._with_positions(reader.parquet(self.path))

    def writer(self, records: DataFrame) -> DataStreamWriter:
        timestamped_df = records.select(
            from_instant(F.current_timestamp()).alias("appended_at"),
            "record_key",
            "record_value",
            _headers(records).alias("headers"),
        )
        return timestamped_df.writeStream.format("parquet").option("path", self.path)

    @staticmethod
    def _with_positions(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "xxhash64(_metadata.file_name) AS partition_id",
            "_metadata.row_index AS record_offset",
            "*",
        )


def open_topic(address: str, options: Mapping[str, str] | None = None) -> Topic:
    """The Kafka topic at `kafka://SERVERS/NAME`, or else the folder at `address`."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"expected {_KAFKA_SCHEME}SERVERS/NAME, not {address}")
    return KafkaTopic(servers, name, options or {})


def decode_records(records: DataFrame) -> DataFrame:
    """Decode a batch of topic records with `decode_messages`, adding event columns and `reason`.

    Only rejected records keep their raw bytes, which makes the result cheap to cache or store.
    """
    partitioned_df = ensure_parallelism(
        records.select(*TOPIC_RECORD_SCHEMA.names), "record_offset"
    )
    decoded_df = decode_messages(partitioned_df, "record_value")
    raw_columns = {
        name: F.when(is_rejected(), F.col(name))
        for name in ("record_key", "record_value")
    }
    return decoded_df.withColumns(raw_columns)


def valid_events(records: DataFrame) -> DataFrame:
    """Return the valid events of a stream or batch, with broker append time as `ingested_at`."""
    valid_df = decode_messages(records, "record_value").filter(is_accepted())
    return valid_df.select(
        *EVENT_SCHEMA.names, F.col("appended_at").alias("ingested_at")
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records."""
    names = F.col("headers.key")
    values = F.col("headers.value")
    # Kafka allows duplicate header names but a map does not, so keep the first occurrence.
    distinct_names = F.array_distinct(names)
    string_values = F.transform(
        distinct_names,
        lambda name: F.element_at(
            values, F.array_position(names, name).cast("int")
        ).cast("string"),
    )
    return messages.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        from_instant("timestamp").alias("appended_at"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        F.map_from_arrays(distinct_names, string_values).alias("headers"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert topic records to Kafka sink rows."""
    headers = F.map_entries(_headers(records)).cast(
        "array<struct<key string, value binary>>"
    )
    return records.select(
        F.col("record_key").alias("key"),
        F.col("record_value").alias("value"),
        headers.alias("headers"),
    )


def _headers(records: DataFrame) -> Column:
    headers = F.col("headers") if "headers" in records.columns else F.lit(None)
    return headers.cast("map<string, string>")
