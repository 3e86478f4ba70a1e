"""Jobs that ingest raw messages into typed tables, quarantining invalid ones without failing."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.messages import (
    BLANK,
    decode_messages,
    is_accepted,
    is_rejected,
)
from eventlens.functions.points import POINT, POINT_KEY, event_columns, point_columns
from eventlens.operators.ranking import latest_by_key
from eventlens.operators.sizing import ensure_parallelism
from eventlens.schemas import (
    EVENT_SCHEMA,
    LONG,
    RECORD_ORDER_SCHEMA,
    RECORD_POSITION_SCHEMA,
    TEXT,
    build_schema,
)
from eventlens.sinks.quarantine import Quarantine
from eventlens.sinks.tables import BatchTable, KeyedTable
from eventlens.sinks.time_series import WriteEndpoint
from eventlens.sources.topics import decode_records
from eventlens.streaming.job import TableJob
from eventlens.workspace import cached

_COUNTS_SCHEMA = build_schema(
    records=LONG, accepted=LONG, skipped=LONG, quarantined=LONG
)
AUDIT_LOG_SCHEMA = build_schema(
    build_schema(partition_id=LONG, first_offset=LONG, last_offset=LONG), _COUNTS_SCHEMA
)


class TopicIngest(TableJob):
    """Decodes each batch of topic records once, quarantines invalid records and stores the rest."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = Quarantine(spark, f"{self.folder}/quarantine")

    @abstractmethod
    def store(self, decoded: DataFrame, label: str) -> None:
        """Write the job's output for a batch of decoded records."""

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(decode_records(batch)) as decoded:
            self.quarantine.add_rejected(decoded, label)
            self.store(decoded, label)


class EventIngest(TopicIngest):
    """Appends every valid record as a typed event with its position in the topic."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(
            spark,
            f"{self.folder}/events",
            build_schema(RECORD_POSITION_SCHEMA, EVENT_SCHEMA),
        )

    def store(self, decoded: DataFrame, label: str) -> None:
        self.table.append(decoded.filter(is_accepted()), label)


class AuditedIngest(EventIngest):
    """Ingests events and writes an audit log of accepted, skipped and quarantined record counts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.entries = BatchTable(spark, f"{self.folder}/ledger", AUDIT_LOG_SCHEMA)

    def store(self, decoded: DataFrame, label: str) -> None:
        super().store(decoded, label)
        audit_entries = decoded.groupBy("partition_id").agg(
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.count("*").alias("records"),
            F.count_if(is_accepted()).alias("accepted"),
            F.count_if(F.col("reason") == BLANK).alias("skipped"),
            F.count_if(is_rejected()).alias("quarantined"),
        )
        self.entries.append(audit_entries, label)

    def ledger(self) -> DataFrame:
        """Return the offset range and record counts per topic partition across all runs."""
        return (
            self.entries.read()
            .groupBy("partition_id")
            .agg(
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
                *[F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names],
            )
        )


class PointIngest(TopicIngest):
    """Upserts valid records as time-series points, keeping the latest per tag set and timestamp.

    Records are ordered by topic position, not by batch, so replays are idempotent. If `forward_to`
    is set, the table's latest point for each key in the batch is also sent to a time-series store,
    so a stale record from a lagging partition cannot overwrite a correction there.
    """

    def __init__(
        self, spark: SparkSession, folder: str, forward_to: WriteEndpoint | None = None
    ):
        super().__init__(spark, folder)
        self.forward_to = forward_to
        self.table = KeyedTable(
            spark,
            f"{self.folder}/points",
            build_schema(POINT, RECORD_ORDER_SCHEMA),
            keys=POINT_KEY.names,
            order=RECORD_ORDER_SCHEMA.names,
            dated_by="point_time",
        )

    def store(self, decoded: DataFrame, label: str) -> None:
        points = decoded.filter(is_accepted()).select(
            *point_columns(), *RECORD_ORDER_SCHEMA.names
        )
        points = latest_by_key(points, POINT_KEY.names, RECORD_ORDER_SCHEMA.names)
        self.table.upsert(points, label)
        if self.forward_to:
            self.forward_to.write(
                self.table.read_matching(points.select(*POINT_KEY.names))
            )

    def read(self) -> DataFrame:
        return super().read().select(*POINT.names)

    def events(self) -> DataFrame:
        """Return the points in the stored event schema that the batch jobs read."""
        ingested_at = F.col("appended_at").alias("ingested_at")
        return self.table.read_dated().select(
            *event_columns(), ingested_at, "event_date"
        )


class FeedFileIngest(TableJob):
    """Loads a stream of JSON lines as events, quarantining invalid lines with a rejection reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{self.folder}/events", EVENT_SCHEMA)
        self.quarantine = BatchTable(
            spark,
            f"{self.folder}/quarantine",
            build_schema(line_text=TEXT, reason=TEXT),
        )

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(
            decode_messages(ensure_parallelism(batch, "line_text"), "line_text")
        ) as decoded:
            self.quarantine.append(decoded.filter(is_rejected()), label)
            self.table.append(decoded.filter(is_accepted()), label)
