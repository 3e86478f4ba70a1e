"""Streaming funnel progress per session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.analytics.funnels import STEP_TIMES, funnel_steps
from eventlens.functions.rules import FUNNEL_STEPS, is_type, all_not_null
from eventlens.operators.joins import lookup
from eventlens.schemas import INT, TEXT, TIME, build_schema
from eventlens.sinks.tables import BatchTable, KeyedTable
from eventlens.streaming.job import LARGE_STATE_CONFIG, TableJob, force_state_commit
from eventlens.workspace import cached

STEP_SCHEMA = build_schema(session_id=TEXT, event_type=TEXT, event_timestamp=TIME)
PROGRESS_SCHEMA = build_schema(
    session_id=TEXT,
    viewed_at=TIME,
    carted_at=TIME,
    purchased_at=TIME,
    steps_reached=INT,
)


class LiveFunnel(TableJob):
    """Maintains funnel progress per session, correcting it when events arrive late.

    A late view can make any previously received cart event count, so per-session state is
    unbounded. It is therefore stored in the `steps` table, partitioned by the date of `filed_at`,
    the timestamp of the first event received for the session. Spark's state store holds only that
    timestamp, so a batch reads only the date partitions in which its sessions were first seen.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{self.folder}/progress", PROGRESS_SCHEMA, keys=["session_id"]
        )
        self.steps = BatchTable(
            spark,
            f"{self.folder}/steps",
            build_schema(STEP_SCHEMA, filed_at=TIME),
            dated_by="filed_at",
        )

    def settings(self) -> dict[str, str]:
        return super().settings() | LARGE_STATE_CONFIG

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(all_not_null("session_id")).select(*STEP_SCHEMA.names)
        sessions = events.groupBy("session_id").agg(
            F.first("event_timestamp").alias("filed_at")
        )
        return events.unionByName(sessions, allowMissingColumns=True)

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            force_state_commit(batch)
            events = batch.filter(F.isnull("filed_at")).select(*STEP_SCHEMA.names)
            sessions = batch.filter(all_not_null("filed_at")).select(
                "session_id", "filed_at"
            )
            stored_steps = self.steps.read_matching(sessions).select(*STEP_SCHEMA.names)
            with cached(funnel_steps(events.union(stored_steps))) as progress:
                self.table.upsert(progress, label)
                session_progress = progress.join(sessions, "session_id")
                self.steps.append(_prune_funnel_events(events, session_progress), label)


def _prune_funnel_events(events: DataFrame, progress: DataFrame) -> DataFrame:
    """Drop events that occur after their step was reached, since step times only move earlier."""
    step_times = [
        F.when(is_type(step), F.col(time_col))
        for step, time_col in zip(FUNNEL_STEPS, STEP_TIMES)
    ]
    reached_at = F.coalesce(*step_times, "event_timestamp")
    steps = lookup(events.filter(is_type(*FUNNEL_STEPS)), progress, ["session_id"])
    relevant_steps = steps.filter(F.col("event_timestamp") <= reached_at)
    return relevant_steps.select(*STEP_SCHEMA.names, "filed_at").distinct()
