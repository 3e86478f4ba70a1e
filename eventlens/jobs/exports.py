"""Export tables and files derived from the events for downstream systems."""

from pyspark.sql import DataFrame

from eventlens.analytics.enrichment import session_totals
from eventlens.analytics.sketches import daily_category_visitors
from eventlens.functions.points import has_fields, point_columns, protocol_line
from eventlens.schemas import BYTES, DATE, LONG, TEXT, build_schema
from eventlens.sinks.tables import BatchTable, KeyedTable, new_batch_label
from eventlens.sources.text import write_lines

CATEGORY_VISITORS = build_schema(
    category=TEXT, event_date=DATE, events=LONG, visitors=BYTES
)


def export_line_protocol(events: DataFrame, path: str) -> None:
    """Write the events to a new folder as line-protocol text, for a time-series bulk load."""
    points_df = events.select(*point_columns()).filter(has_fields())
    write_lines(points_df.select(protocol_line()), path)


def publish_session_totals(events: DataFrame, path: str) -> BatchTable:
    """Overwrite the session totals table. Unlike the flat table's totals, these are additive."""
    totals_df = session_totals(events)
    table = BatchTable(events.sparkSession, path, totals_df.schema.toNullable())
    table.replace(totals_df)
    return table


def store_category_visitors(events: DataFrame, path: str) -> KeyedTable:
    """Upsert the visitor sketch for each category and date.

    `events` must contain all events for the dates it covers. Other dates are left unchanged.
    """
    keys = ["category", "event_date"]
    table = KeyedTable(events.sparkSession, path, CATEGORY_VISITORS, keys)
    table.upsert(daily_category_visitors(events), new_batch_label())
    return table
