"""Shared CLI arguments and helpers that build objects from their parsed values."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics.enrichment import Dimensions
from eventlens.operators.calendar import TimeRange
from eventlens.session import build_session
from eventlens.sources.tables import Shop, load_events, read_table, stream_table
from eventlens.sources.topics import open_topic, valid_events
from eventlens.sources.warehouse import CatalogWarehouse, ConnectorWarehouse, Warehouse
from eventlens.streaming.ingest import PointIngest

Option = Callable[[ArgumentParser], object]


@dataclass(frozen=True)
class Command:
    """A subcommand. The docstring of `run` is its help text."""

    run: Callable[[Namespace], None]
    options: tuple[Option, ...]

    def configure(self, parser: ArgumentParser) -> None:
        combine_options(*self.options)(parser)
        parser.set_defaults(run=self.run)


def command(*options: Option) -> Callable[[Callable[[Namespace], None]], Command]:
    return lambda run: Command(run, options)


def option(name: str, help_text: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def combine_options(*options: Option) -> Option:
    return lambda parser: [add_option(parser) for add_option in options]


def one_of(*options: Option) -> Option:
    return lambda parser: combine_options(*options)(
        parser.add_mutually_exclusive_group(required=True)
    )


def settings_file_option(name: str, help_text: str) -> Option:
    """Define an option that loads settings from a JSON file.

    A file is used because command-line arguments are visible to other users and in logs.
    """
    return option(
        name,
        f"JSON file of {help_text}",
        type=_load_json_settings,
        default={},
        metavar="FILE",
    )


def _load_json_settings(path: str) -> dict[str, str]:
    try:
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError):
        settings = None
    if not isinstance(settings, dict):
        raise ArgumentTypeError(f"cannot read a JSON object from {path}")
    return {name: str(value) for name, value in settings.items()}


def dotted_name_option(name: str, help_text: str, name_format: str, **kwargs) -> Option:
    """Define an option that splits a qualified name, such as `DATABASE.SCHEMA`, into its parts."""

    def parse_qualified_name(text: str) -> list[str]:
        if text.count(".") != name_format.count("."):
            raise ArgumentTypeError(f"expected {name_format}, not {text}")
        return text.split(".")

    return option(
        name, help_text, type=parse_qualified_name, metavar=name_format, **kwargs
    )


DATA = option(
    "--data", "folder that holds the shop's tables as <name>.parquet", required=True
)
TARGET = option("--target", "folder for the job's output and progress", required=True)

_TOPIC_ADDRESS = "kafka://SERVERS/NAME, or a folder that stands in for the topic"
_TOPIC_SETTINGS = settings_file_option(
    "--topic-options", "options for the Kafka connector"
)
OUTGOING_TOPIC = combine_options(
    option("--topic", _TOPIC_ADDRESS, required=True), _TOPIC_SETTINGS
)
_TOPIC_SOURCES = (
    option("--topic", _TOPIC_ADDRESS),
    option("--topic-log", "Parquet copy of a topic, with its partitions and offsets"),
)
INCOMING_TOPIC = combine_options(one_of(*_TOPIC_SOURCES), _TOPIC_SETTINGS)

_EVENT_FILES = option("--events", "Parquet file or folder of stored events")
EVENT_STREAM = combine_options(one_of(_EVENT_FILES, *_TOPIC_SOURCES), _TOPIC_SETTINGS)
EVENTS = one_of(
    _EVENT_FILES,
    option("--points", "target folder of ingest-points"),
    settings_file_option(
        "--event-source", "the format and options of a connector that reads the events"
    ),
)

WAREHOUSE = combine_options(
    option(
        "--connector",
        "data source of the warehouse, such as jdbc (default: Spark's catalog)",
    ),
    settings_file_option(
        "--connector-options", "connection settings for the warehouse"
    ),
)
DIMENSIONS = combine_options(
    one_of(
        option(
            "--dimensions", "folder that holds the dimension tables as <name>.parquet"
        ),
        dotted_name_option(
            "--dimension-schema", "warehouse schema that holds them", "DATABASE.SCHEMA"
        ),
    ),
    settings_file_option("--payment-methods", "payment method names by id"),
    WAREHOUSE,
)


def session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("eventlens")


def topic_stream(given: Namespace) -> DataFrame:
    if given.topic_log:
        return stream_table(session(), given.topic_log, "topic_log")
    return open_topic(given.topic, given.topic_options).stream(session())


def read_topic_records(given: Namespace) -> DataFrame:
    if given.topic_log:
        return read_table(session(), given.topic_log, "topic_log")
    return open_topic(given.topic, given.topic_options).read(session())


def read_stored_events(
    given: Namespace, time_range: TimeRange | None = None
) -> DataFrame:
    """Read stored events. `time_range` is only a hint, so events outside it may be returned."""
    if given.events:
        return read_table(session(), given.events, "customer_events")
    if given.points:
        return PointIngest(session(), given.points).events()
    return load_events(session(), given.event_source, time_range)


def read_event_stream(given: Namespace) -> DataFrame:
    if given.events:
        return stream_table(session(), given.events, "customer_events")
    return valid_events(topic_stream(given))


def warehouse(given: Namespace, location: str | None = None) -> Warehouse:
    if given.connector:
        return ConnectorWarehouse(session(), given.connector, given.connector_options)
    return CatalogWarehouse(session(), location)


def dimensions(given: Namespace) -> Dimensions:
    if given.dimensions:
        dims = Dimensions.of(Shop(session(), given.dimensions))
    else:
        dims = Dimensions.from_warehouse(warehouse(given), *given.dimension_schema)
    return replace(dims, payment_methods=given.payment_methods or dims.payment_methods)
