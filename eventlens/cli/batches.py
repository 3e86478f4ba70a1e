"""Subcommands that run a batch job. Each is safe for a scheduler to retry."""

from argparse import Namespace
from datetime import date, datetime, timedelta

from eventlens.cli import arguments
from eventlens.cli.arguments import DIMENSIONS, EVENTS, TARGET, command, option, session
from eventlens.jobs.current_users import CurrentUsers
from eventlens.jobs.daily_extract import DailyExtract, Source
from eventlens.jobs.daily_flat import DailyFlatJob
from eventlens.jobs.event_history import EventHistory
from eventlens.jobs.exports import publish_session_totals, store_category_visitors
from eventlens.jobs.flat_history import FlatHistory
from eventlens.jobs.recovery import RecoveredEvents
from eventlens.jobs.retention import DEFAULT_RETENTION_DAYS, RetainedEvents
from eventlens.models import churn, recommender
from eventlens.operators.calendar import filter_date_range
from eventlens.sinks.quarantine import Quarantine
from eventlens.sinks.tables import open_table
from eventlens.sources.tables import read_table
from eventlens.sources.warehouse import CatalogWarehouse, ConnectorWarehouse
from eventlens.streaming.ingest import PointIngest

_AS_OF = option(
    "--as-of",
    "UTC time to run for (default: the newest event)",
    type=datetime.fromisoformat,
)
_DATES = arguments.combine_options(
    option("--first", "first date (default: the oldest)", type=date.fromisoformat),
    option("--last", "last date (default: the newest)", type=date.fromisoformat),
)
_DAILY_TARGETS = arguments.combine_options(
    TARGET,
    arguments.dotted_name_option(
        "--schema",
        "warehouse schema of the flat table",
        "DATABASE.SCHEMA",
        required=True,
    ),
)


@command(
    EVENTS,
    DIMENSIONS,
    _DAILY_TARGETS,
    _AS_OF,
    option(
        "--revision", "a new value redoes a run whose input has changed", default=""
    ),
)
def daily_flat(given: Namespace) -> None:
    """Enrich the last day's events and write them to Parquet and to the warehouse."""
    job = _build_daily_job(given)
    events = arguments.read_stored_events(
        given, given.as_of and job.needed_span(given.as_of)
    )
    job.run(events, arguments.dimensions(given), given.as_of, given.revision)


@command(arguments.INCOMING_TOPIC, DIMENSIONS, _DAILY_TARGETS)
def topic_to_flat(given: Namespace) -> None:
    """Ingest the topic's backlog as time-series points, then run the daily job on them."""
    _build_daily_job(given).run_from_topic(
        arguments.topic_stream(given), arguments.dimensions(given)
    )


def _build_daily_job(given: Namespace) -> DailyFlatJob:
    warehouse = arguments.warehouse(given, location=f"{given.target}/warehouse")
    return DailyFlatJob(session(), given.target, warehouse, *given.schema)


@command(
    EVENTS,
    DIMENSIONS,
    TARGET,
    _DATES,
    option("--rebuild", "also redo the dates that are complete", action="store_true"),
)
def backfill(given: Namespace) -> None:
    """Backfill the flat table for every incomplete date in a range."""
    events = arguments.read_stored_events(given)
    dimensions = arguments.dimensions(given)
    history = FlatHistory(session(), given.target)
    history.backfill(events, dimensions, given.first, given.last, given.rebuild)


@command(
    EVENTS,
    DIMENSIONS,
    TARGET,
    option(
        "--audit",
        "with --points, recount all dates as for other sources",
        action="store_true",
    ),
)
def repair(given: Namespace) -> None:
    """Rewrite the dates of the backfilled flat table that have late-arriving events."""
    history = FlatHistory(session(), given.target)
    dimensions = arguments.dimensions(given)
    if given.points and not given.audit:
        history.repair_from_points(PointIngest(session(), given.points), dimensions)
    else:
        history.repair(arguments.read_stored_events(given), dimensions)


@command(
    arguments.INCOMING_TOPIC,
    TARGET,
    option("--events", "events to start the history with"),
)
def merge_topic(given: Namespace) -> None:
    """Merge the topic's backlog and corrections into the event history."""
    history = EventHistory(session(), given.target)
    if given.events:
        history.seed(arguments.read_stored_events(given))
    history.merge(arguments.read_topic_records(given))


@command(
    option(
        "--versions",
        "Parquet file or folder with one load of user versions",
        required=True,
    ),
    option(
        "--load",
        "name of the load; a name that was applied before is skipped",
        required=True,
    ),
    TARGET,
)
def merge_users(given: Namespace) -> None:
    """Upsert a batch of user versions into the table of current users."""
    versions = read_table(session(), given.versions, "dim_user")
    CurrentUsers(session(), given.target).apply(versions, given.load)


@command(
    option(
        "--as-of",
        "UTC time at which the day ends",
        type=datetime.fromisoformat,
        required=True,
    ),
    arguments.dotted_name_option(
        "--event-schema", "holds the events", "DATABASE.SCHEMA", required=True
    ),
    option(
        "--event-connector", "data source of the event store (default: Spark's catalog)"
    ),
    arguments.settings_file_option(
        "--event-options", "connection settings for the event store"
    ),
    arguments.dotted_name_option(
        "--dimension-schema", "holds the dimensions", "DATABASE.SCHEMA", required=True
    ),
    arguments.WAREHOUSE,
    TARGET,
)
def daily_extract(given: Namespace) -> None:
    """Stage a day's events and the current dimensions, and show the manifest."""
    event_store = CatalogWarehouse(session())
    if given.event_connector:
        event_store = ConnectorWarehouse(
            session(), given.event_connector, given.event_options
        )
    events = Source(event_store, *given.event_schema)
    dimensions = Source(arguments.warehouse(given), *given.dimension_schema)
    manifest = DailyExtract(session(), given.target, given.as_of).run(
        events, dimensions
    )
    manifest.show(100, truncate=False)


@command(
    option("--events", "Parquet file or folder with one load of events", required=True),
    option(
        "--load",
        "name of the load; a name that was added before is skipped",
        required=True,
    ),
    option(
        "--days",
        "whole days for which events stay raw (default: %(default)s)",
        type=int,
        default=DEFAULT_RETENTION_DAYS,
    ),
    TARGET,
)
def retain(given: Namespace) -> None:
    """Add events to a store and roll up expired events into hourly summaries.

    Prints the folders from earlier runs that the store no longer reads, for manual cleanup.
    """
    store = RetainedEvents(session(), given.target, given.days)
    store.add(arguments.read_stored_events(given), given.load)
    store.expire()
    for folder in store.expired_folders():
        print(folder)


@command(
    option("--quarantine", "quarantine table of an ingest job", required=True), TARGET
)
def recover(given: Namespace) -> None:
    """Recover quarantined records rejected only for their envelope or timestamp format."""
    RecoveredEvents(session(), given.target).recover(
        Quarantine(session(), given.quarantine).read()
    )


@command(EVENTS, TARGET)
def session_totals(given: Namespace) -> None:
    """Overwrite the table of total value and cart items per session."""
    publish_session_totals(arguments.read_stored_events(given), given.target)


@command(EVENTS, TARGET, _DATES)
def sketch_visitors(given: Namespace) -> None:
    """Store mergeable sketches of distinct visitors per category for a date range."""
    events = filter_date_range(
        arguments.read_stored_events(given), given.first, given.last
    )
    store_category_visitors(events, given.target)


@command(
    EVENTS,
    option("--model", "folder of a trained model", required=True),
    TARGET,
    _AS_OF,
)
def score_churn(given: Namespace) -> None:
    """Score every user with a saved churn model, overwriting the scores for that date."""
    churn.score_churn(
        arguments.read_stored_events(given), given.model, given.target, given.as_of
    )


@command(
    EVENTS,
    option("--model", "new folder for the model and its held-out hits", required=True),
    option(
        "--held-out-days",
        "last days to judge on (default: %(default)s)",
        type=int,
        default=7,
    ),
    TARGET,
)
def recommend(given: Namespace) -> None:
    """Train the recommender and overwrite each user's top ten unseen products."""
    events = arguments.read_stored_events(given)
    holdout = timedelta(days=given.held_out_days)
    recommender.publish_recommendations(events, given.model, given.target, holdout)


@command(option("table", "folder of a table that no job is writing just now"))
def compact(given: Namespace) -> None:
    """Compact all batches of a job's table into one folder."""
    open_table(session(), given.table).compact()
