"""Subcommands that run a streaming job."""

import signal
import threading
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame

from eventlens.cli import arguments
from eventlens.cli.arguments import (
    EVENT_STREAM,
    OUTGOING_TOPIC,
    TARGET,
    command,
    option,
    session,
)
from eventlens.sinks.time_series import WriteEndpoint
from eventlens.sources.tables import stream_table
from eventlens.sources.text import stream_lines
from eventlens.sources.topics import open_topic
from eventlens.streaming import metrics
from eventlens.streaming.dashboard import LiveDashboard
from eventlens.streaming.dedupe import Deduplication
from eventlens.streaming.enrich import LandingDimensionLoader, LiveEnrichment
from eventlens.streaming.funnel import LiveFunnel
from eventlens.streaming.ingest import AuditedIngest, FeedFileIngest, PointIngest
from eventlens.streaming.job import DEFAULT_FLUSH_SECONDS, StreamJob
from eventlens.streaming.lateness import LateEventRouter
from eventlens.streaming.publish import EventReplay, FeedBridge
from eventlens.streaming.reminders import CartReminders
from eventlens.streaming.visits import LiveVisits

LIVE_JOBS = {
    "dedupe": Deduplication,
    "late-rows": LateEventRouter,
    "hourly-totals": metrics.HourlyTotals,
    "category-windows": metrics.CategoryWindows,
    "active-users": metrics.ActiveUsers,
    "top-products": metrics.TopProducts,
    "session-totals": metrics.SessionTotals,
    "visits": LiveVisits,
    "funnel": LiveFunnel,
    "cart-reminders": CartReminders,
}

_FEED = option("--feed", "Parquet folder of feed lines", required=True)
_RUNNING = arguments.combine_options(
    TARGET,
    option(
        "--flush-seconds",
        "seconds between batches (default: %(default)s)",
        type=float,
        default=DEFAULT_FLUSH_SECONDS,
    ),
    option("--once", "process what has arrived so far, then stop", action="store_true"),
)


@command(_FEED, OUTGOING_TOPIC, _RUNNING)
def bridge(given: Namespace) -> None:
    """Publish the lines of the shop's feed to the event topic."""
    job = FeedBridge(
        session(), given.target, open_topic(given.topic, given.topic_options)
    )
    _run(job, stream_table(session(), given.feed, "event_feed"), given)


@command(_FEED, OUTGOING_TOPIC, _RUNNING)
def live_dashboard(given: Namespace) -> None:
    """Run the feed bridge and point ingestion together, and keep hourly metrics up to date."""
    job = LiveDashboard(
        session(), given.target, open_topic(given.topic, given.topic_options)
    )
    _run(job, stream_table(session(), given.feed, "event_feed"), given)


@command(option("--lines", "folder of JSON-lines files", required=True), _RUNNING)
def load_feed(given: Namespace) -> None:
    """Load feed files into a typed event table, quarantining invalid lines."""
    _run(
        FeedFileIngest(session(), given.target),
        stream_lines(session(), given.lines),
        given,
    )


@command(
    arguments.INCOMING_TOPIC,
    _RUNNING,
    option(
        "--forward-to", "write URL of a time-series store that also gets the points"
    ),
    arguments.settings_file_option("--forward-headers", "HTTP headers for that store"),
)
def ingest_points(given: Namespace) -> None:
    """Consume the topic into a table of time-series points, deduplicating replayed records."""
    endpoint = (
        WriteEndpoint(given.forward_to, given.forward_headers)
        if given.forward_to
        else None
    )
    _run(
        PointIngest(session(), given.target, endpoint),
        arguments.topic_stream(given),
        given,
    )


@command(arguments.INCOMING_TOPIC, _RUNNING)
def ingest_events(given: Namespace) -> None:
    """Consume the topic into a typed event table, with an audit ledger covering every record."""
    _run(AuditedIngest(session(), given.target), arguments.topic_stream(given), given)


@command(
    option("--events", "Parquet folder of events", required=True),
    OUTGOING_TOPIC,
    _RUNNING,
)
def replay(given: Namespace) -> None:
    """Replay stored events to the topic, keyed by session."""
    job = EventReplay(
        session(), given.target, open_topic(given.topic, given.topic_options)
    )
    _run(job, arguments.read_event_stream(given), given)


@command(EVENT_STREAM, arguments.DIMENSIONS, _RUNNING)
def enrich(given: Namespace) -> None:
    """Enrich events as they arrive, picking up new dimension versions with every micro-batch."""
    load_dimensions = partial(arguments.dimensions, given)
    loader = (
        LandingDimensionLoader(load_dimensions) if given.dimensions else load_dimensions
    )
    job = LiveEnrichment(session(), given.target, loader)
    _run(job, arguments.read_event_stream(given), given)


@command(
    option("job", "which table to keep current", choices=LIVE_JOBS),
    EVENT_STREAM,
    _RUNNING,
)
def live(given: Namespace) -> None:
    """Update one of the live tables as events arrive."""
    _run(
        LIVE_JOBS[given.job](session(), given.target),
        arguments.read_event_stream(given),
        given,
    )


def _run(job: StreamJob | LiveDashboard, stream: DataFrame, given: Namespace) -> None:
    """Run the job once, or until SIGINT or SIGTERM. Pending rows are flushed on shutdown."""
    if given.once:
        job.drain(stream)
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    job.run(stream, given.flush_seconds, stop_event)
