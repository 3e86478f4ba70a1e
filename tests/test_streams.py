"""Test streaming output between micro-batches as late events and dimension updates arrive."""

import logging
import os
import threading
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from eventlens.analytics.enrichment import Dimensions
from eventlens.sources.tables import Shop
from eventlens.sources.text import stream_lines
from eventlens.sources.topics import FolderTopic
from eventlens.streaming.enrich import LandingDimensionLoader, LiveEnrichment
from eventlens.streaming.funnel import LiveFunnel
from eventlens.streaming.ingest import AuditedIngest, FeedFileIngest, PointIngest
from eventlens.streaming.lateness import LateEventRouter
from eventlens.streaming.metrics import ActiveUsers, HourlyTotals, TopProducts
from eventlens.streaming.publish import FeedBridge
from eventlens.streaming.reminders import CartReminders
from eventlens.streaming.visits import LiveVisits
from tests.comparison import assert_same_rows
from tests.made_up_shop import (
    START,
    at,
    append_table_file,
    make_event,
    make_message,
    make_record,
    write_shop,
)


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(spark, write_shop(tmp_path / "shop"))


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


def _run_with_events(job, shop: Shop, *events: dict):
    """Append events to the source, run the job on all available data and return its output."""
    append_table_file(shop.folder, "customer_events", list(events))
    return job.drain(shop.stream("customer_events")).read()


def test_late_event_merges_two_visits(spark, shop, folder):
    job = LiveVisits(spark, folder)
    assert (
        _run_with_events(
            job, shop, make_event(minutes=0), make_event("purchase", 30)
        ).count()
        == 2
    )
    assert_same_rows(
        _run_with_events(job, shop, make_event(minutes=10)),
        [("u000001", START, at(30), 3, 1)],
    )


def test_late_view_completes_funnel_with_previously_ingested_steps(spark, shop, folder):
    job = LiveFunnel(spark, folder)
    funnel_df = _run_with_events(
        job,
        shop,
        make_event("add_to_cart", 2),
        make_event("purchase", 3),
        make_event("view", 4),
    )
    assert_same_rows(funnel_df.drop("session_id"), [(at(4), None, None, 1)])
    funnel_df = _run_with_events(
        job, shop, make_event("view", 1, ingested_at=at(days=30))
    )
    assert_same_rows(funnel_df.drop("session_id"), [(at(1), at(2), at(3), 3)])


def test_reminder_is_emitted_after_one_hour_and_retracted_by_late_purchase(
    spark, shop, folder
):
    job = CartReminders(spark, folder)
    assert _run_with_events(
        job, shop, make_event("add_to_cart", 0), make_event(minutes=59)
    ).isEmpty()
    reminders = _run_with_events(job, shop, make_event(minutes=60, user_id="u000002"))
    assert_same_rows(reminders, [("u000001", "p1", START, at(60))])
    assert _run_with_events(
        job, shop, make_event("purchase", 60, session_id="another")
    ).isEmpty()


def test_top_products_evicts_outranked_product(spark, shop, folder):
    job = TopProducts(spark, folder, places=1)
    leaderboard = _run_with_events(
        job, shop, make_event("purchase"), make_event(product_id="p2")
    )
    assert_same_rows(leaderboard.drop("event_date"), [(1, "p1", 3)])
    leaderboard = _run_with_events(
        job, shop, make_event("purchase", 5, product_id="p2")
    )
    assert_same_rows(leaderboard.drop("event_date"), [(1, "p2", 4)])


def test_active_users_are_deduplicated_across_runs(spark, shop, folder):
    job = ActiveUsers(spark, folder)
    _run_with_events(
        job, shop, make_event(), make_event(minutes=60, user_id=None, session_id=None)
    )
    hourly_counts = _run_with_events(
        job, shop, make_event(minutes=5), make_event(minutes=6, user_id="")
    )
    assert_same_rows(hourly_counts, [(START, 3, 2, 1), (at(60), 1, 0, 0)])


def test_on_time_events_are_not_dropped_when_files_arrive_out_of_order(
    spark, shop, folder
):
    job = HourlyTotals(spark, folder)
    for day in (10, 10, 8):
        _run_with_events(
            job, shop, make_event(event_timestamp=at(days=day), ingested_at=at(days=9))
        )
    totals = _run_with_events(job, shop, make_event()).select("window_start", "events")
    assert_same_rows(totals, [(at(days=10), 2), (at(days=8), 1), (START, 1)])


def test_funnel_batch_prunes_scan_to_dates_of_affected_sessions(spark, shop, folder):
    job = LiveFunnel(spark, folder)
    for day in range(3):
        _run_with_events(
            job, shop, make_event(session_id=f"s{day}", minutes=1440 * day)
        )
    _run_with_events(
        job,
        shop,
        make_event("view", -1440, session_id="s1"),
        make_event("view", 9000, session_id="s1"),
    )
    with patch.object(job.steps, "_scan", wraps=job.steps._scan) as scan_spy:
        funnel_df = _run_with_events(
            job, shop, make_event("add_to_cart", 0, session_id="s1")
        )
    assert [
        [batch.first for batch in call.args[0]] for call in scan_spy.call_args_list
    ] == [[1, 3]]
    assert_same_rows(
        funnel_df.filter("session_id = 's1'"), [("s1", at(days=-1), START, None, 2)]
    )
    assert job.steps.read().count() == 5


def test_failure_between_main_and_side_table_writes_preserves_exactly_once(
    spark, shop, folder
):
    job = LateEventRouter(spark, folder)
    with patch.object(
        job.side_table, "append", side_effect=InterruptedError("stopped")
    ):
        with pytest.raises(StreamingQueryException, match="stopped"):
            _run_with_events(
                job, shop, make_event(), make_event(ingested_at=at(days=2))
            )
    assert _run_with_events(job, shop, make_event(minutes=1)).count() == 2
    assert job.side_table.read().count() == 1


def test_every_event_is_routed_to_main_or_side_table(spark, shop, folder):
    job = LateEventRouter(spark, folder)
    for sign in (1, -1):
        ingestion_times = [at(seconds=sign * delay) for delay in (86_400, 86_400.5)]
        _run_with_events(
            job, shop, *[make_event(ingested_at=time) for time in ingestion_times]
        )
    assert_same_rows(job.read().select("ingested_at"), [(at(days=1),), (at(days=-1),)])
    side_output_df = job.side_table.read().select("delay_seconds", "reason")
    assert_same_rows(side_output_df, [(86_400, "late"), (-86_401, "ahead")])


def test_running_enrichment_picks_up_price_update(spark, shop, folder):
    job = LiveEnrichment(spark, folder, lambda: Dimensions.of(shop))
    query = job.start(shop.stream("customer_events"), flush_seconds=0.1)
    try:
        for version, price in enumerate([10.0, 12.0]):
            product = {"version_id": version, "product_id": "p1", "price": price}
            append_table_file(shop.folder, "dim_product", [product])
            append_table_file(
                shop.folder, "customer_events", [make_event(minutes=version)]
            )
            while job.read().count() <= version:
                query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read().select("event_timestamp", "price"), [(at(0), 10.0), (at(1), 12.0)]
    )


def test_live_enrichment_loads_dimension_files_incrementally(spark, shop, folder):
    versions = [
        {"version_id": n, "product_id": f"p{n % 900}", "price": 1.0}
        for n in range(2_000)
    ]
    append_table_file(shop.folder, "dim_product", versions)
    job = LiveEnrichment(
        spark, folder, LandingDimensionLoader(lambda: Dimensions.of(shop), 3_000)
    )
    _run_with_events(job, shop, make_event())

    # Corrupt the already loaded file so that rereading its rows would fail.
    history_file = Path(shop.path("dim_product"), "1.parquet")
    original_stat = history_file.stat()
    history_file.write_bytes(bytes(10_000) + history_file.read_bytes()[10_000:])
    os.utime(history_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    updates = [(5_000, "p1", "", 1, 2.0, "", None), (-1, "p2", "", 1, 3.0, "", None)]
    append_table_file(shop.folder, "dim_product", updates)
    enriched_df = _run_with_events(
        job, shop, make_event(), make_event(product_id="p2")
    ).select("product_id", "price")
    assert_same_rows(enriched_df, [("p1", 1.0), ("p1", 2.0), ("p2", 1.0)])

    bulk_inserts = [
        {"version_id": 6_000 + n, "product_id": f"q{n}", "price": 4.0}
        for n in range(3_000)
    ]
    append_table_file(shop.folder, "dim_product", bulk_inserts)
    enriched_df = _run_with_events(
        job, shop, make_event(minutes=1), make_event(minutes=1, product_id="q7")
    )
    latest_df = enriched_df.filter("minute(event_timestamp) = 1")
    assert_same_rows(
        latest_df.select("product_id", "price"), [("p1", 2.0), ("q7", 4.0)]
    )


def test_pending_points_are_flushed_on_shutdown(spark, shop, folder, caplog):
    stop_event = threading.Event()

    class IngestWithPendingRecord(PointIngest):
        def write(self, batch, label):
            super().write(batch, label)
            if not stop_event.is_set():
                append_table_file(
                    shop.folder,
                    "topic_log",
                    [make_record(1, make_message(user_id="u000002"))],
                )
                stop_event.set()

    append_table_file(shop.folder, "topic_log", [make_record(0, make_message())])
    with caplog.at_level(logging.INFO, "eventlens"):
        job = IngestWithPendingRecord(spark, folder).run(
            shop.stream("topic_log"), 3_600, stop_event
        )
    assert_same_rows(job.read().select("user_id"), [("u000001",), ("u000002",)])
    assert "stored batch 1" in caplog.text


def test_topic_replay_is_idempotent(spark, shop, folder):
    messages = [make_message(total_price=1.0), make_message(total_price=2.0), "null"]
    append_table_file(
        shop.folder, "topic_log", [make_record(*entry) for entry in enumerate(messages)]
    )
    job = PointIngest(spark, folder).drain(shop.stream("topic_log"))
    job.checkpoint = f"{folder}/_new_checkpoint"
    job.drain(shop.stream("topic_log").filter("record_offset <> 1"))
    assert_same_rows(job.read().select("total_price"), [(2.0,)])
    assert job.quarantine.read().count() == 1


def test_feed_lines_are_published_to_topic_and_counted_in_audit_ledger(
    spark, shop, folder
):
    topic = FolderTopic(f"{folder}/topic")
    ingest = AuditedIngest(spark, f"{folder}/ingest")
    for first_id, lines in [
        (0, [make_message(), "", " "]),
        (3, [make_message(), "null"]),
    ]:
        rows = [(line_id, START, line) for line_id, line in enumerate(lines, first_id)]
        append_table_file(shop.folder, "event_feed", rows)
        FeedBridge(spark, f"{folder}/bridge", topic).drain(shop.stream("event_feed"))
        ingest.drain(topic.stream(spark))
    assert_same_rows(
        topic.read(spark).select("headers.line_id"), [(line_id,) for line_id in "0234"]
    )
    totals = (
        ingest.ledger().groupBy().sum("records", "accepted", "skipped", "quarantined")
    )
    assert_same_rows(totals, [(4, 2, 1, 1)])


def test_feed_file_is_ingested_exactly_once(spark, tmp_path, folder):
    input_dir = tmp_path / "lines"
    job = FeedFileIngest(spark, folder)
    input_dir.mkdir()
    for filename, text in [
        ("a.jsonl", f"{make_message()}\n\n[]\n"),
        ("b.jsonl", make_message()),
    ]:
        (input_dir / filename).write_text(text)
        job.drain(stream_lines(spark, str(input_dir)))
    assert job.read().count() == 2
    assert_same_rows(job.quarantine.read(), [("[]", "bad_json")])
