"""End-to-end tests from feed lines to dashboard metrics. The malformed line is synthetic."""

import threading
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from eventlens.sources.tables import Shop
from eventlens.sources.topics import FolderTopic
from eventlens.streaming.dashboard import LiveDashboard
from tests.comparison import assert_same_rows
from tests.made_up_shop import at, append_table_file, make_message

NEXT_DAY_MESSAGE = make_message(action_type="view", timestamp="2025-03-04T00:10:00Z")
INITIAL_LINES = [
    (1, at(1), make_message(product_id="p2", quantity=9, total_price=90.0)),
    (2, at(2), make_message(user_id="u2", timestamp="2025-03-03T00:59:59Z")),
    (3, at(3), NEXT_DAY_MESSAGE),
    (4, at(4), ""),
    (5, at(5), "{cut off"),
]
CORRECTION_LINE = (6, at(6), make_message(quantity=1, total_price=10.0))
CORRECTED_METRICS = [
    (at(), "Books", 2, 2, 1, 2, 3, 40.5),
    (at(days=1), "Books", 1, 1, 1, 0, 0, 0.0),
]


@pytest.fixture
def new_job(large_spark, tmp_path):
    return lambda: LiveDashboard(
        large_spark, f"{tmp_path}/job", FolderTopic(f"{tmp_path}/topic")
    )


@pytest.fixture
def feed(large_spark, tmp_path):
    append_table_file(tmp_path, "event_feed", INITIAL_LINES)
    return Shop(large_spark, tmp_path).stream("event_feed")


@pytest.mark.parametrize("stopped_table", ["table", "dashboard"])
def test_correction_updates_only_its_date_after_interrupted_upsert(
    new_job, feed, tmp_path, stopped_table
):
    job = new_job().drain(feed)
    assert_same_rows(
        job.read(), [(at(), "Books", 2, 2, 2, 2, 11, 120.5), CORRECTED_METRICS[1]]
    )

    append_table_file(tmp_path, "event_feed", [CORRECTION_LINE])
    error = InterruptedError("stopped by the test")
    with patch.object(getattr(job.ingest, stopped_table), "upsert", side_effect=error):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.drain(feed)

    job = new_job().drain(feed)
    assert_same_rows(job.read(), CORRECTED_METRICS)
    assert job.ingest.dashboard.last_batches() == {at().date(): 1, at(days=1).date(): 0}
    assert_same_rows(job.ingest.quarantine.read().select("record_offset"), [(5,)])


def test_deduplication_uses_receive_time_over_publish_order(new_job, feed, tmp_path):
    append_table_file(tmp_path, "event_feed", [CORRECTION_LINE])
    new_job().drain(feed)
    append_table_file(
        tmp_path,
        "event_feed",
        [(7, at(0), make_message(quantity=50)), (8, at(8), NEXT_DAY_MESSAGE)],
    )
    assert_same_rows(new_job().drain(feed).read(), CORRECTED_METRICS)


def test_shutdown_drains_pending_lines_through_all_stages(new_job, feed, tmp_path):
    append_table_file(tmp_path, "event_feed", [CORRECTION_LINE])
    stop_event = threading.Event()
    threading.Timer(2, stop_event.set).start()
    assert_same_rows(new_job().run(feed, stop=stop_event).read(), CORRECTED_METRICS)
    assert not feed.sparkSession.streams.active
