"""Test the event store that rolls up expired events into hourly summaries."""

from pathlib import Path
from unittest.mock import patch

import pytest

from eventlens.jobs.retention import RetainedEvents
from tests.comparison import assert_same_rows
from tests.made_up_shop import at, make_event, create_df

MINUTES_PER_DAY = 24 * 60
EXPIRED_EVENT = make_event("purchase", -1, quantity=2, total_price=5.0)
CUTOFF_EVENT = make_event(minutes=0, category=None)
LATEST_EVENT = make_event(minutes=7 * MINUTES_PER_DAY + 30)
RECENT_ROWS = [
    (at(), "view", None, 1, 0, 0, 0.0),
    (at(days=7), "view", "Books", 1, 0, 0, 0.0),
]


def _add(store: RetainedEvents, load_id: str, *rows: dict) -> None:
    store.add(create_df(store.spark, list(rows), "customer_events"), load_id)


def _build_expected_report(raw: int, folded: int) -> list[tuple]:
    count = raw + folded
    return [
        (at(-60), "purchase", "Books", raw, folded, 2 * count, 5.0 * count),
        *RECENT_ROWS,
    ]


def _get_raw_file_mtimes(store_dir: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in store_dir.glob("raw/*/*/*.parquet")
    }


@pytest.fixture
def store(large_spark, tmp_path):
    store = RetainedEvents(large_spark, str(tmp_path))
    _add(store, "first", EXPIRED_EVENT, EXPIRED_EVENT, CUTOFF_EVENT, LATEST_EVENT)
    return store


def test_expire_deletes_old_partitions_without_rewriting_others(store, tmp_path):
    original_mtimes = _get_raw_file_mtimes(tmp_path)
    store.expire()
    assert_same_rows(store.report(), _build_expected_report(raw=0, folded=2))
    retained_mtimes = {
        path: mtime
        for path, mtime in original_mtimes.items()
        if "=2025-03-02" not in str(path)
    }
    assert _get_raw_file_mtimes(tmp_path) == retained_mtimes != original_mtimes
    assert store.expired_folders() == []


def test_late_events_update_summary_idempotently(store):
    for _ in range(2):
        store.expire()
        _add(store, "late", EXPIRED_EVENT)
        _add(store, "empty")
        store.expire()
    assert_same_rows(store.report(), _build_expected_report(raw=0, folded=3))


@pytest.mark.parametrize("is_stored", [False, True])
def test_interrupted_rollup_counts_each_event_exactly_once(store, tmp_path, is_stored):
    original_append = store.summaries.append

    def failing_append(df, label):
        if is_stored:
            original_append(df, label)
        raise InterruptedError

    with patch.object(store.summaries, "append", failing_append), pytest.raises(
        InterruptedError
    ):
        store.expire()
    resumed_store = RetainedEvents(store.spark, str(tmp_path))
    assert_same_rows(
        resumed_store.report(),
        _build_expected_report(0, 2) if is_stored else _build_expected_report(2, 0),
    )
    _add(resumed_store, "late", EXPIRED_EVENT)
    resumed_store.expire()
    assert_same_rows(resumed_store.report(), _build_expected_report(raw=0, folded=3))
    [previous_run_partition] = resumed_store.expired_folders()
    assert previous_run_partition.endswith("=2025-03-02")


def test_interrupted_load_is_not_visible_until_retried(store):
    with patch("eventlens.jobs.retention.greatest_time", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            _add(store, "late", EXPIRED_EVENT)
    assert store.raw().count() == 4
    _add(store, "late", EXPIRED_EVENT)
    assert_same_rows(store.report(), _build_expected_report(raw=3, folded=0))
