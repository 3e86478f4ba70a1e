"""Tests for batch job idempotency, failure recovery and late-arriving data."""

import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from eventlens.analytics.enrichment import Dimensions
from eventlens.jobs import daily_flat, event_history, flat_history
from eventlens.jobs.current_users import CurrentUsers
from eventlens.jobs.daily_flat import DailyFlatJob
from eventlens.jobs.event_history import EventHistory
from eventlens.jobs.flat_history import FlatHistory
from eventlens.jobs.recovery import RecoveredEvents
from eventlens.schemas import EVENT_SCHEMA, FLAT_EVENT_SCHEMA
from eventlens.sinks.quarantine import Quarantine
from eventlens.sources.tables import Shop
from eventlens.sources.topics import decode_records
from eventlens.sources.warehouse import (
    SESSION_CATALOG,
    CatalogWarehouse,
    ConnectorWarehouse,
)
from eventlens.streaming.ingest import PointIngest
from tests.comparison import assert_same_rows
from tests.made_up_shop import (
    START,
    at,
    append_table_file,
    make_event,
    create_df,
    make_message,
    make_record,
    write_shop,
)

MINUTES_PER_DAY = 24 * 60
DATES = [date(2025, 3, 3), date(2025, 3, 4), date(2025, 3, 5)]
PURCHASE_FIELDS = {"quantity": 2, "total_price": 30.5, "payment_method_id": "1"}


@pytest.fixture(scope="module")
def dimensions(spark, tmp_path_factory):
    shop_dir = write_shop(
        tmp_path_factory.mktemp("dimensions"),
        dim_user=[
            (2, "u000001", "Old", None, 1, None),
            (1, "u000001", "Zoë", None, 7, START),
        ],
        dim_session=[(1, "session_000001_1000", "u000009", START, "mobile", START)],
        dim_product=[
            (version, "p1", "Lamp", 2, version * 10.0, "Acme", START)
            for version in (1, 2)
        ],
        dim_category=[(1, "Home", None), (2, "Lights", 1)],
    )
    return Dimensions.of(Shop(spark, shop_dir))


@pytest.fixture
def events(spark):
    return lambda *rows: create_df(spark, list(rows), "customer_events")


@pytest.fixture
def three_days():
    return [
        make_event("purchase", day * MINUTES_PER_DAY, **PURCHASE_FIELDS)
        for day in range(3)
    ]


@pytest.fixture
def daily_job(spark, tmp_path):
    warehouse = CatalogWarehouse(spark, f"{tmp_path}/warehouse")
    schema = f"s{uuid.uuid4().hex}"
    return DailyFlatJob(spark, str(tmp_path), warehouse, SESSION_CATALOG, schema)


def _list_files_by_date(table_dir: Path | str) -> dict[date, set[str]]:
    return {
        date.fromisoformat(partition.name[-10:]): {
            file.name for file in partition.iterdir()
        }
        for partition in Path(table_dir).glob("event_date=*")
    }


def _find_rewritten_partitions(
    files_before: dict[date, set[str]], table_dir: Path | str
) -> list[date]:
    return sorted(
        day
        for day, files in _list_files_by_date(table_dir).items()
        if files != files_before.get(day)
    )


def _read_full_table(job: DailyFlatJob):
    return job.warehouse.read_table(job.database, job.schema, daily_flat.TABLE)


def test_daily_job_builds_expected_flat_row(daily_job, events, dimensions):
    events_df = events(
        make_event("add_to_cart", 0, quantity=9),
        make_event("add_to_cart", 1, quantity=3),
        make_event(
            "purchase",
            MINUTES_PER_DAY,
            campaign_code="",
            **PURCHASE_FIELDS | {"payment_method_id": "pm_x"},
        ),
    )
    flat_df = daily_job.run(
        events_df, replace(dimensions, payment_methods={"pm_x": "Voucher"})
    )
    assert flat_df.count() == 2
    expected = {
        "user_id": "u000001",
        "user_name": "Zoë",
        "device_type": "mobile",
        "price": 20.0,
        "category_name": "Lights",
        "parent_category_name": "Home",
        "discounted_price": 18.0,
        "engagement_score": 3,
        "payment_method": "Voucher",
        "total_session_value": 30.5,
        "total_cart_items": 3,
    }
    assert (
        flat_df.filter("event_type = 'purchase'").select(*expected).first().asDict()
        == expected
    )


def test_rejects_duplicate_category_ids(spark, tmp_path):
    shop = Shop(
        spark,
        write_shop(tmp_path, dim_category=[(1, "Home", None), (1, "Garden", None)]),
    )
    with pytest.raises(ValueError, match="category_id 1"):
        Dimensions.of(shop)


def test_daily_runs_append_and_interrupted_run_resumes_from_written_files(
    spark, daily_job, events, three_days, dimensions
):
    events_df = events(*three_days)
    daily_job.run(events_df, dimensions, as_of=at(days=1))
    with patch.object(CatalogWarehouse, "append_once", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            daily_job.run(events_df, dimensions)
    assert daily_job.needed_span(at(days=5)) == (at(days=1), at(days=5))
    with patch.object(daily_flat, "replace_partitions") as mock_replace_partitions:
        daily_job.run(events_df, dimensions)
        daily_job.run(events_df, dimensions)
    mock_replace_partitions.assert_not_called()

    table_df = _read_full_table(daily_job).select(*FLAT_EVENT_SCHEMA.names)
    assert_same_rows(table_df.select("event_timestamp"), [(at(days=1),), (at(days=2),)])
    assert_same_rows(
        spark.read.parquet(f"{daily_job.folder}/cust_data").drop("as_of"), table_df
    )


@pytest.mark.parametrize("appends_only", [False, True])
@pytest.mark.parametrize("stopped_run", [0, 1])
def test_run_from_topic_writes_each_point_exactly_once(
    spark, tmp_path, daily_job, dimensions, appends_only, stopped_run
):
    if appends_only:
        # Use Parquet to simulate a connector that supports only reads and appends.
        connector = ConnectorWarehouse(
            spark, "parquet", {"path": f"{tmp_path}/connector"}
        )
        daily_job = replace(daily_job, warehouse=connector)

    def run_job():
        return daily_job.run_from_topic(
            Shop(spark, tmp_path).stream("topic_log"), dimensions
        )

    batches = [[0, 20], [30]]
    for run_index, hours in enumerate(batches):
        timestamps = {hour: f"{at(hours=hour).isoformat()}Z" for hour in hours}
        append_table_file(
            tmp_path,
            "topic_log",
            [make_record(n, make_message(timestamp=t)) for n, t in timestamps.items()],
        )
        if run_index == stopped_run:
            warehouse_cls = type(daily_job.warehouse)
            with patch.object(
                warehouse_cls, "append_once", side_effect=InterruptedError
            ):
                pytest.raises(InterruptedError, run_job)
        else:
            run_job()
    assert run_job().count() == 2
    for output_df in (
        _read_full_table(daily_job),
        spark.read.parquet(f"{daily_job.folder}/cust_data"),
    ):
        assert_same_rows(
            output_df.select("event_timestamp"), [(at(hours=n),) for n in (0, 20, 30)]
        )


def test_run_supersedes_rows_of_fully_overlapped_run(
    spark, daily_job, events, dimensions
):
    events_df = events(make_event(minutes=0), make_event(minutes=1))
    for minute in (0, 1, 0):
        assert (
            daily_job.run(events_df, dimensions, as_of=at(minute)).count() == minute + 1
        )
    assert _read_full_table(daily_job).count() == 2
    assert spark.read.parquet(f"{daily_job.folder}/cust_data").count() == 2


def test_dimension_versions_are_filtered_to_event_ids_before_deduplication(
    large_spark, tmp_path, daily_job
):
    shop_dir = write_shop(
        tmp_path / "shop",
        customer_events=[
            make_event(session_id=f"s{n}", minutes=n * MINUTES_PER_DAY)
            for n in range(3)
        ],
        dim_session=[{"version_id": n, "session_id": f"s{n % 50}"} for n in range(200)],
    )
    shop = Shop(large_spark, shop_dir)
    version_counts = []
    base_dimensions = Dimensions.of(shop)

    def count_and_reduce(versions_df):
        version_counts.append(versions_df.count())
        return base_dimensions.sessions.reduce(versions_df)

    dimensions = replace(
        base_dimensions,
        sessions=replace(base_dimensions.sessions, reduce=count_and_reduce),
    )
    daily_job.run(shop.events, dimensions)
    FlatHistory(large_spark, f"{tmp_path}/history").repair(shop.events, dimensions)
    assert version_counts == [4, 12]


def test_repair_from_points_reads_only_changed_dates(spark, tmp_path, dimensions):
    ingest = PointIngest(spark, f"{tmp_path}/ingest")
    history = FlatHistory(spark, f"{tmp_path}/flat")

    def ingest_and_repair(*records) -> list[date]:
        append_table_file(tmp_path, "topic_log", list(records))
        ingest.drain(Shop(spark, tmp_path).topic_stream)
        return history.repair_from_points(ingest, dimensions)

    messages = [make_message(timestamp=f"{day}T00:00:00Z") for day in DATES]
    assert (
        ingest_and_repair(
            *[make_record(10 + n, value) for n, value in enumerate(messages)]
        )
        == DATES
    )
    with patch.object(flat_history, "_days", wraps=flat_history._days) as days_spy:
        assert (
            ingest_and_repair(
                make_record(0, make_message(user_id="u2"), partition_id=1)
            )
            == DATES[:1]
        )
    assert days_spy.call_args.args[0].count() == 2
    assert history.repair_from_points(ingest, dimensions) == []
    assert history.read().count() == 4


def test_corrected_message_replaces_flat_row(spark, tmp_path, daily_job, dimensions):
    for offset, amount in enumerate([30.5, 12.0]):
        append_table_file(
            tmp_path,
            "topic_log",
            [make_record(offset, make_message(total_price=amount))],
        )
        daily_job.run_from_topic(Shop(spark, tmp_path).stream("topic_log"), dimensions)
        assert_same_rows(
            _read_full_table(daily_job).select("total_session_value"), [(amount,)]
        )


def test_interrupted_backfill_resumes_only_incomplete_dates(
    spark, tmp_path, events, three_days, dimensions
):
    class FailingFlatHistory(FlatHistory):
        def write_dates(self, events, dimensions, dates):
            if DATES[2] in dates:
                raise InterruptedError
            super().write_dates(events, dimensions, dates)

    events_df = events(*three_days)
    history = FlatHistory(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        FailingFlatHistory(spark, str(tmp_path), events_per_job=2).backfill(
            events_df, dimensions
        )
    assert history.complete_dates() == set(DATES[:2])
    assert history.backfill(events_df, dimensions) == DATES[2:]
    assert history.backfill(events_df, dimensions) == []

    files_before = _list_files_by_date(tmp_path)
    history.backfill(events_df, dimensions, first=DATES[1], last=DATES[1], rebuild=True)
    assert _find_rewritten_partitions(files_before, tmp_path) == [DATES[1]]
    assert_same_rows(history.read().select("event_date"), [(day,) for day in DATES])


def test_repair_rewrites_only_partitions_with_new_rows(
    spark, tmp_path, events, three_days, dimensions
):
    history = FlatHistory(spark, str(tmp_path))
    history.backfill(events(*three_days), dimensions)
    files_before = _list_files_by_date(tmp_path)
    events_df = events(
        *three_days,
        make_event("purchase", 5, ingested_at=at(days=9), **PURCHASE_FIELDS),
    )
    with patch.object(history, "write_dates", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            history.repair(events_df, dimensions)

    assert (
        history.repair(events_df, dimensions)
        == _find_rewritten_partitions(files_before, tmp_path)
        == DATES[:1]
    )
    assert history.repair(events_df, dimensions) == []
    assert history.ingested_through() == at(days=9)
    totals_df = history.read().select("event_date", "total_session_value")
    assert_same_rows(
        totals_df, [(DATES[0], 61.0)] * 2 + [(DATES[1], 30.5), (DATES[2], 30.5)]
    )


def test_repair_detects_row_behind_ingestion_watermark(
    spark, tmp_path, events, three_days, dimensions
):
    history = FlatHistory(spark, str(tmp_path))
    history.backfill(events(*three_days), dimensions)
    assert (
        history.repair(events(*three_days, make_event(minutes=5)), dimensions)
        == DATES[:1]
    )
    assert history.read().count() == 4


def test_merge_recovers_without_data_loss_and_is_idempotent(
    spark, tmp_path, events, three_days
):
    history = EventHistory(spark, str(tmp_path))
    history.seed(events(*three_days, three_days[0], make_event("view", 3)))
    files_before = _list_files_by_date(history.path)
    values = [
        make_message(total_price=1.0),
        make_message(total_price=2.0),
        make_message(user_id="u2"),
        "{",
    ]
    records_df = create_df(
        spark, [make_record(*entry) for entry in enumerate(values)], "topic_log"
    )

    def clear_partition_and_fail(*_):
        for file in Path(history.path, f"event_date={DATES[0]}").iterdir():
            file.unlink()
        raise InterruptedError

    with patch.object(event_history, "replace_partitions", clear_partition_and_fail):
        with pytest.raises(InterruptedError):
            history.merge(records_df)
    expected = [(2.0, "replaced"), (30.5, "inserted"), (None, "kept")] + [
        (30.5, "kept")
    ] * 2
    assert_same_rows(history.read().select("total_price", "outcome"), expected)

    merged_rows = history.read().select(*EVENT_SCHEMA.names).collect()
    history.merge(records_df)
    assert_same_rows(history.read().select(*EVENT_SCHEMA.names), merged_rows)
    assert _find_rewritten_partitions(files_before, history.path) == DATES[:1]
    assert history.quarantine.read().count() == 1


def test_user_upsert_is_idempotent_and_ignores_stale_versions(spark, tmp_path):
    users = CurrentUsers(spark, str(tmp_path))
    loads = {
        "monday": [
            (1, "a", "Ann", "a@x.test", 1, at(days=2)),
            (2, "b", "Bo", None, 1, None),
        ],
        "tuesday": [
            (3, "a", "Stale", None, 2, at(days=1)),
            (4, "b", None, None, 3, START),
        ],
    }
    for label in ("monday", "tuesday", "monday"):
        users.apply(create_df(spark, loads[label], "dim_user"), label)
    current_df = users.read().select("user_id", "user_name", "version_id")
    assert_same_rows(current_df, [("a", "Ann", 1), ("b", None, 4)])
    assert users.last_label() == "tuesday"


def test_record_is_quarantined_unmodified_and_recovered_once(spark, tmp_path):
    # The corrupted payloads are synthetic.
    values = [
        make_message().encode(),
        b" ",
        b"\xfe" + make_message().encode(),
        f"[{make_message()}]".encode(),
    ]
    records_df = create_df(
        spark, [make_record(*entry) for entry in enumerate(values)], "topic_log"
    )
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    recovered = RecoveredEvents(spark, f"{tmp_path}/recovered")
    for label in ("first", "rerun"):
        quarantine.add_rejected(decode_records(records_df), label)
        recovered.recover(quarantine.read())
    quarantined_df = quarantine.read().select("record_value", "reason")
    assert_same_rows(
        quarantined_df, [(values[2], "bad_encoding"), (values[3], "bad_json")]
    )
    recovered_df = recovered.read().select(
        "record_offset", "total_price", "quarantined_for"
    )
    assert_same_rows(recovered_df, [(3, 30.5, "bad_json")])
