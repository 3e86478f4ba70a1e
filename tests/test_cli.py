"""CLI tests that run in the shared test Spark session. The password is a dummy value."""

import json
import uuid

import pytest

from eventlens.cli import main
from eventlens.jobs.daily_extract import REQUIRED_COLUMNS, DailyExtract
from eventlens.plans.catalog import QUERIES
from eventlens.sinks.tables import open_table
from eventlens.sources.tables import Shop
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
    tables = {
        "customer_events": [
            make_event("purchase", payment_method_id="pm_x"),
            make_event(minutes=2_000),
        ],
        "event_feed": [
            (1, START, make_message()),
            (2, START, ""),
            (3, START, f"data: {make_message()}"),
        ],
        "topic_log": [make_record(0, make_message(user_id="u000002"))],
        "dim_user": [{"version_id": 1, "user_id": "u000001", "user_name": "Zoë"}],
    }
    return Shop(spark, write_shop(tmp_path / "shop", **tables))


@pytest.fixture
def schema():
    return f"spark_catalog.shop_{uuid.uuid4().hex}"


@pytest.fixture
def run(shop, schema, tmp_path):
    paths = {
        "here": tmp_path,
        "shop": shop.folder,
        "events": shop.path("customer_events"),
    }
    return lambda command: main(
        [arg.format(schema=schema, **paths) for arg in command.split()]
    )


def test_queries_are_listed(capsys):
    main(["queries"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "line",
    [
        "",
        "query no_such_query --data x",
        "extract --table only.two",
        "ingest-points --target x",
    ],
)
def test_invalid_arguments_print_usage(line, capsys):
    with pytest.raises(SystemExit):
        main(line.split())
    assert "usage: eventlens" in capsys.readouterr().err


def test_malformed_settings_file_does_not_leak_password(tmp_path, capsys):
    (tmp_path / "settings").write_text('{"password": "made-up"')
    with pytest.raises(SystemExit):
        main(
            [
                "extract",
                "--sql",
                "SELECT 1",
                "--connector-options",
                f"{tmp_path}/settings",
            ]
        )
    assert "made-up" not in capsys.readouterr().err


def test_query_prints_or_writes_results(spark, run, tmp_path, capsys):
    run("query latest_user --data {shop}")
    assert "Zoë" in capsys.readouterr().out
    run("query latest_user --data {shop} --output {here}/users")
    assert spark.read.parquet(f"{tmp_path}/users").count() == 1


def test_feed_to_warehouse_end_to_end(spark, run, tmp_path):
    run(
        "bridge --feed {shop}/event_feed.parquet --topic {here}/topic --target {here}/b --once"
    )
    run(
        "topic-to-flat --topic {here}/topic --dimensions {shop}"
        " --target {here}/daily --schema {schema}"
    )
    run("extract --table {schema}.flat_customer_events --output {here}/flat")
    flat_df = spark.read.parquet(f"{tmp_path}/flat")
    assert_same_rows(
        flat_df.select("user_name", "payment_method"), [("Zoë", "Credit Card")]
    )
    run("recover --quarantine {here}/daily/ingest/quarantine --target {here}/recovered")
    assert open_table(spark, f"{tmp_path}/recovered").read().count() == 1


def test_daily_flat_reads_dimensions_from_warehouse(spark, shop, schema, run, tmp_path):
    spark.sql(f"CREATE SCHEMA {schema}")
    for table in ("dim_user", "dim_session", "dim_product", "dim_category"):
        dim_df = shop.read(table)
        dim_df.toDF(*map(str.upper, dim_df.columns)).write.saveAsTable(
            f"{schema}.{table}"
        )
    (tmp_path / "methods").write_text(json.dumps({"pm_x": "Voucher"}))
    run(
        "daily-flat --events {events} --dimension-schema {schema} --payment-methods {here}/methods"
        " --target {here}/flat --schema {schema} --as-of 2025-03-03T12:00"
    )
    flat_df = spark.read.table(f"{schema}.flat_customer_events")
    assert_same_rows(
        flat_df.select("user_name", "payment_method"), [("Zoë", "Voucher")]
    )


def test_backfill_and_repair(spark, shop, run, tmp_path):
    run(
        "backfill --events {events} --dimensions {shop} --target {here}/flat --first 2025-03-04"
    )
    assert spark.read.parquet(f"{tmp_path}/flat").count() == 1
    append_table_file(
        shop.folder,
        "customer_events",
        [make_event(minutes=2_001, ingested_at=at(days=9))],
    )
    run("repair --events {events} --dimensions {shop} --target {here}/flat")
    assert spark.read.parquet(f"{tmp_path}/flat").count() == 2


def test_batch_jobs_read_events_from_points_table_or_connector(
    spark, shop, run, tmp_path
):
    run(
        "ingest-points --topic-log {shop}/topic_log.parquet --target {here}/ingest --once"
    )
    source_options = {"format": "parquet", "path": shop.path("customer_events")}
    (tmp_path / "source").write_text(json.dumps(source_options))
    for source_args, count in [
        ("--points {here}/ingest", 1),
        ("--event-source {here}/source", 2),
    ]:
        run("session-totals --target {here}/totals " + source_args)
        assert open_table(spark, f"{tmp_path}/totals").read().first().events == count


def test_streaming_table_is_updated_compacted_and_read(
    spark, shop, run, tmp_path, capsys
):
    for _ in range(2):
        run("live dedupe --events {events} --target {here}/clean --once")
        append_table_file(
            shop.folder,
            "customer_events",
            [make_event(minutes=2_000), make_event(minutes=7)],
        )
    run("compact {here}/clean/events")
    run("superseded {here}/clean/events")
    assert len(capsys.readouterr().out.splitlines()) == 2
    run("read {here}/clean/events --output {here}/copy")
    assert spark.read.parquet(f"{tmp_path}/copy").count() == 3


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("ingest-events --topic-log {shop}/topic_log.parquet --once", "ledger", 1),
        ("enrich --events {events} --dimensions {shop} --once", "enriched_events", 2),
        (
            "live hourly-totals --topic-log {shop}/topic_log.parquet --once",
            "metrics",
            1,
        ),
        ("merge-users --versions {shop}/dim_user.parquet --load first", "", 1),
        ("sketch-visitors --events {events} --last 2025-03-03", "", 1),
    ],
    ids=lambda value: str(value).partition(" ")[0],
)
def test_job_populates_target_table(spark, run, tmp_path, line, table, rows):
    run(line + " --target {here}/job")
    assert open_table(spark, f"{tmp_path}/job/{table}").read().count() == rows


def test_merged_history_is_exported_as_lines(spark, run, tmp_path):
    run(
        "merge-topic --topic-log {shop}/topic_log.parquet --events {events} --target {here}/merged"
    )
    run("export-lines --events {here}/merged/events --output {here}/lines")
    assert spark.read.text(f"{tmp_path}/lines").count() == 3


def test_streaming_job_consumes_replayed_events(spark, run, tmp_path):
    run("replay --events {events} --topic {here}/topic --target {here}/replay --once")
    run("live funnel --topic {here}/topic --target {here}/funnel --once")
    progress_df = open_table(spark, f"{tmp_path}/funnel/progress").read()
    assert_same_rows(progress_df.select("viewed_at", "steps_reached"), [(at(2_000), 1)])


def test_feed_files_are_loaded(spark, run, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "feed.jsonl").write_text(make_message())
    run("load-feed --lines {here}/lines --target {here}/job --once")
    assert open_table(spark, f"{tmp_path}/job/events").read().count() == 1


def test_trained_model_is_persisted_for_scoring(spark, run, tmp_path):
    run("train-churn --events {events} --output {here}/model")
    run("score-churn --events {events} --model {here}/model --target {here}/scores")
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 1


def test_live_dashboard_computes_metrics_from_feed(spark, run, tmp_path):
    run(
        "live-dashboard --feed {shop}/event_feed.parquet --topic {here}/t --target {here}/j --once"
    )
    metrics_df = open_table(spark, f"{tmp_path}/j/dashboard").read()
    assert_same_rows(metrics_df, [(START, "Books", 1, 1, 1, 1, 2, 30.5)])


def test_retention_rolls_up_expired_events_once(spark, run, tmp_path):
    for _ in range(2):
        run("retain --events {events} --load first --days 0 --target {here}/store")
    summaries_df = open_table(spark, f"{tmp_path}/store/summaries").read()
    assert_same_rows(
        summaries_df.select("event_type", "folded_events"), [("purchase", 1)]
    )


def test_daily_extract_stages_inputs(spark, shop, schema, run, tmp_path, capsys):
    spark.sql(f"CREATE SCHEMA {schema}")
    for table in REQUIRED_COLUMNS:
        spark.sql(
            f"CREATE VIEW {schema}.{table} AS SELECT * FROM parquet.`{shop.path(table)}`"
        )
    run(
        "daily-extract --as-of 2025-03-03T01:00+01:00 --event-schema {schema}"
        " --dimension-schema {schema} --target {here}/staged"
    )
    assert "postal_code" in capsys.readouterr().out
    assert (
        DailyExtract(spark, f"{tmp_path}/staged", START).read("customer_events").count()
        == 1
    )


def test_recommendations_are_published(spark, shop, run, tmp_path):
    append_table_file(
        shop.folder, "customer_events", [make_event(user_id="u000002", product_id="p2")]
    )
    run(
        "recommend --events {events} --model {here}/model --target {here}/lists --held-out-days 0"
    )
    recommendations_df = (
        open_table(spark, f"{tmp_path}/lists").read().select("user_id", "product_id")
    )
    assert_same_rows(recommendations_df, [("u000001", "p2"), ("u000002", "p1")])
