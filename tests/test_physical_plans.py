"""Tests for physical plan properties that affect performance on a large cluster."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

from pyspark.sql import DataFrame

from eventlens.analytics import products
from eventlens.analytics.enrichment import Dimensions, enrich_events, session_totals
from eventlens.functions.rules import event_date
from eventlens.operators.calendar import filter_lookback, filter_by_dates
from eventlens.plans import behaviour, dashboards, dimensions, ingest
from eventlens.schemas import EVENT_SCHEMA
from eventlens.sinks.tables import KeyedTable, open_table
from eventlens.sources.tables import Shop, read_table
from tests.made_up_shop import START, at, make_event, create_df


def _get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def _count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows scanned. Requires a single scan and AQE disabled."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_read_since_skips_data_for_older_dates(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(
        spark,
        str(tmp_path),
        EVENT_SCHEMA,
        ["event_timestamp"],
        dated_by="event_timestamp",
    )
    for day in range(3):
        table.upsert(
            create_df(spark, [make_event(event_timestamp=at(days=day))], EVENT_SCHEMA),
            str(day),
        )
    assert (
        _count_scanned_rows(open_table(session, str(tmp_path)).read_since(at(days=2)))
        == 1
    )


def test_lookback_prunes_to_two_date_partitions(spark, tmp_path):
    daily_events_df = create_df(
        spark,
        [make_event(minutes=day * 24 * 60) for day in range(5)],
        "customer_events",
    )
    daily_events_df.select("*", event_date()).write.partitionBy("event_date").parquet(
        f"{tmp_path}/events"
    )
    events_df = read_table(spark, f"{tmp_path}/events", "customer_events")
    assert _count_scanned_rows(filter_lookback(events_df, at(days=3))) == 2


def test_lookback_filter_is_pushed_down(spark, small_tables):
    plan = _get_physical_plan(filter_lookback(Shop(spark, small_tables).events, START))
    assert re.search(r"PushedFilters: .*GreaterThan\(event_timestamp", plan)


def test_non_contiguous_dates_are_pushed_down_as_separate_ranges(spark, small_tables):
    dates = [date(2025, 3, 3), date(2025, 4, 1), date(2025, 4, 2)]
    plan = _get_physical_plan(filter_by_dates(Shop(spark, small_tables).events, dates))
    assert (
        re.search(r"PushedFilters: .*", plan)[0].count(
            "GreaterThanOrEqual(event_timestamp"
        )
        == 2
    )


def test_sales_report_pushes_down_purchase_filter_and_prunes_columns(
    spark, small_tables
):
    plan = _get_physical_plan(dashboards.payment_method_mix(spark, small_tables))
    assert "EqualTo(event_type,purchase)" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 4


def test_only_small_dimensions_are_broadcast(spark, large_spark, small_tables):
    small_plan, large_plan = (
        _get_physical_plan(enrich_events(shop.events, Dimensions.of(shop)))
        for shop in (Shop(spark, small_tables), Shop(large_spark, small_tables))
    )
    assert _count(small_plan, "SortMergeJoin") == 0
    assert _count(large_plan, "BroadcastExchange") == 0


def test_versions_and_totals_use_partial_aggregation_and_one_shuffle(
    spark, small_tables
):
    versions_plan = _get_physical_plan(dimensions.latest_session(spark, small_tables))
    totals_plan = _get_physical_plan(session_totals(Shop(spark, small_tables).events))
    assert "partial_max_by" in versions_plan and "partial_sum" in totals_plan
    assert _count(versions_plan, "Exchange") == _count(totals_plan, "Exchange") == 1


def test_small_batch_semi_joins_versions_before_deduplication(spark, small_tables):
    batch_df = create_df(spark, [make_event()], "customer_events")
    plan = _get_physical_plan(
        Dimensions.of(Shop(spark, small_tables)).used_by(batch_df).sessions.current()
    )
    assert plan.index("Join type: LeftSemi") < plan.index("partial_max_by")


def test_batch_prunes_buckets_of_materialized_dimension(spark, small_tables):
    shop = Shop(spark, small_tables)
    sessions = Dimensions.of(shop).sessions
    session_id = shop.session_versions.dropna().first().session_id
    batch_df = create_df(spark, [make_event(session_id=session_id)], "customer_events")
    actual_df = sessions.stored(bucket_bytes=2_000).used_by(batch_df).current()
    assert re.search(
        r"PartitionFilters: .*bucket#\d+ = \d", _get_physical_plan(actual_df)
    )
    assert actual_df.collect() == sessions.used_by(batch_df).current().collect() != []


def test_funnel_shuffles_and_sorts_once(spark, small_tables):
    plan = _get_physical_plan(behaviour.funnel_steps(spark, small_tables))
    assert _count(plan, "Exchange") == _count(plan, "Sort") == 1


def test_product_transitions_use_one_shuffle(spark, small_tables, monkeypatch):
    monkeypatch.setattr(
        products, "success_chances", lambda transitions_df, tolerance: transitions_df
    )
    plan = _get_physical_plan(behaviour.product_conversion_chain(spark, small_tables))
    assert _count(plan, "Exchange") == 1


def test_messages_are_parsed_once_without_python_udfs(spark, small_tables):
    plan = _get_physical_plan(ingest.ingest_decode(spark, small_tables))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan
