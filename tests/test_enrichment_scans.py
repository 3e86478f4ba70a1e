"""Tests for the source scan counts of enrichment jobs and their correctness on edge-case rows."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.analytics.enrichment import Dimensions, enrich_events
from eventlens.jobs.flat_history import FlatHistory
from eventlens.operators import blocks
from eventlens.operators.hot_keys import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    collect_group_stats,
)
from eventlens.plans.catalog import expected_sql
from eventlens.session import overridden
from eventlens.sources.tables import Shop
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up_shop import create_df


def _track_scans(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return a copy of `df` that prevents pushdown and a function that reports its scan count."""
    spark, total_rows = df.sparkSession, df.count()
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    return (
        spark.createDataFrame(df.rdd.map(count_row), df.schema),
        lambda: rows_read.value / total_rows,
    )


def _assert_backfill_complete(history: FlatHistory, shop: Shop) -> None:
    actual_df = history.read().drop("ingested_at")
    assert_matches_sql(actual_df, shop.folder, expected_sql("flat_events_backfill"))


@pytest.fixture
def shop(large_spark, odd_tables):
    """Synthetic tables with null and unknown IDs, duplicate rows, tied versions and hot keys."""
    return Shop(large_spark, odd_tables)


def test_repair_scans_source_once_to_count_and_once_to_load_dates(shop, tmp_path):
    history = FlatHistory(shop.spark, str(tmp_path))
    dimensions = Dimensions.of(shop)
    history.backfill(
        shop.events.filter("event_type = 'view' OR day(ingested_at) > 9"), dimensions
    )
    events_df, get_scan_count = _track_scans(shop.events)
    assert set() < set(history.repair(events_df, dimensions)) < history.complete_dates()
    assert get_scan_count() == 2
    _assert_backfill_complete(history, shop)


def test_backfill_counts_and_samples_events_in_one_scan(shop, tmp_path):
    history = FlatHistory(shop.spark, str(tmp_path))
    events_df, get_scan_count = _track_scans(shop.events)
    history.backfill(events_df, Dimensions.of(shop))
    # One scan to count and sample, three to find each dimension's join keys, one to load the rows.
    assert get_scan_count() == 5
    assert history.repair(shop.events, Dimensions.of(shop)) == []
    _assert_backfill_complete(history, shop)


@pytest.mark.parametrize(
    "hot_rows", ["500", "3000"], ids=["each day", "all days together"]
)
def test_group_stats_report_exact_counts_and_hot_keys(large_spark, hot_rows):
    df = large_spark.range(30_000).selectExpr(
        "id",
        "nullif(id % 3, 2) AS day",
        "CASE id % 5 WHEN 0 THEN 'guest' WHEN 1 THEN NULL ELSE string(id) END AS user",
    )
    with overridden(large_spark, {HOT_KEY_ROWS_SETTING: hot_rows}):
        group_stats = collect_group_stats(df, ["user"], F.col("day"), F.max("id"))
        assert collect_group_stats(df.filter("id < 0"), ["user"], F.col("day")) == []
        num_splits = HotKeys.tallied(
            df, ["user"], [stats for _, stats, _ in group_stats]
        ).pieces
    expected = {(0, 10_000, 29_997), (1, 10_000, 29_998), (None, 10_000, 29_999)}
    assert {(day, stats.rows, max_id) for day, stats, max_id in group_stats} == expected
    hot_keys_df = df.filter(num_splits > 1).select("user").distinct()
    assert {row.user for row in hot_keys_df.collect()} == {"guest", None}


def test_uniformly_distributed_keys_are_not_collected_as_frequent(large_spark):
    df = large_spark.range(10_000).selectExpr("id % 100 AS user")
    [(_, stats)] = collect_group_stats(df, ["user"], F.lit(True))
    assert stats == (10_000, {})
    assert HotKeys.tallied(df, ["user"], [stats]).pieces is None


def test_user_block_lookup_needs_no_extra_event_scan(shop):
    events_df, get_scan_count = _track_scans(shop.events)
    enriched_df = enrich_events(events_df, Dimensions.of(shop))
    assert_matches_sql(enriched_df, shop.folder, expected_sql("enriched_events"))
    # One scan each for the key statistics, the session IDs, the product IDs and the rows.
    assert get_scan_count() == 4


@pytest.mark.parametrize(
    "period, key_type, count",
    [(None, "int", 600), (None, "int", 0), (None, "long", 600), ("day", "int", 600)],
)
def test_block_partitioned_join_matches_regular_join(
    large_spark, period, key_type, count
):
    user_ids = [0] * 40 + [None] * 30 + list(range(1, 51))
    events = [(user_ids[n % len(user_ids)], n % 3, n % 500) for n in range(count)]
    events = create_df(large_spark, events + events[:50], "user int, day int, n int")
    user_names = [(user_id, f"user {user_id}") for user_id in [None, *range(0, 80, 2)]]
    user_names = create_df(large_spark, user_names, f"user {key_type}, name string")
    with overridden(large_spark, {blocks.BLOCK_ROWS_SETTING: "100"}):
        event_blocks = blocks.Blocks(events, ["user", "n"], period)
    joined_df = event_blocks.joined(
        [(event_blocks.addressed(user_names, ["user"]), ["user"])]
    )
    expected_df = events.join(user_names, "user", "left")
    assert_same_rows(joined_df.select(*expected_df.columns), expected_df)


def test_large_lookup_table_is_filtered_to_matching_keys(large_spark):
    id_blocks = blocks.Blocks(large_spark.range(10), ["id"])
    assert id_blocks.addressed(large_spark.range(1_000_000), ["id"]).count() == 10
