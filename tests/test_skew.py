"""Test that skew-aware operators match standard Spark results and spread hot keys across tasks."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.joins import (
    lookup,
    null_safe_lookup,
    repeated_lookups,
    require_unique,
)
from eventlens.operators.ordered import KeyedOrder, as_of_join
from eventlens.operators.quantiles import exact_percentiles
from eventlens.operators.ranking import latest_by_key
from tests.comparison import assert_same_rows
from tests.made_up_shop import at, create_df

READING_SCHEMA = "key string, time timestamp_ntz, value long"


def _generate_skewed_readings(seed: int, num_rows: int) -> list[tuple]:
    """Generate rows with distinct timestamps; about 50% share one key and 25% have a null key."""
    rng = random.Random(seed)
    keys = ["hot"] * 40 + [None] * 20 + [f"k{i}" for i in range(20)]
    minutes = rng.sample(range(3_000), num_rows)
    return [(rng.choice(keys), at(minute), rng.randrange(-5, 50)) for minute in minutes]


def _compute_max_task_share(df, key: str = "hot") -> float:
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    partition_counts = Counter(row.task for row in rows if row.key == key)
    return max(partition_counts.values()) / partition_counts.total()


@pytest.fixture(scope="module")
def readings(large_spark):
    return create_df(large_spark, _generate_skewed_readings(1, 800), READING_SCHEMA)


@pytest.fixture
def uncoalesced(large_spark):
    large_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    large_spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_only_high_frequency_keys_are_hot(readings):
    by_key, by_value = HotKeys.for_each(readings, [["key"], ["value"]])
    hot_keys_df = readings.filter(by_key.pieces > 1).select("key").distinct()
    assert {row.key for row in hot_keys_df.collect()} == {"hot", None}
    assert by_value.pieces is None


def test_small_tables_are_not_sampled(spark):
    assert (
        HotKeys(
            create_df(spark, _generate_skewed_readings(1, 800), READING_SCHEMA), ["key"]
        ).pieces
        is None
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(large_spark, readings, how):
    lookup_df = create_df(
        large_spark, [("hot", 1), ("k1", 2), (None, 3), ("k99", 4)], "key string, n int"
    )
    assert_same_rows(
        lookup(readings, lookup_df, ["key"], how), readings.join(lookup_df, "key", how)
    )


def test_repeated_lookups_match_standard_joins_without_reshuffling(
    large_spark, readings
):
    with repeated_lookups(readings, ["key"]) as lookup_fn:
        for rows in ([("hot", 1), ("k1", 2), (None, 3)], [("k2", 4), ("k99", 5)]):
            lookup_df = create_df(large_spark, rows, "key string, n int")
            joined_df = lookup_fn(lookup_df)
            plan = joined_df._jdf.queryExecution().executedPlan().toString()
            assert "InMemoryTableScan" in plan and "ENSURE_REQUIREMENTS" not in plan
            assert_same_rows(joined_df, readings.join(lookup_df, "key", "left"))


def test_lookup_matches_int_and_long_join_keys(large_spark):
    df = create_df(large_spark, [(1,)] * 100 + [(2,), (3,)], "key int")
    lookup_df = create_df(large_spark, [(1, "a"), (2, "b")], "key long, name string")
    assert_same_rows(
        lookup(df, lookup_df, ["key"]), [(1, "a")] * 100 + [(2, "b"), (3, None)]
    )


@pytest.mark.usefixtures("uncoalesced")
def test_lookup_distributes_hot_key_across_partitions(large_spark, readings):
    lookup_df = create_df(large_spark, [("hot", 1)], "key string, n int")
    assert _compute_max_task_share(readings.join(lookup_df, "key", "left")) == 1
    assert _compute_max_task_share(lookup(readings, lookup_df, ["key"])) < 0.5


def test_lookup_rejects_hot_keys_that_would_replicate_many_lookup_rows(readings):
    with pytest.raises(ValueError, match="cannot use the hot values"):
        lookup(
            readings,
            readings.drop("value"),
            ["key", "time"],
            hot=HotKeys(readings, ["key"]),
        )


def test_null_safe_lookup_matches_nulls(any_spark):
    df = create_df(any_spark, [(None, 1), ("a", None), (None, None)], "a string, b int")
    lookup_df = create_df(
        any_spark, [(None, 1, "x"), (None, None, "y")], "a string, b int, name string"
    )
    expected = [(None, 1, "x"), ("a", None, None), (None, None, "y")]
    assert_same_rows(null_safe_lookup(df, lookup_df, ["a", "b"]), expected)


def test_require_unique_reports_duplicate_key(spark):
    with pytest.raises(ValueError, match="key 2 occurs 2 times"):
        require_unique(create_df(spark, [(1,), (2,), (2,)], "key int"), "key")


def test_with_neighbours_matches_lag_and_lead_across_time_slices(readings):
    time_order = KeyedOrder.by_time(HotKeys(readings, ["key"]), "time")
    row_struct = F.struct("time", "value")
    window = Window.partitionBy("key").orderBy("time")
    expected = readings.select(
        "*", F.lag(row_struct).over(window), F.lead(row_struct).over(window)
    )
    assert_same_rows(time_order.with_neighbours(readings, "time", "value"), expected)


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_running_aggregates_span_time_slices_and_include_ties(readings, aggregate):
    df = readings.union(readings.withColumn("value", F.lit(None)))
    time_order = KeyedOrder.by_time(HotKeys(df, ["key"]), "time")
    running_agg = aggregate("value").over(Window.partitionBy("key").orderBy("time"))
    expected = df.withColumn("value", running_agg)
    assert_same_rows(time_order.accumulate(df, aggregate, "value"), expected)


@pytest.mark.usefixtures("uncoalesced")
def test_windows_distribute_hot_key_across_partitions(readings):
    time_order = KeyedOrder.by_time(HotKeys(readings, ["key"]), "time")
    assert (
        _compute_max_task_share(time_order.accumulate(readings, F.sum, "value")) < 0.5
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(large_spark, readings, forward):
    right_rows = (
        _generate_skewed_readings(2, 60) + _generate_skewed_readings(1, 800)[:5]
    )
    right_rows = list({row[:2]: row for row in right_rows}.values())

    def find_as_of_match(key, time):
        key_rows = sorted(
            (row[1:] for row in right_rows if key and row[0] == key),
            reverse=not forward,
        )
        candidates = (
            row for row in key_rows if (row[0] >= time if forward else row[0] <= time)
        )
        return next(candidates, (None, None))

    right_df = create_df(
        large_spark, right_rows, "key string, marked_at timestamp_ntz, mark long"
    )
    joined_df = as_of_join(
        readings, right_df, HotKeys(readings, ["key"]), "time", "marked_at", forward
    )
    assert_same_rows(
        joined_df, [(*row, *find_as_of_match(*row[:2])) for row in readings.collect()]
    )


def test_percentiles_are_exact(readings):
    expected = []
    for key in {row[0] for row in _generate_skewed_readings(1, 800)}:
        values = sorted(
            value
            for row_key, _, value in _generate_skewed_readings(1, 800)
            if row_key == key
        )
        median = values[(len(values) - 1) // 2]
        mean = sum(values) / len(values)
        expected.append((key, len(values), mean, median, values[-1]))
    actual = exact_percentiles(
        readings, ["key"], "value", {"median": 50, "top": 100}, slice_width=7
    )
    assert_same_rows(actual, expected)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "A", "", None]), st.none() | st.integers(0, 2))
    )
)
def test_latest_by_key_handles_ties_nulls_and_duplicates(spark, updates):
    versions = [
        (key, time, version_id) for version_id, (key, time) in enumerate(updates)
    ]
    sorted_versions = sorted(
        versions, key=lambda version: (version[1] is not None, version[1] or 0)
    )
    df = create_df(spark, versions * 2, "key string, time int, number int")
    latest_df = latest_by_key(df, ["key"], ["time", "number"])
    assert_same_rows(
        latest_df, {version[0]: version for version in sorted_versions}.values()
    )
