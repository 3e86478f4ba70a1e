"""Enrichment shuffles events once, without dimension attributes, however many dimensions are large."""

import io
import random
import re
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import workspace
from eventlens.analytics.enrichment import Dimensions, enrich_events
from eventlens.jobs import flat_history
from eventlens.operators.blocks import BLOCK_ROWS_SETTING, Blocks
from eventlens.session import overridden
from eventlens.sources.tables import Shop
from eventlens.streaming.enrich import LandingDimensionLoader, LiveEnrichment
from tests.comparison import assert_same_rows
from tests.made_up_shop import create_df


def _get_shuffled_columns(df: DataFrame) -> list[str]:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan.getvalue(), re.MULTILINE)


def _assert_one_narrow_shuffle(df: DataFrame) -> None:
    event_shuffles = [
        columns for columns in _get_shuffled_columns(df) if "event_type#" in columns
    ]
    assert len(event_shuffles) == 1
    assert not re.search("email#|device_type#|brand#", event_shuffles[0])


def _get_compression_codecs(directory: Path) -> set[str]:
    footers = [pq.read_metadata(file) for file in directory.rglob("*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.fixture
def shop(large_spark, small_tables):
    return Shop(large_spark, small_tables)


@pytest.fixture
def small_blocks(large_spark):
    large_spark.conf.set(BLOCK_ROWS_SETTING, "100")
    yield large_spark
    large_spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.mark.parametrize("period", [None, "day"])
def test_block_join_is_balanced_and_matches_left_joins(small_blocks, period):
    choice = random.Random(1).choice
    users = ["hot"] * 60 + [None] * 30 + [f"u{i}" for i in range(90)]
    rows = [
        (choice(users), choice([1, 1, 2, 3, None]), choice([1, 1, 2, None]), n)
        for n in range(700)
    ]
    rows = create_df(
        small_blocks, rows + rows[:100], "user string, item int, day int, n int"
    )
    tags_df = create_df(
        small_blocks,
        [("hot", "a"), ("u1", "b"), (None, "c")],
        "user string, tag string",
    )
    prices_df = create_df(
        small_blocks, [(1, 5), (2, None), (9, 7)], "item long, price int"
    )
    blocks = Blocks(rows, ["user", "n"], period)
    lookups = [(tags_df, ["user"]), (prices_df, ["item"])]
    joined_df = blocks.joined(
        [(blocks.wanted(keys).join(df, keys), keys) for df, keys in lookups]
    )
    expected_df = rows.join(tags_df, "user", "left").join(prices_df, "item", "left")
    assert_same_rows(joined_df.select(*expected_df.columns), expected_df)
    partitioned_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in partitioned_rows).values()) < 200


def test_repair_shuffles_events_once(shop, tmp_path, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        flat_history, "replace_partitions", lambda df, *_: written_dfs.append(df)
    )
    flat_history.FlatHistory(shop.spark, str(tmp_path)).repair(
        shop.events, Dimensions.of(shop)
    )
    _assert_one_narrow_shuffle(*written_dfs)


def test_backfill_shuffles_events_once(shop, tmp_path, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        flat_history, "replace_partitions", lambda df, *_: written_dfs.append(df)
    )
    flat_history.FlatHistory(shop.spark, str(tmp_path)).backfill(
        shop.events, Dimensions.of(shop)
    )
    _assert_one_narrow_shuffle(*written_dfs)


def test_batch_is_shuffled_once_with_landing_dimension_loader(
    shop, tmp_path, monkeypatch
):
    loader = LandingDimensionLoader(lambda: Dimensions.of(shop))
    written_dfs = []
    job = LiveEnrichment(shop.spark, str(tmp_path), loader)
    monkeypatch.setattr(job.table, "append", lambda df, _: written_dfs.append(df))
    job.write(shop.events, "0")
    _assert_one_narrow_shuffle(*written_dfs)


def test_enriched_events_are_shuffled_once(shop):
    _assert_one_narrow_shuffle(enrich_events(shop.events, Dimensions.of(shop)))


def test_batch_is_shuffled_once_before_and_after_dimensions_are_materialized(
    shop, tmp_path, monkeypatch
):
    job = LiveEnrichment(shop.spark, str(tmp_path), Dimensions.of(shop))
    written_dfs = []
    monkeypatch.setattr(job.table, "append", lambda df, _: written_dfs.append(df))
    for batch_id in "01":
        job.write(shop.events, batch_id)
        _assert_one_narrow_shuffle(written_dfs.pop())


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_backfill_uses_zstd_unless_codec_is_overridden(
    spark, small_tables, tmp_path, settings, codec
):
    shop = Shop(spark, small_tables)
    history = flat_history.FlatHistory(spark, str(tmp_path))
    with overridden(spark, settings):
        history.backfill(shop.events, Dimensions.of(shop))
    assert _get_compression_codecs(tmp_path) == {codec}
    assert history.read().count() == shop.events.count()


def test_landing_dimension_loader_writes_only_bucketed_files(
    shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path))
    source_dims = Dimensions.of(shop)
    loaded_dims = LandingDimensionLoader(lambda: source_dims, bucket_bytes=1_000)()
    partition_columns = {
        file.parent.name.partition("=")[0] for file in tmp_path.rglob("*.parquet")
    }
    assert partition_columns == {"bucket"}
    assert_same_rows(loaded_dims.sessions.current(), source_dims.sessions.current())


def test_current_dimension_rows_are_shuffled_only_by_block(shop):
    shuffles = _get_shuffled_columns(enrich_events(shop.events, Dimensions.of(shop)))
    for attribute in ("email#", "device_type#"):
        assert [
            "_block#" in columns for columns in shuffles if attribute in columns
        ] == [True]


def test_dimension_is_not_prefiltered_when_batch_is_larger(shop):
    sessions = Dimensions.of(shop).sessions
    assert len(_get_shuffled_columns(sessions.used_by(shop.events).current())) == 1
    unknown_size_df = shop.spark.createDataFrame(shop.events.rdd, shop.events.schema)
    assert sessions.used_by(unknown_size_df) is not sessions


def test_live_enrichment_uses_zstd_compression(spark, small_tables, tmp_path):
    shop = Shop(spark, small_tables)
    job = LiveEnrichment(spark, str(tmp_path), Dimensions.of(shop))
    assert (
        job.drain(shop.stream("customer_events")).read().count() == shop.events.count()
    )
    assert _get_compression_codecs(tmp_path) == {"ZSTD"}
