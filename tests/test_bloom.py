"""Tests that Bloom-filtered joins match regular joins regardless of the false positive rate."""

import pytest
from pyspark.sql import functions as F

from eventlens.operators.bloom import BLOOM_BLOCKS_SETTING, BloomFilter, sparse_join
from eventlens.session import overridden
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_saturated_filter_preserves_join_result(large_spark, how):
    left_df = large_spark.range(300).selectExpr(
        "nullif(id % 200, 7) AS key", "id AS number"
    )
    right_df = large_spark.range(0, 400, 7).selectExpr(
        "int(nullif(id, 14)) AS key", "id AS detail"
    )
    with overridden(large_spark, {BLOOM_BLOCKS_SETTING: "2"}):
        assert_same_rows(
            sparse_join(left_df, right_df, ["key"], how),
            left_df.join(right_df, "key", how),
        )


def test_false_positive_rate_is_low_at_four_keys_per_word(spark):
    with overridden(spark, {BLOOM_BLOCKS_SETTING: "256"}):
        bloom = BloomFilter(spark.range(1_024), F.xxhash64("id"))
    assert 1_024 <= bloom.maybe(spark.range(100_000), F.xxhash64("id")).count() < 2_000
