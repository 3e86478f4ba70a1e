import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.llm.mixing import (
    cycled_weights,
    plan_mix,
    source_targets,
    replicate_rows,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    sources = ["hot"] * 12 + ["Z", "é", "😀", "￿", None]
    rows = [
        (doc_id, "w " * rng.choice([1, 5, 20, 80]), rng.choice(sources))
        for doc_id in range(20_000)
    ]
    rows += [
        (None, "a b", "hot"),
        (-1, None, "hot"),
        (-2, " ", "blank"),
        *[(-3, "a", "Z")] * 2,
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).cache()


def test_weights_cycle_in_code_point_order_with_nulls_last(docs):
    weights = dict(
        cycled_weights(docs, (5, 2, 1)).orderBy(F.asc_nulls_last("source")).collect()
    )
    assert list(weights) == ["Z", "blank", "hot", "é", "￿", "😀", None]
    assert list(weights.values()) == [5, 2, 1, 5, 2, 1, 5]


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 40, "c": 100, "d": 50}
    weights = {"a": 5, "b": 2, "c": 1, "d": 0}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources_df = spark.createDataFrame(rows, ["source", "size", "weight"])

    def compute_targets(total_words: int) -> dict:
        return dict(
            source_targets(sources_df, total_words, 2)
            .select("source", "target")
            .collect()
        )

    assert compute_targets(225) == {"a": 20, "b": 80, "c": 125, "d": 0}
    assert compute_targets(999) == {"a": 20, "b": 80, "c": 200, "d": 0}


@pytest.mark.parametrize("volume", [0.2, 1.5])
def test_sampled_source_sizes_are_within_half_a_document_of_target(docs, volume):
    weights_df = cycled_weights(docs, (5, 2, 1))
    plan_rows = plan_mix(docs, weights_df, volume).collect()
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= 40
        copy_counts = {row.copies for row in rows if row.size}
        assert copy_counts <= {0, 1} or copy_counts <= {1, 2}
    total_target = sum(rows[0].target for rows in rows_by_source.values())
    assert total_target == pytest.approx(volume * sum(row.size for row in plan_rows))
    assert_same_rows(plan_mix(docs.repartition(5), weights_df, volume), plan_rows)


def test_mixing_handles_high_cardinality_sources(large_spark):
    num_sites = 12_000
    docs_df = large_spark.range(4 * num_sites).selectExpr(
        "id AS doc_id",
        "'a b c' AS text",
        f"nullif(format_string('site%05d', id % {num_sites}), 'site{num_sites - 1}') AS source",
    )
    plan_df = plan_mix(docs_df, cycled_weights(docs_df, (5, 2, 1)), 1.5)
    sampled_sizes_df = plan_df.groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies"))
    )
    sources = [*(f"site{i:05d}" for i in range(num_sites - 1)), None]
    expected_sizes = [(24.0, 24), (20.0, 21), (10.0, 9)]
    assert_same_rows(
        sampled_sizes_df,
        [(source, *expected_sizes[i % 3]) for i, source in enumerate(sources)],
    )


@pytest.mark.parametrize("length_bias, ratio", [(0, 1), (0.5, 2), (1, 4)])
def test_length_bias_scales_sampling_rate_by_document_size(docs, length_bias, ratio):
    plan_df = plan_mix(
        docs.filter("source = 'hot'"), {"hot": 1}, 0.5, length_bias=length_bias
    )
    sampling_rates = dict(plan_df.groupBy("size").agg(F.avg("copies")).collect())
    assert sampling_rates[80] / sampling_rates[20] == pytest.approx(ratio, rel=0.15)


def test_mixing_preserves_columns_and_drops_unlisted_sources(spark):
    rows = [
        (1, "a b", "x", "mine", "old"),
        (2, "c d", "y", "mine", "old"),
        (3, "", "x", "", ""),
    ]
    docs_df = spark.createDataFrame(rows, ["doc_id", "text", "source", "plan", "size"])
    mixed_df = replicate_rows(plan_mix(docs_df, {"x": 1})).select(
        "doc_id", "plan", "size", "copy"
    )
    assert_same_rows(mixed_df, [(1, "mine", 2, 1), (1, "mine", 2, 2)])
