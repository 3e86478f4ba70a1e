import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import queries
from eventlens.llm.quality import fit_log_ratios, score_quality
from tests.llm.made_up_corpus import create_documents_df, generate_text


def test_quality_metrics_match_hand_computed_values(spark):
    docs_df = create_documents_df(
        spark, ["a b c a b c\n\né #\n \n \né #", None]
    ).selectExpr("*", "0 AS kept")
    scored_df = score_quality(
        docs_df, np.zeros(8), min_words=10, max_repeat_percent=60
    ).orderBy("doc_id")
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    ]
    assert scored_df.select(metric_columns).collect() == [
        (10, 10, 2, 1, 6, True),
        (0, 0, 0, 0, 0, False),
    ]


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    trusted_df = create_documents_df(spark, ["a b"])
    raw_df = create_documents_df(spark, ["a b", "a c", "c"])
    scores = (
        score_quality(raw_df, fit_log_ratios(trusted_df, raw_df))
        .orderBy("doc_id")
        .collect()
    )

    def compute_log_ratio(trusted_count: int, raw_count: int) -> float:
        return np.log((trusted_count + 1) / (raw_count * 3 / 7 + 1))

    expected = [
        (compute_log_ratio(1, 2) + 2 * compute_log_ratio(1, 1)) / 3,
        (compute_log_ratio(1, 2) + compute_log_ratio(0, 2) + compute_log_ratio(0, 1))
        / 3,
        compute_log_ratio(0, 2),
    ]
    assert [row.log_ratio for row in scores] == pytest.approx(expected)


def test_rejects_long_text_with_trailing_noise(spark):
    rng = random.Random(6)
    clean_texts = [generate_text(rng, 40_000) for _ in range(4)]
    noise = generate_text(rng, 80_000).replace(" ", " | ")
    docs_df = create_documents_df(spark, [*clean_texts, f"{clean_texts[0]} {noise}"])
    scored_df = score_quality(
        docs_df, fit_log_ratios(docs_df.filter("doc_id < 2"), docs_df)
    ).orderBy("doc_id")
    assert [row.kept for row in scored_df.select("kept").collect()] == [True] * 4 + [
        False
    ]


def test_log_ratios_are_zero_without_trusted_documents(spark):
    docs_df = create_documents_df(spark, ["a b c"])
    assert not fit_log_ratios(docs_df.limit(0), docs_df).any()


def test_quality_filter_agrees_with_held_out_labels(spark, medium_tables):
    docs_df = queries.read_table(spark, medium_tables, "documents")
    labels_df = queries.read_table(spark, medium_tables, "labels")
    trusted_df = docs_df.join(
        labels_df.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id"
    )
    scored_df = score_quality(docs_df, fit_log_ratios(trusted_df, docs_df)).filter(
        "NOT base_failed"
    )
    held_out_df = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] == 1
    assert retention_rates[0] < 0.25
