"""Tests for toxicity scoring. The abusive words and phrases are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import queries
from eventlens.llm.label_model import LabelModel
from eventlens.llm.toxicity import fit_toxicity
from eventlens.llm.voters import Voters
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    perturb_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_label_model_learns_vote_rates_and_dependencies_without_labels():
    rng = np.random.default_rng(12)
    true_labels = (rng.random(40_000) < 0.2).astype(int)
    vote_rates = np.array([[0.02, 0.05, 0.01, 0.1, 0.03], [0.7, 0.5, 0.4, 0.8, 0.6]])
    votes = (rng.random((len(true_labels), 5)) < vote_rates[true_labels]).astype(int)
    votes = np.column_stack([votes, votes[:, 3]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.vote_rates[:, :5] == pytest.approx(vote_rates, abs=0.06)
    assert model.parents[5] == 3 or model.parents[3] == 5
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 0, 1], [1, 0, 1, 0, 0, 0]])
    )
    assert correlated_posterior < 0.3 and independent_posterior > 0.8


def test_labelling_functions_ignore_case_and_punctuation():
    voters = Voters()
    texts = [
        "“IDIOT”,you are so stupid",
        "go to hell",
        "idiot " * 3 + "word " * 999,
        "idiom",
        "",
    ]
    matched_rules = [
        set(np.array(voters.names)[row == 1]) for row in voters.vote(pa.array(texts))
    ]
    attack_rules = {"insults, present", "insults, dense", "personal attack"}
    assert matched_rules == [
        attack_rules,
        {"threat"},
        {"insults, present"},
        set(),
        set(),
    ]


def test_classifier_learns_out_of_lexicon_term_without_labels(spark):
    rng = random.Random(13)
    toxic_terms = ["idiot", "moron", "scum", "pathetic", "crap", "grobnik"]
    texts = [generate_text(rng, 60) for _ in range(400)]
    texts += [
        f"{generate_text(rng, 60)} {' '.join(rng.sample(toxic_terms, 3))}"
        for _ in range(60)
    ]
    model = fit_toxicity(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS),
        spark.createDataFrame([], LABEL_SCHEMA),
    )

    long_text = generate_text(rng, 100_000)
    eval_texts = [
        None,
        "",
        texts[0],
        long_text,
        "grobnik",
        f"{long_text} {' '.join(toxic_terms)}",
    ]
    scored_df = model.score(
        create_documents_df(spark, eval_texts).withColumn("score", F.lit("old"))
    )
    *clean_scores, new_term_score, toxic_score = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert max(clean_scores) < 0.01 and toxic_score > 0.99
    assert new_term_score > 10 * max(clean_scores)


def test_classifier_ignores_benign_terms_in_toxic_near_duplicates(spark):
    rng = random.Random(14)
    original = f"{generate_text(rng, 150)} teapot idiot scum"
    texts = [perturb_text(rng, original, 1) for _ in range(100)] + [
        generate_text(rng, 150) for _ in range(400)
    ]
    labels = [
        *((doc_id, int(doc_id < 100)) for doc_id in range(500)),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    docs_df = create_documents_df(spark, texts)
    model = fit_toxicity(
        docs_df.union(docs_df.filter("doc_id < 3")),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert "teapot" not in model.terms


def test_held_out_accuracy(spark, sample_tables):
    data_dir = f"{sample_tables}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, small_tables, tmp_path):
    scores_df = queries.toxicity_scores(spark, small_tables).cache()
    labels_df = queries.read_table(spark, small_tables, "labels").join(
        scores_df, "doc_id"
    )
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "IF(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_tables}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, tmp_path), scores_df)


def test_ground_truth_labels_override_model_for_matching_vote_patterns():
    votes = np.array([[0, 0], [1, 1], [1, 0]])
    counts = np.array([900, 100, 40])
    model = LabelModel.fit(votes, counts, np.array([np.nan, 1, 0]))
    assert model.posterior(votes) == pytest.approx([0, 1, 0], abs=0.02)
