"""Tests for the ML models: holdout performance, temporal leakage and persistence."""

import json
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from eventlens.analytics.users import churn_labels
from eventlens.models import churn, clusters, purchase_intent
from eventlens.models.classifier import Classifier
from eventlens.sources.tables import Shop
from tests.comparison import assert_same_rows
from tests.made_up_shop import at, make_event, create_df


def _compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def _validate_holdout_auc(
    scored: pd.DataFrame, label_col: str, probability_col: str, model_dir: Path
) -> float:
    """Check holdout metrics against a constant baseline and the saved report, and return the AUC."""
    holdout = scored[scored.held_out]
    mse = ((holdout[probability_col] - holdout[label_col]) ** 2).mean()
    baseline_mse = (
        (scored[label_col][~scored.held_out].mean() - holdout[label_col]) ** 2
    ).mean()
    auc = _compute_auc(holdout[label_col], holdout[probability_col])
    assert scored[probability_col].between(0, 1).all()
    assert mse < baseline_mse

    report = json.loads((model_dir / "quality.json").read_text())
    assert report["auc"] == pytest.approx(auc, abs=0.005)
    assert report["squared_error"] == pytest.approx(mse)
    assert report["baseline_squared_error"] == pytest.approx(baseline_mse)
    return auc


def test_churn_model_generalizes_to_holdout_users(spark, medium_tables, tmp_path):
    events_df = Shop(spark, medium_tables).events
    labels = churn_labels(events_df).toPandas()
    scored = churn.evaluate_churn_model(events_df, str(tmp_path)).toPandas()
    users = scored.merge(labels, on=["user_id", "churned"])
    assert len(users) == len(scored) == len(labels)
    assert users.held_out.equals(users.user_id.str.endswith(("0", "5")))

    holdout = users[users.held_out]
    auc = _validate_holdout_auc(users, "churned", "churn_probability", tmp_path)
    assert auc > _compute_auc(holdout.churned, holdout.recency_days) - 0.05


def test_purchase_model_outperforms_campaign_flag_baseline(
    spark, medium_tables, tmp_path
):
    shop = Shop(spark, medium_tables)
    sessions = purchase_intent.evaluate_purchase_model(
        shop.events, shop.session_versions, str(tmp_path)
    ).toPandas()
    holdout = sessions[sessions.held_out]
    assert holdout.started_at.min() > sessions.started_at[~sessions.held_out].max()
    auc = _validate_holdout_auc(sessions, "purchased", "purchase_probability", tmp_path)
    assert auc > _compute_auc(holdout.purchased, holdout.has_campaign)


def test_session_features_exclude_data_after_first_event(spark):
    rows = [
        make_event("view", 0, session_id="a"),
        make_event("view", 10, session_id="b"),
        make_event("view", 11, session_id="b", campaign_code="LATER"),
        make_event("purchase", 20, session_id="a"),
        make_event("view", 30, session_id="c", campaign_code=""),
    ]
    versions = [
        {
            "version_id": 1,
            "session_id": "b",
            "device_type": "mobile",
            "updated_at": at(10),
        },
        {
            "version_id": 2,
            "session_id": "b",
            "device_type": "desktop",
            "updated_at": at(11),
        },
    ]
    examples_df = purchase_intent.session_examples(
        create_df(spark, rows, "customer_events"),
        create_df(spark, versions, "dim_session"),
    )
    columns = [
        "session_id",
        "device_type",
        "has_campaign",
        "earlier_sessions",
        "earlier_purchases",
    ]
    expected = [
        ("a", None, False, 0, 0),
        ("b", "mobile", False, 1, 0),
        ("c", None, True, 2, 1),
    ]
    assert_same_rows(examples_df.select(*columns), expected)


def test_scoring_uses_saved_model_and_overwrites_only_its_date(
    spark, medium_tables, tmp_path
):
    events_df = Shop(spark, medium_tables).events
    paths = (f"{tmp_path}/model", f"{tmp_path}/scores")
    churn.train_churn_model(events_df, paths[0])
    earlier_as_of = events_df.selectExpr(
        "max(event_timestamp) - INTERVAL 3 DAYS"
    ).first()[0]
    with patch.object(
        Classifier, "train", side_effect=AssertionError("scoring must not train")
    ):
        for as_of in (earlier_as_of, None, None):
            churn.score_churn(events_df, *paths, as_of)

    scores = churn.read_scores(spark, paths[1]).toPandas()
    assert scores.as_of_date.nunique() == 2
    assert not scores.duplicated(["as_of_date", "user_id"]).any()
    assert scores.at_risk.equals(scores.churn_probability >= 0.5)
    mean_score_by_inactivity = scores.groupby(
        scores.recency_days >= 7
    ).churn_probability.mean()
    assert mean_score_by_inactivity[True] > mean_score_by_inactivity[False]


def test_classifier_trains_on_single_class(spark):
    train_df = create_df(spark, [(1.0, True), (2.0, True)], "x double, label boolean")
    predictions_df = Classifier.train(train_df, {"x": "x"}, "label").predict(
        train_df, "probability"
    )
    assert all(0.9 < row.probability <= 1 for row in predictions_df.collect())


def test_clusters_are_compact_and_saved_model_reproduces_assignments(
    spark, medium_tables, tmp_path
):
    events_df = Shop(spark, medium_tables).events
    assignments_df = clusters.fit_clusters(events_df, f"{tmp_path}/model")
    users = assignments_df.toPandas().sort_values(
        ["events", "user_id"], ignore_index=True
    )
    features = np.log1p(users[list(clusters.FEATURE_COLUMNS)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(users.cluster_id).mean().to_numpy()
    nearest_cluster = np.linalg.norm(
        features.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert set(users.cluster_id) == {0, 1, 2, 3}
    assert (nearest_cluster == users.cluster_id).mean() >= 0.95
    assert compute_inertia(users.cluster_id) <= compute_inertia(
        users.index * 4 // len(users)
    )
    assert_same_rows(
        clusters.assign_clusters(events_df, f"{tmp_path}/model"), assignments_df
    )


def test_fewer_distinct_users_than_clusters(spark, tmp_path):
    events_df = create_df(
        spark, [make_event(user_id="a"), make_event(user_id="b")], "customer_events"
    )
    assignments_df = clusters.fit_clusters(events_df, f"{tmp_path}/model")
    assert_same_rows(
        assignments_df.select("user_id", "cluster_id"), [("a", 0), ("b", 0)]
    )
