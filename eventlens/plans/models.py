"""Training, evaluation and scoring of machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.models import churn, clusters, purchase_intent, recommender
from eventlens.sources.tables import Shop
from eventlens.workspace import new_staging_path


def user_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Cluster users into four segments by recency, activity, purchases and spend."""
    return clusters.fit_clusters(
        Shop(spark, data).events, new_staging_path(spark, "user-clusters")
    )


def churn_model(spark: SparkSession, data: str) -> DataFrame:
    """Predict each user's churn probability with a model evaluated on held-out users."""
    return churn.evaluate_churn_model(
        Shop(spark, data).events, new_staging_path(spark, "churn-model")
    )


def churn_scoring(spark: SparkSession, data: str) -> DataFrame:
    """Train and save a model, then score each user's churn risk for the next seven days."""
    events = Shop(spark, data).events
    staging_path = new_staging_path(spark, "churn-scoring")
    churn.train_churn_model(events, f"{staging_path}/model")
    churn.score_churn(events, f"{staging_path}/model", f"{staging_path}/scores")
    return churn.read_scores(spark, f"{staging_path}/scores").drop("as_of_date")


def session_purchase_model(spark: SparkSession, data: str) -> DataFrame:
    """Predict each session's purchase probability as of its first event."""
    shop = Shop(spark, data)
    staging_path = new_staging_path(spark, "purchase-model")
    return purchase_intent.evaluate_purchase_model(
        shop.events, shop.session_versions, staging_path
    )


def product_recommendations(spark: SparkSession, data: str) -> DataFrame:
    """Recommend ten unseen products per user with a model evaluated on the last week of data."""
    events = Shop(spark, data).events
    staging_path = new_staging_path(spark, "recommendations")
    return recommender.publish_recommendations(
        events, f"{staging_path}/model", f"{staging_path}/lists"
    )
