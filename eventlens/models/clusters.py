"""Segment users by behaviour with k-means clustering."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.analytics.users import user_features
from eventlens.workspace import materialize

FEATURE_COLUMNS = ("recency_days", "events", "purchases", "spend")


def fit_clusters(
    events: DataFrame, model_path: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster users on their log-transformed, standardised features.

    The scaler and cluster centres are saved to `model_path` for use by `assign_clusters`.
    """
    users = materialize(_build_features(events), "user-measures")
    if users.isEmpty():
        return users.withColumn("cluster_id", F.lit(0))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    # The block solver fails when there are fewer distinct users than clusters.
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster_id",
        maxIter=100,
        tol=0.005,
        seed=1,
        solver="row",
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(users))
    model.save(model_path)
    return _predict_clusters(users, model)


def assign_clusters(events: DataFrame, model_path: str) -> DataFrame:
    """Assign each user to the nearest cluster of a saved model."""
    return _predict_clusters(_build_features(events), PipelineModel.load(model_path))


def _build_features(events: DataFrame) -> DataFrame:
    return user_features(events).select("user_id", *FEATURE_COLUMNS)


def _with_log_features(users: DataFrame) -> DataFrame:
    log_features = [
        F.log1p(F.greatest(F.col(name), F.lit(0))) for name in FEATURE_COLUMNS
    ]
    return users.withColumn("logarithms", array_to_vector(F.array(*log_features)))


def _predict_clusters(users: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(_with_log_features(users)).select(
        *users.columns, "cluster_id"
    )
