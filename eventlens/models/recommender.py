"""Recommend products a user has not interacted with, based on views, carts and purchases.

The model assumes a user picks a category by affinity, then a product by its popularity in that
category. Affinity is the user's product count per category, smoothed with a Dirichlet prior based
on global popularity, so new users get best sellers and active users get their preferred categories.

Products are ranked by popularity in groups (the `shelf` column): one per category and one global.
Only the top unseen products in a user's groups can reach their top N, so results are exact and the
cost scales with the number of interactions rather than users times products.
"""

import json
import logging
from dataclasses import asdict, dataclass, fields, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import files
from eventlens.functions.rules import FUNNEL_STEPS, is_type, all_not_null
from eventlens.functions.time import WEEK
from eventlens.operators.calendar import latest_time
from eventlens.operators.joins import lookup
from eventlens.operators.ranking import with_row_number, top_per_group
from eventlens.sinks.tables import BatchTable
from eventlens.workspace import materialize

log = logging.getLogger(__name__)

NUM_RECOMMENDATIONS = 10
# Weight of the global prior, as a pseudo-count of products in the user's history.
PRIOR_PRODUCTS = 50.0

_USER_PRODUCT_KEYS = ["user_id", "product_id"]
_GLOBAL_GROUP = "shop"
_RANKS_PER_CHUNK = 1_000


@dataclass(frozen=True)
class HitMetrics:
    """Counts of users with a new product interaction in the holdout, and of those with a hit."""

    judged_users: int
    hits: int
    popularity_hits: int


@dataclass(frozen=True)
class Recommender:
    """Model tables: product rankings and user affinities per group, and seen pairs to exclude."""

    shelves: DataFrame
    tastes: DataFrame
    touched: DataFrame

    @classmethod
    def train(cls, user_products: DataFrame, model_path: str) -> Self:
        """Train on the output of `interactions` and save the model to a new directory."""
        user_products.select(*_USER_PRODUCT_KEYS).write.parquet(f"{model_path}/touched")
        products = materialize(_compute_product_stats(user_products), "products")
        ranking_group = F.explode(
            F.array_compact(F.array(F.lit(_GLOBAL_GROUP), "home"))
        ).alias("shelf")

        by_popularity = [F.desc("users"), F.asc("product_id")]
        ranked = with_row_number(
            products.select("*", ranking_group), ["shelf"], by_popularity
        )
        ranked.write.parquet(f"{model_path}/shelves")
        with_category = lookup(
            user_products.select(*_USER_PRODUCT_KEYS),
            products.select("product_id", "home"),
            ["product_id"],
        )
        user_groups = with_category.select("user_id", ranking_group).groupBy(
            "user_id", "shelf"
        )
        user_groups.agg(F.count("*").alias("products")).write.parquet(
            f"{model_path}/tastes"
        )
        return cls.load(user_products.sparkSession, model_path)

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> Self:
        return cls(
            *[spark.read.parquet(f"{model_path}/{table.name}") for table in fields(cls)]
        )

    def by_popularity(self) -> Self:
        """Return a baseline that ignores affinities and ranks unseen products by popularity."""
        return replace(self, tastes=self.tastes.filter(F.col("shelf") == _GLOBAL_GROUP))

    def recommend(
        self, top_n: int = NUM_RECOMMENDATIONS, prior_weight: float = PRIOR_PRODUCTS
    ) -> DataFrame:
        """Return up to `top_n` unseen products per user, with their rank (`place`) and `score`.

        For each user, scores are proportional to the probability of picking the product next.
        """
        # A user has seen at most `products` items in a group, so these ranks yield enough candidates.
        candidate_ranks = _explode_ranks(self.tastes, F.col("products") + top_n)
        candidates = lookup(candidate_ranks, self.shelves, ["shelf", "place"], "inner")
        affinity_score = F.when(
            F.col("shelf") == F.col("home"), F.col("products") * F.col("home_share")
        )
        score = F.zeroifnull(affinity_score) + prior_weight * F.col("shop_share")
        scored = candidates.groupBy(*_USER_PRODUCT_KEYS).agg(
            F.max(score).alias("score")
        )
        unseen = scored.join(self.touched, _USER_PRODUCT_KEYS, "left_anti")
        top_products = top_per_group(
            unseen, ["user_id"], [F.desc("score"), "product_id"], top_n
        )
        return top_products.select("user_id", "place", "product_id", "score")

    def judge(
        self,
        recommendations: DataFrame,
        holdout: DataFrame,
        top_n: int = NUM_RECOMMENDATIONS,
    ) -> HitMetrics:
        """Evaluate `recommendations` and the popularity baseline on pairs first seen after training."""
        known_users = self.by_popularity().tastes.select("user_id")
        known_products = self.shelves.filter(F.col("shelf") == _GLOBAL_GROUP).select(
            "product_id"
        )
        eligible_pairs = lookup(holdout, known_products, ["product_id"], "left_semi")
        eligible_users = (
            eligible_pairs.select("user_id")
            .distinct()
            .join(known_users, "user_id", "left_semi")
        )

        def count_hits(recommended: DataFrame) -> int:
            return (
                recommended.join(holdout, _USER_PRODUCT_KEYS, "left_semi")
                .select("user_id")
                .distinct()
                .count()
            )

        return HitMetrics(
            eligible_users.count(),
            count_hits(recommendations),
            count_hits(self.by_popularity().recommend(top_n)),
        )


def interactions(events: DataFrame) -> DataFrame:
    """Return one row per user-product pair, with the time and category of its first interaction."""
    first_interaction = F.min(
        F.struct(F.col("event_timestamp").alias("first_at"), "category")
    )
    funnel_events = events.filter(
        all_not_null(*_USER_PRODUCT_KEYS) & is_type(*FUNNEL_STEPS)
    )
    return (
        funnel_events.groupBy(*_USER_PRODUCT_KEYS)
        .agg(first_interaction.alias("first"))
        .select(*_USER_PRODUCT_KEYS, "first.*")
    )


def publish_recommendations(
    events: DataFrame,
    model_path: str,
    output_path: str,
    holdout_period: timedelta = WEEK,
) -> DataFrame:
    """Train on all but the last `holdout_period`, then overwrite and return the recommendations.

    The model is saved to `model_path` with its holdout hit metrics in `quality.json`.
    """
    spark = events.sparkSession
    is_holdout = F.col("first_at") > latest_time(events) - F.lit(holdout_period)
    user_products = materialize(
        interactions(events).withColumn("is_later", is_holdout), "interactions"
    )
    model = Recommender.train(user_products.filter("NOT is_later"), model_path)
    recommendations = model.recommend()
    table = BatchTable(spark, output_path, recommendations.schema.toNullable())
    table.replace(recommendations)

    metrics = model.judge(table.read(), user_products.filter("is_later"))
    log.info("held-out quality of %s: %s", model_path, metrics)
    files.create_text_atomically(
        spark, f"{model_path}/quality.json", json.dumps(asdict(metrics), indent=2)
    )
    return table.read()


def _compute_product_stats(user_products: DataFrame) -> DataFrame:
    """Compute each product's user count, primary category, and category and global user shares.

    The primary category (`home`) is the one most users first saw it in, or null if it has none.
    """
    category_counts = user_products.groupBy("product_id", "category").count()
    primary_category = F.max_by(
        "category", F.struct(F.isnotnull("category"), "count", "category")
    )
    products = category_counts.groupBy("product_id").agg(
        F.sum("count").alias("users"),
        F.concat(F.lit("category "), primary_category).alias("home"),
    )
    products = materialize(products, "product-users")
    category_totals = products.groupBy("home").agg(F.sum("users").alias("home_users"))
    return lookup(products, category_totals, ["home"]).select(
        *products.columns,
        (F.col("users") / F.col("home_users")).alias("home_share"),
        (F.col("users") / products.agg(F.sum("users")).scalar()).alias("shop_share"),
    )


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Emit a row per `place` from 1 to `max_rank`, in chunks to keep guest accounts' arrays small."""
    chunks = df.withColumn(
        "run", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_CHUNK)))
    )
    ranks = F.sequence("run", F.least(F.col("run") + (_RANKS_PER_CHUNK - 1), max_rank))
    return chunks.withColumn("place", F.explode(ranks)).drop("run")
