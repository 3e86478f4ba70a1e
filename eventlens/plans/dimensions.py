"""Queries on the user, product, session and category dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.analytics import dimensions
from eventlens.jobs.current_users import CurrentUsers
from eventlens.sources.tables import Shop
from eventlens.workspace import new_staging_path

_USER_LOADS = 3


def latest_user(spark: SparkSession, data: str) -> DataFrame:
    """Return the latest version of each user."""
    return dimensions.current(Shop(spark, data).user_versions, "user_id")


def latest_product(spark: SparkSession, data: str) -> DataFrame:
    """Return the latest version of each product."""
    return dimensions.current(Shop(spark, data).product_versions, "product_id")


def latest_session(spark: SparkSession, data: str) -> DataFrame:
    """Return the latest version of each session."""
    return dimensions.current(Shop(spark, data).session_versions, "session_id")


def current_user_merge(spark: SparkSession, data: str) -> DataFrame:
    """Build the current users table by upserting user versions in three incremental batches."""
    versions = Shop(spark, data).user_versions
    users = CurrentUsers(spark, new_staging_path(spark, "current-users"))
    min_id, max_id = (
        versions.agg(F.min("version_id"), F.max("version_id")).fillna(0).first()
    )
    batch_size = (max_id - min_id) // _USER_LOADS + 1
    for start in range(min_id, max_id + 1, batch_size):
        end = min(start + batch_size - 1, max_id)
        users.apply(
            versions.filter(F.col("version_id").between(start, end)), f"through_{end}"
        )
    return users.read()


def category_parent(spark: SparkSession, data: str) -> DataFrame:
    """Return each category with the name of its direct parent."""
    return dimensions.category_parents(Shop(spark, data).categories)


def product_enriched(spark: SparkSession, data: str) -> DataFrame:
    """Return the current product catalogue with category and parent category names."""
    shop = Shop(spark, data)
    return dimensions.product_catalogue(shop.product_versions, shop.categories)


def category_ancestry(spark: SparkSession, data: str) -> DataFrame:
    """Resolve each category's root, depth and path, flagging missing parents and cycles."""
    return dimensions.category_ancestry(Shop(spark, data).categories)


def product_price_history(spark: SparkSession, data: str) -> DataFrame:
    """Return each product's price history with validity intervals."""
    return dimensions.price_history(Shop(spark, data).product_versions)


def dimension_version_conflicts(spark: SparkSession, data: str) -> DataFrame:
    """Find dimension versions with the same update timestamp but conflicting values."""
    shop = Shop(spark, data)
    return dimensions.version_conflicts(
        shop.user_versions, shop.product_versions, shop.session_versions
    )


def linked_accounts(spark: SparkSession, data: str) -> DataFrame:
    """Group accounts linked by shared email addresses so that each person is counted once."""
    return dimensions.linked_accounts(Shop(spark, data).user_versions)
