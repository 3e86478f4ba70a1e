"""Current snapshots, change history and relationships of the versioned dimensions."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.rules import all_not_null
from eventlens.operators.components import component_leaders
from eventlens.operators.hierarchy import LOOP, resolve_ancestors
from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.joins import lookup
from eventlens.operators.ordered import KeyedOrder
from eventlens.operators.ranking import latest_by_key
from eventlens.workspace import materialize

# The latest `updated_at` wins, nulls rank lowest, and `version_id` (the load number) breaks ties.
VERSION_ORDER = ("updated_at", "version_id")

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def current(
    versions: DataFrame, key: str, *columns: str, for_join: bool = False
) -> DataFrame:
    """Return the latest version of each key, with the given `columns` (all by default)."""
    return latest_by_key(versions, [key], VERSION_ORDER, columns or None, for_join)


def join_latest_version(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    *columns: str,
    hot: HotKeys | None = None
) -> DataFrame:
    """Left join `columns` from the latest version of each key; unmatched rows get nulls."""
    return lookup(df, current(versions, key, *columns), [key], hot=hot)


def category_parents(categories: DataFrame) -> DataFrame:
    """Add each category's direct parent name, which is null for roots and unknown parents."""
    parents = categories.select(
        F.col("category_id").alias("parent_category_id"),
        F.col("category_name").alias("parent_category_name"),
    )
    joined = lookup(categories, parents, ["parent_category_id"])
    return joined.select(*categories.columns, "parent_category_name")


def product_catalogue(product_versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each product's current attributes with its category and parent category names."""
    attribute_cols = ["product_name", "category_id", "price", "brand"]
    products = current(product_versions, "product_id", *attribute_cols, for_join=True)
    hierarchy = category_parents(categories)
    joined = lookup(
        products,
        hierarchy,
        ["category_id"],
        hot=HotKeys(product_versions, ["category_id"]),
    )
    return joined.select(
        "product_id", "product_name", *hierarchy.columns, "price", "brand"
    )


def category_ancestry(categories: DataFrame) -> DataFrame:
    """Return each category's top ancestor, depth and id path, or nulls if its lineage has a cycle."""
    ancestors = resolve_ancestors(categories, "category_id", "parent_category_id")
    path_from_root = F.when(F.col("status") != LOOP, F.reverse("lineage"))
    return ancestors.select(
        "category_id",
        "status",
        path_from_root[0].alias("top_category_id"),
        (F.array_size(path_from_root) - 1).alias("depth"),
        F.array_join(path_from_root.cast("array<string>"), "/").alias("id_path"),
    )


def effective_prices(product_versions: DataFrame) -> DataFrame:
    """Return the effective price for each product and non-null `updated_at`."""
    valid_versions = product_versions.filter(all_not_null("product_id", "updated_at"))
    return valid_versions.groupBy("product_id", "updated_at").agg(
        F.max_by("price", "version_id").alias("price")
    )


def price_history(product_versions: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history; `valid_to` is exclusive, or null if current."""
    time_order = KeyedOrder.by_time(
        HotKeys(product_versions, ["product_id"]), "updated_at"
    )
    changes = (
        time_order.with_neighbours(
            effective_prices(product_versions), "updated_at", "price"
        )
        .filter("previous IS NULL OR previous.price IS DISTINCT FROM price")
        .drop("previous", "next")
    )
    return time_order.with_neighbours(changes, "updated_at", "price").selectExpr(
        "product_id",
        "updated_at AS valid_from",
        "next.updated_at AS valid_to",
        "price",
        "previous.price AS previous_price",
    )


def version_conflicts(
    user_versions: DataFrame, product_versions: DataFrame, session_versions: DataFrame
) -> DataFrame:
    """Find versions of an entity that share an `updated_at` but have conflicting attributes."""
    tables = {
        "dim_user": (user_versions, "user_id"),
        "dim_product": (product_versions, "product_id"),
        "dim_session": (session_versions, "session_id"),
    }
    versions = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [_normalize_versions(name, *table) for name, table in tables.items()],
    )
    # Few entities have tied versions, so filter to those before comparing attributes.
    entity_keys = ["entity_id", "dimension"]
    ties = (
        versions.groupBy(*entity_keys, "updated_at")
        .agg(F.expr("min(version_id) < max(version_id) AS tied"))
        .groupBy(*entity_keys)
        .agg(F.max("tied").alias("tied"), F.max("updated_at").alias("newest"))
        .filter("tied")
    )
    return (
        lookup(versions, materialize(ties, "tied-versions"), entity_keys, "inner")
        .groupBy("dimension", "entity_id", "updated_at")
        .agg(
            F.count_distinct("version_id").alias("versions"),
            F.count_distinct(F.struct(*tables)).alias("variants"),
            F.max("version_id").alias("winning_version_id"),
            F.expr("updated_at <=> max(newest) AS is_latest"),
        )
        .filter("variants > 1")
    )


def _normalize_versions(dimension: str, versions: DataFrame, key: str) -> DataFrame:
    """Project versions to a common schema, with attributes in a struct named after the dimension."""
    attributes = F.struct(
        *[name for name in versions.columns if name not in (key, *VERSION_ORDER)]
    )
    return versions.filter(all_not_null(key)).select(
        F.lit(dimension).alias("dimension"),
        F.col(key).alias("entity_id"),
        *VERSION_ORDER,
        attributes.alias(dimension),
    )


def linked_accounts(user_versions: DataFrame) -> DataFrame:
    """Group accounts that ever shared an email address into connected components.

    Addresses are trimmed and their ASCII letters lowercased. A group's id is its lowest user id.
    """
    accounts = user_versions.filter(all_not_null("user_id"))
    normalized_email = F.translate(F.trim("email"), _ASCII_UPPER, _ASCII_UPPER.lower())
    user_emails = accounts.select("user_id", normalized_email.alias("address")).filter(
        "address <> ''"
    )

    # Link each user of an address to one representative to avoid generating all pairs.
    shared_emails = (
        user_emails.groupBy("address")
        .agg(F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
        .filter("first_user < last_user")
    )
    edges = lookup(
        user_emails,
        materialize(shared_emails, "shared-addresses"),
        ["address"],
        "inner",
    )
    components = component_leaders(edges.select("user_id", "first_user")).toDF(
        "user_id", "group_id"
    )

    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = lookup(components, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("user_id", F.col("group_id"))
    )
    return (
        accounts.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
