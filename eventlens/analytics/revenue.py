"""Sales by product, brand, category, region and payment method."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.analytics.dimensions import current, price_history
from eventlens.analytics.enrichment import user_regions
from eventlens.functions.rules import (
    PAYMENT_METHODS,
    PURCHASE,
    VIEW,
    event_date,
    round_to_cents,
    is_type,
    payment_method,
    all_not_null,
    purchase_count,
    sum_or_zero,
)
from eventlens.functions.time import week_start
from eventlens.operators.hierarchy import resolve_ancestors
from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.joins import lookup
from eventlens.operators.ordered import as_of_join
from eventlens.operators.ranking import share_of_group, top_per_group
from eventlens.workspace import materialize


def sales_by(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the number of `purchases` and their `revenue` per key.

    Reports aggregate before joining dimensions, so a hot key is one row and cannot skew the join.
    """
    purchases = events.filter(is_type(PURCHASE))
    return purchases.groupBy(*keys).agg(
        F.count("*").alias("purchases"), sum_or_zero("total_price").alias("revenue")
    )


def top_products(
    events: DataFrame, product_versions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue with their current name and brand, breaking ties by id."""
    sales = (
        events.filter(is_type(PURCHASE) & all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("purchases"),
            sum_or_zero("quantity").alias("units"),
            F.count_distinct("user_id").alias("buyers"),
            round_to_cents(sum_or_zero("total_price")).alias("revenue"),
        )
    )
    top_sales = top_per_group(sales, [], [F.desc("revenue"), "product_id"], top_n)
    top_sales = materialize(top_sales, "top-products")
    top_product_versions = lookup(
        product_versions, top_sales, ["product_id"], "left_semi"
    )
    products = current(top_product_versions, "product_id", "product_name", "brand")
    return top_sales.join(products, "product_id", "left").select(
        "place", *products.columns, "purchases", "units", "buyers", "revenue"
    )


def category_top_brands(
    events: DataFrame, product_versions: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top brands by revenue per week and category, with their share of purchases."""
    keys = ["week_start", "category_id"]
    products = current(product_versions, "product_id", "category_id", "brand")
    brand_sales = (
        sales_by(
            events, week_start("event_timestamp").alias("week_start"), "product_id"
        )
        .join(products.filter(all_not_null("category_id", "brand")), "product_id")
        .groupBy(*keys, "brand")
        .agg(
            F.sum("purchases").alias("purchases"),
            round_to_cents(F.sum("revenue")).alias("revenue"),
        )
        .withColumn("purchase_share", share_of_group("purchases", keys))
    )
    top_brands = top_per_group(brand_sales, keys, [F.desc("revenue"), "brand"], top_n)
    return top_brands.select(
        *keys, "place", "brand", "purchases", "revenue", "purchase_share"
    )


def category_subtree_revenue(
    events: DataFrame, product_versions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each category's direct revenue and its total sales including all descendants."""
    direct_sales = (
        sales_by(events, "product_id")
        .join(current(product_versions, "product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    )
    sales_by_ancestor = (
        resolve_ancestors(categories, "category_id", "parent_category_id")
        .join(direct_sales, "category_id", "left")
        .selectExpr(
            "posexplode(lineage) AS (distance, category_id)", "purchases", "revenue"
        )
    )
    return sales_by_ancestor.groupBy("category_id").agg(
        F.count("*").alias("subtree_categories"),
        sum_or_zero(F.when(F.col("distance") == 0, F.col("revenue"))).alias(
            "own_revenue"
        ),
        sum_or_zero("purchases").alias("subtree_purchases"),
        sum_or_zero("revenue").alias("subtree_revenue"),
    )


def region_rollup(
    events: DataFrame, user_versions: DataFrame, regions: DataFrame
) -> DataFrame:
    """Roll up purchases, buyers and revenue by region.

    `rollup_level` is 0 for a city, 1 for a state, 2 for a country and 3 for the grand total.
    """
    region_cols = ["country", "state", "city"]
    return (
        sales_by(events, "user_id")
        .join(user_regions(user_versions, regions), "user_id", "left")
        .rollup(*region_cols)
        .agg(
            F.bit_count(F.grouping_id()).alias("rollup_level"),
            F.sum("purchases").alias("purchases"),
            F.count("user_id").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
        .select("rollup_level", *region_cols, "purchases", "buyers", "revenue")
    )


def payment_method_mix(
    events: DataFrame, names: Mapping[str, str] = PAYMENT_METHODS
) -> DataFrame:
    """Compute daily purchases, revenue and purchase share per payment method.

    `names` maps ids to payment method names.
    """
    sales = sales_by(
        events, event_date(), payment_method(names).alias("payment_method")
    )
    return sales.withColumn(
        "purchase_share", share_of_group("purchases", ["event_date"])
    )


def price_period_demand(events: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Aggregate views, purchases and units sold per product and price period."""
    keys = ["product_id", "valid_from"]
    metrics = ["views", "purchases", "units"]
    periods = materialize(price_history(product_versions), "price-periods")
    product_events = events.filter(all_not_null("product_id") & is_type(VIEW, PURCHASE))
    counts = product_events.groupBy("product_id", "event_timestamp").agg(
        F.count_if(is_type(VIEW)).alias("views"),
        purchase_count().alias("purchases"),
        F.sum(F.when(is_type(PURCHASE), F.col("quantity"))).alias("units"),
    )
    hot_products = HotKeys(product_events, ["product_id"])
    demand = (
        as_of_join(
            counts, periods.select(*keys), hot_products, "event_timestamp", "valid_from"
        )
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    return (
        periods.join(demand, keys, "left")
        .fillna(0, metrics)
        .withColumn("purchases_per_view", F.try_divide("purchases", "views"))
    )
