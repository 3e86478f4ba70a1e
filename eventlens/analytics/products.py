"""Product analytics: cart abandonment, time to purchase, co-occurrence and conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.analytics.dimensions import join_latest_version
from eventlens.functions.keys import sort_prefix
from eventlens.functions.rules import (
    ADD_TO_CART,
    PURCHASE,
    VIEW,
    is_type,
    all_not_null,
    time_of,
)
from eventlens.functions.time import HOUR, MICROSECOND, SECOND, periods_between
from eventlens.operators.absorption import success_chances
from eventlens.operators.cooccurrence import find_frequent_pairs
from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.joins import lookup
from eventlens.operators.ordered import KeyedOrder, as_of_join
from eventlens.operators.quantiles import exact_percentiles
from eventlens.workspace import materialize_if_large, materialize

USER_PRODUCT_KEY = ["user_id", "product_id"]


def purchase_times(events: DataFrame) -> DataFrame:
    """Return the distinct purchase timestamps per user and product as `purchased_at`."""
    purchases = events.filter(is_type(PURCHASE) & all_not_null(*USER_PRODUCT_KEY))
    return purchases.selectExpr(
        *USER_PRODUCT_KEY, "event_timestamp AS purchased_at"
    ).distinct()


def abandoned_carts(events: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Return abandoned cart items with their current price and next purchase time, if any."""
    cart_key = ["user_id", "session_id", "product_id"]
    df = events.filter(all_not_null(*cart_key) & is_type(ADD_TO_CART, PURCHASE))
    df = materialize_if_large(
        df.select(*cart_key, "event_type", "event_timestamp"), events, "carts"
    )
    hot_pairs, hot_products = HotKeys.for_each(df, [USER_PRODUCT_KEY, ["product_id"]])
    abandoned = (
        df.groupBy(*cart_key)
        .agg(
            F.max(time_of(ADD_TO_CART)).alias("last_carted_at"),
            F.max(time_of(PURCHASE)).alias("last_bought_at"),
        )
        .filter("last_bought_at IS NULL OR last_bought_at < last_carted_at")
    )
    # The cart's own session has no later purchase, so the next one is from another session.
    recovery_start = F.col("last_carted_at") + F.lit(MICROSECOND)
    joined = as_of_join(
        abandoned,
        purchase_times(df),
        hot_pairs,
        recovery_start,
        "purchased_at",
        forward=True,
    )
    priced = join_latest_version(
        joined, product_versions, "product_id", "price", hot=hot_products
    )
    return priced.selectExpr(
        *cart_key, "last_carted_at", "purchased_at AS recovered_at", "price"
    )


def time_to_purchase(events: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of time to purchase per category.

    Time to purchase runs from a user's first view of a product to their next purchase of it.
    """
    keyed_events = events.filter(all_not_null(*USER_PRODUCT_KEY))
    first_views = (
        keyed_events.filter(is_type(VIEW))
        .groupBy(*USER_PRODUCT_KEY)
        .agg(F.min("event_timestamp").alias("viewed_at"))
    )
    purchases = keyed_events.filter(is_type(PURCHASE)).select(
        *USER_PRODUCT_KEY, "event_timestamp"
    )
    lags = (
        lookup(purchases, first_views, USER_PRODUCT_KEY, "inner")
        .filter("event_timestamp > viewed_at")
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            F.min(periods_between("viewed_at", "event_timestamp", SECOND)).alias("wait")
        )
    )
    hot_products = HotKeys(purchases, ["product_id"])
    lags = join_latest_version(
        lags, product_versions, "product_id", "category_id", hot=hot_products
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    summary = exact_percentiles(
        lags, ["category_id"], "wait", percentiles, HOUR / SECOND
    )
    return summary.withColumnsRenamed({"count": "conversions", "mean": "mean_seconds"})


def products_carted_together(events: DataFrame) -> DataFrame:
    """Return product pairs carted or bought together in at least two sessions, with their lift."""
    items = events.filter(
        all_not_null("session_id", "product_id") & is_type(ADD_TO_CART, PURCHASE)
    )
    basket_items = materialize(
        items.selectExpr("session_id AS basket", "product_id AS item").distinct(),
        "baskets",
    )
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("baskets_both") / F.col("baskets_a") * basket_count / F.col("baskets_b")
    )
    pairs = find_frequent_pairs(basket_items).withColumn("lift", lift)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def product_conversion_chain(events: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Estimate the probability that browsing from each product page ends in a purchase.

    A session's views before its first purchase form a path from product to product that ends in
    success or exit. Together, the paths define an absorbing Markov chain. `tolerance` is the
    maximum relative error.
    """
    viewed_id = F.when(is_type(VIEW), F.col("product_id"))
    rows = events.filter(
        all_not_null("session_id") & (is_type(PURCHASE) | viewed_id.isNotNull())
    )
    rows = rows.select("session_id", "event_timestamp", viewed_id.alias("product_id"))
    hot_sessions = HotKeys(rows, ["session_id"])
    path_views = _views_with_first_purchase(rows, hot_sessions).filter(
        "purchased_at IS NULL OR event_timestamp < purchased_at"
    )
    ordering = KeyedOrder.by_time(hot_sessions, "event_timestamp")
    transitions = ordering.with_neighbours(
        path_views, "event_timestamp", "product_id"
    ).selectExpr(
        "product_id AS state",
        "next.product_id AS target",
        "purchased_at IS NOT NULL AS success",
    )
    return success_chances(transitions, tolerance).toDF(
        "product_id", "views", "purchase_probability"
    )


def _views_with_first_purchase(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Deduplicate views and add their session's first purchase time as `purchased_at`.

    Purchases in `rows` are identified by a null `product_id`.
    """
    is_view = all_not_null("product_id")
    first_purchase = F.min(F.when(~is_view, F.col("event_timestamp")))
    if hot.pieces is None:
        # Each session fits in one task, so this step and the downstream sort share one shuffle.
        window = Window.partitionBy(sort_prefix("session_id"), "session_id")
        deduplicated = rows.repartition("session_id").distinct()
        return deduplicated.withColumn(
            "purchased_at", first_purchase.over(window)
        ).filter(is_view)
    purchases = (
        rows.filter(~is_view)
        .groupBy("session_id")
        .agg(first_purchase.alias("purchased_at"))
    )
    return lookup(rows.filter(is_view).distinct(), purchases, ["session_id"], hot=hot)
