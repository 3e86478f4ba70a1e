"""Data quality checks that validate stored events against the shop's business rules."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import sort_prefix
from eventlens.functions.messages import PURCHASE_MEMBERS
from eventlens.functions.rules import (
    ADD_TO_CART,
    FUNNEL_STEPS,
    PURCHASE,
    VIEW,
    event_date,
    is_type,
    all_not_null,
    purchase_count,
    time_of,
)
from eventlens.functions.time import SECOND, to_micros, micros_between
from eventlens.operators.calendar import event_dates, filter_by_dates
from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.joins import lookup
from eventlens.operators.ordered import KeyedOrder
from eventlens.sources.tables import Shop
from eventlens.workspace import materialize

# Expected ranges (inclusive) for purchase quantity, unit price and the gap in seconds between
# consecutive events in a session. Gaps are longer before a purchase.
QUANTITY_RANGE = (1, 5)
UNIT_PRICE_RANGE = (10, 500)
GAP_SECONDS = (60, 600)
PURCHASE_GAP_SECONDS = (360, 900)

# A session id embeds the numeric part of its user's id.
USER_ID_PATTERN = r"\Au(\d{6,})\z"
SESSION_ID_PATTERN = r"\Asession_(\d{6,})_\d{4,}\z"

_PRODUCT_SESSION_KEY = ["product_id", "session_id"]
_EVENT_TIME_KEY = ["session_id", "product_id", "event_timestamp"]


def sessions_without_opening_view(events: DataFrame) -> DataFrame:
    """Find sessions with no view at their first timestamp, a sign of missing or misdated events."""
    sort_key = F.struct("event_timestamp", F.isnull("event_type"), "event_type")
    return (
        events.filter(all_not_null("session_id"))
        .groupBy(sort_prefix("session_id"), "session_id")
        .agg(
            F.min(sort_key).alias("opening"),
            F.min(time_of(VIEW)).alias("first_view_at"),
        )
        .selectExpr(
            "session_id",
            "opening.event_timestamp AS first_event_at",
            "opening.event_type AS first_event_type",
            "first_view_at",
        )
        .filter("first_view_at IS DISTINCT FROM first_event_at")
    )


def carts_without_view(events: DataFrame) -> DataFrame:
    """Find add-to-cart events with no strictly earlier view of the product in the same session."""
    carts = events.filter(all_not_null(*_PRODUCT_SESSION_KEY) & is_type(ADD_TO_CART))
    views = (
        events.filter(is_type(VIEW))
        .groupBy(*_PRODUCT_SESSION_KEY)
        .agg(F.min("event_timestamp").alias("first_view_at"))
    )
    joined = lookup(
        _count_bad_rows(carts),
        views,
        _PRODUCT_SESSION_KEY,
        hot=HotKeys(carts, _PRODUCT_SESSION_KEY),
    )
    violations = joined.filter(~_is_before_event("first_view_at"))
    return violations.select(*_EVENT_TIME_KEY, "bad_rows", "first_view_at")


def purchases_outside_funnel(events: DataFrame) -> DataFrame:
    """Find purchases that do not follow a valid funnel path within their session.

    A purchase is valid if the product was carted earlier, or if it was viewed earlier and the cart
    is still empty.
    """
    purchases = events.filter(all_not_null(*_PRODUCT_SESSION_KEY) & is_type(PURCHASE))
    hot_pairs, hot_sessions = HotKeys.for_each(
        purchases, [_PRODUCT_SESSION_KEY, ["session_id"]]
    )
    browse_events = events.filter(
        all_not_null(*_PRODUCT_SESSION_KEY) & is_type(VIEW, ADD_TO_CART)
    )
    step_times = browse_events.groupBy(*_PRODUCT_SESSION_KEY).agg(
        F.min(time_of(VIEW)).alias("viewed_at"),
        F.min(time_of(ADD_TO_CART)).alias("carted_at"),
    )
    first_carts = (
        browse_events.filter(is_type(ADD_TO_CART))
        .groupBy("session_id")
        .agg(F.min("event_timestamp").alias("cart_opened_at"))
    )
    joined = lookup(
        _count_bad_rows(purchases), step_times, _PRODUCT_SESSION_KEY, hot=hot_pairs
    )
    joined = lookup(joined, first_carts, ["session_id"], hot=hot_sessions)
    reason = (
        F.when(_is_before_event("carted_at"), None)
        .when(_is_before_event("cart_opened_at"), "not_in_cart")
        .when(~_is_before_event("viewed_at"), "not_viewed")
    )
    joined = joined.select(*_EVENT_TIME_KEY, reason.alias("reason"), "bad_rows")
    return joined.filter(all_not_null("reason"))


def _count_bad_rows(events: DataFrame) -> DataFrame:
    return events.groupBy(*_EVENT_TIME_KEY).agg(F.count("*").alias("bad_rows"))


def _is_before_event(time_col: str) -> Column:
    return F.expr(f"({time_col} < event_timestamp) IS TRUE")


def session_gap_violations(events: DataFrame) -> DataFrame:
    """Count each session's duplicate timestamps and event gaps that are too short or too long."""
    session_events = events.filter(all_not_null("session_id"))
    timestamp_counts = session_events.groupBy("session_id", "event_timestamp").agg(
        F.count("*").alias("events"), (purchase_count() > 0).alias("buys")
    )
    ordering = KeyedOrder.by_time(
        HotKeys(session_events, ["session_id"]), "event_timestamp"
    )
    gaps = ordering.with_neighbours(timestamp_counts, "event_timestamp").withColumn(
        "gap",
        micros_between("previous.event_timestamp", "event_timestamp")
        / to_micros(SECOND),
    )
    min_gap, max_gap = (
        F.when(F.col("buys"), purchase_bound).otherwise(default_bound)
        for purchase_bound, default_bound in zip(PURCHASE_GAP_SECONDS, GAP_SECONDS)
    )
    return (
        gaps.groupBy("session_id")
        .agg(
            F.sum("events").alias("events"),
            (F.sum("events") - F.count("*")).alias("tied_rows"),
            F.count_if(F.col("gap") < min_gap).alias("short_gaps"),
            F.count_if(F.col("gap") > max_gap).alias("long_gaps"),
            F.floor(F.max("gap")).alias("max_gap_seconds"),
        )
        .withColumn("is_valid", F.expr("tied_rows + short_gaps + long_gaps = 0"))
    )


def daily_field_violations(events: DataFrame) -> DataFrame:
    """Count daily events with null ids, unknown types, or missing or unexpected purchase fields."""
    is_purchase = F.col("event_type").eqNullSafe(PURCHASE)
    has_purchase_field = F.greatest(*[all_not_null(name) for name in PURCHASE_MEMBERS])
    violations = {
        "missing_ids": ~all_not_null("user_id", "session_id", "product_id"),
        "unknown_types": F.isnull("event_type") | ~is_type(*FUNNEL_STEPS),
        "incomplete_purchases": is_purchase & ~all_not_null(*PURCHASE_MEMBERS),
        "stray_fields": ~is_purchase & has_purchase_field,
    }
    return events.groupBy(event_date()).agg(
        F.count("*").alias("events"),
        *[F.count_if(condition).alias(name) for name, condition in violations.items()],
        F.count_if(F.greatest(*violations.values())).alias("bad_events"),
    )


def out_of_range_purchases(events: DataFrame) -> DataFrame:
    """Find purchases whose quantity or unit price is missing or out of range, with the reason."""
    quantity = F.col("quantity").cast("long")
    amount = F.round("total_price", 2)
    min_price, max_price = UNIT_PRICE_RANGE
    reason = (
        F.when(~all_not_null("quantity", "total_price"), "missing_value")
        .when(~quantity.between(*QUANTITY_RANGE), "bad_quantity")
        .when(amount < quantity * min_price, "price_too_low")
        .when(amount > quantity * max_price, "price_too_high")
    )
    columns = [
        "user_id",
        "session_id",
        "product_id",
        "event_timestamp",
        "quantity",
        "total_price",
    ]
    checked_purchases = events.filter(is_type(PURCHASE)).select(
        *columns, reason.alias("reason")
    )
    return checked_purchases.filter(all_not_null("reason"))


def sessions_with_mixed_keys(events: DataFrame) -> DataFrame:
    """Find sessions with multiple users or campaigns, or an id that does not match the user id.

    Null counts as a distinct user or campaign.
    """
    user_digits = F.regexp_extract("user_id", USER_ID_PATTERN, 1)
    session_digits = F.regexp_extract("session_id", SESSION_ID_PATTERN, 1)
    ids_match = (user_digits != "") & (user_digits == session_digits)
    return (
        events.filter(all_not_null("session_id"))
        .groupBy("session_id", "user_id", "campaign_code")
        .count()
        .groupBy("session_id")
        .agg(
            F.sum("count").alias("events"),
            F.count_distinct(F.struct("user_id")).alias("users"),
            F.count_distinct(F.struct("campaign_code")).alias("campaigns"),
            F.sum(F.when(ids_match, 0).otherwise(F.col("count"))).alias("misfit_rows"),
        )
        .filter("users > 1 OR campaigns > 1 OR misfit_rows > 0")
    )


def products_with_mixed_categories(events: DataFrame) -> DataFrame:
    """List the categories of products with more than one; `is_main` marks the most frequent."""
    product_events = events.filter(all_not_null("product_id", "category"))
    product_categories = materialize(
        product_events.groupBy("product_id", "category").agg(
            F.count("*").alias("events"),
            F.min("event_timestamp").alias("first_seen_at"),
            F.max("event_timestamp").alias("last_seen_at"),
        ),
        "product-categories",
    )
    main_category = F.min(F.struct(-F.col("events"), "category"))["category"]
    multi_category_products = (
        product_categories.groupBy("product_id")
        .agg(main_category.alias("main_category"), F.count("*").alias("categories"))
        .filter("categories > 1")
    )
    joined = lookup(
        product_categories, multi_category_products, ["product_id"], "inner"
    )
    return joined.selectExpr(
        *product_categories.columns, "category = main_category AS is_main"
    )


def unmatched_keys(shop: Shop) -> DataFrame:
    """Find foreign keys with no dimension row, which silently produce nulls during enrichment."""
    events = shop.events
    users = shop.user_versions
    products = shop.product_versions
    categories = shop.categories
    foreign_keys = {
        "event_user": (events, "user_id", users, "user_id"),
        "event_session": (events, "session_id", shop.session_versions, "session_id"),
        "event_product": (events, "product_id", products, "product_id"),
        "user_region": (users, "region_id", shop.regions, "region_id"),
        "product_category": (products, "category_id", categories, "category_id"),
        "category_parent": (
            categories,
            "parent_category_id",
            categories,
            "category_id",
        ),
    }
    unmatched_dfs = [
        missing_ids(*fk).select(F.lit(name).alias("link"), "*")
        for name, fk in foreign_keys.items()
    ]
    return reduce(DataFrame.unionByName, unmatched_dfs)


def missing_ids(
    source: DataFrame, foreign_key: str, target: DataFrame, key: str
) -> DataFrame:
    """Return non-null `foreign_key` values with no matching `key` in `target`, with row counts."""
    counts = (
        source.filter(all_not_null(foreign_key))
        .groupBy(F.col(foreign_key).alias(key))
        .count()
    )
    unmatched = counts.join(target.select(key).distinct(), key, "left_anti")
    return unmatched.select(
        F.col(key).cast("string").alias("missing_id"),
        F.col("count").alias("referring_rows"),
    )


def reconcile(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Count matched, topic-only, store-only and duplicate events for each date in the topic."""
    event_key = ["user_id", "session_id", "product_id", "event_type", "event_timestamp"]
    published = materialize(published.select(*event_key), "published-events")
    stored = filter_by_dates(stored, event_dates(published)).select(*event_key)
    combined = published.withColumn("from_topic", F.lit(True)).unionByName(
        stored.withColumn("from_topic", F.lit(False))
    )
    event_counts = combined.groupBy(*event_key).agg(
        F.expr("count_if(from_topic) AS in_topic"),
        F.expr("count_if(NOT from_topic) AS in_store"),
    )
    return event_counts.groupBy(event_date()).agg(
        F.expr("count_if(in_topic > 0 AND in_store > 0) AS in_both"),
        F.expr("count_if(in_store = 0) AS topic_only"),
        F.expr("count_if(in_topic = 0) AS store_only"),
        F.expr("sum(greatest(in_topic - 1, 0)) AS topic_repeats"),
        F.expr("sum(greatest(in_store - 1, 0)) AS store_repeats"),
    )
