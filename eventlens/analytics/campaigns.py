"""Campaign revenue, discount cost and attribution reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.analytics.dimensions import join_latest_version
from eventlens.functions.rules import (
    CAMPAIGN_DISCOUNT,
    PURCHASE,
    is_type,
    all_not_null,
    purchase_count,
    purchase_revenue,
)
from eventlens.functions.time import WEEK, epoch_micros
from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.ordered import KeyedOrder


def campaign_rollup(events: DataFrame) -> DataFrame:
    """Roll up events, users and revenue by event type and campaign (level 0), type (1) and overall (2)."""
    group_cols = ["event_type", "campaign_code"]
    # Pre-aggregate by user so the rollup triples the aggregated rows instead of the raw events.
    per_user = events.groupBy(*group_cols, "user_id").agg(
        F.count("*").alias("events"), purchase_revenue().alias("revenue")
    )
    return (
        per_user.rollup(*group_cols)
        .agg(
            F.bit_count(F.grouping_id()).alias("rollup_level"),
            F.sum("events").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.sum("revenue").alias("revenue"),
        )
        .select("rollup_level", *group_cols, "events", "users", "revenue")
    )


def campaign_discount_cost(events: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Return each campaign's conversion rate, revenue and discount cost at list prices."""
    conversion = (
        events.groupBy("campaign_code", "session_id")
        .agg(purchase_count().alias("purchases"), purchase_revenue().alias("revenue"))
        .groupBy("campaign_code")
        .agg(
            F.count("session_id").alias("sessions"),
            F.expr("count(session_id) FILTER (WHERE purchases > 0) AS buying_sessions"),
            F.sum("revenue").alias("revenue"),
        )
    )
    purchases = events.filter(is_type(PURCHASE))
    units_sold = purchases.groupBy(
        F.col("campaign_code").alias("code"), "product_id"
    ).agg(F.sum("quantity").alias("units"))
    hot_products = HotKeys(purchases, ["product_id"])
    priced = join_latest_version(
        units_sold, product_versions, "product_id", "price", hot=hot_products
    )
    list_values = priced.groupBy("code").agg(F.expr("sum(units * price) AS list_value"))

    campaigns = conversion.join(
        list_values, F.expr("campaign_code <=> code"), "left"
    ).fillna(0)
    cost = F.when(
        all_not_null("campaign_code"), F.col("list_value") * CAMPAIGN_DISCOUNT
    ).otherwise(0)
    return campaigns.select(
        "campaign_code",
        "sessions",
        "buying_sessions",
        F.try_divide("buying_sessions", "sessions").alias("conversion_rate"),
        "revenue",
        "list_value",
        cost.alias("discount_cost"),
    )


def campaign_attribution(events: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Attribute each purchase to its own campaign, or else the user's last touch within `lookback`.

    Ties go to the lowest campaign code. Unattributed purchases are grouped under a null code.
    """
    relevant_events = events.filter(
        is_type(PURCHASE) | all_not_null("user_id", "campaign_code")
    )
    per_timestamp = relevant_events.groupBy(
        "user_id", "event_timestamp", "campaign_code"
    ).agg(purchase_count().alias("purchases"), purchase_revenue().alias("revenue"))
    # The minimum of this struct is the latest touch, with ties broken by the lowest campaign code.
    touch = F.struct(
        -epoch_micros("event_timestamp"), "campaign_code", "event_timestamp"
    )
    touches = per_timestamp.withColumn(
        "touch", F.when(all_not_null("user_id", "campaign_code"), touch)
    )
    time_order = KeyedOrder.by_time(
        HotKeys(relevant_events, ["user_id"]), "event_timestamp"
    )
    purchases = time_order.accumulate(touches, F.min, "touch").filter("purchases > 0")

    is_recent = F.col("touch.event_timestamp") >= F.col("event_timestamp") - F.lit(
        lookback
    )
    is_indirect = F.isnull("campaign_code") & is_recent
    attributed = purchases.withColumns(
        {
            "credit": F.coalesce(
                "campaign_code", F.when(is_recent, F.col("touch.campaign_code"))
            ),
            "indirect_purchases": F.when(is_indirect, F.col("purchases")).otherwise(0),
        }
    )
    return attributed.groupBy(F.col("credit").alias("campaign_code")).agg(
        *[
            F.sum(name).alias(name)
            for name in ("purchases", "indirect_purchases", "revenue")
        ]
    )
