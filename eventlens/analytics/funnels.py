"""Conversion funnel analysis for the ordered view, add-to-cart and purchase steps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.analytics.dimensions import current
from eventlens.functions.keys import sort_prefix
from eventlens.functions.rules import (
    ADD_TO_CART,
    PURCHASE,
    VIEW,
    is_type,
    all_not_null,
    time_of,
)
from eventlens.functions.time import date_of, floor_time
from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.ordered import TIME_SLICE

STEP_TIMES = ("viewed_at", "carted_at", "purchased_at")


def funnel_progress(
    events: DataFrame, keys: Sequence[str], flag: Column | None = None
) -> DataFrame:
    """Return the timestamp of each funnel step for each non-null key.

    The steps are the first view, the first add-to-cart after it and the first purchase after that.
    Also returns `last_purchase_at` and `flagged`, which is true if any event matches `flag`.
    """
    keyed_events = events.filter(all_not_null(*keys))
    steps = keyed_events.select(
        *keys,
        "event_timestamp",
        time_of(VIEW).alias("view"),
        time_of(ADD_TO_CART).alias("cart"),
        time_of(PURCHASE).alias("purchase"),
        (F.lit(False) if flag is None else flag).alias("flagged"),
    )
    num_splits = HotKeys(keyed_events, keys).pieces
    if num_splits is not None:
        reduced_steps = _reduce_hot_key_steps(steps.filter(num_splits > 1), keys)
        steps = (
            steps.filter(num_splits == 1)
            .drop("event_timestamp")
            .unionByName(reduced_steps)
        )
    return _compute_step_times(steps, keys)


def _compute_step_times(
    steps: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    key_window = Window.partitionBy(F.col("_lead"), *keys)
    return (
        steps.repartition(*keys)
        .withColumn("_lead", sort_prefix(*keys))
        .withColumn("viewed_at", F.min("view").over(key_window))
        .withColumn("carted_at", _first_after("cart", "viewed_at").over(key_window))
        .groupBy(*keys)
        .agg(
            F.min("viewed_at").alias("viewed_at"),
            F.min("carted_at").alias("carted_at"),
            _first_after("purchase", "carted_at").alias("purchased_at"),
            F.max("purchase").alias("last_purchase_at"),
            F.max("flagged").alias("flagged"),
            *extra_aggs,
        )
    )


def _reduce_hot_key_steps(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate each time slice of a hot key to the four rows that can affect its funnel.

    The relevant events in a slice depend only on the step reached before it: none (the slice's own
    view, cart and purchase), view (its first cart and the purchase after that), or cart (its first
    purchase). The fourth row preserves the last purchase.
    """
    slice_keys = [*keys, "slice"]
    distinct_steps = (
        steps.withColumn("slice", floor_time("event_timestamp", TIME_SLICE))
        .groupBy(*slice_keys, "cart", "purchase")
        .agg(F.min("view").alias("view"), F.max("flagged").alias("flagged"))
        .withColumn("first_cart", F.min("cart").over(Window.partitionBy(*slice_keys)))
    )
    slices = _compute_step_times(
        distinct_steps,
        slice_keys,
        F.min("cart").alias("first_cart"),
        _first_after("purchase", "first_cart").alias("after_first_cart"),
        F.min("purchase").alias("first_purchase"),
    )
    return slices.selectExpr(
        *keys,
        "flagged",
        """stack(4,
            viewed_at, carted_at, purchased_at,
            NULL, first_cart, after_first_cart,
            NULL, NULL, first_purchase,
            NULL, NULL, last_purchase_at
        ) AS (view, cart, purchase)""",
    )


def _first_after(time_col: str, after_col: str) -> Column:
    return F.min(F.expr(f"IF({time_col} > {after_col}, {time_col}, NULL)"))


def funnel_steps(events: DataFrame) -> DataFrame:
    """Return each session's funnel step timestamps and the number of steps reached."""
    steps_reached = F.size(F.array_compact(F.array(*STEP_TIMES)))
    progress = funnel_progress(events, ["session_id"])
    return progress.select(
        "session_id", *STEP_TIMES, steps_reached.alias("steps_reached")
    )


def _step_counts() -> list[Column]:
    return [
        F.count(time_col).alias(time_col.removesuffix("_at")) for time_col in STEP_TIMES
    ]


def funnel_dropoff(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each step and drop off after it, by date of first view."""
    entered_sessions = funnel_steps(events).filter(all_not_null("viewed_at"))
    daily = entered_sessions.groupBy(date_of("viewed_at").alias("entry_date")).agg(
        *_step_counts()
    )
    steps = daily.selectExpr(
        "entry_date",
        f"""stack(3,
            1, '{VIEW}', viewed, viewed - carted,
            2, '{ADD_TO_CART}', carted, carted - purchased,
            3, '{PURCHASE}', purchased, NULL
        ) AS (step, step_name, reached, lost)""",
    )
    return steps.withColumn("dropoff_rate", F.try_divide("lost", "reached"))


def funnel_by_device_campaign(
    events: DataFrame, session_versions: DataFrame
) -> DataFrame:
    """Compute funnel counts and conversion rate by device type and campaign presence."""
    return (
        funnel_progress(events, ["session_id"], flag=all_not_null("campaign_code"))
        .filter(all_not_null("viewed_at"))
        .join(
            current(session_versions, "session_id", "device_type"), "session_id", "left"
        )
        .groupBy("device_type", F.col("flagged").alias("has_campaign"))
        .agg(*_step_counts())
        .withColumn("conversion_rate", F.expr("purchased / viewed"))
    )


def product_conversion(events: DataFrame) -> DataFrame:
    """Count each product's viewing sessions that cart it, buy it from the cart or buy directly."""
    funnel_events = events.filter(is_type(VIEW, ADD_TO_CART, PURCHASE))
    is_direct_purchase = F.expr("purchased_at IS NULL AND last_purchase_at > viewed_at")
    conversion_rate = F.expr(
        "(cart_buying_sessions + direct_buying_sessions) / viewing_sessions"
    )
    return (
        funnel_progress(funnel_events, ["session_id", "product_id"])
        .filter(all_not_null("viewed_at"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("viewing_sessions"),
            F.count("carted_at").alias("carting_sessions"),
            F.count("purchased_at").alias("cart_buying_sessions"),
            F.count_if(is_direct_purchase).alias("direct_buying_sessions"),
        )
        .withColumn("conversion_rate", conversion_rate)
    )
