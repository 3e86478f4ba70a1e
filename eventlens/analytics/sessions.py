"""Summaries of reported sessions, gap-based sessionization and event transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.analytics.dimensions import current
from eventlens.functions.rules import (
    FUNNEL_STEPS,
    engagement_score,
    all_not_null,
    purchase_count,
    translate,
)
from eventlens.functions.time import (
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    periods_between,
)
from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.joins import lookup
from eventlens.operators.ordered import KeyedOrder
from eventlens.operators.ranking import share_of_group
from eventlens.workspace import materialize

VISIT_GAP = timedelta(minutes=30)


def session_summary(events: DataFrame, session_versions: DataFrame) -> DataFrame:
    """Summarize each session's user, device, duration, activity counts and engagement."""
    activity = (
        events.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
            F.count("*").alias("events"),
            F.count_distinct("product_id").alias("products"),
            purchase_count().alias("purchases"),
            F.sum(engagement_score()).alias("engagement"),
        )
    )
    sessions = current(session_versions, "session_id", "user_id", "device_type")
    return activity.join(sessions, "session_id", "left").select(
        *sessions.columns,
        "first_event_at",
        "last_event_at",
        periods_between("first_event_at", "last_event_at", SECOND).alias(
            "duration_seconds"
        ),
        "events",
        "products",
        "purchases",
        "engagement",
    )


def activity_spans(events: DataFrame, gap: timedelta, *extra_keys: str) -> DataFrame:
    """Aggregate each user's events into tumbling windows (`slot`) of length `gap`.

    A slot cannot contain a full `gap` of inactivity, so visits can be built from these spans. Even
    the most active user has only a few dozen slots per day.
    """
    return (
        events.filter(all_not_null("user_id"))
        .groupBy(
            "user_id", floor_time("event_timestamp", gap).alias("slot"), *extra_keys
        )
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.count("*").alias("events"),
            purchase_count().alias("purchases"),
        )
    )


def assign_visit_numbers(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add a per-user `visit_number` that increments after at least `gap` of inactivity."""
    window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    last_active_at = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.when(
        F.col("started_at") < last_active_at + F.lit(gap), 0
    ).otherwise(1)
    flagged_spans = spans.withColumn("opens", is_new_visit)
    return flagged_spans.withColumn("visit_number", F.sum("opens").over(window)).drop(
        "opens"
    )


def merge_spans(numbered_spans: DataFrame, *extra_aggs) -> DataFrame:
    """Aggregate numbered spans into one row per visit."""
    return numbered_spans.groupBy("user_id", "visit_number").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        *extra_aggs,
    )


def sessionize_visits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize each user's events into visits and count the distinct session ids in each.

    A new visit starts after at least `gap` of inactivity.
    """
    keys = ["user_id", "slot"]
    df = events.filter(all_not_null("user_id")).withColumn(
        "slot", floor_time("event_timestamp", gap)
    )
    hot_users, hot_slots = HotKeys.for_each(df, [["user_id"], keys])
    session_count = F.count_distinct("session_id").alias("reported_sessions")

    spans = activity_spans(df, gap, "session_id")
    if hot_users.pieces is None:
        return merge_spans(assign_visit_numbers(spans, gap), session_count)
    spans = materialize(spans, "slot-spans")
    is_hot_user = hot_users.pieces > 1
    visits = merge_spans(
        assign_visit_numbers(spans.filter(~is_hot_user), gap), session_count
    )
    # Hot users (shared accounts) have too many sessions to sort, so number slots and join back.
    hot_spans = spans.filter(is_hot_user)
    slots = hot_spans.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    )
    slot_visits = assign_visit_numbers(slots, gap).select(*keys, "visit_number")
    return visits.unionByName(
        merge_spans(
            lookup(hot_spans, slot_visits, keys, "inner", hot_slots), session_count
        )
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Aggregate transitions between event types within sessions, including `start` and `exit`.

    Timestamp ties are broken by funnel order. Non-funnel types sort last and are labelled `other`.
    """
    names = [*FUNNEL_STEPS, "other"]
    step_index = translate(
        "event_type", {name: names.index(name) for name in FUNNEL_STEPS}, 3
    )
    session_events = events.filter(all_not_null("session_id"))
    runs = session_events.groupBy(
        "session_id", "event_timestamp", step_index.alias("step")
    ).count()
    ordering = KeyedOrder.by_time(
        HotKeys(session_events, ["session_id"]), "event_timestamp"
    )
    gap_seconds = micros_between(
        "previous.event_timestamp", "event_timestamp"
    ) / to_micros(SECOND)
    run_transitions = (
        ordering.with_neighbours(runs, "event_timestamp", "step")
        .groupBy(
            translate("previous.step", dict(enumerate(names)), "start").alias("origin"),
            translate("step", dict(enumerate(names)), None).alias("name"),
        )
        .agg(
            F.count("*").alias("arrivals"),
            F.sum(gap_seconds).alias("seconds"),
            F.sum(F.col("count") - 1).alias("repeats"),
            F.count_if(F.isnull("next")).alias("exits"),
        )
    )
    # A run of n events with the same timestamp and step yields one incoming transition, n - 1
    # zero-duration self-transitions and, if it ends the session, an exit.
    transitions = run_transitions.selectExpr("""stack(3,
            origin, name, arrivals, seconds,
            name, name, repeats, 0D,
            name, 'exit', exits, NULL
        ) AS (from_step, to_step, moves, seconds)""")
    return (
        transitions.filter("moves > 0")
        .groupBy("from_step", "to_step")
        .agg(F.sum("moves").alias("transitions"), F.sum("seconds").alias("seconds"))
        .select(
            "from_step",
            "to_step",
            "transitions",
            share_of_group("transitions", ["from_step"]).alias("share"),
            F.expr("seconds / transitions AS mean_seconds"),
        )
    )
