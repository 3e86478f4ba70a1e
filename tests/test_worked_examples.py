"""Tests for quality checks, cohorts and delivery reports on small inputs with hand-computed results."""

from datetime import date

import pytest

from eventlens.analytics import activity, cohorts, delivery, quality, revenue, users
from tests.comparison import assert_same_rows
from tests.made_up_shop import START, at, make_event, create_df, make_record

MINUTES_PER_DAY = 24 * 60
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def events(spark):
    return lambda *rows: create_df(spark, list(rows), "customer_events")


def test_session_requires_opening_view_allowing_timestamp_ties(events):
    tied_events = [
        make_event(event_type, session_id="tied")
        for event_type in ("add_to_cart", "view")
    ]
    events_df = events(
        *tied_events,
        make_event("purchase", session_id="s"),
        make_event("view", 1, session_id="s")
    )
    assert_same_rows(
        quality.sessions_without_opening_view(events_df),
        [("s", START, "purchase", at(1))],
    )


def test_add_to_cart_requires_strictly_earlier_view_of_same_product(events):
    cart_events = [make_event("add_to_cart", 1)] * 2 + [make_event("add_to_cart", 2)]
    events_df = events(
        make_event("view", 1),
        *cart_events,
        make_event("add_to_cart", 2, product_id="p2")
    )
    violations_df = quality.carts_without_view(events_df).drop("session_id")
    assert_same_rows(violations_df, [("p1", at(1), 2, at(1)), ("p2", at(2), 1, None)])


def test_purchase_requires_product_in_cart_or_prior_view_if_cart_is_empty(events):
    purchases = [make_event("purchase", minute) for minute in (0, 2, 4)]
    events_df = events(
        make_event("view", 1), make_event("add_to_cart", 3, product_id="p2"), *purchases
    )
    violations_df = quality.purchases_outside_funnel(events_df).select(
        "event_timestamp", "reason"
    )
    assert_same_rows(violations_df, [(START, "not_viewed"), (at(4), "not_in_cart")])


def test_gaps_before_purchases_use_separate_thresholds(events):
    views = [make_event("view", minute) for minute in (0, 0, 1, 12)]
    events_df = events(*views, make_event("purchase", 17), make_event("purchase", 32))
    assert_same_rows(
        quality.session_gap_violations(events_df).drop("session_id"),
        [(6, 1, 1, 1, 900, False)],
    )


def test_event_with_multiple_field_violations_counts_as_one_invalid_event(events):
    events_df = events(
        make_event(),
        make_event("View", user_id=None),
        make_event("purchase"),
        make_event(quantity=1),
    )
    assert_same_rows(
        quality.daily_field_violations(events_df), [(MONDAY, 4, 1, 1, 1, 1, 3)]
    )


def test_unit_prices_are_validated_in_whole_cents(events):
    purchases = [
        (2, 19.996),
        (2, 19.99),
        (2, 1000.0),
        (1, 500.01),
        (6, 60.0),
        (None, 60.0),
    ]
    events_df = events(
        *[
            make_event("purchase", quantity=units, total_price=amount)
            for units, amount in purchases
        ]
    )
    assert_same_rows(
        quality.out_of_range_purchases(events_df).select("quantity", "reason"),
        [
            (2, "price_too_low"),
            (1, "price_too_high"),
            (6, "bad_quantity"),
            (None, "missing_value"),
        ],
    )


def test_null_campaign_counts_as_distinct_value(events):
    valid_event = make_event(user_id="u000002", session_id="session_000002_1000")
    events_df = events(
        make_event(),
        make_event(campaign_code="X"),
        make_event(user_id="u000002"),
        valid_event,
    )
    assert_same_rows(
        quality.sessions_with_mixed_keys(events_df),
        [("session_000001_1000", 3, 2, 2, 1)],
    )


def test_most_frequent_product_category_is_marked_as_main(events):
    category_events = [
        make_event(category=category) for category in ("Toys", "Toys", "Books", None)
    ]
    mixed_df = quality.products_with_mixed_categories(
        events(*category_events, make_event(product_id="p2"))
    )
    expected = [("Toys", 2, True), ("Books", 1, False)]
    assert_same_rows(mixed_df.select("category", "events", "is_main"), expected)


def test_retention_includes_days_with_no_returning_users(events):
    visits = [("a", 0), ("b", 0), ("a", 2), ("c", 1)]
    events_df = events(
        *[
            make_event(user_id=user, minutes=day * MINUTES_PER_DAY)
            for user, day in visits
        ]
    )
    monday_cohort = [
        (MONDAY, 0, 2, 2, 1.0),
        (MONDAY, 1, 2, 0, 0.0),
        (MONDAY, 2, 2, 1, 0.5),
    ]
    tuesday_cohort = [(TUESDAY, 0, 1, 1, 1.0), (TUESDAY, 1, 1, 0, 0.0)]
    assert_same_rows(
        cohorts.retention_cohorts(events_df), monday_cohort + tuesday_cohort
    )


def test_cohort_revenue_per_user_is_cumulative_across_weeks(events):
    purchases = [
        make_event("purchase", day * MINUTES_PER_DAY, total_price=amount)
        for day, amount in [(6, 10.0), (7, 30.0)]
    ]
    revenue_df = cohorts.cohort_revenue(events(make_event(user_id="b"), *purchases))
    assert_same_rows(
        revenue_df, [(MONDAY, 0, 2, 1, 10.0, 5.0), (MONDAY, 1, 2, 1, 30.0, 20.0)]
    )


def test_survival_curve_censors_active_users(events):
    visits = [("a", 0), ("b", 0), ("b", 2), ("c", 20), ("d", 10), ("d", 20)]
    events_df = events(
        *[
            make_event(user_id=user, minutes=day * MINUTES_PER_DAY)
            for user, day in visits
        ]
    )
    expected = [(0, 4, 1, 1, 0.75), (2, 2, 1, 0, 0.375), (10, 1, 0, 1, 0.375)]
    assert_same_rows(cohorts.survival_curve(events_df), expected)


def test_concurrent_sessions_includes_last_minute_of_session(events):
    session_minutes = [("a", 0), ("a", 70), ("b", 10), ("b", 20.1), ("c", 20.9)]
    events_df = events(
        *[
            make_event(session_id=session, minutes=minute)
            for session, minute in session_minutes
        ]
    )
    expected = [(START, 3, 3, at(20)), (at(60), 1, 1, at(60))]
    assert_same_rows(activity.concurrent_sessions(events_df), expected)


def test_delay_percentiles_are_not_interpolated(events):
    events_df = events(
        *[make_event(ingested_at=at(seconds=delay)) for delay in [*range(1, 20), 210]]
    )
    assert_same_rows(
        delivery.arrival_delays(events_df), [(MONDAY, 20, 20.0, 10, 19, 210, 210)]
    )


def test_partition_health_counts_offset_gaps_and_out_of_order_timestamps(spark):
    partition_0_rows = [
        make_record(0, "ab"),
        make_record(1, None),
        make_record(4, "c"),
        make_record(6, "", appended_at=START),
    ]
    records_df = create_df(
        spark, [*partition_0_rows, make_record(9, "d", partition_id=1)], "topic_log"
    )
    health_df = delivery.partition_health(records_df)
    assert_same_rows(
        health_df, [(0, 4, 3, 3, 2, 1, 180, 0.8), (1, 1, 1, 0, 0, 0, None, 0.2)]
    )


def test_demand_at_price_change_is_attributed_to_new_price(spark, events):
    versions = [
        {
            "version_id": minute,
            "product_id": "p1",
            "price": price,
            "updated_at": at(minute),
        }
        for minute, price in [(1, 20.0), (10, 15.0)]
    ]
    events_df = events(
        make_event("view", 0),
        make_event("view", 9),
        make_event("purchase", 10, quantity=3),
    )
    demand_df = revenue.price_period_demand(
        events_df, create_df(spark, versions, "dim_product")
    )
    metrics_df = demand_df.select(
        "price", "views", "purchases", "units", "purchases_per_view"
    )
    assert_same_rows(metrics_df, [(20.0, 1, 0, 0, 0.0), (15.0, 0, 1, 3, None)])


def test_top_buyer_migrates_to_at_risk_when_new_buyers_are_more_recent(events):
    purchases = [("a", 0), ("b", 1), ("b", 1), ("c", 9), ("d", 10), ("e", 11)]
    rows = [
        make_event("purchase", day * MINUTES_PER_DAY, user_id=user, total_price=10.0)
        for user, day in purchases
    ]
    assert_same_rows(
        users.segment_migration(events(*rows)).drop("share"),
        [
            ("dormant", "dormant", 1),
            ("promising", "at_risk", 1),
            ("new", "promising", 3),
        ],
    )
