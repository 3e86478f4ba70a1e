"""Test report edge cases against hand-computed expected results."""

from datetime import date, timedelta

import pytest

from eventlens.analytics import (
    campaigns,
    delivery,
    dimensions,
    enrichment,
    revenue,
    sessions,
)
from eventlens.analytics.funnels import funnel_steps
from tests.comparison import assert_same_rows
from tests.made_up_shop import START, at, make_event, create_df

MINUTES_PER_WEEK = 7 * 24 * 60


@pytest.fixture
def events(spark):
    return lambda *rows: create_df(spark, list(rows), "customer_events")


def test_session_totals_are_null_only_when_all_values_are_null(events):
    df = events(
        make_event("add_to_cart", session_id="cart only"),
        make_event("add_to_cart", session_id="with a view"),
        make_event("view", session_id="with a view"),
        make_event("add_to_cart", session_id=None, quantity=2, total_price=-1.5),
    )
    assert_same_rows(
        enrichment.session_totals(df),
        [("cart only", 1, None, None), ("with a view", 2, None, 0), (None, 1, -1.5, 2)],
    )


def test_funnel_steps_require_strictly_increasing_timestamps(events):
    df = events(
        make_event("view", 1), make_event("add_to_cart", 1), make_event("purchase", 2)
    )
    assert_same_rows(funnel_steps(df).drop("session_id"), [(at(1), None, None, 1)])


def test_sessionization_splits_visits_at_inactivity_gap(events):
    df = events(
        make_event(minutes=0),
        make_event(minutes=6.5, session_id="other"),
        make_event(minutes=13.5),
    )
    visits = sessions.sessionize_visits(df, gap=timedelta(minutes=7))
    expected = [(1, START, at(6.5), 2, 0, 2), (2, at(13.5), at(13.5), 1, 0, 1)]
    assert_same_rows(visits.drop("user_id"), expected)


def test_campaign_attribution_window_is_exactly_seven_days(events):
    df = events(
        make_event(campaign_code="B"),
        make_event(campaign_code="A"),
        make_event("purchase", MINUTES_PER_WEEK, total_price=1.0),
        make_event("purchase", MINUTES_PER_WEEK + 0.1, total_price=2.0),
    )
    assert_same_rows(
        campaigns.campaign_attribution(df), [("A", 1, 1, 1.0), (None, 1, 0, 2.0)]
    )


def test_revenue_rounds_half_up_despite_floating_point_error(spark, events):
    amounts = [0.7, 0.1, 0.005]
    assert amounts[0] + amounts[1] + amounts[2] < 0.805
    df = events(
        *[make_event("purchase", total_price=amount) for amount in amounts]
    ).coalesce(1)
    assert (
        revenue.top_products(df, create_df(spark, [], "dim_product")).first().revenue
        == 0.81
    )


def test_payment_method_lookup_compares_ids_as_strings(events):
    df = events(
        *[
            make_event("purchase", payment_method_id=key)
            for key in ("1", "01", "pm_x", None)
        ]
    )
    mix = revenue.payment_method_mix(df, names={1: "Card", "pm_x": "Voucher"})
    expected = [("Card", 0.25), ("Voucher", 0.25), ("Unknown", 0.5)]
    assert_same_rows(mix.select("payment_method", "purchase_share"), expected)


def test_reverted_price_starts_new_validity_period(spark):
    prices = [5.0, 5.0, None, 5.0]
    versions = [
        {
            "version_id": day,
            "product_id": "p1",
            "price": price,
            "updated_at": at(days=day),
        }
        for day, price in enumerate(prices)
    ]
    assert_same_rows(
        dimensions.price_history(create_df(spark, versions, "dim_product")).drop(
            "product_id"
        ),
        [
            (START, at(days=2), 5.0, None),
            (at(days=2), at(days=3), None, 5.0),
            (at(days=3), None, 5.0, None),
        ],
    )


def test_purchases_as_of_prices_every_duplicate_of_hot_key(large_spark):
    rows = [make_event("purchase", 10, quantity=2)] * 50 + [
        make_event("purchase", 0, quantity=1)
    ]
    versions = [
        {
            "version_id": minute,
            "product_id": "p1",
            "price": price,
            "updated_at": at(minute),
        }
        for minute, price in [(10, 5.0), (11, 7.0)]
    ]
    priced_df = enrichment.purchases_as_of(
        create_df(large_spark, rows, "customer_events"),
        create_df(large_spark, versions, "dim_product"),
    )
    prices = priced_df.select("price_then", "current_price", "expected_total")
    assert_same_rows(prices, [(5.0, 7.0, 10.0)] * 50 + [(None, 7.0, None)])


def test_same_second_purchases_collide_but_duplicates_do_not_count_as_lost(events):
    first = make_event("purchase", total_price=10.0)
    second = make_event("purchase", total_price=4.0, product_id="p2", ingested_at=at(5))
    collisions = delivery.point_collisions(events(first, first, second))
    assert_same_rows(collisions, [(date(2025, 3, 3), 3, 1, 1, 1, 10.0)])


def test_daily_run_misses_events_ingested_at_or_after_cutoff(events):
    df = events(
        make_event(), make_event("purchase", total_price=9.0, ingested_at=at(hours=26))
    )
    missed_df = delivery.missed_by_daily_run(df, wait_hours=[2, 3]).drop("event_date")
    assert_same_rows(missed_df, [(2, 2, 1, 9.0, 0.5), (3, 2, 0, 0.0, 0.0)])
