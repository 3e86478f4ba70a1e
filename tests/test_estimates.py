"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from eventlens.plans import dashboards, live
from eventlens.plans.catalog import expand_shared_sql
from tests.comparison import fetch_sql_rows

EXACT_REACH_SQL = """
SELECT category, grain, coalesce(period, min(event_date)), count(*), count(DISTINCT user_id)
FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
             unnest([event_date, week_start, NULL]) AS period
      FROM {{scored_events}} WHERE user_id IS NOT NULL AND category IS NOT NULL)
GROUP BY category, grain, period
"""
EXACT_ACTIVE_USERS_SQL = """
SELECT date_trunc('hour', event_timestamp), count(*),
       count(DISTINCT user_id), count(DISTINCT session_id)
FROM {{on_time_events}} GROUP BY ALL
"""
SORTED_AMOUNTS_SQL = """
SELECT event_date, list(total_price ORDER BY total_price)
FROM {{scored_events}} WHERE purchase AND total_price IS NOT NULL GROUP BY ALL
"""
ID_COUNTS_SQL = """
SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)
FROM (UNPIVOT (SELECT user_id, session_id, product_id FROM customer_events) ON COLUMNS(*))
GROUP BY name, value
"""


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def _assert_close_counts(
    estimated_df, tables_dir: str, sql: str, num_key_columns: int
) -> None:
    def index_by_key(rows):
        return {
            tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
        }

    actual = index_by_key(estimated_df.collect())
    expected = index_by_key(fetch_sql_rows(tables_dir, expand_shared_sql(sql)))
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in expected.items()
    }


def test_category_reach_is_within_five_percent(spark, tables):
    _assert_close_counts(
        dashboards.approx_category_reach(spark, tables), tables, EXACT_REACH_SQL, 4
    )


def test_active_users_are_within_five_percent(spark, tables):
    _assert_close_counts(
        live.stream_active_users(spark, tables), tables, EXACT_ACTIVE_USERS_SQL, 2
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, tables):
    amounts_by_date = dict(
        fetch_sql_rows(tables, expand_shared_sql(SORTED_AMOUNTS_SQL))
    )
    daily_rows = dashboards.approx_purchase_quantiles(spark, tables).collect()
    assert sorted(row.event_date for row in daily_rows) == sorted(amounts_by_date)
    for row in daily_rows:
        amounts, count = amounts_by_date[row.event_date], row.purchases
        assert (count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 1 + 0.005 * count for rank in ranks
            )


def test_heavy_hitters_are_ids_with_at_least_one_percent_of_rows(spark, tables):
    expected = [
        row for row in fetch_sql_rows(tables, ID_COUNTS_SQL) if row[2] * 100 >= row[3]
    ]
    actual = dashboards.approx_heavy_hitters(spark, tables).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
