"""Check every catalog query against its reference SQL on typical, edge-case and empty tables."""

from itertools import product

import pytest

from eventlens.plans.catalog import QUERIES, expected_sql
from tests.comparison import assert_matches_sql
from tests.side_by_side import start_cases

# Model predictions cannot be reproduced in SQL, so only the remaining columns are compared.
MODEL_OUTPUT_COLUMNS = (
    "cluster_id",
    "churn_probability",
    "at_risk",
    "purchase_probability",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, large_spark, small_tables, odd_tables, empty_tables):
    scenarios = {
        "typical": (spark, small_tables),
        "odd": (large_spark, odd_tables),
        "empty": (spark, empty_tables),
    }

    def check_query(scenario: str, query_name: str) -> None:
        session, tables_dir = scenarios[scenario]
        result_df = QUERIES[query_name](session, tables_dir)
        sql = expected_sql(query_name)
        if facts_sql := expected_sql(f"{query_name}_facts"):
            result_df = result_df.dropna().drop(*MODEL_OUTPUT_COLUMNS)
            sql = facts_sql
        if sql and scenario != "empty":
            assert_matches_sql(result_df, tables_dir, sql)
        else:
            # Queries without reference SQL have dedicated brute-force or round-trip tests.
            assert bool(result_df.collect()) == (scenario != "empty")

    yield from start_cases(request, check_query)


@pytest.mark.parametrize(
    "case", list(product(["typical", "odd", "empty"], QUERIES)), ids="-".join
)
def test_query(outcomes, case):
    outcomes[case].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
