"""Compare the iterative graph and co-occurrence operators with brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.operators import cooccurrence
from eventlens.operators.absorption import success_chances
from eventlens.operators.components import component_leaders
from eventlens.operators.cooccurrence import find_frequent_pairs
from eventlens.operators.hierarchy import resolve_ancestors
from eventlens.plans.behaviour import product_conversion_chain
from tests.comparison import assert_same_rows
from tests.made_up_shop import create_df, generate_edge_case_rows

TRANSITION_SCHEMA = "state string, target string, success boolean"


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(3).sample(range(1_000), 120)
    chain = nodes[:40]
    star = nodes[40:110]
    cycle = nodes[110:]
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, cycle[0]]),
        *[(star[0], node) for node in star],
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        component_leaders(create_df(spark, edges * 2, "a int, b int")), expected
    )


def test_ancestor_traversal_stops_at_roots_missing_parents_and_cycles(spark):
    parents = {0: None, 50: 99, 60: 60, 70: 71, 71: 70, 72: 71}
    parents |= {node: node - 1 for node in range(1, 30)}
    ancestors_df = resolve_ancestors(
        create_df(spark, list(parents.items()), "id int, parent int"), "id", "parent"
    )
    actual = {row.id: (row.lineage, row.status) for row in ancestors_df.collect()}
    assert actual == {
        **{node: (list(range(node, -1, -1)), "rooted") for node in range(30)},
        50: ([50], "orphaned"),
        60: ([60], "loop"),
        70: ([70, 71], "loop"),
        71: ([71, 70], "loop"),
        72: ([72, 71, 70], "loop"),
    }


def test_frequent_pairs_are_exact_with_oversized_baskets(spark):
    rng = random.Random(5)
    baskets = [range(900), range(600, 1_000), range(880, 1_200), range(3), range(3)]
    baskets += [
        sorted(rng.sample(range(870, 910), rng.randint(1, 6))) for _ in range(60)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = {
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    }
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = find_frequent_pairs(
        create_df(spark, basket_items, "basket int, item int")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_pairs_from_large_overlapping_baskets_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    basket_items_df = session.range(6_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    pairs_df = cooccurrence._basket_pairs(
        cooccurrence._exclude_largest_basket(basket_items_df)
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000 * 2_999 // 2
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


def _solve_linear_system(matrix: np.ndarray) -> np.ndarray:
    """Solve a diagonally dominant system whose last column is the right-hand side."""
    for pivot in range(len(matrix)):
        pivot_row = matrix[pivot] / matrix[pivot, pivot]
        nonzero_rows = np.flatnonzero(matrix[:, pivot])
        matrix[nonzero_rows] -= np.outer(matrix[nonzero_rows, pivot], pivot_row)
        matrix[pivot] = pivot_row
    return matrix[:, -1]


def _assert_matches_exact_solution(actual_df, transitions: list[tuple]) -> None:
    visits = Counter(state for state, _, _ in transitions)
    state_index = {state: i for i, state in enumerate(visits)}
    coefficients = np.diag(np.array(list(visits.values()), dtype=float))
    successes = np.zeros(len(visits))
    for state, target, success in transitions:
        if target is None:
            successes[state_index[state]] += success
        else:
            coefficients[state_index[state], state_index[target]] -= 1
    expected = dict(
        zip(visits, _solve_linear_system(np.column_stack([coefficients, successes])))
    )
    rows = actual_df.collect()
    assert {state: count for state, count, _ in rows} == visits
    assert {state: probability for state, _, probability in rows} == pytest.approx(
        expected, rel=1e-4, abs=1e-12
    )


def _make_transitions(path: list[str], success: bool) -> list[tuple]:
    return [(state, target, success) for state, target in pairwise([*path, None])]


def test_absorption_probabilities_with_long_cyclic_walk(spark):
    rng = random.Random(9)
    transitions = _make_transitions(
        rng.choices("abc", k=5_000), True
    ) + _make_transitions(["dead", "end"], False)
    for _ in range(40):
        transitions += _make_transitions(
            rng.choices("cdefghij", k=3), rng.random() < 0.3
        )
    _assert_matches_exact_solution(
        success_chances(
            create_df(spark, transitions, TRANSITION_SCHEMA), tolerance=1e-4
        ),
        transitions,
    )


def test_absorption_probabilities_with_long_random_walks_and_cycle_over_many_states(
    spark,
):
    rng = random.Random(10)
    a_states, b_states, cycle_states = (
        [f"{prefix}{n}" for n in range(400)] for prefix in "abc"
    )
    transitions = _make_transitions(
        rng.choices(a_states, k=30_000), True
    ) + _make_transitions(a_states[:2], False)
    transitions += _make_transitions(
        rng.choices(b_states, k=30_000), False
    ) + _make_transitions(["b1", "a7"], True)
    transitions += _make_transitions(cycle_states * 75, True) + _make_transitions(
        cycle_states[:150], False
    )
    _assert_matches_exact_solution(
        success_chances(
            create_df(spark, transitions, TRANSITION_SCHEMA), tolerance=1e-4
        ),
        transitions,
    )


def test_product_chain_uses_views_before_first_purchase(large_spark, odd_tables):
    events = generate_edge_case_rows()["customer_events"]
    transitions = []
    for session_id in {row["session_id"] for row in events} - {None}:
        session_events = [row for row in events if row["session_id"] == session_id]
        purchase_times = [
            row["event_timestamp"]
            for row in session_events
            if row["event_type"] == "purchase"
        ]
        views = {
            (row["event_timestamp"], row["product_id"])
            for row in session_events
            if row["event_type"] == "view" and row["product_id"] is not None
        }
        path = [
            product_id
            for viewed_at, product_id in sorted(views)
            if all(viewed_at < ts for ts in purchase_times)
        ]
        transitions += _make_transitions(path, bool(purchase_times))
    _assert_matches_exact_solution(
        product_conversion_chain(large_spark, odd_tables), transitions
    )
