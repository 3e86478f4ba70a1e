"""Compute absorption (success) probabilities of a Markov chain built from observed transitions.

The probabilities solve a sparse linear system. Following the random walks would take one join per
transition, and a kiosk's walk can have millions. The system is instead solved with restarted GMRES
(Saad and Schultz, 1986), which takes one join per iteration and converges at a rate independent of
walk length. The stopping criterion is a proven bound: each probability's error is at most the
largest residual times the expected number of steps to absorption.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.joins import lookup, repeated_lookups
from eventlens.workspace import IterationState, materialize

_FIRST_CYCLE_STEPS = 24
# Restart once the residual shrinks by this factor; beyond it, rounding error degrades the estimate.
_CYCLE_RESIDUAL_REDUCTION = 1e-5
_ROUNDING_TOLERANCE = 1e-14
# States with a lower pass-through probability do not slow convergence, so they are not collapsed.
_MIN_CHAIN_PASSES = 0.1


def success_chances(observations: DataFrame, tolerance: float) -> DataFrame:
    """Return `visits` and success probability (`chance`) per `state`, within relative `tolerance`.

    `observations` has one row per transition, with columns `state`, `target` and `success`. A null
    target ends the walk, successfully if `success`. Every target must also occur as a state.
    Probabilities too small to prove the bound in double precision are as accurate as it allows.
    """
    is_terminal = F.isnull("target")
    # Terminal transitions are counted on the state's self-loop row.
    transition_counts = observations.groupBy(
        "state", F.coalesce("target", "state").alias("target")
    ).agg(
        F.count("target").alias("onward"),
        F.count_if(is_terminal).alias("endings"),
        F.count_if(is_terminal & F.col("success")).alias("successes"),
    )
    transition_counts = materialize(transition_counts, "moves")
    visits = transition_counts.groupBy("state").agg(
        F.expr("sum(onward + endings) AS visits")
    )
    transitions = _collapse_linear_chains(
        _compute_transition_probabilities(transition_counts)
    )

    with repeated_lookups(transitions.drop("win"), ["target"]) as join_targets:
        # With residuals of at most 1/2, estimated walk lengths are at least half the true values.
        for walk_lengths in _iter_approximations(
            transitions, join_targets, F.lit(1.0), 0.5
        ):
            if walk_lengths.filter("abs(residual) > 0.5").isEmpty():
                break
        walk_lengths = walk_lengths.selectExpr("state", "2 * value AS length")
        for probabilities in _iter_approximations(
            transitions, join_targets, F.sum("win"), 0
        ):
            if _has_converged(probabilities.join(walk_lengths, "state"), tolerance):
                break
    clamped = F.greatest(F.least("value", F.lit(1.0)), F.lit(0.0))
    return visits.join(probabilities, "state").select(
        "state", "visits", clamped.alias("chance")
    )


def _compute_transition_probabilities(transition_counts: DataFrame) -> DataFrame:
    """Normalise counts into probabilities of transition (`move`) and immediate success (`win`).

    Self-loops only delay absorption, so they get zero weight.
    """
    weights = transition_counts.withColumn(
        "onward", F.expr("IF(state = target, 0, onward)")
    )
    totals = weights.groupBy("state").agg(F.expr("sum(onward + endings) AS total"))
    return lookup(weights, totals, ["state"]).selectExpr(
        "state", "target", "onward / total AS move", "successes / total AS win"
    )


def _collapse_linear_chains(transitions: DataFrame) -> DataFrame:
    """Return equivalent transitions that bypass states with a single successor.

    A slide show forms a long cycle of such states, where a solver could only advance one state per
    join. Pointer jumping instead doubles the distance a transition covers on each iteration.
    """
    iteration_state = IterationState(transitions.sparkSession, "steps")
    successor = F.when(F.col("move") > 0, F.col("target"))
    while True:
        transitions = iteration_state.store(transitions)
        chain_states = (
            transitions.groupBy("state")
            .agg(F.min(successor), F.max(successor), F.sum("move"), F.sum("win"))
            .toDF("target", "exit", "other_exit", "passes", "wins")
            .filter(f"exit = other_exit AND passes > {_MIN_CHAIN_PASSES}")
        )
        joined = lookup(transitions, chain_states, ["target"])
        enters_chain = F.isnotnull("exit") & (F.col("move") > 0)
        if joined.filter(enters_chain).isEmpty():
            return transitions
        bypass_exprs = {
            "target": "exit",
            "move": "move * passes",
            "win": "win + move * wins",
        }
        updates = {
            name: F.when(enters_chain, F.expr(expr)).otherwise(F.col(name))
            for name, expr in bypass_exprs.items()
        }
        transitions = joined.withColumns(updates).select(*transitions.columns)


def _iter_approximations(
    transitions: DataFrame,
    join_targets: Callable[[DataFrame], DataFrame],
    reward: Column,
    abs_tolerance: float,
) -> Iterator[DataFrame]:
    """Yield successive GMRES solutions of value = reward + P x value, with each state's `residual`.

    P is the transition matrix. `join_targets` joins the transitions to a table of targets, and
    `reward` is an aggregate over a state's transitions. A restart cycle also ends once the residual
    norm is at most `abs_tolerance`. Only the latest solution remains readable.
    """
    iteration_state = IterationState(transitions.sparkSession, "chances")

    def apply_operator(states: DataFrame, vector: Column) -> DataFrame:
        """Store the states with the matrix-vector product (I - P) x vector as `image`."""
        states = states.withColumn("vector", vector)
        target_values = join_targets(states.selectExpr("state AS target", "vector"))
        product = target_values.groupBy("state").agg(
            F.expr("sum(move * vector) AS image")
        )
        joined = states.drop("image").join(product, "state")
        return iteration_state.store(
            joined.withColumn("image", F.expr("vector - image")).drop("vector")
        )

    states = transitions.groupBy("state").agg(reward.alias("reward"))
    states = iteration_state.store(
        states.selectExpr("*", "0D AS value", "reward AS residual")
    )
    max_steps = _FIRST_CYCLE_STEPS
    while True:
        yield states
        states = states.withColumn("images", F.array().cast("array<double>"))
        # Each vector combines the residual and earlier images linearly, so store only coefficients.
        coefficients = np.eye(max_steps + 1)
        for step in count():
            states = apply_operator(
                states, F.col("images")[step - 1] if step else F.col("residual")
            )
            initial_norm, image_norm, image_coeffs, residual_coeffs, remaining_norm = (
                _projections(states)
            )
            if (
                step == max_steps
                or remaining_norm
                <= max(initial_norm * _CYCLE_RESIDUAL_REDUCTION, abs_tolerance)
                or not image_norm
            ):
                break
            # Orthogonalise the image (Gram-Schmidt) and update its vector's coefficients to match.
            image = (
                F.col("image") - _linear_combination(F.col("images"), image_coeffs)
            ) / image_norm
            states = states.withColumn("images", F.array_append("images", image))
            coefficients[step] = (
                coefficients[step] - image_coeffs @ coefficients[:step]
            ) / image_norm
        if remaining_norm > initial_norm / 10:
            max_steps *= 2
        correction_coeffs = (residual_coeffs @ coefficients[:step, : step + 1]).tolist()
        correction = _linear_combination(
            F.array_prepend("images", F.col("residual")), correction_coeffs
        )
        updated_value = (F.col("value") + correction).alias("value")
        states = apply_operator(
            states.select("state", "reward", updated_value), F.col("value")
        )
        states = states.selectExpr(
            "state", "reward", "value", "reward - image AS residual"
        )


def _projections(states: DataFrame) -> tuple[float, float, list, list, float]:
    """Project `residual` and the new `image` onto the orthogonal basis in `images`.

    Returns the residual norm, the image norm, the projection coefficients of the image and of the
    residual, and the norm of the residual after subtracting its projection.
    """
    vectors = F.posexplode(F.concat("images", F.array("residual", "image"))).alias(
        "number", "axis"
    )
    sum_exprs = [
        F.expr(f"sum(axis * {name}) AS {name}")
        for name in ("axis", "image", "residual")
    ]
    dot_products = (
        states.select("image", "residual", vectors).groupBy("number").agg(*sum_exprs)
    )
    *basis, residual, image = sorted(dot_products.collect())
    image_coeffs = [row.image / (row.axis or 1) for row in basis]
    residual_coeffs = [row.residual / (row.axis or 1) for row in basis]
    remaining_sq_norm = max(
        0,
        residual.axis
        - math.fsum(c * row.residual for c, row in zip(residual_coeffs, basis)),
    )
    return (
        math.sqrt(residual.axis),
        math.sqrt(image.axis),
        image_coeffs,
        residual_coeffs,
        math.sqrt(remaining_sq_norm),
    )


def _linear_combination(vectors: Column, weights: list[float]) -> Column:
    weight_array = F.expr(f"array({', '.join(f'{weight!r}D' for weight in weights)})")
    terms = F.zip_with(
        vectors,
        weight_array.cast("array<double>"),
        lambda value, weight: value * weight,
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _has_converged(probabilities: DataFrame, tolerance: float) -> bool:
    max_residual, error_factor, max_value, unconverged_zeros = probabilities.selectExpr(
        "coalesce(max(abs(residual)), 0)",
        "coalesce(max(try_divide(length, abs(value))), 0)",
        "coalesce(max(value), 0)",
        "count_if(value = 0 AND residual <> 0)",
    ).first()
    within_tolerance = 2 * max_residual * error_factor <= tolerance
    # Zero probabilities are exact only once success stops propagating to new states.
    return not unconverged_zeros and (
        within_tolerance or max_residual <= _ROUNDING_TOLERANCE * max_value
    )
