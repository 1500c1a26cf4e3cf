"""Absorption probabilities for Markov chains with any number of states."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from salestally.operators.joins import salted_join
from salestally.session import checkpoint

HUB_STATES = 8
# Probabilities this small are lost to floating-point rounding.
NEGLIGIBLE_SHARE = 1e-20
# Convergence threshold for the largest residual. It is scaled up with the iteration count to allow for rounding error.
TOLERANCE = 5e-14
ANDERSON_DEPTH = 12


def compute_absorption_probabilities(
    transitions: DataFrame, target: str, num_hubs: int = HUB_STATES
) -> DataFrame:
    """Compute the probability (``odds``) that each ``state`` of a Markov chain eventually reaches ``target``.

    ``transitions`` has one row per ``state`` and ``next`` state, with its ``count``. States with no
    outgoing transitions are absorbing. The target must be absorbing, and every state must be able
    to reach an absorbing state.

    The highest-traffic states serve as hubs. First-passage probabilities are computed from each state
    to the hubs and the target, which bounds intermediate row counts by transitions times hubs. The
    hubs' small linear system is then solved on the driver and used to derive the result for all states.
    """
    # Self-loops delay absorption but do not affect its probability.
    outgoing = checkpoint(transitions.filter(~col("state").eqNullSafe(col("next"))))
    traffic = outgoing.groupBy("state").agg(F.sum("count").alias("traffic"))
    hubs = [
        state for state, _ in traffic.orderBy(desc("traffic"), "state").take(num_hubs)
    ]
    non_hubs = traffic.filter(~col("state").isin(hubs)).select(
        col("state").alias("next"), "traffic"
    )
    is_hub_or_target = col("next").isin(target, *hubs)
    # Absorbing states other than the target are equivalent, so collapse them to null.
    next_state = when(is_hub_or_target | isnotnull("traffic"), col("next")).alias(
        "next"
    )
    joined = salted_join(outgoing, non_hubs, ["next"], "left")
    is_indirect = ~is_hub_or_target & (col("share") > NEGLIGIBLE_SHARE)
    probs = _contract_chains(
        _to_transition_probabilities(
            joined.select("state", next_state, col("count").alias("share"))
        ),
        is_indirect,
    )
    first_passage = _solve_first_passage(
        probs.filter(is_hub_or_target), probs.filter(is_indirect)
    )

    hub_probs = _solve_hubs(
        first_passage.filter(col("state").isin(hubs)).collect(), hubs, target
    )
    next_prob = coalesce(
        *(when(col("next") == state, prob) for state, prob in hub_probs.items())
    )
    terms = first_passage.select(
        "state", (col("share") * next_prob).alias("odds")
    ).union(traffic.select("state", lit(0.0)))
    return terms.groupBy("state").agg(
        greatest(least(F.sum("odds"), lit(1.0)), lit(0.0)).alias("odds")
    )


def _to_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Drop self-loops and normalize ``share`` to the probability of moving from ``state`` to ``next``."""
    outgoing = transitions.filter(~col("state").eqNullSafe(col("next")))
    summed = outgoing.groupBy("state", "next").agg(F.sum("share").alias("share"))
    totals = outgoing.groupBy("state").agg(F.sum("share").alias("total"))
    return checkpoint(
        summed.join(totals, "state")
        .withColumn("share", col("share") / col("total"))
        .drop("total")
    )


def _compose_transitions(first_hop: DataFrame, second_hop: DataFrame) -> DataFrame:
    paths = first_hop.toDF("state", "via", "first_share").join(
        second_hop.toDF("via", "next", "share"), "via"
    )
    return paths.select(
        "state", "next", (col("first_share") * col("share")).alias("share")
    )


def _contract_chains(probs: DataFrame, is_indirect: Column) -> DataFrame:
    """Shorten chains geometrically by replacing each transition into a chain state with its outgoing transitions.

    A state with at most one indirect transition is always bypassed. Among states with two, as in a
    bidirectional chain, each iteration bypasses a pseudorandom subset of non-adjacent states.
    """
    for iteration in count():
        is_selected = (
            count_if(
                is_indirect
                & (F.hash("next", lit(iteration)) < F.hash("state", lit(iteration)))
            )
            == 0
        )
        is_in_chain = count_if(is_indirect) <= when(is_selected, 2).otherwise(1)
        chain_flags = probs.groupBy(col("state").alias("via")).agg(
            is_in_chain.alias("in_chain")
        )
        indirect = probs.filter(is_indirect).join(
            chain_flags, col("next") == col("via")
        )
        to_contract = indirect.filter("in_chain").select(*probs.columns)
        if to_contract.isEmpty():
            return probs
        unchanged = probs.filter(~is_indirect.eqNullSafe(True)).union(
            indirect.filter("NOT in_chain").select(*probs.columns)
        )
        probs = _to_transition_probabilities(
            unchanged.union(_compose_transitions(to_contract, probs)).filter(
                col("share") > NEGLIGIBLE_SHARE
            )
        )


def _solve_first_passage(direct: DataFrame, indirect: DataFrame) -> DataFrame:
    """Solve ``X = direct + indirect @ X`` for the first-passage probabilities by fixed-point iteration.

    Each iteration starts from the combination of recent results that minimizes the residual; see
    Anderson, "Iterative Procedures for Nonlinear Integral Equations" (1965). A nearly closed set of
    states then costs only a few extra iterations, rather than a number proportional to the walk length.
    """
    if indirect.isEmpty():
        return direct
    iterates, estimate, recent_iters = direct, col("share"), []
    for iteration in count():
        recent_iters = [*recent_iters[1 - ANDERSON_DEPTH :], iteration]
        history_cols = [
            f"{name}{i}" for i in recent_iters[:-1] for name in ("result", "change")
        ]
        current = iterates.select(
            "state", "next", estimate.alias("guess"), *history_cols
        )
        iterates = checkpoint(
            direct.union(
                _compose_transitions(indirect, current.select("state", "next", "guess"))
            )
            .unionByName(current, allowMissingColumns=True)
            .fillna(0.0)
            .groupBy("state", "next")
            .agg(
                F.sum("share").alias(f"result{iteration}"),
                (F.sum("share") - F.sum("guess")).alias(f"change{iteration}"),
                *(F.sum(name).alias(name) for name in history_cols),
            )
        )
        product_exprs = [
            f"sum(change{i} * change{j})"
            for i, j in combinations_with_replacement(recent_iters, 2)
        ]
        max_residual, *inner_products = iterates.selectExpr(
            f"coalesce(max(abs(change{iteration})), 0)", *product_exprs
        ).first()
        if max_residual <= TOLERANCE * math.sqrt(iteration + 1):
            return iterates.select(
                "state", "next", col(f"result{iteration}").alias("share")
            )
        estimate = sum(
            col(f"result{i}") * weight
            for i, weight in zip(
                recent_iters, _solve_mixing_weights(inner_products, len(recent_iters))
            )
        )


def _solve_mixing_weights(inner_products: list[float], size: int) -> list[float]:
    """Return weights summing to 1 that minimize the norm of a weighted sum of vectors, given their inner products."""
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = gram.T[np.triu_indices(size)] = inner_products
    scales = np.diag(gram) ** -0.5
    weights = scales * np.linalg.solve(
        gram * np.outer(scales, scales) + 1e-14 * np.eye(size), scales
    )
    return (weights / weights.sum()).tolist()


def _solve_hubs(
    hub_transitions: list[Row], hubs: list[str], target: str
) -> dict[str, float]:
    state_index = {state: index for index, state in enumerate([*hubs, target])}
    coefficients = np.eye(len(state_index))
    for state, next_state, prob in hub_transitions:
        coefficients[state_index[state], state_index[next_state]] -= prob
    return dict(
        zip(
            state_index,
            np.linalg.solve(coefficients, np.eye(len(state_index))[-1])
            .clip(0, 1)
            .tolist(),
        )
    )
