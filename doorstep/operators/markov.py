"""Removal effects in an absorbing Markov chain.

Let N be the fundamental matrix, where N[i, j] is the expected number of visits to j starting from i.
A path reaches state s with probability N[start, s] / N[s, s]. Removing s loses exactly the paths that
reach it and then succeed, so a state's removal effect needs only its own column of N. Each task solves
for the columns of its assigned states with a sparse iterative solver, and N is never materialized.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from doorstep.operators.sizing import get_shuffle_partitions

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_STATES = 64
TOLERANCE = 1e-13


def compute_success_probabilities(
    transitions_df: DataFrame,
    states_df: DataFrame,
    states_per_block: int = BLOCK_STATES,
) -> DataFrame:
    """Return, for each `state`, the `probability` that a path visits it and ends in success.

    `transitions_df` holds the transition probability `p` from `source` to `target`. `states_df` holds each
    `state` with its initial probability (`first`) and its probability of moving directly to `success`.
    Every path must be able to terminate. States that cannot reach success get exactly 0.

    States are split into blocks of about `states_per_block`, or more if that would exceed one block per
    shuffle partition. The chain is replicated to each block and has one row per distinct transition,
    regardless of the number of paths.
    """
    num_partitions = get_shuffle_partitions(transitions_df.sparkSession)
    num_blocks = max(
        1, min(num_partitions, math.ceil(states_df.count() / states_per_block))
    )
    block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    nodes_df, edges_df = (
        df.withColumn("block", block_ids).repartition(num_partitions, "block")
        for df in (states_df, transitions_df)
    )
    return (
        nodes_df.groupBy("block")
        .cogroup(edges_df.groupBy("block"))
        .applyInArrow(
            lambda states, transitions: _solve_block(
                states.sort_by("state"), transitions, num_blocks
            ),
            "state string, probability double",
        )
    )


def _solve_block(states: pa.Table, transitions: pa.Table, num_blocks: int) -> pa.Table:
    sources, targets = (
        pc.index_in(transitions[endpoint], states["state"]).to_numpy()
        for endpoint in ("source", "target")
    )
    chain = _MarkovChain(sources, targets, transitions["p"].to_numpy())
    initial_probs = states["first"].to_numpy()
    success_probs = chain.expected_total(states["success"].to_numpy())

    def compute_joint_probability(state: int) -> float:
        visits = chain.expected_total(np.arange(len(initial_probs)) == state)
        return initial_probs @ visits / visits[state] * success_probs[state]

    state_indices = np.arange(
        states["block"][0].as_py(), len(initial_probs), num_blocks
    )
    return pa.table(
        {
            "state": states["state"].take(state_indices),
            "probability": pa.array(
                map(compute_joint_probability, state_indices), pa.float64()
            ),
        }
    )


@dataclass(frozen=True)
class _MarkovChain:
    sources: np.ndarray
    targets: np.ndarray
    chances: np.ndarray

    def expected_total(self, rewards: np.ndarray) -> np.ndarray:
        """Return the expected total reward from each starting state, given each state's per-visit reward.

        Solves (I - Q) x = rewards with restarted GMRES. Unlike fixed-point iteration, it converges quickly even
        when paths cycle for a long time. Each restart doubles the Krylov dimension to prevent stagnation.
        """
        totals = np.zeros(len(rewards))
        residual = rewards.astype(float)
        krylov_dim = 16
        while np.linalg.norm(residual) > TOLERANCE * np.linalg.norm(totals):
            basis, images = self._krylov_basis(residual, min(krylov_dim, len(rewards)))
            totals += np.linalg.lstsq(images.T, residual)[0] @ basis
            residual = rewards - self._less_one_step(totals)
            krylov_dim = 2 * krylov_dim
        return totals

    def _krylov_basis(
        self, vector: np.ndarray, krylov_dim: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an orthonormal basis of the Krylov subspace of `vector`, and its images under I - Q."""
        basis, images = np.zeros((2, krylov_dim, len(vector)))
        for i in range(krylov_dim):
            basis[i] = vector / np.linalg.norm(vector)
            vector = images[i] = self._less_one_step(basis[i])
            for _ in range(2):
                vector = vector - (basis[: i + 1] @ vector) @ basis[: i + 1]
            if np.linalg.norm(vector) <= TOLERANCE * np.linalg.norm(images[i]):
                break
        return basis, images

    def _less_one_step(self, values: np.ndarray) -> np.ndarray:
        return values - np.bincount(
            self.sources, self.chances * values[self.targets], len(values)
        )
