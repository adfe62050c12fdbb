"""Optimal assignment of stations to a small number of days under capacity constraints."""

from __future__ import annotations

import itertools

import numpy as np

# Gains at or below this threshold are treated as floating-point noise.
MIN_GAIN = 1e-9


def optimise_assignment(
    worth: np.ndarray, assigned: np.ndarray, free_slots: np.ndarray
) -> np.ndarray:
    """Return the assignment that maximises total ``worth``, starting from ``assigned``.

    ``worth`` has a row per station and a column per choice, and ``free_slots`` is each choice's remaining
    capacity. Uses cycle cancelling on the graph of choices: an edge is the best move of one station
    or free slot, and the assignment is optimal when no cycle has a positive gain.
    """
    assigned = assigned.copy()
    free_slots = free_slots.astype(float)
    choices = np.arange(worth.shape[1])
    sources, targets = _enumerate_cycles(len(choices))
    edge_gains = np.zeros((len(choices),) * 2)
    edge_stations = np.zeros((len(choices),) * 2, int)
    changed_choices = choices
    while True:
        for choice in changed_choices:
            members = np.flatnonzero(assigned == choice)
            free_slot_gains = np.full(
                len(choices), 0 if free_slots[choice] > 0 else -np.inf
            )
            gains = np.vstack(
                [free_slot_gains, worth[members] - worth[members, choice, None]]
            )
            edge_gains[choice], edge_stations[choice] = (
                gains.max(axis=0),
                np.append(-1, members)[gains.argmax(axis=0)],
            )
        np.fill_diagonal(edge_gains, 0)
        cycle_gains = edge_gains[sources, targets].sum(axis=1)
        best_cycle = cycle_gains.argmax()
        if cycle_gains[best_cycle] <= MIN_GAIN:
            return assigned
        changed_choices = np.unique(sources[best_cycle])
        for source, target in zip(
            sources[best_cycle], targets[best_cycle], strict=True
        ):
            if source != target and edge_stations[source, target] >= 0:
                assigned[edge_stations[source, target]] = target
                free_slots[[source, target]] += [1, -1]


def _enumerate_cycles(n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of every simple cycle, one cycle per row, padded with self-loops at its start."""
    cycles = np.array(
        [
            [start, *path, *[start] * (n_nodes - len(path))]
            for start in range(n_nodes)
            for length in range(1, n_nodes - start)
            for path in itertools.permutations(range(start + 1, n_nodes), length)
        ]
    )
    return cycles[:, :-1], cycles[:, 1:]
