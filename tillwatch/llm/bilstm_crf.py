"""A character-level tagger in NumPy: a bidirectional LSTM with a linear-chain CRF output layer.

Arrays have shape (step, feature, window), so each time step is one matrix product over a batch of
windows. Gates use hard sigmoid and cells use softsign, which cost a tenth as much as sigmoid and
tanh. This makes it cheap enough to run inference on every character of a corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# ASCII characters map to their code points; all others share one out-of-vocabulary code.
N_CODES = 129
OUTSIDE = 0


def character_codes(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), N_CODES - 1
    ).astype(np.uint8)


def _softsign(values: np.ndarray, out: np.ndarray) -> None:
    np.abs(values, out=out)
    out += 1
    np.divide(values, out, out=out)


@dataclass
class Tagger:
    """Model parameters. ``cells`` holds both LSTM directions; ``transitions`` is indexed (from, to)."""

    embedding: np.ndarray
    cells: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, n_tags: int, embed_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> Tagger:
        # Characters of a class (e.g. digits) share an initial embedding, so training generalizes across them.
        class_codes = [
            ord(
                "0"
                if c.isdigit()
                else "a" if c.islower() else "A" if c.isupper() else c
            )
            for c in map(chr, range(N_CODES - 1))
        ]
        embedding = rng.normal(0, 1, (embed_dim, N_CODES))[:, [*class_codes, ord("a")]]
        cells = rng.normal(0, 0.3, (2, 4 * hidden_dim, embed_dim + hidden_dim + 1))
        cells[:, : 3 * hidden_dim] *= 0.15
        cells[:, :, -1] = np.repeat([0.5, 0.75, 0.6, 0], hidden_dim)
        output = rng.normal(0, 0.5, (n_tags, 2 * hidden_dim))
        parameters = embedding, cells, output, np.zeros((n_tags, 1)), np.eye(n_tags)
        return cls(*(np.ascontiguousarray(values, np.float32) for values in parameters))

    @property
    def hidden(self) -> int:
        return self.cells.shape[1] // 4

    def _read(
        self, codes: np.ndarray, save_activations: Callable | None = None
    ) -> Iterator[np.ndarray]:
        """Yield both directions' hidden states per step. ``save_activations`` receives values for backprop.

        All buffers, including the yielded array, are reused across steps so they stay in the CPU cache.
        """
        n_windows = codes.shape[1]
        n = self.hidden
        embed_dim = len(self.embedding)
        cell_inputs = np.zeros((2, embed_dim + n + 1, n_windows), self.cells.dtype)
        cell_inputs[:, -1] = 1
        preacts = np.empty((2, 4 * n, n_windows), self.cells.dtype)
        gates, (cell_state, candidate, cell_act) = preacts[:, : 3 * n], np.zeros(
            (3, 2, n, n_windows), self.cells.dtype
        )
        for step_codes in zip(codes, codes[::-1], strict=True):
            for direction_inputs, direction_codes in zip(
                cell_inputs, step_codes, strict=True
            ):
                self.embedding.take(
                    direction_codes,
                    axis=1,
                    out=direction_inputs[:embed_dim],
                    mode="clip",
                )
            np.matmul(self.cells, cell_inputs, out=preacts)
            gates.clip(0, 1, out=gates)
            _softsign(preacts[:, 3 * n :], out=candidate)
            saved = (
                [
                    values.copy()
                    for values in (cell_inputs, gates, candidate, cell_state)
                ]
                if save_activations
                else None
            )
            cell_state *= gates[:, n : 2 * n]
            candidate *= gates[:, :n]
            cell_state += candidate
            _softsign(cell_state, out=cell_act)
            if save_activations:
                save_activations((*saved, cell_act.copy()))
            yield np.multiply(
                gates[:, 2 * n :], cell_act, out=cell_inputs[:, embed_dim:-1]
            )

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        scores = np.tile(self.output_bias, (len(codes), 1, codes.shape[1]))
        direction_weights = np.stack(np.split(self.output, 2, axis=1))
        for step, outputs in enumerate(self._read(codes)):
            forward, backward = direction_weights @ outputs
            scores[step] += forward
            scores[-1 - step] += backward
        return scores

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Return the most likely tags for ``codes`` (step, window) using Viterbi decoding."""
        best_scores = self.emissions(codes)
        all_outside_score = best_scores[0, OUTSIDE].copy()
        for step in range(1, len(best_scores)):
            all_outside_score = (
                all_outside_score
                + self.transitions[OUTSIDE, OUTSIDE]
                + best_scores[step, OUTSIDE]
            )
            best_scores[step] += (
                best_scores[step - 1][:, None] + self.transitions[:, :, None]
            ).max(axis=0)
        # Only backtrack windows where some path scores higher than the all-OUTSIDE path.
        tagged_windows = np.flatnonzero(best_scores[-1].max(axis=0) > all_outside_score)
        tags = np.full(codes.shape, OUTSIDE, np.uint8)
        transition_scores = 0
        for step, scores in reversed(
            list(enumerate(best_scores[:, :, tagged_windows]))
        ):
            tags[step, tagged_windows] = best_tags = (
                scores + transition_scores
            ).argmax(axis=0)
            transition_scores = self.transitions[:, best_tags]
        return tags

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, Tagger]:
        """Return the negative log-likelihood of ``tags`` and its gradient for every parameter."""
        activations: list[tuple] = []
        step_outputs = np.stack(
            [outputs.copy() for outputs in self._read(codes, activations.append)]
        )
        outputs = np.concatenate([step_outputs[:, 0], step_outputs[::-1, 1]], axis=1)
        emissions = self.output @ outputs + self.output_bias
        loss, d_emissions, d_transitions = _crf_gradient(
            emissions, self.transitions, tags
        )

        n, embed_dim = self.hidden, len(self.embedding)
        d_outputs = self.output.T @ d_emissions
        d_outputs = np.stack([d_outputs[:, :n], d_outputs[::-1, n:]], axis=1)
        cell_inputs, gates, candidate, prev_cell_state, cell_act = map(
            np.stack, zip(*activations, strict=True)
        )
        # Derivatives of the cell state (the output, for the output gate) w.r.t. each pre-activation.
        d_preacts = np.concatenate(
            [candidate, prev_cell_state, cell_act, gates[:, :, :n]], axis=2
        )
        d_preacts[:, :, : 3 * n] *= (gates > 0) & (gates < 1)
        d_preacts[:, :, 3 * n :] *= np.square(1 - np.abs(candidate))
        d_output_d_cell = gates[:, :, 2 * n :] * np.square(1 - np.abs(cell_act))
        d_cell_inputs = np.zeros(
            (len(cell_inputs) + 1, *cell_inputs.shape[1:]), cell_inputs.dtype
        )
        d_cell_state = 0
        transposed_weights = np.ascontiguousarray(self.cells.mT)
        for step in reversed(range(len(codes))):
            d_output = d_outputs[step] + d_cell_inputs[step + 1, :, embed_dim:-1]
            d_cell_state = d_cell_state + d_output * d_output_d_cell[step]
            d_preacts[step] *= np.concatenate(
                [d_cell_state, d_cell_state, d_output, d_cell_state], axis=1
            )
            np.matmul(transposed_weights, d_preacts[step], out=d_cell_inputs[step])
            d_cell_state = d_cell_state * gates[step, :, n : 2 * n]

        d_embedded = (
            d_cell_inputs[:-1, 0, :embed_dim] + d_cell_inputs[:-1, 1, :embed_dim][::-1]
        )
        d_embedding = [
            np.bincount(codes.ravel(), d_embedded[:, dim].ravel(), N_CODES)
            for dim in range(embed_dim)
        ]
        return loss, Tagger(
            np.array(d_embedding),
            (d_preacts @ cell_inputs.mT).sum(axis=0),
            (d_emissions @ outputs.mT).sum(axis=0),
            d_emissions.sum(axis=(0, 2))[:, None],
            d_transitions,
        )


def _crf_gradient(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its gradients (expected minus true counts) using forward-backward."""
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    weights = np.exp(np.maximum(emissions, -40))
    transition_weights = np.exp(transitions)
    forward = weights.copy()
    backward = np.ones_like(weights)
    scales = np.empty(tags.shape, weights.dtype)
    for step in range(len(tags)):
        if step:
            forward[step] *= transition_weights.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    weights /= scales[:, None]
    for step in range(len(tags) - 1, 0, -1):
        weights[step] *= backward[step]
        backward[step - 1] = transition_weights @ weights[step]

    one_hot = (tags[:, None] == np.arange(len(transition_weights))[:, None]).astype(
        weights.dtype
    )
    true_transitions = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_transitions = transition_weights * (forward[:-1] @ weights[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scales).sum()
        - (emissions * one_hot).sum()
        - (transitions * true_transitions).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot,
        expected_transitions - true_transitions,
    )


def fit(
    tagger: Tagger,
    sample_batch: Callable[[int], tuple[np.ndarray, np.ndarray]],
    steps: int,
) -> Tagger:
    """Train in place using Adam with learning rate decay, sampling one (codes, tags) batch per step."""
    learning_rates = {
        "embedding": 0.02,
        "cells": 0.012,
        "output": 0.06,
        "output_bias": 0.03,
    }
    moments = {
        name: np.zeros((2, *param.shape)) for name, param in vars(tagger).items()
    }
    for step in range(1, steps + 1):
        codes, tags = sample_batch(step)
        grads = vars(tagger.gradient(codes, tags)[1])
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        for name, param in vars(tagger).items():
            grad = grads[name] / max(grad_norm, 0.05 * codes.size)
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.02 * (np.square(grad) - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-6)
            )
            param -= (
                learning_rates.get(name, 0.03)
                * min(1, 2 - 2 * step / (steps + 1))
                * update
            )
    return tagger
