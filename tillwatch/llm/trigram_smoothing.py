"""Smoothed trigram model for one shard: probability estimation, quantisation and lookup.

This is a hierarchical Dirichlet model (MacKay and Peto, 1995) over an add-one unigram model:

    P(w | context) = (c(context w) + m(context) P(w | shorter context)) / (c(context) + m(context))

The prior mass m is the expected number of distinct words after the context, from Heaps' law with an
exponent estimated on the corpus. The backoff weight of a context is b = m / (c + m).

In P(w | u v) = b(u v) (c(u v w) / m(u v) + P(w | v)), only the first factor needs the count of a
bigram other than (v, w). Each token's score therefore includes its own bigram's backoff weight on
behalf of the next token (Heafield, Koehn and Lavie, 2012). A text's total is unchanged, and the shard
that holds the bigram (v, w) can score the token locally. Its trie is keyed by w, then v, then u.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import (
    hash_rows,
    offsets_to_parent_indices,
    find_run_offsets,
    segmented_sum,
    stable_argsort,
)
from tillwatch.llm.ngram_trie import TrieLevel, Trie
from tillwatch.llm.word_ids import WordCounts


@dataclass(frozen=True)
class Quantiser:
    """Uniform 8-bit quantiser in log10 space. All shards use the same range."""

    least: float
    most: float

    def encode(self, values: np.ndarray) -> np.ndarray:
        scaled = (np.log10(values) - self.least) * (255 / (self.most - self.least))
        return np.clip(np.rint(scaled), 0, 255).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.linspace(self.least, self.most, 256).take(codes)


@dataclass(frozen=True)
class Sharding:
    """Hash-partitions trigrams by their last two words, or by all three for heavy-hitter bigrams.

    Heavy hitters are stored as sorted hashes with their corpus-wide counts. No word in a
    heavy-hitter bigram has an id above ``last_heavy_id``.
    """

    shards: int
    last_heavy_id: int
    heavy_pairs: np.ndarray
    heavy_counts: np.ndarray

    def heavy(self, w: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows with a heavy-hitter bigram, and those bigrams' counts."""
        rows = np.flatnonzero(np.maximum(w, v) <= self.last_heavy_id)
        hashes = hash_rows([w[rows], v[rows]])
        indices = np.searchsorted(self.heavy_pairs, hashes)
        is_heavy = self.heavy_pairs.take(indices, mode="clip") == hashes
        return rows[is_heavy], self.heavy_counts[indices[is_heavy]]

    def shard_of(self, w: np.ndarray, v: np.ndarray, u: np.ndarray) -> np.ndarray:
        hashes = hash_rows([w, v])
        rows, _ = self.heavy(w, v)
        hashes[rows] = hash_rows([hashes[rows], u[rows]])
        return (hashes >> np.uint64(33)).astype(np.int64) * self.shards >> 31


@dataclass(frozen=True)
class Smoothing:
    """Hierarchical Dirichlet smoothing. A larger ``strength`` gives long contexts less weight."""

    words: WordCounts
    strength: float

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, treating all unknown words as one extra word."""
        return (counts + 1) / (self.words.total + self.words.distinct + 1)

    def prior_mass(self, expected_count: np.ndarray) -> np.ndarray:
        exponent = math.log(self.words.distinct + 2) / math.log(self.words.total + 2)
        return self.strength * np.exp(exponent * np.log1p(expected_count))

    @property
    def _grids(self) -> tuple[Quantiser, Quantiser]:
        """One quantiser for probabilities and backoff weights, and one for probabilities divided by b."""
        log_bound = math.log10(
            (self.words.total + 2) * (1 + max(self.strength, 1 / self.strength))
        )
        return Quantiser(-log_bound, 0), Quantiser(-log_bound, log_bound)

    def levels(self, trigrams: list[np.ndarray], sharding: Sharding) -> list[TrieLevel]:
        """Build trie levels from a shard's w, v, u and count columns, summing duplicate trigrams."""
        for key in (2, 1, 0):
            order = stable_argsort(trigrams[key])
            for i, values in enumerate(trigrams):
                trigrams[i] = values.take(order)
        trigram_offsets = find_run_offsets(*trigrams[:3])
        counts = segmented_sum(trigrams.pop(), trigram_offsets)
        u, v, w = (trigrams.pop().take(trigram_offsets[:-1]) for _ in range(3))

        bigram_offsets = find_run_offsets(w, v)
        w = w[bigram_offsets[:-1]]
        v = v[bigram_offsets[:-1]]
        bigram_counts = segmented_sum(counts, bigram_offsets)
        rows, global_counts = sharding.heavy(w, v)
        bigram_counts[rows] = global_counts
        word_offsets = find_run_offsets(w)
        word_indices = offsets_to_parent_indices(word_offsets)
        bigram_indices = offsets_to_parent_indices(bigram_offsets)
        w_counts = self.words[w[word_offsets[:-1]]][word_indices]
        v_counts = self.words[v]

        mass = self.prior_mass(v_counts)
        bigram_probs = (bigram_counts + mass * self.unigram(w_counts)) / (
            v_counts + mass
        )
        v_freqs = v_counts / self.words.total
        mass = self.prior_mass(w_counts * v_freqs)
        # Contexts never cross document boundaries.
        backoffs = np.where(w == self.words.end_id, 1, mass / (bigram_counts + mass))
        within_doc = np.flatnonzero(v[bigram_indices] != self.words.end_id)
        bigram_indices = bigram_indices[within_doc]
        u = u[within_doc]
        counts = counts[within_doc]
        unweighted = (
            counts / self.prior_mass(self.words[u] * v_freqs[bigram_indices])
            + bigram_probs[bigram_indices]
        )

        bigram_quantiser, trigram_quantiser = self._grids
        return [
            TrieLevel(np.zeros(len(word_offsets) - 1, np.int64), w[word_offsets[:-1]]),
            TrieLevel(
                word_indices,
                v,
                [
                    bigram_quantiser.encode(bigram_probs),
                    bigram_quantiser.encode(backoffs),
                ],
            ),
            TrieLevel(bigram_indices, u, [trigram_quantiser.encode(unweighted)]),
        ]

    def charges(
        self, trie: Trie | None, w: np.ndarray, v: np.ndarray, u: np.ndarray
    ) -> np.ndarray:
        """Return each token's contribution to the log10 probability of its text."""
        bigram_quantiser, trigram_quantiser = self._grids
        log_probs = np.full(len(w), np.nan)
        log_backoffs = np.zeros(len(w))
        for depth, (rows, codes) in enumerate(trie.walk([w, v, u]) if trie else ()):
            if depth == 1:
                log_probs[rows], log_backoffs[rows] = map(
                    bigram_quantiser.decode, codes
                )
            elif depth == 2:
                log_probs[rows] = trigram_quantiser.decode(codes[0])
        unseen = np.flatnonzero(np.isnan(log_probs))
        v_counts = self.words[v[unseen]]
        mass = self.prior_mass(v_counts)
        log_probs[unseen] = np.log10(
            mass / (v_counts + mass) * self.unigram(self.words[w[unseen]])
        )
        return log_probs + log_backoffs
