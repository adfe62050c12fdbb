"""Storage layout and top-k search for one segment of a length-stratified inverted index.

A term's contribution to a document's BM25 score depends on the document only through its length
normaliser and the term frequency. Documents with the same normaliser therefore form a *stratum*,
and a term's postings within a stratum are grouped into *runs* of equal frequency, in descending
order. Impacts are computed once per run, and the first run of each query term is enough to derive
an upper bound on every score in the stratum.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm import varints
from tillwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Each run is stored as (normaliser, term frequency, document count).
RUN_FIELDS = 3


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores and ties do not depend on summation order.

    ``k1_tenths`` is the saturation parameter k1 in tenths, and ``b_percent`` is the length
    normalisation parameter b as a percentage.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def normalisers(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return length normalisers (100 at average length). The intermediate product may exceed 64 bits."""
        scaled = lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        return 100 - self.b_percent + scaled.astype(np.int64)

    def impacts(self, frequencies: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return (
            1_000_000_000
            * frequencies
            // (1000 * frequencies + self.k1_tenths * normalisers)
        )


class PostingLists(NamedTuple):
    """Per-term document frequency, with varint-encoded runs and document indices."""

    sizes: np.ndarray
    runs: pa.Array
    documents: pa.Array


def build_posting_lists(
    term_ids: np.ndarray, offsets: np.ndarray, normalisers: np.ndarray
) -> PostingLists:
    """Build posting lists from zero-based ``term_ids``, split into documents by ``offsets``."""
    pairs = np.sort(term_ids << 32 | offsets_to_parent_indices(offsets))
    pair_offsets = find_run_offsets(pairs)
    pairs = pairs[pair_offsets[:-1]]
    frequencies = np.diff(pair_offsets)
    term_ids = pairs >> 32
    documents = pairs & 0xFFFFFFFF

    order = np.lexsort((-frequencies, normalisers[documents], term_ids))
    documents = documents[order]
    frequencies = frequencies[order]
    run_offsets = find_run_offsets(term_ids, normalisers[documents], frequencies)
    run_starts = run_offsets[:-1]
    term_offsets = find_run_offsets(term_ids)
    runs = np.column_stack(
        [
            normalisers[documents[run_starts]],
            frequencies[run_starts],
            np.diff(run_offsets),
        ]
    )
    return PostingLists(
        np.diff(term_offsets),
        varints.encode_varints(
            runs.ravel(), RUN_FIELDS * np.searchsorted(run_offsets, term_offsets)
        ),
        varints.encode_varints(documents, term_offsets),
    )


class Ranking(NamedTuple):
    """The top documents by descending score, and the number of strata scored to find them."""

    documents: np.ndarray
    scores: np.ndarray
    strata_visited: int


class Segment:
    """A subset of a segment's posting lists, decoded for search. Term ids index into these lists."""

    def __init__(self, runs: pa.Array, documents: pa.Array, scoring: Bm25) -> None:
        fields, offsets = varints.decode_varints(runs)
        normalisers, frequencies, self._run_sizes = fields.reshape(-1, RUN_FIELDS).T
        self._term_bounds = offsets // RUN_FIELDS
        self._documents = varints.decode_varints(documents)[0]
        self._n_documents = int(self._documents.max(initial=-1)) + 1
        self._run_starts = lengths_to_offsets(self._run_sizes)
        self._impacts = scoring.impacts(frequencies, normalisers)
        unique_normalisers, self._strata = np.unique(normalisers, return_inverse=True)
        self.n_strata = len(unique_normalisers)
        self._leads_stratum = np.zeros(len(normalisers), bool)
        self._leads_stratum[
            find_run_offsets(offsets_to_parent_indices(self._term_bounds), normalisers)[
                :-1
            ]
        ] = True

    def best(self, term_ids: np.ndarray, weights: np.ndarray, k: int) -> Ranking:
        """Return the top ``k`` documents with a positive score for the given distinct terms.

        Ties go to the lowest document index. Strata are scored in growing batches, by descending
        upper bound, until every remaining bound is below the current k-th score. A stratum whose
        bound equals that score cannot be pruned, because it may hold a document that wins the tie.
        """
        n_runs = self._term_bounds[term_ids + 1] - self._term_bounds[term_ids]
        runs = concat_ranges(self._term_bounds[term_ids], n_runs)
        run_scores = np.repeat(weights, n_runs) * self._impacts[runs]
        strata = self._strata[runs]
        upper_bounds = np.zeros(self.n_strata, np.int64)
        np.add.at(upper_bounds, strata, run_scores * self._leads_stratum[runs])
        queue = np.argsort(-upper_bounds)

        scores = np.zeros(self._n_documents, np.int64)
        threshold = 1
        n_visited = 0
        while n_visited < len(queue) and upper_bounds[queue[n_visited]] >= threshold:
            batch = queue[n_visited : 3 * n_visited + 4]
            batch = batch[upper_bounds[batch] >= threshold]
            selected = np.flatnonzero(
                np.bincount(batch, minlength=self.n_strata)[strata]
            )
            sizes = self._run_sizes[runs[selected]]
            documents = self._documents[
                concat_ranges(self._run_starts[runs[selected]], sizes)
            ]
            np.add.at(scores, documents, np.repeat(run_scores[selected], sizes))
            n_visited += len(batch)
            if len(scores) >= k:
                threshold = max(threshold, np.partition(scores, -k)[-k])

        candidates = np.flatnonzero(scores >= threshold)
        top_docs = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        return Ranking(top_docs, scores[top_docs], n_visited)
