"""Batched threshold retrieval from an inverted index using block-max WAND.

Blocks cover the same ranges of entries in every posting list (Dimopoulos, Nepomnyachiy and Suel,
2013). A query skips any block where the block maxima of its terms sum to less than the threshold.
Within the remaining blocks, cursors advance by WAND's pivot rule, using the block maxima as upper
bounds. All searches run in lockstep, so each step is a few vectorized array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillwatch.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    segmented_sum,
    stable_argsort,
)
from tillwatch.llm.batches import split_ranges_by_weight

CURSORS_AT_ONCE = 200_000


class BlockMaxIndex:
    """Posting lists with integer impact scores, so that sums and comparisons are exact."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 4,
    ) -> None:
        """Build the index from one posting per distinct (term, entry) pair. Both IDs are zero-based."""
        self._n_entries = int(entries.max(initial=0)) + 1
        self._n_blocks = -(-self._n_entries // block_size)
        keys = terms * self._n_entries + entries
        order = stable_argsort(keys)
        self._keys = keys[order]
        self._entries = entries[order]
        self._impacts = impacts[order]

        terms = terms[order]
        blocks = self._entries // block_size
        self._block_bounds = find_run_offsets(terms, blocks)
        block_starts = self._block_bounds[:-1]
        self._block_numbers = blocks[block_starts]
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._term_bounds = np.searchsorted(
            terms[block_starts], np.arange(terms.max(initial=0) + 2)
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield every (query, entry, score) that meets a positive threshold, with no top-k limit.

        The input must be distinct (query, term) pairs, sorted by query.
        """
        offsets = find_run_offsets(queries)
        blocks_per_term = np.diff(self._term_bounds)[terms]
        query_costs = segmented_sum(blocks_per_term, offsets) + self._n_blocks
        for start, end in split_ranges_by_weight(query_costs, CURSORS_AT_ONCE):
            pairs = slice(offsets[start], offsets[end])
            blocks = concat_ranges(
                self._term_bounds[terms[pairs]], blocks_per_term[pairs]
            )
            base_ids = (
                offsets_to_parent_indices(offsets[start : end + 1]) * self._n_blocks
            )
            search_ids = (
                np.repeat(base_ids, blocks_per_term[pairs])
                + self._block_numbers[blocks]
            )
            is_candidate = (
                np.bincount(search_ids, self._block_maxima[blocks]) >= threshold
            )
            candidates = np.flatnonzero(is_candidate[search_ids])
            for matched_ids, entries, scores in self._wand(
                search_ids[candidates], blocks[candidates], threshold
            ):
                query_ids = queries[offsets[start + matched_ids // self._n_blocks]]
                yield from zip(
                    query_ids.tolist(), entries.tolist(), scores.tolist(), strict=True
                )

    def _wand(
        self, search_ids: np.ndarray, blocks: np.ndarray, threshold: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND for each search (one query over one entry range), with one cursor per block."""
        cursors = self._block_bounds[blocks]
        while len(cursors):
            order = stable_argsort(
                search_ids * self._n_entries + self._entries[cursors]
            )
            search_ids = search_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self._entries[cursors]
            offsets = find_run_offsets(search_ids)
            starts = offsets[:-1]
            parent_indices = offsets_to_parent_indices(offsets)

            # The pivot is the first cursor at which the cumulative upper bound reaches the threshold.
            maxima = self._block_maxima[blocks]
            cumulative_maxima = np.cumsum(maxima)
            pivots = np.searchsorted(
                cumulative_maxima, (cumulative_maxima - maxima)[starts] + threshold
            )
            has_pivot = pivots < offsets[1:]
            pivot_entries = entries[np.minimum(pivots, offsets[1:] - 1)]

            is_aligned = has_pivot & (entries[starts] == pivot_entries)
            scores = segmented_sum(
                self._impacts[cursors] * (entries == pivot_entries[parent_indices]),
                offsets,
            )
            is_match = is_aligned & (scores >= threshold)
            yield search_ids[starts][is_match], pivot_entries[is_match], scores[
                is_match
            ]

            # Advance cursors to the pivot, or past it once it has been scored.
            skips = (pivot_entries + is_aligned)[parent_indices] - entries
            to_advance = np.flatnonzero(has_pivot[parent_indices] & (skips > 0))
            target_keys = self._keys[cursors[to_advance]] + skips[to_advance]
            cursors[to_advance] = np.searchsorted(self._keys, target_keys)
            is_active = has_pivot[parent_indices] & (
                cursors < self._block_bounds[blocks + 1]
            )
            search_ids = search_ids[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
