"""Build one shard of a benchmark's BM25 index and search texts for leaked items.

Index terms are word bigrams. Each passage of a text is used as a query. Block-max WAND retrieves the
items that score at or above their thresholds, and these candidates are verified against the full text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    hash_rows,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    segmented_sum,
)
from tillwatch.llm.batches import split_ranges_by_weight
from tillwatch.llm.block_max_wand import BlockMaxIndex
from tillwatch.llm.words import (
    dictionary_encode_words,
    lookup_indices,
    split_normalised_words,
)

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1 = 1.2
B = 0.75

# Each item's weights are scaled to integers so that all items share this threshold.
SCORE_THRESHOLD = 1_000_000

NGRAMS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class DecontaminationConfig:
    """Criteria for detecting a benchmark leak.

    Matching uses n-grams of ``run_words`` words. An n-gram found in more than ``max_run_items`` distinct
    items is template text, such as an instruction. Only an item's non-template words count as evidence.

    The overlap of a question or answer is the fraction of its non-template words covered by n-grams
    that also occur in the document. A leak is confirmed if both reach ``min_overlap``, if one does with
    at least ``min_words_alone`` words, or if the document contains that many consecutive non-template
    words. An item with fewer non-template words could match by chance, so the matched words must also
    carry ``min_bits`` of information, based on their inverse corpus frequencies. This check is skipped
    if the item has at least ``min_words_alone`` words including template text and all of them match.

    Passages have ``passage_words`` words and overlap by half. An item's threshold is a lower bound on
    the best passage's BM25 score in any document that would pass verification, so retrieval has no
    false negatives. ``index_words`` limits the size of each broadcast index shard.
    """

    passage_words: int = 64
    run_words: int = 4
    max_run_items: int = 5
    min_overlap: float = 0.6
    min_words_alone: int = 13
    min_bits: float = 30
    index_words: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 2
            <= self.run_words
            <= min(self.min_words_alone, self.passage_words // 2)
        ):
            raise ValueError(
                "a run needs two words, and must fit min_words_alone and half a passage"
            )


class LeakSearcher:
    """A searchable index of benchmark items, built from a table with one row per word, in order.

    Each row has ``item``, ``word``, ``asks`` (part of the question), ``own`` (not template text),
    ``bits`` (information content), ``rarity`` (IDF of the bigram starting at the word) and the item's
    ``relative_length``.
    """

    def __init__(self, words: pa.Table, method: DecontaminationConfig) -> None:
        self._method = method
        self._asks, self._own, self._bits = (
            words[name].to_numpy() for name in ("asks", "own", "bits")
        )
        self._bounds = find_run_offsets(words["item"].to_numpy())
        self._items = words["item"].to_numpy()[self._bounds[:-1]]
        self._vocabulary, self._words = dictionary_encode_words(
            words["word"].combine_chunks()
        )
        self._run_sizes = np.minimum(np.diff(self._bounds), method.run_words)
        self._n_runs = np.diff(self._bounds) - self._run_sizes + 1
        min_overlap_words = (
            method.min_overlap * segmented_sum(self._own, self._bounds)
        ).astype(np.int64)
        self._words_needed = min_overlap_words.clip(1, method.min_words_alone)

        item_indices = offsets_to_parent_indices(self._bounds)
        positions = np.flatnonzero(
            (item_indices[1:] == item_indices[:-1]) & (self._own[1:] | self._own[:-1])
        )
        self._pairs, terms = np.unique(
            _bigram_keys(self._words, positions), return_inverse=True
        )
        keys, first_indices, posting_indices, counts = np.unique_all(
            item_indices[positions] << 32 | terms
        )
        idf, length = (
            words[name].to_numpy()[positions[first_indices]]
            for name in ("rarity", "relative_length")
        )
        weights = idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length))
        bigram_weights = np.zeros(len(item_indices))
        bigram_weights[positions] = (
            weights / np.minimum(counts, method.run_words - 1)
        )[posting_indices]
        impacts = (
            SCORE_THRESHOLD * weights / self._least_scores(bigram_weights)[keys >> 32]
        ).astype(np.int64) + 1
        self._index = BlockMaxIndex(keys & 0xFFFFFFFF, keys >> 32, impacts)
        self._full_scores = np.bincount(keys >> 32, impacts)

    def _least_scores(self, bigram_weights: np.ndarray) -> np.ndarray:
        """Return, per item, a lower bound on the best n-gram score of any overlap that passes verification.

        Each word in the overlap belongs to a matched n-gram, whose weight is at least the minimum over
        all n-grams containing that word. A bigram that can repeat within an n-gram contributes only a
        fraction of its weight per occurrence.
        """
        item_indices = offsets_to_parent_indices(self._bounds)
        starts = concat_ranges(self._bounds[:-1], self._n_runs)
        sizes = np.repeat(self._run_sizes, self._n_runs)
        steps = range(self._method.run_words)
        ngram_weights = sum(
            bigram_weights[starts + np.minimum(step, sizes - 1)] * (step < sizes - 1)
            for step in steps
        )
        min_weights = np.full(len(item_indices), np.inf)
        for step in steps:
            np.minimum.at(
                min_weights, starts + np.minimum(step, sizes - 1), ngram_weights
            )
        min_weights[~self._own] = np.inf
        return min_weights[np.lexsort((min_weights, item_indices))][
            self._bounds[:-1] + self._words_needed - 1
        ]

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield (row, item, score, question overlap, answer overlap, text digest) for each confirmed leak."""
        tokens, offsets = split_normalised_words(texts)
        words = lookup_indices(tokens, self._vocabulary).astype(np.int64)
        rows, items, scores = self.retrieve(words, offsets)
        eligible = (
            self._runs_held(words, offsets, rows, items) * self._run_sizes[items]
            >= self._words_needed[items]
        )
        for row, item_index, score in zip(
            rows[eligible], items[eligible], scores[eligible], strict=True
        ):
            if overlaps := self._verify(
                words[offsets[row] : offsets[row + 1]], item_index
            ):
                digest = hashlib.md5(
                    texts[row].as_buffer(), usedforsecurity=False
                ).hexdigest()
                yield row, self._items[item_index], score / self._full_scores[
                    item_index
                ], *overlaps, digest

    def retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate (text, item) index pairs, each with its best passage score."""
        text_indices = offsets_to_parent_indices(offsets)
        stride = self._method.passage_words // 2
        positions = np.flatnonzero(
            (words[1:] >= 0)
            & (words[:-1] >= 0)
            & (text_indices[1:] == text_indices[:-1])
        )
        terms = lookup_indices(
            pa.array(_bigram_keys(words, positions)), pa.array(self._pairs)
        )
        positions = positions[terms >= 0]
        terms = terms[terms >= 0]

        # Passages overlap by half, so a bigram belongs to the passage starting at its block and to the previous one.
        passage_offsets = lengths_to_offsets(np.diff(offsets) // stride + 1)
        blocks = (positions - offsets[text_indices[positions]]) // stride
        passages = np.concatenate([blocks, np.maximum(blocks - 1, 0)]) + np.tile(
            passage_offsets[text_indices[positions]], 2
        )
        hits = self._index.search(
            *distinct_pairs(passages, np.tile(terms, 2)), SCORE_THRESHOLD
        )
        passages, items, scores = np.fromiter(hits, (np.int64, 3)).T

        rows = offsets_to_parent_indices(passage_offsets)[passages]
        order = np.lexsort((-scores, items, rows))
        best = order[find_run_offsets(rows[order], items[order])[:-1]]
        return rows[best], items[best], scores[best]

    def _runs_held(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        rows: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return, per candidate pair, an upper bound on the number of the item's n-grams found in the text."""
        counts = np.zeros(len(rows), np.int64)
        text_indices = offsets_to_parent_indices(offsets)
        for size in np.unique(self._run_sizes[items]):
            positions = np.flatnonzero(
                np.convolve(words >= 0, np.ones(size, np.int64), "valid") == size
            )
            text_hashes = pa.array(
                hash_rows(
                    [
                        text_indices[positions],
                        *(words[positions + step] for step in range(size)),
                    ]
                )
            )
            candidates = np.flatnonzero(self._run_sizes[items] == size)
            for first, last in split_ranges_by_weight(
                self._n_runs[items[candidates]], NGRAMS_PER_BATCH
            ):
                pairs = candidates[first:last]
                n_ngrams = self._n_runs[items[pairs]]
                starts = concat_ranges(self._bounds[items[pairs]], n_ngrams)
                keys = [
                    np.repeat(rows[pairs], n_ngrams),
                    *(self._words[starts + step] for step in range(size)),
                ]
                counts[pairs] = segmented_sum(
                    lookup_indices(pa.array(hash_rows(keys)), text_hashes) >= 0,
                    lengths_to_offsets(n_ngrams),
                )
        return counts

    def _verify(
        self, document: np.ndarray, item_index: int
    ) -> list[float | None] | None:
        """Return the question and answer overlaps if the leak is confirmed, otherwise None."""
        config = self._method
        span = slice(*self._bounds[item_index : item_index + 2])
        size = self._run_sizes[item_index]
        item = self._words[span].tolist()
        non_template = self._own[span]
        is_question = self._asks[span]
        text = document.tolist()
        shared_ngrams = set(_iter_ngrams(item, size)).intersection(
            _iter_ngrams(text, size)
        )
        covered = (
            np.convolve(
                [ngram in shared_ngrams for ngram in _iter_ngrams(item, size)],
                np.ones(size),
            )
            > 0
        )

        parts = (
            covered[non_template & is_question],
            covered[non_template & ~is_question],
        )
        matched_parts = [
            part for part in parts if not len(part) or part.mean() >= config.min_overlap
        ]
        is_copy = covered.all() and len(item) >= config.min_words_alone
        item_matches = (
            is_copy
            or len(matched_parts) == len(parts)
            and self._bits[span][non_template & covered].sum() >= config.min_bits
        )
        part_matches = any(
            part.sum() >= config.min_words_alone for part in matched_parts
        )
        if (
            item_matches
            or part_matches
            or _contains_excerpt(
                text, item, np.flatnonzero(non_template), config.min_words_alone
            )
        ):
            return [part.mean() if len(part) else None for part in parts]
        return None


def _contains_excerpt(
    text: list[int], item: list[int], positions: np.ndarray, min_words: int
) -> bool:
    """Check whether the text contains an item excerpt spanning ``min_words`` of the non-template ``positions``."""
    excerpts = {
        tuple(item[first : last + 1])
        for first, last in zip(positions, positions[min_words - 1 :], strict=False)
    }
    return any(
        not excerpts.isdisjoint(_iter_ngrams(text, size))
        for size in set(map(len, excerpts))
    )


def _bigram_keys(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return words[positions] << 32 | words[positions + 1]


def _iter_ngrams(words: list[int], size: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(size)), strict=False)
