"""Per-document statistics and two quality rules that reject short or repetitive texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import hash_rows, offsets_to_parent_indices, segmented_sum
from tillwatch.llm.batches import BatchComputation, sanitize_text, with_computed_columns
from tillwatch.llm.words import (
    is_any_of,
    dictionary_encode_words,
    split_words,
    text_bytes,
)

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``text_statistics`` columns, replacing any existing columns with the same names."""
    return with_computed_columns(docs, *text_statistics(text))


def text_statistics(
    text: str = "text", min_words: int = 20, max_repeat_percent: int = 30
) -> BatchComputation:
    """Build a batch computation of statistics over each full text, split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by an 8-gram that repeats within the text;
    - ``base_failed``: true if the text has too few words or too many repeated words.

    A null text is treated as empty: all its counts are zero and it fails. Rows are evaluated
    independently, so duplicate rows are preserved.
    """

    def compute_statistics(texts: pa.Array) -> Sequence:
        words, offsets = split_words(texts)
        data, byte_offsets = text_bytes(texts)
        n_words = np.diff(offsets)
        n_repeat_words = segmented_sum(
            _repeated_window_mask(dictionary_encode_words(words)[1], offsets), offsets
        )
        return [
            n_words,
            segmented_sum(pc.utf8_length(words).to_numpy(), offsets),
            np.diff(
                np.searchsorted(np.flatnonzero(is_any_of(data, SYMBOLS)), byte_offsets)
            ),
            [
                _count_repeated_lines(encoded)
                for encoded in texts.cast(pa.binary()).to_pylist()
            ],
            n_repeat_words,
            (n_words < min_words)
            | (100 * n_repeat_words > max_repeat_percent * n_words),
        ]

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean"
    )
    return BatchComputation([sanitize_text(text)], compute_statistics, schema)


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag words in any window that repeats within its text. Windows are compared by 64-bit hash."""
    mask = np.zeros(len(word_ids), bool)
    n_windows = max(len(word_ids) - WINDOW_WORDS + 1, 0)
    doc_indices = offsets_to_parent_indices(offsets)
    hashes = hash_rows(
        [
            doc_indices[:n_windows],
            *(word_ids[i : i + n_windows] for i in range(WINDOW_WORDS)),
        ]
    )
    starts = np.flatnonzero(doc_indices[:n_windows] == doc_indices[WINDOW_WORDS - 1 :])
    hashes = hashes[starts]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = starts[pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)]
    for i in range(WINDOW_WORDS):
        mask[starts + i] = True
    return mask
