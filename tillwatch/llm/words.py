"""Split batches of texts into words and sentences without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.arrays import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"

_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _texts_from_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def is_any_of(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(b in byte_set for b in range(256))), bool
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def split_on_ascii_non_alnum(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, but treat every non-alphanumeric ASCII character as a delimiter."""
    data, offsets = text_bytes(texts)
    return split_words(
        _texts_from_bytes(data.tobytes().translate(_ASCII_NON_ALNUM_TO_SPACE), offsets)
    )


def split_normalised_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, but extract lowercased sequences of Unicode letters and digits."""
    return split_on_ascii_non_alnum(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
        )
    )


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct words and each input word's index into it."""
    encoded = pc.dictionary_encode(words)
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into sentences and return the flattened sentences and per-text offsets.

    A sentence ends with a newline, or with whitespace after ``.``, ``!`` or ``?``. Concatenating a
    text's sentences reproduces the text, and an empty text has no sentences.
    """
    data, text_offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= is_any_of(data[:-1], b".!?") & is_any_of(data[1:], WHITE_SPACE)
    is_boundary[text_offsets] = True
    sentence_offsets = np.flatnonzero(is_boundary)
    return _texts_from_bytes(data, sentence_offsets), np.searchsorted(
        sentence_offsets, text_offsets
    )
