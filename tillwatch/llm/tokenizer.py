"""Encode text with a ``tokenizers`` file, using a faster ``tiktoken`` path where it is safe."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches very long runs, and recent Unicode characters that the two libraries may classify differently.
_FALLBACK_PATTERN = r"\S{256}|\s{256}|[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"


def default_tokenizer_path() -> str:
    """Return the path of the 50,000-token byte-level vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "give a tokenizer file, or set TOKENIZER_DIR to the folder of one"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encoder that produces the same ids as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    A plain byte-level vocabulary is also loaded into ``tiktoken``, which applies the same merges
    six times faster. Texts that match ``_FALLBACK_PATTERN`` or contain a special token fall back to
    ``tokenizers``, as do all other tokenizer types. The file is read only on the machine that
    constructs the encoder.
    """

    def __init__(self, path: str | None = None) -> None:
        self._tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._special = [token["content"] for token in config["added_tokens"]]
        self._fast = _as_tiktoken(config)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids as a uint32 array."""
        needs_fallback = pc.match_substring_regex(texts, _FALLBACK_PATTERN).to_pylist()
        return list(map(self._encode_one, texts.to_pylist(), needs_fallback))

    def locate(self, text: str) -> tuple[list[int], np.ndarray]:
        """Return a text's token ids and their start and end offsets in code points."""
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return encoded.ids, np.array(encoded.offsets, np.int64).reshape(-1, 2)

    def _encode_one(self, text: str, needs_fallback: bool) -> np.ndarray:
        if (
            self._fast is None
            or needs_fallback
            or any(token in text for token in self._special)
        ):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._fast.encode_to_numpy(text, disallowed_special=())


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not any(
            [
                config["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, unsupported_options),
            ]
        )
    )
    if not is_plain_bpe:
        return None
    merged = ["".join(pair) for pair in model["merges"]]
    ranks = [model["vocab"][token] for token in merged]
    if ranks != sorted(set(ranks)):
        return None
    # The vocabulary maps printable bytes to themselves, and the rest to code points from U+0100 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + i): byte
        for i, byte in enumerate(sorted({*range(256)} - {*printable}))
    }
    ids = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged]
    }
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    return tiktoken.Encoding(
        "bytes",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ids,
        special_tokens=special_tokens,
    )
