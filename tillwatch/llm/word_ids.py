"""Encode a corpus as frequency-ranked word ids, for a vocabulary of any size.

Texts are processed in chunks of several megabytes. Only a chunk's distinct words are aggregated and
joined to the vocabulary, so even the most frequent word produces one row per chunk. The join key is
the word's 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    when,
)

from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.batches import split_ranges_by_weight, flat_map
from tillwatch.llm.tables import ScratchDir, ranked
from tillwatch.llm.varints import encode_varints, decode_varints
from tillwatch.llm.words import dictionary_encode_words, split_words

# Larger chunks mean fewer duplicate words across chunks. Encoded chunks are split to limit task memory.
CHUNK_BYTES = 12 * 1024 * 1024
CHUNK_TOKENS = 400_000
UNKNOWN_ID = 0

# Enough bits to index the distinct words of even the longest possible text.
_SLOT_BITS = 29


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)


# The end-of-text token is the empty string, which can never occur as a word.
END_WORD_HASH = int(_hash_words([b""])[0])


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded lookup table from word id to word count.

    Ids are ranked by frequency, so words with equal counts have consecutive ids. N tokens produce at
    most sqrt(2 N) runs, which bounds the table size: about seven million entries for 25 trillion tokens.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    distinct: int
    total: int
    end_id: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> WordCounts:
        end_id = F.max(
            when(col("word") == END_WORD_HASH, col("id")).otherwise(UNKNOWN_ID)
        )
        runs = (
            vocabulary.groupBy("count").agg(F.min("id"), count("*"), end_id).toArrow()
        )
        columns = runs.sort_by([("count", "descending")]).columns
        counts, first_ids, run_lengths, end_ids = (
            np.append(0, values.to_numpy()) for values in columns
        )
        return cls(
            first_ids,
            counts,
            int(run_lengths.sum()),
            int(run_lengths @ counts),
            int(end_ids.max()),
        )

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]


def chunk_texts(texts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Tokenise ``texts`` (text, id, training) into chunks whose ``tokens`` index their own ``words``.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated by an end-of-text token.
    """

    def tokenise_chunk(
        values: pa.Array, ids: pa.Array, is_training: pa.Array
    ) -> Sequence:
        words, offsets = split_words(pc.ascii_lower(values))
        words, tokens = dictionary_encode_words(words)
        tokens = np.insert(tokens + 1, offsets[1:], 0)
        lengths = np.diff(offsets) + 1
        training_mask = np.repeat(is_training.to_numpy(zero_copy_only=False), lengths)
        hashes = _hash_words(
            [b"", *words.cast(pa.binary()).to_numpy(zero_copy_only=False)]
        )
        counts = np.bincount(tokens[training_mask], minlength=len(hashes))
        arrays = [ids, is_training, lengths, hashes, counts]
        return [encode_varints(tokens, [0, len(tokens)]), *map(_to_list_array, arrays)]

    schema = (
        f"tokens binary, ids array<{texts.schema['id'].dataType.simpleString()}>, "
        "training array<boolean>, lengths array<long>, words array<long>, counts array<long>"
    )
    chunks = flat_map(texts, tokenise_chunk, schema, CHUNK_BYTES)
    return scratch.store(chunks.withColumn("chunk", monotonically_increasing_id()))


def build_vocabulary(chunks: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each training ``word`` with its ``count`` and ``id``, where id 1 is the most frequent."""
    chunk_counts = chunks.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, n)"
    ).filter("n > 0")
    word_counts = chunk_counts.groupBy("word").agg(F.sum("n").alias("count"))
    ranked_words = ranked(word_counts, [desc("count"), "word"], scratch)
    return ranked_words.selectExpr("word", "count", "rank + 1 AS id")


def encode_chunks(chunks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map tokens to vocabulary ids and split into smaller chunks (tokens, ids, training, lengths, chunk)."""
    slots = chunks.selectExpr("chunk", "posexplode(words) AS (slot, word)")
    id_mappings = slots.join(vocabulary, "word").groupBy("chunk")
    id_mappings = id_mappings.agg(
        expr(f"collect_list(shiftleft(id, {_SLOT_BITS}) | slot) AS known")
    )
    array_cols = ["ids", "training", "lengths"]

    def remap_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            tokens, _ = decode_varints(row["tokens"])
            word_ids, word_slots = np.divmod(
                row["known"].flatten().to_numpy(), 1 << _SLOT_BITS
            )
            slot_to_id = np.full(tokens.max() + 1, UNKNOWN_ID)
            slot_to_id[word_slots] = word_ids
            text_metadata = [row[name].flatten() for name in array_cols]
            offsets = lengths_to_offsets(text_metadata[-1].to_numpy())
            for start, end in split_ranges_by_weight(np.diff(offsets), CHUNK_TOKENS):
                token_ids = slot_to_id.take(tokens[offsets[start] : offsets[end]])
                metadata = (
                    _to_list_array(values[start:end]) for values in text_metadata
                )
                yield pa.record_batch(
                    [encode_varints(token_ids, [0, len(token_ids)]), *metadata],
                    ["tokens", *array_cols],
                )

    joined = chunks.select("chunk", "tokens", *array_cols).join(
        id_mappings, "chunk", "left"
    )
    encoded = joined.mapInArrow(
        remap_tokens, chunks.select("tokens", *array_cols).schema
    )
    return encoded.withColumn("chunk", monotonically_increasing_id())


def _to_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
