"""Find candidate duplicate values with two Bloom filters, without shuffling the values.

Each value sets its bits in the *once* filter, and any bits that were already set there are also set
in the *twice* filter. All bits of a duplicate therefore end up in *twice*, while a unique value
needs a hash collision on every bit. Filter pairs merge as ``twice = twice | twice' | (once & once')``,
so each task can build its own partial pair.

The filters scale with the table. They are split into fixed-size shards, each value's bits fall in
one shard, and a task emits only the positions of its set bits. If *twice* is too large to
broadcast, each shard is probed with each row block's bits and the matches are sent to that block.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillwatch.llm import varints
from tillwatch.llm.arrays import lengths_to_offsets, find_run_offsets
from tillwatch.llm.tables import write_bucketed_blocks
from tillwatch.session import MAX_BROADCAST_BYTES, scratch_folder

SHARD_BITS = 1 << 20

# These settings give a false positive rate of about 0.6% on unique values.
BITS_PER_VALUE = 12
NUM_HASHES = 4

# Arrow batches per partial filter pair. Bounds the memory used by each task.
BATCHES_PER_CHUNK = 50

# Rows per block in the non-broadcast path. Each block builds one filter pair and is probed as a unit.
BLOCK_ROWS = 1 << 19

_BIT_COLUMNS = [f"_bit{seed}" for seed in range(NUM_HASHES)]
_FILTER_PAIR_SCHEMA = "_shard long, once binary, twice binary"


def find_duplicate_candidates(
    rows: DataFrame,
    value: str,
    bits_per_value: float = BITS_PER_VALUE,
    path: str | None = None,
) -> DataFrame:
    """Return all rows of a materialised table with a duplicate ``value``, plus a few false positives.

    Rows are filtered without being shuffled, and the broadcast and block paths return the same
    candidates. If the filter is too large to broadcast, the rows are first written in blocks to the
    new directory ``path``, which defaults to one under the shared scratch directory.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    n_shards = int(n_rows * bits_per_value // SHARD_BITS) + 1
    hash_cols = {"_shard": expr(f"pmod(xxhash64({value}), {n_shards})")}
    hash_cols |= {
        bit: expr(f"int(pmod(xxhash64({seed}, {value}), {SHARD_BITS}))")
        for seed, bit in enumerate(_BIT_COLUMNS)
    }
    if n_shards * SHARD_BITS // 8 <= MAX_BROADCAST_BYTES.get(spark):
        return _filter_by_broadcast(rows.withColumns(hash_cols)).select(*rows.columns)
    blocks = write_bucketed_blocks(
        rows, n_rows, BLOCK_ROWS, path or scratch_folder(spark, "blocks")
    )
    return _filter_by_block(blocks.withColumns(hash_cols)).select(*rows.columns)


def _filter_by_broadcast(rows: DataFrame) -> DataFrame:
    pairs = rows.select("_shard", *_BIT_COLUMNS).mapInArrow(
        _build_partial_filter_pairs, _FILTER_PAIR_SCHEMA
    )
    twice = pairs.groupBy("_shard").applyInArrow(
        _build_filter_words, "_shard long, _words array<long>"
    )
    is_set = (
        f"getbit(_words[shiftright({bit}, 6)], {bit} & 63) = 1" for bit in _BIT_COLUMNS
    )
    return rows.join(broadcast(twice), "_shard").filter(" AND ".join(is_set))


def _filter_by_block(rows: DataFrame) -> DataFrame:
    by_block = rows.select("_block", "_shard", *_BIT_COLUMNS).groupBy("_block")
    pairs = by_block.applyInArrow(
        _build_block_filter_pair, f"{_FILTER_PAIR_SCHEMA}, _block long"
    )
    matches = pairs.groupBy("_shard").applyInArrow(
        _probe_shard, "_block long, positions array<long>"
    )
    return (
        rows.groupBy("_block")
        .cogroup(matches.groupBy("_block"))
        .applyInArrow(_filter_block_candidates, rows.schema)
    )


def _bit_positions(rows: pa.Table) -> np.ndarray:
    """Return global bit positions as an array with one column per input row."""
    return rows["_shard"].to_numpy() * SHARD_BITS + np.stack(
        [rows[bit].to_numpy() for bit in _BIT_COLUMNS]
    )


def _build_filter_pair(rows: pa.Table) -> pa.Table:
    once, counts = np.unique(_bit_positions(rows), return_counts=True)
    shards = np.unique(rows["_shard"].to_numpy())
    pair = [
        _pack_positions(positions, shards) for positions in (once, once[counts > 1])
    ]
    return pa.table([shards, *pair], ["_shard", "once", "twice"])


def _build_partial_filter_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
        yield from _build_filter_pair(pa.Table.from_batches(chunk)).to_batches()


def _build_block_filter_pair(rows: pa.Table) -> pa.Table:
    pair = _build_filter_pair(rows)
    return pair.append_column("_block", pa.repeat(rows["_block"][0], len(pair)))


def _merge_filter_pairs(batches: Iterable[pa.RecordBatch]) -> tuple[int, np.ndarray]:
    """Merge one shard's partial filter pairs and return its shard id and *twice* filter."""
    once, twice = np.zeros((2, SHARD_BITS), bool)
    for batch in batches:
        shard = batch["_shard"][0].as_py()
        counts = (
            np.bincount(_unpack_positions(batch["once"])[0], minlength=SHARD_BITS)
            + once
        )
        once, twice = counts > 0, twice | (counts > 1)
        twice[_unpack_positions(batch["twice"])[0]] = True
    return shard, twice


def _build_filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, twice = _merge_filter_pairs(batches)
    words = np.packbits(twice, bitorder="little").view("<i8")
    yield pa.record_batch(
        {"_shard": [shard], "_words": pa.ListArray.from_arrays([0, len(words)], words)}
    )


def _probe_shard(pairs: pa.Table) -> pa.Table:
    """Return each block's bits that are set in this shard's *twice* filter, omitting blocks with none.

    Bits are deduplicated within a block, so even a value present in every row costs one row per block.
    """
    shard, twice = _merge_filter_pairs(pairs.to_batches())
    probe_bits, offsets = _unpack_positions(pairs["once"].combine_chunks())
    is_set = twice[probe_bits]
    offsets = lengths_to_offsets(is_set)[offsets].astype(np.int32)
    positions = pa.ListArray.from_arrays(
        offsets, shard * SHARD_BITS + probe_bits[is_set]
    )
    return pa.table({"_block": pairs["_block"], "positions": positions}).filter(
        np.diff(offsets) > 0
    )


def _filter_block_candidates(rows: pa.Table, answers: pa.Table) -> pa.Table:
    twice = answers["positions"].combine_chunks().flatten().to_numpy()
    return rows.filter(np.isin(_bit_positions(rows), twice, kind="sort").all(axis=0))


def _pack_positions(positions: np.ndarray, shards: np.ndarray) -> pa.Array:
    """Delta-encode sorted global bit positions as varints, with one binary value per shard."""
    shard_ids, local_positions = np.divmod(positions, SHARD_BITS)
    deltas = np.diff(local_positions, prepend=0)
    shard_starts = find_run_offsets(shard_ids)[:-1]
    deltas[shard_starts] = local_positions[shard_starts]
    return varints.encode_varints(
        deltas, np.append(np.searchsorted(shard_ids, shards), len(shard_ids))
    )


def _unpack_positions(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed values into a flat array of shard-local positions and each value's offsets."""
    deltas, offsets = varints.decode_varints(packed)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
