"""Best-fit-decreasing bin packing in bulk-synchronous steps of a few shuffles each.

Each step range-sorts the waiting pieces together with the gaps (free space in open sequences), by
descending size with gaps first on ties. Assignment then reduces to bracket matching: with gaps as
opening brackets and pieces as closing brackets, each piece matches the tightest gap not taken by a
larger piece. Pieces competing for a gap are assigned in rank order, and the rest fall through to the
next gaps. Matching brackets are adjacent among rows of equal nesting depth, and depth is derived from
a row's rank, so matching is a window partitioned by depth, with at most two rows per size in each
partition.

A gap exposes one slot per copy of the largest waiting piece that it can hold. New sequences are
opened only for the largest pieces, so that smaller pieces fill the remaining gaps. The remaining sizes
shrink geometrically, so the number of steps depends on the capacity rather than the data volume.
Only counts per size and range partition are collected to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tillwatch.llm.batches import quoted_col
from tillwatch.llm.tables import ROW_BITS, ScratchDir, range_sort, ranked, store
from tillwatch.session import literal_table

# Row kinds. The key column holds the sequence ID for gaps and placed pieces, and the rank for
# waiting pieces.
GAP, WAITING, PLACED = range(3)


def pack_best_fit(
    pieces_df: DataFrame,
    capacity: int,
    length_col: str = "length",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, contiguous from 0.

    ``ties`` lists the tie-breaker columns for pieces of equal length; if they form a unique key, the
    result is independent of partitioning. Duplicate rows are separate pieces. Pieces whose length is
    null, below 1 or above the capacity get nulls. Existing columns with either output name are
    replaced; all others are preserved and shuffled only once, at the end.
    """
    passthrough_names = [
        name
        for name in pieces_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    indexed_df = pieces_df.select(
        struct("*").alias("piece"), monotonically_increasing_id().alias("row")
    )
    indexed_df = store(indexed_df, "pieces")
    piece = col("piece")
    tie_breaker = struct(lit(0), *(piece[name] for name in ties)).alias("ties")
    sizes_df = indexed_df.select(
        "row", piece[length_col].cast("long").alias("size"), tie_breaker
    )
    with ScratchDir(pieces_df.sparkSession, "best-fit") as scratch:
        valid_df = sizes_df.filter(col("size").between(1, capacity))
        step_dfs = _pack(
            ranked(valid_df, [desc("size"), "ties", "row"], scratch), capacity, scratch
        )
        placed_df = reduce(DataFrame.unionByName, step_dfs).filter(
            col("kind") == PLACED
        )
        placed_df = store(placed_df.select("row", "key", "offset"), "placements")
    passthrough_cols = (piece[name].alias(name) for name in passthrough_names)
    return indexed_df.join(placed_df, "row", "left").select(
        *passthrough_cols, quoted_col("key").alias("sequence_id"), "offset"
    )


def _entry_struct_sql(
    kind: int, size: str, key: str, row: str = "NULL", offset: str = "NULL"
) -> str:
    values = {"size": size, "key": key, "row": row, "offset": offset}
    return f"struct({kind} AS kind, {', '.join(f'bigint({v}) AS `{k}`' for k, v in values.items())})"


def _pack(pieces_df: DataFrame, capacity: int, scratch: ScratchDir) -> list[DataFrame]:
    """Return the state after each packing step. Pieces over half the capacity each open a sequence up front."""
    spark = pieces_df.sparkSession
    is_large = f"2 * size > {capacity}"
    new_sequence_sql = f"{_entry_struct_sql(PLACED, 'size', 'rank', 'row', '0')}, {_entry_struct_sql(GAP, f'{capacity} - size', 'rank')}"
    waiting_sql = _entry_struct_sql(WAITING, "size", "rank", "row")
    state_df = pieces_df.selectExpr(
        f"inline(IF({is_large}, array({new_sequence_sql}), array({waiting_sql})))"
    )
    n_sequences = pieces_df.filter(is_large).count()
    step_dfs, min_piece_size = [], 1
    while True:
        state_df = state_df.filter(f"kind != {GAP} OR size >= {min_piece_size}")
        state_df = range_sort(state_df, [desc("size"), "kind", "key"], scratch)
        step_dfs.append(state_df)
        state_df = state_df.filter(col("kind") != PLACED).withColumn(
            "part", shiftright("position", ROW_BITS)
        )
        runs = state_df.groupBy("size", "kind", "part")
        runs = runs.agg(
            F.min("position").alias("first"), count("*").alias("n")
        ).collect()
        counts: dict[int, Counter] = {GAP: Counter(), WAITING: Counter()}
        for run in runs:
            counts[run.kind][run.size] += run.n
        if not counts[WAITING]:
            return step_dfs

        min_piece_size = min(counts[WAITING])
        n_new = count_sequences_to_open(counts[WAITING], counts[GAP], capacity)
        new_gap_sql = _entry_struct_sql(GAP, str(capacity), f"id + {n_sequences}")
        new_gaps_df = spark.range(n_new).selectExpr(
            f"inline(array({new_gap_sql}))", "id AS position", "-1L AS part"
        )
        runs.append(Row(size=capacity, kind=GAP, part=-1, first=0, n=n_new))
        n_sequences += n_new
        depths_df = literal_table(
            spark,
            _compute_run_depths(runs, max(counts[WAITING])),
            "size long, kind int, part long, first long, depth long, slots long, lowest long",
        )
        # Small enough to broadcast: at most two runs per size, plus one per range partition.
        state_df = _match_pieces_to_slots(
            state_df.unionByName(new_gaps_df).join(
                broadcast(depths_df), ["size", "kind", "part"]
            ),
            capacity,
        )


def count_sequences_to_open(
    waiting_counts: Mapping[int, int], gap_counts: Mapping[int, int], capacity: int
) -> int:
    """Count the new sequences needed for the largest waiting pieces once existing gaps are filled.

    The largest pieces are those that fit about as many times per sequence as the maximum size does.
    """
    min_per_sequence = capacity // max(waiting_counts)
    max_per_sequence = max(min_per_sequence, 2 * min_per_sequence - 4)
    sizes = sorted(
        size for size in waiting_counts if capacity // size <= max_per_sequence
    )
    sequences_needed, used_slots = 0.0, 0
    for size in reversed(sizes):
        total_slots = sum(n * (gap // size) for gap, n in gap_counts.items())
        n_placed = min(waiting_counts[size], total_slots - used_slots)
        used_slots += n_placed
        sequences_needed += (waiting_counts[size] - n_placed) / (capacity // size)
    return math.ceil(sequences_needed)


def _compute_run_depths(runs: list[Row], max_piece_size: int) -> list[tuple]:
    """Compute the starting depth, slots per row and minimum later depth for each run of equal rows."""
    runs = sorted(runs, key=lambda run: (run.part, run.first))
    slots = [
        max(run.size // max_piece_size, 1) if run.kind == GAP else -1 for run in runs
    ]
    depth = min_depth = sum(
        run.n * slots_per_row for run, slots_per_row in zip(runs, slots, strict=True)
    )
    run_depths = []
    for run, slots_per_row in zip(reversed(runs), reversed(slots), strict=True):
        min_depth = min(min_depth, depth)
        depth -= run.n * slots_per_row
        run_depths.append(
            (run.size, run.kind, run.part, run.first, depth, slots_per_row, min_depth)
        )
    return run_depths


def _match_pieces_to_slots(state_df: DataFrame, capacity: int) -> DataFrame:
    """Match pieces to slots and return the placed pieces, remaining gaps and unmatched pieces."""
    state_df = state_df.withColumn("depth", expr("depth + (position - first) * slots"))
    # Prune slots below the minimum later depth, since no piece can match them.
    is_reachable = expr(f"kind = {WAITING} OR depth + slots > lowest")
    levels_sql = f"IF(kind = {GAP}, sequence(greatest(depth, lowest) + 1, depth + slots), array(depth))"
    window_sql = "OVER (PARTITION BY level ORDER BY size DESC, kind)"
    brackets_df = state_df.filter(is_reachable).selectExpr(
        "kind", "size", "key", "row", f"explode({levels_sql}) AS level"
    )
    matched_df = brackets_df.selectExpr(
        "*",
        f"lead(struct(key, size, row)) {window_sql} AS taken",
        f"lag(kind) {window_sql} IS NULL AS unmatched",
    )
    grouped_df = (
        matched_df.filter(f"kind = {GAP} OR unmatched")
        .groupBy("kind", "size", "key", "row")
        .agg(expr(f"sort_array(collect_list(IF(kind = {GAP}, taken, NULL))) AS taken"))
    )
    used_size_sql = (
        "aggregate(slice(taken, 1, {}), 0L, (total, other) -> total + other.size)"
    )
    placed_sql = _entry_struct_sql(
        PLACED,
        "piece.size",
        "key",
        "piece.row",
        f"{capacity} - size + {used_size_sql.format('at')}",
    )
    gap_sql = _entry_struct_sql(
        GAP, f"size - {used_size_sql.format('size(taken)')}", "key"
    )
    remainder_sql = f"IF(kind = {GAP}, {gap_sql}, {_entry_struct_sql(WAITING, 'size', 'key', 'row')})"
    updated_df = grouped_df.selectExpr(
        f"inline(array_append(transform(taken, (piece, at) -> {placed_sql}), {remainder_sql}))"
    )
    return updated_df.unionByName(
        state_df.filter(~is_reachable).select(*updated_df.columns)
    )
