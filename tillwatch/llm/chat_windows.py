"""Split conversations into training windows that fit a token budget."""

from __future__ import annotations

import hashlib
import itertools
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from tillwatch.llm.batches import (
    SLICE_BYTES,
    ddl_to_arrow_schema,
    to_record_batch,
    vectorize,
    sanitize_text,
    with_computed_columns,
)
from tillwatch.llm.chat_template import parse_turns, render_turn, unescape
from tillwatch.llm.tables import join_lookup, broadcast_object, store
from tillwatch.llm.tokenizer import TextEncoder
from tillwatch.operators.groups import (
    OrderedGroups,
    detect_skewed_groups,
    apply_over_groups,
    route,
)

ROWS_PER_BATCH = 256

TURN_ORDER = ("turn", "role", "text")

WINDOW_FIELDS = (
    "first_turn long, repeated_turns int, new_turns int, n_tokens long, over_budget boolean, "
    "text string, loss_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a window and for the history it may repeat in addition to the system turn.

    A conversation longer than ``section_turns`` is split into sections of about that size and formatted
    in parallel. Sections align with window boundaries, so this setting never changes the result.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024
    tokenizer_path: str | None = None


def build_chat_windows(
    turns_df: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format ``turns_df`` (conv_id, turn, role, text) as windows of complete turns.

    A window's ``text`` starts with ``repeated_turns`` context turns (the active system turn and the
    most recent history that fits), followed by ``new_turns`` turns starting at position ``first_turn``.
    ``loss_spans`` holds code point offsets for the text of new assistant turns only, so each
    assistant message is a training target exactly once. Nothing is truncated: a turn that doesn't fit
    alongside the system turn gets its own window, flagged ``over_budget``.

    Null texts and roles are treated as empty. Turns are sorted by turn number (nulls last), role and
    text, and duplicate rows are kept as separate turns. Rows with null ids form one conversation.
    Empty input produces no windows. Other columns are ignored.
    """
    encoder = broadcast_object(
        turns_df.sparkSession, TextEncoder(budget.tokenizer_path)
    )
    schema_ddl = (
        f"conv_id {turns_df.schema['conv_id'].dataType.simpleString()}, {WINDOW_FIELDS}"
    )
    schema = ddl_to_arrow_schema(schema_ddl)

    def build_window_rows(sections: Sequence[dict]) -> Iterator[tuple]:
        prepared_sections = [
            (row["conv_id"], *_prepend_system_turn(row)) for row in sections
        ]
        _render_and_count_tokens(
            [turn for _, turns, _ in prepared_sections for turn in turns], encoder.value
        )
        for conv_id, turns, start in prepared_sections:
            yield from (
                (conv_id, *window)
                for window in _split_section_into_windows(turns, start, budget)
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        window_chunks = map(build_window_rows, _iter_row_chunks(batches))
        return _to_record_batches(itertools.chain.from_iterable(window_chunks), schema)

    return _split_into_sections(turns_df, budget, encoder).mapInArrow(
        process_partition, schema_ddl
    )


def _iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Yield rows in order, in chunks of at most a few megabytes. An oversized row gets its own chunk."""
    for batch in batches:
        if len(batch) > ROWS_PER_BATCH or len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            middle = len(batch) // 2
            yield from _iter_row_chunks([batch[:middle], batch[middle:]])
        elif len(batch):
            yield batch.to_pylist()


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(rows, ROWS_PER_BATCH)):
        yield to_record_batch(list(zip(*chunk, strict=True)), schema)


def _split_into_sections(
    turns_df: DataFrame, budget: WindowBudget, encoder: Broadcast
) -> DataFrame:
    """Collect each section's turns from position ``first``, preceded by history from the previous section.

    The turn at ``first`` also stores the text of the latest preceding system turn in ``system``.
    """

    def add_position_and_system_turn(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        df = groups.running_sum(df, "count", "1L").withColumn("place", col("count") - 1)
        return groups.previous(df, "system", "IF(role = 'system', text, NULL)")

    def assign_single_section(df: DataFrame) -> DataFrame:
        return apply_over_groups(
            df, ["conv_id"], TURN_ORDER, add_position_and_system_turn, None
        ).withColumn("first", lit(0).cast("long"))

    def assign_multiple_sections(df: DataFrame) -> DataFrame:
        df = apply_over_groups(
            df,
            ["conv_id"],
            TURN_ORDER,
            add_position_and_system_turn,
            detect_skewed_groups(df, ["conv_id"]),
        )
        block_key = struct(
            "conv_id", expr(f"place DIV {budget.section_turns} AS number")
        )
        df = df.withColumn("block", block_key)
        joined_df = join_lookup(
            df,
            store(_compute_section_ranges(df, budget, encoder), "chat-sections"),
            "block",
        )
        return joined_df.filter(
            f"place >= first - {budget.history_turns} AND place < end"
        ).drop("block", "end")

    text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    turns_df = turns_df.select("conv_id", "turn", *text_cols)
    sectioned_df = route(
        turns_df,
        detect_skewed_groups(turns_df, ["conv_id"], budget.section_turns),
        assign_single_section,
        assign_multiple_sections,
    )
    turn_struct = expr(
        "struct(place, role, text, IF(place = first, system, NULL) AS system)"
    )
    return sectioned_df.groupBy("conv_id", "first").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )


def _compute_section_ranges(
    turns_df: DataFrame, budget: WindowBudget, encoder: Broadcast
) -> DataFrame:
    """Return each section's range [``first``, ``end``), with one row per ``block`` it needs turns from.

    Each window starts where the previous one ends, so boundaries must be computed sequentially. Only a
    conversation's token counts are shuffled to one task, one row per block, and read in constant memory.
    """
    schema_ddl = f"conv_id {turns_df.schema['conv_id'].dataType.simpleString()}, first long, end long"
    schema = ddl_to_arrow_schema(schema_ddl)

    def count_tokens(texts: pa.Array, roles: pa.Array) -> Sequence:
        turns = pa.table({"text": texts, "role": roles}).to_pylist()
        _render_and_count_tokens(turns, encoder.value)
        return [[turn["tokens"] for turn in turns]]

    def find_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(
            itertools.chain.from_iterable(_iter_row_chunks(batches)),
            itemgetter("conv_id"),
        )
        range_rows = (
            (conv_id, *bounds)
            for conv_id, blocks in conversations
            for bounds in _split_at_window_boundaries(blocks, budget)
        )
        return _to_record_batches(range_rows, schema)

    token_counts = sort_array(
        collect_list(
            expr("struct(place, tokens, IF(role = 'system', role, '') AS role)")
        )
    )
    counted_df = with_computed_columns(
        turns_df, ["text", "role"], count_tokens, "tokens long"
    )
    blocks_df = (
        counted_df.groupBy("block")
        .agg(token_counts.alias("turns"))
        .select("block.*", "turns")
    )
    sorted_df = blocks_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "number"
    )
    block_size = budget.section_turns
    history_turns = budget.history_turns
    block_numbers_expr = f"explode(sequence(greatest(first - {history_turns}, 0) DIV {block_size}, (end - 1) DIV {block_size})) AS number"
    ranges_df = sorted_df.mapInArrow(find_ranges, schema_ddl).selectExpr(
        "*", block_numbers_expr
    )
    return ranges_df.select(struct("conv_id", "number").alias("block"), "first", "end")


def _split_at_window_boundaries(
    blocks: Iterable[dict], budget: WindowBudget
) -> Iterator[tuple[int, int]]:
    """Yield section ranges by splitting a conversation at the start of each block's last window."""
    turns, start, section_start = [], 0, 0
    for block in blocks:
        turns += block["turns"]
        token_counts, roles = (
            [turn[name] for turn in turns] for name in ("tokens", "role")
        )
        *_, (_, last_window) = choose_spans(token_counts, roles, start, budget)
        if (boundary := turns[last_window.start]["place"]) > section_start:
            yield section_start, boundary
            section_start = boundary
        history_start = max(last_window.start - budget.history_turns, 0)
        active_system = [
            turn for turn in turns[:history_start] if turn["role"] == "system"
        ][-1:]
        turns, start = (
            active_system + turns[history_start:],
            len(active_system) + last_window.start - history_start,
        )
    yield section_start, turns[-1]["place"] + 1


def _prepend_system_turn(section: dict) -> tuple[list[dict], int]:
    """Prepend the inherited system turn if needed, and return the turns and the first new turn's index."""
    turns = section["turns"]
    start = section["first"] - turns[0]["place"]
    system_text = turns[start]["system"]
    if system_text is None or any(turn["role"] == "system" for turn in turns[:start]):
        return turns, start
    return [{"role": "system", "text": system_text}, *turns], start + 1


def _render_and_count_tokens(turns: list[dict], encoder: TextEncoder) -> None:
    """Update each turn in place with its ``rendered`` string, its text's ``span`` in it and a ``tokens`` count."""
    for turn in turns:
        opening, text, closing = render_turn(turn["role"], turn["text"])
        turn.update(
            rendered=opening + text + closing, span=(len(opening), len(opening + text))
        )
    encoded = encoder.encode(pa.array([turn["rendered"] for turn in turns]))
    for turn, token_ids in zip(turns, encoded, strict=True):
        turn["tokens"] = len(token_ids)


def _split_section_into_windows(
    turns: list[dict], start: int, budget: WindowBudget
) -> Iterator[tuple]:
    token_counts, roles = (
        [turn[name] for turn in turns] for name in ("tokens", "role")
    )
    for context_indices, new_indices in choose_spans(
        token_counts, roles, start, budget
    ):
        window_turns = [turns[i] for i in [*context_indices, *new_indices]]
        loss_spans, turn_offset = [], 0
        for i, turn in enumerate(window_turns):
            if i >= len(context_indices) and turn["role"] == "assistant":
                loss_spans.append(
                    tuple(turn_offset + offset for offset in turn["span"])
                )
            turn_offset += len(turn["rendered"])
        n_tokens = sum(turn["tokens"] for turn in window_turns)
        text = "".join(turn["rendered"] for turn in window_turns)
        first_turn = turns[new_indices.start]["place"]
        yield first_turn, len(context_indices), len(
            new_indices
        ), n_tokens, n_tokens > budget.max_tokens, text, loss_spans


def choose_spans(
    token_counts: Sequence[int], roles: Sequence[str], start: int, budget: WindowBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the context and new turn indices of each window from ``start``, using token count prefix sums."""
    prefix_sums = [0, *itertools.accumulate(token_counts)]
    system_indices = [i for i, role in enumerate(roles) if role == "system"]
    while start < len(token_counts):
        active_system = system_indices[: bisect_right(system_indices, start)][-1:]
        repeated_system = [i for i in active_system if i < start]
        available_tokens = budget.max_tokens - sum(
            token_counts[i] for i in repeated_system
        )
        history_budget = max(
            min(budget.history_tokens, available_tokens - token_counts[start]), 0
        )
        # Exclude history before the active system turn, since it was written under different instructions.
        lower_bounds = [
            start - budget.history_turns,
            *(min(i + 1, start) for i in active_system),
        ]
        history_start = max(
            bisect_left(prefix_sums, prefix_sums[start] - history_budget), *lower_bounds
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        yield [*repeated_system, *range(history_start, start)], range(start, end)
        start = end


def with_token_mask(
    windows_df: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Add each window's training inputs: ``input_ids`` and a ``loss_mask`` of the same length.

    A token is a target if any of its characters falls within ``loss_spans``. Null texts and span lists
    are treated as empty. Existing columns with either output name are replaced; the rest are preserved.
    """
    encoder = broadcast_object(
        windows_df.sparkSession, TextEncoder(budget.tokenizer_path)
    )

    def tokenize_with_mask(
        text: str, spans: list[dict] | None
    ) -> tuple[list[int], list[bool]]:
        token_ids, offsets = encoder.value.locate(text)
        is_target = np.zeros(len(text), bool)
        for span in spans or ():
            is_target[span["start"] : span["end"]] = True
        count_at_start, count_at_end = np.append(0, np.cumsum(is_target))[offsets].T
        return token_ids, (count_at_end > count_at_start).tolist()

    schema_ddl = "input_ids array<int>, loss_mask array<boolean>"
    return with_computed_columns(
        windows_df,
        [sanitize_text("text"), "loss_spans"],
        vectorize(tokenize_with_mask),
        schema_ddl,
    )


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Parse the windows and compute per-conversation digests for validation against the source.

    Returns ``n_turns``, ``turns_sha256`` (over each turn's newline-terminated role and text), the code
    point count and digest of the unescaped loss span text, and the windows' total length and count.
    SHA-256 is sequential, so each conversation's windows stream through one task in constant memory.
    """
    schema_ddl = (
        f"conv_id {windows_df.schema['conv_id'].dataType.simpleString()}, n_turns long, "
        "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
        "n_windows long"
    )
    schema = ddl_to_arrow_schema(schema_ddl)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(_iter_row_chunks(batches))
        conversations = itertools.groupby(rows, itemgetter("conv_id"))
        return _to_record_batches(
            (
                (conv_id, *_digest_conversation(windows))
                for conv_id, windows in conversations
            ),
            schema,
        )

    sorted_df = windows_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(digest_partition, schema_ddl)


def _digest_conversation(windows: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        formatted = window["text"]
        for role, text in itertools.islice(
            parse_turns(formatted), window["repeated_turns"], None
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(target_text.encode())
            loss_chars += len(target_text)
        formatted_chars += len(formatted)
        n_windows += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
