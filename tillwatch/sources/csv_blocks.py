"""Detect record boundaries in a CSV file split independently of the preceding splits.

A line break ends a record unless it is inside quotes, so the only state needed from earlier in the
file is one bit: whether the split starts inside quotes. Each split is parsed speculatively for both
states in one pass, and the correct result is selected once the splits have exchanged that bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# RFC 4180 grammar for one line, by initial quote state. The last field may continue on the next line.
_QUOTED_TEXT = '(?:[^"]|"")*'
_CELL = f'(?:"{_QUOTED_TEXT}"|[^",]*)'
_LINE_STARTING_OUTSIDE_QUOTES = f'(?:{_CELL},)*(?:{_CELL}\r?|"{_QUOTED_TEXT})'
_LINE_STARTING_INSIDE_QUOTES = (
    f'{_QUOTED_TEXT}(?:"(?:\r?|,{_LINE_STARTING_OUTSIDE_QUOTES}))?'
)

# A block's parse result for one initial quote state. Its n-th record or fragment spans lines ``firsts[n]``
# to ``lasts[n]``. ``before`` and ``through`` count the split's records completed by the start and end of
# the block. ``fault`` is the split-relative number of the block's first record with malformed quotes.
_PARSE_RESULT_TYPE = pa.struct(
    {
        "firsts": pa.list_(pa.int32()),
        "lasts": pa.list_(pa.int32()),
        "begins_open": pa.bool_(),
        "ends_open": pa.bool_(),
        "before": pa.int64(),
        "through": pa.int64(),
        "fault": pa.int64(),
    }
)
BLOCK_COLUMNS = """file_name string, split long, block long, lines array<binary>, flips long,
    readings array<struct<firsts array<int>, lasts array<int>, begins_open boolean, ends_open boolean,
                          before long, through long, fault long>>"""


class LineFlags(NamedTuple):
    """Per-line masks: odd quote count, blank, and valid when starting outside or inside quotes."""

    flips: np.ndarray
    blank: np.ndarray
    sound_outside: np.ndarray
    sound_inside: np.ndarray

    @classmethod
    def of_csv(cls, lines: pa.Array) -> LineFlags:
        quote_counts = pc.count_substring(lines, '"').to_numpy()
        quoted_indices = np.flatnonzero(quote_counts)
        valid = np.ones((2, len(lines)), bool)
        for mask, grammar in zip(
            valid,
            (_LINE_STARTING_OUTSIDE_QUOTES, _LINE_STARTING_INSIDE_QUOTES),
            strict=True,
        ):
            mask[quoted_indices] = _matches(lines.take(quoted_indices), grammar)
        return cls(quote_counts % 2 == 1, _matches(lines, "\r?"), *valid)

    @classmethod
    def of_plain_text(cls, lines: pa.Array) -> LineFlags:
        """Return flags that treat every line as a record, including blank lines."""
        all_false = np.zeros(len(lines), bool)
        return cls(all_false, all_false, ~all_false, ~all_false)


@dataclass
class ParseCursor:
    """Parser state within a split, for one assumed initial quote state."""

    in_quotes: bool
    records: int = 0

    def read(self, flags: LineFlags) -> dict:
        """Advance past a block of lines and return its parse result."""
        open_after = np.logical_xor.accumulate(flags.flips) ^ self.in_quotes
        open_before = open_after ^ flags.flips
        in_record = open_before | ~flags.blank
        starts = in_record & ~open_before
        ends = in_record & ~open_after
        invalid_indices = np.flatnonzero(
            ~np.where(open_before, flags.sound_inside, flags.sound_outside)
        )
        result = {
            "begins_open": self.in_quotes,
            "ends_open": bool(open_after[-1]),
            "before": self.records,
            "through": self.records + int(ends.sum()),
            "fault": (
                self.records + int(ends[: invalid_indices[0]].sum()) + 1
                if len(invalid_indices)
                else None
            ),
        }
        starts[0] |= result["begins_open"]
        ends[-1] |= result["ends_open"]
        self.in_quotes, self.records = result["ends_open"], result["through"]
        first_lines, last_lines = (
            np.flatnonzero(mask).astype(np.int32) for mask in (starts, ends)
        )
        return {**result, "firsts": first_lines, "lasts": last_lines}


def pack_blocks(
    is_csv: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack (``file_name``, ``split``, line) rows, given in scan order, into one row per batch and split."""
    compute_flags = LineFlags.of_csv if is_csv else LineFlags.of_plain_text
    chunks = (chunk for batch in batches for chunk in _group_by_split(batch))
    for _, blocks in itertools.groupby(
        chunks, lambda chunk: (chunk[0][0].as_py(), chunk[1][0].as_py())
    ):
        cursors = ParseCursor(in_quotes=False), ParseCursor(in_quotes=True)
        for block_index, block in enumerate(blocks):
            file_names, splits, lines = block.columns
            flags = compute_flags(lines)
            parse_results = [cursor.read(flags) for cursor in cursors]
            yield pa.record_batch(
                {
                    "file_name": file_names[:1],
                    "split": splits[:1],
                    "block": [block_index],
                    "lines": pa.ListArray.from_arrays([0, len(lines)], lines),
                    "flips": [int(flags.flips.sum())],
                    "readings": pa.array([parse_results], pa.list_(_PARSE_RESULT_TYPE)),
                }
            )


def _group_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    key_changed = pc.or_(
        *(pc.not_equal(values[1:], values[:-1]) for values in batch.columns[:2])
    )
    bounds = [
        0,
        *(i + 1 for i in pc.indices_nonzero(key_changed).to_pylist()),
        len(batch),
    ]
    return (batch[start:end] for start, end in itertools.pairwise(bounds))


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, rf"\A{pattern}\z").to_numpy(
        zero_copy_only=False
    )
