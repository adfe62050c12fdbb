"""Detect and redact PII using a character-level tagger combined with high-precision regex patterns."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from tillwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
)
from tillwatch.llm.batches import sanitize_text, with_computed_columns
from tillwatch.llm.bilstm_crf import N_CODES, OUTSIDE, Tagger, character_codes, fit
from tillwatch.llm.pii_examples import generate_synthetic_examples
from tillwatch.llm.pii_patterns import Span, find_pattern_spans
from tillwatch.llm.tables import sample_by_content, broadcast_object

# Structured kinds have a distinctive format; free-text kinds may be ordinary words.
STRUCTURED_KINDS = ("email", "ip", "card", "phone", "ssn", "secret")
FREE_TEXT_KINDS = ("name", "address")
PII_KINDS = STRUCTURED_KINDS + FREE_TEXT_KINDS

# Each window predicts tags for its core and reads a margin on either side for context.
CORE_CHARS = 224
MARGIN_CHARS = 16
WINDOW_BATCH_SIZE = 1024

_IS_LETTER_OR_DIGIT = np.array(
    [code < 128 and chr(code).isalnum() for code in range(N_CODES)]
)


@dataclass(frozen=True)
class TaggerTrainingConfig:
    """Model size and training settings. At most ``sample_rows`` labelled rows are collected to the driver."""

    inputs: int = 9
    hidden: int = 14
    steps: int = 1000
    sample_rows: int = 20_000
    sample_bytes: int = 20_000_000
    seed: int = 0


def fit_tagger(
    examples: Iterable[tuple[str, Iterable[Span]]],
    config: TaggerTrainingConfig = TaggerTrainingConfig(),
) -> Tagger:
    """Train a tagger on random windows of texts labelled with (start, end, kind) spans of ``PII_KINDS``."""
    texts = [" " * CORE_CHARS]
    labels = [np.zeros(CORE_CHARS, np.uint8)]
    for text, spans in examples:
        texts.append(text + " " * MARGIN_CHARS)
        labels.append(np.full(len(texts[-1]), OUTSIDE, np.uint8))
        for start, end, kind in spans:
            labels[-1][start:end] = PII_KINDS.index(kind) + 1
    codes = character_codes("".join(texts))
    tags = np.concatenate(labels)
    rng = np.random.default_rng(config.seed)

    def sample_batch(step: int) -> tuple[np.ndarray, np.ndarray]:
        # Short windows train faster; occasional long ones keep the LSTM state from drifting.
        length, batch_size = (CORE_CHARS, 16) if step % 10 == 0 else (56, 64)
        indices = np.arange(length)[:, None] + rng.integers(
            0, len(codes) - length + 1, batch_size
        )
        return codes[indices], tags[indices]

    # Decoding is quadratic in the number of tags, so include free-text kinds only if they occur.
    n_tags = max(int(tags.max()), len(STRUCTURED_KINDS)) + 1
    tagger = Tagger.untrained(n_tags, config.inputs, config.hidden, rng)
    return fit(tagger, sample_batch, config.steps)


def train_tagger(
    labelled: DataFrame, config: TaggerTrainingConfig = TaggerTrainingConfig()
) -> Tagger:
    """Train a tagger on a bounded sample of rows with ``text`` and ``spans`` (kind, start, end).

    Null texts and span lists are treated as empty. Spans with a null or an unknown kind are ignored.
    """
    examples = labelled.select(sanitize_text("text").alias("text"), "spans")
    row_count, total_bytes = examples.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    fraction = min(
        config.sample_rows / (row_count or 1), config.sample_bytes / (total_bytes or 1)
    )

    def filter_valid_spans(spans: Iterable) -> list[Span]:
        non_null = [span for span in spans if span and None not in span]
        return [
            (span.start, span.end, span.kind)
            for span in non_null
            if span.kind in PII_KINDS
        ]

    sample = sample_by_content(examples, "text", fraction, config.sample_rows).collect()
    return fit_tagger(
        ((text, filter_valid_spans(spans or ())) for text, spans in sample), config
    )


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained on synthetic data in a few seconds, for corpora without labelled spans."""
    return fit_tagger(generate_synthetic_examples(6000))


def tag_texts(tagger: Tagger, texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield an array of per-character tags for each text.

    Overlapping windows are decoded independently, and each character takes its tag from the window
    whose core contains it. Texts are padded with spaces so that no window spans two texts.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    window_counts = -(-lengths // CORE_CHARS)
    margin = " " * MARGIN_CHARS
    padded = (
        text.ljust(n * CORE_CHARS) for text, n in zip(texts, window_counts, strict=True)
    )
    codes = character_codes(margin + margin.join(padded) + margin)
    window_offsets = lengths_to_offsets(window_counts)
    starts = (
        np.arange(window_offsets[-1]) * CORE_CHARS
        + offsets_to_parent_indices(window_offsets) * MARGIN_CHARS
    )

    tags = np.empty((len(starts), CORE_CHARS), np.uint8)
    for batch in np.array_split(
        np.arange(len(starts)), len(starts) // WINDOW_BATCH_SIZE + 1
    ):
        indices = np.arange(CORE_CHARS + 2 * MARGIN_CHARS)[:, None] + starts[batch]
        tags[batch] = tagger.decode(codes.take(indices))[MARGIN_CHARS:-MARGIN_CHARS].T
    for offset, length in zip(window_offsets[:-1] * CORE_CHARS, lengths, strict=True):
        yield tags.ravel()[offset : offset + length]


def span_margin(tagger: Tagger, text: str, span: Span) -> float:
    """Return the CRF log odds of tagging the whole span as its kind versus ``OUTSIDE``."""
    start, end, kind = span
    tag = PII_KINDS.index(kind) + 1
    length = end - start
    transitions = tagger.transitions
    core_length = min(length, CORE_CHARS)
    indices = np.arange(core_length + 2 * MARGIN_CHARS)[:, None] + np.arange(
        0, length, core_length
    )
    context = (
        text[max(start - MARGIN_CHARS, 0) : start].rjust(MARGIN_CHARS)
        + text[start : end + MARGIN_CHARS]
    )
    emissions = tagger.emissions(
        character_codes(context.ljust(indices.max() + 1))[indices]
    )[MARGIN_CHARS:-MARGIN_CHARS]
    emission_gain = (emissions[:, tag] - emissions[:, OUTSIDE]).T.ravel()[:length].sum()
    transition_score = (
        transitions[OUTSIDE, tag]
        + (length - 1) * transitions[tag, tag]
        + transitions[tag, OUTSIDE]
    )
    return float(
        emission_gain + transition_score - (length + 1) * transitions[OUTSIDE, OUTSIDE]
    )


def reconcile_spans(
    text: str,
    tags: np.ndarray,
    pattern_spans: Sequence[Span],
    tagger: Tagger | None = None,
) -> list[Span]:
    """Return the spans that the predicted tags add to ``pattern_spans`` across the whole text.

    Tagged ranges are expanded to alphanumeric word boundaries and merged across windows. Each gets
    its kind by majority vote of its tagged characters. If pattern spans cover at least half of a
    range, only its uncovered parts are kept. If ``tagger`` is given, spans without a positive
    ``span_margin`` are dropped. Spans are not filtered by kind or length.
    """
    if not tags.any():
        return []
    ranges: list[list[int]] = []
    run_offsets = find_run_offsets(tags != OUTSIDE).tolist()
    is_alnum = _IS_LETTER_OR_DIGIT[character_codes(text)]
    boundaries = np.flatnonzero(
        np.concatenate([[True], ~(is_alnum[:-1] & is_alnum[1:]), [True]])
    )
    for start, end in itertools.pairwise(run_offsets):
        if tags[start] != OUTSIDE:
            start, end = boundaries[
                [
                    boundaries.searchsorted(start, "right") - 1,
                    boundaries.searchsorted(end),
                ]
            ].tolist()
            if ranges and start <= ranges[-1][1]:
                start = ranges.pop()[0]
            ranges.append([start, end])

    known_mask = np.zeros(len(text), bool)
    for start, end, _ in pattern_spans:
        known_mask[start:end] = True
    new_spans = []
    for start, end in _subtract_known_spans(ranges, known_mask):
        span_text = text[start:end].strip()
        start = text.index(span_text, start)
        end = start + len(span_text)
        votes = np.bincount(tags[start:end], minlength=len(PII_KINDS) + 1)[1:]
        span = start, end, PII_KINDS[votes.argmax()]
        if votes.any() and (tagger is None or span_margin(tagger, text, span) > 0):
            new_spans.append(span)
    return new_spans


def _subtract_known_spans(
    ranges: list[list[int]], known_mask: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield each range unchanged, or only its uncovered parts if ``known_mask`` covers at least half."""
    for start, end in ranges:
        if 2 * known_mask[start:end].sum() < end - start:
            yield start, end
        else:
            parts = itertools.pairwise(
                (start + find_run_offsets(known_mask[start:end])).tolist()
            )
            yield from (part for part in parts if not known_mask[part[0]])


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace spans, sorted by start, with placeholders such as ``<EMAIL>``. Overlapping spans share one."""
    parts, cursor = [], 0
    for start, end, kind in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def with_pii_redaction(
    docs: DataFrame, text_col: str = "text", tagger: Tagger | None = None
) -> DataFrame:
    """Add each document's PII ``spans`` and ``redacted`` text, without a shuffle.

    Each span has a kind, a start and exclusive end in code points, and ``learned``, which is false
    for pattern matches. Spans are sorted by start, then in ``PII_KINDS`` order. The tagger scans
    the full text and can only add spans to the pattern matches.

    Null texts are treated as empty and have no spans. Texts and spans may have any length. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. Other
    columns are preserved unless an output column overwrites them.
    """
    broadcast_tagger = broadcast_object(docs.sparkSession, tagger or default_tagger())

    def redact_batch(batch: pa.Array) -> Sequence:
        texts, spans, redacted = batch.to_pylist(), [], []
        for text, tags in zip(
            texts, tag_texts(broadcast_tagger.value, texts), strict=True
        ):
            pattern_spans = find_pattern_spans(text)
            doc_spans = [(*span, False) for span in pattern_spans]
            doc_spans += [
                (*span, True)
                for span in reconcile_spans(
                    text, tags, pattern_spans, broadcast_tagger.value
                )
            ]
            doc_spans.sort(key=lambda span: (span[0], PII_KINDS.index(span[2])))
            spans.append(
                [(kind, start, end, learned) for start, end, kind, learned in doc_spans]
            )
            redacted.append(redact(text, (span[:3] for span in doc_spans)))
        return [spans, redacted]

    span_type = "struct<kind: string, start: long, end: long, learned: boolean>"
    return with_computed_columns(
        docs,
        [sanitize_text(text_col)],
        redact_batch,
        f"spans array<{span_type}>, redacted string",
    )
