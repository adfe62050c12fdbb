"""Extract the main text of web pages as the maximum-scoring subsequence (Pasternack and Roth, 2009).

Words score positive and tags negative, using weights learned from labelled pages. The main content
is the highest-scoring contiguous token span. An element with a boilerplate hint (a candidate) is
first scored on its own, using weights learned for that hint. If its score is positive it is treated
like any other element; otherwise it is excluded, even if it lies within the span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from tillwatch.llm.batches import vectorize, sanitize_text, with_computed_columns
from tillwatch.llm.html_examples import generate_synthetic_pages
from tillwatch.llm.html_tokens import (
    N_CLASSES,
    N_FEATURES,
    TAG_CLASSES,
    ZONES,
    Page,
    parse_page,
    extract_text,
)
from tillwatch.llm.tables import sample_by_content

WEIGHT_SIGNS = np.where(np.arange(N_FEATURES) % N_CLASSES < len(TAG_CLASSES), -1.0, 1.0)
MIN_WEIGHT = 1e-9


def find_max_subarray(scores: np.ndarray) -> tuple[int, int]:
    """Return the maximum-sum range in linear time. Ties go to the earliest end, then the shortest range."""
    prefix_sums = np.append(0, np.cumsum(scores))
    end = int((prefix_sums - np.minimum.accumulate(prefix_sums)).argmax())
    return end - int(prefix_sums[end::-1].argmin()), end


def _score_token_overlap(page: Page, main_text: str) -> np.ndarray:
    """Return each token's word count, negated if its text doesn't appear in the labelled main text."""
    reference = " ".join(main_text.split())
    in_reference = [
        text is not None and " ".join(text.split()) in reference for text in page.texts
    ]
    return (
        np.where(in_reference, 1, -1) * page.sizes * (WEIGHT_SIGNS[page.features] > 0)
    )


def _parse_two_pass(
    markup: str, score_fn: Callable[[Page], np.ndarray]
) -> tuple[Page, Page]:
    """Return the page parsed as is, and reparsed ignoring the hints of candidates that score above 0."""
    page = parse_page(markup)
    content_ids = np.flatnonzero(np.bincount(page.suspects, score_fn(page))[1:] > 0) + 1
    return page, (
        parse_page(markup, set(content_ids.tolist())) if len(content_ids) else page
    )


def _span_gradient(weights: np.ndarray, page: Page, start: int, end: int) -> np.ndarray:
    """Return the span's log-likelihood gradient under a softmax over spans that start and end on a word."""
    prefix_sums = np.cumsum(scores := weights[page.features] * page.sizes)
    is_word = (WEIGHT_SIGNS[page.features] > 0) & (page.sizes > 0)
    log_forward = np.logaddexp.accumulate(
        np.where(is_word, scores - prefix_sums, -np.inf)
    )
    end_scores = np.where(is_word, prefix_sums, -np.inf)
    log_backward = np.logaddexp.accumulate(end_scores[::-1])[::-1]
    residuals = -np.exp(
        log_forward + log_backward - np.logaddexp.reduce(log_forward + end_scores)
    )
    residuals[start:end] += 1
    return np.bincount(page.features, residuals * page.sizes, N_FEATURES)


def _candidate_gradient(
    weights: np.ndarray, page: Page, is_content: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gradient for classifying boilerplate candidates as content.

    The logit is the candidate's score per ten tokens, so candidates of all sizes contribute equally.
    """
    scaled_sizes = (
        10
        * page.sizes
        / np.maximum(np.bincount(page.suspects, page.sizes), 1)[page.suspects]
    )
    probs = (
        1
        + np.tanh(np.bincount(page.suspects, weights[page.evidence] * scaled_sizes) / 2)
    ) / 2
    residuals = (is_content - probs)[page.suspects] * (page.suspects > 0)
    return np.bincount(page.evidence, residuals * scaled_sizes, N_FEATURES)


def _iter_gradient_fns(
    markup: str, main_text: str
) -> Iterator[Callable[[np.ndarray], np.ndarray]]:
    """Yield a log-likelihood gradient function for each training objective of a labelled page."""

    def score_weighted_overlap(page: Page) -> np.ndarray:
        # Favour recall: the span search can still drop boilerplate in an accepted candidate,
        # but content in a rejected candidate is lost.
        overlap = _score_token_overlap(page, main_text)
        return np.where(overlap > 0, 4 * overlap, overlap)

    raw_page, page = _parse_two_pass(markup, score_weighted_overlap)
    is_content = np.bincount(raw_page.suspects, score_weighted_overlap(raw_page)) > 0
    yield partial(_candidate_gradient, page=raw_page, is_content=is_content)
    start, end = find_max_subarray(
        _score_token_overlap(page, main_text) * (page.suspects == 0)
    )
    if start < end:
        yield partial(_span_gradient, page=page, start=start, end=end)


def fit_weights(examples: Iterable[tuple[str, str]], epochs: int = 8) -> np.ndarray:
    """Fit weights to (markup, main text) pairs by maximum likelihood.

    Uses Adagrad, constraining each weight to its sign in ``WEIGHT_SIGNS``.
    """
    weights = 0.1 * WEIGHT_SIGNS
    squared_grad_sum = np.ones(N_FEATURES)
    # Treat hinted elements as boilerplate until the training data shows otherwise.
    weights[len(ZONES) * N_CLASSES :] = np.minimum(
        weights[len(ZONES) * N_CLASSES :], MIN_WEIGHT
    )
    for grad_fn in [
        grad_fn for example in examples for grad_fn in _iter_gradient_fns(*example)
    ] * epochs:
        grad = grad_fn(weights)
        squared_grad_sum += grad**2
        weights = WEIGHT_SIGNS * np.maximum(
            WEIGHT_SIGNS * (weights + 0.5 * grad / np.sqrt(squared_grad_sum)),
            MIN_WEIGHT,
        )
    return weights


def train_weights(
    labelled: DataFrame, sample_rows: int = 2000, sample_bytes: int = 100_000_000
) -> np.ndarray:
    """Fit weights on a bounded sample of pages with ``html`` and ``main_text``. Nulls are treated as empty."""
    pages = labelled.select(
        *(sanitize_text(name).alias(name) for name in ("html", "main_text"))
    )
    row_count, total_bytes = pages.agg(count("*"), F.sum(octet_length("html"))).first()
    fraction = min(sample_rows / (row_count or 1), sample_bytes / (total_bytes or 1))
    return fit_weights(
        sample_by_content(pages, "html", fraction, sample_rows).collect()
    )


@cache
def default_weights() -> np.ndarray:
    """Return weights trained on synthetic pages, for corpora without labelled pages."""
    return fit_weights(generate_synthetic_pages(1000))


def extract_main_text(markup: str, weights: np.ndarray) -> str:
    _, page = _parse_two_pass(
        markup, lambda raw_page: weights[raw_page.evidence] * raw_page.sizes
    )
    return extract_text(page, *find_max_subarray(weights[page.features] * page.sizes))


def with_main_text(
    pages: DataFrame, html_col: str = "html", weights: np.ndarray | None = None
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; ``<br>`` also ends a block. Null pages and pages without content give an empty
    string, and long pages are never truncated. Ties between regions go to the first. Duplicate rows
    are preserved, and empty input gives empty output. Other columns are preserved unless an output
    column overwrites them.
    """
    weights = default_weights() if weights is None else weights

    def extract_with_length(markup: str) -> tuple[str, int]:
        text = extract_main_text(markup, weights)
        return text, len(text)

    return with_computed_columns(
        pages,
        [sanitize_text(html_col)],
        vectorize(extract_with_length),
        "text string, n_chars long",
    )
