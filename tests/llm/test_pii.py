"""Tests for PII regexes, the BiLSTM-CRF tagger and span redaction. All PII and keys are synthetic."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose
from tests.support import make_df
from tillwatch.llm import pii
from tillwatch.llm.bilstm_crf import Tagger, character_codes
from tillwatch.llm.pii_examples import generate_synthetic_examples
from tillwatch.llm.pii_patterns import find_pattern_spans

PII_FRAGMENTS = [
    *"a_@.-+( 019",
    "a@b.c",
    "1.2.3.4",
    "256",
    "4111111111111111",
    "+1 (555) 010-0199",
]


def passes_luhn(digits: str) -> bool:
    products = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(product - 9 * (product > 9) for product in products) % 10 == 0


@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    def extract_digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    expected = [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m)
    ]
    assert find_pattern_spans(text) == sorted(expected, key=lambda span: span[0])


@pytest.fixture
def small_case() -> tuple[Tagger, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    initial_tagger = Tagger.untrained(3, 2, 3, rng)
    tagger = Tagger(
        *(
            weights + rng.normal(0, 0.3, weights.shape)
            for weights in vars(initial_tagger).values()
        )
    )
    return tagger, rng.integers(0, 4, (5, 30)), rng.integers(0, 3, (5, 30))


def test_gradients_match_finite_differences(small_case):
    tagger, codes, tags = small_case
    loss, gradients = tagger.gradient(codes, tags)
    for name, weights in vars(tagger).items():
        delta = np.random.default_rng(1).normal(0, 1e-7, weights.shape)
        perturbed_loss = Tagger(**vars(tagger) | {name: weights + delta}).gradient(
            codes, tags
        )[0]
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradients, name) * delta).sum(), rel=1e-3
        )


def test_decode_returns_highest_scoring_path(small_case):
    tagger, codes, _ = small_case
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    scores = tagger.emissions(codes)[np.arange(5), paths].sum(axis=1)
    scores += tagger.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1, keepdims=True)
    assert tagger.decode(codes).T.tolist() == paths[scores.argmax(axis=0)].tolist()


def predict_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple]]:
    return [
        pii.reconcile_spans(*pair, [], tagger)
        for pair in zip(texts, pii.tag_texts(tagger, texts), strict=True)
    ]


def test_tagger_finds_held_out_spans_without_regexes():
    texts, expected = zip(*generate_synthetic_examples(300, seed=1), strict=True)
    predicted = predict_spans(pii.default_tagger(), texts)
    n_exact_matches = sum(
        len(set(a) & set(b)) for a, b in zip(predicted, expected, strict=True)
    )
    assert n_exact_matches > 0.9 * max(
        sum(map(len, predicted)), sum(map(len, expected))
    )


def test_spans_are_not_split_at_window_boundaries():
    secret = "3f9a0c41d27be85f60aa19c4e7d2b8035c6f1e94"
    starts = range(pii.CORE_CHARS - 60, pii.CORE_CHARS + 10)
    texts = [
        f'{prose(0)[: start - 10]} token = "{secret}" {prose(1)}' for start in starts
    ]
    assert predict_spans(pii.default_tagger(), texts) == [
        [(start, start + 40, "secret")] for start in starts
    ]


def test_tagger_learns_from_labelled_dataframe(spark):
    texts = [f"{prose(i, 5)[:9]} ##{i * 7919:08}## {prose(-i, 5)}" for i in range(200)]
    spans_col = expr("array(named_struct('kind', 'ssn', 'start', 12, 'end', 20), NULL)")
    labelled_df = make_df(spark, "text string", *zip(texts[1:])).withColumn(
        "spans", spans_col
    )
    tagger = pii.train_tagger(labelled_df, pii.TaggerTrainingConfig(steps=60))
    assert predict_spans(tagger, texts[:1]) == [[(12, 20, "ssn")]]


def test_tagger_learns_names_from_labelled_examples():
    def make_example(seed: int) -> tuple[str, list[tuple]]:
        prefix = f"{prose(seed, 4)} "
        name = prose((seed, "name"), 2).title()
        return f"{prefix}{name} {prose(-seed, 4)}", [
            (len(prefix), len(prefix + name), "name")
        ]

    tagger = pii.fit_tagger(
        map(make_example, range(50, 500)), pii.TaggerTrainingConfig(steps=150)
    )
    texts, expected = zip(*map(make_example, range(50)), strict=True)
    assert (
        sum(a == b for a, b in zip(predict_spans(tagger, texts), expected, strict=True))
        >= 45
    )
    assert pii.redact("Dear Ann Lee,", [(5, 12, "name")]) == "Dear <NAME>,"


def test_keeps_span_adjacent_to_longer_regex_match():
    text = "a.rather.long.address@mail.example.com 000-12-3456"
    tags = np.repeat(
        [1 + pii.PII_KINDS.index(kind) for kind in ("email", "ssn")], [39, 11]
    )
    assert pii.reconcile_spans(text, tags, find_pattern_spans(text)) == [
        (39, 50, "ssn")
    ]


def test_redacts_pii_and_leaves_clean_documents_unchanged(spark):
    expected_redactions = {
        "é🚉 write to ann.b@mail.example.com or 192.0.2.7.": "é🚉 write to <EMAIL> or <IP>.",
        "pay 4111 1111 1111 1111 or call +1 (555) 010-0199": "pay <CARD> or call <PHONE>",
        "use password=9f3c27a1b04de685c2 or call (555) 010-0123 now": "use password=<SECRET> or call <PHONE> now",
        "both 192.0.2.7@example.org": "both <EMAIL>",
        f"{prose(3, 40_000)} x@y.example": f"{prose(3, 40_000)} <EMAIL>",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *[prose(4, 3000)] * 2,
        "Version 2.0 came out on 2021-03-14 for $19.99.",
    ]
    docs_df = documents(spark, [*expected_redactions, *clean_texts]).withColumnRenamed(
        "n", "spans"
    )
    rows = collect_sorted_by_id(pii.with_pii_redaction(docs_df))
    assert [row["redacted"] for row in rows] == [
        *expected_redactions.values(),
        *(text or "" for text in clean_texts),
    ]
    assert [tuple(span.values()) for span in rows[0]["spans"]] == [
        ("email", 12, 34, False),
        ("ip", 38, 47, False),
    ]
    assert [span["kind"] for span in rows[3]["spans"]] == ["email", "ip"]


def test_redacts_short_and_alphabetic_secrets(spark):
    # These passwords and keys are fake test values.
    secrets = [
        ("password=", value)
        for value in ("QzKvTbWxRmHcLpNdYsGf", "wkqzhvtrbnxmpd", "x7Kp2Q", "9f3c2")
    ]
    secrets += [
        ("api_key=", "hTqZbVnKxWmRcLdYpGsF"),
        ("", "sk-RbXqTzKvWmHcNdLpYsGfJwQa"),
    ]
    docs_df = documents(
        spark, [f"log in with {prefix}{value} and wait" for prefix, value in secrets]
    )
    expected = [f"log in with {prefix}<SECRET> and wait" for prefix, _ in secrets]
    assert [
        row["redacted"] for row in collect_sorted_by_id(pii.with_pii_redaction(docs_df))
    ] == expected


def test_score_margin_drops_false_positive_secret_span():
    text = "we met at the station before noon"
    tags = np.repeat([0, 1 + pii.PII_KINDS.index("secret"), 0], [15, 2, len(text) - 17])
    assert pii.reconcile_spans(text, tags, []) == [(14, 21, "secret")]
    assert pii.reconcile_spans(text, tags, [], pii.default_tagger()) == []


def test_non_pii_numbers_are_not_flagged():
    texts = [
        "buffer sizes of 1024 2048 4096 8192 were tried",
        "a population of 1,402,112,000 or 331449281 people",
        "pi is 3.14159265358979 or so",
        "ISBN 978-0-306-40615-7 is out of print",
        "logged at 2021-03-14T12:30:45Z by the server",
    ]
    assert predict_spans(pii.default_tagger(), texts) == [[]] * len(texts)


def test_supports_very_short_and_very_long_spans():
    text = f"dial 5550123 with K{'x' * 300}"
    tags = np.zeros(len(text), np.uint8)
    tags[5:12], tags[[18, 200]] = (
        1 + pii.PII_KINDS.index(kind) for kind in ("phone", "secret")
    )
    assert pii.reconcile_spans(text, tags, []) == [
        (5, 12, "phone"),
        (18, len(text), "secret"),
    ]


def test_windowed_decoding_approximates_full_text_decoding():
    tagger = pii.default_tagger()
    texts = [text for text, _ in generate_synthetic_examples(60, seed=2)]
    full_text_tags = np.concatenate(
        [
            tagger.decode(character_codes(f" {text} ")[:, None])[1:-1, 0]
            for text in texts
        ]
    )
    windowed_tags = np.concatenate(list(pii.tag_texts(tagger, texts)))
    assert (full_text_tags != windowed_tags).sum() < 0.02 * np.count_nonzero(
        full_text_tags
    )
