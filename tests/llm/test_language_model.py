"""Test integer codec round trips, and the sharded language model against a reference implementation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, median, nullif

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_ascii,
    prose,
    reference_split_words,
)
from tests.support import assert_rows, assert_same_df, data_folder, make_df
from tillwatch.llm import elias_fano, varints
from tillwatch.llm.jobs import trigram_scores
from tillwatch.llm.language_model import TrainingConfig, TrigramModel, train_and_score
from tillwatch.llm.ngram_trie import Trie

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**56), max_size=80
)
END_TOKEN = ""


@given(NUMBERS, NUMBERS)
def test_elias_fano_round_trip_and_successor_lookup(numbers, extra_targets):
    values = np.array(sorted(numbers), np.int64)
    targets = np.array(numbers + extra_targets, np.int64)
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert (
        encoded.successor(targets).tolist() == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_stays_within_size_bound():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 10_000))
    assert 8 * len(elias_fano.encode(values)) < 10_000 * (2 + 10.1)


@given(NUMBERS, NUMBERS)
def test_varint_round_trip_preserves_values_and_offsets(first, second):
    values = np.array(first + second, np.int64)
    encoded = varints.encode_varints(values, [0, len(first), len(values)])
    assert [part.tolist() for part in varints.decode_varints(encoded)] == [
        first + second,
        [0, len(first), len(values)],
    ]
    assert varints.decode_varints(encoded[1:])[0].tolist() == second


class ReferenceModel:
    """Reference implementation of the interpolated trigram model."""

    def __init__(self, texts: list[str | None], strength: float) -> None:
        self.strength = strength
        self.counts = Counter()
        self.contexts = Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(len(ngram)):
                self.counts[ngram[start:]] += 1
                self.contexts[ngram[start:-1]] += 1
        self.total = self.contexts[()]
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def grams(text: str | None) -> list[tuple[str, ...]]:
        tokens = [END_TOKEN, *reference_split_words(lower_ascii(text)), END_TOKEN]
        return [tuple(tokens[max(i - 2, 0) : i + 1]) for i in range(1, len(tokens))]

    def backoff(self, context: tuple[str, ...]) -> float:
        expected_count = self.total * math.prod(
            self.counts[word,] / self.total for word in context
        )
        prior_mass = self.strength * (1 + expected_count) ** math.log(
            len(self.words) + 2, self.total + 2
        )
        return prior_mass / (self.contexts[context] + prior_mass)

    def probability(self, ngram: tuple[str, ...]) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.total + len(self.words) + 1)
        weight = self.backoff(ngram[:-1])
        mle = self.counts[ngram] / (self.contexts[ngram[:-1]] or 1)
        return (1 - weight) * mle + weight * self.probability(ngram[1:])

    def rounding(self, ngram: tuple[str, ...]) -> float:
        """Return the error added to a token's score by quantising each log value to 8 bits."""
        log_bound = math.log10((self.total + 2) * (1 + self.strength))
        bigram = ngram[-2:]

        def quantisation_error(value: float, upper_bound: float) -> float:
            return min(
                np.linspace(-log_bound, upper_bound, 256) - math.log10(value), key=abs
            )

        if not self.counts[bigram]:
            return 0
        backoff_error = (
            0 if bigram[1] == END_TOKEN else quantisation_error(self.backoff(bigram), 0)
        )
        if len(ngram) == 3 and self.counts[ngram]:
            return backoff_error + quantisation_error(
                self.probability(ngram) / self.backoff(ngram[:2]), log_bound
            )
        return backoff_error + quantisation_error(self.probability(bigram), 0)


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "b c c a", ""], 4)
    for context in [
        (END_TOKEN,),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("c", "b"),
        ("new", "a"),
        ("a", "new"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "new"]
        ) == pytest.approx(1)


def test_scores_match_reference_regardless_of_sharding_and_after_reload(
    spark, tmp_path
):
    skewed_text = " ".join(f"{word} of the" for word in prose("hot", 400).split())
    texts = [
        *EDGE_CASE_TEXTS,
        skewed_text,
        *[prose("copy")] * 4,
        *(prose(i, 5 * i) for i in range(40)),
    ]
    docs = documents(spark, texts)
    is_training = nullif(col("doc_id") % 4 != 2, lit(False))
    model, scores = train_and_score(
        docs, is_training, folder=str(tmp_path), training=TrainingConfig(4, 3000)
    )
    reference = ReferenceModel([text for i, text in enumerate(texts) if i % 4 != 2], 4)
    assert len(model.sharding.heavy_pairs) == 3
    for i, (text, row) in enumerate(
        zip(texts, collect_sorted_by_id(scores), strict=True)
    ):
        ngrams = Counter(reference.grams(text))
        unigram_score, trigram_score = (
            sum(
                n * math.log10(reference.probability(ngram[-order:]))
                for ngram, n in ngrams.items()
            )
            for order in (1, 3)
        )
        n_in_vocab = sum(
            n for ngram, n in ngrams.items() if reference.counts[ngram[-1:]]
        )
        quantised_score = trigram_score + sum(
            n * reference.rounding(ngram) for ngram, n in ngrams.items()
        )
        expected = [
            i,
            i % 4 == 2,
            ngrams.total(),
            n_in_vocab,
            reference.total,
            pytest.approx(unigram_score, 1e-12),
        ]
        assert list(row.values()) == [
            *expected,
            pytest.approx(min(quantised_score, 0), abs=1e-5 * ngrams.total()),
        ]

    assert_same_df(train_and_score(docs, is_training)[1], scores)
    loaded = TrigramModel.load(spark, str(tmp_path))
    assert_same_df(loaded.score(docs).drop("held_out"), scores.drop("held_out"))


def test_scores_are_zero_without_training_rows(spark):
    docs = make_df(spark, "doc_id long, text string", *[(None, "a b")] * 2)
    assert_rows(train_and_score(docs, lit(False))[1], [(None, True, 3, 0, 0, 0, 0)] * 2)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = trigram_scores(spark, data_folder("sf0.01")).filter("held_out")
    assert (
        held_out.agg(median(expr("(score - base_score) / n_tokens"))).first()[0] > 0.05
    )


@pytest.mark.parametrize(
    "path", ["/user/me/model/0.arrow", "hdfs:/user/me/model/0.arrow"]
)
def test_trie_rejects_unqualified_paths_instead_of_reading_local_disk(path):
    with pytest.raises(ValueError, match="file system"):
        Trie(path)
