"""Toxicity classification by multiple-instance learning: train on document labels, score sentences.

A sentence with cues is toxic with probability sigmoid(bias + cue weights); one without cues scores 0.
A document is toxic if any of its sentences is (noisy-or), with a leak term for toxicity that no cue
explains. Length therefore neither dilutes a toxic sentence nor makes a harmless text toxic. A cue is
a word or word prefix; prefixes let the model generalise to other forms of a word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, log, pmod, when, xxhash64

from tillwatch.llm.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    offsets_to_parent_indices,
)
from tillwatch.llm.batches import (
    quoted_col,
    flat_map,
    sanitize_text,
    with_computed_columns,
)
from tillwatch.llm.tables import ScratchDir, join_lookup, broadcast_object, store
from tillwatch.llm.words import (
    dictionary_encode_words,
    lookup_indices,
    split_normalised_words,
    split_sentences,
)

STEM_LENGTHS = (4, 5, 6, 7)

# Prior log odds used to initialise and regularise the bias and the leak.
BIAS_PRIOR = -8.0
LEAK_PRIOR = -5.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for selecting cues from all labelled rows and fitting their weights on a sample.

    A cue must be ``min_lift`` times as common in toxic documents, with a likelihood ratio statistic
    of at least ``min_evidence``. Every such cue present in the sample enters the model. The sample
    has about ``sample_bytes`` of text and at most ``sample_documents`` documents. For cues that reach
    ``sure_evidence``, each step masks a ``dropout`` fraction of the sentences in toxic documents.
    """

    min_lift: float = 3.0
    min_evidence: float = 10.83
    sure_evidence: float = 24.0
    sample_documents: int = 20_000
    sample_bytes: int = 100_000_000
    sparsity: float = 0.3
    dropout: float = 0.5
    steps: int = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A cue that ends in a space is a whole word. ``leak`` is the score of a text without cues."""

    cues: pa.Array
    weights: np.ndarray
    bias: float
    leak: float


def _extract_cues(words: pa.Array) -> pa.Array:
    """Return all whole-word cues, followed by the prefixes for each length in ``STEM_LENGTHS``."""
    whole_words = pc.binary_join_element_wise(words, "", " ")
    return pa.concat_arrays(
        [
            whole_words,
            *(pc.utf8_slice_codeunits(whole_words, 0, n) for n in STEM_LENGTHS),
        ]
    )


def _find_cues(texts: pa.Array, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, cue index) pairs for the cues found in each text."""
    words, offsets = split_normalised_words(texts)
    vocab, words = dictionary_encode_words(words)
    cue_indices = lookup_indices(_extract_cues(vocab), cues).reshape(
        len(STEM_LENGTHS) + 1, -1
    )
    match_positions = np.flatnonzero((cue_indices.max(axis=0) >= 0).take(words))
    matches = cue_indices[:, words[match_positions]]
    text_indices = np.broadcast_to(
        np.searchsorted(offsets, match_positions, "right") - 1, matches.shape
    )
    return distinct_pairs(text_indices[matches >= 0], matches[matches >= 0])


def join_labels(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> DataFrame:
    """Return the ``text`` and ``toxic`` label of each document whose id is labelled 1 or 0.

    An id with multiple labels is toxic if any of them is 1, so duplicate labels never fan out the
    join. Null ids match no document. Other label values and other columns are ignored.
    """
    valid_labels = labels.select(
        quoted_col(doc_id).alias("id"), quoted_col(label).cast("int").alias("toxic")
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND toxic IN (0, 1)")
    labels_by_id = store(
        valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    texts = docs.select(quoted_col(doc_id).alias("id"), quoted_col(text).alias("text"))
    return join_lookup(texts, labels_by_id, "id").drop("id")


def train_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on documents labelled 1 or 0, ignoring rows with null or other labels.

    Null and empty texts are skipped. Rows with the same text and label are deduplicated for the fit.
    If either class is missing, no cues are selected and all texts score the same.

    Training takes three passes. The input is materialised first, so an upstream join runs only once.
    """
    df = labelled.select(
        sanitize_text(text).alias("text"), quoted_col(label).cast("int").alias("label")
    )
    with ScratchDir(labelled.sparkSession, "labelled-texts") as scratch:
        return _train_model(
            scratch.store(df.filter("label IN (0, 1) AND text != ''")), config
        )


def _train_model(df: DataFrame, config: ToxicityTrainingConfig) -> ToxicityModel:
    n_toxic, n_docs, n_bytes = df.selectExpr(
        "count_if(label = 1)", "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    fraction = min(
        config.sample_documents / max(n_docs, 1), config.sample_bytes / max(n_bytes, 1)
    )
    df = df.withColumn(
        "is_drawn", pmod(xxhash64("text"), lit(1 << 52)) < fraction * (1 << 52)
    )
    cues, evidence = _select_cues(df, n_toxic, n_docs - n_toxic, config)
    broadcast_cues = broadcast_object(df.sparkSession, cues)

    def build_bags(texts: pa.Array) -> Sequence:
        sentences, sentence_offsets = split_sentences(texts)
        sentence_indices, cue_indices = _find_cues(sentences, broadcast_cues.value)
        offsets = np.searchsorted(sentence_indices, sentence_offsets)
        flat_columns = [
            sentence_indices - sentence_offsets[offsets_to_parent_indices(offsets)],
            cue_indices,
        ]
        return [
            pa.LargeListArray.from_arrays(offsets, values) for values in flat_columns
        ]

    sampled_df = df.filter("is_drawn").withColumn("content", xxhash64("text"))
    sampled_df = with_computed_columns(
        sampled_df, ["text"], build_bags, "sentences array<int>, cues array<int>"
    )
    train_df = (
        sampled_df.drop("text")
        .distinct()
        .orderBy("content", "label")
        .limit(config.sample_documents)
    )
    weights, bias, leak = fit_noisy_or(
        train_df.toArrow(), evidence >= config.sure_evidence, config
    )
    return ToxicityModel(cues.filter(weights > 0), weights[weights > 0], bias, leak)


def _select_cues(
    df: DataFrame, n_toxic: int, n_clean: int, config: ToxicityTrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return the selected cues and their likelihood ratio statistics.

    Cues absent from the sample are excluded because their weights could not be fitted.
    """

    def count_documents(
        texts: pa.Array, labels: pa.Array, is_sampled: pa.Array
    ) -> Sequence:
        words, offsets = split_normalised_words(texts)
        vocab, words = dictionary_encode_words(words)
        doc_indices, words = distinct_pairs(offsets_to_parent_indices(offsets), words)
        cues, cue_indices = dictionary_encode_words(_extract_cues(vocab))
        cue_indices = cue_indices.reshape(len(STEM_LENGTHS) + 1, -1)[:, words]
        doc_indices, cue_indices = distinct_pairs(
            np.tile(doc_indices, len(cue_indices)), cue_indices.ravel()
        )
        counts = np.bincount(
            2 * cue_indices + labels.to_numpy()[doc_indices], minlength=2 * len(cues)
        )
        in_sample = (
            np.bincount(
                cue_indices,
                is_sampled.to_numpy(zero_copy_only=False)[doc_indices],
                len(cues),
            )
            > 0
        )
        return [cues, counts[1::2], counts[::2], in_sample]

    def g_test_term(observed: Column, class_size: int) -> Column:
        expected = (col("toxic") + col("clean")) * class_size / (n_toxic + n_clean)
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    if not n_toxic or not n_clean:
        return pa.array([], pa.string()), np.zeros(0)
    counts = flat_map(
        df, count_documents, "cue string, toxic long, clean long, drawn boolean"
    )
    aggregates = (
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        bool_or("drawn").alias("drawn"),
    )
    counts = counts.groupBy("cue").agg(*aggregates).filter("drawn")
    evidence = g_test_term(col("toxic"), n_toxic) + g_test_term(col("clean"), n_clean)
    high_lift = counts.filter(
        col("toxic") / n_toxic >= config.min_lift * col("clean") / n_clean
    )
    selected = high_lift.filter(evidence >= config.min_evidence).select("cue", evidence)
    cues, evidence_values = selected.toArrow().sort_by("cue").columns
    return cues.combine_chunks(), evidence_values.to_numpy()


def fit_noisy_or(
    bags: pa.Table, is_confident: np.ndarray, config: ToxicityTrainingConfig
) -> tuple[np.ndarray, float, float]:
    """Fit the weights, bias and leak by maximum likelihood with Adam. Weights are sparse and non-negative.

    One strong cue is enough to explain a label, so without dropout co-occurring cues would be
    underweighted. The bias, leak and possibly spurious cues are trained without dropout, as they
    would otherwise grow to compensate for the masked sentences.
    """
    labels = bags["label"].to_numpy()
    sentence_indices, cue_indices = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("sentences", "cues")
    )
    doc_indices = offsets_to_parent_indices(
        lengths_to_offsets(pc.list_value_length(bags["cues"]).to_numpy())
    )
    keys, sentence_indices = np.unique(
        doc_indices << 32 | sentence_indices, return_inverse=True
    )
    doc_indices = keys >> 32

    def compute_grads(logits: np.ndarray, leak: float) -> np.ndarray:
        """Return the loss gradient for each sentence logit, followed by that for the leak logit."""
        # A document is clean with probability exp(-hazard), and hazards add over its sentences.
        hazards = np.logaddexp(0, np.append(logits, leak))
        doc_hazards = np.bincount(doc_indices, hazards[:-1], len(labels)) + hazards[-1]
        doc_grads = np.where(labels == 1, -1 / np.expm1(np.minimum(doc_hazards, 50)), 1)
        return -np.expm1(-hazards) * np.append(doc_grads[doc_indices], doc_grads.sum())

    priors = np.array([BIAS_PRIOR, LEAK_PRIOR])
    params = np.append(np.zeros(len(is_confident)), priors)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    rng = np.random.default_rng(0)
    keep_probs = 1 - config.dropout * labels[doc_indices]
    for step in range(1, config.steps + 1):
        logits, (bias, leak) = (
            np.bincount(sentence_indices, params[cue_indices], len(doc_indices)),
            params[-2:],
        )
        mask = rng.random(len(doc_indices)) < keep_probs
        full_grads = compute_grads(bias + logits, leak)
        dropout_grads = (
            mask / keep_probs * compute_grads(bias + mask * logits, leak)[:-1]
        )
        cue_grads = np.where(
            is_confident[cue_indices],
            dropout_grads[sentence_indices],
            full_grads[sentence_indices],
        )
        gradient = np.bincount(cue_indices, cue_grads, len(params)) + config.sparsity
        gradient[-2:] = [full_grads[:-1].sum(), full_grads[-1]] + (params[-2:] - priors)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= 0.3 * (1 - step / (config.steps + 1)) * update
        params[:-2] = np.maximum(params[:-2], 0)
    return params[:-2], float(params[-2]), float(1 / (1 + np.exp(-params[-1])))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add each document's ``score``, ``predicted`` (1 at or above the threshold) and ``offending``.

    ``offending`` lists the start, end (code points, end exclusive) and score of each sentence that
    reaches the threshold. If a document reaches it only through several weaker sentences, its
    highest-scoring sentence is listed, with ties going to the first. Null and empty texts score 0,
    and texts are never truncated. Rows are scored independently, so duplicate rows are preserved
    and empty input returns no rows. Existing columns are kept unless they have one of these names.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Sequence:
        local_model = broadcast_model.value
        sentences, offsets = split_sentences(texts)
        sentence_indices, cue_indices = _find_cues(sentences, local_model.cues)
        logits = np.bincount(
            sentence_indices, local_model.weights[cue_indices], len(sentences)
        )
        hazards = np.logaddexp(0, local_model.bias + logits) * (logits > 0)
        doc_indices = offsets_to_parent_indices(offsets)
        probs = -np.expm1(-hazards)
        doc_hazards = np.bincount(doc_indices, hazards, len(texts))
        scores = 1 - np.exp(-doc_hazards) * (
            1 - local_model.leak * (np.diff(offsets) > 0)
        )

        is_flagged = probs >= threshold
        for row in np.flatnonzero((scores >= threshold) & (doc_hazards > 0)):
            is_flagged[
                offsets[row] + probs[offsets[row] : offsets[row + 1]].argmax()
            ] = True
        flagged = np.flatnonzero(is_flagged)
        char_offsets = lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        doc_starts = char_offsets[offsets[doc_indices[flagged]]]
        spans = pa.StructArray.from_arrays(
            [
                char_offsets[flagged] - doc_starts,
                char_offsets[flagged + 1] - doc_starts,
                probs[flagged],
            ],
            ["start", "end", "score"],
        )
        offending = pa.LargeListArray.from_arrays(
            np.searchsorted(flagged, offsets), spans
        )
        return [scores, (scores >= threshold).astype(np.int32), offending]

    span_type = "struct<start: long, end: long, score: double>"
    schema = f"score double, predicted int, offending array<{span_type}>"
    return with_computed_columns(docs, [sanitize_text(text)], score_batch, schema)
