"""Test block-max WAND against exhaustive scoring, and detection of injected leaks. Benchmark items are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
)
from tests.support import assert_rows, assert_same_df, make_df, collect_rows, settings
from tillwatch.llm import block_max_wand
from tillwatch.llm.decontamination import (
    DecontaminationConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_items,
    find_unjudged_items,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_entries", [1, 4, 64])
@pytest.mark.parametrize("threshold", [1, 30, 55])
def test_wand_returns_exactly_the_entries_meeting_threshold(
    block_entries, threshold, monkeypatch
):
    monkeypatch.setattr(block_max_wand, "CURSORS_AT_ONCE", 500)
    rng = np.random.default_rng(1)
    impacts = rng.integers(1, 20, (40, 90)) * (rng.random((40, 90)) < 0.15)
    query_term_mask = rng.random((70, 40)) < 0.3
    index = block_max_wand.BlockMaxIndex(
        *np.nonzero(impacts), impacts[impacts > 0], block_entries
    )
    scores = query_term_mask @ impacts
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert (
        expected
        and sorted(index.search(*np.nonzero(query_term_mask), threshold)) == expected
    )


def test_splits_items_at_answer_marker_question_mark_or_three_quarters(spark):
    texts = ["Why? Say. ANSWER: so", "Who? Why? Them", "aa bb cc dd", "word", None]
    expected = [
        ("Why? Say. ANSWER:", " so"),
        ("Who? Why?", " Them"),
        ("aa bb ", "cc dd"),
        ("word", ""),
        ("", ""),
    ]
    items = split_items(make_df(spark, "item_id long, text string", *enumerate(texts)))
    assert_rows(items.select("question", "answer"), expected)


def test_detects_leaks_at_any_position_and_keeps_clean_documents(spark):
    question = prose("q", 30)
    answer = prose("a", 8)
    essay = prose("essay", 300)
    item = f"{question} {answer}"
    item_rows = [
        (1, question, answer),
        (1, question, answer),
        (None, essay, None),
        (3, None, "?"),
        (4, "zig", "zag"),
    ]
    contaminated = [f"{prose(i, i)} {item} {prose(-i, 200)}" for i in range(0, 140, 7)]
    contaminated += [
        f"{prose('long', 50_000)} {item}",
        item.upper().replace(" ", "!! — "),
        " ".join(word if i != 12 else "edited" for i, word in enumerate(item.split())),
        f"{prose('before')} {essay}",
        "then zig, zag!",
        question,
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        answer,
        " ".join(sorted(item.split())),
        "zag zig",
        prose("clean", 5000),
    ]
    docs = documents(spark, contaminated + clean)
    items = make_df(spark, ITEMS_SCHEMA, *item_rows)
    leaks = find_leaks(docs, items)
    report = collect_sorted_by_id(contamination_report(docs, leaks))
    assert [row["n_items"] for row in report] == [1] * len(contaminated) + [0] * len(
        clean
    )
    overlaps = [
        (row["question_overlap"], row["answer_overlap"])
        for row in report[len(contaminated) - 5 : len(contaminated)]
    ]
    assert overlaps == [(1, 1), (29 / 30, 1), (1, None), (1, 1), (1, 0)]
    clean_df = drop_contaminated(docs, leaks)
    assert (
        clean_df.columns == docs.columns
        and [row["text"] for row in collect_sorted_by_id(clean_df)] == clean
    )
    assert_same_df(
        find_leaks(docs, items, method=DecontaminationConfig(index_words=60)), leaks
    )


def test_score_is_normalised_by_item_bm25_self_score(spark):
    items = make_df(spark, ITEMS_SCHEMA, (1, "a b c a b", "e"), (2, "b", "e"))
    docs = make_df(spark, "doc_id long, text string", *[(None, "a b c a b")] * 2)
    rare_idf = math.log(1 + 1.5 / 1.5)
    common_idf = math.log(1 + 0.5 / 2.5)
    tf1_weight, tf2_weight = (
        count * 2.2 / (count + 1.2 * (0.25 + 0.75 * 6 / 4)) for count in (1, 2)
    )
    matched_score = rare_idf * (tf2_weight + 2 * tf1_weight)
    leaks = find_leaks(docs, items, method=DecontaminationConfig(min_words_alone=5))
    score = pytest.approx(
        matched_score / (matched_score + common_idf * tf1_weight), abs=1e-5
    )
    assert (
        collect_rows(leaks)
        == [(None, 1, score, 1, 0, hashlib.md5(b"a b c a b").hexdigest())] * 2
    )


@pytest.mark.parametrize("route", [{}, NO_BROADCASTS], ids=["broadcast", "join"])
def test_keeps_clean_row_sharing_id_with_contaminated_row(spark, route):
    question, answer = prose("q", 30), prose("a", 8)
    contaminated = f"é🚉 {question} {answer}"
    clean = [(1, prose(1), "extra"), (None, prose(2), "extra"), (None, None, "extra")]
    docs = make_df(
        spark,
        "doc_id long, text string, text_md5 string",
        (1, contaminated, ""),
        (None, contaminated, ""),
        *clean,
    )
    leaks = find_leaks(docs, make_df(spark, ITEMS_SCHEMA, (7, question, answer)))
    with settings(spark, route):
        assert_rows(drop_contaminated(docs, leaks), clean)
        report = contamination_report(docs, leaks).select("doc_id", "item_id")
        assert_rows(report, [(1, 7), (None, 7), (1, None), (None, None), (None, None)])


def test_flags_standalone_answers_and_excerpts_meeting_min_length(spark):
    question = prose("q", 45)
    answer = prose("a", 13)
    essay = prose("essay", 300).split()
    words = f"{question} {answer}".split()
    repeated_text = "la " * 13
    item_rows = [
        (1, question, answer),
        (2, " ".join(essay[:280]), " ".join(essay[280:])),
        (3, prose("song"), repeated_text),
    ]
    cases = [(answer, 1), (" ".join(essay[40:170]), 2), (repeated_text, 3)]
    cases += [(" ".join(words[i : i + 13]), 1) for i in range(len(words) - 12)]
    cases += [(" ".join(essay[i : i + 13]), 2) for i in range(len(essay) - 12)]
    cases += [(" ".join(words[i : i + 12]), None) for i in range(len(words) - 11)]
    cases += [
        (
            (" gap " * 200).join(
                " ".join(essay[i : i + 4]) for i in range(280, 296, 4)
            ),
            2,
        )
    ]
    docs = documents(
        spark,
        [
            f"{prose(i, i)} from {case[0]} to {prose(-i)}"
            for i, case in enumerate(cases)
        ],
    )
    report = collect_sorted_by_id(
        contamination_report(
            docs, find_leaks(docs, make_df(spark, ITEMS_SCHEMA, *item_rows))
        )
    )
    assert [row["item_id"] for row in report] == [item_id for _, item_id in cases]


def word_ngrams(words: list[str], size: int) -> list[tuple]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def brute_force_leaks(texts: list[str], items: list[tuple]) -> list[tuple]:
    """Verify every item against every text, and score it against every passage, without an index."""
    tokenized = [(question + " " + answer).split() for _, question, answer in items]
    item_freq = Counter(
        ngram
        for words in tokenized
        for size in (2, 4)
        for ngram in set(word_ngrams(words, size))
    )
    corpus_counts = Counter(" ".join(texts).split())
    leaks = []
    for (item_id, question, _), item in zip(items, tokenized, strict=True):
        size = min(4, len(item))
        spans = {i: range(i, i + size) for i in range(len(item) - size + 1)}
        boilerplate = {
            i
            for start, ngram in enumerate(word_ngrams(item, 4))
            if item_freq[ngram] > 5
            for i in spans[start]
        }
        distinctive = [i for i in range(len(item)) if i not in boilerplate]
        parts = [
            [i for i in distinctive if (i < len(question.split())) == is_question]
            for is_question in (True, False)
        ]
        length_norm = 1.2 * (
            0.25 + 0.75 * len(item) * len(tokenized) / sum(map(len, tokenized))
        )
        term_freq = Counter(
            bigram
            for i, bigram in enumerate(word_ngrams(item, 2))
            if not {i, i + 1} <= boilerplate
        )
        weights = {
            bigram: math.log1p(
                (len(tokenized) - item_freq[bigram] + 0.5) / (item_freq[bigram] + 0.5)
            )
            * n
            / (n + length_norm)
            for bigram, n in term_freq.items()
        }
        for doc_id, text in enumerate(texts):
            doc_ngrams, doc_bigrams = set(word_ngrams(text.split(), size)), word_ngrams(
                text.split(), 2
            )
            covered = {
                i
                for start, ngram in enumerate(word_ngrams(item, size))
                if ngram in doc_ngrams
                for i in spans[start]
            }
            covered, is_full_match = (
                covered - boilerplate,
                len(covered) == len(item) >= 13,
            )
            overlaps = [
                len(covered & set(part)) / len(part) if part else None for part in parts
            ]
            matched_parts = [
                part
                for part, overlap in zip(parts, overlaps, strict=True)
                if not part or overlap >= 0.6
            ]
            surprisal_bits = sum(
                math.log2(corpus_counts.total() / corpus_counts[item[i]])
                for i in covered
            )
            excerpts = (
                " ".join(item[first : last + 1])
                for first, last in zip(distinctive, distinctive[12:], strict=False)
            )
            if (
                (
                    len(matched_parts) == 2
                    and (
                        len(distinctive) >= 13 or surprisal_bits >= 30 or is_full_match
                    )
                )
                or any(len(covered & set(part)) >= 13 for part in matched_parts)
                or any(f" {excerpt} " in f" {text} " for excerpt in excerpts)
            ):
                passages = (
                    set(doc_bigrams[i : i + 64]) for i in range(0, len(doc_bigrams), 32)
                )
                best_score = max(
                    sum(weights.get(bigram, 0) for bigram in passage)
                    for passage in passages
                )
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        pytest.approx(best_score / sum(weights.values()), abs=1e-4),
                        *overlaps,
                    )
                )
    return leaks


def test_find_leaks_matches_brute_force(spark):
    rng = random.Random(4)
    instruction = prose("instruction", 9, 300)
    items = [
        (
            i,
            f"{instruction * (i % 3 == 0)} {prose(i, rng.randint(1, 70), 300)}",
            prose(-i, i % 7 + 1, 300),
        )
        for i in range(1, 40)
    ]

    def make_noisy_copy() -> str:
        noise_rate = rng.choice([0, 0.05, 0.1, 0.2, 0.4])
        words = " ".join(rng.choice(items)[1:]).split()
        filler = prose(rng.random(), rng.choice([1, 1, 90]), 300)
        return " ".join(filler if rng.random() < noise_rate else word for word in words)

    texts = [
        f"{prose((i, 0), i % 90, 300)} {make_noisy_copy()} {prose((i, 1), 30, 300)}".strip()
        for i in range(300)
    ]
    expected = brute_force_leaks(texts, items)
    leaks = find_leaks(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, *items)
    ).drop("text_md5")
    assert 100 < len(expected) < 250
    assert sorted(collect_rows(leaks)) == sorted(expected, key=lambda leak: leak[:2])


def test_common_words_and_shared_instructions_are_not_flagged(spark):
    instruction = "read the following question with care and then choose the one answer that fits best"
    item_rows = [
        (i, f"{instruction} {prose(i, 20)}", prose(-i, 3)) for i in range(1, 41)
    ]
    item_rows += [
        (-1, "the", None),
        (-2, "and then", ""),
        (-3, instruction, None),
        (41, instruction, "yes"),
    ]
    texts = [f"{prose((i, 0))} {instruction} {prose((i, 1))}" for i in range(40)]
    texts += [f"{prose(7, 20)} {prose(-7, 3)}", f"{instruction}: yes"]
    docs = documents(spark, texts)
    items = make_df(spark, ITEMS_SCHEMA, *item_rows)
    assert_rows(
        find_leaks(docs, items).select("doc_id", "item_id", "question_overlap"),
        [(40, 7, 1), (41, 41, None)],
    )
    assert_rows(find_unjudged_items(docs, items).select("item_id"), zip([-1, -2, -3]))


def test_ties_resolve_to_largest_item_id_and_empty_benchmark_yields_no_leaks(spark):
    item_rows = [(item_id, prose("q", 20), prose("a", 4)) for item_id in range(8)]
    docs = documents(spark, [" ".join(item_rows[0][1:])])
    items = make_df(spark, ITEMS_SCHEMA, *item_rows)
    report = contamination_report(docs, find_leaks(docs, items))
    assert_rows(report.select("n_items", "item_id", "score"), [(8, 7, 1)])
    assert find_leaks(docs, items.limit(0)).isEmpty()
