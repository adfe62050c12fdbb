"""Tests for text statistics and frequent-line removal against Python references and hand-written cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.support import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import assert_rows, make_df, settings
from tillwatch.llm.line_frequency import LineFrequencyLimits, remove_frequent_lines
from tillwatch.llm.text_statistics import with_text_statistics

COLUMNS = "doc_id long, source string, text string"


def reference_statistics(text: str | None) -> dict:
    words = reference_split_words(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_text_statistics_match_reference(spark):
    nine_words = "a b c d e f g h i"
    threshold_text = f"{nine_words} {' '.join(map(str, range(42)))} {nine_words}"
    texts = [
        *EDGE_CASE_TEXTS,
        threshold_text,
        threshold_text.replace(" 41", ""),
        nine_words,
        nine_words,
        "<a>#1 | $&%*\r\nx\nx\r\nx",
    ]
    texts += [prose(seed, 19 + seed, vocabulary=3 + seed % 3) for seed in range(60)]
    rows = collect_sorted_by_id(
        with_text_statistics(documents(spark, texts).withColumnRenamed("n", "N_WORDS"))
    )
    expected = [reference_statistics(text) for text in texts]
    assert [{name: row[name] for name in expected[0]} for row in rows] == expected
    assert [row["base_failed"] for row in rows[len(EDGE_CASE_TEXTS) :][:2]] == [
        False,
        True,
    ]


@pytest.mark.parametrize("route", [{}, NO_BROADCASTS], ids=["broadcast", "join"])
def test_removes_lines_above_both_thresholds_and_flags_depleted_documents(spark, route):
    rows = [
        (1, "a", "Page 1 of 9\nfirst story told here"),
        (2, "a", "second story\n\n  PAGE 2, of 7!"),
        (3, "a", "page 3 of 9\npage 3 of 9"),
        (4, "b", "Page 1 of 9\nanother host"),
        *[(5, "a", "only copies\nof one text")] * 4,
        *[(6 + i, None, f"menu\n{word}") for i, word in enumerate(["x", "y", "z"])],
        (None, "a", None),
    ]
    expected = [
        (1, "first story told here", 1, 4, False),
        (2, "second story\n", 1, 4, True),
        (3, "", 2, 8, True),
        (4, "Page 1 of 9\nanother host", 0, 0, False),
        *[(5, "only copies\nof one text", 0, 0, False)] * 4,
        *[(6 + i, word, 1, 1, False) for i, word in enumerate(["x", "y", "z"])],
        (None, "", 0, 0, True),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, COLUMNS, *rows), "depleted", "removed_lines"
    )
    with settings(spark, route):
        result_df = remove_frequent_lines(
            docs_df, limits=LineFrequencyLimits(max_documents=2)
        )
        columns = [
            "doc_id",
            "clean_text",
            "removed_lines",
            "removed_words",
            "depleted",
            "row",
            "lines",
        ]
        assert_rows(
            result_df.select(*columns), [(*row, "extra", "extra") for row in expected]
        )


def test_removes_line_only_above_max_host_share(spark):
    rows = [(i, "a", f"{'half' if i < 4 else 'other'}\n{prose(i)}") for i in range(8)]
    docs_df = make_df(spark, COLUMNS, *rows)
    for max_share, expected_removed in [(0.5, 0), (0.49, 1)]:
        result_df = remove_frequent_lines(
            docs_df, limits=LineFrequencyLimits(max_host_share=max_share)
        )
        assert_rows(result_df.select("removed_lines").distinct(), [(expected_removed,)])


@pytest.mark.parametrize("route", [{}, NO_BROADCASTS], ids=["broadcast", "join"])
def test_removes_boilerplate_on_large_host_but_keeps_short_lines_and_near_duplicates(
    spark, route
):
    # All texts, including the advert, are synthetic. No line appears in more than 1% of the host's documents.
    advert = "Subscribe to our letter"
    notice = prose("notice", 40)
    story = prose("story", 150)
    cases = [(f"{advert}\n{prose(i)}", prose(i), False) for i in range(10)]
    cases += [(f"{prose(i)}\n{notice}", prose(i), False) for i in range(10, 25)]
    cases += [(f"{notice}\n{prose(i, 6)}", prose(i, 6), True) for i in range(25, 30)]
    unchanged_texts = [f"Thank you all\n{prose(i)}" for i in range(30, 55)]
    unchanged_texts += [f"{prose('quote', 12)}\n{prose(i)}" for i in range(55, 64)]
    unchanged_texts += [f"{story}\n{prose('sequel')} {prose(i, 3)}" for i in range(25)]
    unchanged_texts += [prose(i, 25) for i in range(100, 3100)]
    cases += [(text, text, False) for text in unchanged_texts]
    docs_df = make_df(
        spark, COLUMNS, *[(i, "large", case[0]) for i, case in enumerate(cases)]
    )
    with settings(spark, route):
        rows = collect_sorted_by_id(remove_frequent_lines(docs_df))
    assert [(row["text"], row["clean_text"], row["depleted"]) for row in rows] == cases


def test_preserves_numeric_tables_and_near_duplicates_for_any_host_size(spark):
    article = "\n".join(prose(("article", i), 60) for i in range(5))
    rows = []
    for host_size in (4, 100, 1000):
        texts = [f"{article}\n{prose((host_size, i), 3)}" for i in range(4)] + [
            prose(i, 25) for i in range(4, host_size)
        ]
        rows += [(str(host_size), text) for text in texts]
    tables = (
        "\n".join(f"row {i:02} | {1000 + 37 * i + n} | {n}.{i:02}" for i in range(20))
        for n in range(4)
    )
    rows += [("figures", table) for table in tables]
    result_df = remove_frequent_lines(
        make_df(spark, "source string, text string", *rows)
    )
    assert_rows(result_df.select("removed_lines", "depleted").distinct(), [(0, False)])


def test_line_removal_matches_brute_force_counts_per_host(spark):
    rng = random.Random(8)
    shared_lines = [prose(("shared", i), 2 + i % 4) for i in range(40)]
    rows = [
        (
            i,
            rng.choice("aab"),
            "\n".join(
                [prose(i, 30), *rng.choices(shared_lines, range(1, 41), k=i % 4)]
            ),
        )
        for i in range(300)
    ]
    host_sizes = Counter(host for _, host, _ in rows)
    doc_counts = Counter(
        (host, line) for _, host, text in rows for line in set(text.split("\n"))
    )

    def should_keep(host: str, line: str) -> bool:
        count = doc_counts[host, line]
        return count <= 3 or (
            count <= 0.07 * host_sizes[host] and (count <= 9 or len(line.split()) < 4)
        )

    expected = [
        "\n".join(line for line in text.split("\n") if should_keep(host, line))
        for _, host, text in rows
    ]
    result_df = remove_frequent_lines(
        make_df(spark, COLUMNS, *rows), limits=LineFrequencyLimits(max_host_share=0.07)
    )
    assert [row["clean_text"] for row in collect_sorted_by_id(result_df)] == expected
