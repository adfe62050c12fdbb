"""Test the stratified index against brute-force BM25 scoring. All texts are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    lower_ascii,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    data_folder,
    make_df,
    collect_plan_metrics,
    settings,
)
from tillwatch.llm import jobs, jobs_sql, varints
from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.length_strata import Bm25, Segment, build_posting_lists
from tillwatch.llm.lexical_search import build_index, search


def reference_split_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(
    docs: list[tuple], queries: list[tuple], k: int = 10, k1: int = 8, b: int = 75
) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(reference_split_terms(text)))
        for doc_id, text in docs
        if reference_split_terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in doc_terms)
    doc_freq = Counter(term for _, tf in doc_terms for term in tf)

    def compute_bm25(query: str | None, tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * len(doc_terms) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in reference_split_terms(query)
            if term in tf
        )

    rows = []
    for query_id, query in set(queries):
        scored = [
            (doc_id, score)
            for doc_id, tf in doc_terms
            if (score := compute_bm25(query, tf)) > 0
        ]
        scored.sort(key=lambda row: (-row[1], row[0] is None, row[0]))
        rows += [(query_id, rank, *row) for rank, row in enumerate(scored[:k], start=1)]
    return rows


def random_segment(
    seed: int, n_documents: int
) -> tuple[np.ndarray, np.ndarray, Segment]:
    """Return the document-term matrix, length normalisers and segment for a random 30-term corpus."""
    rng = np.random.default_rng(seed)
    lengths = np.append(rng.integers(0, 60, n_documents - 1), 30)
    terms = np.append(rng.zipf(1.5, lengths.sum() - 30) % 30, np.arange(30))
    normalisers = Bm25().normalisers(lengths, n_documents, int(lengths.sum()))
    frequencies = np.zeros((n_documents, 30), np.int64)
    np.add.at(frequencies, (np.repeat(np.arange(n_documents), lengths), terms), 1)
    return (
        frequencies,
        normalisers,
        Segment(
            *build_posting_lists(terms, lengths_to_offsets(lengths), normalisers)[1:],
            Bm25(),
        ),
    )


def test_postings_are_grouped_by_descending_frequency_within_each_stratum():
    postings = build_posting_lists(
        np.array([0, 1, 0, 0, 0, 0, 1]),
        np.array([0, 2, 3, 5, 7]),
        np.array([90, 50, 90, 90]),
    )
    assert postings.sizes.tolist() == [4, 2]
    assert varints.decode_varints(postings.runs[:1])[0].reshape(-1, 3).tolist() == [
        [50, 1, 1],
        [90, 2, 1],
        [90, 1, 2],
    ]
    assert varints.decode_varints(postings.documents[:1])[0].tolist() == [1, 2, 0, 3]


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_segment_returns_exact_top_k_and_prunes_strata(k):
    frequencies, normalisers, segment = random_segment(1, 400)
    rng, strata_visited = np.random.default_rng(2), []
    for size in [1, 2, 3, 12] * 25:
        terms = rng.choice(30, size, replace=False)
        weights = rng.integers(0, 4, size)
        scores = Bm25().impacts(frequencies[:, terms], normalisers[:, None]) @ weights
        expected = [i for i in np.argsort(-scores, kind="stable")[:k] if scores[i] > 0]
        hits = segment.best(terms, weights, k)
        assert (
            hits.documents.tolist() == expected
            and hits.scores.tolist() == scores[expected].tolist()
        )
        strata_visited.append(hits.strata_visited)
    assert (np.mean(strata_visited) < segment.n_strata / 2) == (k < 1000)


@pytest.mark.parametrize("route", [{}, NO_BROADCASTS], ids=["broadcast", "join"])
def test_rankings_match_brute_force_on_edge_cases_across_segments_and_blocks(
    spark, route
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(i, 1 + i % 70, 300) for i in range(200)),
        *["Twin, twin; TWIN-é"] * 40,
    ]
    docs = [(1000 - i, text) for i, text in enumerate(texts)]
    docs += [
        (None, "twin twin twin é"),
        (None, "one two"),
        (7, "one_two"),
        (7, "one_two"),
    ]
    query_texts = [
        *EDGE_CASE_TEXTS,
        "twin",
        "É",
        "unheard",
        "one one two",
        *(prose(-i, i, 300) for i in range(1, 20)),
    ]
    queries = [*enumerate(query_texts), (3, "one"), (None, "two"), (None, "words")]
    with settings(spark, route):
        corpus = with_conflicting_columns(
            make_df(spark, "doc_id long, text string", *docs), "term", "place"
        )
        index = build_index(corpus.repartition(3), segment_bytes=4000)
        queries_df = with_conflicting_columns(
            make_df(spark, "query_id long, text string", *queries), "query"
        )
        assert index.select("segment").distinct().count() > 5
        assert_rows(
            search(index, queries_df, block_terms=50), brute_force(docs, queries)
        )


def test_persisted_index_supports_search_with_different_settings(spark, tmp_path):
    docs = [(f"d{i}", prose(i, 5 + i, 50)) for i in range(30)]
    queries = [("q", prose("q", 4, 50))]
    build_index(
        make_df(spark, "name string, body string", *docs),
        "name",
        "body",
        Bm25(8, 100),
        f"{tmp_path}/index",
    )
    queries_df = make_df(spark, "name string, body string", *queries)
    hits = search(
        spark.read.parquet(f"{tmp_path}/index"),
        queries_df,
        "name",
        "body",
        k=3,
        scoring=Bm25(12),
    )
    assert_rows(hits, brute_force(docs, queries, k=3, k1=12, b=100))


@pytest.mark.parametrize(
    ("docs", "queries"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, "?!"), (2, None)], [(1, "a")]),
        ([(1, "a")] * 600, [(1, "a")]),
    ],
    ids=["no documents", "no queries", "no terms", "no weight"],
)
def test_search_returns_no_rows_without_positive_scores(spark, docs, queries):
    index = build_index(make_df(spark, "doc_id long, text string", *docs))
    assert search(
        index, make_df(spark, "query_id long, text string", *queries)
    ).isEmpty()


def test_term_lookup_avoids_full_index_scan(spark):
    rows = [
        (i, " ".join(f"t{i + 100 * step}" for step in range(3000))) for i in range(100)
    ]
    index = build_index(make_df(spark, "doc_id long, text string", *rows).coalesce(1))
    assert (
        collect_plan_metrics(index.filter("term IN ('', 't1234')"))[
            "Scan", "numOutputRows"
        ]
        < index.count() / 4
    )
    hits = search(
        index, make_df(spark, "query_id long, text string", (1, "T1234 it's \\"))
    )
    assert_rows(hits.select("rank", "doc_id"), [(1, 34)])


def test_job_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    assert_matches_sql(
        jobs.benchmark_search(spark, folder), folder, jobs_sql.BENCHMARK_SEARCH
    )
