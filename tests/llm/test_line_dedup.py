"""Tests for line deduplication against a brute-force Python reference. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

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
    collect_rows,
    settings,
)
from tillwatch.llm import jobs, jobs_sql, repeat_filter
from tillwatch.llm.line_dedup import (
    LineDedupConfig,
    list_repeated_lines,
    remove_repeated_lines,
)
from tillwatch.llm.repeat_filter import find_duplicate_candidates

COLUMNS = "doc_id long, text string"
RESULT_COLUMNS = ["doc_id", "kept_text", "n_lines", "n_dropped"]
parametrize_join_strategy = pytest.mark.parametrize(
    "route", [{}, NO_BROADCASTS], ids=["broadcast", "join"]
)


def key_of(line: str) -> str:
    return lower_ascii(line.strip(" \t\n\v\f\r"))


def brute_force(docs: list[tuple], config: LineDedupConfig) -> list[tuple]:
    split_docs = sorted(
        ((doc_id, (text or "").split("\n")) for doc_id, text in docs),
        key=lambda d: (d[0] is None, d[0]),
    )
    doc_counts = Counter(
        key for _, lines in split_docs for key in set(map(key_of, lines))
    )
    seen = set()
    rows = []
    for doc_id, lines in split_docs:
        kept_lines = []
        for line in lines:
            key = key_of(line)
            is_repeated = (
                len(key) >= config.min_chars and doc_counts[key] >= config.min_documents
            )
            if not is_repeated or (config.keep_first and key not in seen):
                kept_lines.append(line)
            seen.add(key)
        rows.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return rows


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    shared_lines = [
        "Menu",
        " menu\r",
        "\vMENU\f",
        "menu\xa0",
        "É",
        "é",
        "点検",
        "ab",
        "",
        "\t",
        "y" * 50_000,
    ]
    shared_lines += [prose(i, 4) for i in range(60)]
    texts = [
        "\n".join(
            rng.sample(
                [prose((i, "own"), 9), *rng.choices(shared_lines, k=i % 9)], k=1 + i % 9
            )
        )
        for i in range(120)
    ]
    return [(500 - i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, *texts])] + [
        (None, "menu\nc\nlast")
    ]


@pytest.mark.parametrize(
    ("method", "route"),
    [
        (LineDedupConfig(), {}),
        (LineDedupConfig(), NO_BROADCASTS),
        (LineDedupConfig(min_documents=7, keep_first=False), {}),
        (LineDedupConfig(min_documents=3, min_chars=3), {}),
        (LineDedupConfig(min_chars=0, keep_first=False), {}),
    ],
)
def test_line_dedup_matches_brute_force(spark, method, route):
    docs_df = with_conflicting_columns(
        make_df(spark, COLUMNS, *make_corpus()), "document", "repeated", "n_dropped"
    ).repartition(5)
    with settings(spark, route):
        deduped_df = remove_repeated_lines(docs_df, method=method)
        assert deduped_df.columns == [*docs_df.columns[:-1], *RESULT_COLUMNS[1:]]
        assert_rows(
            deduped_df.select(*RESULT_COLUMNS), brute_force(make_corpus(), method)
        )


@parametrize_join_strategy
def test_filters_find_all_duplicates_across_partitions_with_few_false_positives(
    spark, route
):
    skewed_expr = "IF(id % 3 = 0, -1, id) AS value"
    duplicate_expr = "id * 3 + 1 AS value"
    df = (
        spark.range(0, 300_000, 1, 7)
        .selectExpr(skewed_expr)
        .union(spark.range(2000).selectExpr(duplicate_expr))
    )
    with settings(spark, route):
        is_duplicate = "value = -1 OR value % 3 = 1 AND value < 6000"
        counts = (
            find_duplicate_candidates(df, "value")
            .selectExpr(f"count_if({is_duplicate})", "count(*)")
            .first()
        )
    assert counts[0] == 100_000 + 2 * 2000 and counts[1] - counts[0] < 2000


def test_non_broadcast_filters_find_same_candidates_without_shuffling_input_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(repeat_filter, "BLOCK_ROWS", 1 << 15)
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 190000) AS value"
    )
    broadcast_rows = sorted(collect_rows(find_duplicate_candidates(df, "value")))
    with settings(spark, NO_BROADCASTS):
        blockwise_df = find_duplicate_candidates(df, "value")
        n_blocks, n_shards = 8, 3
        assert (
            collect_plan_metrics(blockwise_df)["Exchange", "shuffleRecordsWritten"]
            == 2 * n_blocks * n_shards
        )
        assert sorted(collect_rows(blockwise_df)) == broadcast_rows


@pytest.mark.parametrize("size", [0, 5])
def test_blocks_without_filter_matches_yield_no_candidates(spark, size):
    with settings(spark, NO_BROADCASTS):
        assert collect_rows(find_duplicate_candidates(spark.range(size), "id")) == []


def test_saturated_filter_does_not_affect_results(spark):
    unique_lines_expr = (
        "array_join(transform(sequence(1, 3000), n -> id || '-' || n), '\\n')"
    )
    docs_df = spark.range(100).selectExpr(
        "id AS doc_id", f"'shared\\n' || {unique_lines_expr} AS text"
    )
    deduped_df = remove_repeated_lines(docs_df, method=LineDedupConfig(filter_bits=0.1))
    assert_rows(
        deduped_df.select("doc_id", "n_dropped"), [(i, int(i > 0)) for i in range(100)]
    )


def test_duplicate_ids_keep_line_once_and_identical_rows_get_same_result(spark):
    docs_df = make_df(
        spark,
        COLUMNS,
        (1, "a\nx"),
        (1, "a\ny"),
        (2, "b\nb"),
        (2, "b\nb"),
        (None, "b"),
        (None, "z\nz"),
    )
    kept_texts = [
        text
        for (text,) in collect_rows(remove_repeated_lines(docs_df).select("kept_text"))
    ]
    assert Counter("\n".join(kept_texts).split("\n")) == {
        "a": 1,
        "x": 1,
        "y": 1,
        "b": 2,
        "": 1,
        "z": 2,
    }


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, ""), (3, " \n")]], ids=["no rows", "no keys"]
)
def test_empty_or_blank_input_drops_no_lines(spark, docs):
    assert_rows(
        remove_repeated_lines(make_df(spark, COLUMNS, *docs)).select(*RESULT_COLUMNS),
        brute_force(docs, LineDedupConfig()),
    )


def test_rejects_min_documents_below_two():
    with pytest.raises(ValueError):
        LineDedupConfig(min_documents=1)


def test_lists_first_occurrence_of_each_repeated_line(spark):
    rows = [
        (None, "menu\nbye"),
        (4, "own\n MENU\r\nmenu\nbye"),
        (9, "Menu"),
        *[(2, "copy\n\nme")] * 2,
        (3, None),
    ]
    repeated_df = list_repeated_lines(
        with_conflicting_columns(make_df(spark, COLUMNS, *rows), "found"),
        method=LineDedupConfig(min_chars=3),
    )
    assert repeated_df.columns == ["doc_id", "n_documents", "line_no", "line"]
    assert_rows(
        repeated_df, [(4, 3, 1, " MENU\r"), (4, 2, 3, "bye"), (2, 2, 0, "copy")]
    )


def test_job_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    result_df = jobs.repeated_lines(spark, data_dir)
    assert_matches_sql(result_df, data_dir, jobs_sql.REPEATED_LINES)
    assert not result_df.filter("n_dropped > 0").isEmpty()
