"""Tests for learning sentence-level toxicity scores from document labels. The insults are made-up words."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, make_df, settings
from tillwatch.llm.jobs import read_table, toxicity_scores
from tillwatch.llm.toxicity import (
    ToxicityModel,
    join_labels,
    train_toxicity,
    with_toxicity,
)


def make_sentences(seed: int, count: int) -> str:
    return "".join(f"{prose((seed, i), 8)}. " for i in range(count))


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = ToxicityModel(
        pa.array(["grub ", "snar"]),
        np.array([math.log(6), math.log(81)]),
        math.log(1 / 9),
        0.1,
    )
    texts = ["Fine. You GRUB, grub! A grub?\ngrubby", "é🚉 ok.\nSnarfing. ", None, ""]
    rows = collect_sorted_by_id(
        with_toxicity(documents(spark, texts).withColumnRenamed("n", "score"), model)
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [1 - 0.9 * 0.6 * 0.6, 1 - 0.9 * 0.1, 0, 0]
    )
    assert [row["predicted"] for row in rows] == [1, 1, 0, 0]
    assert [[(s["start"], s["end"]) for s in row["offending"]] for row in rows] == [
        [(6, 22)],
        [(7, 17)],
        [],
        [],
    ]


def test_learns_to_locate_toxic_sentence_from_document_labels(spark):
    insults = ["snarfle", "snarfling", "grubwit"]
    rows = [(make_sentences(i, 20), 0) for i in range(300)]
    rows += [
        (f"{make_sentences(i, 9)}{insults[i % 3]} {make_sentences(-i, 9)}", 1)
        for i in range(300, 360)
    ]
    rows += [(None, 1), ("", 0), ("grubwit", None), ("grubwit", 7), *rows[:5]]
    model = train_toxicity(
        with_conflicting_columns(
            make_df(spark, "text string, toxic int", *rows), "label"
        )
    )

    benign_text = make_sentences(1000, 3000)
    texts = [
        f"{benign_text}What a snarfler! {make_sentences(1001, 5)}",
        benign_text,
        *EDGE_CASE_TEXTS,
    ]
    scored_rows = collect_sorted_by_id(with_toxicity(documents(spark, texts), model))
    assert [row["predicted"] for row in scored_rows] == [1] + [0] * (len(texts) - 1)
    assert [texts[0][s["start"] : s["end"]] for s in scored_rows[0]["offending"]] == [
        "What a snarfler! "
    ]


def test_learns_insult_that_only_cooccurs_with_more_frequent_one(spark):
    rows = [(make_sentences(i, 20), 0) for i in range(300)]
    rows += [
        (f"{make_sentences(i, 9)}Snarfle! {'Grubwit! ' * (i % 2)}", 1)
        for i in range(300, 360)
    ]
    model = train_toxicity(make_df(spark, "text string, toxic int", *rows))

    texts = [
        f"Snarfle! {make_sentences(1000, 5)}Grubwit!",
        f"{make_sentences(1001, 5)}Grubwit!",
        make_sentences(1002, 500),
    ]
    scored_rows = collect_sorted_by_id(with_toxicity(documents(spark, texts), model))
    flagged_sentences = [
        [row["text"][s["start"] : s["end"]] for s in row["offending"]]
        for row in scored_rows
    ]
    assert flagged_sentences == [["Snarfle! ", "Grubwit!"], ["Grubwit!"], []]


@pytest.mark.parametrize("route", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"])
def test_duplicate_and_conflicting_labels_yield_one_row_per_document(spark, route):
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        (1, "a"),
        (1, "b"),
        (2, None),
        (3, "c"),
        (4, "d"),
        (None, "e"),
    )
    label_rows = [
        (1, 0),
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (2, 7),
        (3, None),
        (None, 1),
        (9, 1),
    ]
    labels_df = make_df(spark, "doc_id long, toxic int", *label_rows)
    with settings(spark, route):
        joined_df = join_labels(
            with_conflicting_columns(docs_df, "toxic"),
            with_conflicting_columns(labels_df, "text"),
        )
        assert_rows(joined_df, [("a", 1), ("b", 1), (None, 0)])


def test_f1_score_on_held_out_documents(spark):
    data_dir = data_folder("sf0.1")
    scored_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    assert (
        scored_df.agg(
            expr("2 * sum(predicted * toxic) / sum(predicted + toxic)")
        ).first()[0]
        > 0.9
    )


def test_document_length_does_not_inflate_score_with_few_labels(spark):
    data_dir = data_folder("sf0.01")
    model = train_toxicity(
        join_labels(
            read_table(spark, data_dir, "documents"),
            read_table(spark, data_dir, "labels"),
        )
    )
    benign_text = "We had a picnic by a lake. "
    docs_df = documents(spark, [benign_text, benign_text * 5000, "\n" * 1000])
    scores = [
        row["score"] for row in collect_sorted_by_id(with_toxicity(docs_df, model))
    ]
    assert len(set(scores)) == 1 and scores[0] < 0.1
