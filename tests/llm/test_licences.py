"""Test licence classification on notice wordings not seen in training. All texts are synthetic."""

from __future__ import annotations

import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose
from tests.support import assert_rows, make_df
from tillwatch.llm.licence_templates import generate_labelled_paragraphs
from tillwatch.llm.licences import (
    classify_paragraphs,
    build_training_examples,
    licence_report,
    train_licence_model,
)

CASES = {
    "Our little tool is offered under the MIT license, enjoy.": "mit",
    "# Licensed under the Apache\n# License, Version 2.0 (the 'License')": "apache",
    "covered by version 2 of the GNU GENERAL PUBLIC LICENSE or later": "gpl",
    "This library is subject to the GNU Lesser General Public License.": "lgpl",
    "Photo by someone, licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Text is available under CC BY-SA 4.0; more terms may apply.": "cc-by-sa",
    f"{prose(1, 400)} (c) 1999 Example Ltd, all rights reserved {prose(2, 400)}": "proprietary",
    "Released under the Frobnitz License.": "unknown",
    "An MIT student lost the license to drive under the bridge.": "unknown",
    **dict.fromkeys(EDGE_CASE_TEXTS, "unknown"),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(
        build_training_examples(documents(spark, [prose(i) for i in range(50)]))
    )


def test_classifies_known_licence_families_and_defaults_to_unknown(
    spark, model, capsys
):
    report = licence_report(classify_paragraphs(documents(spark, list(CASES)), model))
    assert [row["licence"] for row in collect_sorted_by_id(report)] == list(
        CASES.values()
    )
    report.explain()
    assert not re.search("Python|Arrow|Pandas|Join", capsys.readouterr().out)


def test_probabilities_are_calibrated_on_unseen_examples(spark, model):
    examples = list(
        generate_labelled_paragraphs(
            [prose(i) for i in range(30)], per_family=30, seed=9
        )
    )
    rows = collect_sorted_by_id(
        classify_paragraphs(
            documents(spark, [f"{b} {a}" for a, b, _ in examples]), model
        )
    )
    accuracy = sum(
        row["predicted"] == example[2]
        for row, example in zip(rows, examples, strict=True)
    ) / len(rows)
    assert accuracy > 0.97
    assert sum(row["probability"] for row in rows) / len(rows) == pytest.approx(
        accuracy, abs=0.02
    )


def test_prediction_is_rejected_without_template_match(spark, model):
    docs = documents(spark, ["Redistribution and use in source and binary forms"])
    assert_rows(
        classify_paragraphs(docs, model).select("predicted", "family"),
        [("bsd", "unknown")],
    )


def test_report_groups_by_doc_id_and_breaks_ties_by_first_notice(spark, model):
    duplicate_notices = (
        "Hello.\nReleased under the MIT License.\nReleased under the MIT License."
    )
    rows = [
        (1, duplicate_notices),
        (None, "All rights reserved."),
        (None, "Released under the ISC License."),
    ]
    report = licence_report(
        classify_paragraphs(make_df(spark, "doc_id long, text string", *rows), model)
    )
    columns = ["doc_id", "families", "paragraph", "n_paragraphs", "n_notices"]
    assert_rows(
        report.select(*columns),
        [(1, "mit", 1, 3, 2), (None, "isc,proprietary", 0, 2, 2)],
    )


def test_ignores_mentions_and_negations_and_reports_dual_licences(spark, model):
    gpl_text = (
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n"
        "You may combine it with a work licensed under the GNU Affero General Public License.\n\n"
        "You should have received a copy of the GNU General Public License\nalong with this program.\n\n"
        "For a library, the GNU Lesser General Public License may be more useful."
    )
    bsd_text = (
        "Copyright (c) Example University.\nAll rights reserved.\n\nRedistribution and use in source and binary forms, "
        "with or without\nmodification, are permitted provided that the following conditions\nare met:"
    )
    cases = {
        gpl_text: "agpl,gpl",
        bsd_text: "bsd",
        "This file is not licensed under the MIT License.": "",
        "Yesterday we talked about the Mozilla Public License.": "",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache,mit",
        "SPDX-License-Identifier: ISC": "isc",
    }
    rows = collect_sorted_by_id(
        licence_report(classify_paragraphs(documents(spark, list(cases)), model))
    )
    assert [row["families"] for row in rows] == list(cases.values())
    assert rows[0]["licence"] == "gpl"
