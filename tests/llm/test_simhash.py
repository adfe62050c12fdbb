"""Tests for SimHash fingerprints, the grid join and connected components against brute-force references."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
import xxhash

from tests.llm.support import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_ascii,
    prose,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import assert_rows, make_df, collect_rows, settings
from tillwatch.llm.components import connected_components
from tillwatch.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = reference_split_words(lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(fingerprints: list[int], max_distance: int) -> list[int]:
    labels = list(range(len(fingerprints)))
    for a, b in itertools.combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and labels[
            a
        ] != labels[b]:
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


def test_fingerprints_and_groups_match_brute_force(spark):
    story = prose("story", 600)
    texts = [
        *EDGE_CASE_TEXTS,
        story,
        story.upper(),
        *(f"{story} {i}" for i in range(9)),
        prose("other"),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    rows = collect_sorted_by_id(find_near_duplicate_groups(documents(spark, texts)))
    assert [row["fingerprint"] for row in rows] == list(map(signed, fingerprints))
    assert [row["component_id"] for row in rows] == reference_component_labels(
        fingerprints, 2
    )
    assert [row["component_size"] for row in rows[:4]] == [3, 3, 3, 1]


@pytest.mark.parametrize(
    "method",
    [
        SimHashConfig(),
        SimHashConfig(max_distance=3, segment_bits=8, max_visitors=6),
        SimHashConfig(max_distance=1, max_visitors=2),
    ],
    ids=["usual", "wide", "crowded"],
)
def test_grouping_has_no_false_negatives_or_false_positives(spark, method):
    rng = random.Random(3)
    fingerprints = [0, 1, 2**63, 2**64 - 1, 2**63 - 1]
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(20):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))
            )
            fingerprints.append(fingerprint)
    # These fingerprints have exactly one set bit per bit pair, so they all map to the same grid point.
    for _ in range(150):
        fingerprints.append(
            0x5555555555555555
            ^ sum(3 << 2 * i for i in range(11) if rng.random() < 0.5)
        )
    fingerprints_df = make_df(
        spark, "id long, fingerprint long", *enumerate(map(signed, fingerprints))
    )
    first_id_by_fingerprint = dict(
        collect_rows(
            group_fingerprints(fingerprints_df, method).select(
                "fingerprint", "first_id"
            )
        )
    )
    actual_labels = [
        first_id_by_fingerprint.get(signed(value), i)
        for i, value in enumerate(fingerprints)
    ]
    assert actual_labels == reference_component_labels(
        fingerprints, method.max_distance
    )


def test_connected_components_merges_path_and_star_graphs_across_partitions(spark):
    edges = (
        [(i, i + 1) for i in range(12)]
        + [(100, 101 + i) for i in range(50)]
        + [(7, 7), (900, 900)]
    )
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 2,
    }
    with settings(spark, multi_partition_conf | NO_BROADCASTS):
        labelled_nodes = collect_rows(
            connected_components(make_df(spark, "a long, b long", *edges))
        )
    groups = defaultdict(list)
    for node, component in sorted(labelled_nodes):
        groups[component].append(node)
    assert sorted(groups.values()) == [list(range(13)), list(range(100, 151))]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = map(prose, "abcd")
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (3, b),
        (None, b),
        (None, c),
        (None, c),
        (9, d),
        (8, None),
        (7, ""),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", *rows)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(3, a), (3, b), (None, c), (9, d), (7, "")],
    )
