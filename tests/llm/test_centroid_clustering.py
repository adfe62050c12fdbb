"""Test zone-map k-means against a brute-force reference that uses Python integer arithmetic."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pytest

from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import assert_rows, data_folder, make_df, collect_rows
from tillwatch.llm import jobs, jobs_sql
from tillwatch.llm.centroid_clustering import KMeans, assign_vectors, cluster_vectors
from tillwatch.llm.zone_maps import candidate_centroids, hilbert_keys, nearest_centroids

COLUMNS = "vec_id long, embedding array<double>"


def brute_force(
    rows: list[tuple], config: KMeans
) -> tuple[list[tuple], list[list[int]]]:
    limit = config.largest_component
    points = [
        (
            vec_id,
            [math.floor(min(max(config.scale * x, -limit), limit)) for x in vector],
        )
        for vec_id, vector in rows
        if vector
        and len(vector) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        points,
        key=lambda p: (
            p[0] is None,
            hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(),
            p[1],
        ),
    )
    centroids = [point for _, point in shuffled[: config.clusters]]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(config.rounds):
        members = [[] for _ in centroids]
        for _, point in points:
            members[find_nearest_centroid(point)[0]].append(point)
        means = (
            [sum(axis) // len(group) for axis in zip(*group, strict=True)]
            for group in members
        )
        centroids = [
            mean or previous for mean, previous in zip(means, centroids, strict=True)
        ]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ], centroids


def assert_matches_brute_force(spark, rows: list[tuple], config: KMeans) -> None:
    df = with_conflicting_columns(
        make_df(spark, COLUMNS, *rows), "v", "point", "cluster"
    ).repartition(3)
    result, (assignments, centroids) = cluster_vectors(df, method=config), brute_force(
        rows, config
    )
    assert_rows(result.assignments, assignments)
    cluster_distances = [
        [row[2] for row in assignments if row[1] == i] for i in range(len(centroids))
    ]
    expected = [
        (i, centroids[i], len(distances), sum(distances))
        for i, distances in enumerate(cluster_distances)
    ]
    assert sorted(collect_rows(result.centroids)) == expected


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_keys_are_unique_and_consecutive_cells_are_adjacent(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_bounding_box_pruning_keeps_all_nearest_centroids_including_ties():
    rng = np.random.default_rng(4)
    for _ in range(300):
        centroids, (low, high) = rng.integers(-6, 7, (8, 3)), np.sort(
            rng.integers(-4, 5, (2, 3)), axis=0
        )
        box_points = np.array(list(itertools.product(*map(range, low, high + 1))))
        distances = ((box_points[:, None] - centroids) ** 2).sum(axis=2)
        nearest_ids = np.flatnonzero(
            (distances == distances.min(axis=1, keepdims=True)).any(axis=0)
        )
        assert set(nearest_ids) <= set(candidate_centroids(low, high, centroids))


def test_hilbert_ordered_blocks_prune_most_centroids():
    rng = np.random.default_rng(5)
    vectors = rng.integers(0, 256, (20_000, 3))
    centroids = rng.integers(0, 256, (32, 3))
    keys = [key.tobytes() for key in hilbert_keys(vectors // 16, 4)]
    blocks = np.split(vectors[sorted(range(len(keys)), key=keys.__getitem__)], 200)
    assert (
        np.mean(
            [
                len(candidate_centroids(b.min(axis=0), b.max(axis=0), centroids))
                for b in blocks
            ]
        )
        < 8
    )


@pytest.mark.parametrize("block_rows", [1, 16])
def test_clusters_match_brute_force_with_ties_duplicates_and_invalid_vectors(
    spark, block_rows
):
    rng = np.random.default_rng(6)
    vectors = (
        rng.integers(-3, 3, (400, 1)) + rng.integers(-4, 4, (400, 4)) / 3
    ).tolist()
    invalid = [
        None,
        [],
        [1.0] * 3,
        [1.0] * 5,
        *([0.0, 1.0, 2.0, x] for x in (None, math.nan, -math.inf)),
    ]
    rows = [
        *enumerate(vectors + [[0.5, -0.5, -0.0, 0.0]] * 200 + invalid),
        (None, vectors[0]),
        (3, vectors[3]),
    ]
    assert_matches_brute_force(
        spark,
        rows,
        KMeans(4, clusters=12, scale=2, block_rows=block_rows, grid_sample=20),
    )


@pytest.mark.parametrize(
    "vectors",
    [
        [],
        [None],
        [[1.0, 2.0], [1.0, 2.0]],
        [[x, -x] for x in (1e308, -1e308, 1e308, 3e7, -1e9, -1e300, 0.0)],
    ],
    ids=["empty", "unusable", "fewer than clusters", "huge"],
)
def test_edge_cases_match_brute_force(spark, vectors):
    assert_matches_brute_force(spark, list(enumerate(vectors)), KMeans(2, clusters=3))


@pytest.mark.parametrize("size", [2**23, 2**24, 2**27])
def test_nearest_centroid_is_exact_below_and_above_float64_precision_limit(size):
    vector = size - np.arange(1, 65)[None]
    centroids = np.repeat(vector, 3, axis=0)
    centroids[0, :2] += 1
    centroids[1:, 5] -= 1
    assert [
        values.tolist() for values in nearest_centroids(vector, centroids, np.arange(3))
    ] == [[1], [1]]


def test_assigns_new_vectors_to_nearest_stored_centroid(spark):
    vectors = np.random.default_rng(7).integers(-9, 9, (300, 3))
    config = KMeans(3, clusters=5, scale=1, block_rows=8)
    df = make_df(
        spark, COLUMNS, *enumerate(vectors.astype(float).tolist()), (300, None)
    )
    fitted = cluster_vectors(df.filter("vec_id < 100"), method=config)
    result = assign_vectors(df, fitted.centroids, method=config)
    centroids = np.array([row[1] for row in sorted(collect_rows(fitted.centroids))])
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert_rows(
        result.assignments,
        zip(range(300), distances.argmin(axis=1), distances.min(axis=1), strict=True),
    )
    assert assign_vectors(
        df, fitted.centroids.limit(0), method=config
    ).assignments.isEmpty()
    with pytest.raises(ValueError, match="other settings"):
        assign_vectors(df, fitted.centroids)


def test_job_matches_reference_sql(spark):
    folder = data_folder("sf0.1")
    assert_matches_sql(
        jobs.embedding_clusters(spark, folder), folder, jobs_sql.EMBEDDING_CLUSTERS
    )
