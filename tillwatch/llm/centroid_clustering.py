"""Exact k-means over embeddings, using zone maps to prune most distance computations.

Vectors are sorted once along a Hilbert curve and stored in blocks, each with its bounding box. Each
iteration prunes centroids by bounding box and compares a block's vectors only with the remaining
candidates. Only partial sums are shuffled. Integer arithmetic keeps results independent of data layout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, count, expr, lit, sha2

from tillwatch.llm import varints
from tillwatch.llm.arrays import find_run_offsets, stable_argsort
from tillwatch.llm.batches import (
    ddl_to_arrow_schema,
    quoted_col,
    flat_map,
    to_record_batch,
    set_default_arrow_batch_size,
)
from tillwatch.llm.tables import ScratchDir, broadcast_object, store
from tillwatch.llm.zone_maps import candidate_centroids, hilbert_keys, nearest_centroids
from tillwatch.session import literal_table

# Bits per axis of the Hilbert grid, and the quantiles of the vectors that define its extent.
GRID_BITS = 4
GRID_QUANTILES = (0.01, 0.99)


@dataclass(frozen=True)
class KMeans:
    """Settings for a fixed number of rounds of Lloyd's algorithm on the vectors ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``, in hash order.
    Each centroid is updated to the floor of its cluster's mean, or left unchanged if the cluster is empty.

    ``block_rows`` and ``grid_sample`` only affect performance. The Hilbert grid is fitted to the first
    ``grid_sample`` vectors in the same hash order, then applied to all vectors.
    """

    dimensions: int = 64
    clusters: int = 16
    rounds: int = 3
    scale: float = 64
    seed: int = 1
    block_rows: int = 128
    grid_sample: int = 1024

    def __post_init__(self) -> None:
        if min(self.dimensions, self.clusters, self.block_rows) < 1 or self.rounds < 0:
            raise ValueError(
                "dimensions, clusters and block_rows must be positive, and rounds not negative"
            )

    @property
    def largest_component(self) -> int:
        """The maximum component magnitude for which every squared distance fits in 64 bits."""
        return math.isqrt((2**63 - 1) // self.dimensions) // 2


class Clustering(NamedTuple):
    """A k-means result. ``assignments`` has each vector's ``id``, ``cluster`` and squared ``distance``.

    ``centroids`` has one row per ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (the sum
    of squared distances, as a decimal).
    """

    assignments: DataFrame
    centroids: DataFrame


def cluster_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    method: KMeans = KMeans(),
) -> Clustering:
    """Run k-means, dropping vectors with the wrong length or non-finite components.

    Distance ties go to the first centroid. The cluster count is capped at the number of vectors, and
    both tables are empty if there are none. Duplicate rows are counted separately. When choosing
    initial centroids, null IDs sort last and duplicate IDs are ordered by vector. Scaled components
    are clipped to a magnitude of ``largest_component``. Other columns are ignored.
    """
    spark = df.sparkSession
    set_default_arrow_batch_size(spark)
    with ScratchDir(spark, "clustering") as scratch:
        points_df = scratch.store(_quantise_vectors(df, id_col, vector_col, method))
        sample = _sample_by_hash(
            points_df, max(method.clusters, method.grid_sample), method
        )
        blocks_df = scratch.store(_build_zone_blocks(points_df, sample, method))
        centroids = sample[: method.clusters]
        for _ in range(method.rounds):
            new_centroids = _update_centroids(blocks_df, centroids)
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        return _build_clustering(blocks_df, centroids)


def assign_vectors(
    df: DataFrame,
    centroids_df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    method: KMeans = KMeans(),
) -> Clustering:
    """Assign new vectors to the clusters fitted by ``cluster_vectors`` with the same ``method``.

    Centroids are not updated, and sizes and inertias cover only the new vectors. Edge cases are
    handled as in ``cluster_vectors``. If there are no centroids, the result is empty.
    """
    spark = df.sparkSession
    set_default_arrow_batch_size(spark)
    centroid_rows = (
        centroids_df.orderBy("cluster").select("centroid").take(method.clusters + 1)
    )
    if len(centroid_rows) > method.clusters or any(
        len(row.centroid) != method.dimensions for row in centroid_rows
    ):
        raise ValueError("the centroids were found with other settings")
    centroids = np.array([row.centroid for row in centroid_rows], np.int64).reshape(
        -1, method.dimensions
    )
    with ScratchDir(spark, "clustering") as scratch:
        points_df = scratch.store(
            _quantise_vectors(
                df if centroid_rows else df.limit(0), id_col, vector_col, method
            )
        )
        sample = _sample_by_hash(points_df, method.grid_sample, method)
        return _build_clustering(
            _build_zone_blocks(points_df, sample, method), centroids
        )


def _build_clustering(blocks_df: DataFrame, centroids: np.ndarray) -> Clustering:
    assignments_df = store(_assign_clusters(blocks_df, centroids), "assignments")
    centroids_df = literal_table(
        blocks_df.sparkSession,
        enumerate(centroids.tolist()),
        "cluster int, centroid array<long>",
    )
    stats_df = assignments_df.groupBy("cluster").agg(
        count("*").alias("size"),
        expr("sum(CAST(distance AS decimal(38, 0))) AS inertia"),
    )
    return Clustering(
        assignments_df,
        store(centroids_df.join(stats_df, "cluster", "left").fillna(0), "centroids"),
    )


def _quantise_vectors(
    df: DataFrame, id_col: str, vector_col: str, method: KMeans
) -> DataFrame:
    limit = method.largest_component
    quantise_sql = (
        f"int(floor(least(greatest({float(method.scale)}D * x, -{limit}), {limit})))"
    )
    return (
        df.select(
            quoted_col(id_col).alias("id"),
            quoted_col(vector_col).cast("array<double>").alias("v"),
        )
        .filter(
            f"size(v) = {method.dimensions} AND forall(v, x -> abs(x) < double('inf'))"
        )
        .selectExpr(
            "id",
            f"transform(v, x -> {quantise_sql}) AS point",
            "monotonically_increasing_id() AS place",
        )
    )


def _lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def _sample_by_hash(
    points_df: DataFrame, sample_size: int, method: KMeans
) -> np.ndarray:
    id_hash = sha2(concat(lit(f"{method.seed}:"), col("id").cast("string")), 256)
    sample_rows = (
        points_df.orderBy(id_hash.asc_nulls_last(), "point")
        .limit(sample_size)
        .collect()
    )
    return np.array([row.point for row in sample_rows], np.int64).reshape(
        -1, method.dimensions
    )


def _build_zone_blocks(
    points_df: DataFrame, sample: np.ndarray, method: KMeans
) -> DataFrame:
    """Group Hilbert-sorted vectors into blocks with ``ids``, a bounding box and ``offsets`` from ``low``.

    Ties on the Hilbert key are broken by row ID, so heavily duplicated vectors don't skew partitions.
    """
    grid_min, grid_max = (
        np.quantile(sample, GRID_QUANTILES, axis=0) if len(sample) else (0, 0)
    )
    cell_width = (grid_max - grid_min + 1) / 2**GRID_BITS
    output_ddl = f"offsets binary, low array<long>, high array<long>, ids array<{points_df.dtypes[0][1]}>"
    schema = ddl_to_arrow_schema(output_ddl)

    def compute_hilbert_keys(lists: pa.Array) -> pa.Array:
        cells = (
            (_lists_to_matrix(lists, method.dimensions) - grid_min) // cell_width
        ).clip(0, 2**GRID_BITS - 1)
        return pa.array(
            [key.tobytes() for key in hilbert_keys(cells, GRID_BITS)], pa.binary()
        )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _lists_to_matrix(batch["point"], method.dimensions)
            bounds = np.append(
                np.arange(0, len(vectors), method.block_rows), len(vectors)
            )
            low, high = (
                ufunc.reduceat(vectors, bounds[:-1])
                for ufunc in (np.minimum, np.maximum)
            )
            offsets = vectors - np.repeat(low, np.diff(bounds), axis=0)
            encoded = varints.encode_varints(
                offsets.ravel(), bounds * method.dimensions
            )
            ids = pa.LargeListArray.from_arrays(bounds, batch["id"])
            yield to_record_batch(
                [encoded, _matrix_to_lists(low), _matrix_to_lists(high), ids], schema
            )

    keyed_df = points_df.withColumn(
        "key", arrow_udf(compute_hilbert_keys, "binary")("point")
    )
    sorted_df = keyed_df.repartitionByRange("key", "place").sortWithinPartitions(
        "key", "place"
    )
    return sorted_df.select("id", "point").mapInArrow(encode_blocks, output_ddl)


def _map_block_assignments(
    blocks_df: DataFrame, centroids: np.ndarray, output_fn: Callable, output_ddl: str
) -> DataFrame:
    """Assign vectors to clusters. ``output_fn`` receives vectors, clusters, distances and any extra columns."""
    centroids_bc = broadcast_object(blocks_df.sparkSession, centroids)
    width = centroids.shape[1]

    def assign(
        encoded: pa.Array, lows: pa.Array, highs: pa.Array, *extra_cols: pa.Array
    ) -> Sequence:
        offsets, bounds = varints.decode_varints(encoded)
        lows, highs, bounds = (
            _lists_to_matrix(lows, width),
            _lists_to_matrix(highs, width),
            bounds // width,
        )
        vectors = offsets.reshape(-1, width) + np.repeat(lows, np.diff(bounds), axis=0)
        block_assignments = (
            nearest_centroids(
                block,
                centroids_bc.value,
                candidate_centroids(low, high, centroids_bc.value),
            )
            for block, low, high in zip(
                np.split(vectors, bounds[1:-1]), lows, highs, strict=True
            )
        )
        return output_fn(
            vectors,
            *map(np.concatenate, zip(*block_assignments, strict=True)),
            *extra_cols,
        )

    return flat_map(blocks_df, assign, output_ddl)


def _update_centroids(blocks_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def compute_partial_sums(
        vectors: np.ndarray, clusters: np.ndarray, _: np.ndarray
    ) -> Sequence:
        order = stable_argsort(clusters)
        bounds = find_run_offsets(clusters[order])
        sums = np.add.reduceat(vectors[order], bounds[:-1])
        return [clusters[order[bounds[:-1]]], np.diff(bounds), _matrix_to_lists(sums)]

    means_df = (
        _map_block_assignments(
            blocks_df.drop("ids"),
            centroids,
            compute_partial_sums,
            "cluster int, n long, sums array<long>",
        )
        .selectExpr("cluster", "n", "posexplode(sums) AS (axis, part)")
        .groupBy("cluster", "axis")
        .agg(expr("sum(CAST(part AS decimal(38, 0))) AS total"), F.sum("n").alias("n"))
        .selectExpr("cluster", "axis", "(total - pmod(total, n)) DIV n")
    )
    clusters, axes, values = (
        values.to_numpy() for values in means_df.toArrow().columns
    )
    new_centroids = centroids.copy()
    new_centroids[clusters, axes] = values
    return new_centroids


def _assign_clusters(blocks_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    output_ddl = f"id {blocks_df.schema['ids'].dataType.elementType.simpleString()}, cluster int, distance long"
    return _map_block_assignments(
        blocks_df,
        centroids,
        lambda _, clusters, distances, ids: [ids.flatten(), clusters, distances],
        output_ddl,
    )
