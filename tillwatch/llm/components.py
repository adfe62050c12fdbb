"""Compute the connected components of a large graph by iterative contraction."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tillwatch.llm.tables import ScratchDir, join_lookup, store

# Number of Arrow batches of edges contracted at a time. This bounds memory use per task.
BATCHES_PER_CHUNK = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node in ``edges_df`` (a long, b long) with its connected ``component``.

    Each iteration maps every node to the node with the lowest random priority reachable within any
    single task's edges. The node count shrinks by at least a constant fraction regardless of graph
    topology, and no task has to hold an entire component. Nodes with only self-loops are excluded.
    """
    with ScratchDir(edges_df.sparkSession, "contraction") as scratch:
        mapping_dfs = []
        edges_df = scratch.store(_deduplicate_edges(edges_df))
        while not edges_df.isEmpty():
            mapping_df = scratch.store(
                _find_contraction_targets(edges_df, seed=len(mapping_dfs))
            )
            for endpoint in ("a", "b"):
                joined_df = join_lookup(
                    edges_df, mapping_df.toDF(endpoint, "target"), endpoint
                )
                edges_df = joined_df.withColumn(endpoint, col("target")).drop("target")
            edges_df = scratch.store(_deduplicate_edges(edges_df))
            mapping_dfs.append(mapping_df)

        labels_df = mapping_dfs.pop() if mapping_dfs else edges_df
        for mapping_df in reversed(mapping_dfs):
            propagated_df = join_lookup(
                mapping_df, labels_df.toDF("target", "component"), "target", "left"
            )
            labels_df = scratch.store(
                propagated_df.select("node", coalesce("component", "target"))
            )
        return store(labels_df.toDF("node", "component"), "components")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_contraction_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    # For a fixed seed this hash is one-to-one on longs, so priorities never tie.
    priority_cols = [
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_priority")
        for endpoint in ("a", "b")
    ]
    candidates_df = edges_df.select("a", "b", *priority_cols).mapInArrow(
        _contract_edges, "node long, target long, priority long"
    )
    return candidates_df.groupBy("node").agg(
        min_by("target", "priority").alias("target")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
        columns = [values.to_numpy() for values in pa.Table.from_batches(chunk).columns]
        priorities, first_indices, endpoints = np.unique(
            np.concatenate(columns[2:]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate(columns[:2])[first_indices]
        roots = _min_reachable_nodes(endpoints.reshape(2, -1), len(nodes))
        yield pa.record_batch(
            [nodes, nodes[roots], priorities[roots]], ["node", "target", "priority"]
        )


def _min_reachable_nodes(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index reachable from each node, using tree hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while not np.array_equal(*(endpoint_roots := roots[endpoints])):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
