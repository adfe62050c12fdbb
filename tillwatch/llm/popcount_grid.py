"""Link 64-bit fingerprints within a small Hamming distance using a range join on their popcounts.

Each fingerprint is split into segments and mapped to the grid point whose coordinates are the
segments' popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between
two points is a lower bound on the fingerprints' Hamming distance. Points within distance d have a
cell halfway between them, so each point probes the cells within d / 2. Probes are joined on cell,
and the candidate pairs are verified by their exact Hamming distance.

A cell is stored as a long with each coordinate unary-encoded in its own segment, so moving to a
neighbouring cell flips one bit.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from tillwatch.llm.tables import ScratchDir, join_lookup

FINGERPRINT_BITS = 64

# Each point probes about 50 cells for distances up to 2, and about 1,200 for 3 and 4.
MAX_DISTANCE = 4
PROBES_PER_TASK = 1_000_000


def grid_point(fingerprint_col: str, segment_bits: int) -> Column:
    """Return the cell whose coordinates are the popcounts of the fingerprint's segments."""
    segment_mask = (1 << segment_bits) - 1
    coordinates = (
        f"shiftleft(shiftleft(1L, bit_count(shiftright({fingerprint_col}, {offset}) & {segment_mask})) - 1, {offset})"
        for offset in range(0, FINGERPRINT_BITS, segment_bits)
    )
    return expr(" | ".join(coordinates))


def explode_probe_cells(
    fingerprints: DataFrame, distance: int, segment_bits: int
) -> DataFrame:
    """Explode each ``fingerprint`` into one row per ``cell`` within ``ceil(distance / 2)``.

    ``near`` flags the cells within ``floor(distance / 2)``. Two points are within ``distance`` if
    and only if one probes a cell that is ``near`` the other.
    """
    flip_masks = [
        sum(1 << bit if bit < FINGERPRINT_BITS - 1 else -(1 << bit) for bit in bits)
        for n_flips in range((distance + 1) // 2 + 1)
        for bits in itertools.combinations(range(FINGERPRINT_BITS), n_flips)
    ]
    lower_bits_mask = sum(
        1 << bit for bit in range(FINGERPRINT_BITS) if (bit + 1) % segment_bits
    )
    points = fingerprints.select(
        "fingerprint", grid_point("fingerprint", segment_bits).alias("at")
    )
    return (
        points.selectExpr(
            "*",
            f"explode(array({', '.join(f'{mask}L' for mask in flip_masks)})) AS flip",
        )
        .selectExpr(
            "fingerprint",
            "at ^ flip AS cell",
            f"bit_count(flip) <= {distance // 2} AS near",
        )
        .filter(f"shiftrightunsigned(cell, 1) & ~cell & {lower_bits_mask}L = 0")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    distance: int,
    scratch: ScratchDir,
    segment_bits: int = 2,
    max_cell_size: int = 32,
) -> DataFrame:
    """Return edges (a, b) that connect exactly the distinct fingerprints within ``distance`` bits.

    Shorter segments give more coordinates and therefore fewer random collisions: with two bits, a
    pair of unrelated fingerprints collides with a probability of about 4e-11.

    Hot cells, with more than ``max_cell_size`` probes, skip the pairwise comparison. Their
    fingerprints are probed again on the grid of one-bit segments, where the lower bound is exact and
    cell size is bounded, so each is simply linked to one ``near`` fingerprint in the cell.
    Connectivity is preserved.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE}")
    if segment_bits not in (1, 2, 4, 8, 16):
        raise ValueError("a segment must have 1, 2, 4, 8 or 16 bits")
    n_partitions = (
        fingerprints.count()
        * math.comb(FINGERPRINT_BITS, (distance + 1) // 2)
        // PROBES_PER_TASK
        + 1
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    probes = explode_probe_cells(repartitioned, distance, segment_bits)
    shared_cells = (
        probes.groupBy("cell").agg(count("*").alias("visitors")).filter("visitors > 1")
    )
    collisions = scratch.store(join_lookup(probes, scratch.store(shared_cells), "cell"))

    small_cell_probes = collisions.filter(col("visitors") <= max_cell_size)
    verified_pairs = (
        small_cell_probes.filter("near")
        .selectExpr("cell", "fingerprint AS a")
        .join(small_cell_probes.selectExpr("cell", "fingerprint AS b", "near"), "cell")
        .filter(f"(a < b OR NOT near) AND bit_count(a ^ b) <= {distance}")
    )
    hot_cell_fingerprints = (
        collisions.filter(col("visitors") > max_cell_size)
        .select("fingerprint")
        .distinct()
    )
    star_edges = explode_probe_cells(
        hot_cell_fingerprints, distance, segment_bits=1
    ).selectExpr(
        "min(IF(near, fingerprint, NULL)) OVER (PARTITION BY cell) AS a",
        "fingerprint AS b",
    )
    return verified_pairs.select("a", "b").unionByName(star_edges.filter("a != b"))
