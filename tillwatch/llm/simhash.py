"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from tillwatch.llm.batches import (
    quoted_col,
    vectorize,
    sanitize_text,
    with_computed_columns,
)
from tillwatch.llm.components import connected_components
from tillwatch.llm.popcount_grid import find_near_duplicate_edges
from tillwatch.llm.tables import ScratchDir, join_lookup, store
from tillwatch.operators.rows import dedup_keep_first

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle length and Hamming distance define the groups. Grid settings only affect performance."""

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 2
    max_visitors: int = 32


def fingerprint(text: str, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shifted = (
        itertools.islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _with_fingerprints(df: DataFrame, method: SimHashConfig) -> DataFrame:
    compute = vectorize(lambda text: (fingerprint(text, method.shingle_words),))
    return with_computed_columns(df, ["text"], compute, "fingerprint long").drop("text")


def _materialise_fingerprints(
    docs: DataFrame, doc_id: str, text: str, method: SimHashConfig
) -> DataFrame:
    df = docs.select(quoted_col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    return store(_with_fingerprints(df, method), "fingerprints")


def group_fingerprints(
    fingerprints: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Map each fingerprint in a group of multiple (id, fingerprint) rows to the group's canonical row.

    ``first_id`` is the group's smallest id, ``first_fingerprint`` is that row's fingerprint and
    ``group_size`` is the row count. Identical fingerprints are deduplicated before any other work.
    """
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("id"), count("*").alias("n")
    )
    with ScratchDir(fingerprints.sparkSession, "simhash") as scratch:
        distinct = scratch.store(distinct)
        edges = find_near_duplicate_edges(
            distinct,
            method.max_distance,
            scratch,
            method.segment_bits,
            method.max_visitors,
        )
        components = connected_components(edges).toDF("fingerprint", "component")
        labelled = distinct.join(components, "fingerprint", "left")
        connected = scratch.store(labelled.filter("component IS NOT NULL"))
        canonical = connected.groupBy("component").agg(
            F.min("id").alias("first_id"),
            expr(
                "min_by(fingerprint, (id IS NULL, id, fingerprint)) AS first_fingerprint"
            ),
            F.sum("n").alias("group_size"),
        )
        grouped = join_lookup(connected, scratch.store(canonical), "component")
        grouped = grouped.select(
            "fingerprint", "first_id", "first_fingerprint", "group_size"
        )
        exact_matches = labelled.filter("component IS NULL AND n > 1")
        exact_matches = exact_matches.select("fingerprint", "id", "fingerprint", "n")
        return store(grouped.union(exact_matches), "fingerprint-groups")


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: SimHashConfig = SimHashConfig(),
) -> DataFrame:
    """Return each document's id, ``fingerprint``, ``component_id`` and ``component_size``.

    Documents within Hamming distance ``max_distance`` are linked, and each connected component is
    identified by its smallest id. Null texts and texts with no words have fingerprint 0 and are
    linked like any other. Duplicate rows are preserved. ``component_id`` is null only if all ids in
    the component are null. Texts are never truncated, empty input returns no rows, and other
    columns are ignored.
    """
    fingerprints = _materialise_fingerprints(docs, doc_id, text, method)
    return join_lookup(
        fingerprints, group_fingerprints(fingerprints, method), "fingerprint", "left"
    ).select(
        col("id").alias(doc_id),
        "fingerprint",
        coalesce("first_id", "id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: SimHashConfig = SimHashConfig(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by the smallest fingerprint,
    then by the row cast to a string.
    """
    fingerprints = _materialise_fingerprints(docs, doc_id, text, method)
    groups = group_fingerprints(fingerprints, method)
    is_canonical = "id <=> first_id AND fingerprint = first_fingerprint"
    keep_condition = f"group_size IS NULL OR ({is_canonical})"
    by_id = join_lookup(fingerprints, groups, "fingerprint", "left").groupBy("id")
    id_stats = by_id.agg(
        count("*").alias("n"), expr(f"every({keep_condition}) AS stays")
    )
    flagged_ids = store(
        id_stats.filter("n > 1 OR NOT stays").select("id", "n"), "near-duplicates"
    )

    df = docs.select(
        struct("*").alias("row"),
        quoted_col(doc_id).alias("id"),
        sanitize_text(text).alias("text"),
    )
    unflagged = join_lookup(
        df.drop("text"), flagged_ids.select("id"), "id", "left_anti"
    ).select("row.*")
    duplicate_ids = flagged_ids.filter("n > 1").select("id")
    if duplicate_ids.isEmpty():
        return unflagged
    # A duplicate id doesn't identify a single row, so recompute fingerprints to tell its rows apart.
    ambiguous = _with_fingerprints(
        join_lookup(df, duplicate_ids, "id", "left_semi"), method
    )
    candidates = join_lookup(ambiguous, groups, "fingerprint", "left").filter(
        keep_condition
    )
    deduplicated = dedup_keep_first(
        candidates, ["fingerprint"], [col("row").cast("string")]
    )
    return unflagged.union(deduplicated.select("row.*"))
