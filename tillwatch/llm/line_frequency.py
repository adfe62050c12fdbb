"""Remove boilerplate lines (menus, notices, signatures) shared by many documents of the same host."""

from __future__ import annotations

import string
from collections.abc import Container, Sequence
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    struct,
    xxhash64,
)

from tillwatch.llm.batches import (
    BatchComputation,
    quoted_col,
    vectorize,
    sanitize_text,
    with_computed_columns,
)
from tillwatch.llm.simhash import fingerprint
from tillwatch.llm.tables import ScratchDir, join_lookup, broadcast_object, store
from tillwatch.session import MAX_BROADCAST_BYTES

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
_IGNORED_BYTES = (string.punctuation + " \t\v\f\r").encode()

# Memory footprint of one key in a Python set.
_BYTES_PER_KEY = 64

# Short shingles keep the fingerprint of an edited copy close to the original's.
_SHINGLE_WORDS = 2


@dataclass(frozen=True)
class LineFrequencyLimits:
    """Thresholds for removing a line from a host's documents and flagging documents left too short.

    A line is removed if it exceeds both ``max_documents`` and ``max_host_share``. For a passage (a
    line of at least ``passage_words`` words) found in more than ``max_passage_documents`` documents,
    the share threshold is waived so that it is still detected on large hosts. For every threshold,
    texts within ``near_copy_bits`` of the majority fingerprint of the line's documents count as one,
    so that content shared only by near-duplicates isn't treated as boilerplate.
    """

    max_documents: int = 3
    max_host_share: float = 0.01
    min_words_left_share: float = 0.5
    passage_words: int = 4
    max_passage_documents: int = 9
    near_copy_bits: int = 12

    def exceeded_by(self, count_col: str) -> Column:
        """Return whether ``count_col`` exceeds the limits. Requires ``passage`` and ``host_documents`` columns."""
        doc_count = col(count_col)
        is_common = doc_count > self.max_host_share * col("host_documents")
        return (doc_count > self.max_documents) & (
            is_common | col("passage") & (doc_count > self.max_passage_documents)
        )


def hash_lines(text: str, host_hash: int) -> list[int | None]:
    """Return a signed 64-bit hash of each normalized line, seeded by host, or None if it is empty.

    Normalization ignores case, ASCII punctuation and whitespace. Digits are replaced with zeros
    unless they make up at least half of the remaining bytes, as in table rows.
    """
    normalized = text.casefold().encode().translate(None, _IGNORED_BYTES)
    variants = zip(
        normalized.split(b"\n"),
        normalized.translate(_DIGITS_TO_ZERO).split(b"\n"),
        strict=True,
    )
    lines = (
        masked if 2 * masked.count(b"0") < len(masked) else line
        for line, masked in variants
    )
    return [
        xxhash.xxh3_64_intdigest(line, host_hash) - 2**63 if line else None
        for line in lines
    ]


def _hash_documents(
    docs: DataFrame,
    text_col: str,
    host_col: str,
    limits: LineFrequencyLimits,
    along_with: Sequence[BatchComputation] = (),
) -> DataFrame:
    """Hash each document's ``host``, ``content`` and distinct ``lines``.

    ``passages`` is a parallel array that flags which lines are passages.
    """

    def hash_distinct_lines(text: str, host_hash: int) -> tuple[list[int], list[bool]]:
        passage_flags = {}
        min_words = limits.passage_words
        for line, key in zip(
            text.encode().split(b"\n"), hash_lines(text, host_hash), strict=True
        ):
            if key is not None:
                passage_flags[key] = (
                    passage_flags.get(key)
                    or len(line.split(maxsplit=min_words)) >= min_words
                )
        return list(passage_flags), list(passage_flags.values())

    hashed = docs.select(
        sanitize_text(text_col).alias("text"),
        xxhash64(quoted_col(host_col)).alias("host"),
    )
    schema = "lines array<long>, passages array<boolean>"
    hashed = with_computed_columns(
        hashed, ["text", "host"], vectorize(hash_distinct_lines), schema, along_with
    )
    return hashed.withColumn("content", xxhash64("host", "text")).drop("text")


def _majority_distances(line_docs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Compute each document's Hamming ``distance`` from the majority fingerprint for its ``line``.

    Bits that are tied or decided by one vote count as mismatches for every document. Otherwise a
    small group of unrelated texts would look similar.
    """

    def build_bitmask(condition: str) -> Column:
        predicates = (
            condition.format(f"2 * sum(getbit(fingerprint, {bit})) - count(*)")
            for bit in range(64)
        )
        return expr(
            " | ".join(
                f"shiftleft(bigint({predicate}), {bit})"
                for bit, predicate in enumerate(predicates)
            )
        )

    votes = line_docs.groupBy("line").agg(
        build_bitmask("{} > 0").alias("won"),
        build_bitmask("abs({}) <= 1").alias("open"),
    )
    joined = join_lookup(line_docs, scratch.store(votes), "line")
    return joined.selectExpr(
        "line", "bit_count((fingerprint ^ won) | open) AS distance"
    )


def find_frequent_lines(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    limits: LineFrequencyLimits = LineFrequencyLimits(),
) -> DataFrame:
    """Return the hash of each ``line`` that exceeds the limits, with its number of ``documents``.

    Exact duplicates within a host count once. (line, text) pairs are deduplicated first, which
    spreads a skewed line or host across all tasks. Lines that exceed the limits are then recounted
    with near-duplicates counted as one. The texts are scanned once.
    """
    compute_fingerprints = vectorize(lambda text: (fingerprint(text, _SHINGLE_WORDS),))
    hashed = _hash_documents(
        docs,
        text_col,
        host_col,
        limits,
        [BatchComputation(["text"], compute_fingerprints, "fingerprint long")],
    )
    with ScratchDir(docs.sparkSession, "line-counts") as scratch:
        # Append a null sentinel line to every document; its count is the host's document count.
        explode_expr = (
            "inline(arrays_zip(array_append(lines, NULL), passages)) AS (line, passage)"
        )
        lines = scratch.store(hashed).selectExpr(
            "host", "content", "fingerprint", explode_expr
        )
        counts = lines.drop("fingerprint").distinct().groupBy("host", "line")
        counts = counts.agg(
            count("*").alias("documents"), F.max("passage").alias("passage")
        )
        counts = scratch.store(counts.filter(col("documents") > limits.max_documents))
        host_totals = counts.filter("line IS NULL").selectExpr(
            "host", "documents AS host_documents"
        )
        line_stats = join_lookup(counts.filter("line IS NOT NULL"), host_totals, "host")
        candidates = scratch.store(line_stats.filter(limits.exceeded_by("documents")))

        line_docs = join_lookup(
            lines.select("line", "content", "fingerprint"),
            candidates.select("line"),
            "line",
            "left_semi",
        )
        is_near_duplicate = col("distance") <= limits.near_copy_bits
        deduped_count = (
            count_if(~is_near_duplicate) + F.max(is_near_duplicate.cast("long"))
        ).alias("texts")
        recounted = (
            _majority_distances(scratch.store(line_docs.distinct()), scratch)
            .groupBy("line")
            .agg(deduped_count)
        )
        frequent = join_lookup(recounted, candidates, "line").filter(
            limits.exceeded_by("texts")
        )
        return store(frequent.select("line", "documents"), "frequent-lines")


def remove_frequent_lines(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    limits: LineFrequencyLimits = LineFrequencyLimits(),
    along_with: Sequence[BatchComputation] = (),
) -> DataFrame:
    """Add ``clean_text``: each document's text without the lines that are frequent on its host.

    Also adds ``removed_lines``, ``removed_words`` and ``depleted``, which is true if no words, or
    too small a fraction of them, remain. The frequent lines are broadcast if they fit the broadcast
    limit; otherwise each document is joined to its own list of frequent lines. The ``along_with``
    computations run in the same pass.

    Null texts are treated as empty and therefore depleted. Texts and lines may have any length.
    Null hosts are grouped as one host. Duplicate rows count once and get the same result. Empty
    input gives empty output. Other columns are preserved unless an output column overwrites them.
    """
    spark = docs.sparkSession
    frequent = find_frequent_lines(docs, text_col, host_col, limits).select("line")
    inputs = [sanitize_text(text_col), xxhash64(quoted_col(host_col))]
    schema = (
        "clean_text string, removed_lines long, removed_words long, depleted boolean"
    )

    def strip_lines(
        text: str, host_hash: int, frequent_keys: Container[int]
    ) -> tuple[str, int, int, bool]:
        kept_lines, removed_lines = [], []
        for line, key in zip(
            text.split("\n"), hash_lines(text, host_hash), strict=True
        ):
            (removed_lines if key in frequent_keys else kept_lines).append(line)
        clean_text = "\n".join(kept_lines)
        if not removed_lines:
            return clean_text, 0, 0, not clean_text.encode().strip()
        kept_words = len(clean_text.encode().split())
        removed_words = len(" ".join(removed_lines).encode().split())
        min_words = max(1, limits.min_words_left_share * (kept_words + removed_words))
        return clean_text, len(removed_lines), removed_words, kept_words < min_words

    if _BYTES_PER_KEY * frequent.count() <= MAX_BROADCAST_BYTES.get(spark):
        broadcast_keys = broadcast_object(
            spark, frozenset(frequent.toArrow()["line"].to_pylist())
        )
        strip_with_broadcast = vectorize(
            lambda *row: strip_lines(*row, broadcast_keys.value)
        )
        return with_computed_columns(
            docs, inputs, strip_with_broadcast, schema, along_with
        )

    lines = _hash_documents(docs, text_col, host_col, limits).selectExpr(
        "content", "explode(lines) AS line"
    )
    with ScratchDir(spark, "lines") as scratch:
        matched = join_lookup(scratch.store(lines), frequent, "line", "left_semi")
        frequent_by_doc = store(
            matched.groupBy("content").agg(collect_set("line").alias("lines")),
            "unwanted-lines",
        )
    keyed_docs = docs.select(
        struct("*").alias("row"), xxhash64(*reversed(inputs)).alias("content")
    )
    # Pass the line hashes in ``removed_lines``, which the output column then overwrites.
    row_with_lines = col("row").withField("removed_lines", coalesce("lines", array()))
    joined = (
        join_lookup(keyed_docs, frequent_by_doc, "content", "left")
        .select(row_with_lines.alias("row"))
        .select("row.*")
    )
    return with_computed_columns(
        joined, [*inputs, "removed_lines"], vectorize(strip_lines), schema, along_with
    )
