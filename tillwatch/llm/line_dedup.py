"""Deduplicate lines across a corpus, optionally keeping the first occurrence.

Most lines are unique, and two Bloom filters rule them out without a shuffle. Only the duplicate
candidates are counted exactly, by the SHA-256 of their keys, so a long line costs no more than a
short one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    md5,
    sha2,
    split,
    struct,
    to_json,
    unhex,
)

from tillwatch.llm.batches import (
    quoted_col,
    flat_map,
    vectorize,
    set_default_arrow_batch_size,
    sanitize_text,
    with_computed_columns,
)
from tillwatch.llm.repeat_filter import BITS_PER_VALUE, find_duplicate_candidates
from tillwatch.llm.tables import ScratchDir, join_lookup, store
from tillwatch.operators.rows import dedup_keep_first


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. A line's key is its text trimmed of ASCII whitespace, with A-Z lowercased.

    A line is removed if its key has at least ``min_chars`` code points and appears in at least
    ``min_documents`` documents. With ``keep_first``, the first occurrence in the document with the
    smallest id is kept. ``filter_bits`` is the number of Bloom filter bits per line; it only affects
    how many false positives reach the exact count.
    """

    min_documents: int = 2
    min_chars: int = 1
    keep_first: bool = True
    filter_bits: float = BITS_PER_VALUE

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("a line repeats only if it is in at least two documents")


def remove_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: LineDedupConfig = LineDedupConfig(),
) -> DataFrame:
    """Add ``kept_text`` (deduplicated text), ``n_lines`` (original line count) and ``n_dropped`` to each document.

    Lines are split on \\n. A null or empty text is one empty line, and texts and lines may have any
    length. Every row counts as a document. Null ids sort last, and ties on id are broken by a hash of
    the text; rows with the same id and text get the same result. Empty input returns no rows. Existing
    columns are preserved, unless one of the three output columns overwrites them.
    """
    duplicates = _get_duplicates_by_document(docs, doc_id, text, method)
    keyed_docs = docs.select(
        struct("*").alias("row"), _document_key(doc_id, text).alias("document")
    )
    # Temporarily store both arrays in n_dropped, which the output column then overwrites.
    enriched_row = col("row").withField("n_dropped", struct("repeated", "firsts"))
    joined = (
        join_lookup(keyed_docs, duplicates, "document", "left")
        .select(enriched_row.alias("row"))
        .select("row.*")
    )
    inputs = [sanitize_text(text), "n_dropped.repeated", "n_dropped.firsts"]
    return with_computed_columns(
        joined,
        inputs,
        vectorize(_drop_duplicate_lines),
        "kept_text string, n_lines long, n_dropped long",
    )


def list_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: LineDedupConfig = LineDedupConfig(),
) -> DataFrame:
    """Preview the lines that ``remove_repeated_lines`` would remove, to help tune its thresholds.

    Returns one row per duplicate key, with its ``n_documents`` and the document id, zero-based
    ``line_no`` and ``line`` of its first occurrence. Edge cases match ``remove_repeated_lines``.
    """
    with ScratchDir(docs.sparkSession, "line-dedup") as scratch:
        first_occurrences = _find_duplicate_lines(docs, doc_id, text, method, scratch)[
            1
        ].groupBy("first.document")
        first_occurrences = scratch.store(
            first_occurrences.agg(
                collect_list(struct("n_documents", "first.line")).alias("found")
            )
        )
        keyed_docs = docs.select(
            quoted_col(doc_id), sanitize_text(text), _document_key(doc_id, text)
        ).toDF("id", "text", "document")
        matched_docs = dedup_keep_first(
            join_lookup(keyed_docs, first_occurrences, "document"),
            ["document"],
            ["document"],
        )
        # Use explode so each text is split only once, however many of its lines are reported.
        with_lines = matched_docs.select(
            "id", "found", explode(array(split("text", "\n"))).alias("lines")
        )
        line_details = expr(
            "inline(transform(found, f -> (f.n_documents, f.line AS line_no, lines[f.line] AS line)))"
        )
        return store(
            with_lines.select(col("id").alias(doc_id), line_details), "repeated-lines"
        )


def _document_key(doc_id: str, text: str) -> Column:
    """Hash the id and text into a deterministic key that distinguishes documents with null or duplicate ids."""
    id_json = to_json(struct(quoted_col(doc_id).alias("id")))
    return unhex(md5(concat(id_json, sha2(sanitize_text(text), 256))))


def _keys(text: str) -> list[bytes]:
    return [line.strip() for line in text.encode().lower().split(b"\n")]


def _extract_distinct_lines(
    min_chars: int, texts: pa.Array, ids: pa.Array, documents: pa.Array
) -> Sequence:
    """Return one row per document and line key, with the line number of the key's first occurrence."""
    row_indices, line_numbers, digests = [], [], []
    for row_index, text in enumerate(texts.to_pylist()):
        seen = set()
        for line_no, key in enumerate(_keys(text)):
            if key not in seen and len(key.decode()) >= min_chars:
                seen.add(key)
                row_indices.append(row_index)
                line_numbers.append(line_no)
                digests.append(hashlib.sha256(key).digest())
    return row_indices and [
        ids.take(row_indices),
        documents.take(row_indices),
        line_numbers,
        digests,
    ]


def _find_duplicate_lines(
    docs: DataFrame,
    doc_id: str,
    text: str,
    method: LineDedupConfig,
    scratch: ScratchDir,
) -> list[DataFrame]:
    """Return the candidate lines and the confirmed duplicates (``digest``, ``n_documents``, ``first`` occurrence).

    Counts and first occurrences are partially aggregated before the shuffle, so a line shared by
    every document shuffles only one row per task.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        sanitize_text(text), quoted_col(doc_id).alias("id"), _document_key(doc_id, text)
    )
    texts = texts.toDF("text", "id", "document")
    schema_ddl = f"id {texts.schema['id'].dataType.simpleString()}, document binary, line int, digest binary"
    lines = scratch.store(
        flat_map(texts, partial(_extract_distinct_lines, method.min_chars), schema_ddl)
    )
    candidates = scratch.store(
        find_duplicate_candidates(
            lines, "digest", method.filter_bits, scratch.new_path()
        )
    )
    first_occurrence = expr(
        "min_by(struct(document, line), (id IS NULL, id, document)) AS first"
    )
    counts = candidates.groupBy("digest").agg(
        count("*").alias("n_documents"), first_occurrence
    )
    return [candidates, counts.filter(col("n_documents") >= method.min_documents)]


def _get_duplicates_by_document(
    docs: DataFrame, doc_id: str, text: str, method: LineDedupConfig
) -> DataFrame:
    """Return one row per ``document`` that contains duplicate lines.

    ``repeated`` holds the first line number of each duplicate key, and ``firsts`` the ones to keep.
    """
    with ScratchDir(docs.sparkSession, "line-dedup") as scratch:
        candidates, confirmed = _find_duplicate_lines(
            docs, doc_id, text, method, scratch
        )
        canonical_doc_sql = "first.document" if method.keep_first else "binary(NULL)"
        confirmed = scratch.store(
            confirmed.selectExpr("digest", f"{canonical_doc_sql} AS keeper")
        )
        duplicates = (
            join_lookup(candidates, confirmed, "digest")
            .groupBy("document")
            .agg(
                expr("collect_set(line) AS repeated"),
                expr("collect_set(IF(document = keeper, line, NULL)) AS firsts"),
            )
        )
        return store(duplicates, "repeated-lines")


def _drop_duplicate_lines(
    text: str, repeated: list[int] | None, firsts: list[int] | None
) -> tuple[str, int, int]:
    if not repeated:
        return text, text.count("\n") + 1, 0
    lines, keys = text.split("\n"), _keys(text)
    duplicate_keys = {keys[line_no] for line_no in repeated}
    first_occurrences = set(firsts)
    kept_lines = [
        line
        for line_no, line in enumerate(lines)
        if keys[line_no] not in duplicate_keys or line_no in first_occurrences
    ]
    return "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
