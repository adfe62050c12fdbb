"""BM25 search over a corpus, using a persisted, length-stratified inverted index.

The index is a table with one row per segment and term. A segment covers a few megabytes of adjacent
documents, so building it needs no shuffle and frequent terms cause no skew. A search reads the rows
for its terms, finds the top-k documents in each segment, and merges the results. Rows are sorted by
term within a segment, so a search with few terms skips most Parquet pages.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillwatch.llm.arrays import offsets_to_parent_indices, find_run_offsets
from tillwatch.llm.batches import (
    ddl_to_arrow_schema,
    quoted_col,
    flat_map,
    to_record_batch,
    set_default_arrow_batch_size,
    sanitize_text,
)
from tillwatch.llm.length_strata import Bm25, Segment, build_posting_lists
from tillwatch.llm.tables import ScratchDir, join_lookup, store, write_and_read
from tillwatch.llm.words import dictionary_encode_words, split_on_ascii_non_alnum

SEGMENT_BYTES = 8 * 1024 * 1024

# Sentinel term for each segment's directory row, which holds its document ids and document count.
DIRECTORY_TERM = ""

# Skip predicate pushdown above this many terms, since the filter would match nearly every page.
MAX_LISTED_TERMS = 200


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return split_on_ascii_non_alnum(pc.ascii_lower(texts))


def build_index(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    scoring: Bm25 = Bm25(),
    path: str | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Index every term of every document, write the index as Parquet to a new directory, and return it.

    The texts are scanned twice, since the strata depend on the mean document length. The ``b`` of
    ``scoring`` is fixed at index time; ``k1`` can be set per search.

    Null texts and texts without terms are excluded from corpus statistics and never match. A text
    longer than a segment is indexed in full. Duplicate rows count separately, and ids may be null.
    Other columns are ignored, and empty input produces an empty index.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    corpus = docs.select(
        sanitize_text(text).alias("text"), quoted_col(doc_id).alias("id")
    )
    batch_counts = flat_map(
        corpus.select("text"), _count_terms, "documents long, terms long"
    )
    totals = batch_counts.agg(F.sum("documents"), F.sum("terms")).first()
    schema_ddl = f"segment long, term string, df long, runs binary, documents binary, ids array<{_id_type(corpus)}>"
    with_row_ids = corpus.withColumn("place", monotonically_increasing_id())
    index = flat_map(
        with_row_ids,
        partial(_index_segment, scoring, *totals),
        schema_ddl,
        segment_bytes,
    )
    return write_and_read(index, path) if path else store(index, "lexical-index")


def search(
    index: DataFrame,
    queries: DataFrame,
    query_id: str = "query_id",
    text: str = "text",
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = 100_000,
) -> DataFrame:
    """Return the top ``k`` documents per query: ``query_id``, one-based ``rank``, ``doc_id`` and ``score``.

    The ranking is exact. Only positive scores are returned, and ties are broken by ascending
    document id, nulls last. Every occurrence of a term in a query counts. Queries are processed in
    blocks of about ``block_terms`` terms, which limits task memory without affecting the result.

    Null queries and queries without indexed terms return no rows, as does an empty table or index.
    Duplicate query rows count once; rows with the same id but different text are ranked separately.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    schema_ddl = f"query long, doc_id {id_type}, score long"
    schema = ddl_to_arrow_schema(schema_ddl)
    query_df = queries.select(
        sanitize_text(text).alias("text"), quoted_col(query_id).alias("query_id")
    )
    with ScratchDir(index.sparkSession, "search") as scratch:
        query_df = scratch.store(
            query_df.distinct().withColumn("query", monotonically_increasing_id())
        )
        terms = flat_map(
            query_df.select("text", "query"),
            _extract_query_terms,
            "query long, term string",
        )
        terms = scratch.store(terms.groupBy("query", "term").count())
        pushdown_terms = [
            row.term
            for row in terms.select("term").distinct().take(MAX_LISTED_TERMS + 1)
        ]
        if len(pushdown_terms) <= MAX_LISTED_TERMS:
            index = index.filter(col("term").isin(DIRECTORY_TERM, *pushdown_terms))
        term_blocks = scratch.store(
            _build_query_term_blocks(index, terms, block_terms, scratch)
        )
        candidates = (
            join_lookup(index.drop("df"), term_blocks, "term")
            .groupBy("segment", "block")
            .applyInArrow(
                lambda postings: _search_segment(postings, k, scoring, schema),
                schema_ddl,
            )
        )
        window = Window.partitionBy("query").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        top_k = scratch.store(
            candidates.withColumn("rank", row_number().over(window)).filter(
                f"rank <= {k}"
            )
        )
        results = join_lookup(top_k, query_df.select("query", "query_id"), "query")
        return store(results.select("query_id", "rank", "doc_id", "score"), "rankings")


def _id_type(df: DataFrame) -> str:
    return df.schema["id"].dataType.simpleString()


def _count_terms(texts: pa.Array) -> Sequence:
    lengths = np.diff(split_terms(texts)[1])
    return [[np.count_nonzero(lengths)], [lengths.sum()]]


def _index_segment(
    scoring: Bm25,
    n_documents: int,
    n_terms: int,
    texts: pa.Array,
    ids: pa.Array,
    places: pa.Array,
) -> Sequence:
    """Build the index rows for one segment. Documents are numbered in id order for tie-breaking."""
    id_order = pc.sort_indices(ids)
    words, offsets = split_terms(texts.take(id_order))
    if not len(words):
        return []
    vocabulary, term_ids = dictionary_encode_words(words)
    term_order = pc.sort_indices(vocabulary).to_numpy()
    lengths = np.diff(offsets)
    postings = build_posting_lists(
        np.argsort(term_order)[term_ids],
        offsets,
        scoring.normalisers(lengths, n_documents, n_terms),
    )
    null_entry = pa.nulls(1, pa.binary())
    id_offsets = np.append(
        np.int32(0), np.full(len(vocabulary) + 1, len(ids), np.int32)
    )
    return [
        np.full(len(vocabulary) + 1, places[0].as_py()),
        pa.concat_arrays(
            [pa.array([DIRECTORY_TERM], vocabulary.type), vocabulary.take(term_order)]
        ),
        np.append(np.count_nonzero(lengths), postings.sizes),
        pa.concat_arrays([null_entry, postings.runs]),
        pa.concat_arrays([null_entry, postings.documents]),
        pa.ListArray.from_arrays(id_offsets, ids.take(id_order)),
    ]


def _extract_query_terms(texts: pa.Array, queries: pa.Array) -> Sequence:
    words, offsets = split_terms(texts)
    return [queries.take(offsets_to_parent_indices(offsets)), words]


def _build_query_term_blocks(
    index: DataFrame, terms: DataFrame, block_terms: int, scratch: ScratchDir
) -> DataFrame:
    """Return one row per ``block`` and ``term``, with the ``queries`` containing it and its ``weights`` in each."""
    n_blocks = -(-terms.count() // block_terms)
    n_documents = (
        index.filter(col("term") == DIRECTORY_TERM).agg(F.sum("df")).first()[0] or 0
    )

    doc_freqs = join_lookup(
        index.select("term", "df"),
        scratch.store(terms.select("term").distinct()),
        "term",
    )
    idf_sql = f"floor(1000 * ln({2 * n_documents + 2}D / (2 * sum(df) + 1))) AS rarity"
    weighted = join_lookup(
        terms, scratch.store(doc_freqs.groupBy("term").agg(expr(idf_sql))), "term"
    )
    query_weights = collect_list(
        struct("query", expr("rarity * count AS weight"))
    ).alias("askers")
    blocks = weighted.groupBy(
        pmod(xxhash64("query"), lit(n_blocks)).alias("block"), "term"
    ).agg(query_weights)
    blocks = blocks.selectExpr(
        "block", "term", "askers.query AS queries", "askers.weight AS weights"
    )
    directory_rows = terms.sparkSession.range(n_blocks).select(
        "id", lit(DIRECTORY_TERM), array(), array()
    )
    return blocks.union(directory_rows)


def _search_segment(
    postings: pa.Table, k: int, scoring: Bm25, schema: pa.Schema
) -> pa.Table:
    """Return one segment's top ``k`` documents for each query in a block."""
    ids = postings["ids"].combine_chunks().flatten()
    postings = postings.filter(pc.not_equal(postings["term"], DIRECTORY_TERM))
    if not len(postings):
        return schema.empty_table()
    runs, documents, queries, weights = (
        postings[name].combine_chunks()
        for name in ("runs", "documents", "queries", "weights")
    )
    segment = Segment(runs, documents, scoring)
    order = np.argsort(queries.flatten().to_numpy())
    term_ids, queries, weights = (
        values.to_numpy()[order]
        for values in (
            queries.value_parent_indices(),
            queries.flatten(),
            weights.flatten(),
        )
    )
    offsets = find_run_offsets(queries)
    top_docs, scores, _ = zip(
        *(
            segment.best(term_ids[start:end], weights[start:end], k)
            for start, end in itertools.pairwise(offsets)
        ),
        strict=True,
    )
    query_ids = np.repeat(queries[offsets[:-1]], [len(hits) for hits in top_docs])
    return pa.table(
        to_record_batch(
            [query_ids, ids.take(np.concatenate(top_docs)), np.concatenate(scores)],
            schema,
        )
    )
