"""Detect benchmark items in a training corpus using BM25 retrieval and overlap verification."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    log2,
    md5,
    regexp_substr,
    struct,
    when,
)

from tillwatch.llm.batches import (
    quoted_col,
    flat_map,
    sanitize_text,
    with_computed_columns,
)
from tillwatch.llm.leak_search import DecontaminationConfig, LeakSearcher
from tillwatch.llm.tables import (
    ScratchDir,
    join_lookup,
    ranked,
    broadcast_object,
    store,
)
from tillwatch.llm.words import split_normalised_words
from tillwatch.session import literal_table

logger = logging.getLogger(__name__)


def split_items(
    benchmark_df: DataFrame, item_id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Split each benchmark item's text into a ``question`` and an ``answer``.

    The answer follows the last ``Answer:``, falling back to the last question mark. An item with neither
    is treated as a completion task: its answer is the last quarter, split at a word boundary.
    """
    items_df = benchmark_df.select(
        quoted_col(item_id_col).alias("item_id"), sanitize_text(text_col).alias("text")
    )
    answer_marker_prefix = regexp_substr("text", lit(r"(?is)^.*\banswer:"))
    question_mark_prefix = regexp_substr("text", lit(r"(?s)^.*\?"))
    completion_prefix = regexp_substr(
        expr("left(text, int(length(text) * 0.75))"), lit(r"(?s)^.*\s")
    )
    items_df = items_df.withColumn(
        "question",
        coalesce(answer_marker_prefix, question_mark_prefix, completion_prefix, "text"),
    )
    return items_df.selectExpr(
        "item_id", "question", "substr(text, length(question) + 1) AS answer"
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
    method: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per verified match of a document and an item in ``items_df`` (item_id, question, answer).

    The output has both ids, ``score``, ``question_overlap``, ``answer_overlap`` and ``text_md5``, which
    distinguishes documents that share an id. An overlap is null if that part has no item-specific words.
    The score is the best passage's BM25 score divided by the item's score against itself. Case and
    punctuation are ignored. The corpus is never shuffled: the index is broadcast in shards of bounded
    size, and the corpus is scanned once per shard.

    Null texts are treated as empty, texts without words match nothing, and long texts are never
    truncated. An item shorter than ``method.run_words`` must match in full. Items reported by
    ``find_unjudged_items`` are skipped with a warning. Items are deduplicated, but duplicate documents
    produce duplicate rows. Ids may be null. If either input is empty, so is the result. Other columns
    are ignored.
    """
    texts = docs_df.select(
        sanitize_text(text_col).alias("text"), quoted_col(doc_id_col).alias("id")
    )
    schema_ddl = (
        f"id {texts.schema['id'].dataType.simpleString()}, item long, score double, "
        "question_overlap double, answer_overlap double, text_md5 string"
    )
    with ScratchDir(docs_df.sparkSession, "benchmark-index") as scratch:
        items_df, words_df = _compute_item_statistics(texts, items_df, method, scratch)
        unjudged_count_expr = count_if(expr("NOT is_judged AND at = 0"))
        n_words, n_unjudged = words_df.agg(count("*"), unjudged_count_expr).first()
        if n_unjudged:
            logger.warning(
                "%d item(s) are too short to tell a leak from chance; see unjudged_items",
                n_unjudged,
            )
        # Items are numbered longest first, so no shard exceeds its target size by more than one item.
        n_shards = -(-n_words // method.index_words)
        leak_dfs = [literal_table(docs_df.sparkSession, [], schema_ddl)]
        for shard in range(n_shards):
            shard_words = words_df.filter(
                f"is_judged AND item % {n_shards} = {shard}"
            ).toArrow()
            if len(shard_words):
                searcher = LeakSearcher(
                    shard_words.sort_by([("item", "ascending"), ("at", "ascending")]),
                    method,
                )
                leak_dfs.append(_search(texts, searcher, schema_ddl, scratch))
        matches_df = join_lookup(
            reduce(DataFrame.union, leak_dfs),
            items_df.select("item", "item_id"),
            "item",
        )
        detail_cols = ["score", "question_overlap", "answer_overlap", "text_md5"]
        return store(
            matches_df.select(col("id").alias(doc_id_col), "item_id", *detail_cols),
            "leaks",
        )


def find_unjudged_items(
    docs_df: DataFrame,
    items_df: DataFrame,
    text_col: str = "text",
    method: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``item_id`` and ``words`` where the item-specific words are too few and too common to confirm a leak."""
    with ScratchDir(docs_df.sparkSession, "benchmark-index") as scratch:
        items_df, words_df = _compute_item_statistics(
            docs_df.select(sanitize_text(text_col).alias("text")),
            items_df,
            method,
            scratch,
        )
        unjudged_df = items_df.join(
            words_df.filter("NOT is_judged"), "item", "left_semi"
        )
        return store(unjudged_df.select("item_id", "words"), "unjudged-items")


def contamination_report(
    docs_df: DataFrame,
    leaks_df: DataFrame,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``contaminated``, ``n_items`` and the highest-scoring leak.

    Ties go to the larger item id. The join key is the text hash, so each row is matched on its own
    text even if its id is null or duplicated.
    """
    detail_cols = ["score", "item_id", "question_overlap", "answer_overlap"]
    summary_df = leaks_df.groupBy("text_md5").agg(
        count_distinct(struct("item_id")).alias("n"),
        F.max(struct(*detail_cols)).alias("best"),
    )
    summary_df = store(summary_df.select("text_md5", "n", "best.*"), "contaminated")
    hashed_df = docs_df.select(
        quoted_col(doc_id_col).alias("id"),
        md5(sanitize_text(text_col)).alias("text_md5"),
    )
    return join_lookup(hashed_df, summary_df, "text_md5", "left").select(
        col("id").alias(doc_id_col),
        col("n").isNotNull().alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        *detail_cols,
    )


def drop_contaminated(
    docs_df: DataFrame, leaks_df: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Drop documents that contain a leak, matching on text hash rather than id. All columns are preserved."""
    hashed_df = docs_df.select(
        struct("*").alias("row"), md5(sanitize_text(text_col)).alias("text_md5")
    )
    leak_hashes_df = leaks_df.select("text_md5").distinct()
    return join_lookup(hashed_df, leak_hashes_df, "text_md5", "left_anti").select(
        "row.*"
    )


def _tokenize_items(items_df: DataFrame) -> DataFrame:
    """Return distinct, non-empty items as ``words``, the first ``question_words`` of which form the question."""

    def tokenize(full_texts: pa.Array, questions: pa.Array) -> Sequence:
        words, offsets = split_normalised_words(full_texts)
        return [
            pa.LargeListArray.from_arrays(offsets, words),
            np.diff(split_normalised_words(questions)[1]),
        ]

    question = sanitize_text("question")
    answer = sanitize_text("answer")
    input_cols = [concat_ws(" ", question, answer), question]
    tokenized_df = with_computed_columns(
        items_df, input_cols, tokenize, "words array<string>, question_words long"
    )
    return (
        tokenized_df.select("item_id", "words", "question_words")
        .filter("size(words) > 0")
        .distinct()
    )


def _compute_item_statistics(
    texts: DataFrame,
    items_df: DataFrame,
    method: DecontaminationConfig,
    scratch: ScratchDir,
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered items and their per-word statistics for ``LeakSearcher``, with an ``is_judged`` flag.

    Statistics are computed over all items, counting those with identical words once.
    """
    items_df = ranked(
        scratch.store(_tokenize_items(items_df)),
        [desc(F.size("words")), "words", "question_words"],
        scratch,
    )
    items_df = items_df.withColumnRenamed("rank", "item")
    n_texts, mean_length = (
        items_df.select("words")
        .distinct()
        .agg(count("*"), avg(F.size("words")))
        .first()
    )

    def build_ngram_expr(size: int) -> str:
        return " || ' ' || ".join(
            f"get(words, at + {offset})" for offset in range(size)
        )

    word_struct = f"(word AS word, at AS at, {build_ngram_expr(2)} AS pair, {build_ngram_expr(method.run_words)} AS run)"
    item_cols = [
        "item",
        "question_words",
        "size(words) AS length",
        "xxhash64(words) AS content",
    ]
    words_df = scratch.store(
        items_df.selectExpr(
            *item_cols, f"inline(transform(words, (word, at) -> {word_struct}))"
        )
    )
    for ngram_col in ("pair", "run"):
        item_counts_df = (
            words_df.dropna(subset=ngram_col)
            .groupBy(ngram_col)
            .agg(count_distinct("content").alias(f"{ngram_col}_items"))
        )
        words_df = join_lookup(
            words_df,
            scratch.store(item_counts_df.filter(f"{ngram_col}_items > 1")),
            ngram_col,
            "left",
        )

    item_window = "PARTITION BY item"
    ngram_window = f"{item_window} ORDER BY at ROWS {method.run_words - 1} PRECEDING"
    words_df = scratch.store(
        words_df.fillna(1, ["pair_items", "run_items"])
        .selectExpr(
            *("item", "at", "word", "length", "at < question_words AS asks"),
            f"max(run_items) OVER ({ngram_window}) <= {method.max_run_items} AS own",
            f"log1p(({n_texts} - pair_items + 0.5D) / (pair_items + 0.5D)) AS rarity",
            f"length / {mean_length or 1}D AS relative_length",
        )
        .selectExpr(
            "*",
            f"count_if(own) OVER ({item_window}) < {method.min_words_alone} AS is_short",
        )
    )
    is_rare = f"length > 1 AND sum(IF(own, bits, 0)) OVER ({item_window}) >= {method.min_bits}"
    is_long_or_rare = f"(length >= {method.min_words_alone} OR {is_rare})"
    flagged_df = _with_information_bits(words_df, texts, scratch).selectExpr(
        "*", f"{is_long_or_rare} AND any(own) OVER ({item_window}) AS is_judged"
    )
    return items_df, scratch.store(flagged_df)


def _with_information_bits(
    words_df: DataFrame, texts: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add the self-information (``bits``) of words in short items. Skip the corpus scan if there are none."""
    infinity = lit(float("inf"))
    if words_df.filter("is_short").isEmpty():
        return words_df.withColumn("bits", infinity)
    counts_df = flat_map(texts.select("text"), _count_words, "word string, n long")
    counts_df = scratch.store(counts_df.groupBy("word").agg(F.sum("n").alias("n")))
    bits = log2((counts_df.agg(F.sum("n")).first()[0] or 1) / coalesce("n", lit(1)))
    joined_df = join_lookup(words_df, counts_df, "word", "left")
    return joined_df.withColumn("bits", when(col("is_short"), bits).otherwise(infinity))


def _count_words(texts: pa.Array) -> Sequence:
    return pc.value_counts(split_normalised_words(texts)[0]).flatten()


def _search(
    texts: DataFrame, searcher: LeakSearcher, schema_ddl: str, scratch: ScratchDir
) -> DataFrame:
    broadcast_searcher = broadcast_object(texts.sparkSession, searcher)

    def search_batch(doc_texts: pa.Array, doc_ids: pa.Array) -> Sequence:
        match_columns = list(
            zip(*broadcast_searcher.value.leaks(doc_texts), strict=True)
        )
        return match_columns and [
            doc_ids.take(pa.array(match_columns[0])),
            *match_columns[1:],
        ]

    leaks_df = scratch.store(flat_map(texts, search_batch, schema_ddl))
    broadcast_searcher.destroy()
    return leaks_df
