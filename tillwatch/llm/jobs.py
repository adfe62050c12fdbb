"""Jobs that run each corpus operator on a folder of Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, lower, lpad, sha2

from tillwatch.llm.centroid_clustering import cluster_vectors
from tillwatch.llm.chat_windows import build_chat_windows, with_token_mask
from tillwatch.llm.decontamination import contamination_report, find_leaks, split_items
from tillwatch.llm.language_model import train_and_score
from tillwatch.llm.lexical_search import build_index, search
from tillwatch.llm.licences import (
    classify_paragraphs,
    build_training_examples,
    licence_report,
    train_licence_model,
)
from tillwatch.llm.line_dedup import LineDedupConfig, remove_repeated_lines
from tillwatch.llm.line_frequency import remove_frequent_lines
from tillwatch.llm.main_text import with_main_text
from tillwatch.llm.packing import tokenize_into_pieces, pack_pieces
from tillwatch.llm.pii import with_pii_redaction
from tillwatch.llm.simhash import find_near_duplicate_groups
from tillwatch.llm.tables import ScratchDir, join_lookup
from tillwatch.llm.text_statistics import text_statistics
from tillwatch.llm.toxicity import join_labels, train_toxicity, with_toxicity


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns or "*")


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership by id hash, which is stable as the corpus grows. Null ids always match."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return coalesce(bucket == fold, lit(True))


def evaluate_quality(docs: DataFrame) -> DataFrame:
    """Add text statistics, frequent-line removal results and the ``kept`` flag."""
    quality_df = remove_frequent_lines(docs, along_with=[text_statistics()])
    return quality_df.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, boilerplate removal counts and quality filter result."""
    quality_df = evaluate_quality(
        read_table(spark, folder, "documents", "doc_id", "text", "source")
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", "kept", "removed_lines", "removed_words", "depleted"]
    return quality_df.select("doc_id", *stat_cols, *result_cols)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents", "doc_id", "text")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with supporting evidence."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    items = split_items(read_table(spark, folder, "benchmark"))
    return contamination_report(docs, find_leaks(docs, items))


def trigram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six sevenths of the corpus."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return train_and_score(docs, is_training=~_is_in_fold(7, 2))[1]


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, excluding boilerplate."""
    return with_main_text(
        read_table(spark, folder, "pages", "page_id", "url", "html")
    ).drop("html")


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Split each conversation into training windows with token ids and loss masks."""
    return with_token_mask(
        build_chat_windows(read_table(spark, folder, "conversations"))
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its token id checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, folder, "documents", "doc_id", "text")
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licence notices in each document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return licence_report(
        classify_paragraphs(docs, train_licence_model(build_training_examples(docs)))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a hash of the rule-based spans."""
    pii_df = with_pii_redaction(
        read_table(spark, folder, "documents", "doc_id", "text")
    )
    span_list_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    count_exprs = (
        f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    )
    return pii_df.withColumn(
        "certain", expr("filter(spans, span -> NOT span.learned)")
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({span_list_sql.format('certain')}, 256) AS base_sha256",
        f"{span_list_sql.format('spans')} AS spans",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on four fifths of the labels and return each document's toxicity score and flagged sentences."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    held_out = _is_in_fold(5, 0)
    labels = read_table(spark, folder, "labels", "doc_id", "toxic").filter(~held_out)
    scored_df = with_toxicity(docs, train_toxicity(join_labels(docs, labels)))
    sentence_spans = expr(
        "array_join(transform(offending, s -> concat_ws(':', s.start, s.end)), ',')"
    )
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        sentence_spans.alias("offending"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each benchmark item by BM25 score."""
    items = read_table(spark, folder, "benchmark", "item_id", "text")
    with ScratchDir(spark, "index") as scratch:
        index = build_index(
            read_table(spark, folder, "documents", "doc_id", "text"),
            path=scratch.new_path(),
        )
        return search(index, items, "item_id").withColumnRenamed("query_id", "item_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by ten or more documents, returning line counts and a hash of the remaining text."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    deduped_df = remove_repeated_lines(
        docs, method=LineDedupConfig(min_documents=10, keep_first=False)
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters. Inertia values are null if they overflow 64 bits."""
    clustering = cluster_vectors(
        read_table(spark, folder, "embeddings", "vec_id", "embedding")
    )
    clusters = clustering.centroids.select(
        "cluster",
        col("inertia").try_cast("long").alias("cluster_inertia"),
        clustering.centroids.agg(F.sum("inertia"))
        .scalar()
        .try_cast("long")
        .alias("inertia"),
        expr("sha2(array_join(centroid, ','), 256) AS centroid_sha256"),
    )
    return join_lookup(clustering.assignments, clusters, "cluster").withColumnRenamed(
        "id", "vec_id"
    )
