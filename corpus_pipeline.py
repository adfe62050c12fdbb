"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, mask, pack.

Each stage takes (spark, docs, folder). All but the last preserve the columns of ``docs`` and update
``n_chars`` when the text changes. See the operator docstrings for how nulls, ties and duplicate
rows are handled. Empty input produces empty output, and extra columns pass through unchanged.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from tillwatch.filesystem import list_files
from tillwatch.llm.decontamination import drop_contaminated, find_leaks, split_items
from tillwatch.llm.jobs import evaluate_quality, read_table
from tillwatch.llm.packing import tokenize_into_pieces, pack_pieces
from tillwatch.llm.pii import with_pii_redaction
from tillwatch.llm.simhash import SimHashConfig, drop_near_duplicates
from tillwatch.llm.tables import releasing_tables, write_and_read
from tillwatch.session import build_session, scratch_folder


def _select_with_row_struct(docs: DataFrame, *names: str) -> DataFrame:
    """Select the named columns, nesting the rest in a struct so output columns cannot overwrite them."""
    return docs.select(struct("*").withField("text", lit("")).alias("row"), *names)


def _restore_rows_with_text(df: DataFrame, text: str) -> DataFrame:
    row_struct = col("row").withField("text", col(text))
    if "n_chars" in df.schema["row"].dataType.names:
        row_struct = row_struct.withField("n_chars", length(text).cast("long"))
    return df.select(row_struct.alias("row")).select("row.*")


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Strip each source's frequent lines and drop null, short, repetitive or heavily stripped documents."""
    evaluated_df = evaluate_quality(_select_with_row_struct(docs, "text", "source"))
    return _restore_rows_with_text(evaluated_df.filter("kept"), "clean_text")


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each group of near-duplicates.

    Null texts and texts with no words form one group. Duplicate rows are reduced to one, and long
    texts are not truncated.
    """
    return drop_near_duplicates(
        docs, method=SimHashConfig(shingle_words=3, max_distance=2)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item from the folder's ``benchmark`` table at any position.

    Each row is evaluated on its own text, regardless of its id. Null and empty texts are kept.
    """
    items = split_items(read_table(spark, folder, "benchmark"))
    return drop_contaminated(docs, find_leaks(docs, items))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace PII and secrets with placeholders. No rows are dropped; null text becomes empty."""
    return _restore_rows_with_text(
        with_pii_redaction(_select_with_row_struct(docs, "text")), "redacted"
    )


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence.

    Null or empty text yields a single end token, long text is split into several pieces, and
    duplicate rows are each packed.
    """
    return pack_pieces(tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def _count_completed_stages(spark: SparkSession, output: str) -> int:
    """Return the 1-based index of the last stage with a ``_SUCCESS`` marker in ``output``, or 0."""
    completed = [
        bool(list_files(spark, f"{output}/{name}", "_SUCCESS")) for name, _ in STAGES
    ]
    return max(
        (
            number
            for number, is_complete in enumerate(completed, start=1)
            if is_complete
        ),
        default=0,
    )


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the final stage's result.

    Each result is written as Parquet to a new subfolder of ``output``, by default in the shared
    checkpoint folder, and is read back as the next stage's input. A stage's intermediate tables are
    removed once its result is written.

    ``resume_from`` is the output folder of an interrupted run over the same tables. The pipeline
    resumes after that run's last completed stage and does not modify its output.
    """
    output = output or scratch_folder(spark, "corpus")
    n_completed = _count_completed_stages(spark, resume_from) if resume_from else 0
    if n_completed:
        docs = spark.read.parquet(f"{resume_from}/{STAGES[n_completed - 1][0]}")
    else:
        docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[n_completed:]:
        with releasing_tables(spark):
            docs = write_and_read(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the stages' results"
    )
    parser.add_argument(
        "--resume-from", help="the output of a stopped run over the same input"
    )
    args = parser.parse_args(argv)
    pieces = run(build_session(), args.input, args.output, args.resume_from)
    pieces.selectExpr(
        "count(DISTINCT sequence_id) AS sequences", "sum(length) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
