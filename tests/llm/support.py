"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_table, make_df
from tillwatch.session import MAX_BROADCAST_BYTES

NO_BROADCASTS = {
    MAX_BROADCAST_BYTES.key: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "É é x\x85y\x1cz 点検 🚉",
    "a\0b c\nc\nc\n \n ",
    "x" * 30_000,
    "ab cd " * 40_000,
]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "host",
    "lines",
    "content",
    "fingerprint",
    "n",
    "rank",
    "_salt",
    "a.b`c",
]


def prose(seed: object, words: int = 60, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words with a skewed frequency distribution."""
    rng = random.Random(str(seed))
    word_ids = (int(vocabulary ** rng.random()) for _ in range(words))
    return " ".join(
        str(word_id * 37).translate(str.maketrans("0123456789", "aebidokulm"))
        for word_id in word_ids
    )


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_cols])
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with ids starting at 0 and extra columns with conflicting names."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", *enumerate(texts))
    ).coalesce(3)


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(id_col).to_pylist()


def assert_matches_sql(actual: DataFrame, folder: str, query: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    assert_same_table(actual.toArrow(), pa.table(connection.sql(query)))
