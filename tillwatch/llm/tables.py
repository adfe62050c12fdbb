"""DataFrame helpers for intermediate tables, skew-resistant joins, row numbering and sampling."""

from __future__ import annotations

import itertools
import math
import pickle
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from tillwatch.filesystem import FileSystem
from tillwatch.operators.bloom import BloomFilter
from tillwatch.operators.rows import join_null_safe, total_bytes
from tillwatch.session import MAX_BROADCAST_BYTES, scratch_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A join key with more than this fraction of the rows is salted into buckets of that size.
HOT_KEY_SHARE = 0.001

# monotonically_increasing_id uses this many low bits for the row number, below the partition id.
ROW_BITS = 33

_active_scratch: ContextVar[ScratchDir | None] = ContextVar("keeper", default=None)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and read it back, cleaning up its shuffle files."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` in the shared scratch directory, where it survives executor loss."""
    scratch = _active_scratch.get()
    return (
        scratch.store(df)
        if scratch
        else write_and_read(df, scratch_folder(df.sparkSession, label))
    )


class ScratchDir:
    """A new subdirectory of the shared scratch directory, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, label)
        self._numbers = itertools.count()

    def new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        return write_and_read(df, self.new_path())

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        path.getFileSystem(hadoop_conf).delete(path, True)


@contextmanager
def releasing_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that operators materialised for their results within the block.

    Those results must therefore be written or collected before the block exits.
    """
    with ScratchDir(spark, "results") as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


class _PickleByValue:
    """Wrapper that serialises an object with its class definitions and unpickles as that object."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size; each Python worker unpickles it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    Candidates from the frequent-items sketch are mostly false positives, so they are counted exactly.
    """
    hashes = df.select(xxhash64(key).alias("hash"))
    candidates = hashes.freqItems(["hash"], HOT_KEY_SHARE).first()[0] or [0]
    candidate_expr = (
        f"IF(hash IN ({', '.join(f'{value}L' for value in candidates)}), hash, NULL)"
    )
    counts = dict(hashes.groupBy(expr(candidate_expr)).count().collect())
    bucket_size = max(1.0, HOT_KEY_SHARE * sum(counts.values()))
    return {
        value: math.ceil(n / bucket_size)
        for value, n in counts.items()
        if value is not None and n > bucket_size
    }


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a null-safe, salted shuffle join of ``df`` to a lookup table with few rows per key.

    Rows with hot keys are salted by input partition id, and the matching rows of ``lookup_df`` are
    replicated for every salt value.
    """
    hot_keys = find_hot_keys(df, key) or {0: 1}
    map_entries = ", ".join(f"{value}L, {count}" for value, count in hot_keys.items())
    n_salts = f"coalesce(try_element_at(map({map_entries}), xxhash64({key})), 1)"
    salted = df.withColumn("_salt", expr(f"spark_partition_id() % {n_salts}"))
    replicated = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {n_salts} - 1))")
    )
    return join_null_safe(salted, replicated, [key, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``join_salted``, but broadcast the materialised lookup table if it is small enough.

    Otherwise, a Bloom filter of its keys lets unmatched rows bypass the shuffle.
    """
    if lookup_df.agg(total_bytes(lookup_df)).first()[0] <= MAX_BROADCAST_BYTES.get(
        df.sparkSession
    ):
        return join_null_safe(df, broadcast(lookup_df), [key], how)
    candidates, unmatched = BloomFilter.of(lookup_df, [key]).split(df)
    joined = join_salted(candidates, lookup_df, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def write_bucketed_blocks(
    df: DataFrame, n_rows: int, block_rows: int, path: str
) -> DataFrame:
    """Write about ``n_rows`` rows to a new directory, bucketed by ``_block``, without a shuffle.

    A block holds up to ``block_rows`` consecutive rows. A later group or cogroup on ``_block`` does
    not shuffle these rows; only the other side is shuffled.
    """
    spark = df.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    n_buckets = max(n_rows // block_rows + 1, spark.sparkContext.defaultParallelism)
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    numbered = df.withColumn(
        "_block", expr(f"monotonically_increasing_id() DIV {block_rows}")
    )
    absolute_path = FileSystem(spark, path).absolute(path)
    numbered.write.bucketBy(n_buckets, "_block").saveAsTable(
        table_name, "parquet", path=absolute_path
    )
    # The table is external and resolved by now, so its files and buckets outlive the catalog entry.
    blocks = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return blocks


def range_sort(
    df: DataFrame, order_by: Sequence[Column | str], scratch: ScratchDir
) -> DataFrame:
    """Sort in parallel and materialise, with a ``position`` encoding partition id and row number."""
    return scratch.store(
        df.orderBy(*order_by).withColumn("position", monotonically_increasing_id())
    )


def ranked(
    df: DataFrame, order_by: Sequence[Column | str], scratch: ScratchDir
) -> DataFrame:
    """Add ``rank``, the zero-based row number in sort order. Collects only one count per partition."""
    sorted_df = range_sort(df, order_by, scratch)
    partition_id = shiftright("position", ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    cumulative_counts = itertools.accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0)))
    )
    offsets = expr(
        f"array({', '.join(f'{offset}L' for offset in (0, *cumulative_counts))})"
    )
    rank = get(offsets, partition_id) + col("position").bitwiseAND((1 << ROW_BITS) - 1)
    return sorted_df.withColumn("rank", rank).drop("position")


def sample_by_content(
    df: DataFrame, content: str, fraction: float, max_rows: int
) -> DataFrame:
    """Hash-sample about ``fraction`` of the rows, up to ``max_rows``, independently of partitioning."""
    sample_key = pmod(xxhash64(content), lit(1 << 52)) / (1 << 52)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)
