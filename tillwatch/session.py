"""Spark session setup, library settings and shared scratch storage."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")


@dataclass(frozen=True)
class Setting:
    """An integer Spark config setting. Settings affect execution plans but never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


MAX_GROUP_ROWS = Setting("spark.tillwatch.maxGroupRows", 50_000)
MAX_BROADCAST_BYTES = Setting("spark.tillwatch.maxBroadcastBytes", 32 * 1024 * 1024)
MAX_FILTER_BYTES = Setting("spark.tillwatch.maxFilterBytes", 32 * 1024 * 1024)
ROWS_PER_BUCKET = Setting("spark.tillwatch.rowsPerBucket", 2_000_000)
LEVELS_PER_TASK = Setting("spark.tillwatch.levelsPerTask", 600_000)
READINGS_PER_SCAN = Setting("spark.tillwatch.readingsPerScan", 1_500_000)
MAX_PLAIN_CSV_ROWS = Setting("spark.tillwatch.maxPlainCsvRows", 1_000_000)

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reports share most of their stages, so a larger cache lets them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Any other session produces the same results."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def estimate_task_count(spark: SparkSession, n_levels: int) -> int:
    """Estimate how many tasks are needed to sort and group ``n_levels`` rows in memory.

    Spark can't estimate this, because it sees only the compressed readings that the levels are derived from.
    The count is rounded up to a multiple of the core count, unless that would make the tasks too small.
    """
    min_tasks = n_levels / LEVELS_PER_TASK.get(spark)
    cores = spark.sparkContext.defaultParallelism
    return max(2, min(cores * math.ceil(min_tasks / cores), math.ceil(10 * min_tasks)))


def configure_scan_splits(spark: SparkSession, n_readings: int) -> None:
    """Raise the minimum file scan partition count so each task can shuffle its readings without spilling.

    Spark splits files by size, and one Parquet split can decompress to more than a gigabyte of rows,
    which are then written to disk twice. The setting is never lowered, as scans read it at execution time.
    """
    key = "spark.sql.files.minPartitionNum"
    n_tasks = math.ceil(n_readings / READINGS_PER_SCAN.get(spark))
    if n_tasks > int(
        spark.conf.get(key, None) or spark.sparkContext.defaultParallelism
    ):
        spark.conf.set(key, str(n_tasks))


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, registering it if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under ``spark.checkpoint.dir``."""
    return f"{_ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for every action to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
