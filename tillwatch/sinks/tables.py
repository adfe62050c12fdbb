"""Parquet tables updated in atomic loads, so an interrupted write cannot corrupt them.

Each load is written to a new folder and is committed once Spark adds its ``_SUCCESS`` marker. Stored
files are never modified or deleted, which also makes it safe to read a table while writing to it.
Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tillwatch.filesystem import list_files, literal_path
from tillwatch.operators.rows import dedup_keep_first, join_null_safe
from tillwatch.session import empty_table

APPEND, UPSERT, FULL = "append", "upsert", "full"

# Every load adds read overhead, especially upserts, which are merged on read. Once this many loads
# of one kind have accumulated, the next one compacts the table into a full load.
LOADS_BEFORE_COMPACTION = {APPEND: 128, UPSERT: 16}

MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Load:
    """A committed write, stored in a folder named ``load-<number>-<kind>-<random>[-<buckets>]``."""

    number: int
    kind: str
    path: str
    buckets: int | None

    @classmethod
    def in_folder(cls, path: str) -> Load:
        _, number, kind, _, *buckets = path.rpartition("/")[2].split("-")
        return cls(int(number), kind, path, int(buckets[0]) if buckets else None)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class StoredTable:
    """A table with one row per key, or an append-only table if no keys are given.

    Writers may supply load numbers, such as streaming batch IDs, to make writes idempotent. Writing
    a committed number again is a no-op, and ``before`` reads the snapshot preceding that load, so a
    replayed batch has exactly the same effect as the original.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.file_schema = StructType([*schema, StructField("_load", LongType())])

    def loads(self) -> list[Load]:
        """Return the committed loads, oldest first."""
        loads_by_number = {}
        for marker in list_files(self.spark, self.path, "load-*/_SUCCESS"):
            load = Load.in_folder(marker.folder)
            loads_by_number.setdefault(load.number, load)
        return [loads_by_number[number] for number in sorted(loads_by_number)]

    def current_loads(self) -> list[Load]:
        """Return the loads in the current snapshot."""
        return _active_loads(self.loads(), None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding load number ``before``."""
        return self._merged(_active_loads(self.loads(), before)).drop("_load")

    def written_by(self, number: int) -> DataFrame:
        """Return the rows inserted or updated by the given load."""
        df = self._scan([load for load in self.loads() if load.number == number])
        return df.filter(f"_load = {number}").drop("_load")

    def stored_rows(self) -> int:
        """Count the rows in the current loads, including superseded ones. Reads only Parquet footers."""
        return self._scan(self.current_loads()).count()

    def starts_anew(self, load: Load) -> bool:
        """Return whether a load may have deleted rows. Compactions are also full loads, but retain earlier rows."""
        return (
            load.kind == FULL
            and self._scan([load]).filter(f"_load < {load.number}").isEmpty()
        )

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._write(df, APPEND, number)

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Insert or update rows by key, writing only those rows."""
        self._write(df, UPSERT, number)

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with ``df``. Earlier loads are no longer read."""
        self._write(df, FULL, number)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by date so that queries on a few days can skip most files."""
        date_cols = [
            name
            for name in self.keys or self.schema.names
            if self.schema[name].dataType == DateType()
        ]
        return (
            df.hint("rebalance", *date_cols).sortWithinPartitions(*date_cols)
            if date_cols
            else df
        )

    def _scan(self, loads: Sequence[Load]) -> DataFrame:
        return self._read_folders([load.path for load in loads])

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.file_schema)
        return self.spark.read.schema(self.file_schema).parquet(
            *map(literal_path, folders)
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = (
            join_null_safe(base_df, updates_df, self.keys, "anti")
            if self.keys
            else base_df
        )
        return unchanged_df.unionByName(updates_df)

    def _merged(self, loads: Sequence[Load]) -> DataFrame:
        base_df = self._scan([load for load in loads if load.kind != UPSERT])
        upserts = [load for load in loads if load.kind == UPSERT]
        if not upserts:
            return base_df
        updates_df = self._scan(upserts)
        if len(upserts) > 1:
            updates_df = dedup_keep_first(updates_df, self.keys, [desc("_load")])
        return self._overlay(base_df, updates_df)

    def _write(self, df: DataFrame, kind: str, number: int | None) -> None:
        loads = self.loads()
        committed_numbers = [load.number for load in loads]
        if number is None:
            number = max(committed_numbers, default=-1) + 1
        if number in committed_numbers:
            return
        df = self._as_load(df, number)
        active_loads = _active_loads(loads, number)
        same_kind_count = sum(load.kind == kind for load in active_loads)
        if kind != FULL and same_kind_count >= LOADS_BEFORE_COMPACTION[kind]:
            df, kind = (
                self.clustered(self._overlay(self._merged(active_loads), df)),
                FULL,
            )
        self._save(
            df, new_load_name(number, kind), [] if kind == FULL else active_loads
        )

    def _as_load(self, df: DataFrame, number: int) -> DataFrame:
        return df.selectExpr(*self.schema.names, f"{number}L AS _load")

    def _save(self, df: DataFrame, name: str, active_loads: Sequence[Load]) -> None:
        """Write a load's files. ``active_loads`` are the earlier loads that will be read with it."""
        df.write.options(**MARK_SUCCESS).parquet(f"{self.path}/{name}")


def new_load_name(number: int, kind: str) -> str:
    return f"load-{number:08d}-{kind}-{uuid.uuid4().hex}"


def _active_loads(loads: Sequence[Load], before: int | None) -> list[Load]:
    """Return the loads numbered below ``before``, starting at the latest full load among them."""
    earlier_loads = [load for load in loads if before is None or load.number < before]
    start = max(
        (i for i, load in enumerate(earlier_loads) if load.kind == FULL), default=0
    )
    return earlier_loads[start:]
