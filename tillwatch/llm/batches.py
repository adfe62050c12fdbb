"""Helpers for applying Python functions to text columns in size-bounded Arrow batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 1024 * 1024

# Keep batches small: the executor and its Python worker hold several copies, as input and output.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 * SLICE_BYTES


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one."""
    if spark.conf.get(BATCH_BYTES[0], None) is None:
        spark.conf.set(*BATCH_BYTES)


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, backtick-quoted to allow special characters."""
    return col(f"`{name.replace('`', '``')}`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(name).cast("string"), lit("")))


def split_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges, each weighing at most ``limit`` plus its last item."""
    if not len(weights):
        return iter(())
    total = max(int(weights.sum()), 1)
    target_weight = total / -(-total // limit)
    range_ids = (np.cumsum(weights) - weights) // target_weight
    return itertools.pairwise(
        [0, *(np.flatnonzero(np.diff(range_ids)) + 1).tolist(), len(weights)]
    )


def _iter_slices(
    arrays: Sequence[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    for start, end in split_ranges_by_weight(
        pc.binary_length(arrays[0]).to_numpy(), slice_bytes
    ):
        yield [array[start:end] for array in arrays]


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def vectorize(function: Callable[..., tuple]) -> Callable[..., Sequence]:
    """Wrap a row-wise function so that it takes Arrow arrays and returns columns."""

    def apply(*arrays: pa.Array) -> Sequence:
        rows = map(function, *(array.to_pylist() for array in arrays))
        return list(zip(*rows, strict=True))

    return apply


class BatchComputation(NamedTuple):
    """A batch UDF definition. ``function`` receives ``inputs`` (text column first) as Arrow arrays
    of a few megabytes and returns equal-length columns matching the DDL schema ``fields``.
    """

    inputs: Sequence[Column | str]
    function: Callable[..., Sequence]
    fields: str


def _apply_struct_udf(
    inputs: Sequence[Column | str], function: Callable, output_ddl: str
) -> Column:
    schema = ddl_to_arrow_schema(output_ddl)

    def apply(*arrays: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(function(*chunk), schema)
            for chunk in _iter_slices(arrays, SLICE_BYTES)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(batches).to_struct_array()

    return arrow_udf(apply, output_ddl)(*inputs)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    function: Callable[..., Sequence],
    output_ddl: str,
    extra_computations: Sequence[BatchComputation] = (),
) -> DataFrame:
    """Add the output columns of a ``BatchComputation``, replacing any columns of the same name.

    ``extra_computations`` share its Python worker and its copy of the input text.
    """
    set_default_arrow_batch_size(df.sparkSession)
    computations = [BatchComputation(inputs, function, output_ddl), *extra_computations]
    output_names = [
        name for comp in computations for name in StructType.fromDDL(comp.fields).names
    ]
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in output_names
    ]
    structs = [
        _apply_struct_udf(*comp).alias(f"part{i}")
        for i, comp in enumerate(computations)
    ]
    # Unlike a projection, a generator (explode) isn't re-evaluated by a filter on its result.
    computed_df = df.select(
        *passthrough_cols, explode(F.array(struct(*structs))).alias(output_names[0])
    )
    return computed_df.select(
        *passthrough_cols,
        *(f"{output_names[0]}.part{i}.*" for i in range(len(structs))),
    )


def flat_map(
    df: DataFrame,
    function: Callable[..., Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of input rows to zero or more output rows.

    ``function`` receives the columns of ``df`` as Arrow arrays, with about ``slice_bytes`` bytes in
    the first. It returns one column per output field, or nothing to emit no rows.
    """
    schema = ddl_to_arrow_schema(output_ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_slices(batch.columns, slice_bytes):
                if columns := function(*chunk):
                    yield to_record_batch(columns, schema)
            # Workers are reused, so release Arrow's pooled memory for the next task's NumPy arrays.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, output_ddl)
