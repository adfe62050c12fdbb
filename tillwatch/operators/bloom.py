"""A Bloom filter on join keys that prunes unmatched rows before a shuffle.

Spark injects runtime Bloom filters only for some inner equi-joins. The history lookups are
null-safe anti and outer joins, so they need an explicit filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bitwise_not, col, explode, expr, get, xxhash64
from pyspark.sql.types import StructType

from tillwatch.session import MAX_FILTER_BYTES

# Each key sets three bits in one 64-bit word. Four keys per word gives a false positive rate below 1%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 3

_HASH_COLUMN = "_bloom_hash"
_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {6 * i}) & 63))"
    for i in range(BITS_PER_KEY)
)


def _word_index_sql(n_words: int) -> str:
    return f"int(pmod(shiftright({_HASH_COLUMN}, {6 * BITS_PER_KEY}), {n_words}))"


@dataclass(frozen=True)
class BloomFilter:
    """A null-safe key membership filter with no false negatives and few false positives.

    Its size scales with the key count up to ``spark.tillwatch.maxFilterBytes``. Beyond that it
    yields more false positives, which the downstream exact join removes.
    """

    key_schema: StructType
    n_words: int
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the ``keys`` columns of ``df``. Scans ``df`` twice."""
        spark, df = df.sparkSession, df.select(*keys)
        n_words = max(
            1, min(df.count() // KEYS_PER_WORD + 1, MAX_FILTER_BYTES.get(spark) // 8)
        )
        nonzero_words = (
            df.select(xxhash64(*keys).alias(_HASH_COLUMN))
            .groupBy(expr(_word_index_sql(n_words)).alias("number"))
            .agg(expr(f"bit_or({_MASK_SQL}) AS word"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["number"].to_numpy()] = nonzero_words["word"].to_numpy()
        words_table = pa.table({"words": pa.ListArray.from_arrays([0, n_words], words)})
        return cls(df.schema, n_words, spark.createDataFrame(words_table))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        key_cols = (
            col(field.name).try_cast(field.dataType) for field in self.key_schema
        )
        # The generator blocks predicate pushdown, so the hash is computed once instead of per bit.
        hashed_df = df.withColumn(_HASH_COLUMN, explode(array(xxhash64(*key_cols))))
        word = get(self.words.scalar(), expr(_word_index_sql(self.n_words)))
        might_contain = expr(_MASK_SQL).bitwiseAND(bitwise_not(word)) == 0
        return hashed_df.filter(might_contain).drop(_HASH_COLUMN), hashed_df.filter(
            ~might_contain
        ).drop(_HASH_COLUMN)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.split(df)[0]
