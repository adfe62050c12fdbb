"""Pack tokenized documents into training sequences, splitting only those longer than one sequence."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from tillwatch.llm.batches import quoted_col, flat_map, sanitize_text
from tillwatch.llm.best_fit import pack_best_fit
from tillwatch.llm.tables import broadcast_object
from tillwatch.llm.tokenizer import TextEncoder


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequence length, end-of-document token id and tokenizer path."""

    capacity: int = 1024
    end_id: int = 2
    tokenizer_path: str | None = None


def tokenize_into_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents into one row per piece: id, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds the token ids as little-endian uint32. A document longer than the capacity is split
    into full-length pieces, with any remainder in the first piece. A null or empty text gives one
    piece containing only the end token. Duplicate rows give duplicate pieces, document ids may be
    null, empty input gives empty output, and other columns are ignored.
    """
    encoder = broadcast_object(docs.sparkSession, TextEncoder(config.tokenizer_path))

    def tokenize_and_split(texts: pa.Array, doc_ids: pa.Array) -> Sequence:
        pieces = []
        for row_index, token_ids in enumerate(encoder.value.encode(texts)):
            token_ids = np.append(token_ids, np.uint32(config.end_id)).astype(
                "<u4", copy=False
            )
            boundaries = [0, *reversed(range(len(token_ids), 0, -config.capacity))]
            for piece_index, (start, end) in enumerate(itertools.pairwise(boundaries)):
                pieces.append(
                    (
                        row_index,
                        piece_index,
                        start,
                        end - start,
                        token_ids[start:end].tobytes(),
                    )
                )
        row_indices, *columns = zip(*pieces, strict=True)
        return [doc_ids.take(pa.array(row_indices)), *columns]

    texts = docs.select(
        sanitize_text(text_col).alias("text"), quoted_col(id_col).alias("id")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    pieces = flat_map(
        texts,
        tokenize_and_split,
        f"id {id_type}, piece int, start long, length long, ids binary",
    )
    return pieces.withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame, id_col: str = "doc_id", config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` using ``pack_best_fit``, breaking ties by document id and piece."""
    return pack_best_fit(pieces, config.capacity, ties=[id_col, "piece"])


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence with ``n_tokens``, ``ids`` and piece start ``offsets``.

    The offsets allow masking attention across pieces. The capacity bounds the number of pieces
    collected per sequence.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concat_expr = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", concat_expr, "pieces.offset AS offsets"
    )
