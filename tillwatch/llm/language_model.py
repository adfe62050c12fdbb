"""Train a trigram language model on a corpus of any size and score texts with it.

No unigrams, bigrams or trigrams are pruned. The model is partitioned into shards, each an Elias-Fano
trie in a file of a few megabytes. The shards are never broadcast: trigrams are shuffled to them in
packed blocks, and the partial scores are summed per text. See ``trigram_smoothing`` for the formulas.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, pmod, xxhash64

from tillwatch.filesystem import FileSystem
from tillwatch.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    offsets_to_parent_indices,
    find_run_offsets,
    segmented_sum,
    stable_argsort,
)
from tillwatch.llm.batches import (
    ddl_to_arrow_schema,
    quoted_col,
    split_ranges_by_weight,
    flat_map,
    to_record_batch,
    sanitize_text,
)
from tillwatch.llm.ngram_trie import Trie, write_trie
from tillwatch.llm.tables import (
    ScratchDir,
    join_lookup,
    broadcast_object,
    store,
    write_and_read,
)
from tillwatch.llm.trigram_smoothing import Sharding, Smoothing
from tillwatch.llm.varints import encode_varints, decode_varints
from tillwatch.llm.word_ids import (
    UNKNOWN_ID,
    WordCounts,
    chunk_texts,
    encode_chunks,
    build_vocabulary,
)
from tillwatch.session import scratch_folder

# A bigram must exceed this fraction of all tokens to be a heavy hitter, which bounds how many there are.
MIN_HEAVY_HITTER_SHARE = 1e-6

# Scores are summed as integer multiples of this unit, so results don't depend on summation order.
SCORE_UNIT = 2.0**-16

QUERIES_PER_BATCH = 100_000
SINGLE_ROW_LIMIT = 1


@dataclass(frozen=True)
class TrainingConfig:
    """``strength`` scales the smoothing. ``shard_tokens`` sets the shard size and does not affect scores."""

    strength: float = 4.0
    shard_tokens: int = 1_000_000


@dataclass(frozen=True)
class TrigramModel:
    """A model stored in ``folder``: the ``vocabulary``, the ``tries`` manifest and two small metadata tables."""

    folder: str
    vocabulary: DataFrame
    tries: DataFrame
    smoothing: Smoothing
    sharding: Sharding

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrigramModel:
        vocabulary, tries, heavy_hitters, settings = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("vocabulary", "tries", "heavy_pairs", "settings")
        )
        strength, n_shards = settings.first()
        smoothing = Smoothing(WordCounts.of(vocabulary), strength)
        folder = FileSystem(spark, folder).absolute(folder)
        return cls(
            folder,
            vocabulary,
            tries,
            smoothing,
            _build_sharding(n_shards, heavy_hitters),
        )

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score texts as held-out data, returning the same columns as ``train_and_score``."""
        with ScratchDir(docs.sparkSession, "tokens") as scratch:
            chunks = chunk_texts(
                _select_texts(docs, id_col, text_col, lit(False)), scratch
            )
            return _score(
                self, scratch.store(encode_chunks(chunks, self.vocabulary)), id_col
            )


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    folder: str | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> tuple[TrigramModel, DataFrame]:
    """Train on the rows matching ``is_training``, save the model to a new shared ``folder`` and score all rows.

    Each output row has its id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and its log10 probability under the add-one unigram model (``base_score``) and
    under the trigram model (``score``).

    Null text is treated as empty and has only the end token. Rows where ``is_training`` is null are
    held out. Duplicate rows are counted and scored separately, and ids may be null. With no training
    rows every score is 0, and empty input returns no rows. Texts are never truncated. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "trigram-model")
    folder = FileSystem(spark, folder).absolute(folder)
    with ScratchDir(spark, "tokens") as token_scratch:
        with ScratchDir(spark, "words") as word_scratch:
            chunks = chunk_texts(
                _select_texts(docs, id_col, text_col, is_training), word_scratch
            )
            vocabulary = write_and_read(
                build_vocabulary(chunks, word_scratch), f"{folder}/vocabulary"
            )
            chunks = token_scratch.store(encode_chunks(chunks, vocabulary))
        model = _train(chunks, vocabulary, folder, training)
        return model, _score(model, chunks, id_col)


def _select_texts(
    docs: DataFrame, id_col: str, text_col: str, is_training: Column
) -> DataFrame:
    columns = [
        sanitize_text(text_col),
        quoted_col(id_col),
        coalesce(is_training, lit(False)),
    ]
    return docs.select(*columns).toDF("text", "id", "training")


def _extract_trigrams(
    tokens: pa.Array, lengths: pa.Array, end_id: int
) -> list[np.ndarray]:
    """Return arrays of each token, its two preceding tokens and the index of its text in the chunk."""
    w, _ = decode_varints(tokens)
    v = np.append(end_id, w[:-1])
    u = np.where(v == end_id, end_id, np.append(end_id, v[:-1]))
    return [
        w,
        v,
        u,
        offsets_to_parent_indices(lengths_to_offsets(lengths.flatten().to_numpy())),
    ]


def _extract_training_trigrams(
    tokens: pa.Array, lengths: pa.Array, training: pa.Array, end_id: int
) -> list[np.ndarray]:
    *word_ids, text_indices = _extract_trigrams(tokens, lengths, end_id)
    training_mask = training.flatten().to_numpy(zero_copy_only=False).take(text_indices)
    return [np.compress(training_mask, ids) for ids in word_ids]


def _find_heavy_hitter_bigrams(
    chunks: DataFrame, word_counts: WordCounts, training: TrainingConfig
) -> DataFrame:
    """Return the bigrams (w, v, count) that are frequent enough to skew a shard."""
    threshold = max(
        training.shard_tokens // 8, int(word_counts.total * MIN_HEAVY_HITTER_SHARE)
    )
    rare_ids = word_counts.first_ids[1:][word_counts.counts[1:] <= threshold]
    first_rare_id = rare_ids[0] if len(rare_ids) else word_counts.distinct + 1
    end_id = word_counts.end_id

    def count_bigrams(*chunk: pa.Array) -> Sequence:
        w, v, _ = _extract_training_trigrams(*chunk, end_id)
        bigrams = np.sort(np.compress(np.maximum(w, v) < first_rare_id, w << 32 | v))
        run_offsets = find_run_offsets(bigrams)
        return [*np.divmod(bigrams[run_offsets[:-1]], 1 << 32), np.diff(run_offsets)]

    counts = flat_map(chunks, count_bigrams, "w long, v long, n long", SINGLE_ROW_LIMIT)
    return (
        counts.groupBy("w", "v")
        .agg(F.sum("n").alias("count"))
        .filter(col("count") > threshold)
    )


def _build_sharding(n_shards: int, heavy_hitters: DataFrame) -> Sharding:
    w, v, counts = (values.to_numpy() for values in heavy_hitters.toArrow().columns)
    hashes = hash_rows([w, v])
    order = np.argsort(hashes)
    return Sharding(
        n_shards, int(np.maximum(w, v).max(initial=-1)), hashes[order], counts[order]
    )


def _train(
    chunks: DataFrame, vocabulary: DataFrame, folder: str, training: TrainingConfig
) -> TrigramModel:
    spark = chunks.sparkSession
    chunks = chunks.select("tokens", "lengths", "training")
    word_counts = WordCounts.of(vocabulary)
    heavy_hitters = write_and_read(
        _find_heavy_hitter_bigrams(chunks, word_counts, training),
        f"{folder}/heavy_pairs",
    )
    n_shards = max(
        -(-word_counts.total // training.shard_tokens),
        spark.sparkContext.defaultParallelism,
    )
    params = Smoothing(word_counts, training.strength), _build_sharding(
        n_shards, heavy_hitters
    )
    broadcast_params = broadcast_object(spark, params)

    def count_trigrams(*chunk: pa.Array) -> Sequence:
        """Pre-aggregate a chunk's trigram counts into one block per shard. A few duplicates may remain."""
        smoothing, sharding = broadcast_params.value
        ids = _extract_training_trigrams(*chunk, smoothing.words.end_id)
        shard = sharding.shard_of(*ids)
        order = stable_argsort(
            shard << 24 | (hash_rows(ids) >> np.uint64(40)).view(np.int64)
        )
        ids = [values.take(order) for values in ids]
        run_offsets = find_run_offsets(*ids)
        shard = shard.take(order.take(run_offsets[:-1]))
        block_offsets = find_run_offsets(shard)
        packed = [
            encode_varints(values.take(run_offsets[:-1]), block_offsets)
            for values in ids
        ]
        return [
            shard[block_offsets[:-1]],
            *packed,
            encode_varints(np.diff(run_offsets), block_offsets),
        ]

    def build_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a shard's trie to a unique file per task attempt. Only the committed attempt enters the manifest."""
        smoothing, sharding = broadcast_params.value
        if batches := list(batches):
            shard, *blocks = pa.concat_batches(batches).columns
            levels = smoothing.levels(
                [decode_varints(values)[0] for values in blocks], sharding
            )
            file = f"shards/{shard[0]}-{uuid.uuid4().hex}.arrow"
            size = write_trie(levels, f"{folder}/{file}")
            n_bigrams, n_trigrams = (len(level.ids) for level in levels[1:])
            manifest_entry = {
                "file": [file],
                "bytes": [size],
                "pairs": [n_bigrams],
                "trigrams": [n_trigrams],
            }
            yield pa.record_batch({"shard": shard[:1], **manifest_entry})

    ddl = "shard int, w binary, v binary, u binary, counts binary"
    counts_by_shard = flat_map(
        chunks, count_trigrams, ddl, SINGLE_ROW_LIMIT
    ).repartitionById(n_shards, "shard")
    ddl = "shard int, file string, bytes long, pairs long, trigrams long"
    tries = write_and_read(
        counts_by_shard.mapInArrow(build_trie, ddl), f"{folder}/tries"
    )
    settings = [
        lit(float(training.strength)).alias("strength"),
        lit(n_shards).alias("shards"),
    ]
    spark.range(1, numPartitions=1).select(*settings).write.parquet(
        f"{folder}/settings"
    )
    return TrigramModel(folder, vocabulary, tries, *params)


def _score(model: TrigramModel, chunks: DataFrame, id_col: str) -> DataFrame:
    broadcast_params = broadcast_object(
        chunks.sparkSession, (model.smoothing, model.sharding)
    )
    folder = model.folder
    sum_ddl = "chunk long, places array<int>, sums array<long>"
    sum_schema = ddl_to_arrow_schema(sum_ddl)

    def build_queries(tokens: pa.Array, lengths: pa.Array, chunk: pa.Array) -> Sequence:
        """Pack a chunk's trigrams and delta-encoded text indices into one block per shard."""
        smoothing, sharding = broadcast_params.value
        *ids, text_indices = _extract_trigrams(tokens, lengths, smoothing.words.end_id)
        shard = sharding.shard_of(*ids)
        order = stable_argsort(shard)
        shard = shard.take(order)
        text_indices = text_indices.take(order)
        block_offsets = find_run_offsets(shard)
        deltas = np.diff(text_indices, prepend=0)
        deltas[block_offsets[:-1]] = text_indices[block_offsets[:-1]]
        # To mitigate skew, spread a shard with N times the average query load across N tasks.
        n_readers = np.maximum(
            np.diff(block_offsets) // max(len(shard) // sharding.shards, 100), 1
        )
        packed = [encode_varints(values.take(order), block_offsets) for values in ids]
        chunk = np.repeat(chunk.to_numpy(), len(n_readers))
        return [
            shard[block_offsets[:-1]],
            chunk,
            n_readers,
            *packed,
            encode_varints(deltas, block_offsets),
        ]

    def score_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_trie = lru_cache(maxsize=1)(lambda file: file and Trie(f"{folder}/{file}"))
        for blocks in _batch_by_shard(batches):
            ids = [decode_varints(blocks[name])[0] for name in "wvu"]
            token_scores = broadcast_params.value[0].charges(
                open_trie(blocks["file"][0].as_py()), *ids
            )
            yield to_record_batch(
                [blocks["chunk"], *_sum_by_text(token_scores, blocks["gaps"])],
                sum_schema,
            )

    ddl = (
        "shard int, chunk long, readers long, w binary, v binary, u binary, gaps binary"
    )
    queries = flat_map(
        chunks.select("tokens", "lengths", "chunk"),
        build_queries,
        ddl,
        SINGLE_ROW_LIMIT,
    )
    salt = pmod(xxhash64("chunk"), col("readers"))
    sums = (
        join_lookup(queries, model.tries.select("shard", "file"), "shard", "left")
        .repartitionById(model.sharding.shards, (col("shard") + salt).cast("int"))
        .sortWithinPartitions("shard")
        .mapInArrow(score_queries, sum_ddl)
        .groupBy("chunk")
        .applyInArrow(_merge_shard_scores, "chunk long, place int, units long")
    )
    scores = _unigram_scores(chunks, broadcast_params).join(sums, ["chunk", "place"])
    # Clamp at 0, since rounding can make the log probability of a near-certain text positive.
    score = least(col("units"), lit(0)) * SCORE_UNIT
    train_tokens = lit(model.smoothing.words.total).cast("long").alias("train_tokens")
    columns = [
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        score.alias("score"),
    ]
    return store(scores.select(col("id").alias(id_col), *columns), "text-scores")


def _batch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-shard batches of blocks, small enough for their arrays to fit in the CPU cache."""
    for batch in batches:
        for start, end in itertools.pairwise(
            find_run_offsets(batch["shard"].to_numpy())
        ):
            blocks = batch[start:end]
            sizes = pc.binary_length(blocks["gaps"]).to_numpy()
            yield from (
                blocks[first:last]
                for first, last in split_ranges_by_weight(sizes, QUERIES_PER_BATCH)
            )


def _sum_by_text(token_scores: np.ndarray, packed_deltas: pa.Array) -> list[pa.Array]:
    """Return each block's text indices and the sum of the token scores for each text."""
    deltas, block_offsets = decode_varints(packed_deltas)
    block_indices = offsets_to_parent_indices(block_offsets)
    prefix_sums = lengths_to_offsets(deltas)
    text_indices = prefix_sums[1:] - prefix_sums[block_offsets].take(block_indices)
    text_offsets = find_run_offsets(block_indices, text_indices)
    sums = segmented_sum(
        np.rint(token_scores / SCORE_UNIT).astype(np.int64), text_offsets
    )
    offsets = np.searchsorted(text_offsets, block_offsets)
    return [
        pa.LargeListArray.from_arrays(offsets, values)
        for values in (text_indices[text_offsets[:-1]], sums)
    ]


def _merge_shard_scores(answers: pa.Table) -> pa.Table:
    """Sum one chunk's partial scores from all shards by text. The input has at most one partial sum per token."""
    text_indices, sums = (
        pc.list_flatten(answers[name]).to_numpy() for name in ("places", "sums")
    )
    units = np.zeros(text_indices.max() + 1, np.int64)
    np.add.at(units, text_indices, sums)
    chunk = pa.repeat(answers["chunk"][0], len(units))
    return pa.table(
        {"chunk": chunk, "place": np.arange(len(units), dtype=np.int32), "units": units}
    )


def _unigram_scores(chunks: DataFrame, broadcast_params: Broadcast) -> DataFrame:
    def score_texts(
        tokens: pa.Array, chunk: pa.Array, *list_columns: pa.Array
    ) -> Sequence:
        smoothing = broadcast_params.value[0]
        ids, training, lengths = (values.flatten() for values in list_columns)
        word_ids = decode_varints(tokens)[0]
        offsets = lengths_to_offsets(lengths.to_numpy())
        scores = np.add.reduceat(
            np.log10(smoothing.unigram(smoothing.words[word_ids])), offsets[:-1]
        )
        n_known = segmented_sum(word_ids != UNKNOWN_ID, offsets)
        join_keys = [np.repeat(chunk.to_numpy(), len(ids)), np.arange(len(ids))]
        return [*join_keys, ids, pc.invert(training), lengths, n_known, scores]

    ddl = (
        f"chunk long, place int, id {chunks.schema['ids'].dataType.elementType.simpleString()}, "
        "held_out boolean, n_tokens long, n_known long, base_score double"
    )
    chunks = chunks.select("tokens", "chunk", "ids", "training", "lengths")
    return flat_map(chunks, score_texts, ddl, SINGLE_ROW_LIMIT)
