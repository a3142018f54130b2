"""Document scoring with a causal self-attention model trained on the corpus itself.

Texts are tokenized into subword ids once. Training documents are hash-partitioned into shards, and each shard is
trained on once. Training runs in rounds: all shards in a round start from the same weights, and their updates are
averaged (Stich, "Local SGD converges fast and communicates little", 2019). The first round has one shard and each
later round has sixteen times as many as all previous rounds combined, so even the largest corpus needs few rounds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from farelane.llm.arrays import (
    build_binary_column,
    flatten_binary_column,
    split_batches_by_bytes,
    iter_group_batches,
)
from farelane.llm.attention import (
    AttentionModel,
    ModelShape,
    Vocabulary,
    ContextWindows,
)
from farelane.llm.context_counts import (
    UNRESOLVED_POSITIONS_TYPE,
    count_contexts,
    join_context_log_probs,
    select_frequent_contexts,
    get_pair_counts,
)
from farelane.llm.frames import (
    batches_of,
    share,
    ensure_parallelism,
    sum_vectors,
    sanitize_text,
)
from farelane.llm.subwords import SubwordEncoder
from farelane.llm.word_counts import score_by_word_frequency
from farelane.sources.scratch import materialize

_KEY = ("doc_id", "text_hash")
_BATCH_BYTES = 7 << 20
_ID_BATCH_BYTES = 4 << 20
_SCORING_BATCH_BYTES = 1 << 20
_GROWTH_FACTOR = 16
_SHARDS_PER_TASK = 4
# Weight updates are quantized to integer multiples of this value so that their sum is order-independent.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Single-epoch training settings. Shards too small for ``least_steps`` full batches use smaller batches."""

    shard_tokens: int = 1 << 21
    batch_windows: int = 512
    least_steps: int = 300
    learning_rate: float = 0.05
    seed: int = 0


def score_documents(
    docs: DataFrame,
    is_training: Column,
    tokenizer_path: str,
    shape: ModelShape = ModelShape(),
    rules: TrainingConfig = TrainingConfig(),
    most_broadcast: int = 1 << 21,
) -> DataFrame:
    """Train on the ``text`` of rows where ``is_training`` is true, then score every document.

    For each ``doc_id``, return ``is_training``, ``n_subwords`` and ``score`` (the model's log10 probability of its
    subwords and end-of-text token), plus the baseline metrics from `score_by_word_frequency`. At most
    ``most_broadcast`` context counts are broadcast. The rest use a shuffle join, which doesn't affect the scores.

    Null or empty text is scored as just the end-of-text token, and long texts are scored in full, window by window.
    A null ``is_training`` counts as false. With no training rows, the untrained model is used. The output has one row
    per input row, duplicate rows each count in training, and a null id is treated like any other id. Other columns are
    ignored, and empty input gives empty output.
    """
    keys = col("doc_id").cast("long"), xxhash64("text").alias("text_hash")
    texts = ensure_parallelism(
        docs.select(
            *keys,
            coalesce(is_training, lit(False)).alias("is_training"),
            sanitize_text(),
        )
    )
    with batches_of(docs.sparkSession, _BATCH_BYTES):
        scored = _compute_model_scores(
            texts, SubwordEncoder(tokenizer_path), shape, rules, most_broadcast
        )
        baseline = score_by_word_frequency(texts, _KEY)
    scored, baseline = (
        df.withColumn("key", struct(*_KEY)) for df in (scored, baseline)
    )
    return scored.join(baseline.drop(*_KEY), "key").drop("key", "text_hash")


def _compute_model_scores(
    texts: DataFrame,
    encoder: SubwordEncoder,
    shape: ModelShape,
    rules: TrainingConfig,
    most_broadcast: int,
) -> DataFrame:
    spark = texts.sparkSession
    encoder_bc = share(spark, encoder)
    id_type = encoder.id_type

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = build_binary_column(*encoder_bc.value.encode(batch["text"]))
            yield batch.drop_columns(["text"]).append_column("ids", ids)

    def iter_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            _ids_of(batch, id_type)
            for batch in split_batches_by_bytes(batches, "ids", _SCORING_BATCH_BYTES)
        )

    base_schema = "doc_id long, text_hash long, is_training boolean"
    subwords = materialize(
        texts.mapInArrow(tokenize, f"{base_schema}, ids binary"), "subwords"
    )
    training = subwords.filter("is_training")
    vocabulary = Vocabulary(
        encoder.spellings, _count_subwords(training, encoder), shape
    )
    counts = count_contexts(training.select("ids"), iter_token_ids, vocabulary)
    vocabulary.learn_pairs(get_pair_counts(counts, vocabulary))
    model_bc = share(spark, train_model(training, id_type, vocabulary, shape, rules))
    frequent_contexts_bc = share(
        spark, select_frequent_contexts(counts, vocabulary, most_broadcast)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids", _SCORING_BATCH_BYTES):
            ids, offsets = _ids_of(batch, id_type)
            context_log_probs, unresolved = frequent_contexts_bc.value.look_up(
                ids, offsets
            )
            partial_log_probs = pa.array(
                model_bc.value.log_probabilities(ids, offsets) + context_log_probs
            )
            result = batch.drop_columns(["ids"]).append_column(
                "n_subwords", pa.array(np.diff(offsets))
            )
            yield result.append_column("so_far", partial_log_probs).append_column(
                "open_places", unresolved
            )

    partial_scores = subwords.mapInArrow(
        score,
        f"{base_schema}, n_subwords long, so_far double, open_places {UNRESOLVED_POSITIONS_TYPE}",
    )
    partial_scores = materialize(
        partial_scores.withColumn("row_id", monotonically_increasing_id()),
        "frequent-context-scores",
    )
    total_score = (
        (col("so_far") + coalesce("log_shares", lit(0))) / math.log(10)
    ).alias("score")
    scored = partial_scores.drop("open_places").join(
        join_context_log_probs(partial_scores, counts), "row_id", "left"
    )
    return materialize(
        scored.select(*_KEY, "is_training", "n_subwords", total_score), "model-scores"
    )


def _count_subwords(subwords: DataFrame, encoder: SubwordEncoder) -> np.ndarray:
    """Return the count of each subword id, followed by the end-of-text count (one per document)."""
    id_type = encoder.id_type
    vocab_size = len(encoder.spellings)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches, "ids", _ID_BATCH_BYTES):
            yield np.append(
                np.bincount(_ids_of(batch, id_type)[0], minlength=vocab_size),
                len(batch),
            )

    return sum_vectors(subwords.select("ids"), count, vocab_size + 1)


def train_model(
    subwords: DataFrame,
    id_type: np.dtype,
    vocabulary: Vocabulary,
    shape: ModelShape,
    rules: TrainingConfig,
) -> AttentionModel:
    """Train on all ``ids``, which ``vocabulary`` must be built from. The result is independent of partitioning."""
    model = AttentionModel(shape, vocabulary, seed=rules.seed)
    n_shards = math.ceil(vocabulary.n_sightings / rules.shard_tokens)
    key_hash = xxhash64(lit(rules.seed), *_KEY)
    sharded = subwords.select(
        pmod(key_hash, lit(max(n_shards, 1))).alias("shard"),
        key_hash.alias("draw"),
        "ids",
    )
    n_trained = 0
    while n_trained < n_shards:
        shards = range(n_trained, min(n_shards, n_trained * (_GROWTH_FACTOR + 1) or 1))
        model.weights += _average_shard_updates(sharded, shards, model, id_type, rules)
        n_trained = shards.stop
    return model


def _average_shard_updates(
    sharded: DataFrame,
    shards: range,
    model: AttentionModel,
    id_type: np.dtype,
    rules: TrainingConfig,
) -> np.ndarray:
    """Train a copy of the model on each shard and return the average update, weighted by shard size."""
    model_bc = share(sharded.sparkSession, model)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for shard in iter_group_batches(batches, ["shard"]):
            local_model = AttentionModel(
                model_bc.value.shape,
                model_bc.value.vocabulary,
                model_bc.value.weights.copy(),
            )
            windows = ContextWindows(
                *_ids_of(shard, id_type),
                local_model.shape,
                local_model.vocabulary.end_id,
            )
            n_batches = math.ceil(len(windows) / rules.batch_windows)
            n_steps = min(max(n_batches, rules.least_steps), len(windows))
            learning_rates = np.linspace(
                rules.learning_rate, 0, n_steps, endpoint=False
            )
            order = np.random.default_rng(
                [rules.seed, shard["shard"][0].as_py()]
            ).permutation(len(windows))
            local_model.train(windows, np.array_split(order, n_steps), learning_rates)
            delta = np.rint(
                (local_model.weights - model_bc.value.weights) / _WEIGHT_UNIT
            ).astype(np.int64)
            yield np.append(delta, 1) * n_batches

    cores = sharded.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(len(shards), cores), len(shards) // _SHARDS_PER_TASK)
    partitioned = (
        sharded.filter(col("shard").between(shards.start, shards.stop - 1))
        .repartitionById(n_partitions, (col("shard") % n_partitions).cast("int"))
        .sortWithinPartitions("shard", "draw")
    )
    sums = sum_vectors(partitioned, train_shards, len(model.weights) + 1)
    return (sums[:-1] * _WEIGHT_UNIT / max(sums[-1], 1)).astype(model.weights.dtype)


def _ids_of(batch: pa.RecordBatch, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_column(batch["ids"])
    return data.view(id_type), offsets // id_type.itemsize
