"""Smoothed unigram scoring of texts, used as the baseline for a language model's score.

The vocabulary grows with the corpus, so it stays in a table. Only a bounded number of the most frequent words is
broadcast. These cover most of any text and all of the hot keys; the remaining words are looked up with a join.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    explode,
    floor,
    isnull,
    lit,
    log10,
    log2,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from farelane.llm.arrays import (
    build_binary_column,
    flatten_binary_column,
    split_batches_by_bytes,
)
from farelane.llm.frames import share
from farelane.llm.word_index import WordIndex
from farelane.sources.scratch import materialize, materialize_with_metrics

_SMOOTHING = 0.5
_TEXT_BATCH_BYTES = 8 << 20
_COUNT_BATCH_BYTES = 2 << 20
_WORDS_HELD = 1 << 19
_HASH_JOIN_THRESHOLD_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_NORMALIZATION_TABLE = bytes(
    ord(" ") if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
_END_MARKER = b"\n "


def score_by_word_frequency(
    texts: DataFrame, key: Sequence[str], most_broadcast: int = 1 << 19
) -> DataFrame:
    """Score the ``text`` of each distinct ``key``, using token counts from the rows where ``is_training`` is true.

    The tokens are the lowercased words followed by an end marker. The result has the token count ``n_tokens``, the
    in-vocabulary count ``n_known``, the training token count ``train_tokens`` (N), and ``base_score``: the sum of
    log10((count + 0.5) / (N + 0.5 (V + 1))), where V is the vocabulary size. Equal keys must have equal texts.
    """
    partial_counts = (
        texts.filter("is_training")
        .select("text")
        .mapInArrow(_count_tokens, "word string, count long")
    )
    # Each task has already aggregated its own counts, so a partial aggregation before the shuffle would gain nothing.
    total_counts = (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts, metrics = materialize_with_metrics(
        total_counts, "word-counts", n_tokens=F.sum("count")
    )
    n_train_tokens = metrics["n_tokens"] or 0
    frequent_words = share(
        texts.sparkSession, _select_frequent_words(counts, most_broadcast)
    )

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
            tokens, offsets = _tokens(batch["text"])
            word_indices = frequent_words.value.index.places_of(tokens)
            rare_positions = np.flatnonzero(word_indices < 0)
            columns = {
                "n_tokens": np.diff(offsets),
                "log_counts": np.add.reduceat(
                    frequent_words.value.log_counts.take(word_indices), offsets[:-1]
                ),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, offsets),
                    tokens.take(rare_positions),
                ),
            }
            yield pa.record_batch({name: batch[name] for name in key} | columns)

    schema = StructType([texts.schema[name] for name in key])
    schema.add("n_tokens", "long").add("log_counts", "double").add(
        "rare", ArrayType(StringType())
    )
    partials = materialize(
        texts.select(*key, "text").mapInArrow(score_frequent_words, schema),
        "frequent-word-scores",
    )
    rare_scores = (
        partials.select(*key, explode("rare").alias("word"))
        .join(counts, "word", "left")
        .select(
            *key,
            isnull("count").cast("long").alias("n_unknown"),
            log10(coalesce("count", lit(0)) + _SMOOTHING).alias("log_counts"),
        )
    )
    n_copies = count("n_tokens")
    n_tokens = call_function("div", F.sum("n_tokens"), n_copies)
    log_total = math.log10(n_train_tokens + _SMOOTHING * (metrics["n_rows"] + 1))
    scores = (
        partials.drop("rare")
        .unionByName(rare_scores, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            n_tokens.alias("n_tokens"),
            (
                n_tokens
                - call_function("div", coalesce(F.sum("n_unknown"), lit(0)), n_copies)
            ).alias("n_known"),
            lit(n_train_tokens).cast("long").alias("train_tokens"),
            (F.sum("log_counts") / n_copies - n_tokens * log_total).alias("base_score"),
        )
    )
    with _prefer_shuffled_hash_join(texts.sparkSession):
        return materialize(scores, "word-scores")


class _FrequentWords:
    """Tokens in descending order of frequency and their ``log_counts``, with a trailing zero for all other tokens."""

    def __init__(self, tokens: pa.Array, counts: np.ndarray):
        self._tokens = tokens
        self.log_counts = np.append(np.log10(counts + _SMOOTHING), 0)

    @cached_property
    def index(self) -> WordIndex:
        return WordIndex(self._tokens)


@contextmanager
def _prefer_shuffled_hash_join(spark: SparkSession) -> Iterator[None]:
    """Allow a shuffled hash join if all partitions of one side are small enough, as sorting dominates word joins."""
    previous_threshold = spark.conf.get(_HASH_JOIN_THRESHOLD_CONF)
    spark.conf.set(_HASH_JOIN_THRESHOLD_CONF, "64m")
    try:
        yield
    finally:
        spark.conf.set(_HASH_JOIN_THRESHOLD_CONF, previous_threshold)


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat token array and per-text offsets. The end marker is a line feed, which no word contains.

    Every token keeps one trailing space, which avoids copying it out of its text.
    """
    data, offsets = flatten_binary_column(texts)
    normalized = build_binary_column(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8), offsets
    )
    data = flatten_binary_column(
        pc.binary_join_element_wise(normalized, _END_MARKER, b" ")
    )[0]
    keep_mask = data != ord(" ")
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    data = data[keep_mask]
    token_offsets = np.flatnonzero(np.append(True, data == ord(" ")))
    text_end_offsets = np.searchsorted(
        token_offsets, np.flatnonzero(data == _END_MARKER[0]), "right"
    )
    return build_binary_column(data, token_offsets).view(pa.string()), np.append(
        0, text_end_offsets
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate token counts across batches, flushing whenever the vocabulary reaches `_WORDS_HELD` words."""
    vocab = None
    for batch in split_batches_by_bytes(batches, "text", _COUNT_BATCH_BYTES):
        tokens = _tokens(batch["text"])[0]
        if vocab is None:
            vocab = WordIndex(pa.array([], tokens.type))
            counts = np.empty(0, np.int64)
        word_indices = vocab.places_of(tokens)
        new_words, new_counts = (
            tokens.take(np.flatnonzero(word_indices < 0)).value_counts().flatten()
        )
        counts = np.append(
            counts + np.bincount(word_indices + 1, minlength=len(counts) + 1)[1:],
            new_counts,
        )
        vocab.add(new_words)
        if len(counts) >= _WORDS_HELD:
            yield pa.record_batch({"word": vocab.words, "count": counts})
            vocab = None
    if vocab is not None:
        yield pa.record_batch({"word": vocab.words, "count": counts})


def _select_frequent_words(counts: DataFrame, max_words: int) -> _FrequentWords:
    """Select up to ``max_words`` most frequent words of at most 64 bytes, using a histogram to find the cutoff."""
    short_words = counts.filter("octet_length(word) - 1 <= 64")
    magnitude = floor(8 * log2("count")).alias("magnitude")
    min_magnitude, n_words = math.inf, 0
    for row in sorted(
        short_words.groupBy(magnitude).agg(count("*").alias("n_words")).collect(),
        reverse=True,
    ):
        n_words += row.n_words
        min_magnitude = row.magnitude if n_words <= max_words else min_magnitude
    words = (
        short_words.filter(magnitude >= min_magnitude)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return _FrequentWords(words["word"].combine_chunks(), words["count"].to_numpy())
