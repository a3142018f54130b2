import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from farelane.llm import attention, context_counts, word_counts
from farelane.llm.arrays import counts_to_offsets
from farelane.llm.attention import (
    AttentionModel,
    ModelShape,
    Vocabulary,
    ContextWindows,
)
from farelane.llm.context_counts import (
    UNRESOLVED_POSITIONS_TYPE,
    FrequentContexts,
    count_contexts,
    join_context_log_probs,
    select_frequent_contexts,
)
from farelane.llm.frames import batches_of, sanitize_text
from farelane.llm.lm_scoring import TrainingConfig, score_documents
from farelane.llm.queries import language_model_scores
from farelane.llm.word_counts import score_by_word_frequency
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_prose,
    read_table_rows,
)

SHAPE = ModelShape(window=6, stride=4, width=8, n_classes=4, n_embedded=6, n_pairs=7)
EOS_TOKEN_ID = 9
SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def fit_vocabulary(
    token_bytes: list[bytes], texts: list[list[int]], shape: ModelShape
) -> Vocabulary:
    ids = np.concatenate(texts).astype(int)
    offsets = counts_to_offsets([len(text) for text in texts])
    vocabulary = Vocabulary(
        token_bytes,
        np.append(np.bincount(ids, minlength=len(token_bytes)), len(texts)),
        shape,
    )
    vocabulary.learn_pairs(vocabulary.count_pairs(ids, offsets))
    return vocabulary


def compute_unigram_log_probs(
    spark, vocabulary: Vocabulary, train_texts: list, texts: list, broadcast_limit: int
) -> np.ndarray:
    """Return each text's total count-based log probability over its subwords and EOS token."""
    train_batch = np.concatenate(train_texts).astype(int), counts_to_offsets(
        [len(text) for text in train_texts]
    )
    counts = count_contexts(
        spark.range(1, numPartitions=1),
        lambda batches: (train_batch for _ in batches),
        vocabulary,
    )
    ids = np.concatenate(texts).astype(int)
    offsets = counts_to_offsets([len(text) for text in texts])
    sums, unresolved_positions = select_frequent_contexts(
        counts, vocabulary, broadcast_limit
    ).look_up(ids, offsets)
    unresolved_df = spark.createDataFrame(
        [*enumerate(unresolved_positions.to_pylist())],
        f"row_id long, open_places {UNRESOLVED_POSITIONS_TYPE}",
    )
    for row_id, log_prob in join_context_log_probs(unresolved_df, counts).collect():
        sums[row_id] += log_prob
    return sums + [
        np.log(vocabulary.shares[[*text, vocabulary.end_id]]).sum() for text in texts
    ]


@pytest.fixture
def model() -> AttentionModel:
    texts = [[3, 4, 5, 6], [], [3, 1, 4, 4, 0], [3, 4, 5, 6, 7, 8]] * 20
    vocabulary = fit_vocabulary(
        [bytes([byte]) for byte in range(EOS_TOKEN_ID)], texts, SHAPE
    )
    assert vocabulary.n_contexts == vocabulary.n_rows + SHAPE.n_pairs
    weights = np.random.default_rng(0).normal(
        0, 0.4, len(AttentionModel(SHAPE, vocabulary).weights)
    )
    return AttentionModel(SHAPE, vocabulary, weights)


def brute_force_unigram_scores(rows: list[tuple], is_training) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)

    def score(tokens: list) -> float:
        return sum(math.log10((counts[token] + 0.5) / total) for token in tokens)

    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            score(tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]


def test_each_subword_and_eos_token_is_a_target_exactly_once():
    offsets = np.cumsum([0, 0, 3, 4, 11])
    windows = ContextWindows(np.arange(100, 118), offsets, SHAPE, EOS_TOKEN_ID)
    inputs, targets, target_mask = windows[:]
    assert targets[target_mask].tolist() == [
        EOS_TOKEN_ID,
        *range(100, 103),
        EOS_TOKEN_ID,
        *range(103, 107),
        EOS_TOKEN_ID,
        *range(107, 118),
        EOS_TOKEN_ID,
    ]
    assert inputs[-3:].tolist() == [
        [EOS_TOKEN_ID] * 3 + [107, 108, 109],
        list(range(108, 114)),
        list(range(112, 118)),
    ]


def test_predictions_depend_only_on_preceding_tokens(model):
    inputs = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 8, 6], [8, 2, 3, 4, 5, 6]])
    targets = np.tile([4, 5, 6, 7], 3)
    baseline, late_change, early_change = model.log_probabilities_of_targets(
        inputs, targets
    ).reshape(3, 4)
    assert np.isclose(baseline, late_change).tolist() == [True, True, False, False]
    assert not np.isclose(baseline, early_change).any()


def test_next_token_probabilities_sum_to_one(model):
    inputs = np.tile([1, 2, 3, 4, 5, 6], (10, 1))
    targets = np.arange(10).repeat(4)
    assert np.exp(model.log_probabilities_of_targets(inputs, targets)).reshape(
        10, 4
    ).sum(axis=0) == pytest.approx(1)


@pytest.mark.parametrize("most_broadcast", [0, 6, 1000])
def test_frequent_intra_word_bigram_predicts_next_subword(spark, most_broadcast):
    token_bytes = [b" c", b" b", b"a", b"t", b"d"]
    cat, bad, rare = [0, 2, 3], [1, 2, 4], [0, 4]
    train_texts = [cat + bad] * 200 + [rare]
    eos_id = len(token_bytes)
    vocabulary = fit_vocabulary(token_bytes, train_texts, ModelShape(n_classes=1))
    is_bigram = vocabulary.contexts(np.array(cat + bad + rare)) >= vocabulary.n_rows
    assert is_bigram.tolist() == [False, True, True, False, True, True, False, False]

    def get_trigrams(text: list[int]) -> list[tuple]:
        return list(zip([eos_id, eos_id, *text], [eos_id, *text], [*text, eos_id]))

    def compute_smoothed_prob(a: int, b: int, target: int) -> float:
        prob = vocabulary.shares[target]
        trigrams = [trigram for text in train_texts for trigram in get_trigrams(text)]
        bigram_counts = Counter(t[2] for t in trigrams if t[1] == b)
        trigram_counts = Counter(t[2] for t in trigrams if t[:2] == (a, b))
        for counts in (
            [bigram_counts, trigram_counts]
            if b in (2, 3, 4) and trigram_counts.total() >= 20
            else [bigram_counts]
        ):
            prob = (2 * (len(counts) + 1) * prob + counts[target]) / (
                counts.total() + 2 * (len(counts) + 1)
            )
        return prob

    assert [
        compute_smoothed_prob(*bigram, cat[2]) for bigram in (cat[:2], bad[:2], [4, 2])
    ] == pytest.approx([1, 0, 0.5], abs=0.02)
    assert sum(
        compute_smoothed_prob(*cat[:2], target) for target in range(eos_id + 1)
    ) == pytest.approx(1)
    texts = [
        [],
        [2],
        *(
            [a, b, c]
            for a in range(eos_id)
            for b in range(eos_id)
            for c in range(eos_id)
        ),
    ]
    expected = [
        sum(math.log(compute_smoothed_prob(*trigram)) for trigram in get_trigrams(text))
        for text in texts
    ]
    assert compute_unigram_log_probs(
        spark, vocabulary, train_texts, texts, most_broadcast
    ) == pytest.approx(expected)


def test_broadcast_and_join_scores_match_for_contexts_without_embeddings(
    spark, byte_tokenizer
):
    # Synthetic words whose last letter can only be predicted from the preceding bigram.
    rows = [(-1, " a-x b-y"), (-2, " a-y b-x"), *enumerate([" a-x b-y"] * 100)]
    docs = make_documents_df(spark, rows)
    shape = ModelShape(n_classes=1, n_embedded=1, n_pairs=1)
    broadcast_rows, joined_rows = (
        score_documents(
            docs, col("doc_id") >= 0, byte_tokenizer, shape, **options
        ).collect()
        for options in ({}, {"most_broadcast": 0})
    )
    scores = {row.doc_id: row.score for row in broadcast_rows}
    assert scores[-1] > -0.2 and scores[-2] < -3
    assert_same_rows(joined_rows, broadcast_rows)


def test_counts_contexts_in_chunks_without_hash_aggregate(spark, monkeypatch, capsys):
    texts = np.random.default_rng(6).integers(EOS_TOKEN_ID, size=(12, 150)).tolist()
    vocab_size = EOS_TOKEN_ID + 1
    vocabulary = fit_vocabulary(
        [b" ", *(bytes([65 + id_]) for id_ in range(1, EOS_TOKEN_ID))], texts, SHAPE
    )
    token_batches = [(np.array(text), counts_to_offsets([len(text)])) for text in texts]
    monkeypatch.setattr(context_counts, "materialize", lambda df, _: df)
    monkeypatch.setattr(context_counts, "_CELLS_AT_ONCE", 300, raising=False)
    with batches_of(spark, 500):
        counts = count_contexts(
            spark.range(1, numPartitions=1),
            lambda batches: len([*batches]) * token_batches,
            vocabulary,
        )
        actual = {
            (row.group // vocab_size, *entry)
            for row in counts.collect()
            for entry in zip(row.ids, row.counts)
        }

    trigrams = [
        trigram
        for text in texts
        for trigram in zip(
            [EOS_TOKEN_ID, EOS_TOKEN_ID, *text],
            [EOS_TOKEN_ID, *text],
            [*text, EOS_TOKEN_ID],
        )
    ]
    bigram_counts = Counter(trigram[:2] for trigram in trigrams)
    expected = Counter(trigram[1:] for trigram in trigrams)
    expected.update(
        ((a + 1) * vocab_size + b, c)
        for a, b, c in trigrams
        if 0 < b < EOS_TOKEN_ID and bigram_counts[a, b] >= 20
    )
    assert actual == {(*ngram, count) for ngram, count in expected.items()}
    counts.explain()
    assert "HashAggregate" not in capsys.readouterr().out


@pytest.mark.parametrize("most_broadcast", [150, 10_000])
def test_repeated_lookups_return_same_result(spark, model, monkeypatch, most_broadcast):
    monkeypatch.setattr(context_counts, "_SLOT_BITS", 7)
    token_batch = np.random.default_rng(7).integers(EOS_TOKEN_ID, size=3000), np.array(
        [0, 0, 1000, 3000]
    )
    counts = count_contexts(
        spark.range(1, numPartitions=1),
        lambda batches: (token_batch for _ in batches),
        model.vocabulary,
    )
    frequent = select_frequent_contexts(counts, model.vocabulary, most_broadcast)
    first = frequent.look_up(*token_batch)
    second = frequent.look_up(*token_batch)
    assert [part.tolist() for part in first] == [part.tolist() for part in second]


@pytest.mark.parametrize("most_broadcast", [0, 150])
def test_rare_context_lookup_does_not_explode_positions(
    spark, monkeypatch, capsys, most_broadcast
):
    monkeypatch.setattr(context_counts, "_CELLS_IN_A_BUCKET", 30, raising=False)
    monkeypatch.setattr(context_counts, "_PLACES_AT_ONCE", 100, raising=False)
    rng = np.random.default_rng(8)
    # The last subword is absent from the training data, and some bigrams fall below the minimum count.
    train_texts = rng.integers(EOS_TOKEN_ID - 1, size=(9, 150)).tolist()
    texts = rng.integers(EOS_TOKEN_ID, size=(80, 40)).tolist()
    vocabulary = fit_vocabulary(
        [b" ", *(bytes([65 + id_]) for id_ in range(1, EOS_TOKEN_ID))],
        train_texts,
        SHAPE,
    )
    broadcast_log_probs = compute_unigram_log_probs(
        spark, vocabulary, train_texts, texts, 10_000
    )
    with batches_of(spark, 1000):
        assert compute_unigram_log_probs(
            spark, vocabulary, train_texts, texts, most_broadcast
        ) == pytest.approx(broadcast_log_probs, 1e-12)

    empty_df = spark.createDataFrame(
        [], f"row_id long, open_places {UNRESOLVED_POSITIONS_TYPE}"
    )
    join_context_log_probs(
        empty_df, count_contexts(spark.range(1), lambda _: [], vocabulary)
    ).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "Join" not in plan


def test_frequent_ngram_lookups_skip_search_across_batches(spark, model, monkeypatch):
    token_batch = np.random.default_rng(11).integers(EOS_TOKEN_ID, size=3000), np.array(
        [0, 3000]
    )
    counts = count_contexts(
        spark.range(1, numPartitions=1),
        lambda batches: (token_batch for _ in batches),
        model.vocabulary,
    )
    frequent = select_frequent_contexts(counts, model.vocabulary, 10_000)
    original_search = FrequentContexts._search
    searched_keys = []
    frequent.look_up(token_batch[0][:1], np.array([0, 1]))
    monkeypatch.setattr(
        FrequentContexts,
        "_search",
        lambda self, keys: searched_keys.extend(keys) or original_search(self, keys),
    )
    frequent.look_up(*token_batch)
    assert len(frequent.cells) > 500 and not set(searched_keys) & set(frequent.cells)


def test_pair_counts_derived_from_context_counts_match_direct_counts(spark, model):
    token_batch = (
        np.random.default_rng(10).integers(EOS_TOKEN_ID, size=300),
        np.array([0, 0, 1, 300]),
    )
    vocabulary = model.vocabulary
    counts = count_contexts(
        spark.range(1, numPartitions=1),
        lambda batches: (token_batch for _ in batches),
        vocabulary,
    )
    assert (
        context_counts.get_pair_counts(counts, vocabulary).tolist()
        == vocabulary.count_pairs(*token_batch).tolist()
    )


def test_blockwise_gradient_matches_full_batch_with_bounded_memory(model, monkeypatch):
    ids = np.random.default_rng(9).integers(EOS_TOKEN_ID, size=40_001)
    batch = ContextWindows(ids, np.array([0, 7, 7, len(ids)]), SHAPE, EOS_TOKEN_ID)[:]
    tracemalloc.start()
    try:
        blockwise_gradient = model.gradient(*batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * len(ids)
    scores = model.log_probabilities_of_targets(*batch[:2])
    monkeypatch.setattr(attention, "_BLOCK_WINDOWS", len(ids))
    assert blockwise_gradient == pytest.approx(model.gradient(*batch), abs=1e-12)
    assert np.allclose(
        scores, model.log_probabilities_of_targets(*batch[:2]), rtol=1e-12, atol=0
    )


def test_batched_scores_match_individual_scores(model):
    ids = np.random.default_rng(1).integers(EOS_TOKEN_ID, size=50)
    individual_scores = [
        model.log_probabilities(part, np.array([0, len(part)]))[0]
        for part in np.split(ids, [0, 13])
    ]
    assert model.log_probabilities(
        ids, np.array([0, 0, 13, 50]), batch_windows=3
    ) == pytest.approx(individual_scores)


def test_gradient_matches_finite_differences(model):
    ids = np.random.default_rng(2).integers(EOS_TOKEN_ID, size=21)
    inputs, targets, target_mask = ContextWindows(
        ids, np.array([0, 21]), SHAPE, EOS_TOKEN_ID
    )[:]

    def compute_loss(weights: np.ndarray) -> float:
        perturbed_model = AttentionModel(SHAPE, model.vocabulary, weights)
        return -perturbed_model.log_probabilities_of_targets(inputs, targets)[
            target_mask
        ].mean()

    steps = 1e-6 * np.eye(len(model.weights))
    numerical_gradient = [
        (compute_loss(model.weights + step) - compute_loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    assert model.gradient(inputs, targets, target_mask) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_attention_learns_to_copy_earlier_tokens():
    rng = np.random.default_rng(3)
    shape = ModelShape(window=8, stride=4, n_classes=40)
    # Each text repeats its own three-token pattern, so only the token three positions back predicts the next one.
    ids = np.tile(rng.integers(EOS_TOKEN_ID, size=(900, 3)), 15).ravel()
    offsets = np.arange(0, 900 * 45 + 1, 45)
    model = AttentionModel(
        shape,
        Vocabulary(
            [bytes([n]) for n in range(EOS_TOKEN_ID)],
            np.append(np.bincount(ids), 900),
            shape,
        ),
    )
    windows = ContextWindows(ids, offsets[:801], shape, EOS_TOKEN_ID)
    model.train(
        windows,
        iter(rng.integers(len(windows), size=(400, 64))),
        np.linspace(0.03, 0, 400),
    )
    assert model.log_probabilities(ids, offsets[800:]).mean() / 46 > -0.6


def test_edge_case_unigram_scores_match_brute_force_with_partial_broadcast(spark):
    rng = random.Random(4)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *(random_prose(rng, 80) for _ in range(20)),
                random_prose(rng, 50_000),
            ]
        )
    ]
    rows += [rows[14], rows[15]]
    texts = make_documents_df(spark, rows).select(
        "doc_id", expr("doc_id % 5 != 0 as is_training"), sanitize_text()
    )
    scores = score_by_word_frequency(texts, ["doc_id"], most_broadcast=30)
    assert_same_rows(
        scores, set(brute_force_unigram_scores(rows, lambda doc_id: doc_id % 5))
    )


@pytest.mark.parametrize("words_held, n_lots", [(100, 1), (4, 3)])
def test_aggregates_word_counts_across_batches_with_bounded_buffer(
    monkeypatch, words_held, n_lots
):
    monkeypatch.setattr(word_counts, "_WORDS_HELD", words_held, raising=False)
    input_batches = [
        pa.record_batch({"text": texts}) for texts in [["a  b A", ""], ["\tc\na "]] * 3
    ]
    output_batches = list(word_counts._count_tokens(iter(input_batches)))
    actual = [
        sorted(
            (row["word"].strip(), row["count"] * n_lots) for row in batch.to_pylist()
        )
        for batch in output_batches
    ]
    assert actual == [[("", 9), ("a", 9), ("b", 3), ("c", 3)]] * n_lots


def test_multi_round_training_is_independent_of_partitioning_and_held_out_texts(
    spark, byte_tokenizer
):
    rng = random.Random(5)
    config = TrainingConfig(shard_tokens=1500, batch_windows=16, least_steps=200)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, random_prose(rng, 100)) for doc_id in range(10, 150)),
    ]
    rows += [rows[20], (-1, random_prose(rng, 30_000))]

    def collect_scores(extra_rows: list[tuple], n_partitions: int) -> list:
        docs = make_documents_df(spark, rows + extra_rows, n_partitions)
        return score_documents(
            docs, col("doc_id") >= 0, byte_tokenizer, rules=config
        ).collect()

    first = collect_scores([], 1)
    second = collect_scores([(-2, "quite another kind of text " * 200)], 5)
    assert len(first) == len(rows) and all(-math.inf < row.score < 0 for row in first)
    assert_same_rows(first, [row for row in second if row.doc_id != -2], tolerance=1e-5)
    score_per_subword = {
        row.doc_id: row.score / row.n_subwords
        for row in second
        if row.doc_id in (-1, -2)
    }
    assert score_per_subword[-1] > -1.7 and score_per_subword[-2] < -3


@pytest.mark.parametrize("rows", [[], [(1, "held out")]])
def test_handles_empty_training_set(spark, byte_tokenizer, rows):
    scored = score_documents(
        make_documents_df(spark, rows), lit(False), byte_tokenizer
    ).filter("score < 0")
    assert_same_rows(
        scored.select(*SCORE_COLUMNS), brute_force_unigram_scores(rows, lambda _: False)
    )


def test_query_matches_brute_force_counts_and_generalizes(spark, data_dir):
    def is_training(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    scored = language_model_scores(spark, data_dir).collect()
    expected = brute_force_unigram_scores(
        read_table_rows(data_dir, "documents", "doc_id", "text"), is_training
    )
    assert_same_rows(
        [[row[name] for name in SCORE_COLUMNS] for row in scored], expected
    )
    assert all(row.held_out != is_training(row.doc_id) for row in scored)
    # Baselines: about -2.55 for subword frequencies alone, and -2.2 for n-gram probabilities with untrained attention.
    held_out = [row for row in scored if row.held_out]
    assert (
        sum(row.score for row in held_out) / sum(row.n_subwords for row in held_out)
        > -1.9
    )


def test_model_beats_unigram_baseline_on_held_out_texts_given_enough_data(spark):
    scored = language_model_scores(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    gain = (
        scored.filter("held_out")
        .agg(F.sum(col("score") - col("base_score")) / F.sum("n_tokens"))
        .first()[0]
    )
    assert gain > 0.03
