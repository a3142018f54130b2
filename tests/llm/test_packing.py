import random
import zlib
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelane.llm.packing import (
    PackingConfig,
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from farelane.llm.queries import packed_pieces
from farelane.llm.subwords import SubwordEncoder, resolve_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_prose,
    read_table_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x1c",
    "\x85",
    "a",
    "'s",
    "é",
    "1",
    ".",
    "中",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(byte_tokenizer) -> SubwordEncoder:
    return SubwordEncoder(byte_tokenizer)


def encode_texts(encoder: SubwordEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def validate_and_group_sequences(pieces: list, window: int) -> list[list]:
    """Group pieces by sequence, asserting that they are contiguous from offset 0 and fit in the window."""
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(group)
        for _, group in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        ends = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= window
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6))
def test_subword_ids_match_reference_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_encodes_long_words_and_whitespace_runs(encoder, ids_of):
    texts = ["x" + " " * 20_000 + "y", "short " + "ab" * 10_000 + " end", "\n" * 5000]
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_reuses_cached_word_when_followed_by_punctuation(
    byte_tokenizer, ids_of, monkeypatch
):
    encoder = SubwordEncoder(byte_tokenizer)
    cache_misses = []
    encode_texts(encoder, [" harbour harbour"])
    original_encode = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda words: cache_misses.extend(words.to_pylist()) or original_encode(words),
    )
    assert encode_texts(encoder, [" harbour, harbour."]) == [
        ids_of(" harbour, harbour.")
    ]
    assert cache_misses == [b",", b"."]


def test_punctuation_in_any_context_matches_reference_tokenizer(encoder, ids_of):
    # Random combinations of the fragments that can appear next to a word boundary.
    parts = [*"aZs7é中.,.,!'@[`{  \n\0\xa0", "'s", "'ll", "<|endoftext|>"]
    rng = random.Random(3)
    for max_parts in (4, 30, 5000):
        texts = [
            "".join(rng.choices(parts, k=rng.randint(0, max_parts))) for _ in range(100)
        ]
        assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordEncoder(resolve_tokenizer_path("word_bpe_49k.json"))


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_optimal_split_cost_matches_brute_force(steps):
    positions = np.cumsum([0, *(step for step, _ in steps)]).tolist()
    penalties = [0, *(cost for _, cost in steps)]
    min_costs = [0]
    for position, penalty in list(zip(positions, penalties))[1:]:
        min_costs.append(
            min(
                cost + 10 - (position - start)
                for cost, start in zip(min_costs, positions)
                if position - start <= 10
            )
            + penalty
        )
    splits = find_optimal_splits(positions, penalties, 10)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and max(np.diff(splits)) <= 10
    assert (
        sum(
            10 - (end - start) + penalties[positions.index(end)]
            for start, end in pairwise(splits)
        )
        == min_costs[-1]
    )


def test_packs_edge_case_rows_losslessly_and_in_order_for_any_partitioning(
    spark, byte_tokenizer, ids_of
):
    rng = random.Random(1)
    config = PackingConfig(window=64, block_bytes=3000)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        (7, "twice"),
        (7, "twice"),
        (8, "no stop " * 4000),
    ]
    rows += [(10**exponent, random_prose(rng, 150)) for exponent in range(1, 19)]
    pieces = pack_documents(
        make_documents_df(spark, rng.sample(rows, len(rows))), byte_tokenizer, config
    ).collect()

    sorted_pieces = [
        piece
        for sequence in validate_and_group_sequences(pieces, 64)
        for piece in sequence
    ]
    packed = [
        (piece.doc_id, id_)
        for piece in sorted_pieces
        for id_ in np.frombuffer(piece.ids, "<u4").tolist()
    ]
    assert packed == [
        (doc_id, id_) for doc_id, text in rows for id_ in [*ids_of(text), 0]
    ]
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3
    assert set(
        pack_documents(
            make_documents_df(spark, rows, 1), byte_tokenizer, config
        ).collect()
    ) == set(pieces)


def test_adds_padding_to_avoid_splitting_documents(spark, byte_tokenizer):
    config = PackingConfig(window=100, end_id=7)
    rows = [
        (1, "a b c d." + " a b c d." * 17),
        (2, "e f. g h i j k l m n o."),
        (3, "q r." + " q r." * 29),
    ]
    pieces = pack_documents(make_documents_df(spark, rows), byte_tokenizer, config)
    lengths = [
        [(piece.doc_id, piece.length) for piece in sequence]
        for sequence in validate_and_group_sequences(pieces.collect(), 100)
    ]
    # Fitting the 196 tokens into two windows would require a mid-sentence split, so no document is split.
    assert lengths == [[(1, 91)], [(2, 14)], [(3, 91)]]
    for sequence in build_padded_sequences(pieces, config).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert (
            len(ids) == 100 and set(ids[sequence.n_tokens - 1 :]) == {7} and ids[0] != 7
        )


def test_spreads_skewed_doc_id_across_blocks(spark, byte_tokenizer):
    docs = spark.range(24_000).selectExpr(
        "if(id < 12000, null, 1L) doc_id", "if(id < 12000, string(id), 'a') text"
    )
    pieces = pack_documents(
        docs, byte_tokenizer, PackingConfig(block_bytes=5000)
    ).collect()
    assert len(pieces) == 24_000 and validate_and_group_sequences(pieces, 1024)
    assert (
        len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id is None}) > 10
    )


def test_empty_input_returns_no_pieces(spark, byte_tokenizer):
    assert pack_documents(make_documents_df(spark, []), byte_tokenizer).collect() == []


def test_query_packs_every_token_once_with_low_padding(spark, data_dir, ids_of):
    pieces = packed_pieces(spark, data_dir).collect()
    tokens_by_doc = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    }
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        sum(packed_counts.values())
        / (1024 * len(validate_and_group_sequences(pieces, 1024)))
        > 0.98
    )
