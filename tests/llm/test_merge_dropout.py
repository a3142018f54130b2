import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farelane.llm.merge_dropout import (
    SentencePieceModel,
    decode_documents,
    encode_documents,
    should_skip_merge,
    make_pair_key,
    make_position_key,
)
from farelane.llm.queries import dropout_segmentations
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_prose,
    read_table_rows,
)


@pytest.fixture(scope="module")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def model(piece_model) -> SentencePieceModel:
    return SentencePieceModel(piece_model)


def encode(model: SentencePieceModel, texts: list[str], dropout: float) -> pa.ListArray:
    return model.encode(
        pa.array(texts, pa.string()), np.arange(len(texts), dtype=np.uint64), dropout
    )


def brute_force_bpe_encode(
    processor: SentencePieceProcessor, text: str, key: int, dropout: float
) -> list[int]:
    """Encode with BPE-dropout, rescanning all adjacent pairs at each step for the best merge that isn't skipped."""
    pieces = list(enumerate(f" {text}".replace(" ", "▁")))
    position_keys = make_position_key(np.uint64(key), np.arange(len(pieces))).tolist()
    while True:
        candidates = []
        for i, ((position, left), (_, right)) in enumerate(zip(pieces, pieces[1:])):
            merged_id = processor[left + right]
            pair_key = make_pair_key(processor[left], processor[right])
            if merged_id and not should_skip_merge(
                position_keys[position], pair_key, dropout
            ):
                candidates.append(
                    (-processor.get_score(merged_id), i, position, left + right)
                )
        if not candidates:
            return [processor[piece] for _, piece in pieces]
        _, i, position, piece = min(candidates)
        pieces[i : i + 2] = [(position, piece)]


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text("the ing\n"),
        max_size=5,
    )
)
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    assert encode(model, texts, 0).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encodes_long_texts_and_character_runs_without_truncation(model, library):
    texts = [random_prose(random.Random(1), 60_000), "a" * 5000 + " " * 700 + "-" * 300]
    assert encode(model, texts, 0).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_priority_queue_encoding_matches_brute_force(model, library, dropout):
    texts = [
        random_prose(random.Random(2), 15),
        "the international   understanding",
        "there" * 30,
    ]
    expected = [
        brute_force_bpe_encode(library, text, key, dropout)
        for key, text in enumerate(texts)
    ]
    assert encode(model, texts, dropout).to_pylist() == expected


def test_skipped_merge_fraction_matches_dropout_rate(model):
    # Each word has exactly one candidate merge: the leading space with its letter.
    n_pieces = len(encode(model, [" ".join("a" * 20_000)], 0.3).flatten())
    assert n_pieces / 20_000 == pytest.approx(1.3, abs=0.01)


@settings(deadline=None)
@given(st.lists(st.text() | st.text("▁ a"), max_size=5), st.floats(0, 1))
def test_encoding_round_trips_at_any_dropout_rate(model, library, texts, dropout):
    ids = encode(model, texts, dropout)
    assert [text.decode() for text in model.decode(ids).to_pylist()] == texts
    assert [library.decode(token_ids) for token_ids in ids.to_pylist()] == texts


def test_edge_case_rows_round_trip(spark, piece_model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "twice over"),
        (9, "twice over"),
        (10, "long " * 50_000),
    ]
    encoded = encode_documents(make_documents_df(spark, rows), piece_model, dropout=0.3)
    assert_same_rows(
        decode_documents(encoded, piece_model),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert encoded.filter("lossless").distinct().count() == len(rows) - 1


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(
    spark, piece_model
):
    rows = [(doc_id, random_prose(random.Random(3), 100)) for doc_id in range(4)]

    def collect_segmentations(seed: int, n_partitions: int) -> set[tuple]:
        encoded = encode_documents(
            make_documents_df(spark, rows, n_partitions), piece_model, seed=seed
        )
        return {tuple(row.ids) for row in encoded.collect()}

    baseline = collect_segmentations(0, 1)
    assert (
        len(baseline) == 4
        and baseline == collect_segmentations(0, 4)
        and not baseline & collect_segmentations(1, 1)
    )


def test_decode_handles_empty_control_and_invalid_ids(spark, piece_model):
    # ID 258 is the byte 0xFF, and IDs 1 and 2 are control pieces.
    id_lists = [None, [], [1, 2], [258], [None], [-1], [99_999]]
    decoded = decode_documents(
        spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>"),
        piece_model,
    )
    assert [row.text for row in sorted(decoded.collect())] == [
        "",
        "",
        "",
        "�",
        "⁇ ",
        "⁇ ",
        "⁇ ",
    ]


def test_empty_input_returns_no_rows(spark, piece_model):
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), piece_model), piece_model
        ).collect()
        == []
    )


def test_query_is_lossless_and_yields_more_pieces_than_standard_bpe(
    spark, data_dir, library
):
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    rows = dropout_segmentations(spark, data_dir).collect()
    assert {
        row.doc_id: library.decode(row.ids) for row in rows if row.lossless
    } == texts
    assert sum(row.n_pieces for row in rows) > 1.05 * sum(
        map(len, library.encode(list(texts.values())))
    )
