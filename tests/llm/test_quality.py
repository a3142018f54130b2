import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from farelane.llm.quality import (
    QualityClassifier,
    VotingModel,
    ClassifierConfig,
    embed_texts,
)
from farelane.llm.queries import quality_scores
from farelane.llm.text_terms import N_TERMS, compute_term_weights
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_prose,
    read_table_rows,
)


def make_document_text(doc_id: int) -> str:
    """Return prose for even IDs and one of two kinds of low-quality text for odd IDs."""
    text = random_prose(random.Random(doc_id), 120)
    return [text, text.upper().replace(" ", "!! "), text, f"{text[:9]} " * 60][
        doc_id % 4
    ]


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    docs = make_documents_df(
        spark,
        [
            *((doc_id, make_document_text(doc_id)) for doc_id in range(200)),
            (200, None),
            (None, "x"),
            (0, "y"),
        ],
    )
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(150)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (200, 1),
        (999, 0),
    ]
    return QualityClassifier(
        docs, labels(spark, label_rows), ClassifierConfig(most_examples=80)
    )


def test_batched_term_weights_match_individual_weights():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2 + ["one two one two"]
    individual_weights = [
        np.array(compute_term_weights(pa.array([text]))[0]).tolist() for text in texts
    ]
    assert [
        np.array(weights).tolist() for weights in compute_term_weights(pa.array(texts))
    ] == individual_weights


def test_distinguishes_class_specific_words_in_large_vocabulary(spark):
    # Synthetic words of equal length. Each class has its own 2,000 words, and no other feature separates the classes.
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(4000)
    ]
    docs = make_documents_df(
        spark,
        [
            (doc_id, " ".join(rng.sample(words[doc_id % 2 :: 2], 40)))
            for doc_id in range(1200)
        ],
    )
    trained_classifier = QualityClassifier(
        docs, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(600)])
    )
    held_out = trained_classifier.classify(docs).filter("doc_id >= 600").collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in held_out]) >= 0.95


def test_votes_match_cosine_weighted_knn():
    rng = np.random.default_rng(0)
    projection = rng.standard_normal((N_TERMS, 12))
    train_labels = rng.integers(2, size=40).astype(float)
    texts = pa.array([random_prose(random.Random(seed), 30) for seed in range(340)])
    vectors = embed_texts(texts, projection)
    expected = []
    for vector in vectors[40:]:
        nearest = sorted(zip(vectors[:40] @ vector, train_labels), reverse=True)[:5]
        expected.append(
            sum(cosine * label for cosine, label in nearest)
            / sum(cosine for cosine, _ in nearest)
        )
    assert VotingModel(projection, vectors[:40], train_labels, 5).vote(
        texts[40:]
    ) == pytest.approx(expected)
    assert VotingModel(projection, vectors[[0] * 4], np.array([1.0, 0, 0, 0]), 1).vote(
        texts[:1]
    ) == pytest.approx([0.25])


def test_scores_edge_case_rows_on_full_text(spark, classifier):
    good_text = make_document_text(1000)
    junk_text = make_document_text(1001)
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, " \n", 0),
        (None, good_text, 1),
        (4, junk_text, 0),
        (4, junk_text, 0),
        (5, make_document_text(1003), 0),
    ]
    rows += [
        (6, random_prose(random.Random(1), 2000), 1),
        (7, good_text + junk_text * 2000, 0),
    ]
    docs = make_documents_df(spark, [row[:2] for row in rows])
    assert_same_rows(
        classifier.classify(docs),
        [(doc_id, float(label), label) for doc_id, _, label in rows],
    )
    assert_same_rows(
        classifier.keep_good(docs),
        [(doc_id, text, *CONFLICTING_COLUMNS) for doc_id, text, label in rows if label],
    )


def test_rejects_only_empty_texts_without_training_examples(spark):
    untrained_classifier = QualityClassifier(
        make_documents_df(spark, []), labels(spark, [])
    )
    assert untrained_classifier.classify(make_documents_df(spark, [])).collect() == []
    assert_same_rows(
        untrained_classifier.classify(
            make_documents_df(spark, [(1, "any text"), (2, "")])
        ),
        [(1, 1.0, 1), (2, 0.0, 0)],
    )


def test_query_predicts_held_out_labels_accurately(spark, data_dir):
    rows_by_id = {row.doc_id: row for row in quality_scores(spark, data_dir).collect()}
    assert len(rows_by_id) == len(read_table_rows(data_dir, "documents", "doc_id"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for quality in (0, 1):
        class_rows = [
            rows_by_id[id_]
            for id_, label in read_table_rows(data_dir, "labels", "doc_id", "quality")
            if label == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= 0.9
        )
