import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from farelane.llm.binary_codes import BinaryQuantizer
from farelane.llm.embedding_dedup import CosineDedupConfig, group_similar_embeddings
from farelane.llm.queries import embedding_duplicates
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    INVALID_VECTORS,
    make_embeddings_df,
    find_reachable_nodes,
    read_table_rows,
)


def make_vector_at_cosine(
    rng: np.random.Generator, unit_vector: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= unit_vector * (orthogonal @ unit_vector)
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    min_ids = [
        int(ids[list(group)].min())
        for group in find_reachable_nodes(
            range(len(rows)), zip(*np.nonzero(adjacency))
        ).values()
    ]
    return [
        (row[0], int(is_neighbor.sum()), min_id, min_id == row[0])
        for row, is_neighbor, min_id in zip(rows, adjacency, min_ids)
    ]


def test_estimates_are_unbiased_and_respect_lower_bound():
    base_vector = np.eye(64)[:1]
    query_vector = make_vector_at_cosine(np.random.default_rng(0), base_vector[0], 0.6)[
        None
    ]
    estimates, bounds = [], []
    for seed in range(400):
        quantizer = BinaryQuantizer(64, seed)
        codes, factors = quantizer.encode(base_vector)
        estimates.append(
            (
                quantizer.rotate(query_vector) @ quantizer.estimators(codes, factors)
            ).item()
        )
        bounds.append(quantizer.lowest_estimate(factors, 0.6, risk=0.05).item())
    assert codes.nbytes == 8 and np.mean(estimates) == pytest.approx(0.6, abs=0.012)
    assert np.mean(np.less(estimates, bounds)) <= 0.05


def test_lower_bound_prunes_nearly_all_unrelated_pairs():
    vectors = np.random.default_rng(1).standard_normal((1000, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantizer = BinaryQuantizer(64, 0)
    codes, factors = quantizer.encode(unit_vectors[:500])
    estimates = quantizer.rotate(unit_vectors[500:]) @ quantizer.estimators(
        codes, factors
    )
    is_candidate = estimates >= quantizer.lowest_estimate(factors, 0.93, 1e-9)
    assert is_candidate.mean() < 1e-3


@pytest.mark.parametrize(
    ("part_rows", "uses_planes"), [(4096, False), (150, False), (8, True)]
)
def test_neighbor_counts_and_groups_match_brute_force(spark, part_rows, uses_planes):
    rng = np.random.default_rng(2)
    config = CosineDedupConfig(part_rows=part_rows)
    chain = [np.eye(24)[0]]
    for cosine in [0.9301] * 12 + [0.9299] + [0.9301] * 5:
        chain.append(make_vector_at_cosine(rng, chain[-1], cosine))
    cluster = [
        make_vector_at_cosine(rng, np.eye(24)[1], 0.965) * rng.uniform(0.1, 9)
        for _ in range(25)
    ]
    vectors = [*chain, *cluster, *[cluster[0]] * 300, *rng.standard_normal((700, 24))]
    rows = [
        (int(vec_id), vector.tolist(), 1)
        for vec_id, vector in zip(rng.permutation(2000) - 5, vectors)
    ]
    rows += [(5000, cluster[0].tolist(), 2), rows[0]]

    assert (
        spark.range(1).select(config.n_planes(lit(744))).first()[0] > 0
    ) == uses_planes
    assert_same_rows(
        group_similar_embeddings(make_embeddings_df(spark, rows), config),
        brute_force_dedup(rows),
    )


def test_invalid_rows_have_no_neighbors(spark):
    singletons = (
        [(vector, 1) for vector in INVALID_VECTORS * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1)]
    )
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)]
    collinear_rows = [
        (None, [1.0, 2.0], 1),
        (50, [1e300, 2e300], 1),
        (51, [1.0, 2.0], 1),
    ]
    result_df = group_similar_embeddings(
        make_embeddings_df(spark, rows + collinear_rows)
    )
    expected_collinear = [(None, 0, None, True), (50, 1, 50, True), (51, 1, 50, False)]
    assert_same_rows(
        result_df,
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + expected_collinear,
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(make_embeddings_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(embedding_duplicates(spark, data_dir), brute_force_dedup(rows))
