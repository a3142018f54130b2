import numpy as np
import pytest

from farelane.llm.neighbours import ForestConfig, find_nearest_neighbours
from farelane.llm.projection_forest import ProjectionForest
from farelane.llm.queries import embedding_neighbours
from tests.compare import assert_same_rows
from tests.llm.made_up import INVALID_VECTORS, make_embeddings_df, read_table_rows


def recall(results: list, rows: list[tuple], query_stride: int) -> float:
    """Return mean recall@10 against brute force, asserting that each query has 10 ranked rows with exact distances."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    recalls = []
    for query_id, query in zip(
        ids[ids % query_stride == 0], vectors[ids % query_stride == 0]
    ):
        distances = dict(zip(ids.tolist(), np.linalg.norm(vectors - query, axis=1)))
        del distances[query_id]
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row["rank"] for row in neighbours] == list(range(1, 11))
        assert [(row.score, row.vec_id) for row in neighbours] == sorted(
            {(distances[row.vec_id], row.vec_id) for row in neighbours}
        )
        expected_ids = sorted(
            distances, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        recalls.append(len({row.vec_id for row in neighbours} & set(expected_ids)) / 10)
    return float(np.mean(recalls))


def test_priority_search_starts_at_query_leaves_and_visits_all_leaves():
    vectors = np.random.default_rng(0).standard_normal((512, 8))
    forest = ProjectionForest(vectors, n_trees=3, leaf_rows=16, seed=0)
    leaves = list(forest.leaves_by_promise(vectors[0]))
    assert leaves[:3] == forest.leaves_of(vectors[:1])[0].tolist()
    assert sorted(leaves) == list(range(3 * 32)) and set(
        np.bincount(forest.leaves_of(vectors).ravel())
    ) == {16}
    assert forest.leaves_needed(vectors, k=5, recall=0.95) < 24


def test_finds_unsampled_rows_when_a_third_of_vectors_are_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1)) + 50
    vectors[::3] = vectors[0]
    rows = [(vec_id, vector.tolist(), None) for vec_id, vector in enumerate(vectors)]
    embeddings = make_embeddings_df(spark, rows)
    config = ForestConfig(sample_rows=1000, leaf_rows=16, shard_bytes=200 * 16 * 8)
    assert (
        recall(
            find_nearest_neighbours(
                embeddings, embeddings.filter("vec_id % 20 = 0"), rules=config
            ).collect(),
            rows,
            20,
        )
        >= 0.95
    )


def test_ranks_all_candidates_in_visited_leaves_exactly_for_any_shard_size(spark):
    vectors = np.random.default_rng(2).integers(1, 5, (1500, 6)).astype(float)
    sample = np.unique(vectors, axis=0)
    forest = ProjectionForest(sample, n_trees=8, leaf_rows=64, seed=0)
    leaf_ids = forest.leaves_of(vectors)
    n_leaves = forest.leaves_needed(sample, 3, 0.5)
    expected = []
    for query_id in range(0, len(vectors), 50):
        is_candidate = np.isin(
            leaf_ids, forest.leaves_to_search(vectors[query_id], n_leaves, 3)
        ).any(axis=1)
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1).tolist()
        nearest = sorted(
            (distances[vec_id], vec_id)
            for vec_id in np.flatnonzero(is_candidate).tolist()
            if vec_id != query_id
        )[:3]
        expected += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]

    embeddings = make_embeddings_df(
        spark,
        [(vec_id, vector.tolist(), None) for vec_id, vector in enumerate(vectors)],
    )
    for shard_bytes in (4000, 1 << 20):
        config = ForestConfig(recall=0.5, shard_bytes=shard_bytes)
        assert_same_rows(
            find_nearest_neighbours(
                embeddings, embeddings.filter("vec_id % 50 = 0"), 3, config
            ),
            expected,
        )


def test_handles_edge_case_rows_ties_and_too_few_candidates(spark):
    rows = [
        (1, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(5, [4.0, 5.0]), (5, [9.0, 9.0]), *enumerate(INVALID_VECTORS, 10)]
    embeddings = make_embeddings_df(spark, [(*row, None) for row in rows])
    actual = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id = 1 or vec_id >= 10 or vec_id is null")
    )
    assert_same_rows(
        actual, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 1.0), (1, 4, 5, 5.0)]
    )


@pytest.mark.parametrize(("n_rows", "n_queries"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates_or_queries(spark, n_rows, n_queries):
    rows = [(1, [1.0], 1)]
    assert (
        find_nearest_neighbours(
            make_embeddings_df(spark, rows[:n_rows]),
            make_embeddings_df(spark, rows[:n_queries]),
        ).collect()
        == []
    )


def test_query_meets_recall_target(spark, data_dir):
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    assert recall(embedding_neighbours(spark, data_dir).collect(), rows, 100) >= 0.9
