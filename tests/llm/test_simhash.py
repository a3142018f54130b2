import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from farelane.llm.gray_index import GrayIndex, gray_rank
from farelane.llm.queries import simhash_duplicates
from farelane.llm.simhash import (
    build_band_masks,
    drop_near_duplicates,
    link_fingerprints,
    group_by_simhash,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_prose,
    find_reachable_nodes,
    read_table_rows,
)


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: set[int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in doc_fingerprints}
    components = find_reachable_nodes(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints)
    )

    def get_min_doc_id(component: set[int]) -> int | None:
        return min(
            (
                doc_id
                for doc_id, value in doc_fingerprints
                if value in component and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(components[value]))
        for doc_id, value in doc_fingerprints
    ]


def make_clustered_fingerprints(rng: random.Random, n_clusters: int) -> np.ndarray:
    fingerprints = []
    for _ in range(n_clusters):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(rng.choice([0, 1, 5, 40])):
            flipped_bits = rng.sample(range(64), rng.randint(1, 5))
            fingerprints.append(
                rng.choice(fingerprints[-3:]) ^ sum(1 << bit for bit in flipped_bits)
            )
    return np.unique(np.array(fingerprints, np.uint64))


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize(("size", "band"), [(1, 0), (5, 0), (1000, 0), (1000, 0xFFF0)])
def test_gray_index_search_matches_brute_force(size, band):
    queries = make_clustered_fingerprints(random.Random(1), 100)
    diff_bits = queries[:, None] ^ queries[:size]
    matches = [
        pair
        for batch in GrayIndex(queries[:size], band).search(queries, 4)
        for pair in zip(*batch)
    ]
    assert sorted(matches) == list(
        zip(*np.nonzero((np.bitwise_count(diff_bits) <= 4) & (diff_bits & band == 0)))
    )


@pytest.mark.parametrize(("n_buckets", "n_bands"), [(1, 5), (10**6, 15), (10**9, 35)])
def test_at_least_one_band_matches_at_hamming_distance_four(n_buckets, n_bands):
    masks = build_band_masks(4, n_buckets)
    rng = random.Random(2)
    assert len(masks) == n_bands
    for _ in range(2000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not diff_bits & mask for mask in masks)


def test_splitting_skewed_buckets_preserves_connectivity(spark):
    skewed_fingerprints = np.arange(0, 4096, 11, dtype=np.uint64) << 20
    fingerprints = (
        np.union1d(
            make_clustered_fingerprints(random.Random(3), 40), skewed_fingerprints
        )
        .view(np.int64)
        .tolist()
    )
    nodes_df = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    edges = link_fingerprints(
        nodes_df, len(fingerprints), max_bits=4, bucket_rows=30
    ).collect()
    assert find_reachable_nodes(fingerprints, edges) == find_reachable_nodes(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(4)
    long_text = random_prose(rng, 30_000)
    short_text = random_prose(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} and more",
        long_text.upper(),
        short_text,
        *[f"  {short_text}\n"] * 20,
        "a b c d e",
        "a b c",
    ]
    return [
        *enumerate(texts, -2),
        (40, "twice"),
        (40, "twice"),
        (None, short_text),
        (None, "only without an id"),
    ]


def test_grouping_matches_brute_force_on_edge_cases(spark, odd_rows):
    assert_same_rows(
        group_by_simhash(make_documents_df(spark, odd_rows)),
        brute_force_dedup(odd_rows),
    )


def test_dedup_keeps_one_document_per_group_with_all_columns(spark, odd_rows):
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(odd_rows, brute_force_dedup(odd_rows))
        if doc_id == canonical_id
    }
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, odd_rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in canonical_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_dedup(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(simhash_duplicates(spark, data_dir), expected)
