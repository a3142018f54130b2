import random
import zlib
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql.functions import col, octet_length

from farelane.llm.queries import shuffled_shards
from farelane.llm.sharding import fisher_yates_order, shuffle_into_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
)


def shuffle_documents(docs_df, **kwargs):
    return shuffle_into_shards(
        docs_df,
        ["doc_id", "text"],
        octet_length("text"),
        8,
        bucket_bytes=50_000,
        **kwargs,
    )


def assert_shards_balanced_and_contiguous(rows: list) -> None:
    sizes = Counter(row.shard for row in rows)
    assert (
        set(sizes) <= set(range(8))
        and max(sizes.values()) - min(sizes[shard] for shard in range(8)) <= 1
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_fisher_yates_order_matches_sequential_swaps(spark):
    rng = random.Random(1)
    exhaustive_cases = [
        list(picks) for picks in product(*(range(step + 1) for step in range(5)))
    ]
    cases = [
        [0],
        [0] * 70,
        [0, *range(69)],
        *([rng.randint(0, step) for step in range(n)] for n in (2, 63, 64, 1000)),
    ]
    picks_df = spark.createDataFrame(
        [(picks,) for picks in exhaustive_cases + cases], "picks array<long>"
    )
    rows = picks_df.select("picks", fisher_yates_order(col("picks"))).collect()
    for picks, order in rows:
        expected = list(range(len(picks)))
        for step, pick in reversed(list(enumerate(picks))):
            expected[step], expected[pick] = expected[pick], expected[step]
        assert order == expected
    assert len({tuple(order) for _, order in rows if len(order) == 5}) == 120


def test_write_shards_preserves_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (7, "twice"),
        (7, "twice"),
        (8, "long " * 100_000),
    ]
    rows += [(doc_id, "a copy") for doc_id in range(10, 500)]
    written_rows = write_shards(
        shuffle_documents(make_documents_df(spark, rows)), f"{tmp_path}/shards"
    ).collect()
    assert_same_rows(
        [row.record for row in written_rows],
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
    )
    assert_shards_balanced_and_contiguous(written_rows)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    def get_shuffled_ids(n_partitions: int, seed: int) -> list[int]:
        docs_df = make_documents_df(
            spark, [(doc_id, "same") for doc_id in range(2400)], n_partitions
        )
        return [
            row.record.doc_id
            for row in sorted(shuffle_documents(docs_df, seed=seed).collect())
        ]

    baseline = get_shuffled_ids(1, seed=0)
    assert baseline == get_shuffled_ids(5, seed=0) and baseline != get_shuffled_ids(
        1, seed=1
    )
    # Chi-squared test on an 8x8 contingency table of input vs. output position (49 degrees of freedom).
    observed = Counter(
        (doc_id // 300, position // 300) for position, doc_id in enumerate(baseline)
    )
    assert (
        20
        < sum(
            (observed[cell] - 37.5) ** 2 / 37.5 for cell in product(range(8), repeat=2)
        )
        < 90
    )


def test_plan_has_one_repartition_and_no_python_udfs_or_joins(spark, data_dir, capsys):
    shuffle_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "Arrow", "Join")
    )
    assert plan.count("REPARTITION") == 1


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assert_shards_balanced_and_contiguous(
        shuffle_documents(make_documents_df(spark, enumerate("abc"))).collect()
    )
    assert (
        write_shards(
            shuffle_documents(make_documents_df(spark, [])), f"{tmp_path}/shards"
        ).collect()
        == []
    )


def test_query_returns_each_document_once(spark, data_dir):
    rows = shuffled_shards(spark, data_dir).collect()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    assert_shards_balanced_and_contiguous(rows)
