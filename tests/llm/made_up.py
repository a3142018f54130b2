"""Synthetic texts and vectors for the tests, including many edge cases."""

import random
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelane.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row record node bucket block shard slot score line line_no lines ids doc key part count rank".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    " Two  spaces and more 　 kinds,\r\nit's 12345 \x00 ÉCOLE école\x0b",
    "中文，没有空格。\U0001f9ea\U0001f9ea ▁mark <s> <|endoftext|> tail ",
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
    [float("-inf"), 1.0],
]


def random_prose(rng: random.Random, n_words: int) -> str:
    syllables = "ka lo mi ren tu sa vel or en is".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [20, 1, 3])[0] for word in words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
            n_partitions
        )
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(data_dir, name), columns=list(columns)
        ).to_pylist()
    ]


def find_reachable_nodes(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to all nodes in its connected component, including itself."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components
