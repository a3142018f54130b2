import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farelane.sources.tables import table_path
from tests.llm.made_up import make_documents_df, random_prose

BANNER = "this banner is made up for the test"


def write_input_tables(spark, input_dir, rows: list[tuple], labels: list[tuple]) -> str:
    make_documents_df(spark, rows).write.parquet(
        table_path(str(input_dir), "documents")
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        table_path(str(input_dir), "labels")
    )
    return str(input_dir)


def decode_packed_texts(
    spark, input_dir: str, tokenizer_path: str
) -> dict[int | None, str]:
    token_ids_by_doc: dict[int | None, list[int]] = {}
    for chunk in (
        corpus_pipeline.run(spark, input_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_packed_sequences_reflect_every_stage(spark, tmp_path, byte_tokenizer):
    rng = random.Random(1)
    clean_texts = {doc_id: random_prose(rng, 150) for doc_id in range(10, 40)} | {
        40: random_prose(rng, 20_000),
        None: random_prose(rng, 150),
    }
    low_quality_rows = [
        (doc_id, random_prose(rng, 150).upper().replace(" ", "!! "))
        for doc_id in range(100, 130)
    ]
    rows = [
        (doc_id, f"{BANNER}\n{text}" if doc_id in (11, 12) else text)
        for doc_id, text in clean_texts.items()
    ]
    # Add a duplicate row, null and empty texts, two exact duplicates, and a near-duplicate that line dedup misses.
    rows += [
        rows[5],
        (1, None),
        (2, ""),
        (50, clean_texts[10]),
        (51, clean_texts[10]),
        (52, f"{clean_texts[40]} ka lo"),
        *low_quality_rows,
    ]
    labels = [(doc_id, 1) for doc_id in range(20, 41)] + [
        (doc_id, 0) for doc_id in range(110, 130)
    ]

    texts = decode_packed_texts(
        spark, write_input_tables(spark, tmp_path, rows, labels), byte_tokenizer
    )
    assert texts == clean_texts | {11: f"{BANNER}\n{clean_texts[11]}", 50: ""}


def test_removes_all_text_from_duplicate_documents_with_short_lines(
    spark, tmp_path, byte_tokenizer
):
    rng = random.Random(2)
    separators = ["\n", "\n", "\n\n", "\n \t\n"]
    originals = {
        n: sep.join([random_prose(rng, 80), f"Page {n}.", random_prose(rng, 80)])
        for n, sep in enumerate(separators)
    }
    rows = [
        *originals.items(),
        *((10 + doc_id, text) for doc_id, text in originals.items()),
    ]
    texts = decode_packed_texts(
        spark, write_input_tables(spark, tmp_path, rows, [(0, 1)]), byte_tokenizer
    )
    assert {doc_id: text for doc_id, text in texts.items() if text} == originals


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, tmp_path, name, stage):
    docs_df = make_documents_df(spark, [])
    result_df = stage(spark, docs_df, write_input_tables(spark, tmp_path, [], []))
    assert result_df.collect() == [] and (
        name == "packing" or result_df.dtypes == docs_df.dtypes
    )
