"""Pipeline from raw documents to training sequences: quality filtering, line and document deduplication, packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory. All stages except the last
preserve their input columns. The first stage drops null and empty texts. See each operator's docstring for how it
handles other edge cases.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from farelane.llm.line_dedup import remove_repeated_lines
from farelane.llm.packing import pack_documents, build_padded_sequences
from farelane.llm.quality import QualityClassifier
from farelane.llm.queries import BYTE_TOKENIZER
from farelane.llm.simhash import drop_near_duplicates
from farelane.llm.subwords import resolve_tokenizer_path
from farelane.session import build_session
from farelane.sources.files import escape_glob
from farelane.sources.scratch import create_scratch_folder, scratch_scope
from farelane.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the source documents and labels, and drop the documents it rejects."""
    classifier = QualityClassifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return classifier.keep_good(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines. A fully duplicated document keeps only its blank lines."""
    return remove_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words left form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into chunks that pack into 1,024-token sequences."""
    return pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{scratch_dir}/{name}"))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn landed documents into padded training sequences."
    )
    parser.add_argument("source", help="folder with the documents and labels tables")
    parser.add_argument("output", help="new path for the sequences")
    options = parser.parse_args()
    build_padded_sequences(
        run(build_session("farelane corpus"), options.source)
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
