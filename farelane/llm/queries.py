"""Named ``(spark, data_dir)`` queries that each run an operator over a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, size

from farelane.llm.embedding_dedup import group_similar_embeddings
from farelane.llm.line_dedup import remove_repeated_lines_with_stats
from farelane.llm.lm_scoring import score_documents
from farelane.llm.merge_dropout import encode_documents
from farelane.llm.neighbours import find_nearest_neighbours
from farelane.llm.packing import pack_documents
from farelane.llm.quality import QualityClassifier
from farelane.llm.sharding import shuffle_into_shards, write_shards
from farelane.llm.simhash import group_by_simhash
from farelane.llm.subwords import resolve_tokenizer_path
from farelane.sources.scratch import create_scratch_folder
from farelane.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def dropout_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents as SentencePiece ids with 10% BPE dropout and report whether they decode to the input text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and duplicate group within its label, at a cosine similarity of at least 0.93."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log-probability under a model trained on 80% of the corpus, with a word-level baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 5)
    scores = score_documents(
        docs, ~held_out, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )
    return scores.select("doc_id", held_out.alias("held_out"), *metric_columns)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its group at a Hamming distance of at most 4."""
    return group_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, target_path: str | None = None
) -> DataFrame:
    """Shuffle the documents, write them to 8 shards balanced by row count, and list each shard's contents."""
    docs = read_table(spark, data_dir, "documents")
    shuffled = shuffle_into_shards(
        docs, ["doc_id", "text"], octet_length("text"), n_shards=8
    )
    stored = write_shards(
        shuffled, target_path or f"{create_scratch_folder(spark, 'shards')}/shards"
    )
    text = coalesce("record.text", lit("")).cast("binary")
    return stored.select(
        "record.doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one character or word of an earlier line, and report the removed lines per document."""
    deduplicated = remove_repeated_lines_with_stats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "row.*", "n_lines", size("removed_lines").alias("n_removed"), "removed_lines"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is divisible by 100, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels of 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    classifier = QualityClassifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.classify(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the id string's CRC32, so other systems can reproduce it. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
