"""Line-level fuzzy deduplication using a deletion-neighbourhood join.

Two lines within edit distance k become equal after deleting at most k characters from each. Each line emits the hashes
of all such variants, lines are joined on those hashes, and the edit distance is verified on the text (Bocek, Hunt and
Stiller, "Fast similarity search in large dictionaries", 2007). Lines with many words are also joined at the word level,
since replacing one word takes many character edits.

One variant per character would be many times the size of the corpus, so two lossless filters run first. Exact
deduplication keeps the earliest copy of each line, which also handles boilerplate found in a third of all documents.
Segment filtering then skips lines that share no segment with another, since k edits leave one of k + 1 segments intact.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter, or_
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from farelane.functions.hashing import splitmix64_hash
from farelane.llm.arrays import (
    flatten_binary_column,
    counts_to_offsets,
    split_batches_by_bytes,
    chunk_ranges,
    expand_counts,
)
from farelane.llm.frames import repartition_and_sort
from farelane.sources.scratch import materialize

# Identifies a line and defines the line ordering. The text hash distinguishes rows that share an id.
_LINE_KEY = ("doc_id", "text_hash", "line_no")
# Two hashes make collisions negligible even across a trillion lines.
_LINE_HASH = ("hash_a", "hash_b")
_HASH_BASE = 0x9E3779B97F4A7C15
_VARIANTS_PER_BATCH = 1 << 18


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20, min_words: int = 8
) -> DataFrame:
    """Remove the lines found by `repeated_lines` from each document's ``text``.

    All rows and columns are preserved. Null text stays null, and text with every line removed becomes empty.
    """
    return remove_repeated_lines_with_stats(
        docs, max_edits, min_chars, min_words
    ).select("row.*")


def remove_repeated_lines_with_stats(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20, min_words: int = 8
) -> DataFrame:
    """Like `remove_repeated_lines`, but return the updated ``row``, its original ``n_lines`` and ``removed_lines``."""
    lines = _split_lines("row.text")
    removed_line_nos = coalesce("line_nos", array().cast("array<int>"))
    kept_line_nos = array_except(sequence(lit(0), F.size("lines") - 1), "line_nos")
    deduped_text = array_join(
        transform(kept_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    text = when(col("line_nos").isNull(), col("row.text")).otherwise(deduped_text)
    return (
        docs.select(_doc_key(), struct("*").alias("row"))
        .join(
            _collect_line_numbers(
                repeated_lines(docs, max_edits, min_chars, min_words)
            ),
            "doc",
            "left",
        )
        .withColumn("lines", lines)
        .select(
            col("row").withField("text", text).alias("row"),
            coalesce(array_size("lines"), lit(0)).alias("n_lines"),
            sort_array(removed_line_nos).alias("removed_lines"),
        )
    )


def repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20, min_words: int = 8
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and ``line_no`` of each line within ``max_edits`` of an earlier line.

    Lines are split on line feeds, numbered from 0, and ordered by ``doc_id`` (nulls first) and then line number. An
    edit is an insertion, deletion or substitution. Edits are either all character-level, if both lines have at least
    ``min_chars`` characters, or all word-level, if both have at least ``min_words`` words. Words are split on ASCII
    whitespace. Shorter lines can be similar by chance, so they must match exactly. Blank lines are treated as
    formatting and ignored. The earlier line may itself be a duplicate. Long lines are not truncated; a line of n
    characters has about ``n ** max_edits`` variants.

    Rows with the same id and text count as one document, not as duplicates of each other. Null and empty texts produce
    no matches, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(_doc_key(), "text")
    char_keys = _segment_keys(
        partial(substring, "line"), col("n_chars"), min_chars, max_edits
    )
    word_keys = _segment_keys(
        partial(_slice_words, "words", "n_words"), col("n_words"), min_words, max_edits
    )
    # One character edit affects at most one word of the line with fewer words, so the word keys catch it too.
    word_keys_suffice = (col("n_words") > min_words) & lit(max_edits <= 1)
    lines = (
        texts.select(
            "doc.*",
            posexplode(_split_lines(make_valid_utf8("text"))).alias("line_no", "line"),
        )
        .filter(col("line").rlike(r"\S"))
        .withColumns(
            {"n_chars": F.length("line"), "words": _normalize_whitespace("line")}
        )
        .withColumn("n_words", _count_words(col("words")))
        .select(
            *_LINE_KEY,
            xxhash64("line").alias("hash_a"),
            xxhash64("n_chars", "line").alias("hash_b"),
            when(word_keys_suffice, word_keys)
            .otherwise(concat(char_keys, word_keys))
            .alias("segments"),
        )
    )
    lines = materialize(lines, "lines")
    earliest = F.min(struct(*_LINE_KEY, "segments")).alias("first")
    distinct_lines = lines.groupBy(*_LINE_HASH).agg(
        earliest, count("*").alias("copies")
    )
    distinct_lines = materialize(
        distinct_lines.select(*_LINE_HASH, "first.*", "copies"), "first-lines"
    )

    originals = distinct_lines.filter("copies > 1").select(
        *_LINE_HASH, struct(*_LINE_KEY).alias("first")
    )
    exact_dups = (
        lines.join(originals, list(_LINE_HASH))
        .filter(struct(*_LINE_KEY) != col("first"))
        .select(*_LINE_KEY)
    )
    candidates = _with_line_text(_find_segment_candidates(distinct_lines), texts)
    char_dups = _find_char_near_duplicates(
        _find_char_candidates(candidates, char_keys), max_edits
    )
    word_dups = _find_word_near_duplicates(
        candidates.filter(_count_words(_normalize_whitespace("line")) >= min_words),
        max_edits,
    )
    return materialize(
        exact_dups.unionByName(char_dups).unionByName(word_dups).distinct(),
        "repeated-lines",
    )


def deletion_variants(
    lines: pa.Array, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield line indices and hashes for all variants with up to ``max_edits`` characters deleted, in bounded batches.

    Uses a polynomial hash, so each variant is hashed from the line's prefix sums without building the string.
    """
    chars = np.frombuffer(
        flatten_binary_column(lines)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(lines).to_numpy()
    offsets = counts_to_offsets(lengths)
    powers = np.full(lengths.max(initial=0), _HASH_BASE, np.uint64).cumprod()
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(
        splitmix64_hash(chars.astype(np.uint64) + 1)
        * powers[expand_counts(lengths)[1]],
        out=sums[1:],
    )

    def extend(
        line_idx: np.ndarray,
        suffix_start: np.ndarray,
        prefix_hash: np.ndarray,
        deleted: int,
    ) -> Iterator:
        """Yield variants recursively. ``prefix_hash`` covers the characters kept before the unedited suffix."""
        shift_factor = np.uint64(pow(_HASH_BASE, -deleted, 1 << 64))
        yield line_idx, prefix_hash + (
            sums[offsets[line_idx + 1]] - sums[suffix_start]
        ) * shift_factor
        if deleted == max_edits:
            return
        n_positions = offsets[line_idx + 1] - suffix_start
        for start, stop in chunk_ranges(
            counts_to_offsets(n_positions), _VARIANTS_PER_BATCH
        ):
            parent, rel_pos = expand_counts(n_positions[start:stop])
            parent += start
            pos = suffix_start[parent] + rel_pos
            # Deleting any character in a run of identical characters gives the same variant.
            is_new = (rel_pos == 0) | (chars[pos] != chars[pos - 1])
            parent, pos = parent[is_new], pos[is_new]
            next_hash = (
                prefix_hash[parent]
                + (sums[pos] - sums[suffix_start[parent]]) * shift_factor
            )
            yield from extend(line_idx[parent], pos + 1, next_hash, deleted + 1)

    yield from extend(
        np.arange(len(lines)), offsets[:-1], np.zeros(len(lines), np.uint64), 0
    )


def gapped_variants(
    lines: pa.Array, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word-level `deletion_variants` with ``max_edits`` gaps, each replacing a word or inserted between words.

    Gap positions are preserved, so two lines share a variant only if they are within ``max_edits`` word edits.
    """
    words = [line.encode().split() for line in lines.to_pylist()]
    lengths = np.array([len(line_words) for line_words in words], np.int64)
    offsets = counts_to_offsets(lengths)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(word) for line_words in words for word in line_words),
        np.uint64,
    )
    powers = np.full(lengths.max(initial=0), _HASH_BASE, np.uint64).cumprod()
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[expand_counts(lengths)[1]], out=sums[1:])

    def extend(
        line_idx: np.ndarray,
        suffix_start: np.ndarray,
        prefix_hash: np.ndarray,
        gaps: int,
        inserted: int,
    ) -> Iterator:
        """Yield variants recursively. ``prefix_hash`` covers the words kept before the gap-free suffix."""
        shift_factor = np.uint64(pow(_HASH_BASE, inserted, 1 << 64))
        if gaps == max_edits:
            yield line_idx, prefix_hash + (
                sums[offsets[line_idx + 1]] - sums[suffix_start]
            ) * shift_factor
            return
        for deleted in (0, 1):
            n_positions = offsets[line_idx + 1] - suffix_start + 1 - deleted
            for start, stop in chunk_ranges(
                counts_to_offsets(n_positions), _VARIANTS_PER_BATCH
            ):
                parent, rel_pos = expand_counts(n_positions[start:stop])
                parent += start
                pos = suffix_start[parent] + rel_pos
                next_hash = (
                    prefix_hash[parent]
                    + (sums[pos] - sums[suffix_start[parent]]) * shift_factor
                )
                yield from extend(
                    line_idx[parent],
                    pos + deleted,
                    next_hash,
                    gaps + 1,
                    inserted + 1 - deleted,
                )

    yield from extend(
        np.arange(len(lines)), offsets[:-1], np.zeros(len(lines), np.uint64), 0, 0
    )


def within_edit_distance(one: Sequence, other: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, in time linear in the input length."""
    if one == other or not max_edits or abs(len(one) - len(other)) > max_edits:
        return one == other
    pos = len(commonprefix([one, other]))
    return any(
        within_edit_distance(one[pos + i :], other[pos + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _normalize_whitespace(line_col: str) -> Column:
    """Trim and collapse whitespace to single spaces. Slicing a string is much cheaper than slicing a word array."""
    needs_collapse = reduce(
        or_, (col(line_col).contains(sep) for sep in ("  ", *"\t\v\f\r"))
    )
    return trim(
        when(needs_collapse, regexp_replace(line_col, r"\s+", " ")).otherwise(
            col(line_col)
        )
    )


def _count_words(words: Column) -> Column:
    return octet_length(words) - octet_length(replace(words, lit(" "))) + 1


def _slice_words(words: str, n_words: str, start: Column, length: Column) -> Column:
    head = call_function("substring_index", col(words), lit(" "), start - 1 + length)
    prefix = when(start + length > col(n_words), col(words)).otherwise(head)
    return when(start == 1, prefix).otherwise(
        call_function("substring_index", prefix, lit(" "), -length)
    )


def _doc_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("doc")


def _collect_line_numbers(places: DataFrame) -> DataFrame:
    doc = struct("doc_id", "text_hash").alias("doc")
    return places.groupBy(doc).agg(collect_list("line_no").alias("line_nos"))


def _segment_keys(
    slice_fn: Callable[[Column, Column], Column],
    size: Column,
    min_size: int,
    max_edits: int,
) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    Lines with fewer than ``min_size`` characters or words get no keys. The shorter line is split into even segments.
    One of them also occurs in the longer line, shifted from the start by at most the number of segments before it, and
    from the end by at most the number after it (Li et al., "Pass-Join", 2011).
    """
    keys = []
    for length_diff in range(max_edits + 1):
        length = greatest(size - length_diff, lit(0))
        for segment in range(max_edits + 1):
            start, end = (
                floor(length * i / (max_edits + 1)).cast("int")
                for i in (segment, segment + 1)
            )
            for shift in range(-segment, segment + 1):
                if abs(length_diff - shift) <= max_edits - segment:
                    segment_text = slice_fn(
                        greatest(start + shift, lit(0)) + 1, end - start
                    )
                    keys.append(xxhash64(length, lit(segment), segment_text))
    return when(size >= min_size, array_distinct(array(*keys))).otherwise(array())


def _find_segment_candidates(distinct_lines: DataFrame) -> DataFrame:
    keys = distinct_lines.select(*_LINE_KEY, explode("segments").alias("segment"))
    return _filter_shared_keys(keys, "segment").select(*_LINE_KEY).distinct()


def _find_char_candidates(candidates: DataFrame, char_keys: Column) -> DataFrame:
    """Keep lines that share a character segment. Most candidates share only words and need no character variants."""
    keys = candidates.withColumn("n_chars", F.length("line")).select(
        "line_id", explode(char_keys).alias("segment")
    )
    return materialize(
        candidates.join(_filter_shared_keys(keys, "segment"), "line_id", "left_semi"),
        "character-suspects",
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    shared_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key), f"shared-{key}s"
    )
    return df.join(shared_keys, key, "left_semi")


def _with_line_text(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``line`` text for each line key in ``places`` and assign a unique ``line_id``."""
    lines = expr(
        "transform(line_nos, line_no -> struct(line_no as line_no, lines[line_no] as line))"
    )
    line_texts = (
        texts.join(_collect_line_numbers(places), "doc")
        .select(
            "doc",
            "line_nos",
            explode(array(_split_lines(make_valid_utf8("text")))).alias("lines"),
        )
        .select("doc.*", inline(lines))
    )
    return materialize(
        line_texts.withColumn("line_id", monotonically_increasing_id()), "suspect-lines"
    )


def _variants(lines: DataFrame, variant_fn: Callable, max_edits: int) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "line", _VARIANTS_PER_BATCH):
            for line_idx, variant in variant_fn(batch["line"], max_edits):
                yield pa.record_batch(
                    {
                        "variant": variant.view(np.int64),
                        "line_id": batch["line_id"].take(line_idx),
                    }
                )

    return repartition_and_sort(
        lines.select("line_id", "line"), ["line_id"]
    ).mapInArrow(emit, "variant long, line_id long")


def _find_word_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of distinct lines within ``max_edits`` word edits of an earlier line.

    Any number of lines can share a variant, as with templated text. They are all near-duplicates of each other, so each
    is verified only against the earliest, and no task has to hold the whole group in memory.
    """

    @arrow_udf("boolean")
    def is_near_duplicate(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        pairs = zip(left_lines.to_pylist(), right_lines.to_pylist(), strict=True)
        matches = [
            within_edit_distance(a.encode().split(), b.encode().split(), max_edits)
            for a, b in pairs
        ]
        return pa.array(matches, pa.bool_())

    candidates = _filter_shared_keys(
        _variants(lines, gapped_variants, max_edits), "variant"
    ).join(lines.drop("line"), "line_id")
    candidates = materialize(candidates, "word-meetings")
    earliest = candidates.groupBy("variant").agg(
        min_by("line_id", struct(*_LINE_KEY)).alias("first_id")
    )
    pairs = (
        candidates.join(earliest, "variant")
        .filter("line_id != first_id")
        .select("line_id", "first_id")
        .distinct()
    )
    first_lines = lines.selectExpr("line_id as first_id", "line as first_line")
    text_pairs = pairs.join(first_lines, "first_id").join(lines, "line_id")
    return text_pairs.filter(is_near_duplicate("line", "first_line")).select(*_LINE_KEY)


def _find_char_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of distinct lines within ``max_edits`` character edits of an earlier line.

    Lines sharing a variant are at most ``max_edits`` insertions from it, which bounds the group size for any corpus.
    Pairs are never materialized: each line scans the earlier lines in its group and stops at the first match.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        duplicate_ids = []
        for _, group in groupby(rows, itemgetter(0)):
            seen_lines: list[str] = []
            for _, line_id, line in group:
                if any(
                    line != other and within_edit_distance(line, other, max_edits)
                    for other in seen_lines
                ):
                    duplicate_ids.append(line_id)
                seen_lines.append(line)
        yield pa.record_batch({"line_id": pa.array(duplicate_ids, pa.int64())})

    variant_window = Window.partitionBy("variant")
    candidates = (
        _variants(lines, deletion_variants, max_edits)
        .withColumn(
            "is_shared",
            F.min("line_id").over(variant_window)
            != F.max("line_id").over(variant_window),
        )
        .filter("is_shared")
        .join(lines, "line_id")
    )
    sorted_candidates = candidates.repartition("variant").sortWithinPartitions(
        "variant", *_LINE_KEY
    )
    duplicate_ids = sorted_candidates.select("variant", "line_id", "line").mapInArrow(
        verify, "line_id long"
    )
    return lines.join(duplicate_ids, "line_id", "left_semi").select(*_LINE_KEY)
