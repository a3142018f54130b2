import random
from collections import defaultdict
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm import line_dedup
from farelane.llm.line_dedup import (
    deletion_variants,
    gapped_variants,
    remove_repeated_lines,
    repeated_lines,
    within_edit_distance,
)
from farelane.llm.queries import deduplicated_lines
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_prose,
    read_table_rows,
)

SHORT = st.text("abé", max_size=7)


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randrange(len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "\U0001f9ea"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@given(SHORT, SHORT, st.integers(0, 3))
def test_within_edit_distance_matches_levenshtein(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@settings(deadline=None)
@given(st.lists(SHORT, min_size=1, max_size=4), st.integers(0, 2))
def test_deletion_variant_hashes_match_materialized_variants(lines, max_edits):
    def hash_variants(texts: list[str], n_deleted: int) -> list[tuple]:
        return [
            pair
            for batch in deletion_variants(pa.array(texts), n_deleted)
            for pair in zip(*batch)
        ]

    line_indices, variants = zip(
        *(
            (line_idx, "".join(remaining_chars))
            for line_idx, line in enumerate(lines)
            for n_deleted in range(min(max_edits, len(line)) + 1)
            for remaining_chars in combinations(line, len(line) - n_deleted)
        )
    )
    assert set(hash_variants(lines, max_edits)) == {
        (line_indices[i], value) for i, value in hash_variants(list(variants), 0)
    }


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_similarity_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [random_prose(rng, rng.randint(2, 4)) + " stem" for _ in range(25)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3))
        for _ in range(200)
    ]
    expected = [
        divmod(line_idx, 5)
        for line_idx, line in enumerate(lines)
        if line in lines[:line_idx]
        or any(
            min(len(line), len(other)) >= 12 and levenshtein(line, other) <= max_edits
            for other in lines[:line_idx]
        )
    ]
    rows = [
        (doc_id, "\n".join(lines[5 * doc_id : 5 * doc_id + 5]))
        for doc_id in rng.sample(range(40), 40)
    ]
    assert_same_rows(
        repeated_lines(make_documents_df(spark, rows), max_edits, min_chars=12).drop(
            "text_hash"
        ),
        expected,
    )


@settings(deadline=None)
@given(SHORT, SHORT, st.integers(0, 3))
def test_lines_share_gapped_variant_iff_within_word_edit_distance(
    left, right, max_edits
):
    variants = [set(), set()]
    for batch in gapped_variants(
        pa.array([" ".join(left), "\t".join(right)]), max_edits
    ):
        for line_idx, variant in zip(*batch):
            variants[line_idx].add(variant)
    assert bool(variants[0] & variants[1]) == (levenshtein(left, right) <= max_edits)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_word_level_near_duplicates_match_brute_force(spark, max_edits):
    def is_near_duplicate(left: str, right: str) -> bool:
        comparisons = ((left, right, 20), (left.split(), right.split(), 8))
        return left == right or any(
            min(len(a), len(b)) >= n and within_edit_distance(a, b, max_edits)
            for a, b, n in comparisons
        )

    rng, lines = random.Random(max_edits), []
    base_lines = [random_prose(rng, rng.randint(6, 12)).split() for _ in range(25)]
    for _ in range(200):
        words = list(rng.choice(base_lines))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randrange(2)] = random_prose(
                rng, rng.randrange(2)
            ).split()
        lines.append(" ".join(words))
    expected = [
        divmod(n, 5)
        for n, line in enumerate(lines)
        if any(is_near_duplicate(line, other) for other in lines[:n])
    ]
    rows = [
        (doc_id, "\n".join(lines[5 * doc_id : 5 * doc_id + 5]))
        for doc_id in rng.sample(range(40), 40)
    ]
    assert_same_rows(
        repeated_lines(make_documents_df(spark, rows), max_edits).drop("text_hash"),
        expected,
    )


def test_splitting_or_joining_words_counts_as_one_edit_at_any_position(spark):
    rng, rows = random.Random(4), []
    for n_words, inserted, n_deleted in product(
        range(7, 11), ["", " ", "\t", "é"], (0, 1)
    ):
        for pos in range(5 * n_words):
            line = " ".join(rng.randbytes(2).hex() for _ in range(n_words))
            rows.append(
                (len(rows), f"{line}\n{line[:pos]}{inserted}{line[pos + n_deleted :]}")
            )
    assert_same_rows(
        repeated_lines(make_documents_df(spark, rows)).drop("text_hash"),
        [(doc_id, 1) for doc_id, _ in rows],
    )


def test_skips_character_variants_for_word_only_matches(spark, monkeypatch):
    doc_ids_by_variant_fn = {}

    def spy_variants(lines, variant_fn, max_edits, original=line_dedup._variants):
        doc_ids_by_variant_fn[variant_fn] = sorted(
            row.doc_id for row in lines.collect()
        )
        return original(lines, variant_fn, max_edits)

    monkeypatch.setattr(line_dedup, "_variants", spy_variants)
    lines = [
        f"one two three four five six seven eight {'o' * length}"
        for length in (3, 6, 9, 12)
    ]
    docs = make_documents_df(
        spark, [*enumerate([*lines, lines[0].replace("seven eight", "seveneight")])]
    )
    assert sorted(row.doc_id for row in repeated_lines(docs).collect()) == [1, 2, 3, 4]
    assert doc_ids_by_variant_fn == {
        gapped_variants: [0, 1, 2, 3, 4],
        deletion_variants: [0, 4],
    }


def test_keeps_only_first_occurrence_of_templated_line(spark):
    rows = [
        (n or None, f"this page was last seen by {n}-{n}-{n} some days ago")
        for n in range(3000)
    ]
    assert_same_rows(
        repeated_lines(make_documents_df(spark, rows)).drop("text_hash"),
        [(n, 0) for n in range(1, 3000)],
    )


def test_removes_only_duplicate_lines_and_preserves_columns_for_edge_cases(spark):
    banner = "all rights are reserved by nobody"
    long_line = random_prose(random.Random(3), 20_000)
    cases = [
        *((doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None, f"{banner}\nhi", f"{banner}\nhi"),
        (10, f"hi\n\n{banner}!\nhi\n", "\n"),
        (11, f"{long_line}\n{long_line}", long_line),
        (12, f"{long_line[:999]}é{long_line[1000:]}", ""),
        # Transposing two characters gives a line that shares a variant with the banner but has edit distance 2.
        *[(13, f"lal{banner[3:]}", f"lal{banner[3:]}")] * 2,
        *((doc_id, f"{doc_id}\n{banner}", str(doc_id)) for doc_id in range(100, 400)),
    ]
    docs = make_documents_df(spark, [(doc_id, before) for doc_id, before, _ in cases])
    assert_same_rows(
        remove_repeated_lines(docs),
        [(doc_id, after, *CONFLICTING_COLUMNS) for doc_id, _, after in cases],
    )


def test_deduplicates_short_lines_by_exact_match_and_keeps_blank_lines(spark):
    cases = [
        (1, "Read more.\n\n \t\nx\nRead more.", "Read more.\n\n \t\nx"),
        (2, "Read more!\n\n \t\nRead more.\ny\nx", "Read more!\n\n \t\ny"),
        (3, "Read more.", ""),
    ]
    docs = make_documents_df(spark, [(doc_id, before) for doc_id, before, _ in cases])
    assert_same_rows(
        remove_repeated_lines(docs),
        [(doc_id, after, *CONFLICTING_COLUMNS) for doc_id, _, after in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_sequential_reference(spark, data_dir):
    # One edit can't change both the first and last 10 characters of a 20+ character line (or 4 words of an 8+ word line).
    affix_index = defaultdict(set)
    seen_lines = set()
    expected = []
    for doc_id, text in sorted(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    ):
        lines, removed = text.split("\n"), []
        for line_idx, line in enumerate(lines):
            words = tuple(line.encode().split())
            is_duplicate = bool(words) and line in seen_lines
            seen_lines.add(line)
            for tokens, affix_len in ((line, 10), (words, 4)):
                if len(tokens) >= 2 * affix_len:
                    same_prefix, same_suffix = (
                        affix_index[tokens[:affix_len]],
                        affix_index[tokens[-affix_len:]],
                    )
                    is_duplicate |= any(
                        within_edit_distance(tokens, other, 1)
                        for other in same_prefix | same_suffix
                    )
                    same_prefix.add(tokens)
                    same_suffix.add(tokens)
            removed += [line_idx] * is_duplicate
        deduplicated_text = "\n".join(
            line for line_idx, line in enumerate(lines) if line_idx not in removed
        )
        expected.append((doc_id, deduplicated_text, len(lines), len(removed), removed))
    assert_same_rows(deduplicated_lines(spark, data_dir), expected)
