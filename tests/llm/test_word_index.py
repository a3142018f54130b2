from itertools import batched, product

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from farelane.llm import word_index
from farelane.llm.word_index import WordIndex


@pytest.mark.parametrize("slot_bits", [1, 5, 22])
def test_lookup_is_exact_despite_hash_collisions(monkeypatch, slot_bits):
    monkeypatch.setattr(word_index, "_SLOT_BITS", slot_bits)
    # Synthetic words that differ only in their length or their last byte.
    parts = b"", b"\0", b"a", b"\xff"
    words = sorted(
        {
            prefix * n + suffix
            for prefix, suffix in product(parts, repeat=2)
            for n in range(20)
        }
    )
    index, indexed_words = WordIndex(pa.array([], pa.binary())), []
    for batch in [(), *batched(words[1::2] + words[::2], 25)]:
        index.add(pa.array(batch, pa.binary()))
        indexed_words += batch
        expected = [
            indexed_words.index(word) if word in indexed_words else -1 for word in words
        ]
        assert index.places_of(pa.array([b"skipped", *words])[1:]).tolist() == expected
    assert index.words.to_pylist() == indexed_words and not len(
        index.places_of(pa.array([], pa.binary()))
    )


def test_short_words_are_not_rehashed_per_batch(monkeypatch):
    words = pa.array([f"word{n}" for n in range(10_000)])
    original_index_in = pc.index_in
    hashed_words = []
    index = WordIndex(words)
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda values, value_set: hashed_words.extend(value_set)
        or original_index_in(values, value_set),
    )
    assert (
        index.places_of(words).tolist() == list(range(10_000))
        and len(hashed_words) < 100
    )
