"""N-gram estimates of a subword's within-class probability, given the preceding subword and the preceding pair.

Every subword is a context, as is every sufficiently frequent within-word pair. The counts grow with the corpus, so
they stay in a DataFrame and only those of the most frequent contexts are broadcast. Positions in other contexts are
left *unresolved* and joined to their counts with a shuffle, which gives the same result. The unresolved fraction grows
with the corpus, so each position is shuffled only once for both of its contexts. Values that Spark only passes between
tasks are packed into binary columns, which it copies in bulk, whereas arrays are converted element by element.

With n ids, subword b has context id b, and pair (a, b) has context id (a + 1) * n + b. A *cell* is the n-gram key
context * n + subword id. A *group* is the key context * n + class, and covers that class's cells in the context.
divmod(group, n**2) gives ``before`` (a + 1 for a pair, otherwise 0) and ``single`` (the class's group after b alone).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, log2, size

from farelane.llm.arrays import (
    build_binary_column,
    flatten_binary_column,
    iter_group_chunks,
    iter_group_batches,
)
from farelane.llm.attention import MIN_PAIR_COUNT, Vocabulary
from farelane.llm.frames import share, sum_vectors
from farelane.sources.scratch import materialize

UNRESOLVED_POSITIONS_TYPE = "binary"
_POSITION_DTYPE = np.dtype(
    [("single", np.int64), ("before", np.int32), ("id", np.int32)]
)
# Pseudo-counts given to the prior for each distinct subword observed in a context.
_SMOOTHING_FACTOR = 2
_GROUPS_SCHEMA = (
    "single long, before int, ids array<int>, counts array<long>, expected array<double>, "
    "n_seen long, doubt int, sightings long"
)
_LOOKUP_SCHEMA = "bucket long, places binary, row_ids binary, lot long"
_CELLS_AT_ONCE = 1 << 20
# Buffering this many raw occurrences takes about as much memory as aggregating one counted cell.
_OCCURRENCES_PER_CELL = 3
_MIN_BUCKETS = 512
_CELLS_IN_A_BUCKET = 1 << 19
_PLACES_AT_ONCE = 1 << 18
_ID_BITS = 31
_PRIME = 1_000_003
_SLOT_BITS = 21
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Parallel arrays of cell keys and their counts.
_CellCounts = tuple[np.ndarray, np.ndarray]


def count_contexts(
    subwords_df: DataFrame, decode_batches: Callable, vocabulary: Vocabulary
) -> DataFrame:
    """Return one row per ``group`` with its ``ids`` and ``counts``. ``decode_batches`` yields (ids, offsets) tuples.

    Each task pre-aggregates a bounded number of cells at a time and emits one row per context bucket. These rows are
    sorted and merged as a stream, so no stage holds the full table of cells. Groups of single-subword contexts also
    store the prior within-class probabilities of their ids in ``expected``.
    """
    vocab_bc = share(subwords_df.sparkSession, vocabulary)
    n = vocabulary.end_id + 1
    n_buckets = max(math.ceil(vocabulary.n_sightings / _CELLS_AT_ONCE), _MIN_BUCKETS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for ids, offsets in decode_batches(batches):
            buffer.append(_cells(ids, offsets, vocab_bc.value))
            if sum(map(len, buffer)) >= _OCCURRENCES_PER_CELL * _CELLS_AT_ONCE:
                partial_counts, buffer = _count_cells(buffer), []
                yield _bucket_counts(*partial_counts, n, n_buckets)
        if buffer:
            yield _bucket_counts(*_count_cells(buffer), n, n_buckets)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in iter_group_chunks(batches, ["bucket"]):
            total = np.empty(0, np.int64), np.empty(0, np.int64)
            for chunk in chunks:
                total = _merge_counts(
                    [
                        total,
                        tuple(
                            _unpack_column(chunk[name])[0]
                            for name in ("cells", "counts")
                        ),
                    ]
                )
            yield _group_counts(*total, vocab_bc.value)

    partial_counts_df = subwords_df.mapInArrow(
        count_partition, "bucket long, cells binary, counts binary"
    )
    sorted_df = partial_counts_df.repartition("bucket").sortWithinPartitions("bucket")
    groups_df = materialize(
        sorted_df.mapInArrow(merge_partition, _GROUPS_SCHEMA), "context-counts"
    )
    return groups_df.withColumn(
        "group", F.col("before").cast("long") * n**2 + F.col("single")
    )


def get_pair_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Derive the result of `Vocabulary.count_pairs` from the context counts, without rescanning the texts."""
    vocab_bc = share(counts.sparkSession, vocabulary)
    n = vocabulary.end_id + 1

    def sum_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            prev_ids = (
                batch["single"].take(batch["ids"].value_parent_indices()).to_numpy()
                // n
            )
            yield vocab_bc.value.add_up_pairs(
                prev_ids,
                *(batch[col].flatten().to_numpy() for col in ("ids", "counts")),
            )

    return sum_vectors(
        counts.where("before = 0").select("single", "ids", "counts"),
        sum_pair_counts,
        vocabulary.n_rows**2,
    )


@dataclass(frozen=True)
class FrequentContexts:
    """Broadcast lookup table for the most frequent contexts.

    A within-class probability is the prior times its group's backoff weight (``keeps``), plus its cell's discounted
    relative frequency (``gains``).
    """

    vocabulary: Vocabulary
    contexts: np.ndarray
    groups: np.ndarray
    keeps: np.ndarray
    cells: np.ndarray
    counts: np.ndarray
    gains: np.ndarray
    are_all: bool

    def look_up(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's natural log-probability adjustment and its unresolved positions.

        Unresolved positions are excluded from the adjustment and packed as `UNRESOLVED_POSITIONS_TYPE`.
        """
        cells = _cells(ids, offsets, self.vocabulary)
        cached = self._ready.take(_hash_slots(cells))
        log_ratios = cached["log"]
        misses = np.flatnonzero(cached["cell"] != cells)
        is_unresolved = self._are_open(cells[misses])
        unresolved = misses[is_unresolved]
        misses = misses[~is_unresolved]
        misses = misses[np.argsort(cells[misses])]
        log_ratios[unresolved], log_ratios[misses] = 0, self._search(cells[misses])

        bounds = offsets + np.arange(len(offsets))
        unresolved_positions = build_binary_column(
            self._places(cells[unresolved]), np.searchsorted(unresolved, bounds)
        )
        return np.add.reduceat(log_ratios, bounds[:-1]), unresolved_positions

    @cached_property
    def _ready(self) -> np.ndarray:
        """Direct-mapped cache of each slot's most frequent cell and its adjustment. Hits skip the binary search."""
        slots = _hash_slots(self.cells)
        max_counts = np.zeros(1 << _SLOT_BITS, self.counts.dtype)
        np.maximum.at(max_counts, slots, self.counts)
        top_cells = self.cells[self.counts == max_counts.take(slots)]
        cache = np.array((-1, 0), [("cell", np.int64), ("log", np.float64)]).repeat(
            1 << _SLOT_BITS
        )
        for cells in np.array_split(top_cells, len(top_cells) // _PLACES_AT_ONCE + 1):
            cache.put(
                _hash_slots(cells),
                np.rec.fromarrays([cells, self._search(cells)], dtype=cache.dtype),
            )
        return cache

    @cached_property
    def _known_contexts(self) -> pd.Index:
        return _build_hash_index(self.contexts)

    def _are_open(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask of the cells that the broadcast counts cannot resolve.

        Checking the longest context is enough: a subword is at least as frequent as any pair ending in it, so it is
        broadcast whenever such a pair is.
        """
        return (
            _lookup_indices(cells // (self.vocabulary.end_id + 1), self._known_contexts)
            < 0
        ) & (not self.are_all)

    def _places(self, cells: np.ndarray) -> np.ndarray:
        n = self.vocabulary.end_id + 1
        records = np.empty(len(cells), _POSITION_DTYPE)
        before, prev_ids, ids = _decode_cells(cells, n)
        records["single"], records["before"], records["id"] = (
            prev_ids * n + self.vocabulary.classes[ids],
            before,
            ids,
        )
        return records

    def _search(self, cells: np.ndarray) -> np.ndarray:
        """Return each cell's log-probability adjustment. Expects sorted cells, none of them unresolved."""
        n = self.vocabulary.end_id + 1
        before, prev_ids, ids = _decode_cells(cells, n)
        classes = self.vocabulary.classes[ids]
        priors = self.vocabulary.shares[ids]
        # Both passes look up their cells in sorted order; the speedup outweighs the cost of sorting.
        probs = priors.copy()
        bigram_order = np.argsort(prev_ids * n + ids)
        for contexts, idx in (
            (prev_ids, bigram_order),
            (before * n + prev_ids, np.flatnonzero(before)),
        ):
            base_keys = contexts[idx] * n
            backoff_probs = probs[idx] * _lookup_values(
                base_keys + classes[idx], self.groups, self.keeps, 1
            )
            probs[idx] = backoff_probs + _lookup_values(
                base_keys + ids[idx], self.cells, self.gains, 0
            )
        return np.log(probs / priors)


def select_frequent_contexts(
    counts: DataFrame, vocabulary: Vocabulary, max_cells: int
) -> FrequentContexts:
    """Collect the most frequent whole contexts, up to ``max_cells`` cells. A histogram sets the frequency cutoff."""
    magnitude = floor(8 * log2("sightings")).alias("magnitude")
    n = vocabulary.end_id + 1
    cutoff, n_cells = math.inf, 0
    for row in sorted(
        counts.groupBy(magnitude).agg(F.sum(size("ids")).alias("n_cells")).collect(),
        reverse=True,
    ):
        n_cells += row.n_cells
        cutoff = row.magnitude if n_cells <= max_cells else cutoff
    selected = (
        counts.where(magnitude >= cutoff)
        .select("group", "ids", "counts", "n_seen", "doubt")
        .toArrow()
    )
    selected = selected.sort_by("group")
    groups, n_seen, pseudo_counts = (
        selected[name].to_numpy() for name in ("group", "n_seen", "doubt")
    )
    id_lists, count_lists = (
        selected[name].combine_chunks() for name in ("ids", "counts")
    )
    parent_idx = id_lists.value_parent_indices().to_numpy()
    cells = (groups // n * n)[parent_idx] + id_lists.flatten().to_numpy()
    freqs = count_lists.flatten().to_numpy()
    order = np.argsort(cells)
    cell_arrays = (
        cells[order],
        freqs.astype(np.float32)[order],
        (freqs / (n_seen + pseudo_counts)[parent_idx])[order],
    )
    contexts = np.unique(groups // n)
    backoff_weights = pseudo_counts / (n_seen + pseudo_counts)
    return FrequentContexts(
        vocabulary,
        contexts,
        groups,
        backoff_weights,
        *cell_arrays,
        n_cells <= max_cells,
    )


def join_context_log_probs(texts_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the natural log-probability adjustment for the unresolved positions (``open_places``) of each ``row_id``.

    Counts and positions are co-partitioned into buckets of ``single``, whose number scales with the counts table. Each
    task holds one bucket's counts in memory and streams its positions. Positions are sent in chunks of whole texts,
    keyed by ``lot``, and results are aggregated per chunk. Texts with no unresolved positions are omitted.
    """
    n_cells = counts.agg(F.sum(size("ids"))).first()[0] or 0
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(n_cells / _CELLS_IN_A_BUCKET), n_partitions)

    def bucket_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for positions, row_ids in _iter_position_chunks(batches):
            rows = _pack_by_bucket(
                positions["single"], n_buckets, places=positions, row_ids=row_ids
            )
            yield rows.append_column("lot", pa.repeat(row_ids[0], len(rows)))

    lookups_df = texts_df.select("row_id", "open_places").mapInArrow(
        bucket_positions, _LOOKUP_SCHEMA
    )
    groups_df = counts.drop("group", "sightings").withColumn(
        "bucket", _bucket_id(F.col("single"), n_buckets)
    )
    return (
        groups_df.withColumns(_empty_array_placeholders(lookups_df))
        .unionByName(
            lookups_df.withColumns(_empty_array_placeholders(groups_df)),
            allowMissingColumns=True,
        )
        .repartitionById(n_buckets, F.col("bucket").cast("int"))
        .sortWithinPartitions(
            2 * F.col("bucket") + F.col("lot").isNotNull().cast("int")
        )
        .mapInArrow(_process_lookups, "lot long, row_ids binary, logs binary")
        .repartition("lot")
        .sortWithinPartitions("lot")
        .mapInArrow(_sum_lookup_results, "row_id long, log_shares double")
    )


class _ContextBucket:
    """Lookup table for a bucket's ``single`` groups and their pair groups. Probabilities are relative to the prior."""

    def __init__(self, groups: pa.RecordBatch):
        single, before, n_seen, pseudo_counts = (
            groups[c].to_numpy() for c in ("single", "before", "n_seen", "doubt")
        )
        ids, counts, priors = (
            groups[c].flatten().to_numpy() for c in ("ids", "counts", "expected")
        )
        parent_idx = groups["ids"].value_parent_indices().to_numpy()
        self._singles = _build_hash_index(single[before == 0])
        self._groups = _build_hash_index(
            _pack_key(_lookup_indices(single, self._singles), before)
        )
        self._cells = _build_hash_index(_pack_key(parent_idx, ids))

        # Each array ends with a sentinel entry, which serves as the default for lookup misses (index -1).
        self._group_of_single = np.append(np.flatnonzero(before == 0), -1)
        self._keeps = np.append(pseudo_counts / (n_seen + pseudo_counts), 1)
        self._gains = np.append(counts / (n_seen + pseudo_counts)[parent_idx], 0)
        self._expected = np.ones(len(ids) + 1)
        self._expected[np.flatnonzero(before[parent_idx] == 0)] = priors

    def log_shares(
        self, single: np.ndarray, before: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability adjustment for each position.

        An id never seen after the single subword has no count after the pair either, so its prior is irrelevant.
        """
        single_idx = _lookup_indices(single, self._singles)
        group_idx = self._group_of_single[single_idx]
        cell_idx = _lookup_indices(_pack_key(group_idx, ids), self._cells)
        priors = self._expected[cell_idx]
        pair_idx = np.flatnonzero(before)
        ratios = self._keeps[group_idx] + self._gains[cell_idx] / priors
        group_idx = _lookup_indices(
            _pack_key(single_idx[pair_idx], before[pair_idx]), self._groups
        )
        cell_idx = _lookup_indices(_pack_key(group_idx, ids[pair_idx]), self._cells)
        ratios[pair_idx] = (
            ratios[pair_idx] * self._keeps[group_idx]
            + self._gains[cell_idx] / priors[pair_idx]
        )
        return np.log(ratios)


def _iter_position_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of unresolved positions with the ``row_id`` of each. A text is never split across chunks."""
    buffer, n_buffered = [], 0
    for batch in batches:
        positions, offsets = _unpack_column(batch["open_places"], _POSITION_DTYPE)
        buffer.append((positions, batch["row_id"].to_numpy().repeat(np.diff(offsets))))
        n_buffered += len(positions)
        if n_buffered >= _PLACES_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _process_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve lookups and yield per-text sums for each ``lot``. A bucket's count rows must precede its lookup rows."""
    for chunks in iter_group_chunks(batches, ["bucket"]):
        groups, bucket = [], None
        for chunk in chunks:
            n_groups = chunk["lot"].null_count
            if bucket is None:
                groups.append(chunk.slice(0, n_groups))
            if n_groups < len(chunk):
                groups, bucket = [], bucket or _ContextBucket(pa.concat_batches(groups))
                yield _sum_log_probs_by_text(chunk.slice(n_groups), bucket)


def _sum_log_probs_by_text(
    lookups: pa.RecordBatch, bucket: _ContextBucket
) -> pa.RecordBatch:
    (positions, offsets), row_ids = (
        _unpack_column(lookups["places"], _POSITION_DTYPE),
        _unpack_column(lookups["row_ids"])[0],
    )
    starts = _run_starts(row_ids)
    log_ratios = bucket.log_shares(*(positions[name] for name in _POSITION_DTYPE.names))
    sums = {"row_ids": row_ids[starts], "logs": np.add.reduceat(log_ratios, starts)}
    return pa.record_batch(
        {"lot": lookups["lot"]}
        | _pack_columns(np.searchsorted(starts, offsets[:-1]), **sums)
    )


def _sum_lookup_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for results in iter_group_batches(batches, ["lot"]):
        text_idx, row_ids = pd.factorize(_unpack_column(results["row_ids"])[0])
        sums = np.bincount(text_idx, _unpack_column(results["logs"], np.float64)[0])
        yield pa.record_batch({"row_id": row_ids, "log_shares": sums})


def _empty_array_placeholders(df: DataFrame) -> dict[str, Column]:
    """Return an empty array for each array column. Empty arrays transfer to Python much faster than null arrays."""
    return {
        field.name: array().cast(field.dataType)
        for field in df.schema
        if field.dataType.typeName() == "array"
    }


def _bucket_id[Numbers: (Column, np.ndarray)](
    single: Numbers, n_buckets: int
) -> Numbers:
    """Map keys to buckets. The prime modulus avoids skew when ``n_buckets`` shares a factor with the number of ids."""
    return single % _PRIME % n_buckets


def _pack_key(number: np.ndarray, ids: np.ndarray | int) -> np.ndarray:
    return (number << _ID_BITS) + ids


def _cells(ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return the cell key of each subword and end-of-text token in its longest context. Contexts never span texts."""
    n = vocabulary.end_id + 1
    padded = np.insert(ids, np.append(0, offsets), n - 1)
    cells = np.add(padded[:-2], 1, dtype=np.int64)
    cells *= vocabulary.continues_word.take(padded[1:-1])
    for next_ids in (padded[1:-1], padded[2:]):
        cells *= n
        cells += next_ids
    return cells


def _decode_cells(
    cells: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split cell keys into (``before``, previous id, target id). Avoids modulo, which is slower than NumPy division."""
    contexts = cells // n
    before = contexts // n
    return before, contexts - before * n, cells - contexts * n


def _hash_slots(cells: np.ndarray) -> np.ndarray:
    return (cells.view(np.uint64) * _GOLDEN_RATIO >> (64 - _SLOT_BITS)).view(np.int64)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def _count_cells(sightings: Sequence[np.ndarray]) -> _CellCounts:
    cells = np.concatenate(sightings)
    cells.sort()
    starts = _run_starts(cells)
    return cells[starts], np.diff(starts, append=len(cells))


def _merge_counts(
    partial_counts: Sequence[_CellCounts], sort_kind: str = "stable"
) -> _CellCounts:
    """Sum partial counts by cell and return them in key order. The stable sort is fastest for presorted inputs."""
    cells, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(cells, kind=sort_kind)
    cells = cells[order]
    starts = _run_starts(cells)
    return cells[starts], np.add.reduceat(counts[order], starts)


def _bucket_counts(
    cells: np.ndarray, counts: np.ndarray, n: int, n_buckets: int
) -> pa.RecordBatch:
    """Pack counts into one row per context bucket. Counts after a pair also roll up to the pair's second subword."""
    pairs_start = np.searchsorted(cells, n**2)
    bigrams = _merge_counts([(cells % n**2, counts)], "quicksort")
    cells = np.append(bigrams[0], cells[pairs_start:])
    counts = np.append(bigrams[1], counts[pairs_start:])
    return _pack_by_bucket(cells // n, n_buckets, cells=cells, counts=counts)


def _pack_by_bucket(
    keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per ``bucket`` of keys, with each column's values packed as binary in their original order."""
    buckets = _bucket_id(keys, n_buckets)
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = _run_starts(buckets.take(order))
    packed = _pack_columns(
        starts, **{name: values.take(order) for name, values in columns.items()}
    )
    return pa.record_batch({"bucket": buckets[order[starts]]} | packed)


def _group_counts(
    cells: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary
) -> pa.RecordBatch:
    """Build one row per group from the counts of complete contexts, dropping pair contexts below `MIN_PAIR_COUNT`."""
    n = vocabulary.end_id + 1
    contexts, ids = np.divmod(cells, n)
    starts = _run_starts(contexts)
    context_totals = np.add.reduceat(counts, starts).repeat(
        np.diff(starts, append=len(cells))
    )
    groups = contexts * n + vocabulary.classes[ids]
    selected_idx = np.flatnonzero((contexts < n) | (context_totals >= MIN_PAIR_COUNT))
    selected_idx = selected_idx[np.argsort(groups[selected_idx], kind="stable")]
    starts = _run_starts(groups[selected_idx])
    ids = ids[selected_idx].astype(np.int32)
    counts = counts[selected_idx]
    (before, single), pairs_start = np.divmod(
        groups[selected_idx[starts]], n**2
    ), np.searchsorted(contexts, n)
    return pa.record_batch(
        {
            "single": single,
            "before": before.astype(np.int32),
            **_to_list_columns(starts, ids=ids, counts=counts),
            **_to_list_columns(
                np.minimum(starts, pairs_start),
                expected=vocabulary.shares[ids[:pairs_start]],
            ),
            "n_seen": np.add.reduceat(counts, starts),
            "doubt": _SMOOTHING_FACTOR
            * (np.diff(starts, append=len(selected_idx)).astype(np.int32) + 1),
            "sightings": context_totals[selected_idx[starts]],
        }
    )


def _to_list_columns(
    starts: np.ndarray, **columns: np.ndarray | pa.Array
) -> dict[str, pa.Array]:
    return {
        name: pa.ListArray.from_arrays(np.append(starts, len(values)), values)
        for name, values in columns.items()
    }


def _pack_columns(starts: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: build_binary_column(values, np.append(starts, len(values)))
        for name, values in columns.items()
    }


def _unpack_column(
    column: pa.Array, dtype: np.dtype | type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a packed binary column and the offset of each row."""
    data, offsets = flatten_binary_column(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _build_hash_index(keys: np.ndarray) -> pd.Index:
    """Build a hash index of unique keys. The odd multiplier spreads them evenly and preserves uniqueness."""
    return pd.Index(keys.view(np.uint64) * _GOLDEN_RATIO)


def _lookup_indices(wanted: np.ndarray, index: pd.Index) -> np.ndarray:
    """Return each key's position in an index built by `_build_hash_index`, or -1 if it is missing."""
    return index.get_indexer(_build_hash_index(wanted))


def _lookup_values(
    wanted: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray, default: int
) -> np.ndarray:
    if not len(sorted_keys):
        return np.full(len(wanted), default)
    idx = np.searchsorted(sorted_keys[:-1], wanted)
    return np.where(sorted_keys[idx] == wanted, values[idx], default)
