"""Detect benchmark contamination in documents much longer than the benchmark items.

MinHash estimates Jaccard similarity, which approaches zero when set sizes differ greatly. Items
are therefore partitioned by size, and each partition is compared with overlapping document windows
of twice its upper size bound. Within a partition, containment implies a minimum Jaccard similarity
with some window, which determines the signature length (after Zhu et al., "LSH Ensemble", 2016).
An item that shares any MinHash value with a window is verified exactly against the whole document.

Items and signatures stay in DataFrames, and the corpus is scanned once regardless of their size.
Only a bounded-size Bloom filter is sent to the tasks, to prune nearly all windows before the join.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import (
    ALPHANUMERIC,
    Lists,
    Words,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    shingles,
)
from riskweave.llm.corpus import (
    Columns,
    doc_id,
    map_partitions,
    version,
    sanitised_text,
    drop_rejected,
)
from riskweave.operators.skew import split_join
from riskweave.sources.scratch import materialize

MAX_MISS_PROBABILITY = 1e-6
# 32 MiB, enough for about 200,000 items. More items only let more false positives reach the join.
MAX_FILTER_BITS = 1 << 28

_MIN_BLOCK_SIZE = 16
_BITS_PER_KEY = 64
_PROBES = 4
_LOW_32_MASK = (1 << 32) - 1


class MatchConfig(NamedTuple):
    """Criteria for matching a benchmark item to a document. See ``find_leaks``."""

    width: int = 5
    threshold: float = 0.8
    min_words: int = 4


DEFAULT_MATCH_CONFIG = MatchConfig()


class _KeyFilter(NamedTuple):
    """A Bloom filter stored as an array of 64-bit ``words`` whose length is a power of two."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int, max_bits: int) -> "_KeyFilter":
        """Build a filter from the ``key`` column, collecting only the bit array to the driver."""
        num_bits = max(
            1 << (min(_BITS_PER_KEY * num_keys, max_bits) - 1).bit_length(), 64
        )
        h1 = F.shiftright("key", 32)
        h2 = F.col("key").bitwiseAND(_LOW_32_MASK)
        slots = ((h1 + n * h2).bitwiseAND(num_bits - 1) for n in range(_PROBES))
        nonzero_words = (
            keys.select(F.explode(F.array(*slots)).alias("slot"))
            .groupBy(F.expr("slot DIV 64 AS word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be in the filter, including false positives."""
        indices = np.arange(len(keys))
        for n in range(_PROBES):
            slots = ((keys >> 32) + n * (keys & _LOW_32_MASK)) & 64 * len(
                self.words
            ) - 1
            hits = np.flatnonzero(self.words.take(slots >> 6) >> (slots & 63) & 1)
            indices, keys = indices[hits], keys[hits]
        return indices


def _extract_normalised_words(texts: pa.Array) -> Lists:
    """Return the word hashes of each text, ignoring case and ASCII punctuation."""
    return Words.of(pc.utf8_lower(texts), ALPHANUMERIC).hashes()


def _permute_hashes(hashes: np.ndarray, perm_index: int) -> np.ndarray:
    """Permute 32-bit hashes by multiplying them by an odd constant derived from ``perm_index``."""
    return hashes * (splitmix64(np.array([perm_index])).astype(np.uint32) | 1)


def _keys(minhashes: np.ndarray, block_size: int, perm_index: int) -> np.ndarray:
    """Convert MinHash values to join keys scoped to one size partition and permutation."""
    return splitmix64(
        minhashes + np.int64((perm_index << 6 | block_size.bit_length()) << 32)
    )


def _build_item_signatures(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute each item's size partition, shingles and MinHash keys.

    Returns the columns ``item_id, width, block, wanted, keys``; ``wanted`` holds the shingles.
    """

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = _extract_normalised_words(batch["text"])
            is_short = (words.sizes >= config.min_words) & (words.sizes < config.width)
            widths = np.where(is_short, words.sizes, config.width)
            levels = np.ceil(
                np.log2(np.maximum(words.sizes - widths + 1, _MIN_BLOCK_SIZE))
            )
            partitions = np.column_stack([widths, 1 << levels.astype(int)])
            nonempty_rows = np.flatnonzero(words.sizes)
            for width, block_size in np.unique(
                partitions[nonempty_rows], axis=0
            ).tolist():
                rows = nonempty_rows[
                    (partitions[nonempty_rows] == (width, block_size)).all(axis=1)
                ]
                shingle_sets = shingles(words.take(rows), width).distinct()
                keys = _compute_minhash_signatures(
                    shingle_sets, block_size, config.threshold
                )
                partition_cols = (
                    np.full(len(rows), value) for value in (width, block_size)
                )
                yield batch["item_id"].take(
                    rows
                ), *partition_cols, shingle_sets.to_arrow(), keys.to_arrow()

    distinct_items = items.select(
        F.col("item_id").cast("long"), sanitised_text()
    ).distinct()
    schema = (
        "item_id long, width long, block long, wanted array<long>, keys array<long>"
    )
    return map_partitions(distinct_items, compute_signatures, schema)


def _compute_minhash_signatures(
    shingle_sets: Lists, block_size: int, threshold: float
) -> Lists:
    """Compute MinHash keys for the shingle sets of one size partition.

    Each set gets enough keys to keep its false negative rate below ``MAX_MISS_PROBABILITY``.
    """
    min_overlap = threshold * shingle_sets.sizes
    min_jaccard = min_overlap / (2 * block_size + shingle_sets.sizes - min_overlap)
    num_perms = np.ceil(math.log(MAX_MISS_PROBABILITY) / np.log1p(-min_jaccard)).astype(
        int
    )
    keys = Lists.of_sizes(np.empty(num_perms.sum(), np.int64), num_perms)
    for perm_index in range(num_perms.max()):
        rows = np.flatnonzero(num_perms > perm_index)
        active = shingle_sets.take(rows)
        minhashes = active.reduce(
            _permute_hashes(active.values.astype(np.uint32), perm_index), np.minimum
        )
        keys.values[keys.offsets[rows] + perm_index] = _keys(
            minhashes, block_size, perm_index
        )
    return keys


def _compute_window_keys(
    docs: Lists, perms_by_block: Mapping[int, int], bloom_filter: _KeyFilter
) -> Lists:
    """Return the distinct MinHash keys of each document's windows that pass ``bloom_filter``.

    ``perms_by_block`` maps each block size to its number of permutations.
    """
    cell_counts = -(-docs.sizes // _MIN_BLOCK_SIZE)
    doc_indices = np.repeat(np.arange(len(cell_counts)), cell_counts)
    cell_indices = concat_ranges(0, cell_counts)
    positions = (
        docs.offsets[doc_indices]
        + cell_indices * _MIN_BLOCK_SIZE
        + np.c_[:_MIN_BLOCK_SIZE]
    )
    cells = docs.values.astype(np.uint32)[
        np.minimum(positions, docs.offsets[doc_indices + 1] - 1)
    ]
    last_cells = sizes_to_offsets(cell_counts)[doc_indices + 1] - 1

    windows, doc_key_pairs = {}, []
    for block_size in perms_by_block:
        stride = block_size // _MIN_BLOCK_SIZE
        starts = np.flatnonzero(cell_indices % stride == 0)
        cells_per_window = min(2 * stride, cell_counts.max(initial=1))
        windows[block_size] = np.minimum(
            starts + np.c_[:cells_per_window], last_cells[starts]
        )

    for perm_index in range(max(perms_by_block.values())):
        cell_minima = _permute_hashes(cells, perm_index).min(axis=0)
        active = {
            size: windows[size]
            for size, count in perms_by_block.items()
            if perm_index < count
        }
        minhashes = {
            size: cell_minima.take(window).min(axis=0)
            for size, window in active.items()
        }
        keys = np.concatenate(
            [_keys(values, size, perm_index) for size, values in minhashes.items()]
        )
        hits = bloom_filter.passing(keys)
        first_cells = np.concatenate([window[0] for window in active.values()])
        doc_key_pairs.append([doc_indices[first_cells[hits]], keys[hits]])
    rows, keys = np.unique(np.hstack(doc_key_pairs), axis=1)
    return Lists.of_sizes(keys, np.bincount(rows, minlength=len(cell_counts)))


def _find_candidate_docs(
    docs: DataFrame, signatures: DataFrame, max_filter_bits: int
) -> DataFrame:
    """Find documents that may share a MinHash key with a benchmark item.

    Returns the columns ``doc_id, version, held, keys``; ``held`` holds the document's shingles.
    """
    key_count = F.size("keys")
    partitions = (
        signatures.groupBy("width", "block")
        .agg(F.max(key_count), F.sum(key_count))
        .collect()
    )
    perms_by_width = {}
    for width, block_size, num_perms, _ in partitions:
        perms_by_width.setdefault(width, {})[block_size] = num_perms
    keys = signatures.select(F.explode("keys").alias("key"))
    num_keys = sum(n for *_, n in partitions)
    bloom_filter = _KeyFilter.of(keys, num_keys, max_filter_bits)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = _extract_normalised_words(batch["text"])
            for width, perms_by_block in perms_by_width.items():
                doc_shingles = shingles(words, width)
                window_keys = _compute_window_keys(
                    doc_shingles, perms_by_block, bloom_filter
                )
                rows = np.flatnonzero(window_keys.sizes)
                array_cols = (
                    doc_shingles.take(rows).distinct().to_arrow(),
                    window_keys.take(rows).to_arrow(),
                )
                yield *batch.select(["doc_id", "version"]).take(
                    rows
                ).columns, *array_cols

    schema = "doc_id long, version long, held array<long>, keys array<long>"
    return map_partitions(
        docs.select(doc_id(), version(), sanitised_text()), find_candidates, schema
    )


def _matches(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Return ``doc_id, version, item_id, containment`` for each match, possibly with duplicates."""
    if not 0 < config.threshold <= 1 or min(config.width, config.min_words) < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and lengths at least 1"
        )
    row_id = F.monotonically_increasing_id()
    signatures = materialize(
        _build_item_signatures(items, config).withColumn("item", row_id)
    )
    candidates = materialize(
        _find_candidate_docs(docs, signatures, max_filter_bits).withColumn(
            "suspect", row_id
        )
    )

    key = F.explode("keys").alias("key")
    key_matches = split_join(
        candidates.select("suspect", key), signatures.select("item", key), ["key"]
    )
    pairs = key_matches.select("suspect", "item").distinct()
    pairs_with_items = split_join(
        pairs, signatures.select("item", "item_id", "wanted"), ["item"]
    )
    containment = F.size(F.array_intersect("held", "wanted")) / F.size("wanted")
    # Use a sort-merge join: both sides grow with the corpus, even if their files look small.
    return (
        split_join(pairs_with_items, candidates.hint("merge"), ["suspect"])
        .select("doc_id", "version", "item_id", containment.alias("containment"))
        .where(F.col("containment") >= config.threshold)
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Return ``doc_id, item_id, containment`` for each benchmark item found in a document.

    Containment is the fraction of the item's distinct ``width``-word shingles that occur anywhere
    in the document, ignoring case and ASCII punctuation. It is computed exactly and must be at
    least ``threshold``. A matching passage no longer than the item is missed with probability
    below ``MAX_MISS_PROBABILITY``. The Bloom filter size affects only performance.

    An item with fewer than ``width`` words is treated as a single shingle. To avoid coincidental
    matches, one with fewer than ``min_words`` matches only a document of exactly those words. Texts
    may be of any length; null texts and texts without words match nothing. Each id pair is returned
    once, with its highest containment, and null ids are treated like any other id. Extra columns
    are ignored. The result is empty if either input is empty.
    """
    matches = _matches(docs, items, config, max_filter_bits)
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, containment`` for every row of ``docs``.

    Matching follows ``find_leaks``. Each row is evaluated on its own text, even if its id is null
    or not unique. Duplicate rows are preserved.
    """
    join_keys = ["doc_id", "version"]
    match_stats = (
        _matches(docs, items, config)
        .groupBy(*join_keys)
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max("containment").alias("containment"),
        )
    )
    report = split_join(
        docs.select(doc_id(), version()), match_stats, join_keys, "left"
    )
    return report.fillna(0, ["n_items", "containment"]).selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "containment"
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item, as defined by ``find_leaks``.

    Each row is evaluated on its own text, regardless of its id.
    """
    return drop_rejected(
        docs, _matches(docs, items, config).select("doc_id", "version").distinct()
    )
