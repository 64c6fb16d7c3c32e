"""Ragged arrays of words, shingles and hashes for a batch of texts, backed by flat NumPy arrays."""

import string
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: Iterable[str]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps ASCII separators to spaces."""
    separator_bytes = "".join(separators).encode()
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separator_bytes, lower + b" " * len(separator_bytes))


NON_SPACE = build_translation_table(string.whitespace)
ALPHANUMERIC = build_translation_table(
    c for c in map(chr, range(128)) if not c.isalnum()
)
ALPHABETIC = build_translation_table(c for c in map(chr, range(128)) if not c.isalpha())


class Lists(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Lists":
        """Split ``values`` into consecutive lists of the given sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Lists":
        """Convert an Arrow list column, which must not contain nulls."""
        sizes = pc.list_value_length(column).to_numpy()
        return cls.of_sizes(pc.list_flatten(column).to_numpy(), sizes)

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype: type) -> "Lists":
        """Deserialise a column produced by ``to_binary``."""
        values = np.frombuffer(b"".join(column.to_pylist()), dtype)
        return cls.of_sizes(
            values, pc.binary_length(column).to_numpy() // values.itemsize
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def take(self, indices: np.ndarray) -> "Lists":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Lists.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce an array aligned with ``self.values`` to one result per row; 0 for empty rows."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        result = np.zeros(len(non_empty), reduced.dtype)
        result[non_empty] = reduced
        return result

    def distinct(self) -> "Lists":
        """Sort and deduplicate the values in each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Lists(values, self.offsets).where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """Serialise the rows to a binary column, which avoids per-element overhead in Spark."""
        buffers = map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, *buffers]
        )


class Words(NamedTuple):
    """The words of a batch of texts, as slices of one buffer; ``offsets`` groups them by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = NON_SPACE) -> "Words":
        """Tokenise texts by applying ``translation_table`` and splitting on spaces."""
        data, text_starts = join_as_bytes(texts, b" ")
        data = data.translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def hashes(self, max_bytes: int | None = None) -> Lists:
        """Return a 64-bit hash of each word, truncated to ``max_bytes`` bytes first if given."""
        ends = (
            self.ends
            if max_bytes is None
            else np.minimum(self.ends, self.starts + max_bytes)
        )
        return Lists(hash_slices(self.data, self.starts, ends), self.offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive slices of these sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def join_as_bytes(texts: pa.Array, separator: bytes) -> tuple[bytes, np.ndarray]:
    """Return the texts as UTF-8 with a separator byte around each, and their start offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
    return separator.join([b"", *encoded, b""]), starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = values.view(np.uint64) + _GOLDEN_RATIO
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits.view(np.int64)


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return splitmix64(
            uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)]
        )

    lengths = ends - starts
    hashes = hash_block(starts, ends)
    long_slices = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_slices] - 1) >> 3
    slice_idx = np.repeat(long_slices, num_extra_blocks)
    block_idx = concat_ranges(1, num_extra_blocks)
    block_hashes = splitmix64(
        hash_block(starts[slice_idx] + 8 * block_idx, ends[slice_idx]) + block_idx
    )
    hashes[long_slices] += np.add.reduceat(
        block_hashes, sizes_to_offsets(num_extra_blocks)[:-1]
    )
    return splitmix64(hashes + lengths)


def shingles(word_hashes: Lists, width: int) -> Lists:
    """Hash each row's ``width``-word shingles in order; a shorter non-empty row is one shingle."""
    sizes = word_hashes.sizes
    padded = np.zeros(len(word_hashes.values) + (len(sizes) + 1) * width, np.int64)
    starts = word_hashes.offsets[:-1] + width * np.arange(len(sizes))
    padded[concat_ranges(starts, sizes)] = word_hashes.values
    shingle_hashes = padded[:-width].copy()
    for step in range(1, width):
        shingle_hashes *= _GOLDEN_RATIO.view(np.int64)
        shingle_hashes += padded[step : step - width]
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return Lists.of_sizes(
        splitmix64(shingle_hashes[concat_ranges(starts, counts)]), counts
    )
