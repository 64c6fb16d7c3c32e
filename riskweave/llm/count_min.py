"""A count-min sketch that identifies keys guaranteed to occur only once.

Each key increments one counter per row, and its estimated count is their minimum (Cormode and
Muthukrishnan, 2005). The sketch never underestimates, so an estimate of one guarantees uniqueness.
Counters saturate at two, and each is reduced to a single bit after merging.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.llm.arrays import Lists, splitmix64

ROWS = 3
COUNTERS_PER_KEY = 4
# The sketch is sent to tasks as a bitmap, so this caps its size at 48 MiB.
MAX_COUNTERS = ROWS << 27

_PAGE_BITS = 20
_KEYS_PER_CHUNK = 1 << 20


class CountMinSketch(NamedTuple):
    """``ROWS`` rows of ``width`` counters; the ``repeated`` bitmap marks counts above one.

    Too many keys would saturate every counter. In that case the sketch samples one in ``stride``
    keys by hash, and gives no guarantee for the rest.
    """

    width: int
    stride: int
    repeated: np.ndarray | None = None

    def _covers(self, keys: np.ndarray) -> np.ndarray:
        return splitmix64(keys + ROWS) % self.stride == 0

    def _counters(self, keys: np.ndarray) -> np.ndarray:
        rows = np.c_[:ROWS]
        return splitmix64(splitmix64(keys) + rows) % self.width + rows * self.width

    def is_single(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of keys with an estimate of one; all must come from the sketch's input."""
        indices = self._counters(keys)
        is_repeated = self.repeated[indices >> 3] >> (indices & 7) & 1
        return self._covers(keys) & ~is_repeated.all(axis=0)


def _iter_key_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        if sum(map(len, buffer)) >= _KEYS_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def build_sketch(
    keys: DataFrame, num_keys: int, max_counters: int = MAX_COUNTERS
) -> CountMinSketch:
    """Build a sketch from a column of approximately ``num_keys`` non-null longs.

    Each task pre-aggregates its own keys. The partial counts are then merged by page in parallel,
    and only the final bitmap, at most ``max_counters`` bits, is collected to the driver.
    """
    target_width = max(num_keys, 1) * COUNTERS_PER_KEY
    width = min(target_width, max(max_counters // ROWS, 1))
    sketch = CountMinSketch(width, -(-target_width // width))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_key_chunks(batches):
            indices, hits = np.unique(
                sketch._counters(chunk[sketch._covers(chunk)]), return_counts=True
            )
            capped_hits = np.repeat(indices, np.minimum(hits, 2))
            pages, sizes = np.unique(capped_hits >> _PAGE_BITS, return_counts=True)
            offsets = (capped_hits % (1 << _PAGE_BITS)).astype(np.int32)
            yield pa.record_batch(
                {"page": pages, "hits": Lists.of_sizes(offsets, sizes).to_arrow()}
            )

    def merge_page_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << _PAGE_BITS, np.int64)
        for batch in batches:
            counters += np.bincount(batch["hits"].flatten(), minlength=len(counters))
        bits = np.packbits(counters > 1, bitorder="little").tobytes()
        yield pa.record_batch({"page": [key[0].as_py()], "bits": [bits]})

    partial_counts = keys.mapInArrow(count_partition, "page long, hits array<int>")
    pages = partial_counts.groupBy("page").applyInArrow(
        merge_page_counts, "page long, bits binary"
    )
    repeated = np.zeros(
        ((ROWS * width >> _PAGE_BITS) + 1, 1 << _PAGE_BITS - 3), np.uint8
    )
    for page, bits in pages.collect():
        repeated[page] = np.frombuffer(bits, np.uint8)
    return sketch._replace(repeated=repeated.ravel())
