"""Pack document pieces into few sequences by fitting patterns to their length histogram.

The patterns enumerate all ways to fill a sequence with up to three length classes. Non-negative
least squares gives each pattern's repeat count; the counts are rounded and the remainder is packed
longest first (after Krell et al., "Efficient sequence packing without cross-contamination", 2021).
The plan depends only on the histogram, so it scales with sequence length rather than corpus size.
Each piece is then assigned a slot based on its global position when sorted by length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.corpus import materialize_lookup
from riskweave.operators.skew import with_global_position
from riskweave.sources.scratch import materialize

LENGTH_CLASSES = 256

Layout = tuple[Counter[int], int]
"""Piece counts by length for one sequence, and the number of sequences with that layout."""

_SLOT_COLUMNS = (
    "length",
    "first_position",
    "pieces",
    "per_sequence",
    "first_sequence",
    "offset",
)


def length_patterns(n_classes: int) -> np.ndarray:
    """Return all descending length-class triples summing to ``n_classes``; 0 is an unused slot."""
    first, second = np.tril_indices(n_classes + 1)
    third = n_classes - first - second
    return np.column_stack([first, second, third])[(third >= 0) & (third <= second)]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``||matrix @ x - target||`` for ``x >= 0`` using the Lawson-Hanson algorithm."""
    solution = np.zeros(matrix.shape[1])
    passive_set, residual = np.zeros(0, int), target
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    while (gradient := residual @ matrix).max() > tolerance:
        passive_set = np.union1d(passive_set, [gradient.argmax()])
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            if not (negative := unconstrained < 0).any():
                break
            steps = current[negative] / (current[negative] - unconstrained[negative])
            solution[passive_set] = current + steps.min() * (unconstrained - current)
            leaving_index = passive_set[negative][steps.argmin()]
            solution[leaving_index], passive_set = (
                0,
                passive_set[passive_set != leaving_index],
            )
        solution[passive_set] = unconstrained
        prev_residual = residual
        residual = target - columns @ unconstrained
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return solution


class _UnpackedPieces:
    """Counts, by length, of the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = Counter(histogram)
        self.lengths = sorted(histogram)
        self.capacity = capacity

    def take(
        self, length_ranges: Sequence[range], max_sequences: int
    ) -> Iterator[Layout]:
        """Pack up to ``max_sequences`` with one piece per length range, then fill by best fit."""
        while max_sequences and (layout := self._layout(length_ranges)):
            repeats = min(
                max_sequences,
                *(self.counts[length] // n for length, n in layout.items()),
            )
            for length, n in layout.items():
                self.counts[length] -= n * repeats
                if not self.counts[length]:
                    self.lengths.remove(length)
            max_sequences -= repeats
            yield layout, repeats

    def _layout(self, length_ranges: Sequence[range]) -> Counter[int] | None:
        layout, remaining = Counter(), self.capacity
        for length_range in length_ranges:
            if (
                length := self._longest(min(remaining, length_range[-1]), layout)
            ) not in length_range:
                return None
            layout[length] += 1
            remaining -= length
        while length := self._longest(remaining, layout):
            layout[length] += 1
            remaining -= length
        return layout

    def _longest(self, limit: int, reserved: Counter[int]) -> int:
        candidates = (
            self.lengths[i] for i in reversed(range(bisect_right(self.lengths, limit)))
        )
        return next(
            (length for length in candidates if self.counts[length] > reserved[length]),
            0,
        )


def plan_layouts(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Layout], list[Layout]]:
    """Return pattern-based and residual layouts that together cover the histogram exactly.

    Lengths are rounded to the nearest class for the fit. A pattern's last slot is then filled with
    the best fit for the actual remaining capacity, so rounding wastes very little space.
    """
    n_classes = min(LENGTH_CLASSES, capacity)
    length_to_class = (np.arange(capacity + 1) * n_classes + capacity // 2) // capacity
    bounds = np.searchsorted(length_to_class, np.arange(n_classes + 2))
    patterns = length_patterns(n_classes)
    packing_matrix = np.zeros((n_classes + 1, len(patterns)))
    np.add.at(packing_matrix, (patterns, np.arange(len(patterns))[:, None]), 1)
    demand = np.bincount(
        length_to_class[list(histogram)], list(histogram.values()), n_classes + 1
    )
    repeats = np.rint(
        non_negative_least_squares(packing_matrix[1:], demand[1:])
    ).astype(np.int64)

    unpacked = _UnpackedPieces(histogram, capacity)
    pattern_layouts = []
    for index in np.flatnonzero(repeats)[::-1]:
        length_ranges = [range(bounds[c], bounds[c + 1]) for c in patterns[index] if c]
        pattern_layouts += unpacked.take(
            length_ranges[:-1] or length_ranges, int(repeats[index])
        )
    return pattern_layouts, list(unpacked.take([], unpacked.counts.total()))


def _build_slot_table(layouts: Sequence[Layout]) -> pa.Table:
    """Build one row per layout and length, with the position range of its assigned pieces."""
    rows, sequence_id = [], 0
    for layout, repeats in layouts:
        offset = 0
        for length, count in layout.items():
            rows.append((length, 0, count * repeats, count, sequence_id, offset))
            offset += length * count
        sequence_id += repeats
    slots = dict(zip(_SLOT_COLUMNS, np.array(sorted(rows), np.int64).reshape(-1, 6).T))
    return pa.table(
        slots | {"first_position": np.cumsum(slots["pieces"]) - slots["pieces"]}
    )


def _join_candidate_slots(ranked_pieces: DataFrame, slots: pa.Table) -> DataFrame:
    """Join each piece to the slots that overlap its position bin, about two on average.

    There are no more bins than slots, so the broadcast table has at most twice the plan's rows.
    """
    width = int(slots["pieces"].to_numpy().sum()) // max(len(slots), 1) + 1
    bins_expr = f"sequence(first_position div {width}, (first_position + pieces - 1) div {width})"
    slots_df = ranked_pieces.sparkSession.createDataFrame(slots)
    binned_slots = slots_df.selectExpr(
        "* EXCEPT (length)", f"explode({bins_expr}) AS stretch"
    )
    return ranked_pieces.withColumn("stretch", F.expr(f"position div {width}")).join(
        F.broadcast(binned_slots), "stretch"
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset`` within it.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Pieces of equal length
    are assigned in ``doc_id, piece`` order, nulls first; duplicate rows each get their own slot.
    Existing ``sequence_id`` and ``offset`` columns are replaced and other columns are preserved.
    Empty input gives empty output. Raises ``ValueError`` if any length is null or outside 1 to
    ``capacity``.
    """
    row_structs = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row")
    )
    keyed_rows = materialize(
        row_structs.withColumn("serial", F.monotonically_increasing_id())
    )
    sort_keys = ["length", "doc_id", "piece", "serial"]
    lengths = keyed_rows.select("row.length", "row.doc_id", "row.piece", "serial")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    pattern_layouts, residual_layouts = plan_layouts(histogram, capacity)

    assignments = (
        _join_candidate_slots(
            with_global_position(lengths, sort_keys),
            _build_slot_table(pattern_layouts + residual_layouts),
        )
        .withColumn("number", F.col("position") - F.col("first_position"))
        .where("number >= 0 AND number < pieces")
        .selectExpr(
            "serial",
            "first_sequence + number div per_sequence AS sequence_id",
            "offset + number % per_sequence * length AS offset",
        )
    )
    return keyed_rows.join(materialize_lookup(assignments), "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences: ``sequence_id, doc_ids, lengths, ids``.

    Expects the output of ``pack``. Null and duplicate ``doc_id`` values are included, other
    columns are ignored, and empty input gives empty output.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
        )
    )
