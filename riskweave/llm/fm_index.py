"""A bidirectional FM-index over one shard of words, with batched search.

The words are joined by a delimiter into a circular text. A pattern is represented by its suffix
array interval and by the equally sized interval of the reversed pattern in the reversed text.
Extending either interval by a symbol keeps the other in sync, so a match can be extended in both
directions (Lam et al., 2009; Kucherov, Salikhov and Tsur, 2016).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from riskweave.llm.arrays import sizes_to_offsets

LEFT, RIGHT = -1, 1

_DELIMITER = 0


class Matches(NamedTuple):
    """A batch of partial matches.

    ``search`` holds each match's query index and ``place`` the position of its next symbol. The
    rows of ``intervals`` are the start rank in the text, the start rank in the reversed text, and
    the interval size.
    """

    search: np.ndarray
    place: np.ndarray
    intervals: np.ndarray

    def take(self, indexer: np.ndarray) -> "Matches":
        """Select matches by index array or boolean mask."""
        return Matches(
            self.search[indexer], self.place[indexer], self.intervals[:, indexer]
        )

    @classmethod
    def joined(cls, batches: Sequence["Matches"]) -> "Matches":
        """Concatenate batches of matches."""
        return cls(*(np.concatenate(field, axis=-1) for field in zip(*batches)))


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort a circular text's suffixes by at least ``depth`` symbols, using prefix doubling."""
    keys, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * (keys.max() + 1) + np.roll(keys, -prefix_length)
        prefix_length *= 2
    return np.argsort(keys)


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a text, as a wavelet matrix with one level per bit."""

    def __init__(self, text: np.ndarray, suffix_array: np.ndarray):
        symbols, self._levels = text[suffix_array - 1], []
        self._shifts = sizes_to_offsets(np.bincount(symbols))[:-1].astype(np.int32)
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            self._levels.append((bit, sizes_to_offsets(is_set).astype(np.int32)))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._shifts[symbols[run_starts]] -= run_starts.astype(np.int32)

    @staticmethod
    def _halves(
        intervals: np.ndarray, rank1: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split intervals into their 0-bit and 1-bit children at one wavelet matrix level.

        In the reversed text, the 0-bit child comes first.
        """
        start, reverse_start, size = intervals
        ones_before = rank1[start]
        ones_inside = rank1[start + size] - ones_before
        total_zeros = len(rank1) - 1 - rank1[-1]
        return (
            np.stack([start - ones_before, reverse_start, size - ones_inside]),
            np.stack(
                [
                    total_zeros + ones_before,
                    reverse_start + size - ones_inside,
                    ones_inside,
                ]
            ),
        )

    def prepend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each pattern's interval after prepending its symbol (one backward search step)."""
        for bit, rank1 in self._levels:
            zero_child, one_child = self._halves(intervals, rank1)
            intervals = np.where(symbols >> bit & 1 == 1, one_child, zero_child)
        intervals[0] += self._shifts[symbols]
        return intervals

    def prepend_any(
        self, intervals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return pattern indices, symbols and intervals for all one-symbol left extensions."""
        patterns = np.arange(intervals.shape[1])
        symbols = np.zeros_like(patterns)
        for bit, rank1 in self._levels:
            intervals = np.hstack(self._halves(intervals, rank1))
            nonempty = np.flatnonzero(intervals[2])
            bit_values, parents = np.divmod(nonempty, len(patterns))
            patterns = patterns[parents]
            symbols = symbols[parents] | bit_values << bit
            intervals = intervals[:, nonempty]
        intervals[0] += self._shifts[symbols]
        return patterns, symbols, intervals


class WordIndex:
    """An FM-index of distinct, non-empty words, each identified by its position in the input."""

    def __init__(self, words: Sequence[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
        self._text = np.insert(symbols, sizes_to_offsets(self.lengths)[:-1], _DELIMITER)
        self._starts = sizes_to_offsets(self.lengths + 1)[:-1] + 1

        texts = {LEFT: self._text, RIGHT: self._text[::-1]}
        suffix_arrays = {
            d: _build_suffix_array(text, self.lengths.max() + 2)
            for d, text in texts.items()
        }
        self._transforms = {
            d: _BurrowsWheelerTransform(texts[d], suffix_arrays[d]) for d in texts
        }
        # Delimiters sort first, so each of the lowest ranks maps to the word after its delimiter.
        self._word_at_rank = np.searchsorted(
            self._starts, suffix_arrays[LEFT][: len(words)]
        )

    def one_error(
        self, words: np.ndarray, edit_start: np.ndarray, edit_end: np.ndarray
    ) -> np.ndarray:
        """Find the indexed words obtained by substituting or deleting one code point of each word.

        Returns two rows of word indices: the query words and their matches.

        Edits are limited to positions in ``[edit_start, edit_end)``. The longer of the prefix and
        suffix outside this range is matched exactly, and the match is then extended in the opposite
        direction, across the range. Only the last code point of a repeated run is ever deleted, so
        different positions never produce duplicate pairs.
        """
        starts = self._starts[words]
        widths = edit_end - edit_start
        use_prefix = edit_start >= self.lengths[words] - edit_end
        pairs = [np.zeros((2, 0), np.int64)]
        for direction, mask, offset in (
            (RIGHT, use_prefix, edit_start),
            (LEFT, ~use_prefix, edit_end - 1),
        ):
            if len(queries := np.flatnonzero(mask)):
                full_intervals = np.tile(
                    np.int32([[0], [0], [len(self._text)]]), len(queries)
                )
                initial = Matches(
                    queries, (starts + offset - direction)[queries], full_intervals
                )
                exact = self._to_delimiter(initial, -direction)
                exact = exact._replace(place=(starts + offset)[exact.search])
                edited = Matches.joined(list(self._errors(exact, widths, direction)))
                complete = self._to_delimiter(edited, direction)
                pairs.append(
                    [words[complete.search], self._word_at_rank[complete.intervals[0]]]
                )
        return np.hstack(pairs)

    def _symbols(self, positions: np.ndarray) -> np.ndarray:
        return self._text.take(positions, mode="wrap")

    @staticmethod
    def _facing(intervals: np.ndarray, direction: int) -> np.ndarray:
        """Swap the forward and reverse ranks for right extensions, which use the reversed text."""
        return intervals if direction == LEFT else intervals[[1, 0, 2]]

    def _to_delimiter(self, matches: Matches, direction: int) -> Matches:
        """Extend matches exactly through the next word delimiter, dropping any that fail."""
        finished = [matches.take(matches.search[:0])]
        while len(matches.search):
            symbols = self._symbols(matches.place)
            extended = self._transforms[direction].prepend(
                self._facing(matches.intervals, direction), symbols
            )
            matches = Matches(
                matches.search,
                matches.place + direction,
                self._facing(extended, direction),
            )
            has_match = extended[2] > 0
            at_delimiter = symbols == _DELIMITER
            if at_delimiter.any():
                finished.append(matches.take(has_match & at_delimiter))
            matches = matches.take(has_match & ~at_delimiter)
        return Matches.joined(finished)

    def _errors(
        self, exact: Matches, widths: np.ndarray, direction: int
    ) -> Iterator[Matches]:
        """Extend exact matches by ``widths`` symbols, yielding each deletion and substitution."""
        for step in range(widths[exact.search].max()):
            exact = exact.take(widths[exact.search] > step)
            expected = self._symbols(exact.place)
            advanced = exact._replace(place=exact.place + direction)
            yield advanced.take(expected != self._symbols(exact.place + 1))
            oriented = self._facing(exact.intervals, direction)
            parents, symbols, extended = self._transforms[direction].prepend_any(
                oriented
            )
            branches = advanced.take(parents)._replace(
                intervals=self._facing(extended, direction)
            )
            yield branches.take(
                (symbols != expected[parents]) & (symbols != _DELIMITER)
            )
            exact = branches.take(symbols == expected[parents])
