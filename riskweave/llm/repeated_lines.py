"""Deduplicate runs of lines across the corpus, keeping the first occurrence.

A *window* is the shortest run starting or ending at a given line that meets the length threshold.
Winnowing selects the minimum line hash in each window as a fingerprint, so two copies of a
qualifying run always share one (Schleimer, Wilkerson and Aiken, SIGMOD 2003). The steps:

1. Join each winnowed position to the first position with the same fingerprint.
2. Extend the match in both directions by comparing line hashes, up to the first mismatch or the
   bounds of the windows that selected the position. Windows inside the match are duplicates.
3. A window that extends past a mismatch may still duplicate another position. Regroup positions
   that differ from the first in the same way, and match them again.

All copies of a window stay in one group, and each pass extends the group's common seed by at least
one line, so the search is exact after as many passes as a window has lines. Each position is
compared with only one other per group, regardless of how frequent its line is.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import (
    Lists,
    Words,
    hash_slices,
    join_as_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from riskweave.llm.corpus import (
    Columns,
    bound,
    doc_id,
    map_batches,
    version,
    sanitised_text,
    join_findings,
)
from riskweave.operators.skew import split_join
from riskweave.sources.scratch import materialize, materialize_with_aggregate

MIN_RUN_LINES = 3
MIN_RUN_WORDS = 5

_POSITION_COLUMNS = (
    "doc_id long, version long, line int, fingerprint long, above array<long>, below array<long>,"
    " windows array<struct<up: int, down: int, first_line: int, last_line: int>>"
)


def _find_windows(
    lines: Lists, words: np.ndarray, min_lines: int, min_words: int
) -> np.ndarray:
    """Return the first and last line indices of every distinct window as a two-row array."""
    indices = np.arange(len(words))
    rows = lines.rows
    word_offsets = sizes_to_offsets(words)
    last = (
        np.minimum(
            indices + min_lines,
            np.searchsorted(word_offsets, word_offsets[:-1] + min_words),
        )
        - 1
    )
    first = np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right") - 1
    first = np.maximum(indices - min_lines + 1, first)
    forward_mask = last < lines.offsets[rows + 1]
    backward_mask = (first >= lines.offsets[rows]) & (last[first] != indices)
    return np.hstack(
        [
            [indices[forward_mask], last[forward_mask]],
            [first[backward_mask], indices[backward_mask]],
        ]
    )


def _winnow(batch: pa.RecordBatch, min_lines: int, min_words: int) -> Columns:
    """Return one row per fingerprint line, with the ``windows`` that selected it.

    ``up`` and ``down`` give each window's extent relative to that line. ``above`` and ``below``
    hold the hashes of the other lines in those windows, nearest first.
    """
    split_lines = pc.split_pattern(batch["text"], "\n")
    line_texts = pc.ascii_trim_whitespace(split_lines.flatten())
    line_counts = split_lines.value_lengths().to_numpy()
    data, byte_offsets = join_as_bytes(line_texts, b"\n")
    word_counts = np.diff(Words.of(line_texts).offsets)
    is_nonblank = word_counts > 0
    lines = Lists.of_sizes(
        hash_slices(data, byte_offsets[:-1], byte_offsets[1:] - 1), line_counts
    ).where(is_nonblank)
    nonblank_indices = np.flatnonzero(is_nonblank)
    doc_offsets = sizes_to_offsets(line_counts)
    line_numbers = nonblank_indices - doc_offsets[lines.rows]
    next_nonblank = np.minimum(
        np.append(nonblank_indices[1:], len(is_nonblank)), doc_offsets[lines.rows + 1]
    )
    ends_with_blanks = line_numbers + next_nonblank - nonblank_indices - 1

    first, last = _find_windows(lines, word_counts[is_nonblank], min_lines, min_words)
    selected = first
    for step in range(1, (last - first).max(initial=0) + 1):
        candidate = np.minimum(first + step, last)
        selected = np.where(
            lines.values[candidate] <= lines.values[selected], candidate, selected
        )

    order = np.argsort(selected)
    first = first[order]
    selected = selected[order]
    last = last[order]
    positions, window_counts = np.unique(selected, return_counts=True)
    fields = (
        selected - first,
        last - selected,
        line_numbers[first],
        ends_with_blanks[last],
    )
    windows = Lists.of_sizes(
        pa.StructArray.from_arrays(fields, ["up", "down", "first_line", "last_line"]),
        window_counts,
    )

    def get_context_hashes(extents: np.ndarray, direction: int) -> pa.ListArray:
        sizes = windows.reduce(extents, np.maximum)
        indices = np.repeat(positions, sizes) + direction * concat_ranges(1, sizes)
        return Lists.of_sizes(lines.values[indices], sizes).to_arrow()

    return (
        *batch.select(["doc_id", "version"]).take(lines.rows[positions]).columns,
        line_numbers[positions],
        lines.values[positions],
        get_context_hashes(selected - first, -1),
        get_context_hashes(last - selected, 1),
        windows.to_arrow(),
    )


def _count_matching_lines(side: str) -> Column:
    """Count the lines on one side of a position that match the original, up to the first mismatch."""
    is_equal = F.zip_with(
        side,
        f"original.{side}",
        lambda line_hash, original_hash: line_hash.eqNullSafe(original_hash),
    )
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _matches(seeds: DataFrame) -> DataFrame:
    """Return the later occurrences of each ``seed``, with their match lengths against the first."""
    position = F.struct("doc_id", "version", "line")
    originals = (
        seeds.groupBy("seed")
        .agg(
            F.min(F.struct(position.alias("place"), "above", "below")).alias(
                "original"
            ),
            F.count("*").alias("positions"),
        )
        .where("positions > 1")
        .drop("positions")
    )
    return (
        split_join(seeds, originals, ["seed"], where=position > F.col("original.place"))
        .withColumns(
            {
                "equal_up": _count_matching_lines("above"),
                "equal_down": _count_matching_lines("below"),
            }
        )
        .drop("seed", "original")
    )


def _extend_seeds(matches: DataFrame) -> DataFrame:
    """Extend each seed through its first mismatched line, separately upwards and downwards.

    An extended seed is kept only for windows that fully contain it, and each window is assigned
    to at most one seed.
    """
    return (
        matches.selectExpr(
            "* EXCEPT (seed_up, seed_down, windows, equal_up, equal_down)",
            """stack(2,
                equal_up + 1, seed_down, filter(windows, w -> w.up > equal_up),
                seed_up, equal_down + 1,
                filter(windows, w -> w.up <= equal_up AND w.down > equal_down)
            ) AS (seed_up, seed_down, windows)""",
        )
        .where("size(windows) > 0")
        .selectExpr(
            "*",
            "xxhash64(fingerprint, seed_up, slice(above, 1, seed_up), slice(below, 1, seed_down))"
            " AS seed",
        )
    )


def _find_duplicate_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return ``doc_id, version, lines``, listing the line numbers in later copies of a run."""
    if min(min_lines, min_words) < 1:
        raise ValueError("a run needs at least one line and one word")
    positions = materialize(
        map_batches(
            docs.select(doc_id(), version(), sanitised_text()).dropna(subset="doc_id"),
            lambda batch: _winnow(batch, min_lines, min_words),
            _POSITION_COLUMNS,
        )
    )
    duplicate_fingerprints = (
        positions.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    seeds = materialize(
        split_join(positions, duplicate_fingerprints, ["fingerprint"])
    ).selectExpr("*", "fingerprint AS seed", "0 AS seed_up", "0 AS seed_down")
    partial_match_agg = F.expr(
        "count_if(equal_up < size(above) OR equal_down < size(below))"
    )
    matches_by_pass = []
    for _ in range(min(min_lines, min_words)):
        matches, partial_match_count = materialize_with_aggregate(
            _matches(seeds), partial_match_agg
        )
        matches_by_pass.append(matches)
        if not partial_match_count:
            break
        seeds = _extend_seeds(matches)
    return (
        reduce(DataFrame.unionByName, matches_by_pass)
        .select("doc_id", "version", "equal_up", "equal_down", F.inline("windows"))
        .where("up <= equal_up AND down <= equal_down")
        .select(
            "doc_id",
            "version",
            F.explode(F.sequence("first_line", "last_line")).alias("line"),
        )
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line").alias("lines"))
    )


def _strip_duplicate_lines(
    docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "lines"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    deduplicated_text = bound(F.split("doc.text", "\n"), join_retained_lines)
    # Avoid a broadcast join: the findings grow with the corpus, and their arrays are much larger in
    # memory than on disk.
    findings = materialize(_find_duplicate_lines(docs, min_lines, min_words)).hint(
        "shuffle_hash"
    )
    return join_findings(docs, findings).withColumns(
        {
            "text": F.when(F.isnull("lines"), F.col("doc.text")).otherwise(
                deduplicated_text
            ),
            "removed_lines": F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        }
    )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_RUN_LINES, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Remove later copies of repeated runs and return ``doc_id, text, removed_lines`` per row.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. A line is removed
    if and only if it is in a qualifying run that also starts earlier, in a smaller ``doc_id`` or in
    the same text. Lines are trimmed of whitespace and compared by 64-bit hash. Blank lines are
    ignored when comparing and are removed along with the preceding line. The defaults remove a
    repeated sentence but keep a heading or short reply, which may recur by chance.

    Null and empty texts, and rows with a null ``doc_id``, are unchanged. Duplicate rows count as
    one document and get the same result; different texts with the same id are ordered by hash.
    Texts may be of any length, extra columns are ignored, and empty input produces empty output.
    """
    return _strip_duplicate_lines(docs, min_lines, min_words).select(
        "doc_id", "text", "removed_lines"
    )


def deduplicate_lines(
    docs: DataFrame, min_lines: int = MIN_RUN_LINES, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_runs``, updating ``n_chars`` if present.

    A row is dropped if deduplication removes all of its words. All other columns are preserved.
    """
    is_changed = F.col("removed_lines") > 0
    text = F.col("text")
    updated_doc = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return (
        _strip_duplicate_lines(docs, min_lines, min_words)
        .where(~is_changed | text.rlike(r"\S"))
        .select(F.when(is_changed, updated_doc).otherwise(F.col("doc")).alias("doc"))
        .select("doc.*")
    )
