"""Neighbourhood aggregation: collect the fingerprints of the entities linked to an ID or mobile.

Lists grow with the neighbourhood, and a placeholder value can be linked to a large fraction of all
applicants. Lists are therefore built in ordered parts of bounded size. ``merge_list_parts`` merges
them only where one row per list is needed, after checking the row size limit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import is_non_empty
from riskweave.operators.applications import is_usable
from riskweave.operators.signatures import HASH_COLUMNS
from riskweave.operators.skew import (
    find_hot_keys,
    materialize_if_nonempty,
    split_by_hot_keys,
    split_join,
    tiled_join,
    with_part_number,
)
from riskweave.sources.scratch import materialize

OTHER_SIDE = {"id": "mobile", "mobile": "id"}
FINGERPRINTS_PER_PART = 100_000

# Spark stores a row in a single Java array (2 GiB max); leave headroom for the other columns.
MAX_LIST_BYTES = 2**31 - 2**20

_MAX_REPORTED_LISTS = 3


class ListTooLargeError(ValueError):
    """A list exceeds the row size limit. The message names the tables that hold all its parts."""


def edge_fingerprints(
    edges: DataFrame, fingerprints: DataFrame, side: str
) -> DataFrame:
    """Left join edges to each distinct ``fingerprint`` of their ``side`` endpoint."""
    distinct_fingerprints = (
        fingerprints.where(is_non_empty(side))
        .select(side, F.col(HASH_COLUMNS[side]).alias("fingerprint"))
        .distinct()
    )
    return tiled_join(edges, distinct_fingerprints, [side], "left", left_is_saved=True)


def _collect_in_parts(df: DataFrame, keys: list[str], part_size: int) -> DataFrame:
    """Collect sorted distinct fingerprints per key. Keys that fit in one part are shuffled once."""
    df = materialize(df.select(*keys, "fingerprint"))
    hot_keys = materialize(find_hot_keys(df, keys, part_size).select(*keys))
    regular_rows, hot_rows = split_by_hot_keys(
        df, None if hot_keys.isEmpty() else hot_keys
    )
    sorted_fingerprints = F.sort_array(F.collect_set("fingerprint")).alias(
        "fingerprints"
    )
    first_part = F.lit(0).cast("long").alias("part")
    regular_lists = (
        regular_rows.repartition(*keys)
        .groupBy(*keys)
        .agg(first_part, sorted_fingerprints)
    )
    if hot_rows is None:
        return regular_lists
    parts = with_part_number(hot_rows.distinct(), keys, "fingerprint", part_size)
    return regular_lists.unionByName(
        parts.groupBy(*keys, "part").agg(sorted_fingerprints)
    )


def roll_up(
    edges: DataFrame,
    neighbour_fingerprints: DataFrame,
    side: str,
    part_size: int = FINGERPRINTS_PER_PART,
) -> DataFrame:
    """Collect the sorted distinct neighbour ``fingerprints`` for each ID or mobile in the graph.

    Each list is split into rows ordered by ``part``, with at most ``part_size`` entries per row.
    """
    valid_edges = edges.dropna(subset=side)
    joined = edge_fingerprints(valid_edges, neighbour_fingerprints, OTHER_SIDE[side])
    return _collect_in_parts(joined, [side], part_size)


def list_sizes(parts: DataFrame) -> DataFrame:
    """Return each list's ``parts`` and ``fingerprints`` counts and merged size, ``list_bytes``.

    A serialized array has an 8-byte length, plus a null bit, an 8-byte offset and the string data
    for each element. The null bitmap and each string are padded to whole 8-byte words.
    """
    words_expr = "aggregate(fingerprints, 0L, (total, text) -> total + (octet_length(text) + 15) DIV 8)"
    count_expr = "sum(size(fingerprints))"
    return parts.groupBy(*parts.drop("part", "fingerprints").columns).agg(
        F.count("*").alias("parts"),
        F.expr(count_expr).alias("fingerprints"),
        F.expr(f"8 * (1 + ({count_expr} + 63) DIV 64 + sum({words_expr}))").alias(
            "list_bytes"
        ),
    )


def merge_list_parts(
    parts: DataFrame, source_tables: Sequence[str], max_bytes: int = MAX_LIST_BYTES
) -> DataFrame:
    """Concatenate each list's parts, which are already sorted and distinct, into a single row.

    Single-part lists pass through without a shuffle. Multi-part lists are size-checked first: if
    any exceeds ``max_bytes``, ``ListTooLargeError`` identifies it and points to ``source_tables``,
    the tables that ``parts`` was read from. Lists are never truncated.
    """
    keys = parts.drop("part", "fingerprints").columns
    single_part, multi_part = split_by_hot_keys(
        parts, materialize_if_nonempty(parts.where("part = 1").select(*keys))
    )
    if multi_part is None:
        return single_part.drop("part")

    oversized = list_sizes(multi_part).where(F.col("list_bytes") > max_bytes)
    if largest := oversized.orderBy(F.desc("list_bytes"), *keys).take(
        _MAX_REPORTED_LISTS
    ):
        details = "; ".join(
            ", ".join(f"{name} {value}" for name, value in row.asDict().items())
            for row in largest
        )
        raise ListTooLargeError(
            f"some lists need more than the {max_bytes} bytes that a row can take ({details}). "
            f"Read them in the order of their part numbers from {' and '.join(source_tables)}"
        )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "fingerprints")))[
        "fingerprints"
    ]
    merged = multi_part.groupBy(*keys).agg(
        F.flatten(sorted_parts).alias("fingerprints")
    )
    return single_part.drop("part").unionByName(merged)


def roll_up_as_of(
    cutoffs: DataFrame,
    top_links: DataFrame,
    neighbour_fingerprints: DataFrame,
    side: str,
    part_size: int = FINGERPRINTS_PER_PART,
) -> DataFrame:
    """Compute a point-in-time ``roll_up`` from links and applications at or before each cutoff.

    A fingerprint belongs to a neighbourhood permanently once both it and a link to its entity
    exist. Computing that effective time first means the cutoff join only produces result rows.
    """
    other_side = OTHER_SIDE[side]
    links = top_links.groupBy("id", "mobile").agg(F.min("cutoff").alias("linked_at"))
    first_seen = (
        neighbour_fingerprints.where(is_usable(other_side))
        .groupBy(other_side, F.col(HASH_COLUMNS[other_side]).alias("fingerprint"))
        .agg(F.min("cutoff").alias("made_at"))
    )
    latest_cutoffs = cutoffs.groupBy(side).agg(F.max("cutoff").alias("last_asked"))
    relevant_links = materialize(
        split_join(
            links, latest_cutoffs, [side], where=F.expr("linked_at <= last_asked")
        )
    )
    effective_times = (
        tiled_join(
            relevant_links,
            first_seen,
            [other_side],
            where=F.expr("made_at <= last_asked"),
        )
        .groupBy(side, "fingerprint")
        .agg(F.min(F.greatest("linked_at", "made_at")).alias("entered_at"))
    )
    as_of_fingerprints = tiled_join(
        cutoffs, effective_times, [side], "left", F.expr("entered_at <= cutoff")
    )
    return _collect_in_parts(as_of_fingerprints, [side, "cutoff"], part_size)
