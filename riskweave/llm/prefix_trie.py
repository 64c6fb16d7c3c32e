"""Build a prefix trie of conversations to find shared turns and the savings from reusing them.

A prefix is keyed by its depth and a 128-bit digest, the XOR of its turns' hashes. Most prefixes are
unique to one conversation, and a count-min sketch of all digests identifies nearly all of those.
The subtree of a unique prefix is a linear chain, which its task can emit locally. Only potentially
shared prefixes are shuffled and grouped exactly.

A node is *owned* by its member with the smallest id. Each conversation's path therefore starts with
nodes owned by others (*borrowed* nodes), and it owns the rest. Subtree totals reduce to sums over
members, which avoids a level-by-level traversal. Very long conversations are numbered and hashed in
parallel chunks.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.text import null_to_empty
from riskweave.llm.arrays import Lists, concat_ranges
from riskweave.llm.corpus import Columns, map_partitions
from riskweave.llm.count_min import MAX_COUNTERS, build_sketch
from riskweave.operators.skew import (
    find_hot_keys,
    materialize_if_nonempty,
    split_by_hot_keys,
    split_join,
    with_part_number,
    with_global_position,
)
from riskweave.operators.timeline import with_running_totals
from riskweave.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_aggregate,
)

# Maximum number of turns per conversation, or ids per node, that a task holds at once.
TASK_ROWS = 4_096

_SORT_COLUMNS = ("turn", "role", "text")
_PREFIX_KEYS = ["depth", "high", "low"]
_RUNNING_AGGREGATES = {"high": F.bit_xor, "low": F.bit_xor, "total": F.sum}
_DIGESTS_PER_BATCH = 10_000


def _conv_id() -> Column:
    return F.col("conv_id").cast("long").alias("conv_id")


def _split_and_number_turns(
    turns: DataFrame, task_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split turns into short and long conversations, adding ``depth`` and ``length``.

    The second result is None if there are no long conversations.
    """
    text_columns = (null_to_empty(name).alias(name) for name in ("role", "text"))
    turns = turns.select(_conv_id(), "turn", *text_columns).dropna(subset="conv_id")
    hot_keys = find_hot_keys(turns, ["conv_id"], task_rows).select("conv_id")
    short_convs, long_convs = split_by_hot_keys(
        turns, materialize_if_nonempty(hot_keys)
    )

    conv_window = Window.partitionBy("conv_id")
    depth = F.row_number().over(conv_window.orderBy(*_SORT_COLUMNS)).cast("long")
    short_convs = short_convs.withColumn("depth", depth).withColumn(
        "length", F.max("depth").over(conv_window)
    )
    if long_convs is None:
        return short_convs, None
    indexed_turns = with_global_position(long_convs, ["conv_id", *_SORT_COLUMNS])
    conv_ranges = indexed_turns.groupBy("conv_id").agg(
        F.min("position").alias("start"), F.count("*").alias("length")
    )
    return short_convs, split_join(indexed_turns, conv_ranges, ["conv_id"]).selectExpr(
        *turns.columns, "position - start + 1 AS depth", "length"
    )


def number_turns(turns: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return ``conv_id, depth, role, text``, numbering turns from 1 in ``prefix_trie`` order."""
    short_convs, long_convs = _split_and_number_turns(turns, task_rows)
    return (
        short_convs if long_convs is None else short_convs.union(long_convs)
    ).select("conv_id", "depth", "role", "text")


def _build_prefix_paths(turns: DataFrame, task_rows: int) -> DataFrame:
    """Return ``conv_id, length, steps``, with one row per chunk of a conversation's prefixes.

    Each step includes the code point counts of the prefix's last turn and of the whole prefix.
    """

    def hash_turns(numbered_turns: DataFrame) -> DataFrame:
        return numbered_turns.selectExpr(
            "conv_id",
            "length",
            "depth",
            "length(text) AS chars",
            "xxhash64('high', depth, role, text) AS high",
            "xxhash64('low', depth, role, text) AS low",
            "length(text) AS total",
        )

    short_convs, long_convs = _split_and_number_turns(turns, task_rows)
    running_window = Window.partitionBy("conv_id").orderBy("depth")
    running_columns = {
        name: agg_func(name).over(running_window)
        for name, agg_func in _RUNNING_AGGREGATES.items()
    }
    steps = hash_turns(short_convs).withColumns(running_columns)
    if long_convs is not None:
        hashed_turns = materialize(hash_turns(long_convs)).withColumn(
            "at", F.col("depth")
        )
        query_points = hashed_turns.drop(*_RUNNING_AGGREGATES).withColumn(
            "at", F.col("at") + 1
        )
        running_totals = with_running_totals(
            query_points,
            hashed_turns,
            ["conv_id"],
            _RUNNING_AGGREGATES,
            stretch=task_rows,
        )
        steps = steps.unionByName(running_totals.drop("at"))
    return (
        steps.groupBy(
            "conv_id", "length", F.expr(f"(depth - 1) DIV {task_rows}").alias("part")
        )
        .agg(
            F.expr(
                "sort_array(collect_list((depth, high, low, chars, total))) AS steps"
            )
        )
        .drop("part")
    )


def _prefilter_paths(turns: DataFrame, task_rows: int, max_counters: int) -> DataFrame:
    """Filter the output of ``_build_prefix_paths`` to the steps that may be shared.

    The other steps are represented by the depth range ``tail_from, tail_to``.
    """
    paths, prefix_count = materialize_with_aggregate(
        _build_prefix_paths(turns, task_rows), F.sum(F.size("steps"))
    )
    sketch = build_sketch(
        paths.select(F.explode("steps.high")), prefix_count or 0, max_counters
    )

    @F.arrow_udf("int")
    def count_steps_before_unique(digests: pa.Array) -> pa.Array:
        lists = Lists.from_arrow(digests)
        indices = np.where(
            sketch.is_single(lists.values), concat_ranges(0, lists.sizes), task_rows
        )
        return pa.array(
            np.minimum(lists.reduce(indices, np.minimum), lists.sizes), pa.int32()
        )

    filtered_paths = materialize(
        paths.withColumn(
            "doubtful", count_steps_before_unique("steps.high")
        ).selectExpr(
            "conv_id",
            "length",
            "slice(steps, 1, doubtful) AS steps",
            "steps[0].depth + doubtful AS tail_from",
            "element_at(steps, -1).depth AS tail_to",
        )
    )
    drop_materialized(paths)
    return filtered_paths


def _build_memberships(
    filtered_paths: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return one row per conversation and candidate prefix, including the root.

    ``owner`` is null for non-root prefixes that turn out to be unshared.
    """
    lengths = filtered_paths.select("conv_id", "length")
    if conversations is not None:
        lengths = lengths.union(conversations.select(_conv_id(), F.lit(0)).dropna())
    candidates = filtered_paths.select("conv_id", "length", F.inline("steps"))
    root_members = lengths.groupBy("conv_id").agg(F.max("length").alias("length"))
    members = candidates.unionByName(root_members, allowMissingColumns=True).fillna(0)
    prefix_stats = members.groupBy(*_PREFIX_KEYS).agg(
        F.min("conv_id").alias("owner"),
        F.count("*").alias("n"),
        F.max("length").alias("longest"),
    )
    shared_prefixes = prefix_stats.where("n > 1 OR depth = 0").drop("n")
    return materialize(
        split_join(members, shared_prefixes, _PREFIX_KEYS, "left").drop("high", "low")
    )


def _summarise_paths(shared_members: DataFrame) -> DataFrame:
    """Find each conversation's deepest borrowed and shared nodes, and whether it owns a leaf.

    Depth, owner and total are non-decreasing along a path, so each maximum is the last node's value.
    """
    borrowed_filter = "FILTER (WHERE owner != conv_id)"
    return shared_members.groupBy("conv_id", "length").agg(
        F.expr(f"coalesce(max(depth) {borrowed_filter}, -1) AS borrowed_depth"),
        F.expr(f"coalesce(max(total) {borrowed_filter}, 0) AS borrowed_chars"),
        F.expr(f"max(owner) {borrowed_filter} AS lender"),
        F.expr("max(depth) AS shared_depth"),
        F.expr("max(owner) AS last_owner"),
        F.expr(
            "max(depth) < length OR bool_or(owner = conv_id AND depth = longest) AS owns_leaf"
        ),
    )


def _hash_terminal_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Hash each node's ids incrementally. Its parts must be consecutive and in order."""

    def iter_digests() -> Iterator[tuple[int, int, str]]:
        parts = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, node_parts in groupby(parts, key=lambda row: row[:2]):
            digest = hashlib.sha256()
            for _, _, part, ids in node_parts:
                digest.update(f",{ids}".encode() if part else ids.encode())
            yield *node_key, digest.hexdigest()

    for digest_batch in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield list(map(list, zip(*digest_batch)))


def _build_terminal_digests(shared_members: DataFrame, task_rows: int) -> DataFrame:
    """Return ``owner, depth, ends_sha256`` for the shared nodes where a conversation ends.

    The ids are sorted and serialised in parallel, but SHA-256 must consume them sequentially.
    """
    node_keys = ["owner", "depth"]
    terminal_members = shared_members.where("depth = length").select(
        *node_keys, "conv_id"
    )
    parts = (
        with_part_number(terminal_members, node_keys, "conv_id", task_rows)
        .groupBy(*node_keys, "part")
        .agg(F.expr("array_join(sort_array(collect_list(conv_id)), ',') AS ids"))
        .repartition(*node_keys)
        .sortWithinPartitions(*node_keys, "part")
    )
    return map_partitions(
        parts, _hash_terminal_nodes, "owner long, depth long, ends_sha256 string"
    )


def _build_shared_nodes(
    shared_members: DataFrame, path_summaries: DataFrame, task_rows: int
) -> DataFrame:
    parent_expr = "IF(depth = borrowed_depth + 1, lender, conv_id)"
    return (
        split_join(shared_members, path_summaries.drop("length"), ["conv_id"])
        .groupBy("owner", "depth")
        .agg(
            F.expr(
                f"max({parent_expr}) FILTER (WHERE conv_id = owner) AS parent_conv_id"
            ),
            F.expr("count(*) AS n_convs"),
            F.expr(
                "count_if(length > depth AND borrowed_depth <= depth) AS n_children"
            ),
            F.expr("count_if(owns_leaf) AS n_leaves"),
            F.expr("sum(greatest(borrowed_chars - total + chars, 0)) AS saved_tokens"),
        )
        .join(
            _build_terminal_digests(shared_members, task_rows),
            ["owner", "depth"],
            "left",
        )
        .fillna({"ends_sha256": hashlib.sha256().hexdigest()})
        .withColumnRenamed("owner", "conv_id")
    )


def _build_unshared_children(parents: DataFrame) -> DataFrame:
    """Build the unshared child node, if any, of each ``conv_id, length, depth, owner`` row."""
    return parents.where("depth < length").selectExpr(
        "conv_id",
        "depth + 1 AS depth",
        "owner AS parent_conv_id",
        "1L AS n_convs",
        "IF(depth + 1 < length, 1L, 0L) AS n_children",
        "1L AS n_leaves",
        "0L AS saved_tokens",
        "sha2(IF(depth + 1 < length, '', string(conv_id)), 256) AS ends_sha256",
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    task_rows: int = TASK_ROWS,
    max_counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Return one row per distinct prefix of ``role, text`` turns, plus one for the empty root.

    ``turns`` has ``conv_id, turn, role, text``. ``conversations`` may list additional ``conv_id``s
    with no turns. A node's members are the conversations that start with its prefix. Output columns:

    - ``conv_id`` and ``depth``: the smallest member id and number of turns, which form the node key;
    - ``parent_conv_id``: the parent node's ``conv_id``, or null for the root;
    - ``n_convs``, ``n_children`` and ``n_leaves``: counts of members, children and subtree leaves;
    - ``saved_tokens``: the code points in each node's last text, counted for all members but one
      and summed over the subtree;
    - ``ends_sha256``: the hash of the ascending, comma-joined ids of members that end at the node.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. A null role
    or text is treated as empty. Duplicate rows count as separate turns, rows with a null ``conv_id``
    are dropped, and extra columns are ignored. Texts and conversations may be of any length. With no
    conversations, the output is empty. ``task_rows`` and ``max_counters`` affect only how the work
    is distributed.
    """
    filtered_paths = _prefilter_paths(turns, task_rows, max_counters)
    members = _build_memberships(filtered_paths, conversations)
    shared_members = members.where("owner IS NOT NULL")
    unshared_members = members.where("owner IS NULL")
    path_summaries = materialize(_summarise_paths(shared_members))

    tail_depth = F.explode(F.sequence("tail_from", "tail_to"))
    tails = filtered_paths.where("tail_from <= tail_to").withColumn("depth", tail_depth)
    parents = (
        path_summaries.selectExpr(
            "conv_id", "length", "shared_depth AS depth", "last_owner AS owner"
        )
        .union(unshared_members.select("conv_id", "length", "depth", "conv_id"))
        .union(tails.select("conv_id", "length", "depth", "conv_id"))
    )
    return _build_shared_nodes(shared_members, path_summaries, task_rows).unionByName(
        _build_unshared_children(parents)
    )
