"""Set similarity join: find IDs with overlapping sets of numbers without comparing all pairs.

Items are ordered by ascending frequency. If two sets must share ``n`` items, the rarest shared one
is followed by at least ``n - 1`` more in both. A set's most frequent items, notably placeholder
values, can therefore be skipped in candidate generation (prefix filtering; Chaudhuri et al., 2006).
Groups that are still too large are split by the next shared item. Results are exact.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.skew import find_hot_keys, split_join, tiled_join
from riskweave.operators.timeline import RANGE_BUCKET_WIDTH, with_running_totals
from riskweave.sources.scratch import materialize

# Groups of up to this many sets are self-joined directly, without further splitting.
LARGE_GROUP_THRESHOLD = 64

TIE_RANGE = 256 * RANGE_BUCKET_WIDTH


def find_overlapping_sets(
    members: DataFrame, min_shared: int, crowd: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return ``id_a, id_b, shared, similarity`` for sets sharing at least ``min_shared`` items.

    ``members`` must have distinct rows and two columns: set ID and item. ``similarity`` is the
    Jaccard index. ``crowd`` is the group size above which splitting is attempted.
    """
    return _find_overlapping_pairs(
        members, min_shared, min_shared, F.lit(min_shared), crowd
    )


def find_similar_sets(
    members: DataFrame,
    min_similarity: float,
    min_size: int,
    crowd: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Find pairs of sets with a Jaccard index of at least ``min_similarity``.

    Ignores sets smaller than ``min_size``. Returns the same columns as ``find_overlapping_sets``.
    """
    epsilon = 1e-9
    min_shared = math.ceil(
        2 * min_size * min_similarity / (1 + min_similarity) - epsilon
    )
    required_overlap = F.greatest(
        F.ceil(F.col("size") * min_similarity - epsilon), F.lit(min_shared)
    )
    pairs = _find_overlapping_pairs(
        members, min_size, min_shared, required_overlap, crowd
    )
    return pairs.where(F.col("similarity") >= min_similarity)


def _find_overlapping_pairs(
    members: DataFrame,
    min_size: int,
    min_shared: int,
    required_overlap: Column,
    crowd: int,
) -> DataFrame:
    """Return a superset of the pairs that meet ``required_overlap`` for both sets' ``size``."""
    items = _shared_items(members.toDF("id", "item"), min_size, required_overlap)
    memberships = items.select("id", "item")
    # Look up the smaller set's items in the larger set to avoid replicating very large sets.
    probe_items = split_join(
        _generate_candidate_pairs(items, min_shared, crowd), memberships, ["id"]
    )
    matched_items = split_join(
        probe_items, memberships.toDF("other_id", "item"), ["other_id", "item"]
    )
    return (
        matched_items.groupBy("id", "other_id", "size", "other_size")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= min_shared)
        .selectExpr(
            "least(id, other_id) AS id_a",
            "greatest(id, other_id) AS id_b",
            "shared",
            "shared / (size + other_size - shared) AS similarity",
        )
    )


def _shared_items(
    members: DataFrame, min_size: int, required_overlap: Column
) -> DataFrame:
    """Return rows for items in multiple sets, with each set's ``size`` and ``needed`` overlap.

    ``at`` orders items by descending frequency, and ``onward`` counts the set's items that are at
    least as frequent as the current one.
    """
    sizes = find_hot_keys(members, ["id"], min_size - 1).withColumnRenamed(
        "key_rows", "size"
    )
    # The hash breaks ties and spreads a large set's equally frequent items across range buckets.
    frequency_key = F.col("key_rows") * TIE_RANGE + F.pmod(
        F.xxhash64("item"), F.lit(TIE_RANGE)
    )
    repeated_items = split_join(members, find_hot_keys(members, ["item"], 1), ["item"])
    shared = materialize(
        split_join(repeated_items, sizes, ["id"]).select(
            "id",
            "item",
            "size",
            required_overlap.alias("needed"),
            (-frequency_key).alias("at"),
        )
    )
    increments = shared.selectExpr("id", "at - 1 AS at", "1 AS onward")
    return materialize(
        with_running_totals(shared, increments, ["id"], {"onward": F.sum})
    )


def _generate_candidate_pairs(
    items: DataFrame, min_shared: int, crowd: int
) -> DataFrame:
    """Return the distinct (smaller set, larger set) pairs that share a group.

    A group at depth ``d`` contains the sets whose prefixes share the same ``d`` items, which could
    be their rarest shared ones. Groups are keyed by hash; a collision only adds candidates.
    """
    groups = items.where("onward >= needed").withColumn("group", F.xxhash64("item"))
    candidates = []
    for depth in range(1, min_shared + 1):
        hot_keys = find_hot_keys(groups, ["group"], crowd)
        if hot_keys.isEmpty():
            candidates.append(_pairs_within_groups(groups, split_join))
            break
        candidates.append(
            _pairs_within_groups(
                split_join(groups, hot_keys, ["group"], "left_anti"), split_join
            )
        )
        large_groups = materialize(split_join(groups, hot_keys, ["group"]))
        if depth < min_shared:
            large_groups, groups = _split_large_groups(large_groups, items, depth)
        candidates.append(_pairs_within_groups(large_groups, tiled_join))
    return reduce(DataFrame.unionByName, candidates).distinct()


def _split_large_groups(
    large_groups: DataFrame, items: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Split large groups by an additional item where that reduces the number of candidate pairs.

    Returns the unsplit groups, whose sets overlap heavily, and the new subgroups.
    """
    parents = large_groups.selectExpr(
        "id", "group AS parent", "key_rows AS crowd", "(at, item) AS previous"
    )
    prefix_items = items.where(F.col("onward") >= F.col("needed") - depth)
    children = materialize(
        tiled_join(
            parents, prefix_items, ["id"], where=F.expr("(at, item) < previous")
        ).withColumn("group", F.xxhash64("parent", "item"))
    )
    unsplit_keys = materialize(
        children.groupBy("parent", "crowd", "group")
        .agg(F.count("*").alias("sets"))
        .groupBy("parent", "crowd")
        .agg(F.expr("sum(sets * (sets - 1D)) AS pairs"))
        .where("pairs >= crowd * (crowd - 1D)")
        .select("parent")
    )
    return (
        materialize(
            split_join(
                large_groups.drop("key_rows"), unsplit_keys.toDF("group"), ["group"]
            )
        ),
        split_join(children, unsplit_keys, ["parent"], "left_anti").select(
            *items.columns, "group"
        ),
    )


def _pairs_within_groups(groups: DataFrame, join_fn) -> DataFrame:
    smaller = groups.select("group", "id", "size")
    larger = groups.selectExpr(
        "group", "id AS other_id", "size AS other_size", "needed"
    )
    is_ordered = "size < other_size OR (size = other_size AND id < other_id)"
    pairs = join_fn(
        smaller, larger, ["group"], where=F.expr(f"size >= needed AND ({is_ordered})")
    )
    return pairs.select("id", "other_id", "size", "other_size")
