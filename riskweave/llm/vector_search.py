"""Exact top-k inner product search using a table of distances to pivots.

By the triangle inequality, the difference between two vectors' distances to any pivot is a lower
bound on the distance between them. The largest such difference and the two norms give an upper
bound on their inner product. Candidates are scored in descending order of upper bound, until no
remaining bound reaches the k-th best score (based on Micó, Oncina and Vidal, 1994).

Vectors with the same nearest pivot and similar norms are grouped into blocks, so whole blocks can
be pruned. A query searches its own block first, then probes only the blocks whose upper bound
reaches the k-th score found there. Block size is bounded, and only the pivots are broadcast.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import is_finite
from riskweave.llm.arrays import Lists, concat_ranges
from riskweave.operators.skew import hash_sample, split_join, top_k, with_part_number
from riskweave.session import shuffle_partitions
from riskweave.sources.scratch import materialize, materialize_with_aggregate

PIVOT_SAMPLE_SIZE = 2048

# Doubles represent every integer below this limit exactly, and have no fractional part above it.
_EXACT_DOUBLE_LIMIT = 2.0**52
_LONG = np.iinfo(np.int64)
# Distances are clipped to this value so their squares stay finite. Clipping only loosens a bound.
_MAX_DISTANCE = 1e150
# Relative margin added to the bounds, far larger than any floating-point rounding error.
_TOLERANCE = 1e-9
_SUMMARIES_PER_TILE = 256
_TOP_K_COLUMNS = "query_id long, vec_id long, score long, overflow long"


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, as a double since it may overflow a long."""

    def safe_floor(x: Column) -> Column:
        return F.when(
            F.abs(x) < _EXACT_DOUBLE_LIMIT, F.floor(x).cast("double")
        ).otherwise(x)

    return F.transform(vector.cast("array<double>"), lambda x: safe_floor(x * scale))


def _to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = Lists.from_arrow(column)
    matrix = np.zeros((len(column), width), lists.values.dtype)
    matrix[lists.rows, concat_ranges(0, lists.sizes)] = lists.values
    return matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.linalg.norm(vectors.astype(float), axis=-1)


def _distances(vectors: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    return np.minimum(_norms(vectors - pivot.astype(float)), _MAX_DISTANCE)


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to ``num_pivots`` vectors from the sample by farthest-first traversal."""
    selected = []
    min_distances = np.full(len(sample), np.inf)
    while len(selected) < num_pivots and min_distances.max() > 0:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _distances(sample, sample[selected[-1]])
        )
    return sample[selected]


class Outlines(NamedTuple):
    """Pruning statistics for individual vectors or whole blocks.

    ``near`` and ``far`` are the minimum and maximum pivot distances, indexed by ``[pivot, item]``.
    ``norms`` is the maximum norm of each item.
    """

    near: np.ndarray
    far: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, near: np.ndarray, far: np.ndarray, norms: np.ndarray) -> "Outlines":
        """Build from minimum and maximum distances indexed by ``[item, pivot]``."""
        return cls(
            (near * (1 - _TOLERANCE)).T.copy(), (far * (1 + _TOLERANCE)).T.copy(), norms
        )

    def caps(self, distances: np.ndarray, norm: float) -> np.ndarray:
        """Return each item's score upper bound for a query with these pivot distances and norm."""
        query_dists = distances[:, None]
        gaps = np.maximum(self.near - query_dists, query_dists - self.far).max(
            axis=0, initial=0
        )
        distance_bound = ((self.norms**2 + norm**2) * (1 + _TOLERANCE) - gaps**2) / 2
        return np.fmin(distance_bound, self.norms * norm * (1 + _TOLERANCE))


class PivotTable:
    """Search index over one block of candidates, built from ``distances[candidate, pivot]``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.outlines = Outlines.of(distances, distances, _norms(vectors))
        self.scored = 0

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, excluding the query itself.

        Candidates that score below ``min_score`` may be omitted.
        """
        norm = _norms(query)
        upper_bounds = self.outlines.caps(distances, norm)
        pending = np.flatnonzero((upper_bounds >= min_score) & (self.ids != query_id))
        pending = pending[np.argsort(-upper_bounds[pending])]
        ids = self.ids[:0]
        scores = self.ids[:0]
        batch_size = 4 * k
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            ids = np.concatenate([ids, self.ids[batch]])
            scores = np.concatenate([scores, self._scores(batch, query, norm)])
            if len(scores) >= k:
                kth_score = np.partition(scores, -k)[-k]
                ids = ids[scores >= kth_score]
                scores = scores[scores >= kth_score]
                pending = pending[upper_bounds[pending] >= float(kth_score)]
            batch_size *= 2
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]

    def _scores(self, rows: np.ndarray, query: np.ndarray, norm: float) -> np.ndarray:
        """Compute exact inner products, clamping overflows to just outside the range of a long."""
        self.scored += len(rows)
        if self.outlines.norms[rows].max() * norm < _EXACT_DOUBLE_LIMIT:
            return (self.vectors[rows] @ query).astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        products = to_python_int(self.vectors[rows]) @ to_python_int(query)
        return np.array(
            [min(max(p, _LONG.min - 1), _LONG.max + 1) for p in products], object
        )


def _apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup on ``keys`` and apply ``func``, using the full number of shuffle partitions.

    The groups are small but compute-heavy, so the partitions must not be coalesced.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys) for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _hash_bucket(num_buckets: int | Column, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def _explode_buckets(num_buckets: int | Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets) - 1))


class _TopKSearch(NamedTuple):
    """The stages of a top-``k`` search using the given ``pivots[pivot, component]``."""

    pivots: np.ndarray
    k: int
    block_rows: int

    def blocks(self, vectors: DataFrame) -> DataFrame:
        """Assign vectors to blocks, returning ``block, vec_id, vector, norm, distances``.

        Block size stays bounded even when many vectors are identical.
        """
        pivots = self.pivots

        @F.arrow_udf("array<double>")
        def pivot_distances(column: pa.Array) -> pa.Array:
            matrix = _to_matrix(column, pivots.shape[1])
            dists = np.column_stack([_distances(matrix, pivot) for pivot in pivots])
            return Lists.of_sizes(
                dists.ravel(), np.full(len(dists), len(pivots))
            ).to_arrow()

        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        with_distances = (
            vectors.withColumns(
                {"norm": F.sqrt(squared_norm), "distances": pivot_distances("vector")}
            )
            .withColumn(
                "cell", F.expr("array_position(distances, array_min(distances)) - 1")
            )
            .withColumn("place", F.struct("norm", "vec_id"))
        )
        return with_part_number(
            with_distances, ["cell"], "place", self.block_rows
        ).selectExpr(
            f"part * {len(pivots)} + cell AS block",
            "vec_id",
            "vector",
            "norm",
            "distances",
        )

    def leaders(
        self, queries: DataFrame, candidates: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Return the top ``k`` candidates for each query row, among those with the same ``keys``."""
        (num_pivots, dim), k = self.pivots.shape, self.k

        def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            distances = _to_matrix(table["distances"], num_pivots)
            return (
                table["vec_id"].to_numpy(),
                _to_matrix(table["vector"], dim),
                distances,
            )

        def search_block(query_group: pa.Table, block: pa.Table) -> pa.Table:
            results = [np.zeros((4, 0), np.int64)]
            if len(query_group) and len(block):
                index = PivotTable(*unpack(block))
                for *query, min_score in zip(
                    *unpack(query_group), query_group["needed"].to_numpy()
                ):
                    ids, scores = index.best(*query, k, min_score)
                    clipped = np.clip(scores, _LONG.min, _LONG.max)
                    columns = [
                        np.full(len(ids), query[0]),
                        ids,
                        clipped,
                        scores - clipped,
                    ]
                    results.append(np.array(columns, np.int64))
            return pa.table(
                list(np.hstack(results)), ["query_id", "vec_id", "score", "overflow"]
            )

        return _apply_cogrouped(queries, candidates, keys, search_block, _TOP_K_COLUMNS)

    def ranked(self, matches: DataFrame) -> DataFrame:
        """Merge per-block matches into each query's overall top ``k``, adding ``rank``."""
        return top_k(
            matches,
            ["query_id"],
            [F.desc("overflow"), F.desc("score"), "vec_id"],
            self.k,
        )

    def promising(
        self, queries: DataFrame, query_count: int, indexed: DataFrame
    ) -> DataFrame:
        """Return ``vec_id, block`` for the blocks each query must probe besides its own.

        A block qualifies if its upper bound reaches the query's score threshold, ``needed``.
        """
        num_pivots = len(self.pivots)

        def agg_per_pivot(agg_func: Callable[[Column], Column]) -> Column:
            return F.array(
                *(agg_func(F.col("distances")[pivot]) for pivot in range(num_pivots))
            )

        def select_blocks(query_group: pa.Table, stats: pa.Table) -> pa.Table:
            results = [np.zeros((2, 0), np.int64)]
            if len(query_group) and len(stats):
                distance_ranges = (
                    _to_matrix(stats[name], num_pivots) for name in ("near", "far")
                )
                bounds = Outlines.of(*distance_ranges, stats["top_norm"].to_numpy())
                blocks = stats["other"].to_numpy()
                query_dists = _to_matrix(query_group["distances"], num_pivots)
                query_cols = (
                    query_group[name].to_numpy()
                    for name in ("vec_id", "block", "norm", "needed")
                )
                for vec_id, own_block, norm, min_score, distances in zip(
                    *query_cols, query_dists
                ):
                    selected = blocks[
                        (bounds.caps(distances, norm) >= min_score)
                        & (blocks != own_block)
                    ]
                    results.append([np.full(len(selected), vec_id), selected])
            return pa.table(list(np.hstack(results)), ["vec_id", "block"])

        block_stats = indexed.groupBy(F.col("block").alias("other")).agg(
            agg_per_pivot(F.min).alias("near"),
            agg_per_pivot(F.max).alias("far"),
            F.max("norm").alias("top_norm"),
        )
        block_stats, block_count = materialize_with_aggregate(block_stats, F.count("*"))
        grid_rows = -(-query_count // self.block_rows)
        grid_cols = -(-block_count // _SUMMARIES_PER_TILE)
        tiled_queries = queries.withColumns(
            {
                "row": _hash_bucket(grid_rows, "vec_id"),
                "column": _explode_buckets(grid_cols),
            }
        )
        tiled_stats = block_stats.withColumns(
            {
                "row": _explode_buckets(grid_rows),
                "column": _hash_bucket(grid_cols, "other"),
            }
        )
        tile_keys = ["row", "column"]
        return _apply_cogrouped(
            tiled_queries.drop("vector"),
            tiled_stats,
            tile_keys,
            select_blocks,
            "vec_id long, block long",
        )

    def run(self, vectors: DataFrame, is_query: Column, query_count: int) -> DataFrame:
        """Search each query's own block, then every block that can't be pruned, and rank matches."""
        indexed = materialize(self.blocks(vectors))
        queries = materialize(indexed.where(is_query))
        initial_matches = self.leaders(
            queries.withColumn("needed", F.lit(-np.inf)), indexed, ["block"]
        )
        initial_matches = materialize(initial_matches)
        kth_score = F.expr(
            f"IF(count(*) = {self.k} AND min(overflow) >= 0, double(min(score)), NULL)"
        )
        thresholds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
            kth_score.alias("needed")
        )
        queries = queries.join(thresholds, "vec_id", "left").fillna({"needed": -np.inf})

        probes = materialize(self.promising(queries, query_count, indexed))
        # Replicate hot blocks and salt their queries, so that no single task receives them all.
        replica_counts = probes.groupBy("block").agg(
            F.ceil(F.count("*") / self.block_rows).alias("copies")
        )
        salted_probes = split_join(probes, replica_counts, ["block"]).select(
            "vec_id", "block", _hash_bucket(F.col("copies"), "vec_id").alias("copy")
        )
        salted_queries = split_join(salted_probes, queries.drop("block"), ["vec_id"])
        candidates = split_join(indexed, replica_counts, ["block"]).withColumn(
            "copy", _explode_buckets(F.col("copies"))
        )
        return self.ranked(
            initial_matches.union(
                self.leaders(salted_queries, candidates, ["block", "copy"])
            )
        )


def top_k_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    pivots: int = 32,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` matches.

    A query never matches itself, and ties are broken by the smaller id.

    ``vectors`` has ``vec_id`` and a ``vector`` of whole numbers of any size, stored as integers or
    doubles. ``is_query`` is a predicate on ``vec_id``. Pivots are selected from a sample of
    ``PIVOT_SAMPLE_SIZE`` rows and affect only performance. Scores are exact; the job fails if a
    score in the result overflows a long.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    ids keep the smallest vector. Shorter vectors are zero-padded, and other columns are ignored.
    If a query has fewer than ``k`` candidates, all of them are returned.
    """
    is_float = dict(vectors.dtypes)["vector"] in ("array<double>", "array<float>")
    vector = F.col("vector").cast("array<double>" if is_float else "array<long>")
    valid_vectors, (query_count, dim) = materialize_with_aggregate(
        vectors.where(
            F.isnotnull("vec_id") & F.forall(vector.cast("array<double>"), is_finite)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector")),
        F.struct(F.count_if(is_query), F.max(F.size("vector"))),
    )
    if not query_count:
        schema = "query_id long, rank int, vec_id long, score long"
        return vectors.sparkSession.createDataFrame([], schema)
    sample = hash_sample(valid_vectors, PIVOT_SAMPLE_SIZE, "vec_id").toArrow()
    search = _TopKSearch(
        _select_farthest_pivots(_to_matrix(sample["vector"], dim), pivots),
        k,
        block_rows,
    )

    error_message = F.format_string(
        "the inner product of %d and %d overflows", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    ranked = search.run(valid_vectors, is_query, query_count)
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))
