"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Each candidate is assigned to the cell of its nearest k-means centroid, and each query probes the
cells of its nearest centroids. The number of probes is calibrated on every run against an exact
search for a sample of documents, so recall doesn't degrade as the data grows. Spark partitions
queries and candidates into tiles of bounded size, and NumPy computes each tile's similarities.
"""

import logging
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.vectors import DIMENSIONS, mean_vector, unit_vector
from riskweave.operators.skew import hash_sample, split_join, top_k
from riskweave.session import shuffle_partitions
from riskweave.sources.scratch import materialize

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

MAX_CELLS = 1 << 20  # 128 MiB of broadcast centroids, reached at 70 billion candidates
TRAINING_ROWS_PER_CELL = 64
CALIBRATION_DOCUMENTS = 2_000
TILE_ROWS = 20_000
PRODUCT_ENTRIES = 1 << 22  # 32 MiB of similarities per batch

_FIT_TOLERANCE = 0.005
_MATCH_SCHEMA = "doc_id long, neighbour_id long, similarity double, defaulted boolean"


def find_nearest_loans(
    vectors: DataFrame,
    loans: DataFrame,
    k: int = 5,
    recall: float = 0.93,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find the ``k`` most similar other documents in ``loans`` for each ``doc_id, vector``.

    Similarities are exact, but only about ``recall`` of the true neighbours are found. The rest
    are in cells that weren't probed.
    """
    unit_vectors = materialize(
        vectors.select("doc_id", unit_vector("vector").alias("vector"))
    )
    unit_vectors = unit_vectors.where("array_min(vector) < 0 OR array_max(vector) > 0")
    # Duplicate vectors are interchangeable, so keep only enough of them to fill a result.
    labelled = unit_vectors.join(
        loans.select("doc_id", "defaulted"), "doc_id"
    ).withColumn("spot", F.expr("transform(vector, x -> bigint(rint(x * 1e8)))"))
    candidates = materialize(top_k(labelled, ["spot"], ["doc_id"], k + 1).drop("spot"))
    centroids = _fit_centroids(candidates.where("rank = 1"))
    index = materialize(_assign_cells(candidates.drop("rank"), centroids, 1))
    # No cell is empty, so k + 1 cells always contain at least k other documents.
    nprobe = max(k + 1, _calibrate_nprobe(unit_vectors, index, centroids, k, recall))
    log.info("searching %d of %d cells for each document", nprobe, len(centroids.value))
    queries = materialize(_assign_cells(unit_vectors, centroids, nprobe))
    queries, index = _tiles(_explode_cells(queries), _explode_cells(index), tile_rows)
    matches = queries.cogroup(index).applyInArrow(
        lambda query_tile, index_tile: _search_tile(query_tile, index_tile, k),
        _MATCH_SCHEMA,
    )
    return top_k(matches, ["doc_id"], [F.desc("similarity"), "neighbour_id"], k).drop(
        "rank"
    )


def _fit_centroids(distinct_vectors: DataFrame) -> Broadcast:
    """Fit and broadcast about 4 * sqrt(n) spherical k-means centroids, dropping empty cells."""
    num_rows = distinct_vectors.count()
    num_cells = min(4 * math.isqrt(num_rows), MAX_CELLS)
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(num_rows, 1)))
    sample = materialize(
        distinct_vectors.where(hash_bucket < TRAINING_ROWS_PER_CELL * num_cells)
    )
    centroids = _to_matrix(hash_sample(sample, num_cells, "vector").toArrow())
    broadcast = distinct_vectors.sparkSession.sparkContext.broadcast
    score = -1.0
    while True:
        clusters = _explode_cells(
            _assign_cells(sample, broadcast(centroids), 1)
        ).groupBy("cell")
        means = clusters.agg(
            mean_vector("vector").alias("vector"), F.count("*").alias("rows")
        )
        means = means.toArrow().sort_by("cell")
        norms = np.linalg.norm(_to_matrix(means), axis=1)
        sizes = means["rows"].to_numpy()
        previous_score = score
        score = norms @ sizes / max(sizes.sum(), 1)
        if score - previous_score < _FIT_TOLERANCE:
            return broadcast(centroids[means["cell"].to_numpy()])
        centroids = _to_matrix(means) / np.maximum(norms, 1e-300)[:, None]


def _calibrate_nprobe(
    unit_vectors: DataFrame,
    index: DataFrame,
    centroids: Broadcast,
    k: int,
    recall: float,
) -> int:
    """Return the number of cells to probe to reach the target ``recall`` on a sample."""
    sample = hash_sample(
        unit_vectors, CALIBRATION_DOCUMENTS, "doc_id", "vector"
    ).toArrow()
    vectors, unique_indices = np.unique(_to_matrix(sample), axis=0, return_index=True)
    sample = sample.take(unique_indices)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_tile(sample, pa.table(batch), k, "cell").to_batches()

    matches = _explode_cells(index).mapInArrow(
        brute_force_search, f"{_MATCH_SCHEMA}, cell long"
    )
    ground_truth = top_k(matches, ["doc_id"], [F.desc("similarity"), "neighbour_id"], k)
    true_cells = dict(
        ground_truth.groupBy("doc_id").agg(F.collect_list("cell")).collect()
    )
    cell_ranks = [0]
    for doc_id, vector in zip(sample["doc_id"].to_pylist(), vectors):
        similarities = centroids.value @ vector
        cell_ranks += [
            np.sum(similarities >= similarities[cell])
            for cell in true_cells.get(doc_id, [])
        ]
    return int(np.quantile(cell_ranks, recall, method="higher"))


def _assign_cells(df: DataFrame, centroids: Broadcast, cells_per_row: int) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, _ = _top_k_by_dot_product(
                _to_matrix(pa.table(batch)), centroids.value, cells_per_row
            )
            offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    return df.mapInArrow(assign, f"{df.schema.toDDL()}, cells array<long>")


def _explode_cells(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", F.explode("cells")).drop("cells")


def _tiles(queries: DataFrame, index: DataFrame, tile_rows: int):
    """Group both sides into tiles so each query-candidate pair in a cell occurs exactly once."""
    sides = {"asking": queries, "filed": index}
    query_bucket_counts, index_bucket_counts = (
        df.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias(name))
        for name, df in sides.items()
    )
    grid = materialize(query_bucket_counts.join(index_bucket_counts, "cell"))
    tile_keys = ["cell", *sides]

    def group_by_tile(side: str, other_side: str):
        return (
            split_join(sides[side], grid, ["cell"])
            .withColumn(side, F.pmod(F.xxhash64("doc_id"), side))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            .repartition(shuffle_partitions(queries.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
        )

    return group_by_tile("asking", "filed"), group_by_tile("filed", "asking")


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)


def _top_k_by_dot_product(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and dot products of each query's top ``k`` candidates, unsorted."""
    k = min(k, len(candidates))
    indices = np.zeros((len(queries), k), dtype=np.int64)
    scores = np.zeros((len(queries), k))
    batch_size = max(1, PRODUCT_ENTRIES // max(len(candidates), 1))
    for start in range(0, len(queries) if k else 0, batch_size):
        batch = slice(start, start + batch_size)
        batch_scores = queries[batch] @ candidates.T
        indices[batch] = np.argpartition(batch_scores, -k, axis=1)[:, -k:]
        scores[batch] = np.take_along_axis(batch_scores, indices[batch], axis=1)
    return indices, scores


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, *extra_columns: str
) -> pa.Table:
    indices, scores = _top_k_by_dot_product(
        _to_matrix(queries), _to_matrix(candidates), k + 1
    )
    query_ids = np.repeat(queries["doc_id"].to_numpy(), indices.shape[1])
    neighbours = candidates.select(["doc_id", "defaulted", *extra_columns]).take(
        indices.ravel()
    )
    matches = pa.table(
        {
            "doc_id": query_ids,
            "neighbour_id": neighbours["doc_id"],
            "similarity": scores.ravel().clip(-1, 1),
            **{name: neighbours[name] for name in ("defaulted", *extra_columns)},
        }
    )
    return matches.filter(query_ids != neighbours["doc_id"].to_numpy())
