"""Exact Jaccard similarity self-join on shingle sets, using partition-based filtering.

The symmetric difference of two similar sets has an upper bound, called the *reach*. Each size band
hashes shingles into more segments than that, so by the pigeonhole principle similar sets have a
segment that is equal or differs by one shingle (Deng, Li, Wen and Feng, PVLDB 2015). The steps:

1. Deduplicate identical sets, keeping one representative.
2. Count segment signatures and prune sets with more unique segments than their reach, since they
   cannot match.
3. Build an inverted index on the remaining segments and their one-deletion neighbourhoods.
4. Allocate each set a budget of reach + 1 units across its cheapest segments: one to probe a
   segment, a second to also probe its neighbourhood. This avoids frequent segments.
5. Group probes into blocks by the minimum document ID for their signature, and verify each block
   in tiles of bounded size. A tile returns one row per set, never one per pair.

Large near-duplicate clusters avoid pairwise comparison. When counting links, each set in a skewed
block is compared with the block's consensus set: those close enough are guaranteed to form a
clique, so only their count is needed. When only components are needed, a linear pass connects most
of a skewed block. In both cases all other pairs are verified as usual, so the result is exact.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.graph.components import find_component_roots
from riskweave.llm.arrays import (
    Lists,
    Words,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    shingles,
)
from riskweave.llm.corpus import (
    Columns,
    doc_id,
    map_batches,
    only,
    version,
    sanitised_text,
)
from riskweave.operators.skew import materialize_if_nonempty, split_join, top_k
from riskweave.session import shuffle_partitions
from riskweave.sources.scratch import materialize

TILE_SETS = 512
SHINGLES_PER_SET = 1024
SKEW_THRESHOLD_ROWS = 2
CONSENSUS_SETS = 15

_GRID_KEYS = ["block", "part"]
_COLUMNS_PER_CHUNK = 4096


class _BandAssignment(NamedTuple):
    """Assignments of each set to its size band and, if it can match there, the band below.

    ``visiting`` marks the assignments to the lower band.
    """

    rows: np.ndarray
    bands: np.ndarray
    visiting: np.ndarray
    reaches: np.ndarray
    segments: np.ndarray


class Partitioning:
    """Size bands and segments for a given shingle width and similarity threshold."""

    def __init__(self, width: int, threshold: float):
        if not 0.5 <= threshold <= 1:
            raise ValueError("the threshold must be from 0.5 to 1")
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        growth = max(self.threshold**-2, Fraction(3, 2))
        upper_bounds = [4]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * growth))
        self.tops = np.array(upper_bounds)

    def sets(self, texts: pa.Array) -> Lists:
        """Return the sorted, distinct shingles of each text."""
        return shingles(Words.of(texts).hashes(), self.width).distinct()

    def place(self, sizes: np.ndarray) -> _BandAssignment:
        """Assign sets to bands by size. A pair is compared in the band of its smaller set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        primary_bands = np.searchsorted(self.tops, sizes)
        in_lower = (primary_bands > 0) & (
            sizes * numerator <= self.tops[primary_bands - 1] * denominator
        )
        rows = np.repeat(np.arange(len(sizes)), 1 + in_lower)
        band_offsets = concat_ranges(0, 1 + in_lower)
        bands = primary_bands[rows] - band_offsets
        max_reach = self.tops[bands] * (denominator - numerator) // numerator
        reaches = np.minimum(
            sizes[rows] * (denominator - numerator) // numerator, max_reach
        )
        return _BandAssignment(
            rows, bands, band_offsets > 0, reaches, max_reach + max_reach // 8 + 2
        )

    def signatures(
        self, sets: Lists, assignment: _BandAssignment
    ) -> tuple[Lists, Lists]:
        """Return the segment signatures per band assignment and the shingles per segment.

        Signatures are sums, so a shingle can be deleted by subtracting it.
        """
        assigned = sets.take(assignment.rows)
        counts = assignment.segments
        high_bits = (assigned.values >> 32) + (1 << 31)
        segment_ids = high_bits * np.repeat(counts, assigned.sizes) >> 32
        segment_ids += np.repeat(sizes_to_offsets(counts)[:-1], assigned.sizes)
        members = Lists.of_sizes(
            assigned.values, np.bincount(segment_ids, minlength=counts.sum())
        )
        salts = splitmix64(concat_ranges(assignment.bands << 32, counts))
        return Lists.of_sizes(salts + members.reduce(members.values), counts), members


def _assign_representatives(docs: DataFrame, scheme: Partitioning) -> DataFrame:
    """Return one row per ``doc_id`` with its set's ``representative`` and number of copies."""

    def compute_set_metadata(batch: pa.RecordBatch) -> Columns:
        sets = scheme.sets(batch["text"])
        assignment = scheme.place(sets.sizes)
        sums = np.column_stack(
            [sets.reduce(sets.values), sets.reduce(splitmix64(sets.values))]
        )
        digests = Lists.of_sizes(sums.ravel(), np.full(len(sums), 2)).to_binary()
        bands = pa.StructArray.from_arrays(
            [assignment.bands, assignment.reaches], ["band", "reach"]
        )
        bands_per_doc = Lists.of_sizes(bands, np.bincount(assignment.rows)).to_arrow()
        return batch["doc_id"], sets.sizes, batch["version"], digests, bands_per_doc

    metadata = materialize(
        map_batches(
            docs.select(doc_id(), version(), sanitised_text()).dropna(subset="doc_id"),
            compute_set_metadata,
            "doc_id long, n_shingles long, version long, digest binary,"
            " placings array<struct<band: long, reach: long>>",
        )
        .groupBy("doc_id")
        .agg(
            F.expr("max((n_shingles, version, digest, placings)) AS set"),
            F.count("*").alias("n"),
        )
        .selectExpr("doc_id", "n > 1 AS repeated", "set.*")
    )
    representatives = (
        metadata.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("representative"), F.count("*").alias("copies"))
    )
    return materialize(
        split_join(metadata, representatives, ["digest"], "left").drop("digest")
    )


def _find_candidate_sets(
    docs: DataFrame, representatives: DataFrame, scheme: Partitioning
) -> DataFrame:
    """Return the representatives that share enough segments with others to possibly match."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        sets = scheme.sets(batch["text"])
        assignment = scheme.place(sets.sizes)
        signatures, _ = scheme.signatures(sets, assignment)
        rows = signatures.rows
        return (
            signatures.values,
            batch["doc_id"].take(assignment.rows[rows]),
            assignment.bands[rows],
        )

    texts = only(docs, representatives).select(doc_id(), sanitised_text())
    unshared_counts = (
        map_batches(texts, compute_signatures, "signature long, doc_id long, band long")
        .groupBy("signature")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("band").alias("band"),
        )
        .where("n = 1")
        .groupBy("doc_id", "band")
        .agg(F.count("*").alias("unshared"))
    )
    return (
        representatives.select("doc_id", "version", F.inline("placings"))
        .join(unshared_counts, ["doc_id", "band"], "left")
        .where("coalesce(unshared, 0) <= reach")
    )


def _build_postings(sets: DataFrame, scheme: Partitioning) -> DataFrame:
    """Index the full and ``deleted`` segments that have a match, with counts per signature."""

    def build_entries(batch: pa.RecordBatch) -> Columns:
        shingle_sets = Lists.from_binary(batch["shingles"], np.int64)
        assignment = scheme.place(shingle_sets.sizes)
        signatures, members = scheme.signatures(shingle_sets, assignment)
        segment_ids = np.concatenate([np.arange(len(signatures.values)), members.rows])
        removed = np.concatenate([np.zeros_like(signatures.values), members.values])
        rows = signatures.rows[segment_ids]
        spare_units = pa.array(
            2 * assignment.segments - assignment.reaches - 1, mask=assignment.visiting
        )
        return (
            signatures.values[segment_ids] - removed,
            np.arange(len(segment_ids)) >= len(signatures.values),
            batch["doc_id"].take(assignment.rows[rows]),
            segment_ids - signatures.offsets[rows],
            spare_units.take(rows),
        )

    schema = (
        "signature long, deleted boolean, doc_id long, segment long, spare_units long"
    )
    entries = map_batches(sets.select("doc_id", "shingles"), build_entries, schema)
    counts = entries.groupBy("signature").agg(
        F.count_if(~F.col("deleted")).alias("wholes"),
        F.count_if("deleted").alias("deletions"),
        F.min("doc_id").alias("block"),
    )
    matched_signatures = counts.where("wholes > 0 AND wholes + deletions > 1")
    return materialize(split_join(entries, matched_signatures, ["signature"]))


def _select_probes(postings: DataFrame) -> DataFrame:
    """Return ``doc_id, block, signature, deleted`` for the posting lists each set will probe.

    Lower-band assignments have null ``spare_units`` and are indexed but never probe. The others
    skip their most expensive units; a segment's second unit is never selected before its first.
    """
    candidate_probes = (
        postings.dropna(subset="spare_units")
        .selectExpr(
            "* EXCEPT (deleted)",
            """stack(2,
                1, IF(deleted, 0, wholes - 1), false,
                2, IF(deleted, wholes, deletions), NOT deleted
            ) AS (unit, cost, deleted)""",
        )
        .where("cost > 0")
    )
    first_cost, second_cost = (
        F.expr(f"sum(IF(unit = {unit}, cost, 0))") for unit in (1, 2)
    )
    cost_window = Window.partitionBy("doc_id").orderBy(
        F.desc("cost"), F.desc("unit"), "segment"
    )
    selected_units = (
        candidate_probes.groupBy("doc_id", "spare_units", "segment")
        .agg(
            first_cost.alias("first"),
            F.greatest(first_cost, second_cost).alias("second"),
        )
        .selectExpr("*", "stack(2, 1, first, 2, second) AS (unit, cost)")
        .withColumn("place", F.row_number().over(cost_window))
        .where("place > spare_units")
    )
    probes = candidate_probes.join(
        selected_units, ["doc_id", "segment", "unit"], "left_semi"
    )
    return materialize(probes.select("doc_id", "block", "signature", "deleted"))


def _build_memberships(postings: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the blocks it probes (``sought``) and all of its ``blocks``."""
    probes = _select_probes(postings)
    join_keys = ["signature", "deleted"]
    matches = split_join(postings, probes.select(*join_keys).distinct(), join_keys)
    return materialize(
        probes.selectExpr("doc_id", "block", "block AS sought")
        .unionByName(matches.select("doc_id", "block"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.collect_set("sought").alias("sought"),
            F.collect_set("block").alias("blocks"),
        )
    )


def _build_block_assignments(members: DataFrame, tile_sets: int) -> DataFrame:
    """Return one narrow row per set and block, with the ``load`` the set adds to a tile.

    Within a ``part`` of a block, every probe-side set (``seeks``) is compared with every
    build-side set (``offered``).
    """
    load = F.greatest(F.col("n_shingles") / SHINGLES_PER_SET, F.lit(1)) / tile_sets
    return materialize(
        members.withColumn("block", F.explode("blocks")).select(
            "doc_id",
            "block",
            F.lit(0).alias("part"),
            load.alias("load"),
            F.array_contains("sought", F.col("block")).alias("seeks"),
            F.lit(True).alias("offered"),
        )
    )


def _compute_tile_grids(seats: DataFrame) -> DataFrame:
    """Count the tile ``rows`` and ``columns`` for each part that has sets on both sides."""
    rows = F.expr("ceil(sum(load) FILTER (WHERE seeks)) AS rows")
    columns = F.expr("ceil(sum(load) FILTER (WHERE offered)) AS columns")
    return seats.groupBy(*_GRID_KEYS).agg(rows, columns).dropna()


def _tiles(seats: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each probe-side set across a tile row and each build-side set down a column."""
    grid_positions = split_join(
        seats, _compute_tile_grids(seats), _GRID_KEYS
    ).selectExpr(
        "doc_id",
        *_GRID_KEYS,
        "IF(seeks, pmod(xxhash64(doc_id), rows), NULL) AS own_row",
        "IF(offered, pmod(xxhash64(doc_id), columns), NULL) AS own_column",
        "IF(offered, int(rows), 0) AS rows_met",
        "IF(seeks, int(columns), 0) AS columns_met",
    )
    return members.join(grid_positions, "doc_id").selectExpr(
        "* EXCEPT (rows_met, columns_met)",
        """inline(array_union(
            transform(
                array_repeat(own_column, rows_met),
                (own, r) -> (bigint(r) AS tile_row, own AS tile_column)
            ),
            transform(
                array_repeat(own_row, columns_met),
                (own, c) -> (own AS tile_row, bigint(c) AS tile_column)
            )
        ))""",
    )


def _count_overlaps(sets: Lists, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return intersection sizes between ``left`` and ``right`` rows; not valid for self-pairs."""
    order = np.argsort(sets.values)
    boundaries = np.flatnonzero(np.diff(sets.values[order]))
    counts = np.diff(boundaries, prepend=-1, append=len(order) - 1)
    rows = sets.rows[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_offsets = [*sizes_to_offsets(counts)[:-1:_COLUMNS_PER_CHUNK], len(rows)]
    for start, end in pairwise(chunk_offsets):
        chunk_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(sets.sizes), chunk_columns[-1] + 1), np.float32)
        incidence[rows[start:end], chunk_columns] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _find_local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest row index in the connected component of each of ``size`` rows."""
    roots = np.arange(size)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    return roots


def _find_all_links(
    seats: DataFrame, members: DataFrame, threshold: Fraction, apart: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id, root, links`` per linked set and tile, counting each link in one tile.

    Only pairs of members with different values in the ``apart`` column are considered.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        block, _, tile_row, tile_column = (field.as_py() for field in key)
        tile = tile.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
        ids, sizes, copies = (
            tile[name].to_numpy() for name in ("doc_id", "n_shingles", "copies")
        )
        probe_rows = np.flatnonzero(tile["own_row"].to_numpy() == tile_row)
        build_rows = np.flatnonzero(tile["own_column"].to_numpy() == tile_column)

        overlaps = _count_overlaps(
            Lists.from_binary(tile["shingles"], np.int64), probe_rows, build_rows
        )
        union = sizes[probe_rows, None] + sizes[build_rows] - overlaps
        linked = (overlaps * denominator >= union * numerator) & (
            probe_rows[:, None] < build_rows
        )
        groups = tile[apart].to_numpy()
        linked &= groups[probe_rows, None] != groups[build_rows]
        if linked.any():
            block_lists = pa.chunked_array(
                tile["sought"].chunks + tile["blocks"].chunks
            )
            blocks = Lists.from_arrow(block_lists)
            earlier_blocks = blocks.where(blocks.values < block)
            linked &= (
                _count_overlaps(earlier_blocks, probe_rows, build_rows + len(tile)) == 0
            )

        left, right = (
            side[idx] for side, idx in zip((probe_rows, build_rows), np.nonzero(linked))
        )
        links = np.zeros(len(tile), np.int64)
        np.add.at(
            links, np.concatenate([left, right]), copies[np.concatenate([right, left])]
        )
        roots = ids[_find_local_roots(len(tile), left, right)]
        return pa.table({"doc_id": ids, "root": roots, "links": links}).filter(
            links > 0
        )

    tiles = _tiles(seats, members)
    key = [*_GRID_KEYS, "tile_row", "tile_column"]
    grouped = tiles.repartition(shuffle_partitions(tiles.sparkSession), *key).groupBy(
        *key
    )
    return materialize(
        grouped.applyInArrow(verify_tile, "doc_id long, root long, links long")
    )


def _partition_into_rings(seats: DataFrame, skewed_blocks: DataFrame) -> DataFrame:
    """Split each skewed block into a ring of single-tile parts, two adjacent parts per set."""
    part_counts = skewed_blocks.selectExpr("block", "3 * columns AS parts")
    return (
        split_join(seats, part_counts, ["block"])
        .withColumn("step", F.explode(F.lit([0, 1])))
        .withColumn(
            "part", F.expr("(pmod(xxhash64(block, doc_id), parts) + step) % parts")
        )
        .withColumn("seeks", F.lit(True))
        .select(*seats.columns)
    )


def _get_unresolved_assignments(seats: DataFrame, roots: DataFrame) -> DataFrame:
    """Return assignments for all pairs except those within a block's largest known component.

    In part 0, sets outside that component probe all sets; in part 1, sets inside it probe those
    outside.
    """
    with_roots = materialize(seats.join(roots, "doc_id", "left"))
    sizes = with_roots.dropna(subset="root").groupBy("block", "root").count()
    largest = sizes.groupBy("block").agg(
        F.expr("max_by(root, (count, root)) AS largest")
    )
    return materialize(
        split_join(with_roots, largest, ["block"], "left")
        .withColumn("inside", F.expr("(root = largest) IS TRUE"))
        .selectExpr(
            "doc_id",
            "block",
            "load",
            """stack(2,
                0, seeks AND NOT inside, true,
                1, seeks AND inside, NOT inside
            ) AS (part, seeks, offered)""",
        )
        .where("seeks OR offered")
    )


def _compute_consensus(key: tuple, voters: pa.Table) -> pa.Table:
    """Compute a block's ``centre``: the shingles present in a majority of the given sets."""
    shingle_sets = Lists.from_binary(voters["shingles"], np.int64)
    values, counts = np.unique(shingle_sets.values, return_counts=True)
    centre = values[2 * counts > len(voters)]
    return pa.table({"block": [key[0].as_py()], "centre": [centre.tobytes()]})


def _find_cliques(
    seats: DataFrame, skewed_blocks: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id, root, links`` for disjoint groups in which every pair must be linked.

    Two sets containing ``a`` and ``b`` of a centre's ``c`` shingles share at least ``a + b - c``.
    A set is included if it contributes its half of the required overlap. The bound holds for any
    centre, so sampling only ``CONSENSUS_SETS`` sets per block affects runtime but not correctness.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def filter_clique_members(batch: pa.RecordBatch) -> Columns:
        combined = Lists.from_binary(batch["both"], np.int64)
        sizes = batch["n_shingles"].to_numpy()
        overlaps = combined.sizes - combined.distinct().sizes
        centre_sizes = combined.sizes - sizes
        in_clique = (2 * overlaps - centre_sizes) * (
            numerator + denominator
        ) >= 2 * sizes * numerator
        return batch.select(["doc_id", "block", "copies"]).filter(in_clique).columns

    primary_blocks = materialize(
        split_join(seats, skewed_blocks, _GRID_KEYS)
        .groupBy("doc_id")
        .agg(F.expr("max_by(block, (columns, block)) AS block"))
    )
    centres = materialize(
        top_k(
            primary_blocks, ["block"], [F.xxhash64("doc_id"), "doc_id"], CONSENSUS_SETS
        )
        .join(members.select("doc_id", "shingles"), "doc_id")
        .groupBy("block")
        .applyInArrow(_compute_consensus, "block long, centre binary")
    )
    with_centres = split_join(
        members.join(primary_blocks, "doc_id"), centres, ["block"]
    ).select(
        "doc_id",
        "block",
        "copies",
        "n_shingles",
        F.concat("shingles", "centre").alias("both"),
    )
    cliques = materialize(
        map_batches(
            with_centres, filter_clique_members, "doc_id long, block long, copies long"
        )
    )
    totals = cliques.groupBy("block").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("n")
    )
    return split_join(cliques, totals, ["block"]).selectExpr(
        "doc_id", "root", "n - copies AS links"
    )


def _count_links(
    seats: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute the components and link totals of ``_find_all_links`` without verifying cliques."""
    skewed_blocks = materialize_if_nonempty(
        _compute_tile_grids(seats).where(F.col("rows") > SKEW_THRESHOLD_ROWS)
    )
    if skewed_blocks is None:
        return _find_all_links(seats, members, threshold)
    cliques = materialize(_find_cliques(seats, skewed_blocks, members, threshold))
    roots = cliques.drop("links")
    with_roots = members.join(roots, "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    return cliques.union(
        _find_all_links(
            _get_unresolved_assignments(seats, roots),
            with_roots,
            threshold,
            apart="root",
        )
    )


def _find_spanning_links(
    seats: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id, root`` edges with the same connected components as ``_find_all_links``."""
    skewed_blocks = materialize_if_nonempty(
        _compute_tile_grids(seats).where(F.col("rows") > SKEW_THRESHOLD_ROWS)
    )
    if skewed_blocks is None:
        return _find_all_links(seats, members, threshold).drop("links")
    roots = materialize(
        _merge_roots(
            _find_all_links(
                _partition_into_rings(seats, skewed_blocks), members, threshold
            )
        )
    )
    return roots.union(
        _find_all_links(
            _get_unresolved_assignments(seats, roots), members, threshold
        ).drop("links")
    )


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Merge ``doc_id, root`` edges across tiles so each connected component has one root."""
    roots = find_component_roots(edges.selectExpr("doc_id AS a", "root AS b"))
    return roots.selectExpr("vertex AS doc_id", "root")


def _run_similarity_join(
    docs: DataFrame,
    width: int,
    threshold: float,
    tile_sets: int,
    find_links: Callable[[DataFrame, DataFrame, Fraction], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return ``_assign_representatives`` rows with ``component_id``, and ``find_links`` output."""
    scheme = Partitioning(width, threshold)
    documents = _assign_representatives(docs, scheme)
    representatives = documents.where("doc_id = representative")
    sets = materialize(
        map_batches(
            only(docs, _find_candidate_sets(docs, representatives, scheme)).select(
                doc_id(), sanitised_text()
            ),
            lambda batch: (batch["doc_id"], scheme.sets(batch["text"]).to_binary()),
            "doc_id long, shingles binary",
        )
        .dropDuplicates(["doc_id"])
        .join(representatives.select("doc_id", "n_shingles", "copies"), "doc_id")
    )
    members = sets.join(_build_memberships(_build_postings(sets, scheme)), "doc_id")
    edges = find_links(
        _build_block_assignments(members, tile_sets), members, scheme.threshold
    )

    roots = materialize(
        _merge_roots(edges).withColumnRenamed("doc_id", "representative")
    )
    min_ids = roots.groupBy("root").agg(F.min("representative").alias("smallest"))
    labelled_roots = split_join(roots, min_ids, ["root"])
    components = split_join(documents, labelled_roots, ["representative"], "left")
    component_id = F.coalesce("smallest", "representative", "doc_id")
    return components.withColumn("component_id", component_id), edges


def similarity_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, tile_sets: int = TILE_SETS
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every document.

    Each document is represented by its distinct ``width``-word shingles, with A-Z lower-cased and
    compared by 64-bit hash; shorter texts produce one shingle. Two documents are linked if their
    Jaccard similarity is at least ``threshold``. ``n_links`` counts a document's links, and
    ``component_id`` is the minimum ``doc_id`` in its connected component, including its own.

    Null texts and texts without words have an empty set and no links. Rows with a null ``doc_id``
    are excluded. Rows with the same ``doc_id`` count as one document, using the largest set.
    Text length is unlimited, other columns are ignored, and empty input gives empty output.
    """
    components, edges = _run_similarity_join(
        docs, width, threshold, tile_sets, _count_links
    )
    link_counts = edges.groupBy(F.col("doc_id").alias("representative")).agg(
        F.expr("sum(links) AS n")
    )
    return split_join(components, link_counts, ["representative"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "ifnull(n, 0) + ifnull(copies - 1, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, tile_sets: int = TILE_SETS
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the lowest ID in each of ``similarity_classes``.

    Links are not counted, so the cost of a near-duplicate cluster is linear rather than quadratic
    in its size, provided it is well connected. All rows with a null ``doc_id`` are kept.
    """
    components, _ = _run_similarity_join(
        docs, width, threshold, tile_sets, _find_spanning_links
    )
    canonical = materialize(
        components.where("doc_id = component_id").select(
            "doc_id", "version", "repeated"
        )
    )
    unique_docs = only(docs, canonical.where("NOT repeated"))
    deduplicated_docs = only(docs, canonical.where("repeated")).dropDuplicates(
        ["doc_id"]
    )
    return unique_docs.union(deduplicated_docs).union(docs.where(F.isnull("doc_id")))
