"""Group spelling variants in a corpus under their more frequent forms.

A single edit leaves one half of a word unchanged, so each half is matched exactly in an FM-index of
the vocabulary and extended across the other half with one edit. The vocabulary grows with the
corpus, so the index is sharded: a word is assigned to a shard by the hash of its exact half, which
co-locates it with every candidate reachable from that half. If too many words share a half, the
other half is bisected repeatedly until no group is oversized. No words are dropped.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import ascii_lower, is_non_empty
from riskweave.llm.corpus import doc_id, sanitised_text
from riskweave.llm.fm_index import WordIndex
from riskweave.operators.skew import split_join
from riskweave.session import shuffle_partitions
from riskweave.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_aggregate,
)

LATIN_RUN = r"[A-Za-zÀ-ÿ]++"

# Target size of an index shard and maximum size of a group, both in code points.
SHARD_LETTERS = 1 << 18
GROUP_LETTERS = 1 << 14

_SHARDS_PER_TASK = 4


def word_occurrences(docs: DataFrame, pattern: str = LATIN_RUN) -> DataFrame:
    """Return ``doc_id, word`` for every pattern match in each full text, with A-Z lowercased.

    Null or empty text produces no rows. Rows with a null or duplicate ``doc_id`` are processed
    normally, and extra columns are ignored.
    """
    words = F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word")
    occurrences = docs.select(doc_id(), sanitised_text()).select("doc_id", words)
    return occurrences.withColumn("word", ascii_lower("word"))


def frequent_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return ``word, n`` for words that meet the minimum length (in code points) and count."""
    counts = occurrences.groupBy("word").agg(
        F.count_if(F.length("word") >= min_length).alias("n")
    )
    return counts.where(F.col("n") >= max(min_count, 1))


def _bisect_assignments(seats: DataFrame) -> DataFrame:
    """Split each group assignment in two by bisecting its edit range ``[first, end)``.

    Offsets refer to the longer word of a pair, whose length is ``span``. Words share a ``group``
    if they are identical outside the edit range.
    """
    midpoint = "int((first + end) DIV 2)"
    halves = f"stack(2, first, {midpoint}, {midpoint}, end) AS (first, end)"
    group_key = "xxhash64(span, left(word, first), right(word, span - end)) AS group"
    return (
        seats.selectExpr("word", "n", "span", halves)
        .where("first < end")
        .selectExpr("*", group_key)
    )


def _build_group_assignments(
    words: DataFrame, max_group_chars: int
) -> tuple[DataFrame, int]:
    """Return assignments to size-bounded candidate groups, and their total size in code points.

    Each word is compared with words of the same length and words one code point shorter, so it is
    assigned under two ``span`` values.
    """
    assignments = words.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS span"
    )
    assignments = assignments.selectExpr("*", "0 AS first", "span AS end")
    # Two words can match outside every edit range (e.g. aaa and aaaa), but three cannot.
    is_oversized = f"sum(length(word)) > {max_group_chars} AND count(*) > 2 AND max(end - first) > 1"
    totals = F.expr("(count_if(crowded), sum(IF(crowded, 0, length(word))))")
    completed, total_chars = [], 0
    while True:
        assignments = _bisect_assignments(assignments)
        groups = assignments.groupBy("group").agg(
            F.expr("count(*) > 1 AND bool_or(length(word) = span) AS hopeful"),
            F.expr(is_oversized).alias("crowded"),
        )
        candidates = split_join(
            assignments, groups.where("hopeful").drop("hopeful"), ["group"]
        )
        candidates, (num_pending, new_chars) = materialize_with_aggregate(
            candidates, totals
        )
        completed.append(candidates.where("NOT crowded"))
        total_chars += new_chars or 0
        if not num_pending:
            return reduce(DataFrame.union, completed).drop("crowded"), total_chars
        assignments = candidates.where("crowded")


def _search_shard(seats: pa.Table) -> pa.Table:
    """Search one shard and return each word's neighbour count and most frequent neighbour."""
    words = seats["word"].unique().sort()
    word_ids = pc.index_in(seats["word"], words).to_numpy()
    counts = np.zeros(len(words), np.int64)
    counts[word_ids] = seats["n"].to_numpy()

    index = WordIndex(words.to_pylist())
    span, start, end = (seats[name].to_numpy() for name in ("span", "first", "end"))
    is_query = span == index.lengths[word_ids]
    pairs = index.one_error(word_ids[is_query], start[is_query], end[is_query])
    # Reverse each deletion pair to get the corresponding insertion for the shorter word.
    is_deletion = index.lengths[pairs[1]] < index.lengths[pairs[0]]
    source_ids, neighbour_ids = np.hstack([pairs, pairs[::-1, is_deletion]])

    order = np.lexsort((neighbour_ids, -counts[neighbour_ids], source_ids))
    source_ids, first_indices, num_neighbours = np.unique(
        source_ids[order], return_index=True, return_counts=True
    )
    best_ids = neighbour_ids[order[first_indices]]
    columns = [
        words.take(source_ids),
        counts[source_ids],
        num_neighbours,
        words.take(best_ids),
        counts[best_ids],
    ]
    return pa.table(columns, names=["word", "n", "n_near", "near", "near_n"])


def _find_near_words(
    words: DataFrame, target_shard_chars: int, max_group_chars: int
) -> DataFrame:
    """Return ``word, n, n_near`` and the most frequent neighbour (``near, near_n``) per word."""
    assignments, total_chars = _build_group_assignments(words, max_group_chars)
    num_partitions = shuffle_partitions(words.sparkSession)
    num_shards = max(
        -(-total_chars // target_shard_chars), _SHARDS_PER_TASK * num_partitions
    )
    shard_results = (
        assignments.withColumn("shard", F.pmod("group", F.lit(num_shards)))
        .drop("group")
        .repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            _search_shard, "word string, n long, n_near long, near string, near_n long"
        )
    )
    return (
        shard_results.unionByName(
            words.withColumn("n_near", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.expr(
                "min((-near_n AS rarity, near)) FILTER (WHERE near IS NOT NULL) AS best"
            ),
        )
        .selectExpr("word", "n", "n_near", "best.near", "-best.rarity AS near_n")
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``word, root`` for words that have a ``form``, using pointer doubling."""
    pointers = word_forms.selectExpr("word", "form AS root").dropna()
    previous = []
    num_updated = True
    while num_updated:
        next_pointers = split_join(
            pointers, pointers.toDF("root", "beyond"), ["root"], "left"
        ).selectExpr(
            "word", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS moved"
        )
        materialized, num_updated = materialize_with_aggregate(
            next_pointers, F.count_if("moved")
        )
        drop_materialized(*previous)
        pointers = materialized.drop("moved")
        previous = [materialized]
    return pointers


def group_variants(
    vocabulary: DataFrame,
    ratio: float = 2,
    target_shard_chars: int = SHARD_LETTERS,
    max_group_chars: int = GROUP_LETTERS,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each word in a ``word, n`` table.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is the total neighbour count. ``form`` is the neighbour with the largest ``n``, with
    ties broken by ascending code point order, provided it is at least ``ratio`` times as frequent;
    otherwise it is null. ``root`` is the end of the ``form`` chain and may be the word itself.

    Words may be of any length and script. Null or empty words and rows without a positive ``n`` are
    filtered out. Counts for duplicate words are summed, extra columns are ignored, and empty input
    produces empty output. ``target_shard_chars`` and ``max_group_chars`` only affect partitioning.
    """
    if ratio <= 1:
        raise ValueError("the ratio must be above 1, or forms could lead in a circle")
    valid_words = vocabulary.select("word", "n").where(
        is_non_empty("word") & (F.col("n") > 0)
    )
    words = materialize(
        valid_words.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )
    meets_ratio = F.col("near_n") >= ratio * F.col("n")
    word_forms = materialize(
        _find_near_words(words, target_shard_chars, max_group_chars).select(
            "word",
            F.when(meets_ratio, F.col("near")).alias("form"),
            "n",
            "n_near",
            F.when(meets_ratio, F.col("near_n")).alias("form_n"),
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
