"""Joins and rankings that stay parallel under data skew.

Hot keys are common in this data because of placeholder IDs and mobiles, brokers and frequent tokens.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.text import ColumnOrName
from riskweave.session import shuffle_partitions
from riskweave.sources.scratch import materialize

CHUNK = "_chunk"

_RIGHT_KEY_PREFIX = "_right_"


def split_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join that stays eligible for AQE skew join optimization.

    Spark won't split a skewed join if one side is already partitioned by the join key, or if a
    downstream operator relies on the join's partitioning. Null-safe equality forces a new shuffle
    on both sides, and re-deriving the key columns hides that partitioning from the downstream
    operator, which then pre-aggregates as usual. Null keys match each other. No join hints are
    used, so a side is broadcast only if it is below Spark's broadcast threshold.
    """
    joined = _join_on(left, right, keys, "<=>", how, where)
    key_exprs = {key: f"IF(`{key}` IS NULL, NULL, `{key}`) AS `{key}`" for key in keys}
    return joined.selectExpr(
        *(
            key_exprs.get(name, f"`{name}`")
            for name in _columns_without_right_keys(joined)
        )
    )


def _join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    equality_op: str,
    how: str,
    where: Column | None,
) -> DataFrame:
    """Join with the right-side keys renamed to avoid ambiguous columns in self-joins."""
    condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{_RIGHT_KEY_PREFIX}{key}`" for key in keys
        )
    )
    renamed = right.withColumnsRenamed({key: _RIGHT_KEY_PREFIX + key for key in keys})
    return left.join(renamed, condition if where is None else condition & where, how)


def _columns_without_right_keys(joined: DataFrame) -> list[str]:
    return [name for name in joined.columns if not name.startswith(_RIGHT_KEY_PREFIX)]


def semi_join_keys(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs in the single-column ``keys_df``. Null keys never match."""
    return split_join(df, keys_df.toDF(key).dropna().distinct(), [key])


def find_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return keys with more than ``threshold`` rows, with the row count as ``key_rows``."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("key_rows"))
    return key_counts.where(F.col("key_rows") > threshold)


def materialize_if_nonempty(keys: DataFrame) -> DataFrame | None:
    """Materialize hot keys so the join planner knows their size, or return ``None`` if empty."""
    return None if keys.isEmpty() else materialize(keys)


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular and hot-key rows (if any), using keys from ``materialize_if_nonempty``."""
    if hot_keys is None:
        return df, None
    return tuple(
        split_join(df, hot_keys, hot_keys.columns, how)
        for how in ("left_anti", "left_semi")
    )


def _chunk_count(chunk_rows: int) -> Column:
    return F.ceil(F.coalesce("key_rows", F.lit(1)) / chunk_rows)


def with_chunks(
    df: DataFrame,
    keys: Sequence[str],
    chunk_rows: int,
    hot_keys: DataFrame | None = None,
    hash_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a ``CHUNK`` salt that splits a key's distinct rows into chunks of about ``chunk_rows``.

    Rows with the same key and ``hash_cols`` (all columns by default) share a chunk. Pass the
    materialized result of ``find_hot_keys`` so Spark knows it is small and can avoid shuffling
    ``df``.
    """
    hot_keys = find_hot_keys(df, keys, chunk_rows) if hot_keys is None else hot_keys
    salt = F.pmod(F.xxhash64(*(hash_cols or df.columns)), _chunk_count(chunk_rows))
    return (
        split_join(df, hot_keys, keys, "left").withColumn(CHUNK, salt).drop("key_rows")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    chunk_rows: int = 256,
    left_is_saved: bool = False,
) -> DataFrame:
    """Run a salted inner or left join for keys that have many rows on both sides.

    Such a key can be too small in bytes for Spark to detect as skewed, yet produce a huge result.
    Its left rows are salted into chunks, its right rows are replicated to each chunk, and the
    chunks are distributed across all tasks. Regular keys have one chunk and aren't replicated.

    Set ``left_is_saved`` if ``left`` is cheap to read twice. Its key counts are then computed up
    front, which saves a shuffle on each side.
    """
    hot_keys = find_hot_keys(left, keys, chunk_rows)
    if left_is_saved:
        hot_keys = materialize(hot_keys)
    replicated_right = (
        split_join(right, hot_keys, keys, "left")
        .withColumn(
            CHUNK, F.explode(F.sequence(F.lit(0), _chunk_count(chunk_rows) - 1))
        )
        .drop("key_rows")
    )
    salted_keys = [*keys, CHUNK]
    num_partitions = shuffle_partitions(left.sparkSession)
    salted_left = with_chunks(left, keys, chunk_rows, hot_keys).repartition(
        num_partitions, *salted_keys
    )
    joined = _join_on(salted_left, replicated_right, salted_keys, "=", how, where).drop(
        CHUNK
    )
    return joined.select(*_columns_without_right_keys(joined))


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based ``rank``.

    For ``k`` up to 1,000, Spark also applies the limit in each task before the shuffle, so a hot
    key shuffles at most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def hash_sample(df: DataFrame, size: int, *columns: ColumnOrName) -> DataFrame:
    """Sample up to ``size`` rows from a materialized table by hashing ``columns``.

    A pre-filter drops nearly all rows so that tasks don't each emit ``size`` rows.
    """
    hash_bucket = F.pmod(F.xxhash64(*columns), F.lit(max(df.count(), 1)))
    return (
        df.where(hash_bucket < 2 * size + 64).orderBy(hash_bucket, *columns).limit(size)
    )


def with_global_position(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a 0-based global row number as ``position``, without a single-partition sort.

    Range partitions are sorted in parallel, and only one summary row per partition is collected.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*"))
    offsets, start = [], 0
    for partition_id, first_row_id, row_count in sorted(partition_stats.collect()):
        offsets += [start - first_row_id] * (partition_id + 1 - len(offsets))
        start += row_count
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets or [0])})[_range]"
    )
    return sorted_df.select(*df.columns, F.expr(f"_serial + {offset_sql} AS position"))


def with_part_number(
    df: DataFrame, keys: Sequence[str], order_by: str, part_rows: int
) -> DataFrame:
    """Add a ``part`` number that splits each key's sorted rows into groups of about ``part_rows``.

    ``part`` is the number of the key's rows with a smaller ``order_by`` value, divided by
    ``part_rows``, so ties share a part. Only keys with more than ``part_rows`` rows are sorted,
    using range partitioning.
    """
    df = materialize(df)
    regular_df, hot_df = split_by_hot_keys(
        df, materialize_if_nonempty(find_hot_keys(df, keys, part_rows).select(*keys))
    )
    regular_df = regular_df.withColumn("part", F.lit(0).cast("long"))
    if hot_df is None:
        return regular_df
    sort_cols = [*keys, order_by]
    positions = with_global_position(hot_df.select(*sort_cols), sort_cols)
    parts = split_join(
        positions.groupBy(*sort_cols).agg(F.min("position").alias("position")),
        positions.groupBy(*keys).agg(F.min("position").alias("start")),
        keys,
    ).select(*sort_cols, F.expr(f"(position - start) DIV {part_rows} AS part"))
    return regular_df.unionByName(split_join(hot_df, parts, sort_cols))
