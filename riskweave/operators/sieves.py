"""Bloom and bitmap filters for matching wide rows against a key table too large to broadcast.

A regular join would shuffle every row. These filters shuffle only the keys and aggregate them into
a bounded-size bitmap, which is broadcast to filter the rows in the scan tasks.
"""

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.skew import semi_join_keys

BLOCK_WORDS = 16
BLOCK_BITS = 64 * BLOCK_WORDS
# Caps the bitmap at 32 MB.
MAX_BLOCKS = 2**18
# Gives a false positive rate of about 1%.
BITS_PER_KEY = 12


def _filter_by_bitmap(
    df: DataFrame, masks: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``_bits`` are all set by ``masks`` in the same block and ``_word``."""
    words = (F.expr(f"bit_or(IF(_word = {n}, _bits, 0L))") for n in range(BLOCK_WORDS))
    bitmap = masks.groupBy(*block_keys).agg(F.array(*words).alias("_words"))
    return df.join(F.broadcast(bitmap), list(block_keys)).where(
        "(_words[_word] & _bits) = _bits"
    )


def bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Keep rows whose ``keys`` may occur in ``keys_df``, using a Bloom filter.

    An exact filter must follow to remove false positives, whose rate rises as keys are added after
    the bitmap reaches ``max_blocks``.
    """
    num_blocks = min(
        max(math.ceil(keys_df.count() * BITS_PER_KEY / BLOCK_BITS), 1), max_blocks
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))" for n in range(4)
    )

    def with_bitmask(keyed_df: DataFrame) -> DataFrame:
        return keyed_df.withColumn("_hash", F.xxhash64(*keys)).selectExpr(
            "*",
            f"pmod(shiftright(_hash, 32), {num_blocks}) AS _block",
            f"int(pmod(shiftright(_hash, 24), {BLOCK_WORDS})) AS _word",
            f"{mask_sql} AS _bits",
        )

    return _filter_by_bitmap(
        with_bitmask(df), with_bitmask(keys_df), ["_block"]
    ).select(*df.columns)


def semi_join_parquet(
    df: DataFrame, key: str, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Apply ``semi_join_keys`` to a Parquet table without shuffling its wide rows.

    Joins only the key column and builds a bitmap of the matching row indexes in each file. Falls
    back to joining full rows if row indexes are unavailable or don't fit in ``max_blocks``.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.select(
            "*", metadata.file_path.alias("_file"), metadata.row_index.alias("_row")
        )
    except AnalysisException:
        return semi_join_keys(df, key, keys_df)
    if df.count() > max_blocks * BLOCK_BITS:
        return semi_join_keys(df, key, keys_df)

    def with_bitmask(input_df: DataFrame) -> DataFrame:
        return input_df.selectExpr(
            "*",
            f"_row DIV {BLOCK_BITS} AS _block",
            f"int(_row % {BLOCK_BITS} DIV 64) AS _word",
            "shiftleft(1L, int(_row % 64)) AS _bits",
        )

    matched = semi_join_keys(indexed.select(key, "_file", "_row"), key, keys_df)
    return _filter_by_bitmap(
        with_bitmask(indexed), with_bitmask(matched), ["_file", "_block"]
    ).select(*df.columns)
