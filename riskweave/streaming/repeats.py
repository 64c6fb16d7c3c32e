"""Streaming deduplication that tolerates heavily skewed keys.

Spark's streaming deduplication has no map-side step, so all duplicates of an event that is resent
in a loop would be shuffled to the single task holding that key's state. Here the map tasks drop
duplicates locally first. That step is stateless, so replays and executor loss don't affect results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_rows(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows by ``keys`` (all columns by default), treating nulls as equal.

    A key is shuffled at most once per Arrow batch (10,000 rows unless configured otherwise).
    Spark can't prune columns through ``mapInArrow``, so select the required columns first.
    """
    keys = list(keys or df.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
