"""Helpers for processing documents in size-bounded batches and joining the results back."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweave.operators.skew import split_join
from riskweave.sources.scratch import materialize

BATCH_BYTES = 1 << 19
BROADCAST_ROWS = 1_000_000

Columns = Sequence[np.ndarray | pa.Array | list]


def sanitised_text() -> Column:
    """Return the ``text`` column, with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def version() -> Column:
    """Return a hash of the text, used to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")


def split_batch(batch: pa.RecordBatch, size: int = BATCH_BYTES) -> list[pa.RecordBatch]:
    """Split a batch into zero-copy slices of about ``size`` bytes, measured on its last column."""
    chunk_ids = np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy()) // size
    boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    return [batch[start:end] for start, end in pairwise(boundaries)]


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; ``columns`` is the output schema as DDL.

    The last input column must be string or binary. Each batch holds about ``batch_bytes`` of it,
    or one oversized row, so task memory doesn't depend on partition size.
    """
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(
            chunk for batch in batches for chunk in split_batch(batch, batch_bytes)
        ):
            yield pa.record_batch(list(result), schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    columns: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch independently; see ``map_partitions``."""
    return map_partitions(
        rows, lambda batches: map(func, batches), columns, batch_bytes
    )


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for joining with documents.

    Tables of up to ``BROADCAST_ROWS`` rows are broadcast to avoid shuffling the text. Larger
    tables use a regular shuffle join.
    """
    materialized = materialize(lookup_df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``doc_id, version``, with all columns of ``docs`` nested in the ``doc`` struct."""
    keyed_docs = docs.select(F.struct("*").alias("doc"), doc_id(), version())
    return split_join(keyed_docs, findings, ["doc_id", "version"], how)


def only(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose ``doc_id, version`` is in ``selected``."""
    keys = materialize_lookup(selected.select("doc_id", "version"))
    return join_findings(docs, keys, "left_semi").select("doc.*")


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id, version`` is in ``rejected``."""
    keys = materialize_lookup(rejected.select("doc_id", "version"))
    return join_findings(docs, keys, "left_anti").select("doc.*")


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
