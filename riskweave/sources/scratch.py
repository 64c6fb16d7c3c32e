"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss. Unlike ``DataFrame.checkpoint``,
it is columnar and has accurate size statistics, so downstream joins prune columns and broadcast
only small tables.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from riskweave.session import is_single_machine
from riskweave.sources.files import get_fs_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's configured checkpoint directory.

    It is required except in local mode, which falls back to a directory in the session's warehouse.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/riskweave-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables created inside the block.

    Tables created outside a scope are kept, because a returned DataFrame may still read them.
    """
    tracked_paths = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    table = spark.read.schema(df.schema).parquet(path)
    _table_paths[table] = path
    return table


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, float | None]:
    """Materialize ``df`` and return the table with an aggregate computed during the write."""
    observation = Observation()
    table = materialize(df.observe(observation, aggregate.alias("value")))
    return table, observation.get["value"]


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call only when nothing will read them again."""
    for table in tables:
        fs, hadoop_path = get_fs_and_path(table.sparkSession, _table_paths.pop(table))
        fs.delete(hadoop_path, True)
