"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
PUSHED_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
CODEC_SETTING = "spark.sql.parquet.compression.codec"

SETTINGS = {
    # Adaptive query execution (AQE) splits skewed join partitions across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and multi-table jobs repeatedly generate the same code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Allows Parquet page skipping for about 16,000 keys per micro-batch instead of 1,280.
    PUSHED_LIST_SETTING: "128",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``.

    In local mode, the shuffle partition count defaults to the number of cores.
    """
    builder = SparkSession.builder.appName("riskweave").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_single_machine(spark) and spark.conf.get(SHUFFLE_SETTING, None) is None:
        spark.conf.set(SHUFFLE_SETTING, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet with Zstandard inside a ``with`` block, unless a codec is already configured.

    Identifiers are mostly digits, which Spark's default codec compresses poorly.
    """
    return setting(spark, CODEC_SETTING, spark.conf.get(CODEC_SETTING, None) or "zstd")


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the same disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that AQE must not coalesce."""
    return int(spark.conf.get(SHUFFLE_SETTING))
