"""Readers for UTF-8 text files where line order matters, such as the norm and dictionary files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.sources.scratch import materialize

NORM_FILE = "word_norm.csv"
TIME_WINDOW_FILE = "timewindow.csv"
EVENT_CODE_FILE = "event.csv"
EVENT_LABEL_FILE = "event_map.csv"
PARTNER_FILE = "partner_map.csv"
DICTIONARY_FILES = (TIME_WINDOW_FILE, EVENT_CODE_FILE, EVENT_LABEL_FILE, PARTNER_FILE)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files as ``line_no, file_name, line`` rows, numbered from 1 within each file.

    Large files are read in parallel splits. A line's number is its position in its split plus the
    line counts of the file's preceding splits.
    """
    lines = materialize(
        spark.read.text(list(paths), lineSep="\n").select(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    split_keys = ["file_path", "file_block_start"]
    window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys,
            (F.sum("lines").over(window) - F.col("last_serial")).alias("shift"),
        )
    )
    line_no = F.col("serial") + F.col("shift")
    return lines.join(offsets, split_keys).select(
        line_no.alias("line_no"), "file_name", "line"
    )


def read_norm_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a norm file, or a directory of its part files, with the ``norm_lines`` schema."""
    return read_lines(spark, path).drop("file_name")


def read_dictionary_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read the four dictionary files in a directory with the ``dictionary_lines`` schema."""
    return read_lines(spark, *(f"{directory}/{name}" for name in DICTIONARY_FILES))
