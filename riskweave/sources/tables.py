"""Persisted tables, stored in the catalog or as Parquet directories.

A name containing a slash is a path; any other name is a catalog identifier. A table can have a
*completion marker*, a short string that a job sets once the table is fully written. Overwriting
the table clears the marker first, so a partially written table never has one.
"""

import logging
import re
import secrets
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType, TimestampNTZType

from riskweave.functions.times import to_utc_ntz
from riskweave.session import setting
from riskweave.sources.files import (
    list_child_names,
    get_fs_and_path,
    read_text_file,
    write_text_file,
)
from riskweave.sources.scratch import scratch_path

log = logging.getLogger(__name__)

DEFAULT_PREFIX = "base_table"

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_WRITE_ATTEMPT = "mapreduce.job.application.attempt.id"
_MARK_PROPERTY = "riskweave.mark"
_TABLE_FILE = re.compile(r"part-|[_.]|\w+=")


class TargetConflictError(ValueError):
    """Raised when a job's target contains data that it must neither overwrite nor reuse."""


@dataclass(frozen=True)
class Table(ABC):
    """Base class for catalog and path-based tables."""

    spark: SparkSession
    name: str

    @abstractmethod
    def full_name(self) -> str:
        """Return the fully qualified name, resolved against the session's defaults."""

    @abstractmethod
    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table, selecting only the columns in ``schema`` if one is given."""

    @abstractmethod
    def stream(self, reader: DataStreamReader, schema: StructType) -> DataFrame:
        """Read the table as a stream that picks up new files."""

    @abstractmethod
    def replace(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite the data and schema, then read the table back."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Append rows to an existing table."""

    @abstractmethod
    def replace_partitions(self, rows: DataFrame, partition_by: str) -> None:
        """Overwrite the partitions present in ``rows`` and leave the others untouched."""

    @abstractmethod
    def empty_partition(
        self, schema: StructType, partition_by: str, value: str
    ) -> None:
        """Remove all rows from one partition."""

    @abstractmethod
    def mark(self) -> str:
        """Return the completion marker, or an empty string if the marker or table is missing."""

    @abstractmethod
    def set_mark(self, marker: str) -> None:
        """Set the completion marker, which identifies the state of the fully written table."""

    def has_schema(self) -> bool:
        """Return whether the table exists and is readable; a landing directory may be empty."""
        try:
            self.read()
        except AnalysisException:
            return False
        return True

    def version(self) -> str:
        """Return a fingerprint that changes whenever the table's data changes."""
        df = self.read()
        file_metadata = df.select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        return _checksum(file_metadata.distinct(), F.xxhash64("*"))


class FolderTable(Table):
    """A table backed by a Parquet file or directory; requires no metastore."""

    def full_name(self):
        fs, hadoop_path = get_fs_and_path(self.spark, self.name)
        return fs.makeQualified(hadoop_path).toString()

    def read(self, schema=None):
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.name)

    def stream(self, reader, schema):
        # File streams accept a single file only as a glob; braces turn any name into a glob.
        parent, _, basename = self.name.rstrip("/").rpartition("/")
        return reader.schema(schema).parquet(f"{parent}/{{{basename}}}")

    def replace(self, rows, partition_by=None, **parquet_options):
        if self.mark():
            self.set_mark("")
        writer = rows.write.options(partitionOverwriteMode="static", **parquet_options)
        writer.parquet(self.name, mode="overwrite", partitionBy=partition_by)
        return self.read(rows.schema)

    def append(self, rows):
        rows.write.option(_WRITE_ATTEMPT, _new_attempt_id()).parquet(
            self.name, mode="append"
        )

    def replace_partitions(self, rows, partition_by):
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.name, mode="overwrite", partitionBy=partition_by)

    def empty_partition(self, schema, partition_by, value):
        empty_df = empty_dataframe(self.spark, schema).drop(partition_by)
        empty_df.write.parquet(
            f"{self.name}/{partition_by}={_require_safe_text(value)}", mode="overwrite"
        )

    def mark(self):
        return read_text_file(self.spark, f"{self.name}/_MARK")

    def set_mark(self, marker):
        write_text_file(self.spark, f"{self.name}/_MARK", marker)


@dataclass(frozen=True)
class CatalogTable(Table):
    """A table in the session's catalog: external if ``location`` is set, otherwise managed."""

    location: str | None = None

    def full_name(self):
        catalog = self.spark.catalog
        parts = self.name.replace("`", "").split(".")
        defaults = [catalog.currentCatalog(), catalog.currentDatabase()]
        return ".".join(defaults[: max(3 - len(parts), 0)] + parts).lower()

    def read(self, schema=None):
        df = self.spark.table(self.name)
        return df if schema is None else _conform_to_schema(df, schema)

    def stream(self, reader, schema):
        return _conform_to_schema(reader.table(self.name), schema)

    def replace(self, rows, partition_by=None):
        existing_files = (
            list_child_names(self.spark, self.location) if self.location else []
        )
        if not all(map(_TABLE_FILE.match, existing_files)):
            raise TargetConflictError(
                f"{self.location} holds other files than a table's"
            )
        while self._is_view():
            self._sql("DROP VIEW IDENTIFIER(:name)")
        # Create the table before inserting. Otherwise an interrupted write would leave orphaned
        # files that block creating a table with the same name.
        columns_ddl = rows.schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({_require_safe_text(partition_by)})"
            if partition_by
            else ""
        )
        location_clause = "LOCATION :location" if self.location else ""
        self._sql("DROP TABLE IF EXISTS IDENTIFIER(:name)")
        if existing_files:
            # Dropping an external table leaves its files, and the new table would pick them up.
            FolderTable(self.spark, self.location).replace(rows.limit(0), partition_by)
        self._sql(
            f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING parquet {partition_clause} {location_clause}"
        )
        self.append(rows)
        return self.read(rows.schema)

    def append(self, rows):
        options = f"'{_WRITE_ATTEMPT}' = '{_new_attempt_id()}'"
        self._sql(
            f"INSERT INTO IDENTIFIER(:name) WITH ({options}) BY NAME SELECT * FROM {{rows}}",
            rows=rows,
        )

    def replace_partitions(self, rows, partition_by):
        with setting(self.spark, _OVERWRITE_MODE, "dynamic"):
            rows.select(*self.read().columns).write.insertInto(
                self.name, overwrite=True
            )

    def empty_partition(self, schema, partition_by, value):
        partition_spec = (
            f"{_require_safe_text(partition_by)} = '{_require_safe_text(value)}'"
        )
        self._sql(
            f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS PARTITION ({partition_spec})"
        )

    def mark(self):
        if not self.spark.catalog.tableExists(self.name):
            return ""
        properties = dict(self._sql("SHOW TBLPROPERTIES IDENTIFIER(:name)").collect())
        return properties.get(_MARK_PROPERTY, "")

    def set_mark(self, marker):
        assignment = f"'{_MARK_PROPERTY}' = '{_require_safe_text(marker)}'"
        self._sql(f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({assignment})")

    def version(self):
        if not self._is_view() and self._lists_files():
            return super().version()
        return _checksum(self.read(), F.xxhash64(F.to_json(F.struct("*"))))

    def _lists_files(self) -> bool:
        try:
            self.read().metadataColumn("_metadata")
        except AnalysisException:
            return False
        return True

    def _is_view(self) -> bool:
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name):
            return False
        return catalog.getTable(self.name).tableType in ("VIEW", "TEMPORARY")

    def _sql(self, statement: str, **relations: DataFrame) -> DataFrame:
        params = {"name": self.name, "location": self.location or ""}
        return self.spark.sql(statement, params, **relations)


def open_table(spark: SparkSession, name: str) -> Table:
    """Return the table for a catalog name or path; it does not have to exist yet."""
    return FolderTable(spark, name) if "/" in name else CatalogTable(spark, name)


@dataclass(frozen=True)
class Target:
    """The destination for a job's output tables, each named ``<prefix>_<name>``."""

    spark: SparkSession
    prefix: str = DEFAULT_PREFIX

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Target":
        """Create a new target in the shared scratch directory."""
        return cls(spark, f"{scratch_path(spark)}/{DEFAULT_PREFIX}")

    def table(self, name: str) -> Table:
        """Return the named table in this target."""
        return open_table(self.spark, f"{self.prefix}_{name}")

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table, then read it back."""
        table = self.table(name)
        saved_df = table.replace(rows)
        log.info("saved %s", table.name)
        return saved_df

    def build(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build and save one step of a multi-step job; a resuming target may skip ``build_fn``."""
        return self.save(name, build_fn())


@dataclass(frozen=True)
class ResumingTarget(Target):
    """A target that reuses the tables completed by an interrupted run on the same inputs."""

    stamp: str = ""
    finished: frozenset[str] = frozenset()

    @classmethod
    def of(
        cls, target: Target, names: Sequence[str], fingerprint: str
    ) -> "ResumingTarget":
        """Resume the job that writes the named tables, or start a new run if all are complete."""
        completed = frozenset(
            name for name in names if target.table(name).mark() == fingerprint
        )
        is_incomplete = len(completed) < len(names)
        return cls(
            target.spark,
            target.prefix,
            fingerprint,
            completed if is_incomplete else frozenset(),
        )

    def build(self, name, build_fn):
        if name in self.finished:
            log.info("keeping %s from the stopped run", self.table(name).name)
            return self.table(name).read()
        saved_df = super().build(name, build_fn)
        self.table(name).set_mark(self.stamp)
        return saved_df


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the columns in ``schema``."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def _new_attempt_id() -> int:
    """Return a random attempt ID, giving an append its own staging directory.

    With the default directory, it would also commit files left by an interrupted append.
    """
    return 1 + secrets.randbelow(2**31 - 1)


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    rows = rows.select(*schema.names)
    ltz_columns = (name for name, dtype in rows.dtypes if dtype == "timestamp")
    columns_to_convert = [
        name for name in ltz_columns if schema[name].dataType == TimestampNTZType()
    ]
    return rows.withColumns({name: to_utc_ntz(name) for name in columns_to_convert})


def _checksum(rows: DataFrame, row_hash: Column) -> str:
    hashes = rows.select(row_hash.cast("decimal(28, 0)").alias("hash"))
    row_count, hash_sum = hashes.agg(F.count("*"), F.sum("hash")).first()
    return f"{row_count}:{hash_sum}"


def _require_safe_text(text: str) -> str:
    """Validate text that has to be interpolated into a SQL statement or a path."""
    if not re.fullmatch(r"[\w :-]*", text):
        raise ValueError(f"unexpected characters in {text!r}")
    return text
