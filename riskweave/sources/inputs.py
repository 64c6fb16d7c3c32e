"""Job inputs, read with their declared schemas."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskweave import __version__
from riskweave.sources.lines import read_dictionary_folder, read_norm_file
from riskweave.sources.schemas import SCHEMAS, require_columns
from riskweave.sources.tables import Table, open_table


class MissingInputError(LookupError):
    """A required input has no configured location, or doesn't exist at that location."""


@dataclass
class Inputs:
    """Maps input names, such as ``applications``, to catalog tables or Parquet paths.

    ``norm_file`` and ``dictionary_folder`` point to raw text files to read in place of the
    ``norm_lines`` and ``dictionary_lines`` tables. ``files_per_batch`` limits the number of files
    per micro-batch. ``trusted`` inputs are read with their declared schemas without validation;
    their stored schemas are validated only when a job calls ``check``.
    """

    spark: SparkSession
    locations: Mapping[str, str]
    norm_file: str | None = None
    dictionary_folder: str | None = None
    files_per_batch: int | None = None
    trusted: bool = False
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        """Create trusted inputs from a directory of ``<name>.parquet`` tables."""
        return cls(spark, get_input_paths(data_dir), trusted=True)

    def with_tables(self, **tables: Table) -> "Inputs":
        """Return a copy that reads the named inputs from the given tables."""
        overrides = {name: table.name for name, table in tables.items()}
        return replace(self, locations={**self.locations, **overrides})

    def __getitem__(self, name: str) -> DataFrame:
        """Return an input with only its declared columns."""
        if name not in self._opened:
            self._opened[name] = self._open(name, verify=not self.trusted)
        return self._opened[name]

    def with_all_columns(self, name: str) -> DataFrame:
        """Read an input with its full stored schema, for jobs that copy it."""
        return self._table(name).read()

    def reads(self, table: Table) -> bool:
        """Return whether the table is one of the inputs, comparing fully qualified names."""
        input_tables = (
            open_table(self.spark, location) for location in self.locations.values()
        )
        return table.full_name() in {
            input_table.full_name() for input_table in input_tables
        }

    def check(self, *names: str) -> None:
        """Raise ``SchemaError`` on a missing column or type mismatch before anything is written."""
        for name in names:
            self._opened[name] = self._open(name, verify=True)

    def stream(self, name: str) -> DataFrame:
        """Read an input as a streaming DataFrame with its declared schema."""
        if not self.trusted and (table := self._table(name)).has_schema():
            require_columns(table.name, table.read().schema, SCHEMAS[name])
        reader = self.spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._table(name).stream(reader, SCHEMAS[name])

    def stamp(self, *names: str, with_library: bool = True) -> str:
        """Return a short hash of the inputs' versions and, by default, the library version."""
        versions = [self._table(name).version() for name in names] + [
            __version__
        ] * with_library
        return hashlib.sha256(" ".join(versions).encode()).hexdigest()[:16]

    def _open(self, name: str, verify: bool) -> DataFrame:
        if name == "norm_lines" and self.norm_file:
            return read_norm_file(self.spark, self.norm_file)
        if name == "dictionary_lines" and self.dictionary_folder:
            return read_dictionary_folder(self.spark, self.dictionary_folder)
        table = self._table(name)
        try:
            if verify:
                require_columns(table.name, table.read().schema, SCHEMAS[name])
            return table.read(SCHEMAS[name])
        except AnalysisException as error:
            if error.getCondition() not in (
                "PATH_NOT_FOUND",
                "TABLE_OR_VIEW_NOT_FOUND",
            ):
                raise
            raise MissingInputError(
                f"the input {name} isn't at {table.name}"
            ) from error

    def _table(self, name: str) -> Table:
        if name not in self.locations:
            raise MissingInputError(f"no location was given for the input {name}")
        return open_table(self.spark, self.locations[name])


def get_input_paths(data_dir: str) -> dict[str, str]:
    """Map each input name to its ``<name>.parquet`` path under ``data_dir``."""
    return {name: f"{data_dir}/{name}.parquet" for name in SCHEMAS}
