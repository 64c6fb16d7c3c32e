"""Helpers for comparing results and for building small inputs."""

import io
import math
import os
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweave.operators.events import explode_histories
from riskweave.sources.schemas import SCHEMAS

DAY = 86_400
NEW_YEAR = 1_704_067_200  # 2024-01-01 00:00:00 UTC


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def epoch_to_datetime(epoch: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[tuple], table_or_ddl: str) -> DataFrame:
    """Create a DataFrame whose schema is given by an input table name or a DDL string."""
    schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_inputs(folder, **tables: Iterable[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def event(time, **attributes) -> dict[str, str]:
    return {"eventoccurtime": None if time is None else str(time), **attributes}


def id_events(spark: SparkSession, **histories: list[dict]) -> DataFrame:
    return explode_histories(make_df(spark, histories.items(), "id_histories"), "id")


def run_sql(query: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{folder}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _sort_key(value):
    if isinstance(value, float):
        return f"{value + 0.0:.7f}"
    if isinstance(value, dict):
        return _sort_key(sorted(value.items()))
    if isinstance(value, list | tuple):
        return repr([_sort_key(item) for item in value])
    return repr(value)


def collect_sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a canonical sort order."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, with a small float tolerance for summation order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(map(_values_match, left, right)), (
            left,
            right,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> int:
    """Assert that ``df`` matches the result of a DuckDB query and return the row count."""
    columns, expected = run_sql(query, folder)
    assert df.columns == columns, (df.columns, columns)
    assert_same_rows(df, expected)
    return len(expected)


def physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output. After ``collect``, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


class WrittenPlan(str):
    """A physical plan string whose ``tables`` attribute holds the basenames of its input tables."""

    tables: set[str]


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plan = WrittenPlan(writer._df._jdf.queryExecution().sparkPlan().toString())
        input_dirs = (path.partition("/part-")[0] for path in writer._df.inputFiles())
        plan.tables = set(map(os.path.basename, input_dirs))
        plans.append(plan)
        return original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", spy_write):
        yield plans


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner, method: str, when=lambda *args: True, raises=SimulatedCrash):
    """Patch ``method`` to crash on calls matching ``when`` and assert that the block raises."""
    original = getattr(owner, method)

    def inject_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_crash), pytest.raises(raises):
        yield
