import uuid
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskweave.plans.features import publish_dates
from riskweave.plans.scoring import export_norms
from riskweave.session import setting
from riskweave.sources.inputs import Inputs
from riskweave.sources.keyed_table import KeyedTable
from riskweave.sources.lines import read_norm_file
from riskweave.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_aggregate,
    scratch_scope,
    get_checkpoint_dir,
)
from riskweave.sources.tables import CatalogTable, TargetConflictError, open_table
from tests.support import (
    NEW_YEAR,
    assert_same_rows,
    make_df,
    epoch_to_datetime,
    stopped_at,
    write_inputs,
)

KEY_VALUE_COLUMNS = "key string, value string"


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"令牌{n},{n}\r" if n % 7 else "" for n in range(1, 3_000)]
    path = tmp_path / "norms.csv"
    path.write_bytes("\n".join(lines).encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        assert_same_rows(read_norm_file(spark, str(path)), enumerate(lines, 1))


def test_exported_tokens_round_trip(spark, tmp_path, folder_target):
    valid_tokens = ["\ufeffmarked", "", 'quo"ted', "trailing ", "渠道", "a\tb"]
    invalid_tokens = ["a,b", "a\nb", "a\rb", " led", "\tled"]
    vectors = [(token, [1e-6] * 16) for token in valid_tokens + invalid_tokens] + [
        ("short", [1.0])
    ]
    for rows in ([("stale", [1.0] * 16)], vectors):
        input_dir = write_inputs(tmp_path / str(len(rows)), token_vectors=rows)
        exported = export_norms(Inputs.in_folder(spark, input_dir), folder_target)
    assert_same_rows(exported, [(token, 4e-6) for token in valid_tokens])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scope_removes_only_its_own_scratch_tables(spark):
    def list_files(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    existing_files = list_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = list_files(materialize(spark.range(3)))
    assert all(map(Path.exists, existing_files)) and not any(
        map(Path.exists, scoped_files)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse():
    session = mock.Mock()
    session.conf.get = {"spark.sql.warehouse.dir": "file:/data/warehouse/"}.get
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "local[2]"
    assert get_checkpoint_dir(session) == "file:/data/warehouse/scratch"


def test_drop_materialized_accepts_only_scratch_tables(spark):
    table, total = materialize_with_aggregate(
        spark.range(4, numPartitions=1), F.sum("id")
    )
    path = Path(urlparse(table.inputFiles()[0]).path)
    with pytest.raises(KeyError):
        drop_materialized(spark.read.parquet(str(path)))
    assert total == 6 and path.exists()
    drop_materialized(table)
    assert not path.exists()


def test_timezone_aware_timestamps_are_read_as_utc(spark, target):
    timestamp_expr = f"timestamp_millis({NEW_YEAR}500)"
    columns = ["id AS doc_id", "'A' AS id", "true AS defaulted", "0 AS extra"]
    timestamp_columns = [
        f"{timestamp_expr} AS applied_at",
        f"{timestamp_expr} AS observed_at",
    ]
    target.save("loans", spark.range(1).selectExpr(*columns, *timestamp_columns))
    loans = Inputs(spark, {"loan_outcomes": target.table("loans").name})[
        "loan_outcomes"
    ]
    assert_same_rows(
        loans,
        [
            (
                0,
                "A",
                epoch_to_datetime(NEW_YEAR + 0.5),
                True,
                epoch_to_datetime(NEW_YEAR + 0.5),
            )
        ],
    )


def test_replace_clears_marker_and_changes_version(spark, target):
    table = target.table("rows")
    assert table.mark() == ""
    table.replace(spark.range(2))
    table.set_mark("done 1")
    version = table.version()
    assert (table.mark(), table.version()) == ("done 1", version)
    assert_same_rows(
        table.replace(make_df(spark, [("a", "b")], KEY_VALUE_COLUMNS)), [("a", "b")]
    )
    assert table.mark() == "" and table.version() != version


def test_append_ignores_orphaned_files_from_killed_append(spark, target):
    table = target.table("rows")
    (uri,) = table.replace(spark.range(1, numPartitions=1)).inputFiles()
    data_file = Path(urlparse(uri).path)
    # A task that committed before its job was killed leaves its output file here.
    task_dir = data_file.parent / "_temporary" / "0" / "task_2024_0001_m_000000"
    task_dir.mkdir(parents=True)
    (task_dir / "part-killed.parquet").write_bytes(data_file.read_bytes())
    table.append(spark.range(5, 6))
    assert_same_rows(table.read(), [(0,), (5,)])


def test_table_can_be_replaced_after_a_killed_write(spark, catalog_target):
    table = catalog_target.table("rows")
    with pytest.raises(PySparkException, match="killed"):
        table.replace(spark.range(1).where("assert_true(id > 0, 'killed') IS NULL"))
    warehouse = Path(urlparse(spark.conf.get("spark.sql.warehouse.dir")).path)
    (warehouse / table.name.split(".")[-1] / "_temporary" / "0").mkdir(
        parents=True, exist_ok=True
    )
    assert_same_rows(table.replace(spark.range(1)), [(0,)])


def test_view_version_depends_on_its_rows(spark):
    versions = []
    for num_rows in (2, 2, 3):
        spark.range(num_rows).createOrReplaceTempView("versioned")
        versions.append(open_table(spark, "versioned").version())
    assert versions[0] == versions[1] != versions[2]


def test_keyed_table_recovers_interrupted_merge(spark, target):
    table = KeyedTable(target, "pairs", KEY_VALUE_COLUMNS, ["key"])
    table.create_once(
        lambda: make_df(
            spark, [(key, "old") for key in ("a", "b", "c", None)], KEY_VALUE_COLUMNS
        )
    )
    upserts = make_df(spark, [("a", "new"), ("d", "new")], KEY_VALUE_COLUMNS)
    with stopped_at(type(target.table("pairs")), "replace_partitions"):
        table.merge(upserts, make_df(spark, [("b", ""), (None, "")], KEY_VALUE_COLUMNS))
    table.create_once(pytest.fail)
    assert_same_rows(table.read(), [("a", "new"), ("c", "old"), ("d", "new")])

    table.merge(upserts.limit(0), materialize(table.read()))
    assert table.read().isEmpty()


@pytest.mark.parametrize("kind", ["TABLE {} USING parquet", "VIEW {}", "TEMP VIEW {}"])
def test_publish_replaces_existing_table_or_view(spark, kind):
    name = f"published_{uuid.uuid4().hex}"
    query = "SELECT 7 AS value, DATE '2024-01-01' AS test_date, 1 AS other"
    spark.sql(f"CREATE {kind.format(name)} AS {query}")
    published = publish_dates(spark, name, name)
    assert (
        published.dtypes
        == spark.table(name).dtypes
        == [("uid", "string"), ("date", "string")]
    )
    assert_same_rows(published, [("7", "2024-01-01")])


def test_replacing_external_table_leaves_only_latest_rows(spark, tmp_path):
    table = CatalogTable(spark, f"external_{uuid.uuid4().hex}", str(tmp_path))
    table.replace(spark.range(3).selectExpr("id", "id AS part"), "part")
    for value in ("old", "new", "new"):
        assert_same_rows(
            table.replace(make_df(spark, [("a", value)], KEY_VALUE_COLUMNS)),
            [("a", value)],
        )
    assert_same_rows(spark.read.parquet(str(tmp_path)), [("a", "new")])


def test_location_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(TargetConflictError):
        CatalogTable(spark, "refused", str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").exists()
