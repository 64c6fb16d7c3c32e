import inspect

import pytest

from riskweave.cli import BATCH_JOBS, build_parser, main
from riskweave.queries import documents_sql, histories_sql, streams_sql
from tests.support import assert_matches_sql, make_df


@pytest.fixture
def raw_files(odd_tables, tmp_path):
    """Write the norm file and dictionaries as plain text and return the CLI options for them."""
    files = {"word_norm.csv": [line for _, line in sorted(odd_tables["norm_lines"])]}
    for _, name, line in sorted(odd_tables["dictionary_lines"]):
        files.setdefault(name, []).append(line)
    for name, lines in files.items():
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return [
        "--norm-file",
        str(tmp_path / "word_norm.csv"),
        "--dictionary-folder",
        str(tmp_path),
    ]


def test_explain_reads_raw_text_files(odd_dir, raw_files, folder_target):
    document_options = ["--token-documents", f"{odd_dir}/token_documents.parquet"]
    options = [*document_options, *raw_files, "--target", folder_target.prefix]
    assert main(["explain", *options, "--rank-by", "weight"]) == 0
    saved_df = folder_target.table("reasons").read()
    assert_matches_sql(saved_df, documents_sql.EXPLAIN_BY_WEIGHT, odd_dir)
    assert folder_target.table("bad_norm_lines").read().count() == 2
    assert main(["explain", *options, "--strict"]) == 2


def test_load_norms_reads_raw_norm_file(odd_dir, raw_files, folder_target):
    assert main(["load-norms", *raw_files, "--target", folder_target.prefix]) == 0
    saved_df = folder_target.table("token_norms").read()
    assert_matches_sql(saved_df, documents_sql.LOAD_TOKEN_NORMS, odd_dir)


def test_stream_reads_and_writes_catalog_tables(
    inputs, odd_dir, catalog_target, tmp_path
):
    catalog_target.save("feed", inputs["event_feed"].repartition(2))
    source_options = [
        "--event-feed",
        catalog_target.table("feed").name,
        "--files-per-batch",
        "1",
    ]
    output_options = ["--folder", str(tmp_path), "--target", catalog_target.prefix]
    assert main(["stream-signatures", *source_options, *output_options]) == 0
    assert_matches_sql(
        catalog_target.table("signatures").read(), streams_sql.SIGNATURES, odd_dir
    )
    assert {path.name for path in (tmp_path / "signatures").iterdir()} == {
        "batch-0",
        "batch-1",
    }


def test_rejects_invalid_schema_before_writing(spark, odd_dir, tmp_path, caplog):
    make_df(spark, [], "mobile long").createOrReplaceTempView("mistyped")
    options = ["--data-dir", odd_dir, "--target", str(tmp_path / "out")]
    assert main(["offline-features", *options, "--mobile-histories", "mistyped"]) == 2
    assert (
        "mobile should be string but is bigint" in caplog.text
        and "is missing" in caplog.text
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "options", [[], ["--applications", "no"], ["--data-dir", "no/where"]]
)
def test_rejects_missing_input(spark, caplog, options):
    assert main(["link-graph", *options]) == 2
    assert "applications" in caplog.text


def test_query_saves_and_prints_result(odd_dir, folder_target, capsys):
    query_name = "validate_applications"
    assert (
        main(
            [
                "query",
                query_name,
                "--data-dir",
                odd_dir,
                "--target",
                folder_target.prefix,
            ]
        )
        == 0
    )
    saved_df = folder_target.table(query_name).read()
    assert_matches_sql(saved_df, histories_sql.VALIDATE_APPLICATIONS, odd_dir)
    assert "copies" in capsys.readouterr().out


def test_batch_jobs_accept_their_declared_options():
    assert "offline-features" in build_parser().format_help()
    for job in BATCH_JOBS.values():
        inspect.signature(job.run).bind(
            "inputs", "target", **dict.fromkeys(job.options)
        )
