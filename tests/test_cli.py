"""Tests for the command-line interface. The invalid export is synthetic."""

from pathlib import Path

import pytest

from hearthledger.cli import main
from hearthledger.plans import catalogue
from hearthledger.streaming import outflow
from tests.support import (
    HEADER,
    run_sql_query,
    make_export,
    make_ledger,
    with_row_seq,
    collect_rows,
    txn,
    write_tables,
)


@pytest.mark.parametrize(("text", "code"), [(HEADER, 0), (HEADER + "soon", 1)])
def test_dry_run_returns_exit_code_without_writing_output(spark, tmp_path, text, code):
    data_dir = write_tables(tmp_path, export_files=[make_export(1, text)])
    source_args = [
        "--export-table",
        f"{data_dir}/export_files.parquet",
        "--rules",
        data_dir,
    ]
    assert (
        main(["build", "--check", *source_args, "--output", f"{data_dir}/site"], spark)
        == code
    )
    assert not (tmp_path / "site").exists()


def test_query_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "deficit_streaks",
                awkward_dir,
                "--today",
                "2026-07-15",
                "--save",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == len(
        run_sql_query(awkward_dir, "deficit_streaks")
    )


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalogue.discover_queries())
    assert all(len(line.split()) > 4 for line in lines)


def test_ingest_fails_without_household_subfolders(spark, tmp_path, capsys):
    (tmp_path / "transactions.csv").write_text(HEADER)
    args = ["--export-folder", str(tmp_path), "--output", str(tmp_path / "table")]
    assert main(["ingest", "load", *args], spark) == 2
    assert "no files in subfolders named by household id" in capsys.readouterr().err


def test_saved_model_scores_new_ledger(spark, awkward_dir, tmp_path):
    model_path = str(tmp_path / "model")
    predictions_path = str(tmp_path / "scored")
    assert (
        main(
            ["query", "category_prediction", awkward_dir, "--output", model_path], spark
        )
        == 0
    )
    data_dir = write_tables(
        tmp_path, ledger_rows=with_row_seq(txn(None, -1, None), txn(None, 1))
    )
    args = [
        f"{data_dir}/ledger_rows.parquet",
        "--model",
        model_path,
        "--output",
        predictions_path,
    ]
    assert main(["predict", *args], spark) == 0
    (row,) = spark.read.parquet(predictions_path).collect()
    assert row.row_seq == 1 and row.predicted is not None


def test_classify_and_search_csv_ledger(spark, tmp_path, capsys):
    examples_dir = Path(__file__).parent.parent / "examples"
    source_args = [
        str(examples_dir / "exports" / "transactions.csv"),
        "--household",
        "1",
    ]
    target_args = [
        "--rules",
        str(examples_dir / "rules.toml"),
        "--output",
        str(tmp_path),
    ]
    assert main(["classify", *source_args, *target_args], spark) == 0
    assert (
        main(["search", str(tmp_path), "--household", "1", "--text", "GROCER"], spark)
        == 0
    )
    assert "|      4|172.00|" in capsys.readouterr().out


def test_stream_backlog_and_compact_output(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    make_ledger(spark, txn("2026-01-05", -3)).write.parquet(str(landing_dir))
    assert (
        main(["stream", "outflow", str(landing_dir), "--output", output_dir], spark)
        == 0
    )
    assert main(["compact", "outflow", "--output", output_dir], spark) == 0
    assert collect_rows(outflow.read(spark, output_dir), "outflow") == [(3,)] * 4


def test_watch_and_host_example_folder(spark, tmp_path, capsys):
    examples_dir = Path(__file__).parent.parent / "examples"
    source_args = ["--export-folder", str(examples_dir / "exports"), "--household", "1"]
    source_args += ["--rules", str(examples_dir / "rules.toml")]
    assert main(["watch", *source_args, "--output", str(tmp_path / "site")], spark) == 0
    assert "created" in capsys.readouterr().out
    assert main(["host", *source_args, "--output", str(tmp_path / "www")], spark) == 0
    assert (tmp_path / "www" / "1" / "data.json").exists()
