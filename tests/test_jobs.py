"""Tests for jobs that write output: reruns, failure recovery and committed state.

All files, valid or not, are synthetic.
"""

import json
import random
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from hearthledger import Books
from hearthledger.jobs import classified, dashboard, hosting, ingest, reports
from hearthledger.jobs.site import Site
from hearthledger.operators import cashflow, documents
from hearthledger.operators.dedup import TRANSACTION_COLUMNS
from hearthledger.plans.inputs import DEFAULT_POLICY
from hearthledger.sources import workspace
from hearthledger.sources.store import ConcurrentRunError, VersionedStore
from tests.support import (
    HEADER,
    assert_same_rows,
    run_sql_query,
    executed_plan,
    make_export,
    make_df,
    make_ledger,
    make_default_rules,
    read_rows,
    collect_rows,
    settings,
    stopped_before_commit,
    txn,
)


def make_purchase_csv(amount):
    return f"{HEADER}2026-01-05,Shop,Goods,Card,-{amount}\n"


def make_gifts_override(household):
    change = {"from_category": "Goods", "to_category": "Gifts"}
    return {
        "override_id": household,
        "household_id": household,
        "merchants": ["Shop"],
        **change,
    }


def make_export_files_df(spark, *files):
    return make_df(spark, "export_files", files)


def read_published_spend(spark, folder):
    totals = documents.compute_document_totals(Site(spark, folder).documents())
    return dict(collect_rows(totals, "household_id", "total_spend"))


def read_json_lines(folder):
    return [
        line for path in folder.glob("*.json") for line in path.read_text().splitlines()
    ]


def test_refresh_writes_only_changes_and_preserves_failed_households(
    spark, tmp_path, caplog
):
    rules = make_default_rules(spark)
    initial_files = [
        make_export(household, make_purchase_csv(household), household)
        for household in (1, 2, 3)
    ]
    dashboard.refresh(make_export_files_df(spark, *initial_files), rules, tmp_path)
    new_files = [
        make_export(11, make_purchase_csv("1.00"), 1),
        make_export(12, make_purchase_csv(20), 2),
        make_export(13, "", 3),
    ]
    files = make_export_files_df(
        spark,
        *initial_files,
        *new_files,
        make_export(14, HEADER, 4),
        make_export(15, "", 5, name="budget.csv"),
    )

    with stopped_before_commit():
        dashboard.refresh(files, rules, tmp_path)
    assert read_published_spend(spark, tmp_path) == {1: 1, 2: 2, 3: 3}

    report = dashboard.refresh(files, rules, tmp_path)
    outcomes = {
        1: "unchanged",
        2: "replaced",
        3: "failed",
        4: "created",
        5: "no_export",
    }
    assert dict(collect_rows(report, "household_id", "outcome")) == outcomes
    assert read_published_spend(spark, tmp_path) == {1: 1, 2: 20, 3: 3, 4: 0}
    written = [
        json.loads(line)
        for line in read_json_lines(tmp_path / "documents" / "version=3")
    ]
    assert sorted(document["household_id"] for document in written) == [2, 4]
    empty_datasets = {
        name: {} if name.endswith("ByMonth") else [] for name in documents.DATASET_TYPES
    }
    assert {"household_id": 4, **empty_datasets} in written
    for message in (
        "no new document: empty",
        "tracked account is missing",
        "no rows in scope",
    ):
        assert message in caplog.text

    dashboard.refresh(files, rules, tmp_path)
    assert read_json_lines(tmp_path / "documents" / "version=4") == []


def test_refresh_rebuilds_only_households_with_new_export_or_changed_rules(
    spark, tmp_path
):
    initial_files = [
        make_export(household, make_purchase_csv(household), household)
        for household in (1, 2)
    ]
    dashboard.refresh(
        make_export_files_df(spark, *initial_files), make_default_rules(spark), tmp_path
    )
    # Same file metadata but empty content, so the build would fail if the file were reread.
    files = make_export_files_df(spark, make_export(1, "", 1), initial_files[1])
    report = dashboard.refresh(
        files, make_default_rules(spark, [make_gifts_override(2)]), tmp_path
    )
    assert dict(collect_rows(report, "household_id", "outcome")) == {
        1: "unchanged",
        2: "replaced",
    }


def test_hosting_keeps_stable_paths_and_version_history(spark, tmp_path, monkeypatch):
    rules = make_default_rules(spark)

    def read_hosted_spend(household):
        document = json.loads((tmp_path / f"{household}/data.json").read_text())
        return document["transactions"][0]["Spend"]

    initial_files = make_export_files_df(
        spark,
        make_export(2, make_purchase_csv(1)),
        make_export(3, make_purchase_csv(7), 2),
    )
    hosting.publish(initial_files, rules, tmp_path)
    original_mtime = (tmp_path / "2/data.json").stat().st_mtime_ns
    new_files = [
        make_export(4, make_purchase_csv(2)),
        make_export(5, ""),
        make_export(6, make_purchase_csv(1)),
        make_export(7, make_purchase_csv(3)),
    ]
    new_files = make_export_files_df(
        spark,
        *new_files,
        make_export(8, make_purchase_csv("7.00"), 2),
        make_export(1, make_purchase_csv(9), 2),
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(hosting, "replace_files", None)
        hosting.publish(new_files, rules, tmp_path)
    assert read_hosted_spend(1) == 1

    hosting.publish(new_files, rules, tmp_path)
    assert (read_hosted_spend(1), read_hosted_spend(2)) == (3, 7)
    assert (tmp_path / "2/data.json").stat().st_mtime_ns == original_mtime
    assert [path.name for path in (tmp_path / "1").iterdir()] == ["data.json"]
    versions = hosting.versions(spark, tmp_path).filter("household_id = 1")
    assert sorted(
        collect_rows(versions, "version_no", "export_id", "total_spend", "path")
    ) == [
        (1, 2, 1, None),
        (2, 4, 2, None),
        (3, 6, 1, None),
        (4, 7, 3, "1/data.json"),
    ]


def test_full_history_retains_earlier_months_and_drops_deleted_rows(spark, tmp_path):
    def make_csv(*days):
        return HEADER + "".join(f"2026-{day},Shop,Goods,Card,-1\n" for day in days)

    files = [
        make_export(1, make_csv("01-05", "02-01", "02-10")),
        make_export(2, make_csv("02-02", "03-01")),
    ]
    files = make_export_files_df(
        spark, *files, make_export(3, make_csv("04-01", "junk"))
    )
    coverage = dashboard.build_full_history(files, make_default_rules(spark), tmp_path)
    assert collect_rows(Site(spark, tmp_path).documents(), "transactions.Date") == [
        (["2026-02-02", "2026-03-01", "2026-01-05", "2026-02-01"],)
    ]
    assert sorted(collect_rows(coverage)) == [
        (1, "2026-01", 1),
        (1, "2026-02", 2),
        (1, "2026-03", 1),
    ]


def test_corrupt_document_is_reported_and_repaired(spark, tmp_path, caplog):
    files = make_export_files_df(
        spark,
        make_export(1, make_purchase_csv(1), 1),
        make_export(2, make_purchase_csv(2), 2),
    )
    dashboard.build(files, make_default_rules(spark), tmp_path)
    for path in tmp_path.glob("documents/*/*.json"):
        lines = path.read_text().splitlines()
        path.write_text(
            "\n".join(
                line[:-9] if '"household_id":2' in line else line for line in lines
            )
        )
        path.with_name(f".{path.name}.crc").unlink()

    assert collect_rows(
        dashboard.read_initial_views(spark, tmp_path, DEFAULT_POLICY), "household_id"
    ) == [(1,)]
    assert "1 unreadable document(s), such as those of [2]" in caplog.text
    assert collect_rows(Site(spark, tmp_path).unreadable(), "household_id") == [(2,)]

    dashboard.refresh(files, make_default_rules(spark), tmp_path, repair=True)
    assert read_published_spend(spark, tmp_path) == {1: 1, 2: 2}
    assert Site(spark, tmp_path).superseded() == []


def test_full_build_supersedes_previous_documents(spark, tmp_path):
    for amount in (1, 2):
        dashboard.build(
            make_export_files_df(spark, make_export(1, make_purchase_csv(amount))),
            make_default_rules(spark),
            tmp_path,
        )
    assert read_published_spend(spark, tmp_path) == {1: 2}
    assert Site(spark, tmp_path).superseded() == [f"{tmp_path}/documents/version=1"]


def test_rejected_files_are_quarantined(spark, tmp_path):
    ingest.validate(
        make_export_files_df(
            spark, make_export(1, make_purchase_csv(1)), make_export(2, 'Date\n"')
        ),
        tmp_path,
    )
    quarantine = VersionedStore(spark, tmp_path).latest("quarantine")
    assert collect_rows(quarantine, "export_id", "status", "csv_text") == [
        (2, "malformed", 'Date\n"')
    ]


def test_incremental_load_appends_only_new_files(spark, tmp_path):
    initial_file = make_export(1, "Tag,Amount,Date,Merchant,Category,Account\nred,-1\n")
    ingest.load(make_export_files_df(spark, initial_file), tmp_path)
    table = ingest.load(
        make_export_files_df(
            spark,
            initial_file,
            make_export(2, make_purchase_csv(2)),
            make_export(3, ""),
        ),
        tmp_path,
    )
    assert sorted(collect_rows(table, "export_id", "amount", "extra_columns")) == [
        (1, -1, {"Tag": "red"}),
        (2, -2, {}),
    ]


@pytest.mark.parametrize("in_order", [True, False])
def test_incremental_upserts_match_single_batch(spark, awkward_dir, tmp_path, in_order):
    files = read_rows(awkward_dir, "export_files")
    files.sort(
        key=lambda file: (file["modified_at"], file["file_name"], file["export_id"])
    )
    if not in_order:
        random.Random(1).shuffle(files)
    batch_size = len(files) // 3
    ingest.upsert(make_export_files_df(spark, *files[:batch_size]), tmp_path)
    with stopped_before_commit():
        ingest.upsert(make_export_files_df(spark, *files), tmp_path)
    ingest.upsert(
        make_export_files_df(spark, *files[batch_size : 2 * batch_size]), tmp_path
    )
    log = ingest.upsert(
        make_export_files_df(spark, *files[0 if in_order else 2 * batch_size :]),
        tmp_path,
    )

    assert_same_rows(collect_rows(log), run_sql_query(awkward_dir, "export_upsert"))
    merged = run_sql_query(
        awkward_dir,
        "merge_exports",
        f"SELECT {', '.join(TRANSACTION_COLUMNS)} FROM result",
    )
    assert_same_rows(
        collect_rows(
            ingest.read_upserted_ledger(spark, tmp_path), *TRANSACTION_COLUMNS
        ),
        merged,
    )


def test_late_arriving_export_is_applied_between_previously_ingested_exports(
    spark, tmp_path
):
    first, late, last = (
        make_export(export_id, make_purchase_csv(5).replace("Goods", category))
        for export_id, category in enumerate("XYX", 1)
    )
    ingest.upsert(make_export_files_df(spark, first, last), tmp_path)
    log = ingest.upsert(make_export_files_df(spark, late), tmp_path)
    assert sorted(collect_rows(log, "export_id", *ingest.UPSERT_ACTIONS)) == [
        (1, 1, 0, 0),
        (2, 0, 1, 0),
        (3, 0, 1, 0),
    ]
    assert collect_rows(ingest.read_upserted_ledger(spark, tmp_path), "category") == [
        ("X",)
    ]


def test_backfill_reprocesses_only_households_with_changed_rules(spark, tmp_path):
    rows = [txn("2026-01-01", -5, household_id=household) for household in (1, 2, 3)]
    ledger = make_ledger(spark, *rows, txn("2026-02-01", 2, "Other"))
    classified.write(ledger, make_default_rules(spark), tmp_path)
    rules = make_default_rules(spark, [make_gifts_override(1)])
    with stopped_before_commit():
        classified.backfill(ledger, rules, tmp_path)
    changes = classified.backfill(ledger, rules, tmp_path).drop(
        "household_id", "month", "amount"
    )
    assert sorted(collect_rows(changes)) == [
        (1, "updated", "Goods", "Gifts", "expense", "expense", None, None),
        (4, "updated", "Goods", "Goods", "refund", "income", None, "Goods"),
    ]
    written = spark.read.parquet(f"{tmp_path}/classified/version=3")
    assert set(collect_rows(written, "household_id")) == {(1,)}

    rules = replace(rules, households=rules.households.filter("household_id <> 2"))
    changes = classified.backfill(ledger, rules, tmp_path)
    assert collect_rows(changes, "row_seq", "change", "new_flow") == [
        (2, "removed", None)
    ]
    assert classified.backfill(ledger, rules, tmp_path).isEmpty()
    expected = collect_rows(Books.from_ledger(ledger, rules).rows)
    assert_same_rows(collect_rows(classified.read(spark, tmp_path)), expected)


def test_classified_table_is_overwritten_and_prunes_month_partitions(spark, tmp_path):
    ledger = make_ledger(spark, txn("2026-01-01", -5), txn("2026-02-01", 2))
    for _ in range(2):
        classified.write(ledger, make_default_rules(spark), tmp_path)
    table = classified.read(spark, tmp_path)
    assert table.count() == 2
    february = Books.from_classified(table.filter("month = '2026-02'"), DEFAULT_POLICY)
    assert collect_rows(cashflow.monthly_summary(february)) == [
        (1, "2026-02", -2, 0, 0)
    ]
    assert collect_rows(february.spend, "flow") == [("refund",)]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(february.spend)
    assert re.search(r"PartitionFilters: [^]]*month#\d+ = 2026-02", plan)


def test_interrupted_publish_preserves_previous_version(spark, tmp_path):
    def make_books(amount):
        ledger = make_ledger(spark, txn("2026-01-01", amount, None, None))
        return Books.from_ledger(ledger, make_default_rules(spark))

    reports.publish(make_books("-1234567890123456.10"), tmp_path)
    with stopped_before_commit():
        reports.publish(make_books(-2), tmp_path)
    (line,) = read_json_lines(tmp_path / "transactions" / "version=1")
    assert '"merchant":null' in line and '"spend":1234567890123456.10' in line
    totals = reports.read_published_totals(spark, tmp_path)
    assert {str(total) for (total,) in collect_rows(totals, "total")} == {
        "1234567890123456.10"
    }


def test_overlapping_runs_reject_second_commit(spark, tmp_path):
    with pytest.raises(ConcurrentRunError):
        with VersionedStore(spark, tmp_path).new_version(), VersionedStore(
            spark, tmp_path
        ).new_version():
            pass
    assert VersionedStore(spark, tmp_path).versions == [2]


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    stores = [VersionedStore(spark, tmp_path) for _ in range(8)]
    barrier = Barrier(8, timeout=60)

    def commit_version(store):
        with store.new_version() as version:
            barrier.wait()
        return version

    with ThreadPoolExecutor(8) as pool:
        futures = [pool.submit(commit_version, store) for store in stores]
    (successful,) = [
        future
        for future in futures
        if not isinstance(future.exception(), ConcurrentRunError)
    ]
    assert VersionedStore(spark, tmp_path).versions == [successful.result()]


def test_temporary_scratch_removes_only_its_own_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = workspace.materialise(spark.range(3), "kept")
    existing_paths = set(checkpoint_dir.iterdir())
    with workspace.temporary_scratch(spark):
        workspace.materialise(spark.range(3), "passing")
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert retained_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
