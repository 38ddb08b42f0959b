"""Tests that compare streaming jobs with batch SQL across micro-batches, restarts and replays."""

import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthledger.jobs.site import Site
from hearthledger.plans import inputs, replays
from hearthledger.streaming import (
    alerts,
    feeds,
    ledger,
    monthly,
    outages,
    outflow,
    passes,
    refresh,
    watch,
)
from tests.support import (
    HEADER,
    make_arrow_table,
    assert_same_rows,
    run_sql_query,
    make_export,
    with_row_seq,
    make_default_rules,
    read_rows,
    collect_rows,
    settings,
    stopped_before_commit,
    txn,
)

SECONDS_PER_YEAR = 365 * 24 * 3600


class LandingFolder:
    """File source with one micro-batch per file; each mtime is a year before the previous one."""

    def __init__(self, spark, base_dir, table="ledger_rows"):
        self.spark = spark
        self.table = table
        self.landed = 0
        self.folder = base_dir / f"{table}.parquet"
        self.folder.mkdir()

    def land(self, *batches):
        for rows in batches:
            self.landed += 1
            path = self.folder / f"{self.landed}.parquet"
            pq.write_table(make_arrow_table(self.table, rows), path)
            os.utime(path, ((50 - self.landed) * SECONDS_PER_YEAR,) * 2)
        return feeds.read_feed(self.spark, self.folder, self.table, batch_bytes=1)


def delete_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    last_commit = max((output / "checkpoint" / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def split_into_quarters(rows):
    size = len(rows) // 4 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


@pytest.mark.parametrize(
    ("name", "job", "order"),
    [
        ("stream_dedup", ledger, "row_seq"),
        ("stream_monthly_summary", monthly, "row_seq"),
        ("stream_overspend_alerts", alerts, "row_seq"),
        ("stream_feed_outages", outages, "received_at"),
        ("stream_rolling_outflow", outflow, None),
    ],
)
def test_stream_matches_batch_sql_across_restarts(
    spark, awkward_dir, tmp_path, name, job, order
):
    rows = read_rows(awkward_dir, "ledger_rows")
    random.Random(1).shuffle(rows)
    batches = split_into_quarters(
        sorted(rows, key=lambda row: row[order]) if order else rows
    )
    rules = (
        [inputs.rules(spark, awkward_dir, inputs.DEFAULT_POLICY)]
        if job is monthly
        else []
    )
    landing = LandingFolder(spark, tmp_path)
    output = tmp_path / "output"

    job.run(landing.land(batches[0]), *rules, output)
    delete_last_commit(output)
    with stopped_before_commit():
        job.run(landing.land(batches[1]), *rules, output)
    job.run(landing.land(batches[2]), *rules, output)
    job.run(landing.land(batches[3]), *rules, output)
    assert_same_rows(
        collect_rows(job.read(spark, output)), run_sql_query(awkward_dir, name)
    )


def test_replays_unordered_table_in_multiple_batches(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "ledger_rows")
    random.Random(3).shuffle(rows)
    LandingFolder(spark, tmp_path).land(*split_into_quarters(rows))
    alerts_df = replays.stream_overspend_alerts(
        spark, tmp_path, tmp_path / "output", batch_bytes=1
    )
    assert len(passes.JobState(spark, tmp_path / "output").batches) == 4
    assert_same_rows(
        collect_rows(alerts_df), run_sql_query(awkward_dir, "stream_overspend_alerts")
    )


def test_running_stream_calls_update_after_each_batch(spark, tmp_path):
    rows = with_row_seq(txn(None, 1), txn(None, 2))
    landing = LandingFolder(spark, tmp_path)
    processed = []

    def update(batch_df, _):
        processed.append(collect_rows(batch_df, "row_seq"))
        if len(processed) == 2:
            raise InterruptedError
        landing.land(rows[1:])

    with pytest.raises(InterruptedError):
        passes.process_stream(
            landing.land(rows[:1]), tmp_path / "output", update, every="1 second"
        )
    assert processed == [[(1,)], [(2,)]] and not spark.streams.active


def test_skewed_category_running_sum_uses_multiple_tasks(spark):
    outflows_df = spark.range(4000).selectExpr(
        "id * 100000 AS row_seq",
        "1L AS household_id",
        "'Goods' AS category",
        "timestamp_ntz '2026-01-31' AS txn_ts",
        "CAST(-100 AS decimal(18,2)) AS amount",
    )
    prior_totals_df = spark.sql(
        "SELECT 1L household_id, 'Goods' category, '2026-01' month, 5 outflow, 7 previous_outflow"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sums = alerts.compute_running_sums(
            alerts.build_monthly_contributions(outflows_df), prior_totals_df
        )
        partition_id = F.spark_partition_id()
        sums = sorted(
            collect_rows(sums, "row_seq", "outflow", "previous_outflow", partition_id)
        )
    assert [row[1:3] for row in sums] == [(105 + 100 * i, 7) for i in range(4000)]
    assert len({row[3] for row in sums}) == 8


def test_late_outflow_reclassifies_earlier_income_as_refunds(spark, tmp_path):
    income, duplicate, late_outflow = with_row_seq(
        txn("2025-01-05", 30),
        txn("2025-01-05", 30, category="Other"),
        txn("2026-06-01", -80),
    )
    landing = LandingFolder(spark, tmp_path)
    output = tmp_path / "output"
    rules = make_default_rules(spark)
    monthly.run(landing.land([income]), rules, output)
    assert collect_rows(monthly.read(spark, output)) == [(1, "2025-01", 0, 30, 0)]
    monthly.run(landing.land([duplicate, late_outflow]), rules, output)
    assert sorted(collect_rows(monthly.read(spark, output))) == [
        (1, "2025-01", -30, 0, 0),
        (1, "2026-06", 80, 0, 0),
    ]


def test_stream_resumes_after_compaction_without_reading_old_versions(spark, tmp_path):
    rows = with_row_seq(
        txn("2026-01-05", -1), txn("2026-01-05", -2), txn("2026-01-05", -4)
    )
    landing = LandingFolder(spark, tmp_path)
    output = tmp_path / "output"
    for batches in ([], [rows[:1]], [rows[1:2]]):
        outflow.run(landing.land(*batches), output)
    passes.compact(spark, output, outflow.TABLES)
    for stale_file in output.glob("*/version=[123]/**/*.parquet"):
        stale_file.write_text("damaged on purpose, so that reading it would fail")
    outflow.run(landing.land(rows), output)
    assert (
        collect_rows(outflow.read(spark, output), "txn_count", "outflow")
        == [(3, 7)] * 4
    )


def test_outage_opens_and_closes_with_backlog_spanning_batches(spark, tmp_path):
    start = datetime(2026, 3, 1, 2, 30)
    resumed_at = start + timedelta(hours=168, microseconds=1)
    arrivals = [
        (1, start),
        (2, start + timedelta(hours=168)),
        (2, resumed_at),
        (1, resumed_at),
        (1, resumed_at),
    ]
    rows = with_row_seq(
        *(
            txn(None, None, household_id=household_id, received_at=ts)
            for household_id, ts in arrivals
        )
    )
    landing = LandingFolder(spark, tmp_path)
    output = tmp_path / "output"

    def run_and_collect(*batches):
        outages.run(landing.land(*batches), output)
        return collect_rows(outages.read(spark, output))

    assert run_and_collect(rows[:2]) == []
    assert run_and_collect(rows[2:3]) == [(1, start, None, 168, 0)]
    assert run_and_collect(rows[3:4], rows[4:]) == [(1, start, resumed_at, 168, 2)]


def test_refresh_handles_out_of_order_exports(spark, awkward_dir, tmp_path):
    files = read_rows(awkward_dir, "export_files")
    random.Random(2).shuffle(files)
    batches = split_into_quarters(files)
    rules = inputs.rules(spark, awkward_dir, inputs.DEFAULT_POLICY)
    landing = LandingFolder(spark, tmp_path, "export_files")
    site = tmp_path / "site"

    refresh.run(landing.land(batches[0]), rules, site)
    with stopped_before_commit():
        refresh.run(landing.land(batches[1]), rules, site)
    refresh.run(landing.land(*batches[2:], batches[0]), rules, site)

    assert_same_rows(
        collect_rows(refresh.read_published_months(spark, site)),
        run_sql_query(awkward_dir, "stream_refresh"),
    )
    statuses = run_sql_query(
        awkward_dir, "export_validation", "SELECT export_id, status FROM result"
    )
    assert_same_rows(
        collect_rows(
            refresh.read_processed_exports(spark, site), "export_id", "status"
        ),
        statuses,
    )


def test_republishes_only_affected_households(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "export_files")
    site = tmp_path / "site"
    rules = make_default_rules(spark)
    refresh.run(
        landing.land(
            [
                make_export(household_id, HEADER, household_id, day=9)
                for household_id in (1, 2, 3)
            ]
        ),
        rules,
        site,
    )
    csv_text = f"{HEADER}2026-01-05,Shop,Goods,Card,-1"
    newer = make_export(11, csv_text, 1)
    older = make_export(12, csv_text, 2, day=1)
    invalid = make_export(13, "", 3)
    refresh.run(landing.land([newer, older, invalid]), rules, site)
    refresh.run(landing.land(), rules, site)
    assert dict(collect_rows(Site(spark, site).index())) == {1: 2, 2: 1, 3: 1}
    assert Site(spark, site).store.versions == [1, 2]


def test_new_csv_in_watched_folder_refreshes_only_its_household(spark, tmp_path):
    root = tmp_path / "exports"
    site = tmp_path / "site"
    rules = make_default_rules(spark)

    def write_csv(name, amount):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(
            f"{HEADER}2026-01-05,Shop,Goods,Card,-{amount}" if amount else ""
        )

    for household_id in (1, 2, 3, 4):
        write_csv(f"{household_id}/transactions.csv", household_id)
    assert watch.refresh_once(spark, root, rules, site) == 1
    write_csv("1/budget.csv", 9)
    assert watch.refresh_once(spark, root, rules, site) is None

    write_csv("1/transactions.csv", 10)
    write_csv("2/transactions (1).csv", "2.00")
    write_csv("3/transactions.csv", None)
    write_csv("4/transactions.csv", 4)
    with stopped_before_commit():
        watch.refresh_once(spark, root, rules, site)
    assert watch.refresh_once(spark, root, rules, site) == 3
    assert sorted(
        collect_rows(watch.read_refresh_log(spark, site).filter("version > 1"))
    ) == [
        (1, 3, "ok", "replaced", 1, 10, 0),
        (2, 3, "ok", "unchanged", 1, 2, 0),
        (3, 3, "empty", "failed", 1, 3, 0),
    ]
    assert dict(collect_rows(Site(spark, site).index())) == {1: 3, 2: 1, 3: 1, 4: 1}
