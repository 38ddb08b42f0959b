"""Tests for the shuffle volume and storage footprint of the jobs."""

import uuid

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from hearthledger import Books
from hearthledger.jobs import classified
from hearthledger.operators import layout, listings
from hearthledger.plans import replays
from tests.support import make_default_rules, collect_rows, settings

SIZE = 40_000


@pytest.fixture
def large_household(spark, monkeypatch):
    """Yield synthetic rows, half income, for a household too large for one task or a broadcast."""
    monkeypatch.setattr(layout, "rows_per_task", lambda _: SIZE // 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        yield spark.range(SIZE, numPartitions=2).selectExpr(
            "id AS row_seq",
            "1L AS household_id",
            "timestamp_ntz '2026-01-01' + make_dt_interval(0, 0, id, 0) AS txn_ts",
            "concat('Shop ', id % 1000) AS merchant",
            "if(id % 2 = 0, 'Goods', null) AS category",
            "'Card' AS account_name",
            "string(id) AS original_statement",
            "CAST(if(id % 2 = 0, -1, 1) AS decimal(18,2)) AS amount",
            "timestamp_ntz '2026-02-01' AS received_at",
        )


def count_shuffled_rows(spark, action):
    """Return the total shuffle records written by all Spark jobs that ``action`` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        get_shuffle_write_records(status_store, stage_id) for stage_id in stage_ids
    )


def get_shuffle_write_records(status_store, stage_id):
    """Return the number of shuffle records a stage wrote, or 0 if the status store evicted it.

    Long-running sessions evict skipped stages first, and those write no records.
    """
    try:
        return status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
    except Py4JJavaError as error:
        if error.java_exception.getMessage() != f"No stage with id {stage_id}":
            raise
        return 0


def test_large_household_expense_list_shuffles_only_expenses_once(
    spark, large_household
):
    books = Books.from_ledger(large_household, make_default_rules(spark)).stored
    expenses = []
    shuffle_records = count_shuffled_rows(
        spark, lambda: expenses.extend(listings.expense_list(books).collect())
    )
    expected = [(2 * i, i + 1) for i in range(SIZE // 2)]
    assert sorted((row.row_seq, row.position) for row in expenses) == expected
    assert len(expenses) <= shuffle_records < 1.1 * len(expenses)


def test_large_household_dedup_shuffles_once_and_compresses_output(
    spark, large_household, tmp_path
):
    duplicates_df = large_household.filter("row_seq < 100")
    feed_df = large_household.union(
        duplicates_df.withColumn("row_seq", duplicates_df.row_seq + SIZE)
    )
    feed_df.write.parquet(str(tmp_path / "ledger_rows.parquet"))
    output, stored_rows = tmp_path / "stream", []

    def run_dedup():
        stored_rows.extend(
            collect_rows(replays.stream_dedup(spark, str(tmp_path), str(output)))
        )

    assert SIZE <= count_shuffled_rows(spark, run_dedup) < 1.1 * SIZE
    assert sorted(stored_rows) == sorted(collect_rows(large_household))
    for table in ("inbox", "ledger"):
        file_metadata = map(pq.read_metadata, (output / table).rglob("*.parquet"))
        assert {meta.row_group(0).column(0).compression for meta in file_metadata} == {
            "ZSTD"
        }


def test_large_household_classification_shuffles_once(spark, large_household, tmp_path):
    purchases_df = large_household.filter("row_seq < 100 AND amount < 0")
    refunds_df = purchases_df.withColumns(
        {"row_seq": purchases_df.row_seq + SIZE, "amount": -purchases_df.amount}
    )
    ledger_df = large_household.union(refunds_df)
    rules = make_default_rules(spark)

    shuffle_records = count_shuffled_rows(
        spark, lambda: classified.write(ledger_df, rules, str(tmp_path))
    )
    expected = [(i, "income" if i % 2 else "expense") for i in range(SIZE)]
    expected += [(SIZE + i, "refund") for i in range(0, 100, 2)]
    assert (
        sorted(collect_rows(classified.read(spark, str(tmp_path)), "row_seq", "flow"))
        == expected
    )
    assert SIZE <= shuffle_records < 1.1 * SIZE
    file_metadata = map(pq.read_metadata, (tmp_path / "classified").rglob("*.parquet"))
    assert {meta.row_group(0).column(0).compression for meta in file_metadata} == {
        "ZSTD"
    }
