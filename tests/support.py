"""Helpers for building small test datasets and comparing query results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthledger.plans import sql
from hearthledger.plans.inputs import DEFAULT_POLICY
from hearthledger.sources.rules import Rules
from hearthledger.sources.store import VersionedStore
from hearthledger.sources.tables import COLUMNS, schema_of, table_path

HEADER = "Date,Merchant,Category,Account,Amount\n"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in COLUMNS[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder, **tables):
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for table in COLUMNS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), table_path(folder, table)
        )
    return str(folder)


def read_rows(folder, table):
    return pq.read_table(
        table_path(folder, table), columns=list(COLUMNS[table])
    ).to_pylist()


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), schema_of(table))


def txn(day, amount, merchant="Shop", category="Goods", account="Card", **others):
    return {
        "household_id": 1,
        "txn_ts": day and datetime.fromisoformat(day),
        "merchant": merchant,
        "category": category,
        "account_name": account,
        "amount": None if amount is None else Decimal(str(amount)),
        "received_at": datetime(2026, 7, 1),
        **others,
    }


def with_row_seq(*rows):
    return [{"row_seq": row_seq, **row} for row_seq, row in enumerate(rows, 1)]


def make_ledger(spark, *rows):
    return make_df(spark, "ledger_rows", with_row_seq(*rows))


def make_export(export_id, csv_text, household_id=1, day=None, name="transactions.csv"):
    return {
        "export_id": export_id,
        "household_id": household_id,
        "file_name": name,
        "modified_at": datetime(2026, 6, day or export_id),
        "csv_text": csv_text,
    }


def make_default_rules(spark, overrides=(), income_rules=(), policy=DEFAULT_POLICY):
    """Build rules in which households 1 to 4 track the "Card" account."""
    households = [
        {"household_id": household_id, "tracked_accounts": ["Card"]}
        for household_id in range(1, 5)
    ]
    return Rules(
        make_df(spark, "households", households),
        make_df(spark, "category_overrides", overrides),
        make_df(spark, "income_rules", income_rules),
        policy,
    )


def connect_database(data_dir):
    connection = duckdb.connect()
    for table in COLUMNS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
    return connection


def run_sql_query(data_dir, name, select="SELECT * FROM result"):
    """Run the named query's reference SQL in DuckDB and return the rows."""
    return (
        connect_database(data_dir)
        .sql(f"WITH result AS ({sql.build_statement(name)}) {select}")
        .fetchall()
    )


def collect_rows(df, *columns):
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats approximately and the rest exactly."""

    def get_non_float_values(row):
        return tuple(value for value in row if not isinstance(value, float))

    def group_float_values(rows):
        grouped = {}
        for row in rows:
            grouped.setdefault(get_non_float_values(row), []).extend(
                v for v in row if isinstance(v, float)
            )
        return grouped

    assert Counter(map(get_non_float_values, actual)) == Counter(
        map(get_non_float_values, expected)
    )
    expected_floats = group_float_values(expected)
    for key, values in group_float_values(actual).items():
        assert values == expected_floats[key] or values == pytest.approx(
            expected_floats[key], rel=1e-9
        ), key


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stopped_before_commit():
    """Simulate a job failure after all output is written but before it is committed."""
    with mock.patch.object(VersionedStore, "_commit", side_effect=OSError("stopped")):
        with pytest.raises(OSError, match="stopped"):
            yield
