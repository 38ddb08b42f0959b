"""Tests for export discovery, validation and parsing. All files, valid or not, are synthetic."""

import csv
import io
import os
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hearthledger.functions.csv_text import MISSING_MARKERS
from hearthledger.functions.values import parse_amount, parse_timestamp
from hearthledger.operators import exports
from hearthledger.sources.export_folders import read_export_folders
from hearthledger.sources.large_csv import read_csv_ledger
from tests.support import HEADER, make_export, make_df, collect_rows, settings


def parse_texts(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_rows(df, "text", parser(F.col("text"))))


def test_parse_timestamp(spark):
    feb_4_variants = [
        "2026-02-04",
        " 2/4/2026 ",
        "02/04/26",
        "2026/2/4",
        "20260204",
        "FEB 4, 2026",
    ]
    invalid = [
        "",
        " ",
        "2026",
        "2026-2-4",
        "2026-02-30",
        "13/13/2026",
        "13/1/26",
        "Sept 4, 2026",
    ]
    invalid += [
        "2026-02-04 24:00:00",
        "2026-02-04T10:00:00Z",
        "2026-02-04\n",
        "0000-01-01",
    ]
    expected = {
        **dict.fromkeys([*feb_4_variants, "february 04, 2026"], datetime(2026, 2, 4)),
        **dict.fromkeys(invalid),
        "13/1/2026": datetime(2026, 1, 13),
        "1/5/99": datetime(2099, 1, 5),
        "May 1, 2026": datetime(2026, 5, 1),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-02-04T23:59:59": datetime(2026, 2, 4, 23, 59, 59),
    }
    assert parse_texts(spark, parse_timestamp, expected) == expected


def test_parse_amount(spark):
    valid = {
        "-5": "-5",
        " +5. ": "5",
        ".005": "0.01",
        "-2.675": "-2.68",
        "-1250e-2": "-12.5",
    }
    valid |= {"1E3": "1000", "0e400": "0", "1e-999999999": "0", "0." + "1" * 60: "0.11"}
    valid |= {"9999999999999999.99": "9999999999999999.99"}
    invalid = [
        "$5",
        "1,234.50",
        "(5)",
        "inf",
        "-",
        ".",
        "5d",
        "5\t",
        "1e16",
        "1e99999999999",
        "٥",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert parse_texts(spark, parse_amount, expected) == expected


def test_round_trip_through_stdlib_csv_writer(spark):
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        " ",
        "\\",
        "a",
        "é",
        "😀",
        "NA",
        "\t",
        "#",
        "'",
    ]
    files, expected = [], []
    for export_id in range(1, 25):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerow(["Merchant", "Date", "Category", "Amount", "Account", "Notes"])
        for row_no in range(1, 60):
            values = [
                "".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(4)
            ]
            writer.writerow([values[0], "", values[1], "", *values[2:]])
            expected.append(
                (
                    export_id,
                    row_no,
                    *(None if v in MISSING_MARKERS else v for v in values),
                )
            )
        files.append(make_export(export_id, buffer.getvalue()))
    records = exports.parse_exports(
        make_df(spark, "export_files", files), keep_extra_columns=True
    )
    columns = [
        "export_id",
        "row_seq",
        "merchant",
        "category",
        "account_name",
        "extra_columns.Notes",
    ]
    assert sorted(collect_rows(exports.transactions(records), *columns)) == expected


def test_validation_status_precedence(spark):
    cases = {
        "": ("empty", None),
        "\ufeff\r\n\n": ("empty", None),
        'Date\n"open': ("malformed", None),
        HEADER + '1/1/26,"ends in a doubled quote""': ("malformed", None),
        HEADER + "junk,,,,,": ("malformed", None),
        "date,Merchant,Category,Account,Amount\njunk": ("missing_column", None),
        HEADER + " \n": ("bad_date", 1),
        HEADER.strip(): ("ok", 0),
        HEADER + '1/1/26,12" Pizza,,,$5\n\nN/A\n""': ("ok", 3),
        "Date,Merchant,Category,Account,Amount,Tag,Tag,\n1/1/26,,,,,a,b,c": ("ok", 1),
        HEADER + '1/1/26,"' + 'long ""text"",\n' * 50_000 + '"': ("ok", 1),
    }
    files = make_df(
        spark,
        "export_files",
        [make_export(export_id, text) for export_id, text in enumerate(cases, 1)],
    )
    records = exports.parse_exports(files, keep_extra_columns=True)
    validation_results = exports.validate_exports(records).orderBy("export_id")
    assert collect_rows(validation_results, "status", "records") == list(cases.values())
    assert ({"Tag": "a", "": "c"},) in collect_rows(records, "extra_columns")


def test_folder_scan_includes_empty_and_hidden_files(spark, tmp_path):
    names = ["1/Transactions 100% #1.csv", "1/_transactions.csv", "1/.transactions.csv"]
    names += [
        "1/old/transactions.csv",
        "2/budget.csv",
        "3/Transactions 100% #1.csv",
        "notes/a.csv",
    ]
    for mtime, name in enumerate(names):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("" if "_" in name else HEADER)
        os.utime(path, (mtime, mtime))
    (tmp_path / "4").mkdir()

    files = read_export_folders(spark, tmp_path)
    assert sorted(
        collect_rows(exports.summarise_export_folders(files).drop("export_id"))
    ) == [
        (1, "_transactions.csv", datetime(1970, 1, 1, 0, 0, 1), 2, 2),
        (2, None, None, 0, 1),
        (3, "Transactions 100% #1.csv", datetime(1970, 1, 1, 0, 0, 5), 1, 0),
    ]
    validation_results = exports.validate_exports(exports.parse_exports(files))
    assert sorted(collect_rows(validation_results, "household_id", "status")) == [
        (1, "empty"),
        (1, "ok"),
        (3, "ok"),
    ]
    files_from_uri = read_export_folders(spark, tmp_path.as_uri())
    assert sorted(collect_rows(files_from_uri, "export_id")) == sorted(
        collect_rows(files, "export_id")
    )


def test_reports_non_utf8_files_and_non_household_folders(spark, tmp_path, caplog):
    for name, encoding in (("-7", "utf-8"), ("8", "latin-1"), ("notes", "utf-8")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "transactions.csv").write_text(
            f"{HEADER}1/5/26,Café", encoding
        )
    validation_results = exports.validate_exports(
        exports.parse_exports(read_export_folders(spark, tmp_path))
    )
    assert dict(collect_rows(validation_results, "household_id", "status")) == {
        -7: "ok",
        8: "not_utf8",
    }
    assert "skipped 1 folder(s), such as notes" in caplog.text


def test_large_csv_preserves_row_order_across_partitions(spark, tmp_path):
    path = tmp_path / "transactions.csv"
    path.write_text(
        HEADER + "".join(f'1/5/26,"A ""B""",N/A,Card,{n}\n' for n in range(3000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        ledger = read_csv_ledger(spark, path, household_id=7)
        rows = sorted(collect_rows(ledger, "row_seq", "amount", F.spark_partition_id()))
    assert [row[1] for row in rows] == list(range(3000))
    assert len({row[0] for row in rows}) == 3000
    assert len({row[2] for row in rows}) > 10
    assert set(collect_rows(ledger.drop("row_seq", "amount"))) == {
        (7, 'A "B"', None, "Card", None, datetime(2026, 1, 5))
    }


def test_large_csv_fails_on_invalid_date_only_in_strict_mode(spark, tmp_path):
    path = tmp_path / "transactions.csv"
    path.write_text(HEADER + 'N/A,"Two\nLines"\nsoon\n')
    with pytest.raises(PySparkException, match="unreadable date: soon"):
        read_csv_ledger(spark, path, 1, multi_line=True).collect()
    lenient = read_csv_ledger(spark, path, 1, multi_line=True, strict_dates=False)
    assert collect_rows(lenient, "txn_ts", "merchant") == [
        (None, "Two\nLines"),
        (None, None),
    ]


def test_large_csv_fails_on_extra_fields(spark, tmp_path):
    path = tmp_path / "transactions.csv"
    path.write_text(
        "\ufeffOriginal Statement," + HEADER + "POS,1/5/26,Shop,Goods,Card,-1,234.50\n"
    )
    with pytest.raises(PySparkException, match="more fields than the header: 234.50"):
        read_csv_ledger(spark, path, 1).select("amount").collect()
