"""Command-line interface.

Exits with 1 if any household's build fails, so a scheduler can alert, and with 2 on invalid input.
"""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.jobs import classified, dashboard, hosting, ingest, reports
from hearthledger.jobs.site import Site
from hearthledger.models import categories
from hearthledger.operators import build_report, documents, search
from hearthledger.operators.books import Books
from hearthledger.plans import catalogue
from hearthledger.policy import Policy
from hearthledger.session import build_session
from hearthledger.sources.export_folders import read_export_folders
from hearthledger.sources.large_csv import read_csv_ledger
from hearthledger.sources.rules import Rules
from hearthledger.sources.tables import read_with_schema, schema_of
from hearthledger.sources.workspace import temporary_scratch
from hearthledger.streaming import (
    alerts,
    feeds,
    ledger,
    monthly,
    outages,
    outflow,
    refresh,
    watch,
)
from hearthledger.streaming.passes import compact

_INGEST_JOBS = {
    "validate": ingest.validate,
    "load": ingest.load,
    "merge": ingest.merge,
    "upsert": ingest.upsert,
}
_STREAMS = {
    "ledger": ledger,
    "monthly": monthly,
    "outflow": outflow,
    "outages": outages,
    "alerts": alerts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, on ``spark`` or a new session, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthledger").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in catalogue.discover_queries().items():
            print(f"{name:27}{query.__doc__}")
        return 0
    spark = spark or build_session()
    try:
        with temporary_scratch(spark):
            return args.run(spark, args) or 0
    except (FileNotFoundError, ValueError) as error:
        print(f"hearthledger: error: {error}", file=sys.stderr)
        return 2


def _resolve_policy(args: Namespace, base: Policy) -> Policy:
    return replace(
        base, today=args.today or base.today, years=tuple(args.years or base.years)
    )


def _load_rules(spark: SparkSession, args: Namespace) -> Rules:
    if args.rules is None:
        raise ValueError("this command needs --rules")
    loader = Rules.from_toml if args.rules.endswith(".toml") else Rules.from_tables
    rules = loader(spark, args.rules)
    return replace(rules, policy=_resolve_policy(args, rules.policy))


def _read_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.export_table:
        return read_with_schema(spark, args.export_table, "export_files")
    return read_export_folders(spark, args.export_folder, args.household)


def _build(spark: SparkSession, args: Namespace) -> int:
    """Publish each household's document from its latest export."""
    if not args.check and args.output is None:
        raise ValueError("give --output, or --check for a dry run")
    files = _read_exports(spark, args)
    rules = _load_rules(spark, args)
    if args.check:
        report = dashboard.check(files, rules)
    else:
        report = dashboard.build(files, rules, args.output)
    report.drop(*build_report.DETAIL_COLUMNS).show()
    build_report.extract_findings(report).drop("export_id").show(truncate=False)
    return int(dashboard.has_failures(report))


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Build incrementally and publish only the documents that changed."""
    report = dashboard.refresh(
        _read_exports(spark, args), _load_rules(spark, args), args.output, args.repair
    )
    report.groupBy("outcome").count().show()
    return int(dashboard.has_failures(report))


def _show_initial_views(spark: SparkSession, args: Namespace) -> None:
    """Show the initial view of each published page."""
    dashboard.read_initial_views(
        spark, args.site, _resolve_policy(args, Policy())
    ).show(truncate=False)


def _export_site(spark: SparkSession, args: Namespace) -> None:
    """Copy the published documents to <household id>/data.json in a folder."""
    hosting.write_documents(
        documents.serialize_documents(Site(spark, args.site).documents()), args.output
    )


def _host(spark: SparkSession, args: Namespace) -> None:
    """Update <household id>/data.json from new exports and keep its version history."""
    hosting.publish(_read_exports(spark, args), _load_rules(spark, args), args.output)
    hosting.versions(spark, args.output).drop("text").show()


def _build_history(spark: SparkSession, args: Namespace) -> None:
    """Publish each household's document from the merged history of all its exports."""
    dashboard.build_full_history(
        _read_exports(spark, args), _load_rules(spark, args), args.output
    ).show()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate, load, merge or upsert exports into a stored table."""
    _INGEST_JOBS[args.job](_read_exports(spark, args), args.output).show()


def _read_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.ledger.endswith(".csv"):
        return read_with_schema(spark, args.ledger, "ledger_rows")
    if args.household is None:
        raise ValueError("a CSV ledger needs --household")
    return read_csv_ledger(spark, args.ledger, args.household, args.multi_line)


def _classify(spark: SparkSession, args: Namespace) -> None:
    """Write the classified ledger, partitioned by month."""
    classified.write(_read_ledger(spark, args), _load_rules(spark, args), args.output)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Update a stored classified ledger for the households whose rules were edited."""
    changes = classified.backfill(
        _read_ledger(spark, args), _load_rules(spark, args), args.output
    )
    changes.groupBy("change").count().show()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the seven report datasets of a ledger as folders of JSON records."""
    reports.publish(
        Books.from_ledger(_read_ledger(spark, args), _load_rules(spark, args)),
        args.output,
    )


def _search(spark: SparkSession, args: Namespace) -> None:
    """Show one page of a household's spend from a stored classified ledger."""
    policy = _resolve_policy(args, Policy())
    df = classified.read(spark, args.classified)
    df = df.filter(df.household_id == args.household)
    if args.month:
        df = df.filter(df.month == args.month)
    books = Books.from_classified(df, policy)
    filters = (args.month, args.category, args.text, args.sort, args.ascending)
    request = spark.createDataFrame(
        [(1, args.household, "search", None, *filters)], schema_of("view_requests")
    )
    page = (
        search.get_spend_pages(books, request)
        .orderBy("position")
        .drop("request_id", "row_seq")
    )
    page.show(policy.page_size, truncate=False)
    search.selection_totals(books, request).select("matches", "total").show()


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Predict the categories of a ledger's outflows with a saved model."""
    df = read_with_schema(spark, args.ledger, "ledger_rows")
    predictions = categories.score(
        df.filter(df.amount < 0), categories.load_model(spark, args.model)
    )
    predictions.write.parquet(args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the bank feed's landing folder."""
    feed = feeds.read_feed(spark, args.landing, batch_bytes=args.batch_bytes)
    rule_args = [_load_rules(spark, args)] if args.job == "monthly" else []
    _STREAMS[args.job].run(feed, *rule_args, args.output, args.every)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stopped stream's tables into a single version to keep reads fast."""
    compact(spark, args.output, _STREAMS[args.job].TABLES)


def _stream_exports(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the documents of households with new exports in the landing table."""
    export_stream = feeds.read_feed(
        spark, args.landing, "export_files", args.batch_bytes
    )
    refresh.run(export_stream, _load_rules(spark, args), args.output, args.every)


def _watch(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the documents of households with a new CSV export in their folder."""
    root = args.export_folder
    rules = _load_rules(spark, args)
    if args.pause is not None:
        watch.run(spark, root, rules, args.output, args.pause, args.household)
    version = watch.refresh_once(spark, root, rules, args.output, args.household)
    refresh_log = watch.read_refresh_log(spark, args.output).filter(
        F.col("version") == version
    )
    refresh_log.show()
    return int(dashboard.has_failures(refresh_log))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder."""
    query = catalogue.discover_queries()[args.name]
    available_kwargs = {
        "policy": _resolve_policy(args, Policy()),
        "output": args.output,
    }
    query_params = inspect.signature(query).parameters
    result = query(
        spark,
        args.data,
        **{
            key: available_kwargs[key]
            for key in available_kwargs
            if key in query_params
        },
    )
    if not args.save:
        result.show(truncate=False)
    elif args.format == "csv":
        json_columns = {
            name: F.to_json(name)
            for name, dtype in result.dtypes
            if dtype.startswith("array")
        }
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result.withColumns(json_columns).write.csv(
            args.save, header=True, escape='"', **whitespace_options
        )
    else:
        result.write.format(args.format).save(args.save)


def _build_parser() -> ArgumentParser:
    date_options = ArgumentParser(add_help=False)
    date_options.add_argument(
        "--today", type=date.fromisoformat, help="the reporting day, yyyy-mm-dd"
    )
    date_options.add_argument(
        "--years", type=int, nargs="+", help="the years that reports cover"
    )

    rule_options = ArgumentParser(add_help=False, parents=[date_options])
    rule_options.add_argument(
        "--rules", help="a .toml file, or a folder with the three rule tables"
    )

    export_options = ArgumentParser(add_help=False)
    source_group = export_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--export-table", help="a Parquet table with one row per file"
    )
    source_group.add_argument(
        "--export-folder", help="a folder with one subfolder per household id"
    )
    export_options.add_argument(
        "--household", type=int, help="the export folder is this household's own"
    )

    ledger_options = ArgumentParser(add_help=False)
    ledger_options.add_argument(
        "ledger", help="the feed as Parquet, or one CSV export of any size"
    )
    ledger_options.add_argument("--household", type=int, help="whose CSV export it is")
    ledger_options.add_argument(
        "--multi-line", action="store_true", help="fields hold line breaks"
    )

    output_options = ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", required=True, help="the folder to write to"
    )

    parser = ArgumentParser(
        prog="hearthledger", description="Household cash-flow analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    build_parser = add_command("build", _build, export_options, rule_options)
    build_parser.add_argument("--output", help="the folder to publish in")
    build_parser.add_argument(
        "--check", action="store_true", help="dry run: report and publish nothing"
    )
    refresh_parser = add_command(
        "refresh", _refresh, export_options, rule_options, output_options
    )
    refresh_parser.add_argument(
        "--repair", action="store_true", help="also rewrite damaged documents"
    )
    add_command(
        "build-history", _build_history, export_options, rule_options, output_options
    )
    add_command("host", _host, export_options, rule_options, output_options)
    add_command("open", _show_initial_views, date_options).add_argument("site")
    add_command("export-site", _export_site, output_options).add_argument("site")
    add_command("ingest", _ingest, export_options, output_options).add_argument(
        "job", choices=_INGEST_JOBS
    )
    add_command("classify", _classify, ledger_options, rule_options, output_options)
    add_command("backfill", _backfill, ledger_options, rule_options, output_options)
    add_command("publish", _publish, ledger_options, rule_options, output_options)

    search_parser = add_command("search", _search, date_options)
    search_parser.add_argument(
        "classified", help="the output folder of the classify command"
    )
    search_parser.add_argument("--household", type=int, required=True)
    search_parser.add_argument("--month", help="yyyy-mm")
    search_parser.add_argument("--category")
    search_parser.add_argument(
        "--text", help="part of the merchant's name, in any case"
    )
    search_parser.add_argument(
        "--sort", choices=["Date", "Merchant", "Category", "Account", "Spend"]
    )
    search_parser.add_argument("--ascending", action=BooleanOptionalAction)

    predict_parser = add_command("predict", _predict, output_options)
    predict_parser.add_argument("ledger", help="the rows to score, as Parquet")
    predict_parser.add_argument(
        "--model", required=True, help="the --output of category_prediction"
    )

    stream_options = ArgumentParser(
        add_help=False, parents=[rule_options, output_options]
    )
    stream_options.add_argument(
        "--every", help='keep running, with a batch every so often: "5 minutes"'
    )
    stream_options.add_argument(
        "--batch-bytes", type=int, help="the most input that a batch takes"
    )
    stream_parser = add_command("stream", _stream, stream_options)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("landing")
    add_command("compact", _compact, output_options).add_argument(
        "job", choices=_STREAMS
    )
    add_command("stream-exports", _stream_exports, stream_options).add_argument(
        "landing"
    )

    watch_parser = add_command("watch", _watch, rule_options, output_options)
    watch_parser.add_argument(
        "--export-folder", required=True, help="one subfolder per household id"
    )
    watch_parser.add_argument(
        "--household", type=int, help="the export folder is this household's own"
    )
    watch_parser.add_argument(
        "--pause", type=float, help="keep running, so many seconds between passes"
    )

    query_parser = add_command("query", _query, date_options)
    query_parser.add_argument(
        "name", choices=catalogue.discover_queries(), metavar="name"
    )
    query_parser.add_argument("data", help="the folder with the input tables")
    query_parser.add_argument(
        "--output", help="where a query that publishes something puts it"
    )
    query_parser.add_argument(
        "--save", help="a new folder for the result, which is otherwise shown"
    )
    query_parser.add_argument(
        "--format", choices=["parquet", "json", "csv"], default="parquet"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
