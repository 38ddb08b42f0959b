"""Build and publish each household's report document from its latest export.

If that export is invalid, the household's build fails and its previous document is kept. There is
no fallback to an older export, because that would publish stale figures as if they were new.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.months import month_of
from hearthledger.jobs.ingest import validate_and_record
from hearthledger.jobs.site import Site
from hearthledger.operators import build_report, documents, export_history, exports
from hearthledger.operators.books import Books
from hearthledger.operators.build_report import NO_EXPORT
from hearthledger.operators.documents import TOTAL_COLUMNS
from hearthledger.operators.exports import STATUS_OK
from hearthledger.operators.rulebook import compute_rule_digests
from hearthledger.policy import Policy
from hearthledger.session import run_concurrently
from hearthledger.sources.rules import Rules
from hearthledger.sources.workspace import materialise

log = logging.getLogger(__name__)

_MAX_LOGGED_HOUSEHOLDS = 20


@dataclass(frozen=True)
class _IngestResult:
    """The status of each household's latest export, and the transactions of the valid exports."""

    households: DataFrame
    transactions: DataFrame
    books: Books

    def report(self, rules: Rules) -> DataFrame:
        report = build_report.report(
            self.households, self.transactions, self.books, rules
        )
        report = materialise(report, "build-report")
        _log_problems(report)
        return report


def check(files: DataFrame, rules: Rules) -> DataFrame:
    """Dry-run a build and return its :func:`~hearthledger.operators.build_report.report`."""
    return _ingest_latest_exports(files, rules).report(rules)


def build(files: DataFrame, rules: Rules, folder: str) -> DataFrame:
    """Rebuild every household's document, then write and return the run report."""
    site = Site(files.sparkSession, folder)
    with site.store.new_version() as version:
        report = publish(
            files, rules, site, version, rewrite=files.select("household_id")
        )
        return site.store.write("runs", version, report)


def refresh(
    files: DataFrame, rules: Rules, folder: str, repair: bool = False
) -> DataFrame:
    """Run the daily incremental job: like :func:`build`, but write only changed documents.

    Households whose latest export and rules are unchanged since the last refresh are skipped, and
    their previous report rows are reused. With ``repair``, all published documents are read and
    any corrupt ones are rewritten.
    """
    site = Site(files.sparkSession, folder)
    corrupt_docs = (
        materialise(site.unreadable(), "damaged")
        if repair and site.store.versions
        else None
    )
    sources = exports.summarise_export_folders(files).join(
        compute_rule_digests(rules), "household_id", "left"
    )
    fingerprint = F.to_json(F.struct(*exports.EXPORT_ORDER, "rules_digest")).alias(
        "source"
    )
    with site.store.new_version() as version:
        sources = site.store.write(
            "sources", version, sources.select("household_id", fingerprint)
        )
        reused_rows = _get_reusable_report_rows(site, sources, corrupt_docs)
        if reused_rows is not None:
            files = files.join(reused_rows, "household_id", "left_anti")
        report = publish(files, rules, site, version, rewrite=corrupt_docs)
        report = report if reused_rows is None else report.unionByName(reused_rows)
        return site.store.write("runs", version, report)


def publish(
    files: DataFrame,
    rules: Rules,
    site: Site,
    version: int,
    rewrite: DataFrame | None = None,
) -> DataFrame:
    """Build documents from ``files`` and write them to an open version with :meth:`Site.write`.

    Returns the :func:`check` report plus each household's ``outcome`` and a ``standing`` struct
    with the totals of its published document after this run.
    """
    log.info("run %d of %s started", version, site.store.root)
    ingest_result = _ingest_latest_exports(files, rules)
    built_docs = documents.build_documents(
        ingest_result.books, exports.filter_valid_exports(ingest_result.households)
    )
    index, report = run_concurrently(
        site.spark,
        lambda: site.write(built_docs, version, rewrite),
        lambda: ingest_result.report(rules),
    )
    outcome = (
        F.when(F.col("status") == NO_EXPORT, NO_EXPORT)
        .when(F.col("status") != STATUS_OK, "failed")
        .when(F.col("first_version") == version, "created")
        .when(F.col("document_version") == version, "replaced")
        .otherwise("unchanged")
    )
    index = index.withColumn("standing", F.struct(*TOTAL_COLUMNS)).drop(*TOTAL_COLUMNS)
    joined = report.join(index, "household_id", "left")
    return joined.select(*report.columns, outcome.alias("outcome"), "standing")


def build_full_history(files: DataFrame, rules: Rules, folder: str) -> DataFrame:
    """Publish documents from all valid exports, so a partial export does not drop earlier months.

    Each day is taken from the latest export that covers it. Invalid exports are reported and
    skipped. Writes and returns the number of exports used per household and month.
    """
    site = Site(files.sparkSession, folder)
    records = exports.parse_and_materialise(files)
    with site.store.new_version() as version:
        valid_exports = exports.filter_valid_exports(
            validate_and_record(site.store, version, records)
        )
        transactions = exports.filter_by_exports(
            exports.transactions(records), valid_exports
        )
        transactions = materialise(
            export_history.pieced_together(transactions), "pieced-history"
        )
        books = Books.from_ledger(transactions, rules).for_many_reports()
        site.write(documents.build_documents(books, valid_exports), version)
        by_month = transactions.groupBy(
            "household_id", month_of("txn_ts").alias("month")
        )
        coverage = by_month.agg(F.count_distinct("export_id").alias("exports_used"))
        return site.store.write("coverage", version, coverage)


def has_failures(report: DataFrame) -> bool:
    """Check whether any household in the report has a missing or invalid export."""
    return not report.filter(F.col("status") != STATUS_OK).isEmpty()


def read_initial_views(spark: SparkSession, folder: str, policy: Policy) -> DataFrame:
    """Return each published page's initial view. Unreadable documents are logged and skipped."""
    site = Site(spark, folder)
    views = materialise(
        documents.opening_view(site.documents(), policy), "opening-views"
    )
    unreadable = site.index().join(views, "household_id", "left_anti")
    sample_ids = [row.household_id for row in unreadable.take(_MAX_LOGGED_HOUSEHOLDS)]
    if sample_ids:
        log.warning(
            "%d unreadable document(s), such as those of %s",
            unreadable.count(),
            sample_ids,
        )
    return views


def _ingest_latest_exports(files: DataFrame, rules: Rules) -> _IngestResult:
    latest_exports = exports.summarise_export_folders(files).select(
        "household_id", "export_id"
    )
    records = exports.parse_and_materialise(
        exports.filter_by_exports(files, latest_exports)
    )
    validation_results = exports.validate_exports(records).select(
        "household_id", "status", "records"
    )
    households = latest_exports.join(validation_results, "household_id", "left").fillna(
        {"status": NO_EXPORT}
    )
    # Each household has only one export here, so rows from failed exports need no pre-filtering.
    households, transactions = run_concurrently(
        files.sparkSession,
        lambda: materialise(households, "export-verdicts"),
        lambda: materialise(
            build_report.label_with_audit_trail(exports.transactions(records), rules),
            "traced",
        ),
    )
    books = Books(transactions.filter("in_scope"), rules.policy, is_stored=True)
    return _IngestResult(households, transactions, books.for_many_reports())


def _get_reusable_report_rows(
    site: Site, sources: DataFrame, corrupt_docs: DataFrame | None
) -> DataFrame | None:
    """Return the last report's still-valid rows, or None if the last run was not a refresh."""
    store = site.store
    if not store.versions or store.versions[-1] not in store.versions_of("sources"):
        return None
    unchanged_sources = sources.join(
        store.latest("sources"), sources.columns, "left_semi"
    )
    if corrupt_docs is not None:
        unchanged_sources = unchanged_sources.join(
            corrupt_docs, "household_id", "left_anti"
        )
    outcome = F.when(F.col("status") == STATUS_OK, "unchanged").otherwise(
        F.col("outcome")
    )
    report_rows = store.latest("runs").join(
        unchanged_sources, "household_id", "left_semi"
    )
    return materialise(report_rows.withColumn("outcome", outcome), "carried-over")


def _log_problems(report: DataFrame) -> None:
    """Log one line per failure or warning type; the report itself lists every household."""
    status = F.col("status")
    problems = F.array(
        F.when(status != STATUS_OK, F.concat(F.lit("no new document: "), status)),
        F.when(
            F.col("missing_accounts") > 0,
            "a tracked account is missing; was it renamed?",
        ),
        F.when(F.col("empty_warning"), "no rows in scope, so the report is empty"),
    )
    missing_names = F.nullif(F.array_join("missing_names", ", "), F.lit(""))
    example = F.concat_ws(" without ", "household_id", missing_names)
    problem_summary = (
        report.withColumn("problem", F.explode(F.array_compact(problems)))
        .groupBy("problem")
        .agg(
            F.count("*").alias("households"),
            F.min_by(example, "household_id").alias("example"),
        )
    )
    for row in sorted(problem_summary.collect()):
        log.warning(
            "%d household(s), such as %s: %s", row.households, row.example, row.problem
        )
