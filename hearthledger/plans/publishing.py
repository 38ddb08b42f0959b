"""Queries that build, publish and read back reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.months import timestamp_ntz_literal
from hearthledger.jobs import dashboard, hosting, reports
from hearthledger.jobs.site import Site
from hearthledger.operators import build_report, documents
from hearthledger.plans import inputs
from hearthledger.plans.inputs import DEFAULT_POLICY
from hearthledger.policy import Policy
from hearthledger.sources.workspace import new_scratch_path


def dashboard_build(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Publish each household's document from its latest export and return the flattened output."""
    output = output or new_scratch_path(spark, "site")
    files = inputs.export_files(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    dashboard.build(files, rules, output)
    return documents.flatten_documents(Site(spark, output).documents())


def build_check(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Dry-run the build and return counts and warnings per household."""
    files = inputs.export_files(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return dashboard.check(files, rules).drop(*build_report.DETAIL_COLUMNS)


def build_diagnostics(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report build errors, missing and available accounts, and the effect of each override."""
    files = inputs.export_files(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return build_report.extract_findings(dashboard.check(files, rules))


def full_history_build(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Publish documents built from all exports and return their monthly rows with coverage."""
    output = output or new_scratch_path(spark, "site")
    files = inputs.export_files(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    coverage = dashboard.build_full_history(files, rules, output)
    monthly = (
        Site(spark, output).documents().select("household_id", F.inline("monthly"))
    )
    return monthly.join(coverage, ["household_id", "month"])


def site_publish(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Publish each household's document to a stable path and list all published versions."""
    output = output or new_scratch_path(spark, "hosted")
    files = inputs.export_files(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    hosting.publish(files, rules, output)
    return hosting.read_served_versions(spark, output)


def dashboard_open(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Publish the documents and compute each page's initial view from them."""
    output = output or new_scratch_path(spark, "site")
    files = inputs.export_files(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    dashboard.build(files, rules, output)
    return dashboard.read_initial_views(spark, output, policy)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Publish earlier months' exports, refresh with the current month's, and report the changes."""
    output = output or new_scratch_path(spark, "site")
    files = inputs.export_files(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    month_start = timestamp_ntz_literal(
        datetime(policy.today.year, policy.today.month, 1)
    )
    dashboard.refresh(files.filter(F.col("modified_at") < month_start), rules, output)
    report = dashboard.refresh(files, rules, output)
    outcomes = report.select("household_id", "export_id", "outcome")
    published_totals = documents.compute_document_totals(
        Site(spark, output).documents()
    )
    return outcomes.join(published_totals, "household_id", "left")


def report_publish(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Publish the feed's seven report datasets as gzipped JSON and return their totals."""
    output = output or new_scratch_path(spark, "reports")
    reports.publish(inputs.books(spark, data_dir, policy), output, compression="gzip")
    return reports.read_published_totals(spark, output)
