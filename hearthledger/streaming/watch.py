"""Poll the households' CSV folders and refresh only households whose export has changed.

Spark's file source reads each path once, but a daily download overwrites the same file. Each pass
therefore lists the folders, reads the latest exports whose name or modification time is new, and
rebuilds a household if the content hash differs from the last one recorded.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.jobs import dashboard
from hearthledger.jobs.site import Site
from hearthledger.operators import exports
from hearthledger.sources.export_folders import list_export_folders, with_text
from hearthledger.sources.rules import Rules
from hearthledger.sources.workspace import materialise, temporary_scratch

_SEEN_SCHEMA = "household_id bigint, export_id bigint, text_digest string"


def run(
    spark: SparkSession,
    root: str,
    rules: Rules,
    folder: str,
    poll_interval_seconds: float,
    household_id: int | None = None,
) -> None:
    """Call :func:`refresh_once` in a loop until it fails or the process is stopped."""
    while True:
        refresh_once(spark, root, rules, folder, household_id)
        time.sleep(poll_interval_seconds)


def refresh_once(
    spark: SparkSession,
    root: str,
    rules: Rules,
    folder: str,
    household_id: int | None = None,
) -> int | None:
    """Refresh from ``root`` and return the committed version, or None if nothing is new.

    The documents, refresh log and ``seen`` table are committed atomically. A household with an
    invalid export keeps its existing document and is not retried until the content changes.
    """
    site = Site(spark, folder)
    seen_versions = site.store.versions_of("seen")
    seen_df = spark.createDataFrame([], _SEEN_SCHEMA).limit(0)
    if seen_versions:
        seen_df = site.store.history("seen", versions=seen_versions[-1:]).drop(
            "version"
        )
    with temporary_scratch(spark):
        files_df = list_export_folders(spark, root, household_id).filter(
            exports.is_export()
        )
        new_exports_df = exports.get_latest_exports(files_df).join(
            seen_df, "export_id", "left_anti"
        )
        digest = F.coalesce(F.sha2("csv_text", 256), F.col("export_id").cast("string"))
        new_exports_df = materialise(
            with_text(new_exports_df).withColumn("text_digest", digest), "landed"
        )
        if seen_versions and new_exports_df.isEmpty():
            return None
        changed_df = new_exports_df.join(
            seen_df, ["household_id", "text_digest"], "left_anti"
        )
        unchanged_df = seen_df.join(new_exports_df, "household_id", "left_anti")
        with site.store.new_version() as version:
            site.store.write(
                "refreshes",
                version,
                dashboard.publish(changed_df, rules, site, version),
            )
            site.store.write(
                "seen",
                version,
                unchanged_df.unionByName(new_exports_df.select(*seen_df.columns)),
            )
    return version


def read_refresh_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each refresh's ``version``, status and outcome, and the document in effect after it."""
    store = Site(spark, folder).store
    log_df = store.history("refreshes", versions=store.versions_of("refreshes"))
    return log_df.select("household_id", "version", "status", "outcome", "standing.*")
