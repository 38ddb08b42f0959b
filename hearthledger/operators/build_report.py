"""Build report with counts, warnings and applied overrides for each household's export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.months import in_years
from hearthledger.operators import classify, rulebook
from hearthledger.operators.books import Books, has_flow, count_transactions
from hearthledger.operators.classify import INCOME, REPORTED_FLOWS, SPEND_FLOWS
from hearthledger.operators.dedup import deduplicate_transactions
from hearthledger.operators.exports import STATUS_OK
from hearthledger.sources.rules import Rules

NO_EXPORT = "no_export"
COUNT_COLUMNS = (
    "rows_read",
    "rows_after_dedup",
    "rows_in_scope",
    "spend_rows",
    "months",
    "categories",
    "income_sources",
    "missing_accounts",
)
DETAIL_COLUMNS = ("missing_names", "available_names", "override_hits")

_FINDING_TYPE = "struct<kind:string, subject:string, detail:string, override_id:bigint, rows_hit:bigint>"


def label_with_audit_trail(df: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate and label transactions, adding ``in_scope`` and ``trail`` columns.

    ``trail`` lists the overrides applied to each transaction. The output documents and the build
    report share one copy of the result.
    """
    in_scope = rulebook.is_tracked() & in_years(
        "txn_ts", rules.policy.years
    ).eqNullSafe(True)
    audit_trail = F.transform(
        rulebook.applied_overrides(), lambda rule: rule.dropFields("merchants")
    )
    with_rules = rulebook.attach_rules(deduplicate_transactions(df), rules)
    with_rules = with_rules.withColumns(
        {"in_scope": in_scope, "trail": F.when(in_scope, audit_trail)}
    )
    labelled = classify.label(
        with_rules, rules.policy, ("household_id", "in_scope", "trail")
    )
    return labelled.drop("original_statement", "rule_label")


def report(
    households: DataFrame, transactions: DataFrame, books: Books, rules: Rules
) -> DataFrame:
    """Return each household's ``status`` and, if ok, its ``COUNT_COLUMNS`` and ``DETAIL_COLUMNS``.

    The detail columns list the tracked accounts missing from the export, the available accounts,
    and the row count per override. All three arrays are bounded by the size of a single export.
    """

    def count_distinct(column: str, *flows: str) -> Column:
        return F.size(F.collect_set(F.when(has_flow(*flows), F.col(column))))

    top_categories = F.lit(rules.policy.top_categories)
    override_hits = transactions.select(
        "household_id", F.explode("trail").alias("rule")
    )
    rule_with_count = F.col("rule").withField("rows_hit", F.col("count"))
    summaries = [
        rules.households.select("household_id", "tracked_accounts"),
        transactions.groupBy("household_id").agg(
            F.count("*").alias("rows_after_dedup"),
            F.sort_array(F.collect_set("account_name")).alias("accounts"),
        ),
        books.cells.groupBy("household_id").agg(
            F.sum("txn_count").alias("rows_in_scope"),
            count_transactions(has_flow(*SPEND_FLOWS)).alias("spend_rows"),
            count_distinct("month", *REPORTED_FLOWS).alias("months"),
            F.least(count_distinct("category", *SPEND_FLOWS), top_categories).alias(
                "categories"
            ),
            count_distinct("income_source", INCOME).alias("income_sources"),
        ),
        (override_hits.groupBy(*override_hits.columns).count())
        .groupBy("household_id")
        .agg(F.sort_array(F.collect_list(rule_with_count)).alias("override_hits")),
    ]
    joined = households.withColumnRenamed("records", "rows_read")
    for summary in summaries:
        joined = joined.join(summary, "household_id", "left")
    tracked_accounts = F.array_compact(F.coalesce("tracked_accounts", F.array()))
    is_ok = F.col("status") == STATUS_OK
    return (
        joined.withColumn("available_names", F.coalesce("accounts", F.array()))
        .withColumn(
            "missing_names", F.array_except(tracked_accounts, "available_names")
        )
        .withColumn("missing_accounts", F.size("missing_names"))
        .fillna(0, list(COUNT_COLUMNS))
        .select(
            "household_id",
            "export_id",
            "status",
            *(
                F.when(is_ok, F.col(name).cast("bigint")).alias(name)
                for name in COUNT_COLUMNS
            ),
            F.when(is_ok, F.col("rows_in_scope") == 0).alias("empty_warning"),
            *(
                F.when(is_ok, F.coalesce(name, F.array())).alias(name)
                for name in DETAIL_COLUMNS
            ),
        )
    )


def extract_findings(report_df: DataFrame) -> DataFrame:
    """Explode a build report into one numbered row per finding.

    A failed build yields a single failure. A successful build yields any missing accounts,
    empty-scope warning and applied overrides.
    """

    def make_finding(kind: str, *fields: Column) -> Column:
        return F.struct(F.lit(kind), *fields, *[F.lit(None)] * (4 - len(fields))).cast(
            _FINDING_TYPE
        )

    def make_override_finding(hit: Column) -> Column:
        fields = ("from_category", "to_category", "override_id", "rows_hit")
        return make_finding("override", *(hit[name] for name in fields))

    available = F.array_join("available_names", "; ")
    build_findings = F.concat(
        F.transform(
            "missing_names",
            lambda name: make_finding("missing_account", name, available),
        ),
        F.array_compact(
            F.array(F.when(F.col("empty_warning"), make_finding("empty_scope")))
        ),
        F.transform("override_hits", make_override_finding),
    )
    failure = F.array(make_finding("failed", F.col("status")))
    findings = F.posexplode(
        F.when(F.col("status") == STATUS_OK, build_findings).otherwise(failure)
    )
    position = (F.col("place") + 1).cast("bigint").alias("position")
    exploded = report_df.select(
        "household_id", "export_id", findings.alias("place", "finding")
    )
    return exploded.select("household_id", position, "export_id", "finding.*")
