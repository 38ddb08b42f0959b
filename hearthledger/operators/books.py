"""Row-level and aggregated views of the classified ledger for reporting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.money import total
from hearthledger.functions.months import in_years
from hearthledger.operators import classify
from hearthledger.operators.classify import (
    EXPENSE,
    INCOME,
    OUTGOING_FLOWS,
    REFUND,
    SPEND_FLOWS,
)
from hearthledger.operators.dedup import (
    HOUSEHOLD_KEYS,
    TRANSACTION_COLUMNS,
    deduplicate_transactions,
)
from hearthledger.operators.layout import (
    DISTRIBUTED_LAYOUT,
    Layout,
    plan_layouts,
    union_all,
)
from hearthledger.operators.skew import lookup
from hearthledger.policy import Policy
from hearthledger.sources.rules import Rules
from hearthledger.sources.tables import require_columns
from hearthledger.sources.workspace import materialise

_DETAIL_COLUMNS = ("txn_ts", "month", "merchant", "category", "account_name", "amount")


def has_flow(*flows: str) -> Column:
    """Return a predicate matching classified rows or cells with any of the given flow types."""
    return F.col("flow").isin(*flows)


def count_transactions(condition: Column) -> Column:
    """Return an aggregate that sums ``txn_count`` over the cells matching ``condition``."""
    return F.sum(F.when(condition, F.col("txn_count")).otherwise(0))


@dataclass(frozen=True, eq=False)
class Books:
    """Row-level views and monthly aggregates (cells) of classified transactions.

    :attr:`cells`, :attr:`expenses` and :attr:`inflows` are lazy and need one pass over the
    transactions. For households distributed across partitions, the other views need multiple
    passes, so they materialise the data to the shared directory on first access.

    Attributes:
        labelled: The output of :func:`~hearthledger.operators.classify.label`.
        policy: The reporting policy.
        by: The grouping keys: the household, plus an extra column when multiple versions of its
            data are classified independently.
        is_stored: Whether ``labelled`` is backed by a table and therefore cheap to re-read.
        stored_cells: A materialised copy of :attr:`cells`, if any.
        layout: The partition layout of ``labelled``.
        parts: One ``Books`` instance per layout, if the households use different layouts.
    """

    labelled: DataFrame
    policy: Policy
    by: tuple[str, ...] = HOUSEHOLD_KEYS
    is_stored: bool = False
    stored_cells: DataFrame | None = None
    layout: Layout = DISTRIBUTED_LAYOUT
    parts: tuple[Books, ...] = ()

    @classmethod
    def from_ledger(
        cls, ledger: DataFrame, rules: Rules, by: Sequence[str] = HOUSEHOLD_KEYS
    ) -> Books:
        """Deduplicate raw rows, filter to those in scope and classify them."""
        require_columns(ledger, ["row_seq", *TRANSACTION_COLUMNS], "the ledger")
        period_rows = ledger.filter(in_years("txn_ts", rules.policy.years))

        def build_part(layout: Layout) -> Books:
            scoped = classify.filter_in_scope(
                deduplicate_transactions(layout.arrange(period_rows), by), rules, layout
            )
            return cls.from_scoped(scoped, rules.policy, by, layout)

        return cls._from_parts(
            [build_part(layout) for layout in plan_layouts(period_rows)]
        )

    @classmethod
    def from_scoped(
        cls,
        scoped: DataFrame,
        policy: Policy,
        by: Sequence[str] = HOUSEHOLD_KEYS,
        layout: Layout = DISTRIBUTED_LAYOUT,
    ) -> Books:
        """Classify deduplicated transactions that already have their rules attached."""
        return cls(classify.label(scoped, policy, by), policy, tuple(by), layout=layout)

    @classmethod
    def from_classified(cls, df: DataFrame, policy: Policy) -> Books:
        """Wrap stored :attr:`rows`, or a subset of them, without reclassifying."""
        return cls(df.withColumn("refundable", F.lit(False)), policy, is_stored=True)

    @classmethod
    def _from_parts(cls, parts: Sequence[Books]) -> Books:
        first = parts[0]
        if len(parts) == 1:
            return first
        labelled = union_all(part.labelled for part in parts)
        return cls(
            labelled, first.policy, first.by, first.is_stored, parts=tuple(parts)
        )

    def by_part(self, report_fn: Callable[[Books], DataFrame]) -> DataFrame:
        """Apply ``report_fn`` to the books of each layout and union the results.

        ``report_fn`` must process each household independently.
        """
        return union_all(report_fn(part) for part in self.parts or (self,))

    @cached_property
    def stored(self) -> Books:
        """A materialised copy of these books, for jobs that read them repeatedly."""
        if self.is_stored:
            return self
        if self.parts:
            return self._from_parts([part.stored for part in self.parts])
        pruned = self.labelled.drop("original_statement", "rule_label")
        materialised = self.layout.materialise(pruned, "labelled-rows")
        return replace(self, labelled=materialised, is_stored=True)

    def for_many_reports(self) -> Books:
        """Return a copy with both rows and cells materialised to avoid recomputation."""
        cells = self.cell_layout.materialise(self.stored.cells, "cells")
        return replace(self.stored, stored_cells=cells)

    def summed_by_merchant(self) -> Books:
        """Return materialised totals and ``txn_count`` per month, merchant and classification."""
        if self.parts:
            return self._from_parts([part.summed_by_merchant() for part in self.parts])
        keys = (
            *self.by,
            "month",
            "merchant",
            "category",
            "flow",
            "income_source",
            "refundable",
        )
        aggregates = total("amount").alias("amount"), F.count("*").alias("txn_count")
        totals = self.layout.materialise(
            self.labelled.groupBy(*keys).agg(*aggregates), "merchant-sums"
        )
        return Books(totals, self.policy, self.by, is_stored=True, layout=self.layout)

    @cached_property
    def _outflows(self) -> DataFrame:
        return classify_refunds(self.labelled.filter(F.col("amount") < 0), F.lit(False))

    @property
    def expenses(self) -> DataFrame:
        """Outflows classified as expenses rather than transfers."""
        return self._outflows.filter(has_flow(EXPENSE))

    @cached_property
    def inflows(self) -> DataFrame:
        """Rows with a non-negative or null amount.

        In the distributed layout, only these rows are shuffled for refund classification.
        """
        if self.parts:
            return self.by_part(lambda part: part.inflows)
        is_inflow = F.col("amount").isNull() | (F.col("amount") >= 0)
        if self.layout.is_gathered:
            return self.settled.filter(is_inflow)
        join_keys = [*self.by, "category"]
        outflow_categories = (
            self._outflows.select(*join_keys)
            .distinct()
            .withColumn("spent", F.lit(True))
        )
        inflows = self.labelled.filter(is_inflow)
        return classify_refunds(
            lookup(inflows, outflow_categories, join_keys), F.col("spent")
        ).drop("spent")

    @cached_property
    def settled(self) -> DataFrame:
        """The labelled rows after refund classification, with all stored columns."""
        if self.parts:
            return self.by_part(lambda part: part.settled)
        if self.layout.is_gathered:
            has_outflow = F.max(F.col("amount") < 0).over(
                Window.partitionBy(*self.by, "category")
            )
            return classify_refunds(self.labelled, has_outflow)
        is_refundable = F.col("refundable").eqNullSafe(True)
        non_refundable = classify_refunds(
            self.stored.labelled.filter(~is_refundable), F.lit(False)
        )
        return non_refundable.unionByName(self.stored.inflows.filter(is_refundable))

    @cached_property
    def rows(self) -> DataFrame:
        """Every transaction in scope, with its ``flow``, ``spend`` and ``income_source``."""
        derived_columns = ("flow", "spend", "income_source")
        return self.settled.select(
            "row_seq", *self.by, *_DETAIL_COLUMNS, *derived_columns
        )

    @property
    def spend(self) -> DataFrame:
        """Expense and refund rows, with refunds as negative spend."""
        return self.rows.filter(has_flow(*SPEND_FLOWS))

    @cached_property
    def income(self) -> DataFrame:
        """Inflows that are neither refunds nor transfers. Only these rows are materialised."""
        income = self.inflows.filter(has_flow(INCOME))
        income = income.select(
            "row_seq", *self.by, *_DETAIL_COLUMNS, "flow", "income_source"
        )
        return income if self.is_stored else materialise(income, "income-rows")

    @property
    def cell_layout(self) -> Layout:
        """The partition layout of :attr:`cells`, shared by distributed and co-located households."""
        return Layout((self.parts[0] if self.parts else self).layout.partitions)

    @cached_property
    def cells(self) -> DataFrame:
        """Sums and counts per month, category, flow and income source.

        Refunds are classified after aggregation. Regardless of its row count, a household has only
        a few cells per month and category. They are co-located in one partition, so downstream
        reports need no further shuffle.
        """
        if self.stored_cells is None:
            return self.cells_by()
        if self.cell_layout.is_gathered:
            return self.stored_cells
        return self.stored_cells.repartition("household_id")

    def cells_by(self, *extra_keys: str) -> DataFrame:
        """Compute :attr:`cells` with additional grouping columns from the labelled rows."""
        cells = self.by_part(lambda part: part._sums(*extra_keys))
        if self.parts:
            cells = self.cell_layout.arrange(cells)
        elif not self.layout.is_gathered:
            cells = cells.repartition("household_id")
        has_outflow = F.max(has_flow(*OUTGOING_FLOWS)).over(
            Window.partitionBy(*self.by, "category")
        )
        return classify_refunds(cells, has_outflow)

    def _sums(self, *extra_keys: str) -> DataFrame:
        return self.labelled.groupBy(
            *self.by,
            *extra_keys,
            "month",
            "category",
            "flow",
            "income_source",
            "refundable",
        ).agg(
            total("amount").alias("amount"),
            F.count("*").alias("txn_count"),
            F.count_if(F.col("amount").isNull()).alias("null_amounts"),
            F.min("row_seq").alias("first_row_seq"),
        )

    @property
    def category_cells(self) -> DataFrame:
        """Expense and refund cells with a non-null category."""
        return self.cells.filter(has_flow(*SPEND_FLOWS) & F.col("category").isNotNull())


def classify_refunds(labelled: DataFrame, category_has_outflow: Column) -> DataFrame:
    """Classify unlabelled inflows as refunds if their category has an outflow in any month."""
    flow = F.when(F.col("refundable") & category_has_outflow, REFUND).otherwise(
        F.col("flow")
    )
    return labelled.withColumn("flow", flow).withColumns(
        {
            "spend": F.when(has_flow(*SPEND_FLOWS), -F.col("amount")),
            "income_source": F.when(has_flow(INCOME), F.col("income_source")),
        }
    )
