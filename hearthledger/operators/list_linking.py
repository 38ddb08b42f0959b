"""Find links between nodes that share a list, without an all-pairs comparison.

Each iteration compares a few *pivots* per list with the list's other nodes, then removes them.
Linked nodes are merged into a *group* whose members are no longer compared with each other, and
pivots are never chosen from a list's largest group. A mostly connected list therefore costs about
one comparison per node. The pivot count grows geometrically, so even a list with no links is
exhausted in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.operators.components import connected_components
from hearthledger.operators.skew import lookup, rank_within_groups
from hearthledger.sources.workspace import materialise

_PIVOT_GROWTH = 64


@dataclass(frozen=True, eq=False)
class ListLinkingStrategy:
    """Strategy for linking entries that have ``list`` and ``node`` columns, plus any others.

    Attributes:
        demand: Threshold an entry requires of a match; lower values allow more candidates.
        can_meet: Predicate for whether an entry could link with one that has a given threshold.
        best_pivots: Sort order for pivot selection.
        verify: Filters (``node``, ``other``) candidate pairs to actual links; may add columns.
    """

    demand: Column
    can_meet: Callable[[Column], Column]
    best_pivots: Sequence[Column]
    verify: Callable[[DataFrame], DataFrame]

    def components(self, entries_df: DataFrame) -> DataFrame:
        """Return each linked ``node`` with its connected component's minimum node as ``root``."""
        return self._empty_lists(entries_df, connect=True)[1]

    def links(self, entries_df: DataFrame) -> DataFrame:
        """Return all links. Groups are not merged, so the cost grows with the number of links."""
        return self._empty_lists(entries_df, connect=False)[0].distinct()

    def _empty_lists(
        self, entries_df: DataFrame, connect: bool
    ) -> tuple[DataFrame, DataFrame]:
        roots_df = entries_df.select("node", F.col("node").alias("root")).limit(0)
        links_df = self.verify(roots_df.toDF("node", "other"))
        entries_df = entries_df.withColumn("group", F.col("node"))
        num_pivots = 1
        while not (
            entries_df := materialise(self._undecided(entries_df), "entries")
        ).isEmpty():
            eligible_df = entries_df.filter(~F.col("in_main_group"))
            pivots_df = rank_within_groups(
                eligible_df, ["list"], [*self.best_pivots, "node"], num_pivots
            )
            new_links_df = materialise(
                self.verify(self._candidates(entries_df, pivots_df)), "links"
            )
            links_df = links_df.union(new_links_df)
            entries_df = entries_df.drop("in_main_group").join(
                pivots_df, ["list", "node"], "left_anti"
            )
            if connect and not new_links_df.isEmpty():
                roots_df = connected_components(
                    roots_df.union(new_links_df.select("node", "other"))
                )
                entries_df = lookup(entries_df, roots_df, ["node"])
                entries_df = entries_df.withColumn(
                    "group", F.coalesce("root", "node")
                ).drop("root")
            num_pivots *= _PIVOT_GROWTH
        return links_df, roots_df

    def _undecided(self, entries_df: DataFrame) -> DataFrame:
        """Keep entries in multi-group lists that can meet their list's minimum threshold."""
        largest_group = F.max(F.struct("members", "group")).alias("main")
        unresolved_lists_df = (
            entries_df.groupBy("list", "group")
            .agg(F.count("*").alias("members"), F.min(self.demand).alias("least"))
            .groupBy("list")
            .agg(
                F.count("*").alias("groups"),
                F.min("least").alias("least"),
                largest_group,
            )
            .filter(F.col("groups") > 1)
        )
        in_largest_group = (F.col("main.members") > 1) & (
            F.col("main.group") == F.col("group")
        )
        return (
            lookup(entries_df, unresolved_lists_df, ["list"], "inner")
            .filter(self.can_meet(F.col("least")))
            .select(*entries_df.columns, in_largest_group.alias("in_main_group"))
        )

    def _candidates(self, entries_df: DataFrame, pivots_df: DataFrame) -> DataFrame:
        """Pair pivots with entries from other groups where each can meet the other's threshold."""
        pivots_df = pivots_df.select(
            "list", self.demand.alias("asked"), F.struct("*").alias("pivot")
        )
        return (
            lookup(entries_df, pivots_df, ["list"], "inner")
            .filter(
                (F.col("group") != F.col("pivot.group")) & self.can_meet(F.col("asked"))
            )
            .select("pivot.*", F.col("node").alias("other"), self.demand.alias("asked"))
            .filter(self.can_meet(F.col("asked")))
            .select(F.least("node", "other"), F.greatest("node", "other"))
            .toDF("node", "other")
            .distinct()
        )
