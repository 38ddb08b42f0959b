"""Load per-household rules from tables or a hand-written TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Set
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hearthledger.policy import Policy
from hearthledger.sources.tables import COLUMNS, read_table, schema_of

_REQUIRED_KEYS = {
    "households": {"household_id"},
    "category_overrides": {"merchants", "from_category", "to_category"},
    "income_rules": {"source_label"},
}


@dataclass(frozen=True)
class Rules:
    """Rules and settings used to classify transactions.

    Attributes:
        households: One row per household, with tracked accounts and internal transfer criteria.
        overrides: Category overrides, applied in ascending ``override_id`` order.
        income_rules: Income source labelling rules, evaluated in ascending ``rule_id`` order.
        policy: Reporting settings shared by all households.
    """

    households: DataFrame
    overrides: DataFrame
    income_rules: DataFrame
    policy: Policy = field(default_factory=Policy)

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, policy: Policy | None = None
    ) -> Rules:
        """Read the three rule tables from a data folder."""
        return cls(
            read_table(spark, data_dir, "households"),
            read_table(spark, data_dir, "category_overrides"),
            read_table(spark, data_dir, "income_rules"),
            policy or Policy(),
        )

    @classmethod
    def from_toml(cls, spark: SparkSession, path: str) -> Rules:
        """Read a TOML file with ``[[household]]`` sections and an optional ``[policy]``.

        A household's ``[[household.override]]`` and ``[[household.income_rule]]`` sections apply
        in file order. Keys match the column names of the rule tables.
        """
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        _check_keys(config, "the rules file", {"policy", "household"})
        households, overrides, income_rules = {}, [], []
        for household in config.get("household", []):
            household_key = {"household_id": household.get("household_id")}
            for rule in household.pop("override", []):
                overrides.append(
                    {**rule, **household_key, "override_id": len(overrides) + 1}
                )
            for rule in household.pop("income_rule", []):
                income_rules.append(
                    {**rule, **household_key, "rule_id": len(income_rules) + 1}
                )
            if (
                households.setdefault(household_key["household_id"], household)
                is not household
            ):
                raise ValueError(
                    f"household {household_key['household_id']} has two sections"
                )
        return cls(
            _build_dataframe(spark, "households", list(households.values())),
            _build_dataframe(spark, "category_overrides", overrides),
            _build_dataframe(spark, "income_rules", income_rules),
            _parse_policy(config.get("policy", {})),
        )


def _check_keys(
    section: Mapping[str, Any],
    section_name: str,
    allowed: Set[str],
    required: Set[str] = frozenset(),
) -> None:
    for error_type, keys in (
        ("unknown", set(section) - allowed),
        ("missing", required - set(section)),
    ):
        if keys:
            raise ValueError(
                f"{error_type} keys in {section_name}: {', '.join(sorted(keys))}"
            )


def _build_dataframe(
    spark: SparkSession, table: str, sections: list[dict[str, Any]]
) -> DataFrame:
    for section in sections:
        _check_keys(section, table, set(COLUMNS[table]), _REQUIRED_KEYS[table])
    return spark.createDataFrame(sections, schema_of(table))


def _parse_policy(section: Mapping[str, Any]) -> Policy:
    _check_keys(section, "policy", {setting.name for setting in fields(Policy)})
    tuple_settings = {
        name: tuple(value) for name, value in section.items() if isinstance(value, list)
    }
    return Policy(**{**section, **tuple_settings})
