"""Ordered data quality rules that classify every row as either accepted or rejected."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when


@dataclass(frozen=True)
class Rule:
    """A data quality rule that rejects rows where `fails` is true. Rows where it evaluates to null pass."""

    rule_id: str
    reason: str
    fails: Column


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `rule_id` and `reason` of the first rule that each row fails; both are null if it passes every rule."""
    first_rule, *remaining_rules = rules
    rule_id = when(first_rule.fails, first_rule.rule_id)
    reason = when(first_rule.fails, first_rule.reason)
    for rule in remaining_rules:
        rule_id = rule_id.when(rule.fails, rule.rule_id)
        reason = reason.when(rule.fails, rule.reason)
    return df.withColumns({"rule_id": rule_id, "reason": reason})


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed every rule."""
    return validated_df.filter("rule_id IS NULL").drop("rule_id", "reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed a rule."""
    return validated_df.filter("rule_id IS NOT NULL")
