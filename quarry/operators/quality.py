"""Named data-quality rules with an action: WARN keeps failing rows, DROP removes
them, FAIL stops the update before anything is written.

A row passes a rule only when its predicate is TRUE, so a NULL comparison
fails.  All rules are counted in one aggregate (or, on a write path, through
``DataFrame.observe`` so that counting costs no second scan).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN, DROP, FAIL = "WARN", "DROP", "FAIL"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = WARN

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


class RuleViolation(RuntimeError):
    """Raised when a FAIL rule has failing rows; the message names the rules."""


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule, action, failed, total, would_fail."""
    agg = df.agg(F.count(F.lit(1)).alias("__total"),
                 *[F.count_if(~r.passes()).alias(f"f{i}") for i, r in enumerate(rules)])
    rows = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                     F.col(f"f{i}").alias("failed"), F.col("__total").alias("total"),
                     ((F.lit(r.action) == FAIL) & (F.col(f"f{i}") > 0)).alias("would_fail"))
            for i, r in enumerate(rules)]
    return agg.select(F.inline(F.array(*rows)))


def check_fail_rules(counts: dict[str, int], rules: Sequence[Rule]) -> None:
    broken = [r.name for r in rules if r.action == FAIL and counts.get(r.name, 0) > 0]
    if broken:
        raise RuleViolation(f"quality rule(s) failed: {', '.join(broken)}")


def collect_counts(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Failing-row counts per rule, as a small dict (one aggregate row)."""
    return {r.rule: r.failed for r in rule_counts(df, rules).collect()}


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, dict[str, int]]:
    """Enforce ``rules``: raise on a FAIL rule with failures, drop rows failing DROP rules.

    Returns the kept rows and the failing count per rule (all rules are counted
    before any row is dropped).
    """
    counts = collect_counts(df, rules)
    check_fail_rules(counts, rules)
    kept = df
    for r in rules:
        if r.action == DROP:
            kept = kept.where(r.passes())
    return kept, counts
