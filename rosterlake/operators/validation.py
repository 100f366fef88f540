"""Row validation against an ordered list of rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rosterlake.functions.exact import percent
from rosterlake.functions.sql import literal, aliased_columns

REASON_COLUMN = "quarantine_reason"


@dataclass(frozen=True)
class Rule:
    """A named validation rule. ``fails`` is a SQL predicate; a null result counts as a pass."""

    name: str
    fails: str

    @property
    def failed(self) -> str:
        """The failure predicate, with null coalesced to false."""
        return f"coalesce({self.fails}, false)"


def first_failed_rule(rules: Sequence[Rule]) -> str:
    """Return a SQL expression for the name of the first failed rule, or null if all rules pass."""
    branches = " ".join(
        f"WHEN {rule.fails} THEN {literal(rule.name)}" for rule in rules
    )
    return f"CASE {branches} END"


def all_failed_rules(rules: Sequence[Rule]) -> str:
    """Return a SQL expression for the array of failed rule names, in rule order."""
    names = ", ".join(f"if({rule.fails}, {literal(rule.name)}, NULL)" for rule in rules)
    return f"array_compact(array({names}))"


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(f"{first_failed_rule(rules)} IS NULL")


def filter_invalid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return invalid rows unchanged, adding the first failed rule as ``quarantine_reason``."""
    return df.selectExpr("*", f"{first_failed_rule(rules)} AS {REASON_COLUMN}").filter(
        f"{REASON_COLUMN} IS NOT NULL"
    )


def count_failures_by_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule, count the rows that fail it, fail it first, and fail only that rule."""
    flags = {f"fails_{i}": rule.failed for i, rule in enumerate(rules)}
    flag_cols = list(flags)

    def build_stats_expr(i: int, rule: Rule) -> str:
        current = flag_cols[i]
        earlier = flag_cols[:i]
        later = flag_cols[i + 1 :]
        return (
            f"struct({literal(rule.name)} AS rule_name, count_if({current}) AS failed_rows,"
            f" count_if({' AND NOT '.join([current, *earlier])}) AS first_failure_rows,"
            f" count_if({' AND NOT '.join([current, *earlier, *later])}) AS only_failure_rows,"
            f" {percent(f'count_if({current})', 'count(*)')} AS failed_pct)"
        )

    stats_exprs = ", ".join(build_stats_expr(i, rule) for i, rule in enumerate(rules))
    report_df = df.select(*aliased_columns(**flags)).agg(
        *aliased_columns(lines=f"array({stats_exprs})")
    )
    return report_df.selectExpr("inline(lines)")


def count_failure_combinations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count rows per combination of failed rules to show which failures co-occur."""
    flags = {f"fails_{i}": rule.failed for i, rule in enumerate(rules)}
    failed_rules = all_failed_rules(
        [Rule(rule.name, flag) for rule, flag in zip(rules, flags)]
    )
    counts_df = df.groupBy(*aliased_columns(**flags)).agg(
        *aliased_columns(row_count="count(*)")
    )
    return counts_df.filter(" OR ".join(flags)).selectExpr(
        f"array_join({failed_rules}, ' + ') AS failed_rules",
        f"size({failed_rules}) AS rule_count",
        "row_count",
    )
