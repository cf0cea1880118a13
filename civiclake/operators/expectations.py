"""Named row-level data quality rules that either drop failing rows or only count them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from civiclake.operators.frames import create_small_df

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that every row should satisfy. A null result counts as a failure."""

    name: str
    condition: str
    action: str = WARN

    def __post_init__(self):
        if self.action not in (DROP, WARN):
            raise ValueError(
                f"Rule {self.name}: the action must be '{DROP}' or '{WARN}'"
            )

    @classmethod
    def not_null(cls, column: str, action: str) -> "Expectation":
        return cls(f"{column}_not_null", f"{column} IS NOT NULL", action)

    @classmethod
    def never(cls, name: str, failure_condition: str) -> "Expectation":
        """Create a rule that warns when `failure_condition` is true. A null result passes."""
        return cls(name, f"({failure_condition}) IS NOT TRUE")

    @property
    def broken(self) -> Column:
        return F.expr(f"({self.condition}) IS NOT TRUE")


def enforce(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return the rows that pass all drop rules.

    No metrics are collected, so the filter can be pushed down to the scan.
    """
    for rule in rules:
        if rule.action == DROP:
            df = df.filter(rule.condition)
    return df


def violations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return one row per input row and failed rule, identified by `rule_name`."""
    any_failed = " OR ".join(f"({rule.condition}) IS NOT TRUE" for rule in rules)
    failed_rule_names = F.array(*[F.when(rule.broken, rule.name) for rule in rules])
    return (
        df.filter(any_failed)
        .withColumn("rule_name", F.explode(failed_rule_names))
        .filter("rule_name IS NOT NULL")
    )


def rejected_rows(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return each row that `enforce` drops, exactly once.

    `rule_name` is the first drop rule the row fails, and `failed_rules` lists every rule it fails.
    """

    def get_failures(rule_set: Sequence[Expectation]) -> Column:
        return F.array_compact(
            F.array(*[F.when(rule.broken, rule.name) for rule in rule_set])
        )

    drop_rules = [rule for rule in rules if rule.action == DROP]
    return df.filter(reduce(or_, [rule.broken for rule in drop_rules])).withColumns(
        {
            "rule_name": get_failures(drop_rules)[0],
            "failed_rules": F.sort_array(get_failures(rules)),
        }
    )


def measure(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Count checked, passed, failed and dropped rows per rule, evaluating each rule on all rows."""
    return _counts_by_rule(df.agg(*_counters(rules)), rules)


class ObservedExpectations:
    """Enforces rules and collects failure counts in the same pass that writes the rows."""

    def __init__(self, df: DataFrame, rules: Sequence[Expectation]):
        self._rules = rules
        self._observation = Observation()
        self.rows = enforce(df.observe(self._observation, *_counters(rules)), rules)

    def counts(self) -> DataFrame:
        """Return the same metrics as `measure`. Blocks until an action on `rows` completes."""
        metrics = self._observation.get
        schema = ", ".join(f"{name} bigint" for name in metrics)
        metrics_df = create_small_df(
            self.rows.sparkSession, [list(metrics.values())], schema
        )
        return _counts_by_rule(metrics_df, self._rules)


def _counters(rules: Sequence[Expectation]) -> list[Column]:
    failure_counts = [
        F.count_if(rule.broken).alias(f"failed_{i}") for i, rule in enumerate(rules)
    ]
    return [F.count("*").alias("checked_rows"), *failure_counts]


def _counts_by_rule(metrics_df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    rule_metrics = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.action).alias("action"),
            F.col(f"failed_{i}").alias("failed_rows"),
        )
        for i, rule in enumerate(rules)
    ]
    return metrics_df.select(
        "checked_rows", F.inline(F.array(*rule_metrics))
    ).selectExpr(
        "rule_name",
        "action",
        "checked_rows",
        "checked_rows - failed_rows AS passed_rows",
        "failed_rows",
        f"IF(action = '{DROP}', failed_rows, 0) AS dropped_rows",
    )
