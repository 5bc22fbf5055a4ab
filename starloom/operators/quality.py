"""Data-quality expectations: named SQL predicates that rows must pass.

A rule set is a ``dict`` from rule name to a SQL predicate. A row is kept only if
every predicate is true; a predicate that evaluates to NULL counts as failed.
Failure counts come from one aggregate pass (batch) or from ``observe`` (streams).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The product rules of the type-2 product dimension: a version needs an id and a name.
PRODUCT_RULES = {
    "rule1": "product_id IS NOT NULL",
    "rule2": "product_name IS NOT NULL",
}


def passes(rule: str) -> Column:
    """True when the predicate holds; NULL results count as failure."""
    return F.coalesce(F.expr(rule), F.lit(False))


def passes_all(rules: dict[str, str]) -> Column:
    """True when every rule holds."""
    return reduce(lambda a, b: a & b, [passes(r) for r in rules.values()], F.lit(True))


def expect_all_or_drop(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Keep the rows that pass every rule."""
    return df.filter(passes_all(rules))


def expect_all_or_split(df: DataFrame, rules: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows); together they are the input."""
    ok = passes_all(rules)
    return df.filter(ok), df.filter(~ok)


def failure_metrics(rules: dict[str, str]) -> list[Column]:
    """Aggregate columns counting failures per rule and rows dropped in all."""
    cols = [F.count_if(~passes(pred)).alias(name) for name, pred in rules.items()]
    cols.append(F.count_if(~passes_all(rules)).alias("_dropped"))
    return cols


def observe_failures(df: DataFrame, rules: dict[str, str], name: str) -> DataFrame:
    """Attach per-rule failure counts as observed metrics (works on streams)."""
    return df.observe(name, F.count(F.lit(1)).alias("_rows"), *failure_metrics(rules))


def rule_failure_counts(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per rule: rule, predicate, failed_rows and dropped_rows."""
    totals = df.agg(*failure_metrics(rules))
    stack = ", ".join(
        f"'{name}', '{pred.replace(chr(39), chr(39) * 2)}', `{name}`" for name, pred in rules.items()
    )
    return totals.selectExpr(
        f"stack({len(rules)}, {stack}) AS (rule, predicate, failed_rows)",
        "_dropped AS dropped_rows",
    ).select(
        "rule",
        "predicate",
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        F.col("dropped_rows").cast("bigint").alias("dropped_rows"),
    )
