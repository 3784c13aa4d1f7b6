"""Row expectations: named SQL predicates that either drop or warn.

A rule holds when its predicate is true; false and NULL both count as a
failure.  ``drop`` rules remove failing rows from a job's output; ``warn``
rules only count them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    name: str
    action: str  # "drop" or "warn"
    predicate: str  # a Spark SQL boolean expression that must hold

    def holds(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def apply_expectations(df: DataFrame, rules: list[Expectation]) -> DataFrame:
    """Keep the rows that pass every ``drop`` rule."""
    cond = F.lit(True)
    for rule in rules:
        if rule.action == "drop":
            cond = cond & rule.holds()
    return df.where(cond)


def expectation_metrics(df: DataFrame, rules: list[Expectation], dataset: str) -> DataFrame:
    """Passed and failed rows per rule, from one aggregate over ``df``."""
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    for i, rule in enumerate(rules):
        aggs.append(F.count_if(~rule.holds()).alias(f"_f{i}"))
    totals = df.agg(*aggs)
    stacked = [
        F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.action).alias("action"),
                 F.col(f"_f{i}").alias("failed_rows"))
        for i, rule in enumerate(rules)
    ]
    return (totals.select("rows_checked", F.explode(F.array(*stacked)).alias("r"))
                  .select(F.lit(dataset).alias("dataset"), F.col("r.rule").alias("rule"),
                          F.col("r.action").alias("action"),
                          F.col("rows_checked").cast("bigint").alias("rows_checked"),
                          (F.col("rows_checked") - F.col("r.failed_rows")).cast("bigint")
                          .alias("passed_rows"),
                          F.col("r.failed_rows").cast("bigint").alias("failed_rows")))
