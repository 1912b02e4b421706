"""Data-quality rules with three severities.

* ``warn``: the row stays; the violation is counted.
* ``drop``: the row is removed and counted.
* ``fail``: any violation aborts the job that writes the dataset.

A rule is a named boolean SQL predicate. A NULL verdict is a violation, so
every rule is evaluated as ``coalesce(predicate, false)``. All rules see the
same input rows: a row can violate several rules, and a fail rule fires even
on a row a drop rule would remove.

The fail check is placed inside the filter that applies the drop rules, as
one expression ``CASE WHEN NOT fail_ok THEN raise_error(...) ELSE drop_ok END``.
A filter is always evaluated, whereas an assertion in an unused column would
be pruned by the optimizer and never run.
"""

from __future__ import annotations

import uuid

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

SEVERITIES = ("warn", "drop", "fail")


class RuleViolation(RuntimeError):
    """Raised (by the caller) when a fail rule aborts an update."""


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    severity: str

    def __post_init__(self):
        if self.severity not in SEVERITIES:
            raise ValueError(f"unknown severity {self.severity!r}")

    def passed(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


@dataclass(frozen=True)
class RuleSet:
    dataset: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def of(self, severity: str) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.severity == severity)

    def drop_ok(self) -> Column:
        ok = F.lit(True)
        for r in self.of("drop"):
            ok = ok & r.passed()
        return ok

    def fail_ok(self) -> Column:
        ok = F.lit(True)
        for r in self.of("fail"):
            ok = ok & r.passed()
        return ok

    def fail_message(self) -> Column:
        names = [F.when(~r.passed(), F.lit(r.name)) for r in self.of("fail")]
        return F.concat(F.lit(f"expectation failed in {self.dataset}: "),
                        F.concat_ws(", ", *names) if names else F.lit(""))


def rule_flags(df: DataFrame, ruleset: RuleSet, prefix: str = "_ok_") -> DataFrame:
    """Add one boolean column per rule: true when the row passes it."""
    return df.select("*", *[r.passed().alias(prefix + r.name) for r in ruleset.rules])


def _metric_columns(ruleset: RuleSet, rules: Iterable[Rule]) -> list[Column]:
    return [F.count_if(~r.passed()).alias(f"failed_{r.name}") for r in rules] + \
        [F.count(F.lit(1)).alias("rows")]


def enforce(df: DataFrame, ruleset: RuleSet, observation: Observation | None = None) -> DataFrame:
    """Apply the rules: fail aborts, drop filters, warn only counts.

    The rules are evaluated on the rows of ``df`` exactly as given. If
    ``observation`` is given, the counts of every rule (rows seen and rows
    failing, before any drop) are collected by the action that consumes the
    result, with no second pass over the data. Read them with
    ``observation.get`` after that action.
    """
    # The observation also fences the rules off from the optimizer: filters are
    # never pushed below CollectMetrics, so every rule sees exactly the
    # dataset's rows, and a later filter cannot hide a row from a fail rule.
    # Without a caller for the counts it only counts rows, so that columns which
    # only warn rules need are not read.
    if observation is not None:
        df = df.observe(observation, *_metric_columns(ruleset, ruleset.rules))
    else:
        df = df.observe(f"rules_{ruleset.dataset}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))
    fail_rules = ruleset.of("fail")
    if fail_rules:
        verdict = F.when(~ruleset.fail_ok(), F.raise_error(ruleset.fail_message())) \
            .otherwise(ruleset.drop_ok())
    else:
        verdict = ruleset.drop_ok()
    return df.where(verdict)


def observed_metrics(ruleset: RuleSet, values: dict) -> list[tuple[str, str, str, int, int]]:
    """Turn an observation's values into (dataset, rule, severity, passed, failed) rows."""
    rows = int(values.get("rows", 0) or 0)
    out = []
    for r in ruleset.rules:
        failed = int(values.get(f"failed_{r.name}", 0) or 0)
        out.append((ruleset.dataset, r.name, r.severity, rows - failed, failed))
    return out


def rule_metrics(df: DataFrame, ruleset: RuleSet) -> DataFrame:
    """Passed and failed counts per rule over ``df``, in one aggregation pass.

    Columns: dataset, rule, severity, passed, failed.
    """
    agg = df.agg(*_metric_columns(ruleset, ruleset.rules))
    stack = ", ".join(
        f"'{r.name}', '{r.severity}', `failed_{r.name}`" for r in ruleset.rules)
    return agg.selectExpr(
        f"stack({len(ruleset.rules)}, {stack}) as (rule, severity, failed)", "rows") \
        .select(F.lit(ruleset.dataset).alias("dataset"), "rule", "severity",
                (F.col("rows") - F.col("failed")).cast("bigint").alias("passed"),
                F.col("failed").cast("bigint").alias("failed"))


def rejected_rows(df: DataFrame, ruleset: RuleSet, key: str,
                  lineage: Sequence[str] = ("source_file", "source_modified_at")) -> DataFrame:
    """Rows a drop rule removes, with the sorted names of the drop rules they fail.

    Columns: dataset, row_key, failed_rules, source_file, source_modified_at,
    record (the row's typed columns as JSON).
    """
    drops = ruleset.of("drop")
    failed = F.array_sort(F.filter(
        F.array(*[F.when(~r.passed(), F.lit(r.name)) for r in drops]),
        lambda x: x.isNotNull()))
    data_cols = [c for c in df.columns if c not in ("ingested_at",)]
    lineage_cols = [
        (F.col(c) if c in df.columns else F.lit(None).cast(t)).alias(c)
        for c, t in zip(lineage, ("string", "timestamp"))
    ]
    return df.select(
        F.lit(ruleset.dataset).alias("dataset"),
        F.col(key).cast("bigint").alias("row_key"),
        failed.alias("failed_rules"),
        *lineage_cols,
        F.to_json(F.struct(*data_cols)).alias("record"),
    ).where(F.size("failed_rules") > 0)
