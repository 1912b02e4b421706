"""Quality rules: severities, NULL verdicts, metrics and quarantine."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from storeline.operators.expectations import (
    Rule, RuleSet, enforce, observed_metrics, rejected_rows, rule_metrics,
)

RULES = RuleSet("things", (
    Rule("id_present", "id IS NOT NULL", "fail"),
    Rule("qty_positive", "qty > 0", "drop"),
    Rule("name_known", "name IN ('a', 'b')", "drop"),
    Rule("note_short", "length(note) < 5", "warn"),
))


def _df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, qty int, name string, note string")


def test_drop_warn_and_null_counts(spark):
    df = _df(spark, [(1, 1, "a", "x"), (2, 0, "a", "toolong"), (3, None, "z", None), (4, 2, "b", "y")])
    obs = Observation("rules_test")
    kept = enforce(df, RULES, obs)
    assert sorted(r["id"] for r in kept.collect()) == [1, 4]
    metrics = {m[1]: m for m in observed_metrics(RULES, obs.get)}
    assert metrics["qty_positive"][3:] == (2, 2)          # 0 and NULL fail
    assert metrics["name_known"][3:] == (3, 1)
    assert metrics["note_short"][3:] == (2, 2)            # NULL is a violation
    batch = {r["rule"]: (r["passed"], r["failed"]) for r in rule_metrics(df, RULES).collect()}
    assert batch == {k: v[3:] for k, v in metrics.items()}


def test_fail_rule_raises_with_its_name_even_on_dropped_row(spark):
    df = _df(spark, [(1, 1, "a", "x"), (None, 0, "z", "x")])
    with pytest.raises(Exception, match="id_present"):
        enforce(df, RULES).collect()


def test_later_filter_cannot_hide_a_row_from_the_fail_rule(spark):
    df = _df(spark, [(1, 1, "a", "x"), (None, 5, "a", "x")])
    with pytest.raises(Exception, match="id_present"):
        enforce(df, RULES).where(F.col("qty") < 3).collect()


def test_rejected_rows_lists_sorted_drop_rules(spark):
    df = _df(spark, [(1, 1, "a", "x"), (2, 0, "z", "x")]) \
        .withColumn("source_file", F.lit("f")).withColumn("source_modified_at", F.current_timestamp())
    rows = rejected_rows(df, RULES, "id").collect()
    assert len(rows) == 1
    assert rows[0]["row_key"] == 2
    assert rows[0]["failed_rules"] == ["name_known", "qty_positive"]
