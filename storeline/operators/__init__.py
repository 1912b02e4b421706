"""Generic DataFrame operators, independent of the sales model."""

from storeline.operators.dedup import first_arrival, distinct_rows, dedup_any
from storeline.operators.expectations import (
    Rule, RuleSet, RuleViolation, rule_flags, enforce, rule_metrics, rejected_rows,
)
from storeline.operators.ranking import top_n, top_n_per_group, dense_rank_skip
from storeline.operators.audit import duplicate_keys, orphan_keys

__all__ = [
    "first_arrival", "distinct_rows", "dedup_any",
    "Rule", "RuleSet", "RuleViolation", "rule_flags", "enforce", "rule_metrics", "rejected_rows",
    "top_n", "top_n_per_group", "dense_rank_skip",
    "duplicate_keys", "orphan_keys",
]
