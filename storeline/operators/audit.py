"""Key audits: repeated keys and orphan foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with the number of copies."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def orphan_keys(child: DataFrame, parent: DataFrame, child_fk: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row (anti join)."""
    parents = parent.select(F.col(parent_key).alias(child_fk)).distinct()
    return child.where(F.col(child_fk).isNotNull()).join(parents, child_fk, "left_anti")
