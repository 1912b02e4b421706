"""Deduplication.

``first_arrival`` keeps, per key, the row that came first in a given order.
It is ``row_number() = 1`` over a window partitioned by the key, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle: every input
partition keeps only its best row per key, so a key holding a large share
of the rows is reduced map-side and never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("source_modified_at", "source_file", "source_row")


def first_arrival(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the first by ``order``. NULL keys form one group.

    Rows tied on the whole order are exact copies in the landed data, so the
    choice among them does not change the result.
    """
    return _leading_row(df, keys, [F.col(c).asc_nulls_last() for c in order])


def last_arrival(df: DataFrame, keys: Sequence[str],
                 order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the last by ``order``. NULL keys form one group."""
    return _leading_row(df, keys, [F.col(c).desc_nulls_last() for c in order])


def _leading_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_arrival_rank", F.row_number().over(w)) \
        .where(F.col("_arrival_rank") == 1).drop("_arrival_rank")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows (partial aggregation before the shuffle)."""
    return df.distinct()


def dedup_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key (``dropDuplicates``)."""
    return df.dropDuplicates(list(keys))
