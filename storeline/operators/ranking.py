"""Top-n and rank helpers.

A global top-n is ``orderBy().limit(n)``, which Spark plans as
``TakeOrderedAndProject``: every partition keeps its own n best rows and only
those reach the final task, so the cost is one pass and n rows per partition.
Top-n per group uses ``row_number() <= n``, which Spark plans with a
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position."""
    head = df.orderBy(*order).limit(n)
    # The n rows are already bounded; numbering them needs no further shuffle of the data.
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(df: DataFrame, groups: Sequence[str], n: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group, with their 1-based position in the group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def dense_rank_skip(order: Sequence[Column], groups: Sequence[str] = ()) -> Column:
    """Standard competition rank (1 + rows strictly ahead); ties share a rank and skip."""
    w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return F.rank().over(w).cast("int")
