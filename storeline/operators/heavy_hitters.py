"""Weighted heavy hitters with mergeable Misra-Gries summaries.

Each task keeps at most ``capacity`` counters while it streams its rows in
Arrow batches: a batch is reduced to per-item weights, added to the
counters, and when more than ``capacity`` counters exist the
(capacity+1)-th largest count is subtracted from all of them and the
non-positive ones are dropped. Every subtraction of c removes at least
(capacity+1)*c of weight, so each counter underestimates its item's total
by at most W/(capacity+1), where W is the total weight. The per-task
summaries are then added together and reduced once more, which keeps the
same bound (Agarwal et al., "Mergeable Summaries", PODS 2012).

Memory per task is bounded by ``capacity`` counters plus one Arrow batch,
independent of the number of distinct items or of their skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(capacity: int, item: str, weight: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            part = pdf.dropna(subset=[item]).groupby(item)[weight].sum().astype("int64")
            counters = _reduce(counters.add(part, fill_value=0).astype("int64"), capacity)
        yield pd.DataFrame({"item": counters.index.astype("int64"),
                            "weight": counters.values.astype("int64")})
    return summarize


def heavy_hitters(df: DataFrame, item: str, weight: str, k: int, capacity: int = 2000) -> DataFrame:
    """The ``k`` items with the largest estimated total ``weight``.

    Columns: item (bigint), estimate (bigint). Each estimate is at most the
    true total and at least the true total minus W/(capacity+1).
    """
    rows = df.select(F.col(item).cast("bigint").alias(item), F.col(weight).cast("bigint").alias(weight)) \
        .where(F.col(weight) > 0)
    partial = rows.mapInPandas(_summaries(capacity, item, weight), "item bigint, weight bigint")
    merged = partial.groupBy("item").agg(F.sum("weight").alias("weight"))
    # Only items above the (capacity+1)-th weight keep a positive estimate, so the
    # final reduction needs no more rows than that.
    top = merged.orderBy(F.col("weight").desc()).limit(capacity + 1)
    everything = Window.partitionBy()
    cut = F.when(F.count("*").over(everything) > capacity, F.min("weight").over(everything)).otherwise(0)
    return top.select("item", (F.col("weight") - cut).alias("estimate")).where("estimate > 0") \
        .orderBy(F.col("estimate").desc(), F.col("item").asc()).limit(k)
