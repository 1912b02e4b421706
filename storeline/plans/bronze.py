"""Bronze: landed rows as written, plus lineage.

A path is ingested once, in its earliest version; a file row delivered twice
is kept once. Bronze keeps every source value untouched (no trimming, no
typing) and stamps ``ingested_at``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.operators.joins import broadcast_if_small
from storeline.plans.entities import Entity, LINEAGE


def first_versions(landed: DataFrame) -> DataFrame:
    """Rows of the earliest version of every path (repeats still included)."""
    return _one_version(landed, F.min)


def last_versions(landed: DataFrame) -> DataFrame:
    """Rows of every path as it now stands (repeats still included)."""
    return _one_version(landed, F.max)


def replaced_files(landed: DataFrame) -> DataFrame:
    """Rows of all versions of the paths that have several."""
    several = landed.groupBy("source_file").agg(F.min("source_modified_at").alias("first"), F.max("source_modified_at").alias("last")) \
        .where("first <> last").select("source_file")
    return landed.join(broadcast_if_small(several), "source_file", "left_semi")


def _one_version(landed: DataFrame, choose: Callable[[str], Column]) -> DataFrame:
    """Rows of one version of every path.

    The version per path is a small aggregate (one row per path); once its
    size is checked it is broadcast, so the large side is never shuffled by
    path and a path holding a large share of the rows does not gather in one
    task. Beyond the budget it is a shuffle join.
    """
    versions = landed.groupBy("source_file").agg(
        choose("source_modified_at").alias("source_modified_at"))
    return landed.join(broadcast_if_small(versions), ["source_file", "source_modified_at"], "left_semi")


def bronze_rows(landed: DataFrame, entity: Entity, ingested_at=None) -> DataFrame:
    """The bronze table of an entity computed in one batch from its landed rows.

    Columns: the source columns, source_file, source_modified_at, source_row, ingested_at.
    Rows equal in the three lineage columns are exact copies, so ``distinct``
    (a hash aggregate on all columns, combined map-side) removes repeats.
    """
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    rows = first_versions(landed).select(*entity.column_names, *LINEAGE).distinct()
    return rows.withColumn("ingested_at", stamp)
