"""Intermediate tables in the cluster's shared folder.

Operators cut long lineages by writing a table once and reading it back, so
that a lost executor costs a reread and not a recomputation.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="storeline-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def written(table: DataFrame, label: str) -> DataFrame:
    """Write ``table`` to a new shared folder and return it as read from there.

    Nothing reads the shuffle files behind it again, so they go as soon as it is
    written. Otherwise those of all steps would pile up until the driver collects garbage.
    """
    spark = table.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)
    return spark.read.schema(table.schema).parquet(path)
