"""Intermediate tables leave no shuffle files behind."""

from __future__ import annotations

import time
from pathlib import Path

from storeline.llm.store import written


def _shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {str(file) for folder in folders for file in Path(folder).glob("*/shuffle_*.data")}


def test_shuffle_files_go_once_a_table_is_written(spark):
    before = _shuffle_files(spark)
    table = written(spark.range(10_000).repartition(4, "id"), "numbers")
    for _ in range(50):  # executors remove them in the background
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert table.count() == 10_000
