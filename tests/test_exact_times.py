"""Modification times from the senders' list cost no second parse of the files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storeline.plans.entities import ENTITIES
from storeline.sources.tables import Storage
from storeline.streaming.layers import write_bronze


def test_files_are_read_once_when_a_list_gives_exact_times(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def content(path):
        reads.add(1)
        return '[{"order_id": 7}]'

    exact = dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    seen = exact.replace(microsecond=123000)
    files = spark.createDataFrame([("landing/orders/a.json", seen)], "source_file string, source_modified_at timestamp") \
        .select(content("source_file").alias("value"), "source_file", "source_modified_at")
    listed = spark.createDataFrame([("landing/orders/a.json", exact)], "path string, modified_at timestamp")
    storage = Storage.current(spark, str(tmp_path))
    write_bronze(storage, ENTITIES["orders"], files, 0, file_list=listed)
    rows = storage.read_appended("bronze", "orders").select("order_id", F.date_format("source_modified_at", "SSSSSS")).collect()
    assert [tuple(row) for row in rows] == [(7, "123456")]
    assert reads.value == 1
