"""Reading landed rows from Parquet tables.

A folder of landed tables holds one Parquet table per entity
(``raw_customers``, ``raw_products``, ``raw_orders``, ``raw_order_lines``)
plus ``landing_files``, one row per landed file version. Every source value
is text except the integer ids; each row carries its lineage: the landed path,
the file's modification time and the row's 1-based position in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.plans.entities import ENTITIES, Entity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_landed(spark: SparkSession, data_dir: str, entity: Entity | str) -> DataFrame:
    """All landed rows of one entity, every file version, repeats included."""
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    return read_table(spark, data_dir, e.landed_table).select(*e.landed_schema().fieldNames())


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed file version: path, entity, file_format, modified_at, size_bytes, header."""
    return read_table(spark, data_dir, "landing_files")
