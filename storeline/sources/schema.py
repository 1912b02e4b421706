"""Source schemas: derive column types from landed values, save the reader
schema, and check CSV headers for drift."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from storeline.plans.entities import ENTITIES, Entity

# Type tests, first match wins: BIGINT, DOUBLE, DATE, else STRING.
BIGINT_TEXT = r"^-?[0-9]{1,18}\z"
DOUBLE_TEXT = r"^-?[0-9]+([.][0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _is_date(c):
    return c.rlike(DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def infer_types(landed: dict[str, DataFrame]) -> DataFrame:
    """One row per (entity, source column): position, inferred_type, non_null.

    Integer id columns report BIGINT. A text column takes the first of
    BIGINT, DOUBLE, DATE that every non-NULL value matches exactly as
    written, else STRING (also when it has no non-NULL value). One
    aggregation pass per entity counts the values that miss each test.
    """
    parts = []
    for name, df in landed.items():
        e = ENTITIES[name]
        aggs = []
        for c, t in e.source_columns:
            col = F.col(c)
            aggs.append(F.count(col).alias(f"nn_{c}"))
            if t == "string":
                aggs += [F.count_if(col.isNotNull() & ~col.rlike(BIGINT_TEXT)).alias(f"nb_{c}"),
                         F.count_if(col.isNotNull() & ~col.rlike(DOUBLE_TEXT)).alias(f"nd_{c}"),
                         F.count_if(col.isNotNull() & ~_is_date(col)).alias(f"nt_{c}")]
        g = df.agg(*aggs)
        rows = []
        for pos, (c, t) in enumerate(e.source_columns, start=1):
            if t == "bigint":
                typ = F.lit("BIGINT")
            else:
                nn = F.col(f"nn_{c}")
                typ = F.when(nn == 0, "STRING").when(F.col(f"nb_{c}") == 0, "BIGINT") \
                    .when(F.col(f"nd_{c}") == 0, "DOUBLE").when(F.col(f"nt_{c}") == 0, "DATE") \
                    .otherwise("STRING")
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(pos).alias("position"),
                                 typ.alias("inferred_type"),
                                 F.col(f"nn_{c}").cast("bigint").alias("non_null")))
        parts.append(g.select(F.explode(F.array(*rows)).alias("r")).select(
            F.lit(name).alias("entity"), "r.column_name", "r.position", "r.inferred_type", "r.non_null"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def reader_schema(entity: Entity, inferred: list[tuple[str, str]] | None = None) -> StructType:
    """The schema a bronze reader starts with.

    Columns inferred as BIGINT that are integer ids in the source stay BIGINT;
    every other column is read as text, because bronze keeps source values
    exactly as written and typing is silver's job.
    """
    declared = dict(entity.source_columns)
    kinds = dict(inferred or [])
    fields = []
    for c, t in entity.source_columns:
        is_id = declared[c] == "bigint" and kinds.get(c, "BIGINT") == "BIGINT"
        fields.append(StructField(c, LongType() if is_id else StringType(), True))
    return StructType(fields)


def save_reader_schemas(spark: SparkSession, inferred: DataFrame, path: str) -> dict[str, StructType]:
    """Derive the reader schema of every entity and save them as one JSON document."""
    rows = inferred.select("entity", "column_name", "inferred_type").collect()  # one row per column
    by_entity: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        by_entity.setdefault(r["entity"], []).append((r["column_name"], r["inferred_type"]))
    schemas = {name: reader_schema(ENTITIES[name], by_entity.get(name)) for name in ENTITIES}
    doc = json.dumps({k: json.loads(v.json()) for k, v in schemas.items()})
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return schemas


def load_reader_schemas(spark: SparkSession, path: str) -> dict[str, StructType]:
    doc = spark.read.text(path).first()["value"]
    return {k: StructType.fromJson(v) for k, v in json.loads(doc).items()}


def schema_drift(landing_files: DataFrame) -> DataFrame:
    """Landed CSV file versions whose header is not the expected column list.

    Columns: path, modified_at, entity, header, missing (expected names
    absent, in expected order), unexpected (header names not expected, in
    header order), reordered (same names, other order). A NULL header is drift.
    """
    expected = F.create_map(*[x for e in ENTITIES.values() if e.file_format == "csv"
                              for x in (F.lit(e.name), F.array(*[F.lit(c) for c in e.column_names]))])
    names = F.transform(F.split(F.col("header"), ","), lambda x: F.trim(x))
    df = landing_files.where(F.col("file_format") == "csv") \
        .withColumn("_expected", F.element_at(expected, F.col("entity"))) \
        .withColumn("_names", names)
    missing = F.filter("_expected", lambda x: ~F.coalesce(F.array_contains("_names", x), F.lit(False)))
    unexpected = F.coalesce(F.filter("_names", lambda x: ~F.array_contains("_expected", x)),
                            F.array().cast("array<string>"))
    drift = F.col("_names").isNull() | ~F.coalesce(F.col("_names") == F.col("_expected"), F.lit(False))
    return df.where(drift).select(
        "path", "modified_at", "entity", "header", missing.alias("missing"),
        unexpected.alias("unexpected"),
        ((F.size(missing) == 0) & (F.size(unexpected) == 0)).alias("reordered"))
