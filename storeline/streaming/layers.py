"""Bronze and silver as Structured Streaming queries.

Both layers run with ``trigger(availableNow=True)``: an update processes
everything that has arrived and stops; the next update resumes from the
checkpoint. Writes go through ``foreachBatch`` into a folder named by the
micro-batch id, overwritten on replay, so a batch interrupted by a lost
executor or a stopped driver is written exactly once when it is retried.

Silver deduplication ("first arrival per key wins, permanently") keeps its
memory in a key registry table: the keys each micro-batch claimed. A
micro-batch picks the first arrival of each key among its own rows, then
removes keys claimed by earlier micro-batches. The registry is probed with
the micro-batch's keys, which are broadcast once their size is checked. An
update then costs a scan of the registry's key column, not a shuffle of it;
only a batch with too many keys, such as a first load, is joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storeline.operators.dedup import ARRIVAL_ORDER, first_arrival
from storeline.operators.expectations import RuleSet, enforce, observed_metrics, rejected_rows
from storeline.operators.joins import broadcast_if_small
from storeline.plans import silver
from storeline.plans.entities import Entity
from storeline.plans.privacy import without_personal_data
from storeline.plans.rules import SILVER_RULES
from storeline.sources.landing import landed_rows, read_files, stream_files
from storeline.sources.tables import OUTSIDE_STREAM, Storage, register_table

METRICS_SCHEMA = "dataset string, rule string, severity string, passed bigint, failed bigint"
BY_FILE_SCHEMA = ("dataset string, rule string, severity string, source_file string, "
                  "source_modified_at timestamp, checked bigint, failed bigint")


# bronze -----------------------------------------------------------------------
def with_exact_times(files: DataFrame, file_list: DataFrame | None) -> DataFrame:
    """Landed files with modification times to the microsecond, where the senders' list of files has them.

    File systems report milliseconds at most.
    """
    if file_list is None:
        return files
    exact = file_list.groupBy(F.col("path").alias("source_file"), F.date_trunc("millisecond", "modified_at").alias("source_modified_at")) \
        .agg(F.min("modified_at").alias("_exact"))
    return files.join(broadcast_if_small(exact), ["source_file", "source_modified_at"], "left") \
        .withColumn("source_modified_at", F.coalesce("_exact", "source_modified_at")).drop("_exact")


def write_bronze(storage: Storage, entity: Entity, files: DataFrame, batch_id: int,
                 schema: StructType | None = None, database: str | None = None,
                 file_list: DataFrame | None = None) -> None:
    """Add the rows of landed files to bronze.

    Fields unknown to the schema go to ``bronze_extra``, one row per value.
    Files that can't be parsed go to the list ``unreadable`` with the reason.
    Personal data that was erased once isn't taken in again.

    Rows go straight to the table. Files are parsed a second time only if some
    have unknown fields or can't be parsed, as keeping all rows for these costs more.
    """
    lineage = ["source_file", "source_modified_at", "source_row"]
    landed = landed_rows(with_exact_times(files, file_list), entity, schema)
    if entity.name == "customers":
        landed = without_personal_data(landed, storage.erased_customers())
    seen = Observation()
    rows = landed.observe(seen, F.count_if(F.size("extra") > 0).alias("extra"), F.count("reason").alias("faults")).where("reason is null")
    storage.write_batch(rows.select(*entity.column_names, *lineage, F.current_timestamp().alias("ingested_at")),
                        "bronze", entity.name, batch_id)
    written = storage.spark.read.parquet(f"{storage.table('bronze', entity.name)}/batch={batch_id:010d}")
    storage.write_batch(arrivals_by_hour(written, entity.name), "monitor", f"arrivals_{entity.name}", batch_id)
    if_any = lambda rows, count: rows if seen.get[count] else rows.limit(0)
    storage.write_batch(if_any(landed.where("reason is null").select(*lineage, F.inline("extra").alias("column_name", "value")), "extra"),
                        "bronze_extra", entity.name, batch_id)
    storage.write_batch(if_any(landed.where("reason is not null").select("source_file", "source_modified_at", "reason"), "faults"),
                        "unreadable", entity.name, batch_id)
    if database:
        register_table(storage.spark, database, entity.name, storage.table("bronze", entity.name),
                       {"quality": "bronze", "source_format": entity.file_format},
                       f"Raw {entity.name} as landed, with lineage", batch_id)


def start_bronze(spark: SparkSession, storage: Storage, landing_root: str, entity: Entity,
                 schema: StructType | None = None, max_files_per_trigger: int | None = None,
                 database: str | None = None, file_list: DataFrame | None = None) -> StreamingQuery:
    """Start the bronze stream of one entity (landing files -> bronze table)."""
    return stream_files(spark, landing_root, entity, max_files_per_trigger).writeStream \
        .foreachBatch(lambda files, batch_id: write_bronze(storage, entity, files, batch_id, schema, database, file_list)) \
        .option("checkpointLocation", storage.checkpoint(f"bronze_{entity.name}")) \
        .trigger(availableNow=True).queryName(f"bronze_{entity.name}_{storage.generation}").start()


def take_in_repaired(spark: SparkSession, storage: Storage, landing_root: str, entity: Entity,
                     schema: StructType | None = None, database: str | None = None,
                     file_list: DataFrame | None = None) -> None:
    """Add files that were set aside and can be parsed now.

    The stream never returns to a path, so these are read again by the list.
    The note that a repair is done is written last; one that is cut short is
    done again under the same number and replaces what it had written.
    """
    waiting = storage.read_appended("unreadable", entity.name)
    done = storage.read_appended("repaired", entity.name)
    if waiting is None:
        return
    waiting = waiting.select("source_file").distinct()
    if done is not None:
        waiting = waiting.join(done, "source_file", "left_anti")
    names = [row.source_file for row in waiting.toLocalIterator()]  # damaged files are few
    if not names:
        return
    files = read_files(spark, landing_root, entity, names)
    readable = landed_rows(files, entity, schema).groupBy("source_file").agg(F.count("reason").alias("faults")).where("faults = 0")
    names = [row.source_file for row in readable.toLocalIterator()]
    if names:
        number = storage.next_batch("repaired", entity.name, OUTSIDE_STREAM)
        write_bronze(storage, entity, files.where(F.col("source_file").isin(names)), number, schema, database, file_list)
        storage.write_batch(spark.createDataFrame([(name,) for name in names], "source_file string"),
                            "repaired", entity.name, number)


def arrivals_by_hour(rows: DataFrame, entity: str) -> DataFrame:
    """Rows per (hour of file modification time, file) in one micro-batch.

    The file source delivers each path once, so a file's rows all arrive in
    one micro-batch and the per-hour totals are the sum over micro-batches.
    """
    return rows.groupBy(F.window("source_modified_at", "1 hour").alias("w"), "source_file") \
        .agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit(entity).alias("entity"), F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "source_file", "rows")


# silver -----------------------------------------------------------------------
def bronze_stream_schema(entity: Entity) -> StructType:
    schema = StructType(entity.source_schema().fields)
    for name, typ in (("source_file", "string"), ("source_modified_at", "timestamp"),
                      ("source_row", "integer"), ("ingested_at", "timestamp"), ("batch", "integer")):
        schema = schema.add(name, typ)
    return schema


def _metrics_rows(spark: SparkSession, ruleset: RuleSet, obs: Observation) -> DataFrame:
    return spark.createDataFrame(observed_metrics(ruleset, obs.get), METRICS_SCHEMA)


def rule_counts_by_file(rows: DataFrame, ruleset: RuleSet) -> DataFrame:
    """Checked and failed rows per (warn or drop rule, file version)."""
    rules = [r for r in ruleset.rules if r.severity in ("warn", "drop")]
    g = rows.groupBy("source_file", "source_modified_at").agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(~r.passed()).alias(f"f_{r.name}") for r in rules])
    stack = ", ".join(f"'{r.name}', '{r.severity}', `f_{r.name}`" for r in rules)
    return g.selectExpr("source_file", "source_modified_at", "checked",
                        f"stack({len(rules)}, {stack}) as (rule, severity, failed)") \
        .select(F.lit(ruleset.dataset).alias("dataset"), "rule", "severity", "source_file",
                "source_modified_at", "checked", F.col("failed").cast("bigint"))


def silver_batch(spark: SparkSession, storage: Storage, entity: Entity, batch: DataFrame,
                 batch_id: int, database: str | None = None) -> None:
    """Process one micro-batch of bronze rows into silver."""
    key = entity.key
    ruleset = SILVER_RULES[entity.name]
    rows = batch.select(*entity.column_names, "ingested_at", *ARRIVAL_ORDER)
    candidates = first_arrival(rows, [key], ARRIVAL_ORDER)
    registry = storage.read_appended("state", f"{entity.name}_keys", before_batch=batch_id)
    if registry is not None:
        batch_keys = broadcast_if_small(batch.select(key).distinct())
        seen = registry.join(batch_keys, key, "left_semi")
        candidates = candidates.join(seen, key, "left_anti")
    typed = silver.typed_rows(candidates, entity.name).persist()
    try:
        obs = Observation(f"silver_{entity.name}_{batch_id}")
        kept = enforce(typed.select(*silver.output_columns(entity.name)), ruleset, obs)
        # The fail rule raises inside this write: nothing of the batch is published.
        storage.write_batch(kept, "silver", entity.name, batch_id)
        storage.write_batch(typed.select(key), "state", f"{entity.name}_keys", batch_id)
        storage.write_batch(_metrics_rows(spark, ruleset, obs), "quality",
                            f"metrics_{ruleset.dataset}", batch_id)
        storage.write_batch(rule_counts_by_file(typed, ruleset), "quality",
                            f"by_file_{ruleset.dataset}", batch_id)
        storage.write_batch(rejected_rows(typed.select(*silver.output_columns(entity.name)),
                                          ruleset, key), "quarantine", ruleset.dataset, batch_id)
    finally:
        typed.unpersist()
    if database:
        register_table(spark, database, entity.name, storage.table("silver", entity.name),
                       {"quality": "silver"}, f"Typed, cleaned {entity.name}, one row per key",
                       batch_id)


def start_silver(spark: SparkSession, storage: Storage, entity: Entity,
                 database: str | None = None) -> StreamingQuery:
    """Start the silver stream of one entity (bronze table -> silver table)."""
    stream = spark.readStream.schema(bronze_stream_schema(entity)) \
        .option("maxFileAge", "10000000d").parquet(storage.table("bronze", entity.name))
    return stream.writeStream \
        .foreachBatch(lambda df, batch_id: silver_batch(spark, storage, entity, df, batch_id, database)) \
        .option("checkpointLocation", storage.checkpoint(f"silver_{entity.name}")) \
        .trigger(availableNow=True).queryName(f"silver_{entity.name}_{storage.generation}").start()
