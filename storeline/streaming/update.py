"""One update of the warehouse: bronze, then silver, then gold.

``incremental_update`` ingests the file versions not yet seen into the four
bronze tables, advances the four silver tables, rebuilds the dimensions whose silver
rows changed and adds to the sales fact the lines that new silver rows complete.
Each gold table is published only when its refresh succeeds. An
update without new files changes no table. Updates for one storage root run one at a time; a request made
while another runs waits for it. ``full_refresh`` starts a new generation:
new checkpoints and tables, rebuilt from the files as they now stand.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeline.operators.expectations import RuleViolation, enforce, observed_metrics, rejected_rows
from storeline.operators.joins import broadcast_if_small
from storeline.plans import gold
from storeline.plans.entities import ENTITIES
from storeline.plans.rules import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES
from storeline.session import few_listing_tasks
from storeline.sources.tables import Storage, described_tables
from storeline.streaming.layers import METRICS_SCHEMA, start_bronze, start_silver, take_in_repaired

_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)
_LOCKS_GUARD = threading.Lock()

# The silver tables that decide what a gold table holds.
GOLD_INPUTS = {"dim_customer": ("customers",), "dim_product": ("products",), "dim_date": ("orders",),
               "fact_sales": tuple(ENTITIES)}
GOLD_TABLES = {
    "dim_customer": ({"quality": "gold", "model_role": "dimension"}, "Customer dimension"),
    "dim_product": ({"quality": "gold", "model_role": "dimension"}, "Product dimension"),
    "dim_date": ({"quality": "gold", "model_role": "dimension"}, "Date dimension of order dates"),
    "fact_sales": ({"quality": "gold", "model_role": "fact", "grain": "order_item_id"},
                   "Sales fact, one row per order line"),
}
MAX_FACT_PARTS = 200  # then the sales fact is written anew, in one part


def update_lock(root: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS[root.rstrip("/")]


def _run_all(queries) -> None:
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as exc:  # collect every stream's failure, then raise the first
            errors.append(exc)
    if errors:
        raise errors[0]


def run_bronze(spark: SparkSession, storage: Storage, landing_root: str,
               max_files_per_trigger: int | None = None, database_prefix: str | None = None,
               file_list: DataFrame | None = None, entities: Iterable[str] = tuple(ENTITIES)) -> None:
    """Take in repaired files, then all newly landed ones.

    ``file_list`` (``path, modified_at``) gives exact modification times where senders provide them.
    """
    db = f"{database_prefix}bronze" if database_prefix is not None else None
    for name in entities:
        take_in_repaired(spark, storage, landing_root, ENTITIES[name], database=db, file_list=file_list)
    with few_listing_tasks(spark):
        _run_all([start_bronze(spark, storage, landing_root, ENTITIES[name], None, max_files_per_trigger, db, file_list)
                  for name in entities])


def run_silver(spark: SparkSession, storage: Storage, database_prefix: str | None = None,
               entities: Iterable[str] = tuple(ENTITIES)) -> None:
    db = f"{database_prefix}silver" if database_prefix is not None else None
    with few_listing_tasks(spark):
        _run_all([start_silver(spark, storage, ENTITIES[name], db) for name in entities])


def silver_table(storage: Storage, entity: str) -> DataFrame:
    df = storage.read_appended("silver", entity)
    if df is None:
        raise LookupError(f"silver {entity} is empty")
    return df


def completed_lines(storage: Storage, since: dict[str, tuple[int, int]]) -> DataFrame:
    """Silver lines that may have entered the sales fact after the positions ``since``.

    A line enters once it, its order, the order's customer and its product are
    all there, so these are the lines for which one of the four is new.
    """
    new_keys = lambda entity: broadcast_if_small(storage.read_since("silver", entity, since[entity])
                                                 .select(ENTITIES[entity].key).distinct().withColumn(f"new_{entity}", F.lit(True)))
    orders = storage.read_marked("silver", "orders", since["orders"]).join(new_keys("customers"), "customer_id", "left") \
        .where("is_new OR new_customers").select("order_id", F.lit(True).alias("new_orders"))
    return storage.read_marked("silver", "order_lines", since["order_lines"]) \
        .join(broadcast_if_small(orders), "order_id", "left").join(new_keys("products"), "product_id", "left") \
        .where("is_new OR new_orders OR new_products").drop("is_new", "new_orders", "new_products")


def refresh_fact(storage: Storage, database: str | None, built_from: str) -> dict[str, int]:
    """Add the lines completed since the last refresh to the published fact; returns the rule counts of all its lines.

    Silver keeps the first copy of every key for good, so a row of the fact
    never changes. The fact is built anew the first time, after a refresh in
    which a dimension failed (``built_from`` is then empty), and when it has so
    many parts that readers would open too many small files.
    """
    name = "fact_sales"
    notes = storage.publication_notes(name)
    known = json.loads(notes.get("built_from") or "[null]")
    anew = not built_from or len(known) == 1 or known[0] != database or int(notes.get("parts", MAX_FACT_PARTS)) >= MAX_FACT_PARTS
    if anew:
        lines, counts = silver_table(storage, "order_lines"), {}
    else:
        since = dict(zip(GOLD_INPUTS[name], map(tuple, known[2:])))
        lines, counts = completed_lines(storage, since).persist(), json.loads(notes["rule_counts"])
    try:
        joined = gold.fact_sales_joined(lines if anew else broadcast_if_small(lines), silver_table(storage, "orders"),
                                        *(storage.read_published(d) for d in ("dim_customer", "dim_product", "dim_date")))
        observed = Observation(f"{name}_{storage.generation}")

        def beside(snapshot: str, part: int) -> dict[str, str]:
            # Filtered first, so that only the rejected lines are joined.
            rejected = rejected_rows(joined.where(~FACT_SALES.drop_ok()), FACT_SALES, "sales_key")
            storage.write_refresh_part(rejected, "quarantine", name, snapshot, part)
            for rule, count in observed.get.items():
                counts[rule] = counts.get(rule, 0) + count
            return {"built_from": built_from, "rule_counts": json.dumps(counts)}

        storage.publish_part(enforce(joined, FACT_SALES, observed), name, *GOLD_TABLES[name], beside, database, anew)
    finally:
        lines.unpersist()
    return counts


def refresh_gold(spark: SparkSession, storage: Storage, database_prefix: str | None = None) -> None:
    """Refresh the gold tables whose silver rows have changed, and publish each on success.

    The dimensions are read back from their published snapshots for the
    fact, so the fact always agrees with the dimensions readers see. Rule
    counts are kept for every refresh.
    """
    db = f"{database_prefix}gold" if database_prefix is not None else None
    dimensions = {
        "dim_customer": (DIM_CUSTOMER, gold.dim_customer_rows),
        "dim_product": (DIM_PRODUCT, gold.dim_product_rows),
        "dim_date": (DIM_DATE, gold.dim_date_rows),
    }
    silver = {name: silver_table(storage, name) for name in ENTITIES}
    positions = {name: storage.position("silver", name) for name in ENTITIES}
    erasure = storage.last_erasure()
    failures = []
    started = dt.datetime.now(dt.timezone.utc)
    for name in GOLD_TABLES:
        state = json.dumps([db, erasure if name == "dim_customer" else "", *(positions[e] for e in GOLD_INPUTS[name])])
        if storage.published_from(name) == state:
            continue
        ruleset, rows = dimensions.get(name, (FACT_SALES, None))
        try:
            if rows:
                observed = Observation(f"{name}_{storage.generation}")
                storage.publish(rows(silver[GOLD_INPUTS[name][0]], observed), name, *GOLD_TABLES[name], db, built_from=state)
                counts = observed.get
            else:
                # After a failed dimension the fact holds its old state, so the next update builds it again.
                counts = refresh_fact(storage, db, "" if failures else state)
        except Exception as exc:  # keep the previous snapshot; report after the others
            failures.append((name, exc))
            continue
        metrics = spark.createDataFrame(observed_metrics(ruleset, counts), METRICS_SCHEMA)
        storage.write_refresh(metrics.coalesce(1), "quality", f"gold_metrics_{name}", started)
    if failures:
        name, exc = failures[0]
        raise RuleViolation(f"gold refresh of {name} failed: {exc}") from exc


def incremental_update(spark: SparkSession, landing_root: str, storage_root: str,
                       full_refresh: bool = False, max_files_per_trigger: int | None = None,
                       database_prefix: str | None = None, file_list: DataFrame | None = None) -> DataFrame:
    """Run one update and return the published sales fact."""
    with update_lock(storage_root):
        storage = Storage.current(spark, storage_root, new=full_refresh)
        run_bronze(spark, storage, landing_root, max_files_per_trigger, database_prefix, file_list)
        run_silver(spark, storage, database_prefix)
        refresh_gold(spark, storage, database_prefix)
        return storage.read_published("fact_sales")


def current_storage(spark: SparkSession, storage_root: str) -> Storage:
    return Storage.current(spark, storage_root)


def stored_metrics(spark: SparkSession, storage: Storage) -> DataFrame:
    """Rule counts of the whole input as one logical run: silver counts summed
    over micro-batches (a replay overwrote its own batch), gold counts of the
    latest refresh."""
    parts = []
    for e in ENTITIES:
        df = storage.read_appended("quality", f"metrics_silver_{e}")
        if df is not None:
            parts.append(df)
    for name in GOLD_TABLES:
        df = storage.read_latest_refresh("quality", f"gold_metrics_{name}")
        if df is not None:
            parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("dataset", "rule", "severity").agg(
        F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed"))


def published_tables(spark: SparkSession, database_prefix: str = "") -> DataFrame:
    """The twelve tables as readers find them by schema and name."""
    return described_tables(spark, [(f"{database_prefix}{layer}", name) for layer, names in
                                    (("bronze", ENTITIES), ("silver", ENTITIES), ("gold", GOLD_TABLES)) for name in names])
