"""Ingestion and model audits: row counts per file version, repeated keys,
orphans, late data, overwritten files, unparseable values, quality metrics,
quarantined rows and ignored corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions import net_amount, parse_decimal, parse_int, parse_iso_date, utc_date
from storeline.operators.audit import orphan_keys
from storeline.operators.dedup import ARRIVAL_ORDER, first_arrival
from storeline.operators.expectations import rejected_rows, rule_metrics
from storeline.plans import silver
from storeline.plans.entities import ENTITIES
from storeline.plans.rules import (
    DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES, SILVER_RULES,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_row_counts(landed: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct file rows and repeats per (entity, file version); whether
    the version is a re-upload that ingestion skips."""
    per_version = _union([
        df.groupBy("source_file", "source_modified_at").agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("source_row").alias("file_rows"))
        .withColumn("entity", F.lit(name))
        for name, df in landed.items()])
    # One row per file version: the window per path is over versions, not rows.
    earliest = F.min("source_modified_at").over(Window.partitionBy("entity", "source_file"))
    return per_version.select(
        "entity", "source_file", "source_modified_at", "rows", "file_rows",
        (F.col("rows") - F.col("file_rows")).alias("repeats"),
        (F.col("source_modified_at") > earliest).alias("ignored"))


def audit_duplicate_keys(bronze: dict[str, DataFrame]) -> DataFrame:
    """Keys in more than one bronze row: copies, distinct value versions,
    first and last file in arrival order (all NULL keys form one group)."""
    parts = []
    for name, df in bronze.items():
        e = ENTITIES[name]
        values = F.struct(*[F.col(c) for c in e.column_names if c != e.key])
        arrival = [F.col(c) for c in ARRIVAL_ORDER]
        g = df.groupBy(F.col(e.key).alias("key_id")).agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(values).alias("versions"),
            F.min(F.struct(*arrival)).alias("_first"),
            F.max(F.struct(*arrival)).alias("_last"))
        parts.append(g.where("copies > 1").select(
            F.lit(name).alias("entity"), "key_id", "copies", "versions",
            F.col("_first.source_file").alias("first_file"),
            F.col("_last.source_file").alias("last_file")))
    return _union(parts)


def audit_orphan_keys(silver_customers: DataFrame, silver_products: DataFrame,
                      silver_orders: DataFrame, silver_order_lines: DataFrame) -> DataFrame:
    """Silver rows whose non-NULL foreign key has no parent row."""
    def rel(name: str, child: DataFrame, child_key: str, fk: str, parent: DataFrame, pk: str):
        return orphan_keys(child.select(child_key, fk), parent, fk, pk).select(
            F.lit(name).alias("relationship"), F.col(child_key).alias("child_key"),
            F.col(fk).alias("parent_key"))
    return _union([
        rel("order_lines_to_orders", silver_order_lines, "order_item_id", "order_id",
            silver_orders, "order_id"),
        rel("order_lines_to_products", silver_order_lines, "order_item_id", "product_id",
            silver_products, "product_id"),
        rel("orders_to_customers", silver_orders, "order_id", "customer_id",
            silver_customers, "customer_id"),
    ])


def audit_late_arrivals(silver_order_lines: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Lines whose file landed before their order's file, with the lag."""
    lines = silver_order_lines.select("order_item_id", "order_id",
                                      F.col("source_modified_at").alias("line_arrived_at"))
    orders = silver_orders.select("order_id", F.col("source_modified_at").alias("order_arrived_at"),
                                  "order_date")
    lag = F.floor((F.unix_micros("order_arrived_at") - F.unix_micros("line_arrived_at")) / 1_000_000)
    return lines.join(orders, "order_id").where(F.col("line_arrived_at") < F.col("order_arrived_at")) \
        .select("order_item_id", "order_id", "line_arrived_at", "order_arrived_at",
                lag.cast("bigint").alias("lag_seconds"), "order_date")


def audit_late_orders(silver_orders: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Orders that landed more than ``max_lag_days`` after their order date."""
    return silver_orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", F.col("source_modified_at").alias("arrived_at"),
        F.datediff(utc_date("source_modified_at"), F.col("order_date")).cast("int").alias("lag_days"),
        "status", "source_file").where(F.col("lag_days") > max_lag_days)


def audit_overwritten_files(landing_files: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Paths landed more than once, and how many row positions changed between
    the first and the last version."""
    versions = landing_files.groupBy("path", "entity").agg(
        F.countDistinct("modified_at").alias("versions"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at")).where("versions > 1")
    changed = []
    for name, df in landed.items():
        cols = ENTITIES[name].column_names
        rows = df.select(F.col("source_file").alias("path"), "source_modified_at", "source_row", *cols) \
            .distinct()
        targets = versions.where(F.col("entity") == name).select(
            "path", "first_modified_at", "last_modified_at")
        first = rows.join(targets, (rows["path"] == targets["path"]) &
                          (rows["source_modified_at"] == targets["first_modified_at"]), "left_semi")
        last = rows.join(targets, (rows["path"] == targets["path"]) &
                         (rows["source_modified_at"] == targets["last_modified_at"]), "left_semi")
        a = first.select("path", "source_row", F.struct(*cols).alias("_a"))
        b = last.select("path", "source_row", F.struct(*cols).alias("_b"))
        diff = a.join(b, ["path", "source_row"], "full_outer") \
            .where(~F.col("_a").eqNullSafe(F.col("_b")) | F.col("_a").isNull() | F.col("_b").isNull())
        changed.append(diff.groupBy("path").agg(F.count(F.lit(1)).alias("changed_rows")))
    counts = _union(changed)
    return versions.join(counts, "path", "left").select(
        "path", "entity", "versions", "first_modified_at", "last_modified_at",
        F.coalesce("changed_rows", F.lit(0).cast("bigint")).alias("changed_rows"))


# The eight typed source columns and the typing rule each one follows.
TYPED_SOURCE_COLUMNS = (
    ("customers", "signup_date", lambda c: parse_iso_date(c)),
    ("products", "unit_price", lambda c: parse_decimal(c, 18, 2)),
    ("products", "stock", lambda c: parse_int(c)),
    ("orders", "order_date", lambda c: parse_iso_date(c)),
    ("orders", "order_total", lambda c: parse_decimal(c, 18, 2)),
    ("order_lines", "quantity", lambda c: parse_int(c)),
    ("order_lines", "unit_price", lambda c: parse_decimal(c, 18, 2)),
    ("order_lines", "discount", lambda c: parse_decimal(c, 9, 4)),
)


def unparseable_values(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per typed column: non-NULL values, values whose typed result is NULL,
    and distinct failing texts."""
    parts = []
    for name in ENTITIES:
        specs = [(c, fn) for e, c, fn in TYPED_SOURCE_COLUMNS if e == name]
        aggs: list[Column] = []
        for c, fn in specs:
            bad = F.col(c).isNotNull() & fn(F.col(c)).isNull()
            aggs += [F.count(c).alias(f"nn_{c}"), F.count_if(bad).alias(f"bad_{c}"),
                     F.countDistinct(F.when(bad, F.col(c))).alias(f"badd_{c}")]
        g = bronze[name].agg(*aggs)
        stack = ", ".join(f"'{c}', `nn_{c}`, `bad_{c}`, `badd_{c}`" for c, _ in specs)
        parts.append(g.selectExpr(
            f"stack({len(specs)}, {stack}) as (column_name, non_null, failed, failed_distinct)")
            .select(F.lit(name).alias("entity"), "column_name",
                    F.col("non_null").cast("bigint"), F.col("failed").cast("bigint"),
                    F.col("failed_distinct").cast("bigint")))
    return _union(parts)


def expect_metrics(model) -> DataFrame:
    """Passed and failed counts of all 26 rules, each over its dataset's rows
    after dedup (after the joins for the fact) and before any drop."""
    parts = [rule_metrics(model.deduplicated(name), SILVER_RULES[name]) for name in ENTITIES]
    dim_c = model.silver_customers.select(
        F.col("customer_id").alias("customer_key"), "segment")
    dim_p = model.silver_products.select(
        F.col("product_id").alias("product_key"), F.col("unit_price").alias("list_price"))
    from storeline.plans.gold import calendar_attributes
    dates = model.silver_orders.where(F.col("order_date").isNotNull()) \
        .select(F.col("order_date").alias("calendar_date")).distinct()
    parts += [rule_metrics(dim_c, DIM_CUSTOMER), rule_metrics(dim_p, DIM_PRODUCT),
              rule_metrics(calendar_attributes(dates), DIM_DATE),
              rule_metrics(model.fact_joined, FACT_SALES)]
    return _union(parts)


def quarantine_rejected_rows(model) -> DataFrame:
    """Every row a drop rule removes, with the drop rules it fails."""
    keys = {"customers": "customer_id", "products": "product_id", "orders": "order_id",
            "order_lines": "order_item_id"}
    parts = [rejected_rows(model.deduplicated(n), SILVER_RULES[n], keys[n]) for n in ENTITIES]
    fact = model.fact_joined
    parts.append(rejected_rows(fact, FACT_SALES, "sales_key", lineage=("_none_file", "_none_time"))
                 .withColumnRenamed("_none_file", "source_file")
                 .withColumnRenamed("_none_time", "source_modified_at"))
    return _union(parts)


def rejected_corrections(bronze: dict[str, DataFrame]) -> DataFrame:
    """Later bronze copies of a key whose values differ from the kept first
    copy, with the differing columns and whether the kept copy was dropped.

    Rows may still hold repeats: they are removed from the few copies that are found."""
    parts = []
    for name, df in bronze.items():
        e = ENTITIES[name]
        cols = e.column_names
        value_cols = [c for c in cols if c != e.key]
        rows = df.where(F.col(e.key).isNotNull())
        kept = first_arrival(rows.select(*cols, *ARRIVAL_ORDER), [e.key])
        # The rules judge the typed values; the landed ones go along, so that the kept copies are chosen only once.
        landed = [F.col(c).alias(f"_k_{c}") for c in value_cols]
        typed = silver.typed_rows(kept.withColumn("ingested_at", F.lit(None).cast("timestamp")), name, *landed)
        kept_info = typed.select(
            e.key, (~SILVER_RULES[name].drop_ok()).alias("kept_dropped"), F.col("source_file").alias("kept_file"),
            F.col("source_row").alias("_kept_row"), F.col("source_modified_at").alias("_kept_at"),
            *[f"_k_{c}" for c in value_cols])
        later = rows.select(*cols, *ARRIVAL_ORDER).join(kept_info, e.key)
        not_kept = ~((F.col("source_file") == F.col("kept_file")) &
                     (F.col("source_row") == F.col("_kept_row")) &
                     (F.col("source_modified_at") == F.col("_kept_at")))
        changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_k_{c}")), F.lit(c))
                                     for c in value_cols]), lambda x: x.isNotNull())
        parts.append(later.where(not_kept).select(
            F.lit(name).alias("entity"), F.col(e.key).alias("key_id"), "source_file",
            "source_row", "source_modified_at", "kept_file", changed.alias("changed_columns"),
            "kept_dropped").where(F.size("changed_columns") > 0).distinct())
    return _union(parts)


def orders_without_lines(silver_orders: DataFrame, silver_order_lines: DataFrame) -> DataFrame:
    """Silver orders with no silver line (they never reach the fact)."""
    lines = silver_order_lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return silver_orders.join(lines, "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "channel", "status", "order_total")


def missing_sales_lines(model) -> DataFrame:
    """Order lines that landed but are not in the sales fact, with the first reason that holds.

    The first arrival of each line counts. ``lost_amount`` is NULL where a
    value it needs is missing.
    """
    def checked(name: str, *columns: str) -> DataFrame:
        return model.deduplicated(name).select(*columns, SILVER_RULES[name].drop_ok().alias(f"_{name}_ok"))

    lines = checked("order_lines", "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount") \
        .withColumn("net_amount", net_amount("quantity", "unit_price", "discount"))
    rows = lines.join(checked("orders", "order_id", "customer_id", "order_date"), "order_id", "left") \
        .join(checked("customers", "customer_id"), "customer_id", "left") \
        .join(checked("products", "product_id"), "product_id", "left")
    reason = F.when(~F.col("_order_lines_ok") | F.col("order_item_id").isNull(), "line_rejected") \
        .when(F.col("_orders_ok").isNull(), "order_missing").when(~F.col("_orders_ok"), "order_rejected") \
        .when(F.col("order_date").isNull(), "order_undated") \
        .when(F.col("_customers_ok").isNull(), "customer_missing").when(~F.col("_customers_ok"), "customer_rejected") \
        .when(F.col("_products_ok").isNull(), "product_missing").when(~F.col("_products_ok"), "product_rejected") \
        .when(~FACT_SALES.drop_ok(), "fact_rejected")
    return rows.select("order_item_id", "order_id", "product_id", reason.alias("reason"),
                       F.col("net_amount").alias("lost_amount")).where("reason IS NOT NULL")
