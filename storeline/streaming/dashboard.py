"""The scheduled dashboard job: one incremental update, then the fifteen
dashboard datasets recomputed from the published gold tables and published
as snapshots of their own."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.plans import reports
from storeline.sources.tables import Storage
from storeline.streaming.update import incremental_update

DASHBOARD_DATASETS = (
    "report_kpis", "report_daily_trend", "report_by_category", "report_by_channel",
    "report_by_segment", "report_by_country", "report_top_customers", "report_by_city",
    "report_product_ranking", "report_subcategory_ranking", "report_inventory", "report_by_status",
    "report_discount_impact", "report_reconciliation", "report_star_coverage",
)


def dashboard_datasets(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                       dim_date: DataFrame) -> dict[str, DataFrame]:
    """The fifteen dashboard datasets over one set of gold tables."""
    r = reports
    return {
        "report_kpis": r.report_kpis(fact),
        "report_daily_trend": r.report_daily_trend(fact, dim_date),
        "report_by_category": r.report_by_category(fact, dim_product),
        "report_by_channel": r.report_by_channel(fact),
        "report_by_segment": r.report_by_segment(fact, dim_customer),
        "report_by_country": r.report_by_country(fact, dim_customer),
        "report_top_customers": r.report_top_customers(fact, dim_customer),
        "report_by_city": r.report_by_city(fact, dim_customer),
        "report_product_ranking": r.report_product_ranking(fact, dim_product),
        "report_subcategory_ranking": r.report_subcategory_ranking(fact, dim_product),
        "report_inventory": r.report_inventory(fact, dim_product),
        "report_by_status": r.report_by_status(fact),
        "report_discount_impact": r.report_discount_impact(fact),
        "report_reconciliation": r.report_reconciliation(fact),
        "report_star_coverage": r.report_star_coverage(fact, dim_customer, dim_product, dim_date),
    }


def publish_dashboard(storage: Storage, statuses: Sequence[str] | None = None, database: str | None = None) -> dict[str, DataFrame]:
    """Publish the fifteen datasets over the published gold tables and return them as published.

    ``statuses`` limits them to sales whose order has one of these; None means all.
    """
    gold = {n: storage.read_published(n) for n in ("fact_sales", "dim_customer", "dim_product", "dim_date")}
    fact = gold["fact_sales"] if statuses is None else gold["fact_sales"].where(F.col("status").isin(list(statuses)))
    datasets = dashboard_datasets(fact, gold["dim_customer"], gold["dim_product"], gold["dim_date"])
    for name, df in datasets.items():
        storage.publish(df, name, {"quality": "gold", "model_role": "report"}, f"Dashboard dataset {name}", database)
    return {name: storage.read_published(name) for name in datasets}


def dashboard_totals(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset: its rows and its total sales (NULL where it has none)."""
    columns = {"report_discount_impact": "net", "report_reconciliation": "lines_total", "report_star_coverage": None}
    parts = []
    for name, df in datasets.items():
        sales = columns.get(name, "sales")
        parts.append(df.agg(F.count("*").alias("row_count"), (F.sum(sales) if sales else F.lit(None)).cast("decimal(38,2)").alias("sales"))
                     .select(F.lit(name).alias("dataset"), "row_count", "sales"))
    return reduce(DataFrame.unionByName, parts)


def dashboard_refresh(spark: SparkSession, landing_root: str, storage_root: str,
                      full_refresh: bool = False, database_prefix: str | None = None,
                      statuses: Sequence[str] | None = None) -> DataFrame:
    """Run the update, publish the fifteen datasets, and return one row per
    dataset: its name, published snapshot and row count."""
    incremental_update(spark, landing_root, storage_root, full_refresh,
                       database_prefix=database_prefix)
    storage = Storage.current(spark, storage_root)
    publish_dashboard(storage, statuses, f"{database_prefix}gold" if database_prefix is not None else None)
    log = spark.read.parquet(f"{storage.base}/gold/_published")
    latest = F.row_number().over(Window.partitionBy("table_name").orderBy(F.col("published_at").desc()))
    return log.where(F.col("table_name").isin(*DASHBOARD_DATASETS)) \
        .withColumn("_n", latest).where("_n = 1") \
        .select(F.col("table_name").alias("dataset"), "snapshot", "rows", "published_at")
