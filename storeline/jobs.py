"""Batch jobs: every question the warehouse answers, as a function of
``(spark, data_dir)``.

``data_dir`` is a folder of landed tables (see ``storeline.sources.landed``).
Each job builds the bronze, silver and gold plans over those tables and
returns its answer as a lazy DataFrame; nothing runs until it is consumed.
The streaming update in ``storeline.streaming`` produces the same tables
incrementally from landing folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.plans import audits, bronze, customers, history, products, recommendations, reports
from storeline.plans.entities import ENTITIES
from storeline.plans.model import CorrectedModel, RefreshedModel, SalesModel
from storeline.session import checkpointed, new_run_dir
from storeline.sources.landed import read_landing_files
from storeline.sources.tables import Storage
from storeline.streaming.dashboard import dashboard_totals, publish_dashboard
from storeline.streaming.update import GOLD_TABLES


def _model(spark: SparkSession, data_dir: str) -> SalesModel:
    return SalesModel.from_landed_tables(spark, data_dir)


# silver and gold tables -------------------------------------------------------
def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).silver_customers


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).silver_products


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).silver_orders


def silver_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).silver_order_lines


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).dim_product


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).dim_date


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).fact_sales


# dashboard reports: over all sales, or only those whose order has one of ``statuses`` ----
def _sales(model: SalesModel, statuses: Sequence[str] | None) -> DataFrame:
    fact = model.fact_sales
    return fact if statuses is None else fact.where(F.col("status").isin(list(statuses)))


def report_kpis(spark: SparkSession, data_dir: str,
                statuses: Sequence[str] | None = None) -> DataFrame:
    return reports.report_kpis(_sales(_model(spark, data_dir), statuses))


def report_daily_trend(spark: SparkSession, data_dir: str,
                       statuses: Sequence[str] | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.report_daily_trend(_sales(m, statuses), m.dim_date)


def report_by_category(spark: SparkSession, data_dir: str,
                       statuses: Sequence[str] | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.report_by_category(_sales(m, statuses), m.dim_product)


def report_by_channel(spark: SparkSession, data_dir: str,
                      statuses: Sequence[str] | None = None) -> DataFrame:
    return reports.report_by_channel(_sales(_model(spark, data_dir), statuses))


def report_by_segment(spark: SparkSession, data_dir: str,
                      statuses: Sequence[str] | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.report_by_segment(_sales(m, statuses), m.dim_customer)


def report_by_country(spark: SparkSession, data_dir: str,
                      statuses: Sequence[str] | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.report_by_country(_sales(m, statuses), m.dim_customer)


def report_top_customers(spark: SparkSession, data_dir: str, n: int = 10,
                         statuses: Sequence[str] | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.report_top_customers(_sales(m, statuses), m.dim_customer, n)


def report_by_city(spark: SparkSession, data_dir: str,
                   statuses: Sequence[str] | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.report_by_city(_sales(m, statuses), m.dim_customer)


def report_product_ranking(spark: SparkSession, data_dir: str, n: int = 20,
                           statuses: Sequence[str] | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.report_product_ranking(_sales(m, statuses), m.dim_product, n)


def report_subcategory_ranking(spark: SparkSession, data_dir: str,
                               statuses: Sequence[str] | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.report_subcategory_ranking(_sales(m, statuses), m.dim_product)


def report_inventory(spark: SparkSession, data_dir: str,
                     statuses: Sequence[str] | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.report_inventory(_sales(m, statuses), m.dim_product)


def report_by_status(spark: SparkSession, data_dir: str,
                     statuses: Sequence[str] | None = None) -> DataFrame:
    return reports.report_by_status(_sales(_model(spark, data_dir), statuses))


def report_discount_impact(spark: SparkSession, data_dir: str,
                           statuses: Sequence[str] | None = None) -> DataFrame:
    return reports.report_discount_impact(_sales(_model(spark, data_dir), statuses))


def report_reconciliation(spark: SparkSession, data_dir: str,
                          statuses: Sequence[str] | None = None) -> DataFrame:
    return reports.report_reconciliation(_sales(_model(spark, data_dir), statuses))


def report_star_coverage(spark: SparkSession, data_dir: str,
                         statuses: Sequence[str] | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.report_star_coverage(_sales(m, statuses), m.dim_customer, m.dim_product, m.dim_date)


def dashboard_by_statuses(spark: SparkSession, data_dir: str,
                          statuses: Sequence[str] | None = ("completado",)) -> DataFrame:
    """Publish the fifteen dashboard datasets for orders with these statuses; rows and sales of each."""
    model, storage = _model(spark, data_dir), Storage.current(spark, new_run_dir(spark, "dashboard"))
    for name, (properties, comment) in GOLD_TABLES.items():
        storage.publish(getattr(model, name), name, properties, comment)
    return dashboard_totals(publish_dashboard(storage, statuses))


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_monthly_trend(_model(spark, data_dir).fact_sales)


def report_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_weekly_trend(_model(spark, data_dir).fact_sales)


def report_channel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_channel_by_month(_model(spark, data_dir).fact_sales)


def report_country_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.report_country_category_rollup(m.fact_sales, m.dim_customer, m.dim_product)


def reconciliation_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reconciliation_by_month(_model(spark, data_dir).fact_sales)


def status_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_by_channel(_model(spark, data_dir).fact_sales)


def day_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.day_of_week_profile(m.fact_sales, m.dim_date)


def discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.discount_by_category(m.fact_sales, m.dim_product)


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_size_distribution(_model(spark, data_dir).fact_sales)


# customer analytics --------------------------------------------------------------
def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm(_model(spark, data_dir).fact_sales)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(_model(spark, data_dir).fact_sales)


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_vs_returning_customers(_model(spark, data_dir).fact_sales)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return customers.repeat_purchase_rate(m.fact_sales, m.dim_customer)


def top_customers_per_country(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    m = _model(spark, data_dir)
    return customers.top_customers_per_country(m.fact_sales, m.dim_customer, n)


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return customers.inactive_customers(m.fact_sales, m.dim_customer, m.silver_orders)


def category_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return customers.category_share_by_segment(m.fact_sales, m.dim_customer, m.dim_product)


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.approx_distinct_customers_by_month(_model(spark, data_dir).fact_sales)


# product analytics ----------------------------------------------------------------
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_abc_classes(_model(spark, data_dir).fact_sales)


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    return products.basket_pairs(_model(spark, data_dir).fact_sales, min_orders)


def product_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_running_total(_model(spark, data_dir).fact_sales)


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.daily_moving_average(_model(spark, data_dir).fact_sales)


def price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return products.price_deviation(m.fact_sales, m.dim_product)


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return products.supplier_performance(m.fact_sales, m.dim_product)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_ticket_quantiles(_model(spark, data_dir).fact_sales)


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return products.approx_top_products(_model(spark, data_dir).fact_sales, k)


# audits ---------------------------------------------------------------------------
def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_row_counts(_model(spark, data_dir).landed)


def _bronze_all(m: SalesModel) -> dict[str, DataFrame]:
    return {name: m.bronze(name) for name in ENTITIES}


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_duplicate_keys(_bronze_all(_model(spark, data_dir)))


def audit_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return audits.audit_orphan_keys(m.silver_customers, m.silver_products, m.silver_orders,
                                    m.silver_order_lines)


def audit_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return audits.audit_late_arrivals(m.silver_order_lines, m.silver_orders)


def audit_late_orders(spark: SparkSession, data_dir: str, max_lag_days: int = 3) -> DataFrame:
    return audits.audit_late_orders(_model(spark, data_dir).silver_orders, max_lag_days)


def audit_overwritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return audits.audit_overwritten_files(read_landing_files(spark, data_dir), m.landed)


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unparseable_values(_bronze_all(_model(spark, data_dir)))


def expect_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.expect_metrics(_model(spark, data_dir))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.quarantine_rejected_rows(_model(spark, data_dir))


def rejected_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return audits.rejected_corrections({name: bronze.first_versions(m.landed[name]) for name in ENTITIES})


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return audits.orders_without_lines(m.silver_orders, m.silver_order_lines)


def missing_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.missing_sales_lines(_model(spark, data_dir))


# changes over time ----------------------------------------------------------------
def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact with every re-sent record in its last form."""
    return CorrectedModel.from_landed_tables(spark, data_dir).fact_sales


def full_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = _model(spark, data_dir).landed
    landed = {**landed, "order_lines": history.lines_open_to_refresh(landed)}
    return history.fact_differences(SalesModel(landed).fact_sales, RefreshedModel(landed).fact_sales)


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_versions(_model(spark, data_dir).bronze("customers"))


def list_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return history.list_price_at_sale(m.fact_sales, m.bronze("products"))


def daily_sales_restatement(spark: SparkSession, data_dir: str, close_days: int = 3) -> DataFrame:
    return history.daily_sales_restatement(_model(spark, data_dir), close_days)


# customer value -------------------------------------------------------------------
def customer_lifetime_value(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    return customers.customer_lifetime_value(_model(spark, data_dir).fact_sales, horizon)


def product_affinity_by_segment(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    m = _model(spark, data_dir)
    return products.product_affinity_by_segment(m.fact_sales, m.dim_customer, min_orders)


def product_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    sales = _model(spark, data_dir).fact_sales.select("customer_key", "order_id", "product_key")
    return recommendations.product_recommendations(checkpointed(sales), n)


# schemas ------------------------------------------------------------------------
def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    from storeline.sources.schema import infer_types as _infer
    return _infer(_model(spark, data_dir).landed)


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from storeline.sources.schema import schema_drift
    return schema_drift(read_landing_files(spark, data_dir))


# learning -------------------------------------------------------------------------
def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from storeline.plans import learning
    return learning.customer_clusters(_model(spark, data_dir).fact_sales)


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from storeline.plans import learning
    m = _model(spark, data_dir)
    return learning.segment_classifier(m.sales_of_all_customers, m.all_customers, m.dim_product)


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from storeline.plans import learning
    return learning.daily_sales_forecast(_model(spark, data_dir).fact_sales)
