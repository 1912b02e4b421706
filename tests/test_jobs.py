"""Arguments and plans of the batch jobs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from storeline import jobs


def test_reports_can_be_limited_to_statuses(spark, data_root):
    folder = f"{data_root}/sf0.001"
    by_status = {r.status: r for r in jobs.report_by_status(spark, folder).collect()}
    status = min(by_status)
    kpis = jobs.report_kpis(spark, folder, statuses=[status]).first()
    assert (kpis.sales, kpis.orders) == (by_status[status].sales, by_status[status].orders)
    assert jobs.report_by_channel(spark, folder, statuses=[]).count() == 0


def test_the_fact_reads_no_columns_that_only_warn_rules_need(spark, data_root):
    plan = jobs.fact_sales(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scanned = " ".join(re.findall(r"FileScan parquet \[([^]]*)\]", plan))
    assert "product_id" in scanned
    assert "email" not in scanned and "stock" not in scanned


def test_dashboard_of_one_status(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {row.dataset: row for row in jobs.dashboard_by_statuses(spark, folder).collect()}
    fact = jobs.fact_sales(spark, folder)
    sold = fact.where("status = 'completado'").agg(F.sum("net_amount")).first()[0]
    assert len(found) == 15 and found["report_star_coverage"].sales is None
    partial = {"report_top_customers", "report_product_ranking", "report_star_coverage"}
    assert {row.sales for name, row in found.items() if name not in partial} == {sold}
    assert sold < fact.agg(F.sum("net_amount")).first()[0]
