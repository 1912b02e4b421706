"""The warehouse on made-up landed rows: dedup order, rule semantics, joins
that lose rows, calendar, money and report edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeline.plans import reports
from storeline.plans.model import SalesModel
from tests.landed_rows import landed


@pytest.fixture(scope="module")
def model(spark):
    return SalesModel(landed(spark))


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_silver_customers_clean_dedup_and_rules(model):
    rows = _by(model.silver_customers, "customer_id")
    # customer 3's invalid first copy ('premium') takes the key and is dropped
    assert sorted(rows) == [1, 2, 4]
    ana = rows[1]
    assert (ana.first_name, ana.last_name, ana.email, ana.city) == \
        ("Ana", "O'neil", "ana@example.com", "Rio De Janeiro")
    assert rows[2].signup_date is None and rows[2].segment == "Premium"


def test_silver_products_and_orders(model):
    products = _by(model.silver_products, "product_id")
    assert sorted(products) == [10, 11, 13]           # '12,50' is NULL and dropped
    assert products[13].stock is None                  # '12.0' is not an integer
    orders = _by(model.silver_orders, "order_id")
    assert sorted(orders) == [100, 101, 103, 104, 105]  # 'en proceso' dropped
    assert orders[100].status == "completado" and orders[100].channel == "web"
    assert orders[104].order_total is None


def test_fact_rows_and_amounts(model):
    fact = _by(model.fact_sales, "sales_key")
    # 1002: discount 1 gives 0.00; 1003 (1.5), 1006 (qty 0), 1009 (price 0) are dropped;
    # 1004's order was dropped, 1005's order has no date, 1007 has no product:
    # all absent without a rule firing; cancelled order 101 stays.
    assert sorted(fact) == [1000, 1001, 1002, 1008]
    assert fact[1000].net_amount == Decimal("0.43") and fact[1001].net_amount == Decimal("0.43")
    assert fact[1002].net_amount == Decimal("0.00") and fact[1002].status == "cancelado"
    assert fact[1000].date_key == 20241229


def test_silver_keeps_bad_discount_with_a_warning(model):
    lines = _by(model.silver_order_lines, "order_item_id")
    assert lines[1003].discount == Decimal("1.5000")
    assert 1006 not in lines and 1007 not in lines


def test_dim_date_holds_order_dates_only(model):
    dates = _by(model.dim_date, "calendar_date")
    assert set(dates) == {dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2024, 6, 1),
                          dt.date(2024, 6, 2)}
    d = dates[dt.date(2024, 12, 30)]
    assert (d.year, d.week_of_year, d.day_of_week, d.day_name, d.month_name) == \
        (2024, 1, 2, "Monday", "December")


def test_reconciliation_counts_header_once(model):
    rec = _by(reports.report_reconciliation(model.fact_sales), "order_id")
    assert rec[100].order_total == Decimal("0.86") and rec[100].lines_total == Decimal("0.86")
    assert rec[100].reconciled is True and rec[100].lines == 2


def test_inventory_ratios(model):
    inv = _by(reports.report_inventory(model.fact_sales, model.dim_product), "product_key")
    assert inv[11].stock == 0 and inv[11].turnover is None
    assert inv[13].stock is None and inv[13].days_of_cover is None
    assert inv[10].units == 2 and inv[10].days_of_cover == pytest.approx(5 * 212 / 2)


def test_full_name_skips_null_parts(spark):
    from storeline.plans.gold import dim_customer_rows
    df = spark.createDataFrame([(1, "Ana", None, "Retail"), (2, None, None, "Retail")],
                               "customer_id bigint, first_name string, last_name string, segment string")
    for c in ("email", "city", "country"):
        df = df.withColumn(c, df.first_name)
    df = df.withColumn("signup_date", F.lit(None).cast("date"))
    names = {r.customer_key: r.full_name for r in dim_customer_rows(df).collect()}
    assert names == {1: "Ana", 2: ""}


def test_sales_reports_add_up(model):
    fact = model.fact_sales
    total = reports.report_kpis(fact).first().sales
    for df in (reports.report_by_channel(fact), reports.report_by_status(fact),
               reports.report_by_category(fact, model.dim_product),
               reports.report_by_segment(fact, model.dim_customer),
               reports.report_by_country(fact, model.dim_customer),
               reports.report_by_city(fact, model.dim_customer),
               reports.report_daily_trend(fact, model.dim_date)):
        assert sum(r.sales for r in df.collect()) == total
