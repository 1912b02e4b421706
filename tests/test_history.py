"""Changes over time and customer value, on made-up landed rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeline.plans import audits, customers, products
from storeline.plans.entities import ENTITIES
from storeline.plans.model import CorrectedModel, SalesModel
from tests.landed_rows import  landed


@pytest.fixture(scope="module")
def model(spark):
    return SalesModel(landed(spark))


def test_every_line_is_sold_or_explained(model):
    missing = {r.order_item_id: (r.reason, r.lost_amount) for r in audits.missing_sales_lines(model).collect()}
    assert missing == {
        1003: ("fact_rejected", Decimal("-10.00")), 1004: ("order_rejected", Decimal("20.00")),
        1005: ("order_undated", Decimal("20.00")), 1006: ("line_rejected", Decimal("0.00")),
        1007: ("line_rejected", Decimal("0.00")), 1009: ("fact_rejected", Decimal("0.00"))}


def test_rejected_corrections_count_repeated_rows_once(model):
    twice = {name: rows.unionByName(rows) for name, rows in model.landed.items()}
    found = sorted((r.entity, r.key_id, r.kept_file, r.kept_dropped, r.changed_columns) for r in audits.rejected_corrections(twice).collect())
    assert [row[:2] for row in found] == [("customers", 1), ("customers", 3)]
    assert found[1][2:] == ("landing/customers/c1.csv", True, ["first_name", "last_name", "email", "segment"])


def test_the_last_copy_counts_after_corrections(spark):
    names = {r.customer_id: r.last_name for r in CorrectedModel(landed(spark)).silver_customers.collect()}
    assert names == {1: "Changed", 2: None, 3: "Ruiz", 4: "Compras"}


def _uploaded_again(spark, entity, file):
    """The made-up tables with a second version of one file, in which a row has another key (77)."""
    tables, key = landed(spark), ENTITIES[entity].key
    again = tables[entity].where(F.col("source_file") == file).withColumn("source_modified_at", F.lit(dt.datetime(2024, 3, 1)))
    first = F.col(key) == again.agg(F.min(key)).first()[0]
    tables[entity] = tables[entity].unionByName(again.withColumn(key, F.when(first, F.lit(77)).otherwise(F.col(key)).cast("bigint")))
    return tables


def test_expected_sales_from_retention(spark):
    day = dt.date
    sales = spark.createDataFrame(
        [(1, day(2024, 1, 5), Decimal(10)), (1, day(2024, 2, 5), Decimal(30)), (2, day(2024, 1, 9), Decimal(8))],
        "customer_key bigint, order_date date, net_amount decimal(18,2)")
    found = {r.customer_key: r for r in customers.customer_lifetime_value(sales, horizon=2).collect()}
    # Of two customers who bought once and in that month, one bought in the next month; nobody else was seen later.
    assert (found[1].idle_months, found[1].repeat_buyer, found[1].monthly_value, found[1].expected_months) == (0, True, 20, 0)
    assert (found[2].idle_months, found[2].repeat_buyer, found[2].active_months, found[2].expected_sales) == (1, False, 1, 0)
    sales = sales.union(spark.createDataFrame([(3, day(2024, 2, 1), Decimal(6))], sales.schema))
    assert {r.customer_key: r.expected_sales for r in customers.customer_lifetime_value(sales, 2).collect()}[3] == 3


def test_classes_of_equal_and_unequal_products(spark):
    fact = spark.createDataFrame([(k, Decimal(v)) for k, v in ((1, 70), (2, 10), (3, 10), (4, 10), (5, 0))],
                                 "product_key bigint, net_amount decimal(18,2)")
    found = products.product_abc_classes(fact).orderBy("position").collect()
    assert [(r.product_key, r.position, r.abc_class) for r in found] == [
        (1, 1, "A"), (2, 2, "A"), (3, 3, "B"), (4, 4, "B"), (5, 5, "C")]
    assert found[-1].cumulative_share == 1
