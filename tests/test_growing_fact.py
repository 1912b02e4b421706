"""The stored sales fact gains the lines that new rows complete, and equals the batch result after every update.

The silver rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storeline.plans import gold
from storeline.plans.entities import ENTITIES
from storeline.sources.tables import Storage
from storeline.streaming import update
from storeline.streaming.update import refresh_gold, stored_metrics

SCHEMAS = {
    "customers": "customer_id bigint, first_name string, last_name string, email string, city string, country string, "
                 "signup_date date, segment string",
    "products": "product_id bigint, product_name string, category string, subcategory string, unit_price decimal(18,2), "
                "supplier string, stock int",
    "orders": "order_id bigint, customer_id bigint, order_date date, channel string, status string, order_total decimal(18,2)",
    "order_lines": "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(18,2), "
                   "discount decimal(9,4)",
}
DAY = dt.date(2024, 5, 1)


def customer(key):
    return key, "a", "b", "a@example.com", "lima", "peru", DAY, "Retail"


def product(key):
    return key, "lamp", "home", "light", Decimal(5), "acme", 3


def order(key, customer_id, day=DAY):
    return key, customer_id, day, "web", "completado", Decimal(10)


def line(key, order_id, product_id, quantity=1):
    return key, order_id, product_id, quantity, Decimal(5), Decimal(0)


# Every step completes lines in another way; two lines break a rule.
STEPS = [
    {"customers": [customer(1)], "products": [product(1)], "orders": [order(1, 1), order(2, 2), order(4, 1, None)],
     "order_lines": [line(10, 1, 1), line(11, 2, 1), line(12, 1, 2), line(13, 3, 1), line(14, 3, 2, 0), line(15, 4, 1), line(16, None, 1)]},
    {"order_lines": [line(20, 1, 1), line(21, 1, 1, -1)]},
    {"orders": [order(3, 2)]},
    {"customers": [customer(2)]},
    {"products": [product(2)], "orders": [order(5, 9)], "order_lines": [line(22, 2, 2)]},
    {"customers": [customer(3)]},
]


def _add(spark, storage, number):
    for name, schema in SCHEMAS.items():
        storage.write_batch(spark.createDataFrame(STEPS[number].get(name, []), schema), "silver", name, number)


def _expected(storage):
    silver = {name: storage.read_appended("silver", name) for name in ENTITIES}
    return sorted(map(tuple, gold.fact_sales_rows(
        silver["order_lines"], silver["orders"], gold.dim_customer_rows(silver["customers"]),
        gold.dim_product_rows(silver["products"])).collect()))


def _failed(spark, storage):
    return {r.rule: (r.passed, r.failed) for r in stored_metrics(spark, storage).where("dataset = 'fact_sales'").collect()}


def _files(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_each_update_adds_only_the_completed_lines(spark, tmp_path):
    storage = Storage.current(spark, str(tmp_path))
    fact, before, sizes = tmp_path / storage.generation / "gold" / "fact_sales", {}, []
    for number in range(len(STEPS)):
        _add(spark, storage, number)
        refresh_gold(spark, storage)
        assert sorted(map(tuple, storage.read_published("fact_sales").collect())) == _expected(storage), number
        after = _files(fact)
        assert before.items() <= after.items()
        before = after
        sizes.append(storage.read_published("fact_sales").count())
    assert sizes == [1, 2, 2, 4, 6, 6] and len(list(fact.iterdir())) == 1
    assert _failed(spark, storage)["cantidad_fact_positiva"] == (6, 2)
    assert sorted(r.row_key for r in storage.read_latest_refresh("quarantine", "fact_sales").collect()) == [14, 21]


def test_an_update_cut_short_is_replaced(spark, tmp_path, monkeypatch):
    storage = Storage.current(spark, str(tmp_path))
    _add(spark, storage, 0)
    refresh_gold(spark, storage)
    _add(spark, storage, 1)
    log = Storage._log_publication
    with monkeypatch.context() as patch, pytest.raises(Exception, match="cut short"):
        def stop(self, name, *rest):
            if name == "fact_sales":
                raise RuntimeError("cut short")
            log(self, name, *rest)
        patch.setattr(Storage, "_log_publication", stop)
        refresh_gold(spark, storage)
    assert storage.read_published("fact_sales").count() == 1
    _add(spark, storage, 2)
    refresh_gold(spark, storage)
    assert sorted(map(tuple, storage.read_published("fact_sales").collect())) == _expected(storage)
    assert _failed(spark, storage)["cantidad_fact_positiva"] == (2, 1)


def test_many_parts_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(update, "MAX_FACT_PARTS", 2)
    storage = Storage.current(spark, str(tmp_path))
    parts = []
    for number in range(3):
        _add(spark, storage, number)
        refresh_gold(spark, storage, "growing_test_")
        parts.append(storage.publication_notes("fact_sales")["parts"])
        assert spark.table("growing_test_gold.fact_sales").count() == len(_expected(storage))
    assert parts == ["1", "2", "1"]
