"""Landing files keep every value as written; unreadable ones are set aside. All rows are made up."""

from __future__ import annotations

import os

import pytest

from storeline.plans.entities import ENTITIES
from storeline.sources.landing import landed_rows
from storeline.sources.tables import Storage
from storeline.streaming import update
from storeline.streaming.layers import start_bronze, take_in_repaired


def _landed(spark, name, text):
    files = spark.createDataFrame([(text, "one", None)], "value string, source_file string, source_modified_at timestamp")
    return landed_rows(files, ENTITIES[name]).orderBy("source_row").collect()


def test_csv_quotes_line_breaks_and_many_columns(spark):
    extra = [f"extra{i}" for i in range(90)]
    header = ",".join([*extra, "customer_id", "first_name", "last_name", "city"])
    blank = "," * len(extra)
    rows = [f'{blank}1,"a ""b"" c","two\nlines",x\\', f'{blank}2,"ends in \\",,"q,r"']
    found = _landed(spark, "customers", "\r\n".join([header, *rows]) + "\r\n")
    assert [(r.customer_id, r.first_name, r.last_name, r.city) for r in found] == [
        (1, 'a "b" c', "two\nlines", "x\\"), (2, "ends in \\", None, "q,r")]


def test_json_values_keep_their_digits(spark):
    text = """[{"order_id": 1, "order_total": 2933.80, "status": "has 1.50, \\"2.00\\" and: 3.0", "fee": 1e5},
               {"order_id": 123456789012345678, "order_total": "-7.10", "gift": true, "note": null, "fee": 0.10}]"""
    one, two = _landed(spark, "orders", text)
    assert (one.order_id, one.order_total, one.status) == (1, "2933.80", 'has 1.50, "2.00" and: 3.0')
    assert (two.order_id, two.order_total, two.status) == (123456789012345678, "-7.10", None)
    assert [tuple(x) for x in one.extra] == [("fee", "1e5")]
    assert sorted(tuple(x) for x in two.extra) == [("fee", "0.10"), ("gift", "true")]


@pytest.mark.parametrize("value", ["7", "-7", "123456789012345678901234567890", "-0", "1.50", "-1.0", "2E3", "0.10", "true"])
def test_each_json_value_alone_in_a_file_is_kept_as_written(spark, value):
    (row,) = _landed(spark, "orders", f'[{{"order_id": 1, "order_total": {value}, "fee":{value}, "status": "a, 5"}}]')
    assert (row.order_total, row.status, [tuple(x) for x in row.extra]) == (value, "a, 5", [("fee", value)])


@pytest.mark.parametrize(("name", "text", "fault"), [
    ("orders", '[{"order_id": 1}, {"order', "not a JSON array"), ("orders", '{"order_id": 1}', "not a JSON array"),
    ("orders", "[{}, 1]", "array"), ("customers", "a,b\n1,2\n", "customer_id")])
def test_files_that_cannot_be_parsed(spark, name, text, fault):
    found = _landed(spark, name, text)
    assert len(found) == 1 and fault in found[0].reason and found[0].source_row is None


@pytest.mark.parametrize(("name", "text"), [("orders", ""), ("orders", " []"), ("customers", ""), ("customers", "customer_id\n")])
def test_files_without_rows(spark, name, text):
    assert _landed(spark, name, text) == []


def test_a_repaired_file_is_taken_in_once(spark, tmp_path):
    entity, storage = ENTITIES["orders"], Storage.current(spark, str(tmp_path / "store"))
    folder = tmp_path / "landing" / "orders"
    folder.mkdir(parents=True)
    (folder / "whole.json").write_text('[{"order_id": 1, "new": 5.0}]')
    (folder / "cut.json").write_text('[{"order_id": 2}, {"ord')  # damaged on purpose

    def update():
        take_in_repaired(spark, storage, str(tmp_path), entity)
        start_bronze(spark, storage, str(tmp_path), entity).awaitTermination()
        return sorted(r.order_id for r in storage.read_appended("bronze", "orders").collect())

    assert update() == update() == [1]
    assert [r.source_file for r in storage.read_appended("unreadable", "orders").collect()] == [os.path.join("landing", "orders", "cut.json")]
    (folder / "cut.json").write_text('[{"order_id": 2}, {"order_id": 3}]')
    assert update() == update() == [1, 2, 3]
    assert [(r.column_name, r.value) for r in storage.read_appended("bronze_extra", "orders").collect()] == [("new", "5.0")]


@pytest.mark.parametrize("last", ["", ', {"order_id": 9, "new": [1.50]}', ', {"order_id": "9"}', ', {"order_id": 9, "status": "at: 10"}'])
def test_rows_are_the_same_whatever_else_their_file_holds(spark, last):
    rows = r"""[{"order_id": 1, "customer_id": -1, "order_total": "1.50", "status": "a \"b\""}, {"status": null, "order_id": 2}, {}"""
    found = _landed(spark, "orders", rows + last + "]")
    assert [(r.order_id, r.customer_id, r.order_total, r.status, r.extra, r.source_row) for r in found[:3]] == [
        (1, -1, "1.50", 'a "b"', [], 1), (2, None, None, None, [], 2), (None, None, None, None, [], 3)]
    assert [r.order_id for r in found[3:]] == [9] * bool(last)


def test_many_small_files_are_listed_in_few_tasks(spark, tmp_path, monkeypatch):
    folder, started = tmp_path / "landing" / "orders", []
    folder.mkdir(parents=True)
    for n in range(80):
        (folder / f"{n}.json").write_text(f'[{{"order_id": {n}}}]')
    monkeypatch.setattr(update, "start_bronze", lambda *args: started.append(start_bronze(*args)) or started[-1])
    storage = Storage.current(spark, str(tmp_path / "store"))
    update.run_bronze(spark, storage, str(tmp_path), entities=["orders"])
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(started[0].runId)) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 64
    assert storage.read_appended("bronze", "orders").count() == 80
