"""The incremental update over landing files equals the batch result.

Landing files are written by the test from the made-up rows in
``tests/landed_rows.py``; one customer file has its name columns swapped in
the header, as drifted files do.
"""

from __future__ import annotations

import csv
import json
import os

import pytest

from storeline.plans.entities import ENTITIES
from storeline.plans.model import SalesModel
from storeline.sources.tables import Storage
from storeline.streaming.update import incremental_update
from tests.landed_rows import T3, landed


def _write(root: str, entity: str, rows: list[tuple], swap_names: bool = False) -> None:
    """Write one entity's made-up rows as landing files, one per source file."""
    e = ENTITIES[entity]
    names = e.column_names
    files: dict[str, list] = {}
    for r in rows:
        files.setdefault(r[-3], []).append(r)
    for name, frows in files.items():
        frows = sorted({r[-1]: r for r in frows}.values(), key=lambda r: r[-1])
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        order = list(names)
        if swap_names and name.endswith("c2.csv"):
            order[1], order[2] = order[2], order[1]
        with open(path, "w", encoding="utf-8", newline="") as f:
            if e.file_format == "csv":
                w = csv.writer(f, lineterminator="\n")
                w.writerow(order)
                for r in frows:
                    values = dict(zip(names, r))
                    w.writerow(["" if values[c] is None else values[c] for c in order])
            else:
                json.dump([dict(zip(names, r[:len(names)])) for r in frows], f, indent=1)
        stamp = int(frows[0][-2].replace(tzinfo=__import__("datetime").timezone.utc).timestamp())
        os.utime(path, (stamp, stamp))


def _land(root, when):
    from tests import landed_rows as lr
    data = {"customers": lr.CUSTOMERS, "products": lr.PRODUCTS, "orders": lr.ORDERS,
            "order_lines": lr.LINES}
    for entity, rows in data.items():
        chosen = [r for r in rows if when(r[-2])]
        if chosen:
            _write(root, entity, chosen, swap_names=(entity == "customers"))


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def updated(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream")
    landing, store = str(base / "in"), str(base / "store")
    _land(landing, lambda t: t < T3)
    first = incremental_update(spark, landing, store, database_prefix="stream_test_").collect()
    _land(landing, lambda t: t >= T3)
    second = incremental_update(spark, landing, store, database_prefix="stream_test_").collect()
    return landing, store, first, second


def test_line_joins_once_its_order_arrives(updated):
    _, _, first, second = updated
    assert 1008 not in {r.sales_key for r in first}
    assert 1008 in {r.sales_key for r in second}


def test_streaming_tables_equal_batch(spark, updated):
    _, store, _, second = updated
    batch = SalesModel(landed(spark))
    assert sorted(tuple(r) for r in second) == _rows(batch.fact_sales)
    storage = Storage.current(spark, store)
    for entity in ENTITIES:
        streamed = storage.read_appended("silver", entity)
        expected = batch.silver(entity)
        assert _rows(streamed, ("ingested_at",)) == _rows(expected.select(*streamed.columns),
                                                           ("ingested_at",)), entity


def test_reordered_csv_header_binds_by_name(spark, updated):
    _, store, _, _ = updated
    bronze = Storage.current(spark, store).read_appended("bronze", "customers")
    row = bronze.where("customer_id = 1 AND source_file LIKE '%c2.csv'").first()
    assert (row.first_name, row.last_name) == ("ana", "changed")


def test_reupload_is_ignored_and_idle_update_changes_nothing(spark, updated):
    landing, store, _, second = updated
    storage = Storage.current(spark, store)
    before = storage.read_appended("bronze", "customers").count()
    path = os.path.join(landing, "landing", "customers", "c1.csv")
    with open(path, "a", encoding="utf-8") as f:
        f.write("9,new,row,n@example.com,lima,peru,2023-01-01,Retail\n")
    os.utime(path, None)
    third = incremental_update(spark, landing, store).collect()
    assert storage.read_appended("bronze", "customers").count() == before
    assert sorted(tuple(r) for r in third) == sorted(tuple(r) for r in second)


def test_tables_are_registered_with_properties(spark, updated):
    _, store, _, second = updated
    assert spark.table("stream_test_gold.fact_sales").count() == len(second)
    silver = Storage.current(spark, store).read_appended("silver", "orders")
    assert spark.table("stream_test_silver.orders").count() == silver.count()
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES stream_test_bronze.customers").collect()}
    assert props["quality"] == "bronze" and props["source_format"] == "csv"


def test_rule_counts_and_rejected_lines_are_kept_per_refresh(spark, updated):
    _, store, _, _ = updated
    storage = Storage.current(spark, store)
    kept = spark.read.parquet(storage.table("quality", "gold_metrics_fact_sales"))
    assert kept.select("refresh").distinct().count() >= 2
    price = storage.read_latest_refresh("quality", "gold_metrics_fact_sales").where("rule = 'precio_fact_positivo'").first()
    assert price.failed == 1
    rejected = storage.read_latest_refresh("quarantine", "fact_sales")
    assert {r.row_key: r.failed_rules for r in rejected.collect()} == {
        1003: ["descuento_fact_en_rango", "monto_total_no_negativo"], 1009: ["precio_fact_positivo"]}


def test_full_refresh_reads_files_as_they_stand(spark, updated):
    """Runs after the re-upload above, whose added row now counts, in the named tables too."""
    landing, store, _, _ = updated
    old = Storage.current(spark, store)
    incremental_update(spark, landing, store, full_refresh=True, database_prefix="stream_test_")
    new = Storage.current(spark, store)
    assert new.generation != old.generation
    assert old.read_appended("silver", "customers").where("customer_id = 9").isEmpty()
    assert new.read_appended("silver", "customers").where("customer_id = 9").count() == 1
    assert _rows(spark.table("stream_test_silver.customers").drop("batch")) == _rows(new.read_appended("silver", "customers"))


def test_an_unreadable_key_registry_stops_the_update(spark, updated):
    landing, store, _, _ = updated
    storage = Storage.current(spark, store)
    before = storage.read_appended("silver", "customers").count()
    registry = storage.table("state", "customers_keys") + "/batch=0000000000"
    for name in os.listdir(registry):
        if name.endswith(".parquet"):
            # Deliberately broken content, made up for this test.
            with open(os.path.join(registry, name), "wb") as f:
                f.write(b"not a parquet file")
            os.path.exists(crc := os.path.join(registry, f".{name}.crc")) and os.remove(crc)
    with open(os.path.join(landing, "landing", "customers", "c9.csv"), "w", encoding="utf-8") as f:
        f.write(ENTITIES["customers"].header + "\n1,ana,again,ana@example.com,lima,peru,2023-01-01,Retail\n")
    with pytest.raises(Exception, match="customers_keys|Parquet|parquet"):
        incremental_update(spark, landing, store)
    assert storage.read_appended("silver", "customers").count() == before
