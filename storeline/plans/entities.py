"""The four landed entities: their source columns, keys and file formats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

LINEAGE = ("source_file", "source_modified_at", "source_row")


@dataclass(frozen=True)
class Entity:
    name: str                 # customers, products, orders, order_lines
    landed_table: str         # the table of landed rows
    key: str                  # primary key
    file_format: str          # csv or json
    source_columns: tuple[tuple[str, str], ...]   # (name, type) in header order

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.source_columns]

    @property
    def header(self) -> str:
        """The expected CSV header line."""
        return ",".join(self.column_names)

    def source_schema(self) -> StructType:
        types = {"bigint": LongType(), "string": StringType()}
        return StructType([StructField(c, types[t], True) for c, t in self.source_columns])

    def landed_schema(self) -> StructType:
        return StructType(self.source_schema().fields + [
            StructField("source_file", StringType(), True),
            StructField("source_modified_at", TimestampType(), True),
            StructField("source_row", IntegerType(), True),
        ])


CUSTOMERS = Entity("customers", "raw_customers", "customer_id", "csv", (
    ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
    ("email", "string"), ("city", "string"), ("country", "string"),
    ("signup_date", "string"), ("segment", "string"),
))
PRODUCTS = Entity("products", "raw_products", "product_id", "csv", (
    ("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
    ("subcategory", "string"), ("unit_price", "string"), ("supplier", "string"),
    ("stock", "string"),
))
ORDERS = Entity("orders", "raw_orders", "order_id", "json", (
    ("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "string"),
    ("channel", "string"), ("status", "string"), ("order_total", "string"),
))
ORDER_LINES = Entity("order_lines", "raw_order_lines", "order_item_id", "json", (
    ("order_item_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
    ("quantity", "string"), ("unit_price", "string"), ("discount", "string"),
))

ENTITIES = {e.name: e for e in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)}
