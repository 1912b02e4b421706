"""Silver: typed, cleaned, one row per key, under the quality rules.

Order of work: clean and type, deduplicate (first arrival per key wins),
then the rules. Rules see deduplicated rows, so an invalid first copy takes
the key, is dropped, and a later valid copy never replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from storeline.functions import (
    clean_text, lower_clean, parse_decimal, parse_int, parse_iso_date, title_case,
)
from storeline.operators.dedup import ARRIVAL_ORDER, first_arrival, last_arrival
from storeline.operators.expectations import enforce
from storeline.plans.entities import ENTITIES
from storeline.plans.rules import SILVER_RULES

_LINEAGE_OUT = ("ingested_at", "source_file", "source_modified_at")


def _typed_customers() -> list[Column]:
    return [
        F.col("customer_id").cast("bigint").alias("customer_id"),
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        lower_clean("email").alias("email"),
        title_case("city").alias("city"),
        title_case("country").alias("country"),
        parse_iso_date("signup_date").alias("signup_date"),
        clean_text("segment").alias("segment"),
    ]


def _typed_products() -> list[Column]:
    return [
        F.col("product_id").cast("bigint").alias("product_id"),
        clean_text("product_name").alias("product_name"),
        title_case("category").alias("category"),
        title_case("subcategory").alias("subcategory"),
        parse_decimal("unit_price", 18, 2).alias("unit_price"),
        clean_text("supplier").alias("supplier"),
        parse_int("stock").alias("stock"),
    ]


def _typed_orders() -> list[Column]:
    return [
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        parse_iso_date("order_date").alias("order_date"),
        lower_clean("channel").alias("channel"),
        lower_clean("status").alias("status"),
        parse_decimal("order_total", 18, 2).alias("order_total"),
    ]


def _typed_order_lines() -> list[Column]:
    return [
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        parse_int("quantity").alias("quantity"),
        parse_decimal("unit_price", 18, 2).alias("unit_price"),
        parse_decimal("discount", 9, 4).alias("discount"),
    ]


TYPED_COLUMNS = {
    "customers": _typed_customers,
    "products": _typed_products,
    "orders": _typed_orders,
    "order_lines": _typed_order_lines,
}


def typed_rows(bronze: DataFrame, entity: str, *beside: Column) -> DataFrame:
    """Clean and type bronze rows; keeps lineage (source_row for ordering only) and adds columns ``beside`` it."""
    return bronze.select(*TYPED_COLUMNS[entity](), "ingested_at", "source_file",
                         "source_modified_at", "source_row", *beside)


def output_columns(entity: str) -> list[str]:
    return [c for c, _ in ENTITIES[entity].source_columns] + list(_LINEAGE_OUT)


def deduplicated(bronze: DataFrame, entity: str, latest: bool = False) -> DataFrame:
    """Typed rows, first arrival per key (or last, if ``latest``), before the rules.

    Typing is a row-wise function that does not touch the key or the arrival
    order, so the arrival is chosen on the landed text and only the
    surviving rows are typed, after the shuffle, in parallel.
    """
    e = ENTITIES[entity]
    rows = bronze.select(*e.column_names, "ingested_at", *ARRIVAL_ORDER)
    chosen = (last_arrival if latest else first_arrival)(rows, [e.key], ARRIVAL_ORDER)
    return typed_rows(chosen, entity).select(*output_columns(entity))


def silver_rows(bronze: DataFrame, entity: str, observation: Observation | None = None) -> DataFrame:
    """The silver table of an entity computed in one batch from its bronze rows.

    Raises (when the result is computed) if a fail rule is violated.
    """
    return enforce(deduplicated(bronze, entity), SILVER_RULES[entity], observation)
