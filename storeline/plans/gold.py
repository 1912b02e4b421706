"""Gold: the star schema.

Three dimensions keyed by natural keys and one fact at order-line grain.
Silver already holds one row per key, so the dimensions need no further
deduplication, and the fact is unique per line because every join is on a
unique key of its right side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from storeline.functions import date_key, iso_week, net_amount
from storeline.operators.expectations import enforce
from storeline.plans.rules import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "first_name", "last_name", "full_name",
                        "email", "city", "country", "signup_date", "segment"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_name", "category", "subcategory",
                       "list_price", "supplier", "stock"]
DIM_DATE_COLUMNS = ["date_key", "calendar_date", "year", "quarter", "month", "month_name",
                    "day_of_month", "day_of_week", "day_name", "week_of_year"]
FACT_COLUMNS = ["sales_key", "order_item_id", "order_id", "customer_key", "product_key",
                "date_key", "order_date", "channel", "status", "quantity", "unit_price",
                "discount", "net_amount", "order_total"]


def dim_customer_rows(silver_customers: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per customer: key, names, full name ('' when both parts are NULL)."""
    df = silver_customers.select(
        F.col("customer_id").alias("customer_key"),
        "customer_id", "first_name", "last_name",
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        "email", "city", "country", "signup_date", "segment",
    )
    return enforce(df, DIM_CUSTOMER, observation)


def dim_product_rows(silver_products: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per product; list_price is the silver unit price."""
    df = silver_products.select(
        F.col("product_id").alias("product_key"),
        "product_id", "product_name", "category", "subcategory",
        F.col("unit_price").alias("list_price"), "supplier", "stock",
    )
    return enforce(df, DIM_PRODUCT, observation)


def calendar_attributes(dates: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """Calendar columns of a one-column frame of dates (English names, ISO week)."""
    d = F.col(date_col)
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.dayofweek(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        iso_week(d).alias("week_of_year"),
    )


def dim_date_rows(silver_orders: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per distinct non-NULL order date (orders without lines included; gaps stay)."""
    dates = silver_orders.where(F.col("order_date").isNotNull()) \
        .select(F.col("order_date").alias("calendar_date")).distinct()
    return enforce(calendar_attributes(dates), DIM_DATE, observation)


def fact_sales_joined(silver_order_lines: DataFrame, silver_orders: DataFrame,
                      dim_customer: DataFrame, dim_product: DataFrame,
                      dim_date: DataFrame | None = None) -> DataFrame:
    """Lines joined to their order and checked against the three dimensions, before the rules.

    The dimension joins only test membership, so they are semi joins on the
    dimension keys: the dimension side is one key column, which adaptive
    execution broadcasts when its measured size is small (a skewed key such
    as the guest-checkout customer then costs nothing) and otherwise joins
    with a skew-aware sort-merge join. The date dimension is bounded by the
    number of calendar days and is always broadcast. Without ``dim_date`` the
    dates count as those of ``silver_orders``, which every dated order is in, so
    the orders need not be worked out a second time.
    """
    lines = silver_order_lines.select("order_item_id", "order_id", "product_id", "quantity",
                                      "unit_price", "discount")
    orders = silver_orders.select("order_id", "customer_id", "order_date", "channel", "status",
                                  "order_total")
    if dim_date is None:
        orders = orders.where("order_date IS NOT NULL")
    joined = lines.join(orders, "order_id", "inner")
    customers = dim_customer.select(F.col("customer_key").alias("customer_id"))
    products = dim_product.select(F.col("product_key").alias("product_id"))
    joined = joined.join(customers, "customer_id", "left_semi").join(products, "product_id", "left_semi")
    if dim_date is not None:
        dates = dim_date.select(F.col("calendar_date").alias("order_date"))
        joined = joined.join(F.broadcast(dates), "order_date", "left_semi")
    return joined.select(
        F.col("order_item_id").alias("sales_key"),
        "order_item_id", "order_id",
        F.col("customer_id").alias("customer_key"),
        F.col("product_id").alias("product_key"),
        date_key("order_date").alias("date_key"),
        "order_date", "channel", "status", "quantity", "unit_price", "discount",
        net_amount("quantity", "unit_price", "discount").alias("net_amount"),
        "order_total",
    )


def fact_sales_rows(silver_order_lines: DataFrame, silver_orders: DataFrame,
                    dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame | None = None,
                    observation: Observation | None = None) -> DataFrame:
    """The sales fact: one row per surviving order line."""
    joined = fact_sales_joined(silver_order_lines, silver_orders, dim_customer, dim_product, dim_date)
    return enforce(joined, FACT_SALES, observation)
