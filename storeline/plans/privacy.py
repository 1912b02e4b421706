"""Which customers' personal data is due for erasure, and rows without it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.operators.joins import broadcast_if_small

PERSONAL_COLUMNS = ("first_name", "last_name", "email")


def inactive_customers(customers: DataFrame, silver_orders: DataFrame, keep_days: int = 730) -> DataFrame:
    """Ids of customers without activity for more than ``keep_days`` before the latest order date.

    Activity is the last order, or the sign-up of a customer without dated
    orders. Customers with neither date are kept, and so is everyone while no
    order has a date.
    """
    last_orders = silver_orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order"))
    latest = silver_orders.agg(F.max("order_date")).first()[0]
    last_active = F.coalesce("last_order", "signup_date")
    return customers.select("customer_id", "signup_date").join(last_orders, "customer_id", "left") \
        .where(F.datediff(F.lit(latest).cast("date"), last_active) > keep_days).select("customer_id")


def without_personal_data(rows: DataFrame, erased: DataFrame | None) -> DataFrame:
    """``rows`` with NULL for the personal data of ``erased`` customers.

    Fields that no schema knows (``extra``) may name a person too and go as well.
    """
    if erased is None:
        return rows
    ids = broadcast_if_small(erased.select("customer_id").distinct()).withColumn("_erased", F.lit(True))
    hidden = [c for c in (*PERSONAL_COLUMNS, "extra") if c in rows.columns]
    return rows.join(ids, "customer_id", "left") \
        .withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)) for c in hidden}).select(*rows.columns)
