"""Customer analytics over the sales fact: RFM, cohorts, new versus
returning buyers, repeat purchases, per-country leaders, inactive customers.

Each analysis first reduces the fact to one row per customer (or per
customer and month). Those reductions are partial aggregates, so a customer
carrying a large share of all lines, such as a guest-checkout account, is
combined map-side in every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions import month_start, ratio
from storeline.operators.ranking import top_n_per_group
from storeline.plans.reports import SALES, _one_row_join, per_customer


def _zero_sales():
    return F.lit(0).cast(SALES)


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per buying customer."""
    per = fact.groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("net_amount").alias("monetary"),
        F.sum("quantity").cast("bigint").alias("units"))
    latest = fact.agg(F.max("order_date").alias("_latest"))
    return _one_row_join(per, latest).select(
        "customer_key", "first_order_date", "last_order_date",
        F.datediff("_latest", "last_order_date").cast("int").alias("recency_days"),
        "frequency", "monetary", "units")


def _customer_months(fact: DataFrame) -> DataFrame:
    """One row per (customer, month with fact rows), with that month's sales."""
    return fact.groupBy("customer_key", month_start("order_date").alias("month")) \
        .agg(F.sum("net_amount").alias("sales"))


def _first_month(customer_months: DataFrame) -> DataFrame:
    return customer_months.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month."""
    cm = _customer_months(fact)
    cohorts = _first_month(cm)
    active = cm.join(cohorts, "customer_key").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customer_key")
    counts = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"))


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per month, first-time and returning buying customers and their sales."""
    cm = _customer_months(fact)
    tagged = cm.join(_first_month(cm), "customer_key") \
        .withColumn("is_new", F.col("month") == F.col("cohort_month"))
    g = tagged.groupBy(F.year("month").cast("int").alias("year"),
                       F.month("month").cast("int").alias("month")).agg(
        F.count_if("is_new").alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
        F.sum(F.when(F.col("is_new"), F.col("sales"))).alias("new_sales"),
        F.sum(F.when(~F.col("is_new"), F.col("sales"))).alias("returning_sales"))
    return g.select("year", "month", "new_customers", "returning_customers",
                    F.coalesce(F.col("new_sales").cast(SALES), _zero_sales()).alias("new_sales"),
                    F.coalesce(F.col("returning_sales").cast(SALES), _zero_sales()).alias("returning_sales"))


def repeat_purchase_rate(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Share of buying customers with two or more orders, by segment."""
    per = fact.groupBy("customer_key").agg(F.countDistinct("order_id").alias("orders"))
    g = per.join(dim_customer.select("customer_key", "segment"), "customer_key") \
        .groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                F.count_if(F.col("orders") >= 2).alias("repeat_customers"))
    return g.select("segment", "customers", "repeat_customers",
                    ratio("repeat_customers", "customers").alias("repeat_rate"))


def top_customers_per_country(fact: DataFrame, dim_customer: DataFrame, n: int = 3) -> DataFrame:
    """The best ``n`` customers of each country by sales (ties by key)."""
    per = per_customer(fact).join(dim_customer.select("customer_key", "country", "full_name"),
                                  "customer_key")
    best = top_n_per_group(per, ["country"], n, [F.col("sales").desc(), F.col("customer_key").asc()])
    return best.select("country", "rank", "customer_key", "full_name", "sales", "orders")


def inactive_customers(fact: DataFrame, dim_customer: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Dimension customers with no sale, and whether they have any order at all."""
    buyers = fact.select("customer_key").distinct()
    idle = dim_customer.join(buyers, "customer_key", "left_anti")
    ordering = silver_orders.where(F.col("customer_id").isNotNull()) \
        .select(F.col("customer_id").alias("customer_key")).distinct() \
        .withColumn("has_orders", F.lit(True))
    return idle.join(ordering, "customer_key", "left").select(
        "customer_key", "full_name", "email", "segment", "signup_date",
        F.coalesce("has_orders", F.lit(False)).alias("has_orders"))


def category_share_by_segment(fact: DataFrame, dim_customer: DataFrame,
                              dim_product: DataFrame) -> DataFrame:
    """How each segment's sales split across product categories."""
    reduced = fact.groupBy("customer_key", "product_key").agg(
        F.sum("net_amount").alias("sales"), F.sum("quantity").cast("bigint").alias("units"))
    rows = reduced.join(dim_customer.select("customer_key", "segment"), "customer_key") \
        .join(dim_product.select("product_key", "category"), "product_key")
    g = rows.groupBy("segment", "category").agg(
        F.sum("sales").cast(SALES).alias("sales"), F.sum("units").cast("bigint").alias("units"))
    w = Window.partitionBy("segment")
    return g.select("segment", "category", "sales", "units",
                    ratio(F.col("sales"), F.sum("sales").over(w)).alias("share_in_segment"))


def approx_distinct_customers_by_month(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month.

    The sketch is merged map-side, so memory per task is fixed whatever the
    number of customers; 1% relative standard error keeps the estimate well
    within 5% of the exact count.
    """
    return fact.groupBy(F.year("order_date").cast("int").alias("year"),
                        F.month("order_date").cast("int").alias("month")).agg(
        F.approx_count_distinct("customer_key", relative_error).cast("double")
        .alias("customers_estimate"))




def customer_lifetime_value(fact: DataFrame, horizon: int = 12) -> DataFrame:
    """Expected sales per customer over the next ``horizon`` months.

    A customer's state in a month is how long ago they last bought and whether
    they had bought in more than one month. The share of customers once in the
    same state who bought h months later is the chance of a sale in h months.
    Customers with the same buying months are counted once, with their number.
    """
    month = F.year("order_date") * 12 + F.month("order_date")
    buyers = fact.groupBy("customer_key").agg(
        F.array_sort(F.collect_set(month)).alias("months"), F.sum("net_amount").alias("sales"))
    latest = fact.agg(F.max(month).alias("latest"))
    histories = _one_row_join(buyers.groupBy("months").agg(F.count(F.lit(1)).alias("customers")), latest)
    moments = histories.select("months", "customers", "latest",
                               F.explode(F.sequence(F.element_at("months", 1), "latest")).alias("at"))
    so_far = F.filter("months", lambda m: m <= F.col("at"))
    moments = moments.withColumns({"idle_months": F.col("at") - F.array_max(so_far), "repeat_buyer": F.size(so_far) > 1})
    ahead = range(1, horizon + 1)
    counted = lambda condition: F.sum(F.when(condition, F.col("customers")))
    states = moments.groupBy("idle_months", "repeat_buyer").agg(
        *[counted(F.col("at") + h <= F.col("latest")).alias(f"seen_{h}") for h in ahead],
        *[counted(F.array_contains("months", F.col("at") + h)).alias(f"bought_{h}") for h in ahead])
    chances = [F.coalesce(ratio(f"bought_{h}", f"seen_{h}"), F.lit(0.0)) for h in ahead]
    # Two states for each number of idle months at most.
    states = F.broadcast(states.select("idle_months", "repeat_buyer", sum(chances, F.lit(0.0)).alias("expected_months")))
    return _one_row_join(buyers, latest).select(
        "customer_key", (F.col("latest") - F.array_max("months")).alias("idle_months"),
        (F.size("months") > 1).alias("repeat_buyer"), F.size("months").cast("bigint").alias("active_months"),
        ratio("sales", F.size("months")).alias("monthly_value")) \
        .join(states, ["idle_months", "repeat_buyer"]) \
        .select("customer_key", "idle_months", "repeat_buyer", "active_months", "monthly_value", "expected_months",
                (F.col("monthly_value") * F.col("expected_months")).alias("expected_sales"))
