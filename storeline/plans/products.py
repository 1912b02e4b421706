"""Product and order analytics over the sales fact: ABC classes, baskets,
running totals, moving averages, price deviation, suppliers, ticket
quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeline.functions import ratio
from storeline.operators.heavy_hitters import heavy_hitters
from storeline.plans.reports import SALES, _one_row_join


def _zero_sales():
    return F.lit(0).cast(SALES)


def product_abc_classes(fact: DataFrame, a: float = 0.80, b: float = 0.95) -> DataFrame:
    """ABC class of every sold product by cumulative share of sales.

    The class compares the share of the products *before* this one with the
    thresholds, exactly in decimals: 'A' below a, 'B' below b, else 'C'.
    Products are ordered within bands of similar sales, in parallel; a band's
    running sum starts from the total of the bands above it.
    """
    per = fact.groupBy("product_key").agg(F.sum("net_amount").alias("sales")) \
        .withColumn("_band", F.floor(F.log2(F.col("sales").cast("double") + 1) * 16))
    above = Window.orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # Sales of 28 digits make at most about 1,500 bands.
    bands = per.groupBy("_band").agg(F.sum("sales").alias("_sales"), F.count(F.lit(1)).alias("_products")).select(
        "_band", F.sum("_sales").over(Window.partitionBy()).alias("_total"),
        F.coalesce(F.sum("_sales").over(above), _zero_sales()).alias("_sales_above"),
        F.coalesce(F.sum("_products").over(above), F.lit(0)).alias("_products_above"))
    w = Window.partitionBy("_band").orderBy(F.col("sales").desc(), F.col("product_key").asc())
    ranked = per.join(F.broadcast(bands), "_band").select(
        "product_key", "sales", "_total",
        (F.col("_products_above") + F.row_number().over(w)).cast("int").alias("position"),
        (F.col("_sales_above") + F.sum("sales").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .alias("_cum"))
    before = F.col("_cum") - F.col("sales")
    dec = DecimalType(38, 6)
    cls = F.when(before < F.col("_total").cast(dec) * F.lit(str(a)).cast(dec), "A") \
        .when(before < F.col("_total").cast(dec) * F.lit(str(b)).cast(dec), "B").otherwise("C")
    return ranked.select("product_key", "position", F.col("sales").cast(SALES).alias("sales"),
                         ratio("_cum", "_total").alias("cumulative_share"), cls.alias("abc_class"))


def basket_pairs(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products bought in the same orders, with support, confidence and lift.

    Products in fewer than ``min_orders`` baskets cannot be in a qualifying
    pair and are removed before the self-join. The self-join is on order_id,
    so its size is the sum over orders of (distinct products)^2 / 2.
    """
    baskets = fact.select("order_id", "product_key").distinct()
    n_orders = fact.agg(F.countDistinct("order_id").alias("_n"))
    item_orders = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("n_x"))
    frequent = item_orders.where(F.col("n_x") >= min_orders)
    kept = baskets.join(frequent.select("product_key"), "product_key", "left_semi")
    left = kept.select("order_id", F.col("product_key").alias("product_a"))
    right = kept.select("order_id", F.col("product_key").alias("product_b"))
    pairs = left.join(right, "order_id").where(F.col("product_a") < F.col("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")) \
        .where(F.col("orders_together") >= min_orders)
    na = frequent.select(F.col("product_key").alias("product_a"), F.col("n_x").alias("n_a"))
    nb = frequent.select(F.col("product_key").alias("product_b"), F.col("n_x").alias("n_b"))
    rows = _one_row_join(pairs.join(na, "product_a").join(nb, "product_b"), n_orders)
    t = F.col("orders_together").cast("double")
    return rows.select(
        "product_a", "product_b", "orders_together",
        (t / F.col("_n").cast("double")).alias("support"),
        (t / F.col("n_a").cast("double")).alias("confidence_a_to_b"),
        (t / F.col("n_b").cast("double")).alias("confidence_b_to_a"),
        (t * F.col("_n").cast("double") / (F.col("n_a").cast("double") * F.col("n_b").cast("double")))
        .alias("lift"))


def product_affinity_by_segment(fact: DataFrame, dim_customer: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products bought together in a segment, with their lift there and over all segments.

    A product in fewer than ``min_orders`` baskets of all segments is in no
    qualifying pair and leaves before pairs are formed. Every order has one
    customer and so one segment: counts over all segments are sums.
    """
    baskets = fact.select("order_id", "customer_key", "product_key").distinct() \
        .join(dim_customer.select("customer_key", "segment"), "customer_key").drop("customer_key")
    orders = baskets.groupBy("segment").agg(F.countDistinct("order_id").alias("n")) \
        .withColumn("n_all", F.sum("n").over(Window.partitionBy()))
    items = baskets.groupBy("segment", "product_key").agg(F.count(F.lit(1)).alias("with")) \
        .withColumn("with_all", F.sum("with").over(Window.partitionBy("product_key"))) \
        .where(F.col("with_all") >= min_orders)
    kept = baskets.join(items.select("segment", "product_key"), ["segment", "product_key"], "left_semi")
    pairs = kept.withColumnRenamed("product_key", "product_a") \
        .join(kept.select("order_id", F.col("product_key").alias("product_b")), "order_id") \
        .where("product_a < product_b") \
        .groupBy("segment", "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")) \
        .withColumn("together_all", F.sum("orders_together").over(Window.partitionBy("product_a", "product_b"))) \
        .where(F.col("orders_together") >= min_orders)
    for side in ("a", "b"):
        pairs = pairs.join(items.select("segment", F.col("product_key").alias(f"product_{side}"),
                                        F.col("with").cast("double").alias(f"with_{side}"),
                                        F.col("with_all").cast("double").alias(f"with_{side}_all")),
                           ["segment", f"product_{side}"])
    lift = lambda together, n, with_a, with_b: F.col(together).cast("double") * F.col(n) / (F.col(with_a) * F.col(with_b))
    return pairs.join(orders, "segment").select(
        "segment", "product_a", "product_b", "orders_together",
        lift("orders_together", "n", "with_a", "with_b").alias("segment_lift"),
        lift("together_all", "n_all", "with_a_all", "with_b_all").alias("overall_lift")) \
        .withColumn("lift_ratio", F.col("segment_lift") / F.col("overall_lift"))


def product_running_total(fact: DataFrame) -> DataFrame:
    """Daily sales per product and the running total to date.

    The window partitions the per-(product, day) aggregate by product, so a
    partition holds at most one row per calendar day, whatever the product's
    share of the lines.
    """
    daily = fact.groupBy("product_key", "order_date").agg(
        F.sum("net_amount").alias("daily_sales"), F.sum("quantity").cast("bigint").alias("daily_units"))
    w = Window.partitionBy("product_key").orderBy("order_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("product_key", "order_date", "daily_sales", "daily_units",
                        F.sum("daily_sales").over(w).cast(SALES).alias("cumulative_sales"),
                        F.sum("daily_units").over(w).cast("bigint").alias("cumulative_units"))


def daily_moving_average(fact: DataFrame) -> DataFrame:
    """Daily sales on a gap-free calendar with a seven-day moving average."""
    daily = fact.groupBy(F.col("order_date").alias("calendar_date")).agg(
        F.sum("net_amount").alias("sales"), F.countDistinct("order_id").alias("orders"))
    span = fact.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    rows = calendar.join(daily, "calendar_date", "left").select(
        "calendar_date",
        F.coalesce(F.col("sales"), _zero_sales()).alias("sales"),
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"))
    # One row per calendar day: the ordered window runs over a bounded frame.
    w = Window.orderBy("calendar_date").rowsBetween(-6, 0)
    return rows.withColumn("ma7", F.avg(F.col("sales").cast("double")).over(w))


def price_deviation(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """How far line prices stray from each product's list price.

    Lines are counted by product and price before the join, so a best-selling
    product brings one row per price to it.
    """
    prices = fact.groupBy("product_key", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    rows = prices.join(dim_product.select("product_key", "list_price"), "product_key") \
        .withColumn("_ratio", ratio("unit_price", "list_price"))
    lines_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return rows.groupBy("product_key").agg(
        F.first("list_price").alias("list_price"),
        F.sum("n").alias("lines"),
        lines_where(F.col("unit_price") < F.col("list_price")).alias("below_list_lines"),
        lines_where(F.col("unit_price") > F.col("list_price")).alias("above_list_lines"),
        F.try_divide(F.sum(F.col("_ratio") * F.col("n")), lines_where(F.col("_ratio").isNotNull()))
        .alias("avg_price_ratio"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"))


def supplier_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Catalogue size, products sold, sales, units and orders per supplier."""
    per_product = fact.groupBy("product_key").agg(
        F.sum("net_amount").alias("sales"), F.sum("quantity").cast("bigint").alias("units"))
    catalogue = dim_product.select("product_key", "supplier") \
        .join(per_product, "product_key", "left") \
        .groupBy("supplier").agg(
            F.count(F.lit(1)).alias("products"),
            F.count_if(F.col("sales").isNotNull()).alias("products_sold"),
            F.sum("sales").cast(SALES).alias("sales"),
            F.sum("units").cast("bigint").alias("units"))
    orders = fact.select("product_key", "order_id") \
        .join(dim_product.select("product_key", "supplier"), "product_key") \
        .groupBy("supplier").agg(F.countDistinct("order_id").alias("orders"))
    return catalogue.join(orders, catalogue["supplier"].eqNullSafe(orders["supplier"]), "left") \
        .select(catalogue["supplier"], "products", "products_sold",
                F.coalesce(catalogue["sales"], _zero_sales()).alias("sales"),
                F.coalesce(catalogue["units"], F.lit(0).cast("bigint")).alias("units"),
                F.coalesce(orders["orders"], F.lit(0).cast("bigint")).alias("orders"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_ticket_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 order value per channel.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and task; its rank error is at most N / accuracy (here 0.01% of the
    channel's orders).
    """
    tickets = fact.groupBy("order_id").agg(F.first("channel").alias("channel"),
                                          F.sum("net_amount").alias("ticket"))
    g = tickets.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("ticket").cast("double"), list(QUANTILES), accuracy).alias("_q"))
    return g.select("channel", F.posexplode("_q").alias("_i", "ticket_estimate"), "orders") \
        .select("channel",
                F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("_i") + 1).alias("p"),
                "orders", "ticket_estimate")


def approx_top_products(fact: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """Products with the most units sold, from bounded-memory Misra-Gries summaries.

    With ``capacity`` counters, each estimate is within total_units / (capacity + 1)
    below the true units (0.05% for the default).
    """
    hh = heavy_hitters(fact, "product_key", "quantity", k, capacity)
    return hh.select(F.col("item").alias("product_key"), F.col("estimate").alias("units_estimate"))
