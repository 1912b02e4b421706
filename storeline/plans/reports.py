"""Dashboard reports over the star schema.

Measures: ``sales = sum(net_amount)``, ``orders = count(distinct order_id)``,
``units = sum(quantity)``, ``avg_ticket = sales / orders`` (a double, NULL
when there are no orders). Every status counts, cancelled included.

Plan shape: where a report groups by an attribute of a dimension that is a
function of a fact column (customer attributes depend only on customer_key,
product attributes on product_key), the fact is first reduced by that key
and only the reduced rows are joined. The reduction is a partial aggregate,
so a key that carries a large share of the fact (the guest-checkout
customer, the best-selling product) is combined map-side and never gathers
in one task; the join then moves one row per key instead of one per line.
Distinct order counts are only summed across keys when each order belongs
to exactly one key (an order has one customer, one date, one channel).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeline.functions import gross_amount, iso_week, iso_year, ratio, week_start
from storeline.operators.ranking import dense_rank_skip, top_n

SALES = DecimalType(28, 2)


def _sales() -> Column:
    return F.sum("net_amount").alias("sales")


def _orders() -> Column:
    return F.countDistinct("order_id").alias("orders")


def _units() -> Column:
    return F.sum("quantity").cast("bigint").alias("units")


def _avg_ticket() -> Column:
    return ratio("sales", "orders").alias("avg_ticket")


def _share(col: str, partition: list[str] | None = None) -> Column:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return ratio(F.col(col), F.sum(col).over(w))


def per_customer(fact: DataFrame) -> DataFrame:
    """Sales, distinct orders and units per customer_key (partial aggregate)."""
    return fact.groupBy("customer_key").agg(_sales(), _orders(), _units())


def per_product(fact: DataFrame) -> DataFrame:
    """Sales, units and distinct orders per product_key (partial aggregate)."""
    return fact.groupBy("product_key").agg(_sales(), _units(), _orders())


def _one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast of a single row)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


# ---------------------------------------------------------------------------
def report_kpis(fact: DataFrame) -> DataFrame:
    """One row: sales, orders, units, avg_ticket, customers, products."""
    agg = fact.agg(_sales(), _orders(), _units(),
                   F.countDistinct("customer_key").alias("customers"),
                   F.countDistinct("product_key").alias("products"))
    return agg.select("sales", "orders", "units", _avg_ticket(), "customers", "products")


def report_daily_trend(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per date_key with sales. An order has one date, so the
    per-date reduction happens before the (bounded) calendar join."""
    daily = fact.groupBy("date_key").agg(_sales(), _orders(), _units())
    dates = F.broadcast(dim_date.select("date_key", "calendar_date"))
    return daily.join(dates, "date_key", "left") \
        .select("date_key", "calendar_date", "sales", "orders", "units", _avg_ticket())


def report_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales by product category with share of total sales. An order with
    lines in two categories counts in both."""
    cats = dim_product.select("product_key", "category")
    grouped = fact.join(cats, "product_key").groupBy("category").agg(_sales(), _orders(), _units())
    return grouped.select("category", "sales", "orders", "units", _avg_ticket(),
                          _share("sales").alias("sales_share"))


def report_by_channel(fact: DataFrame) -> DataFrame:
    """Sales by channel with share of total sales."""
    grouped = fact.groupBy("channel").agg(_sales(), _orders(), _units())
    return grouped.select("channel", "sales", "orders", "units", _avg_ticket(),
                          _share("sales").alias("sales_share"))


def _customer_attribute_report(fact: DataFrame, dim_customer: DataFrame,
                               attrs: list[str]) -> DataFrame:
    reduced = per_customer(fact)
    dims = dim_customer.select("customer_key", *attrs)
    return reduced.join(dims, "customer_key").groupBy(*attrs).agg(
        F.sum("sales").cast(SALES).alias("sales"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("customers"),
    )


def report_by_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    g = _customer_attribute_report(fact, dim_customer, ["segment"])
    return g.select("segment", "sales", "orders", "units", _avg_ticket(), "customers")


def report_by_country(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    g = _customer_attribute_report(fact, dim_customer, ["country"])
    return g.select("country", "sales", "orders", "units", _avg_ticket(), "customers")


def report_by_city(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    g = _customer_attribute_report(fact, dim_customer, ["country", "city"])
    return g.select("country", "city", "sales", "orders", "units", "customers",
                    ratio("sales", "customers").alias("sales_per_customer"))


def report_top_customers(fact: DataFrame, dim_customer: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customers by sales (ties by key), with name, segment and country."""
    best = top_n(per_customer(fact), n, [F.col("sales").desc(), F.col("customer_key").asc()])
    names = dim_customer.select("customer_key", "full_name", "segment", "country")
    # ``best`` holds at most n rows, a proven bound, so it is the broadcast side.
    return names.join(F.broadcast(best), "customer_key") \
        .select("rank", "customer_key", "full_name", "segment", "country", "sales", "orders", "units")


def report_product_ranking(fact: DataFrame, dim_product: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products by sales (ties by key); products are told apart by key."""
    best = top_n(per_product(fact), n, [F.col("sales").desc(), F.col("product_key").asc()])
    names = dim_product.select("product_key", "product_name", "category", "subcategory")
    return names.join(F.broadcast(best), "product_key") \
        .select("rank", "product_key", "product_name", "category", "subcategory",
                "sales", "units", "orders")


def report_subcategory_ranking(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales and units per (category, subcategory), ranked overall and within the category."""
    reduced = fact.groupBy("product_key").agg(_sales(), _units())
    pairs = reduced.join(dim_product.select("product_key", "category", "subcategory"), "product_key") \
        .groupBy("category", "subcategory").agg(F.sum("sales").cast(SALES).alias("sales"),
                                               F.sum("units").cast("bigint").alias("units"))
    return pairs.select(
        "category", "subcategory", "sales", "units",
        dense_rank_skip([F.col("sales").desc()]).alias("rank_overall"),
        dense_rank_skip([F.col("sales").desc()], ["category"]).alias("rank_in_category"),
    )


def report_inventory(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product (sold or not): sales, units, stock, turnover and days of cover."""
    reduced = fact.groupBy("product_key").agg(_sales(), _units())
    span = fact.agg((F.datediff(F.max("order_date"), F.min("order_date")) + 1).alias("days"))
    rows = dim_product.select("product_key", "product_name", "category", "subcategory", "stock") \
        .join(reduced, "product_key", "left")
    rows = _one_row_join(rows, span)
    units = F.coalesce(F.col("units"), F.lit(0).cast("bigint"))
    return rows.select(
        "product_key", "product_name", "category", "subcategory", "stock",
        F.coalesce(F.col("sales"), F.lit(0).cast(SALES)).alias("sales"),
        units.alias("units"),
        ratio(units, F.col("stock")).alias("turnover"),
        ratio(F.col("stock").cast("double") * F.col("days").cast("double"), units).alias("days_of_cover"),
    )


def report_by_status(fact: DataFrame) -> DataFrame:
    """Sales and orders by status; an order has one status, so order shares add up to 1."""
    grouped = fact.groupBy("status").agg(_sales(), _orders(), _units())
    return grouped.select("status", "sales", "orders", "units", _avg_ticket(),
                          _share("orders").alias("order_share"))


def report_discount_impact(fact: DataFrame) -> DataFrame:
    """Lines, units, gross, net and discount amount per discount rate (exact decimals)."""
    grouped = fact.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"), _units(),
        F.sum(gross_amount("quantity", "unit_price")).cast(DecimalType(38, 2)).alias("gross"),
        F.sum("net_amount").alias("net"))
    return grouped.select("discount", "lines", "units", "gross", "net",
                          (F.col("gross") - F.col("net")).cast(DecimalType(38, 2)).alias("discount_amount"))


def reconciliation_rows(fact: DataFrame) -> DataFrame:
    """Per order: header total (counted once), sum of line amounts, difference, lines, order date."""
    per_order = fact.groupBy("order_id").agg(
        F.max("order_total").alias("order_total"),
        F.sum("net_amount").alias("lines_total"),
        F.count(F.lit(1)).alias("lines"),
        F.max("order_date").alias("order_date"))
    diff = (F.col("order_total") - F.col("lines_total")).cast(DecimalType(29, 2))
    return per_order.select(
        "order_id", "order_total", "lines_total", diff.alias("difference"),
        F.coalesce(F.abs(diff) <= F.lit(0.01).cast(DecimalType(3, 2)), F.lit(False)).alias("reconciled"),
        "lines", "order_date")


def report_reconciliation(fact: DataFrame) -> DataFrame:
    """Header total against the sum of its net line amounts, per order in the fact."""
    return reconciliation_rows(fact).drop("order_date")


def report_star_coverage(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                         dim_date: DataFrame) -> DataFrame:
    """Members, used members, usage ratio and orphan fact rows for each dimension."""
    # Fact rows and members are counted by key in one grouping, with no join.
    uses = fact.selectExpr(
        "stack(3, 'customer', customer_key, 'product', product_key, 'date', bigint(date_key)) AS (dimension, key)") \
        .groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("fact_rows"))
    counted = uses.select("dimension", "key", F.lit(0).alias("member"), "fact_rows")
    for name, dim, key in (("customer", dim_customer, "customer_key"),
                           ("product", dim_product, "product_key"),
                           ("date", dim_date, "date_key")):
        counted = counted.unionByName(dim.select(
            F.lit(name).alias("dimension"), F.col(key).cast("bigint").alias("key"),
            F.lit(1).alias("member"), F.lit(0).cast("bigint").alias("fact_rows")))
    keys = counted.groupBy("dimension", "key").agg(
        F.sum("member").alias("members"), F.sum("fact_rows").alias("fact_rows"))
    # An empty dimension that no fact row uses still has its row.
    names = fact.sparkSession.createDataFrame([("customer",), ("product",), ("date",)], "dimension string")
    return names.join(keys, "dimension", "left").groupBy("dimension").agg(
        F.coalesce(F.sum("members"), F.lit(0)).cast("bigint").alias("members"),
        F.coalesce(F.sum(F.when(F.col("fact_rows") > 0, F.col("members"))), F.lit(0)).cast("bigint").alias("used"),
        F.coalesce(F.sum(F.when(F.col("members") == 0, F.col("fact_rows"))), F.lit(0)).cast("bigint")
        .alias("orphan_fact_rows")) \
        .select("dimension", "members", "used", ratio("used", "members").alias("usage_ratio"), "orphan_fact_rows")


# ---------------------------------------------------------------------------
def _year_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("year", F.year("order_date").cast("int")) \
        .withColumn("month", F.month("order_date").cast("int"))


def report_monthly_trend(fact: DataFrame) -> DataFrame:
    """Monthly measures with the previous calendar month's sales and the growth."""
    monthly = _year_month(fact).groupBy("year", "month").agg(_sales(), _orders(), _units()) \
        .withColumn("_idx", F.col("year") * 12 + F.col("month"))
    # One row per month: the unpartitioned window runs over a calendar-bounded frame.
    w = Window.orderBy("_idx")
    prev_ok = F.lag("_idx").over(w) == F.col("_idx") - 1
    prev = F.when(prev_ok, F.lag("sales").over(w))
    out = monthly.select("year", "month", "sales", "orders", "units", _avg_ticket(),
                         prev.alias("prev_sales"))
    growth = F.try_divide((F.col("sales") - F.col("prev_sales")).cast("double"),
                          F.col("prev_sales").cast("double"))
    return out.withColumn("growth", growth)


def report_weekly_trend(fact: DataFrame) -> DataFrame:
    """Measures per ISO week (year of the week's Thursday, Monday start)."""
    weekly = fact.groupBy(iso_year("order_date").alias("iso_year"),
                          iso_week("order_date").alias("iso_week"),
                          week_start("order_date").alias("week_start")) \
        .agg(_sales(), _orders(), _units())
    return weekly.select("iso_year", "iso_week", "week_start", "sales", "orders", "units", _avg_ticket())


def report_channel_by_month(fact: DataFrame) -> DataFrame:
    """Sales, orders and units per (year, month, channel) present."""
    return _year_month(fact).groupBy("year", "month", "channel").agg(_sales(), _orders(), _units())


def report_country_category_rollup(fact: DataFrame, dim_customer: DataFrame,
                                   dim_product: DataFrame) -> DataFrame:
    """Sales, units and distinct orders by (country, category), per country, and in total."""
    rows = fact.select("customer_key", "product_key", "order_id", "net_amount", "quantity") \
        .join(dim_customer.select("customer_key", "country"), "customer_key") \
        .join(dim_product.select("product_key", "category"), "product_key")
    rolled = rows.rollup("country", "category").agg(
        _sales(), _units(), _orders(), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "country_category") \
        .when(F.col("_gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "country", "category", "sales", "units", "orders")


def reconciliation_by_month(fact: DataFrame) -> DataFrame:
    """Monthly summary of the header-to-lines reconciliation."""
    rec = reconciliation_rows(fact)
    g = rec.groupBy(F.year("order_date").cast("int").alias("year"),
                    F.month("order_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("reconciled").alias("reconciled_orders"),
        F.sum("order_total").cast(DecimalType(28, 2)).alias("declared_total"),
        F.sum("lines_total").cast(DecimalType(38, 2)).alias("lines_total"),
        F.sum(F.abs("difference")).cast(DecimalType(38, 2)).alias("abs_difference"))
    return g.select("year", "month", "orders", "reconciled_orders",
                    (F.col("orders") - F.col("reconciled_orders")).alias("unreconciled_orders"),
                    "declared_total", "lines_total", "abs_difference")


def status_by_channel(fact: DataFrame) -> DataFrame:
    """Order status mix within each channel (an order has one channel and one status)."""
    g = fact.groupBy("channel", "status").agg(_orders(), _sales())
    return g.select("channel", "status", "orders", "sales",
                    _share("orders", ["channel"]).alias("order_share"))


def day_of_week_profile(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales pattern across weekdays (Sunday = 1). An order has one date, so
    per-date distinct orders add up across the dates of a weekday."""
    daily = fact.groupBy("date_key").agg(_sales(), _orders())
    dates = F.broadcast(dim_date.select("date_key", "day_of_week", "day_name"))
    g = daily.join(dates, "date_key").groupBy("day_of_week", "day_name").agg(
        F.sum("sales").cast(SALES).alias("sales"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("sale_days"))
    return g.select("day_of_week", "day_name", "sales", "orders", "sale_days",
                    ratio("sales", "sale_days").alias("avg_daily_sales"))


def discount_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Discounted lines and the amount given away, per category."""
    rows = fact.join(dim_product.select("product_key", "category"), "product_key")
    g = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("discount") > 0).alias("discounted_lines"),
        F.sum(gross_amount("quantity", "unit_price")).cast(DecimalType(38, 2)).alias("gross"),
        F.sum("net_amount").alias("net"))
    return g.select("category", "lines", "discounted_lines",
                    ratio("discounted_lines", "lines").alias("discounted_share"), "gross", "net",
                    (F.col("gross") - F.col("net")).cast(DecimalType(38, 2)).alias("discount_amount"))


def order_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders by number of fact rows, with the sales of each size."""
    per_order = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_in_order"),
                                            F.sum("net_amount").alias("sales"))
    g = per_order.groupBy("lines_in_order").agg(F.count(F.lit(1)).alias("orders"),
                                               F.sum("sales").cast(SALES).alias("sales"))
    return g.select("lines_in_order", "orders", "sales", _avg_ticket())
