"""Learning on the sales fact: behavioural customer clusters, a segment
classifier, and a daily sales forecast.

All three train on Spark: features are built with DataFrame aggregations,
clusters and the classifier use Spark ML's distributed k-means and logistic
regression, and the forecast is fitted with built-in aggregate functions
(``regr_slope``, ``regr_intercept``) per series, so every series is fitted
in parallel and no data passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.plans.customers import customer_rfm
from storeline.session import checkpointed

# Training stops when it has converged, however long that takes.
UNTIL_STABLE = 2**31 - 1

RFM_FEATURES = ("log_recency", "log_frequency", "log_monetary")


def rfm_features(fact: DataFrame) -> DataFrame:
    """RFM per buying customer with log-scaled features (heavy tails tamed)."""
    rfm = customer_rfm(fact)
    return rfm.select(
        "customer_key", "recency_days", "frequency", "monetary", "units",
        F.log1p(F.col("recency_days").cast("double")).alias("log_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("log_monetary"))


def customer_clusters(fact: DataFrame, k: int = 4, seed: int = 7, tol: float = 1e-6) -> DataFrame:
    """k-means clusters of buying customers on standardized log RFM.

    Lloyd iterations run until the centres move less than ``tol``. Clusters are renumbered by mean monetary value,
    0 the highest, so labels are stable across runs. Columns: customer_key,
    cluster, recency_days, frequency, monetary, distance (to its centre,
    in standardized units).
    """
    # The iterations and the scoring read the features many times.
    feats = checkpointed(rfm_features(fact))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="_c", k=k, seed=seed, maxIter=UNTIL_STABLE, tol=tol),
    ])
    model = pipe.fit(feats)
    centres = model.stages[-1].clusterCenters()  # k small vectors
    scored = model.transform(feats)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    x = vector_to_array("_x")
    own = F.element_at(centre_col, F.col("_c") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with(x, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, v: acc + v))
    order = scored.groupBy("_c").agg(F.avg(F.col("monetary").cast("double")).alias("_m")) \
        .withColumn("cluster", (F.row_number().over(Window.orderBy(F.col("_m").desc(), "_c")) - 1)
                    .cast("int"))
    return scored.join(F.broadcast(order.select("_c", "cluster")), "_c").select(
        "customer_key", "cluster", "recency_days", "frequency", "monetary", dist.alias("distance"))


def customer_behaviour(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Behavioural features per buying customer for the segment classifier."""
    rfm = rfm_features(fact)
    extra = fact.join(dim_product.select("product_key", "category"), "product_key") \
        .groupBy("customer_key").agg(
            F.countDistinct("product_key").alias("products"),
            F.countDistinct("category").alias("categories"),
            F.avg(F.col("discount").cast("double")).alias("avg_discount"),
            F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"),
            F.count_if(F.col("status") == "cancelado").alias("cancelled_lines"),
            F.count(F.lit(1)).alias("lines"))
    return rfm.join(extra, "customer_key").select(
        "customer_key", *RFM_FEATURES,
        F.log1p(F.col("products").cast("double")).alias("log_products"),
        F.col("categories").cast("double").alias("categories"),
        F.col("avg_discount"),
        F.log1p(F.col("avg_unit_price")).alias("log_avg_unit_price"),
        (F.col("cancelled_lines") / F.col("lines")).alias("cancel_share"),
        F.log1p((F.col("monetary") / F.col("frequency")).cast("double")).alias("log_avg_ticket"))


CLASSIFIER_FEATURES = RFM_FEATURES + ("log_products", "categories", "avg_discount",
                                      "log_avg_unit_price", "cancel_share", "log_avg_ticket")


def held_out(key: str, test_share: float = 0.2):
    """Deterministic split by a hash of the key: true for the held-out share."""
    return (F.abs(F.xxhash64(F.col(key))) % 1000) < int(test_share * 1000)


def segment_classifier(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                       test_share: float = 0.2, reg: float = 0.01) -> DataFrame:
    """Predict Premium versus Retail from purchase behaviour.

    Trained by logistic regression on customers whose segment is known,
    except a held-out share chosen by a hash of the key. Columns:
    customer_key, segment (known label or NULL), split ('train', 'test' or
    'unlabelled'), probability_premium, predicted_segment.
    """
    feats = customer_behaviour(fact, dim_product).join(
        dim_customer.select("customer_key", "segment"), "customer_key", "left")
    known = F.col("segment").isin("Premium", "Retail")
    data = feats.withColumn("label", F.when(F.col("segment") == "Premium", 1.0).otherwise(0.0)) \
        .withColumn("split", F.when(~known | F.col("segment").isNull(), "unlabelled")
                    .when(held_out("customer_key", test_share), "test").otherwise("train"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", regParam=reg, maxIter=UNTIL_STABLE,
                           probabilityCol="_p", predictionCol="_pred", rawPredictionCol="_rawp"),
    ])
    filled = checkpointed(data.fillna(0.0, subset=list(CLASSIFIER_FEATURES)))
    model = pipe.fit(filled.where(F.col("split") == "train"))
    scored = model.transform(filled)
    p = vector_to_array("_p")[1]
    return scored.select(
        "customer_key", F.when(known, F.col("segment")).alias("segment"), "split",
        p.alias("probability_premium"),
        F.when(p >= 0.5, "Premium").otherwise("Retail").alias("predicted_segment"))


def daily_series(fact: DataFrame) -> DataFrame:
    """Gap-free daily sales per channel and in total: sid, series, channel, date, t, sales.

    ``sid`` numbers the series so later joins never compare a NULL channel.
    """
    by_channel = fact.groupBy("channel", "order_date").agg(F.sum("net_amount").alias("sales")) \
        .select(F.lit("channel").alias("series"), "channel", "order_date", "sales")
    total = fact.groupBy("order_date").agg(F.sum("net_amount").alias("sales")) \
        .select(F.lit("total").alias("series"), F.lit(None).cast("string").alias("channel"),
                "order_date", "sales")
    daily = by_channel.unionByName(total)
    # One row per series (channels are few): number them once.
    series = daily.select("series", "channel").distinct() \
        .withColumn("sid", F.row_number().over(Window.orderBy("series", "channel")))
    daily = daily.join(F.broadcast(series), (daily["series"] == series["series"]) &
                       daily["channel"].eqNullSafe(series["channel"])) \
        .select("sid", "order_date", "sales")
    span = fact.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    # One row per (series, calendar day): the calendar is bounded by the date span.
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("order_date"), "lo")
    grid = series.join(F.broadcast(days), how="inner", on=F.lit(True))
    return grid.join(daily, ["sid", "order_date"], "left") \
        .select("sid", "series", "channel", "order_date",
                F.datediff("order_date", "lo").alias("t"),
                F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).alias("sales"))


def daily_sales_forecast(fact: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast daily sales ``horizon`` days ahead, per channel and in total.

    Model per series, fitted on the whole history: weekday
    factors (mean sales of the weekday over the mean of all days) times a
    linear trend fitted by least squares to the weekday-adjusted sales.
    Columns: series, channel, forecast_date, forecast, trend_slope,
    weekday_factor.
    """
    hist = daily_series(fact).withColumn("dow", F.dayofweek("order_date"))
    names = hist.select("sid", "series", "channel").distinct()
    level = hist.groupBy("sid").agg(F.avg("sales").alias("_mean"))
    factors = hist.groupBy("sid", "dow").agg(F.avg("sales").alias("_dow_mean")) \
        .join(level, "sid") \
        .select("sid", "dow", F.coalesce(F.try_divide("_dow_mean", "_mean"), F.lit(1.0)).alias("factor"))
    adj = hist.join(factors, ["sid", "dow"], "left") \
        .withColumn("y", F.coalesce(F.try_divide("sales", "factor"), F.col("sales")))
    fit = adj.groupBy("sid").agg(
        F.coalesce(F.regr_slope("y", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("y", "t"), F.avg("y")).alias("intercept"),
        F.max("t").alias("t_last"), F.max("order_date").alias("last_date"))
    steps = fit.select("sid", "slope", "intercept", "t_last", "last_date",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = steps.withColumn("forecast_date", F.date_add("last_date", F.col("h"))) \
        .withColumn("dow", F.dayofweek("forecast_date")) \
        .join(factors, ["sid", "dow"], "left").join(names, "sid")
    value = (F.col("intercept") + F.col("slope") * (F.col("t_last") + F.col("h"))) * \
        F.coalesce(F.col("factor"), F.lit(1.0))
    return ahead.select("series", "channel", "forecast_date",
                        F.greatest(value, F.lit(0.0)).alias("forecast"),
                        F.col("slope").alias("trend_slope"),
                        F.coalesce(F.col("factor"), F.lit(1.0)).alias("weekday_factor"))
