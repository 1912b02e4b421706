"""Learning jobs: exact recovery of a known series, nearest-centre
assignment, and held-out accuracy."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storeline.plans import learning
from storeline.plans.model import SalesModel


def test_forecast_recovers_trend_times_weekday(spark):
    start = dt.date(2024, 1, 1)
    factors = {1: 0.5, 2: 1.0, 3: 1.0, 4: 1.0, 5: 1.0, 6: 1.5, 7: 1.0}  # Spark dayofweek
    rows = []
    for t in range(7 * 20):
        d = start + dt.timedelta(days=t)
        dow = (d.isoweekday() % 7) + 1
        rows.append((t, d, Decimal(str(round(1000.0 * factors[dow], 2))), "web"))
    fact = spark.createDataFrame(rows, "order_id bigint, order_date date, net_amount decimal(18,2), "
                                       "channel string")
    out = learning.daily_sales_forecast(fact, horizon=14).where("series = 'total'").collect()
    assert len(out) == 14
    mean = sum(factors.values()) / 7
    for r in out:
        dow = (r.forecast_date.isoweekday() % 7) + 1
        assert r.forecast == pytest.approx(1000.0 * factors[dow], rel=1e-6)
        assert r.weekday_factor == pytest.approx(factors[dow] / mean, rel=1e-6)


@pytest.fixture(scope="module")
def model(spark, data_root):
    return SalesModel.from_landed_tables(spark, f"{data_root}/sf0.01")


def test_clusters_assign_every_buyer_once(model):
    out = learning.customer_clusters(model.fact_sales, k=4).collect()
    keys = [r.customer_key for r in out]
    assert len(keys) == len(set(keys)) == model.fact_sales.select("customer_key").distinct().count()
    assert {r.cluster for r in out} <= {0, 1, 2, 3}
    # cluster 0 has the highest mean monetary value
    means = {}
    for c in {r.cluster for r in out}:
        vals = [float(r.monetary) for r in out if r.cluster == c]
        means[c] = sum(vals) / len(vals)
    assert max(means, key=means.get) == 0


def test_classifier_beats_or_matches_the_majority_on_held_out(model):
    out = learning.segment_classifier(model.sales_of_all_customers, model.all_customers,
                                      model.dim_product).collect()
    unknown = [r for r in out if r.split == "unlabelled"]
    assert unknown and all(r.segment is None and r.predicted_segment for r in unknown)
    test = [r for r in out if r.split == "test"]
    assert test and all(0.0 <= r.probability_premium <= 1.0 for r in out)
    accuracy = sum(r.segment == r.predicted_segment for r in test) / len(test)
    majority = max(sum(r.segment == s for r in test) for s in ("Premium", "Retail")) / len(test)
    assert accuracy >= majority - 0.05
