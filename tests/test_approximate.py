"""Approximate operators against exact answers computed by brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from storeline.plans import customers, products
from storeline.plans.model import SalesModel


@pytest.fixture(scope="module")
def fact_rows(spark, data_root):
    model = SalesModel.from_landed_tables(spark, f"{data_root}/sf0.01")
    fact = model.fact_sales.cache()
    yield fact, fact.collect()
    fact.unpersist()


def test_heavy_hitters_meet_their_bounds(fact_rows):
    fact, rows = fact_rows
    k = 20
    units = Counter()
    for r in rows:
        units[r.product_key] += r.quantity
    total = sum(units.values())
    t = sorted(units.values(), reverse=True)[k - 1]
    # a small summary makes the error bound bite
    got = {r.product_key: r.units_estimate
           for r in products.approx_top_products(fact, k, capacity=50).collect()}
    eps = total / 51
    assert len(got) <= k
    for p, u in units.items():
        if u > t + eps:
            assert p in got
    for p, est in got.items():
        assert units[p] - eps <= est <= units[p]
        assert units[p] >= t - eps


def test_ticket_quantiles_within_rank_tolerance(fact_rows):
    fact, rows = fact_rows
    tickets = defaultdict(float)
    channel = {}
    for r in rows:
        tickets[r.order_id] += float(r.net_amount)
        channel[r.order_id] = r.channel
    by_channel = defaultdict(list)
    for o, t in tickets.items():
        by_channel[channel[o]].append(t)
    for r in products.approx_ticket_quantiles(fact).collect():
        values = sorted(by_channel[r.channel])
        n = len(values)
        assert r.orders == n
        target = math.ceil(r.p * n)
        exact = values[target - 1]
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r.ticket_estimate, abs_tol=1e-6)]
        ok_rank = any(abs(rank - target) <= 0.01 * n for rank in ranks)
        assert ok_rank or abs(r.ticket_estimate - exact) <= 0.02 * abs(exact)


def test_distinct_customers_within_five_percent(fact_rows):
    fact, rows = fact_rows
    exact = defaultdict(set)
    for r in rows:
        exact[(r.order_date.year, r.order_date.month)].add(r.customer_key)
    got = {(r.year, r.month): r.customers_estimate
           for r in customers.approx_distinct_customers_by_month(fact).collect()}
    assert set(got) == set(exact)
    for key, members in exact.items():
        assert abs(got[key] - len(members)) <= 0.05 * len(members)


def test_basket_pairs_match_brute_force(spark, data_root):
    fact = SalesModel.from_landed_tables(spark, f"{data_root}/sf0.001").fact_sales
    baskets = defaultdict(set)
    for r in fact.select("order_id", "product_key").collect():
        baskets[r.order_id].add(r.product_key)
    together = Counter()
    for items in baskets.values():
        s = sorted(items)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                together[(s[i], s[j])] += 1
    expected = {p: c for p, c in together.items() if c >= 2}
    got = {(r.product_a, r.product_b): r.orders_together
           for r in products.basket_pairs(fact, 2).collect()}
    assert got == expected
