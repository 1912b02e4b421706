"""Ranked search against plain sums per query and document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from storeline.llm import search as engine
from storeline.llm.queries import ranked_search
from storeline.llm.reference_sql import RANKED_SEARCH
from tests.llm.test_operators import ODD, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(texts, queries, top):
    held = [Counter(terms(text)) for text in texts]
    filled, total = sum(1 for h in held if h), sum(sum(h.values()) for h in held)
    frequency = Counter(term for h in held for term in h)
    found = set()
    for item, query in queries:
        scores = []
        for doc_id, h in enumerate(held):
            length = 75 + 25 * sum(h.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * h[t] // (1000 * h[t] + 12 * length)) for t in terms(query) if h[t])
            scores.append((-score, doc_id))
        found |= {(item, k + 1, doc_id, -less) for k, (less, doc_id) in enumerate(sorted(scores)[:top]) if less}
    return found


@pytest.mark.parametrize(("block_terms", "accumulators"), [(50_000, 4_000_000), (20, 300)])
def test_search_equals_plain_sums(spark, monkeypatch, block_terms, accumulators):
    monkeypatch.setattr(engine, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(engine, "_ACCUMULATORS", accumulators)
    choice = random.Random(5)
    words = ["of", "the", "The", "é", "x1", "Ünder"] + [f"w{k}" for k in range(60)]
    texts = [" ".join(choice.choices(words, k=choice.choice([1, 5, 40]))) for _ in range(80)] * 2 + ODD + ["the " * 60_000]
    queries = [(k, " ".join(choice.choices(words, k=choice.choice([1, 4, 15])))) for k in range(12)]
    queries += [(12, None), (13, "?!"), (14, "nowhere"), (None, "the of"), (3, queries[3][1])]
    items = spark.createDataFrame([(*query, "clash") for query in queries], "item_id int, text string, score string")
    found = engine.search(documents(spark, texts), items, top=7).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == ranked(texts, queries, 7)


def test_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert engine.search(documents(spark, []), items).count() == 0
    assert engine.search(documents(spark, ["a"]), items.limit(0)).count() == 0


def test_shared_terms_are_added_once():
    queries = [np.array(q, np.uint64) for q in ([1, 2, 3, 9], [3, 2, 1], [1, 1, 2, 3, 7], [1, 1, 5])]
    plan = engine.share_sums(queries)
    sums = np.zeros((plan.nodes, 1), np.int64)
    sums[:len(plan.terms), 0] = plan.terms
    assert plan.levels and plan.totals(sums)[:, 0].tolist() == [15, 6, 14, 7]
    assert len(plan.members) < sum(map(len, queries))


def test_search_equals_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    with duckdb.connect() as sql:
        for table in ("documents", "benchmark"):
            sql.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        expected = sql.execute(RANKED_SEARCH).fetchall()
    assert sorted(map(tuple, ranked_search(spark, folder).collect())) == sorted(expected)
