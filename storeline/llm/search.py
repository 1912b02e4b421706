"""Ranked lexical search of many queries at once, with shared sums.

Queries share terms, and every document's score is a sum over terms. So sets of
terms that several queries share are mined first, and each becomes a node whose
sum is computed once per document. Nodes are built from smaller nodes, which
gives a graph from single terms to whole queries. Documents are scored in
blocks: one accumulator per node and document, filled level by level, each
reused by all queries above it.

Queries are taken in blocks of bounded size, so that the graph fits in every
task however many there are. All documents are scored for each block.

Defined results: a null text has no terms. A query without terms finds
nothing. Documents without an id count in the statistics but are not ranked.
Repeated documents are ranked separately; repeated query rows count
once. If rows with one id hold different texts, each text is a query of its own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.arrays import LOWERED, find_words, text_slices, utf8, word_hashes

BLOCK_TERMS = 50_000
_ACCUMULATORS = 4_000_000
# Terms consist of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.ones(256, bool)
for _first, _last in ("09", "AZ", "az"):
    BETWEEN_TERMS[ord(_first):ord(_last) + 1] = False
BETWEEN_TERMS[0x80:] = False


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, in order, and the first term of each text (n + 1 of them)."""
    data, offsets = utf8(texts)
    data = LOWERED[data]
    terms = find_words(data, offsets, BETWEEN_TERMS)
    return word_hashes(data, terms), terms.first


@dataclass
class SharedSums:
    """How to add up the terms of many queries.

    Nodes ``0 .. terms - 1`` are the single terms. Each level adds nodes that are
    sums of two earlier ones. ``members`` lists the nodes of all queries, one
    after the other, beginning at ``first``.
    """
    terms: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    members: np.ndarray
    first: np.ndarray

    @property
    def nodes(self) -> int:
        return len(self.terms) + sum(len(left) for left, _ in self.levels)

    def totals(self, sums: np.ndarray) -> np.ndarray:
        """Per query and document the sum over its terms, from ``sums`` whose first rows hold the terms' shares."""
        at = len(self.terms)
        for left, right in self.levels:
            np.add(sums[left], sums[right], out=sums[at:at + len(left)])
            at += len(left)
        return np.add.reduceat(sums[self.members], self.first, axis=0)


def share_sums(queries: list[np.ndarray]) -> SharedSums:
    """Mine the sets of terms that queries share, pair by pair.

    Each query's terms are put in order of how many queries hold them, so that
    shared ones lie side by side. Pairs of neighbours that occur at least twice
    become nodes, in rounds, until all that is shared is.
    """
    terms, number = np.unique(np.concatenate(queries), return_inverse=True)
    cuts = np.cumsum([len(q) for q in queries])[:-1]
    numbers = np.split(number, cuts)
    held = np.bincount(np.concatenate([np.unique(n) for n in numbers]), minlength=len(terms))
    lists = [n[np.lexsort((n, -held[n]))].tolist() for n in numbers]
    levels, nodes = [], len(terms)
    while True:
        pairs = Counter(pair for nodes_of in lists for pair in zip(nodes_of, nodes_of[1:]))
        shared = {pair: 0 for pair, times in pairs.items() if times > 1}
        if not shared:
            break
        for place, pair in enumerate(shared):
            shared[pair] = nodes + place
        for k, nodes_of in enumerate(lists):
            merged, at = [], 0
            while at < len(nodes_of):
                node = shared.get(tuple(nodes_of[at:at + 2]))
                merged.append(nodes_of[at] if node is None else node)
                at += 1 if node is None else 2
            lists[k] = merged
        levels.append(tuple(np.array(side) for side in zip(*shared)))
        nodes += len(shared)
    return SharedSums(terms, levels, np.concatenate([np.array(n) for n in lists]),
                      np.cumsum([0, *(len(n) for n in lists[:-1])]))


def _places(hashes: np.ndarray, first: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The query terms in texts: text, number of the term, and how often it occurs there."""
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = np.flatnonzero(terms[at] == hashes)
    text = np.searchsorted(first, known, side="right") - 1
    both, times = np.unique(text * len(terms) + at[known], return_counts=True)
    return both // len(terms), both % len(terms), times


def _frequencies(terms: np.ndarray) -> Callable:
    """Rows ``term, texts``: per query term the texts that hold it, then (-1) texts with terms and (-2) all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in text_slices(batches):
            hashes, first = text_terms(batch.column("text"))
            held += np.bincount(_places(hashes, first, terms)[1], minlength=len(terms))
            filled, total = filled + int(np.count_nonzero(np.diff(first))), total + len(hashes)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(held[some], [filled, total]))],
                                         ["term", "texts"])
    return count


def _best(rows: np.ndarray, top: int) -> np.ndarray:
    """Of rows ``query, document, score`` the best ``top`` of each query, in order."""
    rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    begins = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - begins < top]


def _scorer(plan: SharedSums, weights: np.ndarray, filled: int, total: int, top: int) -> Callable:
    """Each task's best documents of every query."""
    most = max(1, _ACCUMULATORS // plan.nodes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.zeros((3, 0), np.int64), np.zeros(len(plan.first), np.int64)
        for batch in text_slices(batches):
            hashes, first = text_terms(batch.column("text"))
            documents = batch.column("doc_id").to_numpy()
            text, term, times = _places(hashes, first, plan.terms)
            length = 75 + 25 * np.diff(first) * filled // max(total, 1)
            share = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[text]))
            for start in range(0, len(documents), most):
                some = slice(*np.searchsorted(text, [start, start + most]))
                sums = np.zeros((plan.nodes, min(most, len(documents) - start)), np.int64)
                sums[term[some], text[some] - start] = share[some]
                totals = plan.totals(sums)
                query, document = np.nonzero((totals >= least[:, None]) & (totals > 0))
                found = np.stack([query, documents[start + document], totals[query, document]])
                best = _best(np.concatenate([best, found], axis=1), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == top)
                least[full] = best[2, np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], ["query", "doc_id", "score"])
    return score


def query_blocks(items: DataFrame) -> Iterator[list[tuple[object, np.ndarray]]]:
    """The queries' ids and terms, in blocks of about ``BLOCK_TERMS`` terms."""
    block, size = [], 0
    for item in items.select("item_id", "text").distinct().toLocalIterator():
        terms = text_terms(pa.array([item.text], pa.string()))[0]
        if len(terms):
            block.append((item.item_id, terms))
            size += len(terms)
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best documents for each item's text: ``item_id, rank, doc_id, score``.

    A term's weight falls with the number of documents that hold it, and its
    further occurrences in a document count less, the more so in long ones (BM25
    in whole numbers). Of equal scores the smaller ``doc_id`` ranks first.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    id_type = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for block in query_blocks(items):
        plan = share_sums([terms for _, terms in block])
        counts = {row.term: row.texts for row in texts.select("text").mapInArrow(_frequencies(plan.terms), "term long, texts long")
                  .groupBy("term").agg(F.sum("texts").alias("texts")).collect()}
        filled, total = counts.get(-1, 0), counts.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(term, 0) + 1)))
                            for term in range(len(plan.terms))])
        scores = texts.where("doc_id is not null").mapInArrow(_scorer(plan, weights, filled, total, top), "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], f"query long, item_id {id_type}")
        found = found.unionByName(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found
