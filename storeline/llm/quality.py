"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives every token a fixed, sparse, random vector. A token's
meaning is the sum of the random vectors that stand around it anywhere in the
corpus, so tokens used alike get similar vectors, in one pass and without a
co-occurrence matrix. A document is the mean of its tokens' vectors and of the
products of neighbouring ones. A network with two layers, trained on labelled
documents, turns it into a probability, and a temperature fitted on rows kept
aside makes that probability honest.

Tokens are runs of letters, of digits, or of other visible characters, hashed
to ``BUCKETS`` buckets. That bounds the vector table, which every task holds.

Defined results: a null or empty text has a vector of zeros and is scored like
any other. Labels other than 0 and 1 are ignored; of an id's different labels the
higher one counts. If the labelled rows have one label only, every score is that
label's smoothed share; without any it is 0.5. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.arrays import IS_SPACE, LOWERED, Words, text_slices, utf8, word_hashes

BUCKETS = 1 << 13
DIMENSIONS = 32
NONZERO = 2
WINDOW = 2

_KIND = np.full(256, 3, np.uint8)
_KIND[IS_SPACE] = 0
_KIND[ord("0"):ord("9") + 1] = 1
for _first, _last in ("AZ", "az"):
    _KIND[ord(_first):ord(_last) + 1] = 2
_KIND[0x80:] = 2


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every token, and the first token of each text (n + 1 of them)."""
    data, offsets = utf8(texts)
    data = LOWERED[data]
    kind = _KIND[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    visible = kind[starts] > 0
    starts, ends = starts[visible], ends[visible]
    first = np.searchsorted(starts, offsets)
    tokens = Words(starts, ends, np.searchsorted(offsets, starts, side="right") - 1, first)
    return (word_hashes(data, tokens) >> np.uint64(51)).astype(np.int64), first


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Of each bucket's random vector, the dimensions that aren't zero, and their signs."""
    choice = np.random.default_rng(20240517)
    dimensions = choice.permuted(np.tile(np.arange(DIMENSIONS), (BUCKETS, 1)), axis=1)[:, :NONZERO]
    return dimensions, choice.choice([-1, 1], (BUCKETS, NONZERO))


def _add_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket met in a task: its occurrences and the sum of the vectors around them."""
    dimensions, signs = random_vectors()
    contexts, counts = np.zeros(BUCKETS * DIMENSIONS), np.zeros(BUCKETS, np.int64)
    for batch in text_slices(batches):
        tokens, first = text_tokens(batch.column("text"))
        text = np.repeat(np.arange(batch.num_rows), np.diff(first))
        counts += np.bincount(tokens, minlength=BUCKETS)
        for apart in range(1, WINDOW + 1):
            together = text[apart:] == text[:-apart]
            left, right = tokens[:-apart][together], tokens[apart:][together]
            for token, around in ((left, right), (right, left)):
                for k in range(NONZERO):
                    contexts += np.bincount(token * DIMENSIONS + dimensions[around, k], signs[around, k], BUCKETS * DIMENSIONS)
    met = np.flatnonzero(counts)
    sums = contexts.reshape(BUCKETS, DIMENSIONS)[met].astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met]), *(pa.array(column) for column in sums.T)],
                                     ["bucket", "n", *(f"c{k}" for k in range(DIMENSIONS))])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The vector of every bucket, learned from all texts: unit length, weighted by rarity."""
    columns = ["n", *(f"c{k}" for k in range(DIMENSIONS))]
    rows = (texts.select("text").mapInArrow(_add_contexts, ", ".join(f"{c} long" for c in ["bucket", *columns]))
            .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    if len(rows):
        sums, n = rows[columns[1:]].to_numpy(np.float64), rows["n"].to_numpy(np.float64)
        # What all tokens have around them tells nothing about one of them.
        own = sums / n[:, None] - sums.sum(axis=0) / n.sum()
        length = np.linalg.norm(own, axis=1, keepdims=True)
        rarity = 0.01 / (0.01 + n / n.sum())
        vectors[rows["bucket"]] = own / np.maximum(length, 1e-9) * rarity[:, None]
    return vectors


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The means of each text's token vectors, and of the products of neighbours' vectors.

    The products tell how alike neighbours are, which shows texts that repeat a word.
    """
    tokens, first = text_tokens(texts)
    means = np.zeros((len(texts), 2 * DIMENSIONS))
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        own = vectors[tokens]
        alike = np.zeros_like(own)
        alike[:-1] = own[:-1] * own[1:]
        alike[first[1:][filled] - 1] = 0
        for side, values in enumerate((own, alike)):
            means[filled, side * DIMENSIONS:(side + 1) * DIMENSIONS] = (
                np.add.reduceat(values, first[:-1][filled], axis=0) / np.diff(first)[filled, None])
    return means


@dataclass
class Network:
    """Two layers over scaled inputs; the temperature divides the last layer's output."""
    middle: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    def output(self, inputs: np.ndarray) -> np.ndarray:
        return _with_ones(np.tanh(_with_ones((inputs - self.middle) / self.scale) @ self.inner)) @ self.outer

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Rounded, as the last digits depend on how many rows are multiplied at once."""
        return np.round(logistic(self.output(inputs) / self.temperature), 9)


def _with_ones(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))])


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def log_loss(chances: np.ndarray, labels: np.ndarray) -> float:
    return float(-np.log(np.where(labels == 1, chances, 1 - chances) + 1e-12).mean())


def train_network(inputs: np.ndarray, labels: np.ndarray, hidden: int = 24, passes: int = 60, rate: float = 0.01,
                  decay: float = 1e-4) -> Network:
    """Train by Adam on four fifths of the rows; the rest choose the best pass and the temperature."""
    choice = np.random.default_rng(0)
    aside = np.arange(len(inputs)) % 5 == 4
    train, truth = inputs[~aside], labels[~aside]
    network = Network(train.mean(axis=0), train.std(axis=0) + 1e-6,
                      choice.normal(0, train.shape[1] ** -0.5, (train.shape[1] + 1, hidden)), np.zeros(hidden + 1))
    scaled = _with_ones((train - network.middle) / network.scale)
    momenta, step = [[np.zeros_like(w), np.zeros_like(w)] for w in (network.inner, network.outer)], 0
    best, kept = np.inf, (network.inner, network.outer)
    for _ in range(passes):
        for rows in np.array_split(choice.permutation(len(train)), max(1, len(train) // 64)):
            active = _with_ones(np.tanh(scaled[rows] @ network.inner))
            error = (logistic(active @ network.outer) - truth[rows]) / len(rows)
            back = np.outer(error, network.outer[:-1]) * (1 - active[:, :-1] ** 2)
            step += 1
            updated = []
            for weights, gradient, (mean, square) in zip((network.inner, network.outer),
                                                         (scaled[rows].T @ back, active.T @ error), momenta):
                gradient = gradient + decay * weights
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                updated.append(weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8))
            network.inner, network.outer = updated
        loss = log_loss(network.probabilities(inputs[aside]), labels[aside]) if aside.any() else 0.0
        if loss <= best:
            best, kept = loss, (network.inner, network.outer)
    network.inner, network.outer = kept
    if aside.any():
        output = network.output(inputs[aside])
        network.temperature = float(min(np.geomspace(0.2, 5, 49), key=lambda t: log_loss(logistic(output / t), labels[aside])))
    return network


def _pooler(vectors: np.ndarray) -> Callable:
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            means = pooled(batch.column("text"), vectors)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(means), pa.list_(pa.float64()))], ["label", "means"])
    return pool


def labelled_sample(labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the labelled ids, chosen by a threshold on their hash; all, if there are fewer."""
    known = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    total = known.count()
    if total > rows:
        # Hashes are spread evenly over all 64-bit numbers.
        known = known.where(F.xxhash64("doc_id") < int(-2**63 + 2**64 * (rows / total)))
    return known


def score_quality(documents: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """``doc_id, score`` of every document: how likely its label is 1.

    ``labels`` holds ``doc_id, label``. About ``training_rows`` of its ids train
    the network; word vectors are learned from all documents.
    """
    vectors = word_vectors(documents)
    # The sample's size is bounded, so it goes to the texts and not the texts to it.
    sample = documents.select("doc_id", "text").join(F.broadcast(labelled_sample(labels, training_rows)), "doc_id")
    rows = (sample.mapInArrow(_pooler(vectors), "label int, means array<double>")
            .toPandas().sort_values(["label", "means"], key=lambda c: c if c.name == "label" else c.map(tuple)))
    labels = rows["label"].to_numpy(np.float64)
    mixed = np.random.default_rng(1).permutation(len(rows))
    network = (train_network(np.stack(rows["means"].to_list())[mixed], labels[mixed])
               if 0 < labels.sum() < len(labels) else None)
    share = (labels.sum() + 1) / (len(labels) + 2)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            chances = (network.probabilities(pooled(batch.column("text"), vectors)) if network
                       else np.full(batch.num_rows, share))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chances)], ["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
