"""Language identification from character n-grams.

A text is a vector of its hashed character n-grams, weighted by frequency in
the text and rarity in the corpus (TF-IDF). A sparse multinomial logistic
regression over these vectors is trained by follow-the-regularised-leader with
elastic-net penalties, so most weights are exactly zero. A temperature fitted
on rows kept aside makes its probabilities honest.

Defined results: ``und`` with score 0 if a text is null or has no letter, or if
nothing could be learned. Of equally likely languages the first in order wins.
Labels of null are ignored. Repeated rows get equal predictions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.arrays import text_slices, utf8

BUCKETS = 1 << 15
GRAMS = (2, 3)
UNKNOWN = "und"


def ngram_buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The hash bucket of the n-gram of bytes that starts at each place, ASCII letters lower-cased."""
    codes = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    count = max(len(codes) - size + 1, 0)
    keys = np.full(count, size, np.uint32)
    for k in range(size):
        keys = keys * np.uint32(0x01000193) ^ codes[k:k + count]
    return ((keys * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int32)


def text_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the buckets of all places, and each text's first place (n + 1 of them).

    Places near the end of a text, whose n-gram would reach into the next one, are left out.
    """
    data, offsets = utf8(texts)
    for size in GRAMS:
        buckets = ngram_buckets(data, size)
        inside = np.ones(len(buckets), bool)
        for back in range(1, size):
            ends = offsets[1:] - back
            inside[ends[(ends >= 0) & (ends < len(buckets))]] = False
        before = np.append(0, np.cumsum(inside))
        yield buckets[inside], before[np.minimum(offsets, len(buckets))]


@dataclass
class LanguageModel:
    """Weights (bucket x language) with IDF included, intercepts, and temperature."""
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts))
        for buckets, first in text_ngrams(texts):
            counts += np.diff(first)
            for k in range(len(self.languages)):
                sums = np.append(0, np.cumsum(self.weights[buckets, k] if len(buckets) else [], dtype=np.float64))
                totals[:, k] += sums[first[1:]] - sums[first[:-1]]
        return totals / np.maximum(counts, 1)[:, None] + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return softmax(self.scores(texts) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Over a whole corpus, the number of texts and in how many of them each bucket occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches):
            seen = np.zeros((batch.num_rows, BUCKETS), bool) if batch.num_rows <= 256 else None
            grams = list(text_ngrams(batch.column("text")))
            for row in range(batch.num_rows):
                flags = seen[row] if seen is not None else np.zeros(BUCKETS, bool)
                for buckets, first in grams:
                    flags[buckets[first[row]:first[row + 1]]] = True
                if seen is None:
                    found += flags
            if seen is not None:
                found += seen.sum(axis=0)
            total += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(total, found))],
                                         ["bucket", "texts"])

    rows = (texts.select("text").mapInArrow(count, "bucket long, texts long")
            .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas())
    found = np.zeros(BUCKETS + 1, np.int64)
    found[rows["bucket"].to_numpy() + 1] = rows["texts"].to_numpy()
    return int(found[0]), found[1:]


def train_ftrl(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 3,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights by follow-the-regularised-leader; the last bucket is the intercept and isn't penalised."""
    lead, squares = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        z = lead[at]
        shrunk = np.where((np.abs(z) > l1) | (at == BUCKETS)[:, None], z - np.sign(z) * l1, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for row in order.permutation(len(vectors)).tolist():
            at, values = vectors[row]
            current = weights(at)
            error = softmax(values @ current)
            error[labels[row]] -= 1
            gradient = values[:, None] * error
            grown = squares[at] + gradient ** 2
            lead[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * current
            squares[at] = grown
    return weights(np.arange(BUCKETS + 1))


SCALE = 100.0


def language_sample(known: DataFrame, training_rows: int) -> DataFrame:
    """Of every language the same share of its distinct texts, but 200 at least; about ``training_rows`` in all.

    Texts are chosen by a threshold on their hash, so the choice doesn't depend
    on how the rows are dealt out.
    """
    known = known.withColumn("key", F.xxhash64("text", "lang"))
    sizes = known.select("key", "lang").distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    share = sizes.select("lang", "texts", F.sum("texts").over(Window.partitionBy()).alias("all")).select(
        F.col("lang").alias("of"), F.greatest(F.lit(training_rows) / F.col("all"), F.lit(200) / F.col("texts")).alias("share"))
    # One row per language, of which the model holds a column of weights each.
    chosen = known.join(F.broadcast(share), F.col("lang") == F.col("of")).where(F.col("key") / F.lit(2.0**64) + 0.5 <= F.col("share"))
    return chosen.groupBy("key").agg(F.first("text").alias("text"), F.first("lang").alias("lang"))


def fit_language_model(labelled: DataFrame, training_rows: int) -> LanguageModel | None:
    """Learn from ``text, lang``: frequencies from all rows, weights from a sample of about ``training_rows``."""
    known = labelled.where("lang is not null and text is not null and text <> ''")
    sample = language_sample(known, training_rows).toPandas().sort_values("key")
    if len(sample) == 0:
        return None
    total, found = document_frequencies(known)
    idf = np.log((1 + total) / (1 + found)) + 1
    languages = sorted(set(sample["lang"]))
    labels = np.array([languages.index(lang) for lang in sample["lang"]])
    texts = pa.array(sample["text"], pa.string())
    vectors = []
    for row in range(len(texts)):
        grams = list(text_ngrams(texts.slice(row, 1)))
        own = np.concatenate([buckets for buckets, _ in grams])
        at, counts = np.unique(own, return_counts=True)
        vectors.append((np.append(at, BUCKETS), np.append(SCALE * counts / max(len(own), 1) * idf[at], 1.0)))
    aside = np.arange(len(texts)) % 5 == 4
    training = [v for v, out in zip(vectors, aside) if not out]
    weights = train_ftrl(training, labels[~aside], len(languages))
    model = LanguageModel(languages, SCALE * weights[:-1] * idf[:, None], weights[-1])
    if aside.any():
        scores, truth = model.scores(texts.filter(pa.array(aside))), labels[aside]
        loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 61), key=loss))
    return model


def identify_languages(documents: DataFrame, learn_from: Column, training_rows: int = 3_000) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, learned from the labelled rows that ``learn_from`` selects."""
    model = fit_language_model(documents.where(learn_from).select("text", "lang"), training_rows)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model:
                chances = model.probabilities(texts)
                best = np.where(lettered, np.array(model.languages, object)[chances.argmax(axis=1)], UNKNOWN)
                score = np.where(lettered, chances.max(axis=1), 0.0)
            else:
                best, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")
