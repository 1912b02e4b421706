"""Find secrets in texts, by known forms and by how random a string looks.

Three patterns find the known forms: values assigned to names such as
``password``, access keys, and long hexadecimal strings. Two character Markov
models add the rest: one of random strings, one of ordinary identifiers. Both
are trained from the corpus: the samples of random strings are what the
patterns find, those of identifiers are its ordinary words, all cut at
punctuation, with paths and compounds kept whole. A long string with a digit is
a secret if the random model makes it clearly more likely than the ordinary one.

Defined results: null counts as an empty text. Spans count code points from 0,
ends exclusive; spans of different kinds may overlap. Where the corpus has no
known secret to learn from, only the patterns report.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
# Strings long enough to judge. Keys may hold slashes and hyphens, as paths do; PART ends at them.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
PART = re.compile(r"(?<![A-Za-z0-9+_=])(?=[A-Za-z+_=]*[0-9])[A-Za-z0-9+_=]{20,}")
# Words, numbers, and paths and compounds of them.
ORDINARY = re.compile(r"(?<!\S)(?=[^\s.,]{4})/?(?:[A-Za-z]+|[0-9]{1,8})(?:[/_-]+(?:[A-Za-z]+|[0-9]{1,8}))*/?(?![^\s.,])")

SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+_=/-"
_CODES = np.full(128, len(SYMBOLS), np.int64)
_CODES[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
Span = tuple[str, int, int]


def known_secrets(text: str) -> list[Span]:
    """Spans of the known forms: leftmost, non-overlapping for each kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of every pair of characters, and the least mean ratio of a secret."""
    ratios: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, random: np.ndarray, ordinary: np.ndarray, threshold: float) -> RandomnessModel:
        """Learn from how often each character follows each other one in random and in ordinary strings."""
        known = np.exp(_log_chances(random))
        return cls(np.log((known + 1 / len(SYMBOLS)) / 2) - _log_chances(ordinary), threshold)

    def score(self, string: str) -> float:
        codes = _CODES[np.frombuffer(string.encode("ascii"), np.uint8)]
        return float(self.ratios[codes[:-1], codes[1:]].mean())


def _pair_counts(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one; the last row and column stand for all other characters."""
    size = len(SYMBOLS) + 1
    # Pairs across strings involve the separator, which no candidate holds.
    codes = _CODES[np.minimum(np.frombuffer("\x7f".join(strings).encode("ascii", "replace"), np.uint8), 127)]
    return np.bincount(codes[:-1] * size + codes[1:], minlength=size * size)


def _log_chances(counts: np.ndarray) -> np.ndarray:
    """Log probability of each character after each other one, smoothed by one count."""
    size = len(SYMBOLS) + 1
    counts = counts.reshape(size, size) + 1.0
    counts[:, -1] = 1.0
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def labelled_pairs(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of characters in the random and in the ordinary strings of all texts, each string once per text."""
    size = (len(SYMBOLS) + 1) ** 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if not text:
                    continue
                random = {re.split(r"[^A-Za-z0-9+/_-]+", text[start:end].rstrip("=\"'"))[-1]
                          for _, start, end in known_secrets(text)}
                random = [string for string in random if len(string) >= 12]
                # Known secrets may be of few forms. Others are as random in the other case.
                counts[0] += _pair_counts(random + [string.swapcase() for string in random])
                counts[1] += _pair_counts(list(set(ORDINARY.findall(text)).difference(random)))
        label, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(counts[label, pair])], ["label", "pair", "n"])

    rows = (documents.select("text").mapInArrow(count, "label long, pair long, n long")
            .groupBy("label", "pair").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((2, size), np.int64)
    counts[rows["label"], rows["pair"]] = rows["n"]
    return counts[0], counts[1]


def random_strings(text: str, model: RandomnessModel, known: list[Span]) -> list[Span]:
    """Spans that look random and that no known form covers."""
    def is_secret(start: int, end: int) -> bool:
        return all(end <= s or start >= e for _, s, e in known) and model.score(text[start:end]) > model.threshold

    found = []
    for match in CANDIDATE.finditer(text):
        spans = [match.span()]
        if not is_secret(*spans[0]):
            # A key may end a path or stand beside a known form.
            spans = [part.span() for part in PART.finditer(text, *match.span()) if is_secret(*part.span())]
        found += [("random", *span) for span in spans]
    return found


def find_secrets(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id, spans`` of every document; a span is ``kind, begin, end``.

    ``threshold`` is the least mean log-likelihood ratio of a random string.
    """
    random, ordinary = labelled_pairs(documents)
    model = RandomnessModel.fit(random, ordinary, threshold) if random.any() and ordinary.any() else None
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                spans = known_secrets(text or "")
                if model and text:
                    spans += random_strings(text, model, spans)
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append([{"kind": k, "begin": b, "end": e} for k, b, e in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, span_type)], ["doc_id", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<kind: string, begin: long, end: long>>")
