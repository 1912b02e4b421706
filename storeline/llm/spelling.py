"""Group the spelling variants of a corpus's words.

Two words are near when one inserted, deleted or replaced character turns one
into the other. They are found in a reduced alphabet:

1. Every letter is hashed to one of a few symbols, which shortens the list of
   strings that one edit can lead to.
2. Each reduced word generates its neighbourhood: the word itself (edits that
   the reduction hides), every symbol replaced, and every symbol left out. An
   insertion is the other word's deletion, and a replacement by a lower symbol
   is the other word's replacement by a higher one, so these halves of the
   neighbourhood are left to the other word. Together all neighbourhoods are
   covered in full, and every pair meets once.
3. The neighbourhoods are joined with the reduced vocabulary, and the original
   words of each pair are compared.

Strings of the neighbourhood are held as 64-bit hashes, which a long word yields
in time and memory proportional to its length. A collision only adds a pair
for the comparison to reject.

Defined results: null texts have no words. Repeated documents count as often
as they occur. An empty corpus has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.arrays import mix, text_slices
from storeline.llm.store import written

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 8
LONG = 64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20


def word_counts(documents: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` of all runs of letters in the texts, A-Z lower-cased, that are long and frequent enough."""
    words = documents.select(F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def neighbourhoods(words: list[str], symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each reduced word, then each word's share of its neighbourhood as ``owner, hash`` rows.

    No string occurs twice in a neighbourhood: leaving out either of two equal
    neighbours gives the same string, so only the last of them is left out.
    """
    first = np.cumsum([0, *map(len, words)])
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    values = (mix(codes) % np.uint64(symbols)).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), np.diff(first))
    powers = np.full(int(np.diff(first).max(initial=0)) + 1, _BASE, np.uint64)
    powers[0] = 1
    place = np.multiply.accumulate(powers)[np.arange(len(codes)) - first[owner]]
    digits = mix(np.arange(1, symbols + 1, dtype=np.uint64))
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(digits[values] * place, dtype=np.uint64))
    whole = sums[first[1:]] - sums[first[:-1]]
    last = np.append((values[1:] != values[:-1]) | (owner[1:] != owner[:-1]), len(codes) > 0)[:len(codes)]
    # Leaving out a symbol moves all later ones one place forward, which divides their part by the base.
    deleted = (sums[:-1] - sums[first[owner]]) + (sums[first[owner + 1]] - sums[1:]) * np.uint64(_BASE_INVERSE)
    owners, found = [owner[last]], [deleted[last]]
    for symbol in range(1, symbols):
        lower = np.flatnonzero(values < symbol)
        owners.append(owner[lower])
        found.append(whole[owner[lower]] + (digits[symbol] - digits[values[lower]]) * place[lower])
    return whole, np.concatenate(owners), np.concatenate(found)


def _lister(symbols: int, carried: list[str], with_edits: bool) -> Callable:
    """Lists words under the hash of their reduced form, and, if asked, of all strings in their neighbourhood."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "word", _BLOCK // symbols):
            whole, owner, found = neighbourhoods(batch.column("word").to_pylist(), symbols)
            if not with_edits:
                owner, found = owner[:0], found[:0]
            taken = pa.array(np.append(np.arange(len(whole)), owner))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(whole, found).view(np.int64)), pa.array(np.arange(len(taken)) >= len(whole)),
                 *(batch.column(name).take(taken) for name in carried)], ["key", "edited", *carried])
    return rows


def _meeting(words: DataFrame, carried: list[str], symbols: int) -> DataFrame:
    """Pairs of words whose reduced forms are at most one edit apart, each once.

    Of each word only the ``carried`` columns are kept, with ``a_`` or ``b_`` before their names.
    """
    schema = f"key long, edited boolean, {', '.join(f'{c} {words.schema[c].dataType.simpleString()}' for c in carried)}"
    one, other = (words.mapInArrow(_lister(symbols, carried, edits), schema)
                  .withColumnsRenamed({c: f"{side}_{c}" for c in carried}) for side, edits in (("a", False), ("b", True)))
    # Words with the same reduced form meet from both sides.
    return one.drop("edited").join(other, "key").where(F.col("edited") | (F.col(f"a_{carried[0]}") < F.col(f"b_{carried[0]}")))


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Every pair of the distinct ``word, n`` that are one edit apart, once, as ``a_word, a_n, b_word, b_n``.

    Words longer than ``LONG`` have many neighbours, each of which would carry a
    copy of the word. They meet by an id instead, and are fetched for the pairs.
    """
    columns = ["a_word", "a_n", "b_word", "b_n"]
    long = words.where(F.char_length("word") >= LONG).withColumn("id", F.xxhash64("word"))
    fetched = _meeting(long, ["id"], symbols)
    for side in "ab":
        fetched = fetched.join(long.withColumnsRenamed({c: f"{side}_{c}" for c in long.columns}), f"{side}_id")
    pairs = (_meeting(words.where(F.char_length("word") <= LONG), ["word", "n"], symbols).select(columns)
             .unionByName(fetched.where(F.greatest(F.char_length("a_word"), F.char_length("b_word")) > LONG).select(columns)))
    return pairs.where(F.levenshtein("a_word", "b_word", 1) == 1)


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word of ``word, form`` (null: none), the root being the last form reached.

    Every step doubles the distance that all words have covered.
    """
    found = written(forms.select("word", F.col("form").alias("root")).where("root is not null"), "spelling-roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        found = moved.select("word", "root")


def group_spellings(documents: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each word with the form that it is a variant of: ``word, n, n_near, form, form_n, root``.

    ``n_near`` counts the near words. ``form`` is the most frequent of them (of
    equal ones the first in code-point order) if it is at least ``ratio`` (2 or
    more) times as frequent as the word, else null. ``root`` is the last form
    reached from the word by following forms, or the word itself.
    """
    words = written(word_counts(documents, min_length, min_count), "spelling-words")
    pairs = near_words(words)
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("a_word").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b_word").alias("form")).alias("near")),
        F.struct(F.col("b_word").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a_word").alias("form")).alias("near"))))).select("col.*")
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    often = -F.col("best.less") >= ratio * F.col("n")
    forms = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")), "spelling-forms")
    return forms.join(follow_forms(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))
