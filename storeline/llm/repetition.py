"""Quality rules from repetition inside a text.

A suffix array over each text's words, with the longest common prefixes of
neighbouring suffixes, shows every maximal repeated run of words. A text is
rejected when repeated runs cover too much of it or when one run is too
long. Two plain rules come first: a least number of words, and a limit on
words in short windows that occur more than once.

Defined results: a null or empty text has no words and fails the least
length. Each row is judged by its own text, so repeated rows get equal
verdicts. Other columns pass through ``keep_good_texts`` untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storeline.llm.arrays import IS_SPACE, SPACES, Words, counts_between, find_words, text_slices, utf8, word_hashes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RepetitionLimits:
    """Least words a text needs; window length and percentage of words in repeated
    windows; and, for maximal repeats of at least ``min_repeat`` words, the percentage
    of words they may cover and the longest one allowed.

    Clean texts repeat phrases and standard lines of up to 13 words, which the window rule
    limits. Longer repeats are pasted passages, and less of them is allowed."""
    min_words: int = 10
    window: int = 5
    max_window_percent: int = 20
    min_repeat: int = 16
    max_covered_percent: int = 10
    max_repeat: int = 50


def longest_repeats(tokens: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run starting there that also starts elsewhere in its text.

    Ranks of runs of 1, 2, 4, ... words come from prefix doubling, in which
    only positions whose rank is still shared take part. The final order is
    the suffix array; common prefixes of neighbours are read off the ranks of
    each doubling step.
    """
    n = len(tokens)
    if n == 0:
        return np.zeros(0, np.int64)
    order = np.lexsort((tokens, text))
    changed = np.ones(n, bool)
    changed[1:] = (tokens[order[1:]] != tokens[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    rank = np.empty(n, np.int64)
    heads = np.flatnonzero(changed)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    levels, length = [rank], 1
    text_end = np.searchsorted(text, text, side="right")
    active = _shared(order, changed)
    while len(active):
        following = active + length
        # Past the end of a text sorts first, so that a suffix precedes its extensions.
        second = np.where(following < text_end[active], rank[np.minimum(following, n - 1)], -1)
        by = np.lexsort((second, rank[active]))
        active, second = active[by], second[by]
        first = rank[active]
        new_group = np.ones(len(active), bool)
        new_group[1:] = first[1:] != first[:-1]
        split = new_group.copy()
        split[1:] |= second[1:] != second[:-1]
        place = np.arange(len(active))
        group_start = np.maximum.accumulate(np.where(new_group, place, 0))
        subgroup_start = np.maximum.accumulate(np.where(split, place, 0))
        rank = rank.copy()
        rank[active] = first + subgroup_start - group_start
        levels.append(rank)
        length *= 2
        active = _shared(active, split)
    suffixes = np.argsort(rank)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    same_text = text[left] == text[right]
    for level in range(len(levels) - 1, -1, -1):
        inside = same_text & (left < text_end[suffixes[:-1]]) & (right < text_end[suffixes[1:]])
        at = np.flatnonzero(inside)
        equal = at[levels[level][left[at]] == levels[level][right[at]]]
        common[equal] += 1 << level
        left[equal] += 1 << level
        right[equal] += 1 << level
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, suffixes[:-1], common)
    np.maximum.at(longest, suffixes[1:], common)
    return longest


def _shared(positions: np.ndarray, starts_group: np.ndarray) -> np.ndarray:
    """Those positions whose group has more than one member."""
    alone = starts_group & np.append(starts_group[1:], True)
    return positions[~alone]


def covered_words(starts: np.ndarray, lengths: np.ndarray, words: Words) -> np.ndarray:
    """Per text, how many words lie in the union of the given runs."""
    depth = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + lengths, -1)
    return counts_between(np.cumsum(depth[:-1]) > 0, words.first)


def repeated_lines(text: str | None) -> int:
    """Lines that hold a word and equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(SPACES.decode())]
    return len(lines) - len(set(lines))


def repetition_figures(texts: pa.Array, limits: RepetitionLimits) -> dict[str, np.ndarray]:
    data, offsets = utf8(texts)
    words = find_words(data, offsets)
    n_words = np.diff(words.first)
    longest = longest_repeats(word_hashes(data, words), words.text)
    windows = np.flatnonzero(longest >= limits.window)
    repeats = np.flatnonzero(longest >= limits.min_repeat)
    in_windows = covered_words(windows, np.full(len(windows), limits.window), words)
    covered = covered_words(repeats, longest[repeats], words)
    longest_repeat = np.zeros(len(n_words), np.int64)
    np.maximum.at(longest_repeat, words.text, longest)
    failed = (n_words < limits.min_words) | (100 * in_windows > limits.max_window_percent * n_words)
    repetitive = (100 * covered > limits.max_covered_percent * n_words) | (longest_repeat > limits.max_repeat)
    return {
        "n_words": n_words,
        "word_chars": counts_between(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": counts_between(SYMBOLS[data], offsets),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": in_windows,
        "base_failed": failed,
        "kept": ~failed & ~repetitive,
        "covered_words": covered,
        "longest_repeat": longest_repeat,
    }


FIGURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, covered_words long, longest_repeat long")


def judge_repetition(documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per document: its id, the repetition figures, and whether it is kept."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            figures = repetition_figures(batch.column("text"), limits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, figures.values())], ["doc_id", *figures])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, {FIGURES}")


def keep_good_texts(documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The documents that pass, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(repetition_figures(batch.column("text"), limits)["kept"]))

    return documents.mapInArrow(keep, documents.schema)
