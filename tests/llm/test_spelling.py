"""Spelling variants against a comparison of all pairs of words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from storeline.llm.spelling import SYMBOLS, group_spellings, neighbourhoods
from tests.llm.test_operators import ODD, documents


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected_groups(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)))
    words = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    found = {}
    for word, n in words.items():
        near = [other for other in words if one_edit_apart(word, other)]
        best = min(near, key=lambda other: (-words[other], other), default=None)
        form = best if best and words[best] >= 2 * n else None
        found[word] = [n, len(near), form, words.get(form)]
    for word, row in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        row.append(root)
    return {word: tuple(row) for word, row in found.items()}


def misspelled_words(seed):
    choice, texts = random.Random(seed), []
    for _ in range(25):
        word = "".join(choice.choice("aabcdeéÉ") for _ in range(choice.choice([5, 6, 9])))
        for times in (40, 9, 4, 3):
            texts.append(" ".join([word] * times))
            at = choice.randrange(len(word) + 1)
            word = word[:at] + choice.choice(["", "a", "z", "é"]) + word[at + choice.choice([0, 1]):]
    return texts


# Few symbols make many words meet whose originals are far apart.
@pytest.mark.parametrize("texts", [misspelled_words(1), misspelled_words(2) + ODD, [], [None, ""],
                                   ["Hello hello HELLO, hellq hellq-hellq"] * 2,
                                   ["a" * 30_000 + " " + "a" * 29_999 + " " + "a" * 30_000 + "b"] * 3,
                                   [" ".join("abcdefgh" * 7 + "x" * n for n in (7, 8, 8, 8, 8, 8, 9, 10, 11, 12))] * 3])
def test_groups_equal_a_comparison_of_all_pairs(spark, texts):
    rows = group_spellings(documents(spark, texts)).collect()
    found = {row.word: (row.n, row.n_near, row.form, row.form_n, row.root) for row in rows}
    assert len(found) == len(rows) and found == expected_groups(texts)


def test_the_alphabet_is_reduced():
    whole, owner, found = neighbourhoods(["abcdefgh", "", "aab"])
    assert len(whole) == 3 and set(owner) == {0, 2}
    assert len(set(found[owner == 0])) == (owner == 0).sum() <= 8 * SYMBOLS
