"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from invrecon.llm.spelling import spelling_variants, word_occurrences


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(a) == len(b)):] == long[same + 1:]


def by_brute_force(words: list[str]) -> set[tuple]:
    n = {word: count for word, count in Counter(words).items() if len(word) >= 7 and count >= 2}
    near = {word: [] for word in n}
    for a, b in itertools.combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {word: min(others, key=lambda other: (-n[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if n[other] >= 10 * n[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n[word], len(near[word]), n.get(form.get(word))) for word in n}


def test_variants_are_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["aaaaaaaa", "aaaaaaa", "aabaaaa", "baaaaaa", "x" * 90, "x" * 91, "x" * 50 + "y" + "x" * 39, "ééééééé", "éééééééé"]
    for _ in range(250):   # words that differ from earlier ones by an edit or two, with runs of equal letters
        word = list(rng.choice(words))
        at = rng.randrange(len(word))
        word[at:at + rng.randrange(2)] = rng.choice(["", "a", "b", "é"])
        words.append("".join(word))
    rows = [word for word in words for _ in range(rng.choice([1, 2, 3, 25, 300]))]
    found = spelling_variants(spark.createDataFrame([(word,) for word in [*rows, None, ""]], "word string")).collect()
    expected = by_brute_force(rows)
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert any(row.form != row.root for row in found if row.form)


def test_words_are_runs_of_letters(documents):
    found = word_occurrences(documents((1, "CafÉ it's ABC1def 中"), (2, None), (3, ""), (1, "x"), (1, "x"))).collect()
    assert sorted(map(tuple, found)) == [(1, "abc"), (1, "cafÉ"), (1, "def"), (1, "it"), (1, "s"), (1, "x"), (1, "x")]


def test_no_words_give_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
