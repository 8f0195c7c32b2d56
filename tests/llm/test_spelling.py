"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from groupaudit.llm import spelling


def edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts, min_letters, min_count, ratio):
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts]
    counts = Counter(w for text in lowered for w in re.findall("[a-zÀ-ÿ]+", text) if len(w) >= min_letters)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in counts if edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def misspelt_texts(seed: int) -> list[str | None]:
    """Made-up words of few letters, so that many are one edit apart, some much more frequent than others."""
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcÉé", k=chance.randint(4, 8))) for _ in range(250)]
    words += ["aaaaa", "aaaab", "aaabb", "aabbb"]
    texts = [" ".join(chance.choices(words, k=60)) for _ in range(40)]
    return texts + ["aaaaa " * 2000 + "aaaab-" * 120 + "aaabb\n" * 9, None, "", "Aaaaa", "x" * 3000 + " " + "x" * 2999 + " ", "x" * 3000 + " " + "x" * 2999]


@pytest.mark.parametrize("cell_words", [10_000, 20])
def test_variants_match_all_pairs(spark, cell_words, monkeypatch):
    texts = misspelt_texts(cell_words)
    near = spelling.neighbours
    monkeypatch.setattr(spelling, "neighbours", lambda vocabulary: near(vocabulary, cell_words))
    docs = spark.createDataFrame([(t, "k", 1) for t in texts], "text string, word string, n int").repartition(3)
    rows = spelling.spelling_variants(docs, min_letters=4, min_count=2, ratio=3).collect()
    wanted = expected(texts, 4, 2, 3)
    assert len(rows) == len(wanted) and set(map(tuple, rows)) == wanted
    assert any(r.form and r.form != r.root for r in rows)


def test_no_texts_give_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("ab cd",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_a_tree_reaches_every_leaf_in_range():
    chance = np.random.default_rng(5)
    counts = chance.integers(0, 1 << 12, 400).astype(np.uint64)
    tree = spelling.LetterTree(counts, 4)
    row, leaf = tree.reach(counts, 2)
    reached = {(r, m) for r, at in zip(row.tolist(), leaf.tolist()) for m in tree.leaves[at].tolist()}
    near = np.argwhere(np.bitwise_count(counts[:, None] ^ counts[None, :]) <= 2)
    assert set(map(tuple, near.tolist())) <= reached and len(reached) < len(counts) ** 2
