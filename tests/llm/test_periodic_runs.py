"""Runs of words against a search with every period, and extensions against direct comparison."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from groupaudit.llm import periodic_runs


def expected(words, exponent, shortest):
    """Every stretch that repeats with some period, the smallest one where several fit."""
    found, n = [], len(words)
    for period in range(1, n // exponent + 1):
        i = 0
        while i + period < n:
            end = i
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(shortest, exponent * period):
                if not any(p < period and s <= i and i + length <= s + k for s, k, p in found):
                    found.append((i, length, period))
            i = end + 1
    return sorted(found)


def repetitive(chance):
    words = [b"%d" % chance.randint(0, chance.choice([1, 3, 30])) for _ in range(chance.randint(0, 60))]
    for _ in range(chance.randint(0, 3)):
        words += words[-chance.randint(1, 6) :] * chance.randint(0, 6) + [b"z"] * chance.randint(0, 1)
    return words


@pytest.mark.parametrize(("exponent", "shortest"), [(4, 6), (2, 5), (3, 7)])
def test_runs_match_a_search_with_every_period(exponent, shortest):
    chance = random.Random(exponent)
    for _ in range(500):
        words = repetitive(chance)
        wanted = expected(words, exponent, shortest)
        assert periodic_runs.text_runs(words, exponent, shortest) == wanted
        symbols = np.unique(np.array(words, dtype=object), return_inverse=True)[1] if words else np.empty(0, dtype=np.int64)
        if len(words) > 16:
            assert periodic_runs.passage_runs(symbols, exponent, shortest, most=16) == wanted


def test_extensions_match_direct_comparison():
    text = np.random.default_rng(3).integers(0, 2, 80)
    ahead = periodic_runs.Extensions(text)
    a, b = (side.ravel() for side in np.meshgrid(np.arange(80), np.arange(80)))
    a, b = a[a != b], b[a != b]

    def common(i, j):
        length = 0
        while max(i, j) + length < 80 and text[i + length] == text[j + length]:
            length += 1
        return length

    assert ahead.common(a, b).tolist() == [common(i, j) for i, j in zip(a.tolist(), b.tolist())]


def test_documents_lose_their_repetitions(spark):
    # Made-up texts: no words, one long run, a run of two lines, and a text of one repeated word longer than one tree.
    texts = [None, "", " \n", "a b c", "x " + "y z " * 9 + "y end", "one two\nthree\n" * 4, "w " * 300_000]
    rows = [(i, text, "k", 3) for i, text in enumerate(texts)] + [(3, "a b c", "k", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs int").repartition(3)
    found = periodic_runs.find_runs(docs)
    got = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect())
    assert got == [
        (0, [], ""),
        (1, [], ""),
        (2, [], ""),
        (3, [], "a b c"),
        (3, [], "a b c"),
        (4, [(1, 19, 2)], "x y z end"),
        (5, [(0, 12, 3)], "one two three"),
        (6, [(0, 300_000, 1)], "w"),
    ]
    summary = {r.doc_id: r for r in periodic_runs.summarize_runs(found).collect()}
    assert tuple(summary[4])[1:6] == (1, 1, 19, 2, 9500)
    assert summary[4].runs_sha256 == hashlib.sha256(b"1,19,2\n").hexdigest()
    assert tuple(summary[0])[1:] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
    assert periodic_runs.summarize_runs(periodic_runs.find_runs(docs.limit(0))).count() == 0
