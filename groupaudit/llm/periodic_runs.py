"""Passages in which a few words or lines repeat over and over, directly after each other.

A run is a stretch of words that repeats with some period and that no
neighbouring word continues. Every run contains, in one of the two
lexicographic orders, a Lyndon word as long as its period, so the longest
Lyndon word at each position gives all candidates. Each candidate is extended in
both directions by longest common extensions (LCE). These are depths of lowest
common ancestors in the suffix trees of the passage and of its reversal: the
trees are built by Ukkonen's algorithm, an Euler tour lists the leaves with the
depth at which each parts from the one before, and a table of range minima over
these depths answers a query in constant time.

Most text has no runs. In a run of exponent ``e`` and period ``p``, all groups of
three words but the first few were seen at most ``p`` words before, for at least
``(e - 1) * p - 2`` words on end. Trees are built only for passages where this holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupaudit.llm.workers import text_slices

#: Words of a passage that one pair of trees covers, as far as periods of an eighth of them go.
TREE_WORDS = 1 << 17

RUN = "struct<start: long, length: long, period: long>"


def suffix_tree(text: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's algorithm. ``text`` ends in a symbol that occurs once; all symbols are below its length.

    Returns the edges and, for each node, where the label of the edge to it
    starts and ends. An edge's key is ``node * len(text) + first symbol``.
    """
    size = len(text)
    edges: dict[int, int] = {}
    starts, ends, links = [0], [0], [0]
    node = edge = matched = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not matched:
                edge = i
            key = node * size + text[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(starts)
                starts.append(i)
                ends.append(size)
                links.append(0)
                if unlinked:
                    links[unlinked] = node
                unlinked = 0
            else:
                start = starts[child]
                length = ends[child] - start
                if matched >= length:
                    node, edge, matched = child, edge + length, matched - length
                    continue
                if text[start + matched] == symbol:
                    if unlinked:
                        links[unlinked] = node
                    matched += 1
                    break
                fork = len(starts)
                edges[key] = fork
                edges[fork * size + symbol] = fork + 1
                edges[fork * size + text[start + matched]] = child
                starts += (start, i)
                ends += (start + matched, size)
                links += (0, 0)
                starts[child] = start + matched
                if unlinked:
                    links[unlinked] = fork
                unlinked = fork
            waiting -= 1
            if node:
                node = links[node]
            elif matched:
                matched -= 1
                edge = i - waiting + 1
    return edges, starts, ends


class Extensions:
    """Longest common prefixes of any two suffixes of a sequence, by a tour of its suffix tree."""

    def __init__(self, text: np.ndarray):
        # The end comes before all other symbols, so symbols are numbered from 1.
        symbols = np.append(np.unique(text, return_inverse=True)[1] + 1, 0).tolist()
        edges, starts, ends = suffix_tree(symbols)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)[::-1]
        parents = (keys[order] // len(symbols)).tolist()
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        below: dict[int, list[int]] = {}
        for parent, child in zip(parents, children):
            below.setdefault(parent, []).append(child)
        del edges
        leaves, parted = [], []
        trail = [(child, 0) for child in below[0]]
        branch = 0
        while trail:
            node, depth = trail.pop()
            branch = min(branch, depth)
            deeper = depth + ends[node] - starts[node]
            if node in below:
                trail.extend(zip(below[node], repeat(deeper)))
            else:
                leaves.append(len(symbols) - deeper)
                parted.append(branch)
                branch = len(symbols)
        self.rank = np.empty(len(symbols), dtype=np.int64)
        self.rank[leaves] = np.arange(len(symbols))
        self.least = [np.array(parted, dtype=np.int32)]
        while (step := 1 << (len(self.least) - 1)) * 2 <= len(symbols):
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on; ``a`` and ``b`` differ everywhere."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(a), dtype=np.int64)
        for step in np.unique(level):
            at = level == step
            row = self.least[step]
            found[at] = np.minimum(row[first[at]], row[last[at] + 1 - (1 << int(step))])
        return found


def lyndon_lengths(rank: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word at each position but the last, from the ranks of the suffixes."""
    lengths = np.zeros(len(rank) - 1, dtype=np.int64)
    open_at: list[int] = []
    for i, r in enumerate(rank):
        while open_at and rank[open_at[-1]] > r:
            at = open_at.pop()
            lengths[at] = i - at
        open_at.append(i)
    return lengths


def tree_runs(text: np.ndarray, exponent: int, shortest: int) -> np.ndarray:
    """``start, length, period`` of all runs of a passage with at least that exponent and length."""
    size = len(text)
    ahead = Extensions(text)
    periods = np.concatenate([lyndon_lengths(ahead.rank.tolist()), lyndon_lengths((-ahead.rank).tolist())])
    starts = np.tile(np.arange(size), 2)
    fits = (periods > 0) & (periods * exponent <= size) & (starts + periods < size)
    starts, periods = starts[fits], periods[fits]
    if not len(starts):
        return np.empty((0, 3), dtype=np.int64)
    ends = starts + periods + ahead.common(starts, starts + periods)
    del ahead
    # Position i of the passage is position size - 1 - i of its reversal; before the first word lies the end symbol.
    starts = starts - Extensions(text[::-1]).common(size - starts, size - starts - periods)
    length = ends - starts
    found = length >= np.maximum(shortest, exponent * periods)
    return np.unique(np.stack([starts, length, periods], axis=1)[found], axis=0)


def extended(text: np.ndarray, start: int, length: int, period: int) -> tuple[int, int, int]:
    """The whole run of which a part was found."""
    end, step = start + length, 1 << 16
    while end < len(text):
        later = text[end : end + step]
        differs = np.flatnonzero(later != text[end - period : end - period + len(later)])
        end += int(differs[0]) if len(differs) else len(later)
        if len(differs):
            break
    while start:
        earlier = text[max(0, start - step) : start]
        differs = np.flatnonzero(earlier != text[start - len(earlier) + period : start + period])
        start -= len(earlier) - 1 - int(differs[-1]) if len(differs) else len(earlier)
        if len(differs):
            break
    return start, end - start, period


def passage_runs(text: np.ndarray, exponent: int, shortest: int, most: int = TREE_WORDS) -> list[tuple[int, int, int]]:
    """All runs of a passage, a long one in overlapping parts first so that memory stays bounded.

    Every run with a period of up to ``most / (2 * exponent)`` has enough words in
    one of the parts to be found there. Longer periods need trees of the whole
    passage, unless one run leaves no room for them: two runs share fewer words
    than their periods add up to.
    """
    if len(text) <= most:
        return list(map(tuple, tree_runs(text, exponent, shortest).tolist()))
    found = set()
    for first in range(0, len(text) - most // 2, most // 2):
        part = text[first : first + most]
        for start, length, period in tree_runs(part, exponent, shortest).tolist():
            whole = 0 < start and start + length < len(part)
            found.add((first + start, length, period) if whole else extended(text, first + start, length, period))
    room = (exponent - 1) * most // (2 * exponent)
    if not any(len(text) - length + period <= room for _, length, period in found):
        found |= set(map(tuple, tree_runs(text, exponent, shortest).tolist()))
    return sorted(found)


def repetitive_passages(words: np.ndarray, exponent: int) -> list[tuple[int, int]]:
    """``start, end`` of disjoint passages that together hold all runs of at least that exponent."""
    if len(words) < 4:
        return []
    base = np.uint64(words.max() + 1)
    symbols = words.astype(np.uint64)
    # Groups that share a number by overflow only make a passage longer.
    groups = (symbols[:-2] * base + symbols[1:-1]) * base + symbols[2:]
    order = np.argsort(groups, kind="stable")
    again = groups[order[1:]] == groups[order[:-1]]
    since = np.full(len(groups), len(words))
    since[order[1:][again]] = (order[1:] - order[:-1])[again]
    inside = since < len(words)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        starts, ends = edges[::2], edges[1::2]
        # The longest period for which a stretch of known groups is long enough.
        longest = (ends - starts + 2) // (exponent - 1)
        near = np.zeros(len(groups), dtype=bool)
        near[inside] = since[inside] <= np.repeat(longest, ends - starts)
        if np.array_equal(near, inside):
            break
        inside = near
    passages: list[tuple[int, int]] = []
    for start, end in zip(np.maximum(starts - longest, 0).tolist(), (ends + 2).tolist()):
        while passages and start <= passages[-1][1]:
            start = min(start, passages.pop()[0])
        passages.append((start, end))
    return passages


def text_runs(words: list[bytes], exponent: int, shortest: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs of a text, in the order of starts and periods."""
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    symbols = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    found = []
    for first, last in repetitive_passages(symbols, exponent):
        found += [(first + start, length, period) for start, length, period in passage_runs(symbols[first:last], exponent, shortest)]
    return sorted(found)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, of each run only its first period."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def find_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", exponent: int = 4, shortest: int = 6) -> DataFrame:
    """For each document its runs and its text without the repetitions.

    Returns the id, ``runs`` (an array of ``start, length, period`` in words,
    ordered by start and period) and ``collapsed``. Words are parted by spaces and
    the control characters 9 to 13. A run has at least ``exponent`` periods, two
    at least, and ``shortest`` words, five at least. Null and empty texts have no runs and an
    empty ``collapsed``; repeated rows are answered each for itself.
    """
    if exponent < 2 or shortest < 5:
        raise ValueError("runs have at least 2 periods and 5 words")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 32 << 20):
                all_runs, texts = [], []
                for content in part.column("text").to_pylist():
                    words = (content or "").encode().split()
                    runs = text_runs(words, exponent, shortest)
                    all_runs.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    texts.append(collapsed(words, runs).decode())
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(all_runs, kind), pa.array(texts, pa.string())], names=["id", "runs", "collapsed"])

    kind = docs.schema[id].dataType.simpleString()
    found = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(search, f"id {kind}, runs array<{RUN}>, collapsed string")
    return found.withColumnRenamed("id", id)


def summarize_runs(found: DataFrame, id: str = "doc_id") -> DataFrame:
    """One row per document of ``find_runs``: its strongest run, and checksums of all runs and of what is left.

    The strongest run has the most periods; of equals the first, then the one with
    the shortest period. ``exponent_milli`` is its number of periods in thousandths.
    All four are null without runs. A run enters ``runs_sha256`` as a line
    ``start,length,period``.
    """
    strongest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("strongest", strongest).select(
        id,
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.floor(1000 * F.col("strongest.length") / F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
