"""Words that are probably misspelt, each with the common word it stands for.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such an edit changes at most two letter counts by one, so near words
lie close together in the space of letter counts, whatever the place of the
edit. K-d trees over these counts, one for each word length, find all words in
reach; the order of letters is compared only for those.

A coarse tree deals the vocabulary into cells, and every word is sent to each
cell whose box it reaches. Within a cell a fine tree finds the neighbours. The
coarse tree is fitted to a bounded sample of words, which only decides how even
the cells are: any tree finds the same neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupaudit.functions.joins import materialize

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters of Latin-1, two signs in their midst included, once A to Z are lower-cased.
LETTERS = "[a-zÀ-ÿ]"

#: Letters that are counted together when their code points are equal by this modulus.
COUNTED = 32
#: Words in a leaf of the fine tree.
LEAF_WORDS = 16
#: Words of the sample that the coarse tree is fitted to, about.
SAMPLE_WORDS = 20_000
#: Words whose neighbours are looked up at once.
STEP = 1024


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: how often each word of at least ``min_letters`` letters occurs, if ``min_count`` times or more."""
    lowered = F.translate(F.col(text), CAPITALS, CAPITALS.lower())
    words = F.regexp_extract_all(lowered, F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


class LetterTree:
    """A k-d tree over letter counts, which are written as one bit for each step from 0 to 1 and from 1 to 2.

    Each inner node splits at one such step. Words that lie on the other side of
    ``k`` splits differ in at least ``k`` letter counts.
    """

    def __init__(self, counts: np.ndarray, most: int):
        self.nodes: list = []
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), most)
        self.nodes = np.array(self.nodes, dtype=np.int64).reshape(-1, 3)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, most: int) -> int:
        if len(rows) > most:
            set_bits = np.unpackbits(counts[rows].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            bit = int(np.abs(2 * set_bits - len(rows)).argmin())
            if 0 < set_bits[bit] < len(rows):
                node = len(self.nodes)
                self.nodes.append(None)
                high = (counts[rows] >> np.uint64(bit)) & np.uint64(1) == 1
                self.nodes[node] = (bit, self._grow(counts, rows[~high], most), self._grow(counts, rows[high], most))
                return node
        self.leaves.append(rows)
        return -len(self.leaves)

    def reach(self, counts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``counts`` and a leaf whose box is at most ``radius`` away."""
        row, at, away = np.arange(len(counts)), np.full(len(counts), self.root), np.zeros(len(counts), dtype=np.int8)
        rows, leaves = [], []
        while len(row):
            leaf = at < 0
            rows.append(row[leaf])
            leaves.append(-1 - at[leaf])
            row, at, away = row[~leaf], at[~leaf], away[~leaf]
            split = self.nodes[at]
            side = ((counts[row] >> split[:, 0].astype(np.uint64)) & np.uint64(1)).astype(np.int64)
            same, other, crosses = split[np.arange(len(at)), 1 + side], split[np.arange(len(at)), 2 - side], away < radius
            row = np.concatenate([row, row[crosses]])
            at = np.concatenate([same, other[crosses]])
            away = np.concatenate([away, away[crosses] + 1])
        return np.concatenate(rows or [row]), np.concatenate(leaves or [at])


def letter_matrix(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """For each word 64 bits that tell which letters occur once and which twice or more."""
    cells = np.arange(len(letters))[:, None] * COUNTED + letters % COUNTED
    counts = np.bincount(cells.ravel(), minlength=len(letters) * COUNTED).reshape(-1, COUNTED)
    return np.packbits(np.stack([counts > 0, counts > 1], axis=2).reshape(-1, 2 * COUNTED), axis=1, bitorder="little").view(np.uint64).ravel()


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns each word of ``a`` into the word of ``b`` in the same row."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= short.shape[1]


def by_length(words: list[str]) -> dict[int, np.ndarray]:
    """The rows that hold words of each length."""
    lengths = np.array([len(w) for w in words])
    return {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}


def to_cells(batches: Iterator[pa.RecordBatch], trees: dict[int, LetterTree]) -> Iterator[pa.RecordBatch]:
    """Send each word to its own cell and, as a visitor, to all cells that may hold words near it."""
    whole = LetterTree(np.zeros(1, dtype=np.uint64), 1)
    for batch in batches:
        words = batch.column("word").to_pylist()
        for length, rows in by_length(words).items():
            counts = letter_counts(letter_matrix([words[i] for i in rows]))
            for other in (length - 1, length, length + 1):
                tree = trees.get(other, whole)
                row, leaf = tree.reach(counts, 2 if other == length else 1)
                home = np.full(len(rows), -1)
                if other == length:
                    at, own = tree.reach(counts, 0)
                    home[at] = own
                sent = batch.take(pa.array(rows[row]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), other)), pa.array(leaf), pa.array(home[row] == leaf), sent.column("word"), sent.column("n")],
                    names=["length", "leaf", "at_home", "word", "n"],
                )


def near_words(cell: pa.Table) -> pa.Table:
    """For each word sent to a cell, how many of the cell's own words are near it, and the most frequent of them."""
    cell = cell.sort_by("word")
    words, n, at_home = cell.column("word").to_pylist(), cell.column("n").to_numpy(), cell.column("at_home").to_numpy()
    own = np.flatnonzero(at_home)
    found = []
    if len(own):
        letters = letter_matrix([words[i] for i in own])
        counts = letter_counts(letters)
        tree = LetterTree(counts, LEAF_WORDS)
        members, sizes = np.concatenate(tree.leaves), np.array([len(leaf) for leaf in tree.leaves])
        starts = np.cumsum(sizes) - sizes
        for length, rows in by_length(words).items():
            radius = 2 if length == letters.shape[1] else 1
            for start in range(0, len(rows), STEP):
                asked = rows[start : start + STEP]
                asked_letters = letter_matrix([words[i] for i in asked])
                asked_counts = letter_counts(asked_letters)
                row, leaf = tree.reach(asked_counts, radius)
                held = sizes[leaf]
                place = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
                row, member = np.repeat(row, held), members[np.repeat(starts[leaf], held) + place]
                close = np.bitwise_count(asked_counts[row] ^ counts[member]) <= radius
                row, member = row[close], member[close]
                near = one_edit_apart(asked_letters[row], letters[member])
                found.append((asked[row[near]], own[member[near]]))
    row, other = (np.concatenate(side) for side in zip(*found)) if found else (own, own)
    order = np.lexsort((other, -n[other], row))
    row, other = row[order], other[order]
    asked, first, times = np.unique(row, return_index=True, return_counts=True)
    best = other[first]
    return pa.table({"word": cell.column("word").take(pa.array(asked)), "n_near": pa.array(times), "near_word": cell.column("word").take(pa.array(best)), "near_n": pa.array(n[best])})


def neighbours(vocabulary: DataFrame, cell_words: int = 40_000) -> DataFrame:
    """``word, n_near, best``: for each word with near words their number and the most frequent, as ``(-n, word)``.

    ``vocabulary`` has distinct words and their ``n``. Cells hold about
    ``cell_words`` words; only words with the very same letters are never parted.
    """
    total = vocabulary.count()
    drawn = F.pmod(F.xxhash64("word"), F.lit(1 + total // SAMPLE_WORDS)) == 0
    sample = [r.word for r in vocabulary.filter(drawn).select("word").collect()]
    most = max(1, cell_words * len(sample) // max(total, 1))
    trees = {length: LetterTree(letter_counts(letter_matrix([sample[i] for i in rows])), most) for length, rows in by_length(sample).items()}
    for tree in trees.values():
        tree.leaves = []
    sent = vocabulary.select("word", "n").mapInArrow(lambda batches: to_cells(batches, trees), "length long, leaf long, at_home boolean, word string, n long")
    near = sent.groupBy("length", "leaf").applyInArrow(near_words, "word string, n_near long, near_word string, near_n long")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word"))).alias("best"))


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word of the texts, with the word it is probably a misspelling of.

    Words are maximal runs of Latin letters, A to Z lower-cased, of at least
    ``min_letters`` letters that occur ``min_count`` times or more in all texts.
    ``n_near`` counts the words one edit away. ``form`` is the most frequent of
    them (of equal ones the first by code points) if it is at least ``ratio``
    times as frequent as the word, else null; ``form_n`` is its frequency.
    ``root`` follows forms to the last one. Null and empty texts have no words,
    and an empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    vocabulary = materialize(word_counts(docs, text, min_letters, min_count))
    best = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    words = materialize(
        vocabulary.join(neighbours(vocabulary), "word", "left").select(
            "word", best["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), (-best["n"]).alias("form_n")
        )
    )
    # Each form is ``ratio`` times as frequent as the one before, and each join doubles the steps taken.
    steps = math.log(words.agg(F.max("n")).first()[0] or 1, ratio)
    onward = words.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = onward.select(F.col("word").alias("root"), F.col("root").alias("further"))
        onward = onward.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return words.join(onward, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
