"""Quality rules on whole texts: size, symbols, repeated lines and repeated passages.

Passages that a text repeats are found with a suffix array over its words. Two
neighbouring suffixes share their longest common prefix; an interval of such
neighbours is one repeated substring, and extending it to the full common
prefix makes it maximal. The spans of all maximal repeats are joined, and a text
fails when they cover too much of it or when one of them is too long.

The suffix array is built for many texts at once: words become numbers, each
text has numbers of its own, and ranks of prefixes double in length
until no two suffixes tie. When a doubling parts two neighbours, their common prefix
follows from that of the suffixes which parted them, so no earlier ranks are kept.
Memory is in proportion to the words, whatever they repeat; no text is cut.

Null and empty texts have no words, all counts are zero and the size rule fails
them. Equal texts get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from groupaudit.llm.workers import text_slices

SYMBOLS = b"#*$%&|<>"

#: Bytes of text whose suffixes are sorted together.
SLICE_BYTES = 1_500_000


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are of a text's words."""

    min_words: int = 20
    #: Words in a passage that counts as repeated.
    repeat_words: int = 8
    #: Most of a text that repeated passages may cover, in percent.
    max_repeated_percent: int = 30
    #: Longest single passage that may occur again, in percent of the text.
    max_longest_percent: int = 10
    #: Repeats up to this many words never fail a text by their length.
    tolerated_repeat: int = 64


MEASURES = T.StructType(
    [
        *(T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")),
        *(T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")),
    ]
)


def lowest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first..last]``, both ends included, for many such ranges."""
    found = np.empty(len(first), dtype=values.dtype)
    # Each range is covered by two stretches of the greatest power of two within it.
    power = np.frexp(last - first + 1)[1] - 1
    for k in range(power.max(initial=-1) + 1):
        at = np.flatnonzero(power == k)
        found[at] = np.minimum(values[first[at]], values[last[at] - (1 << k) + 1])
        values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return found


def repeats(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each word, the longest run of words from there that its text has elsewhere too.

    ``words`` are word numbers of texts laid end to end, ``starts`` the first
    position of each text and, last, the total. Occurrences may overlap.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    end = np.repeat(starts[1:].astype(np.int32), np.diff(starts))
    key = end * (np.int64(words.max()) + 1) + words
    order = np.argsort(key).astype(np.int32)
    key = key[order]
    ties = np.concatenate(([False], key[1:] == key[:-1]))
    # A suffix's rank is the place where its group of equal prefixes begins.
    place = np.maximum.accumulate(np.where(ties, 0, np.arange(n, dtype=np.int32)))
    rank = np.empty(n, dtype=np.int32)
    rank[order] = place
    # Words that a suffix shares with the one before it in the order; n while they tie.
    common = np.where(ties, np.int32(n), np.int32(0))
    length = 1
    while True:
        tied = ties.copy()
        tied[:-1] |= ties[1:]
        at = np.flatnonzero(tied).astype(np.int32)
        if not len(at):
            break
        suffix = order[at]
        after = suffix + np.int32(min(length, n))
        beyond = after >= end[suffix]
        after[beyond] = 0
        following = rank[after]
        following[beyond] = -1
        key = place[at] * np.int64(n + 1) + following
        by = np.argsort(key)
        key = key[by]
        order[at] = suffix = suffix[by]
        following = following[by]
        same = np.concatenate(([False], key[1:] == key[:-1]))
        del key, by, after, beyond
        parted = np.flatnonzero(ties[at] & ~same)
        left, right = following[parted - 1], following[parted]
        more = np.zeros(len(parted), dtype=np.int32)
        both = left >= 0
        more[both] = lowest(common, left[both] + 1, right[both])
        common[at[parted]] = length + more
        ties[at] = same
        place[at] = np.maximum.accumulate(np.where(same, np.int32(0), at))
        rank[suffix] = place[at]
        length *= 2
    longest = np.empty(n, dtype=np.int32)
    longest[order] = np.maximum(common, np.append(common[1:], np.int32(0)))
    return longest


def number_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts as numbers, where each text's words start (and the total), and the code points in each text's words."""
    points = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    inside = (points != 0x20) & ((points < 0x09) | (points > 0x0D))
    first = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    starts = np.searchsorted(first, bounds)
    letters = points[inside]
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[first] - np.int32(1), np.int32(len(letters))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    begins = inside & ((points & 0xC0) != 0x80)
    return words.dictionary_encode().indices.to_numpy(), starts, counts(begins, bounds)


def counts(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks are set between each two bounds."""
    return np.array([np.count_nonzero(marks[a:b]) for a, b in zip(bounds, bounds[1:])], dtype=np.int64)


def measure(texts: list[bytes | None], rules: QualityRules) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for some texts in UTF-8."""
    texts = [t or b"" for t in texts]
    words, starts, word_chars = number_words(texts)
    n_words = np.diff(starts)
    n_symbols = np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], dtype=np.int64)
    n_dup_lines = np.zeros(len(texts), dtype=np.int64)
    for i, t in enumerate(texts):
        if b"\n" in t:
            lines = [line for line in t.split(b"\n") if line.strip()]
            n_dup_lines[i] = len(lines) - len(set(lines))

    longest = repeats(words, starts)
    # Reach of the repeats that begin at or before each word; a text's first word never lies in one before it.
    here = np.arange(len(longest), dtype=np.int32)
    covered = np.maximum.accumulate(np.where(longest >= rules.repeat_words, here + longest, 0)) > here
    n_repeat_words = counts(covered, starts)
    longest_repeat = np.zeros(len(texts), dtype=np.int64)
    filled = n_words > 0
    if filled.any():
        longest_repeat[filled] = np.maximum.reduceat(longest, starts[:-1][filled])
    failed = (n_words < rules.min_words) | (100 * n_repeat_words > rules.max_repeated_percent * n_words)
    too_long = (longest_repeat > rules.tolerated_repeat) & (100 * longest_repeat > rules.max_longest_percent * n_words)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, longest_repeat, failed, ~(failed | too_long)]


def _texts(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    return batch.column(column).cast(pa.binary()).to_pylist()


def quality_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: its id and the columns of ``MEASURES``; other columns are not read."""
    rows = documents.select(id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column, SLICE_BYTES):
                columns = [pa.array(c) for c in measure(_texts(part, text_column), rules)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[id_column, *MEASURES.names])

    return rows.mapInArrow(run, T.StructType([rows.schema[0], *MEASURES.fields]))


def keep_good_documents(documents: DataFrame, text_column: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass the rules, with all their columns, filtered where they are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column, SLICE_BYTES):
                yield part.filter(pa.array(measure(_texts(part, text_column), rules)[-1]))

    return documents.mapInArrow(run, documents.schema)
