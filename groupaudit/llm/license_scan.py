"""Find licence notices in documents, exactly copied or slightly changed.

Notices and documents are compared on shingles of five words, letters and
digits only, in lower case. Overlapping windows as long as a notice get MinHash
signatures; equal bands of two minima retrieve the notices a window may hold. The
number of bands follows from the least similarity that a window over a match can
have, so that a match is retrieved with the set probability. A retrieved notice is
then verified: the window has to contain at least 80% of its shingles.

Most texts hold too few of any notice's shingles, wherever they lie, for a match.
They are told by a lookup of their shingles and get no signatures.

Licences resemble and quote each other. Where notices of several match the same words, the
one that explains most of them counts. The whole text is scanned. A null or blank text, or one shorter than a shingle,
has no notices. A notice that occurs several times is reported once, at the place
that holds most of it, the first of equals.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from groupaudit.llm.workers import text_slices

SHINGLE_WORDS = 5
CONTAINED = 0.8

#: Share of matches whose windows may fail to meet in any band.
MISSED = 1e-4
SLICE_BYTES = 2_000_000

#: Notices and full texts by SPDX identifier; a licence may have several.
NOTICES: dict[str, list[str]] = json.loads(Path(__file__).with_name("license_notices.json").read_text(encoding="utf-8"))

#: Bytes that are no letter or digit become spaces; those above 127 are parts of letters.
_WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)


def word_numbers(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word of the texts, a zero after each text; and where each text begins."""
    split = [(t or b"").lower().translate(_WORDS_ONLY).split() for t in texts]
    flat = pa.array([w for words in split for w in [*words, b""]], type=pa.binary()).dictionary_encode()
    numbers = np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in flat.dictionary.to_pylist()], dtype=np.uint64)
    return numbers[flat.indices.to_numpy()], np.concatenate(([0], np.cumsum([len(w) + 1 for w in split])))[:-1].astype(np.int64)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for the shingle that begins at each word; a shingle over a text's end has the largest number."""
    n = len(words) - SHINGLE_WORDS + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, over = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=bool)
    for k in range(SHINGLE_WORDS):
        out = (out ^ words[k : k + n]) * np.uint64(0x9E3779B185EBCA87)
        out ^= out >> np.uint64(32)
        over |= words[k : k + n] == 0
    out[over] = _LARGEST
    return out


def windowed_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width - 1`` after it, as far as there are any."""
    low, span = np.concatenate((values, np.full(width, _LARGEST))), 1
    while span < width:
        more = min(span, width - span)
        low, span = np.minimum(low[:-more], low[more:]), span + more
    return low[: len(values)]


class Scanner:
    """Notices, grouped by their number of shingles, with the bands that retrieve them."""

    def __init__(self, notices: Mapping[str, list[str]]):
        self.notices = []
        for name, texts in notices.items():
            for text in texts:
                hashes = shingle_hashes(word_numbers([text.encode()])[0])
                self.notices.append((name, np.unique(hashes[hashes != _LARGEST])))
        self.groups: dict[int, list[int]] = {}
        for i, (name, shingles) in enumerate(self.notices):
            if not len(shingles):
                raise ValueError(f"a notice of {name} is shorter than {SHINGLE_WORDS} words")
            self.groups.setdefault(len(shingles), []).append(i)
        random = np.random.default_rng(1)
        most = 2 * max(self.bands(size) for size in self.groups)
        self.factors = random.integers(1, 1 << 63, most, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.needed = np.array([math.ceil(CONTAINED * len(shingles)) for _, shingles in self.notices])
        # Each notice's shingles in one sorted list, and a table of their first bits that rules out nearly all others.
        every, owner = np.concatenate([s for _, s in self.notices]), np.repeat(np.arange(len(self.notices)), [len(s) for _, s in self.notices])
        order = np.argsort(every, kind="stable")
        self.known, self.owner = every[order], owner[order]
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.known >> np.uint64(42)] = True

    def possible(self, hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Pairs of a text and a notice, as ``text * notices + notice``, where the text has enough of the notice's shingles."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        low, high = np.searchsorted(self.known, hashes[at]), np.searchsorted(self.known, hashes[at], side="right")
        times = high - low
        texts = np.repeat(np.searchsorted(begins, at, side="right") - 1, times)
        places = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        pairs, n = np.unique(texts * len(self.notices) + self.owner[places], return_counts=True)
        return pairs[n >= self.needed[pairs % len(self.notices)]]

    @staticmethod
    def stride(size: int) -> int:
        return max(1, size // 8)

    @classmethod
    def bands(cls, size: int) -> int:
        """Bands of two minima with which a match is missed with probability ``MISSED`` at most."""
        shared = math.ceil(CONTAINED * size) - cls.stride(size) // 2
        similarity = shared / (2 * size - shared)
        return 1 if similarity == 1 else math.ceil(math.log(MISSED) / math.log(1 - similarity**2))

    def _minimum(self, hashes: np.ndarray, turn: int) -> np.ndarray:
        mixed = hashes * self.factors[turn]
        mixed ^= mixed >> np.uint64(29)
        mixed[hashes == _LARGEST] = _LARGEST
        return mixed

    def candidates(self, hashes: np.ndarray, wanted: set[int]) -> Iterator[tuple[int, int]]:
        """Notice, of those wanted, and first shingle of each window that shares a band with it."""
        groups = {size: chosen for size, members in self.groups.items() if (chosen := [i for i in members if i in wanted])}
        turns = 2 * max(self.bands(size) for size in groups)
        found: set[tuple[int, int]] = set()
        last: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for turn in range(turns):
            mixed = None
            for size, members in groups.items():
                if turn >= 2 * self.bands(size):
                    continue
                mixed = self._minimum(hashes, turn) if mixed is None else mixed
                step = self.stride(size)
                blocks = np.full(-(-len(mixed) // step) * step, _LARGEST)
                blocks[: len(mixed)] = mixed
                blocks = blocks.reshape(-1, step).min(axis=1)
                lows = windowed_minimum(blocks, -(-size // step))
                own = np.array([self._minimum(self.notices[i][1], turn).min() for i in members])
                if turn % 2 == 0:
                    last[size] = lows, own
                    continue
                for i, first, second in zip(members, last[size][1], own):
                    found.update((i, at * step) for at in np.flatnonzero((last[size][0] == first) & (lows == second)).tolist())
        yield from sorted(found)

    def scan(self, texts: list[bytes | None]) -> list[tuple[int, str, int, int, float]]:
        """Text, notice name, first word, number of words and contained share of each match."""
        words, begins = word_numbers(texts)
        hashes = np.concatenate((shingle_hashes(words), np.full(min(len(words), SHINGLE_WORDS - 1), _LARGEST)))
        pairs = self.possible(hashes, begins)
        if not len(pairs):
            return []
        # Only texts that may hold a notice go on, one after the other.
        kept = np.unique(pairs // len(self.notices))
        ends = np.append(begins[1:], len(hashes))
        hashes = np.concatenate([hashes[begins[t] : ends[t]] for t in kept])
        edges = np.concatenate(([0], np.cumsum(ends[kept] - begins[kept])))
        open_pairs = set(pairs.tolist())
        matches: dict[int, set[tuple]] = {}
        for i, at in self.candidates(hashes, set((pairs % len(self.notices)).tolist())):
            wanted = self.notices[i][1]
            # The window and a stride on either side, so that a match across its edge is seen whole.
            lead = self.stride(len(wanted))
            low, high = max(0, at - lead), min(len(hashes), at + len(wanted) + lead)
            for k in range(int(np.searchsorted(edges, low, side="right")) - 1, int(np.searchsorted(edges, high))):
                text, first, last = int(kept[k]), max(low, int(edges[k])), min(high, int(edges[k + 1]))
                if last - first < self.needed[i] or text * len(self.notices) + i not in open_pairs:
                    continue
                held = np.isin(hashes[first:last], wanted)
                n = len(np.unique(hashes[first:last][held]))
                if n < CONTAINED * len(wanted):
                    continue
                places = first - int(edges[k]) + np.flatnonzero(held)
                # Shingles explained, less those of the notice that are missing.
                matches.setdefault(text, set()).add((len(wanted) - 2 * n, int(places[0]), int(places[-1] - places[0]) + SHINGLE_WORDS, -n / len(wanted), self.notices[i][0]))
        return [(text, *match) for text, found in sorted(matches.items()) for match in self._settled(found)]

    @staticmethod
    def _settled(found: set[tuple]) -> list[tuple[str, int, int, float]]:
        """The best match of each licence in a text, without those whose words belong to a better match of another."""
        names = {name: k for k, name in enumerate(sorted({match[-1] for match in found}), 1)}
        owner = np.zeros(max(first + n for _, first, n, _, _ in found), dtype=np.int32)
        best: dict[str, tuple] = {}
        for _, first, n, share, name in sorted(found):
            part = owner[first : first + n]
            if 2 * np.count_nonzero((part != 0) & (part != names[name])) > n:
                continue
            part[part == 0] = names[name]
            best[name] = min((share, first, n), best.get(name, (share, first, n)))
        return [(name, first, n, -share) for name, (share, first, n) in sorted(best.items())]


def scan_licenses(documents: DataFrame, notices: Mapping[str, list[str]] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and licence found in it: id, ``license``, ``first_word``, ``n_words``, ``contained``."""
    rows = documents.select(id_column, text_column)
    names = [id_column, "license", "first_word", "n_words", "contained"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices)
        for batch in batches:
            for part in text_slices(batch, text_column, SLICE_BYTES):
                found = scanner.scan(part.column(1).cast(pa.binary()).to_pylist())
                if found:
                    at, *columns = zip(*found)
                    types = [pa.string(), pa.int64(), pa.int64(), pa.float64()]
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at)), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    fields = [T.StructField("license", T.StringType()), T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("contained", T.DoubleType())]
    return rows.mapInArrow(run, T.StructType([rows.schema[0], *fields]))
