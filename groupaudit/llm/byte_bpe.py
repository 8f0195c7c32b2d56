"""Byte-level BPE on whole texts: encode to token ids and decode back to bytes.

Texts are split into pieces without a regular expression. Each code point has a
class; each class is a function from the state of a small automaton to its next
state. Composing such functions is associative, so the states of all positions
come from a scan: stretches of text are composed side by side, their results
are chained, and a second pass fills in the states. A state and the next class
tell where a piece begins. The texts of a batch are scanned together.

Pieces are merged pair by pair, lowest rank first; distinct pieces are kept with
their ids. The vocabulary's bytes lie end to end with the offset of each token,
which turns ids back into bytes with array operations.

A null text counts as empty: it has no ids and decodes to no bytes. Special
tokens are not known; their strings are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from groupaudit.llm.workers import per_worker, text_slices

SLICE_BYTES = 2_000_000

#: Distinct pieces kept before the table is started anew.
CACHED_PIECES = 500_000

# Classes of code points. The last five depend on what follows in the text.
LETTER, NUMBER, OTHER, SPACES, SPACE_BEFORE, BLANK_BEFORE, SHORT, LONG, TEXT_END = range(9)

# States after a code point: within a run, after a space that opens a piece,
# after a piece that is complete, or with letters of a contraction to come.
IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACES, OPENED, COMPLETE, ONE_LEFT, TWO_LEFT = range(8)


def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACES for every code point, by the Unicode tables of tiktoken, whose ids are to be met."""
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    # Planes 4 to 13 are empty, 15 and 16 for private use.
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xF0000)]))
    single = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACES, r"\s")):
        members = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        found = members.decode(members.encode_ordinary(points))
        classes[np.frombuffer(found.encode("utf-32-le"), dtype="<u4")] = kind
    return classes


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, by class and state."""
    following = np.empty((9, 8), dtype=np.uint8)
    begins = np.ones((9, 8), dtype=bool)
    for kind, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER), (SPACES, IN_SPACES)):
        following[kind] = run
        begins[kind, run] = False
    for kind in (LETTER, NUMBER, OTHER):
        begins[kind, OPENED] = False
    # The letters of a contraction.
    following[LETTER, ONE_LEFT], following[LETTER, TWO_LEFT] = COMPLETE, ONE_LEFT
    begins[LETTER, ONE_LEFT] = begins[LETTER, TWO_LEFT] = False
    # The last white space before other text opens the next piece if it is a space, else it stands alone.
    following[SPACE_BEFORE], following[BLANK_BEFORE] = OPENED, COMPLETE
    # An apostrophe starts a contraction only where it starts a piece.
    for kind, left in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        following[kind] = left
        following[kind, [IN_OTHER, OPENED]] = IN_OTHER
        begins[kind, [IN_OTHER, OPENED]] = False
    following[TEXT_END] = COMPLETE
    return following, begins


def scan_states(classes: np.ndarray, following: np.ndarray, stretch: int = 256) -> np.ndarray:
    """The state before each position, by composing the classes' functions over stretches of the text."""
    n, states = len(classes), following.shape[1]
    table = following.ravel()
    rows = -(-n // stretch)
    steps = np.zeros(rows * stretch, dtype=np.int64)
    steps[:n] = classes
    steps = np.ascontiguousarray((steps * states).reshape(rows, stretch).T)
    composed = np.tile(np.arange(states, dtype=np.uint8), (rows, 1))
    for step in steps:
        composed = table[step[:, None] + composed]
    state, first = COMPLETE, np.empty(rows, dtype=np.uint8)
    for row, function in enumerate(composed.tolist()):
        first[row] = state
        state = function[state]
    before = np.empty((stretch, rows), dtype=np.uint8)
    for i, step in enumerate(steps):
        before[i] = first
        first = table[step + first]
    return before.T.reshape(-1)[:n]


class PieceSplitter:
    """Finds where the pieces of a text begin."""

    def __init__(self):
        self.classes = code_point_classes()
        self.following, self.begins = transitions()

    def starts(self, points: np.ndarray) -> np.ndarray:
        """Places where pieces begin in texts laid end to end, each closed by the mark 0x110000.

        The marks begin a piece as well.
        """
        end = points == 0x110000
        classes = self.classes[np.where(end, 0, points)]
        classes[end] = TEXT_END
        last = np.zeros(len(points), dtype=bool)
        last[:-1] = (classes[:-1] == SPACES) & (classes[1:] != SPACES) & ~end[1:]
        classes[last] = np.where(points[last] == 0x20, SPACE_BEFORE, BLANK_BEFORE)
        marks = np.flatnonzero(points == ord("'"))
        # A text's end follows every apostrophe, so looking two places on stays within the texts or their marks.
        one, two = points[marks + 1], points[np.minimum(marks + 2, len(points) - 1)]
        classes[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        for a, b in ("re", "ve", "ll"):
            classes[marks[(one == ord(a)) & (two == ord(b))]] = LONG
        return np.flatnonzero(self.begins[classes, scan_states(classes, self.following)])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the neighbouring pair of lowest rank is joined, the leftmost first, while there is one."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    waiting = []

    def offer(a: int) -> None:
        b = end[a]
        if b < n and (rank := ranks.get(piece[a : end[b]])) is not None:
            heapq.heappush(waiting, (rank, a, b, end[b]))

    for a in range(n - 1):
        offer(a)
    while waiting:
        _, a, b, stop = heapq.heappop(waiting)
        # An offer is void once either part of the pair has changed.
        if end[a] != b or end[b] != stop:
            continue
        end[a], end[b] = stop, -1
        if stop < n:
            before[stop] = a
            offer(a)
        if before[a] >= 0:
            offer(before[a])
    ids, a = [], 0
    while a < n:
        ids.append(ranks[piece[a : end[a]]])
        a = end[a]
    return ids


class ByteBpe:
    """Encoder and decoder for a rank file: one token in base64 and its rank on each line."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = sorted(self.ranks, key=self.ranks.get)
        size = max(self.ranks.values()) + 1
        lengths = np.zeros(size, dtype=np.int64)
        lengths[[self.ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum(lengths)))
        self.splitter = PieceSplitter()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text."""
        joined = "".join(t + "\0" for t in texts)
        points = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4").copy()
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        points[ends] = 0x110000
        starts = self.splitter.starts(points)
        bounds = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        known = self.known
        for piece in set(pieces).difference(known):
            known[piece] = array("I", merge_pairs(piece.encode(), self.ranks)).tobytes()
        out, first = [], 0
        for last in np.searchsorted(starts, ends).tolist():
            out.append(b"".join(map(known.__getitem__, pieces[first:last])))
            first = last + 1
        return out

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        ids = np.frombuffer(packed, dtype="<u4").astype(np.int64)
        if not len(ids):
            return b""
        begin, length = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        stops = np.cumsum(length)
        return self.token_bytes[np.arange(stops[-1]) + np.repeat(begin - stops + length, length)].tobytes()


def encode_documents(documents: DataFrame, rank_file: str | None = None, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per document: id, ``n_tokens``, and the SHA-256 of its packed ids and of the bytes they decode to.

    ``with_ids`` adds the packed ids as ``ids``. The rank file defaults to the
    byte-level vocabulary in the folder that TOKENIZER_DIR names on each worker.
    """
    rows = documents.select(id_column, text_column)
    names = [id_column, "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        bpe = per_worker(("byte bpe", path), lambda: ByteBpe(path))
        for batch in batches:
            for part in text_slices(batch, text_column, SLICE_BYTES):
                encoded = bpe.encode([t or "" for t in part.column(1).to_pylist()])
                columns = [
                    part.column(0),
                    pa.array([len(e) // 4 for e in encoded], pa.int64()),
                    pa.array([hashlib.sha256(e).hexdigest() for e in encoded], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(e)).hexdigest() for e in encoded], pa.string()),
                ] + [pa.array(encoded, pa.binary())] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = [rows.schema[0], T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    return rows.mapInArrow(run, T.StructType(fields + [T.StructField("ids", T.BinaryType())] * with_ids))
