"""Pack tokenised documents into training windows of near-equal length.

A document's ids and its end id fill whole windows first. What is left of it is
cut into parts of a quarter window at most, and groups of parts are dealt to
windows by multiway differencing: every part starts as a partition of its
own, and the two partitions with the largest imbalance are merged, the fullest
window of one onto the emptiest of the other, until one partition is left. If a
window then holds more than its capacity, the group gets one more window. A
group is closed, if need be by one more cut, when it would fill its windows to
one id below their capacity, which leaves differencing the room it needs.

Documents are packed where they are read, so texts and ids are never shuffled
and no part of the work grows beyond an input partition. Window numbers are
unique but leave gaps between input partitions. A partition's last group may be
small; its windows share what there is evenly.

A null or empty text is its end id alone. Rows that repeat an id are packed one
by one. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from groupaudit.llm.tokenizing import ByteLevelEncoder
from groupaudit.llm.workers import per_worker, text_slices

SLICE_BYTES = 4_000_000

#: Windows that a group of parts fills.
GROUP_WINDOWS = 128

PIECE_COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal parts to ``windows`` windows by multiway differencing; gives the places of each window's parts."""
    if not lengths:
        return [[] for _ in range(windows)]
    # A partition: its windows' sums in ascending order and what they hold. Windows it leaves empty are implied.
    heap = [(-length, i, [length], [[i]]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    ticket = len(lengths)
    while len(heap) > 1:
        _, _, sums_a, held_a = heapq.heappop(heap)
        _, _, sums_b, held_b = heapq.heappop(heap)
        shared = len(sums_a) + len(sums_b) - windows
        if shared > 0:
            # The last of b are its fullest and meet the emptiest of a, and the other way round.
            free_a, free_b = len(sums_a) - shared, len(sums_b) - shared
            both = [(sums_a[i] + sums_b[shared - 1 - i], held_a[i] + held_b[shared - 1 - i]) for i in range(shared)]
            both += list(zip(sums_a[shared:], held_a[shared:])) if free_a else []
            both += list(zip(sums_b[shared:], held_b[shared:])) if free_b else []
        else:
            both = [*zip(sums_a, held_a), *zip(sums_b, held_b)]
        both.sort(key=lambda x: x[0])
        sums, held = [x[0] for x in both], [x[1] for x in both]
        least = sums[0] if len(sums) == windows else 0
        heapq.heappush(heap, (least - sums[-1], ticket, sums, held))
        ticket += 1
    held = heap[0][3]
    return held + [[] for _ in range(windows - len(held))]


def fill(lengths: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows, counting up from the total's need, in which differencing stays within the capacity."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        dealt = difference(lengths, windows)
        if all(sum(lengths[i] for i in window) <= capacity for window in dealt):
            return [window for window in dealt if window]
        windows += 1


def pack(documents: DataFrame, tokenizer_file: str | None = None, id_column: str = "doc_id", text_column: str = "text", capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: id, ``start`` and ``length`` in its document, its window and place there.

    ``ids_crc32`` is the checksum of the piece's packed ids, ``doc_tokens`` the
    length of the document with its end id. The tokenizer file defaults to the
    byte-level vocabulary in the folder that TOKENIZER_DIR names on each worker.
    """
    rows = documents.select(id_column, text_column)
    end = np.array([end_id], dtype="<u4").tobytes()
    part_length = max(1, capacity // 4)
    group = GROUP_WINDOWS * max(1, capacity - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        encoder = per_worker(("byte level", path), lambda: ByteLevelEncoder(path))
        # Windows of different partitions never share a number.
        window = TaskContext.get().partitionId() << 40
        done: list[tuple] = []
        parts: list[tuple] = []
        waiting = 0

        def piece(key, ids: bytes, start: int, length: int) -> tuple:
            return key, start, length, zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)]), len(ids) // 4

        def deal() -> None:
            nonlocal window, waiting
            for held in fill([p[2] for p in parts], capacity):
                offset = 0
                for i in held:
                    done.append((*parts[i], window, offset))
                    offset += parts[i][2]
                window += 1
            parts.clear()
            waiting = 0

        def out() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[] for _ in range(7)]
            made = pa.RecordBatch.from_arrays([pa.array(columns[0], rows_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=[id_column, *PIECE_COLUMNS])
            done.clear()
            return made

        rows_type = None
        for batch in batches:
            rows_type = batch.column(0).type
            for some in text_slices(batch, text_column, SLICE_BYTES):
                for key, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    whole = total - total % capacity
                    for start in range(0, whole, capacity):
                        done.append((*piece(key, ids, start, capacity), window, 0))
                        window += 1
                    cuts = np.linspace(whole, total, -(-(total - whole) // part_length) + 1).astype(int).tolist()
                    for a, b in zip(cuts, cuts[1:]):
                        while waiting + b - a >= group:
                            parts.append(piece(key, ids, a, group - waiting))
                            a += group - waiting
                            deal()
                        if a < b:
                            parts.append(piece(key, ids, a, b - a))
                            waiting += b - a
                yield out()
        if parts:
            deal()
            yield out()

    return rows.mapInArrow(run, T.StructType([rows.schema[0], *(T.StructField(c, T.LongType()) for c in PIECE_COLUMNS)]))
