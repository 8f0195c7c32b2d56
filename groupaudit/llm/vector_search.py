"""The vectors with the highest inner products with each query vector, exactly.

A vector is cut into segments, coarse and fine. The mean and the deviation of a
segment bound how close two vectors can be there: their squared distance is at
least that of the means plus that of the deviations. Since the norms are known,
a lower bound of the distance is an upper bound of the inner product. Bounds of
all pairs of two blocks are one matrix product of a few columns. Pairs that may
still enter a query's best go on to finer segments, and then to the whole vectors.

Queries are written once to the shared folder, and every task compares them, a
block at a time, with the vectors that it reads. So neither table is shuffled or
broadcast, and memory does not depend on their sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.llm.shared_files import open_input
from groupaudit.session import new_output_path

#: Components in a segment, from coarse to fine.
SEGMENTS = (16, 4)
#: Vectors of the table that meet a block of queries at once.
MOST_VECTORS = 4096
QUERY_BLOCK = 2048
#: Bytes of vectors that a task gathers before it reads the queries.
HELD_BYTES = 64 << 20


class Vectors:
    """Ids and vectors in the order of ids, with what the comparisons need of them."""

    def __init__(self, rows: pa.Table, scale: float):
        rows = rows.sort_by("id").combine_chunks()
        self.ids = rows.column("id")
        lists = rows.column("vector").combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        width = -(-max(int(lengths.max()), 1) // SEGMENTS[0]) * SEGMENTS[0]
        values = np.zeros((len(lengths), width))
        values[np.arange(width) < lengths[:, None]] = np.floor(scale * lists.flatten().to_numpy().astype(np.float64))
        self.norms = np.sqrt((values**2).sum(axis=1))
        # Sums of whole numbers below 2**24 are exact in single precision.
        self.values = values.astype(np.float32) if self.norms.max() < 1 << 24 else values

    @cached_property
    def keys(self) -> np.ndarray:
        return self.ids.to_numpy()

    @cached_property
    def segments(self) -> list[np.ndarray]:
        """For each level the means and deviations, weighted so that their products add up to the bound."""
        levels = []
        for size in SEGMENTS:
            parts = self.values.astype(np.float64).reshape(len(self.values), -1, size)
            means = parts.mean(axis=2)
            deviations = np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))
            levels.append(np.stack([means * np.sqrt(size), deviations], axis=2).reshape(len(parts), -1).astype(self.values.dtype))
        return levels


def products(a: np.ndarray, b: np.ndarray, kind: type | None = None) -> np.ndarray:
    """All inner products of rows; what one side lacks in columns is zero."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width].astype(kind or a.dtype, copy=False) @ b[:, :width].astype(kind or b.dtype, copy=False).T


def best_of(queries: Vectors, table: Vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and inner product of each query's ``k`` best in ``table``, its own row left out."""
    kind = np.float32 if queries.norms.max() * table.norms.max() < 1 << 24 else np.float64
    slack = 1e-5 * queries.norms * table.norms.max()
    bar = np.full(len(queries.norms), -np.inf)
    found = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))
    start, step = 0, 64
    while start < len(table.norms):
        column = np.arange(start, min(start + step, len(table.norms)))
        row = np.arange(len(bar))
        for asked, held in zip(queries.segments, table.segments):
            open_pairs = products(asked[row], held[column]) > (bar - slack)[row, None]
            row, column = row[open_pairs.any(axis=1)], column[open_pairs.any(axis=0)]
        score = products(queries.values[row], table.values[column], kind)
        # Of equal scores the smaller id counts, and ids rise, so a later one must be better.
        r, c = np.nonzero(score > bar[row, None])
        other = queries.keys[row[r]] != table.keys[column[c]]
        r, c = r[other], c[other]
        found = tuple(np.concatenate(both) for both in zip(found, (row[r], column[c], score[r, c].astype(np.float64))))
        order = np.lexsort((found[1], -found[2], found[0]))
        found = tuple(side[order] for side in found)
        place = np.arange(len(order)) - np.searchsorted(found[0], found[0])
        bar[found[0][place == k - 1]] = found[2][place == k - 1]
        found = tuple(side[place < k] for side in found)
        start, step = start + step, min(2 * step, MOST_VECTORS)
    return found


def nearest(vectors: DataFrame, queries: Column, k: int = 5, scale: float = 256, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, <id>, score``: the ``k`` rows with the highest inner products for each query.

    ``queries`` says which rows of ``vectors`` are queries; each is compared with
    all rows but its own. Components ``x`` count as ``floor(scale * x)``, so scores
    are whole numbers; they are exact below 2**53. Equal scores go to the smaller
    id. A query gets fewer rows if there are not enough others.

    Rows take no part if the id or the vector is null or a component is null, NaN
    or infinite. A shorter vector counts as if zeros followed. Rows with an id that
    occurred before are candidates of their own, but one query.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.filter(F.col(id).isNotNull() & F.col(vector).isNotNull() & finite)
    folder = new_output_path(vectors.sparkSession, "queries")
    valid.filter(queries).groupBy(F.col(id).alias("id")).agg(F.min(vector).alias("vector")).write.parquet(folder)
    files = vectors.sparkSession.read.schema(f"id {vectors.schema[id].dataType.simpleString()}").parquet(folder).inputFiles()

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        held = Vectors(table, scale)
        for file in files:
            with open_input(file) as stored:
                for block in pyarrow.parquet.ParquetFile(stored).iter_batches(QUERY_BLOCK):
                    if block.num_rows:
                        asked = Vectors(pa.Table.from_batches([block]), scale)
                        query, near, score = best_of(asked, held, k)
                        columns = [asked.ids.take(pa.array(query)), held.ids.take(pa.array(near)), pa.array(np.clip(score, -(2.0**63), 2.0**63 - 1024).astype(np.int64))]
                        yield from pa.table(columns, names=["query_id", "id", "score"]).to_batches()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[pa.RecordBatch] = []
        for batch in batches:
            gathered.append(batch)
            if sum(b.nbytes for b in gathered) >= HELD_BYTES:
                yield from compare(pa.Table.from_batches(gathered))
                gathered = []
        if sum(b.num_rows for b in gathered):
            yield from compare(pa.Table.from_batches(gathered))

    kind = vectors.schema[id].dataType.simpleString()
    found = valid.select(F.col(id).alias("id"), F.col(vector).alias("vector")).mapInArrow(search, f"query_id {kind}, id {kind}, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
