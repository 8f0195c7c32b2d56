"""Reproducible shuffling of rows into shards of equal size.

Rows are numbered in the order of their ids. A Feistel network permutes the
numbers: it maps a power-of-two range onto itself, and a number that lands at or
past the row count walks on along its cycle until it lands before it. The place a
number gets settles its shard (place modulo shards) and its slot there (place
divided by shards), so shards differ by one row at most, and anyone can compute
a row's place, or the row at a place, from the seed and the row count.

A null text has no bytes. Rows without an id are numbered first; rows that
repeat an id stay separate, numbered by checksum and size. Rows equal in all three
are interchangeable. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupaudit.session import new_output_path

ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A permutation of the numbers below ``size``, fixed by ``seed``."""

    size: int
    seed: int = 0

    @property
    def half(self) -> int:
        """Bits in each half of the network's range, the smallest square of a power of two that holds ``size``."""
        return max(1, -(-max(1, self.size - 1).bit_length() // 2))

    def _mix(self, half: np.ndarray, turn: int) -> np.ndarray:
        """A scrambled function of one half: multiply and fold, with constants of a common 64-bit finaliser."""
        x = half + np.uint64((self.seed * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return (x ^ x >> np.uint64(31)) & np.uint64((1 << self.half) - 1)

    def _network(self, numbers: np.ndarray, back: bool) -> np.ndarray:
        bits = np.uint64(self.half)
        left, right = numbers >> bits, numbers & np.uint64((1 << self.half) - 1)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right ^ self._mix(left, turn), left
            else:
                left, right = right, left ^ self._mix(right, turn)
        return left << bits | right

    def _walk(self, numbers: np.ndarray, back: bool) -> np.ndarray:
        out = self._network(numbers.astype(np.uint64), back)
        while (beyond := out >= np.uint64(self.size)).any():
            out[beyond] = self._network(out[beyond], back)
        return out.astype(np.int64)

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """Where each row number goes."""
        return self._walk(numbers, False)

    def numbers(self, places: np.ndarray) -> np.ndarray:
        """Which row number went to each place."""
        return self._walk(places, True)


def number_rows(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``rows`` with ``row_number`` from 0 without gaps in the given order, and their count.

    Sorted ranges are written once; each range's first number is the count of
    those before it, a table with one row per range.
    """
    spark, folder = rows.sparkSession, new_output_path(rows.sparkSession, "numbered")
    rows.write.parquet(f"{folder}/rows")
    ranged = spark.read.parquet(f"{folder}/rows").repartitionByRange(*order).sortWithinPartitions(*order)
    # The number that Spark gives holds the partition above bit 33 and the place in it below.
    ranged.withColumn("__at", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    placed = spark.read.parquet(f"{folder}/sorted").withColumn("__range", F.shiftright("__at", 33))
    sizes = placed.groupBy("__range").agg(F.count("*").alias("held"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("__range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("__first"))
    numbered = placed.join(F.broadcast(firsts), "__range").withColumn("row_number", F.col("__first") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)))
    return numbered.drop("__at", "__range", "__first"), placed.count()


def assign_shards(documents: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` and ``text_crc32`` of its text, ``row_number``, ``shard`` and ``slot``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered, count = number_rows(rows, "id", "text_crc32", "n_bytes")
    permutation = Permutation(max(1, count), seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = permutation.places(batch.column("row_number").to_numpy())
            columns = [*batch.columns, pa.array((places % shards).astype(np.int32)), pa.array(places // shards)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "shard", "slot"])

    fields = [*numbered.schema, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())]
    return numbered.mapInArrow(run, T.StructType(fields)).withColumnRenamed("id", id_column)
