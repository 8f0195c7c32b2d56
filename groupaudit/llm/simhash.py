"""SimHash near-duplicates: fingerprints that differ in few bits, compared bit-sliced.

1. Each text gets a 64-bit fingerprint: a bit is set if more than half of the
   hashes of its shingles have it. Equal fingerprints are handled as one.
2. The bits fall into ``radius + 2`` blocks. Two fingerprints within the radius
   agree on two blocks at least, so each pair of blocks gives a key, and equal
   keys bring candidates together. Buckets that many fingerprints share are dealt
   out further by parts of the bits that are still free, of which one has to
   agree as well. No link is lost, whatever a bucket's size.
3. Within a bucket the fingerprints stand vertically: one row of machine words
   for each bit position. Comparing a fingerprint with all others is one
   exclusive or for each position, added to bitwise counters with carries, 64
   distances to a word. Rows whose distances have all passed the radius are
   abandoned.
4. The links of a bucket leave it as a spanning forest; connected components of
   all forests give the groups.

Null and blank texts have no shingles and the fingerprint zero; they are linked
like any others. Rows that repeat an id are one node each and get equal results
for equal texts. A null id never names a component unless its group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupaudit.functions.joins import materialize
from groupaudit.llm.components import connected_components
from groupaudit.llm.workers import text_slices
from groupaudit.session import new_output_path

BITS = 64
SEED = 42
SLICE_BYTES = 4_000_000

#: Different fingerprints in a bucket before it is dealt out by further bits.
BUCKET_LIMIT = 4_096

#: Fingerprints compared at a time; small buckets share a block.
BLOCK_ROWS = 512

#: Bit positions between two looks for rows to abandon.
POSITIONS_AT_ONCE = 8

_UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The fingerprint of one text in UTF-8 over shingles of ``words`` words, as an unsigned number."""
    split = (text or b"").translate(_UPPER).split()
    if not split:
        return 0
    line, ends = b" ".join(split), np.cumsum([len(w) + 1 for w in split]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    of = xxhash.xxh64_intdigest
    hashes = [of(line[a:b], SEED) for a, b in zip(starts, ends.tolist()[min(words, len(split)) - 1 :])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, text_column: str = "text", words: int = 3, name: str = "fingerprint") -> DataFrame:
    """The documents with one more column: the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column, SLICE_BYTES):
                found = [fingerprint(t, words) for t in part.column(text_column).cast(pa.binary()).to_pylist()]
                column = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, name])

    return documents.mapInArrow(run, T.StructType([*documents.schema, T.StructField(name, T.LongType())]))


def _masks(positions: list[int], parts: int) -> list[list[int]]:
    return [p.tolist() for p in np.array_split(np.array(positions), parts)]


def _mask(positions: list[int]) -> int:
    """The positions' bits as a signed long."""
    return int(np.array([sum(1 << p for p in positions)], dtype=np.uint64).view(np.int64)[0])


def candidate_buckets(distinct: DataFrame, radius: int, limit: int = BUCKET_LIMIT) -> DataFrame:
    """``pattern, part, key, fingerprint``: any two fingerprints within the radius share a pattern, part and key."""
    blocks = _masks(list(range(BITS)), radius + 2)
    patterns = [a + b for a, b in combinations(blocks, 2)]
    value = F.col("fingerprint")
    dealt = distinct.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("pattern"), value.bitwiseAND(F.lit(_mask(p))).alias("key")) for i, p in enumerate(patterns)])).alias("b"),
    ).select("b.pattern", F.lit(-1).alias("part"), "b.key", "fingerprint")
    crowded = materialize(dealt.groupBy("pattern", "key").count().filter(F.col("count") > limit).drop("count"))
    if crowded.isEmpty():
        return dealt
    # The free bits differ in ``radius`` places at most, so one of ``radius + 1`` parts of them agrees.
    finer = []
    for i, fixed in enumerate(patterns):
        for j, part in enumerate(_masks([p for p in range(BITS) if p not in fixed], radius + 1)):
            finer.append(F.when(F.col("pattern") == i, F.struct(F.lit(j).alias("part"), value.bitwiseAND(F.lit(_mask(fixed + part))).alias("key"))))
    again = dealt.drop("part").join(crowded, ["pattern", "key"], "left_semi")
    again = again.select("pattern", "fingerprint", F.explode(F.filter(F.array(*finer), lambda x: x.isNotNull())).alias("b"))
    return dealt.join(crowded, ["pattern", "key"], "left_anti").select(*dealt.columns).union(again.select("pattern", "b.part", "b.key", "fingerprint"))


def close_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i < j`` of all fingerprints within ``radius`` bits of each other, found bit-sliced."""
    n = len(values)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, -(-n // 64) * 64), dtype=np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    flips = (0 - bits.T.astype(np.int64)).astype(np.uint64)
    width = int(radius).bit_length()
    # Counters begin so high that the carry out of them is the step past the radius.
    head_start = (1 << width) - 1 - radius
    left, right = [], []
    for first in range(0, n, BLOCK_ROWS):
        rows = np.arange(first, min(n, first + BLOCK_ROWS))
        counters = [np.full((len(rows), planes.shape[1]), np.uint64(0xFFFFFFFFFFFFFFFF if head_start >> k & 1 else 0)) for k in range(width)]
        passed = np.zeros((len(rows), planes.shape[1]), dtype=np.uint64)
        passed[:, -1] = np.uint64(0xFFFFFFFFFFFFFFFF << (n - 1) % 64 + 1 & 0xFFFFFFFFFFFFFFFF)
        # A row's own place and those before it belong to other rows.
        place = np.arange(planes.shape[1]) * 64
        own = np.clip(rows[:, None] + 1 - place[None, :], 0, 64).astype(np.uint64)
        passed |= np.where(own == 64, np.uint64(0xFFFFFFFFFFFFFFFF), (np.uint64(1) << (own % np.uint64(64))) - np.uint64(1))
        for position in range(BITS):
            carry = planes[position][None, :] ^ flips[position][rows][:, None]
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            passed |= carry
            if position % POSITIONS_AT_ONCE == POSITIONS_AT_ONCE - 1:
                alive = (passed != np.uint64(0xFFFFFFFFFFFFFFFF)).any(axis=1)
                if not alive.all():
                    rows, passed, counters = rows[alive], passed[alive], [c[alive] for c in counters]
                if not len(rows):
                    break
        if len(rows):
            i, j = np.nonzero(np.unpackbits((~passed).view(np.uint8), axis=1, bitorder="little"))
            left.append(rows[i])
            right.append(j)
    none = np.zeros(0, dtype=np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between some fingerprints, reduced to a spanning forest."""
    root = list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    out = []
    for i, j in zip(*(x.tolist() for x in close_pairs(values, radius))):
        a, b = find(i), find(j)
        if a != b:
            root[max(a, b)] = min(a, b)
            out.append((i, j))
    return out


def _links_of(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 4), dtype=np.int64)

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            """Compare whole buckets; those with one fingerprint have nothing to compare."""
            new = np.concatenate(([True], (rows[1:, :3] != rows[:-1, :3]).any(axis=1))) if len(rows) else np.zeros(0, dtype=bool)
            starts = np.append(np.flatnonzero(new), len(rows))
            sizes = np.diff(starts)
            block: list[np.ndarray] = []
            found: list[np.ndarray] = []

            def compare() -> None:
                values = np.unique(np.concatenate(block))
                if pairs := _forest(values.view(np.uint64), radius):
                    found.append(values[np.array(pairs)])
                block.clear()

            held = 0
            for k in np.flatnonzero(sizes > 1).tolist():
                if held and held + sizes[k] > BLOCK_ROWS:
                    compare()
                    held = 0
                block.append(rows[starts[k] : starts[k + 1], 3])
                held += sizes[k]
            if block:
                compare()
            if found:
                both = np.concatenate(found)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate((rest, np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])))
            if len(rows):
                # The last bucket may go on in the next batch.
                others = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(axis=1))
                cut = int(others[-1]) + 1 if len(others) else 0
                yield from links(rows[:cut])
                rest = rows[cut:]
        yield from links(rest)

    return run


def fingerprint_links(distinct: DataFrame, radius: int, limit: int = BUCKET_LIMIT) -> DataFrame:
    """``a, b``: links that connect all fingerprints within ``radius`` bits of each other."""
    buckets = candidate_buckets(distinct, radius, limit)
    dealt = buckets.repartition("pattern", "part", "key").sortWithinPartitions("pattern", "part", "key")
    return dealt.mapInArrow(_links_of(radius), "a long, b long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3, radius: int = 2, limit: int = BUCKET_LIMIT) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits), ``component_id`` (the smallest id that links reach), ``group_key``.

    ``group_key`` names the group by its least fingerprint, also where no row of it has an id.
    """
    folder = new_output_path(documents.sparkSession, "fingerprints")
    named_rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    with_fingerprint(named_rows, "text", words).select("id", "fingerprint").write.parquet(folder)
    rows = documents.sparkSession.read.parquet(folder)
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")))
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), radius, limit))
    grouped = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").withColumn("group_key", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("group_key").agg(F.min("least_id").alias("component_id"))
    groups = materialize(grouped.select("fingerprint", "group_key").join(names, "group_key"))
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "group_key"
    )


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3, **options) -> DataFrame:
    """The documents with one of each group left, the one with the smallest id; all columns stay."""
    spark = documents.sparkSession
    folder = new_output_path(spark, "near-duplicates")
    near_duplicates(documents, id_column, text_column, words, **options).withColumnRenamed(id_column, "__id").write.parquet(folder)
    found = spark.read.parquet(folder)
    stays = F.col("__id").eqNullSafe(F.col("component_id"))
    same_id = F.col(id_column).eqNullSafe(F.col("__id"))
    left = documents.join(found.filter(~stays), same_id, "left_anti")
    shared = materialize(found.groupBy("__id").count().filter("count > 1").select("__id"))
    if shared.isEmpty():
        return left
    # Rare: rows share an id. Their fingerprints tell which of them stay, and one of each group is enough.
    kept = found.filter(stays).select("__id", "group_key", F.conv("fingerprint", 16, -10).cast("long").alias("__kept")).distinct()
    again = with_fingerprint(documents.join(shared, same_id, "left_semi"), text_column, words, "__fingerprint")
    again = again.join(kept, same_id & (F.col("__fingerprint") == F.col("__kept"))).dropDuplicates(["group_key"])
    return left.join(shared, same_id, "left_anti").unionByName(again.select(*documents.columns))
