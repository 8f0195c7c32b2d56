"""Exact duplicates: an extendible-hash index of texts on shared files.

1. Each text, white space runs made one space, gets a 64-bit key. Ids, keys and
   digests are written once.
2. The index directory starts as one bucket and doubles while a bucket holds
   more than its capacity of distinct keys: every doubling looks at one more
   leading bit of the key. Buckets are therefore ranges of keys.
3. Texts go to the owners of their buckets, each a task with a range of buckets
   and keys. An owner chains the different texts of a key and tells them apart by
   their bytes. The index has one row for each text of a chain.
4. A row finds its text through the directory: the slot of its key names the
   bucket, and the bucket's chain for the key holds the text.

A key with very many copies is shared out to several owners, whose findings are
put together, again by bytes; so no task gets all copies of a text.

Null texts count as empty. Rows with equal id and text are one document: each
of them gets the same answer, and ``drop_exact_duplicates`` keeps one of them.
A null id comes after all others. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupaudit.session import new_output_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Distinct keys that a bucket of the index holds before it is split.
BUCKET_CAPACITY = 100_000

#: Leading key bits that the directory can use: 65,536 buckets at most.
DIRECTORY_BITS = 16

#: A key is crowded when it has more rows than this and than one in ``MOST_CROWDED`` of all rows.
CROWDED_ROWS = 100
MOST_CROWDED = 100_000

#: Owners that share a crowded key.
OWNERS = 64


def normalized(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def bucket_directory(keys: DataFrame, capacity: int, bits: int = DIRECTORY_BITS) -> DataFrame:
    """``slot, depth, bucket``: the bucket of each slot, where a slot is the first ``bits`` bits of a key.

    A bucket is named after its first slot. A slot belongs to the shallowest bucket that holds at most ``capacity`` of
    the distinct ``key`` values, or to its own when none does.
    """
    slot = F.shiftrightunsigned("key", 64 - bits)
    slots = keys.groupBy(slot.alias("slot")).agg(F.count("*").alias("held"))
    prefix = F.expr(f"shiftrightunsigned(slot, {bits} - depth)")
    doubled = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn("bucket", prefix)
    full = doubled.groupBy("depth", "bucket").agg(F.sum("held").alias("held"))
    # Twice as many rows as the directory has slots, at most.
    fits = doubled.drop("held").join(F.broadcast(full), ["depth", "bucket"]).filter((F.col("held") <= capacity) | (F.col("depth") == bits))
    return fits.groupBy("slot").agg(F.min_by(F.struct("depth", "bucket"), "depth").alias("b")).select("slot", "b.depth", F.expr(f"shiftleft(b.bucket, {bits} - b.depth)").alias("bucket"))


@dataclass(frozen=True)
class ExactIndex:
    """The written tables.

    ``rows``: id, key and digest of every input row. ``directory``: the bucket of
    each slot. ``texts``: for each different text its bucket, key, digest, the id
    that stays and the number of rows that have it.
    """

    rows: DataFrame
    directory: DataFrame
    texts: DataFrame

    def copies(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """``rows``, which have a key and a digest, with ``keep_id`` and ``group_size`` of their texts if several rows have these."""
        chains = self.texts.filter("group_size > 1")
        return in_buckets(rows, self.directory).join(chains, ["bucket", "key", "digest"], how).drop("bucket")


def in_buckets(keyed: DataFrame, directory: DataFrame) -> DataFrame:
    """Adds the bucket of each key. The directory has 2 ** DIRECTORY_BITS rows at most, about a megabyte."""
    slot = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS)
    return keyed.withColumn("slot", slot).join(F.broadcast(directory), "slot", "left").drop("slot")


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", key=text_key, capacity: int = BUCKET_CAPACITY, crowded_rows: int = CROWDED_ROWS) -> ExactIndex:
    spark = documents.sparkSession
    folder = new_output_path(spark, "exact-index")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    texts = documents.select(F.col(id_column).alias("id"), normalized(text_column).alias("body")).withColumn("key", key(F.col("body")))
    rows = written(texts.select("id", "key", digest), "rows")
    keys = written(rows.groupBy("key").count(), "keys")
    directory = written(bucket_directory(keys, capacity).select("slot", "bucket"), "directory")

    # Fewer than MOST_CROWDED keys can have so many rows.
    crowded = keys.filter(F.col("count") > max(crowded_rows, rows.count() // MOST_CROWDED)).select("key", F.lit(True).alias("crowded"))
    owned = (
        in_buckets(texts, directory)
        .join(F.broadcast(crowded), "key", "left")
        .withColumn("owner", F.when(F.col("crowded"), F.pmod(F.xxhash64("id"), F.lit(OWNERS))))
        .repartitionByRange("bucket", "key", "owner")
        .groupBy("bucket", "key", "owner", "body")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    shared = F.col("owner").isNotNull()
    chains = written(owned.select("bucket", "key", digest, "keep_id", "group_size", shared.alias("shared"), F.when(shared, F.col("body")).alias("body")), "texts")
    together = chains.filter("shared").groupBy("bucket", "key", "digest", "body").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return ExactIndex(rows, directory, chains.filter("NOT shared").drop("shared", "body").unionByName(together.drop("body")))


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row per document: id, ``keep_id`` (the copy that stays, smallest id), ``group_size``, ``kept``, ``text_sha256``."""
    index = build_index(documents, id_column, text_column, **options)
    found = index.copies(index.rows)
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents without their exact copies, with all columns: of equal texts the row with the smallest id stays."""
    index = build_index(documents, id_column, text_column, **options)
    folder = new_output_path(documents.sparkSession, "exact-dropped")
    # Counted by id before the join: after it, all copies of a text would be counted in one task.
    copies = index.copies(index.rows.groupBy("id", "key", "digest").count(), "inner").withColumn("stays", F.col("id").eqNullSafe(F.col("keep_id")))
    # One row for each document that goes, or that stays but has rows equal to it in id and text.
    copies.filter("NOT stays OR count > 1").select(F.col("id").alias("__id"), F.col("key").alias("__key"), "stays").write.parquet(folder)
    marked = documents.sparkSession.read.parquet(folder)

    keyed = documents.withColumn("__text_key", options.get("key", text_key)(normalized(text_column)))
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (F.col("__text_key") == F.col("__key"))
    if not marked.filter("stays").isEmpty():
        # Rare: rows that repeat an id and its text. One of each stays, chosen among whole rows.
        again = keyed.join(marked.filter("stays"), same, "left_semi")
        body = normalized(text_column)
        first = again.withColumn("__body", body).dropDuplicates([id_column, "__body"]).drop("__body", "__text_key")
        return keyed.join(marked, same, "left_anti").drop("__text_key").unionByName(first)
    return keyed.join(marked, same, "left_anti").drop("__text_key")
