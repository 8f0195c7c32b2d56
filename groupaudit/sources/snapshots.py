"""Review-store snapshots: a new folder per applied batch, never overwriting the one read.

Without a table format, a job cannot safely overwrite the folder it is
reading. Each upsert therefore reads one snapshot folder and writes the merged
result to a new folder. Replaying the same batch against the same snapshot
writes an equal snapshot, and applying it again to the result changes nothing.

Updates can also be published batch by batch and folded into a snapshot from
time to time, so that reads don't slow down as batches pile up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupaudit.operators.reviews import latest_by_key, upsert_reviews
from groupaudit.sources.reviews import read_review_store
from groupaudit.sources.tables import append_file, read_if_written, simple_schema


def apply_review_batch(spark: SparkSession, snapshot_dir: str, batch: DataFrame, out_dir: str) -> DataFrame:
    """Upsert ``batch`` into the snapshot at ``snapshot_dir``; write to ``out_dir`` and return it read back."""
    if out_dir.rstrip("/") == snapshot_dir.rstrip("/"):
        raise ValueError("the new snapshot must go to a different folder than the one read")
    snapshot = read_review_store(spark, snapshot_dir)
    upsert_reviews(snapshot, batch).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ------------------------------------------------------------ batches of updates

_BATCHES = simple_schema("batch string")
_SNAPSHOTS = simple_schema("version long, path string")


def publish_updates(updates: DataFrame, store_dir: str) -> None:
    """Publish review updates; their column ``batch`` names the batch (letters, digits, dashes) each belongs to.

    Readers see a batch once all of it is written. Publishing it again is harmless.
    """
    updates.write.mode("append").partitionBy("batch").parquet(f"{store_dir}/updates")
    append_file(updates.select("batch").distinct(), f"{store_dir}/batches")


def _batches(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_if_written(spark, f"{store_dir}/batches", _BATCHES)


def _snapshot_and_newer(spark: SparkSession, store_dir: str, schema: T.StructType, key: str, seq: str) -> tuple[Row | None, list[str], DataFrame]:
    """The newest snapshot, the batches it lacks, and one row per case out of both."""
    newest = read_if_written(spark, f"{store_dir}/snapshots", _SNAPSHOTS).orderBy(F.desc("version")).first()
    published = _batches(spark, store_dir).distinct()
    if newest:
        published = published.join(spark.read.schema(_BATCHES).parquet(f"{newest.path}/batches"), "batch", "left_anti")
    newer = sorted(r.batch for r in published.collect())
    counted = T.StructType([*schema, T.StructField("updates", T.LongType())])
    rows = spark.read.schema(counted).parquet(f"{newest.path}/rows") if newest else spark.createDataFrame([], counted)
    if newer:
        root = f"{store_dir}/updates"
        changes = spark.read.schema(T.StructType([*schema, *_BATCHES])).option("basePath", root).parquet(*[f"{root}/batch={b}" for b in newer])
        once = latest_by_key(changes, ["batch", key], seq).withColumn("updates", F.lit(1).cast("long"))
        rows = rows.unionByName(once.select(*counted.names))
    values = [c for c in schema.names if c != key]
    folded = rows.groupBy(key).agg(F.max_by(F.struct(*values), F.col(seq)).alias("_row"), F.sum("updates").alias("updates"))
    return newest, newer, folded.select(key, *[F.col(f"_row.{c}").alias(c) for c in values], "updates")


def read_updates(spark: SparkSession, store_dir: str, schema: T.StructType, key: str = "image", seq: str = "post_id") -> DataFrame:
    """Per case the published row with the largest ``seq``, whole, and how many batches published the case.

    Reads the newest snapshot and the batches published since.
    """
    return _snapshot_and_newer(spark, store_dir, schema, key, seq)[2]


def fold_updates(spark: SparkSession, store_dir: str, schema: T.StructType, key: str = "image", seq: str = "post_id") -> None:
    """Fold the batches published since the newest snapshot into a new one.

    What is being read stays as it is. The new snapshot counts once it is
    listed, after all of it has been written; until then readers use the old one.
    """
    newest, newer, rows = _snapshot_and_newer(spark, store_dir, schema, key, seq)
    if not newer:
        return
    path = f"{store_dir}/snapshot-data/{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/rows")
    batches = spark.createDataFrame([(b,) for b in newer], _BATCHES)
    if newest:
        batches = batches.unionByName(spark.read.schema(_BATCHES).parquet(f"{newest.path}/batches"))
    batches.coalesce(1).write.parquet(f"{path}/batches")
    append_file(spark.createDataFrame([(newest.version + 1 if newest else 1, path)], _SNAPSHOTS), f"{store_dir}/snapshots")
