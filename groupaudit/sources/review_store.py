"""A lasting review store in a folder the caller chooses.

The review log stays as it is. Jobs add posted reviews and adjudicated answers
to ``<store>/reviews``; each ranks after everything stored before it. Refused
posts and answers are kept with their reasons beside it. A record that is
already stored is not added again, so a job can be repeated. One job at a time
may add to a store.

Streams write to the same store, each to a folder of its own, and may run beside a
job. Their records rank by arrival and after everything that jobs had stored by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupaudit.operators.reviews import latest_by_key
from groupaudit.sources.tables import SCHEMAS, append_new, read_if_written

ADDED_SCHEMA = T.StructType(
    [*SCHEMAS["label_reviews"], T.StructField("source", T.StringType()), T.StructField("source_id", T.LongType())]
)


STREAMED_COLUMNS = [name for name in ADDED_SCHEMA.names if name not in ("review_seq", "source", "source_id")]
STREAMED_POSTS = T.StructType([*(ADDED_SCHEMA[name] for name in STREAMED_COLUMNS), T.StructField("post_id", T.LongType())])
STREAMED_DECISIONS = T.StructType(
    [
        *STREAMED_POSTS.fields[:-1],
        T.StructField("submission_id", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("rejection_reason", T.StringType()),
    ]
)

#: Streamed records are numbered from here by their time of arrival, far above any number in the log.
STREAMED_FROM = 1 << 60


def streamed_reviews(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per case the streamed record that arrived last; of equal times an answer counts before a post, then the larger id."""
    posts = read_if_written(spark, f"{store_dir}/streamed_posts", STREAMED_POSTS)
    answers = read_if_written(spark, f"{store_dir}/streamed_decisions", STREAMED_DECISIONS).filter("accepted")
    records = posts.select(*STREAMED_COLUMNS, F.lit("post").alias("source"), F.col("post_id").alias("source_id")).unionByName(
        answers.select(*STREAMED_COLUMNS, F.lit("submission").alias("source"), F.col("submission_id").alias("source_id"))
    )
    values = [name for name in records.columns if name != "image"]
    arrival = F.struct("reviewed_at", F.col("source") == "submission", "source_id")
    newest = records.groupBy("image").agg(F.max_by(F.struct(*values), arrival).alias("_row")).select("image", "_row.*")
    return newest.withColumn("review_seq", F.unix_micros("reviewed_at") + STREAMED_FROM).select(*ADDED_SCHEMA.names)


def added_reviews(spark: SparkSession, store_dir: str) -> DataFrame:
    """What jobs have added to the store and the newest streamed record per case, with the kind and id of each one's source."""
    return read_if_written(spark, f"{store_dir}/reviews", ADDED_SCHEMA).unionByName(streamed_reviews(spark, store_dir))


def add_reviews(log: DataFrame, store_dir: str, source: str, records: DataFrame) -> None:
    """Add review records, in the order of their ``review_seq``, after all of the log and the store."""
    stored = log.select("review_seq").unionByName(added_reviews(log.sparkSession, store_dir).select("review_seq"))
    last = stored.agg(F.coalesce(F.max("review_seq"), F.lit(0))).first()[0]
    numbered = records.withColumns(
        {"source": F.lit(source), "source_id": F.col("review_seq"), "review_seq": F.col("review_seq") + last}
    )
    append_new(numbered.select(*ADDED_SCHEMA.names), f"{store_dir}/reviews", ["source", "source_id"])


def keep_refused(refused: DataFrame, store_dir: str, name: str, key: str) -> None:
    """Keep refused input rows, with their reasons, in ``<store>/<name>``."""
    append_new(refused, f"{store_dir}/{name}", [key])


def current_reviews(log: DataFrame, store_dir: str) -> DataFrame:
    """The record that counts for each case, whole, and where it came from."""
    first = log.withColumns({"source": F.lit("log"), "source_id": F.col("review_seq")}).select(*ADDED_SCHEMA.names)
    everything = first.unionByName(added_reviews(log.sparkSession, store_dir))
    return latest_by_key(everything, "image", "review_seq").select(
        "image",
        "review_status",
        "reviewed_diagnosis",
        "reviewed_age",
        "reviewed_sex",
        "reviewer_confidence",
        "reviewer_notes",
        "reviewed_at",
        "source",
        "source_id",
    )
