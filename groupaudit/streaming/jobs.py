"""Streaming jobs: keep the review store, its counts and the queue current as data arrives.

Each job reads an input table as a file stream with its declared schema.
Append-only outputs go through Spark's file sink, whose metadata log makes
every committed micro-batch visible exactly once, even when a batch is
replayed after a failure. "Newest row per case" is a streaming ``max_by``
aggregation whose state Spark keeps; each micro-batch's updates are published
to a new folder, folded into a snapshot from time to time, and readers take the
newest row over both, which a replayed batch cannot change. Progress and operator state live in the
checkpoint folder, so calling a job again with the same output folder resumes
where it stopped. The current result is a batch read of the published rows,
which any reader may run after any micro-batch.

The ``*_stream`` functions take explicit source and output folders; the
``(spark, tables_dir)`` jobs run them to completion on a fresh output folder
and return the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupaudit.functions.cleaning import strip_unicode, utc_day
from groupaudit.functions.joins import materialize
from groupaudit.operators import intake, queue as queue_ops
from groupaudit.operators.reviews import latest_by_key
from groupaudit.plans import jobs as batch_jobs
from groupaudit.session import new_output_path
from groupaudit.sources import review_store
from groupaudit.sources.tables import SCHEMAS, append_file, is_written, read_if_written, read_table, simple_schema


def table_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Stream the Parquet files of one table from ``source_dir`` with the table's declared schema.

    By default the table is everything named ``<name>*.parquet``, files as well
    as folders of part files, so one folder can hold several tables; new files
    are read as they appear.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob or f'{name}*.parquet'}")


def run_to_end(*queries) -> None:
    """Wait for started queries (they run concurrently) and raise the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def _file_sink(df: DataFrame, out_dir: str, name: str, available_now: bool = True):
    writer = df.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_checkpoints/{name}").outputMode(
        "append"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(f"{out_dir}/{name}")


#: Micro-batches after which the published changes are folded into a snapshot.
SNAPSHOT_EVERY = 20

SNAPSHOT_LOG = simple_schema("epoch long, path string")


def _latest_sink(
    df: DataFrame,
    key: str,
    seq: str,
    schema: T.StructType,
    out_dir: str,
    name: str,
    follow: Callable[[DataFrame, int], None] | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
):
    """Keep the newest row per ``key`` in Spark state and publish each micro-batch's updates.

    The aggregation runs in update mode; every micro-batch writes the rows it
    changed to a new folder under ``<out_dir>/<name>`` and then calls
    ``follow`` with them. Every ``snapshot_every`` micro-batches the newest rows
    are written as a snapshot, so readers start there and not at the first
    change. Readers take the newest row per key, so a micro-batch replayed after
    a failure (same rows, another folder) changes nothing, and nothing is ever
    deleted.
    """
    values = [c for c in schema.names if c != key]
    newest = df.groupBy(key).agg(F.max_by(F.struct(*values), F.col(seq)).alias("_row")).select(
        key, *[F.col(f"_row.{c}").alias(c) for c in values]
    )
    return change_sink(newest, key, seq, schema, out_dir, name, follow, snapshot_every)


def change_sink(
    changes: DataFrame,
    key: str,
    seq: str,
    schema: T.StructType,
    out_dir: str,
    name: str,
    follow: Callable[[DataFrame, int], None] | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
):
    """Publish the rows that each micro-batch changes, and a snapshot of the newest per ``key`` from time to time.

    ``changes`` is a stream in update mode; of several rows of a key the one with the
    largest ``seq`` counts.
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        folder = f"{out_dir}/{name}/epoch={epoch}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(folder)
        if follow:
            follow(spark.read.schema(schema).parquet(folder), epoch)
        if (epoch + 1) % snapshot_every == 0:
            path = f"{out_dir}/{name}_snapshots/{uuid.uuid4().hex}"
            latest_by_key(published_changes(spark, out_dir, name, schema, epoch + 1), key, seq, schema.names).write.parquet(path)
            # Only a finished snapshot is listed.
            append_file(spark.createDataFrame([(epoch, path)], SNAPSHOT_LOG), f"{out_dir}/{name}_snapshot_log")

    return (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def _newest_snapshot(spark: SparkSession, out_dir: str, name: str, before: int | None = None):
    """``epoch`` and ``path`` of the newest snapshot, or None; its log has one row per snapshot."""
    log = read_if_written(spark, f"{out_dir}/{name}_snapshot_log", SNAPSHOT_LOG)
    return (log if before is None else log.filter(F.col("epoch") < before)).orderBy(F.desc("epoch")).first()


def _batch_folders(spark: SparkSession, folder: str, first: int, before: int | None = None) -> list[str]:
    """What micro-batches from ``first`` on wrote below ``folder``. Every one writes, so the search ends at the first gap."""
    found = []
    while (before is None or first < before) and is_written(spark, path := f"{folder}/epoch={first}"):
        found.append(path)
        first += 1
    return found


def published_changes(spark: SparkSession, out_dir: str, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest snapshot and all changes after it, of micro-batches below ``before`` if given; keys may repeat.

    Folders of micro-batches that a snapshot holds are not listed, so a stream that has
    run for long takes no longer to read.
    """
    snapshot = _newest_snapshot(spark, out_dir, name, before)
    later = _batch_folders(spark, f"{out_dir}/{name}", snapshot.epoch + 1 if snapshot else 0, before)
    rows = spark.read.schema(schema).parquet(snapshot.path) if snapshot else spark.createDataFrame([], schema)
    if not later:
        return rows
    changes = spark.read.schema(schema).option("basePath", f"{out_dir}/{name}").parquet(*later)
    return rows.unionByName(changes.select(*schema.names))


# ------------------------------------------------------------ review store from posts

STORE_COLUMNS = (
    "image",
    "review_status",
    "reviewed_diagnosis",
    "reviewed_age",
    "reviewed_sex",
    "reviewer_confidence",
    "reviewer_notes",
    "reviewed_at",
    "post_id",
)
STORE_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "reviewed_at" else T.LongType() if c == "post_id" else T.StringType()) for c in STORE_COLUMNS]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def review_store_stream(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Run the post stream: current row per image into ``store_changes``, bad posts into ``quarantine``.

    State per image is the largest ``post_id`` applied; a post arriving after a
    newer one for the same image is ignored.
    """
    posts = table_stream(spark, source_dir, "review_posts", max_files_per_trigger)
    checked = posts.withColumn("problem", intake.post_problem())
    records = intake.post_records(checked).withColumnRenamed("review_seq", "post_id").select(*STORE_COLUMNS)
    run_to_end(
        _latest_sink(records, "image", "post_id", STORE_SCHEMA, out_dir, "store_changes"),
        _file_sink(post_quarantine(checked), out_dir, "quarantine"),
    )


def post_quarantine(checked: DataFrame) -> DataFrame:
    """Invalid posts, each ``post_id`` once; dedup state holds only invalid posts."""
    bad = checked.filter(F.col("problem").isNotNull()).select(
        "post_id", "received_at", "body", F.col("problem").alias("reason")
    )
    return bad.dropDuplicates(["post_id"])


def current_review_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The store after the micro-batches committed so far: one row per image, newest post."""
    changes = published_changes(spark, out_dir, "store_changes", STORE_SCHEMA)
    return latest_by_key(changes, "image", "post_id", list(STORE_COLUMNS)).select(*STORE_COLUMNS)


def current_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_if_written(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)


def stream_review_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_path(spark, "stream_review_store")
    review_store_stream(spark, tables_dir, out)
    return current_review_store(spark, out)


def stream_post_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_path(spark, "stream_post_quarantine")
    posts = table_stream(spark, tables_dir, "review_posts")
    run_to_end(_file_sink(post_quarantine(posts.withColumn("problem", intake.post_problem())), out, "quarantine"))
    return current_quarantine(spark, out)


# ------------------------------------------------------------ review log streams

REVIEW_LOG = SCHEMAS["label_reviews"]

COUNTS_SCHEMA = simple_schema("review_status string, cases long")


def status_counts_stream(
    spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> None:
    """Keep each case's current review and, after each micro-batch, publish the cases per status.

    The counts of a micro-batch are those before it, less what its cases had,
    plus what they have now; all other cases are left alone.
    """

    def publish_counts(changed: DataFrame, epoch: int) -> None:
        cases = changed.select(F.col("image").alias("_case"))
        earlier = published_changes(spark, out_dir, "review_changes", REVIEW_LOG, epoch)
        earlier = earlier.join(cases, F.col("image").eqNullSafe(F.col("_case")), "left_semi")
        replaced = latest_by_key(earlier, "image", "review_seq", ["image", "review_status"])
        counts = (
            _newest_counts(spark, out_dir, epoch)
            .unionByName(changed.select("review_status", F.lit(1).cast("long").alias("cases")))
            .unionByName(replaced.select("review_status", F.lit(-1).cast("long").alias("cases")))
        )
        counts = counts.groupBy("review_status").agg(F.sum("cases").alias("cases")).filter("cases > 0")
        counts.coalesce(1).write.parquet(f"{out_dir}/status_counts/epoch={epoch}/attempt={uuid.uuid4().hex}")

    reviews = table_stream(spark, source_dir, "label_reviews", max_files_per_trigger)
    run_to_end(_latest_sink(reviews, "image", "review_seq", REVIEW_LOG, out_dir, "review_changes", publish_counts, snapshot_every))


def _newest_counts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The counts published last, or by the micro-batch just below ``before``."""
    if before is None:
        snapshot = _newest_snapshot(spark, out_dir, "review_changes")
        folders = _batch_folders(spark, f"{out_dir}/status_counts", snapshot.epoch if snapshot else 0)
    else:
        folders = _batch_folders(spark, f"{out_dir}/status_counts", before - 1, before) if before else []
    if not folders:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    # A replayed micro-batch publishes the same counts again.
    return spark.read.schema(COUNTS_SCHEMA).parquet(folders[-1]).select(*COUNTS_SCHEMA.names).distinct()


def current_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each case's current review after the micro-batches committed so far."""
    return latest_by_key(published_changes(spark, out_dir, "review_changes", REVIEW_LOG), "image", "review_seq", REVIEW_LOG.names)


def current_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Cases per current review status as last published; a null status is its own row."""
    return _newest_counts(spark, out_dir)


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_path(spark, "stream_status_counts")
    status_counts_stream(spark, tables_dir, out)
    return current_status_counts(spark, out)


def daily_volume_stream(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Distinct reviews per UTC day and status, late rows included.

    Repeated rows are dropped by ``review_seq`` (stateful dedup), then the
    remaining rows are appended; counting is a grouped read of the sink.
    """
    reviews = table_stream(spark, source_dir, "label_reviews", max_files_per_trigger)
    rows = (
        reviews.filter(F.col("reviewed_at").isNotNull())
        .dropDuplicates(["review_seq"])
        .select(
            utc_day("reviewed_at").alias("review_day"),
            F.coalesce(F.lower(strip_unicode("review_status")), F.lit("unknown")).alias("status"),
            "review_seq",
        )
    )
    run_to_end(_file_sink(rows, out_dir, "daily_rows"))


def current_daily_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_if_written(spark, f"{out_dir}/daily_rows", simple_schema("review_day date, status string, review_seq long"))
    return rows.groupBy("review_day", "status").agg(F.count(F.lit(1)).alias("reviews"))


def stream_daily_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_path(spark, "stream_daily_review_volume")
    daily_volume_stream(spark, tables_dir, out)
    return current_daily_volume(spark, out)


QUEUE_STATUS_COLUMNS = (
    "image",
    "diagnosis",
    "age_x_sex",
    "review_reason",
    "priority_score",
    "review_status",
    "reviewed_diagnosis",
    "review_seq",
)


def queue_status_stream(
    spark: SparkSession, source_dir: str, queue: DataFrame, out_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Follow the reviews of queued cases; each micro-batch publishes the queue rows it changed to ``queue_updates``."""

    def publish_rows(changed: DataFrame, epoch: int) -> None:
        rows = queue.join(changed.select("image"), "image", "left_semi")
        updated = queue_ops.attach_review_status(rows, changed).select(*QUEUE_STATUS_COLUMNS)
        updated.write.parquet(f"{out_dir}/queue_updates/epoch={epoch}/attempt={uuid.uuid4().hex}")

    reviews = table_stream(spark, source_dir, "label_reviews", max_files_per_trigger)
    run_to_end(_latest_sink(reviews, "image", "review_seq", REVIEW_LOG, out_dir, "review_changes", publish_rows))


def current_queue_status(spark: SparkSession, queue: DataFrame, out_dir: str) -> DataFrame:
    """The queue with each row's newest streamed review, or 'pending'."""
    return queue_ops.attach_review_status(queue, current_reviews(spark, out_dir)).select(*QUEUE_STATUS_COLUMNS)


def stream_queue_status(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    out = new_output_path(spark, "stream_queue_status")
    # Computed once; every micro-batch reads the written queue.
    queue = materialize(queue_ops.flag_review_queue(batch_jobs.cases(spark, tables_dir, cases_dir=cases_dir)))
    queue_status_stream(spark, tables_dir, queue, out)
    return current_queue_status(spark, queue, out).orderBy(*queue_ops.queue_order())


# ------------------------------------------------------------ adjudication stream

DECISION_SCHEMA = simple_schema(
    "submission_id bigint, image string, form string, accepted boolean, rejection_reason string, "
    "review_status string, reviewed_diagnosis string, reviewed_age string, reviewed_sex string, "
    "reviewer_confidence string, reviewer_notes string, reviewed_at timestamp"
)


def adjudication_stream(
    spark: SparkSession, source_dir: str, cases: DataFrame, out_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Judge form answers as they arrive against labels read once; append decisions and accepted reviews."""
    cases = materialize(cases)
    submissions = table_stream(spark, source_dir, "review_submissions", max_files_per_trigger)
    decisions = intake.adjudicate(submissions, cases)
    accepted = intake.accepted_reviews(intake.adjudicate(submissions, cases))
    run_to_end(_file_sink(decisions, out_dir, "decisions"), _file_sink(accepted, out_dir, "review_store"))


def current_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_if_written(spark, f"{out_dir}/decisions", DECISION_SCHEMA)


def stream_adjudicated_reviews(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    out = new_output_path(spark, "stream_adjudicated_reviews")
    adjudication_stream(spark, tables_dir, batch_jobs.cases(spark, tables_dir, cases_dir=cases_dir), out)
    return current_decisions(spark, out).select(
        "submission_id",
        "image",
        "accepted",
        "rejection_reason",
        "review_status",
        "reviewed_diagnosis",
        "reviewer_confidence",
        "reviewer_notes",
    )



# ------------------------------------------------------------ both streams into the shared store


def live_store_stream(
    spark: SparkSession, source_dir: str, cases: DataFrame, store_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Let posts and form answers stream into the review store that batch jobs read.

    Each stream appends through its own file sink, whose log shows every micro-batch
    once. Invalid posts go to ``streamed_refused_posts``; rejected answers stay among
    ``streamed_decisions``, both with their reasons.
    """
    posts = table_stream(spark, source_dir, "review_posts", max_files_per_trigger).withColumn("problem", intake.post_problem())
    records = intake.post_records(posts).withColumnRenamed("review_seq", "post_id").select(*review_store.STREAMED_POSTS.names)
    # The labels that answers are judged against are read once.
    decisions = intake.adjudicate(table_stream(spark, source_dir, "review_submissions", max_files_per_trigger), materialize(cases))
    run_to_end(
        _file_sink(records, store_dir, "streamed_posts"),
        _file_sink(post_quarantine(posts), store_dir, "streamed_refused_posts"),
        _file_sink(decisions.select(*review_store.STREAMED_DECISIONS.names), store_dir, "streamed_decisions"),
    )


def live_review_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None, cases_dir: str | None = None) -> DataFrame:
    """Stream all posts and answers into one review store; the record that counts for each case.

    Jobs that take ``store_dir`` use the streamed reviews at once.
    """
    store_dir = store_dir or new_output_path(spark, "live_review_store")
    live_store_stream(spark, tables_dir, batch_jobs.cases(spark, tables_dir, cases_dir=cases_dir), store_dir)
    return review_store.current_reviews(read_table(spark, tables_dir, "label_reviews"), store_dir)
