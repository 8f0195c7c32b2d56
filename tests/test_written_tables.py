"""Tables that jobs write and read back, and what several jobs share."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from groupaudit.plans import jobs
from groupaudit.sources.tables import SCHEMAS, read_if_written, read_table, table_path, write_table
from groupaudit.streaming import jobs as streams


def copy_of(spark, source, folder, **changed):
    """The tables of ``source`` with some of them replaced."""
    for name in SCHEMAS:
        changed.get(name, read_table(spark, source, name)).write.parquet(table_path(folder, name))
    return folder


def test_cases_of_empty_tables(spark, small_tables, tmp_path):
    none = {n: read_table(spark, small_tables, n).limit(0) for n in ("lesion_metadata", "lesion_truth")}
    assert jobs.load_cases(spark, copy_of(spark, small_tables, str(tmp_path), **none)).count() == 0


def test_runs_without_errors_need_no_review(spark, small_tables, tmp_path):
    right = read_table(spark, small_tables, "model_predictions").withColumn("predicted_diagnosis", F.col("final_diagnosis"))
    assert jobs.rereview_queue(spark, copy_of(spark, small_tables, str(tmp_path), model_predictions=right)).count() == 0


def test_partition_values_keep_their_type(spark, tmp_path):
    rows = spark.createDataFrame([("20260101", 1)], "training_run_id string, n int")
    back = write_table(rows, str(tmp_path / "runs"), partition_by="training_run_id")
    assert back.dtypes == rows.dtypes and back.first().training_run_id == "20260101"


def test_decisions_reach_the_queue_through_the_store(spark, small_tables, tmp_path):
    store = str(tmp_path / "store")
    decisions = jobs.adjudicate_submissions(spark, small_tables, store).filter("accepted")
    newest = decisions.groupBy("image").agg(F.max_by("review_status", "submission_id").alias("decided"))
    queue = jobs.review_queue_with_status(spark, small_tables, store).join(newest, "image")
    assert queue.count() > 0
    assert queue.filter(~F.col("review_status").eqNullSafe(F.lower(F.trim("decided")))).count() == 0


@pytest.mark.parametrize("name", ["stream_review_store", "stream_post_quarantine", "stream_status_counts", "stream_daily_review_volume", "stream_queue_status", "stream_adjudicated_reviews"])
def test_streams_read_folders_of_part_files(spark, small_tables, tmp_path, name):
    folder = str(tmp_path)
    for table in SCHEMAS:
        if table in ("review_posts", "label_reviews", "review_submissions"):
            read_table(spark, small_tables, table).repartition(3).write.parquet(table_path(folder, table))
        else:
            shutil.copy(table_path(small_tables, table), table_path(folder, table))
    job = getattr(streams, name)
    parts, whole = job(spark, folder).collect(), job(spark, small_tables).collect()
    assert len(whole) > 0 and sorted(map(str, parts)) == sorted(map(str, whole))


def test_unreadable_sink_is_an_error(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("made up for the test: not a table")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path), SCHEMAS["label_reviews"]).collect()


def test_text_after_a_posted_object_is_unparseable(spark):
    from groupaudit.operators.intake import post_problem

    # Request bodies made up for the test.
    bodies = ['{"image":"A"}', ' {"image":"A"} ', '{"image":"A"} trailing', '{"image":"A"}{"image":"B"}', '{"image":"A"},{"image":"B"}', '{"image":"A"}],[{}', '["A"]', "", None, '{"x":1}', '{"image":""}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string").withColumn("p", post_problem())
    bad = "unparseable"
    assert [r.p for r in rows.orderBy("n").collect()] == [None, None, bad, bad, bad, bad, bad, bad, bad, "no image", "no image"]
