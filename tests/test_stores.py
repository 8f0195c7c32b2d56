"""Written stores that jobs share: repeated runs, order, and readers during a write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from groupaudit.operators import queue as queue_ops
from groupaudit.plans import jobs
from groupaudit.sources.case_store import read_cases, refresh_cases
from groupaudit.sources.review_store import added_reviews
from groupaudit.sources.snapshots import fold_updates, publish_updates, read_updates
from groupaudit.sources.tables import read_table, simple_schema

UPDATES = simple_schema("image string, review_status string, post_id long")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_repeated_jobs_add_nothing_to_the_review_store(spark, small_tables, tmp_path):
    store = str(tmp_path / "store")
    once = rows_of(jobs.shared_review_store(spark, small_tables, store))
    size = added_reviews(spark, store).count()
    assert rows_of(jobs.shared_review_store(spark, small_tables, store)) == once
    assert added_reviews(spark, store).count() == size > 0
    refused = spark.read.parquet(f"{store}/refused_posts")
    assert refused.count() == refused.select("post_id").distinct().count() > 0
    assert spark.read.parquet(f"{store}/refused_submissions").filter("rejection_reason is null").count() == 0


def test_training_weights_use_the_review_store(spark, small_tables, tmp_path):
    store = str(tmp_path / "store")
    current = jobs.shared_review_store(spark, small_tables, store).filter("reviewed_diagnosis != ''")
    weighted = jobs.training_weights(spark, small_tables, store).join(current, "image")
    assert weighted.count() > 0 and weighted.filter("final_diagnosis != reviewed_diagnosis").count() == 0


def test_late_labels_leave_training_cases_as_written(spark, small_tables, tmp_path):
    metadata, truth = (read_table(spark, small_tables, n) for n in ("lesion_metadata", "lesion_truth"))
    table = str(tmp_path / "cases")
    refresh_cases(metadata, truth.filter("split = 'train'"), table)
    before = read_cases(spark, table)
    files = set(before.filter("split = 'train'").inputFiles())
    old = rows_of(before)
    after = refresh_cases(metadata, truth, table)
    assert rows_of(after) == rows_of(jobs.cases(spark, small_tables)) != old
    assert rows_of(before) == old and files & set(after.inputFiles())
    assert set(refresh_cases(metadata, truth.unionByName(truth.limit(0)), table).inputFiles()) == set(after.inputFiles())


def test_jobs_read_the_written_cases_table(spark, small_tables, tmp_path):
    metadata, truth = (read_table(spark, small_tables, n) for n in ("lesion_metadata", "lesion_truth"))
    expected = rows_of(queue_ops.review_queue(jobs.cases(spark, small_tables)))
    refresh_cases(metadata, truth, str(tmp_path / "cases"))
    written = str(tmp_path / "cases")
    assert rows_of(jobs.review_queue(spark, small_tables, cases_dir=written)) == expected
    # Without the parameter, other folders are read in the same session as ever.
    refresh_cases(metadata.limit(0), truth, str(tmp_path / "none"))
    assert jobs.review_queue(spark, small_tables, cases_dir=str(tmp_path / "none")).count() == 0
    assert rows_of(jobs.review_queue(spark, small_tables)) == expected


def test_cases_table_of_empty_inputs_is_readable(spark, small_tables, tmp_path):
    none = [read_table(spark, small_tables, n).limit(0) for n in ("lesion_metadata", "lesion_truth")]
    assert refresh_cases(*none, str(tmp_path / "cases")).count() == 0


def test_folding_in_parts_equals_folding_at_once(spark, tmp_path):
    # Updates made up for the test. Batch 2 publishes a smaller id for A than batch 1; one row repeats.
    rows = [("A", "x", 9, "1"), ("A", "x", 9, "1"), ("B", None, 2, "1"), ("A", "y", 5, "2"), ("B", "z", 3, "3")]
    updates = spark.createDataFrame(rows, "image string, review_status string, post_id long, batch string")
    expected = [("A", "x", 9, 2), ("B", "z", 3, 2)]
    for name, order in {"once": [("1", "2", "3")], "parts": [("1",), ("2", "3")], "reversed": [("3",), ("2",), ("1",)]}.items():
        store = str(tmp_path / name)
        for batches in order:
            publish_updates(updates.filter(F.col("batch").isin(*batches)), store)
            read_before_folding = rows_of(read_updates(spark, store, UPDATES))
            fold_updates(spark, store, UPDATES)
            assert rows_of(read_updates(spark, store, UPDATES)) == read_before_folding
        fold_updates(spark, store, UPDATES)
        publish_updates(updates.filter("batch = '1'"), store)
        assert rows_of(read_updates(spark, store, UPDATES)) == expected


def test_an_unfinished_snapshot_is_not_read(spark, tmp_path):
    store = str(tmp_path)
    publish_updates(spark.createDataFrame([("A", "x", 1, "1")], "image string, review_status string, post_id long, batch string"), store)
    # As left by a run that was interrupted before it listed its snapshot.
    spark.createDataFrame([("A", "broken", 99, 1)], "image string, review_status string, post_id long, updates long").write.parquet(f"{store}/snapshot-data/unfinished/rows")
    assert rows_of(read_updates(spark, store, UPDATES)) == [("A", "x", 1, 1)]


def test_turnaround_counts_only_reviews_after_entering(spark):
    from groupaudit.operators.reviews import review_turnaround

    day = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    at = lambda hours: day + dt.timedelta(hours=hours)
    entries = spark.createDataFrame([("A", at(1)), ("A", at(9)), ("B", at(2)), ("C", at(3)), ("D", None)], "image string, entered_at timestamp")
    reviews = spark.createDataFrame([("A", at(0)), ("A", at(2)), ("A", at(3)), ("B", at(5)), ("D", at(5)), ("C", None)], "image string, reviewed_at timestamp")
    assert rows_of(review_turnaround(entries, reviews)) == [(day.date(), 3, 2, 1, 2.0, 2.0, 3.0)]
    # The same where a case counts as busy and is joined in parts.
    assert rows_of(review_turnaround(entries, reviews, many=2)) == [(day.date(), 3, 2, 1, 2.0, 2.0, 3.0)]


def test_turnaround_sorts_an_ordinary_case_once(spark):
    from groupaudit.operators.reviews import review_turnaround

    day = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    entries = spark.createDataFrame([(str(i), day) for i in range(50)], "image string, entered_at timestamp")
    reviews = spark.createDataFrame([(str(i), day + dt.timedelta(hours=i)) for i in range(50)], "image string, reviewed_at timestamp")
    held = []
    original = type(entries).join

    def counted(self, other, on=None, how=None):
        if on == ["image", "_part"]:
            held.append(self.count())
        return original(self, other, on, how)

    type(entries).join = counted
    try:
        assert rows_of(review_turnaround(entries, reviews)) == [(day.date(), 50, 50, 0, 24.5, 24.5, 49.0)]
    finally:
        type(entries).join = original
    assert held == [50]
