"""Streaming jobs equal their batch results across micro-batches, late arrivals and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

from groupaudit.operators.queue import flag_review_queue
from groupaudit.operators.reviews import latest_reviews, review_status_counts
from groupaudit.plans import jobs
from groupaudit.sources.tables import SCHEMAS
from groupaudit.streaming import jobs as stream

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def add_files(spark, tmp_path, src, name, rows, schema, chunks):
    """Write each chunk of ``rows`` as one new Parquet file ``<name>_<n>.parquet`` in ``src``."""
    staging = tmp_path / "staging"
    staging.mkdir(exist_ok=True)
    already = len([f for f in os.listdir(src) if f.startswith(name)])
    for k, part in enumerate(chunks):
        target = staging / f"chunk{already + k}"
        spark.createDataFrame([rows[i] for i in part], schema).coalesce(1).write.parquet(str(target))
        produced = [f for f in os.listdir(target) if f.endswith(".parquet")][0]
        os.rename(target / produced, os.path.join(src, f"{name}_{already + k:03d}.parquet"))


def review_rows():
    rows = []
    for seq in range(1, 61):
        image = "hot" if seq % 3 == 0 else f"c{seq % 7}"
        status = [None, "confirm labels", "mark uncertain", "request second review"][seq % 4]
        at = T0 + dt.timedelta(hours=seq) - (dt.timedelta(days=2) if seq % 10 == 0 else dt.timedelta(0))
        rows.append((seq, image, status, "NV", "50-59", "male", "low", f"note {seq}", at))
    rows.append(rows[5])
    return rows


def test_status_counts_stream_equals_batch_after_restart(spark, tmp_path):
    rows = review_rows()
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    order = list(range(len(rows)))[::-1]
    add_files(spark, tmp_path, src, "label_reviews", rows, SCHEMAS["label_reviews"], [order[:20], order[20:35]])
    stream.status_counts_stream(spark, src, out, max_files_per_trigger=1)
    # Restart on the same checkpoint after more files arrive, newest reviews first.
    add_files(spark, tmp_path, src, "label_reviews", rows, SCHEMAS["label_reviews"], [order[35:50], order[50:]])
    stream.status_counts_stream(spark, src, out, max_files_per_trigger=1)
    got = {r.review_status: r.cases for r in stream.current_status_counts(spark, out).collect()}
    batch = review_status_counts(latest_reviews(spark.createDataFrame(rows, SCHEMAS["label_reviews"])))
    assert got == {r.review_status: r.cases for r in batch.collect()}


def test_counts_are_published_between_micro_batches_and_after_snapshots(spark, tmp_path):
    rows = review_rows()
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    arrived = []
    for chunk in (range(40, 61), range(10, 40), range(0, 10)):
        add_files(spark, tmp_path, src, "label_reviews", rows, SCHEMAS["label_reviews"], [list(chunk)])
        arrived += [rows[i] for i in chunk]
        stream.status_counts_stream(spark, src, out, snapshot_every=2)
        latest = latest_reviews(spark.createDataFrame(arrived, SCHEMAS["label_reviews"]))
        published = Counter(map(tuple, stream.current_status_counts(spark, out).collect()))
        assert published == Counter(map(tuple, review_status_counts(latest).collect()))
        current = stream.current_reviews(spark, out).select(*latest.columns)
        assert Counter(map(tuple, current.collect())) == Counter(map(tuple, latest.collect()))
    assert len(os.listdir(f"{out}/review_changes_snapshots")) == 1


def test_queue_updates_hold_the_changed_rows(spark, small_tables, tmp_path):
    queue = flag_review_queue(jobs.cases(spark, small_tables)).limit(20).checkpoint()
    image = queue.first().image
    rows = [(1, image, "confirm labels", "NV", None, None, "low", "", T0), (2, "not queued", "confirm labels", "NV", None, None, "low", "", T0)]
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    add_files(spark, tmp_path, src, "label_reviews", rows, SCHEMAS["label_reviews"], [[0, 1]])
    stream.queue_status_stream(spark, src, queue, out)
    updates = spark.read.parquet(f"{out}/queue_updates").collect()
    assert {(r.image, r.review_status) for r in updates} == {(image, "confirm labels")}
    after = stream.current_queue_status(spark, queue, out).collect()
    assert len(after) == queue.count() and all((r.review_status == "pending") == (r.image != image) for r in after)


def post_rows():
    # Made-up posts; every 13th body is deliberately truncated, every 17th lacks an image.
    bodies = []
    for pid in range(1, 41):
        image = "hot" if pid % 4 == 0 else f"c{pid % 5}"
        body = json.dumps({"image": image, "reviewer_notes": f"post {pid}"})
        if pid % 13 == 0:
            body = body[:-3]
        if pid % 17 == 0:
            body = json.dumps({"review_status": "confirm labels"})
        bodies.append((pid, T0 + dt.timedelta(seconds=pid), body))
    bodies.append(bodies[2])
    return bodies


def test_review_store_stream_equals_batch(spark, tmp_path):
    rows = post_rows()
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    shuffled = sorted(range(len(rows)), key=lambda i: (i * 7) % len(rows))
    add_files(spark, tmp_path, src, "review_posts", rows, SCHEMAS["review_posts"], [shuffled[:15], shuffled[15:30]])
    stream.review_store_stream(spark, src, out, max_files_per_trigger=1)
    # Restart on the same checkpoint; the remaining posts arrive out of order, some older than applied ones.
    add_files(spark, tmp_path, src, "review_posts", rows, SCHEMAS["review_posts"], [shuffled[30:]])
    stream.review_store_stream(spark, src, out, max_files_per_trigger=1)
    got = {r.image: (r.post_id, r.reviewer_notes) for r in stream.current_review_store(spark, out).collect()}
    valid = {}
    for pid, _, body in rows:
        try:
            parsed = json.loads(body)
        except ValueError:
            continue
        if isinstance(parsed, dict) and isinstance(parsed.get("image"), str) and parsed["image"]:
            if parsed["image"] not in valid or pid > valid[parsed["image"]][0]:
                valid[parsed["image"]] = (pid, parsed.get("reviewer_notes") or "")
    assert got == valid
    quarantined = sorted(r.post_id for r in stream.current_quarantine(spark, out).collect())
    assert quarantined == sorted({pid for pid, _, _ in rows if pid % 13 == 0 or pid % 17 == 0})


def test_daily_volume_counts_late_rows_once(spark, tmp_path):
    rows = review_rows()
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    add_files(spark, tmp_path, src, "label_reviews", rows, SCHEMAS["label_reviews"], [list(range(30, 61)), list(range(0, 30))])
    stream.daily_volume_stream(spark, src, out, max_files_per_trigger=1)
    got = {(r.review_day, r.status): r.reviews for r in stream.current_daily_volume(spark, out).collect()}
    expected = {}
    for seq, _, status, *_rest, at in {r[0]: r for r in rows}.values():
        key = (at.date(), (status or "unknown").strip().lower())
        expected[key] = expected.get(key, 0) + 1
    assert got == expected


def test_streamed_reviews_reach_the_jobs_that_read_the_store(spark, small_tables, tmp_path):
    store = str(tmp_path / "store")
    before = jobs.review_queue_with_status(spark, small_tables).filter("review_status = 'pending'").count()
    first = {r.image: r for r in stream.live_review_store(spark, small_tables, store).collect()}
    queue = jobs.review_queue_with_status(spark, small_tables, store)
    assert queue.filter("review_status = 'pending'").count() < before
    # What the queue shows is the stored record, wherever it came from.
    assert all(r.review_status == first[r.image].review_status for r in queue.filter("review_status != 'pending'").collect() if r.image in first and first[r.image].review_status)
    relabelled = {image: r.reviewed_diagnosis for image, r in first.items() if r.source != "log" and r.reviewed_diagnosis}
    weighted = [r for r in jobs.training_weights(spark, small_tables, store).collect() if r.image in relabelled]
    assert weighted and all(r.final_diagnosis == relabelled[r.image] for r in weighted)
    # A restart finds nothing new, and refused rows are kept with a reason.
    assert {r.image: r for r in stream.live_review_store(spark, small_tables, store).collect()} == first
    assert spark.read.parquet(f"{store}/streamed_refused_posts").filter("reason is null").count() == 0
    assert spark.read.parquet(f"{store}/streamed_decisions").filter("not accepted and rejection_reason is null").count() == 0
