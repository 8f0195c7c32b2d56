"""Review store operations, post intake and form adjudication on rows built here."""

from __future__ import annotations

import datetime as dt
import json

from groupaudit.operators.intake import adjudicate, classify_posts, ingest_posts
from groupaudit.operators.reviews import latest_reviews, upsert_reviews
from groupaudit.sources.reviews import read_review_store
from groupaudit.sources.tables import REVIEW_SCHEMA, SCHEMAS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def review(image, seq, status="confirm labels", diagnosis="NV", at=T0, notes=""):
    return (image, status, diagnosis, "50-59", "male", "high", notes, at, seq)


def test_latest_is_by_sequence_not_time(spark):
    rows = [review("a", 1, at=T0), review("a", 2, status="mark uncertain", at=T0 - dt.timedelta(days=3)),
            review("a ", 3), review("A", 4), review("a", 2, status="mark uncertain", at=T0 - dt.timedelta(days=3))]
    got = {r.image: (r.review_seq, r.review_status) for r in latest_reviews(spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()}
    assert got == {"a": (2, "mark uncertain"), "a ": (3, "confirm labels"), "A": (4, "confirm labels")}


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    snapshot = spark.createDataFrame([review("a", 10, notes="old"), review("b", 11)], REVIEW_SCHEMA)
    batch = spark.createDataFrame([review("a", 5, diagnosis="MEL"), review("c", 6)], REVIEW_SCHEMA)
    once = upsert_reviews(snapshot, batch)
    twice = upsert_reviews(once, batch)
    got = {r.image: (r.review_seq, r.reviewed_diagnosis) for r in once.collect()}
    assert got == {"a": (5, "MEL"), "b": (11, "NV"), "c": (6, "NV")}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_absent_store_reads_as_empty_with_schema(spark, tmp_path):
    df = read_review_store(spark, str(tmp_path / "does-not-exist"))
    assert df.count() == 0 and df.schema == REVIEW_SCHEMA


def test_store_with_missing_columns_is_conformed(spark, tmp_path):
    spark.createDataFrame([("a", "confirm labels", 1)], "image string, review_status string, review_seq long").write.parquet(
        str(tmp_path / "store")
    )
    df = read_review_store(spark, str(tmp_path / "store"))
    assert df.columns == [f.name for f in REVIEW_SCHEMA.fields]
    assert df.first().reviewer_notes is None


def posts(spark, bodies):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["review_posts"])


def test_post_validity(spark):
    # Made up for the test, including deliberately broken bodies.
    bodies = [
        json.dumps({"image": "LX1"}),
        json.dumps({"image": ""}),
        json.dumps({"image": None}),
        json.dumps({"image": 5}),
        json.dumps({"review_status": "confirm labels"}),
        '{"image": "LX2", "reviewer_notes": "cut',
        "",
        None,
        "[1, 2]",
        json.dumps({"image": "LX3", "extra": {"nested": True}, "reviewer_notes": "café"}),
    ]
    got = {r.post_id: r.problem for r in classify_posts(posts(spark, bodies)).collect()}
    assert got == {1: None, 2: "no image", 3: "no image", 4: "no image", 5: "no image", 6: "unparseable",
                   7: "unparseable", 8: "unparseable", 9: "unparseable", 10: None}


def test_post_defaults_and_upsert(spark):
    store = spark.createDataFrame([review("LX1", 100), review("LX9", 101)], REVIEW_SCHEMA)
    bodies = [json.dumps({"image": "LX1", "review_status": None, "reviewed_diagnosis": "MEL"}),
              json.dumps({"image": "LX1", "reviewer_notes": "second", "reviewer_confidence": "low"}),
              json.dumps({"image": "LX5"})]
    merged, quarantine = ingest_posts(store, posts(spark, bodies))
    got = {r.image: r for r in merged.collect()}
    assert set(got) == {"LX1", "LX9", "LX5"}
    assert (got["LX1"].review_seq, got["LX1"].reviewer_notes, got["LX1"].reviewer_confidence) == (2, "second", "low")
    assert got["LX1"].review_status == "confirm labels" and got["LX1"].reviewed_diagnosis is None and got["LX1"].from_post
    assert (got["LX5"].review_status, got["LX5"].reviewer_confidence, got["LX5"].reviewer_notes) == ("confirm labels", "medium", "")
    assert got["LX9"].from_post is False and quarantine.count() == 0


CASES = "image string, split string, diagnosis string, age_group string, sex_clean string, age_x_sex string"


def submissions(spark, rows):
    full = [(i + 1, T0, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["review_submissions"])


def test_decision_table(spark):
    cases = spark.createDataFrame(
        [("c1", "train", "NV", "50-59", "male", "50-59 | male"), ("c2", "train", "MEL", "<20", "female", "<20 | female"),
         ("c2", "train", "NV", "<20", "female", "<20 | female"), ("c3", "test", "NV", "50-59", "male", "50-59 | male")],
        CASES,
    )
    # (form, image, action, selected_diagnosis, confidence, notes, explanation)
    rows = [
        ("initial", "c1", None, None, None, "n", None),
        ("initial", "c1", None, "NV", None, None, None),
        ("initial", "c1", None, "MEL", None, "n", "  "),
        ("initial", "c1", None, "MEL", None, "n", "looks melanocytic"),
        ("initial", "c1", "mark uncertain", None, None, "blurry", None),
        ("rereview", "c1", None, "NV", None, "fine", None),
        ("rereview", "c1", None, "BCC", "high", " ", None),
        ("rereview", "c1", None, "BCC", None, "border", None),
        ("initial", "c2", None, "MEL", None, None, None),
        ("initial", "c3", None, "NV", None, None, None),
        ("initial", "c1", "exclude from training", "NV", "high", "dup", None),
    ]
    got = {r.submission_id: r for r in adjudicate(submissions(spark, rows), cases).collect()}
    assert (got[1].accepted, got[1].rejection_reason) == (False, "no diagnosis")
    assert (got[2].review_status, got[2].reviewer_confidence, got[2].reviewer_notes) == ("confirm labels", "medium", "")
    assert got[3].rejection_reason == "no explanation"
    assert (got[4].review_status, got[4].reviewer_confidence) == ("request second review", "low")
    assert got[4].reviewer_notes == "Disagreement with ground truth NV: looks melanocytic"
    assert (got[5].review_status, got[5].reviewed_diagnosis, got[5].reviewer_confidence, got[5].reviewer_notes) == (
        "mark uncertain", None, "low", "blurry")
    assert (got[6].review_status, got[6].reviewer_notes, got[6].reviewer_confidence) == (
        "confirm labels", "Post-training rereview confirmed. fine", "medium")
    assert got[7].rejection_reason == "no explanation"
    assert got[8].reviewer_notes == "Post-training disagreement with ground truth NV: border"
    assert (got[9].accepted, got[9].rejection_reason) == (False, "unknown case")
    assert got[10].rejection_reason == "unknown case"
    assert (got[11].review_status, got[11].reviewer_confidence) == ("exclude from training", "high")
    assert got[2].reviewed_age == "50-59" and got[2].reviewed_sex == "male" and got[2].reviewed_at == T0
    assert got[1].review_status is None and got[1].reviewed_at is None


def test_rerunning_the_same_posts_gives_the_same_store(spark):
    store = spark.createDataFrame([review("LX1", 100), review("LX9", 3)], REVIEW_SCHEMA)
    # Made-up posts, one of them a client retry of the same body.
    bodies = [json.dumps({"image": "LX1", "reviewer_notes": "first"}), json.dumps({"image": "LX9"}),
              json.dumps({"image": "LX1", "reviewer_notes": "first"})]
    once, _ = ingest_posts(store, posts(spark, bodies))
    twice, _ = ingest_posts(once.drop("from_post"), posts(spark, bodies))
    key = lambda r: (r.image, r.review_seq, r.reviewer_notes)
    assert sorted(map(key, once.collect())) == sorted(map(key, twice.collect()))
