"""The review queue and sample weights on a twelve-row hand-computed case."""

from __future__ import annotations

import pytest

from groupaudit.operators.queue import flag_review_queue
from groupaudit.operators.weights import training_weights
from groupaudit.sources.tables import REVIEW_SCHEMA

CASE_COLUMNS = "image string, split string, diagnosis string, age_group string, sex_clean string, age_x_sex string, age double"

# Twelve training rows in four groups: (group, label, rows).
LAYOUT = [
    ("40-49", "male", "NV", 5),
    ("40-49", "male", "MEL", 1),
    ("80+", "female", "NV", 3),
    ("<20", "female", "MEL", 1),
    ("missing", "male", "NV", 1),
    ("missing", "male", None, 1),
]


def twelve_rows(spark):
    rows, i = [], 0
    for age_group, sex, label, n in LAYOUT:
        for _ in range(n):
            rows.append((f"c{i:02d}", "train", label, age_group, sex, f"{age_group} | {sex}", None))
            i += 1
    return spark.createDataFrame(rows, CASE_COLUMNS)


def test_queue_reasons_and_scores(spark):
    queue = flag_review_queue(twelve_rows(spark), rare_combo_threshold=3).collect()
    got = sorted(((r.age_x_sex, r.diagnosis, r.review_reason, r.priority_score) for r in queue), key=lambda g: (g[0], str(g[1])))
    assert len(queue) == 4
    assert got[0][:3] == ("40-49 | male", "MEL", "rare diagnosis within age x sex group")
    assert got[0][3] == pytest.approx(3.5)
    under = [g for g in got if g[0] == "<20 | female"][0]
    assert under[2] == "underrepresented age x sex group" and under[3] == pytest.approx(6.0)
    missing = sorted([g for g in got if g[0] == "missing | male"], key=lambda g: g[1] is None)
    assert missing[0][2] == "missing age or sex metadata" and missing[0][3] == pytest.approx(7.5)
    assert missing[1][1] is None and missing[1][3] is None


def test_sample_weights(spark):
    empty_reviews = spark.createDataFrame([], REVIEW_SCHEMA)
    labelled_rows = twelve_rows(spark).filter("diagnosis IS NOT NULL")
    weights = {r.image: r for r in training_weights(labelled_rows, empty_reviews).collect()}
    by_cell = {}
    for r in weights.values():
        by_cell[(r.age_x_sex, r.final_diagnosis)] = r.sample_weight
    assert by_cell[("40-49 | male", "NV")] == pytest.approx(22 / 97)
    assert by_cell[("40-49 | male", "MEL")] == pytest.approx(99 / 97)
    assert by_cell[("80+ | female", "NV")] == pytest.approx(44 / 97)
    assert by_cell[("<20 | female", "MEL")] == pytest.approx(594 / 97)
    assert by_cell[("missing | male", "NV")] == pytest.approx(132 / 97)
    labelled = [r.sample_weight for r in weights.values() if r.sample_weight is not None]
    assert sum(labelled) / len(labelled) == pytest.approx(1.0)


def test_hold_out_zeroes_only_that_row(spark):
    import datetime as dt

    review = [("c00", "mark uncertain", "", "40-49", "male", "low", "unsure", dt.datetime(2026, 1, 1), 1)]
    reviews = spark.createDataFrame(review, REVIEW_SCHEMA)
    base = {r.image: r.sample_weight for r in training_weights(twelve_rows(spark), spark.createDataFrame([], REVIEW_SCHEMA)).collect()}
    held = {r.image: (r.training_gate, r.sample_weight) for r in training_weights(twelve_rows(spark), reviews).collect()}
    assert held["c00"] == ("hold_out", 0.0)
    for image, weight in base.items():
        if image != "c00":
            assert held[image][1] == (pytest.approx(weight) if weight is not None else None)


def test_reviewed_label_wins_whatever_the_status(spark):
    import datetime as dt

    rows = [
        ("c05", "request second review", "BCC", "", "", "low", "disputed", dt.datetime(2026, 1, 1), 5),
        ("c05", "confirm labels", "MEL", "", "", "low", "older", dt.datetime(2026, 1, 2), 4),
    ]
    reviews = spark.createDataFrame(rows, REVIEW_SCHEMA)
    got = {r.image: (r.final_diagnosis, r.training_gate) for r in training_weights(twelve_rows(spark), reviews).collect()}
    assert got["c05"] == ("BCC", "train")


def test_null_label_counts_in_group_but_gets_no_weight(spark):
    empty_reviews = spark.createDataFrame([], REVIEW_SCHEMA)
    rows = {r.image: r for r in training_weights(twelve_rows(spark), empty_reviews).collect()}
    unlabeled = [r for r in rows.values() if r.final_diagnosis is None]
    assert len(unlabeled) == 1
    assert unlabeled[0].group_weight == pytest.approx(0.5)
    assert unlabeled[0].diagnosis_weight is None and unlabeled[0].sample_weight is None
