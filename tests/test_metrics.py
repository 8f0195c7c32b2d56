"""Balance, shift and score metrics on counts built here."""

from __future__ import annotations

import pytest

from groupaudit.operators.evaluate import run_scores, weak_groups, rereview_queue
from groupaudit.operators.fairness import representation_from_counts, shift_from_counts


def counts(spark, rows):
    return spark.createDataFrame(rows, "split string, attribute string, group_value string, n long")


def test_representation_on_counts_1_2_3_6(spark):
    rows = [("train", "g", name, n) for name, n in zip("abcd", [1, 2, 3, 6])]
    r = representation_from_counts(counts(spark, rows)).first()
    assert r.n_groups == 4
    assert r.min_to_max_ratio == pytest.approx(1 / 6)
    assert r.max_disparity_pp == pytest.approx(41.666667, abs=1e-6)
    assert r.normalized_entropy == pytest.approx(0.864787, abs=1e-6)
    assert r.gini_concentration == pytest.approx(1 / 3)
    assert (r.smallest_group, r.largest_group) == ("a", "d")


def test_one_group_is_even_and_unconcentrated(spark):
    r = representation_from_counts(counts(spark, [("train", "g", "only", 7)])).first()
    assert r.normalized_entropy == 1.0 and r.gini_concentration == pytest.approx(0.0)


def test_ties_go_to_the_smaller_name(spark):
    r = representation_from_counts(counts(spark, [("train", "g", "b", 2), ("train", "g", "a", 2)])).first()
    assert (r.smallest_group, r.largest_group) == ("a", "a")


def test_shift_distances(spark):
    rows = [("train", "g", "a", 1), ("train", "g", "b", 1), ("test", "g", "b", 1), ("test", "g", "c", 1)]
    r = shift_from_counts(counts(spark, rows)).first()
    assert r.total_variation_distance == pytest.approx(0.5)
    assert r.jensen_shannon_distance == pytest.approx(0.707107, abs=1e-6)
    assert r.largest_shift_group == "a"
    flipped = [(("test" if s == "train" else "train"), a, g, n) for s, a, g, n in rows]
    assert shift_from_counts(counts(spark, flipped)).first().jensen_shannon_distance == pytest.approx(0.707107, abs=1e-6)


def test_identical_splits_do_not_shift(spark):
    rows = [(s, "g", name, n) for s in ("train", "test") for name, n in [("a", 3), ("b", 5)]]
    r = shift_from_counts(counts(spark, rows)).first()
    assert r.total_variation_distance == pytest.approx(0.0) and r.jensen_shannon_distance == pytest.approx(0.0, abs=1e-7)


SCORED = "training_run_id string, image string, final_diagnosis string, predicted_diagnosis string, confidence double, age_group string, sex_clean string, age_x_sex string, correct boolean"


def scored(spark, rows):
    return spark.createDataFrame(
        [(run, img, t, p, c, "50-59", "male", g, t == p) for run, img, t, p, c, g in rows], SCORED
    )


def test_accuracy_balanced_accuracy_macro_recall(spark):
    rows = [("r", f"i{k}", t, p, 0.9, "g") for k, (t, p) in enumerate([("A", "A"), ("A", "A"), ("A", "C"), ("B", "B")])]
    r = run_scores(scored(spark, rows)).first()
    assert r.rows == 4
    assert r.accuracy == pytest.approx(0.75)
    assert r.balanced_accuracy == pytest.approx(0.833333, abs=1e-6)
    assert r.macro_recall == pytest.approx(0.555556, abs=1e-6)


def test_weak_group_needs_twelve_rows(spark):
    good = [("r", f"ok{k}", "A", "A", 0.9, "fine") for k in range(40)]
    eleven = [("r", f"e{k}", "A", "B", 0.9, "eleven") for k in range(11)]
    twelve = [("r", f"t{k}", "A", "B", 0.9, "twelve") for k in range(12)]
    weak = {r.age_x_sex for r in weak_groups(scored(spark, good + eleven + twelve)).collect()}
    assert weak == {"twelve"}


def test_low_confidence_cut_is_strict(spark):
    good = [("r", f"ok{k}", "A", "A", 0.9, "fine") for k in range(40)]
    edge = [("r", "edge", "A", "B", 0.38, "fine"), ("r", "low", "A", "B", 0.2, "fine"), ("r", "none", "A", "B", None, "fine")]
    queued = {r.image: r.rereview_reason for r in rereview_queue(scored(spark, good + edge)).collect()}
    assert queued == {"low": "post-training low confidence error"}
