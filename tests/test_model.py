"""Features, scaling and the classifier on values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from groupaudit.operators.images import missing_images_by_group
from groupaudit.operators.model import (
    FEATURE_NAMES,
    feature_matrix,
    fit_scaled_classifier,
    label_probabilities,
    predict_confidence,
    standardize,
    train_classifier,
)
from groupaudit.plans import jobs
from groupaudit.plans.training import cross_checked_labels, run_metrics, run_training
from groupaudit.sources.tables import read_table


def test_feature_matrix_joins_training_images_and_encodes_groups(spark):
    frame = spark.createDataFrame([("a", "50-59", "male"), ("b", None, "female")], "image string, age_group string, sex_clean string")
    images = spark.createDataFrame([("a", "train", [float(i) for i in range(18)]), ("b", "test", [9.0] * 18)], "image string, split string, features array<double>")
    rows = {r.image: dict(zip(r.feature_names, r.features)) for r in feature_matrix(frame, images).collect()}
    assert [rows["a"][f"image_feature_{i}"] for i in range(18)] == list(range(18))
    assert all(rows["b"][f"image_feature_{i}"] == 0 for i in range(18))
    assert {n for n, v in rows["a"].items() if v == 1 and "image" not in n} == {"age_group_50-59", "sex_clean_male"}
    assert {n for n, v in rows["b"].items() if v == 1} == {"age_group_missing", "sex_clean_female"}


def test_scaling_uses_the_training_part_only(spark):
    width = len(FEATURE_NAMES)
    rows = [("train", [1.0] * width), ("train", [3.0] + [1.0] * (width - 1)), ("validation", [6.0] + [2.0] * (width - 1))]
    scaled = standardize(spark.createDataFrame(rows, "part string, features array<double>"))
    got = {tuple(r.features[:2]): r.scaled[:2] for r in scaled.collect()}
    # First feature: mean 2, deviation 1. Second: mean 1, no deviation.
    assert got == {(1.0, 1.0): [-1.0, 0.0], (3.0, 1.0): [1.0, 0.0], (6.0, 2.0): [4.0, 1.0]}


def test_classifier_learns_separable_labels(spark):
    labels = ["MEL", "NV", "BCC"]
    rows = [(f"{label}{i}", label, [2.0 * (k == j) + 0.01 * (i % 7) for j in range(3)], 1.0) for k, label in enumerate(labels) for i in range(40)]
    frame = spark.createDataFrame(rows, "image string, final_diagnosis string, scaled array<double>, fit_weight double")
    scored = predict_confidence(train_classifier(frame), frame)
    accuracy, lowest = scored.agg(F.avg(F.col("correct").cast("int")), F.min("confidence")).first()
    assert accuracy == 1.0 and lowest == pytest.approx(1.0, abs=0.1)


def separable(spark, per_label=20):
    """Cases whose first three features tell their label."""
    labels = ["MEL", "NV", "BCC"]
    rest = [0.0] * (len(FEATURE_NAMES) - 3)
    rows = [(f"{label}{i:02d}", label, 1.0, [2.0 * (k == j) + 0.01 * (i % 7) for j in range(3)] + rest) for k, label in enumerate(labels) for i in range(per_label)]
    return spark.createDataFrame(rows, "image string, final_diagnosis string, sample_weight double, features array<double>")


def test_swapped_labels_rank_first(spark):
    # Three labels are made wrong for the test.
    wrong = {"MEL03": "NV", "NV11": "BCC", "BCC07": "MEL"}
    label = F.col("final_diagnosis")
    for image, other in wrong.items():
        label = F.when(F.col("image") == image, other).otherwise(label)
    ranked = cross_checked_labels(separable(spark).withColumn("final_diagnosis", label)).collect()
    assert sorted(r.position for r in ranked) == list(range(1, 61))
    assert {r.image for r in ranked if r.position <= 3} == set(wrong)
    assert all(r.label_probability <= r.confidence for r in ranked)
    sizes = [sum(r.fold == fold for r in ranked) for fold in range(4)]
    assert sizes == [15] * 4


def test_labels_of_few_cases(spark):
    cases = separable(spark, 1)
    assert [r.label_probability for r in cross_checked_labels(cases).collect()] == [0.0] * 3
    only = cross_checked_labels(cases.limit(1)).first()
    assert (only.position, only.predicted_diagnosis, only.confidence) == (1, None, 0.0)
    assert cross_checked_labels(cases.limit(0)).count() == 0


def test_saved_model_gives_the_same_probabilities(spark, tmp_path):
    cases = separable(spark).withColumn("fit_weight", F.lit(1.0))
    fitted = fit_scaled_classifier(cases)
    fitted.write().save(str(tmp_path / "model"))
    scored, again = (label_probabilities(m, cases.drop("final_diagnosis")).orderBy("image").collect() for m in (fitted, PipelineModel.load(str(tmp_path / "model"))))
    assert scored == again
    assert all(r.SCC == 0 and r.MEL + r.NV + r.BCC == pytest.approx(1) and r.image.startswith(r.predicted_diagnosis) for r in scored)


def test_run_metrics_agree_with_the_predictions(spark, small_tables):
    inputs = jobs.cases(spark, small_tables), jobs.reviews(spark, small_tables), *(read_table(spark, small_tables, n) for n in ("lesion_metadata", "image_files"))
    run = run_training(spark, *inputs)
    scored, metrics = run.scored.collect(), run_metrics(run).first()
    hits = {}
    for r in scored:
        hits.setdefault(r.final_diagnosis, []).append(r.final_diagnosis == r.predicted_diagnosis)
    assert metrics.validation_rows == len(scored)
    assert metrics.accuracy == pytest.approx(sum(map(sum, hits.values())) / len(scored))
    assert metrics.balanced_accuracy == pytest.approx(sum(sum(h) / len(h) for h in hits.values()) / len(hits))
    assert metrics.post_training_rereview_count == run.rereview.count()


def test_missing_images_are_counted_per_group(spark):
    statuses = spark.createDataFrame([("a", "train", "ok"), ("b", "train", "absent"), ("c", "train", "corrupt"), ("a", "test", "absent")], "image string, split string, image_status string")
    groups = spark.createDataFrame([("a", "train", "g"), ("a", "train", "g"), ("b", "train", "g"), ("c", "train", "h"), ("a", "test", "g")], "image string, split string, age_x_sex string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in missing_images_by_group(statuses, groups).collect()}
    assert got == {("train", "g"): (2, 1, 1, 0, 50.0), ("train", "h"): (1, 0, 0, 1, 100.0), ("test", "g"): (1, 0, 1, 0, 100.0)}
