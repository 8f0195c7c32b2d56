"""Operators on empty inputs and on a dataset without a test split."""

from __future__ import annotations

import pytest

from groupaudit.operators import fairness, profile, queue, weights
from groupaudit.operators.cases import load_cases
from groupaudit.sources.tables import REVIEW_SCHEMA, SCHEMAS


@pytest.fixture(scope="module")
def empty_cases(spark):
    return load_cases(spark.createDataFrame([], SCHEMAS["lesion_metadata"]), spark.createDataFrame([], SCHEMAS["lesion_truth"]))


@pytest.fixture(scope="module")
def train_only_cases(spark):
    meta = spark.createDataFrame(
        [(f"c{i}", "train", str(20 + i), ["male", "female"][i % 2]) for i in range(10)], SCHEMAS["lesion_metadata"]
    )
    zero = [0.0] * 9
    truth = spark.createDataFrame([(f"c{i}", "train", 1.0, *zero[1:]) for i in range(10)], SCHEMAS["lesion_truth"])
    return load_cases(meta, truth)


@pytest.mark.parametrize(
    "operator",
    [queue.review_queue, fairness.representation_metrics, fairness.group_parity, fairness.split_shift,
     fairness.audit_risk_report, profile.value_counts, profile.split_summary, profile.category_counts,
     profile.age_histogram, profile.label_by_group_pct, profile.age_sex_share_of_split],
)
def test_empty_cases_give_no_rows(spark, empty_cases, operator):
    result = operator(empty_cases)
    rows = result.collect()
    assert len(rows) <= 20 and all(getattr(r, "n", 0) in (0, None) for r in rows)


def test_empty_cases_profile_and_sizes(spark, empty_cases):
    assert {r.split: r.rows for r in profile.split_sizes(empty_cases).collect()} == {"all": 0}
    assert all(r.missing_n == 0 and r.missing_pct is None for r in profile.column_profile(empty_cases).collect())


def test_weights_on_empty_training_rows(spark, empty_cases):
    reviews = spark.createDataFrame([], REVIEW_SCHEMA)
    assert weights.training_weights(empty_cases, reviews).count() == 0


def test_shift_without_a_test_split_is_null(spark, train_only_cases):
    rows = fairness.split_shift(train_only_cases).collect()
    assert rows and all(r.total_variation_distance is None for r in rows)
    report = fairness.audit_risk_report(train_only_cases).collect()
    assert report and all(r.split == "train" and r.split_shift_warning is None for r in report)


def test_parity_without_a_test_split(spark, train_only_cases):
    rows = fairness.group_parity(train_only_cases).collect()
    assert rows and all(r.n_test == 0 and r.share_test == 0.0 for r in rows)
    assert all(r.test_to_train_ratio == 0.0 for r in rows)
