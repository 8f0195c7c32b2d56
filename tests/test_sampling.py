"""Exact sizes and repeatability of the capped sample and the stratified split."""

from __future__ import annotations

from groupaudit.operators.weights import capped_class_sample, stratified_split, training_sample

FRAME = "image string, final_diagnosis string, age_group string, sex_clean string, age_x_sex string, sample_weight double"


def frame(spark, sizes: dict[str, int], partitions: int = 4):
    rows = [(f"{label}-{i:05d}", label, "50-59", "male", "50-59 | male", 1.0) for label, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, FRAME).repartition(partitions)


SIZES = {"NV": 900, "MEL": 300, "BCC": 150, "DF": 40, "SCC": 1}


def test_cap_keeps_quota_per_label_then_cuts(spark):
    # cap 600 -> per-label quota max(80, 600 // 8) = 80; 80 + 80 + 80 + 40 + 1 = 281 <= 600 kept.
    kept = capped_class_sample(frame(spark, SIZES), max_train_rows=400, max_validation_rows=200).collect()
    per = {}
    for r in kept:
        per[r.final_diagnosis] = per.get(r.final_diagnosis, 0) + 1
    assert per == {"NV": 80, "MEL": 80, "BCC": 80, "DF": 40, "SCC": 1}
    assert len({r.image for r in kept}) == len(kept)


def test_cap_cuts_to_exactly_cap(spark):
    # cap 200 -> quota max(80, 25) = 80 per label: 281 rows, then cut to 200.
    kept = capped_class_sample(frame(spark, SIZES), max_train_rows=150, max_validation_rows=50).collect()
    assert len(kept) == 200


def test_below_cap_keeps_everything(spark):
    kept = capped_class_sample(frame(spark, {"NV": 10, "MEL": 5}), max_train_rows=100, max_validation_rows=10)
    assert kept.count() == 15


def test_choice_is_independent_of_partitioning(spark):
    a = {r.image for r in capped_class_sample(frame(spark, SIZES, 1), 150, 50).collect()}
    b = {r.image for r in capped_class_sample(frame(spark, SIZES, 7), 150, 50).collect()}
    assert a == b


def test_stratified_split_sizes(spark):
    rows = stratified_split(frame(spark, SIZES)).collect()
    total = sum(SIZES.values())
    validation = [r for r in rows if r.part == "validation"]
    assert len(rows) == total and len({r.image for r in rows}) == total
    assert len(validation) == total // 4
    per = {}
    for r in validation:
        per[r.final_diagnosis] = per.get(r.final_diagnosis, 0) + 1
    # V = 347: floors 224, 74, 37, 9 (= 344); the three largest remainders (DF .978, MEL .84,
    # NV .51) get one more each; the one-row label stays in training.
    assert per == {"NV": 225, "MEL": 75, "BCC": 37, "DF": 10}
    assert "SCC" not in per


def test_split_is_repeatable_across_partitionings(spark):
    a = {r.image for r in stratified_split(frame(spark, SIZES, 2)).collect() if r.part == "validation"}
    b = {r.image for r in stratified_split(frame(spark, SIZES, 5)).collect() if r.part == "validation"}
    assert a == b


def test_class_weights_balance_labels(spark):
    rows = training_sample(frame(spark, SIZES), max_train_rows=5000, max_validation_rows=100).collect()
    train = [r for r in rows if r.part == "train"]
    assert sum(1 for r in rows if r.part == "validation") == 100
    per = {}
    for r in train:
        per[r.final_diagnosis] = per.get(r.final_diagnosis, 0.0) + r.class_weight
    target = len(train) / len(per)
    for value in per.values():
        assert abs(value - target) < 1e-6
    assert all(r.class_weight is None for r in rows if r.part == "validation")


def test_cap_bounds_training_but_not_held_out_cases(spark):
    from groupaudit.operators.weights import training_and_held_out

    rows = training_and_held_out(frame(spark, {"NV": 6000, "MEL": 2000}), max_train_rows=500)
    parts = {r.part: r["count"] for r in rows.groupBy("part").count().collect()}
    # Two labels keep 80 rows each: the least a label is cut to when there are more rows than the cap.
    assert parts == {"train": 160, "validation": 2000}
    assert rows.filter("part = 'validation' AND fit_weight IS NOT NULL").count() == 0
