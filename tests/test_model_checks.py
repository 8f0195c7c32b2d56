"""Accuracy intervals, calibrated confidence and target weights against direct computation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from groupaudit.operators import calibration, evaluate, intervals, target_weights


def test_intervals_match_resampled_rows_and_ignore_the_order(spark):
    chance = np.random.default_rng(3)
    groups = chance.choice(["a", "b", "c"], size=400, p=[0.1, 0.3, 0.6])
    right = chance.random(400) < np.where(groups == "a", 0.35, 0.8)
    rows = [("r", g, bool(ok)) for g, ok in zip(groups, right)]
    frame = spark.createDataFrame(rows, "training_run_id string, age_group string, correct boolean")
    found = {r.group_value: r for r in intervals.group_accuracy_intervals(frame, ["age_group"]).collect()}
    again = intervals.group_accuracy_intervals(frame.orderBy(F.desc("correct")).repartition(5), ["age_group"]).collect()
    assert {r.group_value: r for r in again} == found
    drawn = chance.integers(0, 400, (20_000, 400))
    for group, r in found.items():
        held = groups[drawn] == group
        accuracy = (held & right[drawn]).sum(axis=1) / held.sum(axis=1)
        gap = 100 * (accuracy - right[drawn].mean(axis=1))
        for ends, values, step in (((r.accuracy_low, r.accuracy_high), accuracy, 1 / r.n), ((r.gap_low_pp, r.gap_high_pp), gap, 100 / r.n)):
            low, high = np.percentile(values, [2.5, 97.5])
            assert abs(ends[0] - low) <= (high - low) / 10 + step and abs(ends[1] - high) <= (high - low) / 10 + step
        assert r.clearly_worse == (group == "a")


def test_intervals_hold_the_true_rate_about_as_often_as_they_say():
    chance, held = np.random.default_rng(8), 0
    for run in range(300):
        right = chance.binomial([150, 150], [0.7, 0.6])
        counts = [(f"{run}", g, ok, n) for g, k in zip("ab", right) for ok, n in ((True, int(k)), (False, int(150 - k)))]
        table = pa.table(dict(zip(("training_run_id", "age_group", "correct", "n"), map(list, zip(*counts)))))
        rows = intervals.run_intervals(table, ["age_group"], 1000, 0.95, 1).to_pylist()
        held += sum(r["accuracy_low"] <= {"a": 0.7, "b": 0.6}[r["group_value"]] <= r["accuracy_high"] for r in rows)
    assert 0.92 <= held / 600 <= 0.98


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising fit by its definition: the largest of the smallest means around each place."""
    n = len(values)
    mean = lambda a, b: np.average(values[a : b + 1], weights=weights[a : b + 1])
    return np.array([max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)])


def test_confidence_is_calibrated_by_the_run_before(spark):
    chance = np.random.default_rng(5)
    runs = {run: [(round(c, 2), bool(chance.random() < c**2)) for c in chance.random(80).tolist()] for run in ("r1", "r2", "r3")}
    runs["r2"] += [(-0.5, False), (1.0, True)]
    # An image number for each row, so that none repeats; one row repeats, and two have no confidence.
    rows = [(run, f"{i}", "NV", "NV" if ok else "MEL", c) for run, found in runs.items() for i, (c, ok) in enumerate(found)]
    odd = [rows[0], ("r2", "x", "NV", "NV", None), ("r2", "y", "NV", "NV", float("nan")), ("r0", "z", "NV", "NV", None)]
    frame = spark.createDataFrame(rows + odd, "training_run_id string, image string, final_diagnosis string, predicted_diagnosis string, confidence double")
    got = calibration.calibrated_confidence(frame.repartition(4)).collect()
    assert len(got) == len(runs["r2"]) + len(runs["r3"])
    errors = {True: [], False: []}
    for before, run in (("r1", "r2"), ("r2", "r3")):
        levels = sorted({c for c, _ in runs[before]})
        outcomes = [[ok for c, ok in runs[before] if c == level] for level in levels]
        curve = isotonic(np.array([np.mean(o) for o in outcomes]), np.array([len(o) for o in outcomes]))
        for r in (r for r in got if r.training_run_id == run):
            value = curve[max(0, np.searchsorted(levels, r.confidence, side="right") - 1)]
            assert abs(r.calibrated_confidence - value) < 1e-9
            wrong = r.final_diagnosis != r.predicted_diagnosis
            assert r.low_confidence_error == (wrong and r.calibrated_confidence < 0.38)
            errors[True].append((r.calibrated_confidence - (not wrong)) ** 2)
            errors[False].append((r.confidence - (not wrong)) ** 2)
    assert np.mean(errors[True]) < np.mean(errors[False])


def test_weighted_shares_meet_their_targets(spark, caplog):
    chance = np.random.default_rng(7)
    people = [(f"{i}", str(s), str(a)) for i, (s, a) in enumerate(zip(chance.choice(["f", "m"], 500), chance.choice(["20", "30", "40", "99"], 500)))]
    population = [(str(s), str(a)) for s, a in zip(chance.choice(["f", "m", "x"], 900, p=[0.7, 0.2, 0.1]), chance.choice(["20", "30", "40"], 900, p=[0.1, 0.2, 0.7]))]
    frame = spark.createDataFrame(people, "image string, sex_clean string, age_group string")
    wanted = spark.createDataFrame(population, "sex_clean string, age_group string")
    rows = target_weights.target_share_weights(frame, wanted).collect()
    held = [r for r in rows if r.age_group != "99"]
    assert len(rows) == 500 and all(r.target_weight == 0 for r in rows if r.age_group == "99")
    assert all(r.target_weight > 0 for r in held) and abs(np.mean([r.target_weight for r in held]) - 1) < 1e-9
    for place, name in enumerate(("sex_clean", "age_group")):
        values = {r[name] for r in held}
        total = sum(p[place] in values for p in population)
        for value in values:
            share = sum(r.target_weight for r in held if r[name] == value) / len(held)
            assert abs(share - sum(p[place] == value for p in population) / total) < 1e-6

    # All women are 20 and all men 30, so their shares cannot differ from those of the ages.
    tied = spark.createDataFrame([("a", "f", "20"), ("b", "m", "30")], frame.schema)
    assert [r.target_weight for r in target_weights.target_share_weights(tied, wanted).collect()] == [None, None]
    assert "no weights" in caplog.text
    assert target_weights.target_share_weights(frame.limit(0), wanted).count() == 0


def test_split_audit_leaves_out_what_training_has_seen(spark):
    cases = [
        # image, split, diagnosis, groups
        ("a", "test", "NV"), ("b", "test", "NV"), ("c", "test", "MEL"), ("d", "test", "MEL"), ("d", "test", "NV"), ("e", "test", None),
        ("f", "test", "UNK"), ("g", "test", "MEL"), ("h", "test", "MEL"), ("h", "train", "MEL"),
    ]
    frame = spark.createDataFrame([(i, s, d, "50-59", "female", "50-59 | female") for i, s, d in cases], "image string, split string, diagnosis string, age_group string, sex_clean string, age_x_sex string")
    lesions = {"a": "1", "b": None, "c": "2", "g": "3"}
    metadata = spark.createDataFrame([(i, s, lesions.get(i)) for i, s, _ in cases] + [("x", "train", "3"), ("y", "train", None)], "image string, split string, lesion_id string")
    scores = spark.createDataFrame([(i, p, 0.5) for i, p in zip("abcdefgh", ["NV", "MEL", "MEL", "NV", "NV", "NV", "NV", "NV"])], "image string, predicted_diagnosis string, confidence double")
    rows = {(r.attribute, r.group_value): tuple(r)[2:] for r in evaluate.split_audit(scores, frame, metadata).collect()}
    # Judged are a, b and c; g shares its lesion with training and h is there itself.
    assert set(rows) == {("all", "all"), ("age_group", "50-59"), ("sex_clean", "female"), ("age_x_sex", "50-59 | female")}
    assert set(rows.values()) == {(3, 2, 2 / 3, 0.75, 0.5, False)}
