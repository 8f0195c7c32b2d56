"""Property checks of the balance and shift metrics on random count tables, against brute force."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from groupaudit.operators.fairness import representation_from_counts, shift_from_counts

GROUPS = ["a", "b", "c", "d", "e", "f"]

count_maps = st.dictionaries(st.sampled_from(GROUPS), st.integers(min_value=1, max_value=500), min_size=1, max_size=6)


def table(spark, train, test):
    rows = [("train", "g", k, v) for k, v in train.items()] + [("test", "g", k, v) for k, v in test.items()]
    return spark.createDataFrame(rows, "split string, attribute string, group_value string, n long")


def brute_representation(counts):
    total = sum(counts.values())
    shares = sorted(v / total for v in counts.values())
    k = len(shares)
    entropy = 1.0 if k <= 1 else -sum(p * math.log(p) for p in shares) / math.log(k)
    gini = 2 * sum((i + 1) * x for i, x in enumerate(shares)) / (k * sum(shares)) - (k + 1) / k
    return min(shares) / max(shares), entropy, gini


def brute_shift(train, test):
    tn, qn = sum(train.values()), sum(test.values())
    groups = set(train) | set(test)
    p = {g: train.get(g, 0) / tn for g in groups}
    q = {g: test.get(g, 0) / qn for g in groups}
    tv = sum(abs(p[g] - q[g]) for g in groups) / 2
    m = {g: (p[g] + q[g]) / 2 for g in groups}
    kl = lambda a: sum(a[g] * math.log2(a[g] / m[g]) for g in groups if a[g] > 0)
    return tv, math.sqrt(max(0.0, (kl(p) + kl(q)) / 2))


@settings(max_examples=12, deadline=None)
@given(train=count_maps, test=count_maps)
def test_metrics_match_brute_force_and_stay_in_range(spark, train, test):
    df = table(spark, train, test)
    rep = {r.split: r for r in representation_from_counts(df).collect()}
    for split, counts in (("train", train), ("test", test)):
        ratio, entropy, gini = brute_representation(counts)
        r = rep[split]
        assert math.isclose(r.min_to_max_ratio, ratio, rel_tol=1e-9)
        assert math.isclose(r.normalized_entropy, entropy, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.gini_concentration, gini, rel_tol=1e-9, abs_tol=1e-12)
        assert 0 < r.min_to_max_ratio <= 1 and -1e-12 <= r.normalized_entropy <= 1 + 1e-12
        assert -1e-12 <= r.gini_concentration < 1
    shift = shift_from_counts(df).first()
    tv, js = brute_shift(train, test)
    assert math.isclose(shift.total_variation_distance, tv, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(shift.jensen_shannon_distance, js, rel_tol=1e-9, abs_tol=1e-9)
    assert -1e-12 <= shift.total_variation_distance <= 1 and -1e-12 <= shift.jensen_shannon_distance <= 1 + 1e-12
    swapped = shift_from_counts(table(spark, test, train)).first()
    assert math.isclose(swapped.total_variation_distance, shift.total_variation_distance, abs_tol=1e-12)
    assert math.isclose(swapped.jensen_shannon_distance, shift.jensen_shannon_distance, abs_tol=1e-9)
