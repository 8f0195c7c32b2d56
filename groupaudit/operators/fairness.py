"""Balance, parity and train/test shift of demographic groups.

Every metric here depends only on group counts, so the rows are aggregated
once into a ``(split, attribute, group_value, n)`` table and all metrics are
computed on that table. The count table is keyed by the cleaned groups, so it
has a few dozen rows whatever the data size; windows over it are cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.config import FAIRNESS_ATTRIBUTES, REPRESENTATION_THRESHOLD, REVIEWABLE_DIAGNOSES
from groupaudit.functions.joins import materialize


def attribute_counts(
    cases: DataFrame,
    attributes: Sequence[str] = FAIRNESS_ATTRIBUTES,
    split_col: str = "split",
    keep_nulls: bool = True,
) -> DataFrame:
    """Rows per ``(split, attribute, group_value)``.

    The rows are first counted by the combination of all attributes (a small
    table), then unpivoted and summed, so the data is scanned and shuffled once.
    """
    combos = cases.groupBy(split_col, *attributes).agg(F.count(F.lit(1)).alias("n"))
    long = combos.select(
        F.col(split_col).alias("split"),
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("group_value")) for a in attributes])
        ).alias("g"),
        "n",
    ).select("split", "g.attribute", "g.group_value", "n")
    if not keep_nulls:
        long = long.filter(F.col("group_value").isNotNull())
    return long.groupBy("split", "attribute", "group_value").agg(F.sum("n").alias("n"))


def representation_from_counts(counts: DataFrame) -> DataFrame:
    """Per ``(split, attribute)``: spread of the group shares.

    Entropy is ``-sum p ln p / ln k`` over positive shares (1.0 for k <= 1); the
    Gini coefficient is ``2 sum i x_i / (k sum x) - (k + 1) / k`` with shares
    ascending; smallest and largest groups break ties by the smaller name.
    """
    per_split = Window.partitionBy("split", "attribute")
    shares = (
        counts.withColumn("_total", F.sum("n").over(per_split))
        .withColumn("share", F.col("n") / F.col("_total"))
        .withColumn("_rank", F.row_number().over(per_split.orderBy("share", "group_value")))
    )
    k = F.count(F.lit(1))
    positive = F.col("share") > 0
    plogp = F.sum(F.when(positive, F.col("share") * F.log(F.col("share"))))
    k_positive = F.count_if(positive)
    return shares.groupBy("split", "attribute").agg(
        k.alias("n_groups"),
        (F.lit(100.0) * F.min("share")).alias("min_share_pct"),
        (F.lit(100.0) * F.max("share")).alias("max_share_pct"),
        (F.min("share") / F.max("share")).alias("min_to_max_ratio"),
        (F.lit(100.0) * (F.max("share") - F.min("share"))).alias("max_disparity_pp"),
        F.when(k_positive <= 1, F.lit(1.0)).otherwise(-plogp / F.log(k_positive.cast("double"))).alias(
            "normalized_entropy"
        ),
        F.when(
            F.abs(F.sum("share")) > 1e-12,
            F.lit(2.0) * F.sum(F.col("_rank") * F.col("share")) / (k * F.sum("share")) - (k + 1) / k,
        ).alias("gini_concentration"),
        F.min_by("group_value", F.struct("n", "group_value")).alias("smallest_group"),
        F.min_by("group_value", F.struct(-F.col("n"), F.col("group_value"))).alias("largest_group"),
    )


def representation_metrics(cases: DataFrame, attributes: Sequence[str] = FAIRNESS_ATTRIBUTES) -> DataFrame:
    """How evenly each split spreads over each attribute's groups."""
    return representation_from_counts(attribute_counts(cases, attributes)).orderBy("split", "attribute")


def _split_pivot(counts: DataFrame) -> DataFrame:
    """Per ``(attribute, group_value)``: n and share in train and test, 0 where absent."""
    per_split_attr = Window.partitionBy("split", "attribute")
    with_share = counts.withColumn("_split_rows", F.sum("n").over(per_split_attr))
    by_group = with_share.groupBy("attribute", "group_value").agg(
        F.coalesce(F.sum(F.when(F.col("split") == "train", F.col("n"))), F.lit(0)).cast("long").alias("n_train"),
        F.coalesce(F.sum(F.when(F.col("split") == "test", F.col("n"))), F.lit(0)).cast("long").alias("n_test"),
        F.sum("n").alias("_n_all"),
        F.max(F.when(F.col("split") == "train", F.col("_split_rows"))).alias("_rows_train_seen"),
        F.max(F.when(F.col("split") == "test", F.col("_split_rows"))).alias("_rows_test_seen"),
    )
    per_attr = Window.partitionBy("attribute")
    return (
        by_group.withColumn("_rows_train", F.max("_rows_train_seen").over(per_attr))
        .withColumn("_rows_test", F.max("_rows_test_seen").over(per_attr))
        .withColumn("_rows_all", F.sum("_n_all").over(per_attr))
        .withColumn("_groups", F.count(F.lit(1)).over(per_attr))
        .withColumn("share_train", F.coalesce(F.try_divide(F.col("n_train"), F.col("_rows_train")), F.lit(0.0)))
        .withColumn("share_test", F.coalesce(F.try_divide(F.col("n_test"), F.col("_rows_test")), F.lit(0.0)))
    )


def group_parity(
    cases: DataFrame,
    attributes: Sequence[str] = FAIRNESS_ATTRIBUTES,
    threshold: float = REPRESENTATION_THRESHOLD,
) -> DataFrame:
    """Per group: train and test counts and shares against a uniform baseline and the pooled share."""
    wide = _split_pivot(attribute_counts(cases, attributes, keep_nulls=False))
    wide = (
        wide.withColumn("overall_share", (F.col("n_train") + F.col("n_test")) / F.col("_rows_all"))
        .withColumn("uniform_share", F.lit(1.0) / F.col("_groups"))
        .withColumn("train_ratio_to_uniform", F.col("share_train") / F.col("uniform_share"))
        .withColumn("train_ratio_to_overall", F.try_divide(F.col("share_train"), F.col("overall_share")))
        .withColumn("test_ratio_to_uniform", F.col("share_test") / F.col("uniform_share"))
        .withColumn("test_ratio_to_overall", F.try_divide(F.col("share_test"), F.col("overall_share")))
        .withColumn("test_minus_train_pp", F.lit(100.0) * (F.col("share_test") - F.col("share_train")))
        .withColumn(
            "test_to_train_ratio",
            F.when(F.col("share_train") != 0, F.col("share_test") / F.col("share_train")),
        )
        .withColumn(
            "underrepresented_vs_uniform",
            (F.col("train_ratio_to_uniform") < threshold) | (F.col("test_ratio_to_uniform") < threshold),
        )
    )
    return wide.select(
        "attribute",
        "group_value",
        "n_test",
        "n_train",
        "share_test",
        "share_train",
        "overall_share",
        "uniform_share",
        "train_ratio_to_uniform",
        "train_ratio_to_overall",
        "test_ratio_to_uniform",
        "test_ratio_to_overall",
        "test_minus_train_pp",
        "test_to_train_ratio",
        "underrepresented_vs_uniform",
    ).orderBy("attribute", F.desc("overall_share"), "group_value")


def shift_from_counts(counts: DataFrame) -> DataFrame:
    """Per attribute: total variation, Jensen-Shannon distance (base 2) and the largest gap.

    Shares are aligned over the union of groups with 0 for an absent group, by
    conditional aggregation instead of an outer join. The JS sum is clamped at
    0 before the square root to absorb rounding.
    """
    wide = _split_pivot(counts.filter(F.col("group_value").isNotNull()))
    p, q = F.col("share_train"), F.col("share_test")
    m = (p + q) / 2
    kl_p = F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))
    kl_q = F.when(q > 0, q * F.log2(q / m)).otherwise(F.lit(0.0))
    gap = F.abs(p - q)
    both_present = (F.max("_rows_train") > 0) & (F.max("_rows_test") > 0)
    return wide.groupBy("attribute").agg(
        F.when(both_present, F.sum(gap) / 2).alias("total_variation_distance"),
        F.when(both_present, F.sqrt(F.greatest(F.lit(0.0), (F.sum(kl_p) + F.sum(kl_q)) / 2))).alias(
            "jensen_shannon_distance"
        ),
        F.when(both_present, F.lit(100.0) * F.max(gap)).alias("max_abs_diff_pp"),
        F.when(both_present, F.min_by("group_value", F.struct(-gap, F.col("group_value")))).alias("largest_shift_group"),
    )


def split_shift(cases: DataFrame, attributes: Sequence[str] = FAIRNESS_ATTRIBUTES) -> DataFrame:
    """How far the test split's group mix drifts from the training split's."""
    return shift_from_counts(attribute_counts(cases, attributes)).orderBy(F.desc("total_variation_distance"), "attribute")


def imbalance_warning(ratio_col: str = "min_to_max_ratio"):
    r = F.col(ratio_col)
    return (
        F.when(r < 0.5, F.lit("high imbalance"))
        .when(r < 0.8, F.lit("moderate imbalance"))
        .otherwise(F.lit("balanced by ratio threshold"))
    )


def shift_warning(tv_col: str = "total_variation_distance"):
    tv = F.col(tv_col)
    return (
        F.when(tv.isNull(), F.lit(None).cast("string"))
        .when(tv >= 0.05, F.lit("review train/test shift"))
        .when(tv >= 0.02, F.lit("small train/test shift"))
        .otherwise(F.lit("low train/test shift"))
    )


def audit_risk_report(cases: DataFrame, attributes: Sequence[str] = FAIRNESS_ATTRIBUTES) -> DataFrame:
    """One graded row per split and attribute: imbalance and train/test shift."""
    counts = materialize(attribute_counts(cases, attributes))
    balance = representation_from_counts(counts)
    shift = shift_from_counts(counts)
    report = balance.join(shift, "attribute", "left")
    return report.select(
        "split",
        "attribute",
        "n_groups",
        "smallest_group",
        "largest_group",
        "min_to_max_ratio",
        "max_disparity_pp",
        "normalized_entropy",
        imbalance_warning().alias("representation_warning"),
        "total_variation_distance",
        "largest_shift_group",
        shift_warning().alias("split_shift_warning"),
    ).orderBy("attribute", "split")


def group_label_shift(
    cases: DataFrame,
    group_col: str = "age_x_sex",
    labels: Sequence[str] = REVIEWABLE_DIAGNOSES,
) -> DataFrame:
    """Per group present in both splits: how far the test label mix drifts from the training one.

    Label shares are taken within each (group, split) over rows whose
    diagnosis is one of ``labels`` (the classes a model is trained on), aligned
    over the union of labels with 0 for an absent one. Output: rows per split,
    total variation distance, and the label with the largest gap (ties to the
    smaller name) with that gap in percentage points. Everything is computed on
    the ``(group, split, label)`` count table.
    """
    labelled = cases.filter(F.col("diagnosis").isin(*labels) & F.col("split").isin("train", "test"))
    counts = labelled.groupBy(group_col, "split", "diagnosis").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(group_col, "split")))
    aligned = shares.groupBy(group_col, "diagnosis").agg(
        F.coalesce(F.sum(F.when(F.col("split") == "train", F.col("share"))), F.lit(0.0)).alias("p"),
        F.coalesce(F.sum(F.when(F.col("split") == "test", F.col("share"))), F.lit(0.0)).alias("q"),
        F.sum(F.when(F.col("split") == "train", F.col("n"))).alias("_train_n"),
        F.sum(F.when(F.col("split") == "test", F.col("n"))).alias("_test_n"),
    )
    gap = F.abs(F.col("p") - F.col("q"))
    per_group = aligned.groupBy(group_col).agg(
        F.coalesce(F.sum("_train_n"), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.sum("_test_n"), F.lit(0)).cast("long").alias("test_rows"),
        (F.sum(gap) / 2).alias("total_variation_distance"),
        F.min_by("diagnosis", F.struct(-gap, F.col("diagnosis"))).alias("largest_shift_label"),
        (F.lit(100.0) * F.max(gap)).alias("largest_shift_pp"),
    )
    return per_group.filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0)).orderBy(
        F.desc("total_variation_distance"), group_col
    )
