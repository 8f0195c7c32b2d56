"""Data-quality and review-impact checks over cases, truth rows and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupaudit.config import HOLD_OUT_STATUSES
from groupaudit.operators.reviews import latest_reviews


def split_leakage(metadata: DataFrame) -> DataFrame:
    """Ids present in both splits, with their row counts and whether their demographics agree.

    Agreement compares the smallest and largest ``(age_approx, sex)`` pair per
    id (nulls equal), which needs no per-id collection of rows.
    """
    pair = F.struct("age_approx", "sex")
    per_image = metadata.groupBy("image").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.min(pair).alias("_lo"),
        F.max(pair).alias("_hi"),
    )
    return per_image.filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0)).select(
        "image", "train_rows", "test_rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_demographics")
    )


def orphan_labels(metadata: DataFrame, truth: DataFrame) -> DataFrame:
    """Per split: metadata rows without a truth row, truth rows without a case, conflicting truth.

    Both tables are reduced to one row per ``(split, image)`` with counts, then
    full-outer joined once on that key; the per-split sums follow.
    """
    meta_keys = metadata.groupBy("split", "image").agg(F.count(F.lit(1)).alias("_m"))
    label_cols = [c for c in truth.columns if c not in ("image", "split")]
    truth_keys = truth.groupBy("split", "image").agg(
        F.count(F.lit(1)).alias("_t"),
        F.count_distinct(F.struct(*label_cols)).alias("_distinct"),
    )
    joined = meta_keys.join(truth_keys, ["split", "image"], "full")
    return joined.groupBy("split").agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("metadata_rows"),
        F.coalesce(F.sum(F.when(F.col("_t").isNull(), F.col("_m"))), F.lit(0)).cast("long").alias("unlabeled_rows"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("truth_rows"),
        F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("_t"))), F.lit(0)).cast("long").alias("orphan_truth_rows"),
        F.count_if(F.col("_distinct") >= 2).alias("conflicting_truth_images"),
    )


def approx_age_quantiles(demographics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Age quartiles and 90th percentile per split and sex from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1 / ``accuracy``), so a huge group does not need its ages sorted.
    """
    aged = demographics.filter(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75, 0.9], accuracy)
    return aged.groupBy("split", "sex_clean").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "split",
        "sex_clean",
        "n",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        F.col("_q")[3].alias("q90"),
    )


def label_corrections(cases: DataFrame, reviews: DataFrame) -> DataFrame:
    """How reviews changed training labels: rows per differing (original, final) pair."""
    from groupaudit.operators.weights import apply_reviews

    applied = apply_reviews(cases.filter(F.col("split") == "train"), reviews)
    changed = applied.filter(~F.col("diagnosis").eqNullSafe(F.col("final_diagnosis")))
    return changed.groupBy(
        F.col("diagnosis").alias("original_diagnosis"), "final_diagnosis"
    ).agg(F.count(F.lit(1)).alias("n"))


def disagreement_rate_by_group(cases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per group of training cases: reviewed cases and the share whose latest review disputes or holds out."""
    pairs = cases.filter(F.col("split") == "train").select("image", "age_x_sex").dropDuplicates()
    latest = latest_reviews(reviews).select("image", F.col("review_status").alias("_status"), F.lit(True).alias("_reviewed"))
    joined = pairs.join(latest, "image", "left")
    return joined.groupBy("age_x_sex").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("_reviewed").isNotNull()).alias("reviewed_cases"),
        F.count_if(F.col("_status") == "request second review").alias("disputed_cases"),
        F.count_if(F.col("_status").isin(*HOLD_OUT_STATUSES)).alias("held_out_cases"),
    ).withColumn(
        "dispute_pct",
        F.when(F.col("reviewed_cases") > 0, F.lit(100.0) * F.col("disputed_cases") / F.col("reviewed_cases")),
    )


def weighted_group_shares(weights: DataFrame) -> DataFrame:
    """Each group's share of rows against its share of total sample weight."""
    from pyspark.sql import Window

    per_group = weights.groupBy("age_x_sex").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("sample_weight"), F.lit(0.0)).alias("weight_sum"),
        F.count_if(F.col("training_gate") == "hold_out").alias("held_out_rows"),
    )
    everything = Window.partitionBy()
    return per_group.select(
        "age_x_sex",
        "rows",
        (F.col("rows") / F.sum("rows").over(everything)).alias("row_share"),
        "weight_sum",
        F.try_divide(F.col("weight_sum"), F.sum("weight_sum").over(everything)).alias("weight_share"),
        "held_out_rows",
    )



def reviewer_agreement_by_group(cases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per group of training rows: how often the latest reviewed label agrees with the original label.

    Only rows whose case's latest review names a diagnosis (not null, not
    empty) count. Labels compare exactly. The confidence mix shows how sure
    reviewers were; anything outside 'high', 'medium', 'low' (null included)
    counts as other.
    """
    train = cases.filter(F.col("split") == "train").select("image", "diagnosis", "age_x_sex")
    latest = latest_reviews(reviews).select(
        "image", F.col("reviewed_diagnosis").alias("_reviewed"), F.col("reviewer_confidence").alias("_confidence")
    ).filter(F.col("_reviewed").isNotNull() & (F.col("_reviewed") != ""))
    joined = train.join(latest, "image")
    confidence = F.col("_confidence")
    return joined.groupBy("age_x_sex").agg(
        F.count(F.lit(1)).alias("reviewed_rows"),
        F.count_if(F.col("_reviewed") == F.col("diagnosis")).alias("agreeing_rows"),
        F.count_if(confidence == "high").alias("high_confidence_rows"),
        F.count_if(confidence == "medium").alias("medium_confidence_rows"),
        F.count_if(confidence == "low").alias("low_confidence_rows"),
        F.count_if(~F.coalesce(confidence.isin("high", "medium", "low"), F.lit(False))).alias("other_confidence_rows"),
    ).withColumn("agreement_pct", F.lit(100.0) * F.col("agreeing_rows") / F.col("reviewed_rows")).select(
        "age_x_sex",
        "reviewed_rows",
        "agreeing_rows",
        "agreement_pct",
        "high_confidence_rows",
        "medium_confidence_rows",
        "low_confidence_rows",
        "other_confidence_rows",
    )
