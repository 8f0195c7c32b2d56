"""Training-set preparation: apply reviews, group-aware weights, capping, stratified split.

Weights depend only on counts: ``1 / rows in the group`` times ``1 / rows with
the label``, normalised to mean 1. They are computed on the
``(age_x_sex, final_diagnosis)`` cell table and joined back, so no per-group
window runs over the rows. Sampling uses the exact bucketed selection of
``groupaudit.functions.sampling``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.config import (
    HOLD_OUT_STATUSES,
    MAX_TRAIN_ROWS,
    MAX_VALIDATION_ROWS,
    MIN_ROWS_PER_LABEL,
    REVIEWABLE_DIAGNOSES,
    SEED,
    VALIDATION_FRACTION,
)
from groupaudit.functions.joins import checked_broadcast, materialize
from groupaudit.functions.sampling import flag_smallest, largest_remainder_quotas, seeded_hash
from groupaudit.operators.reviews import latest_reviews

WEIGHT_COLUMNS = (
    "image",
    "final_diagnosis",
    "age_group",
    "sex_clean",
    "age_x_sex",
    "training_gate",
    "group_weight",
    "diagnosis_weight",
    "sample_weight",
)


def apply_reviews(train: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``final_diagnosis`` and ``training_gate`` from each case's latest review.

    Any non-empty reviewed diagnosis wins, whatever the status; uncertain or
    excluded cases are gated 'hold_out'. Ids match exactly.
    """
    latest = latest_reviews(reviews).select(
        "image", F.col("review_status").alias("_status"), F.col("reviewed_diagnosis").alias("_reviewed")
    )
    joined = train.join(latest, "image", "left")
    return joined.withColumn(
        "final_diagnosis", F.coalesce(F.when(F.col("_reviewed") != "", F.col("_reviewed")), F.col("diagnosis"))
    ).withColumn(
        "training_gate",
        F.when(F.coalesce(F.col("_status").isin(*HOLD_OUT_STATUSES), F.lit(False)), F.lit("hold_out")).otherwise(
            F.lit("train")
        ),
    ).drop("_status", "_reviewed")


def training_weights(cases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Group-aware sample weights of the training rows, hold-outs zeroed after normalising."""
    train = apply_reviews(cases.filter(F.col("split") == "train"), reviews)
    cells = train.groupBy("age_x_sex", "final_diagnosis").agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.partitionBy()
    cells = (
        cells.withColumn("group_weight", F.lit(1.0) / F.sum("_n").over(Window.partitionBy("age_x_sex")))
        .withColumn(
            "diagnosis_weight",
            F.when(F.col("final_diagnosis").isNotNull(), F.lit(1.0) / F.sum("_n").over(Window.partitionBy("final_diagnosis"))),
        )
        .withColumn("_product", F.col("group_weight") * F.col("diagnosis_weight"))
        .withColumn(
            "_mean",
            F.sum(F.col("_n") * F.col("_product")).over(everything)
            / F.sum(F.when(F.col("_product").isNotNull(), F.col("_n"))).over(everything),
        )
        .withColumn("_weight", F.col("_product") / F.col("_mean"))
        .select(
            F.col("age_x_sex").alias("_g"),
            F.col("final_diagnosis").alias("_d"),
            "group_weight",
            "diagnosis_weight",
            "_weight",
        )
    )
    cells = checked_broadcast(cells)
    joined = train.join(cells, (train["age_x_sex"] == cells["_g"]) & train["final_diagnosis"].eqNullSafe(cells["_d"]), "left")
    return joined.withColumn(
        "sample_weight", F.when(F.col("training_gate") == "hold_out", F.lit(0.0)).otherwise(F.col("_weight"))
    ).select(*WEIGHT_COLUMNS)


FRAME_COLUMNS = ("image", "final_diagnosis", "age_group", "sex_clean", "age_x_sex", "sample_weight")


def training_frame(weights: DataFrame, labels: Sequence[str] = REVIEWABLE_DIAGNOSES) -> DataFrame:
    """Distinct trainable cases: gate 'train', a reviewable label, one consistent row per image.

    An image whose rows disagree (for example a copy with another age) is
    dropped. The check keeps the smallest and largest row per image, which
    Spark combines map-side, instead of collecting each image's rows.
    """
    eligible = weights.filter((F.col("training_gate") == "train") & F.col("final_diagnosis").isin(*labels))
    row = F.struct(*[F.col(c) for c in FRAME_COLUMNS if c != "image"])
    per_image = eligible.groupBy("image").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return per_image.filter(F.col("_lo").eqNullSafe(F.col("_hi"))).select("image", "_lo.*")


def _label_counts(frame: DataFrame) -> DataFrame:
    return frame.groupBy("final_diagnosis").agg(F.count(F.lit(1)).alias("n"))


def capped_class_sample(
    frame: DataFrame,
    max_train_rows: int = MAX_TRAIN_ROWS,
    max_validation_rows: int = MAX_VALIDATION_ROWS,
    min_per_label: int = MIN_ROWS_PER_LABEL,
    seed: int = SEED,
    label_count: int | None = None,
) -> DataFrame:
    """Cap the frame at ``max_train_rows + max_validation_rows`` rows.

    Above the cap each label keeps ``min(n_label, max(min_per_label, cap // labels))``
    rows chosen by seeded hash, then rows are dropped by a second seeded hash
    until exactly ``cap`` remain. At or below the cap every row is kept.
    """
    cap = max_train_rows + max_validation_rows
    per_label = max(min_per_label, cap // (label_count or len(REVIEWABLE_DIAGNOSES)))
    everything = Window.partitionBy()
    frame = materialize(frame)
    counts = _label_counts(frame).withColumn("_R", F.sum("n").over(everything))
    quotas = counts.select(
        "final_diagnosis",
        F.when(F.col("_R") > cap, F.least(F.col("n"), F.lit(per_label))).otherwise(F.col("n")).alias("quota"),
    )
    hashed = frame.withColumn("_h1", seeded_hash("image", seed)).withColumn("_h2", seeded_hash("image", seed + 1))
    per_label_kept = materialize(flag_smallest(hashed, ["final_diagnosis"], quotas, "_h1", "image", "_keep").filter("_keep"))
    global_quota = quotas.agg(F.least(F.sum("quota"), F.lit(cap)).alias("quota"))
    kept = flag_smallest(per_label_kept.drop("_keep"), [], global_quota, "_h2", "image", "_keep").filter("_keep")
    return kept.drop("_keep", "_h1", "_h2")


def stratified_split(
    frame: DataFrame,
    validation_rows: int | None = None,
    validation_fraction: float = VALIDATION_FRACTION,
    max_validation_rows: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``part``: an exact-size, label-stratified 'validation' part, the rest 'train'.

    ``V = max(1, floor(R * fraction))``, capped by ``max_validation_rows``.
    Per label ``floor(V * n / R)`` rows plus largest-remainder top-ups; a label
    with one row stays in training. Members are the smallest seeded hashes.
    """
    everything = Window.partitionBy()
    frame = materialize(frame)
    counts = _label_counts(frame).withColumn("_R", F.sum("n").over(everything))
    if validation_rows is not None:
        total = F.lit(validation_rows)
    else:
        total = F.greatest(F.lit(1), F.floor(F.col("_R") * F.lit(validation_fraction)))
        if max_validation_rows is not None:
            total = F.least(F.lit(max_validation_rows), total)
    quotas = largest_remainder_quotas(counts, "final_diagnosis", total)
    hashed = frame.withColumn("_h3", seeded_hash("image", seed + 2))
    flagged = flag_smallest(hashed, ["final_diagnosis"], quotas, "_h3", "image", "_val")
    return flagged.withColumn("part", F.when(F.col("_val"), F.lit("validation")).otherwise(F.lit("train"))).drop(
        "_val", "_h3"
    )


def balanced_class_weights(frame: DataFrame, part_col: str | None = None) -> DataFrame:
    """``class_weight = n / (k * n_label)`` over the training rows, multiplied into ``fit_weight``.

    With ``part_col`` only rows whose part is 'train' are counted and weighted;
    other rows get null weights.
    """
    is_train = F.col(part_col) == "train" if part_col else F.lit(True)
    counts = frame.filter(is_train).groupBy("final_diagnosis").agg(F.count(F.lit(1)).alias("_t"))
    everything = Window.partitionBy()
    weights = counts.select(
        "final_diagnosis",
        (F.sum("_t").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("_t"))).alias("_cw"),
    )
    joined = frame.join(checked_broadcast(weights), "final_diagnosis", "left")
    return joined.withColumn("class_weight", F.when(is_train, F.col("_cw"))).withColumn(
        "fit_weight", F.col("sample_weight") * F.col("class_weight")
    ).drop("_cw")


def training_sample(
    frame: DataFrame,
    max_train_rows: int = MAX_TRAIN_ROWS,
    max_validation_rows: int = MAX_VALIDATION_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Cap the frame, split it exactly and stratified, and add class-balanced fit weights."""
    capped = capped_class_sample(frame, max_train_rows, max_validation_rows, seed=seed)
    split = materialize(stratified_split(capped, max_validation_rows=max_validation_rows, seed=seed))
    return balanced_class_weights(split, "part")


def training_and_held_out(frame: DataFrame, max_train_rows: int = MAX_TRAIN_ROWS, seed: int = SEED) -> DataFrame:
    """Hold out a stratified quarter of the whole frame, cap only the training part, and add fit weights."""
    split = materialize(stratified_split(frame, seed=seed))
    train = capped_class_sample(split.filter(F.col("part") == "train"), max_train_rows, 0, seed=seed)
    held_out = split.filter(F.col("part") == "validation")
    return balanced_class_weights(materialize(train.unionByName(held_out)), "part")
