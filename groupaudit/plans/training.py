"""The training loop: weights, sample, features, fit, score, weak groups, re-review.

Each step is a DataFrame operator; this module composes them. Only the
sampled cases' image files are decoded: the archive is semi-joined to the
sample's expected paths before decoding, so file bytes are neither shuffled
nor decoded for cases the run does not use. The scaled feature table is
checkpointed to the shared work folder because the fit reads it many times
and scoring reads it again; the checkpoint also cuts the lineage back to the
decode step.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupaudit.config import IMAGE_EXTENSION, IMAGE_ROOT, MAX_TRAIN_ROWS, REVIEWABLE_DIAGNOSES, SEED
from groupaudit.functions.joins import checked_broadcast, materialize
from groupaudit.functions.ordering import number_rows
from groupaudit.functions.sampling import seeded_hash
from groupaudit.operators import evaluate, images, model, weights


@dataclass
class TrainingRun:
    run_id: str
    sample: DataFrame
    scaled: DataFrame
    model: LogisticRegressionModel
    scored: DataFrame
    group_metrics: DataFrame
    weak_groups: DataFrame
    rereview: DataFrame


def features_for(frame: DataFrame, metadata: DataFrame, files: DataFrame, root: str = IMAGE_ROOT, extension: str = IMAGE_EXTENSION, split: str = "train") -> DataFrame:
    """Feature matrix of ``frame``, decoding only the files of its cases' images in the split."""
    wanted = frame.select("image").withColumn("split", F.lit(split)).withColumn("path", images.expected_path(root, extension))
    needed_files = files.join(checked_broadcast(wanted.select("path")), "path", "left_semi")
    feats = images.image_features(metadata.join(frame.select("image"), "image", "left_semi"), needed_files, root, extension)
    return model.feature_matrix(frame, feats, split)


def cross_checked_labels(feats: DataFrame, folds: int = 4, seed: int = SEED) -> DataFrame:
    """Score each labelled case with a classifier that was fitted on the other folds only.

    ``feats`` has one row per image with ``features``, ``final_diagnosis`` and
    ``sample_weight``. Folds depend on the image ids and the seed alone and differ
    by one case at most. Cases are ranked by the probability of their own label,
    the least likely first. A single case has no other to be judged by: its
    probabilities are 0 and no label is predicted.
    """
    numbered = materialize(number_rows(feats, "_number", seeded_hash("image", seed), F.col("image")))
    folds = min(folds, numbered.count())
    numbered = numbered.withColumn("fold", ((F.col("_number") - 1) % F.lit(max(folds, 1))).cast("int"))
    own = F.lit(0.0)
    for label in REVIEWABLE_DIAGNOSES:
        own = F.when(F.col("final_diagnosis") == label, F.col(label)).otherwise(own)
    columns = ("image", "final_diagnosis", "predicted_diagnosis", "confidence", "label_probability", "fold")
    if folds < 2:
        unjudged = {"predicted_diagnosis": F.lit(None).cast("string"), "confidence": F.lit(0.0), "label_probability": F.lit(0.0)}
        scored = numbered.withColumns(unjudged).select(*columns)
    else:
        parts = []
        for fold in range(folds):
            others = weights.balanced_class_weights(numbered.filter(F.col("fold") != fold))
            fitted = model.fit_scaled_classifier(materialize(others))
            judged = model.label_probabilities(fitted, numbered.filter(F.col("fold") == fold))
            parts.append(judged.withColumn("label_probability", own).select(*columns))
        scored = reduce(DataFrame.unionByName, parts)
    return number_rows(scored, "position", F.col("label_probability"), F.col("image")).select("position", *columns)


def run_training(
    spark: SparkSession,
    cases: DataFrame,
    reviews: DataFrame,
    metadata: DataFrame,
    files: DataFrame,
    max_train_rows: int = MAX_TRAIN_ROWS,
    seed: int = SEED,
    use_group_weights: bool = True,
    run_id: str | None = None,
) -> TrainingRun:
    """Run one training round and return its parts; no result tables are written.

    ``max_train_rows`` bounds what the model is fitted on; every held-out case is scored.
    """
    run_id = run_id or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    weighted = weights.training_weights(cases, reviews)
    frame = weights.training_frame(weighted)
    if not use_group_weights:
        frame = frame.withColumn("sample_weight", F.lit(1.0))
    sample = weights.training_and_held_out(frame, max_train_rows, seed)
    # Written before scaling, which reads the features twice.
    feats = materialize(features_for(sample, metadata, files))
    scaled = materialize(model.standardize(feats))
    fitted = model.train_classifier(scaled.filter(F.col("part") == "train"))
    validation = scaled.filter(F.col("part") == "validation")
    predicted = model.predict_confidence(fitted, validation)
    scored = materialize(predicted.select(
        F.lit(run_id).alias("training_run_id"),
        "image",
        "final_diagnosis",
        "predicted_diagnosis",
        "confidence",
        "age_group",
        "sex_clean",
        "age_x_sex",
        "correct",
    ))
    metrics = evaluate.group_metrics(scored)
    weak = evaluate.weak_groups(scored)
    rereview = evaluate.rereview_queue(scored)
    return TrainingRun(run_id, sample, scaled, fitted, scored, metrics, weak, rereview)


RUN_METRICS = (
    "training_rows",
    "validation_rows",
    "feature_count",
    "accuracy",
    "balanced_accuracy",
    "macro_recall",
    "weak_group_count",
    "post_training_rereview_count",
)
COUNT_METRICS = {"training_rows", "validation_rows", "feature_count", "weak_group_count", "post_training_rereview_count"}


def _long(df: DataFrame, **named) -> DataFrame:
    """One aggregation of ``df`` as ``(metric, value)`` rows."""
    row = df.agg(*[expr.cast("double").alias(name) for name, expr in named.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in named])
    return row.select(F.explode(pairs).alias("m")).select("m.*")


def run_metrics(run: TrainingRun) -> DataFrame:
    """The eight run metrics as one row, with the run id.

    Each source is aggregated once into ``(metric, value)`` rows; the union is
    pivoted into a single row in one job, without joining one-row tables.
    """
    scores = evaluate.run_scores(run.scored)
    parts = [
        _long(
            scores,
            accuracy=F.first("accuracy"),
            balanced_accuracy=F.first("balanced_accuracy"),
            macro_recall=F.first("macro_recall"),
        ),
        _long(
            run.sample,
            training_rows=F.count_if(F.col("part") == "train"),
            validation_rows=F.count_if(F.col("part") == "validation"),
            feature_count=F.lit(len(model.FEATURE_NAMES)),
        ),
        _long(run.weak_groups, weak_group_count=F.count(F.lit(1))),
        _long(run.rereview, post_training_rereview_count=F.count(F.lit(1))),
    ]
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    wide = long.groupBy().pivot("metric", list(RUN_METRICS)).agg(F.first("value"))
    return wide.select(
        F.lit(run.run_id).alias("training_run_id"),
        *[(F.col(m).cast("long") if m in COUNT_METRICS else F.col(m)).alias(m) for m in RUN_METRICS],
    )


def write_run(run: TrainingRun, out_dir: str) -> None:
    """Write the run's re-review queue and group metrics, partitioned by run."""
    evaluate.order_rereview(run.rereview).write.mode("append").partitionBy("training_run_id").parquet(f"{out_dir}/rereview")
    run.group_metrics.write.mode("append").partitionBy("training_run_id").parquet(f"{out_dir}/group_metrics")

