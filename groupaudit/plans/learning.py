"""Model jobs over the input tables: fit, score, the full loop, and comparisons.

These return small result tables (coefficients, predictions, metrics) and
write what a run leaves behind (re-review queue, group metrics) under the
shared work folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupaudit.config import MAX_TRAIN_ROWS, REVIEWABLE_DIAGNOSES
from groupaudit.functions.joins import materialize
from groupaudit.operators import evaluate, model, weights
from groupaudit.operators.cases import clean_demographics
from groupaudit.operators.intake import accepted_reviews, adjudicate
from groupaudit.plans import jobs, training
from groupaudit.session import new_output_path
from groupaudit.sources.tables import read_table, write_table


def _inputs(spark: SparkSession, tables_dir: str, cases_dir: str | None = None):
    return (
        jobs.cases(spark, tables_dir, cases_dir=cases_dir),
        jobs.reviews(spark, tables_dir),
        read_table(spark, tables_dir, "lesion_metadata"),
        read_table(spark, tables_dir, "image_files"),
    )


def train_classifier(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Fit the weighted classifier on the default training sample; one row per class."""
    run = training.run_training(spark, *_inputs(spark, tables_dir, cases_dir=cases_dir))
    return model.coefficient_table(spark, run.model)


def predict_confidence(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Validation predictions of a freshly fitted classifier with confidence and correctness."""
    run = training.run_training(spark, *_inputs(spark, tables_dir, cases_dir=cases_dir))
    return run.scored.select(
        "training_run_id", "image", "final_diagnosis", "predicted_diagnosis", "confidence", "correct", "age_x_sex"
    )


def training_run(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """The whole loop; writes the run's re-review queue and group metrics and returns its eight metrics."""
    run = training.run_training(spark, *_inputs(spark, tables_dir, cases_dir=cases_dir))
    training.write_run(run, new_output_path(spark, "training_run"))
    return training.run_metrics(run)


def label_error_candidates(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """All training labels, those most likely to be wrong first, written for reviewers and read back.

    Each label is judged by a classifier that never saw its case.
    """
    cases, reviews, metadata, files = _inputs(spark, tables_dir, cases_dir=cases_dir)
    frame = materialize(weights.training_frame(weights.training_weights(cases, reviews)))
    ranked = training.cross_checked_labels(training.features_for(frame, metadata, files))
    return write_table(ranked, new_output_path(spark, "label_errors"))


def score_test_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None, cases_dir: str | None = None) -> DataFrame:
    """Train on all reviewed training cases, save the model, and score every test case with it.

    The model goes to ``<out>/model`` and the scores to ``<out>/scores``; the
    scores come from the model as loaded back.
    """
    out = out_dir or new_output_path(spark, "test_scores")
    cases, reviews, metadata, files = _inputs(spark, tables_dir, cases_dir=cases_dir)
    frame = materialize(weights.balanced_class_weights(weights.training_frame(weights.training_weights(cases, reviews))))
    train = materialize(training.features_for(frame, metadata, files))
    model.fit_scaled_classifier(train).write().save(f"{out}/model")
    test = materialize(evaluate.case_groups(clean_demographics(metadata), split="test"))
    scored = model.label_probabilities(
        PipelineModel.load(f"{out}/model"), training.features_for(test, metadata, files, split="test")
    )
    return write_table(scored.select("image", "predicted_diagnosis", "confidence", *REVIEWABLE_DIAGNOSES), f"{out}/scores")


def test_split_audit(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Train on reviewed cases, then judge the model per group on test cases whose lesion it has never seen.

    The model, its scores and the group metrics are written side by side.
    """
    out = new_output_path(spark, "test_split_audit")
    scores = score_test_split(spark, tables_dir, out, cases_dir=cases_dir)
    metadata = read_table(spark, tables_dir, "lesion_metadata", also="lesion_id string")
    audit = evaluate.split_audit(scores.select("image", "predicted_diagnosis", "confidence"), jobs.cases(spark, tables_dir, cases_dir=cases_dir), metadata)
    return write_table(audit, f"{out}/group_metrics")


def weighted_model_fairness(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Per-group validation accuracy with and without group-aware sample weights.

    Both fits use the same sample and split; only the group weights differ.
    """
    cases, reviews, metadata, files = _inputs(spark, tables_dir, cases_dir=cases_dir)
    inputs = (materialize(cases), reviews, metadata, files)
    weighted = training.run_training(spark, *inputs, use_group_weights=True, run_id="weighted")
    plain = training.run_training(spark, *inputs, use_group_weights=False, run_id="unweighted")
    both = evaluate.group_metrics(weighted.scored.unionByName(plain.scored), ("age_x_sex",))
    wide = both.groupBy("group_value").pivot("training_run_id", ["weighted", "unweighted"]).agg(
        F.first("n").alias("n"), F.first("accuracy").alias("accuracy")
    )
    return wide.select(
        F.col("group_value").alias("age_x_sex"),
        F.coalesce(F.col("weighted_n"), F.col("unweighted_n")).alias("n"),
        F.col("weighted_accuracy"),
        F.col("unweighted_accuracy"),
        (F.lit(100.0) * (F.col("weighted_accuracy") - F.col("unweighted_accuracy"))).alias("accuracy_change_pp"),
    )


def review_training_rounds(
    spark: SparkSession,
    tables_dir: str,
    max_rounds: int = 3,
    max_train_rows: int = MAX_TRAIN_ROWS,
    cases_dir: str | None = None,
) -> DataFrame:
    """Iterate review, reweighting, training and re-review until the queue stops shrinking.

    After each round, the re-review answers recorded for the queued cases
    (the 'rereview' form submissions) are adjudicated and appended to the
    review store, so the next round trains on the corrected labels. The loop
    ends when the re-review queue is no smaller than the round before, or
    after ``max_rounds``. Returns one metrics row per round.
    """
    cases, reviews, metadata, files = _inputs(spark, tables_dir, cases_dir=cases_dir)
    # Both are read in every round; keep them instead of recomputing the joins.
    cases = materialize(cases)
    submissions = read_table(spark, tables_dir, "review_submissions").filter(F.col("form") == "rereview")
    decisions = materialize(adjudicate(submissions, cases))
    out = new_output_path(spark, "review_rounds")
    store = reviews
    waiting = decisions
    rounds = []
    previous = None
    for number in range(1, max_rounds + 1):
        run = training.run_training(
            spark, cases, store, metadata, files, max_train_rows, run_id=f"round_{number:02d}"
        )
        metrics = training.run_metrics(run)
        metrics.write.mode("errorifexists").parquet(f"{out}/rounds/round={number}")
        size = spark.read.parquet(f"{out}/rounds/round={number}").select("post_training_rereview_count").first()[0]
        rounds.append(number)
        if previous is not None and size >= previous:
            break
        previous = size
        queued = run.rereview.select("image").distinct()
        answered = accepted_reviews(waiting.join(queued, "image", "left_semi"))
        # Appended decisions arrive after everything stored, so they must sort last.
        offset = store.select(F.coalesce(F.max("review_seq"), F.lit(0))).scalar()
        answered = answered.withColumn("review_seq", F.col("review_seq") + offset)
        # Only the round's own answers are written; the log before them stays as it is.
        store = store.unionByName(write_table(answered.select(*store.columns), f"{out}/answers-{number}"))
        # Answers count once, however often their case is queued again.
        waiting = materialize(waiting.join(queued, "image", "left_anti"))
    return spark.read.parquet(f"{out}/rounds").filter(F.col("round").isin(rounds)).select(
        "round",
        "training_run_id",
        "training_rows",
        "validation_rows",
        "accuracy",
        "balanced_accuracy",
        "macro_recall",
        "weak_group_count",
        "post_training_rereview_count",
    )

