"""Model evaluation per training run and group, weak groups and the re-review queue.

Predictions carry a ``training_run_id``; every metric is per run. Group
metrics are one aggregation over ``(run, attribute, group)``; run-level scores
come from a per-(run, label) confusion count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.config import (
    GROUP_SEPARATOR,
    HOLD_OUT_STATUSES,
    LOW_CONFIDENCE_ERROR,
    MISSING,
    REASON_LOW_CONFIDENCE,
    REASON_WEAK_GROUP,
    REVIEWABLE_DIAGNOSES,
    WEAK_GROUP_ACCURACY_MARGIN,
    WEAK_GROUP_CONFIDENCE,
    WEAK_GROUP_MIN_N,
)
from groupaudit.functions.joins import checked_broadcast
from groupaudit.operators.queue import with_position
from groupaudit.operators.reviews import latest_reviews

PREDICTION_COLUMNS = ("training_run_id", "image", "final_diagnosis", "predicted_diagnosis", "confidence")


GROUP_ATTRIBUTES = ("age_x_sex", "sex_clean", "age_group")


def case_groups(cases: DataFrame, split: str = "train") -> DataFrame:
    """One demographic group per image of the split: its smallest ``age_x_sex`` if its rows disagree."""
    smallest = F.min(F.struct("age_x_sex", "age_group", "sex_clean")).alias("_g")
    return cases.filter(F.col("split") == split).groupBy("image").agg(smallest).select("image", "_g.*")


def predictions_with_groups(predictions: DataFrame, cases: DataFrame) -> DataFrame:
    """Distinct prediction rows with the case's groups and ``correct``; unknown cases are 'missing'."""
    distinct = predictions.dropDuplicates().select(*PREDICTION_COLUMNS)
    joined = distinct.join(case_groups(cases), "image", "left")
    return joined.select(
        *PREDICTION_COLUMNS,
        F.coalesce("age_group", F.lit(MISSING)).alias("age_group"),
        F.coalesce("sex_clean", F.lit(MISSING)).alias("sex_clean"),
        F.coalesce("age_x_sex", F.lit(MISSING + GROUP_SEPARATOR + MISSING)).alias("age_x_sex"),
        (F.col("predicted_diagnosis") == F.col("final_diagnosis")).alias("correct"),
    )


def _per_attribute(scored: DataFrame, attributes, *columns: str) -> DataFrame:
    """Each row once per demographic attribute, with the group it falls in."""
    groups = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in attributes])
    long = scored.select("training_run_id", *columns, F.explode(groups).alias("g"))
    return long.select("training_run_id", "g.attribute", "g.group_value", *columns)


def group_metrics(scored: DataFrame, attributes=GROUP_ATTRIBUTES) -> DataFrame:
    """Per run, attribute and group: scored rows, accuracy and mean confidence (nulls ignored)."""
    long = _per_attribute(scored, attributes, "correct", "confidence")
    return long.groupBy("training_run_id", "attribute", "group_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg("confidence").alias("mean_confidence"),
    )


def run_scores(scored: DataFrame) -> DataFrame:
    """Per run: rows, accuracy, balanced accuracy (labels in truth) and macro recall (truth or predicted)."""
    roles = scored.select(
        "training_run_id",
        F.explode(
            F.array(
                F.struct(F.col("final_diagnosis").alias("label"), F.lit(1).alias("t"), F.col("correct").cast("int").alias("c")),
                F.struct(F.col("predicted_diagnosis").alias("label"), F.lit(0).alias("t"), F.lit(0).alias("c")),
            )
        ).alias("r"),
    ).select("training_run_id", "r.*")
    per_label = roles.groupBy("training_run_id", "label").agg(F.sum("t").alias("true_n"), F.sum("c").alias("correct_n"))
    recall = F.when(F.col("true_n") > 0, F.col("correct_n") / F.col("true_n"))
    return per_label.groupBy("training_run_id").agg(
        F.sum("true_n").alias("rows"),
        (F.sum("correct_n") / F.sum("true_n")).alias("accuracy"),
        F.avg(recall).alias("balanced_accuracy"),
        (F.coalesce(F.sum(recall), F.lit(0.0)) / F.count(F.lit(1))).alias("macro_recall"),
    )


def missed_diagnoses_by_group(scored: DataFrame, min_cases: int = WEAK_GROUP_MIN_N, attributes=GROUP_ATTRIBUTES) -> DataFrame:
    """Per run, diagnosis and group: missed cases, false alarms, and the recall gap to the best-served group.

    Only groups with at least ``min_cases`` cases of the diagnosis are compared.
    Everything follows from one count table of true and predicted labels.
    """
    group = ["training_run_id", "attribute", "group_value"]
    labels = ["final_diagnosis", "predicted_diagnosis"]
    counts = _per_attribute(scored, attributes, *labels).groupBy(*group, *labels).agg(F.count(F.lit(1)).alias("n"))
    wrong = F.when(F.col("final_diagnosis") != F.col("predicted_diagnosis"), F.col("n")).otherwise(F.lit(0).cast("long"))
    none = F.lit(0).cast("long")

    def role(label: str, cases: Column, missed: Column, false_alarms: Column) -> Column:
        return F.struct(
            F.col(label).alias("diagnosis"), cases.alias("cases"), missed.alias("missed"), false_alarms.alias("false_alarms")
        )

    roles = F.array(role("final_diagnosis", F.col("n"), wrong, none), role("predicted_diagnosis", none, none, wrong))
    per_label = (
        counts.select(*group, F.explode(roles).alias("r"))
        .groupBy("training_run_id", F.col("r.diagnosis").alias("diagnosis"), "attribute", "group_value")
        .agg(*[F.sum(f"r.{c}").alias(c) for c in ("cases", "missed", "false_alarms")])
    )
    others = F.sum("cases").over(Window.partitionBy(*group)) - F.col("cases")
    recall = F.when(F.col("cases") > 0, (F.col("cases") - F.col("missed")) / F.col("cases"))
    judged = F.when(F.col("cases") >= min_cases, F.col("recall"))
    best = F.max(judged).over(Window.partitionBy("training_run_id", "diagnosis", "attribute"))
    return (
        per_label.withColumn("recall", recall)
        .withColumn("false_alarm_rate", F.when(others > 0, F.col("false_alarms") / others))
        .withColumn("recall_gap_pp", F.lit(100.0) * (best - judged))
        .select("training_run_id", "diagnosis", "attribute", "group_value", "cases", "missed", "recall", "false_alarms", "false_alarm_rate", "recall_gap_pp")
    )


def is_weak(
    n: Column,
    accuracy: Column,
    mean_confidence: Column,
    global_accuracy: Column,
    min_n: int = WEAK_GROUP_MIN_N,
    accuracy_margin: float = WEAK_GROUP_ACCURACY_MARGIN,
    confidence_cutoff: float = WEAK_GROUP_CONFIDENCE,
) -> Column:
    """Whether a group is large enough to judge and has low accuracy or low confidence."""
    return (n >= min_n) & (
        (accuracy <= F.greatest(F.lit(0.0), global_accuracy - accuracy_margin))
        | F.coalesce(mean_confidence < confidence_cutoff, F.lit(False))
    )


def rescored_runs(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per run and ``age_x_sex`` group: accuracy and weakness under the labels then and the reviewed labels now.

    Cases whose latest review holds them out count only for the labels then.
    """
    latest = latest_reviews(reviews).select("image", "review_status", "reviewed_diagnosis")
    joined = scored.join(latest, "image", "left")
    now = F.coalesce(F.when(F.col("reviewed_diagnosis") != "", F.col("reviewed_diagnosis")), F.col("final_diagnosis"))
    held = F.coalesce(F.col("review_status").isin(*HOLD_OUT_STATUSES), F.lit(False))
    groups = joined.withColumn("_now", now).withColumn("_held", held).groupBy("training_run_id", "age_x_sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("_held").alias("held_out"),
        F.count_if(~F.col("_held") & (F.col("_now") != F.col("final_diagnosis"))).alias("relabeled"),
        F.count_if("correct").alias("_right_then"),
        F.count_if(~F.col("_held") & (F.col("_now") == F.col("predicted_diagnosis"))).alias("_right_now"),
        F.avg("confidence").alias("_confidence_then"),
        F.avg(F.when(~F.col("_held"), F.col("confidence"))).alias("_confidence_now"),
    ).withColumn("_n_then", F.col("n")).withColumn("_n_now", F.col("n") - F.col("held_out"))
    run = Window.partitionBy("training_run_id")
    for when in ("then", "now"):
        n, right = F.col(f"_n_{when}"), F.col(f"_right_{when}")
        accuracy = F.when(n > 0, right / n)
        overall = F.when(F.sum(n).over(run) > 0, F.sum(right).over(run) / F.sum(n).over(run))
        groups = groups.withColumn(f"accuracy_{when}", accuracy).withColumn(f"_overall_{when}", overall).withColumn(
            f"weak_{when}", is_weak(n, F.col(f"accuracy_{when}"), F.col(f"_confidence_{when}"), F.col(f"_overall_{when}"))
        )
    return groups.select(
        "training_run_id", "age_x_sex", "n", "held_out", "relabeled", "accuracy_then", "accuracy_now", "weak_then", "weak_now"
    )


def weak_group_flags(scored: DataFrame, **thresholds) -> DataFrame:
    """Per run and ``age_x_sex`` group: metrics, the run's accuracy and the ``weak`` flag."""
    metrics = scored.groupBy("training_run_id", "age_x_sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("correct").alias("_correct"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg("confidence").alias("mean_confidence"),
    )
    per_run = Window.partitionBy("training_run_id")
    # The run's accuracy from the small group table: correct rows over all rows.
    metrics = metrics.withColumn(
        "global_accuracy", F.sum("_correct").over(per_run) / F.sum("n").over(per_run)
    ).drop("_correct")
    measures = [F.col(c) for c in ("n", "accuracy", "mean_confidence", "global_accuracy")]
    return metrics.withColumn("weak", is_weak(*measures, **thresholds))


def weak_groups(scored: DataFrame, **thresholds) -> DataFrame:
    """Groups a run serves badly: large enough to judge, with low accuracy or low confidence."""
    return weak_group_flags(scored, **thresholds).filter("weak").select(
        "training_run_id", "age_x_sex", "n", "accuracy", "mean_confidence", "global_accuracy"
    )


def leaked_images(metadata: DataFrame) -> DataFrame:
    """Test images that the training split knows, by the image itself or by a lesion that one of its rows shows."""
    train = metadata.filter("split = 'train'")
    test = metadata.filter("split = 'test'").select("image", "lesion_id")
    same_image = test.join(train.select("image").distinct(), "image", "left_semi")
    same_lesion = test.join(train.select("lesion_id").distinct(), "lesion_id", "left_semi")
    return same_image.select("image").union(same_lesion.select("image")).distinct()


def split_audit(scores: DataFrame, cases: DataFrame, metadata: DataFrame, labels: Sequence[str] = REVIEWABLE_DIAGNOSES, attributes=GROUP_ATTRIBUTES) -> DataFrame:
    """Per demographic group and for all, how a model does on labelled test cases that training has not seen.

    ``scores`` has ``image``, ``predicted_diagnosis`` and ``confidence``. Judged are
    images whose test rows agree on one of ``labels``; of these, leaked ones are only
    counted. Metrics are null for a group without other cases.
    """
    test = cases.filter("split = 'test'")
    agreed = test.groupBy("image").agg(F.min("diagnosis").alias("diagnosis"), (F.min("diagnosis") == F.max("diagnosis")).alias("_same"), F.count_if(F.col("diagnosis").isNull()).alias("_nulls"))
    judged = agreed.filter(F.col("_same") & (F.col("_nulls") == 0) & F.col("diagnosis").isin(*labels)).select("image", "diagnosis")
    leaked = leaked_images(metadata).withColumn("_leaked", F.lit(True))
    rows = judged.join(case_groups(cases, "test"), "image").join(scores, "image").join(leaked, "image", "left").withColumn("all", F.lit("all"))
    groups = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in (*attributes, "all")])
    seen, right = F.col("_leaked").isNotNull(), F.col("predicted_diagnosis") == F.col("diagnosis")
    per_label = rows.select("diagnosis", seen.alias("seen"), right.alias("right"), "confidence", F.explode(groups).alias("g")).groupBy("g.attribute", "g.group_value", "diagnosis").agg(
        F.count_if(~F.col("seen")).alias("_n"),
        F.count_if("seen").alias("_leaked"),
        F.count_if(~F.col("seen") & F.col("right")).alias("_right"),
        F.sum(F.when(~F.col("seen"), F.col("confidence"))).alias("_confidence"),
    )
    n = F.nullif(F.sum("_n"), F.lit(0))
    found = per_label.groupBy("attribute", "group_value").agg(
        F.sum("_n").alias("cases"),
        F.sum("_leaked").alias("leaked"),
        (F.sum("_right") / n).alias("accuracy"),
        F.avg(F.when(F.col("_n") > 0, F.col("_right") / F.col("_n"))).alias("balanced_accuracy"),
        (F.sum("_confidence") / n).alias("mean_confidence"),
    )
    overall = F.max(F.when(F.col("attribute") == "all", F.col("accuracy"))).over(Window.partitionBy())
    weak = is_weak(F.col("cases"), F.col("accuracy"), F.col("mean_confidence"), F.col("_overall"))
    return found.withColumn("_overall", overall).withColumn("weak", F.coalesce(weak, F.lit(False))).drop("_overall")


REREVIEW_COLUMNS = (
    "training_run_id",
    "image",
    "diagnosis",
    "predicted_diagnosis",
    "age_group",
    "sex_clean",
    "age_x_sex",
    "confidence",
    "rereview_reason",
)


def rereview_queue(scored: DataFrame, low_confidence: float = LOW_CONFIDENCE_ERROR, **thresholds) -> DataFrame:
    """Wrong predictions in a weak group or with low confidence, per run, with the reason.

    The weak-group table (runs x groups) is joined back by ``(run, group)``,
    broadcast after a size check, so a group holding most rows is never a
    skewed shuffle key.
    """
    flags = checked_broadcast(weak_group_flags(scored, **thresholds).select("training_run_id", "age_x_sex", "weak"))
    joined = scored.filter(~F.col("correct")).join(flags, ["training_run_id", "age_x_sex"], "left")
    low = F.coalesce(F.col("confidence") < low_confidence, F.lit(False))
    is_weak = F.coalesce(F.col("weak"), F.lit(False))
    queued = joined.filter(is_weak | low)
    return queued.select(
        "training_run_id",
        "image",
        F.col("final_diagnosis").alias("diagnosis"),
        "predicted_diagnosis",
        "age_group",
        "sex_clean",
        "age_x_sex",
        "confidence",
        F.when(is_weak, F.lit(REASON_WEAK_GROUP)).otherwise(F.lit(REASON_LOW_CONFIDENCE)).alias("rereview_reason"),
    )


def order_rereview(queue: DataFrame) -> DataFrame:
    return queue.orderBy("training_run_id", "rereview_reason", F.asc_nulls_last("confidence"), "image")


def latest_run(rows: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Rows of the latest run: the largest ``training_run_id`` of ``runs`` (default: of ``rows``).

    Run ids sort by start time. The id is a scalar subquery, so no join is planned.
    """
    runs = rows if runs is None else runs
    return rows.filter(F.col("training_run_id") == runs.select(F.max("training_run_id")).scalar())


def rereview_page(queue: DataFrame, limit: int = 200, runs: DataFrame | None = None) -> DataFrame:
    """The first ``limit`` re-review rows of the latest run, low-confidence errors first."""
    order = (F.asc("rereview_reason"), F.asc_nulls_last("confidence"), F.asc("image"))
    page = latest_run(queue, runs).orderBy(*order).limit(limit)
    return with_position(page, order).select(
        "position",
        "training_run_id",
        "image",
        "diagnosis",
        "predicted_diagnosis",
        "age_x_sex",
        "confidence",
        "rereview_reason",
    )


def group_accuracy_gap(metrics: DataFrame, min_n: int = WEAK_GROUP_MIN_N) -> DataFrame:
    """Per run: best and worst served ``age_x_sex`` groups among those with ``n >= min_n``."""
    judged = metrics.filter((F.col("attribute") == "age_x_sex") & (F.col("n") >= min_n))
    return judged.groupBy("training_run_id").agg(
        F.count(F.lit(1)).alias("judged_groups"),
        F.min_by("group_value", F.struct(-F.col("accuracy"), F.col("group_value"))).alias("best_group"),
        F.max("accuracy").alias("best_accuracy"),
        F.min_by("group_value", F.struct(F.col("accuracy"), F.col("group_value"))).alias("worst_group"),
        F.min("accuracy").alias("worst_accuracy"),
    ).withColumn("accuracy_gap_pp", F.lit(100.0) * (F.col("best_accuracy") - F.col("worst_accuracy"))).select(
        "training_run_id", "judged_groups", "best_group", "best_accuracy", "worst_group", "worst_accuracy", "accuracy_gap_pp"
    )


def run_group_accuracy_trend(metrics: DataFrame) -> DataFrame:
    """Each group's accuracy against the latest earlier run in which it has rows.

    The window runs over the small group-metrics table (runs x groups).
    """
    groups = metrics.filter(F.col("attribute") == "age_x_sex").select(
        F.col("group_value").alias("age_x_sex"), "training_run_id", "n", "accuracy"
    )
    history = Window.partitionBy("age_x_sex").orderBy("training_run_id")
    return (
        groups.withColumn("previous_run_id", F.lag("training_run_id").over(history))
        .withColumn("previous_accuracy", F.lag("accuracy").over(history))
        .withColumn("change_pp", F.lit(100.0) * (F.col("accuracy") - F.col("previous_accuracy")))
    )


def rereview_outcomes(queue: DataFrame, decisions: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """What happened to the latest run's re-review queue, per reason.

    ``decisions`` are adjudicated submissions; only the 'rereview' form counts.
    The latest accepted decision (largest ``submission_id``) sets confirmed or
    disputed; submissions that were all rejected give 'rejected_only'.
    """
    latest_queue = latest_run(queue, runs).select("image", "rereview_reason")
    rereviews = decisions.filter(F.col("form") == "rereview")
    per_image = rereviews.groupBy("image").agg(
        F.max_by(F.when(F.col("accepted"), F.col("review_status")), F.when(F.col("accepted"), F.col("submission_id"))).alias(
            "_latest_status"
        ),
        F.count_if(F.col("accepted")).alias("_accepted"),
        F.count(F.lit(1)).alias("_submitted"),
    )
    joined = latest_queue.join(per_image, "image", "left")
    outcome = (
        F.when(F.col("_accepted") > 0, F.when(F.col("_latest_status") == "confirm labels", F.lit("confirmed")).when(
            F.col("_latest_status") == "request second review", F.lit("disputed")
        ).otherwise(F.lit("other")))
        .when(F.col("_submitted") > 0, F.lit("rejected_only"))
        .otherwise(F.lit("untouched"))
    )
    labelled = joined.withColumn("_outcome", outcome)
    return labelled.groupBy("rereview_reason").agg(
        F.count(F.lit(1)).alias("queued"),
        F.count_if(F.col("_outcome") == "confirmed").alias("confirmed"),
        F.count_if(F.col("_outcome") == "disputed").alias("disputed"),
        F.count_if(F.col("_outcome") == "rejected_only").alias("rejected_only"),
        F.count_if(F.col("_outcome") == "untouched").alias("untouched"),
    )


def group_calibration(scored: DataFrame, bins: int = 10, group_col: str = "age_x_sex") -> DataFrame:
    """Per run and group: accuracy, mean confidence, their gap and the expected calibration error.

    Confidence is cut into ``bins`` equal bins on [0, 1] (1.0 falls in the
    last); the error is ``sum_b n_b / n * |accuracy_b - confidence_b|`` over
    rows with a confidence. A positive gap means the model is over-confident
    for the group. Both levels are aggregations on small per-bin tables.
    """
    rated = scored.filter(F.col("confidence").isNotNull()).withColumn(
        "_bin", F.least(F.greatest(F.floor(F.col("confidence") * bins), F.lit(0)), F.lit(bins - 1))
    )
    per_bin = rated.groupBy("training_run_id", group_col, "_bin").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("correct").cast("double")).alias("_acc"),
        F.avg("confidence").alias("_conf"),
    )
    ece = per_bin.groupBy("training_run_id", group_col).agg(
        (F.sum(F.col("_n") * F.abs(F.col("_acc") - F.col("_conf"))) / F.sum("_n")).alias("expected_calibration_error")
    )
    overall = scored.groupBy("training_run_id", group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg("confidence").alias("mean_confidence"),
    )
    return overall.join(ece, ["training_run_id", group_col], "left").select(
        "training_run_id",
        group_col,
        "n",
        "accuracy",
        "mean_confidence",
        (F.col("mean_confidence") - F.col("accuracy")).alias("calibration_gap"),
        "expected_calibration_error",
    )
