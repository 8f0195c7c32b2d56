"""Jobs: each reads the input tables from a folder and returns the result DataFrame.

A job is what a scheduler runs: ``job(spark, tables_dir)``. Jobs only wire
sources to operators; the work itself lives in ``groupaudit.operators``.
Jobs that must leave a table behind (the cases table, exports, quarantine
lists, snapshots) write it to a fresh folder under the shared work folder and
return the table read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupaudit.config import PENDING
from groupaudit.functions.joins import materialize
from groupaudit.operators import cases as case_ops
from groupaudit.operators import calibration, evaluate, fairness, image_variety, images, intervals, model, near_images, profile, quality, slices, summary, target_weights, weights
from groupaudit.operators import queue as queue_ops
from groupaudit.operators import reviews as review_ops
from groupaudit.operators.intake import accepted_reviews, adjudicate, classify_posts, ingest_posts, post_records, quarantined_posts
from groupaudit.plans import training
from groupaudit.session import new_output_path
from groupaudit.sources import review_store
from groupaudit.sources.case_store import read_cases
from groupaudit.sources.exports import read_csv_by_header, write_csv, write_json_records
from groupaudit.sources.reviews import read_review_store
from groupaudit.sources.tables import REVIEW_SCHEMA, read_table, write_table


# ---------------------------------------------------------------- inputs


def cases(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """The stacked, cleaned cases table of both splits.

    Read from the written table in ``cases_dir`` if that is given, else built from
    the raw tables. Every job that needs cases takes ``cases_dir`` too.
    """
    if cases_dir:
        return read_cases(spark, cases_dir)
    return case_ops.load_cases(read_table(spark, tables_dir, "lesion_metadata"), read_table(spark, tables_dir, "lesion_truth"))


def reviews(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The stored review log, with what jobs have appended to the review store in ``store_dir``."""
    log = read_table(spark, tables_dir, "label_reviews")
    return log.unionByName(review_store.added_reviews(spark, store_dir).select(*log.columns)) if store_dir else log


# ---------------------------------------------------------------- cases


def load_cases(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Build the cases table, write it partitioned by split, and return it read back."""
    out = new_output_path(spark, "cases")
    return write_table(cases(spark, tables_dir, cases_dir=cases_dir), out, partition_by="split").select(*case_ops.CASE_COLUMNS)


def clean_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sex, numeric age, age group and their intersection per metadata row."""
    meta = read_table(spark, tables_dir, "lesion_metadata")
    return case_ops.clean_demographics(meta).select(
        "image", "split", "age_approx", "sex", "sex_clean", "age", "age_group", "age_x_sex"
    )


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One diagnosis per ground-truth row."""
    truth = read_table(spark, tables_dir, "lesion_truth")
    return case_ops.decode_labels(truth).select("image", "split", "diagnosis")


# ---------------------------------------------------------------- queue


def review_queue(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Training cases a human should review first, highest priority first."""
    return queue_ops.review_queue(cases(spark, tables_dir, cases_dir=cases_dir))


def review_queue_by_reason(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """The first 50 queued cases by reason, smallest groups and rarest cells first."""
    return queue_ops.review_queue_by_reason(cases(spark, tables_dir, cases_dir=cases_dir))


def review_queue_with_status(spark: SparkSession, tables_dir: str, store_dir: str | None = None, cases_dir: str | None = None) -> DataFrame:
    """The review queue with each case's latest stored review, or 'pending'."""
    return queue_ops.review_queue_with_status(cases(spark, tables_dir, cases_dir=cases_dir), reviews(spark, tables_dir, store_dir))


def queue_threshold_sensitivity(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Queue rows per reason over a grid of representation and rare-cell thresholds."""
    return queue_ops.queue_threshold_sensitivity(cases(spark, tables_dir, cases_dir=cases_dir))


def _queue_with_status(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """The unordered queue with review status, shared by the page jobs."""
    return queue_ops.attach_review_status(queue_ops.flag_review_queue(cases(spark, tables_dir, cases_dir=cases_dir)), reviews(spark, tables_dir))


def queue_page(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """The first 100 pending queue rows."""
    return queue_ops.queue_page(_queue_with_status(spark, tables_dir, cases_dir=cases_dir))


def blinded_batch(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """The next five pending cases, without labels or review content."""
    return queue_ops.blinded_batch(_queue_with_status(spark, tables_dir, cases_dir=cases_dir))


def review_coverage_by_group(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Queued, pending and reviewed rows per age x sex group."""
    return queue_ops.review_coverage_by_group(_queue_with_status(spark, tables_dir, cases_dir=cases_dir))


def export_queue_json(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Write the first queue page as JSON lines, one object per row with nulls kept; return it read back."""
    page = queue_ops.queue_page(_queue_with_status(spark, tables_dir, cases_dir=cases_dir))
    out = new_output_path(spark, "queue_json")
    write_json_records(page, out)
    back = spark.read.text(out)
    return back.select(
        F.get_json_object("value", "$.position").cast("bigint").alias("position"), F.col("value").alias("record")
    )


# ---------------------------------------------------------------- reviews


def latest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored review per case."""
    return review_ops.latest_reviews(reviews(spark, tables_dir))


def most_reviewed_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 cases with the most stored reviews."""
    return review_ops.most_reviewed_cases(reviews(spark, tables_dir))


def review_store_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, null, empty and invalid values per checked review column."""
    return review_ops.review_store_validation(reviews(spark, tables_dir), read_table(spark, tables_dir, "lesion_metadata"))


def approx_reviewed_cases_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewed cases per UTC day and overall."""
    return review_ops.approx_reviewed_cases_daily(reviews(spark, tables_dir))


def conformed_review_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review log conformed to the fixed review columns; empty with that schema if absent."""
    return read_review_store(spark, f"{tables_dir.rstrip('/')}/label_reviews.parquet")


def export_review_store_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current review per case as header CSV and return the folder read back."""
    out = new_output_path(spark, "review_store_csv")
    # The target folder is this run's own, so overwriting it removes nothing else.
    write_csv(latest_reviews(spark, tables_dir), out, overwrite=True)
    return read_csv_by_header(spark, out, REVIEW_SCHEMA)


def ingest_review_posts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge valid JSON review posts into the review store; quarantine the rest.

    Both results are written as new folders under the work folder; the merged
    store is returned read back. With ``store_dir`` the newest valid post of each
    case is also the one that later jobs read from that store.
    """
    merged, quarantine = ingest_posts(reviews(spark, tables_dir), read_table(spark, tables_dir, "review_posts"))
    out = new_output_path(spark, "review_store")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    stored = write_table(merged, f"{out}/store")
    if store_dir:
        _store_posts(spark, tables_dir, store_dir)
    return stored


def adjudicate_submissions(spark: SparkSession, tables_dir: str, store_dir: str | None = None, cases_dir: str | None = None) -> DataFrame:
    """Judge review-form answers; append accepted decisions to the review store in submission order.

    They are numbered after everything stored, so they count as the newest
    reviews of their cases. ``store_dir`` names a store that later jobs read;
    without it a new one is made.
    """
    decisions = adjudicate(read_table(spark, tables_dir, "review_submissions"), cases(spark, tables_dir, cases_dir=cases_dir))
    out = new_output_path(spark, "adjudicated")
    written = write_table(decisions, f"{out}/decisions")
    _store_decisions(spark, tables_dir, store_dir or f"{out}/review_store", written)
    return written


def _store_posts(spark: SparkSession, tables_dir: str, store_dir: str) -> None:
    """Add valid posts to the review store and keep the others there with their reasons."""
    posts = materialize(classify_posts(read_table(spark, tables_dir, "review_posts")))
    review_store.add_reviews(read_table(spark, tables_dir, "label_reviews"), store_dir, "post", post_records(posts))
    review_store.keep_refused(quarantined_posts(posts), store_dir, "refused_posts", "post_id")


def _store_decisions(spark: SparkSession, tables_dir: str, store_dir: str, decisions: DataFrame) -> None:
    """Add accepted answers to the review store and keep the rejected ones there with their reasons."""
    log = read_table(spark, tables_dir, "label_reviews")
    review_store.add_reviews(log, store_dir, "submission", accepted_reviews(decisions))
    review_store.keep_refused(decisions.filter("not accepted"), store_dir, "refused_submissions", "submission_id")


def shared_review_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None, cases_dir: str | None = None) -> DataFrame:
    """Add all posts, then all form answers, to one lasting store; the record that counts for each case.

    Pass ``store_dir`` to ``review_queue_with_status`` and ``training_weights`` to
    use the store there. Without it a new store is made.
    """
    store_dir = store_dir or new_output_path(spark, "shared_review_store")
    _store_posts(spark, tables_dir, store_dir)
    decisions = adjudicate(read_table(spark, tables_dir, "review_submissions"), cases(spark, tables_dir, cases_dir=cases_dir))
    _store_decisions(spark, tables_dir, store_dir, materialize(decisions))
    return review_store.current_reviews(read_table(spark, tables_dir, "label_reviews"), store_dir).drop("reviewed_age", "reviewed_sex")


def review_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, how long cases that entered the queue waited for their first review."""
    return review_ops.review_turnaround(read_table(spark, tables_dir, "queue_entries"), reviews(spark, tables_dir))


# ---------------------------------------------------------------- fairness and profiling


def representation_metrics(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """How evenly each split spreads over the demographic groups."""
    return fairness.representation_metrics(cases(spark, tables_dir, cases_dir=cases_dir))


def group_parity(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Per group, train and test shares against uniform and pooled baselines."""
    return fairness.group_parity(cases(spark, tables_dir, cases_dir=cases_dir))


def split_shift(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """How far the test split's group mix drifts from the training split's."""
    return fairness.split_shift(cases(spark, tables_dir, cases_dir=cases_dir))


def audit_risk_report(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Graded imbalance and train/test shift per split and attribute."""
    return fairness.audit_risk_report(cases(spark, tables_dir, cases_dir=cases_dir))


def group_label_shift(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Per age x sex group, drift of the label mix between the splits."""
    return fairness.group_label_shift(cases(spark, tables_dir, cases_dir=cases_dir))


def split_sizes(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Case rows per split and in total."""
    return profile.split_sizes(cases(spark, tables_dir, cases_dir=cases_dir))


def column_profile(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Type, missing values and distinct values of the case columns."""
    return profile.column_profile(cases(spark, tables_dir, cases_dir=cases_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows per (split, image) and rows whose image repeats."""
    return profile.duplicate_keys(read_table(spark, tables_dir, "lesion_metadata"))


def split_summary(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Size, distinct cases, missing values and age statistics per split."""
    return profile.split_summary(cases(spark, tables_dir, cases_dir=cases_dir))


def value_counts(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Rows and within-split shares per value of each attribute."""
    return profile.value_counts(cases(spark, tables_dir, cases_dir=cases_dir))


def category_counts(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Counts per value and split with each value's display position."""
    return profile.category_counts(cases(spark, tables_dir, cases_dir=cases_dir))


def age_histogram(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Age density per split on 20 shared bins."""
    return profile.age_histogram(cases(spark, tables_dir, cases_dir=cases_dir))


def label_by_group_pct(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Share of each training diagnosis falling in each sex and age group."""
    return profile.label_by_group_pct(cases(spark, tables_dir, cases_dir=cases_dir))


def age_by_split_sex_counts(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Age group against split and sex, zero counts included."""
    return profile.age_by_split_sex_counts(cases(spark, tables_dir, cases_dir=cases_dir))


def age_sex_share_of_split(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Each age group and sex cell as a percentage of its split."""
    return profile.age_sex_share_of_split(cases(spark, tables_dir, cases_dir=cases_dir))


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles and 90th percentile per split and sex."""
    return quality.approx_age_quantiles(case_ops.clean_demographics(read_table(spark, tables_dir, "lesion_metadata")))


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case ids in both splits and whether their demographics agree."""
    return quality.split_leakage(read_table(spark, tables_dir, "lesion_metadata"))


def orphan_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split, cases without a truth row and truth rows without a case."""
    return quality.orphan_labels(read_table(spark, tables_dir, "lesion_metadata"), read_table(spark, tables_dir, "lesion_truth"))


# ---------------------------------------------------------------- weights and sampling


def training_weights(spark: SparkSession, tables_dir: str, store_dir: str | None = None, cases_dir: str | None = None) -> DataFrame:
    """Group-aware sample weights of the training rows after applying reviews."""
    return weights.training_weights(cases(spark, tables_dir, cases_dir=cases_dir), reviews(spark, tables_dir, store_dir))


def _frame(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """The distinct trainable cases the sampling jobs start from."""
    return weights.training_frame(weights.training_weights(cases(spark, tables_dir, cases_dir=cases_dir), reviews(spark, tables_dir)))


def capped_class_sample(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """The training frame capped to the row budget with a minimum per label."""
    return weights.capped_class_sample(_frame(spark, tables_dir, cases_dir=cases_dir)).select("image", "final_diagnosis", "sample_weight")


def stratified_split(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """An exact-size, label-stratified train/validation split of the frame."""
    return weights.stratified_split(_frame(spark, tables_dir, cases_dir=cases_dir)).select("image", "final_diagnosis", "part")


def balanced_class_weights(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Class-balanced weights multiplied into the sample weights."""
    return weights.balanced_class_weights(_frame(spark, tables_dir, cases_dir=cases_dir)).select(
        "image", "final_diagnosis", "sample_weight", "class_weight", "fit_weight"
    )


def training_sample(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """The capped, split frame with class-balanced fit weights."""
    return weights.training_sample(_frame(spark, tables_dir, cases_dir=cases_dir)).select(
        "image", "final_diagnosis", "part", "sample_weight", "class_weight", "fit_weight"
    )


def target_share_weights(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Weights that give the training frame the sex and age mix of the test split."""
    return target_weights.target_share_weights(materialize(_frame(spark, tables_dir, cases_dir=cases_dir)), cases(spark, tables_dir, cases_dir=cases_dir).filter("split = 'test'"))


def label_corrections(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Rows per (original, final) label pair changed by reviews."""
    return quality.label_corrections(cases(spark, tables_dir, cases_dir=cases_dir), reviews(spark, tables_dir))


def disagreement_rate_by_group(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Per group, the share of reviewed cases disputed or held out."""
    return quality.disagreement_rate_by_group(cases(spark, tables_dir, cases_dir=cases_dir), reviews(spark, tables_dir))


def reviewer_agreement_by_group(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Per group, how often the reviewed label agrees with the original."""
    return quality.reviewer_agreement_by_group(cases(spark, tables_dir, cases_dir=cases_dir), reviews(spark, tables_dir))


def weighted_group_shares(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Each group's share of rows against its share of sample weight."""
    return quality.weighted_group_shares(weights.training_weights(cases(spark, tables_dir, cases_dir=cases_dir), reviews(spark, tables_dir)))


# ---------------------------------------------------------------- evaluation of past runs


def _scored(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Distinct past predictions with the cases' groups and correctness."""
    return evaluate.predictions_with_groups(read_table(spark, tables_dir, "model_predictions"), cases(spark, tables_dir, cases_dir=cases_dir))


def group_metrics(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Scored cases, accuracy and mean confidence per run and group."""
    return evaluate.group_metrics(_scored(spark, tables_dir, cases_dir=cases_dir))


def run_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, balanced accuracy and macro recall per run."""
    distinct = read_table(spark, tables_dir, "model_predictions").dropDuplicates()
    return evaluate.run_scores(distinct.withColumn("correct", F.col("predicted_diagnosis") == F.col("final_diagnosis")))


def weak_groups(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Age x sex groups each run serves badly."""
    return evaluate.weak_groups(_scored(spark, tables_dir, cases_dir=cases_dir))


def weak_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the broadest combinations of age, sex, body site and diagnosis served badly."""
    metadata = read_table(spark, tables_dir, "lesion_metadata", also="anatom_site string")
    return slices.weak_slices(slices.predictions_with_attributes(read_table(spark, tables_dir, "model_predictions"), metadata))


def group_accuracy_intervals(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Each group's accuracy and its gap to the run, with 95% intervals."""
    return intervals.group_accuracy_intervals(_scored(spark, tables_dir, cases_dir=cases_dir))


def calibrated_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's confidences corrected by how often the run before it was right."""
    return calibration.calibrated_confidence(read_table(spark, tables_dir, "model_predictions"))


def missed_diagnoses_by_group(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Per run and diagnosis, how often each group's cases are missed or falsely alarmed."""
    return evaluate.missed_diagnoses_by_group(_scored(spark, tables_dir, cases_dir=cases_dir))


def runs_rescored_after_review(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Past runs' group accuracy under the labels of their time and under today's reviewed labels."""
    return evaluate.rescored_runs(_scored(spark, tables_dir, cases_dir=cases_dir), reviews(spark, tables_dir))


def rereview_queue(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Re-review queue of every past run, written partitioned by run and returned in order."""
    out = new_output_path(spark, "rereview")
    back = write_table(evaluate.rereview_queue(_scored(spark, tables_dir, cases_dir=cases_dir)), out, partition_by="training_run_id")
    return evaluate.order_rereview(back.select(*evaluate.REREVIEW_COLUMNS))


def rereview_page(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """The first 200 re-review rows of the latest run."""
    scored = _scored(spark, tables_dir, cases_dir=cases_dir)
    return evaluate.rereview_page(evaluate.rereview_queue(scored), runs=scored)


def group_calibration(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Per run and group, confidence against accuracy and the calibration error."""
    return evaluate.group_calibration(_scored(spark, tables_dir, cases_dir=cases_dir))


def group_accuracy_gap(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Per run, the best and worst served groups and their gap."""
    return evaluate.group_accuracy_gap(evaluate.group_metrics(_scored(spark, tables_dir, cases_dir=cases_dir), ("age_x_sex",)))


def run_group_accuracy_trend(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Each group's accuracy against its previous run."""
    return evaluate.run_group_accuracy_trend(evaluate.group_metrics(_scored(spark, tables_dir, cases_dir=cases_dir), ("age_x_sex",)))


def rereview_outcomes(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """What happened to the latest run's re-review queue, per reason."""
    the_cases = cases(spark, tables_dir, cases_dir=cases_dir)
    scored = evaluate.predictions_with_groups(read_table(spark, tables_dir, "model_predictions"), the_cases)
    decisions = adjudicate(read_table(spark, tables_dir, "review_submissions"), the_cases)
    return evaluate.rereview_outcomes(evaluate.rereview_queue(scored), decisions, runs=scored)


def workflow_summary(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """One-row status of the review workflow."""
    the_cases = materialize(cases(spark, tables_dir, cases_dir=cases_dir))
    the_reviews = reviews(spark, tables_dir)
    queue = queue_ops.flag_review_queue(the_cases)
    with_status = queue_ops.attach_review_status(queue, the_reviews)
    scored = evaluate.predictions_with_groups(read_table(spark, tables_dir, "model_predictions"), the_cases)
    rereview = evaluate.latest_run(evaluate.rereview_queue(scored), runs=scored)
    return summary.workflow_summary(the_cases, queue, with_status, the_reviews, rereview)


# ---------------------------------------------------------------- images


def _image_inputs(spark: SparkSession, tables_dir: str):
    """The metadata and archive tables read by the image jobs."""
    return read_table(spark, tables_dir, "lesion_metadata"), read_table(spark, tables_dir, "image_files")


def image_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's archive path, or null when no file exists."""
    return images.image_lookup(*_image_inputs(spark, tables_dir))


def image_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image status and 18 features per case, written as one row per case and read back."""
    out = new_output_path(spark, "image_features")
    return write_table(images.image_features(*_image_inputs(spark, tables_dir)), out)


def image_thumbnails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived image decoded into a 32 x 32 RGB thumbnail."""
    return images.image_thumbnails(read_table(spark, tables_dir, "image_files"))


def image_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty or undecodable image files, written as a quarantine list for repair and read back."""
    out = new_output_path(spark, "image_quarantine")
    return write_table(images.image_decode_failures(read_table(spark, tables_dir, "image_files")), out)


def photo_near_copies(spark: SparkSession, tables_dir: str, max_difference: float = 0.02) -> DataFrame:
    """Photos filed in both splits under different names, sizes or qualities.

    Writes the pairs, and beside them a list of the photos that are empty or do not
    decode, with the reason; returns the pairs read back.
    """
    out = new_output_path(spark, "photo_near_copies")
    photos = images.image_files_of_kind(read_table(spark, tables_dir, "photo_files"), ".jpg")
    split = F.try_element_at(F.split("path", "/"), F.lit(-2))
    decoded = write_table(near_images.thumbnail_means(photos.filter(split.isin("train", "test"))), f"{out}/thumbnails")
    unusable = decoded.filter("decode_status != 'ok'").select("path", "length", F.col("decode_status").alias("reason"))
    unusable.write.mode("errorifexists").parquet(f"{out}/unusable")
    pairs = near_images.near_copies(decoded.filter(split == "train"), decoded.filter(split == "test"), max_difference)
    return write_table(pairs.select(F.col("path_a").alias("train_path"), F.col("path_b").alias("test_path"), "difference"), f"{out}/pairs")


def _usable_images(metadata: DataFrame, files: DataFrame) -> DataFrame:
    """``image, split, features`` of the cases whose image decodes."""
    return images.image_features(metadata, files).filter("image_status = 'ok'").select("image", "split", "features")


def varied_review_batch(spark: SparkSession, tables_dir: str, batch_size: int = 100, cases_dir: str | None = None) -> DataFrame:
    """Pending cases whose images differ as much as possible, without their labels."""
    metadata, files = _image_inputs(spark, tables_dir)
    pending = _queue_with_status(spark, tables_dir, cases_dir=cases_dir).filter(F.col("review_status") == PENDING).select("image").distinct()
    # Only the files of pending cases are decoded.
    waiting = materialize(metadata.filter("split = 'train'").join(pending, "image", "left_semi").select("image", "split"))
    files = files.join(waiting.select(images.expected_path().alias("path")), "path", "left_semi")
    return image_variety.varied_batch(_usable_images(waiting, files).select("image", "features"), batch_size)


def image_drift_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image feature, how far test images have drifted from training images."""
    return image_variety.feature_drift(_usable_images(*_image_inputs(spark, tables_dir)))


def missing_images_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and group, cases without a usable image."""
    meta, files = _image_inputs(spark, tables_dir)
    return images.missing_images_by_group(images.image_status(meta, files), case_ops.clean_demographics(meta))


def one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-vocabulary one-hot encoding of age group and sex."""
    demo = case_ops.clean_demographics(read_table(spark, tables_dir, "lesion_metadata"))
    return demo.select("image", "split", "age_group", "sex_clean", model.one_hot().alias("onehot"))


def feature_matrix(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """The 30 named model features per training-frame case."""
    meta, files = _image_inputs(spark, tables_dir)
    return training.features_for(_frame(spark, tables_dir, cases_dir=cases_dir), meta, files).select(
        "image", "final_diagnosis", "features", "feature_names"
    )


def standardize_features(spark: SparkSession, tables_dir: str, cases_dir: str | None = None) -> DataFrame:
    """Features z-scored with the training part's statistics."""
    meta, files = _image_inputs(spark, tables_dir)
    split = weights.stratified_split(_frame(spark, tables_dir, cases_dir=cases_dir))
    return model.standardize(materialize(training.features_for(split, meta, files))).select("image", "part", "final_diagnosis", "scaled")
