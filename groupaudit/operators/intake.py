"""Turning incoming review requests and review-form answers into review records.

Posts are JSON bodies. Validity is decided on the parsed JSON value itself
(``try_parse_json``): the body must be an object whose ``image`` is a
non-empty string. Fields are then read with ``from_json`` against a declared
schema. Form answers are adjudicated against the case's hidden label with
the rules of the blinded review form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupaudit.config import REVIEW_COLUMNS
from groupaudit.functions.cleaning import blank_to_null
from groupaudit.functions.joins import materialize
from groupaudit.operators.reviews import latest_by_key, latest_reviews

POST_FIELDS = (
    "image",
    "review_status",
    "reviewed_diagnosis",
    "reviewed_age",
    "reviewed_sex",
    "reviewer_confidence",
    "reviewer_notes",
)
POST_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in POST_FIELDS])

# Defaults applied when a key is absent or explicitly null.
POST_DEFAULTS = {"review_status": "confirm labels", "reviewer_confidence": "medium", "reviewer_notes": ""}


def post_problem() -> Column:
    """Why a post is invalid: 'unparseable', 'no image', or null for a valid post."""
    # The parser stops after the first value. Inside an array and an object, text after the value is an error
    # or a second value.
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    valued = F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit("}")))
    alone = listed.isNotNull() & valued.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    parsed = F.try_variant_get(listed, "$[0]", "variant")
    kind = F.coalesce(F.schema_of_variant(parsed), F.lit(""))
    image_kind = F.schema_of_variant(F.try_variant_get(parsed, "$.image", "variant"))
    image_text = F.try_variant_get(parsed, "$.image", "string")
    return (
        F.when(~alone | ~kind.startswith("OBJECT"), F.lit("unparseable"))
        .when(image_kind.isNull() | (image_kind != "STRING") | (image_text == ""), F.lit("no image"))
    )


def classify_posts(posts: DataFrame) -> DataFrame:
    """Distinct posts (copies share ``post_id``) with a ``problem`` column, null when valid."""
    return posts.dropDuplicates(["post_id"]).withColumn("problem", post_problem())


def quarantined_posts(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("problem").isNotNull()).select(
        "post_id", "received_at", "body", F.col("problem").alias("reason")
    )


def post_records(classified: DataFrame) -> DataFrame:
    """Review records of valid posts: defaults for absent or null keys, stamped at arrival."""
    valid = classified.filter(F.col("problem").isNull())
    fields = valid.select("post_id", "received_at", F.from_json("body", POST_SCHEMA).alias("j"))
    cols = [F.col("j.image").alias("image")]
    for name in POST_FIELDS[1:]:
        value = F.col(f"j.{name}")
        if name in POST_DEFAULTS:
            value = F.coalesce(value, F.lit(POST_DEFAULTS[name]))
        cols.append(value.alias(name))
    return fields.select(
        *cols,
        F.col("received_at").alias("reviewed_at"),
        F.col("post_id").alias("review_seq"),
    )


def ingest_posts(store: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge valid posts into the store; return ``(new_store, quarantine)``.

    The store is reduced to its latest row per image; every image with a valid
    post is replaced whole by its latest valid post (largest ``post_id``).
    ``from_post`` tells which rows came from posts. The classified posts feed
    both results, so they are kept rather than parsed twice.
    """
    classified = materialize(classify_posts(posts))
    records = post_records(classified)
    newest = latest_by_key(records, "image", "review_seq", list(REVIEW_COLUMNS)).select(*REVIEW_COLUMNS)
    current = latest_reviews(store)
    kept = current.join(newest.select("image"), "image", "left_anti").withColumn("from_post", F.lit(False))
    merged = kept.unionByName(newest.withColumn("from_post", F.lit(True)))
    return merged, quarantined_posts(classified)


# ------------------------------------------------------------ adjudication

DECISION_COLUMNS = (
    "submission_id",
    "image",
    "form",
    "accepted",
    "rejection_reason",
    "review_status",
    "reviewed_diagnosis",
    "reviewed_age",
    "reviewed_sex",
    "reviewer_confidence",
    "reviewer_notes",
    "reviewed_at",
)


def hidden_labels(cases: DataFrame) -> DataFrame:
    """Per training image: its label when all its rows agree on one non-null diagnosis, and its groups.

    ``label_ok`` is false for a null or ambiguous label. Groups are those of the
    image's smallest ``age_x_sex``.
    """
    train = cases.filter(F.col("split") == "train")
    return train.groupBy("image").agg(
        F.min("diagnosis").alias("_lo"),
        F.max("diagnosis").alias("_hi"),
        F.count_if(F.col("diagnosis").isNull()).alias("_nulls"),
        F.min(F.struct("age_x_sex", "age_group", "sex_clean")).alias("_g"),
    ).select(
        "image",
        F.col("_lo").alias("label"),
        ((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi"))).alias("label_ok"),
        F.col("_g.age_group").alias("case_age_group"),
        F.col("_g.sex_clean").alias("case_sex_clean"),
    )


def adjudicate(submissions: DataFrame, cases: DataFrame) -> DataFrame:
    """Judge each distinct submission against the hidden label.

    Initial form, plain submit: agree confirms; disagree needs an explanation
    and requests a second review. Initial form with an action stores the
    action. Re-review form: agree confirms with a note, disagree needs notes.
    Rejected rows carry a reason and null decision columns.
    """
    distinct = submissions.dropDuplicates(["submission_id"])
    labels = hidden_labels(cases)
    s = distinct.join(labels, "image", "left")

    chosen = blank_to_null(F.col("selected_diagnosis"))
    label = F.col("label")
    agrees = chosen == label
    notes = F.coalesce(F.col("notes"), F.lit(""))
    explanation = F.coalesce(F.col("explanation"), F.lit(""))
    confidence = blank_to_null(F.col("confidence"))
    initial = F.col("form") == "initial"
    rereview = F.col("form") == "rereview"
    has_action = blank_to_null(F.col("action")).isNotNull()

    rejection = (
        F.when(~F.coalesce(F.col("label_ok"), F.lit(False)), F.lit("unknown case"))
        .when(initial & has_action, F.lit(None))
        .when((initial | rereview) & chosen.isNull(), F.lit("no diagnosis"))
        .when(initial & ~agrees & blank_to_null(F.col("explanation")).isNull(), F.lit("no explanation"))
        .when(rereview & ~agrees & blank_to_null(F.col("notes")).isNull(), F.lit("no explanation"))
        .when(~(initial | rereview), F.lit("unknown form"))
    )
    status = (
        F.when(initial & has_action, F.col("action"))
        .when(agrees, F.lit("confirm labels"))
        .otherwise(F.lit("request second review"))
    )
    note_text = (
        F.when(initial & has_action, notes)
        .when(initial & agrees, notes)
        .when(initial, F.concat(F.lit("Disagreement with ground truth "), label, F.lit(": "), explanation))
        .when(agrees, F.concat(F.lit("Post-training rereview confirmed. "), notes))
        .otherwise(F.concat(F.lit("Post-training disagreement with ground truth "), label, F.lit(": "), notes))
    )
    default_confidence = (
        F.when(initial & has_action, F.lit("low"))
        .when(initial & ~agrees, F.lit("low"))
        .otherwise(F.lit("medium"))
    )
    judged = s.withColumn("rejection_reason", rejection).withColumn("accepted", F.col("rejection_reason").isNull())
    ok = F.col("accepted")
    return judged.select(
        "submission_id",
        "image",
        "form",
        "accepted",
        "rejection_reason",
        F.when(ok, status).alias("review_status"),
        F.when(ok, F.col("selected_diagnosis")).alias("reviewed_diagnosis"),
        F.when(ok, F.col("case_age_group")).alias("reviewed_age"),
        F.when(ok, F.col("case_sex_clean")).alias("reviewed_sex"),
        F.when(ok, F.coalesce(confidence, default_confidence)).alias("reviewer_confidence"),
        F.when(ok, note_text).alias("reviewer_notes"),
        F.when(ok, F.col("submitted_at")).alias("reviewed_at"),
    )


def accepted_reviews(decisions: DataFrame) -> DataFrame:
    """Accepted decisions as review-store rows; ``review_seq`` follows submission order."""
    return decisions.filter("accepted").select(
        *[c for c in REVIEW_COLUMNS if c != "review_seq"], F.col("submission_id").alias("review_seq")
    )
