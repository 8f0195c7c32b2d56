"""The stored review table: latest review per case, upserts, validation, export.

"Latest" is decided by ``review_seq`` (arrival order), never by file position or
``reviewed_at``. Latest-per-key is a ``max_by`` aggregation, which Spark
combines map-side, so a hot case with a large share of all reviews does not
land whole on one task, as a per-key window would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.config import (
    REVIEW_COLUMNS,
    REVIEW_STATUSES,
    REVIEWABLE_DIAGNOSES,
    REVIEWER_CONFIDENCES,
)
from groupaudit.functions.cleaning import strip_unicode, utc_day
from groupaudit.functions.joins import checked_broadcast, materialize


def latest_by_key(df: DataFrame, key: str | list[str], order_col: str, columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order_col``, with the given columns."""
    keys = [key] if isinstance(key, str) else list(key)
    columns = columns or [c for c in df.columns if c not in keys]
    value_cols = [c for c in columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(order_col)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols])


def latest_reviews(reviews: DataFrame, key: str = "image", seq: str = "review_seq") -> DataFrame:
    """The review with the largest ``review_seq`` per exact image id; values kept as stored."""
    return latest_by_key(reviews, key, seq, list(REVIEW_COLUMNS)).select(*REVIEW_COLUMNS)


def conform_reviews(df: DataFrame) -> DataFrame:
    """Project onto the fixed review columns, adding absent ones as typed nulls."""
    from groupaudit.sources.tables import REVIEW_SCHEMA

    cols = []
    for field in REVIEW_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def upsert_reviews(snapshot: DataFrame, batch: DataFrame, key: str = "image", seq: str = "review_seq") -> DataFrame:
    """Replace the whole row of every case in ``batch`` (its latest batch row), insert new cases.

    Untouched cases keep their snapshot row. Applying the same batch twice gives
    the same table, because a replayed batch row replaces itself.
    """
    newest = latest_by_key(batch, key, seq, list(REVIEW_COLUMNS)).select(*REVIEW_COLUMNS)
    kept = snapshot.select(*REVIEW_COLUMNS).join(newest.select(key), key, "left_anti")
    return kept.unionByName(newest)


def review_status_counts(latest: DataFrame) -> DataFrame:
    """Cases per current review status; a null status is its own row."""
    return latest.groupBy("review_status").agg(F.count(F.lit(1)).alias("cases"))


def review_store_validation(reviews: DataFrame, known_images: DataFrame) -> DataFrame:
    """Count valid, null, empty and invalid values per checked column of the review store.

    Repeated log rows (same ``review_seq``) count once. Values must match the
    vocabularies exactly, so case or space variants are invalid. Counts are taken
    per case first, so a case with very many reviews is one row when ids are looked up.
    """
    checks = {
        "image": F.lit(True),
        "review_status": F.col("review_status").isin(*REVIEW_STATUSES),
        "reviewed_diagnosis": F.col("reviewed_diagnosis").isin(*REVIEWABLE_DIAGNOSES),
        "reviewer_confidence": F.col("reviewer_confidence").isin(*REVIEWER_CONFIDENCES),
        "reviewed_at": F.lit(True),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, valid in checks.items():
        value = F.col(name)
        is_null = value.isNull()
        is_empty = (value.cast("string") == "") & ~is_null
        is_valid = ~is_null & ~is_empty & F.coalesce(valid, F.lit(False))
        aggs += [
            F.count_if(is_valid).alias(f"{name}__valid"),
            F.count_if(is_null).alias(f"{name}__null"),
            F.count_if(is_empty).alias(f"{name}__empty"),
        ]
    per_case = reviews.dropDuplicates(["review_seq"]).groupBy("image").agg(*aggs)
    known = known_images.select(F.col("image").alias("_known_image")).distinct()
    looked_up = per_case.join(known, F.col("image") == F.col("_known_image"), "left")
    looked_up = looked_up.withColumn("image__valid", F.when(F.col("_known_image").isNotNull(), F.col("image__valid")))
    counted = [c for c in per_case.columns if c != "image"]
    totals = looked_up.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted])
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("rows"),
            F.col(f"{name}__valid").alias("valid_rows"),
            F.col(f"{name}__null").alias("null_rows"),
            F.col(f"{name}__empty").alias("empty_rows"),
            (F.col("rows") - F.col(f"{name}__valid") - F.col(f"{name}__null") - F.col(f"{name}__empty")).alias(
                "invalid_rows"
            ),
        )
        for name in checks
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def most_reviewed_cases(reviews: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` cases with the most distinct reviews, with how their latest review reads."""
    distinct_reviews = reviews.dropDuplicates(["review_seq"])
    per_case = distinct_reviews.groupBy("image").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct(F.when(F.col("reviewed_diagnosis") != "", F.col("reviewed_diagnosis"))).alias(
            "distinct_diagnoses"
        ),
        F.max_by("review_status", "review_seq").alias("latest_status"),
    )
    top_rows = per_case.orderBy(F.desc("reviews"), F.asc("image")).limit(top)
    ranked = top_rows.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("reviews"), F.asc("image"))))
    return ranked.select("rank", "image", "reviews", "distinct_diagnoses", "latest_status")


def daily_review_volume(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per UTC day and normalised status; rows without a time are left out."""
    return (
        reviews.filter(F.col("reviewed_at").isNotNull())
        .select(
            utc_day("reviewed_at").alias("review_day"),
            F.coalesce(F.lower(strip_unicode("review_status")), F.lit("unknown")).alias("status"),
            "review_seq",
        )
        .groupBy("review_day", "status")
        .agg(F.count_distinct("review_seq").alias("reviews"))
    )


def approx_reviewed_cases_daily(reviews: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reviewed cases per UTC day and overall.

    The whole-table row has a null day. Distinct ``review_seq`` are counted
    exactly, in an aggregation of their own: next to a distinct count, Spark
    would carry a sketch for every single review through the shuffle.
    """
    timed = reviews.filter(F.col("reviewed_at").isNotNull()).select(utc_day("reviewed_at").alias("review_day"), "image", "review_seq")
    estimates = timed.rollup("review_day").agg(F.approx_count_distinct("image", relative_sd).alias("cases_estimate"))
    daily = timed.select("review_day", "review_seq").distinct().groupBy("review_day").agg(F.count("review_seq").alias("reviews"))
    overall = timed.select("review_seq").distinct().agg(F.lit(None).cast("date").alias("review_day"), F.count("review_seq").alias("reviews"))
    exact = daily.unionByName(overall).withColumnRenamed("review_day", "_day")
    return estimates.join(exact, F.col("review_day").eqNullSafe(F.col("_day")), "left").select(
        "review_day", "cases_estimate", F.coalesce("reviews", F.lit(0)).alias("reviews")
    )


def review_turnaround(entries: DataFrame, reviews: DataFrame, salts: int = 16, many: int = 10_000) -> DataFrame:
    """Per UTC day: cases that entered the queue, and how long they waited for their first review.

    A case enters once, at its earliest known time; its first review is the
    earliest at or after that. One case may hold a large share of all reviews, so
    cases with over ``many`` are joined in ``salts`` parts; all others are one row each.
    """
    entered = entries.groupBy("image").agg(F.min("entered_at").alias("entered_at")).filter(F.col("entered_at").isNotNull())
    busy = reviews.groupBy("image").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > many).select("image", F.lit(salts).alias("_parts"))
    busy = checked_broadcast(busy)
    last = F.coalesce("_parts", F.lit(1)) - 1
    parts = entered.join(busy, "image", "left").select("image", "entered_at", F.explode(F.sequence(F.lit(0), last)).alias("_part"))
    dealt = F.pmod(F.xxhash64("reviewed_at"), last + 1).cast("int")
    times = reviews.join(busy, "image", "left").select("image", "reviewed_at", dealt.alias("_part"))
    found = parts.join(times, ["image", "_part"]).filter(F.col("reviewed_at") >= F.col("entered_at"))
    wait = F.unix_micros(F.min("reviewed_at")) - F.unix_micros("entered_at")
    waits = materialize(found.groupBy("image", "entered_at").agg(wait.alias("wait")).select(utc_day("entered_at").alias("entry_day"), "wait"))
    hours = F.col("wait") / F.lit(3_600_000_000.0)
    reviewed = waits.groupBy("entry_day").agg(
        F.count(F.lit(1)).alias("reviewed"), F.avg(hours).alias("mean_hours"), F.max(hours).alias("max_hours")
    )
    middle = _middle_waits(waits).groupBy("entry_day").agg(F.avg(hours).alias("median_hours"))
    days = entered.groupBy(utc_day("entered_at").alias("entry_day")).agg(F.count(F.lit(1)).alias("entered"))
    joined = days.join(reviewed, "entry_day", "left").join(middle, "entry_day", "left").fillna(0, ["reviewed"])
    return joined.withColumn("waiting", F.col("entered") - F.col("reviewed")).select(
        "entry_day", "entered", "reviewed", "waiting", "mean_hours", "median_hours", "max_hours"
    )


def _middle_waits(waits: DataFrame) -> DataFrame:
    """The middle one or two waits of each day.

    Waits are counted per minute first, so only those of the middle minutes are
    sorted and a day with most of all cases isn't sorted by one task.
    """
    minute = F.floor(F.col("wait") / F.lit(60_000_000)).alias("_minute")
    counts = waits.groupBy("entry_day", minute).agg(F.count(F.lit(1)).alias("_n"))
    day = Window.partitionBy("entry_day")
    total = F.sum("_n").over(day)
    ranked = counts.select(
        "entry_day",
        "_minute",
        (F.sum("_n").over(day.orderBy("_minute")) - F.col("_n")).alias("_before"),
        "_n",
        F.floor((total + 1) / 2).alias("_low"),
        (F.floor(total / 2) + 1).alias("_high"),
    )
    holding = ranked.filter((F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_n") >= F.col("_low")))
    near = waits.withColumn("_minute", minute).join(checked_broadcast(holding), ["entry_day", "_minute"])
    rank = F.row_number().over(Window.partitionBy("entry_day", "_minute").orderBy("wait")) + F.col("_before")
    return near.withColumn("_rank", rank).filter(F.col("_rank").between(F.col("_low"), F.col("_high")))
