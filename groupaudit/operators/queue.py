"""Review queue: which training cases should a human check first.

Count first, then work on the counts: training rows are aggregated once into a
cell table keyed by ``(age_x_sex, diagnosis)``; group sizes, the number of
groups and shares come from windows over that small table; the table is then
joined back onto the rows (broadcast after a size check). No window ever runs
over row-level data partitioned by a group, which with a few large groups would
put most of the data on a few tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.config import (
    MISSING,
    PENDING,
    RARE_COMBO_THRESHOLD,
    REASON_MISSING,
    REASON_RARE,
    REASON_UNDERREPRESENTED,
    REPRESENTATION_THRESHOLD,
)
from groupaudit.functions.joins import checked_broadcast
from groupaudit.operators.reviews import latest_reviews

QUEUE_COLUMNS = (
    "image",
    "diagnosis",
    "age",
    "age_group",
    "sex_clean",
    "age_x_sex",
    "age_x_sex_n",
    "age_x_sex_share",
    "age_x_sex_ratio_to_uniform",
    "diagnosis_age_x_sex_n",
    "review_reason",
    "priority_score",
)

def queue_order() -> tuple[Column, ...]:
    """Queue order: highest priority first; ties by id, then label and group."""
    return (
        F.desc_nulls_last("priority_score"),
        F.asc("image"),
        F.asc_nulls_last("diagnosis"),
        F.asc("age_x_sex"),
    )


def group_frequencies(train: DataFrame, group_col: str = "age_x_sex", label_col: str = "diagnosis") -> DataFrame:
    """Cell table ``(group, label)`` with group size, share, ratio to uniform and cell size.

    The ratio keeps the order of operations ``(n / N) / (1 / K)``; a null label
    counts towards its group but gets a null cell size.
    """
    cells = train.groupBy(group_col, label_col).agg(F.count(F.lit(1)).alias("_cell_n"))
    everything = Window.partitionBy()
    by_group = Window.partitionBy(group_col)
    return (
        cells.withColumn(f"{group_col}_n", F.sum("_cell_n").over(by_group))
        .withColumn("_rows", F.sum("_cell_n").over(everything))
        .withColumn("_first", F.row_number().over(by_group.orderBy(label_col)) == 1)
        .withColumn("_groups", F.count_if(F.col("_first") & F.col(group_col).isNotNull()).over(everything))
        .withColumn(f"{group_col}_share", F.col(f"{group_col}_n") / F.col("_rows"))
        .withColumn(
            f"{group_col}_ratio_to_uniform",
            F.col(f"{group_col}_share") / (F.lit(1.0) / F.col("_groups")),
        )
        .withColumn(f"{label_col}_{group_col}_n", F.when(F.col(label_col).isNotNull(), F.col("_cell_n")))
        .drop("_cell_n", "_rows", "_first", "_groups")
    )


def review_reason(
    representation_threshold: float = REPRESENTATION_THRESHOLD,
    rare_combo_threshold: int = RARE_COMBO_THRESHOLD,
) -> Column:
    """The first rule that holds: missing metadata, under-represented group, rare cell."""
    return (
        F.when((F.col("sex_clean") == MISSING) | (F.col("age_group") == MISSING), F.lit(REASON_MISSING))
        .when(F.col("age_x_sex_ratio_to_uniform") < representation_threshold, F.lit(REASON_UNDERREPRESENTED))
        .when(F.col("diagnosis_age_x_sex_n") < rare_combo_threshold, F.lit(REASON_RARE))
    )


def priority_score(rare_combo_threshold: int = RARE_COMBO_THRESHOLD) -> Column:
    """1/ratio + threshold / max(cell, 1) + 3 for missing metadata; null without a cell size."""
    ratio = F.col("age_x_sex_ratio_to_uniform")
    inverse_ratio = F.coalesce(F.try_divide(F.lit(1.0), F.when(ratio != 0, ratio)), F.lit(100.0))
    cell = F.col("diagnosis_age_x_sex_n")
    rare_term = F.when(cell.isNotNull(), F.lit(float(rare_combo_threshold)) / F.greatest(cell, F.lit(1)))
    bonus = F.when(F.col("review_reason") == REASON_MISSING, F.lit(3.0)).otherwise(F.lit(0.0))
    return inverse_ratio + rare_term + bonus


def flag_review_queue(
    cases: DataFrame,
    representation_threshold: float = REPRESENTATION_THRESHOLD,
    rare_combo_threshold: int = RARE_COMBO_THRESHOLD,
) -> DataFrame:
    """Queued training rows with reason and score, unordered."""
    train = cases.filter(F.col("split") == "train")
    cells = group_frequencies(train).withColumnRenamed("age_x_sex", "_g").withColumnRenamed("diagnosis", "_d")
    cells = checked_broadcast(cells)
    joined = train.join(cells, (train["age_x_sex"] == cells["_g"]) & train["diagnosis"].eqNullSafe(cells["_d"]), "left")
    flagged = joined.withColumn("review_reason", review_reason(representation_threshold, rare_combo_threshold))
    return (
        flagged.filter(F.col("review_reason").isNotNull())
        .withColumn("priority_score", priority_score(rare_combo_threshold))
        .select(*QUEUE_COLUMNS)
    )


def review_queue(
    cases: DataFrame,
    representation_threshold: float = REPRESENTATION_THRESHOLD,
    rare_combo_threshold: int = RARE_COMBO_THRESHOLD,
) -> DataFrame:
    """Training rows to review first, highest priority first."""
    return flag_review_queue(cases, representation_threshold, rare_combo_threshold).orderBy(*queue_order())


def review_queue_by_reason(
    cases: DataFrame,
    limit: int = 50,
    representation_threshold: float = REPRESENTATION_THRESHOLD,
    rare_combo_threshold: int = RARE_COMBO_THRESHOLD,
) -> DataFrame:
    """Notebook view: grouped by reason, smallest groups and rarest cells first, first ``limit`` rows."""
    order = (
        F.asc("review_reason"),
        F.asc("age_x_sex_ratio_to_uniform"),
        F.asc_nulls_last("diagnosis_age_x_sex_n"),
        F.asc("image"),
        F.asc_nulls_last("diagnosis"),
        F.asc("age_x_sex"),
    )
    queue = flag_review_queue(cases, representation_threshold, rare_combo_threshold)
    return with_position(queue.orderBy(*order).limit(limit), order).select(
        "position",
        "image",
        "diagnosis",
        "age_group",
        "sex_clean",
        "age_x_sex",
        "age_x_sex_n",
        "age_x_sex_ratio_to_uniform",
        "diagnosis_age_x_sex_n",
        "review_reason",
    )


def with_position(page: DataFrame, order: tuple[Column, ...]) -> DataFrame:
    """Number the rows of a bounded page 1, 2, ... in ``order``.

    Only used after a ``limit``: the page is small, so one task numbers it.
    """
    return page.withColumn("position", F.row_number().over(Window.orderBy(*order)))


STATUS_COLUMNS = (
    "image",
    "diagnosis",
    "age_group",
    "sex_clean",
    "age_x_sex",
    "age_x_sex_ratio_to_uniform",
    "diagnosis_age_x_sex_n",
    "review_reason",
    "priority_score",
    "review_status",
    "reviewed_diagnosis",
    "reviewed_age",
    "reviewed_sex",
    "reviewer_confidence",
    "reviewer_notes",
    "reviewed_at",
    "review_seq",
)


def attach_review_status(queue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left-join each queued row to its case's latest review; no review (or a null status) is 'pending'.

    Ids match exactly. Reviews never change who is queued or the scores.
    """
    latest = latest_reviews(reviews).withColumnRenamed("review_status", "_status")
    joined = queue.join(latest, "image", "left")
    return joined.withColumn("review_status", F.coalesce(F.col("_status"), F.lit(PENDING))).select(
        *STATUS_COLUMNS
    )


def review_queue_with_status(cases: DataFrame, reviews: DataFrame, **thresholds) -> DataFrame:
    return attach_review_status(flag_review_queue(cases, **thresholds), reviews).orderBy(*queue_order())


PAGE_COLUMNS = (
    "position",
    "image",
    "diagnosis",
    "age_group",
    "sex_clean",
    "age_x_sex",
    "review_reason",
    "priority_score",
    "review_status",
    "reviewed_diagnosis",
    "reviewer_notes",
)


def queue_page(queue_with_status: DataFrame, status: str = PENDING, limit: int = 100) -> DataFrame:
    """The first ``limit`` queue rows whose status equals ``status`` ('all' keeps every status)."""
    rows = queue_with_status if status == "all" else queue_with_status.filter(F.col("review_status") == status)
    return with_position(rows.orderBy(*queue_order()).limit(limit), queue_order()).select(*PAGE_COLUMNS)


def blinded_batch(queue_with_status: DataFrame, size: int = 5) -> DataFrame:
    """The next ``size`` pending cases with reason and group, the label and any review withheld."""
    return queue_page(queue_with_status, PENDING, size).select(
        "position", "image", "review_reason", "age_group", "sex_clean", "age_x_sex"
    )


def review_coverage_by_group(queue_with_status: DataFrame) -> DataFrame:
    """Per group: queued rows, pending rows, reviewed rows and the reviewed percentage."""
    return (
        queue_with_status.groupBy("age_x_sex")
        .agg(
            F.count(F.lit(1)).alias("queue_rows"),
            F.count_if(F.col("review_status") == PENDING).alias("pending_rows"),
        )
        .withColumn("reviewed_rows", F.col("queue_rows") - F.col("pending_rows"))
        .withColumn("reviewed_pct", F.lit(100.0) * F.col("reviewed_rows") / F.col("queue_rows"))
    )


DEFAULT_THRESHOLD_GRID = tuple(
    (rep, rare) for rep in (0.5, 0.6, 0.7, 0.8, 0.9, 1.0) for rare in (5, 10, 25, 50)
)


def queue_threshold_sensitivity(cases: DataFrame, grid=DEFAULT_THRESHOLD_GRID) -> DataFrame:
    """Queue rows per reason for each (representation, rare-cell) threshold pair of ``grid``.

    The rules only read cell-level values (group, label, group ratio, cell
    size), so they are evaluated on the cell table: each cell row is repeated
    once per threshold pair with ``explode`` and its row count summed per
    reason. The data is scanned and aggregated once for the whole grid.
    """
    train = cases.filter(F.col("split") == "train")
    cells = train.groupBy("age_x_sex", "age_group", "sex_clean", "diagnosis").agg(F.count(F.lit(1)).alias("_rows"))
    everything = Window.partitionBy()
    by_group = Window.partitionBy("age_x_sex")
    cells = (
        cells.withColumn("_group_n", F.sum("_rows").over(by_group))
        .withColumn("_total", F.sum("_rows").over(everything))
        .withColumn("_first", F.row_number().over(by_group.orderBy("diagnosis", "age_group", "sex_clean")) == 1)
        .withColumn("_groups", F.count_if(F.col("_first") & F.col("age_x_sex").isNotNull()).over(everything))
        .withColumn("age_x_sex_ratio_to_uniform", (F.col("_group_n") / F.col("_total")) / (F.lit(1.0) / F.col("_groups")))
        .withColumn("diagnosis_age_x_sex_n", F.when(F.col("diagnosis").isNotNull(), F.col("_rows")))
    )
    pairs = F.array(
        *[F.struct(F.lit(float(rep)).alias("representation_threshold"), F.lit(int(rare)).alias("rare_combo_threshold")) for rep, rare in grid]
    )
    expanded = cells.select("*", F.explode(pairs).alias("_t")).select("*", "_t.*")
    reason = (
        F.when((F.col("sex_clean") == MISSING) | (F.col("age_group") == MISSING), F.lit(REASON_MISSING))
        .when(F.col("age_x_sex_ratio_to_uniform") < F.col("representation_threshold"), F.lit(REASON_UNDERREPRESENTED))
        .when(F.col("diagnosis_age_x_sex_n") < F.col("rare_combo_threshold"), F.lit(REASON_RARE))
    )
    flagged = expanded.withColumn("review_reason", reason)
    return flagged.groupBy("representation_threshold", "rare_combo_threshold").agg(
        F.coalesce(F.sum(F.when(F.col("review_reason").isNotNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("queue_rows"),
        F.coalesce(F.sum(F.when(F.col("review_reason") == REASON_MISSING, F.col("_rows"))), F.lit(0)).cast("long").alias("missing_rows"),
        F.coalesce(F.sum(F.when(F.col("review_reason") == REASON_UNDERREPRESENTED, F.col("_rows"))), F.lit(0)).cast("long").alias(
            "underrepresented_rows"
        ),
        F.coalesce(F.sum(F.when(F.col("review_reason") == REASON_RARE, F.col("_rows"))), F.lit(0)).cast("long").alias("rare_rows"),
    )
