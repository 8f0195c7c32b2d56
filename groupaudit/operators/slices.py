"""Weak slices: the broadest combinations of attributes that a model serves badly.

Rows are counted once per combination of all attributes. Every slice, from one
fixed attribute to all of them, is a sum over that small table. A weak slice is
reported unless it lies within another weak one, so each finding is stated as
broadly as it holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.config import GROUP_SEPARATOR, MISSING
from groupaudit.functions.cleaning import normalize_category
from groupaudit.operators.cases import clean_demographics
from groupaudit.operators.evaluate import is_weak

SLICE_ATTRIBUTES = ("age_group", "sex_clean", "anatom_site", "final_diagnosis")


def case_attributes(metadata: DataFrame, split: str = "train") -> DataFrame:
    """``image, age_group, sex_clean, anatom_site`` of the split; of several rows the one with the smallest ``age_x_sex``, then site."""
    rows = clean_demographics(metadata.filter(F.col("split") == split)).withColumn("anatom_site", normalize_category("anatom_site"))
    smallest = F.min(F.struct("age_x_sex", "anatom_site", "age_group", "sex_clean")).alias("_row")
    return rows.groupBy("image").agg(smallest).select("image", "_row.age_group", "_row.sex_clean", "_row.anatom_site")


def predictions_with_attributes(predictions: DataFrame, metadata: DataFrame) -> DataFrame:
    """Distinct prediction rows with ``correct`` and the case's attributes, 'missing' for unknown cases."""
    joined = predictions.dropDuplicates().join(case_attributes(metadata), "image", "left")
    known = [F.coalesce(name, F.lit(MISSING)).alias(name) for name in ("age_group", "sex_clean", "anatom_site")]
    return joined.select("training_run_id", "final_diagnosis", "confidence", (F.col("predicted_diagnosis") == F.col("final_diagnosis")).alias("correct"), *known)


def slice_metrics(scored: DataFrame, attributes: Sequence[str] = SLICE_ATTRIBUTES) -> DataFrame:
    """Size, accuracy and mean confidence of every slice with rows, and the run's accuracy.

    ``fixed`` has one bit for each attribute that the slice fixes; the others are null.
    """
    counts = {
        "n": F.count(F.lit(1)),
        "_correct": F.count_if("correct"),
        "_confidence": F.sum("confidence"),
        "_rated": F.count("confidence"),
    }
    cells = scored.groupBy("training_run_id", *attributes).agg(*[count.alias(name) for name, count in counts.items()])
    run = Window.partitionBy("training_run_id")
    cells = cells.withColumn("global_accuracy", F.sum("_correct").over(run) / F.sum("n").over(run))

    def narrowed(fixed: Sequence[str]) -> Column:
        mask = sum(1 << i for i, name in enumerate(attributes) if name in fixed)
        values = [(F.col(name) if name in fixed else F.lit(None).cast("string")).alias(name) for name in attributes]
        return F.struct(F.lit(mask).alias("fixed"), *values)

    slices = [narrowed(fixed) for size in range(1, len(attributes) + 1) for fixed in combinations(attributes, size)]
    each = cells.select("training_run_id", "global_accuracy", *counts, F.explode(F.array(*slices)).alias("_slice"))
    sums = each.groupBy("training_run_id", "global_accuracy", "_slice").agg(*[F.sum(name).alias(name) for name in counts])
    return sums.select(
        "training_run_id", "_slice.*", "n", (F.col("_correct") / F.col("n")).alias("accuracy"),
        F.when(F.col("_rated") > 0, F.col("_confidence") / F.col("_rated")).alias("mean_confidence"), "global_accuracy",
    )


def weak_slices(scored: DataFrame, attributes: Sequence[str] = SLICE_ATTRIBUTES, **thresholds) -> DataFrame:
    """Per run, the weak slices that lie within no other weak slice.

    ``thresholds`` are those of ``is_weak``. Slices with the same rows but
    different attributes are all listed.
    """
    measures = [F.col(c) for c in ("n", "accuracy", "mean_confidence", "global_accuracy")]
    # Read for itself and as the broader slices of others; a few rows for each run.
    weak = slice_metrics(scored, attributes).filter(is_weak(*measures, **thresholds))
    broader = weak.select(F.col("training_run_id").alias("_run"), F.col("fixed").alias("_fixed"), *[F.col(name).alias(f"_{name}") for name in attributes])
    within = (F.col("training_run_id") == F.col("_run")) & (F.col("fixed") != F.col("_fixed"))
    for name in attributes:
        within &= F.col(f"_{name}").isNull() | (F.col(name) == F.col(f"_{name}"))
    within &= F.col("fixed").bitwiseAND(F.col("_fixed")) == F.col("_fixed")
    return weak.join(broader, within, "left_anti").select("training_run_id", *attributes, "n", "accuracy", "mean_confidence")
