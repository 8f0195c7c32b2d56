"""Confidence corrected by how often a model was right before, with isotonic regression.

The curve from confidence to the share of right predictions is the closest one, in
squares, that never falls. Pooling neighbours that fall gives it in any order, so
ranges of confidence are pooled where their rows are and only the few levels that
remain are pooled for the whole run.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.config import LOW_CONFIDENCE_ERROR

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ranges of confidence between 0 and 1 that are pooled on their own first.
RANGES = 1024

LEVELS = "training_run_id string, confidence double, n long, right long"


def pool_levels(levels: pa.Table) -> pa.Table:
    """Merge neighbouring levels until the share of right predictions rises from each to the next."""
    levels = levels.sort_by("confidence")
    kept: list[list] = []
    for confidence, n, right in zip(*(levels.column(name).to_pylist() for name in ("confidence", "n", "right"))):
        # Whole numbers are compared, so equal shares are found equal.
        while kept and kept[-1][2] * n >= right * kept[-1][1]:
            confidence, before_n, before_right = kept.pop()
            n, right = n + before_n, right + before_right
        kept.append([confidence, n, right])
    run = levels.column("training_run_id")[0].as_py()
    columns = [pa.array(column, kind) for column, kind in zip(zip(*kept), (pa.float64(), pa.int64(), pa.int64()))]
    return pa.table([pa.array([run] * len(kept), pa.string()), *columns], names=["training_run_id", "confidence", "n", "right"])


def calibration_curves(predictions: DataFrame) -> DataFrame:
    """Per run the steps of its curve: ``confidence`` from which on a step holds, its rows ``n`` and how many were ``right``."""
    right = F.count_if(F.col("predicted_diagnosis") == F.col("final_diagnosis"))
    counts = predictions.groupBy("training_run_id", "confidence").agg(F.count(F.lit(1)).alias("n"), right.alias("right"))
    pooled = counts.groupBy("training_run_id", F.floor(F.col("confidence") * RANGES)).applyInArrow(pool_levels, LEVELS)
    return pooled.groupBy("training_run_id").applyInArrow(pool_levels, LEVELS)


def calibrated_confidence(predictions: DataFrame, low_confidence: float = LOW_CONFIDENCE_ERROR) -> DataFrame:
    """Each run's predictions, but the first run's, with their confidence corrected by the run before.

    A confidence gets the value of the largest one of the earlier run that is not
    above it, or of the smallest. Repeated rows count once, and rows whose
    confidence is null or NaN not at all.
    """
    rows = predictions.dropDuplicates().filter("confidence is not null and not isnan(confidence)")
    # A few steps for each run, held in order in one row.
    step = F.struct("confidence", (F.col("right") / F.col("n")).alias("share"))
    curves = calibration_curves(rows).groupBy("training_run_id").agg(F.array_sort(F.collect_list(step)).alias("_steps"))
    following = F.lead("training_run_id").over(Window.orderBy("training_run_id"))
    curves = curves.withColumn("_next", following).filter("_next is not null").select(F.col("_next").alias("training_run_id"), "_steps")
    passed = F.size(F.filter("_steps", lambda s: s["confidence"] <= F.col("confidence")))
    calibrated = F.element_at("_steps", F.greatest(passed, F.lit(1)))["share"]
    wrong = F.col("predicted_diagnosis") != F.col("final_diagnosis")
    return rows.join(curves, "training_run_id").withColumn("calibrated_confidence", calibrated).select(
        "training_run_id", "image", "final_diagnosis", "predicted_diagnosis", "confidence", "calibrated_confidence",
        (wrong & (F.col("calibrated_confidence") < low_confidence)).alias("low_confidence_error"),
    )
