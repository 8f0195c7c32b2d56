"""What image features say about a set of images: a varied choice, and drift between splits."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.functions.joins import materialize
from groupaudit.operators.images import FEATURE_COUNT

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The farthest images that one pass over the candidates brings to the driver.
FARTHEST = 2_000
#: Equal steps between 0 and 1 in which feature values are counted.
DRIFT_STEPS = 4_096


def _features(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest(points: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the number of the nearest chosen one, the first of equals, and its distance."""
    best, distance = np.zeros(len(points), dtype=np.int64), np.full(len(points), np.inf)
    for number, centre in enumerate(chosen):
        away = np.sqrt(((points - centre) ** 2).sum(axis=1))
        closer = away < distance
        best[closer], distance[closer] = number, away[closer]
    return best, distance


def _with_nearest(candidates: DataFrame, chosen: list[tuple[str, np.ndarray]]) -> DataFrame:
    """``image, features, nearest, distance``, where ``nearest`` is the number of the nearest chosen image."""
    centres = np.array([features for _, features in chosen])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = _nearest(_features(batch.column("features")), centres)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best), pa.array(distance)], names=["image", "features", "nearest", "distance"])

    return candidates.select("image", "features").mapInArrow(run, "image string, features array<double>, nearest long, distance double")


def varied_batch(candidates: DataFrame, batch_size: int = 100) -> DataFrame:
    """``image, covered, radius`` of ``batch_size`` images that differ as much as possible, or of all if there are fewer.

    ``candidates`` has distinct images with their ``features``. The next image is
    always the one farthest from all chosen so far, the smaller name of equals, so no
    candidate ends up more than twice as far from the batch as the best choice allows.
    Each pass over the candidates brings the farthest ones to the driver. Choices go on
    among these as long as none that stayed behind can be farther, so a batch takes a few passes.
    ``covered`` counts the candidates nearest to an image, ``radius`` is the farthest of them.
    """
    candidates = materialize(candidates)
    first = candidates.orderBy("image").first()
    chosen = [(first.image, np.array(first.features))] if first else []
    while chosen and len(chosen) < batch_size:
        taken = [image for image, _ in chosen]
        # Chosen images are at distance 0 from themselves; equal ones still count as candidates.
        rest = _with_nearest(candidates, chosen).filter(~F.col("image").isin(taken))
        farthest = rest.orderBy(F.desc("distance"), "image").limit(FARTHEST).collect()
        if not farthest:
            break
        names, points = np.array([r.image for r in farthest], dtype=object), np.array([r.features for r in farthest])
        distance = np.array([r.distance for r in farthest])
        left_behind = distance[-1] if len(farthest) == FARTHEST else -1.0
        open_rows = np.ones(len(farthest), dtype=bool)
        while len(chosen) < batch_size and open_rows.any():
            most = distance[open_rows].max()
            if most <= left_behind and len(chosen) > len(taken) and most > 0:
                break
            at = min(np.flatnonzero(open_rows & (distance == most)), key=lambda i: names[i])
            chosen.append((names[at], points[at]))
            open_rows[at] = False
            distance = np.minimum(distance, _nearest(points, points[at : at + 1])[1])
    chosen.sort(key=lambda c: c[0])
    spark = candidates.sparkSession
    names = spark.createDataFrame([(number, image) for number, (image, _) in enumerate(chosen)], "nearest long, image string")
    if not chosen:
        return names.select("image", F.lit(0).cast("long").alias("covered"), F.lit(0.0).alias("radius"))
    groups = _with_nearest(candidates, chosen).groupBy("nearest").agg(F.count(F.lit(1)).alias("covered"), F.max("distance").alias("radius"))
    held = names.join(groups, "nearest", "left")
    return held.select("image", F.coalesce("covered", F.lit(0).cast("long")).alias("covered"), F.coalesce("radius", F.lit(0.0)).alias("radius"))


def feature_drift(features: DataFrame, first: str = "train", second: str = "test", steps: int = DRIFT_STEPS) -> DataFrame:
    """How far each image feature has moved from one split to another.

    ``features`` has ``split`` and an array of ``features`` between 0 and 1 for
    each image. ``distance`` is the area between the two cumulative distributions.
    It is computed from counts in ``steps`` equal steps, which adds up over any
    division of the images and is off by at most one step. One row per feature
    always; ``distance`` and ``mean_change`` are null if a split has no images.
    """
    values = features.filter(F.col("split").isin(first, second)).select("split", F.posexplode("features").alias("at", "value"))
    step = F.least(F.greatest(F.floor(F.col("value") * steps), F.lit(0)), F.lit(steps - 1))
    of = {name: F.col("split") == split for name, split in (("a", first), ("b", second))}
    counts = values.groupBy("at", step.alias("step")).agg(
        *[F.count_if(side).alias(f"n_{name}") for name, side in of.items()],
        *[F.sum(F.when(side, F.col("value"))).alias(f"sum_{name}") for name, side in of.items()],
    )
    each, so_far = Window.partitionBy("at"), Window.partitionBy("at").orderBy("step")
    share = lambda name: F.sum(f"n_{name}").over(so_far) / F.nullif(F.sum(f"n_{name}").over(each), F.lit(0))
    # Between two steps with images both distributions stay level.
    width = (F.coalesce(F.lead("step").over(so_far), F.col("step")) - F.col("step")) / steps
    areas = counts.withColumn("area", F.abs(share("a") - share("b")) * width)
    measured = areas.groupBy("at").agg(
        F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"), F.sum("area").alias("area"),
        (F.sum("sum_b") / F.nullif(F.sum("n_b"), F.lit(0)) - F.sum("sum_a") / F.nullif(F.sum("n_a"), F.lit(0))).alias("mean_change"),
    )
    every = features.sparkSession.range(FEATURE_COUNT).select(F.col("id").cast("int").alias("at"))
    none = F.lit(0).cast("long")
    return every.join(measured, "at", "left").select(
        F.concat(F.lit("image_feature_"), F.col("at")).alias("feature"),
        F.coalesce("n_a", none).alias(f"{first}_images"),
        F.coalesce("n_b", none).alias(f"{second}_images"),
        F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.col("area")).alias("distance"),
        "mean_change",
    )
