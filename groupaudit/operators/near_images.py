"""Pairs of nearly equal images between two sets, such as the splits of an archive.

The difference of two thumbnails is the mean absolute difference of their
values. Any weighted mean of an image's values with weights between -1 and 1
moves by at most that much, so a few such means (brightness, and contrasts
between parts of the picture and between colours) tell most pairs apart without
their pixels, and lose none. The first of them place each image of one set in a
cell of a grid; images of the other set visit every cell they can have a partner
in. Pairs that meet are compared by the remaining means, and those left by their
pixels. Where very many images look alike, the pairs of a cell are as many as the
result has, and adaptive execution splits the cell.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupaudit.config import THUMBNAIL_SIDE
from groupaudit.functions.imaging import resize_rgb
from groupaudit.operators.images import decode_rgb, few_at_once, spread_for_decoding

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How often a contrast changes its sign across and down, in the order of use.
WAVES = ((0, 0), (1, 0), (0, 1), (1, 1), (2, 0))
#: Signs of red, green and blue. Photos of one kind differ most in their overall colour, so these means come first.
COLOURS = ((1, 1, 1), (1, 1, -1), (1, -1, 1), (-1, 1, 1))
#: Means that make up the grid's cells: those of the whole picture.
CELL_MEANS = len(COLOURS)


def contrast_weights(side: int) -> np.ndarray:
    """``(side * side * 3, n)`` weights of -1 to 1, one column for each mean."""

    def signs(changes: int) -> np.ndarray:
        return np.where(np.cos((np.arange(side) + 0.5) * changes * np.pi / side) >= 0, 1.0, -1.0)

    return np.stack([np.outer(np.outer(signs(down), signs(across)), colour).ravel() for across, down in WAVES for colour in COLOURS], axis=1)


def thumbnail_means(files: DataFrame, side: int = THUMBNAIL_SIDE) -> DataFrame:
    """``path, length, decode_status, pixels, means`` of each file; ``pixels`` is the RGB thumbnail as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = contrast_weights(side)
        for batch in few_at_once(batches):
            states, pixels, means = [], [], []
            for content in batch.column("content").to_pylist():
                rgb = decode_rgb(content) if content else None
                states.append("empty" if not content else "undecodable" if rgb is None else "ok")
                small = None if rgb is None else resize_rgb(rgb, side).astype(np.uint8).ravel()
                pixels.append(None if small is None else small.tobytes())
                means.append(None if small is None else small @ weights / (255 * len(small)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("length"), pa.array(states, pa.string()), pa.array(pixels, pa.binary()), pa.array(means, pa.list_(pa.float64()))],
                names=["path", "length", "decode_status", "pixels", "means"],
            )

    schema = "path string, length long, decode_status string, pixels binary, means array<double>"
    return spread_for_decoding(files.select("path", "length", "content")).mapInArrow(run, schema)


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(side).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1) for side in ("pixels_a", "pixels_b"))
        apart = np.maximum(a, b) - np.minimum(a, b)
        yield pa.RecordBatch.from_arrays([batch.column("path_a"), batch.column("path_b"), pa.array(apart.mean(axis=1) / 255)], names=["path_a", "path_b", "difference"])


def near_copies(first: DataFrame, second: DataFrame, max_difference: float = 0.02) -> DataFrame:
    """``path_a, path_b, difference``: all pairs of an image of each side that differ by at most ``max_difference``.

    Both sides have ``path``, ``pixels`` and ``means`` as ``thumbnail_means`` gives
    them; images without pixels take no part.
    """
    # Means are exact but for rounding; cells are wide enough that an image visits one or two along each mean.
    reach, width = max_difference + 1e-9, max(3 * max_difference, 1e-3)
    cells = [f"cell_{i}" for i in range(CELL_MEANS)]
    placed = first.filter("pixels is not null").select(
        F.col("path").alias("path_a"), F.col("pixels").alias("pixels_a"), F.col("means").alias("means_a"),
        *[F.floor(F.col("means")[i] / width).alias(cell) for i, cell in enumerate(cells)],
    )
    visiting = second.filter("pixels is not null").select(F.col("path").alias("path_b"), F.col("pixels").alias("pixels_b"), F.col("means").alias("means_b"))
    for i, cell in enumerate(cells):
        mean = F.col("means_b")[i]
        visiting = visiting.withColumn(cell, F.explode(F.sequence(F.floor((mean - reach) / width), F.floor((mean + reach) / width))))
    met = placed.join(visiting, cells)
    for i in range(len(WAVES) * len(COLOURS)):
        met = met.filter(F.abs(F.col("means_a")[i] - F.col("means_b")[i]) <= reach)
    pairs = met.select("path_a", "path_b", "pixels_a", "pixels_b").mapInArrow(_differences, "path_a string, path_b string, difference double")
    return pairs.filter(F.col("difference") <= max_difference)
