"""How far group accuracies may be off by chance: bootstrap intervals from counts.

A resample draws as many rows as a run has, with replacement. How many of them
fall in each group, right or wrong, follows a multinomial distribution over the
counts of the run, so resamples are drawn from the count table. That gives the
same distribution as drawing rows, at a cost that does not grow with them.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupaudit.config import SEED
from groupaudit.operators.evaluate import GROUP_ATTRIBUTES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTERVAL_SCHEMA = (
    "training_run_id string, attribute string, group_value string, n long, accuracy double, accuracy_low double, accuracy_high double, "
    "gap_pp double, gap_low_pp double, gap_high_pp double, clearly_worse boolean"
)


def run_intervals(counts: pa.Table, attributes: Sequence[str], resamples: int, level: float, seed: int) -> pa.Table:
    """Intervals of all groups of one run from its counts of right and wrong rows per combination of groups."""
    counts = counts.sort_by([(name, "ascending") for name in (*attributes, "correct")])
    run = counts.column("training_run_id")[0].as_py()
    n, correct = counts.column("n").to_numpy(), counts.column("correct").to_numpy(zero_copy_only=False)
    chance = np.random.default_rng([seed, zlib.crc32((run or "").encode())])
    drawn = chance.multinomial(n.sum(), n / n.sum(), size=resamples)
    overall, drawn_overall = n[correct].sum() / n.sum(), drawn[:, correct].sum(axis=1) / n.sum()
    ends = [50 * (1 - level), 50 * (1 + level)]
    rows = []
    for attribute in attributes:
        values = np.array(counts.column(attribute).to_pylist(), dtype=object)
        for value in dict.fromkeys(values):
            held = values == value
            size, right = n[held].sum(), n[held & correct].sum()
            drawn_size = drawn[:, held].sum(axis=1)
            present = drawn_size > 0
            if not present.any():
                # A group of a few rows in millions may miss every resample.
                drawn_accuracy, drawn_gap = np.array([0.0, 1.0]), np.array([-100.0, 100.0])
            else:
                drawn_accuracy = drawn[:, held & correct].sum(axis=1)[present] / drawn_size[present]
                drawn_gap = 100 * (drawn_accuracy - drawn_overall[present])
            low, high = np.percentile(drawn_accuracy, ends)
            gap_low, gap_high = np.percentile(drawn_gap, ends)
            accuracy = right / size
            rows.append((run, attribute, value, size, accuracy, low, high, 100 * (accuracy - overall), gap_low, gap_high, bool(gap_high < 0)))
    names = [part.split()[0] for part in INTERVAL_SCHEMA.split(", ")]
    kinds = [pa.string()] * 3 + [pa.int64()] + [pa.float64()] * 6 + [pa.bool_()]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)


def group_accuracy_intervals(
    scored: DataFrame, attributes: Sequence[str] = GROUP_ATTRIBUTES, resamples: int = 1000, level: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Per run and group: accuracy and its gap to the whole run in points, each with a ``level`` interval.

    ``clearly_worse`` groups trail the run by more than chance explains. The same
    ``seed`` gives the same intervals however the rows are ordered or divided.
    """
    counts = scored.groupBy("training_run_id", *attributes, "correct").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("training_run_id").applyInArrow(lambda rows: run_intervals(rows, attributes, resamples, level, seed), INTERVAL_SCHEMA)
