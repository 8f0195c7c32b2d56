"""Weights that give a training frame the group mix of the population a model will serve.

The weight of a case is a product of one factor for each attribute. The factors
are found on the table of attribute combinations by iterative proportional fitting:
scale every value of one attribute to its target, then of the next, until all
targets hold. That table has a row for each combination that occurs, not for each case.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Rounds after which the targets count as out of reach; those within reach are met exponentially fast.
MOST_ROUNDS = 20_000


def fit_shares(counts: np.ndarray, codes: Sequence[np.ndarray], targets: Sequence[np.ndarray], tolerance: float) -> np.ndarray | None:
    """A weight for each combination, with mean 1 over all cases, or None if no weights reach the targets.

    ``counts`` are the cases of each combination, ``codes`` the number of its value
    of each attribute, ``targets`` the share wanted for each value.
    """
    weights = np.ones(len(counts))
    for _ in range(MOST_ROUNDS):
        for code, target in zip(codes, targets):
            held = np.bincount(code, weights=weights * counts, minlength=len(target))
            weights *= (target / held)[code]
        if not (np.isfinite(weights).all() and (weights > 0).all()):
            return None
        total = (weights * counts).sum()
        off = max(np.abs(np.bincount(code, weights=weights * counts, minlength=len(target)) / total - target).max() for code, target in zip(codes, targets))
        if off <= tolerance / 1000:
            return weights * counts.sum() / total
    return None


def _sums(pairs: Iterable[tuple[str, int]]) -> dict[str, int]:
    total: Counter = Counter()
    for value, n in pairs:
        total[value] += n
    return total


def target_share_weights(frame: DataFrame, population: DataFrame, attributes: Sequence[str] = ("sex_clean", "age_group"), tolerance: float = 1e-6) -> DataFrame:
    """``image``, the attributes and ``target_weight`` of each row of ``frame``.

    Weighted shares of every value of every attribute equal those in
    ``population``, taken over the values that the frame has. Rows with a value that
    the population lacks weigh 0, the others 1 on average. If no positive weights
    reach the targets, all weights are null and a warning says so.
    """
    wanted, cells = ([(tuple(r[:-1]), r[-1]) for r in rows.groupBy(*attributes).count().collect() if None not in r] for rows in (population, frame))
    shares = [_sums((cell[i], n) for cell, n in wanted) for i in range(len(attributes))]
    cells = sorted((cell, n) for cell, n in cells if all(value in share for value, share in zip(cell, shares)))
    codes, targets = [], []
    for i, share in enumerate(shares if cells else ()):
        values, code = np.unique([cell[i] for cell, _ in cells], return_inverse=True)
        target = np.array([share[value] for value in values.tolist()], dtype=np.float64)
        codes.append(code)
        targets.append(target / target.sum())
    weights = fit_shares(np.array([n for _, n in cells], dtype=np.float64), codes, targets, tolerance) if cells else ()
    if weights is None:
        log.warning("no weights give the %d rows the target shares of %s", sum(n for _, n in cells), " and ".join(attributes))
        return frame.select("image", *attributes, F.lit(None).cast("double").alias("target_weight"))
    rows = [(*cell, float(weight)) for (cell, _), weight in zip(cells, weights)]
    kinds = ", ".join(f"{name} {frame.schema[name].dataType.simpleString()}" for name in attributes)
    # One row for each combination that occurs.
    fitted = F.broadcast(frame.sparkSession.createDataFrame(rows, f"{kinds}, _weight double"))
    return frame.join(fitted, list(attributes), "left").select("image", *attributes, F.coalesce("_weight", F.lit(0.0)).alias("target_weight"))
