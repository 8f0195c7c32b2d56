"""Exact, seeded, partition-independent selection of the first k rows per group.

Rows are ordered by a seeded 64-bit hash of their id, so the choice is
repeatable for a seed and does not depend on partitioning. Picking the k
smallest per group with a window partitioned by the group would put a large
group (one label may hold half of all rows) on a single task. Instead:

1. Count rows per ``(group, hash bucket)``, where the bucket is the top bits of
   the hash. This is a small table (groups x buckets).
2. A running sum over that table tells, per group, which buckets lie wholly
   inside the quota, which wholly outside, and the one boundary bucket.
3. Only rows of the boundary bucket are ranked, in a window partitioned by
   ``(group, bucket)``; each holds about ``n_group / 2**bits`` rows.

The result is exact: every group gets exactly ``min(quota, n_group)`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(id_col: str | Column, seed: int) -> Column:
    """A 64-bit hash of the id under ``seed``; equal ids always hash equal."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.xxhash64(F.lit(seed), c)


def flag_smallest(
    df: DataFrame,
    group_cols: Sequence[str],
    quotas: DataFrame,
    order_col: str,
    tie_col: str,
    flag: str = "selected",
    bucket_bits: int = 12,
) -> DataFrame:
    """Add boolean ``flag``: true for the ``quota`` rows with the smallest ``(order_col, tie_col)`` per group.

    ``quotas`` has the group columns and a ``quota`` column; a group without a
    quota row selects nothing. The bucket decision table has at most one row
    per (quota row, bucket), i.e. ``len(quotas) * 2**bucket_bits`` rows, a bound
    fixed by the parameters and not by the data, so it is broadcast. Callers
    keep ``quotas`` to a vocabulary (labels) or a single row.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_bucket", F.shiftright(F.col(order_col), 64 - bucket_bits))
    buckets = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    running = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = buckets.withColumn("_through", F.sum("_bn").over(running)).withColumn("_before", F.col("_through") - F.col("_bn"))
    if group_cols:
        cum = cum.join(quotas.select(*group_cols, "quota"), group_cols, "inner")
    else:
        cum = _with_scalar_quota(cum, quotas)
    decision = cum.select(
        *group_cols,
        "_bucket",
        F.when(F.col("_through") <= F.col("quota"), F.lit("all"))
        .when(F.col("_before") >= F.col("quota"), F.lit("none"))
        .otherwise(F.lit("part"))
        .alias("_kind"),
        (F.col("quota") - F.col("_before")).alias("_need"),
    ).filter(F.col("_kind") != "none")
    joined = keyed.join(F.broadcast(decision), [*group_cols, "_bucket"], "left")
    settled = joined.filter(F.col("_kind").isNull() | (F.col("_kind") == "all")).withColumn(flag, F.col("_kind").isNotNull())
    boundary = joined.filter(F.col("_kind") == "part")
    ranked = boundary.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(order_col, tie_col))
    ).withColumn(flag, F.col("_rank") <= F.col("_need"))
    return settled.drop("_kind", "_need", "_bucket").unionByName(ranked.drop("_kind", "_need", "_bucket", "_rank"))


def _with_scalar_quota(cum: DataFrame, quotas: DataFrame) -> DataFrame:
    """Attach a single global quota (a one-row table) as a scalar subquery."""
    return cum.withColumn("quota", quotas.select(F.first("quota")).scalar())


def largest_remainder_quotas(
    counts: DataFrame,
    label_col: str,
    total: Column,
    min_rows_for_quota: int = 2,
) -> DataFrame:
    """Split ``total`` rows over labels in proportion to ``n``, by largest remainders.

    Each label gets ``floor(total * n / R)``, then one more for the labels with
    the largest remainders (ties by label name) until ``total`` is reached.
    Labels with fewer than ``min_rows_for_quota`` rows get nothing. Integer
    arithmetic is exact (38-digit decimals).
    """
    everything = Window.partitionBy()
    d = "decimal(38,0)"
    scaled = counts.withColumn("_R", F.sum("n").over(everything)).withColumn("_V", total.cast("long"))
    eligible = F.col("n") >= min_rows_for_quota
    product = F.col("_V").cast(d) * F.col("n").cast(d)
    scaled = scaled.withColumn(
        "_base", F.when(eligible, F.floor(product / F.col("_R").cast(d))).otherwise(F.lit(0)).cast("long")
    ).withColumn("_rem", F.when(eligible, F.pmod(product, F.col("_R").cast(d))))
    scaled = scaled.withColumn("_left", F.col("_V") - F.sum("_base").over(everything)).withColumn(
        "_order",
        F.row_number().over(everything.orderBy(F.desc_nulls_last("_rem"), F.asc(label_col))),
    )
    bonus = F.when(eligible & (F.col("_order") <= F.col("_left")), F.lit(1)).otherwise(F.lit(0))
    return scaled.select(label_col, "n", (F.col("_base") + bonus).cast("long").alias("quota"))
