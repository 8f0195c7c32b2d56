"""One-row status of the review workflow.

Each figure is a global aggregate of a different table. Rather than joining
one-row tables, the figures are emitted as ``(metric, value)`` rows, unioned,
and pivoted once into a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupaudit.config import PENDING, REASON_MISSING, REASON_RARE, REASON_UNDERREPRESENTED

SUMMARY_COLUMNS = (
    "train_rows",
    "test_rows",
    "total_rows",
    "queue_rows",
    "pending_rows",
    "reviewed_cases",
    "rereview_rows",
    "missing_rows",
    "underrepresented_rows",
    "rare_rows",
)


def _metrics(df: DataFrame, **named) -> DataFrame:
    """Aggregate ``df`` once into long ``(metric, value)`` rows."""
    row = df.agg(*[expr.cast("long").alias(name) for name, expr in named.items()])
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in named])).alias("m")
    ).select("m.*")


def workflow_summary(cases: DataFrame, queue: DataFrame, with_status: DataFrame, reviews: DataFrame, rereview: DataFrame) -> DataFrame:
    """Split sizes, queue and review progress, re-review backlog and queue rows per reason."""
    parts = [
        _metrics(
            cases,
            train_rows=F.count_if(F.col("split") == "train"),
            test_rows=F.count_if(F.col("split") == "test"),
            total_rows=F.count(F.lit(1)),
        ),
        _metrics(
            queue,
            queue_rows=F.count(F.lit(1)),
            missing_rows=F.count_if(F.col("review_reason") == REASON_MISSING),
            underrepresented_rows=F.count_if(F.col("review_reason") == REASON_UNDERREPRESENTED),
            rare_rows=F.count_if(F.col("review_reason") == REASON_RARE),
        ),
        _metrics(with_status, pending_rows=F.count_if(F.col("review_status") == PENDING)),
        _metrics(reviews, reviewed_cases=F.count_distinct("image")),
        _metrics(rereview, rereview_rows=F.count(F.lit(1))),
    ]
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    wide = long.groupBy().pivot("metric", list(SUMMARY_COLUMNS)).agg(F.first("value"))
    return wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in SUMMARY_COLUMNS])
