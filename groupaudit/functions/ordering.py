"""Numbering all rows of a large table in order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.functions.joins import materialize


def number_rows(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order``, which must leave no ties.

    Rows are dealt to ranges of the order and numbered within each; the ranges'
    sizes, one row each, give where its numbers start.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + within).drop("_range", "_start")
