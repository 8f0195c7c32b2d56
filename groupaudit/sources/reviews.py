"""Reading the review store, which may not exist yet or may lack columns."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from groupaudit.operators.reviews import conform_reviews
from groupaudit.sources.tables import REVIEW_SCHEMA


def read_review_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The store conformed to the review columns, or an empty table of that schema if absent.

    Absent columns become typed nulls, extra columns are dropped, values are
    unchanged.
    """
    try:
        raw = spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], REVIEW_SCHEMA)
        raise
    return conform_reviews(raw)
