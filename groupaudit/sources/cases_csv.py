"""Reading case metadata from header CSV exports.

Exports come one folder per file set (for example one per split), each with
its own column order and possibly extra or missing columns. Every folder is
read on its own, by header name, and the folders are stacked by column name,
so a different column order between exports cannot shift values into the
wrong column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupaudit.config import CSV_NULL_TOKENS
from groupaudit.sources.exports import CSV_READ_OPTIONS

CASE_CSV_COLUMNS = ("image", "split", "age_approx", "sex")


def null_tokens(c: str, tokens: Sequence[str] = CSV_NULL_TOKENS):
    """Null when the field equals a missing-value token exactly (no trimming), else the field."""
    return F.when(~F.col(c).isin(*tokens), F.col(c))


def read_case_csv(
    spark: SparkSession,
    folders: Sequence[str],
    columns: Sequence[str] = CASE_CSV_COLUMNS,
    tokens: Sequence[str] = CSV_NULL_TOKENS,
) -> DataFrame:
    """Stack header CSV folders by column name; keep ``columns`` as text with missing tokens as null.

    Quoted fields keep tabs, spaces and line breaks. A column absent from a
    folder is added as null; other columns are dropped.
    """
    parts = []
    for folder in folders:
        raw = spark.read.options(**CSV_READ_OPTIONS).csv(folder)
        parts.append(
            raw.select(
                *[
                    null_tokens(c, tokens).alias(c) if c in raw.columns else F.lit(None).cast(T.StringType()).alias(c)
                    for c in columns
                ]
            )
        )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked
