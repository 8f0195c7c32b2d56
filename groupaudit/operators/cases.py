"""Assembling the cases table: decode labels, clean demographics, stack splits.

A case row carries its raw metadata, its decoded diagnosis and the cleaned
``sex_clean``, ``age``, ``age_group`` and their intersection ``age_x_sex``. All
steps are narrow except the single label join on ``(image, split)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupaudit.config import DIAGNOSIS_COLUMNS
from groupaudit.functions.cleaning import (
    bin_numeric,
    coerce_numeric,
    decode_onehot,
    intersect_groups,
    normalize_category,
)

CASE_COLUMNS = (
    "image",
    "age_approx",
    "sex",
    "split",
    "diagnosis",
    *DIAGNOSIS_COLUMNS,
    "sex_clean",
    "age",
    "age_group",
    "age_x_sex",
)


def clean_demographics(metadata: DataFrame) -> DataFrame:
    """Add ``sex_clean``, ``age``, ``age_group`` and ``age_x_sex``; raw columns are kept."""
    return (
        metadata.withColumn("sex_clean", normalize_category("sex"))
        .withColumn("age", coerce_numeric("age_approx"))
        .withColumn("age_group", bin_numeric("age"))
        .withColumn("age_x_sex", intersect_groups("age_group", "sex_clean"))
    )


def decode_labels(truth: DataFrame, label_columns: Sequence[str] = DIAGNOSIS_COLUMNS) -> DataFrame:
    """Collapse the one-hot label columns into one ``diagnosis`` string per row."""
    present = [c for c in label_columns if c in truth.columns]
    return truth.withColumn("diagnosis", decode_onehot(present))


def load_cases(metadata: DataFrame, truth: DataFrame, label_columns: Sequence[str] = DIAGNOSIS_COLUMNS) -> DataFrame:
    """One row per metadata row, joined to the distinct truth rows of the same image and split.

    Exact repeats of a truth row count once; a case without a truth row keeps
    null label columns and a null diagnosis. Metadata repeats are kept.
    """
    # Dealt by the join's keys first, so that one shuffle serves the de-duplication and the join.
    rows = truth.select("image", "split", *label_columns).repartition("image", "split").dropDuplicates()
    labels = decode_labels(rows, label_columns)
    joined = metadata.select("image", "split", "age_approx", "sex").join(labels, ["image", "split"], "left")
    return clean_demographics(joined).select(*CASE_COLUMNS)


def training_cases(cases: DataFrame, split_col: str = "split", split: str = "train") -> DataFrame:
    """Rows of one split, the training split by default."""
    return cases.filter(F.col(split_col) == split)
