"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its declared schema, so extra columns are never read
(column pruning reaches the Parquet scan) and a type change upstream fails
loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from groupaudit.config import DIAGNOSIS_COLUMNS

S, D, L, TS, B = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "binary": T.BinaryType(),
}


def simple_schema(ddl: str) -> T.StructType:
    """A nullable schema from ``"name type, name type"`` with simple types; needs no session."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.split()
        fields.append((name, _SIMPLE_TYPES[dtype.lower()]))
    return _schema(*fields)


SCHEMAS: dict[str, T.StructType] = {
    "lesion_metadata": _schema(("image", S), ("split", S), ("age_approx", S), ("sex", S)),
    "lesion_truth": _schema(("image", S), ("split", S), *[(c, D) for c in DIAGNOSIS_COLUMNS]),
    "image_files": _schema(("path", S), ("modificationTime", TS), ("length", L), ("content", B)),
    "photo_files": _schema(("path", S), ("modificationTime", TS), ("length", L), ("content", B)),
    "label_reviews": _schema(
        ("review_seq", L),
        ("image", S),
        ("review_status", S),
        ("reviewed_diagnosis", S),
        ("reviewed_age", S),
        ("reviewed_sex", S),
        ("reviewer_confidence", S),
        ("reviewer_notes", S),
        ("reviewed_at", TS),
    ),
    "review_posts": _schema(("post_id", L), ("received_at", TS), ("body", S)),
    "review_submissions": _schema(
        ("submission_id", L),
        ("submitted_at", TS),
        ("form", S),
        ("image", S),
        ("action", S),
        ("selected_diagnosis", S),
        ("confidence", S),
        ("notes", S),
        ("explanation", S),
    ),
    "model_predictions": _schema(
        ("training_run_id", S),
        ("image", S),
        ("final_diagnosis", S),
        ("predicted_diagnosis", S),
        ("confidence", D),
        ("scored_at", TS),
    ),
    "queue_entries": _schema(("entry_id", L), ("image", S), ("entered_at", TS)),
}

REVIEW_SCHEMA = _schema(
    ("image", S),
    ("review_status", S),
    ("reviewed_diagnosis", S),
    ("reviewed_age", S),
    ("reviewed_sex", S),
    ("reviewer_confidence", S),
    ("reviewer_notes", S),
    ("reviewed_at", TS),
    ("review_seq", L),
)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return it read back with its own schema.

    The declared schema keeps empty tables readable and partition values of
    their type, for example ids that look like numbers.
    """
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows under ``path``; none if nothing has been written there yet. Any other failure to read is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written to ``path``; only that folder is listed."""
    try:
        spark.read.schema(simple_schema("any string")).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def append_file(small: DataFrame, path: str) -> None:
    """Append a few rows as one file, which readers see whole or not at all."""
    small.coalesce(1).write.mode("append").parquet(path)


def append_new(rows: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows whose ``key`` is not under ``path`` yet, so that a repeated run adds nothing."""
    stored = read_if_written(rows.sparkSession, path, rows.schema).select(*key)
    rows.join(stored, key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, also: str = "") -> DataFrame:
    """Read one input table with its declared schema; other columns are dropped unless ``also`` declares them."""
    schema = T.StructType([*SCHEMAS[name], *(simple_schema(also) if also else ())])
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))
