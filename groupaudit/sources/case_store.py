"""One written cases table that all jobs can read, refreshed split by split.

Every refresh writes the splits whose inputs changed to a new folder and then
appends one row to ``<table>/versions`` that says where each split lies. A reader
takes the newest such row, so it sees the old table or the new one. Splits whose
inputs are unchanged stay as written. One job at a time may refresh a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupaudit.config import DIAGNOSIS_COLUMNS
from groupaudit.operators.cases import CASE_COLUMNS, load_cases
from groupaudit.sources.tables import append_file, read_if_written

_NUMBERS = (*DIAGNOSIS_COLUMNS, "age")
CASE_SCHEMA = T.StructType([T.StructField(c, T.DoubleType() if c in _NUMBERS else T.StringType()) for c in CASE_COLUMNS])
_SPLIT = T.StructType([T.StructField(c, T.StringType()) for c in ("split", "folder", "inputs")])
_VERSIONS = T.StructType([T.StructField("version", T.LongType()), T.StructField("splits", T.ArrayType(_SPLIT))])


def _newest(spark: SparkSession, table_dir: str) -> Row | None:
    return read_if_written(spark, f"{table_dir}/versions", _VERSIONS).orderBy(F.desc("version")).first()


def _input_digests(metadata: DataFrame, truth: DataFrame) -> dict[str, str]:
    """Per split, the number of its input rows and the sum of their hashes: equal when the rows are."""

    def hashes(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return table.select("split", F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(20,0)").alias("h"))

    rows = hashes(metadata, ("image", "age_approx", "sex")).unionByName(hashes(truth, ("image", *DIAGNOSIS_COLUMNS)))
    per_split = rows.groupBy("split").agg(F.concat_ws(" ", F.count("h"), F.sum("h")).alias("digest"))
    return {r.split: r.digest for r in per_split.collect()}


def refresh_cases(metadata: DataFrame, truth: DataFrame, table_dir: str) -> DataFrame:
    """Bring the cases table in ``table_dir`` up to date with its inputs and return it; the first call makes it."""
    spark = metadata.sparkSession
    newest = _newest(spark, table_dir)
    written = {s.split: s for s in newest.splits} if newest else {}
    digests = _input_digests(metadata, truth)
    changed = [s for s, digest in digests.items() if s not in written or written[s].inputs != digest]
    if newest is None or changed or set(written) - set(digests):
        folder = f"{table_dir}/data/{uuid.uuid4().hex}"
        now = F.col("split").isin(changed)
        load_cases(metadata.filter(now), truth.filter(now)).write.partitionBy("split").parquet(folder)
        splits = [(s, folder if s in changed else written[s].folder, digest) for s, digest in digests.items()]
        version = newest.version + 1 if newest else 1
        append_file(spark.createDataFrame([(version, splits)], _VERSIONS), f"{table_dir}/versions")
    return read_cases(spark, table_dir)


def read_cases(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of the cases table in ``table_dir``; empty if it has no rows."""
    newest = _newest(spark, table_dir)
    if newest is None:
        raise FileNotFoundError(f"no cases table has been written to {table_dir}")
    cases = spark.createDataFrame([], CASE_SCHEMA)
    for folder in sorted({s.folder for s in newest.splits}):
        part = spark.read.schema(CASE_SCHEMA).parquet(folder)
        cases = cases.unionByName(part.filter(F.col("split").isin([s.split for s in newest.splits if s.folder == folder])))
    return cases
