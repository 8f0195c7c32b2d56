"""Sinks: JSON records and header CSV that reads back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps travel as ISO-8601 text in UTC with microseconds.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, keys in column order, null values kept as JSON null."""
    options = {"ignoreNullFields": "false", "timestampFormat": ISO_TIMESTAMP, "timeZone": "UTC"}
    return df.select(F.to_json(F.struct(*df.columns), options).alias("record"))


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as a JSON lines folder."""
    json_records(df).write.mode("errorifexists").text(path)


# RFC 4180 style: every field quoted, quotes doubled, white space and line
# breaks kept; an empty string is written as an empty field, so it reads back
# as null, as in a typical CSV round trip.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "timestampFormat": ISO_TIMESTAMP,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "inferSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a header CSV folder.

    An existing folder is refused unless ``overwrite`` is set; callers set it
    only for a target folder they own.
    """
    df.write.mode("overwrite" if overwrite else "errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one header CSV folder, binding columns by header name, not position.

    Every field is read as text; declared columns are then cast to their type
    and absent ones added as typed nulls. Extra columns are dropped.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    cols = []
    for field in schema.fields:
        if field.name not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            cols.append(F.to_timestamp(F.col(field.name), ISO_TIMESTAMP).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.col(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
