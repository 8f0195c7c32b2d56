"""CSV and JSON exports on rows built here, with awkward text."""

from __future__ import annotations

import datetime as dt
import json

from groupaudit.sources.cases_csv import read_case_csv
from groupaudit.sources.exports import json_records, read_csv_by_header, write_csv, write_json_records
from groupaudit.sources.tables import REVIEW_SCHEMA

# Made-up reviewer notes that stress CSV quoting.
AWKWARD = [
    'says "atypical", then, maybe not',
    "line one\nline two\r\nline three",
    "  leading and trailing  ",
    "\ttabbed\t",
    "café — naïve \U0001F600",
    "x" * 5000,
    "",
    None,
    "back\\slash \\\" quote",
    "# not a comment",
]


def test_csv_round_trip_is_exact(spark, tmp_path):
    at = dt.datetime(2026, 5, 4, 3, 2, 1, 123456)
    rows = [(f"LX{i}", "confirm labels", "NV", "50-59", "male", "high", note, at, i) for i, note in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    out = str(tmp_path / "store")
    write_csv(df, out)
    write_csv(df, out, overwrite=True)
    back = {r.image: r for r in read_csv_by_header(spark, out, REVIEW_SCHEMA).collect()}
    assert len(back) == len(rows)
    for image, _, _, _, _, _, note, when, seq in rows:
        expected = None if note == "" else note
        assert back[image].reviewer_notes == expected, repr(note)
        assert back[image].reviewed_at == when and back[image].review_seq == seq


def test_json_records_keep_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", None, 2.5)], "position long, image string, notes string, score double")
    record = json.loads(json_records(df).first().record)
    assert record == {"position": 1, "image": "a", "notes": None, "score": 2.5}
    write_json_records(df, str(tmp_path / "out"))
    lines = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert lines == [record]


def test_case_csv_binds_by_header_and_maps_null_tokens(spark, tmp_path):
    opts = dict(header="true", quoteAll="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    spark.createDataFrame([("a", "train", " 45 ", "NA", "x"), ("b", "train", "n/a", "male\t", "y")],
                          "image string, split string, age_approx string, sex string, extra string").write.options(**opts).csv(
        str(tmp_path / "train"))
    spark.createDataFrame([("male", "c", "#N/A", "test")], "sex string, image string, age_approx string, split string").write.options(
        **opts).csv(str(tmp_path / "test"))
    got = {r.image: tuple(r) for r in read_case_csv(spark, [str(tmp_path / "train"), str(tmp_path / "test")]).collect()}
    assert got == {"a": ("a", "train", " 45 ", None), "b": ("b", "train", None, "male\t"), "c": ("c", "test", None, "male")}
