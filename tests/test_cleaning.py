"""Cleaning rules on rows built here, including odd ones."""

from __future__ import annotations

from pyspark.sql import types as T

from groupaudit.operators.cases import clean_demographics, decode_labels, load_cases
from groupaudit.sources.tables import SCHEMAS

META = SCHEMAS["lesion_metadata"]


def meta_rows(spark, rows):
    return spark.createDataFrame(rows, META)


def test_age_bins_and_parsing(spark):
    ages = ["0", "19.9", "20", "79.9", "80", "119.9", "120", "-1", "abc", "nan", "NaN", None, " 45 ", "45\t",
            "45y", "1e3", "45.", ".5", "+30", " 50 ", ""]
    df = meta_rows(spark, [(f"LX{i}", "train", a, "male") for i, a in enumerate(ages)])
    got = {r.age_approx: (r.age, r.age_group) for r in clean_demographics(df).collect()}
    assert got["0"] == (0.0, "<20")
    assert got["19.9"] == (19.9, "<20")
    assert got["20"] == (20.0, "20-29")
    assert got["79.9"] == (79.9, "70-79")
    assert got["80"] == (80.0, "80+")
    assert got["119.9"] == (119.9, "80+")
    assert got["120"] == (120.0, "missing")
    assert got["-1"] == (-1.0, "missing")
    for bad in ["abc", "nan", "NaN", None, "45y", "1e3", ""]:
        assert got[bad] == (None, "missing"), bad
    assert got[" 45 "] == (45.0, "40-49")
    assert got["45\t"] == (45.0, "40-49")
    assert got["45."] == (45.0, "40-49")
    assert got[".5"] == (0.5, "<20")
    assert got["+30"] == (30.0, "30-39")
    assert got[" 50 "] == (50.0, "50-59")


def test_sex_normalisation(spark):
    sexes = [" Female ", "MALE\t", "other", "", "Unknown", "nan", None, " ", "male ", " female", "X"]
    df = meta_rows(spark, [(f"LX{i}", "train", "50", s) for i, s in enumerate(sexes)])
    got = {r.sex: (r.sex_clean, r.age_x_sex) for r in clean_demographics(df).collect()}
    assert got[" Female "] == ("female", "50-59 | female")
    assert got["MALE\t"][0] == "male"
    assert got["other"][0] == "other"
    assert got["X"][0] == "x"
    assert got["male "][0] == "male"
    assert got[" female"][0] == "female"
    for missing in ["", "Unknown", "nan", None, " "]:
        assert got[missing] == ("missing", "50-59 | missing"), missing


def truth_row(image, split, **cells):
    values = [cells.get(c) for c in ("MEL", "NV", "BCC", "AK", "BKL", "DF", "VASC", "SCC", "UNK")]
    return (image, split, *values)


def test_label_decoding(spark):
    zero = dict.fromkeys(("MEL", "NV", "BCC", "AK", "BKL", "DF", "VASC", "SCC", "UNK"), 0.0)
    rows = [
        truth_row("a", "train", **{**zero, "MEL": 1.0, "NV": 1.0}),
        truth_row("b", "train", **zero),
        truth_row("c", "train", **{**zero, "SCC": 1.0, "MEL": None}),
        truth_row("d", "test", **{**zero, "UNK": 1.0}),
        truth_row("e", "train"),
        truth_row("f", "train", **{**zero, "NV": float("nan"), "BKL": 1.0}),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["lesion_truth"])
    got = {r.image: r.diagnosis for r in decode_labels(df).collect()}
    assert got == {"a": "MEL", "b": "missing_or_unlabeled", "c": "SCC", "d": "UNK", "e": "missing_or_unlabeled", "f": "BKL"}


def test_load_cases_joins_distinct_truth_and_keeps_repeats(spark):
    meta = meta_rows(spark, [("a", "train", "50", "male"), ("a", "train", "50", "male"), ("b", "train", "60", "female"),
                             ("c", "test", "70", "female")])
    zero = dict.fromkeys(("MEL", "NV", "BCC", "AK", "BKL", "DF", "VASC", "SCC", "UNK"), 0.0)
    truth = spark.createDataFrame(
        [truth_row("a", "train", **{**zero, "NV": 1.0}), truth_row("a", "train", **{**zero, "NV": 1.0}),
         truth_row("b", "train", **{**zero, "MEL": 1.0}), truth_row("b", "train", **{**zero, "BCC": 1.0}),
         truth_row("c", "train", **{**zero, "DF": 1.0})],
        SCHEMAS["lesion_truth"],
    )
    rows = load_cases(meta, truth).collect()
    by_image = {}
    for r in rows:
        by_image.setdefault(r.image, []).append(r.diagnosis)
    assert sorted(by_image["a"]) == ["NV", "NV"]
    assert sorted(by_image["b"]) == ["BCC", "MEL"]
    assert by_image["c"] == [None]
    assert isinstance(load_cases(meta, truth).schema["age"].dataType, T.DoubleType)
