"""Column expressions that clean raw demographic text and decode one-hot labels.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from groupaudit.config import (
    AGE_BIN_EDGES,
    AGE_GROUP_LABELS,
    DIAGNOSIS_COLUMNS,
    GROUP_SEPARATOR,
    MISSING,
    MISSING_CATEGORY_TOKENS,
    UNLABELED,
)

# Unicode white space (the White_Space property under (?U)) plus the ASCII
# separator controls 0x1C-0x1F, which text tools also treat as white space.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"

# A plain finite decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Trim every kind of Unicode white space (tabs, no-break and em spaces) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_category(c: str | Column, missing_tokens: Sequence[str] = MISSING_CATEGORY_TOKENS) -> Column:
    """Trim and lower-case; null and the 'not recorded' tokens become 'missing'."""
    cleaned = F.lower(strip_unicode(c))
    return F.when(cleaned.isNull() | cleaned.isin(*missing_tokens), F.lit(MISSING)).otherwise(cleaned)


def coerce_numeric(c: str | Column) -> Column:
    """Parse trimmed text as a double when it is a plain decimal number, else null.

    The pattern guard keeps '45y', 'NaN' and '1e3' out, which a bare cast would accept.
    """
    text = strip_unicode(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def bin_numeric(
    c: str | Column,
    edges: Sequence[float] = AGE_BIN_EDGES,
    labels: Sequence[str] = AGE_GROUP_LABELS,
) -> Column:
    """Left-closed bins: edges[i] <= x < edges[i+1] gets labels[i]; outside or null is 'missing'."""
    x = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x >= F.lit(float(lo))) & (x < F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(MISSING))


def intersect_groups(*cols: str | Column) -> Column:
    """The intersection key of several group columns, e.g. '80+ | female'."""
    return F.concat_ws(GROUP_SEPARATOR, *[_col(c) for c in cols])


def decode_onehot(columns: Sequence[str] = DIAGNOSIS_COLUMNS) -> Column:
    """Name of the first column holding the row's largest value, nulls and NaN skipped.

    A row whose non-null cells sum to 0 (or that has none) is 'missing_or_unlabeled'.
    """
    cells = [F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns]
    largest = F.greatest(*cells)
    first_max = F.coalesce(*[F.when(cell == largest, F.lit(name)) for cell, name in zip(cells, columns)])
    total = sum((F.coalesce(cell, F.lit(0.0)) for cell in cells), F.lit(0.0))
    return F.when(total == 0.0, F.lit(UNLABELED)).otherwise(first_max)


def blank_to_null(c: str | Column) -> Column:
    """Null for null, empty or white-space-only text, else the text unchanged."""
    x = _col(c)
    return F.when(strip_unicode(x) != "", x)


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
