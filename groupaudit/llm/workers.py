"""Helpers for code that runs inside Spark's Python workers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute


def per_worker(key: tuple, build: Callable):
    """``build()`` once per Python worker and key.

    Functions arrive anew with each task while the worker process lives on, so
    what is costly to build (a tokenizer, a table of code points) is kept on the
    interpreter, not in a module of this package.
    """
    kept = sys.__dict__.setdefault("_groupaudit_per_worker", {})
    if key not in kept:
        kept[key] = build()
    return kept[key]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``max_bytes`` of ``column``, and one row at least.

    Arrow batches are bounded by rows; documents differ in length by orders of
    magnitude, and working memory follows the bytes.
    """
    start = size = 0
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for i, length in enumerate(lengths):
        if i > start and size + length > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if start < len(lengths):
        yield batch.slice(start)
