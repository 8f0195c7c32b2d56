"""The nearest vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from groupaudit.llm import vector_search


def expected(rows, is_query, k):
    held = {i: np.floor(256 * np.array(v, dtype=np.float64)) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    wanted = set()
    for q in filter(is_query, held):
        scores = sorted((-int(sum(a * b for a, b in zip(held[q], v))), i) for i, v in held.items() if i != q)
        wanted |= {(q, place, i, -score) for place, (score, i) in enumerate(scores[:k], 1)}
    return wanted


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0.5, "q") for i, v in rows], "vec_id long, embedding array<float>, score double, query_id string")


@pytest.mark.parametrize("held_bytes", [64 << 20, 1])
def test_the_nearest_match_all_pairs(spark, held_bytes, monkeypatch):
    monkeypatch.setattr(vector_search, "HELD_BYTES", held_bytes)
    chance = np.random.default_rng(7)
    centres = chance.normal(size=(6, 20))
    rows = [(i, (centres[i % 6] + chance.normal(size=20) * (i % 3) / 3).astype(np.float32).tolist()) for i in range(700)]
    # Odd vectors: absent, with gaps, of other lengths, and many equal ones.
    rows += [(700, None), (701, []), (710, [1.0, None]), (720, [float("nan")] * 20), (730, [float("inf")] * 20), (740, [9.0] * 3), (750, [1000.0] * 40), (None, [1.0] * 20)]
    rows += [(i, [0.5] * 20) for i in range(800, 1000)]
    got = vector_search.nearest(frame(spark, rows).repartition(3), F.col("vec_id") % 10 == 0, k=5).collect()
    wanted = expected(rows, lambda i: i % 10 == 0, 5)
    assert len(got) == len(wanted) and set(map(tuple, got)) == wanted


def test_few_vectors(spark):
    one = frame(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5])])
    assert [tuple(r) for r in vector_search.nearest(one, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 32768)]
    assert vector_search.nearest(one.filter("vec_id = 0"), F.lit(True)).count() == 0
    assert vector_search.nearest(one.limit(0), F.lit(True)).count() == 0


def test_bounds_are_never_too_low():
    import pyarrow as pa

    chance = np.random.default_rng(1)
    vectors = vector_search.Vectors(pa.table({"id": range(300), "vector": chance.normal(size=(300, 64)).tolist()}), 256)
    exact = vector_search.products(vectors.values, vectors.values, np.float64)
    for segments in vectors.segments:
        assert (vector_search.products(segments, segments) >= exact - 1e-5 * vectors.norms.max() ** 2).all()
