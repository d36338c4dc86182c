"""Exact search against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlake.llm import queries, vector_search


def brute(rows, k=20):
    good = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, q in good:
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in good if j != i)[:k]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    return sorted(out)


def cases():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 1, (6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(0, .2, 12)).tolist()) for i in range(900)]
    same = [(i, [0.5] * 12) for i in range(900, 1500)]  # one vector many times: ties
    odd = [(1500, None), (1501, [None] * 12), (1502, [float("nan")] * 12), (1503, [float("inf")] * 12), (1520, [0.0] * 12)]
    return {"mixed": rows + same + odd, "few": rows[:7], "none": odd[:2]}


@pytest.mark.parametrize("name", cases())
def test_neighbours_are_those_of_all_products(spark, name, monkeypatch):
    monkeypatch.setattr(vector_search, "REGION", 200)  # several regions and pages from few rows
    monkeypatch.setattr(vector_search, "PAGE", 64)
    table = spark.createDataFrame(cases()[name], "vec_id bigint, embedding array<float>")
    found = queries.nearest_vectors(table.selectExpr("*", "'x' as id", "'y' as v", "'z' as region"))
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in cases()[name]]
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute(rows)


def test_embeddings_table(spark, sf001):
    table = queries.read(spark, sf001, "embeddings")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    assert sorted(map(tuple, queries.nearest_vectors(table).collect())) == brute(rows)
