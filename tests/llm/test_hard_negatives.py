"""Hard negatives against all pairs, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingestkit.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected(rows):
    sound = {}
    for vec_id, vector, label in rows:
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            sound[vec_id] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    result = []
    for anchor, (label, a) in sound.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other) for i, (other, b) in sound.items() if i != anchor and len(a) == len(b))
        for p, positive, _ in [r for r in scored if r[2] == label][:5]:
            hard = [(n, i) for n, i, other in scored if other != label and -30 * p <= -100 * n <= -90 * p][:10]
            result += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(hard, 1)]
    return sorted(result)


def made_up_rows(size=24, n=700):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, size))
    vectors = centres[rng.integers(0, 6, n)] * 0.6 + rng.standard_normal((n, size))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[100:120] = vectors[100]
    rows = [(i, v, int(rng.integers(0, 4))) for i, v in enumerate(vectors.astype(np.float32).tolist())]
    odd = [(1000, None, 1), (1010, [], 1), (1020, [0.5] * size, None), (1030, [float("nan")] * size, 1), (1040, [None] * size, 1)]
    odd += [(1050, [0.0] * size, 1), (1060, [0.5] * 3, 1), (1070, [0.4] * 3, 1), (1071, [0.2] * 3, 2), (1080, [float("inf")] * size, 1)]
    return rows + odd


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_VECTORS", 100)
    monkeypatch.setattr(hard_negatives, "MOST_VECTORS", 40)
    rows = made_up_rows()
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("a clashing name"))
    got = hard_negatives.mine(vectors.union(vectors.where("vec_id < 50")), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows)
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size", [3, 64, 100])
def test_codes_keep_every_wanted_row_and_drop_most(size):
    rng = np.random.default_rng(size)
    points = np.floor(rng.standard_normal((3000, size)) * 60).astype(np.int32)
    codes, aligned = hard_negatives.encode(points.astype(float))
    shard = hard_negatives.shard_of(np.arange(3000), np.zeros(3000), points, codes, aligned)
    for anchor in points[:20].astype(float):
        scores = points @ anchor
        highest = np.quantile(scores, 0.9)
        kept = hard_negatives.candidates(anchor, shard, np.ones(3000, bool), [(-np.inf, np.inf), (0, highest)], 5)
        assert set(np.argsort(-scores)[:5]) <= set(kept)
        assert set(np.flatnonzero(scores == scores[scores <= highest].max())) <= set(kept)
        assert len(kept) < 1000
