"""Hard negatives against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quitanda.llm import negatives as mine

SCHEMA = "vec_id long, embedding array<float>, label int, score long, rank string"


def slow(rows: list[tuple], every: int, k: int = 5) -> list[tuple]:
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            usable[vec_id] = min(row, usable.get(vec_id, row))
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        by_label = defaultdict(list)
        for i, (other, v) in usable.items():
            if i != anchor:
                by_label[other == label].append((-sum(a * b for a, b in zip(vector, v, strict=False)), i))
        for score, positive in sorted(by_label[True])[:k]:
            window = [x for x in sorted(by_label[False]) if -80 * score <= -100 * x[0] <= -100 * score]
            out += [(anchor, positive, n + 1, i, -score, -s) for n, (s, i) in enumerate(window[:k])]
    return sorted(out)


def vectors(seed: int, n: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.2, (6, 7))
    own = [(int(i), (centres[i % 6] + rng.normal(0, 0.1, 7)).tolist(), int(rng.integers(3)), 1, "x") for i in range(n)]
    same = [(n + i, [0.25] * 7, i % 2, 1, "x") for i in range(n // 3)]
    odd = [(None, [0.1] * 7, 1, 1, "x"), (5000, None, 1, 1, "x"), (5010, [0.3, None], 1, 1, "x"), (5020, [math.nan] * 7, 1, 1, "x"),
           (5030, [math.inf, 1.0], 1, 1, "x"), (5040, [0.4] * 7, None, 1, "x"), (5050, [], 1, 1, "x"), (5060, [0.5, 0.5], 2, 1, "x"),
           own[10], (10, [0.9] * 7, 0, 1, "x")]
    return [*own, *same, *odd]


@pytest.mark.parametrize(("block", "every"), [(1 << 20, 10), (1, 5)])
def test_negatives_match_brute_force(spark, monkeypatch, block, every):
    monkeypatch.setattr(mine, "BLOCK_BYTES", block)
    rows = vectors(every, 400)
    got = mine.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == slow(rows, every)


def test_few_rows(spark):
    for rows in ([], vectors(1, 400)[:1], vectors(1, 400)[:4]):
        got = mine.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
        assert sorted(map(tuple, got)) == slow(rows, 1)


def test_curve_visits_neighbouring_cells():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = [k.tobytes() for k in mine.curve_keys(cells, bits)]
        along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells)
        assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_every_point_of_a_box():
    rng = np.random.default_rng(6)
    points, anchors = rng.integers(-99, 99, (50, 8)).astype(float), rng.integers(-99, 99, (20, 8)).astype(float)
    least, most = mine.score_bounds(anchors, points.min(0)[None], points.max(0)[None])
    scores = anchors @ points.T
    assert (least[:, 0] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most[:, 0]).all()
