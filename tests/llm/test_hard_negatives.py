"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ordertally.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label string, note string"


def plain(rows, positives=5, negatives=5, least=80, steps=256):
    usable = [(i, [math.floor(x * steps) for x in v], label) for i, v, label, _ in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) and abs(x) * steps < hn.LARGEST for x in v)]
    out = []
    for a, q, own in usable:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, label) for i, v, label in usable if i != a and len(v) == len(q))
        for s, p, _ in [r for r in scored if r[2] == own][:positives]:
            far = [r for r in scored if r[2] != own and 80 * -s <= 100 * -r[0] <= 100 * -s][:negatives]
            out += [(a, p, rank, r[1], -s, -r[0]) for rank, r in enumerate(far, 1)]
    return sorted(out)


def some_rows(n, size, scale=1.0, seed=1):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, [scale * (x + rng.gauss(0, .3)) / 3 for x in rng.choice(centres)], rng.choice("aab"), "extra") for i in range(n)]
    copies = [(n + i, rows[0][1], rng.choice("ab"), None) for i in range(60)]
    return rows + copies


@pytest.mark.parametrize("scale", [1.0, 900.0])
def test_equals_a_search_over_all_rows(spark, monkeypatch, scale):
    monkeypatch.setattr(hn, "BOX_ROWS", 16)
    monkeypatch.setattr(hn, "ANCHORS", 20)
    odd = [(1000, None, "a", None), (1010, [], "a", None), (1020, [1.0, None], "a", None), (1030, [float("nan")] * 6, "a", None), (1040, [float("inf")] * 6, "b", None),
           (1050, [0.5] * 6, None, None), (1060, [0.5, 0.2], "a", None), (1061, [0.5, 0.25], "a", None), (1062, [0.45, 0.25], "b", None), (1070, [0.0] * 6, "a", None),
           (None, [0.5] * 6, "b", None), (1080, [-0.5] * 6, "c", None), (1090, [1e300] * 6, "a", None)]
    rows = some_rows(500, 6, scale) + odd
    mined = hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(7), F.col("vec_id") % 10 == 0)
    found = sorted(map(tuple, mined.collect()))
    assert found == plain(rows) and len(found) > 300


def test_no_rows_or_no_anchors(spark):
    assert hn.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    rows = [(10, [1.0], "a", None), (11, [1.0], "b", None)]
    assert hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 0).count() == 0
    assert hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 10).count() == 0


def test_boxes_outside_the_window_stay_closed():
    import numpy as np
    vectors = np.repeat(np.arange(8.0), hn.BOX_ROWS)[:, None].astype(np.float32)
    boxes = hn.Boxes(vectors, np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64))
    opened = []

    class Watched(hn.Best):
        def add(self, scores, keys):
            opened.extend(set(scores.tolist()))
            super().add(scores, keys)

    anchor = hn.Anchors(np.ones((1, 1), np.float32), np.array([-1]), np.array([0]), [[3]], [[5]])
    window = Watched(3, 5, 4)
    hn.search(boxes, anchor, [[window]], same_label=True)
    assert window.scores.tolist() == [5] * 4 and set(opened) <= {4.0, 5.0}
