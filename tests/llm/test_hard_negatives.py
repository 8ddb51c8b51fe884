"""Hard negatives on small made-up vectors against comparing all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cubewright.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, id string, score string"


def plain_negatives(rows, scale=256.0, positives=5, negatives=10, least=30, most=90):
    """Every anchor (``vec_id`` divisible by 10) against every row, in plain Python."""
    usable = {}
    for key, vector, label, *_ in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(scale * x) for x in vector])
            usable[key] = min(usable.get(key, row), row)
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % 10 == 0:
            scored = sorted((-sum(map(int.__mul__, vector, v)), key, lab) for key, (lab, v) in usable.items() if key != anchor)
            for negated, positive, _ in [s for s in scored if s[2] == label][:positives]:
                fits = [(-n, key) for n, key, lab in scored if lab != label and least * -negated <= -100 * n <= most * -negated]
                found += [(anchor, positive, i + 1, key, -negated, n) for i, (n, key) in enumerate(fits[:negatives])]
    return sorted(found)


def made_up_vectors(rng, count, width):
    """Vectors near a few centres, so that segments differ, as 32-bit fractions of 256."""
    centres = [[rng.randint(-200, 200) for _ in range(width)] for _ in range(4)]
    return [(i, [(c + rng.randint(-60, 60)) / 256 for c in rng.choice(centres)], rng.randint(0, 3), "mine", "mine") for i in range(count)]


@pytest.mark.parametrize("width", [1, 7, 48])
def test_negatives_equal_comparing_all_rows(spark, monkeypatch, width):
    monkeypatch.setattr(hard_negatives, "ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rows = made_up_vectors(random.Random(width), 400, width)
    # Ties, a repeated row, a repeated key, a short vector, and rows that take no part.
    rows += [(1000 + i, rows[20][1], i % 2, "mine", "mine") for i in range(30)]
    rows += [rows[30], (40, rows[41][1], 3, "mine", "mine"), (2000, [0.5], 1, "mine", "mine"), (2010, [], 1, "mine", "mine")]
    rows += [(2020, None, 1, "x", "x"), (2030, rows[0][1], None, "x", "x"), (None, rows[0][1], 1, "x", "x")]
    rows += [(2040 + i, [bad, *rows[0][1][1:]], 1, "x", "x") for i, bad in enumerate((None, math.nan, math.inf, -math.inf))]
    table = spark.createDataFrame(rows, ROWS)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()
    assert found and sorted(map(tuple, found)) == plain_negatives(rows)


def test_no_rows_and_too_long_vectors(spark):
    anchor = F.col("vec_id") % 10 == 0
    assert hard_negatives.mine(spark.createDataFrame([], ROWS), anchor).collect() == []
    long_vectors = spark.createDataFrame([(i, [1e10], 1, "x", "x") for i in range(3)], ROWS)
    with pytest.raises(Exception, match="smaller scale"):
        hard_negatives.mine(long_vectors, anchor).collect()


def test_far_rows_are_never_scored():
    import numpy as np

    rng = np.random.default_rng(1)
    vectors = np.floor(np.concatenate([rng.normal(0, 1, (900, 64)), 100 + rng.normal(0, 1, (100, 64))]) * 10)
    block = hard_negatives.Summaries(vectors)
    rows, scores = block.best(block, 950, np.arange(1000), np.array([[-np.inf, np.inf]]), 5)
    assert rows.min() >= 900 and (scores == vectors[rows] @ vectors[950]).all()
    best = np.sort(vectors @ vectors[950])[-5:]
    assert (np.sort(scores)[-5:] == best).all()
