"""Source mixes on small made-up rows against a plain water-filling."""

import random
from collections import defaultdict

import pytest

from cubewright.llm import mixing

RECORDS = "doc_id long, source string, size long, target string, mix string"
WEIGHTS = "source string, weight double"


def plain_targets(sizes, weights, budget, epochs):
    """Clamp sources one by one until the shares of the rest fit."""
    open_sources = {s for s in sizes if weights.get(s, 0) > 0 and sizes[s] > 0}
    targets = dict.fromkeys(sizes, 0.0)
    while open_sources:
        unit = budget / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if unit * weights[s] >= epochs * sizes[s]]
        if not full:
            return targets | {s: unit * weights[s] for s in open_sources}
        targets[full[0]] = epochs * sizes[full[0]]
        budget -= targets[full[0]]
        open_sources.remove(full[0])
    return targets


def made_up_records(rng):
    """A large source, small ones, a null source, null and zero sizes, one long record, a null key."""
    rows = [(i, rng.choice(["a"] * 6 + ["b", "c", "d", None]), rng.choice([None, 0, *range(1, 50)])) for i in range(2000)]
    rows += [(2000, "b", 5000), (None, "c", 7), (2001, "unweighted", 30), (2002, "empty", 0)]
    return [(*row, "mine", "mine") for row in rows]


@pytest.mark.parametrize("share, epochs", [(1.5, 2.0), (0.4, 2.0), (1.2, 1.3), (5.0, 3.0)])
def test_mix_meets_the_targets_of_plain_water_filling(spark, monkeypatch, share, epochs):
    monkeypatch.setattr(mixing, "STRETCH_RECORDS", 100)
    rows = made_up_records(random.Random(7))
    weights = {"a": 1.0, "b": 4.0, "c": 2.0, "d": 1.0, None: 3.0, "empty": 1.0, "never seen": 9.0}
    table, shares = spark.createDataFrame(rows, RECORDS), spark.createDataFrame(list(weights.items()), WEIGHTS)
    mixed = mixing.mix(table, shares, share, epochs, seed=1)
    assert mixed.columns == table.columns
    found = mixed.collect()
    assert sorted((r.doc_id or -1, r.source or "", r.size) for r in found) == sorted((r[0] or -1, r[1] or "", r[2] or 0) for r in rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.mix.copies
        longest[r.source] = max(longest[r.source], r.size)
    targets = plain_targets(sizes, weights, share * sum(sizes.values()), epochs)
    for r in found:
        assert r.mix.source_size == sizes[r.source] and r.mix.target == pytest.approx(targets[r.source])
        assert 0 <= r.mix.copies <= -(-epochs // 1)
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= longest[source] / 2 + 1e-6, source
    assert sorted(mixing.mix(table.repartition(3), shares, share, epochs, seed=1).collect(), key=repr) == sorted(found, key=repr)


def test_mix_of_repeated_rows_and_of_none(spark):
    weights = spark.createDataFrame([("a", 1.0)], WEIGHTS)
    one = (1, "a", 10, "mine", "mine")
    found = mixing.mix(spark.createDataFrame([one, one], RECORDS), weights, share=1.0).collect()
    assert [r.mix.copies for r in found] == [1, 1]
    assert mixing.mix(spark.createDataFrame([], RECORDS), weights).collect() == []
