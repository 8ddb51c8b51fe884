"""Figure history, change feed and population estimates on small hand-made rows."""

from __future__ import annotations

import datetime
import json
import random

import pytest

from cubewright import schemas
from cubewright.operators import cube as C
from cubewright.operators import messages as M
from tests.helpers import T0, body

N1 = "BE0101N1"


def day(n):
    return T0 + datetime.timedelta(days=n)


def cube(spark, rows):
    """rows: (region, age, status, sex, year, measure, text, delivery, day of publication)."""
    return spark.createDataFrame([(*row[:8], day(row[8])) for row in rows], schemas.POPULATION_CUBE)


def test_history_joins_equal_neighbours_without_gaps(spark):
    cell = ("A", "7", "OG", "1", "2000", N1)
    deliveries = [
        (" 5", 1, 1),
        ("5", 2, 2),  # the same figure goes on
        ("..", 3, 3),
        (None, 4, 4),  # no figure either: the same period
        ("5", 5, 5),  # an old figure that returns starts a period
        ("8", 7, 6),
        ("9", 6, 6),  # published at the same time by a smaller delivery
        ("10", 8, 7),
        ("9", 8, 7),  # one delivery, two texts: the larger as text
        (None, 8, 7),
    ]
    rows = [(*cell, *d) for d in deliveries]
    rows += rows[:4] + [("B", None, "OG", "1", "2000", N1, "1", 1, 1), ("B", "7", "OG", "1", "2000", N1, "3", 9, 9)]
    random.Random(1).shuffle(rows)
    found = C.figure_history(cube(spark, rows)).orderBy("region", "valid_from").collect()
    assert [r.region for r in found] == ["A"] * 5 + ["B"]
    assert [(r.figure, r.delivery_id, r.valid_from, r.valid_to) for r in found] == [
        (5, 1, day(1), day(3)),
        (None, 3, day(3), day(5)),
        (5, 5, day(5), day(6)),
        (8, 7, day(6), day(7)),
        (9, 8, day(7), None),
        (3, 9, day(9), None),
    ]


def record(kon, ar, **figures):
    return {"region": "A", "kon": kon, "ar": ar, **figures}


def messages(spark, rows):
    """rows: (message id, snapshot, shard, minutes after T0, records or text)."""
    data = [
        (name, snapshot, shard, T0 + datetime.timedelta(minutes=m), copy, v if isinstance(v, str) else json.dumps(v))
        for name, snapshot, shard, m, v in rows
        for copy in (1, 2)
    ]
    return spark.createDataFrame(data, schemas.PANEL_MESSAGES)


def replay(feed, order):
    """Apply the changes of one shard in message order to an empty table."""
    table = {}
    for name in order:
        for r in feed:
            if r.message_id == name:
                if r.change == "delete":
                    del table[r.kon, r.ar]
                else:
                    assert ((r.kon, r.ar) in table) == (r.change == "update")
                    table[r.kon, r.ar] = (r.gifta, r.doda)
    return table


def test_feed_holds_only_what_changed(spark):
    first = [record(1, 2000, gifta=5, doda=1), record(2, 2000, gifta=6), record(None, 2000, gifta=9)]
    second = [record(1, 2000, gifta=5, doda=1), record(2, 2001, gifta=1), record(2, 2001, gifta=7), {"gifta": 3}]
    third = [record(1, 2000, gifta=5), record(2, 2001, gifta=7)]
    rows = [
        ("m1", 1, "A", 0, first),
        ("bad", 2, "A", 10, "[{]"),
        ("none", 2, "A", 20, "[]"),
        ("m2", 2, "A", 600, second),  # many hours later
        ("m3", 3, "A", 600, third),  # at the same time: the later snapshot follows
        ("other", 9, "B", 5, first[:1]),
    ]
    feed = M.change_feed(messages(spark, rows)).collect()
    changes = sorted((r.shard, r.message_id, r.kon, r.ar, r.change, r.gifta, r.doda) for r in feed)
    assert changes == [
        ("A", "m1", 1, 2000, "insert", 5, 1),
        ("A", "m1", 2, 2000, "insert", 6, None),
        ("A", "m2", 2, 2000, "delete", None, None),
        ("A", "m2", 2, 2001, "insert", 7, None),
        ("A", "m3", 1, 2000, "update", 5, None),
        ("B", "other", 1, 2000, "insert", 5, 1),
    ]


def test_replaying_the_feed_gives_the_last_snapshot(spark):
    rng = random.Random(3)
    snapshots = {}
    for i in range(12):
        keys = [(k, a) for k in (1, 2) for a in range(2000, 2006) if rng.random() < 0.7] or [(1, 2000)]
        snapshots[f"m{i:02}"] = {key: (rng.choice([1, 2, None]), rng.choice([3, 4])) for key in keys}
    rows = [
        (name, 1, "A", 25 * i, [record(k, a, gifta=g, doda=d) for (k, a), (g, d) in table.items()])
        for i, (name, table) in enumerate(snapshots.items())
    ]
    feed = M.change_feed(messages(spark, rows)).collect()
    names = sorted(snapshots)
    for i in range(len(names)):
        assert replay(feed, names[: i + 1]) == snapshots[names[i]]


def plain_projection(people, latest, years):
    """``people``: region, sex, age, year -> number; one dictionary lookup at a time."""
    regions = {k[0] for k in people if k[3] == latest}
    total = lambda sex, age, year: sum(n for (_, s, a, y), n in people.items() if (s, a, y) == (sex, age, year))
    share = lambda part, whole: part / whole if whole else 0
    found = {}
    for region in regions:
        now = {(s, a): people.get((region, s, a, latest), 0) for s in (1, 2) for a in range(101)}
        for year in range(latest + 1, latest + years + 1):
            then, now = now, {}
            for sex in (2, 1):
                for age in range(1, 100):
                    now[sex, age] = share(total(sex, age, latest), total(sex, age - 1, latest - 1)) * then[sex, age - 1]
                old = share(total(sex, 100, latest), total(sex, 99, latest - 1) + total(sex, 100, latest - 1))
                now[sex, 100] = old * (then[sex, 99] + then[sex, 100])
                women = sum(total(2, a, latest) for a in range(15, 50))
                now[sex, 0] = share(total(sex, 0, latest), women) * sum(now[2, a] for a in range(15, 50))
            found |= {(region, sex, age, year): n for (sex, age), n in now.items()}
    return found
