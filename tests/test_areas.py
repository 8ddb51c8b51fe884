"""Freshness, similar areas, ages of totals and suspect figures on small hand-made rows."""

from __future__ import annotations

import datetime
import random

from cubewright import schemas
from cubewright.operators import areas as A
from cubewright.operators import outliers as O
from cubewright.operators import responses as R
from tests.helpers import SPECS, T0, body, responses

N1 = "BE0101N1"


def minute(m):
    return T0 + datetime.timedelta(minutes=m)


def cube(spark, rows):
    """rows: (region, age, status, sex, year, text, minutes after T0)."""
    data = [(*row[:5], N1, row[5], row[6], minute(row[6])) for row in rows]
    return spark.createDataFrame(data, schemas.POPULATION_CUBE)


def ordered_cells(spark, rows):
    return R.chosen_cells(responses(spark, rows), SPECS, ordered=True)


def freshness_of(spark, published=(), requests=(), fetched=(), messages=(), loaded=()):
    found = A.freshness(
        cube(spark, [(area, "1", "G", "1", "2000", "1", m) for area, m in published]),
        spark.createDataFrame([(r, "doda", area, None, None, None) for r, area in requests], schemas.CUBE_REQUESTS),
        responses(spark, [(i, r, "doda", status, None, m) for i, (r, status, m) in enumerate(fetched)]),
        spark.createDataFrame([(str(i), 1, area, minute(m), 1, value) for i, (area, value, m) in enumerate(messages)], schemas.PANEL_MESSAGES),
        spark.createDataFrame(
            [(2000, 1, 5, area, 1, minute(m)) for area, m in loaded],
            "year long, gender_code long, total_population long, region_code string, load_id long, loaded_at timestamp_ntz",
        ),
    )
    minutes = lambda at: None if at is None else int((at - T0).total_seconds() // 60)
    return {r.area: (*(minutes(at) for at in r[1:5]), r.behind) for r in found.collect()}


def test_the_first_late_stage_is_behind(spark):
    found = freshness_of(
        spark,
        published=[("current", 1), ("current", 2), ("unfetched", 1), ("stale", 9), ("unsent", 1), ("unloaded", 1)],
        requests=[(1, "current"), (2, "current"), (3, "unfetched"), (4, "unfetched"), (5, "stale"), (6, "unsent"), (7, "unloaded"), (8, "unpublished")],
        fetched=[(1, 200, 2), (1, 500, 9), (2, 200, 1), (2, 200, 3), (3, 200, 5), (4, 204, 5), (5, 200, 8), (6, 200, 5), (7, 200, 5), (8, 200, 1)],
        messages=[("current", '[{"kon": 1}]', 2), ("current", "[]", 7), ("unsent", "[{", 6), ("unsent", '[{"kon": 1}]', 4), ("unloaded", "[{}]", 5), ("unpublished", "[{}]", 1)],
        loaded=[("current", 2), ("unloaded", 4), ("unpublished", 1), ("only loaded", 3)],
    )
    assert found == {
        "current": (2, 2, 2, 2, None),
        "unfetched": (1, None, None, None, "fetch"),
        "stale": (9, 8, None, None, "fetch"),
        "unsent": (1, 5, 4, None, "publish"),
        "unloaded": (1, 5, 5, 4, "load"),
        "unpublished": (None, 1, 1, 1, None),
        "only loaded": (None, None, None, 3, "fetch"),
    }
    assert freshness_of(spark) == {}


def test_areas_are_ranked_alike_in_blocks_of_any_size(spark):
    rng = random.Random(5)
    people = {f"{name}": {(a, s): rng.randint(0, 9) for a in ("0", "50", "100+") for s in "12"} for name in range(25)}
    people["copy"] = {group: 2 * n for group, n in people["7"].items()}
    rows = [(area, a, "OG", s, "2001", str(n), 1) for area, groups in people.items() for (a, s), n in groups.items()]
    # Neither the year before nor one whose figures were withdrawn counts.
    rows += [("old", "0", "OG", "1", "2000", "5", 1), ("7", "0", "OG", "1", "2002", "5", 1), ("7", "0", "OG", "1", "2002", "..", 2)]

    def distance(a, b):
        share = lambda area, group: people[area][group] / sum(people[area].values())
        return round(sum(abs(share(a, g) - share(b, g)) for g in people[a]) / 2, 9)

    expected = [
        (a, rank, b, d) for a in people for rank, (d, b) in enumerate(sorted((distance(a, b), b) for b in people if b != a)[:10], 1)
    ]
    table = cube(spark, rows)
    for block in (4, 1000):
        found = [tuple(r) for r in A.similar_areas(table, block=block).collect()]
        assert sorted(found) == sorted(expected)
    assert A.similar_areas(table.limit(0)).collect() == []
    assert A.similar_areas(table.where("region = '7'")).collect() == []


def test_a_figure_is_suspect_if_it_breaks_with_its_years(spark):
    deaths = {1990: 100, 1991: 104, 1992: 98, 1993: 200, 1994: 101, 1995: 99, 1999: 5000}
    cells = [(["A", "1", str(year)], [str(n)]) for year, n in deaths.items()]
    cells += [(["A", "2", "1993"], ["1"]), (["A", "2", "1994"], ["0"])]
    widowed = [(["A", "ÄNKL", "1", str(year)], [str(n)]) for year, n in deaths.items()]
    rows = [(1, 1, "doda", 200, body(cells), 1), (2, 2, "civilstand", 200, body(widowed), 1)]
    found = O.suspect_figures(ordered_cells(spark, rows), SPECS).collect()
    # The median of 98, 99, 100, 101, 104 and 200 is 100.5, and their distances 0.5, 0.5, 1.5, 2.5, 3.5, 99.5. 1999 stands alone.
    assert [tuple(r) for r in found] == [("doda", "A", 1, 1993, 200, 100.5, 2.0)]
