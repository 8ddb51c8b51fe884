"""Properties on random inputs, checked against brute-force Python versions."""

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cubewright import schemas
from cubewright.operators import cube as C
from cubewright.operators import panel as P
from cubewright.operators import report as RP
from cubewright.specs import DatasetSpec, validate_specs

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

years = st.one_of(st.none(), st.integers(1999, 2002))
codes = st.one_of(st.none(), st.integers(1, 3))
totals = st.one_of(st.none(), st.integers(-5, 50))
serving_rows = st.lists(st.tuples(years, codes, totals), max_size=25)


def brute_report(rows):
    out = {}
    for year, code, total in rows:
        male, female = out.get(year, ([], []))
        for code_wanted, bucket in ((1, male), (2, female)):
            bucket.append(total if code == code_wanted else 0)
        out[year] = (male, female)

    def summed(values):
        kept = [v for v in values if v is not None]
        return sum(kept) if kept else None

    return sorted(((y, summed(m), summed(f)) for y, (m, f) in out.items()), key=lambda r: (r[0] is not None, r[0] or 0))


@SETTINGS
@given(rows=serving_rows, parts=st.integers(1, 4))
def test_report_equals_brute_force_whatever_the_partitioning(spark, rows, parts):
    t0 = datetime.datetime(2024, 1, 1)
    df = spark.createDataFrame([(y, g, t, "A", 1, t0) for y, g, t in rows], schemas.POPULATION_DATA).repartition(parts)
    got = [tuple(r) for r in RP.sort_by_year(RP.population_report(df)).collect()]
    assert got == brute_report(rows)


keys = st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["1", "01", "2"]), st.sampled_from(["2000", "2001"]))
SPECS = (
    DatasetSpec("s", 1, ("region", "status", "kon", "ar"), ("x", "y"), "status", (("X", "x"), ("Y", "y"))),
    DatasetSpec("b", 2, ("region", "kon", "ar"), ("b",)),
    DatasetSpec("d", 3, ("region", "kon", "ar"), ("d",)),
)


@SETTINGS
@given(
    status_cells=st.lists(st.tuples(keys, st.sampled_from(["X", "Y", "Z"]), st.integers(0, 9)), max_size=8),
    births=st.lists(st.tuples(keys, st.integers(0, 9)), max_size=6),
    deaths=st.lists(st.tuples(keys, st.integers(0, 9)), max_size=6),
)
def test_one_shuffle_merge_equals_chained_full_outer_joins(spark, status_cells, births, deaths):
    rows = [("s", r, s, k, a, v) for (r, k, a), s, v in status_cells]
    rows += [("b", r, None, k, a, v) for (r, k, a), v in births] + [("d", r, None, k, a, v) for (r, k, a), v in deaths]
    if not rows:
        return
    cells = spark.createDataFrame(rows, "dataset string, region string, status string, kon string, ar string, value long")
    keys_ = ["region", "kon", "ar"]
    merged = P.merge_full_outer(cells, SPECS, keys_)
    tables = [P.status_table(cells, SPECS[0], keys_, labelled=True)] + [P.measure_table(cells, s, keys_) for s in SPECS[1:]]
    chained = P.full_outer_join_many(tables, keys_)

    def norm(df):
        return sorted((tuple(r) for r in df.select(*chained.columns).collect()), key=repr)

    assert norm(merged) == norm(chained)


def test_empty_item_selection_is_rejected(spark):
    cube = spark.createDataFrame([], schemas.POPULATION_CUBE)
    with pytest.raises(ValueError, match="eliminate"):
        C.filter_items(cube, {"civilstand": []})


def test_pivot_codes_that_differ_only_by_case_are_rejected():
    spec = DatasetSpec("s", 1, ("region", "status"), ("x", "y"), "status", (("g", "x"), ("G", "y")))
    with pytest.raises(ValueError, match="case"):
        validate_specs((spec,))
