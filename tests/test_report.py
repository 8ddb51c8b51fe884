"""The yearly report's conditional sums, its order, and the series round trip."""

from pyspark.sql import functions as F

from cubewright import schemas
from cubewright.operators import report as RP
from cubewright.operators.serving import latest_load
from tests.helpers import T0

# Serving rows made up for the test: (year, gender_code, total_population),
# and the expected (year, male, female) report.
CASES = [
    (None, 2, 3),
    (2000, 1, 10),
    (2000, 1, 5),
    (2000, 2, 7),
    (2001, 1, 4),
    (2002, 3, 9),
    (2003, 1, None),
    (2004, 1, None),
    (2004, 2, 6),
    (2005, None, 8),
]
EXPECTED = [
    (None, 0, 3),
    (2000, 15, 7),
    (2001, 4, 0),
    (2002, 0, 0),
    (2003, None, 0),
    (2004, 0, 6),
    (2005, 0, 0),
]


def serving(spark, rows=CASES):
    data = [(y, g, t, "A", 1, T0) for y, g, t in rows]
    return spark.createDataFrame(data, schemas.POPULATION_DATA)


def test_report_sums_and_order(spark):
    report = RP.sort_by_year(RP.population_report(serving(spark).repartition(4)))
    assert [tuple(r) for r in report.collect()] == EXPECTED


def test_chart_series_labels(spark):
    series = RP.chart_series(RP.population_report(serving(spark)))
    got = {(r.year, r.series): r.population for r in series.collect()}
    assert len(got) == 2 * len(EXPECTED)
    assert got[(2000, "Male Population")] == 15 and got[(2000, "Female Population")] == 7
    assert got[(2003, "Male Population")] is None


def test_series_arrays_are_aligned_and_null_year_first(spark):
    arrays = RP.collect_series(RP.population_report(serving(spark).repartition(3)), names={"year": "years"}).collect()
    assert len(arrays) == 1
    row = arrays[0]
    assert list(zip(row.years, row.male_population, row.female_population)) == EXPECTED


def test_zip_undoes_collect_in_order(spark):
    report = RP.population_report(serving(spark))
    arrays = RP.collect_series(report, names={"year": "years"})
    back = RP.zip_series(arrays, {"years": "year", "male_population": "male_population", "female_population": "female_population"})
    assert [tuple(r) for r in back.collect()] == EXPECTED


def test_zip_stops_at_the_shortest_array(spark):
    df = spark.createDataFrame([([1, 2, 3], [10, 20])], "a array<long>, b array<long>")
    assert [tuple(r) for r in RP.zip_series(df, {"a": "x", "b": "y"}).collect()] == [(1, 10), (2, 20)]


def test_series_per_region(spark):
    rows = [(y, g, t, region, 1, T0) for region in ("A", "B") for y, g, t in CASES]
    df = spark.createDataFrame(rows, schemas.POPULATION_DATA)
    arrays = RP.collect_series(RP.population_report(df, by=["region_code"]), by=["region_code"], names={"year": "years"})
    got = {r.region_code: list(zip(r.years, r.male_population, r.female_population)) for r in arrays.collect()}
    assert got == {"A": EXPECTED, "B": EXPECTED}


def test_latest_load_keeps_only_newest_load_per_area(spark):
    import datetime

    later = T0 + datetime.timedelta(days=1)
    data = [
        (2000, 1, 10, "A", 1, T0),
        (2000, 1, 11, "A", 2, later),
        (2000, 1, 11, "A", 2, later),
        (2000, 1, 12, "A", 3, later),
        (2000, 2, 5, "B", 7, T0),
    ]
    df = spark.createDataFrame(data, schemas.POPULATION_DATA)
    kept = sorted((r.region_code, r.load_id, r.total_population) for r in latest_load(df).collect())
    assert kept == [("A", 3, 12), ("B", 7, 5)]


def test_report_has_no_python_udf(spark):
    plan = RP.population_report(serving(spark)).withColumn("x", F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
