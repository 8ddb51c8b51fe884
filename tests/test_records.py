"""JSON records written and read back; the cube's current-release rules.

The serving rows and cube cells built here are made up for the tests.
"""

import datetime

from cubewright import schemas
from cubewright.operators import cube as C
from cubewright.sources.json_records import read_json_records, write_json_records


def test_json_records_round_trip_keeps_nulls_and_microseconds(spark, tmp_path):
    ts = datetime.datetime(2024, 5, 6, 7, 8, 9, 123456)
    rows = [(2000, 1, None, "A", 1, ts), (None, None, 5, "B", 2, ts)]
    df = spark.createDataFrame(rows, schemas.POPULATION_DATA)
    out = str(tmp_path / "records")
    write_json_records(df, out)
    write_json_records(df, out)
    back = read_json_records(spark, out, schemas.POPULATION_DATA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(p.read_text() for p in (tmp_path / "records").glob("part-*"))
    assert '"total_population":null' in text and "09.123456" in text


def cube(spark, rows):
    """rows: (alder, val, delivery_id, minutes)."""
    t0 = datetime.datetime(2024, 1, 1)
    data = [("R", a, "G", "1", "2000", "BE0101N1", v, d, t0 + datetime.timedelta(minutes=m)) for a, v, d, m in rows]
    return spark.createDataFrame(data, schemas.POPULATION_CUBE)


def test_latest_release_per_cell(spark):
    df = cube(
        spark,
        [
            ("0", "5", 1, 0),
            ("0", "6", 2, 10),
            ("0", "6", 2, 10),
            ("1", "7", 3, 5),
            ("1", "8", 4, 5),
            ("2", "1", 9, 30),
            ("2", "..", 5, 40),
        ],
    )
    cur = {r.alder: (r.val, r.delivery_id) for r in C.latest_release(df).collect()}
    assert cur == {"0": ("6", 2), "1": ("8", 4), "2": ("..", 5)}
    totals = C.eliminate_dimensions(C.current_counts(df, "BE0101N1"), ["region"]).collect()
    assert totals[0].population == 14


def test_counted_values(spark):
    df = spark.createDataFrame([(v,) for v in [" 12 ", "+7", "007", "-3", "..", "", "1.5", "1e3", None, "1_000"]], "v string")
    got = [r[0] for r in df.select(C.counted_long("v")).collect()]
    assert got == [12, 7, 7, -3, None, None, None, None, None, None]


def test_cell_problems_in_order(spark):
    t0 = datetime.datetime(2024, 1, 1)
    rows = [
        ("R", None, "G", "1", "2000", "BE0101N1", "x"),
        ("R", "05", "G", "1", "2000", "BE0101N1", "1"),
        ("R", "100+", "G ", "1", "2000", "BE0101N1", "1"),
        ("R", "100+", "ÄNKL", "1", "200", "BE0101N1", "1"),
        ("R", "99", "OG", "1", "2000", "BE0101N2", ".."),
        ("R", "0", "SK", "2", "2000", "BE0101N1", " -4 "),
    ]
    df = spark.createDataFrame([(*r, 1, t0) for r in rows], schemas.POPULATION_CUBE)
    got = [r.reason for r in C.quarantine_cells(df).orderBy("val").collect()]
    assert sorted(got) == sorted(["null_dimension", "unknown_code", "unknown_code", "unknown_code", "bad_value"])
