"""The panel build on hand-made responses: means, gaps, failed fetches, bad cells."""

import pytest

from cubewright.operators import panel as P
from cubewright.operators import responses as R
from cubewright.plans.panel_jobs import panel_from_responses
from cubewright.specs import panel_keys
from tests.helpers import SPECS, body, panel_inputs, panel_responses, responses

COLUMNS = ["region", "kon", "ar", "gifta", "ogifta", "skilda", "levande_fodda", "doda", "folkmangd"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_panel_means_truncate_and_gaps_become_zero(spark):
    panel = panel_from_responses(panel_responses(spark), SPECS)
    assert panel.columns == COLUMNS
    assert rows(panel) == [
        ("A", 1, 1999, 0, 0, 0, 0, 4, 39),
        ("A", 1, 2000, 11, 20, 3, 5, 0, 40),
        ("A", 2, 2000, 0, 21, 0, 0, 0, 30),
        ("A", 2, 2001, 0, 0, 0, 6, 0, 0),
    ]


@pytest.mark.parametrize("status", [500, 204])
def test_failed_dataset_drops_its_columns(spark, status):
    resp = panel_responses(spark, status={"doda": status})
    panel = panel_from_responses(resp, SPECS)
    assert "doda" not in panel.columns and len(panel.columns) == 8
    assert ("A", 1, 1999, 0, 0, 0, 0, 39) in rows(panel)
    rejected = R.rejected_requests(resp).collect()
    assert [(r.dataset, r.attempts, r.last_status) for r in rejected] == [("doda", 1, status)]


def test_failed_pivot_dataset_drops_status_columns(spark):
    panel = panel_from_responses(panel_responses(spark, status={"civilstand": 500}), SPECS)
    assert panel.columns == ["region", "kon", "ar", "levande_fodda", "doda", "folkmangd"]


def test_every_fetch_failing_is_an_error(spark):
    resp = panel_responses(spark, status={s.dataset: 503 for s in SPECS})
    with pytest.raises(ValueError, match="no dataset"):
        panel_from_responses(resp, SPECS)


@pytest.mark.parametrize("bad", [[".."], ["1.5"], [], ["1e3"], [""]])
def test_non_integer_value_fails(spark, bad):
    inputs = panel_inputs()
    inputs["levande_fodda"] = [(["A", "1", "2000"], bad)]
    with pytest.raises(Exception, match="malformed response cell"):
        panel_from_responses(panel_responses(spark, inputs), SPECS).collect()


@pytest.mark.parametrize("key", [["A", "1"], ["A", "1", "2000", "x"], ["A", None, "2000"]])
def test_key_of_wrong_shape_fails(spark, key):
    inputs = panel_inputs()
    inputs["levande_fodda"] = [(key, ["5"])]
    with pytest.raises(Exception, match="malformed response cell"):
        panel_from_responses(panel_responses(spark, inputs), SPECS).collect()


def test_repeated_key_multiplies_rows(spark):
    inputs = panel_inputs()
    inputs["levande_fodda"] = inputs["levande_fodda"] + [(["A", "1", "2000"], ["7"])]
    panel = panel_from_responses(panel_responses(spark, inputs), SPECS)
    males_2000 = [r for r in rows(panel) if r[1:3] == (1, 2000)]
    assert sorted(r[6] for r in males_2000) == [5, 7]
    assert sum(r[8] for r in males_2000) == 80


def test_keys_match_as_text_before_the_cast(spark):
    inputs = panel_inputs()
    inputs["levande_fodda"] = [(["A", "01", "2000"], ["5"]), (["A", "2", "2001"], ["6"])]
    panel = panel_from_responses(panel_responses(spark, inputs), SPECS)
    assert len(rows(panel)) == 5
    assert sorted(r[6] for r in rows(panel) if r[1:3] == (1, 2000)) == [0, 5]


@pytest.mark.parametrize("text", ["{bad", "{}", '{"data":[]}', '{"data":null}', "[1, 2]"])
def test_malformed_chosen_body_fails(spark, text):
    resp = panel_responses(spark, bodies={"doda": text})
    with pytest.raises(Exception):
        panel_from_responses(resp, SPECS).collect()


def test_malformed_body_of_an_older_fetch_is_not_used(spark):
    resp = responses(
        spark,
        [
            (1, 10, "folkmangd", 200, "{bad", 0),
            (2, 10, "folkmangd", 200, body([(["A", "1", "2000"], ["40"])]), 5),
        ],
    )
    assert rows(panel_from_responses(resp, SPECS)) == [("A", 1, 2000, 40)]


def test_latest_fetch_wins_and_ties_go_to_larger_id(spark):
    resp = responses(
        spark,
        [
            (1, 10, "folkmangd", 200, body([(["A", "1", "2000"], ["1"])]), 9),
            (3, 10, "folkmangd", 200, body([(["A", "1", "2000"], ["3"])]), 9),
            (2, 10, "folkmangd", 200, body([(["A", "1", "2000"], ["2"])]), 1),
            (4, 10, "folkmangd", 500, "<html>", 20),
        ],
    )
    assert rows(panel_from_responses(resp, SPECS)) == [("A", 1, 2000, 3)]
    chosen = R.choose_responses(resp).collect()
    assert [(r.response_id, r.ok_fetches) for r in chosen] == [(3, 3)]


def test_unknown_dataset_tag_fails_dispatch(spark):
    resp = responses(spark, [(1, 10, "mystery", 200, body([(["A", "1", "2000"], ["1"])]), 0)])
    cells = R.envelope_cells(R.choose_bodies(resp))
    with pytest.raises(Exception, match="malformed response cell|Unknown data type"):
        R.unpack_cells(cells, SPECS).collect()


def test_union_merge_equals_chained_full_outer_joins(spark):
    inputs = panel_inputs()
    inputs["levande_fodda"] = inputs["levande_fodda"] + [(["A", "1", "2000"], ["7"]), (["B", "1", "2000"], ["1"])]
    inputs["doda"] = inputs["doda"] + [(["A", "1", "2000"], ["2"]), (["A", "1", "2000"], ["3"])]
    cells = R.chosen_cells(panel_responses(spark, inputs), SPECS)
    keys = panel_keys(SPECS)
    merged = P.merge_full_outer(cells, SPECS, keys)
    tables = [P.status_table(cells, SPECS[0], keys, labelled=True)] + [P.measure_table(cells, s, keys) for s in SPECS[1:]]
    joined = P.full_outer_join_many(tables, keys)
    assert rows(merged.select(*joined.columns)) == rows(joined)


def test_full_outer_join_null_safe_option(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x long")
    right = spark.createDataFrame([(None, 10), ("b", 20)], "k string, y long")
    plain = rows(P.full_outer_join(left, right, ["k"]).fillna("~", ["k"]))
    assert len(plain) == 4
    safe = rows(P.full_outer_join(left, right, ["k"], null_safe=True).fillna("~", ["k"]))
    assert safe == [("a", 2, None), ("b", None, 20), ("~", 1, 10)]


def test_fill_zero_covers_strings_and_nan(spark):
    df = spark.createDataFrame([(None, None, float("nan"))], "s string, n long, d double")
    assert P.fill_missing_zero(df).collect()[0] == ("0", 0, 0.0)


def test_rename_ignores_absent_columns(spark):
    df = spark.createDataFrame([(1, 2)], "G long, x long")
    assert P.rename_columns(df, {"G": "gifta", "OG": "ogifta"}).columns == ["gifta", "x"]


def test_national_panel_sums_over_areas(spark):
    inputs = panel_inputs()
    inputs["folkmangd"] = inputs["folkmangd"] + [(["B", "1", "2000"], ["60"])]
    cells = R.chosen_cells(panel_responses(spark, inputs), SPECS)
    national = {(r.kon, r.ar): r for r in P.national_panel(cells, SPECS).collect()}
    assert national[(1, 2000)].folkmangd == 100
    assert national[(1, 2000)].gifta == 23
    assert (2, 1990) not in national


def test_rebuilding_into_the_same_folder_replaces_the_panel(spark, data_root, tmp_path):
    from cubewright.plans import panel_jobs

    tables = f"{data_root}/sf0.001"
    out = str(tmp_path / "panel")
    first = sorted(tuple(r) for r in panel_jobs.build_panel(spark, tables, out).collect())
    second = sorted(tuple(r) for r in panel_jobs.build_panel(spark, tables, out).collect())
    assert first == second and len(first) > 0
    assert spark.read.parquet(f"{out}/rejects").count() >= 0


def test_only_one_leading_bom_is_removed(spark):
    twice = "\ufeff" + body([(["A", "1", "2000"], ["40"])], bom=True)
    resp = responses(spark, [(1, 10, "folkmangd", 200, twice, 0)])
    with pytest.raises(Exception):
        panel_from_responses(resp, SPECS).collect()
    once = responses(spark, [(1, 10, "folkmangd", 200, body([(["A", "1", "2000"], [" +040 "])], bom=True), 0)])
    assert rows(panel_from_responses(once, SPECS)) == [("A", 1, 2000, 40)]


def test_validation_names_the_first_problem(spark):
    from cubewright.operators.responses import validate_responses

    # Bodies made up for the test, one per problem.
    resp = responses(
        spark,
        [
            (1, 10, "folkmangd", 500, "<html>", 0),
            (2, 10, "folkmangd", 200, "[1]", 1),
            (3, 10, "folkmangd", 200, '{"data": []}', 2),
            (4, 10, "folkmangd", 200, body([(["A", "1"], ["4"])]), 3),
            (5, 10, "folkmangd", 200, body([(["A", "1", "2000"], ["1.5"])]), 4),
            (6, 10, "folkmangd", 200, body([(["A", "1", "2000"], [" 7 "])], bom=True), 5),
            (6, 10, "folkmangd", 200, body([(["A", "1", "2000"], [" 7 "])], bom=True), 5),
            (7, 10, "folkmangd", 200, None, 6),
            (8, 10, "folkmangd", 200, body([(["A", "1", "2000"], ["7"])]) + " more", 7),
        ],
    )
    got = {r.response_id: (r.problem, r.has_bom) for r in validate_responses(resp, SPECS).collect()}
    assert got == {
        1: ("status", False),
        2: ("invalid_json", False),
        3: ("no_data", False),
        4: ("bad_key", False),
        5: ("bad_value", False),
        6: (None, True),
        7: ("invalid_json", False),
        8: ("invalid_json", False),
    }


# Bodies made up for the tests: more text behind a whole object, two objects, none, a bare number.
CELLS = body([(["A", "1", "2000"], ["7"])])
MALFORMED = [CELLS + " more", CELLS + "] more", CELLS + "]] more", f"{CELLS},{CELLS}", f"{CELLS}],[{CELLS}", "", None, "[]", "7"]
BARE_NUMBER = CELLS.replace('"7"', "7")


@pytest.mark.parametrize("text", [*MALFORMED, BARE_NUMBER])
def test_malformed_chosen_body_fails(spark, text):
    resp = responses(spark, [(1, 10, "folkmangd", 200, text, 0)])
    with pytest.raises(Exception, match="no data cells|MALFORMED|is no string"):
        R.chosen_cells(resp, SPECS).collect()


def test_validation_agrees_with_the_panel(spark):
    repeated = CELLS[:-1] + ', "comments": [{"values": [1]}]}'
    texts = [*MALFORMED, BARE_NUMBER, repeated, CELLS]
    resp = responses(spark, [(i, i, "folkmangd", 200, text, 0) for i, text in enumerate(texts)])
    problems = [r.problem for r in R.validate_responses(resp, SPECS).orderBy("response_id").collect()]
    assert problems == ["invalid_json"] * len(MALFORMED) + ["bad_value", None, None]
    assert R.chosen_cells(resp.where(f"response_id > {len(MALFORMED)}"), SPECS).count() == 2
