"""Physical-plan properties: no Python in batch jobs, pushdown, shuffle counts."""

import contextlib
import io

import pytest
from cubewright.plans import cube_jobs
from cubewright.plans.panel_jobs import panel_from_responses
from cubewright.sources.tables import read_specs, read_table

# The report arrays are one row by definition; they gather the aggregated,
# year-bounded report into a single task on purpose.
SINGLE_ROW = {"report_series_arrays", "zip_series_roundtrip"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [cube_jobs.cube_total_over_age, cube_jobs.report_from_cube, cube_jobs.cube_national_status])
def test_measure_filter_reaches_the_scan(spark, data_root, job):
    pushed = [line for line in plan_text(job(spark, f"{data_root}/sf0.001")).splitlines() if "PushedFilters" in line]
    assert pushed and all("EqualTo(measure,BE0101N1)" in line for line in pushed)


def test_national_status_filters_reach_the_scan(spark, data_root):
    plan = plan_text(cube_jobs.cube_national_status(spark, f"{data_root}/sf0.001"))
    assert "In(civilstand, [G,OG,SK])" in plan and "In(kon, [1,2])" in plan


def test_panel_merge_is_two_shuffles_and_reads_no_unused_column(spark, data_root):
    tables = f"{data_root}/sf0.001"
    plan = plan_text(panel_from_responses(read_table(spark, tables, "cube_responses"), read_specs(spark, tables)))
    exchanges = [line for line in plan.splitlines() if line.strip().startswith("Arguments: hashpartitioning")]
    assert len(exchanges) == 2
    assert "url" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_latest_per_key_is_reduced_map_side(spark, data_root):
    from cubewright.operators import cube as C
    from cubewright.operators import messages as M
    from cubewright.operators import responses as R

    tables = f"{data_root}/sf0.001"
    for df in (
        C.latest_release(read_table(spark, tables, "population_cube")),
        R.choose_bodies(read_table(spark, tables, "cube_responses")),
        M.current_messages(read_table(spark, tables, "panel_messages")),
    ):
        plan = plan_text(df)
        assert "partial_max" in plan, plan


def test_bucketed_cube_needs_no_shuffle_for_totals_over_age(spark, data_root):
    from cubewright.operators import cube as C
    from cubewright.sources.tables import write_bucketed
    from cubewright.specs import POPULATION_MEASURE
    from tests.oracle import assert_same_rows

    cube = read_table(spark, f"{data_root}/odd", "population_cube")
    write_bucketed(cube, "cube_bucketed", buckets=8)
    keys = ["region", "civilstand", "kon", "ar"]

    def totals(df):
        return C.eliminate_dimensions(C.current_counts(df, POPULATION_MEASURE), keys)

    bucketed = totals(spark.table("cube_bucketed"))
    assert "Exchange" not in plan_text(bucketed)
    assert_same_rows(bucketed.collect(), totals(cube).collect())
