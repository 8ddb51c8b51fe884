"""The command-line runner knows every job and runs one."""

from cubewright.__main__ import main
from cubewright.plans.catalog import jobs


def test_catalog_lists_the_jobs():
    names = set(jobs())
    assert {"population_report", "build_panel", "cube_total_over_age", "load_serving_stream"} <= names
    assert not any(n.startswith("start_") for n in names)


def test_runner_writes_a_result(spark, data_root, tmp_path):
    out = str(tmp_path / "report")
    assert main(["population_report", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
