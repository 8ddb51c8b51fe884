"""Tables stored as folders of part files, and catalogues that do not match the data."""

import pytest
from pyspark.sql import functions as F

from cubewright.operators.responses import present_datasets
from cubewright.plans.panel_jobs import panel_from_responses
from cubewright.plans.report_jobs import population_report
from cubewright.sources.tables import read_specs, read_table
from cubewright.streaming.report_stream import population_report_stream


def test_stream_reads_a_folder_of_part_files(spark, data_root, tmp_path):
    rows = read_table(spark, f"{data_root}/sf0.001", "population_data")
    rows.repartition(3).write.parquet(str(tmp_path / "population_data.parquet"))
    expected = population_report(spark, str(tmp_path)).collect()
    assert expected and population_report_stream(spark, str(tmp_path)).collect() == expected


def test_many_other_tags_do_not_hide_a_dataset(spark, data_root):
    specs = read_specs(spark, f"{data_root}/sf0.001")
    tags = [("folkmangd", 200)] + [(f"other{i}", 200) for i in range(2000)]
    responses = spark.createDataFrame(tags, "dataset string, status int")
    assert [s.dataset for s in present_datasets(responses, specs)] == ["folkmangd"]


def test_a_response_with_an_unlisted_tag_fails_the_panel(spark, data_root):
    specs = read_specs(spark, f"{data_root}/sf0.001")
    responses = read_table(spark, f"{data_root}/sf0.001", "cube_responses")
    one = responses.where("status = 200 and dataset = 'doda'").limit(1)
    odd = one.withColumn("dataset", F.lit("unlisted")).withColumn("request_id", F.lit(-1).cast("long"))
    with pytest.raises(Exception, match="unlisted|dataset"):
        panel_from_responses(responses.union(odd), specs).collect()
