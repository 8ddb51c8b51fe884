"""SQL over the registered views gives the same answers as the jobs."""

from cubewright.plans import cube_jobs, report_jobs, serving_jobs
from cubewright.sources.views import register_views
from tests.oracle import assert_same_rows

REPORT_SQL = """
SELECT year,
       SUM(CASE WHEN gender_code = 1 THEN total_population ELSE 0 END) AS male_population,
       SUM(CASE WHEN gender_code = 2 THEN total_population ELSE 0 END) AS female_population
FROM {table}
GROUP BY year
ORDER BY year
"""


def test_report_sql_over_views(spark, data_root):
    tables = f"{data_root}/odd"
    names = register_views(spark, tables, prefix="v_")
    assert "v_population_data" in names and "v_current_cells" in names
    assert_same_rows(
        spark.sql(REPORT_SQL.format(table="v_population_data")).collect(),
        report_jobs.population_report(spark, tables).collect(),
        ordered=True,
    )
    assert_same_rows(
        spark.sql(REPORT_SQL.format(table="v_serving_current")).collect(),
        serving_jobs.report_from_messages(spark, tables).collect(),
        ordered=True,
    )
    totals = spark.sql(
        "SELECT region, civilstand, kon, ar, SUM(count) AS population FROM v_current_cells GROUP BY region, civilstand, kon, ar"
    )
    assert_same_rows(totals.collect(), cube_jobs.cube_total_over_age(spark, tables).collect())
    assert spark.sql("SELECT COUNT(*) FROM v_chosen_cells").first()[0] > 0
