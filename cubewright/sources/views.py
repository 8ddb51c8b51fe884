"""The tables and the main derived relations as SQL views.

For teams that query in SQL: after ``register_views(spark, tables_dir)``,
``spark.sql`` sees the input tables under their names plus
``current_cells`` (the current release of each cube cell with its counted
figure), ``chosen_cells`` (named, typed cells of each request's chosen
response) and ``serving_current`` (the serving rows of each area's newest
queue snapshot). The views are lazy plans, so Catalyst optimises a query
over them like any other.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cubewright import schemas
from cubewright.operators import cube as C
from cubewright.operators import messages as M
from cubewright.operators import responses as R
from cubewright.sources.tables import read_specs, read_table
from cubewright.specs import POPULATION_MEASURE


def register_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Create or replace the temporary views; returns their names."""
    names = []
    for table in schemas.TABLES:
        read_table(spark, tables_dir, table).createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    cube = read_table(spark, tables_dir, "population_cube")
    C.current_counts(cube, POPULATION_MEASURE).createOrReplaceTempView(prefix + "current_cells")
    responses = read_table(spark, tables_dir, "cube_responses")
    R.chosen_cells(responses, read_specs(spark, tables_dir)).createOrReplaceTempView(prefix + "chosen_cells")
    serving = M.serving_rows(M.current_messages(read_table(spark, tables_dir, "panel_messages")))
    serving.createOrReplaceTempView(prefix + "serving_current")
    return names + [prefix + n for n in ("current_cells", "chosen_cells", "serving_current")]
