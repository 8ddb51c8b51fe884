"""Data-quality checks across deliveries of the same statistic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.operators import areas as A
from cubewright.operators import cube as C
from cubewright.operators import outliers as O
from cubewright.operators import responses as R
from cubewright.sources.tables import read_finely, read_specs, read_table
from cubewright.specs import POPULATION_MEASURE

KEYS = ["region", "kon", "ar"]


def panel_cube_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the API's total population with the cube's current counts.

    Per area, sex and year: the total from the chosen population responses
    (their cells summed per key) against the cube's current population counts
    summed over ages and statuses. ``status`` is 'match', 'differs',
    'api_only' or 'cube_only'. Both sides are aggregated on the same text keys,
    so the full outer join reuses their partitioning instead of shuffling again.
    """
    specs = read_specs(spark, tables_dir)
    cells = R.chosen_cells(read_table(spark, tables_dir, "cube_responses"), specs, ("folkmangd",))
    api = cells.groupBy(*KEYS).agg(F.sum("value").alias("api_population"), F.lit(True).alias("_in_api"))
    current = C.current_counts(C.deal_out(read_finely(spark, tables_dir, "population_cube")), POPULATION_MEASURE)
    cube = current.groupBy(*KEYS).agg(F.sum("count").alias("cube_population"), F.lit(True).alias("_in_cube"))
    joined = api.join(cube, KEYS, "full")
    status = (
        F.when(F.col("_in_cube").isNull(), F.lit("api_only"))
        .when(F.col("_in_api").isNull(), F.lit("cube_only"))
        .when(F.col("api_population").eqNullSafe(F.col("cube_population")), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "region",
        F.col("kon").cast("long").alias("kon"),
        F.col("ar").cast("long").alias("ar"),
        "api_population",
        "cube_population",
        (F.col("api_population") - F.col("cube_population")).alias("difference"),
        status.alias("status"),
    )


def area_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each area's newest figures have come, and which stage is behind."""
    names = ("population_cube", "cube_requests", "cube_responses", "panel_messages", "population_data")
    return A.freshness(*(read_table(spark, tables_dir, name) for name in names))


def suspect_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel figures that break with their own time series, to check before publishing."""
    specs = read_specs(spark, tables_dir)
    return O.suspect_figures(R.chosen_cells(read_table(spark, tables_dir, "cube_responses"), specs, ordered=True), specs)
