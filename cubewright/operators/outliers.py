"""Figures that break with their own time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubewright.functions import strict_long
from cubewright.specs import DatasetSpec, by_dataset

# The spread of normally distributed figures, as a multiple of their median distance from the median.
NORMAL_SPREAD = 1.4826


def _median(values: Column) -> Column:
    """The middle of a sorted array, or the mean of the middle two."""
    size = F.size(values)
    return (F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))) / 2


def suspect_figures(cells: DataFrame, specs: tuple[DatasetSpec, ...], years: int = 3, limit: float = 3.0) -> DataFrame:
    """Panel figures far from those of the years around them.

    ``cells`` are typed response cells with the order of their responses; of a
    repeated key the last counts. A figure is compared with its measure's
    figures for the same area and sex, up to ``years`` years before and after,
    its own included. ``expected`` is their median and ``spread`` their median
    distance from it. A figure is suspect beyond ``limit`` times the normal
    spread, or times the square root of ``expected`` if that is larger, as small
    counts vary by chance. Missing years are left out.

    A window holds one figure a year, so its array stays small.
    """

    def measure_of(spec: DatasetSpec) -> Column:
        if not spec.pivot_dim:
            return F.lit(spec.measures[0])
        measure = F.lit(None).cast("string")
        for code, label in spec.labels:
            measure = F.when(F.col(spec.pivot_dim) == code, label).otherwise(measure)
        return measure

    key = ["measure", "region", "kon", "ar"]
    last = F.max(F.struct("fetched_at", "response_id", "position", "value"))["value"].alias("value")
    figures = (
        cells.withColumn("measure", by_dataset(specs, measure_of))
        .where(F.col("measure").isNotNull())
        .withColumns({"kon": strict_long("kon", "sex"), "ar": strict_long("ar", "year")})
        .groupBy(*key)
        .agg(last)
    )
    around = Window.partitionBy("measure", "region", "kon").orderBy("ar").rangeBetween(-years, years)
    distance = lambda v: F.abs(v - F.col("expected"))
    allowed = F.greatest(NORMAL_SPREAD * F.col("spread"), F.sqrt(F.greatest("expected", F.lit(0.0))))
    return (
        figures.withColumn("near", F.sort_array(F.collect_list(F.col("value").cast("double")).over(around)))
        .withColumn("expected", _median(F.col("near")))
        .withColumn("distances", F.sort_array(F.transform("near", distance)))
        .withColumn("spread", _median(F.col("distances")))
        .where(distance(F.col("value")) > limit * allowed)
        .select(*key, "value", "expected", "spread")
    )
