"""The population report over the serving table, and its series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.operators import report as RP
from cubewright.sources.tables import read_table


def _serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "population_data")


def population_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female population per year, ascending year, null year first."""
    return RP.sort_by_year(RP.population_report(_serving(spark, tables_dir)))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two labelled lines of the population chart, by series then year."""
    series = RP.chart_series(RP.population_report(_serving(spark, tables_dir)))
    return series.orderBy("series", F.col("year").asc_nulls_first())


def population_report_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female population per area and year."""
    report = RP.population_report(_serving(spark, tables_dir), by=["region_code"])
    return RP.sort_by_year(report, by=["region_code"])


def report_series_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as three aligned arrays (years, male, female)."""
    report = RP.population_report(_serving(spark, tables_dir))
    return RP.collect_series(report, names={"year": "years"})


def region_series_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, aligned year, male and female arrays for one chart per area."""
    report = RP.population_report(_serving(spark, tables_dir), by=["region_code"])
    return RP.collect_series(report, by=["region_code"], names={"year": "years"})


def zip_series_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's aligned arrays zipped back into rows, in array order."""
    arrays = report_series_arrays(spark, tables_dir)
    return RP.zip_series(
        arrays, {"years": "year", "male_population": "male_population", "female_population": "female_population"}
    )
