"""Questions answered straight from the long population cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.operators import cube as C
from cubewright.operators.report import SEXES, conditional_sum, sort_by_year
from cubewright.sources.tables import read_finely, read_table
from cubewright.specs import POPULATION_MEASURE

# The panel's civil-status request: OG unmarried, G married, SK divorced;
# sex 1 male, 2 female.
STATUS_ITEMS = ("OG", "G", "SK")
SEX_ITEMS = ("1", "2")


def _cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "population_cube")


def _dealt_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.deal_out(read_finely(spark, tables_dir, "population_cube"))


def cube_filter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cube rows of the three requested civil statuses and both sexes."""
    return C.filter_items(_cube(spark, tables_dir), {"civilstand": STATUS_ITEMS, "kon": SEX_ITEMS})


def cube_filter_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cube rows of the population-count measure, without the measure code."""
    return C.filter_measure(_cube(spark, tables_dir), POPULATION_MEASURE)


def cube_latest_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per cell, from its latest published delivery."""
    return C.latest_release(_dealt_cube(spark, tables_dir))


def cube_figure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure of every cell with its period of validity, to reproduce a report of any past date."""
    return C.figure_history(_dealt_cube(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.current_counts(_dealt_cube(spark, tables_dir), POPULATION_MEASURE)


def cube_total_over_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current population per area, civil status, sex and year, totalled over age."""
    return C.eliminate_dimensions(_current(spark, tables_dir), ["region", "civilstand", "kon", "ar"])


def cube_national_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three civil statuses by sex and year, totalled over age and area."""
    cells = C.filter_items(_current(spark, tables_dir), {"civilstand": STATUS_ITEMS, "kon": SEX_ITEMS})
    return C.eliminate_dimensions(cells, ["civilstand", "kon", "ar"])


def cube_national_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population by sex and year over every area, age and civil status."""
    cells = C.filter_items(_current(spark, tables_dir), {"kon": SEX_ITEMS})
    return C.eliminate_dimensions(cells, ["kon", "ar"], alias="folkmangd")


def cube_pivot_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw cells pivoted to a mean column per civil status per area, sex and year."""
    rows = _cube(spark, tables_dir).where(F.col("measure") == POPULATION_MEASURE)
    rows = rows.withColumn("count", C.counted_long("val"))
    return C.pivot_mean(rows, ["region", "kon", "ar"], "civilstand", "count", ["G", "OG", "SK"])


def cube_status_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Married, unmarried, divorced and total population per area, sex and year."""
    cur = _current(spark, tables_dir)
    by_status = {"gifta": "G", "ogifta": "OG", "skilda": "SK"}
    totals = cur.groupBy("region", "kon", "ar").agg(
        *[F.sum(F.when(F.col("civilstand") == code, F.col("count"))).alias(name) for name, code in by_status.items()],
        F.sum("count").alias("folkmangd"),
    )
    return totals.select(
        "region",
        F.col("kon").cast("long").alias("kon"),
        F.col("ar").cast("long").alias("ar"),
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in [*by_status, "folkmangd"]],
    )


def cube_to_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving-table rows (total population per area, sex and year) from the cube."""
    totals = C.eliminate_dimensions(_current(spark, tables_dir), ["region", "kon", "ar"], alias="total_population")
    return totals.select(
        F.col("region").alias("region_code"),
        F.col("ar").cast("long").alias("year"),
        F.col("kon").cast("long").alias("gender_code"),
        "total_population",
    )


def cube_cell_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cube rows that cannot be used, each with the first reason it fails."""
    return C.quarantine_cells(_cube(spark, tables_dir)).drop("published_at")


def report_from_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly male/female report straight from the current population counts."""
    report = conditional_sum(_current(spark, tables_dir), ["ar"], "kon", "count", {k: str(v) for k, v in SEXES.items()})
    out = report.select(
        F.col("ar").cast("long").alias("year"),
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in SEXES],
    )
    return sort_by_year(out)


# The cube's net-change measure (reported for the latest years only).
NET_CHANGE_MEASURE = "BE0101N2"


def cube_net_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net population change per area, sex and year from the current cells.

    Summed over ages and every civil-status code; null when no figure of the
    group counts. Figures may be negative.
    """
    cur = C.current_counts(_dealt_cube(spark, tables_dir), NET_CHANGE_MEASURE)
    totals = C.eliminate_dimensions(cur, ["region", "kon", "ar"], alias="net_change")
    return totals.select(
        "region", F.col("kon").cast("long").alias("kon"), F.col("ar").cast("long").alias("ar"), "net_change"
    )


def cube_revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each area's population counts were revised, per year.

    Per cell of the population-count measure, the first release (earliest
    publication, then smaller delivery id) is compared with the current one.
    Per (area, year): ``cells``, ``redelivered_cells`` (first and current
    release come from different deliveries), ``revised_cells`` (re-delivered
    and the counted figure changed, a missing figure counting as a value) and
    ``total_abs_revision`` (sum of |current - first| where both count; 0 if
    none). One min/max aggregate per cell, where its rows meet, then a
    partial-aggregated total per area and year.
    """
    dims = list(C.CELL_DIMENSIONS)
    cells = C.complete_cells(_dealt_cube(spark, tables_dir).where(F.col("measure") == POPULATION_MEASURE))
    release = F.struct("published_at", "delivery_id", "val")
    per_cell = cells.groupBy(F.xxhash64(*dims).alias("_cell_hash"), *dims).agg(
        F.min(release).alias("_first"), F.max(release).alias("_current")
    )
    first_n, current_n = C.counted_long("_first.val"), C.counted_long("_current.val")
    redelivered = F.col("_first.delivery_id") != F.col("_current.delivery_id")
    revised = redelivered & ~first_n.eqNullSafe(current_n)
    summary = per_cell.groupBy("region", "ar").agg(
        F.count("*").alias("cells"),
        F.count(F.when(redelivered, F.lit(1))).alias("redelivered_cells"),
        F.count(F.when(revised, F.lit(1))).alias("revised_cells"),
        F.coalesce(F.sum(F.when(revised, F.abs(current_n - first_n))), F.lit(0).cast("long")).alias("total_abs_revision"),
    )
    return summary.select("region", F.col("ar").cast("long").alias("ar"), "cells", "redelivered_cells", "revised_cells", "total_abs_revision")


def cube_delivery_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: its publication time and its rows by first problem.

    ``rows`` counts every row (repeats included); ``null_dimension_rows``,
    ``unknown_code_rows`` and ``bad_value_rows`` count rows by the first
    reason they cannot be used (as in the cell quarantine), ``usable_rows``
    the rest. A single aggregate per delivery, reduced map-side.
    """
    cube = _cube(spark, tables_dir).withColumn("_problem", C.cell_problem())
    counts = {
        "null_dimension_rows": "null_dimension",
        "unknown_code_rows": "unknown_code",
        "bad_value_rows": "bad_value",
    }
    return cube.groupBy("delivery_id").agg(
        F.max("published_at").alias("published_at"),
        F.count("*").alias("rows"),
        *[F.count(F.when(F.col("_problem") == reason, F.lit(1))).alias(name) for name, reason in counts.items()],
        F.count(F.when(F.col("_problem").isNull(), F.lit(1))).alias("usable_rows"),
    )
