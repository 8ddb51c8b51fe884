"""Operators over the long population cube.

The cube holds one row per leaf cell per delivery: the dimension codes
(region, age, civil status, sex, year), a measure code and the figure as text.
A cell can be re-delivered with revised figures, so most questions are asked
of the *current* release of each cell.

Skew: one area can hold a large share of all rows (it is re-delivered many
times). Rows are dealt by more than the area, or reduced map-side first
(partial aggregation), so no single task ever has to hold a hot area's rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.functions import counted_long, integer_text

CELL_DIMENSIONS = ("region", "alder", "civilstand", "kon", "ar", "measure")
# What totals over age keep.
CELL_GROUP = ("region", "civilstand", "kon", "ar")


def filter_items(cube: DataFrame, selections: Mapping[str, Iterable[str]]) -> DataFrame:
    """Keep rows whose code is one of the listed items, for every dimension given.

    Comparison is exact (case and spaces matter); null codes never match.
    Dimensions not in ``selections`` are not filtered. An empty item list
    would select nothing, so it is rejected: an empty selection means
    "total over this dimension" (see :func:`eliminate_dimensions`).
    """
    cond = F.lit(True)
    for dim, codes in selections.items():
        codes = list(codes)
        if not codes:
            raise ValueError(f"empty item selection for {dim!r}; eliminate the dimension instead")
        cond = cond & F.col(dim).isin(codes)
    return cube.where(cond)


def filter_measure(cube: DataFrame, code: str, measure_col: str = "measure") -> DataFrame:
    """Keep one measure and drop the measure code from the rows."""
    return cube.where(F.col(measure_col) == F.lit(code)).drop(measure_col)


def complete_cells(cube: DataFrame, dims: Iterable[str] = CELL_DIMENSIONS) -> DataFrame:
    """Drop rows with a null in any cell dimension."""
    cond = F.lit(True)
    for d in dims:
        cond = cond & F.col(d).isNotNull()
    return cube.where(cond)


def deal_out(cube: DataFrame, by: Iterable[str] = CELL_GROUP, rows: int = 1_000_000) -> DataFrame:
    """``cube`` with all rows of a cell in one partition, dealt by a part of the cell's key.

    A raw cube holds few deliveries of each cell, so reducing cells before a
    shuffle sorts and spills every row and hardly drops any. Dealt first, rows
    are sorted once, in the partition where the cell is reduced. Neighbours in
    a partition share most of their codes, which compresses them well, and
    totals that keep the columns ``by`` need no further shuffle. A much
    re-delivered area still spreads over its groups.

    Partitions get about ``rows`` rows at most, so that a task sorts them in
    memory however large the table is. Filter afterwards: Spark moves filters
    before the shuffle, and counting an unfiltered file reads no column.
    """
    partitions = math.ceil(cube.count() / rows)
    if partitions > int(cube.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return cube.repartition(partitions, *by)
    return cube.repartition(*by)


def latest_release(
    cube: DataFrame,
    dims: Iterable[str] = CELL_DIMENSIONS,
    order: tuple[str, str] = ("published_at", "delivery_id"),
    carry: Iterable[str] = ("val",),
) -> DataFrame:
    """One current row per cell: the row from the latest published delivery.

    Ties on publication time go to the larger delivery id; identical repeated
    rows collapse. Implemented as ``max(struct(order..., carry...))`` per cell,
    an aggregate that Spark reduces map-side before a shuffle, so a cell
    re-delivered many times (or a hot area) never concentrates in one task. For
    a large cube with few deliveries of a cell, see :func:`deal_out`.

    A struct buffer makes this a sort-based aggregate. Area codes share long
    prefixes, so the cell's 64-bit hash leads the grouping key: grouping by
    (hash, cell) is the same grouping as by cell, but the sort then compares
    on a near-unique long prefix instead of on six strings.
    """
    dims = list(dims)
    carry = list(carry)
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])).alias("_cur")
    picked = {c: F.col(f"_cur.{c}").alias(c) for c in [*carry, *order]}
    columns = [c for c in cube.columns if c in dims or c in picked]
    return (
        complete_cells(cube, dims)
        .groupBy(F.xxhash64(*dims).alias("_cell_hash"), *dims)
        .agg(latest)
        .select(*[picked.get(c, F.col(c)) for c in columns])
    )


def figure_history(cube: DataFrame) -> DataFrame:
    """Every figure a cell ever had, with the time from which and until which it held.

    One row per cell and period: ``figure`` (null if the text is no integer),
    the ``delivery_id`` that brought it, ``valid_from`` and ``valid_to`` (null
    for the current figure). Deliveries that repeat the figure before them
    prolong its period, so a cell's periods neither overlap nor leave gaps. Of
    deliveries published at the same time the largest id counts, and of several
    texts in one delivery the largest.

    Copies and same-time deliveries are reduced first. What is left of a cell,
    one row per publication, is read in order without being collected.
    """
    cell = ["_cell_hash", *CELL_DIMENSIONS]
    hashed = complete_cells(cube).withColumn("_cell_hash", F.xxhash64(*CELL_DIMENSIONS))
    published = (
        hashed.groupBy(*cell, "published_at")
        .agg(F.max(F.struct("delivery_id", "val")).alias("_last"))
        .select(*cell, "published_at", "_last.delivery_id", counted_long("_last.val").alias("figure"))
    )
    in_order = Window.partitionBy(*cell).orderBy("published_at")
    before = F.lag(F.struct("figure")).over(in_order)
    changed = published.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("figure").eqNullSafe(F.col("_before.figure"))
    )
    return changed.select(
        *CELL_DIMENSIONS,
        "figure",
        "delivery_id",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(in_order).alias("valid_to"),
    )


def current_counts(cube: DataFrame, measure: str) -> DataFrame:
    """Current cells of one measure, with the figure parsed as ``count``.

    A figure counts when, trimmed of spaces, it is an optional sign and
    digits; '..', null and other text become null (missing). The measure
    filter sits on a grouping column, so Catalyst pushes it below the
    aggregate and into the Parquet scan.
    """
    cur = latest_release(cube.where(F.col("measure") == F.lit(measure)))
    return cur.withColumn("count", counted_long("val"))


def eliminate_dimensions(cells: DataFrame, keep: Iterable[str], value: str = "count", alias: str = "population") -> DataFrame:
    """Total the value over every dimension not in ``keep``.

    Null when no value of the group counts. Partial aggregation runs before the
    shuffle, so national totals over millions of cells move only one row per
    group per task.
    """
    return cells.groupBy(*keep).agg(F.sum(value).alias(alias))


def pivot_mean(
    df: DataFrame,
    index: Iterable[str],
    column: str,
    value: str,
    categories: Iterable[str],
) -> DataFrame:
    """One column per category holding the mean of the matching values.

    Rows whose category is not listed, or whose index has a null, add neither
    a row nor a column; every listed category gets a column. Written as
    ``avg(CASE ...)`` per category: one shuffle, unlike ``pivot`` which needs two.
    """
    index = list(index)
    categories = list(categories)
    cond = F.col(column).isin(categories)
    for k in index:
        cond = cond & F.col(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*index)
        .agg(*[F.avg(F.when(F.col(column) == F.lit(c), F.col(value))).alias(c) for c in categories])
    )


# Codes a usable cube row may carry. Civil status: OG unmarried, G married,
# SK divorced, ÄNKL widowed. Sex: 1 male, 2 female. Measures: BE0101N1
# population count, BE0101N2 net change.
KNOWN_CIVIL_STATUS = ("OG", "G", "SK", "ÄNKL")
KNOWN_SEX = ("1", "2")
KNOWN_MEASURES = ("BE0101N1", "BE0101N2")
# Ages 0 to 99 without leading zeros, and the open class 100+.
KNOWN_AGES = tuple(str(age) for age in range(100)) + ("100+",)
YEAR_PATTERN = r"\A[0-9]{4}\z"


def cell_problem() -> F.Column:
    """The first reason a cube row cannot be used, or null when it can."""
    null_dim = F.lit(False)
    for d in CELL_DIMENSIONS:
        null_dim = null_dim | F.col(d).isNull()
    unknown = (
        ~F.col("civilstand").isin(list(KNOWN_CIVIL_STATUS))
        | ~F.col("kon").isin(list(KNOWN_SEX))
        | ~F.col("measure").isin(list(KNOWN_MEASURES))
        | ~F.col("alder").isin(list(KNOWN_AGES))
        | ~F.col("ar").rlike(YEAR_PATTERN)
    )
    bad_value = F.col("val").isNull() | ~integer_text("val")
    return (
        F.when(null_dim, F.lit("null_dimension"))
        .when(unknown, F.lit("unknown_code"))
        .when(bad_value, F.lit("bad_value"))
    )


def quarantine_cells(cube: DataFrame) -> DataFrame:
    """Rows that cannot be used, each with the first reason it fails (no shuffle)."""
    return cube.withColumn("reason", cell_problem()).where(F.col("reason").isNotNull())
