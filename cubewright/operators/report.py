"""The population report and the series behind its table and chart.

The report answers "male and female population per year" with a conditional
sum: rows of other (or null) sex codes add 0, null totals are skipped, so a
year is null only when every row of it is male with a null total.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.functions import case_when_zero

SEXES = {"male_population": 1, "female_population": 2}

# Labels of the two lines of the population chart.
CHART_LABELS = {"male_population": "Male Population", "female_population": "Female Population"}


def conditional_sum(
    df: DataFrame,
    by: Iterable[str],
    selector: str,
    value: str,
    codes: Mapping[str, object],
) -> DataFrame:
    """``sum(CASE WHEN selector = code THEN value ELSE 0 END)`` per alias.

    Groups whose rows carry only other codes still appear, with zeros.
    """
    return df.groupBy(*by).agg(
        *[F.sum(case_when_zero(selector, code, value)).alias(alias) for alias, code in codes.items()]
    )


def population_report(
    serving: DataFrame,
    by: Iterable[str] = (),
    year: str = "year",
    selector: str = "gender_code",
    value: str = "total_population",
) -> DataFrame:
    """Male and female population per year (and per ``by`` columns), unordered.

    A null year forms its own group. Sort with :func:`sort_by_year`.
    """
    return conditional_sum(serving, [*by, year], selector, value, SEXES)


def sort_by_year(report: DataFrame, by: Iterable[str] = (), year: str = "year") -> DataFrame:
    """Ascending year (null year first), after any leading ``by`` columns."""
    return report.orderBy(*[F.col(c).asc() for c in by], F.col(year).asc_nulls_first())


def chart_series(report: DataFrame, x: str = "year", labels: Mapping[str, str] = CHART_LABELS) -> DataFrame:
    """Unpivot report columns into labelled ``(x, series, population)`` rows."""
    renamed = report.select(x, *[F.col(c).alias(label) for c, label in labels.items()])
    return renamed.unpivot(x, list(labels.values()), "series", "population")


def _year_first(year: Column) -> Column:
    # Null year sorts first, then ascending years.
    return F.struct(year.isNotNull().alias("_has"), year.alias("_y"))


def collect_series(
    report: DataFrame,
    order: str = "year",
    columns: Iterable[str] = ("male_population", "female_population"),
    by: Iterable[str] = (),
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Transpose ordered report rows into aligned arrays, one row per ``by`` group.

    Each group holds one element per distinct ``order`` value, so collect only
    after the report is aggregated: the arrays are bounded by the number of
    years, never by the input size.
    """
    columns = list(columns)
    names = dict(names or {})
    entry = F.struct(
        _year_first(F.col(order)).alias("_k"),
        F.col(order).alias(order),
        *[F.col(c).alias(c) for c in columns],
    )
    grouped = report.groupBy(*by).agg(F.sort_array(F.collect_list(entry)).alias("_s"))
    return grouped.select(*by, *[F.transform("_s", _field(c)).alias(names.get(c, c)) for c in [order, *columns]])


def _field(name: str):
    # A one-argument lambda: F.transform reads a second argument as the index.
    return lambda e: e[name]


def zip_series(df: DataFrame, arrays: Mapping[str, str], position: str | None = None) -> DataFrame:
    """Zip parallel arrays back into rows, stopping at the shortest array.

    ``arrays`` maps array column -> output column. Rows keep array order; with
    ``position`` the 0-based index is kept as a column too.
    """
    names = list(arrays)
    shortest = F.least(*[F.size(a) for a in names])
    zipped = F.arrays_zip(*[F.slice(a, 1, shortest).alias(arrays[a]) for a in names])
    out = df.select(F.posexplode(zipped).alias("_pos", "_row")).select(
        "_pos", *[F.col(f"_row.{arrays[a]}").alias(arrays[a]) for a in names]
    )
    out = out.orderBy("_pos")
    return out.withColumnRenamed("_pos", position) if position else out.drop("_pos")
