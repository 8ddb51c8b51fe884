"""Build the integer panel from typed response cells.

Cells come from :func:`cubewright.operators.responses.chosen_cells`: one row
per cell with ``dataset``, the named key parts and an integer ``value``. The
pivoted dataset (civil status) becomes one mean column per status; every other
dataset contributes its value as one column. The tables are merged with full
outer join semantics on the panel keys (text), gaps become 0 and every column
becomes an integer.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubewright.specs import DatasetSpec, panel_keys


def status_table(cells: DataFrame, spec: DatasetSpec, keys: Sequence[str], labelled: bool = False) -> DataFrame:
    """Pivot the cells of one pivoted dataset to one mean column per code.

    Only cells with a listed code count; a key with only other codes gets no
    row. Columns are named by code, or by label with ``labelled``.
    """
    cond = (F.col("dataset") == spec.dataset) & F.col(spec.pivot_dim).isin(list(spec.codes))
    return (
        cells.where(cond)
        .groupBy(*keys)
        .agg(
            *[
                F.avg(F.when(F.col(spec.pivot_dim) == code, F.col("value"))).alias(label if labelled else code)
                for code, label in spec.labels
            ]
        )
    )


def measure_table(cells: DataFrame, spec: DatasetSpec, keys: Sequence[str], name: str | None = None) -> DataFrame:
    """One row per cell of a non-pivoted dataset, the value named by its measure."""
    return cells.where(F.col("dataset") == spec.dataset).select(*keys, F.col("value").alias(name or spec.measures[0]))


def dispatch(cells: DataFrame, specs: tuple[DatasetSpec, ...], keys: Sequence[str]) -> DataFrame:
    """Route cells by dataset tag to their measure, in long form.

    Pivoted datasets give one row per key and listed code (the mean, measure
    named by the code's label); other datasets one row per cell, measure named
    by the tag. A tag missing from the catalogue fails the job.
    """
    known = F.col("dataset").isin([s.dataset for s in specs])
    cells = cells.where(
        F.when(known, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("Unknown data type: "), F.coalesce(F.col("dataset"), F.lit("null"))))
        )
    )
    parts = []
    for s in specs:
        if s.pivot_dim:
            label = F.create_map(*[F.lit(x) for pair in s.labels for x in pair])[F.col(s.pivot_dim)]
            parts.append(
                cells.where((F.col("dataset") == s.dataset) & F.col(s.pivot_dim).isin(list(s.codes)))
                .groupBy("dataset", s.pivot_dim, *keys)
                .agg(F.avg("value").alias("value"))
                .select("dataset", label.alias("measure"), *keys, "value")
            )
        else:
            parts.append(
                cells.where(F.col("dataset") == s.dataset).select(
                    "dataset", F.lit(s.measures[0]).alias("measure"), *keys, F.col("value").cast("double").alias("value")
                )
            )
    return functools.reduce(DataFrame.unionByName, parts)


def full_outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Full outer equi-join with coalesced keys.

    Keys are compared as they are (text stays text, so '01' and '1' differ).
    A key repeated on one side multiplies rows. With ``null_safe`` null keys
    match each other.
    """
    if not null_safe:
        return left.join(right, list(keys), "full")
    cond = functools.reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    joined = left.join(right, cond, "full")
    others = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*[F.coalesce(left[k], right[k]).alias(k) for k in keys], *others)


def full_outer_join_many(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Fold :func:`full_outer_join` over the frames in order; one frame passes through."""
    if not frames:
        raise ValueError("no tables to merge")
    return functools.reduce(lambda a, b: full_outer_join(a, b, keys), frames)


def merge_full_outer(
    cells: DataFrame,
    specs: tuple[DatasetSpec, ...],
    keys: Sequence[str],
) -> DataFrame:
    """The full outer join of every dataset's table, planned as one shuffle.

    Chained full outer joins re-shuffle after every join (a coalesced key loses
    its partitioning). Here all cells are shuffled once by the panel keys; per
    key, pivoted datasets give their means and every other dataset the list of
    its values at that key. Exploding each list (an empty list gives one null)
    then yields exactly the rows of the chained join, including the
    multiplication of keys repeated within a dataset. The lists hold only one
    key's repeats, so they stay small however large the input is.
    """
    if not specs:
        raise ValueError("no dataset has a chosen response")
    keep = F.lit(False)
    aggs = []
    lists = []
    for s in specs:
        is_ds = F.col("dataset") == s.dataset
        if s.pivot_dim:
            keep = keep | (is_ds & F.col(s.pivot_dim).isin(list(s.codes)))
            for code, label in s.labels:
                aggs.append(F.avg(F.when(is_ds & (F.col(s.pivot_dim) == code), F.col("value"))).alias(label))
        else:
            keep = keep | is_ds
            name = s.measures[0]
            aggs.append(F.collect_list(F.when(is_ds, F.col("value"))).alias(name))
            lists.append(name)
    merged = cells.where(keep).groupBy(*keys).agg(*aggs)
    for name in lists:
        merged = merged.withColumn(name, F.explode_outer(name))
    return merged


def fill_missing_zero(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace nulls (and NaN) with 0 of each column's own type, strings included."""
    cols = set(columns) if columns is not None else set(df.columns)
    exprs = []
    for f in df.schema.fields:
        if f.name not in cols:
            exprs.append(F.col(f.name))
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(0.0))
        exprs.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
    return df.select(*exprs)


def cast_all_long(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Cast columns to long; fractions are truncated toward zero, bad text fails."""
    cols = set(columns) if columns is not None else set(df.columns)
    return df.select(*[F.col(c).cast("long").alias(c) if c in cols else F.col(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns that exist; absent ones are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order rows by the panel keys (a range-partitioned global sort)."""
    return df.orderBy(*keys)


def integer_panel(merged: DataFrame, specs: tuple[DatasetSpec, ...], text_keys: Sequence[str] = ("region",)) -> DataFrame:
    """Zero-fill the gaps and make every column an integer.

    Means are truncated toward zero; key columns in ``text_keys`` stay text
    and the other keys are cast after the merge, so keys are matched as text.
    """
    keys = panel_keys(specs)
    measures = [c for c in merged.columns if c not in keys]
    out = merged.select(
        *[F.col(k) if k in text_keys else F.col(k).cast("long").alias(k) for k in keys],
        *[F.coalesce(F.col(m).cast("long"), F.lit(0).cast("long")).alias(m) for m in measures],
    )
    return out


def build_panel(cells: DataFrame, specs: tuple[DatasetSpec, ...], text_keys: Sequence[str] = ("region",)) -> DataFrame:
    """Cells of the datasets in ``specs`` -> the integer panel (unordered)."""
    keys = panel_keys(specs)
    return integer_panel(merge_full_outer(cells, specs, keys), specs, text_keys)


def national_panel(cells: DataFrame, specs: tuple[DatasetSpec, ...], eliminate: Sequence[str] = ("region",)) -> DataFrame:
    """Total every dataset over the eliminated dimensions, one row per remaining key.

    Pivoted datasets give one sum per listed code (other codes are ignored);
    the others one sum each. Missing values become 0 and every column an
    integer. Partial aggregation keeps the shuffle at one row per key per task.
    """
    keys = [k for k in panel_keys(specs) if k not in eliminate]
    keep = F.lit(False)
    aggs = []
    for s in specs:
        is_ds = F.col("dataset") == s.dataset
        if s.pivot_dim:
            keep = keep | (is_ds & F.col(s.pivot_dim).isin(list(s.codes)))
            for code, label in s.labels:
                aggs.append(F.sum(F.when(is_ds & (F.col(s.pivot_dim) == code), F.col("value"))).alias(label))
        else:
            keep = keep | is_ds
            aggs.append(F.sum(F.when(is_ds, F.col("value"))).alias(s.measures[0]))
    totals = cells.where(keep).groupBy(*keys).agg(*aggs)
    return totals.select(
        *[F.col(k).cast("long").alias(k) for k in keys],
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in totals.columns if c not in keys],
    )
