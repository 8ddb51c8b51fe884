"""Dataset specs: the declarative catalogue of cube slices that make a panel.

A spec names a dataset tag, the positional names of a cell's key, the output
measure names and, for a pivoted dataset, the pivot dimension with its
code -> column labels. Specs are tiny configuration (one row per dataset), so
they are read once on the Spark driver and turned into column expressions;
the data itself never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DatasetSpec:
    """One dataset of the catalogue: tag, key names, measures and optional pivot."""

    dataset: str
    position: int
    key_names: tuple[str, ...]
    measures: tuple[str, ...]
    pivot_dim: str | None = None
    labels: tuple[tuple[str, str], ...] = ()
    url: str | None = None

    @property
    def codes(self) -> tuple[str, ...]:
        return tuple(code for code, _ in self.labels)


# The population panel: civil status (pivoted to three columns), live births,
# deaths and total population, in catalogue order. Status codes and their
# column labels: G married, OG unmarried, SK divorced.
POPULATION_PRESET: tuple[DatasetSpec, ...] = (
    DatasetSpec(
        "civilstand",
        1,
        ("region", "civilstand", "kon", "ar"),
        ("gifta", "ogifta", "skilda"),
        "civilstand",
        (("G", "gifta"), ("OG", "ogifta"), ("SK", "skilda")),
    ),
    DatasetSpec("levande_fodda", 2, ("region", "kon", "ar"), ("levande_fodda",)),
    DatasetSpec("doda", 3, ("region", "kon", "ar"), ("doda",)),
    DatasetSpec("folkmangd", 4, ("region", "kon", "ar"), ("folkmangd",)),
)

# The population-count measure code of the cube.
POPULATION_MEASURE = "BE0101N1"


def specs_from_table(df: DataFrame) -> tuple[DatasetSpec, ...]:
    """Read a ``dataset_specs`` table into specs, in catalogue order."""
    rows = df.collect()
    specs = tuple(
        sorted(
            (
                DatasetSpec(
                    dataset=r["dataset"],
                    position=r["position"],
                    key_names=tuple(r["key_names"] or ()),
                    measures=tuple(r["measures"] or ()),
                    pivot_dim=r["pivot_dim"],
                    labels=tuple((lab["code"], lab["label"]) for lab in (r["labels"] or ())),
                    url=r["url"],
                )
                for r in rows
            ),
            key=lambda s: (s.position, s.dataset),
        )
    )
    validate_specs(specs)
    return specs


def validate_specs(specs: tuple[DatasetSpec, ...]) -> None:
    """Reject catalogues the panel build cannot plan (repeated tags, bad pivots)."""
    tags = [s.dataset for s in specs]
    if len(set(tags)) != len(tags):
        raise ValueError(f"dataset tags repeat in the catalogue: {tags}")
    for s in specs:
        if s.pivot_dim is not None:
            if s.pivot_dim not in s.key_names:
                raise ValueError(f"{s.dataset}: pivot dimension {s.pivot_dim!r} is not a key")
            lowered = [c.lower() for c in s.codes]
            if len(set(lowered)) != len(lowered):
                # Spark resolves column names case-insensitively by default.
                raise ValueError(f"{s.dataset}: pivot codes differ only by case: {s.codes}")
        elif len(s.measures) != 1:
            raise ValueError(f"{s.dataset}: a dataset without a pivot names one measure")


def spec_for(specs: tuple[DatasetSpec, ...], tag: str) -> DatasetSpec:
    """The spec of a dataset tag; an unknown tag is an error."""
    for s in specs:
        if s.dataset == tag:
            return s
    raise ValueError(f"Unknown data type: {tag}")


def key_columns(specs: tuple[DatasetSpec, ...]) -> list[str]:
    """Every key name used by any dataset, in order of first appearance."""
    names: list[str] = []
    for s in specs:
        for n in s.key_names:
            if n not in names:
                names.append(n)
    return names


def panel_keys(specs: tuple[DatasetSpec, ...]) -> list[str]:
    """Keys of the merged panel: all key names except pivot dimensions."""
    pivots = {s.pivot_dim for s in specs if s.pivot_dim}
    return [n for n in key_columns(specs) if n not in pivots]


def panel_measures(specs: tuple[DatasetSpec, ...]) -> list[str]:
    """Panel measure columns in catalogue order (pivot labels in label order)."""
    out: list[str] = []
    for s in specs:
        out.extend(label for _, label in s.labels) if s.pivot_dim else out.extend(s.measures)
    return out


def by_dataset(specs: tuple[DatasetSpec, ...], pick, otherwise: Column | None = None) -> Column:
    """A CASE over the ``dataset`` column: ``pick(spec)`` for each known tag."""
    expr = None
    for s in specs:
        cond = F.col("dataset") == F.lit(s.dataset)
        value = pick(s)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return otherwise if otherwise is not None else F.lit(None)
    return expr.otherwise(otherwise) if otherwise is not None else expr
