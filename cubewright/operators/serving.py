"""Operators over the serving table (one row per area, sex and year per load)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_load(serving: DataFrame, area: str = "region_code", load: str = "load_id", at: str = "loaded_at") -> DataFrame:
    """Keep only each area's newest load, undoing at-least-once repeated loads.

    The newest load is the one with the latest load time (ties: larger load
    id). It is found with a per-area aggregate that Spark reduces map-side, and
    the rows are then kept with a semi-join on (area, load): the join key
    spreads a heavily re-loaded area over many tasks, and AQE may broadcast the
    one-row-per-area side once its real size is known.
    """
    newest = serving.groupBy(area).agg(F.max(F.struct(at, load))[load].alias(load))
    return serving.join(newest, [area, load], "left_semi").select(*serving.columns)


def panel_to_serving(panel: DataFrame, area: str = "region") -> DataFrame:
    """Rename panel columns to serving names: ar -> year, kon -> gender_code,
    folkmangd -> total_population."""
    return panel.select(
        F.col(area).alias("region_code"),
        F.col("ar").alias("year"),
        F.col("kon").alias("gender_code"),
        F.col("folkmangd").alias("total_population"),
    )
