"""Mix sources to target weights, repeating none beyond a limit.

Each source gets a share of the mix by its weight. A source too small for its
share is clamped at the most repetitions allowed, and what it leaves over goes
to the others by their weights. A target is then met by whole repetitions of
the source and one partial one: records in a seeded random order, up to the
record at which the target is reached.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.llm.storage import written

# Random places are integers from 0 to below this.
PLACES = 2**62
# Records that one stretch of places holds on average.
STRETCH_RECORDS = 50_000


def fill_level(sources: DataFrame, budget: float, most_epochs: float) -> float:
    """The amount for each unit of weight at which the clamped sources take up ``budget``.

    ``sources`` has ``size`` and ``weight``. The level only rises, and with it
    the set of clamped sources; it is infinite if all of them are clamped.
    """
    limit, weight = F.col("size") * most_epochs, F.col("weight")
    level, clamped = 0.0, -1
    while level < inf:
        full = weight * F.lit(level) >= limit
        now, held, free = sources.agg(
            F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, weight))
        ).first()
        if now == clamped:
            break
        clamped = now
        level = (budget - (held or 0.0)) / free if free else inf
    return level


def mix(
    records: DataFrame, weights: DataFrame, share: float = 1.0, most_epochs: float = 2.0, seed: int = 0, key: str = "doc_id", out: str = "mix"
) -> DataFrame:
    """``records`` with ``out``: ``source_size``, the source's ``target``, and ``copies`` of the record to take.

    ``records`` has ``source``, ``size`` and ``key`` (other columns are kept, so
    pass no texts: the rows are written once; one named ``out`` is replaced). ``weights`` has one row per
    ``source`` with a ``weight`` of 0 or more. The mix takes ``share`` times all
    sizes. A source's copies add up to its target, give or take half the record
    at the cut. The same ``seed`` and rows give the same mix.

    A null source is a source like any other; one without a weight takes no
    part; a null size is 0. Rows that repeat a key are taken or left together.
    An empty input gives no rows.
    """
    kept = [column for column in records.columns if column != out]
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 2)
    placed = written(records.withColumns({"size": F.coalesce("size", F.lit(0)), "__place": place}), "mixed_records")
    everything, count = placed.agg(F.sum("size"), F.count("*")).first()
    given = weights.select(F.col("source").alias("of"), F.col("weight").cast("double"))
    totals = placed.groupBy("source").agg(F.sum("size").alias("size"))
    sources = totals.join(given, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")
    )
    sources = written(sources, "mixed_sources")
    level = fill_level(sources.where("weight > 0 AND size > 0"), share * (everything or 0), most_epochs)
    limit = F.col("size") * F.lit(float(most_epochs))
    target = F.when((F.col("weight") > 0) & (F.col("size") > 0), F.least(limit, F.col("weight") * F.lit(level)))
    sources = sources.select(F.col("source").alias("of"), F.col("size").alias("source_size"), F.coalesce(target, F.lit(0.0)).alias("target"))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = sources.withColumn("whole", whole).withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))

    # The stretch of places in which each source reaches its partial repetition ...
    width = PLACES // (count // STRETCH_RECORDS + 1) + 1
    stretch = F.expr(f"__place div {width}")
    ahead = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        placed.groupBy("source", stretch.alias("stretch"))
        .agg(F.sum("size").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(ahead), F.lit(0)))
        .join(sources, F.col("source").eqNullSafe(F.col("of")))
        .where("part > before AND part <= before + held")
        .select("of", "stretch", (F.col("part") - F.col("before")).alias("rest"))
    )
    # ... and in it the place of the last record taken.
    ahead = Window.partitionBy("source").orderBy("__place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        placed.select("source", "size", "__place")
        .join(reached, F.col("source").eqNullSafe(F.col("of")) & (stretch == F.col("stretch")))
        .withColumn("before", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
        .groupBy(F.col("source").alias("cut_of"))
        .agg(
            F.coalesce(
                F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("rest"), F.col("__place"))),
                F.min("stretch") * width - 1,
            ).alias("cut")
        )
    )
    found = F.struct("of", "source_size", "target", "whole", "cut").alias("__found")
    targets = written(sources.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").select(found), "mixed_targets")
    partial = F.coalesce(F.col("__place") <= F.col("__found.cut"), F.lit(False)).cast("long")
    mixed = F.struct("__found.source_size", "__found.target", (F.col("__found.whole") + partial).alias("copies"))
    return placed.join(targets, F.col("source").eqNullSafe(F.col("__found.of"))).withColumn(out, mixed).select(*kept, out)
