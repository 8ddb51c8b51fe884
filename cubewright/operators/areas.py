"""Comparisons between areas, and how far each area's figures have come."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.functions import counted_long
from cubewright.operators.cube import KNOWN_AGES, KNOWN_SEX, YEAR_PATTERN, current_counts
from cubewright.operators.messages import message_shape
from cubewright.operators.responses import is_ok
from cubewright.specs import POPULATION_MEASURE

# Areas compared with each other in one task.
BLOCK = 1000


def freshness(cube: DataFrame, requests: DataFrame, responses: DataFrame, messages: DataFrame, serving: DataFrame) -> DataFrame:
    """When each area was last published, fetched, enqueued and loaded, and the first stage ``behind``.

    An area is known if any table but ``responses`` names it. All of its
    requests are needed for its panel, so ``fetched_at`` is the time of the one
    that was fetched successfully longest ago, and null if one never was. Only
    messages that can be loaded count. A stage is behind if its time is missing
    or before that of the stage in front of it. The first stage has nothing to
    catch up with if ``published_at`` is null. Equal times are in step.

    Each table is reduced to its areas before they meet in one shuffle.
    """
    fetched = responses.where(is_ok()).groupBy("request_id").agg(F.max("fetched_at").alias("fetched_at"))
    answered = requests.select("request_id", "region").join(fetched, "request_id", "left")
    complete = F.when(F.count_if(F.col("fetched_at").isNull()) == 0, F.min("fetched_at"))
    enqueued = F.max(F.when(message_shape() == "ok", F.col("enqueued_at")))
    stages = {
        "published_at": cube.groupBy(F.col("region").alias("area")).agg(F.max("published_at").alias("at")),
        "fetched_at": answered.groupBy(F.col("region").alias("area")).agg(complete.alias("at")),
        "enqueued_at": messages.groupBy(F.col("shard").alias("area")).agg(enqueued.alias("at")),
        "loaded_at": serving.groupBy(F.col("region_code").alias("area")).agg(F.max("loaded_at").alias("at")),
    }
    reached = None
    for stage, areas in stages.items():
        tagged = areas.withColumn("stage", F.lit(stage))
        reached = tagged if reached is None else reached.unionByName(tagged)
    times = [F.max(F.when(F.col("stage") == stage, F.col("at"))).alias(stage) for stage in stages]
    late = lambda stage, before: F.col(stage).isNull() | (F.col(stage) < F.col(before))
    behind = (
        F.when(late("fetched_at", "published_at"), "fetch")
        .when(late("enqueued_at", "fetched_at"), "publish")
        .when(late("loaded_at", "enqueued_at"), "load")
    )
    return reached.where(F.col("area").isNotNull()).groupBy("area").agg(*times).withColumn("behind", behind)


def _latest_people(cube: DataFrame) -> tuple[DataFrame, int]:
    """Current figures above 0 of the last year that has any, and the number of its areas.

    Years are tried from the last one on, so usually one year is read. The
    driver sees the years, which have four digits.
    """
    usable = cube.where(
        (F.col("measure") == POPULATION_MEASURE)
        & F.col("alder").isin(*KNOWN_AGES)
        & F.col("kon").isin(*KNOWN_SEX)
        & F.col("ar").rlike(YEAR_PATTERN)
    )
    delivered = usable.where(counted_long("val") > 0).select("ar").distinct().collect()
    for year in sorted((row.ar for row in delivered), reverse=True):
        people = current_counts(usable.where(F.col("ar") == year), POPULATION_MEASURE).where(F.col("count") > 0)
        areas = people.agg(F.count_distinct("region")).first()[0]
        if areas:
            return people, areas
    return current_counts(usable.limit(0), POPULATION_MEASURE), 0


def _shares(areas: pd.DataFrame) -> np.ndarray:
    """One row per area: the share of its people in each group of age and sex."""
    people = np.zeros((len(areas), len(KNOWN_AGES) * len(KNOWN_SEX)))
    for row, (groups, counts) in enumerate(zip(areas["groups"], areas["counts"])):
        people[row, groups] = counts
    return people / people.sum(axis=1, keepdims=True)


def similar_areas(cube: DataFrame, most: int = 10, block: int = BLOCK) -> DataFrame:
    """For each area the ``most`` others whose people are most alike in age and sex.

    The ``distance`` of two areas is the share of people who would have to be of
    another age or sex for both to be alike, to 9 decimals: 0 for equal areas, 1
    for areas with nothing in common. It is taken in the last year with figures.
    Ties go to the smaller code. With fewer other areas, all are listed.

    Areas are dealt into blocks of about ``block``. Every pair of blocks is one
    group, which returns the nearest of one block for each area of the other.
    """
    people, areas = _latest_people(cube)
    group = (F.rtrim(F.col("alder"), F.lit("+")).cast("int") * len(KNOWN_SEX) + F.col("kon").cast("int") - 1).alias("group")
    blocks = max(1, -(-areas // block))
    profiles = (
        people.groupBy("region", group)
        .agg(F.sum("count").alias("n"))
        .groupBy("region")
        .agg(F.collect_list(F.struct("group", "n")).alias("people"))
        .select("region", F.col("people.group").alias("groups"), F.col("people.n").alias("counts"))
        .withColumn("own", F.pmod(F.xxhash64("region"), F.lit(blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )
    asking = F.struct(F.col("own").alias("of"), F.col("other").alias("among"), F.lit(True).alias("asks"))
    asked = F.struct(F.col("other").alias("of"), F.col("own").alias("among"), F.lit(False).alias("asks"))

    def nearest(pair: pd.DataFrame) -> pd.DataFrame:
        these, others = pair[pair["asks"]], pair[~pair["asks"]].sort_values("region")
        codes, profiles = others["region"].to_numpy(), _shares(others)
        found = [pd.DataFrame({"region": pd.Series(dtype=str), "similar_region": pd.Series(dtype=str), "distance": pd.Series(dtype=float)})]
        for code, profile in zip(these["region"], _shares(these)):
            # Halves are rounded up.
            distance = np.floor(np.abs(profiles - profile).sum(axis=1) / 2 * 1e9 + 0.5) / 1e9
            order = np.argsort(distance, kind="stable")[: most + 1]
            order = order[codes[order] != code][:most]
            found.append(pd.DataFrame({"region": code, "similar_region": codes[order], "distance": distance[order]}))
        return pd.concat(found)

    near = (
        profiles.select("region", "groups", "counts", F.inline(F.array(asking, asked)))
        .groupBy("of", "among")
        .applyInPandas(nearest, "region string, similar_region string, distance double")
    )
    rank = F.row_number().over(Window.partitionBy("region").orderBy("distance", "similar_region"))
    return near.withColumn("rank", rank).where(F.col("rank") <= most).select("region", "rank", "similar_region", "distance")
