"""Spread records over weighted shards by rendezvous hashing.

Every (key, shard) pair gets a pseudo-random score; a record goes to the shard
with the highest score. Adding a shard adds one score per record and changes
no other, so the only records that move are those the new shard wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered in this many independent groups, so that no
# task ever sorts a whole shard.
SLOT_GROUPS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 .. len(weights) - 1) that wins the record with this key.

    A shard of weight w scores ``-w / ln(u)``, u uniform in (0, 1) from a hash
    of key and shard, which gives it a share of records proportional to w.
    Shards of weight 0 take nothing. Records with a null key share one hash and
    so one shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative and one of them positive")

    def scored(shard: Column, weight: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-weight / F.log(uniform)).alias("score"), shard.alias("shard"))

    candidates = F.array(
        *(F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0)
    )
    return F.array_max(F.transform(candidates, lambda c: scored(c["shard"], c["weight"])))["shard"]


def assign_shards(
    df: DataFrame,
    key: str,
    shards: int | Sequence[float],
    shard_col: str = "shard",
    slot_col: str = "slot",
) -> DataFrame:
    """``df`` with each row's shard and its gapless position (from 0) within it.

    ``shards`` is a count of equal shards or a list of weights. Existing columns
    named ``shard_col`` or ``slot_col`` are replaced. Rows that repeat a key go
    to the same shard and get slots of their own. Positions come from per-group
    row numbers plus the sizes of the groups before, so the rows are shuffled
    once, by (shard, hash group). An empty input gives an empty result.
    """
    weights = [1.0] * shards if isinstance(shards, int) else list(shards)
    group = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(SLOT_GROUPS)).cast("int")
    placed = df.withColumn(shard_col, rendezvous_shard(F.col(key), weights)).withColumn("__group", group)
    sizes = placed.groupBy(shard_col, "__group").count()
    before = Window.partitionBy(shard_col).orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(shard_col).alias("__shard"),
        F.col("__group").alias("__start_group"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"),
    )
    in_group = Window.partitionBy(shard_col, "__group").orderBy(key)
    numbered = placed.withColumn(slot_col, F.row_number().over(in_group) - 1)
    return (
        numbered.join(starts, (F.col(shard_col) == F.col("__shard")) & (F.col("__group") == F.col("__start_group")))
        .withColumn(slot_col, F.col("__start") + F.col(slot_col))
        .drop("__group", "__shard", "__start_group", "__start")
    )


def write_shards(assigned: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write one Parquet folder per shard, each row keeping its slot."""
    assigned.write.partitionBy(shard_col).parquet(path)
