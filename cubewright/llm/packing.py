"""Pack documents into training sequences of several permitted lengths.

Pieces are placed longest first, each into the open sequence that it fills best.
When none has room, a sequence opens at the length that costs least for each
token; at the end every sequence shrinks to the shortest permitted length that
holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.storage import written

LENGTHS = (1024, 2048, 4096, 8192)
# Pieces that are packed together. A group ends with a few half-full sequences
# in over a thousand, and any number of groups are packed side by side.
GROUP_PIECES = 5000


def sequence_cost(length: int, fixed: float = 256, attention: float = 16384) -> float:
    """Relative cost of training on one sequence: a fixed part, one per token, and attention."""
    return fixed + length + length * length / attention


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Place pieces, none longer than the longest length: ``(bin, offset)`` of each, length of each bin."""
    permitted = sorted(lengths)
    remaining = sum(sizes)
    room: list[tuple[int, int]] = []
    filled: list[int] = []
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[piece]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, target = room.pop(at)
        else:
            # What is left to place bounds how full a new sequence can become.
            fitting = [n for n in permitted if n >= size]
            free, target = min(fitting, key=lambda n: sequence_cost(n) / max(1, min(n, remaining))), len(filled)
            filled.append(0)
        bins[piece], offsets[piece] = target, filled[target]
        filled[target] += size
        remaining -= size
        if free > size:
            insort(room, (free - size, target))
    return bins, offsets, [permitted[bisect_left(permitted, used)] for used in filled]


def pack(df: DataFrame, key: str, size: str, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """``key, piece, start, length, sequence, offset, capacity`` for each piece of each row.

    ``size`` is a row's token count. Rows longer than the longest permitted
    length are cut into pieces of that length and a rest; ``start`` is a piece's
    first token in its row, ``offset`` its place in the sequence. Null or
    non-positive sizes need no room and give no row; repeated and null keys are
    packed like others. The result is the same whenever the rows are the same.
    """
    longest = max(lengths)
    whole = df.select(F.col(key).alias("key"), F.col(size).cast("long").alias("size")).where("size > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long")))
    pieces = whole.select("key", "size", starts.alias("start"))
    pieces = written(pieces.select("key", "start", F.least(F.col("size") - F.col("start"), F.lit(longest)).alias("length")), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    kind = pieces.schema["key"].dataType.simpleString()

    def placed(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("key", "ascending"), ("start", "ascending")])
        bins, offsets, capacities = best_fit(group["length"].to_pylist(), lengths)
        sequence = group["group"].to_numpy() * 2**20 + np.array(bins)
        return pa.table(
            {
                "key": group["key"],
                "start": group["start"],
                "length": group["length"],
                "sequence": sequence,
                "offset": pa.array(offsets, pa.int64()),
                "capacity": pa.array([capacities[b] for b in bins], pa.int64()),
            }
        )

    spread = pieces.withColumn("group", F.pmod(F.xxhash64("key", "start", "length"), F.lit(groups)))
    packed = spread.groupBy("group").applyInArrow(
        placed, f"key {kind}, start long, length long, sequence long, offset long, capacity long"
    )
    piece = (F.col("start") / longest).cast("long").alias("piece")
    return packed.select(F.col("key").alias(key), piece, "start", "length", "sequence", "offset", "capacity")
