"""Hard negatives for contrastive training: near rows of another label, but not too near.

Scores are inner products. Every vector is cut into segments, and of each
segment the mean and the deviation are kept. For two segments of m components
the product of the means plus or minus that of the deviations, times m, bounds
their inner product; added up, this bounds the score of two vectors. Long
segments are compared first and shorter ones only for the rows that can still
be among the best. What is left is scored exactly.

The anchors are a stated part of the rows. Blocks of them meet blocks of all
rows, so a task holds one block of each, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubewright.llm.storage import written

# Components of a segment, level by level; each divides the one before.
SEGMENTS = (16, 4, 2)
ROWS = 16_000
ANCHORS = 2_000
# Up to here a 64-bit float holds every sum of products exactly.
MOST = 2.0**53


class Summaries:
    """Whole-numbered vectors and their segments' means and deviations."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.levels = []
        for size in SEGMENTS:
            parts = vectors.reshape(len(vectors), vectors.shape[1] // size, size)
            # Scaled so that plain products give the bounds.
            self.levels.append((parts.mean(2) * size**0.5, parts.std(2) * size**0.5))

    def best(self, other: Summaries, row: int, rows: np.ndarray, ranges: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Of ``rows``, all that can be among the ``most`` best in any of the ``ranges``, and their scores with ``other[row]``.

        ``ranges`` has a row for each least and greatest score allowed.
        """
        slack = 1e-9 * np.sqrt((other.vectors[row] ** 2).sum() * (self.vectors**2).sum(1).max(initial=0)) + 0.1
        for (means, deviations), (mean, deviation) in zip(self.levels, other.levels):
            # Gathering rows costs more than computing them, unless few are left.
            few = 4 * len(rows) < len(means)
            middle, spread = (means[rows] @ mean[row], deviations[rows] @ deviation[row]) if few else (
                (means @ mean[row])[rows], (deviations @ deviation[row])[rows]
            )
            least, greatest = middle - spread - slack, middle + spread + slack
            possible = np.zeros(len(rows), bool)
            for low, high in ranges:
                # Rows surely in the range set a mark that others must be able to reach.
                sure = least[(least >= low) & (greatest <= high)]
                mark = np.partition(sure, -most)[-most] if len(sure) >= most else low
                possible |= (greatest >= max(mark, low)) & (least <= high)
            rows = rows[possible]
        few = 4 * len(rows) < len(self.vectors)
        scores = self.vectors[rows] @ other.vectors[row] if few else (self.vectors @ other.vectors[row])[rows]
        return rows, scores


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``, filled up with zeros."""
    lists = column.combine_chunks()
    matrix = np.zeros((len(lists), width))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    if len(matrix) and (matrix**2).sum(1).max() >= MOST:
        raise ValueError("vectors are too long for exact scores; use a smaller scale")
    return matrix


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, ranges_of: Callable[[dict], np.ndarray], most: int) -> DataFrame:
    """Each anchor's best rows in each of its ranges: ``anchor``, ``range`` by number, ``id``, ``score``.

    Every block of rows gives its own best, so up to ``most`` for each block are returned.
    """
    row_blocks, anchor_blocks = rows.count() // ROWS + 1, anchors.count() // ANCHORS + 1
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = anchors.select("*", block(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"))
    held = rows.select(*(F.col(c).alias(f"row_{c}") for c in rows.columns), block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        sizes = [t.value_lengths().to_numpy(zero_copy_only=False) for t in (*asked["vector"].chunks, *held["row_vector"].chunks)]
        width = -(-max((int(s.max(initial=0)) for s in sizes), default=0) // SEGMENTS[0]) * SEGMENTS[0]
        queries, block = Summaries(_matrix(asked["vector"], width)), Summaries(_matrix(held["row_vector"], width))
        ids, labels = held["row_id"].to_numpy(), held["row_label"].to_numpy()
        found: list[tuple[np.ndarray, ...]] = []
        for at, anchor in enumerate(asked.drop_columns(["vector"]).to_pylist()):
            allowed = np.flatnonzero(((labels == anchor["label"]) == same_label) & (ids != anchor["id"]))
            ranges = ranges_of(anchor)
            near, scores = block.best(queries, at, allowed, ranges, most)
            for number, (low, high) in enumerate(ranges):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > most:
                    least = np.partition(scores[inside], -most)[-most]
                    inside = inside[scores[inside] >= least]
                inside = inside[np.lexsort((ids[near[inside]], -scores[inside]))[:most]]
                found.append((np.full(len(inside), anchor["id"]), np.full(len(inside), number), ids[near[inside]], scores[inside]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor", "range", "id", "score"), columns)))

    blocks = ("anchor_block", "row_block")
    return asked.groupBy(*blocks).cogroup(held.groupBy(*blocks)).applyInArrow(search, "anchor long, range long, id long, score long")


def _first(found: DataFrame, by: Iterable[str], most: int) -> DataFrame:
    """The ``most`` best of each group with their ``rank``, of equal scores the smaller ``id`` first."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    df: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: float = 256.0,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels whose score lies in a range.

    Components become whole numbers, ``floor(scale * x)``, so scores are exact.
    The positives are the best other rows of the anchor's label. A negative
    scores between ``least_percent`` and ``most_percent`` of the positive.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without negatives has no row.

    Rows without a key, a label or a vector, or with a null or non-finite
    component, take no part. Of rows with one key the least by label, then
    vector, counts. Short vectors are filled up with zeros. Equal scores go by
    the smaller key. An empty table has no anchors.
    """
    x = lambda v: v.cast("double")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(x(v)) < float("inf")))
    usable = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
    whole = F.transform(vector, lambda v: F.floor(x(v) * scale).cast("double"))
    row = F.struct(F.col(label).alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    rows = usable.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")
    stored = written(rows, "whole_vectors")
    rows, anchors = stored.drop("is_anchor"), stored.where("is_anchor").drop("is_anchor")

    everything = np.array([[-np.inf, np.inf]])
    near = _first(_search(anchors, rows, True, lambda anchor: everything, positives), ["anchor"], positives)
    near = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    anchors = written(anchors.join(near, F.col("id") == F.col("anchor")).drop("anchor"), "anchors_with_positives")

    def between(anchor: dict) -> np.ndarray:
        scores = [p["score"] for p in anchor["positives"]]
        return np.array([[-(-least_percent * s // 100), most_percent * s // 100] for s in scores], np.float64)

    found = _first(_search(anchors, rows, False, between, negatives), ["anchor", "range"], negatives)
    positive = F.get("positives", F.col("range").cast("int"))
    return found.join(anchors.select(F.col("id").alias("of"), "positives"), F.col("anchor") == F.col("of")).select(
        F.col("anchor").alias("anchor_id"),
        positive["id"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
