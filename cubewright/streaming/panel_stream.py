"""The area panel kept current as responses land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cubewright.operators import panel as P
from cubewright.operators import responses as R
from cubewright.session import job_dir
from cubewright.sources.tables import read_specs
from cubewright.specs import DatasetSpec, panel_keys, panel_measures
from cubewright.streaming.sources import read_landing
from cubewright.streaming.triggers import trigger
from cubewright.streaming.upsert import read_matching, read_table, replace_by_key, table_exists


def panel_with_all_columns(cells: DataFrame, specs: tuple[DatasetSpec, ...]) -> DataFrame:
    """The integer panel with a column for every measure, absent ones as 0."""
    panel = P.build_panel(cells, specs)
    for m in panel_measures(specs):
        if m not in panel.columns:
            panel = panel.withColumn(m, F.lit(0).cast("long"))
    return panel.select(*panel_keys(specs), *panel_measures(specs))


def start_panel_stream(
    stream: DataFrame, specs: tuple[DatasetSpec, ...], out: str, checkpoint: str, once: bool = True, buckets: int = 64
) -> StreamingQuery:
    """Upsert panel rows as newer successful fetches replace older ones.

    The chosen response per request is a streaming ``max(struct)`` aggregate
    (state: one body per request). Each batch decodes the updated requests'
    bodies, replaces their cells in a cells table bucketed by area (a small
    request -> area index finds where their old cells lie), and rebuilds the
    panel rows of the touched areas only.
    """
    chosen = (
        stream.where(R.is_ok())
        .groupBy("request_id")
        .agg(F.max(F.struct("fetched_at", "response_id", "dataset", "body")).alias("_c"))
        .select("request_id", "_c.response_id", "_c.dataset", "_c.fetched_at", "_c.body")
    )
    area = panel_keys(specs)[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cells_path, index_path, panel_path = f"{out}/cells", f"{out}/requests", f"{out}/panel"
        cells = R.unpack_cells(R.envelope_cells(batch), specs).checkpoint()
        index = cells.select("request_id", area).distinct()
        if table_exists(spark, index_path):
            previous = read_matching(spark, index_path, batch.select("request_id"), ["request_id"], buckets)
            index = index.unionByName(previous.select("request_id", area))
        # Areas whose panel rows change, fixed before any table is rewritten.
        index = index.distinct().checkpoint()
        touched = index.select(area).distinct()
        replace_by_key(cells, cells_path, ["request_id"], buckets, bucket_keys=[area], remove=index)
        replace_by_key(
            cells.select("request_id", area).distinct(), index_path, ["request_id"], buckets, remove=index
        )
        current = read_matching(spark, cells_path, touched, [area], buckets)
        replace_by_key(panel_with_all_columns(current, specs), panel_path, [area], buckets, remove=touched)

    writer = chosen.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(writer, once).start()


def panel_upsert_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the landed responses into the area panel; return the final panel."""
    base = out or job_dir(spark, "panel_upsert_stream", fresh=True)
    specs = read_specs(spark, tables_dir)
    stream = read_landing(spark, tables_dir, "cube_responses", files="cube_responses.parquet")
    start_panel_stream(stream, specs, f"{base}/tables", f"{base}/checkpoint").awaitTermination()
    return read_table(spark, f"{base}/tables/panel").select(*panel_keys(specs), *panel_measures(specs))
