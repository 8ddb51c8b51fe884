"""Build the panel from landed responses, publish it, and report from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright import schemas
from cubewright.operators import messages as M
from cubewright.operators import panel as P
from cubewright.operators import responses as R
from cubewright.operators.report import SEXES, conditional_sum, sort_by_year
from cubewright.operators.serving import panel_to_serving
from cubewright.session import job_dir
from cubewright.sources.json_records import read_json_records, write_json_records
from cubewright.sources.queue import read_queue, send_messages
from cubewright.sources.tables import read_specs, read_table
from cubewright.specs import DatasetSpec, panel_keys


def panel_from_responses(responses: DataFrame, specs: tuple[DatasetSpec, ...]) -> DataFrame:
    """The integer panel per area, sex and year from landed responses.

    Only datasets with a chosen response get columns; if none has one, there
    is nothing to build and the job fails.
    """
    present = R.present_datasets(responses, specs)
    if not present:
        raise ValueError("no dataset has a successful fetch; nothing to build")
    cells = R.chosen_cells(responses, specs)
    return P.build_panel(cells, present)


def build_panel(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build the panel, write it as JSON records and the failed requests as rejects.

    The panel is written in (region, kon, ar) order, replacing the previous
    output; the rows are returned as read back from the written records.
    """
    out = out or job_dir(spark, "build_panel", fresh=True)
    specs = read_specs(spark, tables_dir)
    responses = read_table(spark, tables_dir, "cube_responses")
    panel = panel_from_responses(responses, specs)
    write_json_records(panel.orderBy(*panel_keys(specs)), f"{out}/panel")
    R.rejected_requests(responses).write.mode("overwrite").parquet(f"{out}/rejects")
    return read_json_records(spark, f"{out}/panel", panel.schema)


def national_panel(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The panel totalled over all areas: eight integer columns per sex and year."""
    out = out or job_dir(spark, "national_panel", fresh=True)
    specs = read_specs(spark, tables_dir)
    responses = read_table(spark, tables_dir, "cube_responses")
    present = R.present_datasets(responses, specs)
    if not present:
        raise ValueError("no dataset has a successful fetch; nothing to build")
    cells = R.chosen_cells(responses, specs)
    panel = P.national_panel(cells, present)
    write_json_records(panel.orderBy("kon", "ar"), f"{out}/panel")
    return read_json_records(spark, f"{out}/panel", panel.schema)


def report_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly male/female report over the panel built from responses."""
    panel = panel_from_responses(read_table(spark, tables_dir, "cube_responses"), read_specs(spark, tables_dir))
    if "folkmangd" not in panel.columns:
        panel = panel.withColumn("folkmangd", F.lit(0).cast("long"))
    report = conditional_sum(panel, ["ar"], "kon", "folkmangd", SEXES)
    return sort_by_year(
        report.select(
            F.col("ar").alias("year"), *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in SEXES]
        )
    )


def _panel_messages(panel: DataFrame, max_records: int | None) -> DataFrame:
    fields = [f for f in schemas.PANEL_FIELDS if f in panel.columns]
    return M.encode_batches(panel, "region", ["kon", "ar"], fields, max_records)


def encode_panel_batches(spark: SparkSession, tables_dir: str, max_records: int = 50) -> DataFrame:
    """The panel serialised into per-area JSON-array messages of at most 50 records."""
    panel = panel_from_responses(read_table(spark, tables_dir, "cube_responses"), read_specs(spark, tables_dir))
    return _panel_messages(panel, max_records)


def publish_panel(spark: SparkSession, tables_dir: str, queue: str | None = None) -> DataFrame:
    """Build the panel and send one message per area to a queue.

    Each message carries that area's records as a JSON array in (kon, ar)
    order. Messages get ids derived from their content, so a resend after a
    failure delivers the same message again (at-least-once, idempotent). The
    messages are returned as read back from the queue.
    """
    queue = queue or f"{job_dir(spark, 'publish_panel', fresh=True)}/queue"
    panel = panel_from_responses(read_table(spark, tables_dir, "cube_responses"), read_specs(spark, tables_dir))
    messages = _panel_messages(panel, None)
    send_messages(messages.select("shard", "record_count", "value"), queue)
    return read_queue(spark, queue).select("shard", "record_count", "value")


def serving_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving-table rows straight from the panel build, without the queue.

    Total population per area, sex and year under the serving names; the
    panel's zero-filled gaps stay 0. Fails if no population response was chosen.
    """
    panel = panel_from_responses(read_table(spark, tables_dir, "cube_responses"), read_specs(spark, tables_dir))
    if "folkmangd" not in panel.columns:
        raise ValueError("no total-population response was chosen")
    return panel_to_serving(panel)
