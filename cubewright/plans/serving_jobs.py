"""Load the serving table from queue messages, and keep it tidy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubewright import schemas
from cubewright.operators import messages as M
from cubewright.operators.report import population_report, sort_by_year
from cubewright.operators.serving import latest_load
from cubewright.session import job_dir
from cubewright.sources.json_records import read_json_records, write_json_records
from cubewright.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "panel_messages")


def decode_panel_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every message as a typed panel row (copies included)."""
    return M.explode_records(_messages(spark, tables_dir), ["message_id", "dequeue_count", "snapshot_id", "shard"])


def poison_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages that cannot be loaded, with the reason."""
    return M.poison_messages(_messages(spark, tables_dir))


def panel_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each panel snapshot in the queue changes, record by record."""
    return M.change_feed(_messages(spark, tables_dir))


def serving_from_messages(messages: DataFrame) -> DataFrame:
    """Serving rows of each shard's newest usable snapshot."""
    return M.serving_rows(M.current_messages(messages))


def load_serving_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Replace the serving table with each area's newest usable snapshot.

    Unusable messages go to a quarantine table next to it. Both are replaced
    on every run, so a rerun or a replay of old messages leaves them unchanged.
    """
    out = out or job_dir(spark, "load_serving_table", fresh=True)
    messages = _messages(spark, tables_dir)
    serving_from_messages(messages).write.mode("overwrite").parquet(f"{out}/serving")
    M.poison_messages(messages).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(schemas.SERVING).parquet(f"{out}/serving")


def report_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly male/female report over what the queue loader serves."""
    return sort_by_year(population_report(serving_from_messages(_messages(spark, tables_dir))))


def serving_latest_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table with only each area's newest load."""
    return latest_load(read_table(spark, tables_dir, "population_data"))


def population_report_latest_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly report counting only each area's newest load."""
    return sort_by_year(population_report(latest_load(read_table(spark, tables_dir, "population_data"))))


def write_serving_json(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the serving table as JSON records (replacing the folder) and read it back."""
    out = out or f"{job_dir(spark, 'write_serving_json', fresh=True)}/records"
    write_json_records(read_table(spark, tables_dir, "population_data"), out)
    return read_json_records(spark, out, schemas.POPULATION_DATA)


def read_serving_partitioned(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    table: str = "population_data",
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Place the serving table in an SQL database, then read it back in parallel year ranges.

    Needs a JDBC database that every executor can reach (``url``). Rows with a
    null year are read by the first range, so every row comes back exactly as
    often as it was written, whatever the number of ranges.
    """
    from cubewright.sources.jdbc import read_partitioned, write_table

    write_table(read_table(spark, tables_dir, "population_data"), url, table, properties=properties)
    back = read_partitioned(spark, url, table, "year", num_partitions, properties=properties)
    return back.select(*schemas.POPULATION_DATA.fieldNames())
