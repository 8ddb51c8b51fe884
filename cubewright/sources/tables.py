"""Read the named input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubewright import schemas
from cubewright.specs import DatasetSpec, specs_from_table


def table_path(tables_dir: str, name: str) -> str:
    """``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` read with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


# Code columns take about three bytes a row in Parquet, so this is a good million rows.
FINE_BYTES = 4 << 20


def read_finely(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """:func:`read_table` in tasks of a few megabytes, for tables that are to be shuffled row by row.

    A table of repeated codes grows about fiftyfold when it is read. A task of
    the usual size would hold tens of millions of rows and spill nearly all of
    them before their shuffle; a small one keeps its rows in memory. The split
    size belongs to a session, so a second one reads the files. The result
    still belongs to ``spark``, through its union with no rows.
    """
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.files.maxPartitionBytes", FINE_BYTES)
    reader.conf.set("spark.sql.files.openCostInBytes", FINE_BYTES // 16)
    return read_table(spark, tables_dir, name).where("false").unionAll(read_table(reader, tables_dir, name))


def read_specs(spark: SparkSession, tables_dir: str) -> tuple[DatasetSpec, ...]:
    """The dataset catalogue of a tables folder, in catalogue order."""
    return specs_from_table(read_table(spark, tables_dir, "dataset_specs"))


# Bucket the cube by the key that its totals over age keep: the per-cell
# current release and those totals then need no shuffle, and a heavily
# re-delivered area still spreads over its (status, sex, year) groups.
CUBE_BUCKET_KEYS = ("region", "civilstand", "kon", "ar")


def write_bucketed(df: DataFrame, table: str, by=CUBE_BUCKET_KEYS, buckets: int = 256, mode: str = "overwrite") -> None:
    """Save ``df`` as a catalog table bucketed by ``by``.

    Aggregations and joins whose keys include the bucket keys read the
    buckets as they are, without an exchange.
    """
    df.write.mode(mode).bucketBy(buckets, *by).saveAsTable(table)
