"""Read and write the serving table in an SQL database over JDBC.

The read is split into ranges of an integer column (the year) that the
executors fetch in parallel. Spark's own range split puts rows with a null
in that column into the first range, so no row is lost or repeated. The
bounds come from one ``MIN``/``MAX`` query that the database answers itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """``(min, max)`` of a column, computed by the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (row[0], row[1]) if row is not None else (None, None)


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str = "year",
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """The whole table, read as ``num_partitions`` parallel ranges of ``column``."""
    props = dict(properties or {})
    lo, hi = bounds if bounds is not None else column_bounds(spark, url, table, column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None, batch_size: int = 10000) -> None:
    """Write the rows from the executors in batches; overwrite truncates and keeps the table's DDL."""
    props = {"batchsize": str(batch_size), "truncate": "true", **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)
