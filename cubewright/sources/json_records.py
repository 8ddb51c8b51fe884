"""JSON records: one object per row, written as part files and read back
with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamps keep microseconds on the way out and back in.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_records(df: DataFrame, path: str) -> None:
    """Replace ``path`` with JSON Lines part files; null fields are kept as null.

    The folder is replaced as a whole, so pass a folder the job owns.
    """
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read JSON records (JSON Lines, or indented arrays with ``multiline``).

    FAILFAST: a malformed record fails the read instead of becoming nulls.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("multiLine", str(multiline).lower())
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )
