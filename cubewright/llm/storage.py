"""Intermediate tables on storage that every executor reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cubewright.session import job_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Later steps start from the files, so they survive lost executors and do
    not repeat the work before them.
    """
    path = job_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
