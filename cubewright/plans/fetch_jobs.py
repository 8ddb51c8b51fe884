"""Fetch every catalogue request and land the responses."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.operators.responses import is_ok
from cubewright.session import job_dir, names_in
from cubewright.sources.cube_api import FETCH_SCHEMA, HttpTransport, fetch_requests
from cubewright.sources.tables import read_table

SLICE_REQUESTS = 5_000


def land_in_slices(requests: DataFrame, out: str, transport, run_id: str, slice_requests: int = SLICE_REQUESTS) -> DataFrame:
    """POST the ``requests`` and land the answers under ``out``, slice by slice.

    Each slice is committed before the next one starts. A run that was stopped
    and is repeated with the same id and requests skips the slices it finished,
    so only the rest is posted again.
    """
    spark = requests.sparkSession
    # At least one, so that an empty catalogue leaves an empty run.
    slices = requests.count() // slice_requests + 1
    place = F.pmod(F.xxhash64("request_id"), F.lit(slices))
    for number in range(slices):
        path = f"{out}/slice={number}of{slices}"
        if "_SUCCESS" not in names_in(spark, path):
            fetch_requests(requests.where(place == number), transport, run_id).write.mode("overwrite").parquet(path)
    return spark.read.schema(FETCH_SCHEMA).parquet(*(f"{out}/slice={number}of{slices}" for number in range(slices)))


def fetch_cube_responses(
    spark: SparkSession,
    tables_dir: str,
    landing: str | None = None,
    transport=None,
    run_id: str | None = None,
    slice_requests: int = SLICE_REQUESTS,
) -> DataFrame:
    """POST every request of the catalogue and land each response.

    The run is landed in slices under ``<landing>/run=<id>`` and returned as
    read back; repeating a stopped run posts only what it had not landed.
    Without a transport, requests go over HTTP with a 10-second timeout; where
    the service cannot be reached each request lands with a null status and the
    error text.
    """
    run_id = run_id or uuid.uuid4().hex
    landing = landing or job_dir(spark, "fetch_cube_responses")
    requests = read_table(spark, tables_dir, "cube_requests")
    return land_in_slices(requests, f"{landing}/run={run_id}", transport or HttpTransport(timeout=10.0), run_id, slice_requests)


def fetch_pending_responses(
    spark: SparkSession,
    tables_dir: str,
    landing: str | None = None,
    transport=None,
    run_id: str | None = None,
) -> DataFrame:
    """POST only the requests that no fetch has answered yet.

    Answered are requests with a status-200 response in the table of responses
    or in an earlier run under ``landing``. The new attempts are landed there
    like a full fetch.
    """
    run_id = run_id or uuid.uuid4().hex
    landing = landing or job_dir(spark, "fetch_cube_responses")
    requests = read_table(spark, tables_dir, "cube_requests")
    answered = read_table(spark, tables_dir, "cube_responses").where(is_ok()).select("request_id")
    for run in names_in(spark, landing):
        if run.startswith("run=") and run != f"run={run_id}":
            slices = [f"{landing}/{run}/{name}" for name in names_in(spark, f"{landing}/{run}")]
            finished = [path for path in slices if "_SUCCESS" in names_in(spark, path)]
            if finished:
                answered = answered.union(spark.read.schema(FETCH_SCHEMA).parquet(*finished).where(is_ok()).select("request_id"))
    pending = requests.join(answered.distinct(), "request_id", "left_anti")
    return land_in_slices(pending, f"{landing}/run={run_id}", transport or HttpTransport(timeout=10.0), run_id)
