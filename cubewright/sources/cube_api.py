"""Fetch cube slices from a statistics API on the executors.

Each catalogue request is POSTed with its JSON selection; every attempt is
landed as one row (status, body, error) so failures are data, not crashes.
Requests are spread over partitions, so a large catalogue is fetched in
parallel by the executors instead of one loop on the driver.

Response ids are derived from the run id and the request id: a task that is
retried after an executor loss lands the same ids again, and writing the run
to its own folder with overwrite keeps the landing idempotent.
"""

from __future__ import annotations

import datetime
import hashlib
import http.client
import json
import os
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.session import ship_python_code

FETCH_SCHEMA = (
    "response_id bigint, request_id bigint, dataset string, url string, status int, "
    "body string, fetched_at timestamp_ntz, error string"
)

# Answers that a task holds before it passes them on.
HELD_ANSWERS = 100


class HttpTransport:
    """POST JSON with a timeout; HTTP errors keep their status and body."""

    def __init__(self, timeout: float = 30.0, headers: dict[str, str] | None = None):
        self.timeout = timeout
        self.headers = {"Content-Type": "application/json", **(headers or {})}

    def post(self, request_id: int, url: str, payload: str) -> tuple[int | None, str | None, str | None]:
        try:
            req = urllib.request.Request(url, data=payload.encode("utf-8"), headers=self.headers, method="POST")
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            try:
                return exc.code, exc.read().decode("utf-8", "replace"), None
            except (OSError, http.client.HTTPException) as cut:
                return exc.code, None, f"{type(cut).__name__}: {cut}"
        except (OSError, ValueError, http.client.HTTPException) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"


class FolderTransport:
    """Answers saved as ``<folder>/<request_id>.json`` = ``{"status": ..., "body": ...}``.

    Replays a recorded exchange (or a fixture) without a network; a request
    with no saved answer lands as a 404.
    """

    def __init__(self, folder: str):
        self.folder = folder[len("file:"):] if folder.startswith("file:") else folder

    def post(self, request_id: int, url: str, payload: str) -> tuple[int | None, str | None, str | None]:
        path = os.path.join(self.folder, f"{request_id}.json")
        if not os.path.exists(path):
            return 404, None, None
        with open(path, encoding="utf-8") as fh:
            saved = json.load(fh)
        return saved.get("status"), saved.get("body"), None


def response_id(run_id: str, request_id: int) -> int:
    """A positive 63-bit id fixed by the run and the request, so a retried task lands the same id."""
    digest = hashlib.sha256(f"{run_id}:{request_id}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


def fetch_requests(requests: DataFrame, transport, run_id: str | None = None, partitions: int | None = None) -> DataFrame:
    """One landed row per catalogue request: its status, body, fetch time and error."""
    ship_python_code()
    run_id = run_id or uuid.uuid4().hex
    calls = requests.select("request_id", "dataset", "url", F.to_json("payload").alias("payload"))
    calls = calls.repartition(partitions or requests.sparkSession.sparkContext.defaultParallelism, "request_id")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices = (batch[i : i + HELD_ANSWERS] for batch in batches for i in range(0, len(batch), HELD_ANSWERS))
        for calls in slices:
            rows = []
            for req in calls.itertuples(index=False):
                status, body, error = transport.post(int(req.request_id), req.url, req.payload)
                rows.append(
                    {
                        "response_id": response_id(run_id, int(req.request_id)),
                        "request_id": int(req.request_id),
                        "dataset": req.dataset,
                        "url": req.url,
                        "status": status,
                        "body": body,
                        "fetched_at": datetime.datetime.now(datetime.UTC).replace(tzinfo=None),
                        "error": error,
                    }
                )
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])
            yield out.astype({"status": "Int32"})

    return calls.mapInPandas(fetch, FETCH_SCHEMA)
