"""Response bodies decoded into cells as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cubewright.operators import responses as R
from cubewright.session import job_dir
from cubewright.streaming.sources import read_landing
from cubewright.streaming.triggers import trigger


def start_envelope_stream(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append one row per data cell of each new successful response.

    Copies of a response (same id) are dropped with streaming de-duplication,
    whose state holds only the ids seen; the file sink commits each batch
    exactly once through its metadata log, so a restart neither loses nor
    repeats cells.
    """
    ok = stream.where(R.is_ok() & F.col("body").isNotNull()).select("response_id", "request_id", "dataset", "body").dropDuplicates(["response_id"])
    writer = R.envelope_cells(ok).writeStream.format("parquet").outputMode("append").option("path", out)
    return trigger(writer.option("checkpointLocation", checkpoint), once).start()


def start_reject_stream(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append successful responses that landed without a body, which have no cells."""
    writer = R.null_bodies(stream).dropDuplicates(["response_id"]).writeStream.format("parquet").outputMode("append").option("path", out)
    return trigger(writer.option("checkpointLocation", checkpoint), once).start()


def response_envelopes_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the landed responses into decoded cells; return the cells table."""
    base = out or job_dir(spark, "response_envelopes_stream", fresh=True)
    stream = read_landing(spark, tables_dir, "cube_responses", files="cube_responses.parquet")
    running = [
        start_envelope_stream(stream, f"{base}/cells", f"{base}/checkpoint"),
        start_reject_stream(stream, f"{base}/rejects", f"{base}/rejects_checkpoint"),
    ]
    for query in running:
        query.awaitTermination()
    return spark.read.parquet(f"{base}/cells")
