"""The serving table kept current from the message queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cubewright import schemas
from cubewright.operators import messages as M
from cubewright.session import job_dir
from cubewright.streaming.sources import read_landing
from cubewright.streaming.triggers import trigger
from cubewright.streaming.upsert import read_table, replace_by_key


def start_serving_stream(
    stream: DataFrame, out: str, checkpoint: str, once: bool = True, buckets: int = 64
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep one newest usable snapshot per shard in the serving table.

    The newest message per shard is a streaming ``max(struct)`` aggregate, so
    the state store holds one message per shard whatever order rows arrive
    in. Each batch replaces the updated shards' rows in place. A second query
    appends unusable messages (once per message id) to a quarantine table.
    """
    current = M.current_messages(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_by_key(M.serving_rows(batch), f"{out}/serving", ["region_code"], buckets)

    serving = trigger(
        current.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{checkpoint}/serving"),
        once,
    ).start()
    poison = (
        stream.select("message_id", "shard", "snapshot_id", M.message_shape().alias("reason"))
        .where(F.col("reason") != "ok")
        .dropDuplicates(["message_id"])
    )
    quarantine = trigger(
        poison.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine"),
        once,
    ).start()
    return serving, quarantine


def load_serving_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the queue messages into the serving table; return the final table."""
    base = out or job_dir(spark, "load_serving_stream", fresh=True)
    stream = read_landing(spark, tables_dir, "panel_messages", files="panel_messages.parquet")
    for q in start_serving_stream(stream, f"{base}/tables", f"{base}/checkpoint"):
        q.awaitTermination()
    return read_table(spark, f"{base}/tables/serving").select(*schemas.SERVING.fieldNames())
