"""Publish messages to a queue from the executors, and read them back.

Every message gets an id derived from its content, so a resend (task retry, job
rerun) delivers the same message: delivery is at least once and idempotent.

The default queue is a folder on any file system that Spark writes. Spark's own
JSON writer fills it, so a send is committed as a whole or leaves nothing, and
messages that are already there are not written again. A client for a queue
service plugs in as a transport: any picklable object with
``send(message_id, record) -> bool``, called by a Python data source writer
once for each message on the executors.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from cubewright.session import names_in, ship_python_code

MESSAGE_SCHEMA = "message_id string, shard string, batch int, record_count bigint, value string"


def message_id(shard: str | None, batch: int | None, value: str) -> str:
    """A content-derived id: the same message sent twice gets the same id."""
    digest = hashlib.sha256()
    for part in (shard or "", str(batch or 1), value):
        digest.update(part.encode("utf-8"))
        digest.update(b"\x00")
    return digest.hexdigest()


@dataclass
class SentMessages(WriterCommitMessage):
    """What one partition sent, and how many messages were already there."""

    sent: int
    already_there: int


class QueueWriter(DataSourceWriter):
    """Sends each partition's rows through one transport on the executor."""

    def __init__(self, transport):
        self.transport = transport

    def write(self, iterator) -> SentMessages:
        sent = already = 0
        for row in iterator:
            msg = row.asDict()
            batch = msg.get("batch") or 1
            mid = message_id(msg.get("shard"), batch, msg["value"])
            record = {
                "message_id": mid,
                "shard": msg.get("shard"),
                "batch": batch,
                "record_count": msg.get("record_count"),
                "value": msg["value"],
            }
            if self.transport.send(mid, record):
                sent += 1
            else:
                already += 1
        return SentMessages(sent, already)


class MessageQueue(DataSource):
    """``df.write.format("message_queue")``: one message per row through a transport."""

    transport = None

    @classmethod
    def name(cls) -> str:
        return "message_queue"

    def schema(self) -> str:
        return MESSAGE_SCHEMA

    def writer(self, schema, overwrite: bool) -> QueueWriter:
        return QueueWriter(self.transport)


def send_messages(messages: DataFrame, queue: str | None = None, transport=None) -> None:
    """Send every row (``shard``, optional ``batch``, ``record_count``, ``value``).

    Rows go to the folder ``queue``, or through ``transport`` if one is given.
    """
    if transport is None:
        if queue is None:
            raise ValueError("name a queue folder or pass a transport")
        _fill_folder(messages, queue)
        return
    ship_python_code()

    class BoundQueue(MessageQueue):
        pass

    BoundQueue.transport = transport
    messages.sparkSession.dataSource.register(BoundQueue)
    messages.write.format("message_queue").mode("append").save()


def _fill_folder(messages: DataFrame, queue: str) -> None:
    """Append the messages that the folder does not hold yet."""
    batch = F.coalesce("batch", F.lit(1)) if "batch" in messages.columns else F.lit(1)
    # The same id as :func:`message_id` gives.
    parts = F.concat(*(F.concat(part, F.lit("\0")) for part in (F.coalesce("shard", F.lit("")), batch.cast("string"), F.col("value"))))
    named = messages.select(F.sha2(parts, 256).alias("message_id"), "shard", batch.alias("batch"), "record_count", "value")
    named = named.dropDuplicates(["message_id"])
    if names_in(messages.sparkSession, queue):
        named = named.join(read_queue(messages.sparkSession, queue).select("message_id"), "message_id", "left_anti")
    named.write.mode("append").option("ignoreNullFields", "false").json(queue)


def read_queue(spark: SparkSession, queue: str) -> DataFrame:
    """Messages currently in a folder queue, each once even if two senders wrote it."""
    stored = spark.read.schema(MESSAGE_SCHEMA).option("pathGlobFilter", "*.json").option("mode", "FAILFAST").json(queue)
    return stored.dropDuplicates(["message_id"])
