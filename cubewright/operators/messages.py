"""Queue messages that carry panel records as a JSON array.

Publishing serialises panel rows into bounded messages; loading decodes them,
quarantines the unusable ones and keeps, per shard (area), only the newest
usable snapshot, so replaying or redelivering messages never doubles a total.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubewright import schemas
from cubewright.functions.values import json_objects

NUMERIC_FIELDS = [f for f in schemas.PANEL_FIELDS if f != "region"]


def _with_records(value: str, use: Callable[[Column], Column]) -> Column:
    """``use`` of a message's records as text: null unless it is a JSON array of objects."""
    whole = lambda records: F.when(F.forall(records, lambda r: r.isNotNull()), records)
    return F.get(F.transform(F.array(json_objects(value, schemas.MESSAGE_RECORD)), lambda records: use(whole(records))), 0)


def message_shape(value: str = "value") -> Column:
    """'ok' for a non-empty JSON array of objects, 'empty' for ``[]``, else 'invalid'.

    Truncated text, text after the array, a bare object, a scalar or an array
    holding anything but objects is 'invalid'. An object may repeat a name.
    """
    shape = lambda records: F.when(F.size(records) > 0, "ok").when(F.size(records) == 0, "empty").otherwise("invalid")
    return _with_records(value, shape)


def decode_records(value: str = "value") -> Column:
    """The records of a JSON array of objects as typed structs; null otherwise.

    Numbers are read as text and cast, so an absent, null or non-integer field
    becomes null instead of dropping the whole message.
    """
    typed = lambda r: F.struct(r["region"].alias("region"), *[F.trim(r[f]).try_cast("long").alias(f) for f in NUMERIC_FIELDS])
    return _with_records(value, lambda records: F.transform(records, typed))


def explode_records(messages: DataFrame, carry: Sequence[str]) -> DataFrame:
    """One row per record of every message (no de-duplication)."""
    return messages.select(*carry, F.inline(decode_records()))


def poison_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages that cannot be loaded, with reason 'empty' or 'invalid'.

    The shape is computed per row before the de-duplication, so the values
    themselves never cross a shuffle; redelivered copies of a message carry
    the same value and so give identical rows.
    """
    shaped = messages.select("message_id", "shard", "snapshot_id", message_shape().alias("reason"))
    return shaped.where(F.col("reason") != "ok").distinct()


def current_messages(messages: DataFrame) -> DataFrame:
    """Per shard, the usable message with the latest enqueue time.

    Ties go to the larger snapshot id, then the larger message id; redelivered
    copies of a message are equal on all of these and collapse. A ``max`` of a
    struct is reduced map-side, so a shard published many times sends at most
    one message per task through the shuffle.
    """
    latest = F.max(F.struct("enqueued_at", "snapshot_id", "message_id", "value")).alias("_m")
    return (
        messages.where(message_shape() == "ok")
        .groupBy("shard")
        .agg(latest)
        .select("shard", "_m.enqueued_at", "_m.snapshot_id", "_m.message_id", "_m.value")
    )


def followers(messages: DataFrame) -> DataFrame:
    """``message_id`` of every usable message with the ``next`` one of its shard, null for the last.

    Messages follow each other by enqueue time, snapshot id and message id.
    The order is found hour by hour, and the hours are then linked, so a shard
    that is published very often spreads over its hours.
    """
    message = F.struct("enqueued_at", "snapshot_id", "message_id").alias("message")
    usable = messages.where(message_shape() == "ok").select("shard", F.date_trunc("hour", "enqueued_at").alias("hour"), message).distinct()
    # Copies of a message are one message, whatever else differs.
    usable = usable.groupBy("message.message_id").agg(F.min(F.struct("shard", "hour", "message")).alias("first")).select("first.*")
    hours = usable.groupBy("shard", "hour").agg(F.min("message").alias("first"))
    next_hour = F.lead("first").over(Window.partitionBy("shard").orderBy("hour")).alias("next_hour")
    hours = hours.select(F.col("shard").alias("of"), F.col("hour").alias("at"), next_hour)
    in_hour = F.lead("message").over(Window.partitionBy("shard", "hour").orderBy("message"))
    return (
        usable.withColumn("next", in_hour)
        .join(hours, F.col("shard").eqNullSafe(F.col("of")) & F.col("hour").eqNullSafe(F.col("at")))
        .select("message.message_id", "message.snapshot_id", "shard", F.coalesce("next", "next_hour").alias("next"))
    )


def change_feed(messages: DataFrame) -> DataFrame:
    """What each full snapshot changes in its shard's panel: inserted, updated and deleted records.

    Every usable message is compared with the one before it in the shard, the
    first with an empty panel. Applying a shard's changes in message order to
    an empty table gives the records of its last usable message. Records
    without a sex or year are ignored; of those that repeat a key in a message
    the last counts. ``change`` is 'insert', 'update' or 'delete'; the figures
    are the new ones, null for a delete.

    Each record is sent to its own message as new and to the next one as old,
    and the two meet by message and key. So no shard gathers in one place.
    """
    figures = [f for f in NUMERIC_FIELDS if f not in ("kon", "ar")]
    records = messages.select(F.col("message_id").alias("of"), F.posexplode(decode_records()).alias("position", "record"))
    record = F.struct("position", *[F.col(f"record.{f}").alias(f) for f in figures])
    as_new = F.struct("message_id", "snapshot_id", record.alias("new"), F.lit(None).cast(_kind(record, records)).alias("old"))
    as_old = F.struct("next.message_id", "next.snapshot_id", F.lit(None).cast(_kind(record, records)).alias("new"), record.alias("old"))
    sides = (
        records.where("record.kon IS NOT NULL AND record.ar IS NOT NULL")
        .join(followers(messages), F.col("of") == F.col("message_id"))
        .select("shard", "record.kon", "record.ar", F.inline(F.array(as_new, as_old)))
        .where(F.col("message_id").isNotNull())
    )
    compared = sides.groupBy("shard", "snapshot_id", "message_id", "kon", "ar").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    same = F.lit(True)
    for name in figures:
        same = same & F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~same, "update")
    feed = compared.select("shard", "snapshot_id", "message_id", "kon", "ar", change.alias("change"), *[f"new.{f}" for f in figures])
    return feed.where(F.col("change").isNotNull())


def _kind(column: Column, df: DataFrame) -> T.DataType:
    return df.select(column.alias("c")).schema["c"].dataType


def serving_rows(current: DataFrame) -> DataFrame:
    """Serving rows of the current messages: each record under serving names."""
    return explode_records(current, ["shard", "snapshot_id"]).select(
        F.col("shard").alias("region_code"),
        F.col("ar").alias("year"),
        F.col("kon").alias("gender_code"),
        F.col("folkmangd").alias("total_population"),
        "snapshot_id",
    )


def encode_batches(
    panel: DataFrame,
    shard: str,
    order: Sequence[str],
    fields: Sequence[str],
    max_records: int | None = 50,
) -> DataFrame:
    """Serialise rows into JSON-array messages, per shard, in ``order``.

    With ``max_records`` the rows of a shard are cut into batches of that size
    (batch 1 holds rows 1..n); each message is bounded. Without it, a shard is
    one message. Null fields are written as null. The window runs per shard,
    whose rows are bounded by the panel's key domain (sexes x years).
    """
    record = F.struct(*[F.col(f) for f in fields])
    w = Window.partitionBy(shard).orderBy(*order)
    numbered = panel.select(F.col(shard).alias("_shard"), F.row_number().over(w).alias("_rn"), record.alias("_r"))
    if max_records:
        numbered = numbered.withColumn("batch", ((F.col("_rn") - 1) / max_records).cast("int") + 1)
    else:
        numbered = numbered.withColumn("batch", F.lit(1))
    grouped = numbered.groupBy("_shard", "batch").agg(
        F.sort_array(F.collect_list(F.struct("_rn", "_r"))).alias("_rs")
    )
    return grouped.select(
        F.col("_shard").alias("shard"),
        "batch",
        F.size("_rs").alias("record_count"),
        F.to_json(F.transform("_rs", lambda x: x["_r"]), {"ignoreNullFields": "false"}).alias("value"),
    )
