"""Declared schemas of every table the jobs read or write.

Reading with a declared schema (never inference) keeps jobs stable when a
file is missing a column and lets Spark prune columns at the scan.
"""

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SELECTION = _struct(("filter", S), ("values", T.ArrayType(S)))
PAYLOAD = _struct(
    ("query", T.ArrayType(_struct(("code", S), ("selection", SELECTION)))),
    ("response", _struct(("format", S))),
)

DATASET_SPECS = _struct(
    ("dataset", S),
    ("position", I),
    ("url", S),
    ("key_names", T.ArrayType(S)),
    ("measures", T.ArrayType(S)),
    ("pivot_dim", S),
    ("labels", T.ArrayType(_struct(("code", S), ("label", S)))),
)

CUBE_REQUESTS = _struct(
    ("request_id", L),
    ("dataset", S),
    ("region", S),
    ("url", S),
    ("payload", PAYLOAD),
    ("created_at", TS),
)

CUBE_RESPONSES = _struct(
    ("response_id", L),
    ("request_id", L),
    ("dataset", S),
    ("url", S),
    ("status", I),
    ("body", S),
    ("fetched_at", TS),
)

POPULATION_CUBE = _struct(
    ("region", S),
    ("alder", S),
    ("civilstand", S),
    ("kon", S),
    ("ar", S),
    ("measure", S),
    ("val", S),
    ("delivery_id", L),
    ("published_at", TS),
)

PANEL_MESSAGES = _struct(
    ("message_id", S),
    ("snapshot_id", L),
    ("shard", S),
    ("enqueued_at", TS),
    ("dequeue_count", I),
    ("value", S),
)

POPULATION_DATA = _struct(
    ("year", L),
    ("gender_code", L),
    ("total_population", L),
    ("region_code", S),
    ("load_id", L),
    ("loaded_at", TS),
)

TABLES = {
    "dataset_specs": DATASET_SPECS,
    "cube_requests": CUBE_REQUESTS,
    "cube_responses": CUBE_RESPONSES,
    "population_cube": POPULATION_CUBE,
    "panel_messages": PANEL_MESSAGES,
    "population_data": POPULATION_DATA,
}

# The body of a successful statistics-API response: only ``data`` is read.
# Each cell carries positional dimension codes and positional measure values.
ENVELOPE = _struct(
    ("data", T.ArrayType(_struct(("key", T.ArrayType(S)), ("values", T.ArrayType(S))))),
)

# Fields of one panel record inside a queue message. Numbers are read as text
# and converted afterwards, so a record with an odd field still decodes.
PANEL_FIELDS = ("region", "kon", "ar", "gifta", "ogifta", "skilda", "levande_fodda", "doda", "folkmangd")
MESSAGE_RECORD = _struct(*[(f, S) for f in PANEL_FIELDS])

# Serving-table columns that the report reads and the loaders write.
SERVING = _struct(
    ("region_code", S),
    ("year", L),
    ("gender_code", L),
    ("total_population", L),
    ("snapshot_id", L),
)
