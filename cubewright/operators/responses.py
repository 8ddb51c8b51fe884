"""Operators over landed statistics-API responses.

A request may be fetched several times (failures, retries); each fetch is one
landed row, and a row can be landed twice. The panel uses, per request, the
*chosen* response: the status-200 fetch with the latest fetch time (ties: the
larger response id).

Bodies are JSON envelopes ``{columns, comments, data, metadata}``; only
``data`` is read, an array of cells ``{key: [...codes], values: [...figures]}``.
Parsing uses Spark's JSON reader in FAILFAST mode plus explicit checks, so a
malformed chosen body fails the job instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubewright import schemas
from cubewright.functions import integer_text, require, strip_bom
from cubewright.functions.values import BOM, json_object
from cubewright.specs import DatasetSpec, by_dataset, key_columns

OK = 200
# Cells of any kind, so that each can be judged.
VALIDATED = T.StructType([T.StructField("data", T.ArrayType(T.VariantType()))])


def is_ok(status: str = "status") -> Column:
    """Exactly status 200; 204 and other 2xx codes are failures, null is false."""
    return F.col(status).eqNullSafe(F.lit(OK))


def status_split(responses: DataFrame) -> DataFrame:
    """One row per distinct response id with ``ok`` (kept) or not (rejected).

    The body is not read: column pruning keeps it out of the scan. Rows equal
    in response id are copies, so a ``distinct`` over the selected columns
    removes them with a hash aggregate.
    """
    return responses.select("response_id", "request_id", "dataset", "status", is_ok().alias("ok")).distinct()


def fetch_history(responses: DataFrame) -> DataFrame:
    """Per request: attempts, successful fetches and the latest fetch.

    Copies of a landed row are removed first (a hash aggregate over the whole
    row, which spreads even a request that was re-fetched very many times over
    tasks), then each request is summarised with map-side partial aggregation.
    """
    fetches = responses.select("request_id", "response_id", "dataset", "status", "fetched_at").distinct()
    last = F.max(F.struct("fetched_at", "response_id", "status", "dataset"))
    return fetches.groupBy("request_id").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(is_ok(), F.lit(1))).alias("ok_fetches"),
        last.alias("_last"),
    ).select(
        "request_id",
        F.col("_last.dataset").alias("dataset"),
        "attempts",
        "ok_fetches",
        F.col("_last.status").alias("last_status"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
    )


def rejected_requests(responses: DataFrame) -> DataFrame:
    """Requests whose every fetch failed: the rejects side output of a build."""
    return fetch_history(responses).where(F.col("ok_fetches") == 0).select(
        "request_id", "dataset", "attempts", "last_status", "last_fetched_at"
    )


def pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Catalogue requests that still need a successful fetch.

    Responses of unknown requests are ignored; never-fetched requests have 0
    attempts and a null last status.
    """
    history = fetch_history(responses)
    return (
        requests.select("request_id", "dataset", "region")
        .join(history.select("request_id", "attempts", "ok_fetches", "last_status"), "request_id", "left")
        .where(F.coalesce(F.col("ok_fetches"), F.lit(0)) == 0)
        .select(
            "request_id",
            "dataset",
            "region",
            F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
            "last_status",
        )
    )


def choose_responses(responses: DataFrame) -> DataFrame:
    """Per request with a status-200 fetch: the chosen fetch and the number of
    distinct successful fetches.

    Copies are removed with a hash aggregate over the (body-less) row first,
    which spreads a request re-fetched very many times over tasks; the count
    and the ``max(struct(fetched_at, response_id, ...))`` are then reduced
    map-side before the shuffle on the request id.
    """
    ok = responses.where(is_ok()).select("request_id", "response_id", "dataset", "fetched_at").distinct()
    return (
        ok.groupBy("request_id")
        .agg(F.max(F.struct("fetched_at", "response_id", "dataset")).alias("_c"), F.count("*").alias("ok_fetches"))
        .select("request_id", "_c.dataset", "_c.response_id", "_c.fetched_at", "ok_fetches")
    )


def choose_bodies(responses: DataFrame) -> DataFrame:
    """The chosen response of every request that has a status-200 fetch, with its body.

    ``max(struct(fetched_at, response_id, dataset, body))`` per request: Spark
    reduces it map-side, so at most one body per request per task crosses the
    shuffle, however often a request was re-fetched.
    """
    return (
        responses.where(is_ok())
        .groupBy("request_id")
        .agg(F.max(F.struct("fetched_at", "response_id", "dataset", "body")).alias("_c"))
        .select("request_id", "_c.response_id", "_c.dataset", "_c.fetched_at", "_c.body")
    )


def envelope_cells(bodies: DataFrame, carry: tuple[str, ...] = ("response_id", "request_id", "dataset")) -> DataFrame:
    """One row per element of each body's ``data`` array, key and values as text.

    One leading U+FEFF is removed. A body that is not one JSON object, or whose
    ``data`` is missing, null or empty, fails the job. ``position`` is the
    0-based index of the cell in ``data``.
    """
    data = json_object(strip_bom(F.col("body")), schemas.ENVELOPE, {"mode": "FAILFAST"})["data"]
    exploded = bodies.select(*carry, F.posexplode_outer(data).alias("position", "_cell"))
    checked = require(
        exploded,
        F.col("position").isNotNull(),
        F.concat(F.lit("response body has no data cells: response_id="), F.col("response_id").cast("string")),
    )
    return checked.select(*carry, "position", F.col("_cell.key").alias("key"), F.col("_cell.values").alias("values"))


def null_bodies(responses: DataFrame) -> DataFrame:
    """Successful responses without a body, which have nothing to decode."""
    return responses.where(is_ok() & F.col("body").isNull()).select("response_id", "request_id", "dataset")


def _key_ok(specs: tuple[DatasetSpec, ...]) -> Column:
    expected = by_dataset(specs, lambda s: F.lit(len(s.key_names)))
    return (F.size("key") == expected) & ~F.exists("key", lambda x: x.isNull())


def unpack_cells(cells: DataFrame, specs: tuple[DatasetSpec, ...], carry: tuple[str, ...] = ("request_id", "response_id", "dataset")) -> DataFrame:
    """Name the key parts and parse the first value as an integer.

    Each key must hold exactly one non-null part per key name of its dataset,
    and the first element of ``values`` must be an integer after trimming
    spaces (sign and leading zeros allowed); anything else - including a
    dataset tag missing from the catalogue - fails the job. Further values are
    ignored. Key parts stay exact text; a name a dataset lacks is null.
    """
    known = F.col("dataset").isin([s.dataset for s in specs])
    first = F.get(F.col("values"), 0)
    ok = known & _key_ok(specs) & F.coalesce(integer_text(first), F.lit(False))
    message = F.concat(
        F.lit("malformed response cell: dataset="),
        F.coalesce(F.col("dataset"), F.lit("null")),
        F.lit(" response_id="),
        F.col("response_id").cast("string"),
        F.lit(" key="),
        F.coalesce(F.to_json("key"), F.lit("null")),
        F.lit(" values="),
        F.coalesce(F.to_json("values"), F.lit("null")),
    )
    checked = require(cells, ok, message)
    parts = {
        name: by_dataset(specs, lambda s, n=name: F.get(F.col("key"), s.key_names.index(n)) if n in s.key_names else F.lit(None).cast("string"))
        for name in key_columns(specs)
    }
    return checked.select(
        *carry,
        *[expr.alias(name) for name, expr in parts.items()],
        F.trim(first).cast("long").alias("value"),
    )


# The start of a cell's figures in a body's text, if the first is no string.
BARE_FIGURE = r'"values"\s*+:\s*+\[\s*+[^"\s]'


def figures_are_text(body: str = "body") -> Column:
    """Whether the first figure of every cell is a string, as it should be.

    Read as text, a number looks like a string. Only bodies that may hold a
    bare number are parsed once more to find out.
    """
    first = lambda cell: F.get(F.try_variant_get(cell, "$.values", "array<variant>"), 0)
    cells = json_object(strip_bom(F.col(body)), VALIDATED)["data"]
    strings = F.forall(cells, lambda cell: F.schema_of_variant(first(cell)).eqNullSafe("STRING"))
    return F.when(F.col(body).rlike(BARE_FIGURE), strings).otherwise(True)


def chosen_cells(
    responses: DataFrame, specs: tuple[DatasetSpec, ...], datasets: tuple[str, ...] | None = None, ordered: bool = False
) -> DataFrame:
    """Named, typed cells of every chosen response (optionally of some datasets).

    With ``ordered`` they also carry ``fetched_at`` and ``position``, by which
    one cell comes later than another.
    """
    if datasets is not None:
        # All fetches of a request share its tag, so this drops whole requests
        # before any body is compared or shuffled.
        responses = responses.where(F.col("dataset").isin(list(datasets)))
    carry = ("request_id", "response_id", "dataset") + ("fetched_at",) * ordered
    message = F.concat(F.lit("malformed response cell, its figure is no string: response_id="), F.col("response_id").cast("string"))
    bodies = require(choose_bodies(responses), figures_are_text(), message)
    return unpack_cells(envelope_cells(bodies, carry), specs, carry + ("position",) * ordered)


def present_datasets(responses: DataFrame, specs: tuple[DatasetSpec, ...]) -> tuple[DatasetSpec, ...]:
    """Specs of the datasets that have a chosen response, in catalogue order.

    A dataset has a chosen response exactly when it has a status-200 row, so
    this reads only the tag and status columns; the answer is at most one row
    per catalogue entry.
    """
    listed = F.col("dataset").isin([s.dataset for s in specs])
    tags = {r[0] for r in responses.where(is_ok() & listed).select("dataset").distinct().collect()}
    return tuple(s for s in specs if s.dataset in tags)


def validate_responses(responses: DataFrame, specs: tuple[DatasetSpec, ...]) -> DataFrame:
    """One row per distinct response id with ``has_bom`` and its first problem.

    Problems, in order: 'status' (not exactly 200), 'invalid_json' (the body
    without one leading BOM is null or not a JSON object), 'no_data' (data
    missing, null, not an array or empty), 'bad_key' (a key that is not exactly
    one non-null string per key name of the dataset), 'bad_value' (values
    missing or empty, or a first value that is not an integer string). The
    body is parsed once, its cells as VARIANTs; the check never fails the job and runs
    row by row before the de-duplication, so bodies never cross a shuffle.
    """
    expected = by_dataset(specs, lambda s: F.lit(len(s.key_names)))

    def good_key(cell: Column) -> Column:
        parts = F.try_variant_get(cell, "$.key", "array<variant>")
        return (F.size(parts) == expected) & F.forall(parts, lambda p: F.schema_of_variant(p) == F.lit("STRING"))

    def good_value(cell: Column) -> Column:
        first = F.get(F.try_variant_get(cell, "$.values", "array<variant>"), 0)
        return (F.schema_of_variant(first) == F.lit("STRING")) & integer_text(F.variant_get(first, "$", "string"))

    def problem_of(doc: Column) -> Column:
        data = doc["data"]
        return (
            F.when(doc.isNull(), "invalid_json")
            .when(F.coalesce(F.size(data), F.lit(0)) == 0, "no_data")
            .when(~F.forall(data, lambda c: F.coalesce(good_key(c), F.lit(False))), "bad_key")
            .when(~F.forall(data, lambda c: F.coalesce(good_value(c), F.lit(False))), "bad_value")
        )

    doc = json_object(strip_bom(F.col("body")), VALIDATED)
    problem = F.when(~is_ok(), "status").otherwise(F.get(F.transform(F.array(doc), problem_of), 0))
    return responses.select(
        "response_id",
        "request_id",
        "status",
        F.coalesce(F.col("body").startswith(BOM), F.lit(False)).alias("has_bom"),
        problem.alias("problem"),
    ).distinct()
