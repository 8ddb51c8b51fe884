"""Write records to WARC archives and put segmented records together again.

Payloads are stored as HTTP responses in chunked transfer coding. A block that
is longer than a segment continues in further records, which name the first
one as their origin. Reading groups the segments by origin, orders them by
number, checks that none is missing and that their length is the stated total,
and decodes the chunks.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.llm.storage import written

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 16 << 10
# Bounds an archive's size before compression: records are at most a segment long.
RECORDS_PER_FILE = 2000
REVISIT_BYTES = 1000
EOL = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _binary(*parts: Column | str) -> Column:
    return F.concat(*((F.lit(p) if isinstance(p, str) else p).cast("binary") for p in parts))


def _pieces(content: Column, size: int) -> Column:
    """``content`` cut into pieces of ``size`` bytes; none if it is empty."""
    starts = F.when(F.octet_length(content) > 0, F.sequence(F.lit(1), F.octet_length(content), F.lit(size)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda at: F.substring(content, at, F.lit(size)))


def _joined(pieces: Column) -> Column:
    """Binary pieces end to end (a string holds any bytes until it is decoded)."""
    return F.array_join(F.transform(pieces, lambda piece: piece.cast("string")), "").cast("binary")


def _chunked(payload: Column) -> Column:
    framed = lambda piece: _binary(F.lower(F.hex(F.octet_length(piece))), EOL, piece, EOL)
    return _binary(_joined(F.transform(_pieces(payload, CHUNK_BYTES), framed)), "0" + EOL + EOL)


def revisited(records: DataFrame) -> DataFrame:
    """``digest, first_id``: payloads that occur under several ids, and the largest id of each."""
    long = records.where(F.octet_length("payload") >= REVISIT_BYTES)
    found = long.groupBy(F.sha1("payload").alias("digest")).agg(F.max("id").alias("first_id"), F.min("id").alias("last_id"))
    return found.where("first_id != last_id").drop("last_id")


def write_archives(df: DataFrame, path: str, key: str, url: str, payload: str) -> None:
    """Write a WARC record for each row to gzip-compressed archives under ``path``.

    ``key`` names the record and must identify the payload. Of the records with
    equal payloads of at least 1000 bytes, the one with the largest key holds the
    payload and the others are ``revisit`` records that refer to it. A null
    payload is stored as an empty one and a null url as an empty one. Every row
    with a null key gets a random name of the form ``<urn:uuid:...>``.
    """
    content = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    records = df.select(F.col(key).alias("id"), F.coalesce(F.col(url), F.lit("")).alias("url"), content.alias("payload"))
    first = written(revisited(records), "archive_revisits")
    stored = records.withColumn("digest", F.sha1("payload")).join(first, "digest", "left")
    stored = stored.withColumn("revisit", F.coalesce(F.col("first_id") != F.col("id"), F.lit(False)))
    named = lambda column: F.concat(F.lit("<urn:record:"), F.col(column).cast("string"))
    # Drawn before a record is cut into segments, which all carry it.
    stored = stored.withColumn("name", F.coalesce(named("id"), F.concat(F.lit("<urn:uuid:"), F.uuid())))

    http = f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}Transfer-Encoding: chunked{EOL}{EOL}"
    block = F.when(F.col("revisit"), F.lit(http).cast("binary")).otherwise(_binary(http, _chunked(F.col("payload"))))
    segments = stored.withColumn("block", block).withColumn("length", F.octet_length("block"))
    segments = segments.select(
        "name", "url", "digest", "revisit", "first_id", "length", F.posexplode(_pieces(F.col("block"), SEGMENT_BYTES)).alias("at", "part")
    )

    number, last = F.col("at") + 1, F.col("at") * SEGMENT_BYTES + F.octet_length("part") == F.col("length")
    continued = F.col("at") > 0
    field = lambda label, *value: F.concat(F.lit(label + ": "), *value, F.lit(EOL))
    segmented = F.col("length") > SEGMENT_BYTES
    header = F.concat(
        F.lit("WARC/1.1" + EOL),
        field("WARC-Type", F.when(continued, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.col("name"), F.when(continued, F.concat(F.lit("#"), number.cast("string"))).otherwise(""), F.lit(">")),
        field("WARC-Target-URI", F.regexp_replace("url", "[\\r\\n]+", " ")),
        field("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        field("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(continued, field("WARC-Segment-Origin-ID", F.col("name"), F.lit(">"))).otherwise(""),
        F.when(segmented, field("WARC-Segment-Number", number.cast("string"))).otherwise(""),
        F.when(continued & last, field("WARC-Segment-Total-Length", F.col("length").cast("string"))).otherwise(""),
        F.when(F.col("revisit"), field("WARC-Profile", F.lit(REVISIT_PROFILE))).otherwise(""),
        F.when(F.col("revisit"), field("WARC-Refers-To", named("first_id"), F.lit(">"))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("part").cast("string")),
        F.lit(EOL),
    )
    # The text writer stores a string's bytes as they are and ends each record
    # with the two line breaks that the format asks for.
    (
        segments.select(_binary(header, F.col("part")).cast("string").alias("record"))
        .write.option("lineSep", EOL * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (lower-case names) and block of each record of a gzip archive."""
    import gzip

    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record starts with {line[:40]!r}")
            fields = {}
            while (line := stream.readline()).strip():
                label, _, value = line.decode("utf-8", "replace").partition(":")
                fields[label.strip().lower()] = value.strip()
            length = int(fields["content-length"])
            block = stream.read(length)
            if len(block) != length:
                raise ValueError("an archive ends within a record")
            yield fields, block


def unchunked(block: bytes) -> tuple[bytes | None, str | None]:
    """The payload of an HTTP message, or what is wrong with its framing."""
    head, separator, body = block.partition(b"\r\n\r\n")
    if not separator:
        return None, "no end of the HTTP header"
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        return body, None
    pieces, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None, "a chunk has no size"
        start, length = end + 2, int(size, 16)
        if not length:
            return b"".join(pieces), None
        at = start + length + 2
        if body[at - 2 : at] != b"\r\n":
            return None, "a chunk is cut short"
        pieces.append(body[start : start + length])


SEGMENT = "record_id string, type string, url string, digest string, refers_to string, number int, total long, block binary"


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored record or segment; ``record_id`` is its origin's."""
    names = re.findall(r"(\w+) \w+(?:, |$)", SEGMENT)
    kinds = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for f, block in records_of(archive.as_py()):
                    total, refers = f.get("warc-segment-total-length"), f.get("warc-refers-to")
                    rows.append(
                        (
                            f.get("warc-segment-origin-id", f["warc-record-id"]),
                            f["warc-type"],
                            f.get("warc-target-uri"),
                            f.get("warc-payload-digest"),
                            refers,
                            int(f.get("warc-segment-number", 1)),
                            int(total) if total else None,
                            block,
                        )
                    )
                    held += len(block)
                    if held > 8 << 20:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    stored = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return stored.mapInArrow(segments, SEGMENT)


def reassemble(segments: DataFrame) -> DataFrame:
    """Whole records: ``record_id, type, url, digest, refers_to, payload, problem``.

    ``problem`` is null for a sound record; otherwise it says that a segment is
    missing, that the length is not the stated total, or what is wrong with the
    transfer framing, and ``payload`` is null. Segments stored twice count once.
    """
    first = lambda column: F.max(F.when(F.col("number") == 1, F.col(column))).alias(column)
    whole = segments.groupBy("record_id").agg(
        *(first(c) for c in ("type", "url", "digest", "refers_to")),
        F.max("total").alias("total"),
        F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"),
    )
    whole = whole.withColumn("block", _joined(F.transform("parts", lambda part: part["block"])))
    numbers = F.transform("parts", lambda part: part["number"])
    problem = (
        F.when(numbers != F.sequence(F.lit(1), F.size("parts")), "a segment is missing")
        .when((F.size("parts") > 1) & F.col("total").isNull(), "a segment is missing")
        .when(F.octet_length("block") != F.col("total"), "the length is not the stated total")
    )

    @F.arrow_udf("struct<payload: binary, problem: string>")
    def decoded(blocks: pa.Array) -> pa.Array:
        pairs = [unchunked(b.as_py()) if b.is_valid else (None, None) for b in blocks]
        return pa.array([{"payload": p, "problem": w} for p, w in pairs], pa.struct([("payload", pa.binary()), ("problem", pa.string())]))

    sound = whole.withColumn("problem", problem).withColumn("block", F.when(F.col("problem").isNull() & (F.col("type") != "revisit"), F.col("block")))
    return sound.withColumn("http", decoded("block")).select(
        "record_id", "type", "url", "digest", "refers_to", "http.payload", F.coalesce("problem", "http.problem").alias("problem")
    )
