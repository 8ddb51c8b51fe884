"""Token ids in seekable zstandard files.

A file is a sequence of independent zstandard frames: first a skippable frame
that names the documents, then one frame of little-endian 32-bit ids for each
document, last the standard seek table with every frame's sizes and checksum.
Any zstandard tool decompresses a whole file; a reader that knows the seek
table decompresses only the documents it wants.

Layout of the first frame's content (little-endian): partition and file number
(two u32), document count (u32), a null flag for each document (u8), its key (i64).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright.llm import byte_bpe
from cubewright.llm.storage import written

FILE_BYTES = 16 << 20
INDEX_MAGIC = 0x184D2A50
SEEK_MAGIC = 0x184D2A5E
# The seek table's last four bytes, which close every file.
SEEK_FOOTER = b"\xb1\xea\x92\x8f"
HAS_CHECKSUMS = 0x80


def _checksum(content: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def pack_file(partition: int, number: int, keys: list[int | None], frames: list[tuple[bytes, int, int]]) -> bytes:
    """A file without its last four bytes. ``frames``: (compressed, size, checksum) by document."""
    names = struct.pack("<III", partition, number, len(keys))
    names += bytes(k is None for k in keys) + np.array([k or 0 for k in keys], "<i8").tobytes()
    index = struct.pack("<II", INDEX_MAGIC, len(names)) + names
    entries = [(len(index), 0, _checksum(b"")), *((len(frame), size, check) for frame, size, check in frames)]
    table = np.array(entries, "<u4").tobytes() + struct.pack("<IB", len(entries), HAS_CHECKSUMS)
    seek = struct.pack("<II", SEEK_MAGIC, len(table) + len(SEEK_FOOTER)) + table
    return b"".join([index, *(frame for frame, _, _ in frames), seek])


def unpack_file(content: bytes, wanted: Collection[int] | None = None) -> Iterator[tuple[int, int, int, int | None, int, bytes | None]]:
    """``(partition, file number, position, key, ids, id bytes)`` of each document.

    With ``wanted`` only documents with those keys are decompressed; others
    yield no bytes. A file that is cut short or fails a checksum is an error.
    """
    import zstandard

    if content[-4:] != SEEK_FOOTER:
        raise ValueError("not a complete token file")
    (count, _) = struct.unpack("<IB", content[-9:-4])
    entries = np.frombuffer(content[-9 - 12 * count : -9], "<u4").reshape(-1, 3).astype(np.int64)
    partition, number, documents = struct.unpack("<III", content[8:20])
    nulls = content[20 : 20 + documents]
    keys = np.frombuffer(content[20 + documents : 20 + 9 * documents], "<i8").tolist()
    reader = zstandard.ZstdDecompressor()
    at = int(entries[0, 0])
    for position, (packed, size, check) in enumerate(entries[1:].tolist()):
        key = None if nulls[position] else keys[position]
        ids = None
        if wanted is None or key in wanted:
            ids = reader.decompress(content[at : at + packed], max_output_size=size)
            if _checksum(ids) != check:
                raise ValueError(f"document {key} fails its checksum")
        yield partition, number, position, key, size // 4, ids
        at += packed


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0, partitions: int | None = None
) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending order of ``key``.

    A null or empty text is stored as the end id alone; null keys come first;
    repeated keys are all kept. An empty input writes no documents.
    """
    parts = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], byte_bpe.ID_TYPE).tobytes()

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        packer, bpe = zstandard.ZstdCompressor(), byte_bpe.load(tokenizer)
        partition, number = TaskContext.get().partitionId(), 0
        keys, frames, held = [], [], 0
        for batch in batches:
            encoded = bpe.encode(content.as_py() for content in batch.column(1))
            for name, ids in zip(batch.column(0), encoded):
                ids += end
                frame = packer.compress(ids)
                if frames and held + len(frame) > FILE_BYTES:
                    yield pa.record_batch({"file": [pack_file(partition, number, keys, frames)]})
                    number, keys, frames, held = number + 1, [], [], 0
                keys.append(name.as_py())
                frames.append((frame, len(ids), _checksum(ids)))
                held += len(frame)
        if frames:
            yield pa.record_batch({"file": [pack_file(partition, number, keys, frames)]})

    # The key ranges are found by reading the rows once more, so texts are encoded
    # only after they have been dealt out, by the worker that packs the file.
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange(parts, "key")
    # The text writer stores a string's bytes as they are and commits whole files
    # on any file system: one row for each file, closed by the footer.
    (
        ordered.sortWithinPartitions("key", "text")
        .mapInArrow(files, "file binary")
        .select(F.col("file").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", SEEK_FOOTER.decode("latin-1"))
        .text(path)
    )


def read_token_files(spark: SparkSession, path: str, wanted: Collection[int] | None = None, ids: bool = True) -> DataFrame:
    """One row per stored document: ``partition, file, position, key, n_tokens, ids_crc32``, ``ids``.

    ``wanted`` limits the result to some keys and decompresses only those.
    ``ids`` holds the raw id bytes (left out with ``ids=False``).
    """
    names = ["partition", "file", "position", "key", "n_tokens", "ids_crc32", "ids"]
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    width = len(names) if ids else len(names) - 1

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for partition, number, position, name, size, raw in unpack_file(content.as_py(), wanted):
                    if raw is not None:
                        rows.append((partition, number, position, name, size, zlib.crc32(raw), raw)[:width])
                columns = list(zip(*rows)) if rows else [[]] * width
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names[:width])

    schema = "partition int, file int, position int, key long, n_tokens long, ids_crc32 long" + (", ids binary" if ids else "")
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return stored.mapInArrow(documents, schema)


def with_starts(documents: DataFrame) -> DataFrame:
    """``documents`` as read from all files, plus ``start``: the ids stored before each.

    The files are read once: pass no raw ids, for the rows are written in between.
    """
    documents = written(documents, "stored_documents")
    sizes = documents.groupBy("partition", "file").agg(F.sum("n_tokens").alias("size"))
    before = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    ahead = lambda size, window: F.coalesce(F.sum(size).over(window), F.lit(0))
    parts = sizes.groupBy("partition").agg(F.sum("size").alias("part_size"))
    parts = parts.select("partition", ahead("part_size", before("partition")).alias("part_start"))
    files = sizes.join(parts, "partition").select(
        "partition", "file", (F.col("part_start") + ahead("size", before("partition", "file"))).alias("file_start")
    )
    in_file = ahead("n_tokens", before("partition", "file", "position"))
    return (
        documents.withColumn("start", in_file)
        .join(files, ["partition", "file"])
        .withColumn("start", F.col("file_start") + F.col("start"))
        .drop("file_start")
    )
