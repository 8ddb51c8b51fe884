"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

A document's 64-bit fingerprint has a bit set where more than half of its
shingles' hashes have it set; near copies differ in few bits. To find pairs
within three bits without comparing all fingerprints:

- cut the fingerprint into four 16-bit blocks: three errors leave one intact;
- cut the other 48 bits into two 24-bit segments: one of them has at most one
  error. Its first 23 bits are decoded with the perfect binary Golay code: the
  nearest codeword of one fingerprint is always among the codewords within
  distance four of the other (one codeword, or six).

Intact block and codeword index together form a 28-bit join key. Joined pairs
are verified by counting the differing bits. Only distinct fingerprints are
joined, so exact copies never multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.components import smallest_reachable
from cubewright.llm.storage import written

MOST_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the binary Golay code.
GENERATOR = 0b101011100011
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of a text; 0 for a null text or one without words.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    A text with fewer words than a shingle is hashed whole; repeated shingles
    count as often as they occur.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096].astype(">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def add_fingerprints(df: DataFrame, text: str = "text", out: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with its SimHash as a long (the unsigned value's bits) in ``out``."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return _signed(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64))

    return df.withColumn(out, hashed(F.col(text)))


def _remainder(words: np.ndarray) -> np.ndarray:
    """The 11-bit syndromes of 23-bit words: their remainders by the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@lru_cache(maxsize=1)
def golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome, the error patterns to the nearest codeword and to all near ones.

    The code is perfect: each of the 2048 syndromes belongs to one pattern of at
    most three bits. Patterns of four bits lead to the further codewords within
    distance four; rows are padded with -1.
    """
    near = np.full(2048, -1, np.int64)
    wide: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for pattern, syndrome in zip(patterns.tolist(), _remainder(patterns).tolist()):
            wide[syndrome].append(pattern)
            if weight <= 3:
                near[syndrome] = pattern
    most = max(map(len, wide))
    return near, np.array([row + [-1] * (most - len(row)) for row in wide], np.int64)


def _parts(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the eight tables: its number, the intact block, the 23-bit segment."""
    blocks = [(prints >> np.uint64(16 * b) & np.uint64(0xFFFF)).astype(np.int64) for b in range(4)]
    for b, block in enumerate(blocks):
        low, middle, high = (blocks[i] for i in range(4) if i != b)
        rest = low | middle << 16 | high << 32
        for half in range(2):
            yield 2 * b + half, block, rest >> (24 * half) & 0x7FFFFF


def join_keys(prints: np.ndarray, wide: bool) -> np.ndarray:
    """A row of keys for each fingerprint: 8 nearest-codeword keys, or up to 48 wide ones (-1: none)."""
    near, all_near = golay_errors()
    keys = []
    for table, block, segment in _parts(prints):
        syndrome = _remainder(segment)
        errors = all_near[syndrome] if wide else near[syndrome][:, None]
        # A codeword is known by its upper 12 bits.
        index = (segment[:, None] ^ errors) >> 11
        keys.append(np.where(errors < 0, -1, table << 28 | block[:, None] << 12 | index))
    return np.concatenate(keys, axis=1) if keys else np.empty((0, 0), np.int64)


def _with_keys(prints: DataFrame, wide: bool) -> DataFrame:
    """One row per fingerprint and key."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            keys = join_keys(values, wide)
            row, column = np.nonzero(keys >= 0)
            yield pa.record_batch({"key": pa.array(keys[row, column]), "fingerprint": _signed(values[row])})

    return prints.mapInArrow(expand, "key long, fingerprint long")


def similar_pairs(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``low < high`` of distinct fingerprints at most ``most_bits`` (up to 3) bits apart.

    ``prints`` has one long column of distinct fingerprints. Each becomes up to 48
    keys, which Spark's size estimate does not know of, so the join is told to
    shuffle them instead of gathering them in the driver for a broadcast.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the keys find fingerprints up to three bits apart")
    left = _with_keys(prints, wide=False).toDF("key", "a")
    right = _with_keys(prints, wide=True).toDF("key", "b")
    near = (left["key"] == right["key"]) & (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    return left.hint("merge").join(right, near).select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()


def near_duplicates(
    df: DataFrame, key: str, text: str = "text", shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """Each row's ``key``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``most_bits``
    bits, and a component holds all that links connect; its id is the smallest
    key in it. Texts without words, null ones included, share fingerprint zero
    and are linked like any others. Repeated rows stay. Keys must not be null
    for a row to name its component; a null key joins one but never names it.
    """
    printed = add_fingerprints(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", "fingerprint", shingle_words)
    printed = written(printed.drop("text"), "fingerprints")
    classes = printed.groupBy("fingerprint").agg(F.min("key").alias("least_key"))
    pairs = similar_pairs(classes.select("fingerprint"), most_bits)
    pairs = written(pairs, "similar_fingerprints")
    linked = pairs.select(F.col("low").alias("fingerprint")).union(pairs.select("high")).distinct()
    labels = smallest_reachable(pairs, linked.hint("merge").join(classes, "fingerprint"))
    ids = classes.hint("merge").join(labels, "fingerprint", "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("label", "least_key").alias("component_id")
    )
    # From a written table the join alone decides how its rows are dealt, so that
    # Spark can split the rows of one very common fingerprint.
    ids = written(ids, "fingerprint_components")
    return printed.hint("merge").join(ids, F.col("fingerprint") == F.col("of")).select(F.col("key").alias(key), "fingerprint", "component_id")


def one_of_each(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """One row of each group of near copies: that with the smallest key, a null one only if all are null.

    Equal keys and repeated rows are told apart, so exactly one row stays.
    """
    own = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"))
    # Written, so that a row has the same number wherever it is read.
    rows = written(df.withColumn("__own", own), "numbered_documents")
    groups = near_duplicates(rows, "__own", text)
    first = groups.where("component_id.row = __own.row").select(F.col("__own.row").alias("__first"))
    return rows.hint("merge").join(first, F.col("__own.row") == F.col("__first"), "left_semi").select(df.columns)
