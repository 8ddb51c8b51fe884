"""Score texts with a bigram language model learnt from the corpus itself.

The model is a weighted automaton. The root has an arc for every word, weighted
by its smoothed frequency. Every word that was seen before others is a state
with an arc for each word that followed it, and a failure arc to the root for
all others. One left-to-right walk through a text carries the state and adds up
log-probabilities.

The model of a large corpus fits no machine, but a block of documents touches
only a small part of it. Each block asks for the corpus counts of the words and
word pairs that it holds, and gets them back in the same order; from these it
builds the part of the automaton that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BLOCK_BYTES = 16 << 20
# Tokens that are looked up at once.
STEP = 1 << 18
# Weight of the word frequencies in a state's predictions, in observations.
PRIOR = 200.0
# No word contains white space, so a line break can stand for the end of a text.
END = b"\n"


def _hashes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all tokens of some texts in order, ends included, and each text's count."""
    import xxhash

    parts = [np.zeros(0, np.uint64)]
    for text in texts:
        words = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()
        words.append(END)
        parts.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
    return np.concatenate(parts), np.array([len(part) for part in parts[1:]], np.int64)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of every token with the one before it; a text's first word follows an end."""
    import xxhash

    before = np.concatenate((np.array([xxhash.xxh64_intdigest(END)], np.uint64), tokens[:-1]))
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + tokens
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def _find(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands, or would stand, among ascending ones.

    A stretch at a time is put in order first: neighbours in memory are then
    looked up one after the other, and little memory is needed at once.
    """
    places = np.empty(len(wanted), np.int32)
    for start in range(0, len(wanted), STEP):
        stretch = wanted[start : start + STEP]
        order = np.argsort(stretch)
        places[start + order] = np.searchsorted(ordered, stretch[order])
    return places


def corpus_size(training: DataFrame, text: str) -> tuple[int, int]:
    """All tokens and distinct tokens of ``training``, ends of texts included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, _ = _hashes(batch.column(0))
            distinct, counts = np.unique(tokens, return_counts=True)
            yield pa.record_batch({"token": distinct.view(np.int64), "n": counts})

    words = training.select(text).mapInArrow(counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    total, distinct = words.agg(F.sum("n"), F.count("*")).first()
    return total or 0, distinct


def _packed(ordered: np.ndarray) -> bytes:
    """Ascending keys as differences, byte by byte, so that the shuffle's compression finds the zeros."""
    steps = np.diff(ordered, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(content: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


class Automaton:
    """The states and arcs that a block's tokens can reach."""

    def __init__(self, word_counts: np.ndarray, arcs: np.ndarray, pair_counts: np.ndarray, total: int, distinct: int, prior: float):
        """Words are numbered by ``word_counts``; ``arcs`` are ascending, ``before * words + after``."""
        unigram = (word_counts + 1) / (total + distinct + 1)
        self.root = np.log10(unigram)
        self.failure = np.log10(prior / (word_counts + prior))
        self.arcs = arcs[pair_counts > 0]
        before, after = np.divmod(self.arcs, len(word_counts))
        self.weights = np.log10((pair_counts[pair_counts > 0] + prior * unigram[after]) / (word_counts[before] + prior))

    def walk(self, tokens: np.ndarray, state: int) -> np.ndarray:
        """The log10 probability of each token on the way through ``tokens`` from ``state`` on."""
        # Every token leads to its own state, by its arc or over the root.
        states = np.concatenate(([state], tokens[:-1]))
        steps = states * len(self.root) + tokens
        at = _find(self.arcs, steps)
        held = at < len(self.arcs)
        held[held] = self.arcs[at[held]] == steps[held]
        weights = self.failure[states] + self.root[tokens]
        weights[held] = self.weights[at[held]]
        return weights


RESULT = "n_tokens long, n_known long, base_score double, score double"


def score_texts(df: DataFrame, key: str, text: str, held_out: Column, prior: float = PRIOR) -> tuple[DataFrame, int]:
    """Score every text by a model of those not ``held_out``; also the number of training tokens.

    Returns ``key, held_out, n_tokens, n_known, base_score, score``: tokens with
    the end of the text, those seen in training, the log10 probability by word
    frequencies alone and by the automaton. A null text is an empty one, which
    has its end as only token. Rows may repeat and keys may be null; a null
    ``held_out`` counts as training. Without training texts all words are new.
    """
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    part_bits = blocks.bit_length()
    total, distinct = corpus_size(docs.where(~F.col("held_out")), "text")
    borders = (np.arange(1, 2**part_bits, dtype=np.uint64)) << np.uint64(64 - part_bits)

    def keys_of(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, sizes = _hashes(block["text"])
        both = np.concatenate((tokens, _pairs(tokens)))
        keys = np.unique(both)
        return keys, _find(keys, both), sizes

    def ask(block: pa.Table) -> pa.Table:
        keys, places, sizes = keys_of(block)
        training = np.repeat(~block["held_out"].to_numpy(), sizes)
        counts = np.bincount(places[np.concatenate((training, training))], minlength=len(keys)).astype("<u4")
        cuts = [0, *np.searchsorted(keys, borders).tolist(), len(keys)]
        spans = list(zip(cuts, cuts[1:]))
        return pa.table(
            {
                "part": pa.array(range(len(spans)), pa.int32()),
                "block": pa.array([block["block"][0].as_py()] * len(spans), pa.int32()),
                "keys": pa.array([_packed(keys[a:b]) for a, b in spans], pa.binary()),
                "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    def answer(part: pa.Table) -> pa.Table:
        keys = [_unpacked(k.as_py()) for k in part["keys"]]
        counts = np.concatenate([np.frombuffer(c.as_py(), "<u4") for c in part["counts"]])
        _, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(places, weights=counts)[places].astype("<u8") if len(places) else counts.astype("<u8")
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        answers = [t.tobytes() for t in np.split(totals, cuts)]
        return pa.table({"block": part["block"], "part": part["part"], "totals": pa.array(answers, pa.binary())})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        _, places, sizes = keys_of(block)
        words, pairs = places[: len(places) // 2], places[len(places) // 2 :]
        totals = np.concatenate([np.frombuffer(t.as_py(), "<u8") for t in answers.sort_by("part")["totals"]]).astype(np.float64)
        # Number the distinct words, and walk from number to number.
        found, tokens = np.unique(words, return_inverse=True)
        end = int(tokens[-1])
        arcs, first = np.unique(np.concatenate(([end], tokens[:-1])) * len(found) + tokens, return_index=True)
        model = Automaton(totals[found], arcs, totals[pairs[first]], total, distinct, prior)
        starts = np.cumsum(sizes) - sizes
        scores = np.add.reduceat(model.walk(tokens, end), starts)
        counts = totals[words]
        base = np.add.reduceat(np.log10(counts + 1), starts) - sizes * log10(total + distinct + 1)
        return pa.table(
            {
                "key": block["key"],
                "held_out": block["held_out"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                "base_score": base,
                "score": scores,
            }
        )

    # Both uses deal the same rows by the same block, so Spark shuffles texts once.
    docs = docs.withColumn("block", F.pmod(F.xxhash64("key", F.octet_length("text")), F.lit(blocks)).cast("int"))
    asked = docs.groupBy("block").applyInArrow(ask, "part int, block int, keys binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(answer, "block int, part int, totals binary")
    kind = docs.schema["key"].dataType.simpleString()
    scored = docs.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, f"key {kind}, held_out boolean, {RESULT}")
    return scored.withColumnRenamed("key", key), total
