"""Find and remove passages of test items in training text.

The items' normalised words form a generalised suffix automaton. Streaming a
document's words through it tracks the longest passage that ends at each word
and also occurs in some item; where that passage reaches the window length,
the window's words are contaminated. An item shorter than the window counts
only as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.storage import written

WINDOW = 10
# Test items are taken in blocks of this many bytes of text, each an automaton
# of its own, so none outgrows a worker however many items there are.
BLOCK_BYTES = 1 << 20

# ASCII letters in lower case and digits stay, other ASCII becomes a space;
# bytes from 0x80 on belong to letters of other alphabets and stay too.
NORMALISED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
# The same words as a pattern.
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMALISED)


@dataclass
class Automaton:
    """A suffix automaton over word numbers, with the windows that end in each state."""

    window: int = WINDOW
    numbers: dict[bytes, int] = field(default_factory=dict)
    arcs: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: dict[int, set[str]] = field(default_factory=dict)
    shorts: dict[int, tuple[int, set[str]]] = field(default_factory=dict)
    shortest: int = WINDOW

    @classmethod
    def of(cls, items: Iterable[tuple[str, str | None]], window: int = WINDOW) -> Automaton:
        """Build from ``(item id, text)``; items without words add nothing."""
        built = cls(window=window, shortest=window)
        sequences = []
        for item, text in items:
            words = [built.numbers.setdefault(w, len(built.numbers)) for w in _normalised(text).split()]
            if words:
                sequences.append((item, words))
                built._add(words)
        for item, words in sequences:
            built._mark(item, words)
        return built

    def _copy(self, state: int, length: int) -> int:
        """A state for the shorter passages of ``state``, which from now on occur elsewhere too."""
        self.arcs.append(dict(self.arcs[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.link[state] = len(self.arcs) - 1
        return self.link[state]

    def _target(self, source: int, word: int) -> int:
        """The state of exactly the longest passage of ``source`` extended by ``word``."""
        found = self.arcs[source][word]
        if self.length[found] == self.length[source] + 1:
            return found
        copy = self._copy(found, self.length[source] + 1)
        while source >= 0 and self.arcs[source].get(word) == found:
            self.arcs[source][word] = copy
            source = self.link[source]
        return copy

    def _add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.arcs[last]:
                last = self._target(last, word)
                continue
            fresh = len(self.arcs)
            self.arcs.append({})
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            source = last
            while source >= 0 and word not in self.arcs[source]:
                self.arcs[source][word] = fresh
                source = self.link[source]
            self.link[fresh] = 0 if source < 0 else self._target(source, word)
            last = fresh

    def _mark(self, item: str, words: list[int]) -> None:
        """Note the item at the states of its windows, or at its end if it is short."""
        state = 0
        for at, word in enumerate(words, 1):
            state = self.arcs[state][word]
            if at >= self.window:
                self.items.setdefault(self._holding(state, self.window), set()).add(item)
        if len(words) < self.window:
            end = self._holding(state, len(words))
            self.shorts.setdefault(end, (len(words), set()))[1].add(item)
            self.shortest = min(self.shortest, len(words))

    def _holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a passage that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The contaminated word ranges ``[start, end)``, merged, and the items found."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        # Only runs of known words as long as the shortest window can match.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], numbers >= 0, [False]))))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= self.shortest:
                self._follow(numbers[start:end].tolist(), start, spans, found)
        return _merged(spans), found

    def _follow(self, numbers: list[int], at: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        arcs, link, length = self.arcs, self.link, self.length
        state = matched = 0
        for number in numbers:
            at += 1
            while state and number not in arcs[state]:
                state = link[state]
                matched = length[state]
            if number not in arcs[state]:
                continue
            state = arcs[state][number]
            matched += 1
            if matched >= self.window:
                found |= self.items[self._holding(state, self.window)]
                spans.append((at - self.window, at))
            if self.shorts:
                above = state
                while above > 0:
                    size, items = self.shorts.get(above, (0, ()))
                    if 0 < size <= matched:
                        found |= items
                        spans.append((at - size, at))
                    above = link[above]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _without(text: str, normalised: bytes, spans: list[tuple[int, int]]) -> str:
    """``text`` with each range of words replaced by one line break."""
    raw = text.encode("utf-8", "surrogatepass")
    letters = np.frombuffer(normalised, np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], letters, [False])))).reshape(-1, 2)
    kept, last = [], 0
    for start, end in spans:
        kept.append(raw[last : edges[start][0]])
        last = int(edges[end - 1][1])
    return b"\n".join([*kept, raw[last:]]).decode("utf-8", "surrogatepass")


def _blocks(items: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size, read one block at a time."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), content.alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES) or 1
    for block in range(count):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block)
        yield [(r["item"], r["text"]) for r in part.collect()]


RESULT = (
    "struct<n_words: long, n_hit: long, items: array<string>, "
    "spans: array<struct<start: long, end: long>>, cleaned: string>"
)
RESULT_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("cleaned", pa.string()),
    ]
)


def _judged(automaton: Automaton, content: str | None, before: dict | None) -> dict:
    """What ``automaton`` finds in a text, added to what earlier ones found ``before``."""
    words = _normalised(content).split()
    spans, found = automaton.matches(words)
    before = before or {"items": [], "spans": [], "cleaned": None}
    cleaned = before["cleaned"]
    if spans:
        cleaned = content if cleaned is None else cleaned
        left = spans if cleaned is content else automaton.matches(_normalised(cleaned).split())[0]
        while left:
            cleaned = _without(cleaned, _normalised(cleaned), left)
            left, _ = automaton.matches(_normalised(cleaned).split())
    merged = _merged([*spans, *((s["start"], s["end"]) for s in before["spans"])])
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in merged),
        "items": sorted(found.union(before["items"])),
        "spans": [{"start": start, "end": end} for start, end in merged],
        "cleaned": cleaned,
    }


def _marked(docs: DataFrame, text: str, automata: dict[str, Automaton]) -> DataFrame:
    """One pass over all documents, in which each automaton adds to its column.

    They share one function, for every further one in a stage would need a
    Python worker of its own and another copy of the texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(automata.values()))
    names = [f"found{number}" for number in range(len(automata))]

    @F.arrow_udf(f"struct<{', '.join(f'{name}: {RESULT}' for name in names)}>")
    def leaks(texts: pa.Array, *before: pa.Array) -> pa.Array:
        found = [
            pa.array((_judged(automaton, t.as_py(), b.as_py()) for t, b in zip(texts, earlier)), RESULT_ARROW)
            for automaton, earlier in zip(shared.value, before)
        ]
        return pa.StructArray.from_arrays(found, names)

    # Marked so that Spark never searches again for a filter on the result.
    searched = docs.withColumn("__found", leaks.asNondeterministic()(F.col(text), *map(F.col, automata)))
    return searched.withColumns({out: F.col("__found")[name] for out, name in zip(automata, names)}).drop("__found")


def _mark(docs: DataFrame, items: dict[str, DataFrame], text: str, item: str, item_text: str) -> DataFrame:
    """``docs`` with a column for each set of test items, searched for in the same passes."""
    marked = docs.withColumns({out: F.lit(None).cast(RESULT) for out in items})
    passes = zip_longest(*(_blocks(part, item, item_text) for part in items.values()))
    for number, blocks in enumerate(passes):
        automata = {out: Automaton.of(block) for out, block in zip(items, blocks) if block is not None}
        marked = _marked(written(marked, "contamination") if number else marked, text, automata)
    return marked


def mark_contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", out: str = "leak"
) -> DataFrame:
    """``docs`` with a struct column ``out`` of what test items its text repeats.

    ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items``
    (sorted ids with occurring windows), ``spans`` (word ranges, end excluded)
    and ``cleaned``: the text with every such span cut out, repeated until none
    is left, or null where nothing was found. A null text has no words; null or
    wordless items match nothing; items that share an id count as one; an
    existing column ``out`` is replaced. Test sets beyond one block take one
    pass over the documents for each block, with the rows written in between.
    """
    return _mark(docs, {out: items}, text, item, item_text)


def remove_contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", most_share: float = 0.2
) -> DataFrame:
    """``docs`` without test passages, with ``docs``'s own columns.

    Spans that repeat a whole window of an item are cut out of the text. A
    document that loses more than ``most_share`` of its words goes altogether;
    one without contamination stays as it is. Items shorter than a window are
    phrases that any text may use, so they are never cut out; only a document
    that is mostly made of them goes.
    """
    full = F.regexp_count(item_text, F.lit(WORDS)) >= WINDOW
    marked = _mark(docs, {"__leak": items.where(full), "__phrases": items.where(~full)}, text, item, item_text)
    share = lambda found, most: F.coalesce(F.col(found)["n_hit"] > most * F.col(found)["n_words"], F.lit(False))
    kept = marked.where(~share("__leak", most_share) & ~share("__phrases", 0.5))
    return kept.withColumn(text, F.coalesce(F.col("__leak")["cleaned"], F.col(text))).drop("__leak", "__phrases")
