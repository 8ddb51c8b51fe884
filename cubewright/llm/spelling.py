"""Group spelling variants: words one inserted, deleted or replaced letter apart.

Of two words with one difference between them, at least one shares the other's
left or right half. The search therefore matches one half of a word exactly
and extends across the other half with one error allowed, in a bidirectional
FM-index over the delimited vocabulary (``#word#word#``). A state of the
search is an interval of suffix ranks, of the text and of its reverse, so
that a match can grow in either direction.

No index holds the whole vocabulary. Words are dealt into sections by a hash
of the halves they can share, each section has an index of its own, and a word
searches only in the two sections of its halves. A half that very many words
share is split over several sections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.storage import written

LETTERS = r"[A-Za-zÀ-ÿ]++"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Code points of the words that one section's index holds, about.
SECTION_POINTS = 100_000
# Words that search an index at once, which bounds a worker's memory.
SEARCHED_WORDS = 5_000
# Codes of the text's end and of the mark between words.
END, DELIMITER = 0, 1


def words_of(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``word`` of each text, with A-Z lower-cased, and the columns to ``keep``.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF.
    """
    lowered = F.translate(F.col(text), UPPER, LOWER)
    return docs.select(*keep, F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), 0)).alias("word"))


def vocabulary(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Distinct ``word``s of enough code points with their number ``n``, if it is large enough."""
    long_enough = words.where(F.length("word") >= least_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in ascending order, by doubling the compared length."""
    ranks, length = text.astype(np.int64), 1
    while True:
        after = np.zeros_like(ranks)
        after[:-length] = ranks[length:] + 1
        keys = ranks * (ranks.max() + 2) + after
        order = np.argsort(keys)
        steps = np.diff(keys[order]) != 0
        if steps.all():
            return order
        ranks[order] = np.concatenate(([0], np.cumsum(steps)))
        length *= 2


class Direction:
    """What stands before the suffixes of one text, counted by suffix rank."""

    def __init__(self, text: np.ndarray, codes: int):
        self.order = suffix_order(text)
        counts = np.zeros((len(text) + 1, codes + 1), np.int32)
        counts[np.arange(1, len(text) + 1), text[self.order - 1] + 1] = 1
        # smaller[i, c]: how many of the first i suffixes have a code below c before them.
        self.smaller = np.cumsum(np.cumsum(counts, axis=0, out=counts), axis=1, out=counts)
        self.first = self.smaller[-1].astype(np.int64)


class States:
    """Matches of the words that search: intervals of ranks in the text and in its reverse."""

    def __init__(self, query: np.ndarray, text: np.ndarray, reverse: np.ndarray, size: np.ndarray):
        self.query, self.text, self.reverse, self.size = query, text, reverse, size

    def __len__(self) -> int:
        return len(self.query)

    def take(self, chosen: np.ndarray) -> States:
        return States(self.query[chosen], self.text[chosen], self.reverse[chosen], self.size[chosen])

    @staticmethod
    def joined(parts: list[States]) -> States:
        return States(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("query", "text", "reverse", "size")))


class Index:
    """A bidirectional FM-index over delimited words, none of them empty."""

    def __init__(self, words: list[str]):
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        self.words = words
        self.alphabet = np.unique(points)
        text = self.delimited(words)
        self.left = Direction(np.append(text, END), len(self.alphabet) + 2)
        self.right = Direction(np.append(text[::-1], END), len(self.alphabet) + 2)
        self.word_at = np.cumsum(text == DELIMITER) - 1

    def delimited(self, words: list[str]) -> np.ndarray:
        """The codes of ``#word#word#``; -1 for letters that the index lacks."""
        points = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), "<u4")
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(points == 0, DELIMITER, np.where(self.alphabet[at] == points, at + 2, -1))

    def everywhere(self, queries: int) -> States:
        """The empty match of each query."""
        none = np.zeros(queries, np.int64)
        return States(np.arange(queries), none, none, none + len(self.word_at) + 1)

    def extend(self, states: States, codes: np.ndarray, rightwards: bool) -> States:
        """The states with one more code each; those that match nowhere are left out."""
        states, codes = states.take(codes >= 0), codes[codes >= 0]
        side, start, other = (self.right, states.reverse, states.text) if rightwards else (self.left, states.text, states.reverse)
        end = start + states.size
        below, before = side.smaller[start, codes], side.smaller[start, codes + 1]
        size = side.smaller[end, codes + 1] - side.smaller[end, codes] - (before - below)
        start = side.first[codes] + before - below
        # Seen from the other side, matches that go on with a smaller code come first.
        other = other + side.smaller[end, codes] - below
        text, reverse = (other, start) if rightwards else (start, other)
        return States(states.query, text, reverse, size.astype(np.int64)).take(size > 0)

    def next_letters(self, states: States, rightwards: bool) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that a state can grow by: the state's number and the code."""
        side, start = (self.right, states.reverse) if rightwards else (self.left, states.text)
        counts = np.diff(side.smaller[start + states.size] - side.smaller[start], axis=1)
        counts[:, : DELIMITER + 1] = 0
        return np.nonzero(counts)

    def match(self, states: States, codes: np.ndarray, start: np.ndarray, count: np.ndarray) -> States:
        """Grow each state rightwards by its query's ``count`` codes from ``start``."""
        done, i = [], 0
        while len(states):
            going = count[states.query] > i
            done.append(states.take(~going))
            states = states.take(going)
            states = self.extend(states, codes[start[states.query] + i], True)
            i += 1
        return States.joined([*done, states])

    def match_with_error(self, exact: States, codes: np.ndarray, start: np.ndarray, count: np.ndarray, rightwards: bool) -> States:
        """Grow the states by ``count`` codes and a delimiter, with one letter inserted, deleted or replaced.

        In a run of equal letters only the last one is deleted and a letter is
        inserted only behind it, so every word is found once.
        """
        step, done, i = 1 if rightwards else -1, [], 0
        wrong = exact.take(np.zeros(0, np.int64))
        while len(exact) or len(wrong):
            row, letter = self.next_letters(exact, rightwards)
            other = letter != codes[start[exact.query[row]] + i * step]
            changed = self.extend(exact.take(row[other]), letter[other], rightwards)
            wrong = States.joined([wrong, changed])
            going = count[wrong.query] > i
            done.append(wrong.take(~going))
            wrong, changed, exact = wrong.take(going), changed.take(count[changed.query] > i), exact.take(count[exact.query] > i)
            at = start[exact.query] + i * step
            shorter = exact.take(codes[at] != codes[at + step])
            wrong = States.joined([self.extend(wrong, codes[start[wrong.query] + i * step], rightwards), changed, shorter])
            exact = self.extend(exact, codes[at], rightwards)
            i += 1
        found = States.joined([*done, wrong])
        return self.extend(found, np.full(len(found), DELIMITER), rightwards)

    def near(self, words: list[str], left_half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexed words one error from ``words``, by number: the searching word and the word found.

        Where ``left_half`` is set, words that share the left half; elsewhere
        those that share the right half but not the left one.
        """
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        codes = self.delimited(words)
        length = np.array([len(word) for word in words])
        start = np.cumsum(length + 1) - length
        half = length // 2
        states = self.everywhere(len(words))
        left = self.match(states.take(left_half), codes, start - 1, half + 1)
        right = self.match(states.take(~left_half), codes, start + half, length - half + 1)
        left = self.match_with_error(left, codes, start + half, length - half, True)
        right = self.match_with_error(right, codes, start + half - 1, half, False)
        found = States.joined([left, right])
        query, word = found.query, self.word_at[self.left.order[found.text]]
        pairs = zip(query.tolist(), word.tolist())
        share_left = np.array([self.words[w].startswith(words[q][: len(words[q]) // 2]) for q, w in pairs], bool)
        once = left_half[query] | ~share_left
        return query[once], word[once]


def _halves(words: DataFrame, reach: int) -> DataFrame:
    """``words`` once for each half that a word at most ``reach`` longer or shorter can share: ``left``, ``half``."""
    word, halves = F.col("word"), []
    for more in range(-reach, reach + 1):
        size = F.length(word) + more
        left = F.substring(word, F.lit(1), F.floor(size / 2).cast("int"))
        right = F.right(word, F.ceil(size / 2).cast("int"))
        halves += [F.struct(F.lit(is_left).alias("left"), half.alias("half")) for is_left, half in ((True, left), (False, right))]
    return words.select("*", F.inline(F.array_distinct(F.array(*halves))))


def near_words(words: DataFrame) -> DataFrame:
    """For each word of ``words`` (distinct ``word``, ``n``) with words one error away: ``n_near`` and the ``commonest``.

    ``commonest`` holds ``n`` and ``word`` of the most frequent of them, of
    equal ones the first by code point.
    """
    indexed = _halves(words, 1).withColumn("spread", F.hash("word"))
    points = indexed.groupBy("left", "half").agg(F.sum(F.length("word") + 1).alias("points"))
    points = written(points, "word_halves")
    sections = (points.agg(F.sum("points")).first()[0] or 0) // SECTION_POINTS + 1
    parts = F.ceil(F.col("points") / SECTION_POINTS).cast("int").alias("parts")
    common = points.where(F.col("points") > SECTION_POINTS).select(F.col("left").alias("of_left"), F.col("half").alias("of_half"), parts)
    section = F.pmod(F.xxhash64("left", "half", "part"), F.lit(sections)).cast("int").alias("section")

    def split(halves: DataFrame) -> DataFrame:
        joined = halves.join(common, (F.col("left") == F.col("of_left")) & (F.col("half") == F.col("of_half")), "left")
        return joined.withColumn("parts", F.coalesce("parts", F.lit(1)))

    indexed = split(indexed).withColumn("part", F.pmod("spread", "parts")).select(section, "word", "n", "spread")
    queries = split(_halves(words.select("word"), 0)).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    queries = queries.select(section, F.col("word").alias("asked"), "left", "part", "parts")

    def search(held: pa.Table, asked: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = sorted(set(zip(held["word"].to_pylist(), held["n"].to_pylist(), held["spread"].to_pylist())))
        index = Index([row[0] for row in rows]) if rows else None
        count, spread = (np.array([row[i] for row in rows], np.int64) for i in (1, 2))
        for at in range(0, len(asked) if rows else 0, SEARCHED_WORDS):
            batch = asked.slice(at, SEARCHED_WORDS)
            words = batch["asked"].to_pylist()
            left, part, parts = (batch[name].to_numpy() for name in ("left", "part", "parts"))
            query, found = index.near(words, left)
            # Where a half is split over sections, a word is found in its own part only.
            own = spread[found] % parts[query] == part[query]
            query, found = query[own], found[own]
            order = np.lexsort((found, -count[found], query))
            query, first, near = np.unique(query[order], return_index=True, return_counts=True)
            best = found[order][first].tolist()
            yield pa.record_batch(
                {
                    "word": pa.array([words[q] for q in query.tolist()], pa.string()),
                    "n_near": near,
                    "n": count[best],
                    "best": pa.array([rows[b][0] for b in best], pa.string()),
                }
            )

    found = queries.groupBy("section").cogroup(indexed.groupBy("section")).applyInArrow(
        lambda asked, held: pa.Table.from_batches(search(held, asked), FOUND), "word string, n_near long, n long, best string"
    )
    # The first of the most frequent: the least by falling number, then by word.
    best = F.min(F.struct((-F.col("n")).alias("n"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.n")).alias("n"), F.col("best.best").alias("word")).alias("commonest")
    )


FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("n", pa.int64()), ("best", pa.string())])


def variant_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word's ``form`` and ``root``: ``word, n, n_near, form, form_n, root``.

    ``words`` has distinct, non-null, non-empty ``word``s with their number
    ``n``. A word's form is the most frequent word one inserted, deleted or
    replaced letter away, if that is at least ``times`` as frequent, else null.
    The root is where following forms ends: the word itself if it has none.
    Without words the result is empty.
    """
    if times < 2:
        raise ValueError("forms must be at least twice as frequent, so that following them ends")
    words = written(words.select("word", "n"), "vocabulary")
    near = near_words(words).withColumnRenamed("word", "of")
    accepted = F.col("commonest.n") >= times * F.col("n")
    formed = written(
        words.join(near, F.col("word") == F.col("of"), "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(accepted, F.col("commonest.word")).alias("form"),
            F.when(accepted, F.col("commonest.n")).alias("form_n"),
        ),
        "word_forms",
    )
    # Frequencies at least double along a chain, which bounds its length; each
    # round doubles how far a word sees.
    links = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    highest = formed.agg(F.max("n")).first()[0] or 1
    for _ in range(highest.bit_length().bit_length()):
        further = links.select(F.col("word").alias("of"), F.col("root").alias("further"))
        links = links.join(further, F.col("root") == F.col("of"), "left").select("word", F.coalesce("further", "root").alias("root"))
        links = written(links, "word_roots")
    links = links.withColumnRenamed("word", "of")
    return formed.join(links, F.col("word") == F.col("of"), "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
