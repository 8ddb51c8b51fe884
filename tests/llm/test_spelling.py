"""Spelling variants on small made-up vocabularies against comparing all words."""

import random

import pytest

from cubewright.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_forms(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in counts)


def compare(spark, counts):
    table = spark.createDataFrame([(w, n, "mine") for w, n in counts.items()], "word string, n long, form string")
    found = spelling.variant_forms(table).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == plain_forms(counts)


def test_forms_equal_comparing_all_words(spark, monkeypatch):
    # Small sections, so that common halves are split over several.
    monkeypatch.setattr(spelling, "SECTION_POINTS", 300)
    monkeypatch.setattr(spelling, "SEARCHED_WORDS", 50)
    rng = random.Random(4)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 8))): 2 ** rng.randint(0, 9) for _ in range(700)}
    counts |= {"commonstart" + "".join(rng.choices("xyz", k=5)): rng.randint(1, 40) for _ in range(150)}
    counts |= {"w" * 3000: 5, "w" * 2999: 12, "w" * 2998: 30, "ÀÉ": 3, "alone": 1}
    compare(spark, counts)


def test_chains_lead_to_their_last_form(spark):
    chain = {"a" * i + "bbbbbb": 2**i for i in range(1, 40)}
    compare(spark, chain)


def test_no_words_and_too_weak_forms(spark):
    table = spark.createDataFrame([], "word string, n long")
    assert spelling.variant_forms(table).collect() == []
    with pytest.raises(ValueError):
        spelling.variant_forms(table, times=1)


def test_words_are_runs_of_letters(spark):
    texts = [(1, "The Ängstliche cat's 2nd naïve-x ÀB中c"), (2, None), (3, ""), (4, "12 !")]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in texts], "doc_id long, text string, word string").drop("word")
    found = [tuple(r) for r in spelling.words_of(docs, keep=("doc_id",)).collect()]
    assert found == [(1, w) for w in ("the", "Ängstliche", "cat", "s", "nd", "naïve", "x", "Àb", "c")]
    counts = spelling.vocabulary(spelling.words_of(docs.union(docs)), least_length=4, least_count=2).collect()
    assert sorted(map(tuple, counts)) == [("naïve", 2), ("Ängstliche", 2)]
