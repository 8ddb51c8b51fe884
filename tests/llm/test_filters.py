"""Quality rules, near-duplicates, decontamination and pseudonyms on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from cubewright.llm import decontamination, pseudonyms, quality_rules, simhash

GOOD = "the cat and the dog were in the garden when it began to rain on that day, so they ran home for tea"
DOCS = "doc_id long, text string, quality string, leak string"


def docs(spark, *texts):
    """Made-up documents, with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "mine", "mine") for i, t in enumerate(texts)], DOCS)


def word_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    hit = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(hit)


def test_quality_counts_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abé漢", k=rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", " \n\t", "x " * 30_000, "a\u000bb\fc\rd"]
    rows = quality_rules.measure_quality(docs(spark, *texts)).collect()
    for row in rows:
        counts = row.quality.counts
        assert (counts.n_words, counts.word_chars, counts.n_repeat_words) == word_counts(texts[row.doc_id])


def test_quality_rules_reject_by_name_and_keep_columns(spark):
    junk = " | ".join(["table"] * 5 + GOOD.split()) + " |"
    lines = "\n".join([GOOD] * 9)
    table = docs(spark, GOOD, junk, lines, "too short", None)
    broken = {r.doc_id: r.quality.broken_rules for r in quality_rules.measure_quality(table).collect()}
    assert broken[0] == []
    assert "symbol_ratio" in broken[1]
    assert "duplicate_line_ratio" in broken[2] and "repeated_word_ratio" in broken[2]
    assert broken[3] == broken[4] or "n_words" in broken[3] and "n_words" in broken[4]
    kept = quality_rules.keep_good(table)
    assert kept.columns == table.columns and [r.doc_id for r in kept.collect()] == [0]
    assert quality_rules.keep_good(table.limit(0)).count() == 0


def test_long_texts_are_judged_by_their_quality(spark):
    clean = " ".join(f"the word{i}" for i in range(60_000))
    broken = {r.doc_id: r.quality.broken_rules for r in quality_rules.measure_quality(docs(spark, clean, "the word " * 60_000)).collect()}
    assert broken == {0: [], 1: ["repeated_word_ratio"]}


def test_golay_keys_meet_for_every_three_bit_change():
    rng = random.Random(2)
    import numpy as np

    prints = [rng.getrandbits(64) for _ in range(500)]
    near = [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for p in prints]
    one = simhash.join_keys(np.array(prints, np.uint64), wide=False).tolist()
    other = simhash.join_keys(np.array(near, np.uint64), wide=True).tolist()
    assert all(set(a) & set(b) - {-1} for a, b in zip(one, other))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "eps"], k=300)) for _ in range(4)]
    texts = [re.sub("alpha", "Alpha", b, count=n) + " end" * (n % 2) for b in base for n in range(5)]
    texts += [None, "", " ", "one", "ONE", "one two"]
    prints = [simhash.fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    rows = simhash.near_duplicates(docs(spark, *texts), "doc_id").collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(label))
    assert simhash.near_duplicates(docs(spark, "x").limit(0), "doc_id").count() == 0


def test_no_table_of_fingerprints_is_broadcast(spark, tmp_path):
    # A small file, whose fingerprints become many times as many keys.
    spark.range(1000).write.parquet(f"{tmp_path}/prints")
    pairs = simhash.similar_pairs(spark.read.parquet(f"{tmp_path}/prints"))
    assert "Broadcast" not in pairs._jdf.queryExecution().toString()


def test_choosing_one_of_each_group_broadcasts_no_document_table(spark):
    kept = simhash.one_of_each(docs(spark, GOOD, GOOD, "another text"), "doc_id")
    assert "Broadcast" not in kept._jdf.queryExecution().toString() and kept.count() == 2


def test_one_row_of_each_group_of_near_copies_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in ("a", "b", "c", "d")]
    rows = [(None, texts[0]), (5, texts[1]), (5, texts[1]), (None, texts[2]), (7, texts[2]), (3, texts[2]), (None, texts[3]), (None, texts[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, table, "")
    assert kept.columns == table.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == list(zip(texts, [None, 5, 3, None]))


def found_plainly(items, text, window):
    """Every window of every item compared with every place of the text."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        for start in range(len(item) - size + 1 if item else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == item[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(name)
    return len(hit), sorted(found)


def test_automaton_finds_what_a_plain_search_finds():
    rng = random.Random(4)
    for _ in range(1500):
        letters, window = "abcd"[: rng.randint(1, 4)], rng.randint(2, 5)
        items = [(str(i), " ".join(rng.choices(letters, k=rng.randint(0, 9)))) for i in range(rng.randint(0, 5))]
        text = "-".join(rng.choices(letters + "x", k=rng.randint(0, 25)))
        automaton = decontamination.Automaton.of(items, window)
        spans, found = automaton.matches(text.encode().replace(b"-", b" ").split())
        assert (sum(b - a for a, b in spans), sorted(found)) == found_plainly(items, text, window)


def test_contaminated_spans_go_and_clean_texts_stay(spark, monkeypatch):
    passage = "which of these ten words was never part of the original question"
    items = spark.createDataFrame([(1, passage.upper()), (2, None), (2, "!"), (None, "short one")], "item_id long, text string")
    long = " ".join(f"w{i}" for i in range(100))
    table = docs(spark, long, f"{long} {passage}, {long}", passage, None, "A short one here " + long)
    kept = {r.doc_id: r.text for r in decontamination.remove_contamination(table, items).collect()}
    assert kept[0] == long and kept[3] is None and 2 not in kept
    assert kept[1] == f"{long} \n, {long}"
    assert kept[4] == "A short one here " + long
    marked = lambda: sorted(decontamination.mark_contamination(table, items).collect(), key=lambda r: r.doc_id)
    whole = marked()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)
    assert [r.leak for r in marked()] == [r.leak for r in whole]
    assert decontamination.mark_contamination(table, items.limit(0)).where("leak.n_hit > 0").count() == 0


def test_passages_and_phrases_are_searched_by_one_python_step(spark):
    items = spark.createDataFrame([("long", "one two three four five six seven eight nine ten"), ("short", "one two")], "item_id string, text string")
    plan = decontamination.remove_contamination(docs(spark, "some text"), items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_long_texts_lose_only_their_contaminated_spans(spark):
    passages = [" ".join(f"item{n}word{i}" for i in range(50)) for n in range(5)]
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    clean = [" ".join(f"n{n}w{i}" for i in range(400)) for n in range(5)]
    text = " ".join(f"{c} {p}" for c, p in zip(clean, passages))
    kept = decontamination.remove_contamination(docs(spark, text), items).collect()
    assert [r.text.split() for r in kept] == [" ".join(clean).split()]


@pytest.mark.parametrize("size", [1, 2, 3, 97, 1000])
def test_permutation_is_one_to_one_and_reversible(size):
    sent = [pseudonyms.permute(v, size, b"key") for v in range(size)]
    assert sorted(sent) == list(range(size))
    assert [pseudonyms.permute(v, size, b"key", back=True) for v in sent] == list(range(size))


# The numbers, names and secrets below are made up for these tests.
@pytest.mark.parametrize(
    ("text", "kind", "shape"),
    [
        ("card 4111 1111 1111 1111.", "card", r"card 4\d{3} \d{4} \d{4} \d{4}\."),
        ("+1 (828) 555-0282", "phone", r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}"),
        ("at 98.128.108.35, x", "address", r"at \d+\.\d+\.\d+\.\d+, x"),
        ("on 2020-02-29", "date", r"on (19|20)\d\d-[01]\d-[0-3]\d"),
        ("on 3/7/1984", "date", r"on \d\d?/\d\d?/(19|20)\d\d"),
        ("IBAN GB82 WEST 1234 5698 7654 32", "account", r"IBAN GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
        ("+46 70 123 45 67", "phone_abroad", r"\+46 7\d \d{3} \d\d \d\d"),
        ("+4915123456789", "phone_abroad", r"\+491\d{10}"),
        ("2001:db8::7", "long_address", r"[23][0-9a-f]{3}:[0-9a-f:]+"),
        ("ann.b7@mail.example.com", "email", r"[a-z]{3}\.[a-z]\d@mail\.example\.com"),
        ("password=" + "ab1" * 20, "secret", r"password=([a-z]{2}\d){20}"),
    ],
)
def test_pseudonyms_keep_the_format(text, kind, shape):
    change = pseudonyms.Pseudonymiser("k")
    fresh, counts = change(text)
    assert counts == {kind: 1} and fresh != text and re.fullmatch(shape, fresh)
    assert change(f"{text} {text}")[0].split(" ", 1)[0] == fresh.split(" ", 1)[0]
    assert pseudonyms.Pseudonymiser("other")(text)[0] != fresh


def test_account_numbers_stay_valid_and_linked():
    change = pseudonyms.Pseudonymiser("k")
    for number in ("GB82WEST12345698765432", "DE89370400440532013000", "NO9386011117947", "FR1420041010050500013M02606"):
        grouped = " ".join(number[i : i + 4] for i in range(0, len(number), 4))
        fresh, counts = change(number)
        assert counts == {"account": 1} and fresh != number
        assert int("".join(str(int(c, 36)) for c in fresh[4:] + fresh[:4])) % 97 == 1
        for after in ("", " BIC", " 1234 USD", "."):
            changed, counts = change(grouped + after)
            assert counts == {"account": 1} and changed.removesuffix(after).replace(" ", "") == fresh and changed.endswith(after)
    for text in ("GB83 WEST 1234 5698 7654 32", "DE89 3704 0044", "AB12 CDEF GHIJ KLMN"):
        assert change(text) == (text, {})


def test_phones_abroad_are_linked_however_they_are_written():
    change = pseudonyms.Pseudonymiser("k")
    digits = lambda text: re.sub(r"\D", "", text.replace("(0)", ""))
    texts = ["+46701234567", "+46 70 123 45 67", "+46 (0)70-123 45 67", "+46-70-1234567"]
    assert len({digits(change(text)[0]) for text in texts}) == 1
    assert change("+33 1 42 68 53 00 5 times")[0] == change("+33 1 42 68 53 00")[0] + " 5 times"
    for text in ("+46 70", "1+4670123456", "v1.2.3.4", "12:30:45", "a::b", "31/31/1984", "2.0.1"):
        assert change(text) == (text, {})


def test_numbers_written_as_phones_change_whatever_their_codes():
    change = pseudonyms.Pseudonymiser("k")
    texts = ["+1 (017) 555-7713", "(117) 555-7713", "+1 828-055-7713", "+10175557713", "1 (828) 155 7713"]
    for text in texts:
        fresh, counts = change(text)
        assert counts == {"phone": 1} and fresh != text and re.sub(r"\d", "0", fresh) == re.sub(r"\d", "0", text)
    assert change("0175557713 and 017-555-7713") == ("0175557713 and 017-555-7713", {})
    assert change("+1 (828) 555-0282")[0][4:7] == change("8285550282")[0][:3]


def test_phone_numbers_stay_apart_and_can_be_reversed():
    rng = random.Random(5)
    place = re.compile(r"(?P<number>\d{10})")
    send = lambda number, back: pseudonyms._phone(place.match(number), lambda v, size: pseudonyms.permute(v, size, b"k", back))
    edges = ["0000000000", "1999999999", "2000000000", "2001999999", "2002000000", "9991999999", "9999999999"]
    for number in edges + [f"{rng.randrange(10**10):010}" for _ in range(500)]:
        assert send(send(number, False), True) == number


@pytest.mark.parametrize("card", ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "41111111 11111111"])
def test_cards_next_to_other_numbers_change(card):
    change = pseudonyms.Pseudonymiser("k")
    alone = change(card)[0]
    for around in ("{} 12/27", "{} 08/29", "{} 124", "{} 7042", "12 {}", "1235 {}", "12 {} 08/29", "no 70421 {} 125 12/27", "{} 2020-02-30"):
        assert change(around.format(card)) == (around.format(alone), {"card": 1})
    assert change(f"{card} {card}") == (f"{alone} {alone}", {"card": 2})


def test_invalid_numbers_and_null_texts_stay(spark):
    texts = ["card 4111 1111 1111 1112", "999.1.1.1", "2020-02-30", "000-12-3456", "plain", "", None]
    table = docs(spark, *texts)
    changed = pseudonyms.pseudonymise(table, "k")
    assert changed.columns == table.columns
    assert {r.doc_id: r.text for r in changed.collect()} == dict(enumerate(texts))


def test_access_keys_of_letters_only_change(spark):
    texts = ["key AKIA" + "QWERTYUIOPASDFGH", "key ASIA" + "QWERTYUIOPASDFGH"]
    changed = pseudonyms.pseudonymise(docs(spark, *texts), "k", found="counts").collect()
    assert all(r.counts == {"access_key": 1} and r.text != texts[r.doc_id] for r in changed)


def test_digest_of_no_items_is_that_of_an_empty_text(spark, data_root):
    from cubewright.llm import jobs

    rows = jobs.document_contamination(spark, f"{data_root}/odd").where("n_items = 0").select("items_sha256").distinct().collect()
    assert [r.items_sha256 for r in rows] == [hashlib.sha256(b"").hexdigest()]


def test_clean_texts_in_other_languages_stay(spark):
    texts = {
        "sv": "Det var en kväll i maj och solen stod lågt när vi gick hem från skogen med bär som skulle räcka till kaffet på söndag",
        "pl": "Wieczorem wróciliśmy do domu z lasu i okazało się że nie było już światła ale sąsiad przyniósł nam świece oraz chleb na kolację",
        "ru": "Вечером мы вернулись из леса домой и увидели что в окнах не было света но сосед принёс нам свечи хлеб и тёплое молоко к ужину",
        "fi": "Illalla palasimme metsästä kotiin eikä ikkunoissa ollut enää valoa mutta naapuri toi meille kynttilöitä leipää sekä lämmintä maitoa illalliseksi kun satoi lunta",
    }
    table = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(texts.items())], "doc_id long, lang string, text string")
    assert quality_rules.keep_good(table, lang="lang").count() == 4
    assert quality_rules.keep_good(table.drop("lang")).count() == 3


def test_short_test_items_are_not_cut_from_ordinary_text(spark):
    text = GOOD + " Paris was warm and nobody in the city slept"
    full = "which of these seven rivers runs north through the old harbour town"
    items = spark.createDataFrame([("a", "Paris"), ("b", "in the city"), ("c", None), ("d", full)], "item_id string, text string")
    table = docs(spark, text, "Paris, in the city", f"{text} {text} {text} {full}")
    kept = {r.doc_id: r.text for r in decontamination.remove_contamination(table, items).collect()}
    assert kept[0] == text and 1 not in kept and "rivers" not in kept[2] and kept[2].count("Paris") == 3
