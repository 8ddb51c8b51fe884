"""Archives, token files, token counts, packing, shards and scores on small made-up rows."""

import os
import random
import re
import tracemalloc
from collections import Counter
from functools import lru_cache
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cubewright.llm import byte_bpe, jobs, lm_scoring, packing, sharding, token_counts, token_files, warc


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache
def plain_tokenizer(path):
    return Tokenizer.from_file(path)


def plain_ids(tokenizer, text):
    return plain_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_cached_encoding_equals_the_tokenizer(tokenizer, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHE_WORDS", 50)
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", 40)
    rng, bpe = random.Random(1), byte_bpe.ByteBpe(tokenizer)
    parts = [" ", "  ", "\n", "\t", "a", "The", "'s", "23", "é", " ", " ", "\x1c", "\x85", "!", "<|endoftext|>", "漢"]
    texts = [None, *("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000))]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in bpe.encode(texts)]
    assert found == [plain_ids(tokenizer, text) for text in texts]


def test_known_words_take_little_memory_and_are_not_encoded_again(tokenizer):
    bpe = byte_bpe.ByteBpe(tokenizer)
    text = " ".join(map(str, range(300_000)))
    tracemalloc.start()
    try:
        (first,) = bpe.encode([text])
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held - len(first) + bpe.words.nbytes + bpe.ids.nbytes < 60 * 300_000
    bpe.tokenizer = plain_tokenizer(tokenizer).from_str('{"model": {"type": "BPE", "vocab": {}, "merges": []}}')
    assert list(bpe.encode([" " + text[2:]])) == [first[4:]]


def test_token_files_return_the_ids_in_key_order(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 200)
    texts = {7: "seven", 3: None, 5: "", 1: "one two " * 50, None: "no key", 9: "café\n" * 9}
    rows = spark.createDataFrame([*texts.items(), (7, "seven")], "doc_id long, text string")
    path = str(tmp_path / "tokens")
    token_files.write_token_files(rows, path, tokenizer, partitions=3)
    stored = token_files.with_starts(token_files.read_token_files(spark, path)).orderBy("start").collect()
    assert [r.key for r in stored] == [None, 1, 3, 5, 7, 7, 9]
    start = 0
    for row in stored:
        assert np.frombuffer(row.ids, "<u4").tolist() == [*plain_ids(tokenizer, texts[row.key]), 0]
        assert row.start == start
        start += row.n_tokens
    some = token_files.read_token_files(spark, path, wanted=[3, 9]).collect()
    assert sorted(r.key for r in some) == [3, 9]


def test_token_files_are_zstandard_and_notice_damage(spark, tokenizer, tmp_path):
    import zstandard

    path = tmp_path / "tokens"
    rows = spark.createDataFrame([(1, "some words"), (2, "more words")], "doc_id long, text string")
    token_files.write_token_files(rows, str(path), tokenizer, partitions=1)
    content = next(path.glob("part-*")).read_bytes()
    plain = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert np.frombuffer(plain, "<u4").tolist() == [*plain_ids(tokenizer, "some words"), 0, *plain_ids(tokenizer, "more words"), 0]
    with pytest.raises(ValueError, match="complete"):
        list(token_files.unpack_file(content[:-1]))


def test_archives_return_every_payload(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 700)
    monkeypatch.setattr(warc, "CHUNK_BYTES", 300)
    long = "café \r\n\r\nWARC/1.1\r\n" * 100
    pages = {1: long, 2: "short", 3: long, 4: "short", 5: None, 6: "", 7: long + "."}
    rows = spark.createDataFrame([(k, None if k == 2 else "http://x/\r\ny", h) for k, h in pages.items()], "page_id long, url string, html string")
    path = str(tmp_path / "warc")
    warc.write_archives(rows, path, "page_id", "url", "html")
    segments = warc.read_segments(spark, path)
    stored = {int(r.record_id[12:-1]): r for r in warc.reassemble(segments).collect()}
    assert stored.keys() == pages.keys() and not any(r.problem for r in stored.values())
    assert (stored[1].type, stored[1].refers_to) == ("revisit", "<urn:record:3>")
    for key in pages.keys() - {1}:
        assert stored[key].type == "response" and bytes(stored[key].payload) == (pages[key] or "").encode()
    damaged = warc.reassemble(segments.where("number != 2")).where("problem is not null").collect()
    assert {r.record_id for r in damaged} == {"<urn:record:3>", "<urn:record:7>"}
    assert {r.problem for r in damaged} == {"a segment is missing"}


def test_pages_without_an_id_keep_their_contents(spark, tmp_path):
    pages = [(None, "one " * 20_000), (None, "two " * 20_000), (None, "two " * 20_000), (None, "short"), (4, "two " * 20_000)]
    spark.createDataFrame([(k, "http://x/", h) for k, h in pages], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    warc.write_archives(spark.read.parquet(str(tmp_path / "pages.parquet")), str(tmp_path / "warc"), "page_id", "url", "html")
    stored = warc.reassemble(warc.read_segments(spark, str(tmp_path / "warc"))).collect()
    assert not any(r.problem for r in stored)
    assert sorted(bytes(r.payload).decode() for r in stored) == sorted(h for _, h in pages)
    found = jobs.page_archive(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes) for r in found) == sorted((k or 0, len(h)) for k, h in pages)


def test_chunk_framing_is_checked():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert warc.unchunked(head + b"3;x=1\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n") == (b"abc0123456789", None)
    assert warc.unchunked(head + b"5\r\nabc\r\n0\r\n\r\n")[1] == "a chunk is cut short"
    assert warc.unchunked(head + b"abc")[1] == "a chunk has no size"
    assert warc.unchunked(b"HTTP/1.1 200 OK\r\n\r\nplain") == (b"plain", None)


def test_section_counts_add_up(spark, tokenizer):
    texts = ["one\ntwo words\n\nlast", "", None, "\n\n\n", "café 漢字\nx", "one<|endoftext|>\n two"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    for rule in token_counts.RULES:
        for row in token_counts.count_tokens(rows, token_counts.lines_of(F.col("text")), tokenizer, rule).collect():
            assert row.tokens.total == sum(row.tokens.by_section) == len(plain_ids(tokenizer, row.text))


def test_crossing_tokens_follow_the_rule():
    tokens, sections = np.array([2, 5, 1]), np.array([3, 0, 5])
    assert token_counts.section_tokens(tokens, sections, "first")[0].tolist() == [2, 0, 1]
    assert token_counts.section_tokens(tokens, sections, "most")[0].tolist() == [1, 0, 2]
    assert token_counts.section_tokens(tokens, sections, "first")[1] == 1


def test_packing_holds_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    rng = random.Random(2)
    sizes = [rng.choice([1, 7, 30, 64, 65, 300]) for _ in range(200)] + [0, None]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "doc_id long, size long")
    packed = packing.pack(rows, "doc_id", "size", lengths=(16, 32, 64)).collect()
    for key, size in enumerate(sizes):
        pieces = sorted((r.start, r.length) for r in packed if r.doc_id == key)
        assert sum(n for _, n in pieces) == (size or 0)
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
    for sequence in {r.sequence for r in packed}:
        inside = sorted((r.offset, r.length, r.capacity) for r in packed if r.sequence == sequence)
        used = sum(n for _, n, _ in inside)
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(inside, inside[1:])) and inside[0][0] == 0
        assert {c for _, _, c in inside} == {min(c for c in (16, 32, 64) if c >= used)}
    assert packing.pack(rows.limit(0), "doc_id", "size").count() == 0


def test_a_new_shard_only_takes_rows(spark):
    keys = spark.range(3000).withColumn("slot", F.lit("mine"))
    old = {r.id: r for r in sharding.assign_shards(keys, "id", 7).collect()}
    new = {r.id: r.shard for r in sharding.assign_shards(keys, "id", 8).collect()}
    assert {new[k] for k in old if new[k] != old[k].shard} == {7}
    for shard in range(7):
        slots = sorted(r.slot for r in old.values() if r.shard == shard)
        assert slots == list(range(len(slots)))
    heavy = Counter(r.shard for r in sharding.assign_shards(keys, "id", [1, 0, 3]).collect())
    assert heavy.keys() == {0, 2} and 2.4 < heavy[2] / heavy[0] < 3.7


def test_scores_equal_the_formula(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 60)
    texts = ["the cat sat", "The cat ran", None, "", "a dog", "the the the", "unseen words here", "the cat sat"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    tokens = [[*re.findall(r"\S+", (t or "").lower()), "\n"] for t in texts]
    words = Counter(w for i, t in enumerate(tokens) if i != 6 for w in t)
    pairs = Counter(p for i, t in enumerate(tokens) if i != 6 for p in zip(["\n", *t], t))
    total = sum(words.values())
    scored, train_tokens = lm_scoring.score_texts(rows, "doc_id", "text", F.col("doc_id") == 6, prior=2.0)
    assert train_tokens == total
    rows = scored.collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        share = {w: (words[w] + 1) / (total + len(words) + 1) for w in own}
        assert row.base_score == pytest.approx(sum(log10(share[w]) for w in own))
        expected = sum(log10((pairs[h, w] + 2 * share[w]) / (words[h] + 2)) for h, w in zip(["\n", *own], own))
        assert row.score == pytest.approx(expected)
        assert (row.n_tokens, row.n_known) == (len(own), sum(words[w] > 0 for w in own))
