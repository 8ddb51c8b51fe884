"""The text operators applied to a folder of tables.

Every job takes ``(spark, tables_dir)`` and returns one row per input record;
the operators themselves have the wider interfaces.
"""

from __future__ import annotations

import os
import secrets
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright.llm import decontamination, lm_scoring, mixing, packing, pseudonyms, quality_rules, sharding, simhash, token_counts, token_files, warc
from cubewright.llm.storage import written
from cubewright.session import job_dir
from cubewright.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, whether it fails the basic limits, and the verdict."""
    judged = quality_rules.measure_quality(_table(spark, tables_dir, "documents").select("doc_id", "lang", "text"), lang="lang")
    counts = [F.col(f"quality.counts.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    basic = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *counts, F.col("quality.broken_rules")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        basic.alias("base_failed"),
        (~basic & (F.size("broken_rules") == 0)).alias("kept"),
        "broken_rules",
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Each document's shard and slot, and the shard it would have with one more."""
    content = F.coalesce(F.col("text"), F.lit(""))
    sized = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(sized, "doc_id", shards)
    grown = sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1))
    return placed.select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), grown.alias("grown_shard")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash in hexadecimal and the smallest doc_id it is linked with."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), "doc_id")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, those that repeat benchmark items, and a digest of the items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_contamination(docs, _table(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "leak.n_words",
        "leak.n_hit",
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as WARC records, then read the archives back, one row per page."""
    path = job_dir(spark, "page_archive", fresh=True)
    warc.write_archives(_table(spark, tables_dir, "pages"), path, "page_id", "url", "html")
    # Records of pages without an id have names of another form.
    page = lambda column: F.regexp_extract(column, "^<urn:record:(.*)>$", 1).try_cast("long")
    stored = warc.reassemble(warc.read_segments(spark, path)).select(
        page("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("type") == "response", F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
        "problem",
    )
    stored = written(stored, "archived_pages")
    # A revisit has the payload of the response that it refers to.
    held = stored.where("record_type = 'response'").select(
        F.col("page_id").alias("of"), F.col("payload_bytes").alias("held_bytes"), F.col("payload_digest").alias("held_digest")
    )
    revisits = stored.where("record_type = 'revisit'").join(held, F.col("refers_to") == F.col("of"), "left")
    return stored.where("record_type = 'response'").unionByName(
        revisits.select(
            "page_id",
            F.col("held_bytes").alias("payload_bytes"),
            F.col("held_digest").alias("payload_digest"),
            "record_type",
            "refers_to",
            "problem",
        )
    )


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every document's token ids, read the files back: where each starts, its size and checksum."""
    path = job_dir(spark, "token_files", fresh=True)
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, default_tokenizer())
    stored = token_files.with_starts(token_files.read_token_files(spark, path, ids=False))
    return stored.select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document; a token across a line's end counts where it starts."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", token_counts.lines_of(F.col("text")).alias("lines"))
    counted = token_counts.count_tokens(docs, F.col("lines"), default_tokenizer())
    return counted.select(
        "doc_id", F.col("tokens.total").alias("doc_tokens"), F.posexplode("tokens.by_section").alias("section", "n_tokens")
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced by pseudonyms, and the number of values changed by kind."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key or pseudonym_key(), found="replaced")


@lru_cache(maxsize=1)
def _random_key() -> str:
    return secrets.token_hex(32)


def pseudonym_key() -> str:
    """The secret that PSEUDONYM_KEY holds.

    Without one, a random key serves this process and is then lost: nobody can
    reverse its pseudonyms, and they link equal values of this process only.
    """
    return os.environ.get("PSEUDONYM_KEY") or _random_key()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return pack_texts(_table(spark, tables_dir, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """``docs`` packed by their token counts, each with an end token."""
    whole = F.array(F.coalesce(F.col("text"), F.lit("")))
    counted = token_counts.count_tokens(docs.select("doc_id", "text"), whole, default_tokenizer())
    return packing.pack(counted.select("doc_id", (F.col("tokens.total") + 1).alias("size")), "doc_id", "size")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability by a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored, train_tokens = lm_scoring.score_texts(_table(spark, tables_dir, "documents"), "doc_id", "text", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_mix(spark: SparkSession, tables_dir: str, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """How many words of each document a mix of one and a half corpora takes, no source more than twice.

    The sources get the ``weights`` in turn, in their order by code point with the null source last.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++"))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))
    # One row for each source, so the window over all of them is small.
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = _table(spark, tables_dir, "documents").select("source").distinct()
    weighted = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), number % len(weights)))
    mixed = mixing.mix(docs, weighted, share=1.5, most_epochs=2.0)
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))
