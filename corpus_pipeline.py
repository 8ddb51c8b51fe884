"""Clean a corpus in stages, each written as Parquet and read by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubewright.llm import decontamination, jobs, pseudonyms, quality_rules, simhash
from cubewright.session import job_dir
from cubewright.sources.tables import table_path


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good(docs, lang="lang")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each(docs, "doc_id")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark items."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.remove_contamination(docs, items)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return jobs.pack_texts(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("PII", replace_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table, keeping each stage's rows on shared storage."""
    folder = job_dir(spark, "corpus_pipeline", fresh=True)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
