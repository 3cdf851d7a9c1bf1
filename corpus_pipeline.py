"""The corpus pipeline: raw documents in, mixed and sharded training text out.

Each stage takes the rows that the one before it kept, applies one operator of
``labelkit.llm`` to all of them, and passes on the columns of ``documents``; the last
adds each row's shard and slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.decontamination import find_leaks
from labelkit.llm.mixing import mixed_rows, plan_mix, word_count
from labelkit.llm.near_duplicates import near_duplicates
from labelkit.llm.quality import classify_quality, labelled_documents
from labelkit.llm.sharding import interleave_shards
from labelkit.llm.tables import read_corpus, settle


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = classify_quality(docs, labelled_documents(docs, read_corpus(spark, sf_dir, "labels")))
    return judged.where("kept").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group whose five-word shingles are 80 percent alike."""
    copies = near_duplicates(docs).where("doc_id <> component")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources in their target weights; documents of heavy sources come twice."""
    return mixed_rows(plan_mix(docs, word_count(F.col("text")))).select(docs.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every row in one of eight shards of equal mixture."""
    return interleave_shards(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to shared storage and read
    again, so a lost executor costs part of one stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
