"""From raw documents to a tokenized training mix, in five stages.

Each stage is a function of (spark, docs, input folder) and works on all that the
stage before it kept.  ``run`` applies them in order to the folder's documents and
writes every stage's result to shared storage, so a lost executor costs at most
the stage it worked on.

Command line: ``spark-submit corpus_pipeline.py <input folder> <output folder>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import decontaminate, jobs, language_id, simhash, source_mix
from tripstar.llm.storage import stored


def with_result(docs: DataFrame, result: Column) -> DataFrame:
    """Whole documents as the column ``doc``, next to ``result``, so that no column of theirs is in the way."""
    return docs.select(F.struct("*").alias("doc"), result.alias("result"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no known language or between two; where lang is missing, fill it in."""
    known = with_result(docs, language_id.learn(docs).predict()).where("NOT result.ambiguous")
    lang = F.coalesce("doc.lang", "result.lang")
    return known.select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Rows that repeat a kept document's id and text go too; rows without an id stay.
    Lists of ids grow with the documents, so they are merged with them, never broadcast.
    """
    groups = stored(simhash.near_duplicates(docs, distance=2, shingle=3), "near-duplicates")
    others = groups.where("doc_id != component_id").select("doc_id")
    kept = docs.join(others.hint("merge"), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = stored(repeated, "repeated-ids").hint("merge")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    found = with_result(docs, decontaminate.benchmark_overlap(jobs.table(spark, folder, "benchmark")))
    return found.where("result.n_hit = 0").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents to the sources' weights, and shuffle them into shards."""
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", jobs.word_count("text").alias("size"))
    mixed, _ = source_mix.mix(sized, jobs.cycling_weights(docs), size="size", repeats=3)
    return source_mix.arranged(mixed).select("doc.*")


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix to binary shards in its order; per document, its first place there and its checksum."""
    return jobs.token_digests(spark, docs, by_key=False)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of an input folder."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
