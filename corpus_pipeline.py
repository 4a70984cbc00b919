"""Prepare a document corpus for training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of the tables, and returns a DataFrame.  :func:`run` writes what a stage
returns as Parquet to the shared folder and reads it back for the next one, so
a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm import decontamination, mixing, ngram_join, sharding, toxicity
from segmint.llm.idlists import short
from segmint.sources.workspace import written_copy


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject abusive documents; the lexicon comes from a sample of the labelled texts."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    trie = toxicity.learn_lexicon(docs, labels)
    return toxicity.with_toxicity(docs, trie).where(F.col("toxicity") < toxicity.TOXIC_FROM).select(docs.columns)


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    groups = ngram_join.ngram_components(docs, words=5, percent=80)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(short(dropped), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that hold at least half of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontamination.benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(short(leaks), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources weigh as the square root of their size."""
    return mixing.poisson_mixture(docs).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the corpus into eight shards that all hold the same mixture."""
    return sharding.interleaved_shards(docs, shards=8)


STAGES = [
    ("toxicity", without_toxic),
    ("n-gram jaccard join", one_per_group),
    ("benchmark decontamination", without_benchmark),
    ("mixing to target weights", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written_copy(stage(spark, docs, data_dir))
    return docs
