"""A training corpus from raw documents: toxic texts out, near duplicates and benchmark passages
out, sources mixed to their weights, shards assigned.

Each stage is a function of (spark, docs, source_dir) on the whole result of the one before,
which is written to the cluster's shared folder in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.llm.decontamination import without_benchmark
from starledger.llm.frames import stored
from starledger.llm.jobs import table
from starledger.llm.mixing import mixed_documents
from starledger.llm.near_duplicates import without_near_duplicates
from starledger.llm.sharding import with_shard
from starledger.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labels, does not reject."""
    return without_toxic(docs, table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that benchmark passages do not spoil."""
    return without_benchmark(docs, table(spark, source_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return with_shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` on."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
