"""The operators applied to stored tables: one ``(spark, source_dir) -> DataFrame`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import (
    decontamination,
    likelihood,
    main_text,
    mixing,
    near_duplicates,
    repeats,
    sharding,
    toxicity,
    url_filter,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    text = main_text.extract_main_text("html").alias("text")
    return table(spark, source_dir, "pages").select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    mixed = mixing.mix_sources(table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that spoils it."""
    found = decontamination.benchmark_matches(
        table(spark, source_dir, "documents").select("doc_id", "text"), table(spark, source_dir, "benchmark"))
    return found.select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"), "found.matches")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, by near equal bytes."""
    return sharding.shard_documents(table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return url_filter.filter_urls(table(spark, source_dir, "pages"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    documents, labels = (table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(documents, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pseudo_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document."""
    return likelihood.score_documents(table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"), words=3, percent=85)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    found = repeats.remove_repeats(table(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
