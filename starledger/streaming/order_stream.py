"""Structured Streaming over order lines arriving as Parquet files in a landing folder.

Both jobs read the landing folder with ``readStream`` under the declared schema, process
what is available (``availableNow``) and keep their progress in a checkpoint folder, so a
restart after a stop resumes at the first unfinished micro-batch.

Exactly-once output without a transactional sink: every micro-batch writes its outputs to
folders named by its batch id, in overwrite mode. A batch that is replayed after a failure
reads the same files (its offsets were logged before it ran) and overwrites the same
folders, so no row is ever counted twice.

* ``stream_quality`` judges rows as they arrive and writes each of them once, rows that fail a
  rule apart from the others. A row whose key came in an earlier batch fails on arrival; that the
  earlier row fails too is known only then, so ``judged_lines`` adds it over everything that has arrived.
* ``customer_sales_stream`` writes, per batch, one partial line count and sales sum per
  customer name; the running total of a name is the sum of its partials.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.operators.quality import (
    blank_to_null,
    domain_checks,
    failed_rules,
    length_checks,
    precision_checks,
    repeated_keys,
)
from starledger.operators.selection import shape
from starledger.sources.schemas import ORDER_CONTRACTS, SCHEMAS
from starledger.sources.tables import TableStore

LINES = ORDER_CONTRACTS["order_lines"]
KEY = list(LINES.key)
JUDGED = T.StructType(SCHEMAS["order_lines"].fields + [
    T.StructField("rules", T.ArrayType(T.StringType())), T.StructField("batch", T.LongType()),
    T.StructField("failed", T.BooleanType())])


def read_arrivals(spark: SparkSession, landing: str, files_per_batch: int = 1000) -> DataFrame:
    """The landing folder and its subfolders as a stream of order lines, oldest files first."""
    return (
        spark.readStream.schema(SCHEMAS["order_lines"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def run_available(writer, checkpoint: str) -> None:
    """Run a streaming query over what has arrived, from where its checkpoint stands."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- validation as lines arrive -------------------------------------------------------


def stream_quality(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Judge arriving lines and write them to ``<out_dir>/lines``, by batch and ``failed``.

    The rows with ``failed=true`` are the quarantine at arrival: they fail a row rule, or their key has a
    NULL part, is repeated in the batch or came before. Of the lines before, only the keys of the
    orders that the batch touches are read.
    """
    checks = domain_checks(LINES) + length_checks(LINES) + precision_checks(LINES)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _with_key_rule(blank_to_null(batch).withColumn("rules", failed_rules(checks)))
        if batch_id:
            first, last = rows.agg(F.min("order_id"), F.max("order_id")).first()
            before = (batch.sparkSession.read.schema(JUDGED).parquet(f"{out_dir}/lines")
                      .where((F.col("batch") < batch_id) & F.col("order_id").between(first, last)).select(*KEY).distinct())
            rows = _failing_key(rows.join(before.withColumn("known", F.lit(True)), KEY, "left"), F.col("known").isNotNull()).drop("known")
        (rows.withColumn("failed", F.size("rules") > 0)
         .write.mode("overwrite").partitionBy("failed").parquet(f"{out_dir}/lines/batch={batch_id}"))

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)


def _failing_key(rows: DataFrame, fails: Column) -> DataFrame:
    return rows.withColumn("rules", F.when(fails, F.array_union("rules", F.array(F.lit("key")))).otherwise(F.col("rules")))


def _with_key_rule(rows: DataFrame) -> DataFrame:
    """Add ``key`` to the rules of rows whose key repeats in ``rows`` or has a NULL part."""
    repeated = repeated_keys(rows, KEY).select(*KEY, F.lit(True).alias("repeated"))
    null_part = F.col(KEY[0]).isNull() | F.col(KEY[1]).isNull() | F.col(KEY[2]).isNull()
    fails = null_part | F.col("repeated").isNotNull()
    return _failing_key(rows.join(repeated, KEY, "left"), fails).select(*rows.columns)


def judged_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line that has arrived with the ``rules`` it fails, repeats across batches included."""
    return _with_key_rule(spark.read.schema(JUDGED).parquet(f"{out_dir}/lines")).drop("failed")


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line that fails a rule, with its rules and the batch it came in."""
    return judged_lines(spark, out_dir).where(F.size("rules") > 0)


def quality_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per rule, rows failing it so far, plus ``clean`` for rows failing none."""
    failures = judged_lines(spark, out_dir).select(F.explode_outer("rules").alias("rule"))
    counts = failures.groupBy(F.coalesce("rule", F.lit("clean")).alias("rule")).agg(
        F.count(F.lit(1)).alias("violations"))
    none = spark.range(1).select(F.lit("clean").alias("rule"), F.lit(0).alias("violations"))
    return shape(counts.unionByName(none).groupBy("rule").agg(F.sum("violations").alias("violations")),
                 "rule string, violations bigint")


# --- running sales per customer name --------------------------------------------------


def _database(out_dir: str) -> str:
    """A catalog database owned by one output folder."""
    return "customer_sales_" + hashlib.sha1(out_dir.encode()).hexdigest()[:12]


def name_partials(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and sales per customer name, pre-aggregated per ``customer_id`` first."""
    per_id = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("total_sales")
    )
    return per_id.join(customers, "customer_id").groupBy("customer_name").agg(
        F.sum("lines").alias("lines"), F.sum("total_sales").alias("total_sales")
    )


def customer_sales_stream(stream: DataFrame, customers: DataFrame, out_dir: str,
                          checkpoint: str, buckets: int | None = None) -> None:
    """Running lines and sales per customer name: arriving lines joined with the fixed
    customer table on ``customer_id``.

    The customers are stored once per run, bucketed by ``customer_id`` into ``buckets``
    buckets (by default the session's shuffle partitions; at scale, about one bucket
    per 128 MB of customers). Each micro-batch folds its lines into one partial per
    ``customer_id`` before any shuffle, so a customer with a large share of the lines
    collapses on the map side; the partials then join the bucketed customers without
    shuffling the large side, and one partial per name is written under the batch id.
    """
    spark = stream.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = TableStore(spark, _database(out_dir), f"{out_dir}/tables")
    store.save(customers.select("customer_id", "customer_name"), "customers",
               bucket_by=(n, "customer_id"))
    table = store.name("customers")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        named = name_partials(batch, batch.sparkSession.table(table))
        named.write.mode("overwrite").parquet(f"{out_dir}/partials/batch={batch_id}")

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)


def customer_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running totals: per name, the sum of its partials over all finished batches."""
    partials = spark.read.parquet(f"{out_dir}/partials")
    totals = partials.groupBy("customer_name").agg(
        F.sum("lines").alias("lines"), F.sum("total_sales").alias("total_sales")
    )
    return shape(totals, "customer_name string, lines bigint, total_sales decimal(38,2)")
