"""Final weekly sales from the stream of order lines, and the lines that come too late for them.

A week runs from Monday and closes 30 days after its end. Lines must arrive in the order of
``loaded_at``; how they are cut into batches doesn't matter. Each batch writes, under its id:

* ``weeks``: the sums of every week that it closes (``due``, issued for good) and of every week
  still open, which the next batch starts from. So a batch reads its own lines and one small table.
* ``late``: lines that arrived after their week had closed.

A batch that is repeated after a stop writes the same folders again, so no line counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.selection import shape
from starledger.sources.schemas import SCHEMAS
from starledger.sources.tables import scan_folder
from starledger.streaming.order_stream import run_available

DAYS_TO_CLOSE = 37
_WEEKS = "week_start date, lines bigint, sales decimal(38,2), latest timestamp_ntz, due boolean"


def _closes(week: str) -> Column:
    return F.date_add(week, DAYS_TO_CLOSE).cast("timestamp_ntz")


def _moment(time: dt.datetime | None) -> Column:
    return F.lit(time and str(time)).cast("timestamp_ntz")


def weekly_sales_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Process what has arrived; ``weekly_sales`` reads the result.

    Lines without an order date belong to no week; one without an arrival time is late.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = scan_folder(spark, [f"{out_dir}/weeks/batch={batch_id - 1}"] if batch_id else [], _WEEKS).where("not due")
        seen = _moment(before.agg(F.max("latest")).first()[0])
        lines = batch.withColumn("week_start", F.trunc("order_date", "week"))
        in_time = F.coalesce((F.col("loaded_at") < _closes("week_start")) & (seen.isNull() | (seen < _closes("week_start"))), F.lit(False))
        lines.where(F.col("week_start").isNotNull() & ~in_time).write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
        # Lines without a week stand for the time that has been reached, in a row of their own.
        arrived = lines.groupBy(F.when(in_time, F.col("week_start")).alias("week_start")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.max("loaded_at").alias("latest"))
        weeks = before.drop("due").unionByName(arrived).groupBy("week_start").agg(
            F.sum("lines").alias("lines"), F.sum("sales").alias("sales"), F.max("latest").alias("latest"))
        reached = F.greatest(seen, _moment(batch.agg(F.max("loaded_at")).first()[0]))
        due = F.coalesce(_closes("week_start") <= reached, F.lit(False))
        clock = spark.range(1).select(F.lit(None).cast("date").alias("week_start"), F.lit(0).alias("lines"),
                                      F.lit(None).cast("decimal(38,2)").alias("sales"), reached.alias("latest"))
        shape(weeks.where("week_start is not null").unionByName(clock).withColumn("due", due), _WEEKS).write.mode(
            "overwrite").parquet(f"{out_dir}/weeks/batch={batch_id}")

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)


def late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line that came too late for its week, with the week and the batch it came in."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["order_lines"])
    return scan_folder(spark, [f"{out_dir}/late"], f"{schema}, week_start date, batch bigint")


def weekly_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per closed week: its final lines and sales, and those that came too late."""
    issued = scan_folder(spark, [f"{out_dir}/weeks"], _WEEKS).where("due").select(
        "week_start", "lines", "sales", F.lit(0).alias("late_lines"), F.lit(None).cast("decimal(38,2)").alias("late_sales"))
    late = late_lines(spark, out_dir).select("week_start", F.lit(0).alias("lines"), F.lit(None).cast("decimal(38,2)").alias("sales"),
                                             F.lit(1).alias("late_lines"), F.col("sales").alias("late_sales"))
    sums = issued.unionByName(late).groupBy("week_start").agg(*(F.sum(c).alias(c) for c in ("lines", "sales", "late_lines", "late_sales")))
    return shape(sums, "week_start date, lines bigint, sales decimal(38,2), late_lines bigint, late_sales decimal(38,2)")
