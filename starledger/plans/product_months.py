"""Monthly sales per product, kept current as order lines arrive.

Lines arrive in batches, one per calendar day of ``loaded_at``. The sums of each arrival day by
order month and product are stored once, and added to the stored summary, so a refresh reads
the lines of new days only. A late line changes the month that it was ordered in.

Each refresh writes ``days/<n>`` (the new sums by day) and then ``summary/<n>``. A refresh counts
once its summary is complete; what a stopped one left is written anew by the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.selection import shape

_KEY = ("order_month", "product_id")
_SUMMARY = ("order_month date, product_id bigint, lines bigint, sales decimal(38,2), "
            "closing_sales decimal(38,2), last_loaded_at timestamp_ntz")


def arrival_day() -> Column:
    """Day of arrival; a line without one counts under a day before all others."""
    return F.coalesce(F.to_date("loaded_at"), F.lit("0001-01-01").cast("date"))


def day_totals(lines: DataFrame) -> DataFrame:
    """Sums per day of arrival, order month and product. Closing sales had arrived before the
    month after the order began."""
    rows = lines.select("product_id", "sales", "loaded_at", arrival_day().alias("day"),
                        F.trunc("order_date", "month").alias("order_month"))
    in_time = F.col("loaded_at") < F.add_months("order_month", 1).cast("timestamp_ntz")
    return shape(rows.groupBy("day", *_KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"),
        F.sum(F.when(in_time, F.col("sales"))).alias("closing_sales"), F.max("loaded_at").alias("last_loaded_at")),
        f"day date, {_SUMMARY}")


def added_up(totals: DataFrame) -> DataFrame:
    return shape(totals.groupBy(*_KEY).agg(
        *(F.sum(c).alias(c) for c in ("lines", "sales", "closing_sales")),
        F.max("last_loaded_at").alias("last_loaded_at")), _SUMMARY)


class ProductMonths:
    """The summary kept below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def refreshes(self) -> int:
        """Number of complete refreshes."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder = path(f"{self.root}/summary")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [int(s.getPath().getName()) for s in files.listStatus(folder)] if files.exists(folder) else []
        return next((n for n in sorted(found, reverse=True) if files.exists(path(f"{self.root}/summary/{n}/_SUCCESS"))), 0)

    def _read(self, spec: str, *folders: str) -> DataFrame:
        schema = shape(self.spark.createDataFrame([], spec), spec).schema
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{f}" for f in folders))

    def summary(self) -> DataFrame:
        """One row per order month and product, after the last batch."""
        n = self.refreshes()
        return self._read(_SUMMARY, *([f"summary/{n}"] if n else []))

    def days(self) -> DataFrame:
        """The sums of each arrival day."""
        return self._read(f"day date, {_SUMMARY}", *(f"days/{n}" for n in range(1, self.refreshes() + 1)))

    def summary_after(self, day: dt.date) -> DataFrame:
        """The summary as it was after the batch of ``day``."""
        return added_up(self.days().where(F.col("day") <= F.lit(day)))

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Add the lines that arrived after the last batch; the summary with them.

        ``lines`` holds all lines. If there are more than were counted and are new, some turned up
        for a day that was counted before: the sums of such days are taken again.
        """
        n, known = self.refreshes(), self.summary()
        counted, last = known.agg(F.coalesce(F.sum("lines"), F.lit(0)), F.max("last_loaded_at")).first()
        total = lines.count()
        if n and total == counted:
            return known
        since = (last or dt.datetime.min).date() + dt.timedelta(days=1)
        new = lines.where(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")) if n else lines
        totals = day_totals(new)
        if total > counted + new.count():
            totals = totals.unionByName(self._corrections(lines, since))
        totals.write.mode("overwrite").parquet(f"{self.root}/days/{n + 1}")
        fresh = self._read(f"day date, {_SUMMARY}", f"days/{n + 1}").drop("day")
        added_up(known.unionByName(fresh)).write.mode("overwrite").parquet(f"{self.root}/summary/{n + 1}")
        return self.summary()

    def _corrections(self, lines: DataFrame, since: dt.date) -> DataFrame:
        """What to add for days before ``since`` that have more lines than were counted."""
        known = self.days()
        before = lines.where(arrival_day() < F.lit(since))
        grown = (before.groupBy(arrival_day().alias("day")).agg(F.count(F.lit(1)).alias("now"))
                 .join(known.groupBy("day").agg(F.sum("lines").alias("then")), "day", "left")
                 .where(F.col("now") > F.coalesce("then", F.lit(0))).select("day"))
        taken_back = {c: -F.col(c) for c in ("lines", "sales", "closing_sales")}
        return day_totals(before.join(grown, arrival_day() == grown["day"], "left_semi")).unionByName(
            known.withColumns(taken_back).join(grown, "day", "left_semi"))
