"""History of customer changes over successive loads, each version with the dates it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.sources.tables import scan_folder

TRACKED = ("customer_name", "region_id", "state", "city", "zip", "segment")
VERSIONS = ("customer_id bigint, customer_name string, region_id bigint, state string, city string, zip int, "
            "segment string, valid_from date, valid_to date")


class CustomerHistory:
    """The versions kept below ``root``, one folder per load.

    A load writes the versions it leaves open and those it closes, in one write. So it reads the open
    versions only, never older ones, and a stopped load leaves the history before it as it was: the
    next attempt writes the folder anew.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def loads(self) -> list[dt.date]:
        """Days of the loads applied so far, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = files.listStatus(path(self.root)) if files.exists(path(self.root)) else []
        names = [s.getPath().getName() for s in found]
        return sorted(dt.date.fromisoformat(n) for n in names if files.exists(path(f"{self.root}/{n}/_SUCCESS")))

    def _read(self, days: list[dt.date]) -> DataFrame:
        return scan_folder(self.spark, [f"{self.root}/{day}" for day in days], VERSIONS)

    def current(self) -> DataFrame:
        """The versions that hold since the last load: one for each customer in it."""
        return self._read(self.loads()[-1:]).where("valid_to is null")

    def versions(self) -> DataFrame:
        """Every version; ``valid_to`` is NULL while it holds."""
        return self._read(self.loads()).where("valid_to is not null").unionByName(self.current())

    def apply(self, customers: DataFrame, day: dt.date) -> DataFrame:
        """Take in the customers as loaded on ``day``; the history with them.

        A load that was applied before changes nothing. One older than the last is refused. Repeated rows
        count once; if rows of one id differ, the smallest counts. Rows without an id are left out.
        """
        done = self.loads()
        if day in done:
            return self.versions()
        if done and day < done[-1]:
            raise ValueError(f"the load of {day} is older than the last one, of {done[-1]}")
        now = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min(F.struct(*TRACKED)).alias("now"))
        held = self.current().select("customer_id", F.struct(*TRACKED).alias("then"), "valid_from")
        both = now.join(held, "customer_id", "full")
        same = F.col("now").isNotNull() & F.col("then").isNotNull()
        for column in TRACKED:
            same &= F.col(f"now.{column}").eqNullSafe(F.col(f"then.{column}"))
        today = F.lit(day)
        opened = F.struct(F.col("now").alias("values"), F.when(same, F.col("valid_from")).otherwise(today).alias("valid_from"),
                          F.lit(None).cast("date").alias("valid_to"))
        closed = F.struct(F.col("then").alias("values"), F.col("valid_from"), today.alias("valid_to"))
        rows = both.select("customer_id", F.inline(F.array_compact(F.array(
            F.when(F.col("now").isNotNull(), opened), F.when(F.col("then").isNotNull() & ~same, closed)))))
        rows.select("customer_id", "values.*", "valid_from", "valid_to").write.mode("overwrite").parquet(f"{self.root}/{day}")
        return self.versions()
