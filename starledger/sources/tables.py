"""Reading raw tables under their declared schema, and writing results as named tables."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starledger.session import scratch_dir
from starledger.sources.schemas import SCHEMAS


def scan(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<source_dir>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(source_dir, f"{name}.parquet"))


def scan_folder(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Rows of Parquet folders that jobs wrote under ``schema``; none if there are no folders."""
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to a new shared folder and read it back, which cuts its lineage."""
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class CoffeeTables:
    """The four tables of the coffee snowflake: facts by area, product and month."""

    states: DataFrame
    area_codes: DataFrame
    coffee_products: DataFrame
    coffee_facts: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "CoffeeTables":
        return cls(*(scan(spark, source_dir, n) for n in
                     ("states", "area_codes", "coffee_products", "coffee_facts")))


@dataclass(frozen=True)
class OrderTables:
    """The five tables of the retail orders star: lines with their four parents."""

    managers: DataFrame
    products: DataFrame
    customers: DataFrame
    order_headers: DataFrame
    order_lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "OrderTables":
        return cls(*(scan(spark, source_dir, n) for n in
                     ("managers", "products", "customers", "order_headers", "order_lines")))

    def replace(self, **frames: DataFrame) -> "OrderTables":
        values = {n: getattr(self, n) for n in self.__dataclass_fields__}
        values.update(frames)
        return OrderTables(**values)


class TableStore:
    """Named tables of one job, kept in one catalog database below a shared folder.

    Every table is external. Saving one writes its rows to a folder of their own below ``root``
    and then points the name to it, so a DataFrame read from the table before stays readable, and
    a stopped run leaves the earlier table in place.
    """

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark, self.database, self.root = spark, database, root.rstrip("/")
        self._written: dict[str, str] = {}
        # The database lives below ``root`` too, never in a local default warehouse folder.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_database'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        """A new folder for the rows of ``table``."""
        return f"{self.root}/{table}/{uuid.uuid4().hex}"

    def create(self, table: str, schema) -> DataFrame:
        """Create an empty typed table (replacing an earlier one of that name)."""
        return self.save(self.spark.createDataFrame([], schema), table)

    def load(self, df: DataFrame, table: str) -> DataFrame:
        """Add rows to a table that was created, under its schema; the table with them."""
        columns = self.spark.table(self.name(table)).columns
        df.select(*columns).write.insertInto(self.name(table))
        return self.spark.table(self.name(table))

    def save(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = (),
             bucket_by: tuple[int, str] | None = None) -> DataFrame:
        """Store ``df`` as a named table and return it, read back from storage.

        Reading back cuts the lineage: later steps start from the stored rows rather
        than recomputing them, as a stored intermediate table does in a database.
        ``bucket_by=(n, column)`` hash-buckets the rows by ``column`` into ``n`` buckets,
        sorted within each, so joins on that column read the table without a shuffle.
        """
        path = self.path(table)
        writer = df.write.mode("overwrite").format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(bucket_by[0], bucket_by[1]).sortBy(bucket_by[1])
        writer.saveAsTable(self.name(table))
        self._written[table] = path
        return self.spark.table(self.name(table))

    def drop(self, table: str) -> None:
        """Drop a table this store wrote in this run, with its files."""
        if table not in self._written:
            raise ValueError(f"{table} was not written by this run")
        self.spark.sql(f"DROP TABLE {self.name(table)}")
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self._written.pop(table))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hpath, True)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")
