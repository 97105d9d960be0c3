"""Joins and groupings of large tables whose tasks stay small, however large the tables grow.

Spark judges what to broadcast by the size of the stored files, and unpacked rows are many times as
large. It also joins small partitions up to a size in compressed bytes. Here tables that grow are
merged, and dealt to partitions by their number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.quality import union_all
from starledger.sources.tables import stored

#: Rows of a large table that one task works on, and rows of a table that is small enough to broadcast.
TASK_ROWS, SMALL_ROWS = 250_000, 100_000
#: Bits that mark doubtful keys and references, which bounds what is broadcast.
BITS = 1 << 26


def partitions_for(df: DataFrame, rows: int) -> int:
    """Number of partitions for so many rows, at least as many as there are cores."""
    return max(-(-rows // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism)


def with_parents(rows: DataFrame, parents: DataFrame, key: str, base: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` with the ``parents`` that their ``key`` names.

    ``base`` is the stored table that ``rows`` come from; its keys are counted. The rows of a key that has
    more than one task's share go to several partitions, each with its own copy of the key's parents.
    """
    if parents.count() <= SMALL_ROWS:
        return rows.join(parents, key, how)
    parts = F.ceil(F.count(F.lit(1)) / TASK_ROWS).alias("_parts")
    frequent = F.broadcast(base.groupBy(key).agg(parts).where("_parts > 1"))  # at most one key per TASK_ROWS rows
    parts, n = F.coalesce("_parts", F.lit(1).cast("long")), partitions_for(rows, base.count())
    dealt = rows.join(frequent, key, "left").select(*rows.columns, F.pmod(F.xxhash64(*rows.columns), parts).alias("_part"))
    copies = parents.join(frequent, key, "left").select(
        *parents.columns, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_part"))
    return dealt.repartition(n, key, "_part").join(
        copies.repartition(n, key, "_part").hint("merge"), [key, "_part"], how).drop("_part")


def split_doubtful(rows: DataFrame, key: list[str], parents: dict[str, DataFrame], n: int) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may repeat a key or lack a parent, and those that surely do neither.

    ``parents`` holds the known values of each reference column, ``n`` is the number of partitions. Only
    keys and references are shuffled. Each one that fails sets a bit at a hashed place, and the bits are
    broadcast; a row that shares a bit with a failing one is doubtful too.
    """
    def place(name: str, *columns: str) -> Column:
        return F.xxhash64(F.lit(name), *columns)

    places, failing = {}, []
    for column, known in parents.items():
        places[column] = place(column, column)
        used = rows.select(column).where(F.col(column).isNotNull()).repartition(n, column).distinct()
        failing.append(used.join(known.select(column).repartition(n, column).hint("merge"), column, "left_anti")
                       .select(places[column].alias("_place")))
    doubtful = F.lit(False)
    if key:
        places["key"] = place("key", *key)
        keys = rows.select(places["key"].alias("_place")).repartition(n, "_place")
        failing.append(keys.groupBy("_place").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_place"))
        for column in key:
            doubtful = doubtful | F.col(column).isNull()
    bit, word = F.pmod("_place", F.lit(64)).cast("int"), F.pmod(F.shiftright("_place", 6), F.lit(BITS // 64))
    bits = stored(union_all(failing).groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")), "doubtful")
    found = rows
    for name, hashed in places.items():
        found = found.withColumn("_place", hashed).withColumns({"_word": word, "_bit": bit}).join(F.broadcast(bits), "_word", "left")
        found = found.withColumn(f"_in_{name}", F.coalesce(F.getbit("_bits", "_bit") == 1, F.lit(False))).drop("_place", "_word", "_bit", "_bits")
        doubtful = doubtful | F.col(f"_in_{name}")
    return found.where(doubtful).select(*rows.columns), found.where(~doubtful).select(*rows.columns)
